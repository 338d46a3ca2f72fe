"""Text classifiers over hashed subwords: embeddings of character n-grams,
averaged over a text, feed a linear softmax. Both are trained together with
stochastic gradient descent in numpy.

A trained model scores whole texts in bulk. Because the softmax is linear,
each n-gram's embedding times the output weights is computed once, and a text
costs one table lookup for each of its n-grams.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

BUCKETS = 1 << 18
ORDERS = (3, 4, 5)
# Texts are scored in slices of about this many bytes, however long they are.
SLICE_BYTES = 1 << 20

# Bytes of ASCII letters in lower case; other ASCII bytes separate words; all
# others belong to letters beyond ASCII and stay as they are.
_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)
_MIX = np.uint32(0x9E3779B1)


def ngram_buckets(data: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams starting at each byte of ``data``, and which of
    them lie within one word. A word's first n-gram includes the space before it."""
    n = max(0, len(data) - order + 1)
    wide = data.astype(np.uint32)
    code = wide[:n].copy()
    for i in range(1, order):
        code *= np.uint32(0x01000193)
        code += wide[i:i + n]
    code *= _MIX
    code >>= np.uint32(32 - BUCKETS.bit_length() + 1)
    inside = np.cumsum(np.concatenate([[0], data == 32]), dtype=np.int32)
    return code, inside[order:order + n] == inside[1:n + 1]


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array of letters and spaces, and where each begins."""
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return _LETTERS[np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)], starts


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, buckets and counts of the n-grams of each text."""
    data, starts = _joined(texts)
    rows, found = [], []
    row_of = np.repeat(np.arange(len(texts)), np.diff(starts))
    for order in ORDERS:
        code, good = ngram_buckets(data, order)
        good[len(row_of):] = False
        rows.append(row_of[:len(code)][good[:len(row_of)]])
        found.append(code[good])
    keys, counts = np.unique(np.concatenate(rows) * BUCKETS + np.concatenate(found), return_counts=True)
    return keys // BUCKETS, keys % BUCKETS, counts


@dataclass(frozen=True)
class SubwordModel:
    """``table`` holds the logits that each bucket adds, one column per label."""

    labels: tuple
    table: np.ndarray
    bias: np.ndarray

    def logits(self, texts: list[bytes]) -> np.ndarray:
        """The logits of each text; a text without letters gets the bias."""
        total, n = np.zeros((len(texts), len(self.labels))), np.zeros(len(texts))
        first = 0
        while first < len(texts):
            last, size = first, 0
            while last < len(texts) and (last == first or size + len(texts[last]) <= SLICE_BYTES):
                size += len(texts[last])
                last += 1
            self._add(texts[first:last], total[first:last], n[first:last])
            first = last
        return total / np.maximum(n, 1)[:, None] + self.bias

    def _add(self, texts: list[bytes], total: np.ndarray, n: np.ndarray) -> None:
        data, starts = _joined(texts)
        for order in ORDERS:
            code, good = ngram_buckets(data, order)
            cuts = np.minimum(starts[:-1], len(code) - 1) if len(code) else None
            if cuts is None:
                continue
            good[starts[-1]:] = False
            n += np.add.reduceat(good, cuts, dtype=np.int64)
            for k in range(len(self.labels)):
                total[:, k] += np.add.reduceat(np.where(good, self.table[k][code], np.float32(0)), cuts, dtype=np.float64)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(rows: np.ndarray, buckets: np.ndarray, counts: np.ndarray, labels: np.ndarray, names: tuple, dim: int = 8,
          epochs: int = 10, rate: float = 0.5, batch: int = 128, least_texts: int = 1, decay: float = 0.0, seed: int = 0) -> SubwordModel:
    """Trains embeddings and output weights on the n-grams of labelled texts.

    ``rows`` is sorted; ``labels`` holds the index of each text's name. Step
    sizes shrink for n-grams that were updated often (Adagrad), so rare but
    telling n-grams learn as fast as common ones. N-grams of fewer than
    ``least_texts`` texts are left out, so that single texts aren't learned by
    heart, and ``decay`` shrinks embeddings that no longer help.
    """
    rng = np.random.default_rng(seed)
    n_texts, n_labels = len(labels), len(names)
    size = np.bincount(rows, counts, n_texts)
    common = np.bincount(buckets, minlength=BUCKETS)[buckets] >= least_texts
    rows, buckets, counts = rows[common], buckets[common], counts[common]
    known, column = np.unique(buckets, return_inverse=True)
    share = (counts / size[rows]).astype(np.float32)
    ends = np.searchsorted(rows, np.arange(n_texts + 1))
    embed = rng.normal(0, 0.1, (dim, len(known))).astype(np.float32)
    weight, bias = rng.normal(0, 0.5, (dim, n_labels)), np.zeros(n_labels)
    seen_embed, seen_weight, seen_bias = np.full(len(known), 1e-8, np.float32), np.full(weight.shape, 1e-8), np.full(n_labels, 1e-8)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = rng.permutation(n_texts)
        for first in range(0, n_texts, batch):
            texts = order[first:first + batch]
            lengths = ends[texts + 1] - ends[texts]
            at = np.repeat(ends[texts] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            local, cols, part = np.repeat(np.arange(len(texts)), lengths), column[at], share[at]
            hidden = np.stack([np.bincount(local, embed[d][cols] * part, len(texts)) for d in range(dim)], axis=1)
            error = softmax(hidden @ weight + bias)
            error[np.arange(len(texts)), labels[texts]] -= 1
            error /= len(texts)
            back = error @ weight.T
            touched, slot = np.unique(cols, return_inverse=True)
            grads = np.stack([np.bincount(slot, back[local, d] * part, len(touched)) for d in range(dim)])
            seen_embed[touched] += (grads ** 2).mean(axis=0)
            embed[:, touched] *= 1 - decay
            embed[:, touched] -= (step * grads / np.sqrt(seen_embed[touched])).astype(np.float32)
            grad = hidden.T @ error
            seen_weight += grad ** 2
            weight -= step * grad / np.sqrt(seen_weight)
            seen_bias += error.sum(axis=0) ** 2
            bias -= step * error.sum(axis=0) / np.sqrt(seen_bias)
    table = np.zeros((n_labels, BUCKETS), np.float32)
    table[:, known] = weight.T @ embed
    return SubwordModel(tuple(names), table, bias)


def labelled_features(docs: DataFrame, labels: DataFrame, text: str, id_col: str, per_label: int, seed: int = 0
                      ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, tuple]:
    """The n-grams of at most ``per_label`` whole texts of each label, counted
    in tasks, with the labels, ordered by label.

    ``labels`` has ``id_col`` and ``label``. The ids with the smallest seeded
    hashes are taken, which does not depend on the layout of the tables, and
    only their texts are read out of ``docs``. Rows without an id, a label or
    a text are skipped, and those that repeat an id count once.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col("label").isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(
        F.min("label").alias("label")).withColumn("h", F.xxhash64(F.lit(seed), "_id"))
    names = [r.label for r in known.select("label").distinct().orderBy("label").collect()]
    chosen = [known.where(F.col("label") == F.lit(n)).orderBy("h").limit(per_label) for n in names]
    if not chosen:
        return np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0, np.int64), ()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                _, buckets, counts = features([b.column(2)[i].as_py().encode("utf-8", "surrogatepass")])
                packed = [pa.array([v.astype(np.int32).tobytes()]) for v in (buckets, counts)]
                yield pa.RecordBatch.from_arrays([b.column(0)[i:i + 1], b.column(1)[i:i + 1], *packed],
                                                 ["label", "h", "buckets", "counts"])

    # At most per_label rows for each label.
    few = F.broadcast(reduce(DataFrame.unionByName, chosen))
    texts = docs.where(F.col(text).isNotNull()).select(F.col(id_col).alias("_doc"), F.col(text).alias("_text")).join(
        few, F.col("_doc") == F.col("_id")).dropDuplicates(["_id"])
    kind = known.schema["label"].dataType.simpleString()
    found = texts.select("label", "h", "_text").mapInArrow(
        run, f"label {kind}, h long, buckets binary, counts binary").collect()
    found.sort(key=lambda r: (r.label, r.h))
    names = sorted({r.label for r in found})
    buckets, counts = ([np.frombuffer(v, np.int32) for v in column] for column in (
        [r.buckets for r in found], [r.counts for r in found]))
    rows = np.repeat(np.arange(len(found)), [len(b) for b in buckets])
    return (rows, np.concatenate([np.empty(0, np.int32), *buckets]), np.concatenate([np.empty(0, np.int32), *counts]),
            np.array([names.index(r.label) for r in found], dtype=np.int64), tuple(names))


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_scores(docs: DataFrame, text: str, name: str, kind: DataType,
                score: Callable[[list[bytes]], pa.Array]) -> DataFrame:
    """``docs`` with column ``name``, which ``score`` gives for a list of whole
    texts (NULL as empty). A column of that name is replaced."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).field(column)
            found = score([(t.as_py() or "").encode("utf-8", "surrogatepass") for t in texts])
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["row", "score"])

    docs = docs.drop(name)
    column = docs.columns.index(text)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    scored = rows.mapInArrow(run, StructType([rows.schema["row"], StructField("score", kind)]))
    return scored.select("row.*", F.col("score").alias(name))


def text_logits(table: np.ndarray, rows: np.ndarray, buckets: np.ndarray, counts: np.ndarray, n_texts: int) -> np.ndarray:
    """The mean of ``table`` over the n-grams of each text, without the bias."""
    size = np.maximum(np.bincount(rows, counts, n_texts), 1)
    return np.stack([np.bincount(rows, counts * t[buckets], n_texts) / size for t in table], axis=1)


def sharpened(model: SubwordModel, rows: np.ndarray, buckets: np.ndarray, counts: np.ndarray, labels: np.ndarray
              ) -> SubwordModel:
    """A model of two labels without the small weights that only add noise.

    Weights are moved towards zero by a common amount, and the logit is then
    scaled and shifted by logistic regression. The amount under which
    ``labels``, of texts kept out of the training, are likeliest is taken.
    """
    weight = model.table[1] - model.table[0]
    best = (np.inf, None)
    for cut in (0.0, *np.quantile(np.abs(weight[weight != 0]), (0.5, 0.8, 0.9, 0.95, 0.98, 0.99, 0.995))):
        kept = np.sign(weight) * np.maximum(np.abs(weight) - cut, 0)
        x = text_logits(kept[None], rows, buckets, counts, len(labels))[:, 0]
        inputs = np.stack([x / max(x.std(), 1e-9), np.ones(len(x))], axis=1)
        line = np.zeros(2)
        for _ in range(30):
            chance = 1 / (1 + np.exp(-np.clip(inputs @ line, -30, 30)))
            # A slight penalty keeps the slope finite where the labels separate.
            slope = inputs.T @ (chance - labels) + 0.01 * line
            line -= np.linalg.solve((inputs.T * (chance * (1 - chance))) @ inputs + 0.01 * np.eye(2), slope)
        chance = np.clip(1 / (1 + np.exp(-np.clip(inputs @ line, -30, 30))), 1e-9, 1 - 1e-9)
        loss = -(labels * np.log(chance) + (1 - labels) * np.log(1 - chance)).mean()
        if loss < best[0]:
            best = (loss, (kept * line[0] / max(x.std(), 1e-9), line[1]))
    table, bias = best[1]
    return SubwordModel(model.labels, np.stack([np.zeros_like(table), table]).astype(np.float32), np.array([0.0, bias]))
