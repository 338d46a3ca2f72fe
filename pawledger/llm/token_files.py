"""Documents as token ids in compressed files.

A file holds segments, and a segment holds whole documents: a list of their
ids and lengths, what the coder learned from all its token ids, and these ids,
coded in blocks that are checked and decoded on their own. Files follow each other in the order of document ids.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawledger.llm import token_coder
from pawledger.llm.shared_files import RangeReader, new_file, shared_folder
from pawledger.sources.storage import materialize

# A segment ends with the document that fills it.
SEGMENT_IDS = token_coder.BLOCK_IDS * token_coder.LANES
# A worker that would know more words than this forgets all that its present texts lack.
CACHED_WORDS = 500_000
# Words encoded together.
JOINED_WORDS = 200
# Texts split into words together.
SLICE_BYTES = 1 << 23

FILE_SCHEMA = "first long, file string, segment int, offset long, length long, n_ids long"


class KnownWords:
    """Distinct words and their ids in a few arrays, which take a small part
    of the memory of as many strings."""

    def __init__(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids, self.begin, self.size = np.empty(0, np.uint16), np.empty(0, np.int32), np.empty(0, np.int32)

    def __len__(self) -> int:
        return len(self.words)

    def __contains__(self, word: str) -> bool:
        return pc.index(self.words, word).as_py() >= 0

    def add(self, words: pa.Array, ids: np.ndarray, size: np.ndarray) -> None:
        begin = len(self.ids) + np.cumsum(size) - size
        self.words = pa.concat_arrays([self.words, words])
        self.ids = np.concatenate([self.ids, ids])
        self.begin, self.size = np.append(self.begin, begin.astype(np.int32)), np.append(self.size, size.astype(np.int32))

    def ids_of(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words at these places, and where each word's end."""
        size = self.size[places]
        ends = np.cumsum(size, dtype=np.int64)
        at = np.repeat(self.begin[places] - ends + size, size)
        at += np.arange(len(at))
        return self.ids[at], ends

    def only(self, places: np.ndarray) -> KnownWords:
        kept = KnownWords()
        kept.add(self.words.take(pa.array(places)), self.ids_of(places)[0], self.size[places])
        return kept


class WordTokenizer:
    """Encodes texts word by word with the tokenizers library, each distinct
    word once. This gives the ids of the whole text for every tokenizer that
    drops white space and never joins what it separates."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_str(definition)
        self.known = KnownWords()
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Marks that the tokenizer always separates from a letter before them,
        # so that "end." and "end," need no ids of their own.
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.marks = "".join(m for m in punctuation if split is not None and len(split.pre_tokenize_str(f"a{m}")) == 2
                             and not any(m in t for t in added))
        # Where normalizing and splitting only turn ASCII letters into lower
        # case, words of these need the tokenizer's model alone.
        self.model_only = None
        if not any(t.isalpha() for t in added) and normal is not None and split is not None and normal.normalize_str(f"{ascii_uppercase} {ascii_lowercase}") == (
                f"{ascii_lowercase} {ascii_lowercase}") and split.pre_tokenize_str(ascii_lowercase) == [(ascii_lowercase, (0, 26))]:
            self.model_only = Tokenizer(self.tokenizer.model)
            self.model_only.pre_tokenizer = pre_tokenizers.WhitespaceSplit()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the number for each text."""
        texts = pc.replace_substring(texts, "\n", " ")
        if self.marks:
            texts = pc.replace_substring_regex(texts, rf"(\pL)([{re.escape(self.marks)}]+)( |$)", r"\1 \2\3")
        words = pc.split_pattern(texts, " ")
        last_word = np.cumsum(pc.list_value_length(words).to_numpy())
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary
        if self.model_only:
            distinct = pc.if_else(pc.ascii_is_alpha(distinct), pc.ascii_lower(distinct), distinct)
        distinct = distinct.dictionary_encode()
        places = self._places(distinct.dictionary.cast(pa.string()))[distinct.indices.to_numpy()]
        ids, ends = self.known.ids_of(places[coded.indices.to_numpy()])
        upto = np.concatenate([[0], ends])[last_word]
        return ids, np.diff(upto, prepend=0)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where each of these distinct words is among the known ones."""
        found = pc.index_in(words, value_set=self.known.words)
        places, new = found.fill_null(-1).to_numpy().copy(), found.is_null()
        unseen = np.flatnonzero(new.to_numpy(zero_copy_only=False))
        if len(self.known) + len(unseen) > CACHED_WORDS:
            seen = np.flatnonzero(places >= 0)
            self.known = self.known.only(places[seen])
            places[seen] = np.arange(len(seen))
        words = words.filter(new)
        simple = pc.ascii_is_alpha(words) if self.model_only else pa.array(np.zeros(len(words), bool))
        letters = pc.and_not(pc.utf8_is_alpha(words), simple)
        for kind, tokenizer, joined in ((simple, self.model_only, JOINED_WORDS), (letters, self.tokenizer, JOINED_WORDS),
                                        (pc.invert(pc.or_(simple, letters)), self.tokenizer, 0)):
            here = np.flatnonzero(kind.to_numpy(zero_copy_only=False))
            if len(here):
                places[unseen[here]] = len(self.known) + np.arange(len(here))
                some = words.filter(kind)
                self.known.add(some, *self._learn(tokenizer, some, joined))
        return places

    def _learn(self, tokenizer, words: pa.Array, joined: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of new words, and their number for each. Words of letters
        are encoded many at once, which takes less time, except in groups with
        words that the tokenizer splits."""
        ids, sizes = [], []
        for first in range(0, len(words), joined or 1000):
            group = words[first:first + (joined or 1000)].to_pylist()
            if joined:
                found = tokenizer.encode_batch([" ".join(group)], add_special_tokens=False)[0]
                word_of = found.word_ids
                size = [] if None in word_of else np.bincount(np.array(word_of, np.int64))
                if len(size) == len(group):
                    ids.append(np.array(found.ids, np.uint16))
                    sizes.append(size)
                    continue
            each = [np.array(f.ids, np.uint16) for f in self.tokenizer.encode_batch_fast(group, add_special_tokens=False)]
            ids += each
            sizes.append(np.fromiter(map(len, each), np.int64, len(each)))
        return np.concatenate(ids), np.concatenate(sizes)


_WORKER: dict[int, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """The worker's tokenizer, kept between tasks with the words it knows."""
    key = zlib.crc32(definition.encode())
    if key not in _WORKER:
        _WORKER.clear()
        _WORKER[key] = WordTokenizer(definition)
    return _WORKER[key]


def _segment(docs: list[tuple[int | None, int]], ids: np.ndarray) -> bytes:
    words, counts, learned = token_coder.encode(ids)
    parts = [zlib.compress(json.dumps(docs).encode()), zlib.compress(learned.astype("<u4").tobytes()), counts.astype("<u4").tobytes(), token_coder.checksums(ids).tobytes(), words.tobytes()]
    return np.array([len(ids), *map(len, parts)], "<u8").tobytes() + b"".join(parts)


def _read_segment(data: bytes) -> tuple[list[tuple[int | None, int]], np.ndarray]:
    total, *sizes = np.frombuffer(data, "<u8", 6)
    ends = 48 + np.cumsum([0, *sizes]).astype(int)
    docs, learned, counts, sums, words = (data[a:b] for a, b in zip(ends, ends[1:]))
    ids = token_coder.decode(np.frombuffer(words, "<u2"), np.frombuffer(counts, "<u4"), np.frombuffer(zlib.decompress(learned), "<u4"),
                             int(total), np.frombuffer(sums, "<u4"))
    return [tuple(d) for d in json.loads(zlib.decompress(docs))], ids


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, text: str = "text",
                      id_col: str = "doc_id") -> DataFrame:
    """Encodes every whole text, appends ``end_id`` and writes the ids in the
    order of ``id_col``, one file for each task. Returns one row for each
    segment, with ``start``, the number of ids before it in all files.

    NULL texts are empty. Rows without an id come first, rows that repeat one
    stay together in any order, and other columns are not kept.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    folder = shared_folder(spark, "tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, uri, offset, written = None, "", 0, []
        held: list[np.ndarray] = []
        listed: list[tuple[int | None, int]] = []
        size = 0

        def flush() -> None:
            nonlocal out, uri, offset, held, listed, size
            if out is None:
                uri, system, path = new_file(folder, ".ids")
                out = system.open_output_stream(path, compression=None)
            data = _segment(listed, np.concatenate(held))
            out.write(data)
            written.append((listed[0][0], uri, len(written), offset, len(data), size))
            offset, held, listed, size = offset + len(data), [], [], 0

        for batch in batches:
            bytes_upto = np.cumsum(pc.binary_length(batch.column(1)).to_numpy())
            first = 0
            while first < batch.num_rows:
                done = bytes_upto[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(bytes_upto, done + SLICE_BYTES, "right")))
                ids, lengths = _tokenizer(definition.value).encode(batch.column(1)[first:last])
                ends = np.cumsum(lengths)
                for doc, begin, end in zip(batch.column(0)[first:last].to_pylist(), ends - lengths, ends):
                    held += [ids[begin:end], np.array([end_id], np.uint16)]
                    listed.append((doc, int(end - begin) + 1))
                    size += int(end - begin) + 1
                    if size >= SEGMENT_IDS:
                        flush()
                first = last
        if listed:
            flush()
        if out is not None:
            out.close()
        columns = list(zip(*written)) or [()] * 6
        kinds = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         ["first", "file", "segment", "offset", "length", "n_ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "doc").sortWithinPartitions("doc")
    segments = materialize(ordered.mapInArrow(run, FILE_SCHEMA), "segments")
    # One row for each segment of millions of ids.
    before = Window.orderBy(F.asc_nulls_first("first"), "file", "segment").rowsBetween(Window.unboundedPreceding, -1)
    return segments.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(segments: DataFrame, packed: bool = False) -> DataFrame:
    """``(doc, start, ids)`` for every document of the given segments, decoded
    from the files. A block that does not match its checksum stops the job.

    ``packed`` gives a document's ids as little-endian 32-bit integers in one
    binary value, which takes less time and memory than an array."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = RangeReader()
        for batch in batches:
            for uri, offset, length, start in zip(*(c.to_pylist() for c in batch.columns)):
                docs, ids = _read_segment(read(uri, offset, length))
                ends = np.cumsum([0, *(n for _, n in docs)])
                for first in range(0, len(docs), 1000):
                    cut = ends[first:first + 1001]
                    here, begins = ids[cut[0]:cut[-1]].astype("<i4"), (cut - cut[0]).astype(np.int32)
                    if packed:
                        column = pa.Array.from_buffers(pa.binary(), len(cut) - 1, [None, pa.py_buffer(4 * begins), pa.py_buffer(here)])
                    else:
                        column = pa.ListArray.from_arrays(pa.array(begins), pa.array(here))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([d for d, _ in docs[first:first + 1000]], pa.int64()), pa.array(start + cut[:-1], pa.int64()), column],
                        ["doc", "start", "ids"])
        read.close()

    parts = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return segments.select("file", "offset", "length", "start").repartition(parts).mapInArrow(
        run, f"doc long, start long, ids {'binary' if packed else 'array<int>'}")
