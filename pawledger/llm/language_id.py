"""Language identification with calibrated rejection.

The language of a text is the likeliest label of a subword classifier trained
on labelled documents. Confidence is calibrated by temperature scaling on
labelled texts kept out of the training, so that of the texts scored 0.8 about
80% are right. A text is rejected if it has no letters, or if its language is
more likely wrong than right.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from pawledger.llm.subwords import SubwordModel, labelled_features, softmax, text_logits, train, with_scores

UNDETERMINED = "und"
# Labelled texts of each language that are read for training and calibration.
PER_LANGUAGE = 400
LEAST_CONFIDENCE = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with the temperature that calibrates its confidence."""

    subwords: SubwordModel
    temperature: float

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        chance = softmax(self.subwords.logits(texts) / self.temperature)
        best = chance.argmax(axis=1)
        return [self.subwords.labels[b] for b in best], chance[np.arange(len(best)), best]


def best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which ``labels`` are likeliest."""
    choices = np.geomspace(0.05, 20, 61)
    loss = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def has_letters(text: Column) -> Column:
    """True for texts with a letter of any script; false for NULL."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def fit_language_model(docs: DataFrame, lang: str = "lang", text: str = "text", id_col: str = "doc_id",
                       per_language: int = PER_LANGUAGE, seed: int = 0) -> LanguageModel | None:
    """Learns from at most ``per_language`` texts of each language in ``lang``
    (rows without one are skipped); every fifth of them calibrates. None if no
    row has both a text and a language."""
    rows, buckets, counts, labels, names = labelled_features(
        docs, docs.select(id_col, F.col(lang).alias("label")), text, id_col, per_language, seed)
    if not len(labels):
        return None
    # Texts come ordered by label, so the fifth holds every language in proportion.
    held = np.arange(len(labels)) % 5 == 4
    place = np.cumsum(~held) - 1
    use = ~held[rows]
    model = train(place[rows[use]], buckets[use], counts[use], labels[~held], names, seed=seed)
    if len(names) < 2 or not held.any():
        return LanguageModel(model, 1.0)
    logits = text_logits(model.table, rows, buckets, counts, len(labels)) + model.bias
    return LanguageModel(model, best_temperature(logits[held], labels[held]))


def identify_language(docs: DataFrame, model: LanguageModel | None, text: str = "text", name: str = "language") -> DataFrame:
    """``docs`` with ``name``: ``lang`` (``und`` for NULL texts and texts
    without letters), ``score`` (0 for those) and ``accepted``. Any column of
    that name is replaced. Whole texts are read; an empty table stays empty,
    and without a model nothing is recognised."""
    letters = has_letters(F.col(text))
    lang, confidence = F.col(f"{name}.lang"), F.col(f"{name}.score")
    if model is None:
        guess = docs.withColumn(name, F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")))
    else:
        bound = docs.sparkSession.sparkContext.broadcast(model)

        def score(texts: list[bytes]) -> pa.Array:
            langs, confidence = bound.value.predict(texts)
            return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(confidence, pa.float64())],
                                              ["lang", "score"])

        kind = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])
        guess = with_scores(docs, text, name, kind, score)
    known = letters & (lang != UNDETERMINED)
    return guess.withColumn(name, F.struct(
        F.when(known, lang).otherwise(UNDETERMINED).alias("lang"), F.when(known, confidence).otherwise(0.0).alias("score"),
        (known & (confidence >= LEAST_CONFIDENCE)).alias("accepted")))
