"""Toxicity scores from averaged subword embeddings.

Misspelt and inflected insults share most of their character n-grams with the
forms seen in training, so they score alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from pawledger.llm.subwords import SubwordModel, labelled_features, sharpened, softmax, train, with_scores

# Labelled texts of each class that are read for training.
PER_CLASS = 1000
# N-grams of fewer texts say little about others.
LEAST_TEXTS = 5


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, text: str = "text", id_col: str = "doc_id",
                       per_class: int = PER_CLASS, seed: int = 0) -> SubwordModel | None:
    """Learns from at most ``per_class`` texts whose ids have ``toxic`` 1 in
    ``labels`` and as many with 0; other rows are skipped. Every fifth of them is kept out of the
    training, to remove small weights and calibrate the score. None if there
    is no row of either class."""
    rows, buckets, counts, labels, names = labelled_features(
        docs, labels.where(F.col("toxic").isin(0, 1)).select(id_col, F.col("toxic").cast("int").alias("label")), text, id_col,
        per_class, seed)
    if len(names) < 2:
        return None
    # Texts come ordered by label, so the fifth holds both in proportion.
    held = np.arange(len(labels)) % 5 == 4
    kept, tried = np.cumsum(~held) - 1, np.cumsum(held) - 1
    own = ~held[rows]
    model = train(kept[rows[own]], buckets[own], counts[own], labels[~held], names, least_texts=LEAST_TEXTS, seed=seed)
    return sharpened(model, tried[rows[~own]], buckets[~own], counts[~own], labels[held]) if held.any() else model


def score_toxicity(docs: DataFrame, model: SubwordModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1), replacing any such column. Whole
    texts are read. NULL texts and those without letters get the score of a
    text about which nothing is known, and so does every text without a model."""
    if model is None:
        return docs.withColumn("toxicity", F.lit(0.5))
    bound = docs.sparkSession.sparkContext.broadcast(model)
    return with_scores(docs, text, "toxicity", DoubleType(), lambda texts: pa.array(
        softmax(bound.value.logits(texts))[:, 1], pa.float64()))
