"""Score document quality as the fraction of text in good lines.

A conditional random field (CRF) labels each line good or bad from its own and adjacent features.
A document's score is the length-weighted mean of its lines' marginal probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from playmart.llm.crf import LinearChainCRF
from playmart.llm.documents import doc_id, sanitized_text
from playmart.llm.line_features import Lines, with_neighbour_features
from playmart.llm.ragged import as_binary, flatten, run_offsets, slices_by_bytes
from playmart.llm.tasks import Columns, arrow_function, map_batches

QUALITY_THRESHOLD = 0.7

_REGULARIZATION = 3.0


@dataclass(frozen=True)
class QualityModel:
    """Line-level quality model. If ``chain`` is None (no training data), every line is good."""

    chain: LinearChainCRF | None

    def _marginals(self, lines: Lines) -> np.ndarray:
        if self.chain is None:
            return np.ones(len(lines.sizes))
        return self.chain.marginals(
            with_neighbour_features(lines.features, lines.counts), lines.counts
        )

    def _scores(self, texts: pa.Array) -> np.ndarray:
        lines = Lines.of(texts)
        weighted_sums = np.bincount(
            lines.owners, lines.sizes * self._marginals(lines), len(texts)
        )
        return weighted_sums / np.maximum(
            np.bincount(lines.owners, lines.sizes, len(texts)), 1
        )

    def score(self) -> Column:
        """Score the ``text`` column from 0 to 1. Null, empty or blank text scores 0."""

        def score(texts: pa.Array) -> pa.Array:
            scores = [self._scores(texts[batch]) for batch in slices_by_bytes(texts)]
            return pa.chunked_array(scores, pa.float64()).combine_chunks()

        return arrow_function(score, "double")(sanitized_text())

    def label_lines(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, line_no, p_good, is_good)`` per non-blank line, numbered from 0."""

        def label_batch(batch: pa.RecordBatch) -> Columns:
            lines = Lines.of(batch["text"])
            doc_ids = batch["doc_id"].take(lines.owners)
            return {
                "doc_id": doc_ids,
                "line_no": lines.numbers,
                "p_good": self._marginals(lines),
            }

        texts = docs.select(doc_id(), sanitized_text())
        lines = map_batches(
            texts, label_batch, "doc_id bigint, line_no int, p_good double", "text"
        )
        return lines.withColumn("is_good", col("p_good") >= 0.5)


def _extract_training_lines(docs: pa.RecordBatch) -> Columns:
    lines = Lines.of(docs["text"])
    n_lines, n_features = lines.features.shape
    return {
        "draw": docs["draw"].take(lines.owners),
        "line_no": lines.numbers,
        "quality": docs["quality"].take(lines.owners),
        "features": as_binary(
            lines.features.astype("<f4").ravel(), np.arange(n_lines + 1) * n_features
        ),
    }


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_lines: int = 200_000,
) -> QualityModel:
    """Train on document-level ``labels`` of the form ``(doc_id, quality)``, where 1 means good.

    Only a sample's features are collected to the driver: up to ``max_documents`` labelled
    documents, sampled by id hash, and up to ``max_lines`` lines in total. Label rows containing a
    null are ignored, and a document with conflicting labels is treated as bad.

    Each line inherits its document's label. Documents are concatenated in pairs, since the model
    would otherwise never see a label transition and could not score mixed-quality text.
    """
    sampled_labels = (
        labels.select(doc_id(), col("quality").cast("int"))
        .filter(col("quality").isin(0, 1))
        .join(docs.select(doc_id()), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    labelled = docs.select(doc_id(), "text").join(broadcast(sampled_labels), "doc_id")
    labelled = labelled.select(
        xxhash64("doc_id", "text").alias("draw"), "quality", sanitized_text()
    )
    schema = "draw bigint, line_no int, quality int, features binary"
    lines = map_batches(labelled, _extract_training_lines, schema, "text")
    lines = lines.distinct().orderBy("draw", "line_no").limit(max_lines).toArrow()
    if not len(lines):
        return QualityModel(None)

    features, _ = flatten(lines["features"].combine_chunks(), np.dtype("<f4"))
    pair_lengths = np.diff(
        run_offsets(lines["draw"].to_numpy())[:-1:2], append=len(lines)
    )
    inputs = with_neighbour_features(features.reshape(len(lines), -1), pair_lengths)
    return QualityModel(
        LinearChainCRF.fit(
            inputs, lines["quality"].to_numpy(), pair_lengths, _REGULARIZATION
        )
    )


def classify(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return ``(doc_id, score, predicted)`` for every row, including null or duplicate ids."""
    scored = docs.select(doc_id(), model.score().alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with all columns unchanged."""
    return docs.filter(model.score() >= threshold)
