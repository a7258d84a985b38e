"""Bounded sampling of labelled texts for classifier training."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithbook.llm.corpus import empty_if_null
from kithbook.operators.joins import union_all
from kithbook.operators.latest import first_per_key
from kithbook.sources.workspace import ScratchSpace

MAX_ROWS_PER_LABEL = 5_000
MAX_BYTES_PER_LABEL = 2**24


class TrainingExamples(NamedTuple):
    """Untruncated texts, their binary labels, and the positive rate across all labelled ids."""

    texts: pa.Array
    labels: np.ndarray
    base_rate: float

    def prior_shift(self) -> float:
        """Return the offset to add to logits to correct for oversampling of the minority class."""
        return _logit(self.base_rate) - _logit(
            _smoothed_rate(self.labels.sum(), len(self.labels))
        )


def is_held_out(doc_id: Column | str = "doc_id") -> Column:
    """Check whether a document is in the 20% held-out test split. Null ids are never held out."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return (F.crc32(doc_id.cast("string")) % 5).eqNullSafe(0)


def sample_examples(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int = MAX_ROWS_PER_LABEL,
    max_bytes: int = MAX_BYTES_PER_LABEL,
) -> TrainingExamples:
    """Sample up to ``max_rows`` texts and ``max_bytes`` per label, selected by id hash.

    Held-out ids, null ids, null labels and ids with conflicting labels are excluded. Rows are
    deduplicated by id, and null text is treated as empty.
    """
    consistent_labels = (
        labels.filter(
            ~is_held_out() & F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1)
        )
        .groupBy("doc_id")
        .agg(F.min(label_col).alias("label"), F.max(label_col).alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .select("doc_id", F.col("label").cast("int"), F.xxhash64("doc_id").alias("lot"))
    )
    label_counts = dict(consistent_labels.groupBy("label").count().collect())
    sampled_labels = union_all(
        consistent_labels.filter(F.col("label") == value).orderBy("lot").limit(max_rows)
        for value in (0, 1)
    )
    texts = documents.select("doc_id", empty_if_null("text").alias("text"))
    eligible_texts = texts.join(F.broadcast(sampled_labels), "doc_id").filter(
        F.octet_length("text") <= max_bytes
    )
    with ScratchSpace(documents.sparkSession) as scratch:
        candidates = scratch.materialize(
            first_per_key(eligible_texts, ["doc_id"], F.col("text"))
        )
        sample = _limit_to_byte_budget(candidates, max_bytes).toArrow().sort_by("lot")
    base_rate = _smoothed_rate(label_counts.get(1, 0), sum(label_counts.values()))
    return TrainingExamples(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), base_rate
    )


def _limit_to_byte_budget(candidates: DataFrame, max_bytes: int) -> DataFrame:
    """For each label, keep rows in id hash (``lot``) order while their texts fit ``max_bytes``."""
    sizes = candidates.select("lot", "label", F.octet_length("text")).collect()
    used_bytes, hash_cutoffs = [0, 0], [None, None]
    for id_hash, label, size in sorted(sizes):
        used_bytes[label] += size
        if used_bytes[label] <= max_bytes:
            hash_cutoffs[label] = id_hash
    return candidates.filter(F.col("lot") <= F.get(F.lit(hash_cutoffs), "label"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _smoothed_rate(positives: int, total: int) -> float:
    return (positives + 0.5) / (total + 1)


def _logit(rate: float) -> float:
    return float(np.log(rate / (1 - rate)))
