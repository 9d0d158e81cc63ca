"""Document quality scoring by multiple-instance learning on bags of passages with document-level labels."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm import attention
from wattledger.llm.attention import Activations, GatedAttention
from wattledger.llm.common.arrays import (
    map_slices,
    to_list_array,
    lengths_to_offsets,
    iter_slices,
)
from wattledger.llm.common.training import sample_labelled_documents
from wattledger.llm.common.workspace import Workspace
from wattledger.llm.passages import NUM_FEATURES, encode_passages

# Dropping a good document costs more than keeping a poor one, so the threshold is below 0.5.
MIN_QUALITY_SCORE = 0.3


@dataclass(frozen=True)
class QualityModel:
    """A gated attention network over passage features, centred on the training sample's mean (``centre``)."""

    centre: np.ndarray
    network: GatedAttention

    def score(self, text: Column) -> Column:
        """Return the probability of label 1, using all passages. Null and empty texts count as one empty passage."""

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            # Round so duplicates score the same: a matrix product's low-order bits depend on a row's batch position.
            return pa.array(
                np.concatenate(
                    [activations.probability for activations, _ in self._apply(texts)]
                ).round(10)
            )

        return quality_score(text)

    def passage_weights(self, text: Column) -> Column:
        """Return each passage's attention weight, in text order, to help explain the score."""

        @F.arrow_udf("array<double>")
        def passage_weights(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    to_list_array(activations.attention, offsets)
                    for activations, offsets in self._apply(texts)
                ]
            )

        return passage_weights(text)

    def _apply(self, texts: pa.Array) -> Iterator[tuple[Activations, np.ndarray]]:
        for features, offsets in map(encode_passages, iter_slices(texts)):
            yield self.network.forward(features - self.centre, offsets), offsets


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 6_000,
    max_bytes: int = 16 * 2**20,
    steps: int = 1_000,
) -> QualityModel:
    """Train on ``labels`` (``doc_id``, ``label``), sampling whole texts up to ``max_documents`` and ``max_bytes``.

    Executors encode the sampled passages, then the driver fits the small network in ``steps`` steps. The result does
    not depend on row order or partitioning. If there are no labels, every text scores 0.5.
    """

    def encode_bags(batch: pa.RecordBatch) -> dict:
        features, offsets = encode_passages(batch["text"])
        bags = [
            bag.tobytes()
            for bag in np.split(features.astype(np.float16), offsets[1:-1])
        ]
        return {"draw": batch["draw"], "label": batch["label"], "bag": bags}

    with Workspace(documents.sparkSession) as workspace:
        sample = sample_labelled_documents(
            documents, labels, workspace, max_documents, max_bytes
        )
        rows = sorted(
            map_slices(
                sample, encode_bags, "draw bigint, label int, bag binary"
            ).collect()
        )
    features = np.frombuffer(
        bytearray().join(row.bag for row in rows), np.float16
    ).reshape(-1, NUM_FEATURES)
    offsets = lengths_to_offsets(
        [len(row.bag) // (NUM_FEATURES * features.itemsize) for row in rows]
    )
    feature_mean = features.sum(axis=0, dtype=np.float64) / max(len(features), 1)
    features -= feature_mean
    return QualityModel(
        feature_mean,
        attention.fit(features, offsets, np.array([row.label for row in rows]), steps),
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the documents that score at least ``min_score``, preserving all columns."""
    return documents.filter(model.score(documents["text"]) >= min_score)
