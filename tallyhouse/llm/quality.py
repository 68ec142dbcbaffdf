"""Document quality classifier: a calibrated two-layer network over pooled random-indexing word vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import pack, mix64, unpack
from tallyhouse.llm.documents import text_bytes
from tallyhouse.llm.fitting import bounded_sample
from tallyhouse.llm.network import Network, TrainingConfig
from tallyhouse.llm.random_indexing import WordSpace, WordVectors
from tallyhouse.llm.tasks import with_computed_columns


@dataclass(frozen=True)
class QualityClassifier:
    """Scores documents using only their text. Model size (about 9 MB by default) is independent of the corpus."""

    vectors: WordVectors
    network: Network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_labels: int = 100_000,
        space: WordSpace = WordSpace(),
        training: TrainingConfig = TrainingConfig(),
    ) -> QualityClassifier:
        """Fit word vectors on all ``docs``, then train the network on up to ``max_labels`` labelled documents.

        ``labels`` has columns ``doc_id`` and ``quality`` (1 for good, 0 for bad). Rows with a null in either are
        ignored, and multiple labels for an id are averaged. If an id has multiple texts, only one is used to train
        the network. With no labelled documents, every score is 0.5.
        """
        vectors = WordVectors.fit(docs, space)
        mean_labels = (
            labels.select("doc_id", "quality")
            .dropna()
            .groupBy("doc_id")
            .agg(F.avg("quality").alias("quality"))
        )
        matched_labels = mean_labels.join(
            docs.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        features, targets = _collect_examples(
            docs, bounded_sample(matched_labels, F.col("doc_id"), max_labels), vectors
        )
        return cls(vectors, Network.fit(features, targets, training))

    def with_scores(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the text is high quality. Null text is scored as empty text."""
        model = docs.sparkSession.sparkContext.broadcast(self)
        return with_computed_columns(
            docs,
            lambda text: {"score": model.value.score(text)},
            "score double",
            text=text_bytes(),
        )

    def score(self, texts: pa.BinaryArray) -> np.ndarray:
        return self.network.probabilities(self.vectors.pool(texts))


def _collect_examples(
    docs: DataFrame, sample: DataFrame, vectors: WordVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the features and label for each id in the bounded ``sample``, ordered deterministically by id hash."""
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)

    def extract_features(text: pa.BinaryArray) -> dict:
        features = broadcast_vectors.value.pool(text)
        return {
            "features": pack(
                features.ravel(), np.arange(len(text) + 1) * features.shape[1]
            )
        }

    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    pooled = with_computed_columns(
        labelled, extract_features, "features binary", text=text_bytes()
    )
    table = (
        pooled.groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
        .toArrow()
    )
    order = mix64(table["doc_id"].to_numpy().astype(np.uint64)).argsort()
    features = unpack(table["features"].combine_chunks(), np.float32)[0].reshape(
        -1, vectors.width
    )
    return features[order], table["quality"].to_numpy()[order]
