"""Size-limited training samples and the optimiser shared by the text classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length

from calibrant.functions.randomness import shuffle_key
from calibrant.llm.batches import sanitize_text
from calibrant.llm.frames import bottom_k_sample
from calibrant.session import materialize_columns


@dataclass(frozen=True)
class TrainingSample:
    """Full texts with binary labels, and sample weights that restore the class distribution of all labelled rows."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    @property
    def has_both_labels(self) -> bool:
        """Whether the sample contains both positive and negative examples."""
        return 0 < self.labels.sum() < len(self.labels)

    @property
    def log_odds(self) -> float:
        """The smoothed log odds of label 1; 0 for an empty sample."""
        positive_weight = self.weights @ self.labels
        return float(
            np.log(
                (positive_weight + 0.5) / (self.weights.sum() - positive_weight + 0.5)
            )
        )


def draw_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int,
    max_bytes: int,
    seed: int,
    key: str,
    text: str,
) -> TrainingSample:
    """Draw a stratified sample of at most ``max_rows`` labelled documents and ``max_bytes`` of text.

    Each label gets half of both limits. Sampling depends only on the keys and seed. Rows with a null key or a
    label other than 0 or 1 are dropped, and keys are deduplicated per label.
    """
    labelled = materialize_columns(
        labels.filter(col(label).cast("double").isin(0, 1))
        .select(col(key).alias("key"), col(label).cast("int").alias("label"))
        .join(docs.select(col(key).alias("key")), "key", "left_semi")
        .distinct()
        .withColumn("ticket", shuffle_key("key", seed, "fit sample"))
    )
    totals = dict(labelled.groupBy("label").count().collect())
    negatives, positives = (
        bottom_k_sample(
            labelled.filter(col("label") == value), totals.get(value, 0), max_rows // 2
        )
        for value in (0, 1)
    )
    sampled = materialize_columns(
        docs.select(col(key).alias("key"), col(text).alias("text"))
        .join(broadcast(negatives.union(positives)), "key")
        .groupBy("label", "ticket")
        .agg(sanitize_text(F.min("text")).alias("text"))
    )
    cumulative_bytes = F.sum(octet_length("text")).over(
        Window.partitionBy("label").orderBy("ticket")
    )
    within_budget = (
        sampled.filter(octet_length("text") <= max_bytes // 2)
        .select("label", "ticket", (cumulative_bytes <= max_bytes // 2).alias("fits"))
        .filter("fits")
    )
    table = sampled.join(
        broadcast(within_budget), ["label", "ticket"], "left_semi"
    ).toArrow()
    table = table.sort_by([("ticket", "ascending"), ("label", "ascending")])
    sample_labels = table["label"].to_numpy()
    class_priors = np.array([totals.get(0, 0), totals.get(1, 0)]) / max(
        sum(totals.values()), 1
    )
    class_weights = (
        class_priors
        * len(sample_labels)
        / np.maximum(np.bincount(sample_labels, minlength=2), 1)
    )
    return TrainingSample(
        table["text"].combine_chunks(), sample_labels, class_weights[sample_labels]
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam (Kingma and Ba, 2015) with decoupled weight decay, updating named arrays in place."""

    def __init__(self, weights: dict[str, np.ndarray], decay: float = 0.0):
        self._weights = weights
        self._decay = decay
        self._steps = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: dict[str, np.ndarray], learning_rate: float) -> None:
        """Apply one optimisation step using the given gradients."""
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            mean = self._means[name] / (1 - 0.9**self._steps)
            scale = np.sqrt(self._squares[name] / (1 - 0.99**self._steps)) + 1e-8
            self._weights[name] -= learning_rate * (
                mean / scale + self._decay * self._weights[name]
            )
