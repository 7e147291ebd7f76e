"""Quality classifier: multiple-instance learning with gated attention (Ilse et al., 2018).

A document is a bag of passages, and only the bag has a label. Each passage is encoded and weighted by gated
attention, and the weighted sum of the encodings is scored. The model can therefore learn that a single bad
passage makes a long document low quality. Scoring is one pass over the texts without a shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from calibrant.functions.numeric import ColumnOrName
from calibrant.llm.batches import (
    MEGABYTE,
    TokenizedTexts,
    flatten_strings,
    hash_strings,
    list_array,
    map_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    mix64,
    iter_slices,
)
from calibrant.llm.training import Adam, TrainingSample, draw_sample, sigmoid

PASSAGE_WORDS = 64
WORD_BUCKETS = 256
ENCODING_SIZE = 32
ATTENTION_SIZE = 16
BATCH_SIZE = 64
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.1

_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.punctuation.encode(),
    range(128, 256),
)


class PassageBags(NamedTuple):
    """A feature matrix with one row per passage, and the offsets that delimit documents. No bag is empty."""

    features: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> PassageBags:
        """Return the bags at the given indices."""
        offsets = lengths_to_offsets(np.diff(self.offsets)[indices])
        shifts = (self.offsets[indices] - offsets[:-1])[offsets_to_segment_ids(offsets)]
        return PassageBags(self.features[np.arange(offsets[-1]) + shifts], offsets)


class Activations(NamedTuple):
    """The intermediate activations and output scores of a forward pass."""

    encodings: np.ndarray
    relevance: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted network, with the centre and scale used to standardise its input features."""

    weights: dict[str, np.ndarray]
    centre: np.ndarray
    scale: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_fit_rows: int = 6000,
        max_fit_bytes: int = 24 * MEGABYTE,
        steps: int = 800,
        seed: int = 0,
        key: str = "doc_id",
        text: str = "text",
    ) -> QualityClassifier:
        """Train on at most ``max_fit_rows`` labelled documents with at most ``max_fit_bytes`` of text.

        Features come only from the text. Rows with a null key or label are ignored, and duplicate rows count once.
        Unless both classes are present, all texts get the same score: the smoothed fraction of label 1, which is
        0.5 when there are no labels.
        """
        sample = draw_sample(
            docs, labels, label, max_fit_rows, max_fit_bytes, seed, key, text
        )
        return cls.fit_sample(sample, steps, seed)

    @classmethod
    def fit_sample(
        cls, sample: TrainingSample, steps: int, seed: int
    ) -> QualityClassifier:
        """Train on a sample by minimising the weighted log loss."""
        rng = np.random.default_rng(seed)
        n_features = featurize_passages(pa.array([""])).features.shape[1]
        weights = initial_weights(n_features, sample.log_odds, rng)
        centre = np.zeros(n_features, np.float32)
        scale = np.ones(n_features, np.float32)
        if not sample.has_both_labels:
            return cls(weights, centre, scale)

        bags = _featurize_in_slices(sample.texts)
        # Leave word frequencies unscaled, so the network relies on individual words only when style is uninformative.
        style_features = bags.features[:, WORD_BUCKETS:]
        centre[WORD_BUCKETS:], scale[WORD_BUCKETS:] = (
            style_features.mean(axis=0),
            style_features.std(axis=0) + 0.05,
        )
        style_features[:] = (style_features - centre[WORD_BUCKETS:]) / scale[
            WORD_BUCKETS:
        ]

        optimiser = Adam(weights, WEIGHT_DECAY)
        for step in range(steps):
            indices = rng.integers(len(sample.labels), size=BATCH_SIZE)
            grads = gradients(
                weights,
                bags.take(indices),
                sample.labels[indices],
                sample.weights[indices] / BATCH_SIZE,
            )
            optimiser.step(grads, LEARNING_RATE * (1 - step / steps))
        return cls(weights, centre, scale)

    def assess(self, text: ColumnOrName = "text") -> Column:
        """Return a struct column of ``score`` (the probability of label 1) and ``attention`` (per-passage weights).

        Texts are never truncated. Null or empty text is treated as one passage with no words. Identical texts
        get identical scores, empty input gives empty output, and no other column is read.
        """
        return map_texts(
            text, self.assess_texts, "score double, attention array<double>"
        )

    def assess_texts(self, texts: pa.Array) -> pa.Array:
        """Compute the :meth:`assess` result for one slice of texts."""
        features, offsets = featurize_passages(texts)
        result = forward(
            self.weights,
            PassageBags(
                ((features - self.centre) / self.scale).astype(np.float64), offsets
            ),
        )
        # Floating-point error in a matrix product depends on the other rows. Round to keep scores batch-independent.
        scores = pa.array(result.scores.round(10))
        return pa.StructArray.from_arrays(
            [scores, list_array(result.attention, offsets)], ["score", "attention"]
        )


def featurize_passages(texts: pa.Array) -> PassageBags:
    """Split each text evenly into passages of at most ``PASSAGE_WORDS`` words and compute word and style features."""
    words = TokenizedTexts.of(texts)
    n_words = np.diff(words.offsets)
    n_passages = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    offsets = lengths_to_offsets(n_passages)
    doc_ids = offsets_to_segment_ids(offsets)
    starts = (
        words.offsets[doc_ids]
        + (np.arange(len(doc_ids)) - offsets[doc_ids])
        * n_words[doc_ids]
        // n_passages[doc_ids]
    )
    bounds = np.append(starts, len(words.codes))
    passage_ids = offsets_to_segment_ids(bounds)
    sizes = np.diff(bounds)[:, None]

    hashes = hash_strings(
        pc.ascii_trim(pc.ascii_lower(words.distinct), string.punctuation)
    )[words.codes]
    prev_word_pos = _previous_occurrences(hashes)
    prev_trigram_pos = _previous_occurrences(
        mix64(mix64(np.roll(hashes, 2)) + np.roll(hashes, 1)) + hashes
    )
    repeat_masks = [
        (prev_word_pos == np.arange(len(hashes)) - 1)
        & (prev_word_pos >= starts[passage_ids]),
        prev_word_pos >= starts[passage_ids],
        prev_trigram_pos >= words.offsets[doc_ids][passage_ids] + 2,
    ]
    flat_indices = passage_ids * WORD_BUCKETS + (hashes % WORD_BUCKETS).astype(np.int64)
    counts = [
        np.bincount(flat_indices, minlength=len(doc_ids) * WORD_BUCKETS).reshape(
            -1, WORD_BUCKETS
        ),
        *[
            segment_sums(feature[words.codes], bounds, np.float64)
            for feature in _word_features(words.distinct)
        ],
        *[segment_sums(mask, bounds, np.int64) for mask in repeat_masks],
    ]
    frequencies = np.column_stack(counts) / np.maximum(sizes, 1)
    return PassageBags(
        np.hstack([np.sqrt(frequencies), np.log1p(sizes)], dtype=np.float32), offsets
    )


def _featurize_in_slices(texts: pa.Array) -> PassageBags:
    parts = [featurize_passages(part) for part in iter_slices(texts, MEGABYTE)]
    sizes = np.concatenate([np.diff(part.offsets) for part in parts])
    return PassageBags(
        np.concatenate([part.features for part in parts]), lengths_to_offsets(sizes)
    )


def _word_features(words: pa.Array) -> list[np.ndarray]:
    content, offsets = flatten_strings(words)
    lengths = np.diff(offsets)
    last_bytes = content[offsets[1:] - 1]
    upper_ratio, digit_ratio, punct_ratio, non_ascii_ratio = (
        segment_sums(
            np.isin(np.arange(256), list(byte_class))[content], offsets, np.int64
        )
        / lengths
        for byte_class in _BYTE_CLASSES
    )
    ends_sentence = np.isin(last_bytes, list(b".?"))
    ends_clause = np.isin(last_bytes, list(b",;:"))
    length_features = [np.log(lengths), lengths <= 3, lengths > 20]
    return [
        upper_ratio,
        digit_ratio,
        punct_ratio,
        non_ascii_ratio,
        punct_ratio == 1,
        ends_sentence,
        ends_clause,
        *length_features,
    ]


def _previous_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Return the position of each hash's previous occurrence, or -1 if there is none."""
    position_bits = 28
    packed = np.sort(hashes << position_bits | np.arange(len(hashes), dtype=np.uint64))
    values = packed >> position_bits
    positions = (packed & (2**position_bits - 1)).astype(np.int64)
    previous = np.full(len(hashes), -1)
    previous[positions[1:]] = np.where(values[1:] == values[:-1], positions[:-1], -1)
    return previous


def initial_weights(
    n_features: int, log_odds: float, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    """Initialise random hidden weights and zero output weights, so every bag starts with the same log odds."""
    weights = {
        "encode": rng.normal(0, 0.1, (n_features, ENCODING_SIZE)),
        "encode_bias": np.zeros(ENCODING_SIZE),
        "relevance": rng.normal(0, 0.2, (ENCODING_SIZE, ATTENTION_SIZE)),
        "gate": rng.normal(0, 0.2, (ENCODING_SIZE, ATTENTION_SIZE)),
        "attend": rng.normal(0, 0.2, ATTENTION_SIZE),
        "score": np.zeros(ENCODING_SIZE),
        "score_bias": np.array([log_odds]),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(weights: dict[str, np.ndarray], bags: PassageBags) -> Activations:
    """Encode the passages, apply attention pooling within each bag, and score the bags."""
    bag_ids = offsets_to_segment_ids(bags.offsets)
    encodings = np.tanh(bags.features @ weights["encode"] + weights["encode_bias"])
    relevance = np.tanh(encodings @ weights["relevance"])
    gate = sigmoid(encodings @ weights["gate"])
    energy = (relevance * gate) @ weights["attend"]
    attention = np.exp(energy - np.maximum.reduceat(energy, bags.offsets[:-1])[bag_ids])
    attention /= segment_sums(attention, bags.offsets)[bag_ids]
    pooled = segment_sums(attention[:, None] * encodings, bags.offsets)
    scores = sigmoid(pooled @ weights["score"] + weights["score_bias"])
    return Activations(encodings, relevance, gate, attention, pooled, scores)


def gradients(
    weights: dict[str, np.ndarray],
    bags: PassageBags,
    labels: np.ndarray,
    bag_weights: np.ndarray,
) -> dict[str, np.ndarray]:
    """Compute the gradients of the weighted log loss by backpropagation."""
    bag_ids = offsets_to_segment_ids(bags.offsets)
    encodings, relevance, gate, attention, pooled, scores = forward(weights, bags)
    d_logit = ((scores - labels) * bag_weights).astype(scores.dtype)
    d_energy = (
        attention
        * d_logit[bag_ids]
        * ((encodings - pooled[bag_ids]) @ weights["score"])
    )
    d_gated = np.outer(d_energy, weights["attend"])
    d_relevance = d_gated * gate * (1 - relevance**2)
    d_gate = d_gated * relevance * gate * (1 - gate)
    d_encodings = np.outer(attention * d_logit[bag_ids], weights["score"])
    d_encodings += d_relevance @ weights["relevance"].T + d_gate @ weights["gate"].T
    d_input = d_encodings * (1 - encodings**2)
    return {
        "encode": bags.features.T @ d_input,
        "encode_bias": d_input.sum(axis=0),
        "relevance": encodings.T @ d_relevance,
        "gate": encodings.T @ d_gate,
        "attend": d_energy @ (relevance * gate),
        "score": d_logit @ pooled,
        "score_bias": d_logit.sum(keepdims=True),
    }
