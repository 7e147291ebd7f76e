"""Toxicity classifier: averaged subword embeddings with a linear softmax layer (Joulin et al., 2017).

Each text is a bag of words and their character n-grams, hashed into an embedding table. The embeddings and
softmax layer are trained jointly. An unseen misspelling of an insult still shares most of its n-grams with
the spelling seen in training. Scoring is a single pass over the texts with no shuffle.

Averaging and the output layer are both linear, so the embeddings are first projected onto the difference
between the two logits. Each subword then needs only a scalar instead of a vector.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from calibrant.functions.numeric import ColumnOrName
from calibrant.llm.batches import (
    MEGABYTE,
    TokenizedTexts,
    byte_lengths,
    flatten_strings,
    hash_strings,
    map_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    chunk_by_size,
)
from calibrant.llm.training import Adam, TrainingSample, draw_sample, sigmoid

NGRAM_SIZES = range(3, 6)
BUCKET_BITS = 20
EMBEDDING_SIZE = 8
SLICE_BYTES = 2 * MEGABYTE
# Pad every bag with this many zero vectors, so a single unusual n-gram cannot dominate a short text's score.
BLANK_SUBWORDS = 200
EMBEDDING_RATE = 3.0
OUTPUT_RATE = 0.1
PSEUDO_COUNT = 2.0

_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class SubwordBags:
    """Normalised subword weights per text, factored into two sparse matrices: text-by-word and word-by-subword."""

    words: np.ndarray
    shares: np.ndarray
    text_offsets: np.ndarray
    buckets: np.ndarray
    word_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> SubwordBags:
        """Build subword bags from texts, lower-casing words and stripping surrounding punctuation.

        Each word is weighted by the square root of its count, so repeated words do not dominate.
        """
        tokens = TokenizedTexts.of(texts)
        cleaned = pc.ascii_trim(
            pc.utf8_lower(tokens.distinct), string.punctuation
        ).dictionary_encode()
        buckets, word_offsets = subword_buckets(cleaned.dictionary)
        pair_keys, counts = np.unique(
            offsets_to_segment_ids(tokens.offsets) << 32
            | cleaned.indices.to_numpy()[tokens.codes],
            return_counts=True,
        )
        text_ids = pair_keys >> 32
        word_ids = pair_keys.astype(np.int32)
        text_offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        weights = np.sqrt(counts)
        n_subwords = (
            segment_sums(weights * np.diff(word_offsets)[word_ids], text_offsets)
            + BLANK_SUBWORDS
        )
        return cls(
            word_ids,
            weights / n_subwords[text_ids],
            text_offsets,
            buckets,
            word_offsets,
        )

    def means(self, per_bucket: np.ndarray) -> np.ndarray:
        """Return the weighted mean of ``per_bucket`` over each text's subwords, or 0 if it has none."""
        per_word = segment_sums(per_bucket.take(self.buckets), self.word_offsets)
        return segment_sums(per_word.take(self.words) * self.shares, self.text_offsets)

    def spread(self, per_text: np.ndarray, per_bucket: np.ndarray) -> None:
        """Apply the transpose of :meth:`means`: scatter-add each text's value into its subword buckets, by weight."""
        self._add(
            np.repeat(per_text, np.diff(self.text_offsets)) * self.shares, per_bucket
        )

    def count(self, text_mask: np.ndarray, per_bucket: np.ndarray) -> None:
        """Add the subword counts of the selected texts to ``per_bucket``, counting each word once per text."""
        self._add(np.repeat(text_mask, np.diff(self.text_offsets)), per_bucket)

    def _add(self, per_text_word: np.ndarray, per_bucket: np.ndarray) -> None:
        per_word = np.bincount(
            self.words, per_text_word, len(self.word_offsets) - 1
        ).astype(per_bucket.dtype)
        np.add.at(
            per_bucket, self.buckets, np.repeat(per_word, np.diff(self.word_offsets))
        )


@dataclass(frozen=True)
class ToxicityClassifier:
    """Binary classifier with one embedding per subword bucket and a softmax over labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        max_fit_rows: int = 6000,
        max_fit_bytes: int = 24 * MEGABYTE,
        steps: int = 40,
        seed: int = 0,
        key: str = "doc_id",
        text: str = "text",
    ) -> ToxicityClassifier:
        """Train on at most ``max_fit_rows`` labelled documents with at most ``max_fit_bytes`` of text.

        Text is the only feature. Null keys and labels are ignored, and duplicate rows count once. Unless both
        labels occur, all texts get the same score: the smoothed prior of label 1, which is 0.5 with no labels.
        """
        sample = draw_sample(
            docs, labels, label, max_fit_rows, max_fit_bytes, seed, key, text
        )
        return cls.fit_sample(sample, steps, seed)

    @classmethod
    def fit_sample(
        cls, sample: TrainingSample, steps: int, seed: int
    ) -> ToxicityClassifier:
        """Minimise the weighted cross-entropy on a training sample using full-batch gradient steps."""
        embeddings = np.zeros((2**BUCKET_BITS, EMBEDDING_SIZE), np.float32)
        output = (
            np.random.default_rng(seed)
            .normal(0, 1, (EMBEDDING_SIZE, 2))
            .astype(np.float32)
        )
        model = cls(embeddings, output, np.array([0.0, sample.log_odds]))
        if not sample.has_both_labels:
            return model

        row_slices = chunk_by_size(byte_lengths(sample.texts), 2 * SLICE_BYTES)
        chunks = [(rows, SubwordBags.of(sample.texts[rows])) for rows in row_slices]
        bucket_rates = _bucket_learning_rates(chunks, sample.labels)
        trainable_buckets = np.flatnonzero(bucket_rates)
        bucket_rates = bucket_rates[trainable_buckets, None]
        vectors = embeddings[trainable_buckets]
        embedding_optim = Adam({"vectors": vectors})
        output_optim = Adam({"output": model.output, "bias": model.bias})
        for _ in range(steps):
            per_bucket, bias = model.log_odds()
            d_bucket, d_bias = np.zeros_like(per_bucket), 0.0
            for rows, bags in chunks:
                errors = (
                    sigmoid(bags.means(per_bucket) + bias) - sample.labels[rows]
                ) * sample.weights[rows]
                bags.spread(errors, d_bucket)
                d_bias += errors.sum()
            d_logits = np.outer(d_bucket[trainable_buckets], np.float32([-1, 1]))
            d_output = embeddings[trainable_buckets].T @ d_logits
            embedding_optim.step({"vectors": d_logits @ model.output.T}, EMBEDDING_RATE)
            output_optim.step(
                {"output": d_output, "bias": np.array([-d_bias, d_bias])}, OUTPUT_RATE
            )
            embeddings[trainable_buckets] = bucket_rates * vectors
        return model

    def log_odds(self) -> tuple[np.ndarray, float]:
        """Return the per-bucket and bias contributions to the log odds of label 1."""
        return self.embeddings @ (self.output[:, 1] - self.output[:, 0]), float(
            self.bias[1] - self.bias[0]
        )

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability of label 1, computed from the full text without truncation.

        Null or empty texts are scored from the bias alone. Identical texts get identical scores, an empty table
        stays empty, and no other column is read.
        """
        per_bucket, bias = self.log_odds()

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(sigmoid(SubwordBags.of(texts).means(per_bucket) + bias))

        return map_texts(text, score_batch, "double", SLICE_BYTES)


def subword_buckets(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each word and the character n-grams of ``<word>``, with per-word offsets."""
    delimited = pc.binary_join_element_wise("<", words.cast(pa.string()), ">", "")
    code_points = np.frombuffer(
        flatten_strings(delimited)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    offsets = lengths_to_offsets(pc.utf8_length(delimited).to_numpy())
    remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        len(code_points)
    )

    buckets = np.full((len(code_points), 1 + len(NGRAM_SIZES)), -1, np.int32)
    buckets[offsets[:-1], 0] = hash_strings(words) >> (64 - BUCKET_BITS)
    hashes = np.zeros(len(code_points), np.uint64)
    for size in range(1, NGRAM_SIZES.stop):
        hashes = (hashes + np.roll(code_points, 1 - size)) * _MULTIPLIER
        if size in NGRAM_SIZES:
            ngrams = (hashes >> (64 - BUCKET_BITS)).astype(np.int32)
            buckets[:, 1 + NGRAM_SIZES.index(size)] = np.where(
                remaining_chars >= size, ngrams, -1
            )
    counts = 1 + sum(np.maximum(np.diff(offsets) - size + 1, 0) for size in NGRAM_SIZES)
    return buckets[buckets >= 0], lengths_to_offsets(counts)


def _bucket_learning_rates(
    chunks: list[tuple[slice, SubwordBags]], labels: np.ndarray
) -> np.ndarray:
    """Compute each bucket's learning rate multiplier in [0, 1] from how much its frequency differs between labels.

    With a uniform rate, the many rare n-grams overfit the sample before the few informative ones are learnt.
    The measure is the absolute log-count ratio of Wang and Manning (2012), minus its standard error.
    """
    counts = np.zeros((2, 2**BUCKET_BITS), np.float32)
    for rows, bags in chunks:
        for label in (0, 1):
            bags.count(labels[rows] == label, counts[label])
    totals = counts.sum(axis=1, keepdims=True) + 1
    counts += PSEUDO_COUNT * totals / totals.mean()
    log_ratio = np.log(counts[1] / totals[1]) - np.log(counts[0] / totals[0])
    importance = (
        np.maximum(np.abs(log_ratio) - np.sqrt((1 / counts).sum(axis=0)), 0) ** 2
    )
    return importance / max(importance.max(), 1e-9)
