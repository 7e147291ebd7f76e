"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998).

The probability of a character is the discounted ``mass`` of its n-gram, plus the context's backoff weight times
the next lower-order probability. Highest-order n-grams use raw counts, and all lower orders use continuation
counts (the number of distinct preceding characters). Counting and estimation run in Spark; a fitted model is two
sorted arrays of hashes, which tasks query by binary search.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, floor, length, log2

from calibrant.llm.batches import (
    MEGABYTE,
    flatten_strings,
    lengths_to_offsets,
    segment_sums,
    iter_slices,
)
from calibrant.session import materialize_columns

# Unigrams back off to a uniform distribution over this many characters, roughly the number of Unicode letters.
ALPHABET_SIZE = 2**17
COUNTING_SLICE_BYTES = 2 * MEGABYTE

_SPACE = ord(" ")
_MULTIPLIER = np.uint64(0xD1342543DE82EF95)
_SAVED_ENTRIES = pa.schema(
    {"table_no": pa.int32(), "hash": pa.int64(), "value": pa.float64()}
)


@dataclass(frozen=True)
class NGrams:
    """Dictionary-encoded n-grams, as rows of code points. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``.

    Each text is normalized to lowercase words of letters and marks, each followed by one space. It is left-padded
    with spaces to give the first word a context. A text without letters has no n-grams.
    """

    distinct: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> NGrams:
        """Extract one n-gram of length ``order`` for each character of the normalized texts."""
        padded = pc.binary_join_element_wise(
            " " * (order - 1), texts.cast(pa.string()), " ", ""
        )
        offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
        raw = np.frombuffer(
            str(flatten_strings(padded)[0], "utf-8").encode("utf-32-le"), np.int32
        ).astype(np.intp)
        normalized, is_letter = (
            table[raw]
            for table in _build_character_tables(np.flatnonzero(np.bincount(raw)))
        )

        is_target = normalized != _SPACE
        is_target[1:] |= normalized[:-1] != _SPACE
        is_target &= np.repeat(
            np.logical_or.reduceat(is_letter, offsets[:-1]), np.diff(offsets)
        )
        keep_mask = is_target.copy()
        keep_mask[offsets[:-1, None] + np.arange(order - 1)] = True
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(normalized[keep_mask], (0, 1)), order
        )[:-1]
        starts = np.flatnonzero(is_target[keep_mask][order - 1 :])

        codes, hashes = pd.factorize(_hash_ngrams(windows)[starts], size_hint=2**16)
        distinct_starts = np.empty(len(hashes), np.intp)
        distinct_starts[codes] = starts
        return cls(
            windows[distinct_starts],
            codes,
            lengths_to_offsets(segment_sums(is_target, offsets, np.int64)),
        )


def _build_character_tables(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for each code point's normalized form and whether it is a letter."""
    normalized = np.full(code_points[-1] + 1, _SPACE, np.uint32)
    is_letter = np.zeros(code_points[-1] + 1, bool)
    for code_point in code_points.tolist():
        if (category := unicodedata.category(chr(code_point))[0]) in "LM":
            normalized[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    return normalized, is_letter


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of code points. Left-padding an n-gram with zeros does not change its hash."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for characters in ngrams.T:
        hashes += characters
        hashes *= _MULTIPLIER
    return hashes


@dataclass(frozen=True)
class _SortedTable:
    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of_sums(cls, hashes: np.ndarray, values: np.ndarray) -> _SortedTable:
        # Append a max-value sentinel so that binary search always returns a valid index.
        distinct, inverse = np.unique(
            np.append(hashes, np.uint64(2**64 - 1)), return_inverse=True
        )
        return cls(distinct, np.bincount(inverse, np.append(values, 0)))

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or 0 if it is absent."""
        indices = np.searchsorted(self.hashes, hashes)
        return self.values[indices] * (self.hashes[indices] == hashes)


@dataclass(frozen=True)
class CharacterModels:
    """Per-model tables of discounted mass, by n-gram of any order (``masses``) and summed by context (``spent``)."""

    order: int
    masses: list[_SortedTable]
    spent: list[_SortedTable]

    @classmethod
    def fit(
        cls, texts: DataFrame, n_models: int, order: int, max_ngrams: int
    ) -> CharacterModels:
        """Fit one model per zero-based ``model`` ID, using every character of its ``text`` rows.

        If the total number of n-grams exceeds ``max_ngrams``, those with the lowest relative frequency in their model
        are pruned. Their mass is redistributed to lower orders, so probabilities still sum to 1.
        """
        table = _prune_ngrams(
            _estimate_ngram_masses(_counts(texts, order), order), max_ngrams
        ).toArrow()
        model_ids = table["model"].to_numpy()
        masses = table["mass"].to_numpy()
        padded = flatten_strings(
            pc.utf8_lpad(table["gram"].combine_chunks(), order, "\0")
        )[0]
        ngrams = np.frombuffer(
            str(padded, "utf-8").encode("utf-32-le"), np.uint32
        ).reshape(-1, order)
        # Sum in hash order so that the results do not depend on row order.
        hashes = _hash_ngrams(ngrams)
        sort_order = np.lexsort((hashes, model_ids))
        groups = np.split(
            sort_order,
            np.searchsorted(model_ids[sort_order], np.arange(1, n_models + 1)),
        )[:n_models]
        keys = hashes, _hash_ngrams(ngrams[:, :-1])
        return cls(
            order,
            *(
                [_SortedTable.of_sums(key[rows], masses[rows]) for rows in groups]
                for key in keys
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the entries of all lookup tables to a new Parquet directory."""
        batches = [
            pa.record_batch(
                [
                    np.full(len(table.hashes), i),
                    table.hashes.view(np.int64),
                    table.values,
                ],
                _SAVED_ENTRIES,
            )
            for i, table in enumerate([*self.masses, *self.spent])
        ]
        spark.createDataFrame(
            pa.Table.from_batches(batches, _SAVED_ENTRIES)
        ).write.parquet(path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, n_models: int, order: int
    ) -> CharacterModels:
        """Load models written by :meth:`save`. Their size is bounded by the ``max_ngrams`` used to fit them."""
        entries = spark.read.parquet(path).toArrow()
        table_ids, hashes, values = (
            entries[name].to_numpy() for name in _SAVED_ENTRIES.names
        )
        hashes = hashes.view(np.uint64)
        sort_order = np.lexsort((hashes, table_ids))
        groups = np.split(
            sort_order,
            np.searchsorted(table_ids[sort_order], np.arange(1, 2 * n_models + 1)),
        )[:-1]
        tables = [_SortedTable(hashes[rows], values[rows]) for rows in groups]
        return cls(order, tables[:n_models], tables[n_models:])

    def probabilities(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each model, the probability of each n-gram's last character given its context."""
        keys = [
            [
                np.unique(_hash_ngrams(part), return_inverse=True)
                for part in (ngrams[:, start:], ngrams[:, start:-1])
            ]
            for start in reversed(range(self.order))
        ]
        for masses, context_masses in zip(self.masses, self.spent):
            prob = 1 / ALPHABET_SIZE
            for (suffixes, suffix_codes), (contexts, context_codes) in keys:
                prob = (
                    masses.get(suffixes)[suffix_codes]
                    + (1 - context_masses.get(contexts))[context_codes] * prob
                )
            yield prob

    def cross_entropies(self, ngrams: NGrams) -> np.ndarray:
        """Return cross-entropies in bits per character, with shape (texts, models). Texts without n-grams get 0."""
        lengths = np.maximum(np.diff(ngrams.offsets), 1)
        entropies = np.empty((len(lengths), len(self.masses)))
        for model_id, prob in enumerate(self.probabilities(ngrams.distinct)):
            entropies[:, model_id] = (
                segment_sums(-np.log2(prob)[ngrams.codes], ngrams.offsets) / lengths
            )
        return entropies


def _counts(texts: DataFrame, order: int) -> DataFrame:
    """Count the highest-order n-grams by ``model`` and ``gram``, and materialize the result."""

    def count_slice(text_slice: pa.Array) -> pa.Table:
        ngrams = NGrams.of(text_slice, order)
        return pa.table(
            {
                "gram": ngrams.distinct.view(f"U{order}").ravel(),
                "count": np.bincount(ngrams.codes),
            }
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for model_id in pc.unique(batch["model"]):
                model_texts = batch["text"].filter(pc.equal(batch["model"], model_id))
                slice_counts = pa.concat_tables(
                    map(count_slice, iter_slices(model_texts, COUNTING_SLICE_BYTES))
                )
                sums = slice_counts.group_by("gram", use_threads=False).aggregate(
                    [("count", "sum")]
                )
                yield from sums.add_column(
                    0, "model", pa.repeat(model_id, len(sums))
                ).to_batches()

    batch_counts = texts.select("model", "text").mapInArrow(
        count_partition, "model int, gram string, count_sum long"
    )
    return materialize_columns(
        batch_counts.groupBy("model", "gram").agg(F.sum("count_sum").alias("count"))
    )


def _estimate_ngram_masses(counts: DataFrame, order: int) -> DataFrame:
    """Estimate the discounted ``mass`` and relative frequency (``share``) of n-grams for every model and order."""
    suffixes = counts.selectExpr(
        "model",
        f"explode(transform(sequence(2, {order}), n -> right(gram, n))) AS gram",
    )
    continuations = (
        suffixes.distinct().groupBy("model", expr("substr(gram, 2) AS gram")).count()
    )
    ngrams = materialize_columns(
        counts.union(continuations).withColumn("size", length("gram"))
    )
    # The standard discount n1 / (n1 + 2 n2), smoothed to stay strictly between 0 and 1. One row per model and order.
    discount = "(count_if(count = 1) + 1) / (count_if(count = 1) + 2 * count_if(count = 2) + 2) AS discount"
    order_stats = ngrams.groupBy("model", "size").agg(
        expr(discount), F.sum("count").alias("total")
    )
    context_total = F.sum("count").over(
        Window.partitionBy("model", expr("left(gram, size - 1)"))
    )
    mass = expr("count - discount") / context_total
    share = expr("count / total")
    estimates = ngrams.join(broadcast(order_stats), ["model", "size"])
    return materialize_columns(
        estimates.select("model", "gram", mass.alias("mass"), share.alias("share"))
    )


def _prune_ngrams(estimates: DataFrame, max_ngrams: int) -> DataFrame:
    rarity_bucket = floor(-4 * log2("share"))
    running_total = 0
    for bucket, bucket_size in sorted(
        estimates.groupBy(rarity_bucket).count().collect()
    ):
        if (running_total := running_total + bucket_size) > max_ngrams:
            return estimates.where(rarity_bucket < bucket).drop("share")
    return estimates.drop("share")
