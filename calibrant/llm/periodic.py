"""Detect periodic runs: consecutive repeats of a word sequence, as in generated text that loops.

Within a run of period ``q``, word ``i`` equals word ``i + q`` for a known minimum number of consecutive positions,
so a sampling grid with that spacing hits every run. The grid sizes over all periods form a harmonic sum, about
``n log n`` points for ``n`` words, and two :mod:`longest common extension queries <calibrant.llm.extensions>` expand
a point into its full run. Each row is processed independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, get, when

from calibrant.functions.numeric import ColumnOrName
from calibrant.llm.batches import (
    TokenizedTexts,
    flatten_strings,
    list_array,
    map_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    chunk_by_size,
)
from calibrant.llm.extensions import LongestCommonExtensionIndex

GRID_POINTS_AT_ONCE = 2**20


@dataclass(frozen=True)
class RepetitionSettings:
    """Run thresholds. A run must span at least ``min_words`` words and ``min_repeats`` times its smallest period."""

    min_repeats: int = 4
    min_words: int = 6

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError(
                f"A run repeats its period at least twice, not {self.min_repeats} times."
            )


def periodic_runs(
    text: ColumnOrName, settings: RepetitionSettings = RepetitionSettings()
) -> Column:
    """Return a struct of the text's ``runs`` and its ``collapsed`` form, with each run reduced to its first period.

    Each run is a maximal ``(start, length, period)``, measured in words with a zero-based start. Runs may overlap or
    be nested, and are ordered by start, then period. Words are split on ASCII whitespace, compared exactly, and
    rejoined with single spaces. Texts of any length are searched in full. A null or empty text has no runs and
    collapses to an empty string. The expression gives identical results for duplicate rows, ignores other
    columns, and supports empty DataFrames.
    """

    def detect_runs(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.of(texts)
        starts, lengths, periods = _find_runs(words, settings)
        run_offsets = np.searchsorted(starts, words.offsets)
        runs = {
            "start": starts - words.offsets[offsets_to_segment_ids(run_offsets)],
            "length": lengths,
            "period": periods,
        }

        start_counts, end_counts = (
            np.bincount(starts + shift, minlength=len(words.codes) + 1)
            for shift in (periods, lengths)
        )
        keep_idx = np.flatnonzero(np.cumsum(start_counts - end_counts)[:-1] == 0)
        kept_words = list_array(
            words.distinct.take(words.codes[keep_idx]),
            np.searchsorted(keep_idx, words.offsets),
        )
        fields = [
            list_array(pa.record_batch(runs).to_struct_array(), run_offsets),
            pc.binary_join(kept_words, " "),
        ]
        return pa.StructArray.from_arrays(fields, ["runs", "collapsed"])

    return map_texts(
        text,
        detect_runs,
        "runs array<struct<start: long, length: long, period: long>>, collapsed string",
    )


def collapse_repeats(
    text: ColumnOrName, settings: RepetitionSettings = RepetitionSettings()
) -> Column:
    """Collapse runs like :func:`periodic_runs`, but preserve whitespace so the result can replace the original text.

    Each dropped word is removed with its preceding whitespace, so a text without runs is returned unchanged. Null
    becomes an empty string, and all other edge cases match :func:`periodic_runs`.
    """

    def collapse_batch(texts: pa.Array) -> pa.Array:
        starts, lengths, periods = _find_runs(TokenizedTexts.of(texts), settings)
        content, text_offsets = flatten_strings(texts)
        ends = _word_ends(content, text_offsets)
        size = len(content) + 1
        start_counts, end_counts = (
            np.bincount(ends[starts + shift - 1], minlength=size)
            for shift in (periods, lengths)
        )
        keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
        offsets = lengths_to_offsets(
            segment_sums(keep_mask, text_offsets, np.int64)
        ).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(texts), pa.py_buffer(offsets), pa.py_buffer(content[keep_mask])
        )

    return map_texts(text, collapse_batch, "string")


def most_repeated_run(runs: ColumnOrName) -> Column:
    """Return the run with the highest exact length-to-period ratio (the first on ties), or null if there are none."""

    def select_more_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), select_more_repeated)


def _word_ends(content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the exclusive end byte offset of each word in the concatenated texts."""
    is_space = np.isin(content, list(b" \t\n\v\f\r"))
    is_boundary = np.append(is_space, True)
    is_boundary[text_offsets] = True
    return np.flatnonzero(~is_space & is_boundary[1:]) + 1


def _find_runs(words: TokenizedTexts, settings: RepetitionSettings) -> np.ndarray:
    """Return the starts (batch-wide word indices), lengths and periods of all runs, sorted by start, then period."""
    # Unique sentinels before and after each text stop extensions from crossing text boundaries.
    symbols = np.insert(
        words.codes + len(words.offsets), words.offsets, np.arange(len(words.offsets))
    )
    forward_lce = LongestCommonExtensionIndex(symbols)
    backward_lce = LongestCommonExtensionIndex(symbols[::-1])
    run_batches = [np.empty((3, 0), np.int64)]
    for text_ids, positions, periods, spacings in _iter_grid_batches(
        np.diff(words.offsets), settings
    ):
        points = words.offsets[text_ids] + text_ids + 1 + positions
        is_match = symbols[points] == symbols[points + periods]
        text_ids = text_ids[is_match]
        points = points[is_match]
        periods = periods[is_match]
        spacings = spacings[is_match]
        left_lengths = backward_lce.of(
            len(symbols) - points, len(symbols) - points - periods
        )
        match_lengths = left_lengths + forward_lce.of(points, points + periods)
        is_first_point_of_run = (left_lengths < spacings) & (match_lengths >= spacings)
        run_batches.append(
            np.stack(
                [points - left_lengths - text_ids - 1, match_lengths + periods, periods]
            )[:, is_first_point_of_run]
        )
    runs = np.concatenate(run_batches, axis=1)
    runs = runs[:, np.lexsort((runs[2], runs[0]))]
    # Deduplicate: a long run is also detected at multiples of its period, and only at those (Fine and Wilf, 1965).
    return runs[:, np.sort(np.unique(runs[:2], axis=1, return_index=True)[1])]


def _iter_grid_batches(
    sizes: np.ndarray, settings: RepetitionSettings
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the text index, position, period and spacing of the grid points for all periods, in bounded batches."""
    grid_offsets = lengths_to_offsets(sizes // settings.min_repeats)
    text_ids = offsets_to_segment_ids(grid_offsets)
    periods = np.arange(len(text_ids)) - grid_offsets[text_ids] + 1
    spacings = np.maximum(settings.min_words, settings.min_repeats * periods) - periods
    n_points = (sizes[text_ids] - periods) // spacings
    for chunk in chunk_by_size(n_points, GRID_POINTS_AT_ONCE):
        point_offsets = lengths_to_offsets(n_points[chunk])
        grid_ids = offsets_to_segment_ids(point_offsets)
        spacing = spacings[chunk][grid_ids]
        positions = (
            np.arange(len(grid_ids)) - point_offsets[grid_ids] + 1
        ) * spacing - 1
        yield text_ids[chunk][grid_ids], positions, periods[chunk][grid_ids], spacing
