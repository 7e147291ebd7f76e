"""Longest common extension (LCE) queries using a difference-cover sample of suffixes (Puglisi and Turpin, 2008).

Only suffixes whose position modulo ``MODULUS`` is in ``DIFFERENCE_COVER`` are sorted. Every residue is the difference
of two members of the cover, so any two positions reach sampled positions after the same small shift. The rest of
the LCE is a range minimum query over the longest common prefix (LCP) array of the sorted sample.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# A perfect difference set: each of 1 to 30 is the difference of exactly one pair, modulo 31.
MODULUS = 31
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)

_IS_SAMPLED_AFTER = np.isin(
    np.add.outer(np.arange(MODULUS), np.arange(MODULUS)) % MODULUS, DIFFERENCE_COVER
)
_STEPS_TO_SAMPLES = (_IS_SAMPLED_AFTER[:, None] & _IS_SAMPLED_AFTER).argmax(axis=2)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(MODULUS))


class LongestCommonExtensionIndex:
    """An index for constant-time LCE queries over a sequence of non-negative integers."""

    def __init__(self, symbols: np.ndarray):
        n_blocks = len(symbols) // MODULUS + 2
        # Pad with unique sentinels to terminate any comparison that runs past the end of the sequence.
        padding = (
            symbols.max(initial=0)
            + 1
            + np.arange((n_blocks + 1) * MODULUS - len(symbols))
        )
        self._symbols = np.concatenate([symbols, padding]).astype(np.uint32)
        positions = np.add.outer(
            np.arange(n_blocks) * MODULUS, DIFFERENCE_COVER
        ).ravel()
        prefix_ranks = self._prefix_names(positions)
        self._ranks = prefix_ranks[-1]
        self._minima = _build_sparse_table(
            self._neighbour_extensions(positions, prefix_ranks)
        )

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCE of each pair of distinct positions. The end of the sequence is a valid position."""
        shifts = _STEPS_TO_SAMPLES[left % MODULUS, right % MODULUS]
        lengths = self._compared(left, right, shifts)
        active = np.flatnonzero(lengths == shifts)
        left_rank, right_rank = (
            self._rank_at(start[active] + shifts[active]) for start in (left, right)
        )
        low = np.minimum(left_rank, right_rank)
        high = np.maximum(left_rank, right_rank)
        level = np.frexp(high - low)[1] - 1
        lengths[active] += np.minimum(
            self._minima[level, low], self._minima[level, high - (1 << level)]
        )
        return lengths

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        return self._ranks[
            positions // MODULUS * len(DIFFERENCE_COVER)
            + _COVER_INDEX[positions % MODULUS]
        ]

    def _compared(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Compute each LCE by direct symbol comparison, capped at ``limits``."""
        lengths = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        for offset in range(MODULUS):
            active = active[offset < limits[active]]
            active = active[
                self._symbols[left[active] + offset]
                == self._symbols[right[active] + offset]
            ]
            lengths[active] += 1
        return lengths

    def _prefix_names(self, positions: np.ndarray) -> list[np.ndarray]:
        """Rank the sampled suffixes by their first 1, 2, 4, ... blocks of ``MODULUS`` symbols, until ranks are unique.

        The position one block after a sampled position is also sampled, so prefix doubling stays within the sample.
        """
        blocks = sliding_window_view(self._symbols.astype(">u4"), MODULUS)[positions]
        keys = blocks.view(f"V{4 * MODULUS}").ravel()
        prefix_ranks = []
        while True:
            unique_keys, ranks = np.unique(keys, return_inverse=True)
            prefix_ranks.append(ranks.astype(np.int32))
            if len(unique_keys) == len(positions):
                return prefix_ranks
            stride = len(DIFFERENCE_COVER) << (len(prefix_ranks) - 1)
            keys = ranks * len(unique_keys)
            keys[:-stride] += ranks[stride:]

    def _neighbour_extensions(
        self, positions: np.ndarray, prefix_ranks: list[np.ndarray]
    ) -> np.ndarray:
        """Build the LCP array of the sorted sample, comparing whole blocks by rank and then individual symbols."""
        order = np.argsort(prefix_ranks[-1])
        lower, upper = order[:-1].copy(), order[1:].copy()
        for level in reversed(range(len(prefix_ranks) - 1)):
            shifts = (prefix_ranks[level][lower] == prefix_ranks[level][upper]) * (
                len(DIFFERENCE_COVER) << level
            )
            lower += shifts
            upper += shifts
        remainder = self._compared(
            positions[lower], positions[upper], np.full(len(lower), MODULUS)
        )
        return positions[lower] - positions[order[:-1]] + remainder


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a sparse table for range minimum queries, where entry ``[k, i]`` is ``min(values[i : i + 2**k])``."""
    table = np.tile(values.astype(np.int32), (len(values).bit_length(), 1))
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return table
