"""Sparse gradient histograms and histogram-based split finding.

A histogram is a pair of arrays: the non-empty bins in ascending order, and their gradient sums, Hessian sums and row
counts with shape (3, bins). Its size depends on the rows that it covers, not on the total number of bins.
Histograms and split candidates are plain tuples because they are sent between processes in every scan.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Histogram = tuple[np.ndarray, np.ndarray]
# The feature, the first and last bin sent to the right child, and the missing-value bin if it also goes right, else -1.
Split = tuple[int, int, int, int]
# The gain, the split, and the (gradient, Hessian, row count) totals of the left and right child.
SplitCandidate = tuple[float, Split, list[float], list[float]]

MIN_SPLIT_GAIN = 1e-7


def summed(
    bin_indices: np.ndarray, bins: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> Histogram:
    """Build the histogram of rows whose bins are ``bins[bin_indices]``, an array with shape (features, rows)."""
    flat = bin_indices.ravel().astype(np.intp)
    counts = np.bincount(flat)
    occupied = np.flatnonzero(counts)
    sums = [
        np.bincount(flat, np.tile(weights, len(bin_indices)))[occupied]
        for weights in (gradient, hessian)
    ]
    return bins[occupied], np.array([*sums, counts[occupied]], float)


def added(one: Histogram, other: Histogram) -> Histogram:
    """Merge two histograms by adding their per-bin sums."""
    bins = np.sort(np.concatenate([one[0], other[0]]), kind="stable")
    bins = bins[np.diff(bins, prepend=-1) > 0]
    sums = np.zeros((3, len(bins)))
    for input_bins, input_sums in (one, other):
        sums[:, np.searchsorted(bins, input_bins)] += input_sums
    return bins, sums


def subtract_histogram(total: Histogram, subset: Histogram) -> Histogram:
    """Subtract the histogram of a subset of the rows from ``total``, dropping bins that become empty."""
    sums = total[1].copy()
    sums[:, np.searchsorted(total[0], subset[0])] -= subset[1]
    return total[0][sums[2] > 0], sums.compress(sums[2] > 0, axis=1)


@dataclass(frozen=True)
class SplitRule:
    """Split constraints and gain calculation (Chen and Guestrin, 2016).

    Feature ``f`` has the bins from ``offsets[f]`` up to ``offsets[f + 1]``, the first of which holds missing values.
    Categorical (unordered) features use one-vs-rest splits; their last bin holds the levels that are too rare to
    split on. Ordered features are split at a threshold, with missing values sent to the side that gives more gain.
    """

    offsets: np.ndarray
    ordered: np.ndarray
    min_leaf_rows: int
    l2_penalty: float

    def ranges(self, size: int) -> np.ndarray:
        """Return bounds of independently searchable ranges of about ``size`` bins, keeping ordered features whole."""
        starts = np.arange(0, self.offsets[-1], size)
        feature = np.searchsorted(self.offsets, starts, "right") - 1
        return np.append(
            np.unique(np.where(self.ordered[feature], self.offsets[feature], starts)),
            self.offsets[-1],
        )

    def totals(self, histogram: Histogram) -> np.ndarray:
        """Return a complete histogram's gradient, Hessian and row count totals, which are equal for every feature."""
        return histogram[1][:, : histogram[0].searchsorted(self.offsets[1])].sum(axis=1)

    def best(self, histogram: Histogram, totals: np.ndarray) -> SplitCandidate | None:
        """Find the best split in complete bin ranges of a node's histogram, given its totals. Ties go to the first."""
        bins, sums = histogram
        if not len(bins):
            return None
        bounds = np.searchsorted(bins, self.offsets)
        sizes = np.diff(bounds)
        starts = np.minimum(bounds[:-1], len(bins) - 1)
        ordered = self.ordered.repeat(sizes)
        cumulative = sums.cumsum(axis=1)
        suffix_sums = cumulative[:, bounds[1:] - 1].repeat(sizes, axis=1) - cumulative
        base_sums = np.where(
            ordered, suffix_sums, sums * (bins < (self.offsets[1:] - 1).repeat(sizes))
        )
        missing_sums = sums[:, starts] * (
            self.ordered & (bins[starts] == self.offsets[:-1])
        )
        # Evaluate two candidates per bin: without and with the missing values in the right child.
        right = np.stack(
            [base_sums, base_sums + missing_sums.repeat(sizes, axis=1)], axis=2
        ).reshape(3, -1)
        left = totals[:, None] - right
        gains = self._score(left) + self._score(right) - self._score(totals)
        gains[np.minimum(left[2], right[2]) < self.min_leaf_rows] = -np.inf
        best = int(gains.argmax())
        if not gains[best] > MIN_SPLIT_GAIN:
            return None
        split = self._split(int(bins[best // 2]), best % 2)
        return (
            float(gains[best]),
            split,
            left[:, best].tolist(),
            right[:, best].tolist(),
        )

    def _split(self, split_bin: int, missing_goes_right: int) -> Split:
        feature = int(np.searchsorted(self.offsets, split_bin, "right")) - 1
        if not self.ordered[feature]:
            return feature, split_bin, split_bin, -1
        missing_bin, end = self.offsets[feature : feature + 2].tolist()
        return (
            feature,
            split_bin + 1,
            end - 1,
            missing_bin if missing_goes_right else -1,
        )

    def _score(self, sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / np.maximum(sums[1] + self.l2_penalty, 1e-9)
