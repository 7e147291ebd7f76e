"""Order MinHash sketches, parity bitmaps and alignment for sequences of word shingles.

The similarity of two texts with ``n`` and ``m`` shingles is ``a / (n + m - a)``, where ``a`` is the length of
their longest common subsequence (LCS). This equals the Jaccard similarity if order is preserved, and is
lower if passages were reordered. In terms of the edit distance ``d = n + m - 2a`` between the two sequences
it is ``(n + m - d) / (n + m + d)``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from calibrant.llm.batches import TokenizedTexts, hash_strings, normalize_words, mix64

BITS_PER_SHINGLE = 4
NARROW_BAND = 32
POSITION_BITS = 30
SKETCH_CELLS = 2**18

_MULTIPLIER = 0x9E3779B97F4A7C15


def shingle_sequences(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Hash each text's shingles of ``size`` normalised words. Shorter or empty texts are padded to one shingle."""
    words = TokenizedTexts.of(texts)
    hashes = hash_strings(normalize_words(words.distinct))[words.codes]
    padding = np.maximum(size - np.diff(words.offsets), 0)
    hashes = np.insert(hashes, np.repeat(words.offsets[1:], padding), 0)
    ends = (words.offsets[1:] + padding.cumsum()).tolist()

    shingles = hashes[: len(hashes) - size + 1].copy()
    for shift in range(1, size):
        shingles *= _MULTIPLIER
        shingles += hashes[shift : shift + len(shingles)]
    shingles = mix64(shingles)
    return [shingles[start : end - size + 1] for start, end in zip([0, *ends], ends)]


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Make repeated shingles distinct by mixing each one's occurrence index into its hash."""
    ordered = np.sort(shingles)
    if not np.any(ordered[1:] == ordered[:-1]):
        return shingles
    occurrence_index = np.empty(len(shingles), np.uint64)
    occurrence_index[np.argsort(shingles, kind="stable")] = np.arange(
        len(shingles)
    ) - np.searchsorted(ordered, ordered)
    return shingles ^ mix64(occurrence_index * shingles)


def order_minhash(
    labelled: np.ndarray, multipliers: np.ndarray, length: int
) -> np.ndarray:
    """Compute an Order MinHash sketch (Marçais et al., 2019) with one key per odd multiplier.

    Multiplying by an odd number permutes the 64-bit integers. Each key hashes the ``length`` smallest shingles
    under that permutation, in text order. Two texts get the same key only if the permutation selects the same
    shingles from both and they appear in the same order.
    """
    length = min(length, len(labelled))
    batch_size = max(SKETCH_CELLS // len(labelled), 1)
    # Pack each value's position into its low bits, so positions can be recovered from the selected values.
    positions = np.arange(len(labelled), dtype=np.uint64)
    position_mask = np.uint64(2**POSITION_BITS - 1)
    selected = []
    for start in range(0, len(multipliers), batch_size):
        permuted = multipliers[start : start + batch_size, None] * labelled
        permuted &= ~position_mask
        permuted |= positions
        permuted.partition(length - 1)
        selected.append(np.sort(permuted[:, :length] & position_mask))
    position_weights = np.full(length, _MULTIPLIER, np.uint64).cumprod()
    return (
        (labelled[np.concatenate(selected)] @ position_weights + 1) * multipliers
    ).view(np.int64)


def parity_bitmap(labelled: np.ndarray) -> bytes:
    """Build a bitmap of power-of-two length in which each shingle flips one bit (Sandes et al., 2020).

    Shared shingles cancel, so the Hamming distance between two bitmaps is a lower bound on the edit distance.
    """
    n_bits = max(1 << (BITS_PER_SHINGLE * len(labelled) - 1).bit_length(), 64)
    return np.packbits(
        np.bincount(labelled.view(np.int64) & (n_bits - 1), minlength=n_bits) & 1
    ).tobytes()


def fold_bitmap(bitmap: bytes, n_words: int) -> np.ndarray:
    """XOR-fold the bitmap to ``n_words`` 64-bit words, which is equivalent to building it at that size."""
    return np.bitwise_xor.reduce(np.frombuffer(bitmap, np.uint64).reshape(-1, n_words))


def max_edit_distance(total_shingles: np.ndarray | int, threshold: float) -> np.ndarray:
    """Return the largest edit distance at which two texts with ``total_shingles`` combined meet the threshold."""
    return np.floor(total_shingles * (1 - threshold) / (1 + threshold) + 1e-9).astype(
        np.int64
    )


def are_similar(first: np.ndarray, second: np.ndarray, threshold: float) -> bool:
    """Check exactly whether two shingle sequences meet the similarity threshold, using banded alignment."""
    max_edits = int(max_edit_distance(len(first) + len(second), threshold))
    # A shingle missing from the other text costs one edit in any alignment; a common prefix or suffix costs none.
    max_edits -= len(first) + len(second)
    first, second = first[_occurs_in(first, second)], second[_occurs_in(second, first)]
    max_edits += len(first) + len(second)
    for _ in range(2):
        min_length = min(len(first), len(second))
        prefix_length = np.append(
            first[:min_length] != second[:min_length], True
        ).argmax()
        first, second = first[prefix_length:][::-1], second[prefix_length:][::-1]

    length_diff = abs(len(first) - len(second))
    if length_diff > max_edits or len(first) + len(second) <= max_edits:
        return length_diff <= max_edits
    bands = sorted({min(length_diff + NARROW_BAND, max_edits), max_edits})
    return any(banded_distance(first, second, band) <= max_edits for band in bands)


def banded_distance(first: np.ndarray, second: np.ndarray, band: int) -> int:
    """Compute the insertion/deletion edit distance: exact up to ``band``, otherwise an upper bound."""
    first, second = sorted((first, second), key=len)
    margin = max(band - len(second) + len(first), 0) // 2
    lcs_lengths = np.zeros(len(second) + 1, np.int32)
    for i, shingle in enumerate(first):
        low = max(i - margin, 0)
        high = i + len(second) - len(first) + margin + 1
        cells = lcs_lengths[low + 1 : high + 1]
        np.maximum(
            cells,
            lcs_lengths[low : low + len(cells)] + (second[low:high] == shingle),
            out=cells,
        )
        np.maximum.accumulate(cells, out=cells)
    return len(first) + len(second) - 2 * int(lcs_lengths[-1])


def _occurs_in(shingles: np.ndarray, others: np.ndarray) -> np.ndarray:
    others = np.sort(others)
    return others.take(np.searchsorted(others, shingles), mode="clip") == shingles
