"""Executor-side text utilities: size-bounded Arrow slices, tokenization and ragged NumPy arrays."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from calibrant.functions.numeric import ColumnOrName
from calibrant.llm.frames import null_to_empty

MEGABYTE = 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already configures a size.

    The JVM and Python each hold several off-heap copies of a batch, and idle workers retain that memory. At Spark's
    default size, a job with several kinds of Python stage needs hundreds of megabytes more per core.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 4 * MEGABYTE)


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(null_to_empty(text))


def map_texts(
    text: ColumnOrName,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = MEGABYTE,
) -> Column:
    """Apply ``func`` to slices of whole texts in an Arrow UDF, producing one value per text.

    A task's working memory scales with ``slice_bytes`` or the longest text, whichever is larger.
    """

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch, slice_bytes))

    # Mark the UDF nondeterministic so the optimizer does not inline it into every expression that uses its result.
    return arrow_udf(map_slices, return_type).asNondeterministic()(sanitize_text(text))


def iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``slice_bytes`` without splitting any text."""
    for row_slice in chunk_by_size(byte_lengths(texts), slice_bytes):
        yield texts[row_slice]


def chunk_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split items into consecutive chunks whose total size, excluding the last item, is below ``target_size``."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    ).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(sizes)])]


def byte_lengths(strings: pa.Array) -> np.ndarray:
    """Return the length of each string in bytes."""
    return pc.binary_length(strings).to_numpy().astype(np.int64)


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the string offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric list array."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers that decorrelates similar inputs."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip surrounding ASCII punctuation. Punctuation-only words are left unchanged."""
    trimmed = pc.ascii_trim(pc.utf8_lower(words), string.punctuation)
    return pc.if_else(pc.equal(trimmed, ""), words, trimmed)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts as dictionary-encoded words. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``.

    Values that depend only on the word can be computed once per distinct word.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        empty_idx = np.flatnonzero(pc.binary_length(words).to_numpy() == 0)
        offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
        encoded = (
            words.filter(pc.not_equal(words, "")) if len(empty_idx) else words
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            offsets - np.searchsorted(empty_idx, offsets),
        )

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which has one entry per distinct word, over the words of each text."""
        return segment_sums(word_values[self.codes], self.offsets)
