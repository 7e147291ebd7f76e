"""Frequent phrase mining with the SON algorithm (Savasere, Omiecinski and Navathe, 1995), and collocation scoring.

1. Mine each shard of the corpus level by level, with the support threshold scaled to its share of the corpus.
   A globally frequent phrase is locally frequent in at least one shard.
2. Merge the locally frequent phrases. Each is shuffled as four bytes: a hash slot and a local count. A phrase is
   pruned if it misses the threshold even assuming the maximum possible count in every shard that did not report it.
   This keeps the candidate set selective when there are so many shards that the local threshold drops to 1.
3. Scan the corpus again to count the remaining candidates exactly, comparing words rather than hashes.

Hash collisions only add false-positive candidates, so they affect cost but never the result. Even a very common
phrase produces just one count per shard. If the candidates fit in a broadcast bitmap, no text is shuffled. Otherwise
they stay distributed: each shard looks up which of its slots are candidates and is shuffled once to join the results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    desc,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
)

from calibrant.llm.batches import (
    MEGABYTE,
    byte_lengths,
    flatten_strings,
    hash_strings,
    list_array,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_segment_ids,
    chunk_by_size,
    mix64,
    sanitize_text,
)
from calibrant.operators.joins import Lookup, lookup_join
from calibrant.operators.ordering import number_rows
from calibrant.session import materialize_columns

# Mining a shard uses roughly 30 times its size in memory.
SHARD_BYTES = 4 * MEGABYTE
# Candidates are broadcast to the second scan as a bitmap of at most 32 MB. The worst-case false-positive rate is ~20%.
MAX_FILTER_BITS = 2**28
FILTER_BITS_PER_CANDIDATE = 32
FEWEST_BITS_PER_CANDIDATE = 4
NO_LANGUAGE = "und"

_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_WORD_ENDS = b" \t" + _PIECE_ENDS
_COUNT_BITS, _SLOT_BITS = 8, 24
_COUNT_SENTINEL = 2**_COUNT_BITS - 1
_COUNTS_SCHEMA = "lang string, phrase string, count long"


@dataclass(frozen=True)
class MiningSettings:
    """Mining thresholds. A frequent phrase has at most ``max_words`` words and ``min_count`` or more occurrences.

    Counts are per language. A phrase is excluded from the collocations if a single longer phrase accounts for at
    least ``absorbed_percent`` percent of its occurrences.
    """

    min_count: int = 30
    max_words: int = 4
    absorbed_percent: int = 80

    def __post_init__(self) -> None:
        if min(self.min_count, self.max_words, self.absorbed_percent) < 1:
            raise ValueError(f"All mining settings must be positive: {self}.")


def frequent_phrases(
    docs: DataFrame,
    settings: MiningSettings = MiningSettings(),
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Return a materialized ``(lang, phrase, count)`` DataFrame of all frequent words and phrases.

    The empty phrase holds each language's total word count. ASCII letters are lowercased. Phrases may overlap, but
    do not cross ``.,;:!?`` or a line break. Texts are never truncated, null text is treated as empty, and a null
    language becomes ``und``. Duplicate rows are all counted. Empty input gives empty output, and other columns
    are ignored.
    """
    language = make_valid_utf8(coalesce(col(lang).cast("string"), lit(NO_LANGUAGE)))
    texts = docs.select(language.alias("lang"), sanitize_text(text).alias("text"))
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    slots = _HashSlots.for_corpus(
        total_bytes, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    candidates = _merge_candidates(
        _mine_local_phrases(texts, settings, slots, total_bytes), settings, slots
    )
    n_candidates = candidates.count()
    if n_candidates * FEWEST_BITS_PER_CANDIDATE <= MAX_FILTER_BITS:
        counts = _count_by_bitmap(
            texts, settings, slots, _as_filter(candidates, n_candidates)
        )
    else:
        counts = _count_by_lookup(texts, settings, slots, candidates)
    counts = counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    return materialize_columns(
        counts.where((col("count") >= settings.min_count) | (col("phrase") == ""))
    )


def score_collocations(
    phrases: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Score the multi-word :func:`frequent_phrases` that are not subsumed by a longer phrase.

    ``a`` is the phrase count, ``n`` is the language's total word count, and ``l`` and ``r`` are the counts of the
    left and right parts of a split. ``score`` is the minimum Dice coefficient over all splits, in millionths and
    rounded down. Ties go to the first split.
    """
    counts = Lookup(phrases)
    multiword = phrases.selectExpr(
        "lang", "phrase", "count AS a", "split(phrase, ' ') AS words"
    ).where("size(words) > 1")
    splits = multiword.withColumn("k", expr("explode(sequence(1, size(words) - 1))"))
    for side, slice_expr in (
        ("l", "slice(words, 1, k)"),
        ("r", "slice(words, k + 1, size(words))"),
    ):
        part_counts = Lookup(phrases.toDF("lang", "part", side), counts.size_bytes)
        splits = part_counts.attach(
            splits.withColumn("part", expr(f"array_join({slice_expr}, ' ')")),
            ["lang", "part"],
        )
    dice = "2000000 * CAST(a AS decimal(19, 0)) div (CAST(l AS decimal(19, 0)) + r)"
    scored = splits.selectExpr(
        "lang", "phrase", f"struct({dice} AS score, k, a, l, r) AS cut"
    )

    subphrases = (
        multiword.withColumn("first", expr("explode(sequence(1, size(words) - 1))"))
        .withColumn("size", expr("explode(sequence(2, size(words) - first + 1))"))
        .where("size < size(words)")
        .selectExpr(
            "lang",
            "array_join(slice(words, first, size), ' ') AS phrase",
            "a AS longer",
        )
    )
    collocations = (
        scored.unionByName(subphrases, allowMissingColumns=True)
        .groupBy("lang", "phrase")
        .agg(
            F.min("cut").alias("cut"),
            expr("CAST(coalesce(max(longer), 0) AS decimal(19, 0)) AS longer"),
        )
        .where(
            f"100 * longer < {settings.absorbed_percent} * CAST(cut.a AS decimal(19, 0))"
        )
    )
    with_totals = lookup_join(
        collocations,
        phrases.where("phrase = ''").selectExpr("lang", "count AS n"),
        ["lang"],
    )
    return with_totals.select(
        "lang", "phrase", "cut.a", "cut.l", "cut.r", "n", "cut.score"
    )


def top_collocations(scored: DataFrame, per_language: int) -> DataFrame:
    """Return the top :func:`score_collocations` rows per language with their ``rank``.

    Ties are broken by descending count, then by the phrase's byte order.
    """
    ranked = number_rows(scored, [desc("score"), desc("a"), "phrase"], ["lang"])
    return ranked.where(col("row_index") < per_language).select(
        *scored.columns, expr("row_index + 1 AS rank")
    )


@dataclass(frozen=True)
class _HashSlots:
    """The hash space for phrase counters, partitioned into buckets that each fit in one task."""

    n_buckets: int
    width: int

    @classmethod
    def for_corpus(cls, total_bytes: int, n_partitions: int) -> _HashSlots:
        """Allocate about one slot per byte of text to keep hash collisions rare."""
        n_buckets = max(4 * n_partitions, math.ceil(total_bytes / 2**_SLOT_BITS))
        return cls(n_buckets, math.ceil(total_bytes / n_buckets))

    def of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.n_buckets * self.width)).view(np.int64)


@dataclass(frozen=True)
class _Shard:
    """Texts tokenized into one flat word sequence. ``continues`` is true if no phrase boundary follows the word."""

    n_bytes: int
    words: pa.DictionaryArray
    languages: pa.DictionaryArray
    continues: np.ndarray

    @classmethod
    def of(cls, languages: pa.Array, texts: pa.Array) -> _Shard:
        content, text_starts = flatten_strings(pc.ascii_lower(texts))
        in_word = np.isin(np.arange(256), list(_WORD_ENDS), invert=True)[content]
        continues_word = np.zeros(len(content) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_starts] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(inclusive_ends + 1 - starts)),
            pa.py_buffer(content[in_word]),
        ]
        words = pa.Array.from_buffers(
            pa.large_string(), len(starts), buffers
        ).dictionary_encode()

        word_offsets = np.searchsorted(starts, text_starts)
        is_boundary = np.zeros(len(starts) + 1, bool)
        is_boundary[word_offsets] = True
        is_boundary[
            np.searchsorted(
                starts,
                np.flatnonzero(np.isin(np.arange(256), list(_PIECE_ENDS))[content]),
            )
        ] = True
        return cls(
            len(content),
            words,
            languages.dictionary_encode().take(offsets_to_segment_ids(word_offsets)),
            ~is_boundary[1:],
        )

    def levels(
        self, max_words: int, predicate: Callable[[np.ndarray], np.ndarray]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """For each length, yield the starts and hashes of phrases that pass ``predicate`` along with all subphrases."""
        word_hashes, language_hashes = (
            hash_strings(encoded.dictionary)[encoded.indices]
            for encoded in (self.words, self.languages)
        )
        starts = np.arange(len(word_hashes))
        hashes = mix64(language_hashes)
        for size in range(max_words):
            hashes = mix64(hashes + word_hashes[starts + size])
            mask = predicate(hashes)
            starts, hashes = starts[mask], hashes[mask]
            yield starts, hashes
            extendable = np.flatnonzero(
                (np.diff(starts) == 1) & self.continues[starts[:-1]]
            )
            starts = starts[extendable]
            hashes = hashes[extendable]

    def counts(
        self, max_words: int, predicate: Callable[[np.ndarray], np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the total word counts, then the exact ``count`` of every ``phrase`` from :meth:`levels`."""
        yield self._counted(np.arange(len(self.words)), 0)
        for size, (starts, _) in enumerate(self.levels(max_words, predicate), 1):
            yield self._counted(starts, size)

    def _counted(self, starts: np.ndarray, size: int) -> pa.RecordBatch:
        """Count each distinct phrase of ``size`` words at ``starts``, grouping by words rather than by hash."""
        group_ids = self.languages.indices.to_numpy()[starts].astype(np.int64)
        codes = self.words.indices.to_numpy()
        for offset in range(size):
            group_ids = pd.factorize(
                group_ids * len(self.words.dictionary) + codes[starts + offset]
            )[0]
        _, first_indices, counts = np.unique(
            group_ids, return_index=True, return_counts=True
        )
        parts = [
            self.words.take(starts[first_indices] + offset).cast(pa.string())
            for offset in range(size)
        ]
        phrases = (
            pc.binary_join_element_wise(*parts, " ")
            if size
            else pa.repeat("", len(counts))
        )
        languages = self.languages.take(starts[first_indices]).cast(pa.string())
        return pa.record_batch({"lang": languages, "phrase": phrases, "count": counts})


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[_Shard]:
    for batch in batches:
        for rows in chunk_by_size(byte_lengths(batch["text"]), SHARD_BYTES):
            yield _Shard.of(*batch[rows].columns)


def _mine_local_phrases(
    texts: DataFrame, settings: MiningSettings, slots: _HashSlots, total_bytes: int
) -> DataFrame:
    """Return the locally frequent phrases of each shard and ``bucket`` as packed ``entries``.

    ``slack`` is an upper bound on the count of any unreported phrase in the shard. Entries store count minus slack.
    """

    def mine_shard(shard: _Shard) -> pa.RecordBatch:
        slack = max(settings.min_count * shard.n_bytes - 1, 0) // total_bytes

        def is_frequent(hashes: np.ndarray) -> np.ndarray:
            if not slack:
                return np.ones(len(hashes), bool)
            codes = pd.factorize(hashes)[0]
            return np.bincount(codes)[codes] > slack

        slot_ids = np.concatenate(
            [
                slots.of(hashes)
                for _, hashes in shard.levels(settings.max_words, is_frequent)
            ]
        )
        slot_ids, counts = np.unique(slot_ids, return_counts=True)
        buckets, positions = np.divmod(slot_ids, slots.width)
        entries = (
            positions << _COUNT_BITS | np.minimum(counts - slack, _COUNT_SENTINEL)
        ).astype(np.uint32)
        output_buckets = (
            np.arange(slots.n_buckets)
            if slack
            else buckets[np.diff(buckets, prepend=-1) > 0]
        )
        offsets = entries.itemsize * np.append(
            np.searchsorted(buckets, output_buckets), len(entries)
        )
        packed = pa.Array.from_buffers(
            pa.large_binary(),
            len(output_buckets),
            [None, *map(pa.py_buffer, (offsets, entries))],
        )
        return pa.record_batch(
            {
                "bucket": output_buckets,
                "slack": np.full(len(output_buckets), slack),
                "entries": packed.cast("binary"),
            }
        )

    return texts.mapInArrow(
        lambda batches: map(mine_shard, _iter_shards(batches)),
        "bucket long, slack long, entries binary",
    )


def _merge_candidates(
    local_phrases: DataFrame, settings: MiningSettings, slots: _HashSlots
) -> DataFrame:
    """Materialize the ``slot`` of each locally frequent phrase that could meet the global support threshold."""

    def merge_bucket(
        bucket: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        excess_counts = np.zeros(slots.width, np.int64)
        slack = 0
        for batch in batches:
            entries = flatten_strings(batch["entries"])[0].view(np.uint32)
            counts = (entries & _COUNT_SENTINEL).astype(np.int64)
            np.add.at(
                excess_counts,
                entries >> _COUNT_BITS,
                np.where(counts == _COUNT_SENTINEL, settings.min_count, counts),
            )
            slack += pc.sum(batch["slack"], min_count=0).as_py()
        positions = np.flatnonzero(excess_counts >= settings.min_count - slack)
        yield pa.record_batch({"slot": bucket[0].as_py() * slots.width + positions})

    return materialize_columns(
        local_phrases.groupBy("bucket").applyInArrow(merge_bucket, "slot long")
    )


def _as_filter(candidates: DataFrame, n_candidates: int) -> np.ndarray:
    """Build a bitmap with a bit set for each candidate slot, modulo the bitmap length."""
    n_cells = max(
        min(FILTER_BITS_PER_CANDIDATE * n_candidates, MAX_FILTER_BITS) // 64, 1
    )
    bits = candidates.selectExpr(
        f"int(slot div 64 % {n_cells}) AS cell", "shiftleft(1L, int(slot % 64)) AS bit"
    )
    cells, bitmasks = bits.groupBy("cell").agg(bit_or("bit")).toArrow().columns
    bitmap = np.zeros(n_cells, np.int64)
    bitmap[cells.to_numpy()] = bitmasks.to_numpy()
    return bitmap


def _count_by_bitmap(
    texts: DataFrame, settings: MiningSettings, slots: _HashSlots, bitmap: np.ndarray
) -> DataFrame:
    """Return each shard's word totals and exact candidate phrase counts, filtering with a broadcast bitmap."""
    broadcast_bitmap = texts.sparkSession.sparkContext.broadcast(bitmap)

    def is_candidate(hashes: np.ndarray) -> np.ndarray:
        slot = slots.of(hashes)
        return (
            broadcast_bitmap.value[(slot >> 6) % len(broadcast_bitmap.value)]
            >> (slot & 63)
            & 1
            == 1
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches):
            yield from shard.counts(settings.max_words, is_candidate)

    return texts.mapInArrow(count_partition, _COUNTS_SCHEMA)


def _count_by_lookup(
    texts: DataFrame, settings: MiningSettings, slots: _HashSlots, candidates: DataFrame
) -> DataFrame:
    """Like :func:`_count_by_bitmap`, but for any number of candidates. A task holds one shard or bucket at a time."""

    def count_shard(shard_rows: pa.Table, responses: pa.Table) -> pa.Table:
        shard = _Shard.of(
            shard_rows["lang"].combine_chunks(), shard_rows["text"].combine_chunks()
        )
        candidate_slots = pc.list_flatten(responses["slots"]).to_numpy()
        counts = shard.counts(
            settings.max_words,
            lambda hashes: pd.Index(slots.of(hashes)).isin(candidate_slots),
        )
        return pa.Table.from_batches(counts)

    sharded = _with_shard_ids(texts)
    responses = _resolve_lookup_requests(
        _build_lookup_requests(sharded, settings, slots), candidates, slots
    )
    return (
        sharded.groupBy("shard")
        .cogroup(responses.groupBy("shard"))
        .applyInArrow(count_shard, _COUNTS_SCHEMA)
    )


def _with_shard_ids(texts: DataFrame) -> DataFrame:
    """Add a ``shard`` ID column. The result is materialized so that task retries cannot change shard boundaries."""

    def assign_shard_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = (
            batch[rows]
            for batch in batches
            for rows in chunk_by_size(byte_lengths(batch["text"]), SHARD_BYTES)
        )
        for shard_id, rows in enumerate(shards, TaskContext.get().partitionId() << 32):
            yield rows.append_column("shard", pa.repeat(shard_id, len(rows)))

    return materialize_columns(
        texts.mapInArrow(assign_shard_ids, "lang string, text string, shard long")
    )


def _build_lookup_requests(
    sharded: DataFrame, settings: MiningSettings, slots: _HashSlots
) -> DataFrame:
    """Build requests per ``shard`` and ``bucket``. ``places`` lists the in-bucket positions of the shard's phrases."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, rows in _stretches(batches, "shard"):
            levels = _Shard.of(rows["lang"], rows["text"]).levels(
                settings.max_words, lambda hashes: np.ones(len(hashes), bool)
            )
            slot_ids = np.sort(
                np.concatenate([slots.of(hashes) for _, hashes in levels])
            )
            buckets, positions = np.divmod(
                slot_ids[np.diff(slot_ids, prepend=-1) > 0], slots.width
            )
            bucket_starts = np.flatnonzero(np.diff(buckets, prepend=-1))
            position_lists = list_array(
                positions.astype(np.int32), np.append(bucket_starts, len(positions))
            )
            yield pa.record_batch(
                {
                    "shard": np.full(len(bucket_starts), shard_id),
                    "bucket": buckets[bucket_starts],
                    "places": position_lists,
                }
            )

    return sharded.mapInArrow(
        build_requests, "shard long, bucket long, places array<int>"
    )


def _resolve_lookup_requests(
    requests: DataFrame, candidates: DataFrame, slots: _HashSlots
) -> DataFrame:
    """Return each request's ``shard`` and the requested ``slots`` that are candidates."""

    def resolve_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, runs in groupby(_stretches(batches, "bucket"), itemgetter(0)):
            is_candidate = np.zeros(slots.width, bool)
            for _, rows in runs:
                is_candidate[rows["place"].drop_null().to_numpy()] = True
                request_rows = rows.filter(rows["shard"].is_valid())
                positions, offsets = flatten_lists(request_rows["places"])
                match_indices = np.flatnonzero(is_candidate[positions])
                matched_slots = list_array(
                    positions[match_indices].astype(np.int64) + bucket * slots.width,
                    np.searchsorted(match_indices, offsets),
                )
                yield pa.record_batch(
                    {"shard": request_rows["shard"], "slots": matched_slots}
                )

    candidate_positions = candidates.selectExpr(
        f"slot div {slots.width} AS bucket", f"slot % {slots.width} AS place"
    )
    # Candidate rows have a null shard, so they sort before the requests in the same bucket.
    combined = candidate_positions.unionByName(
        requests, allowMissingColumns=True
    ).repartition("bucket")
    responses = combined.sortWithinPartitions("bucket", "shard").mapInArrow(
        resolve_requests, "shard long, slots array<long>"
    )
    return responses.where("size(slots) > 0")


def _stretches(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split each batch into runs of equal ``key`` and yield ``(key value, rows)``. Keys must be non-negative."""
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, end in pairwise(
            np.flatnonzero(np.diff(keys, prepend=-1, append=-1)).tolist()
        ):
            yield int(keys[start]), batch[start:end]
