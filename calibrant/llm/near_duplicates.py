"""Near-duplicate detection using Order MinHash and banded alignment.

Two texts are linked if their similarity (:mod:`calibrant.llm.shingles`) reaches the threshold. A duplicate class
is a connected component of the resulting graph.

1. Each text is sketched in one pass. Texts with identical word sequences are deduplicated.
2. Texts are bucketed by sketch key. Buckets are partitioned into blocks of bounded size.
3. Each block first emits a spanning forest of its closest candidate pairs. This connects even a very large
   cluster of duplicates with work linear in its size.
4. Buckets with many unlinked texts, such as texts with a common passage, are rebucketed by their rarest
   shingles. Two texts cannot reach the threshold without sharing one of these (an exact prefix filter).
5. If a bucket still contains several classes, texts outside the largest class are compared with the whole
   bucket, block by block, with each pair emitted from only one of its shared buckets. No link between two
   classes is lost, and no bucket is capped.

Within a block, lengths and bitmaps give exact lower bounds on the edit distance. A task emits only the pairs that
pass these filters, which are then verified by aligning their full texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from calibrant.llm.batches import (
    MEGABYTE,
    byte_lengths,
    list_array,
    map_texts,
    lengths_to_offsets,
    chunk_by_size,
    sanitize_text,
)
from calibrant.llm.components import connected_components, spanning_forest
from calibrant.llm.frames import broadcast_if_small, unique_column_name
from calibrant.llm.shingles import (
    are_similar,
    max_edit_distance,
    fold_bitmap,
    label_occurrences,
    order_minhash,
    parity_bitmap,
    shingle_sequences,
)
from calibrant.operators.joins import lookup_join
from calibrant.session import materialize_columns

BLOCK_TEXTS = 512
# A text whose bitmap exceeds this size occupies multiple slots in a block.
TYPICAL_BITMAP_BYTES = 8192


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Each sketch keeps ``sketch_length`` shingles. The number of sketches is chosen so that a pair exactly at the
    threshold shares none with a probability of about ``miss_rate``. More similar pairs are missed far less often.

    Changing a word changes every shingle that contains it. The defaults tolerate about one change in 45 words;
    two-word shingles tolerate one in 18.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_length: int = 5
    miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.miss_rate < 1
            and min(self.shingle_words, self.sketch_length) > 0
        ):
            raise ValueError(
                f"Threshold and miss rate must be between 0 and 1, and lengths positive: {self}."
            )

    @property
    def n_sketches(self) -> int:
        """The number of sketch keys per text."""
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(self.threshold**self.sketch_length))
        )


_Pair = tuple[int, int]


class _BucketMember(NamedTuple):
    bucket: int
    low_block: int
    high_block: int
    id: int
    n_shingles: int
    bitmap: bytes
    block: int
    group: int
    earlier_buckets: list[int] | None


@dataclass(frozen=True)
class NearDuplicates:
    """Near-duplicate classes and the verified links that connect their members.

    Attributes:
        members: One row per input row, with its integer ``id``, its canonical ``original_id`` (the smallest id of a
            text with the same words), and its ``class_id`` (the smallest id in its class).
        links: Verified pairs ``first < second`` of canonical ids. They connect each class but are not exhaustive:
            the search skips further pairs within a class that is already connected.
    """

    members: DataFrame
    links: DataFrame

    def explained(self) -> DataFrame:
        """Return ``members`` with the canonical text's degree (``n_links``) and smallest neighbour (``linked_id``)."""
        edges = self.links.union(self.links.select("second", "first")).toDF(
            "original_id", "other"
        )
        degrees = edges.groupBy("original_id").agg(
            count("*").alias("n_links"), F.min("other").alias("linked_id")
        )
        return lookup_join(
            self.members, materialize_columns(degrees), ["original_id"], "left"
        ).fillna({"n_links": 0})


def duplicate_classes(
    docs: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the key and ``class_id`` of each row, as computed by :func:`find_near_duplicates`."""
    return find_near_duplicates(docs, settings, key, text).members.select(
        col("id").alias(key), "class_id"
    )


def find_near_duplicates(
    docs: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    key: str = "doc_id",
    text: str = "text",
) -> NearDuplicates:
    """Link similar texts and cluster them into duplicate classes.

    Texts of any length are compared in full, ignoring case, whitespace and the punctuation around words.
    The threshold is inclusive. A text shorter than a shingle matches only its exact duplicates, and all null and
    empty texts form one class. Duplicate rows are preserved; a row with a null key is excluded from matching
    and has a null class. Empty input gives an empty result, and other columns are ignored.
    """
    texts = docs.select(col(key).cast("long").alias("id"), col(text).alias("text"))
    sketches = materialize_columns(
        texts.select("id", _sketch("text", settings).alias("of")).select("id", "of.*")
    )
    canonicalized = _with_canonical_ids(sketches)

    members = materialize_columns(
        _get_shared_bucket_members(canonicalized.filter("id = original"))
    )
    candidate_ids = broadcast_if_small(
        materialize_columns(members.select("id").distinct())
    )
    candidate_texts = materialize_columns(
        texts.join(candidate_ids, "id", "left_semi").dropDuplicates(["id"])
    )

    initial_pairs = materialize_columns(
        _pairs(_assign_blocks(members), _closest_pairs, settings.threshold)
    )
    initial_links = materialize_columns(
        _verify_pairs(initial_pairs, candidate_texts, settings)
    )
    components = connected_components(initial_links)

    grouped = members.join(
        broadcast_if_small(components.toDF("id", "group")), "id", "left"
    )
    grouped = grouped.withColumn("group", coalesce("group", "id"))
    layout = _compute_block_layout(grouped)
    if not (
        skewed_buckets := layout.filter("outer_blocks > 1").select("bucket")
    ).isEmpty():
        grouped = _rebucket_by_rarest_shingles(
            grouped, skewed_buckets, candidate_texts, settings
        )
        layout = _compute_block_layout(grouped)
    cross_group_pairs = _pairs(
        _blocks_across_groups(grouped, layout),
        _pairs_not_in_earlier_buckets,
        settings.threshold,
    )
    unchecked_pairs = cross_group_pairs.join(
        initial_pairs, ["first", "second"], "left_anti"
    )
    cross_group_pairs = materialize_columns(
        _verify_pairs(unchecked_pairs, candidate_texts, settings)
    )
    roots = connected_components(components.union(cross_group_pairs)).toDF(
        "original", "root"
    )

    classes = lookup_join(
        canonicalized.select("id", "original"), roots, ["original"], "left"
    )
    classes = classes.selectExpr(
        "id", "original AS original_id", "coalesce(root, original) AS class_id"
    )
    return NearDuplicates(classes, initial_links.union(cross_group_pairs))


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest key in each class from :func:`duplicate_classes`.

    If several rows have that key, only one is kept. All columns and all rows with a null key are preserved.
    """
    join_key = unique_column_name(docs, "listed")
    duplicate_keys = materialize_columns(
        duplicate_classes(docs.select(key, text).toDF("id", "text"), settings, "id")
        .groupBy("id")
        .agg(count("*").alias("n_rows"), expr("min(class_id) = id").alias("stays"))
        .filter("id IS NOT NULL AND (n_rows > 1 OR NOT stays)")
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(
            broadcast_if_small(ids.select(col("id").alias(join_key))),
            col(key) == col(join_key),
            how,
        )

    unique_docs = filter_by_ids(duplicate_keys, "left_anti")
    repeated_keys = duplicate_keys.filter("stays")
    return (
        unique_docs
        if repeated_keys.isEmpty()
        else unique_docs.union(
            filter_by_ids(repeated_keys, "left_semi").dropDuplicates([key])
        )
    )


def _sketch(text: str, settings: SimilaritySettings) -> Column:
    multipliers = (
        np.random.default_rng(settings.seed).integers(
            2**64, size=settings.n_sketches, dtype=np.uint64
        )
        | 1
    )

    def sketch_texts(texts: pa.Array) -> pa.Array:
        sequences = [
            label_occurrences(shingles)
            for shingles in shingle_sequences(texts, settings.shingle_words)
        ]
        keys = np.concatenate(
            [
                order_minhash(labelled, multipliers, settings.sketch_length)
                for labelled in sequences
            ]
        )
        fields = {
            "fingerprint": [xxhash.xxh3_128_digest(labelled) for labelled in sequences],
            "n_shingles": [len(labelled) for labelled in sequences],
            "bitmap": [parity_bitmap(labelled) for labelled in sequences],
            "buckets": list_array(keys, np.arange(len(texts) + 1) * len(multipliers)),
        }
        return pa.record_batch(fields).to_struct_array()

    return map_texts(
        text,
        sketch_texts,
        "fingerprint binary, n_shingles long, bitmap binary, buckets array<long>",
    )


def _with_canonical_ids(sketches: DataFrame) -> DataFrame:
    """Add ``original``, the smallest id of a text with the same words; null for a row without an id."""
    id_ranges = sketches.groupBy("fingerprint").agg(
        F.min("id").alias("original"), F.max("id").alias("last")
    )
    duplicates = materialize_columns(id_ranges.filter("last > original").drop("last"))
    canonical_id = when(col("id").isNotNull(), coalesce("original", "id"))
    return lookup_join(sketches, duplicates, ["fingerprint"], "left").withColumn(
        "original", canonical_id
    )


def _block_slots_per_text() -> Column:
    """Return the number of block slots that a text occupies."""
    return ceil(col("n_shingles") / TYPICAL_BITMAP_BYTES)


def _block(n_blocks: Column) -> Column:
    return pmod(xxhash64("bucket", "id"), n_blocks)


def _get_shared_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return one row per text and non-singleton ``bucket``, with ``n_blocks`` and ``earlier_buckets``."""
    postings = sketches.select("id", "n_shingles", explode("buckets").alias("bucket"))
    sizes = postings.groupBy("bucket").agg(
        count("*").alias("n_texts"), F.sum(_block_slots_per_text()).alias("room")
    )
    shared = sizes.filter("n_texts > 1").select(
        "bucket", ceil(col("room") / BLOCK_TEXTS).alias("n_blocks")
    )
    signatures = sketches.select("id", "bitmap", "buckets").dropDuplicates(["id"])
    return _with_earlier_buckets(
        lookup_join(postings, materialize_columns(shared), ["bucket"]).join(
            signatures, "id"
        )
    )


def _with_earlier_buckets(members: DataFrame) -> DataFrame:
    return members.withColumn(
        "earlier_buckets", expr("filter(buckets, other -> other < bucket)")
    ).drop("buckets")


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Assign each text to one block in each of its buckets, as a singleton group."""
    blocks = dict.fromkeys(
        ["block", "low_block", "high_block"], _block(col("n_blocks"))
    )
    return members.withColumns(
        {**blocks, "group": col("id"), "earlier_buckets": lit(None).cast("array<long>")}
    )


def _compute_block_layout(grouped: DataFrame) -> DataFrame:
    """For each multi-group bucket, return the ``largest`` group and block counts for it and for the other groups."""
    return materialize_columns(
        grouped.groupBy("bucket", "group")
        .agg(F.sum(_block_slots_per_text()).alias("room"))
        .groupBy("bucket")
        .agg(
            max_by("group", "room").alias("largest"),
            ceil(F.max("room") / BLOCK_TEXTS).alias("inner_blocks"),
            ceil((F.sum("room") - F.max("room")) / BLOCK_TEXTS).alias("outer_blocks"),
        )
        .filter("outer_blocks > 0")
    )


def _rebucket_by_rarest_shingles(
    grouped: DataFrame,
    skewed_buckets: DataFrame,
    texts: DataFrame,
    settings: SimilaritySettings,
) -> DataFrame:
    """Rebucket the texts in ``skewed_buckets`` by their rarest shingles (prefix filtering).

    With shingles in one global order, rarest first, those before two texts' first common shingle cannot be aligned.
    At threshold ``t`` they may make up at most ``1 - t`` of either text and ``(1 - t) / (1 + t)`` of both combined,
    so a text is pruned from a bucket if its ``slack`` plus the bucket's maximum ``slack`` is negative.
    """
    skewed_docs = lookup_join(grouped, skewed_buckets, ["bucket"], "left_semi").select(
        "id", "group", "n_shingles", "bitmap"
    )
    skewed_docs = materialize_columns(skewed_docs.dropDuplicates(["id"]))
    postings = _build_shingle_buckets(
        texts.join(broadcast_if_small(skewed_docs.select("id", "group")), "id"),
        settings,
    )

    doc_window = Window.partitionBy("id")
    tolerance = 1 - settings.threshold
    size = F.sum("weight").over(doc_window)
    offset = F.sum("weight").over(
        doc_window.orderBy("is_shared", "n_holders", "bucket")
    ) - col("weight")
    in_prefix = offset <= tolerance * size + 1e-6
    slack = tolerance / (1 + settings.threshold) * size - offset
    prefixes = postings.select(
        "id",
        "bucket",
        slack.alias("slack"),
        (col("is_shared") & in_prefix).alias("is_needed"),
    )
    prefixes = materialize_columns(prefixes.filter("is_needed"))
    max_slack = materialize_columns(
        prefixes.groupBy("bucket").agg(F.max("slack").alias("most"))
    )
    candidates = lookup_join(prefixes, max_slack, ["bucket"]).filter(
        "slack + most >= -1e-6"
    )
    rebucketed = skewed_docs.join(
        candidates.groupBy("id").agg(collect_set("bucket").alias("buckets")), "id"
    )
    rebucketed = _with_earlier_buckets(
        rebucketed.withColumn("bucket", explode("buckets"))
    )
    return (
        lookup_join(grouped, skewed_buckets, ["bucket"], "left_anti")
        .select(rebucketed.columns)
        .union(materialize_columns(rebucketed))
    )


def _build_shingle_buckets(texts: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Bucket each text's shingles. Those found in the same set of texts, as in a common passage, share a ``bucket``.

    ``weight`` counts the bucket's shingles, ``n_holders`` its texts, and ``is_shared`` flags buckets that span groups.
    """

    def label_shingles(batch: pa.Array) -> pa.Array:
        sequences = [
            label_occurrences(shingles)
            for shingles in shingle_sequences(batch, settings.shingle_words)
        ]
        return list_array(
            np.concatenate(sequences).view(np.int64),
            lengths_to_offsets([len(seq) for seq in sequences]),
        )

    postings = texts.select(
        "id",
        "group",
        explode(map_texts("text", label_shingles, "array<long>")).alias("shingle"),
    )
    shingle_stats = postings.groupBy("shingle").agg(
        bit_xor(xxhash64("id")).alias("bucket"),
        count("*").alias("n_holders"),
        (F.min("group") < F.max("group")).alias("is_shared"),
    )
    annotated = lookup_join(
        postings,
        materialize_columns(shingle_stats.filter("is_shared")),
        ["shingle"],
        "left",
    )
    bucket_weights = annotated.groupBy("id", "bucket", "n_holders", "is_shared").agg(
        count("*").alias("weight")
    )
    return bucket_weights.fillna({"is_shared": False})


def _blocks_across_groups(grouped: DataFrame, layout: DataFrame) -> DataFrame:
    """Replicate each text to the block pairs needed for cross-group comparison.

    Texts outside a bucket's largest group fill its first blocks. Blocks of that group are never paired together.
    """
    is_inner = col("group") == col("largest")
    n_inner = col("inner_blocks")
    n_outer = col("outer_blocks")
    return (
        lookup_join(grouped, layout, ["bucket"])
        .withColumn(
            "block",
            when(is_inner, n_outer + _block(n_inner)).otherwise(_block(n_outer)),
        )
        .withColumn(
            "other",
            explode(
                sequence(
                    lit(0), when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
                )
            ),
        )
        .withColumns(
            {
                "low_block": least("block", "other"),
                "high_block": greatest("block", "other"),
            }
        )
    )


def _pairs(
    members: DataFrame,
    select_pairs: Callable[[list[_BucketMember], float], list[_Pair]],
    threshold: float,
) -> DataFrame:
    """Apply ``select_pairs`` to the members of each block pair and return the distinct ``(first, second)`` rows."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            _BucketMember(*row)
            for batch in batches
            for row in zip(*[values.to_pylist() for values in batch.columns])
        )
        pair_buffer = set()
        for _, block_members in groupby(rows, key=lambda member: member[:3]):
            pair_buffer.update(select_pairs(list(block_members), threshold))
            if len(pair_buffer) >= BLOCK_TEXTS**2:
                yield _pair_batch(pair_buffer)
                pair_buffer = set()
        yield _pair_batch(pair_buffer)

    partition_cols = _BucketMember._fields[:3]
    ordered = (
        members.select(*_BucketMember._fields)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "n_shingles", "id")
    )
    return ordered.mapInArrow(process_partition, "first long, second long").distinct()


def _pair_batch(pairs: set[_Pair]) -> pa.RecordBatch:
    ids = np.sort(np.array(list(pairs), np.int64).reshape(-1, 2))
    return pa.record_batch({"first": ids[:, 0], "second": ids[:, 1]})


def _closest_pairs(members: list[_BucketMember], threshold: float) -> list[_Pair]:
    """Return a spanning forest of the candidate pairs, choosing the closest pairs first."""
    pairs = _find_candidate_pairs(members, threshold)
    return [
        (members[i].id, members[j].id)
        for i, j in spanning_forest(pairs, len(members)).tolist()
    ]


def _pairs_not_in_earlier_buckets(
    members: list[_BucketMember], threshold: float
) -> list[_Pair]:
    """Return the candidate pairs that do not also share an earlier bucket."""
    pairs = (
        (members[i], members[j])
        for i, j in _find_candidate_pairs(members, threshold).tolist()
    )
    return [
        (left.id, right.id)
        for left, right in pairs
        if set(left.earlier_buckets).isdisjoint(right.earlier_buckets)
    ]


def _find_candidate_pairs(members: list[_BucketMember], threshold: float) -> np.ndarray:
    """Return the index pairs that pass the group, length and bitmap filters, ordered by bitmap Hamming distance.

    ``members`` must be sorted by length.
    """
    sizes, blocks, groups = np.array(
        [(member.n_shingles, member.block, member.group) for member in members]
    ).T
    is_single_block = members[0].low_block == members[0].high_block
    ends = np.searchsorted(sizes, sizes / threshold + 1e-9, "right")
    candidates = [np.empty((3, 0), np.int64)]
    for n_words, indices in groupby(
        range(len(members) - 1), key=lambda i: len(members[i].bitmap) // 8
    ):
        indices = list(indices)
        bitmaps = np.array(
            [
                fold_bitmap(member.bitmap, n_words)
                for member in members[indices[0] : ends[indices[-1]]]
            ]
        )
        for i in indices:
            window = slice(i + 1, ends[i])
            window_bitmaps = bitmaps[i + 1 - indices[0] : ends[i] - indices[0]]
            distances = np.bitwise_count(window_bitmaps ^ bitmaps[i - indices[0]]).sum(
                axis=1, dtype=np.int64
            )
            is_eligible = (groups[window] != groups[i]) & (
                is_single_block | (blocks[window] != blocks[i])
            )
            matches = np.flatnonzero(
                is_eligible
                & (distances <= max_edit_distance(sizes[i] + sizes[window], threshold))
            )
            candidates.append(
                [np.full(len(matches), i), i + 1 + matches, distances[matches]]
            )
    candidates = np.concatenate(candidates, axis=1)
    return candidates[:2, np.argsort(candidates[2], kind="stable")].T


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return the pairs whose full-text alignment meets the similarity threshold."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunk_by_size(
                byte_lengths(batch["first_text"]) + byte_lengths(batch["second_text"]),
                MEGABYTE,
            ):
                chunk = batch[rows]
                encoded_texts = pa.concat_arrays(
                    [chunk["first_text"], chunk["second_text"]]
                ).dictionary_encode()
                sequences = shingle_sequences(
                    encoded_texts.dictionary, settings.shingle_words
                )
                index_pairs = encoded_texts.indices.to_numpy().reshape(2, -1).T
                is_similar = [
                    are_similar(sequences[i], sequences[j], settings.threshold)
                    for i, j in index_pairs
                ]
                yield chunk.select(["first", "second"]).filter(pa.array(is_similar))

    for side in ("first", "second"):
        pairs = pairs.join(
            texts.select(
                col("id").alias(side), sanitize_text("text").alias(f"{side}_text")
            ),
            side,
        )
    return pairs.mapInArrow(verify_partition, "first long, second long")
