"""Test near-duplicate classes against brute-force pairwise alignment."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from calibrant.llm import components, near_duplicates, queries, shingles
from calibrant.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    duplicate_classes,
    find_near_duplicates,
)
from tests.llm.made_up_corpus import apply_random_edits, generate_words
from tests.support import collect_sorted_rows


def count_aligned_words(first, second) -> int:
    row = [0] * (len(second) + 1)
    for item in first:
        prev_row, row = row, [0]
        for i, other in enumerate(second):
            row.append(
                prev_row[i] + 1 if item == other else max(prev_row[i + 1], row[i])
            )
    return row[-1]


def meets_jaccard_threshold(
    n_shared: int, first, second, threshold=Fraction(4, 5)
) -> bool:
    return n_shared >= threshold * (len(first) + len(second) - n_shared)


def reference_duplicate_classes(texts: dict[int, str | None]) -> list[tuple]:
    words_by_id = {
        doc_id: (text or "").lower().encode().split() for doc_id, text in texts.items()
    }
    shingles_by_id = {
        doc_id: [hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))]
        for doc_id, words in words_by_id.items()
    }
    shingle_sets, classes = {
        doc_id: set(hashes) for doc_id, hashes in shingles_by_id.items()
    }, {doc_id: doc_id for doc_id in texts}
    for left, right in itertools.combinations(texts, 2):
        if classes[left] == classes[right] or shingle_sets[left].isdisjoint(
            shingle_sets[right]
        ):
            continue
        pair = shingles_by_id[left], shingles_by_id[right]
        if meets_jaccard_threshold(
            sum(shingle in shingle_sets[right] for shingle in shingles_by_id[left]),
            *pair,
        ) and meets_jaccard_threshold(count_aligned_words(*pair), *pair):
            low, high = sorted((classes[left], classes[right]))
            classes = {
                doc_id: low if class_id == high else class_id
                for doc_id, class_id in classes.items()
            }
    return sorted(classes.items())


def test_query_finds_exactly_the_injected_duplicates(spark, corpus, corpus_tables):
    expected = [
        (doc_id, class_id, doc_id == class_id)
        for doc_id, class_id in reference_duplicate_classes(
            {doc.doc_id: doc.text for doc in corpus}
        )
    ]
    rows_by_id = {
        row.doc_id: row
        for row in queries.near_duplicates(spark, corpus_tables).collect()
    }
    assert sorted(row[:3] for row in rows_by_id.values()) == expected
    assert sum(not is_kept for *_, is_kept in expected) == 3 + 5 + 2
    texts = {doc.doc_id: doc.text for doc in corpus}
    for duplicate, original in (
        (rows_by_id[doc_id], rows_by_id[rows_by_id[doc_id].class_id])
        for doc_id in range(1000, 1008)
    ):
        if texts[duplicate.doc_id] == texts[original.doc_id]:
            assert duplicate[3:] == original[3:] == (original.doc_id, 0, None)
        else:
            assert (duplicate[3:], original[3:]) == (
                (duplicate.doc_id, 1, original.doc_id),
                (original.doc_id, 1, duplicate.doc_id),
            )


def test_preserves_links_when_buckets_span_multiple_blocks(
    docs, monkeypatch, as_if_huge
):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 6)
    rng = random.Random(8)
    original = generate_words(rng, 90)
    passage = generate_words(rng, 55)
    variants = [
        apply_random_edits(rng, original, rng.randint(0, 5)) for _ in range(120)
    ]
    edit_chain = list(
        itertools.accumulate(
            range(25),
            lambda words, _: apply_random_edits(rng, words, 2),
            initial=generate_words(rng, 100),
        )
    )
    overlapping = [passage + generate_words(rng, rng.randint(3, 25)) for _ in range(40)]
    texts = [
        " ".join(words)
        for words in [
            *variants,
            *edit_chain,
            *overlapping,
            original[45:] + original[:45],
        ]
    ]
    rng.shuffle(texts)
    expected = reference_duplicate_classes(dict(enumerate(texts)))
    result = find_near_duplicates(docs(texts))
    assert (
        collect_sorted_rows(result.members, "id", "class_id") == expected
        and 20 < len({class_id for _, class_id in expected}) < 120
    )
    links = collect_sorted_rows(result.links)
    assert all(
        reference_duplicate_classes({doc_id: texts[doc_id] for doc_id in link})[1]
        == link[::-1]
        for link in links[::10]
    )
    edges = np.array(links + collect_sorted_rows(result.members, "id", "original_id"))
    assert list(enumerate(components.local_roots(*edges.T, len(texts)))) == expected


def test_shared_passage_does_not_trigger_all_pairs_comparison(docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 8)
    rng = random.Random(11)
    row_counts = []
    build_blocks = near_duplicates._blocks_across_groups

    def build_blocks_spy(*tables):
        row_counts.append(build_blocks(*tables).count())
        return build_blocks(*tables)

    monkeypatch.setattr(near_duplicates, "_blocks_across_groups", build_blocks_spy)
    passage = generate_words(rng, 80)
    suffixes = [
        [f"w{doc_id}x{i}" for i in range(25 if doc_id >= 5 else 4 * doc_id)]
        for doc_id in range(400)
    ]
    texts = [" ".join(passage + suffix) for suffix in suffixes]
    assert collect_sorted_rows(duplicate_classes(docs(texts))) == [
        (doc_id, doc_id if doc_id >= 5 else 0) for doc_id in range(len(texts))
    ]
    assert row_counts[0] < len(texts)


def test_passage_combinations_are_compared_only_when_sharing_a_rare_passage(
    docs, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 8)
    rng = random.Random(12)
    block_dfs = []
    build_blocks = near_duplicates._blocks_across_groups
    monkeypatch.setattr(
        near_duplicates,
        "_blocks_across_groups",
        lambda *args: block_dfs.append(build_blocks(*args)) or block_dfs[0],
    )
    header = generate_words(rng, 90)
    passages = [[f"p{passage_id}x{i}" for i in range(10)] for passage_id in range(150)]
    combinations = [rng.sample(passages, 3) for _ in range(500)]
    combinations += [
        [*combination[:2], rng.choice(passages)] for combination in combinations[:40]
    ]
    texts = [
        " ".join(itertools.chain(header, *combination)) for combination in combinations
    ]
    expected = reference_duplicate_classes(dict(enumerate(texts)))
    assert (
        collect_sorted_rows(duplicate_classes(docs(texts))) == expected
        and sum(doc_id != class_id for doc_id, class_id in expected) >= 40
    )
    assert block_dfs[0].count() < SimilaritySettings().n_sketches * len(texts)


def test_shorter_shingles_match_texts_with_every_twentieth_word_changed(docs):
    words = generate_words(random.Random(13), 400)
    texts = [
        words,
        ["other" if i % 20 == 7 else word for i, word in enumerate(words)],
        sorted(words),
    ]
    assert collect_sorted_rows(
        duplicate_classes(
            docs(map(" ".join, texts)), SimilaritySettings(shingle_words=2)
        )
    ) == [(0, 0), (1, 0), (2, 2)]


def test_deduplicates_edge_case_rows_and_preserves_columns(table):
    long_doc = generate_words(random.Random(9), 100_000)
    numbered = [f"w{i}" for i in range(14)]
    texts = [
        (1, None),
        (2, " "),
        (3, "Short,  Text!"),
        (4, "short\ntext"),
        (5, "short text too"),
        *[(6, " ".join(long_doc))] * 2,
        (7, " ".join(apply_random_edits(random.Random(9), long_doc, 500))),
        (8, " ".join(long_doc[:70_000])),
        # Sharing 8 of 10 shingles exactly meets the threshold; 7 of 10 falls below it.
        (9, " ".join(numbered)),
        (10, " ".join(numbered[:12])),
        (11, " ".join(numbered[3:])),
        *[(None, "short text")] * 2,
    ]
    input_df = table(
        "doc_id int, text string, id string, listed int, class_id int",
        [(*row, "x", 0, 0) for row in texts],
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "id") == [
        (doc_id, "x") for doc_id in (None, None, 1, 3, 5, 6, 8, 9, 11)
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    *[st.lists(st.integers(1, 4), min_size=1, max_size=30)] * 2,
    st.sampled_from(["0.3", "0.5", "0.8"]),
)
def test_alignment_is_exact_and_bitmap_distance_is_a_lower_bound(
    first, second, threshold
):
    n_aligned = count_aligned_words(first, second)
    arrays = [np.array(sequence, np.uint64) for sequence in (first, second)]
    distance = len(first) + len(second) - 2 * n_aligned
    assert shingles.are_similar(*arrays, float(threshold)) == meets_jaccard_threshold(
        n_aligned, first, second, Fraction(threshold)
    )
    assert (
        shingles.banded_distance(*arrays, distance)
        == distance
        <= shingles.banded_distance(*arrays, 2)
    )
    first_bitmap, second_bitmap = (
        shingles.fold_bitmap(
            shingles.parity_bitmap(shingles.label_occurrences(array)), 1
        )
        for array in arrays
    )
    assert np.bitwise_count(first_bitmap ^ second_bitmap).sum() <= distance


def test_sketch_collision_rate_reflects_similarity_order_and_repeats():
    words = [f"w{i}" for i in range(2000)]
    blocks_reversed = [
        word for start in range(1900, -1, -100) for word in words[start : start + 100]
    ]
    multipliers = (
        np.random.default_rng(0).integers(2**64, size=2000, dtype=np.uint64) | 1
    )
    texts = pa.array(map(" ".join, [words, words[:1600], blocks_reversed, words * 2]))
    labelled = map(shingles.label_occurrences, shingles.shingle_sequences(texts, 5))
    signatures = [
        shingles.order_minhash(sequence, multipliers, 5) for sequence in labelled
    ]
    shortened, reordered, doubled = (
        np.mean(signature == signatures[0]) for signature in signatures[1:]
    )
    assert (
        shortened == pytest.approx(0.8**5, abs=0.04)
        and reordered < 0.01
        and doubled < 0.06
    )
    with pytest.raises(ValueError):
        SimilaritySettings(threshold=0)


def test_connected_components_handles_long_paths_and_hubs_across_tasks(
    table, monkeypatch, as_if_huge
):
    monkeypatch.setattr(components, "LINKS_PER_CONTRACTION", 5)
    path = random.Random(10).sample(range(40), 40)
    edges = [
        *itertools.pairwise(path),
        *((199, leaf) for leaf in range(100, 199)),
        (300, 300),
        (-1, -2),
        (-2, -1),
    ]
    expected = [
        (-1, -2),
        *((node, 0) for node in range(1, 40)),
        *((node, 100) for node in range(101, 200)),
    ]
    assert (
        collect_sorted_rows(
            components.connected_components(table("a long, b long", edges))
        )
        == expected
    )
