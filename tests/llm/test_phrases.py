"""Test that phrase mining matches brute-force counts regardless of sharding. All texts are synthetic."""

import random
import re
from collections import Counter

import pytest

from calibrant.llm import phrases, queries
from calibrant.llm.phrases import (
    MiningSettings,
    score_collocations,
    frequent_phrases,
    top_collocations,
)
from calibrant.llm.sql import PHRASE_COLLOCATIONS_SQL
from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, Document, write_corpus
from tests.support import assert_matches_sql, collect_sorted_rows

TEXT_FRAGMENTS = [
    "new york ",
    "New York city ",
    "of ",
    "the ",
    "É ",
    "é ",
    "a\t",
    "a ",
    "b",
    "ad hoc plan of ",
]
TEXT_FRAGMENTS += ".,;:!?\n\x0b"


def generate_texts(n_texts: int) -> list[str]:
    rng = random.Random(3)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, [6] * 10 + [1] * 8, k=rng.randrange(60)))
        for _ in range(n_texts)
    ]


def reference_phrase_counts(rows: list[tuple], mining: MiningSettings) -> list[tuple]:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                sizes = range(min(mining.max_words, len(words) - start) + 1)
                counts.update(
                    (
                        "und" if lang is None else lang,
                        " ".join(words[start : start + size]),
                    )
                    for size in sizes
                )
    return sorted(
        (*key, count)
        for key, count in counts.items()
        if count >= mining.min_count or not key[1]
    )


@pytest.mark.parametrize(
    ("shard_bytes", "filter_bits", "mining"),
    [
        (10**6, 2**28, MiningSettings()),
        (9000, 2**28, MiningSettings(300, 5)),
        (300, 2**28, MiningSettings(7)),
        (300, 64, MiningSettings(1, 2)),
    ],
)
def test_counts_are_exact_across_shard_sizes_and_with_saturated_filter(
    table, monkeypatch, shard_bytes, filter_bits, mining
):
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(phrases, "MAX_FILTER_BITS", filter_bits)
    monkeypatch.setattr(phrases, "FEWEST_BITS_PER_CANDIDATE", 0)
    texts = [
        *generate_texts(400),
        *EDGE_CASE_TEXTS,
        *["same old row"] * 200,
        "la " * 20_000 + "last words " * 30,
    ]
    rows = [
        (["en", "en", "fr", None, "und", ""][i % 6], text)
        for i, text in enumerate(texts)
    ]
    input_df = table("tongue string, body string", rows).selectExpr(
        "*", "1 AS text", "2 AS lang", "3 AS count"
    )
    assert collect_sorted_rows(
        frequent_phrases(input_df.repartition(3), mining, "body", "tongue")
    ) == reference_phrase_counts(rows, mining)


@pytest.mark.parametrize(
    ("shard_bytes", "mining"), [(9000, MiningSettings()), (1500, MiningSettings(1, 2))]
)
def test_counts_are_exact_when_candidates_exceed_filter_capacity(
    table, monkeypatch, setting, shard_bytes, mining
):
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(phrases, "MAX_FILTER_BITS", 64)
    monkeypatch.setattr(
        phrases,
        "_as_filter",
        lambda *_: pytest.fail("The candidates should stay distributed."),
    )
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    texts = [
        *generate_texts(400),
        *EDGE_CASE_TEXTS,
        *["same old row"] * 200,
        "la " * 20_000 + "last words " * 30,
        *[None] * 99,
    ]
    rows = [
        (["en", "en", "fr", None, "und", ""][i % 6], text)
        for i, text in enumerate(texts)
    ]
    input_df = table("lang string, text string", rows).selectExpr(
        "*", "1 AS shard", "2 AS bucket"
    )
    result_df = frequent_phrases(input_df.union(input_df), mining)
    assert collect_sorted_rows(result_df) == reference_phrase_counts(rows * 2, mining)


def test_finds_evenly_distributed_phrase_at_minimum_support(table, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_BYTES", 1)
    rows = [
        ("en", "thin spread. " * 5 + f"one short{i and ''}. " + "one short. " * 4)
        for i in range(6)
    ]
    actual = dict(
        collect_sorted_rows(
            frequent_phrases(table("lang string, text string", rows)), "phrase", "count"
        )
    )
    assert actual == {"": 120, "thin": 30, "spread": 30, "thin spread": 30, "one": 30}


def test_collocations_handle_splits_ties_subsumed_phrases_and_int64_overflow(table):
    large_count = 4 * 10**18
    counts = {
        "": 999,
        "a": 100,
        "b": 100,
        "c": 100,
        "a b": 50,
        "b c": 51,
        "a b c": 40,
        "c a": 51,
        "c c": 30,
    }
    rows = [("en", *entry) for entry in counts.items()] + [
        ("xx", phrase, large_count) for phrase in ("", "z", "z z")
    ]
    top_df = top_collocations(
        score_collocations(table("lang string, phrase string, count long", rows)),
        per_language=3,
    )
    assert collect_sorted_rows(
        top_df, "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    ) == [
        ("en", 1, "a b c", 40, 100, 51, 999, 529_801),
        ("en", 2, "b c", 51, 100, 100, 999, 510_000),
        ("en", 3, "c a", 51, 100, 100, 999, 510_000),
        ("xx", 1, "z z", large_count, large_count, large_count, large_count, 1_000_000),
    ]


@pytest.mark.parametrize("huge", [False, True])
def test_query_matches_reference_sql(spark, tmp_path, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    rows = [
        Document(doc_id, text, None, None, None)
        for doc_id, text in enumerate([*generate_texts(1500), *EDGE_CASE_TEXTS])
    ]
    corpus_dir = write_corpus(tmp_path, rows, [])
    assert_matches_sql(
        queries.phrase_collocations(spark, corpus_dir),
        corpus_dir,
        PHRASE_COLLOCATIONS_SQL,
    )


def test_empty_table_returns_no_phrases(spark, empty_corpus_tables):
    assert queries.phrase_collocations(spark, empty_corpus_tables).collect() == []
