"""Test that the license scan finds every phrase and every block found by a brute-force comparison."""

import random

import pytest

from calibrant.llm import queries
from calibrant.llm.licenses import scan_licenses
from calibrant.llm.sql import LICENSE_SCAN_SQL
from tests.llm.made_up_corpus import Document, write_corpus
from tests.support import assert_matches_sql, collect_sorted_rows


def test_query_matches_reference_sql(spark, corpus_tables):
    assert_matches_sql(
        queries.license_scan(spark, corpus_tables), corpus_tables, LICENSE_SCAN_SQL
    )


def test_query_matches_worked_examples(spark, tmp_path):
    wrapped = "Permission is hereby granted, free of\ncharge, to any person obtaining a copy of this\nprogram and"
    cases = {
        None: (0, 0, None, None, "", "", 0.0),
        "": (0, 0, None, None, "", "", 0.0),
        "CC-BY, cc by; ALL\nrights_reserved": (
            7,
            3,
            0,
            4,
            "cc-by,reserved",
            "cc-by,reserved",
            1.0,
        ),
        "écc by, general publİc license": (5, 0, None, None, "", "", 0.0),
        "Licensed under CC BY-NC 4.0.": (7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc", 1.0),
        f"{wrapped} associated documentation files": (
            20,
            0,
            None,
            None,
            "",
            "mit",
            18 / 19,
        ),
        "the word " * 50_000
        + "General Public License": (100_003, 1, 100_000, 100_000, "gpl", "gpl", 1.0),
    }
    corpus_dir = write_corpus(
        tmp_path,
        [Document(doc_id, text, None, None, None) for doc_id, text in enumerate(cases)],
        [],
    )
    assert collect_sorted_rows(queries.license_scan(spark, corpus_dir)) == [
        (doc_id, *row) for doc_id, row in enumerate(cases.values())
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.75, 1.0])
def test_candidate_filters_have_no_false_negatives(docs, threshold):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(24)]
    templates = {
        " ".join(rng.sample(words[:16], size)): f"t{size}" for size in (1, 3, 4, 6, 8)
    }
    texts = [
        rng.choices(words, range(24, 0, -1), k=rng.randrange(60)) for _ in range(60)
    ]
    expected = [
        sorted(
            (start, label, containment)
            for start in range(0, len(text), 8)
            for template, label in templates.items()
            for template_words in [set(template.split())]
            if (
                containment := len(
                    template_words.intersection(text[start : start + 16])
                )
                / len(template_words)
            )
            >= threshold
        )
        for text in texts
    ]
    scanned_df = scan_licenses(
        docs(map(" ".join, texts)), templates, threshold=threshold
    )
    assert collect_sorted_rows(scanned_df, "doc_id", "matches") == list(
        enumerate(expected)
    )


def test_handles_duplicate_rows_null_keys_and_column_collisions(table):
    schema = "id int, body string, row int, key int, matches int"
    notice = "Released under the MIT License"
    input_df = table(
        schema,
        [(1, notice, 0, 0, 0), (1, notice, 0, 0, 0), (None, "cc by", None, None, None)],
    )
    assert collect_sorted_rows(scan_licenses(input_df, key="id", text="body")) == [
        (None, 2, [(0, "cc-by")], []),
        *[(1, 5, [], [(0, "mit", 1.0)])] * 2,
    ]


@pytest.mark.parametrize(
    "arguments", [{"threshold": 0}, {"templates": {"...": "none"}}, {"phrases": {}}]
)
def test_rejects_invalid_arguments(docs, arguments):
    with pytest.raises(ValueError):
        scan_licenses(docs([]), **arguments)
