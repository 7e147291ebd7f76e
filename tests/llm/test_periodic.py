"""Test longest common extensions and periodic runs against brute-force references. All texts are synthetic."""

import hashlib
import os
import random
import re
from fractions import Fraction
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from calibrant.llm import periodic
from calibrant.llm.extensions import (
    DIFFERENCE_COVER,
    MODULUS,
    LongestCommonExtensionIndex,
)
from calibrant.llm.periodic import RepetitionSettings, periodic_runs, collapse_repeats
from calibrant.llm.queries import periodic_run_report
from tests.llm.made_up_corpus import EDGE_CASE_TEXTS
from tests.support import get_physical_plan, collect_sorted_rows


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_runs(
    words: list[str], repetition: RepetitionSettings = RepetitionSettings()
) -> tuple[list[tuple], str]:
    runs = []
    for period in range(1, len(words) // repetition.min_repeats + 1):
        for is_match, positions in groupby(
            range(len(words) - period), lambda i: words[i] == words[i + period]
        ):
            start, *rest = positions
            span = words[start : start + len(rest) + 1 + period]
            if is_match and len(span) >= max(
                repetition.min_words, repetition.min_repeats * period
            ):
                if not any(span[shift:] == span[:-shift] for shift in range(1, period)):
                    runs.append((start, len(span), period))
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return sorted(runs, key=lambda run: run[::2]), " ".join(
        word for i, word in enumerate(words) if i not in dropped
    )


def reference_report(doc_id: int, words: list[str]) -> tuple:
    runs, collapsed = reference_runs(words)
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    lines = "".join("{},{},{}\n".format(*run) for run in runs)
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in (lines, collapsed)]
    return (
        doc_id,
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        *digests,
    )


def generate_repetitive_texts() -> list[str | None]:
    rng = random.Random(12)

    def generate_nested_repeats(depth: int) -> list[str]:
        parts = [
            generate_nested_repeats(depth - 1) if depth else [rng.choice("abé")]
            for _ in range(rng.randint(1, 3))
        ]
        return (sum(parts, []) * rng.choice([1, 1, 2, 4, 5, 9]))[rng.randrange(2) : 400]

    texts = [
        rng.choice(" \t\n").join(generate_nested_repeats(rng.randrange(4)))
        for _ in range(250)
    ]
    return [
        *texts,
        *texts[:5],
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a x b b b b b b",
        "A a A a A a A a",
    ]


def test_difference_cover_generates_every_residue():
    assert {
        (a - b) % MODULUS for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(MODULUS))


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from([0, 1, 256]), max_size=5), st.integers(1, 70)
        ),
        max_size=4,
    )
)
def test_longest_common_extensions_match_brute_force(segments):
    symbols = [symbol for unit, repeats in segments for symbol in unit * repeats]
    pairs = np.random.default_rng(0).integers(len(symbols) + 1, size=(400, 2))
    pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    expected = [len(os.path.commonprefix([symbols[i:], symbols[j:]])) for i, j in pairs]
    assert (
        LongestCommonExtensionIndex(np.array(symbols, np.int64)).of(*pairs.T).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "repetition",
    [RepetitionSettings(), RepetitionSettings(2, 0), RepetitionSettings(3, 25)],
)
def test_runs_and_collapsed_texts_match_brute_force(docs, monkeypatch, repetition):
    monkeypatch.setattr(periodic, "GRID_POINTS_AT_ONCE", 1000)
    texts = generate_repetitive_texts()
    actual = collect_sorted_rows(
        docs(texts).select("doc_id", periodic_runs("text", repetition))
    )
    assert [tuple(result) for _, result in actual] == [
        reference_runs(split_words(text), repetition) for text in texts
    ]


def test_collapse_repeats_preserves_original_whitespace(docs):
    def reference_collapse(text: str) -> str:
        runs = reference_runs(split_words(text))[0]
        dropped = {
            i
            for start, length, period in runs
            for i in range(start + period, start + length)
        }
        segments = re.findall(r"\s*\S+|\s+", text, re.ASCII)
        return "".join(
            segment for i, segment in enumerate(segments) if i not in dropped
        )

    texts = [
        *generate_repetitive_texts(),
        "# Title\n\n" + "  so on\r\n" * 100_000 + "\n\tThé end \n",
    ]
    actual = [
        collapsed
        for _, collapsed in collect_sorted_rows(
            docs(texts).select("doc_id", collapse_repeats("text"))
        )
    ]
    assert actual[:-1] == [reference_collapse(text or "") for text in texts[:-1]]
    assert actual[-1] == "# Title\n\n  so on\r\n\n\tThé end \n"
    assert collect_sorted_rows(docs([None, ""]).select(collapse_repeats("text"))) == [
        ("",),
        ("",),
    ]
    assert docs([]).select(collapse_repeats("text")).collect() == []


def test_report_preserves_edge_case_rows_without_shuffle(table):
    rows = [
        *enumerate(generate_repetitive_texts()),
        (None, "x " * 6),
        (7, "x y " * 4),
        (7, "x y " * 4),
    ]
    input_df = table("doc_id long, text string", rows).selectExpr(
        "*", "1 AS found", "2 AS runs", "3 AS top"
    )
    report_df = periodic_run_report(input_df)
    expected = [reference_report(doc_id, split_words(text)) for doc_id, text in rows]
    assert sorted(collect_sorted_rows(report_df), key=str) == sorted(
        expected, key=str
    ) and "Exchange" not in get_physical_plan(report_df)
    assert periodic_run_report(input_df.limit(0)).collect() == []


def test_very_long_texts_are_scanned_without_truncation(docs):
    unit = " ".join(map(str, range(30_000)))
    texts = ["ha " * 200_000, f"intro {unit} {unit} {unit} {unit} " + "bye now " * 4]
    actual = [
        tuple(result)
        for _, result in collect_sorted_rows(
            docs(texts).select("doc_id", periodic_runs("text"))
        )
    ]
    assert actual == [
        ([(0, 200_000, 1)], "ha"),
        ([(1, 120_000, 30_000), (120_001, 8, 2)], f"intro {unit} bye now"),
    ]
