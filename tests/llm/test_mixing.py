"""Test that targets are allocated by weight, flows are optimal, and document sampling approximates the targets."""

import itertools
import random
from collections import Counter

import pytest

from calibrant.llm import flow, queries
from calibrant.llm.mixing import Mixture, source_targets
from tests.support import assert_same_rows, group_rows_by, collect_sorted_rows


def reference_targets(sizes: dict, weights: dict, budget: float) -> dict:
    capped = {}
    while len(capped) < len(sizes):
        scale = (budget - sum(capped.values())) / sum(
            weights[name] for name in sizes if name not in capped
        )
        newly_capped = {
            name: 2 * sizes[name]
            for name in sizes.keys() - capped
            if scale * weights[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return {name: capped.get(name, scale * weights[name]) for name in sizes}
        capped |= newly_capped
    return capped


def test_query_meets_source_targets_within_tolerance(spark, corpus, corpus_tables):
    rows = queries.source_mix(spark, corpus_tables).collect()
    assert sorted(row[:2] for row in rows) == [
        (doc.doc_id, len((doc.text or "").encode().split())) for doc in corpus
    ]
    rows_by_source = group_rows_by(rows, "source")
    sizes = {
        name: sum(row.size for row in source_rows)
        for name, source_rows in rows_by_source.items()
    }
    targets = reference_targets(
        sizes,
        {"Zines": 3, "books": 1, "web": 2, "é": 3, None: 1},
        1.5 * sum(sizes.values()),
    )
    for name, source_rows in rows_by_source.items():
        assert all(
            row.source_size == sizes[name]
            and row.target == pytest.approx(targets[name])
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[name])
            <= max(row.size for row in source_rows) / 2 + 1
        )
        repeats = {row.taken / row.size for row in source_rows if row.size}
        assert repeats <= {0, 1} or repeats <= {1, 2}


@pytest.mark.parametrize(
    ("budget", "expected"), [(120, [0, 20, 60, 40, 0]), (9999, [0, 20, 60, 2000, 0])]
)
def test_redistributes_excess_until_no_source_exceeds_cap(table, budget, expected):
    rows = [
        (None, 0, 1.0),
        ("a", 10, 3.0),
        ("b", 30, 2.0),
        ("c", 1000, 1.0),
        ("d", 50, None),
    ]
    targets_df = source_targets(
        table("source string, source_size long, weight double", rows), budget
    )
    assert_same_rows(
        collect_sorted_rows(targets_df, "source", "target"),
        [(row[0], target) for row, target in zip(rows, expected)],
    )


@pytest.mark.parametrize("seed", range(25))
def test_route_tokens_finds_min_cost_max_flow(seed, monkeypatch):
    monkeypatch.setattr(flow, "STEPS_PER_EPOCH", 6)
    rng = random.Random(seed)
    sizes = {pool: rng.randint(0, 3) for pool in "pqr"}
    quotas = {source: rng.randint(0, 5) for source in "xyz"}
    routes = rng.sample(list(itertools.product(sizes, quotas)), 5)

    def compute_objective(amounts):
        totals = Counter()
        for route, amount in zip(routes, amounts):
            totals.update(dict.fromkeys(route, amount))
        if any(totals[name] > 2 * sizes[name] for name in sizes) or any(
            totals[name] > quotas[name] for name in quotas
        ):
            return 1, 0
        return -sum(amounts), sum(
            6 * token // sizes[pool]
            for pool in sizes
            for token in range(1, totals[pool] + 1)
        )

    candidate_flows = itertools.product(
        *[range(min(2 * sizes[pool], quotas[source]) + 1) for pool, source in routes]
    )
    assert compute_objective(
        flow.route_tokens(sizes, quotas, routes, 2).values()
    ) == min(map(compute_objective, candidate_flows))


def test_overlapping_sources_share_documents_and_mix_is_independent_of_data_layout(
    table, request
):
    memberships = [
        ["code"],
        ["math", "code", "code"],
        ["code", "math"],
        ["math"],
        [None],
        ["unwanted"],
        [],
        None,
    ]
    rows = [(doc_id, memberships[doc_id % 8], 10, "mine", 0) for doc_id in range(400)]
    rows += [(0, ["code"], 10, "mine", 0), (None, [None], None, "mine", 0)]
    schema = "doc_id long, sources array<string>, size long, drawn_for string, key int"
    targets_df = table(
        "source string, target double",
        [("code", 1800.0), ("math", 600.0), (None, 250.0)],
    )
    docs_df = table(schema, rows)
    mixture = Mixture.plan(docs_df, targets_df)
    rows_with_draws = mixture.with_draws(docs_df).collect()

    sample_counts = Counter(
        source for row in rows_with_draws for source in row.drawn_for if row.size
    )
    assert sample_counts == pytest.approx({"code": 180, "math": 60, None: 25}, abs=2)
    assert all(set(row.drawn_for) <= set(row.sources or []) for row in rows_with_draws)
    # The two targets total 1.2x the available tokens, so no document should be skipped while another is repeated.
    assert {
        len(row.drawn_for)
        for row in rows_with_draws
        if {"code", "math"} & set(row.sources or [])
    } == {1, 2}

    request.getfixturevalue("as_if_huge")
    mixed_df = Mixture.plan(table(schema, rows[::-1]), targets_df).apply(docs_df)
    assert mixed_df.columns == docs_df.columns
    expected = Counter(
        (row.doc_id, "mine") for row in rows_with_draws for _ in row.drawn_for
    )
    assert Counter(collect_sorted_rows(mixed_df, "doc_id", "drawn_for")) == expected
