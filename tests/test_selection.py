"""Test order statistics, row numbers, running totals and joins against simple reference implementations."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, expr, spark_partition_id

from calibrant.operators import selection
from calibrant.operators.joins import Lookup, lookup_join, salted_join
from calibrant.operators.ordering import assign_batches, number_rows, running_totals
from calibrant.operators.selection import order_statistics
from tests.support import INF, NAN, get_physical_plan, collect_sorted_rows


def every_rank(groups):
    return groups.withColumn("rank", expr("explode(sequence(0, n + 1))"))


def padded(sorted_values: list) -> list[tuple]:
    return list(enumerate([None, *sorted_values, None]))


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none() | st.floats() | st.sampled_from([0.0, -0.0, 1.0]),
        min_size=12,
        max_size=60,
    )
)
def test_every_rank_matches_a_full_sort(table, values):
    result_df = order_statistics(
        table("v double", zip(values)), ["v"], every_rank
    ).table
    ranked = sorted(v for v in values if v is not None and v == v)
    assert collect_sorted_rows(result_df, "rank", "v", "n_missing") == [
        (*row, len(values) - len(ranked)) for row in padded(ranked)
    ]


def test_ungrouped_order_statistics_return_nulls_for_empty_input(table):
    result_df = order_statistics(table("v double", []), ["v"], every_rank).table
    assert collect_sorted_rows(result_df, "n", "rank", "v") == [
        (0, 0, None),
        (0, 1, None),
    ]


def test_oversized_cells_are_recursively_subdivided(table, monkeypatch):
    monkeypatch.setattr(selection, "MAX_CELL_ROWS", 3)
    groups = {
        "clustered": [1 + i * 1e-15 for i in range(40)]
        + [1 + i * 1e-8 for i in range(40)]
        + [1.01],
        "extreme": [-INF, -1e308, -5e-324, 0.0, 5e-324, 1e308, INF] * 5,
        None: [7.0] * 50,
    }
    df = table(
        "g string, v double",
        [(g, v) for g, values in groups.items() for v in [*values, NAN]],
    )
    actual = order_statistics(df, ["v"], every_rank, ["g"]).table.collect()
    for group, values in groups.items():
        assert sorted(
            (row["rank"], row.v) for row in actual if row.g == group
        ) == padded(sorted(values))


def test_second_column_breaks_ties_in_oversized_cells(table, monkeypatch):
    monkeypatch.setattr(selection, "MAX_CELL_ROWS", 3)
    ids = [-(2**63), 2**63 - 1, *range(30), *range(2**62, 2**62 + 30)]
    pairs = [(0.0, key) for key in ids] + [(1.0, 5), (-1.0, 6)]
    result_df = order_statistics(
        table("v double, id bigint", pairs), ["v", "id"], every_rank
    ).table
    assert collect_sorted_rows(result_df.dropna(), "rank", "v", "id") == [
        (rank, *pair) for rank, pair in enumerate(sorted(pairs), 1)
    ]


def test_order_statistics_support_overlapping_groups(table, monkeypatch):
    monkeypatch.setattr(selection, "MAX_CELL_ROWS", 3)
    values = {day: [100 + day / 7 + i / 100 for i in range(10)] for day in range(3)}
    df = table("day int, v double", [(day, v) for day in values for v in values[day]])
    pools_df = table(
        "day int, until int",
        [(day, until) for until in values for day in range(until + 1)],
    )
    result_df = order_statistics(df, ["v"], every_rank, ["until"], pools_df).table
    expected = [
        (until, *row)
        for until in values
        for row in padded(sorted(sum(map(values.get, range(until + 1)), [])))
    ]
    assert collect_sorted_rows(result_df, "until", "rank", "v") == expected


@pytest.fixture
def skewed():
    rng = random.Random(1)
    groups = ["hot"] * 8 + ["cold", None]
    return [
        (rng.choice(groups), key, rng.randint(0, 9))
        for key in rng.sample(range(999), 300)
    ]


def test_row_numbers_continue_across_blocks(table, as_if_huge, skewed):
    actual = number_rows(
        table("g string, id int, x int", skewed), ["id"], ["g"]
    ).collect()
    for group, size in Counter(row[0] for row in skewed).items():
        group_rows = sorted(
            (row.id, row.row_index, row.group_size) for row in actual if row.g == group
        )
        assert [row[1:] for row in group_rows] == [
            (index, size) for index in range(size)
        ]


def test_running_totals_continue_across_blocks(table, as_if_huge, skewed):
    actual = running_totals(
        table("g string, id int, x int", skewed), [desc("id")], ["x"], ["g"]
    ).collect()
    for group in ("hot", "cold", None):
        group_rows = sorted(
            (row for row in actual if row.g == group), key=lambda row: -row.id
        )
        assert [row.running_x for row in group_rows] == list(
            accumulate(row.x for row in group_rows)
        )
        assert {row.total_x for row in group_rows} == {group_rows[-1].running_x}


def test_incomplete_batch_has_null_batch_number(spark):
    batches_df = assign_batches(spark.range(7), ["id"], 3)
    assert [row[1] for row in collect_sorted_rows(batches_df, "id", "batch_no")] == [
        0,
        0,
        0,
        1,
        1,
        1,
        None,
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_null_safe_join(table, as_if_huge, skewed, how):
    df = table("g string, id int, x int", skewed)
    names_df = table("g string, name int", [("hot", 1), (None, 2)])
    expected_df = df.join(names_df, df.g.eqNullSafe(names_df.g), how).drop(names_df.g)
    assert collect_sorted_rows(
        salted_join(df, names_df, ["g"], how)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize(("payload", "n_partitions"), [("id", 1), ("'identical'", 40)])
def test_salting_spreads_skewed_key_across_partitions(
    spark, table, as_if_huge, payload, n_partitions
):
    df = spark.range(2000, numPartitions=n_partitions).selectExpr(
        payload, "IF(id % 100 = 0, id, 1) AS key"
    )
    joined_df = salted_join(df, table("key bigint", [(1,)]), ["key"])
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 1000
    )


def test_lookup_is_broadcast_only_when_measured_size_is_small(spark, table, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup_df = table(
        "id bigint, text string, tags array<string>", [(1, "x" * 1000, ["y" * 500])]
    )
    assert 2000 < Lookup(lookup_df).size_bytes < 2100
    assert "SortMergeJoin" not in get_physical_plan(
        lookup_join(spark.range(9), lookup_df, ["id"])
    )
    assert "SortMergeJoin" in get_physical_plan(
        Lookup(lookup_df, 10**12).attach(spark.range(9), ["id"])
    )
