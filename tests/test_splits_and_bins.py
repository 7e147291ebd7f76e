"""Test that splits, samples and bins have exact sizes and are independent of row order and partitioning."""

from collections import Counter

import pytest
from pyspark.sql.functions import count_if, desc

from calibrant.operators.binning import histogram, quantile_bins
from calibrant.operators.plot_samples import interval_sample, residual_sample
from calibrant.operators.splits import (
    sample_by_quantile,
    split_by_counts,
    split_by_fractions,
    stable_split,
)
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    assert_stratified,
    collect_sorted_rows,
)


@pytest.fixture
def strata(spark):
    return spark.range(100).selectExpr(
        "concat('k', id) AS key", "IF(id < 50, 'a', IF(id < 80, 'b', NULL)) AS stratum"
    )


def test_stratified_split_uses_largest_remainder_allocation(strata):
    sizes = {"first": 7, "none": 0, "second": 41}
    assignments = collect_sorted_rows(
        split_by_counts(strata, "key", sizes, 1, ["stratum"]), "stratum", "split_name"
    )
    assert Counter(stratum for stratum, name in assignments if name == "first") == {
        "a": 4,
        "b": 2,
        None: 1,
    }
    assert_stratified(assignments, sizes)


def test_split_depends_on_seed_but_not_row_order_or_partitioning(strata, request):
    def collect_split(df, seed):
        return collect_sorted_rows(
            split_by_fractions(df, "key", {"train": 0.305}, seed, ["stratum"])
        )

    baseline = collect_split(strata, 1)
    assert Counter(row[2] for row in baseline) == {"train": 30, "valid": 70}
    assert baseline != collect_split(strata, 2)
    request.getfixturevalue("as_if_huge")
    assert baseline == collect_split(strata.orderBy(desc("key")).repartition(5), 1)


def test_split_rejects_sizes_that_leave_no_remainder(strata):
    with pytest.raises(ValueError, match="not below"):
        split_by_counts(strata, "key", {"train": 60, "test": 40}, 1)
    with pytest.raises(ValueError, match="less than 1"):
        split_by_fractions(strata, "key", {"train": 0.7, "test": 0.2, "calib": 0.1}, 1)


def test_stable_split_preserves_assignments_when_rows_are_added(spark):
    before, after = (
        collect_sorted_rows(stable_split(spark.range(n), "id", {"train": 0.3}, 1))
        for n in (4000, 8000)
    )
    assert after[:4000] == before
    assert sum(name == "train" for _, name in after) == pytest.approx(2400, abs=150)


def test_sample_sizes_round_half_to_even(table):
    df = table(
        "size int, id int, v double",
        [(n, 100 * n + i, 1.0) for n in (5, 15, 25, 35) for i in range(n)],
    )
    flagged_df = sample_by_quantile(df, "id", "v", 0.1, 1, n_bins=1, by=["size"])
    assert collect_sorted_rows(
        flagged_df.groupBy("size").agg(count_if("is_sampled"))
    ) == [(5, 0), (15, 2), (25, 2), (35, 4)]


def test_plot_samples_filter_inclusive_ranges_and_require_a_seed(spark):
    df = spark.range(50).selectExpr(
        "id", "double(id) AS y_pred", "2d * id AS y_obs", "id < 12 AS is_covered"
    )
    assert (
        residual_sample(
            df, "id", predicted_range=(5, 20), residual_range=(0, 10)
        ).count()
        == 6
    )
    sampled_rows = interval_sample(
        df, "id", 0.5, 1, observed_range=(20, 58), n_bins=2
    ).collect()
    assert Counter(row.bin_no for row in sampled_rows) == {0: 5, 1: 5}
    assert all(
        row.coverage_label == ("Covered" if row.id < 12 else "Uncovered")
        for row in sampled_rows
    )
    for sample_fn in (residual_sample, interval_sample):
        with pytest.raises(ValueError, match="seed"):
            sample_fn(df, "id", 0.1)


def test_quantile_bins_are_right_closed(table):
    rows = [("ten", i, float(i)) for i in range(1, 11)] + [
        ("ten", 11, NAN),
        ("one", 0, 5.0),
        ("none", 12, None),
    ]
    binned_df = quantile_bins(
        table("g string, id int, v double", rows), ["v", "id"], 4, ["g"]
    )
    assert [row[1] for row in collect_sorted_rows(binned_df, "id", "bin_no")] == [
        0,
        0,
        0,
        0,
        1,
        1,
        2,
        2,
        3,
        3,
        3,
        None,
        None,
    ]


def test_histogram_handles_bin_edges_constant_values_and_empty_input(table):
    rows = [("spread", v) for v in (0.0, 1.0, 2.0, 3.0, 4.0, INF, None)] + [
        ("flat", 0.1)
    ] * 3
    bins_df = histogram(table("g string, v double", rows), "v", 2, ["g"]).drop(
        "range_start", "range_end"
    )
    expected = [
        ("flat", 0, -0.4, 0.1, 0, 0.0),
        ("flat", 1, 0.1, 0.6, 3, 2.0),
        ("spread", 0, 0.0, 2.0, 2, 0.2),
        ("spread", 1, 2.0, 4.0, 3, 0.3),
    ]
    assert_same_rows(collect_sorted_rows(bins_df), expected)
    assert histogram(table("v double", []), "v", 2).isEmpty()
