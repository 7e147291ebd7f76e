"""Test that policies are assigned to splits without shuffling or self-joining the policy table."""

from calibrant.plans.motor import book
from tests.support import get_physical_plan, collect_sorted_rows


def test_stored_split_preserves_all_columns_without_shuffling_policies(
    table, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        (key or None, float(key % 7 * (key % 3 == 0)), f"area {key % 4}")
        for key in range(120)
    ]
    policies_df = table("policy_id bigint, total_loss double, area string", rows)
    split_by_policy = dict(
        collect_sorted_rows(
            book.split_policies(policies_df).dropna(), "policy_id", "split_name"
        )
    )
    plans = []
    original_materialize = book.materialize_columns

    def spy_materialize_columns(df, *partition_by):
        plans.append(get_physical_plan(df))
        return original_materialize(df, *partition_by)

    monkeypatch.setattr(book, "materialize_columns", spy_materialize_columns)
    assert sorted(map(tuple, book.stored_split(policies_df).collect())) == [
        (*row, split_by_policy[row[0]]) for row in rows[1:]
    ]
    assert plans and not any("Exchange hashpartitioning" in plan for plan in plans)
