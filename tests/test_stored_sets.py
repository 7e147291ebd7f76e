"""Test that jobs split all policies but materialize only the splits and columns they read."""

import pytest

from calibrant.plans import motor
from calibrant.plans.motor import book, models
from tests.support import collect_sorted_rows


class SplitStoredError(Exception):
    """Raised to stop a job once its split is materialized."""


@pytest.mark.parametrize(
    ("job", "sets", "is_insured"),
    [
        (motor.motor_model_lift, {"train", "valid"}, True),
        (motor.policy_loss_scoring, {"train"}, False),
        (motor.frequency_early_stopping, {"train", "test"}, True),
    ],
)
def test_job_materializes_only_required_splits(
    spark, made_up_tables, monkeypatch, job, sets, is_insured
):
    policies_df = book.read_reconciled_policies(spark, made_up_tables)
    policies_df = (
        policies_df.filter("exposure > 0 AND exposure < double('inf')")
        if is_insured
        else policies_df
    )
    all_assignments = collect_sorted_rows(
        book.split_policies(policies_df), "policy_id", "split_name"
    )

    def store_split_and_raise(*args):
        raise SplitStoredError(
            collect_sorted_rows(book.stored_split(*args), "policy_id", "split_name")
        )

    monkeypatch.setattr(models, "stored_split", store_split_and_raise)
    with pytest.raises(SplitStoredError) as exc_info:
        job(spark, made_up_tables)
    assert sorted(exc_info.value.args[0]) == sorted(
        row for row in all_assignments if row[1] in sets
    )


def test_insured_policy_split_contains_only_model_columns(spark, made_up_tables):
    base_cols = {"policy_id", "exposure", "claim_nb", "total_loss", "split_name"}
    assert set(models.read_insured_policies(spark, made_up_tables).columns) == {
        *base_cols,
        *models.RATING_FEATURES.names,
    }
