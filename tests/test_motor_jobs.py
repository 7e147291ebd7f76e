"""Tests for the motor insurance jobs: CSV ingestion, rating baselines and interval coverage on held-out policies."""

import math
import statistics

import numpy as np
import pytest

from calibrant.models.boosting import BoostingSettings
from calibrant.plans import motor
from calibrant.plans.motor import models, study
from calibrant.plans.motor.ingest import (
    CLAIM_CSV,
    POLICY_CSV,
    load_policy_book,
    write_policy_table,
)
from calibrant.plans.motor.sql import MOTOR_CSV_LOAD_SQL
from tests.made_up_tables import write_tables
from tests.support import finite, group_rows_by, collect_sorted_rows, run_sql, threshold

FAST_BOOSTING = BoostingSettings(max_rounds=4, learning_rate=0.6, max_leaves=3)


def lift(rows, predicted: str, observed: str) -> float:
    """Return the ratio of the mean observed value above the median prediction to the mean below it."""
    ranked_observations = [
        row[observed] for row in sorted(rows, key=lambda row: row[predicted])
    ]
    return statistics.mean(
        ranked_observations[len(ranked_observations) // 2 :]
    ) / statistics.mean(ranked_observations[: len(ranked_observations) // 2])


def assert_calibrated(rows) -> None:
    splits = group_rows_by(rows, "split_name")
    exact_qhat = threshold(
        [abs(row.y_obs - row.y_pred) for row in splits["calib"]], 0.01
    )
    for row in rows:
        assert exact_qhat <= row.qhat <= exact_qhat + 1e-5 and row.y_pred > 0
        assert (row.lb, row.ub) == (
            max(0, row.y_pred - row.qhat),
            row.y_pred + row.qhat,
        )
        assert row.is_covered == (row.lb <= row.y_obs <= row.ub)
    assert statistics.mean(row.is_covered for row in splits["valid"]) > 0.96
    assert lift(splits["valid"], "y_pred", "y_obs") > 3


def get_insured_ids(synthetic_data) -> list[int]:
    return sorted(
        row[0]
        for row in synthetic_data["motor_policies"]
        if finite(row[2]) and row[2] > 0
    )


@pytest.mark.parametrize(
    ("job", "gradient"),
    [
        (motor.frequency_rating_baseline, lambda row: row.claim_nb - row.pred_count),
        (
            motor.severity_rating_baseline,
            lambda row: row.claim_amount / row.pred_amount - 1,
        ),
    ],
)
def test_rating_baselines_satisfy_likelihood_equations(
    spark, made_up, made_up_tables, job, gradient
):
    features = {row[0]: (1, *row[4:8], row[10]) for row in made_up["motor_policies"]}
    rows = job(spark, made_up_tables).collect()
    gradient_terms = np.array(
        [np.multiply(features[row.policy_id], gradient(row)) for row in rows]
    )
    assert (
        len(rows) > 1000
        and (
            abs(gradient_terms.sum(axis=0)) < 1e-9 * abs(gradient_terms).sum(axis=0)
        ).all()
    )


def test_product_of_relativities_matches_baseline_predictions(
    spark, made_up, made_up_tables
):
    factors = group_rows_by(
        motor.rating_relativities(spark, made_up_tables).collect(), "target_name"
    )
    policies = {
        row[0]: dict(zip(POLICY_CSV.names, row), intercept=1)
        for row in made_up["motor_policies"]
    }
    predictions = {
        "frequency": collect_sorted_rows(
            motor.frequency_rating_baseline(spark, made_up_tables),
            "policy_id",
            "pred_rate",
        ),
        "severity": collect_sorted_rows(
            motor.severity_rating_baseline(spark, made_up_tables),
            "policy_id",
            "pred_amount",
        ),
    }
    for target, rows in predictions.items():
        products = [
            math.prod(
                factor.relativity ** policies[policy_id][factor.term]
                for factor in factors[target]
            )
            for policy_id, _ in rows
        ]
        assert products == pytest.approx([predicted for _, predicted in rows])


def test_load_reports_data_quality_issues_and_raises_in_strict_mode(spark, tmp_path):
    # Synthetic CSV lines; one is intentionally malformed.
    feature_fields = "A,4,1,30,50,K1,Petrol,1.5,Z1"
    policy_lines = [
        f"1,2,0.5,{feature_fields}",
        f"2,1,1.0,{feature_fields}",
        f"3,0,0.25,{feature_fields}",
        f"4,0,1,{feature_fields}",
        f"4,0,1,{feature_fields}",
        "oops",
    ]
    (tmp_path / "policies.csv").write_text(
        "\n".join([POLICY_CSV.header, *policy_lines])
    )
    (tmp_path / "claims.csv").write_text(
        "\n".join([CLAIM_CSV.header, "1,300", "3,50", "1,100", "9,10", "9,20", "4,1"])
    )
    source_path = str(tmp_path)
    output_path = str(tmp_path / "out")
    expected = [(1, [300, 100], 2, 400, 4), (2, None, 0, 0, 0), (3, [50], 1, 50, 4)]
    for _ in range(2):
        policies_df = write_policy_table(spark, source_path, output_path)
        assert (
            collect_sorted_rows(
                policies_df,
                "policy_id",
                "claims",
                "claim_nb",
                "total_loss",
                "frequency",
            )
            == expected
        )
    assert load_policy_book(spark, source_path, output_path).findings == {
        "malformed_lines": 1,
        "repeated_id_lines": 2,
        "unknown_policy_ids": 2,
        "unmatched_claims": 3,
        "corrected_counts": 2,
    }
    with pytest.raises(ValueError, match="malformed lines or repeated policy ids"):
        write_policy_table(spark, source_path, output_path, strict=True)


def test_study_resumes_from_saved_model_after_failure(
    spark, made_up_tables, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(study, "calibrate", lambda *_: 1 / 0)
        motor.motor_study_report(spark, made_up_tables, str(tmp_path))
    monkeypatch.setattr(
        study.LossModel,
        "fit",
        lambda *_: pytest.fail("The saved model should be reused."),
    )
    report = {
        row.target_name: row
        for row in motor.motor_study_report(
            spark, made_up_tables, str(tmp_path)
        ).collect()
    }

    paid_claims_sql = "[amount FOR amount IN claims IF amount > 0]"
    aggregates_sql = f"count(*), sum(claim_nb), sum(total_loss), sum(len({paid_claims_sql})), sum(list_sum({paid_claims_sql}))"
    insured_sql = f"FROM ({MOTOR_CSV_LOAD_SQL}) WHERE exposure > 0"
    n_policies, n_claims, total_loss, *severity_totals = run_sql(
        made_up_tables, f"SELECT {aggregates_sql} {insured_sql}"
    ).fetchone()
    intervals = group_rows_by(
        spark.read.parquet(str(tmp_path / "intervals")).collect(), "target_name"
    )
    for name, observed in {
        "frequency": (n_policies, n_claims),
        "loss": (n_policies, total_loss),
        "severity": severity_totals,
    }.items():
        row = report[name]
        assert (row.n_rows, row.observed_total) == pytest.approx(observed)
        assert (
            row.predicted_total == pytest.approx(row.observed_total, rel=0.25)
            and row.coverage > 0.96
        )
        assert (row.n_valid, row.n_covered) == (
            len(intervals[name]),
            sum(interval.is_covered for interval in intervals[name]),
        )
        assert math.isfinite(row.qhat)
    for name in (
        "diagnostics/lift",
        "diagnostics/residuals",
        "diagnostics/totals",
        "profiles/claim_amounts",
    ):
        assert not spark.read.parquet(str(tmp_path / name)).isEmpty()
    assert sorted(
        motor.motor_study_report(spark, made_up_tables, str(tmp_path)).collect()
    ) == sorted(report.values())


@pytest.mark.parametrize(
    ("job", "name", "header"),
    [
        (motor.claim_csv_scan, "claim_lines", "ClaimAmount,IDpol"),
        (motor.claim_csv_scan, "claim_lines", '"Policy","Amount paid"'),
        (
            motor.policy_csv_scan,
            "policy_lines",
            POLICY_CSV.header.replace("VehAge,DrivAge", "DrivAge,VehAge"),
        ),
        (motor.motor_csv_load, "claim_lines", "ClaimAmount,IDpol"),
    ],
)
def test_raises_on_csv_header_mismatch(spark, tmp_path, job, name, header):
    with pytest.raises(ValueError, match="does not open with the header"):
        job(
            spark,
            write_tables(tmp_path, {name: list(enumerate(["", header, "1200,77"]))}),
        )


def test_csv_header_is_optional_and_not_validated_in_later_part_files(
    spark, tmp_path, as_if_huge
):
    # Synthetic CSV lines; all but the first are intentionally malformed.
    data_dir = write_tables(
        tmp_path, {"claim_lines": list(enumerate(["77,1200", *["IDpol,Claim"] * 9]))}
    )
    assert collect_sorted_rows(motor.claim_csv_scan(spark, data_dir)) == [
        *[(None, None, "rejected", "IDpol,Claim")] * 9,
        (77, 1200, "ok", None),
    ]


def test_quarantined_lines_are_traceable_to_source(
    spark, made_up, tmp_path, as_if_huge
):
    table_by_file = {"policies.csv": "policy_lines", "claims.csv": "claim_lines"}
    source_tables = {
        name: [(3 * line_no + 10, line) for line_no, line in made_up[name]]
        for name in table_by_file.values()
    }
    rows = motor.motor_set_aside_lines(
        spark, write_tables(tmp_path, source_tables), str(tmp_path / "out")
    ).collect()
    assert len(list((tmp_path / "out" / "input" / "claims.csv").glob("part-*"))) > 1
    assert {row.reason for row in rows} == {
        "malformed",
        "repeated_id",
        "unknown_policy",
    }
    assert all(
        (row.line_no, row.raw_line) in source_tables[table_by_file[row.source]]
        for row in rows
    )
    assert len(rows) == spark.read.parquet(str(tmp_path / "out" / "set_aside")).count()
