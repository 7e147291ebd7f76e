"""Test that streaming jobs match batch results regardless of arrival order, restarts and replayed micro-batches."""

import random
from datetime import datetime
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from calibrant.operators.calibration import calibrate
from calibrant.plans.catalog import JOBS
from calibrant.plans.forecasts.thresholds import refresh_thresholds, get_threshold_table
from calibrant.plans.news.ingest import start_article_count_stream
from calibrant.sources.keyed_table import KeyedTable
from calibrant.sources.outputs import register_run_settings
from calibrant.sources.tables import SCHEMAS, read_table, stream_table
from calibrant.streaming import recalibration
from calibrant.streaming.policy_ledger import maintain_policy_ledger
from calibrant.streaming.serving import serve_sets
from tests.made_up_tables import SUSPENSE_ID, write_part, write_tables
from tests.support import (
    INF,
    NAN,
    SQL_STATEMENTS,
    assert_matches_sql,
    collect_sorted_rows,
    threshold,
)


def land_table_halves(input_dir, rows_by_table, table_names, half_index: int) -> None:
    """Write a random half of each table to simulate late data and outcomes that arrive before their predictions."""
    for name in table_names:
        rows = random.Random(1).sample(rows_by_table[name], len(rows_by_table[name]))
        write_part(
            input_dir / f"{name}.parquet" / f"part-{half_index}.parquet",
            name,
            rows[half_index::2],
        )


@pytest.mark.parametrize(
    ("name", "arriving", "upserts"),
    [
        ("stream_prediction_intervals", ["forecasts"], False),
        ("stream_prediction_sets", ["class_scores"], False),
        ("stream_weekly_coverage", ["forecasts"], True),
        ("stream_outcome_coverage", ["forecasts", "late_outcomes"], True),
        ("stream_label_recalibration", ["class_scores"], True),
        ("stream_policy_loss_upsert", ["motor_claims"], True),
    ],
)
def test_resumed_job_does_not_lose_or_duplicate_rows(
    spark, made_up, tmp_path, monkeypatch, name, arriving, upserts
):
    input_dir = tmp_path / "tables"
    output_dir = str(tmp_path / "output")
    for static_table in ("model_catalog", "motor_policies"):
        write_part(
            input_dir / f"{static_table}.parquet", static_table, made_up[static_table]
        )
    pending_rows = dict(made_up)
    if name != "stream_label_recalibration" and arriving[0] != "motor_claims":
        calib = [row for row in made_up[arriving[0]] if row[2] == "calib"]
        write_part(
            input_dir / f"{arriving[0]}.parquet" / "calib.parquet", arriving[0], calib
        )
        pending_rows[arriving[0]] = [
            row for row in made_up[arriving[0]] if row[2] != "calib"
        ]

    land_table_halves(input_dir, pending_rows, arriving, 0)
    assert_matches_sql(
        JOBS[name](spark, str(input_dir), output_dir), input_dir, SQL_STATEMENTS[name]
    )

    land_table_halves(input_dir, pending_rows, arriving, 1)
    if upserts:
        original_upsert = KeyedTable.upsert

        def upsert_and_raise(self, df, version):
            original_upsert(self, df, version)
            if version:
                raise OSError("Stopped between the write and its commit.")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stopped between"
        ):
            patch.setattr(KeyedTable, "upsert", upsert_and_raise)
            JOBS[name](spark, str(input_dir), output_dir)
    assert_matches_sql(
        JOBS[name](spark, str(input_dir), output_dir), input_dir, SQL_STATEMENTS[name]
    )


@pytest.mark.parametrize(
    "name", ["stream_policy_loss_upsert", "stream_news_monthly_counts"]
)
def test_resuming_with_different_source_tables_raises(
    spark, made_up_tables, tmp_path, name
):
    register_run_settings(spark, str(tmp_path), {"source": "other tables"})
    with pytest.raises(ValueError, match="other settings"):
        JOBS[name](spark, made_up_tables, str(tmp_path))


def test_recalibration_is_exact_and_rescans_history_only_when_needed(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(recalibration, "BAND_RANKS", 10)
    monkeypatch.setattr(recalibration, "MAX_TALLY_ENTRIES", 60)
    spy_order_statistics = Mock(wraps=recalibration.order_statistics)
    monkeypatch.setattr(recalibration, "order_statistics", spy_order_statistics)
    input_dir = str(tmp_path / "inbox")
    schema = "g string, s double"
    history = []
    oversized = range(0, 400, 2)
    similar = [*range(1, 400, 8), 300, 300]
    higher = range(900, 990)
    lower = [5] * 900
    for batch, expected_scans in [
        (oversized, 1),
        (similar, 1),
        (higher, 2),
        (lower, 3),
    ]:
        rows = [(None, score) for score in batch] + [(None, NAN), ("few", 1.0)]
        table(schema, rows).write.mode("append").parquet(input_dir)
        stream_df = spark.readStream.schema(schema).parquet(input_dir)
        job = recalibration.recalibrate_continuously(
            stream_df, stream_df.s, 0.25, ["g"], INF, str(tmp_path / "out")
        ).wait()
        history.append(batch)
        scores = [score for past_batch in history for score in past_batch]
        few_scores = [1.0] * len(history)
        expected = [
            (None, len(scores), len(history), threshold(scores, 0.25)),
            ("few", len(few_scores), 0, threshold(few_scores, 0.25)),
        ]
        assert (
            collect_sorted_rows(job.read("thresholds"), "g", "n", "n_skipped", "qhat")
            == expected
        )
        assert spy_order_statistics.call_count == expected_scans


def test_claims_for_unknown_policies_are_quarantined_per_batch(
    spark, made_up, made_up_tables, tmp_path
):
    for half_index in (0, 1):
        land_table_halves(tmp_path, made_up, ["motor_claims"], half_index)
    claims_df = stream_table(spark, str(tmp_path), "motor_claims", bytes_per_trigger=1)
    job = maintain_policy_ledger(
        read_table(spark, made_up_tables, "motor_policies"),
        claims_df,
        str(tmp_path / "out"),
    ).wait()
    unmatched = job.read("unknown_claims").collect()
    expected = [
        claim[0] for claim in made_up["motor_claims"] if claim[1] in (5, SUSPENSE_ID)
    ]
    assert sorted(row.claim_id for row in unmatched) == expected and {
        row.batch_id for row in unmatched
    } == {0, 1}


def test_malformed_probabilities_are_quarantined_without_stopping_the_stream(
    spark, table, tmp_path
):
    cases = [
        (1, 1, "live", [0.8, 0.2], None),
        (2, 1, "live", [0.8], None),
        (3, 1, "live", None, None),
    ]
    stream_df = stream_table(
        spark, write_tables(tmp_path, {"class_scores": cases}), "class_scores"
    )
    calibration = calibrate(table("score double", [(0.5,)]), "score", 0.5)
    labelled_df = stream_df.selectExpr("case_id", "probs", "array('a', 'b') AS labels")
    job = serve_sets(
        labelled_df, calibration, str(tmp_path / "out"), "labels", interval="1 second"
    )
    job.queries[0].processAllAvailable()
    assert job.queries[0].isActive
    job.stop()
    assert collect_sorted_rows(job.read("sets"), "case_id", "pred_set") == [(1, ["a"])]
    assert collect_sorted_rows(job.read("malformed")) == [(2, [0.8]), (3, None)]


def test_late_articles_update_monthly_counts(spark, made_up, made_up_tables, tmp_path):
    (tmp_path / "inbox").mkdir()
    for half_index in (0, 1):
        lines = [line for _, line in made_up["article_lines"][half_index::2]]
        (tmp_path / "inbox" / f"{half_index}.jsonl").write_text(
            "\n".join(lines), encoding="utf-8"
        )
        job = start_article_count_stream(
            spark, str(tmp_path / "inbox"), str(tmp_path / "out")
        ).wait()
    counts_df = job.read("counts").withColumnRenamed("n_rows", "n_articles")
    assert_matches_sql(
        counts_df, made_up_tables, SQL_STATEMENTS["stream_news_monthly_counts"]
    )
    assert job.read("malformed").count() == 7


def test_refresh_thresholds_deduplicates_outcomes_and_applies_revisions(
    spark, table, tmp_path
):
    day = datetime(2024, 1, 1)
    next_day = datetime(2024, 1, 2)
    live_rows = [
        (2, 1, "live", None, 0.0, None, day),
        (3, 2, "live", None, 0.0, None, day),
    ]
    forecast_rows = [(1, 1, "calib", None, 0.0, 1.0, day), *live_rows]

    def refresh(*outcomes):
        forecasts_df = table(SCHEMAS["forecasts"], forecast_rows)
        outcomes_df = table(SCHEMAS["late_outcomes"], outcomes)
        return collect_sorted_rows(
            refresh_thresholds(forecasts_df, outcomes_df, str(tmp_path), 0.4)
        )

    initial_outcomes = [(2, 5.0, day), (2, 5.0, day), (3, 1.0, day)]
    assert refresh(*initial_outcomes) == [
        (1, 1, INF, 2, 5.0, "updated"),
        (2, 0, None, 1, INF, "inserted"),
    ]
    assert {row[-1] for row in refresh(*initial_outcomes)} == {"unchanged"}
    assert get_threshold_table(spark, str(tmp_path)).next_version() == 2
    assert refresh(*initial_outcomes, (2, 3.0, next_day))[0] == (
        1,
        2,
        5.0,
        2,
        3.0,
        "updated",
    )
