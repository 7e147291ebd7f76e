"""Streaming jobs that monitor production coverage and label distribution in persisted tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    expr,
    greatest,
    struct,
    to_date,
    try_divide,
    weekday,
)

from calibrant.functions.numeric import is_finite
from calibrant.operators.calibration import Calibration
from calibrant.operators.coverage import aggregate_coverage
from calibrant.operators.joins import null_safe_join
from calibrant.operators.prediction import with_intervals
from calibrant.operators.profiles import monthly_counts
from calibrant.session import materialize
from calibrant.sources.keyed_table import KeyedTable
from calibrant.streaming.running import RunningJob, append_rows, start, upsert_aggregate


def monitor_weekly_coverage(
    df: DataFrame,
    calibration: Calibration,
    output_dir: str,
    timestamp: str,
    predicted: str = "y_pred",
    observed: str = "y_obs",
    interval: str | None = None,
) -> RunningJob:
    """Maintain the ``coverage`` output per group and ``week_start`` (Monday) for rows with an observed value.

    The state is one pair of counts per group and week, so arbitrarily late rows can still update their week.
    """
    week_start = date_sub(to_date(timestamp), weekday(timestamp))
    evaluated_df = with_intervals(df, calibration, predicted, observed).filter(
        "is_covered IS NOT NULL"
    )
    key_columns = [*calibration.keys, "week_start"]
    weekly_df = aggregate_coverage(
        evaluated_df.withColumn("week_start", week_start), by=key_columns
    )
    return upsert_aggregate(weekly_df, key_columns, output_dir, "coverage", interval)


def monitor_outcome_coverage(
    predictions: DataFrame,
    outcomes: DataFrame,
    calibration: Calibration,
    output_dir: str,
    key: str,
    timestamp: str,
    predicted: str = "y_pred",
    observed: str = "y_obs",
    interval: str | None = None,
) -> RunningJob:
    """Match predictions with outcomes from a separate stream, regardless of arrival order.

    The ``matches`` output holds each ``key``'s interval and its latest finite outcome, breaking ties by the
    larger value. ``coverage`` holds ``n_live, n_observed, n_covered, coverage`` per group. Each batch retracts
    the previous counts for its keys and adds the new ones, so a revised outcome replaces the earlier one
    and duplicates have no effect. A stream-stream join would not support these retractions.
    """
    if len(calibration.alphas) > 1:
        raise ValueError("Outcomes are monitored at one level at a time.")
    spark = predictions.sparkSession
    by = list(calibration.by)
    intervals_df = with_intervals(
        predictions.filter(is_finite(predicted)), calibration, predicted, None
    )
    valid_outcomes = outcomes.filter(is_finite(observed)).select(
        key,
        struct(col(timestamp).alias("time"), col(observed).alias("value")).alias(
            "outcome"
        ),
    )
    events = intervals_df.select(
        key, struct(*by, "lb", "ub").alias("bounds")
    ).unionByName(valid_outcomes, True)
    matches = KeyedTable(
        spark, f"{output_dir}/matches", [key], events.schema.toNullable().toDDL()
    )
    metrics_ddl = "n_live bigint, n_observed bigint, n_covered bigint, coverage double"
    group_fields = [
        f"`{name}` {dtype}" for name, dtype in intervals_df.select(*by).dtypes
    ]
    coverage = KeyedTable(
        spark, f"{output_dir}/coverage", by, ", ".join([*group_fields, metrics_ddl])
    )

    def compute_deltas(state_df: DataFrame, sign: int) -> DataFrame:
        return state_df.filter("bounds IS NOT NULL").select(
            *[col("bounds")[name].alias(name) for name in by],
            expr(f"{sign} AS n_live"),
            expr(f"IF(outcome IS NULL, 0, {sign}) AS n_observed"),
            expr(
                f"IF(outcome.value BETWEEN bounds.lb AND bounds.ub, {sign}, 0) AS n_covered"
            ),
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = batch_df.groupBy(key).agg(
            F.max("bounds").alias("new_bounds"), F.max("outcome").alias("new_outcome")
        )
        updates = materialize(updates)
        existing_df = matches.read_keys(updates, before=batch_id)
        before = materialize(null_safe_join(updates, existing_df, [key], "left"))
        after = before.select(
            key,
            *[
                greatest(name, f"new_{name}").alias(name)
                for name in ("bounds", "outcome")
            ],
        )
        updated_counts = coverage.plus(
            compute_deltas(after, 1).unionByName(compute_deltas(before, -1))
        )
        coverage.upsert(
            updated_counts.withColumn(
                "coverage", try_divide("n_covered", "n_observed")
            ),
            batch_id,
        )
        matches.upsert(after, batch_id)

    query = start(
        events.writeStream.foreachBatch(merge_batch),
        f"{output_dir}/progress/matches",
        interval,
    )
    return RunningJob([query], {"coverage": coverage.read, "matches": matches.read})


def monitor_monthly_counts(
    records: DataFrame,
    output_dir: str,
    timestamp: str,
    label: str,
    interval: str | None = None,
) -> RunningJob:
    """Maintain the ``counts`` output per month and label for parsed lines; route invalid lines to ``malformed``."""
    counts = monthly_counts(records.filter("line_status = 'ok'"), timestamp, label)
    counts_job = upsert_aggregate(
        counts, ["month_start", label], output_dir, "counts", interval
    )
    errors_job = append_rows(
        records.filter("line_status != 'ok'").select("raw_line"),
        output_dir,
        "malformed",
        interval,
    )
    return RunningJob(
        [*counts_job.queries, *errors_job.queries],
        {**counts_job.outputs, **errors_job.outputs},
    )
