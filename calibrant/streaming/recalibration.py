"""Incrementally maintain exact thresholds over a growing calibration set.

An exact threshold depends on every score, but individual values are only needed near the threshold. Each
group therefore stores a histogram of the distinct scores in a band around its threshold, plus total counts
below and above the band. Batches are merged into these histograms without reading earlier scores. A band is
rebuilt from the group's full history only when the threshold moves outside it or it has too many entries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, inline, lit, nanvl, when

from calibrant.functions.conformal import validate_alpha, threshold_rank_column
from calibrant.operators.calibration import THRESHOLD_FIELDS
from calibrant.operators.joins import Lookup, null_safe_join, lookup_join
from calibrant.operators.selection import order_statistics
from calibrant.session import materialize
from calibrant.sources.keyed_table import KeyedTable
from calibrant.streaming.running import BatchLog, RunningJob, start

BAND_RANKS = 10_000
MAX_TALLY_ENTRIES = 80_000

_STATE_SCHEMA = (
    "alpha double, n bigint, n_skipped bigint, k bigint, qhat double, "
    "lo double, hi double, tally array<struct<side: int, score: double, count: bigint>>"
)
_BAND_SIDE_SQL = "CASE WHEN score < lo THEN -1 WHEN score > hi THEN 1 WHEN score IS NOT NULL THEN 0 END"
_KTH_SCORE_SQL = """
    aggregate(tally, named_struct('seen', 0L, 'score', double(NULL)),
              (walk, entry) -> IF(entry.side IS NULL OR walk.seen >= k, walk,
                                  named_struct('seen', walk.seen + entry.count, 'score', entry.score))).score"""


def recalibrate_continuously(
    rows: DataFrame,
    score: Column,
    alpha: float,
    by: Sequence[str],
    fallback: float,
    output_dir: str,
    interval: str | None = None,
) -> RunningJob:
    """Update the ``thresholds`` output after every batch with each group's threshold over all rows so far.

    The score history is stored in the ``scores`` output.
    """
    validate_alpha(alpha)
    spark = rows.sparkSession
    scores = rows.select(*by, nanvl(score.cast("double"), lit(None)).alias("score"))
    history = BatchLog(spark, f"{output_dir}/scores", scores.schema.toDDL())
    state = KeyedTable(
        spark,
        f"{output_dir}/thresholds",
        by,
        f"{rows.select(*by).schema.toDDL()}, {_STATE_SCHEMA}",
    )

    def update_thresholds(batch_df: DataFrame, batch_id: int) -> None:
        history.append(batch_df, batch_id)
        histograms = materialize(
            _merge(state.read(before=batch_id), history.read_batch(batch_id), by)
        )
        stale_groups = Lookup(materialize(_find_stale_groups(histograms, alpha, by)))
        if stale_groups.size_bytes:
            rebuilt_histograms = _build_histograms(
                stale_groups.attach(history.read(), by, "left_semi"), alpha, by
            )
            histograms = stale_groups.attach(histograms, by, "left_anti").unionByName(
                rebuilt_histograms
            )
        state.upsert(_compute_thresholds(histograms, alpha, by, fallback), batch_id)

    query = start(
        scores.writeStream.foreachBatch(update_thresholds),
        f"{output_dir}/progress/thresholds",
        interval,
    )
    outputs = {
        "thresholds": lambda: state.read().select(*by, *THRESHOLD_FIELDS),
        "scores": history.read,
    }
    return RunningJob([query], outputs)


def _count_scores(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count scores per value inside their ``lo..hi`` band and per side outside it. A null bound means unbounded."""
    binned = scores.withColumn("side", expr(_BAND_SIDE_SQL)).withColumn(
        "score", expr("IF(side = 0, score, NULL)")
    )
    return binned.groupBy(*by, "lo", "hi", "side", "score").count()


def _merge(state_df: DataFrame, new_scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge new scores into the stored histograms and return only the affected groups."""
    affected_groups = materialize(
        null_safe_join(state_df, new_scores.select(*by).distinct(), by, "left_semi")
    )
    existing_df = affected_groups.select(*by, "lo", "hi", inline("tally"))
    deltas = _count_scores(
        lookup_join(new_scores, affected_groups.select(*by, "lo", "hi"), by, "left"), by
    )
    return (
        existing_df.unionByName(deltas)
        .groupBy(*by, "lo", "hi", "side", "score")
        .agg(F.sum("count").alias("count"))
    )


def _find_stale_groups(
    histograms: DataFrame, alpha: float, by: Sequence[str]
) -> DataFrame:
    group_counts = histograms.groupBy(*by).agg(
        count("*").alias("entries"),
        _count("side IS NOT NULL").alias("n"),
        _count("side < 0").alias("below"),
        _count("side > 0").alias("above"),
    )
    stale_condition = (
        f"entries > {MAX_TALLY_ENTRIES} OR k <= below OR (k > n - above AND k <= n)"
    )
    return (
        group_counts.withColumn("k", threshold_rank_column("n", alpha))
        .filter(stale_condition)
        .select(*by)
    )


def _build_histograms(scores: DataFrame, alpha: float, by: Sequence[str]) -> DataFrame:
    """Build histograms from the full history, with bands spanning ``BAND_RANKS`` on each side of the threshold."""

    def add_boundary_ranks(groups: DataFrame) -> DataFrame:
        offsets_df = groups.withColumn(
            "_reach", explode(lit([-BAND_RANKS, BAND_RANKS]))
        )
        return offsets_df.withColumn(
            "rank", threshold_rank_column("n", alpha) + col("_reach")
        )

    bounds = [
        expr("max(IF(_reach < 0, score, NULL)) AS lo"),
        expr("max(IF(_reach > 0, score, NULL)) AS hi"),
    ]
    bands = order_statistics(scores, ["score"], add_boundary_ranks, by).condense(
        lambda df: df.groupBy(*by).agg(*bounds)
    )
    return _count_scores(bands.attach(scores, by), by)


def _compute_thresholds(
    histograms: DataFrame, alpha: float, by: Sequence[str], fallback: float
) -> DataFrame:
    groups = histograms.groupBy(*by, "lo", "hi").agg(
        _count("side IS NOT NULL").alias("n"),
        _count("side IS NULL").alias("n_skipped"),
        expr("sort_array(collect_list(struct(side, score, count))) AS tally"),
    )
    ranked = groups.withColumns(
        {"alpha": lit(alpha), "k": threshold_rank_column("n", alpha)}
    )
    return ranked.withColumn(
        "qhat", when(expr("k <= n"), expr(_KTH_SCORE_SQL)).otherwise(fallback)
    )


def _count(condition: str) -> Column:
    return expr(f"sum(IF({condition}, count, 0))")
