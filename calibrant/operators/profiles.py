"""Profile label, date and amount distributions to assess whether rows can be treated as exchangeable."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, isnotnull, log10, trunc

from calibrant.functions.numeric import is_finite
from calibrant.functions.text import title_case
from calibrant.operators.binning import histogram
from calibrant.operators.ordering import running_totals


def label_distribution(df: DataFrame, label: str) -> DataFrame:
    """Return ``n_rows``, ``frac`` and the 1-based ``size_rank`` per non-null label, breaking ties by label order."""
    counts = (
        df.filter(isnotnull(label))
        .groupBy(label)
        .agg(count("*").alias("n_rows"), expr("1L AS labels"))
    )
    return running_totals(counts, [desc("n_rows"), label], ["n_rows", "labels"]).select(
        label,
        "n_rows",
        expr("n_rows / total_n_rows AS frac"),
        col("running_labels").alias("size_rank"),
    )


def monthly_counts(df: DataFrame, timestamp: str, label: str) -> DataFrame:
    """Return ``n_rows`` per ``month_start`` and label, dropping rows missing either. Supports batch and streaming."""
    non_null = df.dropna(subset=[timestamp, label])
    return non_null.groupBy(trunc(timestamp, "month").alias("month_start"), label).agg(
        count("*").alias("n_rows")
    )


def monthly_shares(df: DataFrame, timestamp: str, label: str) -> DataFrame:
    """Return each label's ``n_rows`` and ``frac`` of the ``month_total``. Labels with the same ``title`` are merged."""
    return (
        monthly_counts(df, timestamp, label)
        .groupBy("month_start", title_case(label).alias("title"))
        .agg(F.sum("n_rows").alias("n_rows"))
        .withColumn(
            "month_total", F.sum("n_rows").over(Window.partitionBy("month_start"))
        )
        .withColumn("frac", expr("n_rows / month_total"))
    )


def cumulative_counts(df: DataFrame, timestamp: str) -> DataFrame:
    """Return ``n_rows`` and its running total, ``cumulative_rows``, for each non-empty month."""
    by_month = df.dropna(subset=[timestamp]).groupBy(
        trunc(timestamp, "month").alias("month_start")
    )
    running_total = F.sum("n_rows").over(Window.orderBy("month_start"))
    return by_month.agg(count("*").alias("n_rows")).withColumn(
        "cumulative_rows", running_total
    )


def value_counts(df: DataFrame, value: str) -> DataFrame:
    """Return ``n_rows`` per distinct value, plus ``log10_rows`` to keep rare values visible."""
    return df.groupBy(value).agg(
        count("*").alias("n_rows"), log10(count("*")).alias("log10_rows")
    )


def log_histogram(
    df: DataFrame, value: str, n_bins: int = 30, offset: float = 1e-5
) -> DataFrame:
    """Compute a histogram of ``log10(value + offset)`` over finite, non-negative values, for heavy-tailed data.

    Returns ``bin_no, bin_start, bin_end, n_rows, log10_rows``; ``log10_rows`` is null for an empty bin.
    """
    log_df = df.filter(is_finite(value) & (col(value) >= 0)).select(
        log10(col(value) + offset).alias("_log")
    )
    return histogram(log_df, "_log", n_bins).select(
        "bin_no", "bin_start", "bin_end", "n_rows", log10("n_rows").alias("log10_rows")
    )
