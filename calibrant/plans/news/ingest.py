"""Ingest raw JSON-lines and CSV files into a labelled corpus."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, raise_error, when

from calibrant.functions.text import parse_iso_timestamp
from calibrant.operators.labels import LabelDictionary
from calibrant.plans.news.corpus import N_CATEGORIES, article_text
from calibrant.session import run_concurrently, materialize, new_scratch_folder
from calibrant.sources.csv import CsvLayout, read_csv_by_name
from calibrant.sources.jsonl import scan_jsonl, stream_jsonl
from calibrant.sources.landing import land_lines
from calibrant.sources.outputs import (
    register_run_settings,
    materialize_json,
    materialize_table,
)
from calibrant.sources.tables import SCHEMAS, read_table
from calibrant.streaming.monitoring import monitor_monthly_counts
from calibrant.streaming.running import RunningJob

log = logging.getLogger(__name__)

ARTICLE_FIELDS = (
    "link",
    "headline",
    "category",
    "short_description",
    "authors",
    "date",
)
# Layout of incoming CSV files, whose header names match the article table's columns.
ARTICLE_CSV = CsvLayout(
    tuple(
        (name, name, dtype)
        for name, dtype in map(str.split, SCHEMAS["news_articles"].split(","))
    ),
    by_name=True,
)

_LISTED_CATEGORIES = ("CIVIC AFFAIRS", "CAFÉ LIFE", "D.I.Y. HOME")


@dataclass(frozen=True)
class Corpus:
    """The saved ``articles`` in the selected categories, their ``labels``, and the ``malformed`` lines.

    An article's ``article_id`` is its line number.
    """

    articles: DataFrame
    labels: LabelDictionary
    malformed: DataFrame
    n_malformed: int


def news_listed_categories_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the JSON-lines news file, filter to the three listed categories and parse the dates."""
    source = land_news_file(spark, folder, new_scratch_folder(spark, "news-file"))
    return read_articles(spark, source, categories=_LISTED_CATEGORIES)


def news_jsonl_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the raw JSON-lines news file and write a labelled corpus of its ten largest categories."""
    output = output or new_scratch_folder(spark, "news-load")
    return load_corpus(
        spark, land_news_file(spark, folder, f"{output}/input"), output
    ).articles.drop("article_id")


def stream_news_monthly_counts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest JSON-lines files as they land and update the article counts per month and category."""
    output = output or new_scratch_folder(spark, "news-counts")
    register_run_settings(spark, output, {"source": folder})
    job = start_article_count_stream(
        spark, land_news_file(spark, folder, f"{output}/input"), output
    )
    return job.wait().read("counts").withColumnRenamed("n_rows", "n_articles")


def read_article_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read article CSV files with varying column orders into one table, including each record's ``n_lines``.

    A header with a missing column is rejected immediately. A record that does not match its header fails the job.
    """
    error_expr = raise_error(
        format_string("The record on line %d does not fit its header.", "line_no")
    )
    valid_or_raise = when(col("line_status") == "ok", lit(True)).otherwise(error_expr)
    return (
        read_csv_by_name(spark, path, ARTICLE_CSV)
        .filter(valid_or_raise)
        .select(*ARTICLE_CSV.names, "n_lines")
    )


def land_news_file(spark: SparkSession, folder: str, target: str) -> str:
    """Restore the JSON-lines export from its archived lines to ``target``, unless it already exists."""
    return land_lines(read_table(spark, folder, "article_lines"), target)


def read_articles(
    spark: SparkSession,
    source: str,
    categories: Sequence[str] | None = None,
    n_categories: int | None = None,
) -> DataFrame:
    """Read well-formed articles from ``source``, optionally filtered to ``categories`` or the top ``n_categories``."""
    if categories is not None and n_categories is not None:
        raise ValueError(
            "Give either a list of categories or a number of top categories, not both."
        )
    records = _parse_article_fields(scan_jsonl(spark, source, ARTICLE_FIELDS))
    articles = records.filter("line_status = 'ok'").drop("line_status", "raw_line")
    if n_categories is not None:
        articles = materialize(articles)
        categories = LabelDictionary.most_frequent(
            articles, "category", n_categories
        ).names
    return (
        articles
        if categories is None
        else articles.filter(articles["category"].isin(*categories))
    )


def load_corpus(
    spark: SparkSession, source: str, output: str, n_categories: int = N_CATEGORIES
) -> Corpus:
    """Write the corpus of the largest categories in ``source`` to ``output``, reusing any existing outputs."""
    register_run_settings(
        spark, output, {"source": source, "n_categories": n_categories}
    )

    def parse_lines() -> DataFrame:
        lines = _parse_article_fields(
            scan_jsonl(spark, source, ARTICLE_FIELDS, numbered=True)
        )
        text = article_text().alias("article_text")
        return lines.select(
            "line_no", "category", "published_at", text, "line_status", "raw_line"
        )

    lines = materialize_table(spark, f"{output}/lines", parse_lines)
    malformed = lines.filter("line_status != 'ok'").select("line_no", "raw_line")

    def get_top_categories() -> Sequence[str]:
        return LabelDictionary.most_frequent(lines, "category", n_categories).names

    label_names, n_malformed = run_concurrently(
        spark,
        [
            lambda: materialize_json(
                spark, f"{output}/labels.json", get_top_categories
            ),
            malformed.count,
        ],
    )
    labels = LabelDictionary.of(label_names)
    articles = labels.keep(
        lines.withColumnRenamed("line_no", "article_id").drop(
            "line_status", "raw_line"
        ),
        "category",
    )
    log.info("Set aside %d malformed line(s) of %s", n_malformed, source)
    return Corpus(
        materialize_table(spark, f"{output}/articles", lambda: articles),
        labels,
        malformed,
        n_malformed,
    )


def start_article_count_stream(
    spark: SparkSession, source: str, output: str, interval: str | None = None
) -> RunningJob:
    """Start a streaming job that counts articles per month and category as files land in ``source``."""
    records = _parse_article_fields(stream_jsonl(spark, source, ARTICLE_FIELDS))
    return monitor_monthly_counts(records, output, "published_at", "category", interval)


def _parse_article_fields(records: DataFrame) -> DataFrame:
    parsed = records.withColumn("date", parse_iso_timestamp("date"))
    return parsed.withColumnsRenamed({"link": "story_link", "date": "published_at"})
