"""Label encoding, drift profiling and dataset splits for the article table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from calibrant.operators import profiles
from calibrant.operators.labels import LabelDictionary
from calibrant.operators.splits import split_by_counts
from calibrant.plans import SEED
from calibrant.session import materialize_columns
from calibrant.sources.tables import read_table

N_CATEGORIES = 10
DOCUMENT_COLUMNS = ("article_id", "article_text")

_SPLIT_TENTHS = {"train": 4, "test": 1, "calib": 1, "valid": 3}


def top_category_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the articles in the ten largest categories, with text fields concatenated and labels encoded."""
    articles, _ = read_labelled_articles(spark, folder)
    return articles.select(
        "article_id", "category", "published_at", "article_text", "label_code"
    )


def category_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's article count, share and rank by size."""
    distribution = profiles.label_distribution(
        read_table(spark, folder, "news_articles"), "category"
    )
    return distribution.withColumnRenamed("n_rows", "n_articles")


def monthly_category_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's monthly share of articles. Drift in these shares undermines exchangeability."""
    shares = profiles.monthly_shares(
        read_table(spark, folder, "news_articles"), "published_at", "category"
    )
    return shares.withColumnsRenamed(
        {"title": "category_title", "n_rows": "n_articles"}
    )


def cumulative_article_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly count and running total of labelled articles."""
    labelled = read_table(spark, folder, "news_articles").filter("category IS NOT NULL")
    return profiles.cumulative_counts(labelled, "published_at").toDF(
        "month_start", "n_articles", "cumulative_articles"
    )


def article_stratified_split(
    spark: SparkSession, folder: str, seed: int = SEED
) -> DataFrame:
    """Split the labelled articles 40/10/10/30/10 into five sets of exact size, stratified by category."""
    documents, _ = read_labelled_documents(spark, folder)
    return split_articles(documents.select("article_id", "category"), seed)


def article_text() -> Column:
    """Concatenate the headline and description with a space. The result is null if either is null."""
    return concat("headline", lit(" "), "short_description")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``article_id``, ``category`` and ``article_text`` for every article with non-null text."""
    return _to_documents(_read_articles(spark, folder))


def read_labelled_articles(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, LabelDictionary]:
    """Return the articles in the ten largest categories with their ``label_code``, and the label dictionary."""
    articles = _read_articles(spark, folder)
    labels = LabelDictionary.most_frequent(articles, "category", N_CATEGORIES)
    return labels.keep(articles, "category"), labels


def read_labelled_documents(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, LabelDictionary]:
    """Return the documents with non-null text from :func:`read_labelled_articles`, and the label dictionary."""
    articles, labels = read_labelled_articles(spark, folder)
    return _to_documents(articles), labels


def split_articles(documents: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a ``split_name`` of train, test, calib, valid or rest, stratified by category."""
    return split_materialized_articles(materialize_columns(documents), seed)


def split_materialized_articles(documents: DataFrame, seed: int = SEED) -> DataFrame:
    """Split already materialized documents as in :func:`split_articles`."""
    n_documents = documents.count()
    if not n_documents:
        return documents.withColumn("split_name", lit("rest"))
    split_sizes = {
        name: tenths * n_documents // 10 for name, tenths in _SPLIT_TENTHS.items()
    }
    return split_by_counts(documents, "article_id", split_sizes, seed, ["category"])


def _read_articles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "news_articles").withColumn(
        "article_text", article_text()
    )


def _to_documents(articles: DataFrame) -> DataFrame:
    articles_with_text = articles.filter(
        "headline IS NOT NULL AND short_description IS NOT NULL"
    )
    return articles_with_text.select("article_id", "category", "article_text")
