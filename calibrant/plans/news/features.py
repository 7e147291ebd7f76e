"""TF-IDF feature extraction and term selection for article text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calibrant.models.tfidf import Vocabulary, tokenize_documents
from calibrant.plans.news.corpus import (
    DOCUMENT_COLUMNS,
    read_labelled_documents,
    read_documents,
)
from calibrant.sources.tables import read_table

N_TERMS = 5000


def article_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute TF-IDF weights for every article's terms, normalised to unit length per article."""
    documents = tokenize_documents(
        read_documents(spark, folder).drop("category"), *DOCUMENT_COLUMNS
    )
    weights = _fit_vocabulary(documents, folder).weigh(documents, *DOCUMENT_COLUMNS)
    return weights.select("article_id", "term", "term_count", "doc_freq", "weight")


def chi2_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 5,000 terms most associated with the ten largest categories by chi-squared score."""
    documents = tokenize_documents(
        read_labelled_documents(spark, folder)[0], *DOCUMENT_COLUMNS
    )
    return _fit_vocabulary(documents, folder).top_terms(
        documents, *DOCUMENT_COLUMNS, "category", N_TERMS
    )


def unlabelled_article_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return selected terms' TF-IDF weights for unlabelled articles, using a vocabulary fitted on labelled ones."""
    documents = tokenize_documents(
        read_labelled_documents(spark, folder)[0], *DOCUMENT_COLUMNS
    )
    vocabulary = _fit_vocabulary(documents, folder).select(
        documents, *DOCUMENT_COLUMNS, "category", N_TERMS
    )
    weights = vocabulary.weigh(
        read_documents(spark, folder).filter("category IS NULL"), *DOCUMENT_COLUMNS
    )
    return weights.filter("term_rank IS NOT NULL").select(
        "article_id", "term", "weight"
    )


def _fit_vocabulary(documents: DataFrame, folder: str) -> Vocabulary:
    return Vocabulary.fit(
        documents,
        "article_text",
        read_table(documents.sparkSession, folder, "stop_words"),
    )
