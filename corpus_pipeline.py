"""From raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes
the full output of the previous stage. Each result is written to Parquet and read back, so losing an executor
recomputes at most part of one stage. All stages except the last preserve their input columns, regardless of
name. Texts are never truncated, and every stage accepts an empty DataFrame.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from calibrant.llm import recipes
from calibrant.llm.batches import configure_arrow_batch_size
from calibrant.llm.near_duplicates import drop_near_duplicates
from calibrant.llm.pii import redact
from calibrant.llm.tables import read_documents
from calibrant.session import build_session, materialize_columns


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose quality score is at or above the cutoff.

    Null text is scored as empty text, and duplicate rows get the same score. Without labels, all rows are kept.
    """
    configure_arrow_batch_size(spark)
    return docs.filter(
        recipes.fit_quality(spark, sf_dir).assess("text")["score"]
        >= recipes.SCORE_CUTOFF
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each group of exact or near duplicates.

    Null and empty texts form one group. Rows with a null id are kept.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and rows with null or PII-free text are unchanged."""
    return redact(docs, length="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times to approximate the target source weights.

    Upsampled copies keep their id. Null is treated as a separate source, and duplicate rows are sampled identically.
    """
    return recipes.SourceMix.of(docs).mixture.apply(
        docs, sources=recipes.document_sources()
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids and a hash of the decoded text for every row, including duplicates. Null text has no tokens."""
    configure_arrow_batch_size(spark)
    return docs.select(
        "doc_id",
        "lang",
        "source",
        recipes.word_bpe().round_trip("text").alias("tokens"),
    ).select(
        "doc_id",
        "lang",
        "source",
        size("tokens.ids").cast("long").alias("n_tokens"),
        col("tokens.ids").alias("token_ids"),
        sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("personal_data", redact_personal_data),
    ("mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final result."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_columns(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
