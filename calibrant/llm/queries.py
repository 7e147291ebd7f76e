"""Queries that apply each corpus operator to a full table, as functions of ``(spark, folder)``.

Large outputs, such as token ids, are reported as SHA-256 digests, which is enough to compare two runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    expr,
    greatest,
    lit,
    sha2,
    signum,
    size,
    sort_array,
    transform,
)

from calibrant.llm import recipes
from calibrant.llm.approximate_search import PostingIndex
from calibrant.llm.exact_search import exact_top_k
from calibrant.llm.language_id import LanguageIdentifier
from calibrant.llm.language_model import LanguageModel
from calibrant.llm.lattice import read_pieces
from calibrant.llm.licenses import scan_licenses
from calibrant.llm.near_duplicates import find_near_duplicates
from calibrant.llm.periodic import most_repeated_run, periodic_runs
from calibrant.llm.phrases import score_collocations, frequent_phrases, top_collocations
from calibrant.llm.pii import with_pii_spans
from calibrant.llm.pii_formats import FORMATS
from calibrant.llm.tables import (
    PIECES_FILE,
    in_fold,
    read_corpus_table,
    read_documents,
    tokenizer_file,
)
from calibrant.operators.joins import lookup_join


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Scan each document for license phrases and for license templates contained in one of its blocks.

    The ``base`` columns cover exact phrase matches. ``score`` is the highest containment: 1 for a phrase match,
    0 if nothing matches.
    """

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.start").alias("first_word"),
        array_max("phrases.start").alias("last_word"),
        format_labels(col("phrases.label")).alias("base_labels"),
        format_labels(concat("phrases.label", "matches.label")).alias("labels"),
        greatest(array_max("matches.containment"), signum(size("phrases"))).alias(
            "score"
        ),
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document into BPE tokens and decode them back to text."""
    tokens = recipes.word_bpe(tokenizer_dir).round_trip("text")
    return (
        read_documents(spark, folder)
        .select("doc_id", tokens.alias("tokens"))
        .select(
            "doc_id",
            size("tokens.ids").cast("long").alias("n_tokens"),
            sha2(array_join(col("tokens.ids").cast("array<string>"), " "), 256).alias(
                "ids_sha256"
            ),
            sha2("tokens.decoded", 256).alias("decoded_sha256"),
        )
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a classifier trained without the held-out labels."""
    score = recipes.fit_quality(spark, folder).assess("text")["score"]
    return _predict_holdout(
        read_documents(spark, folder), score, recipes.QUALITY_HOLDOUT
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII in every document, both by known format and by the contexts those matches appear in.

    Spans are formatted as ``kind:start:end``. The counts and ``base_sha256`` cover email and IP addresses, card
    numbers and phone numbers; ``spans`` also includes credentials and discovered identifiers.
    """

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_kinds = [pii_format.kind for pii_format in FORMATS]
    return with_pii_spans(read_documents(spark, folder)).select(
        "doc_id",
        *map(count_spans, base_kinds),
        sha2(
            format_spans(F.filter("spans", lambda span: span["kind"].isin(base_kinds))),
            256,
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def language_model_scores(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute every document's log10 probability over all subword segmentations, plus a word-count baseline."""
    docs = read_documents(spark, folder)
    held_out = in_fold(*recipes.LANGUAGE_MODEL_HOLDOUT)
    model = LanguageModel.fit(
        docs.filter(~held_out), read_pieces(tokenizer_file(PIECES_FILE, tokenizer_dir))
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("word_score").alias("base_score"),
        "score",
    )


def source_mix(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Report how many words each document adds to the training mix, including repeats, and its source's target."""
    mix = recipes.SourceMix.of(read_documents(spark, folder), seed)
    sampled = mix.mixture.with_draws(mix.sizes, sources=recipes.document_sources())
    return lookup_join(sampled, mix.targets, ["source"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * size("drawn_for")).alias("taken"),
        "source",
    )


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the exact top 5 neighbours of every 50th vector by inner product, with values quantised to 1/256."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return exact_top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5, scale=256)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity with a classifier trained without the held-out labels."""
    score = recipes.fit_toxicity(spark, folder).score("text")
    return _predict_holdout(
        read_documents(spark, folder), score, recipes.TOXICITY_HOLDOUT
    )


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Index all vectors and find the approximate top 20 neighbours of every 20th vector by inner product."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return PostingIndex.build(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every document to a near-duplicate cluster and flag the one to keep from each cluster.

    ``original_id`` is the first document with the same words. That document has ``n_links`` verified links to
    other texts, the first of which points to ``linked_id``.
    """
    clusters = find_near_duplicates(read_documents(spark, folder)).explained()
    explanation_columns = ["original_id", "n_links", "linked_id"]
    return clusters.selectExpr(
        "id AS doc_id", "class_id", "id = class_id AS is_kept", *explanation_columns
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Find each language's top 2,000 collocations of two to four words, among those occurring at least 30 times."""
    ranked = top_collocations(
        score_collocations(frequent_phrases(read_documents(spark, folder))),
        per_language=2000,
    )
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Count the periodic runs in each document and report the run with the most repetitions."""
    doc_runs = docs.select("doc_id", periodic_runs("text").alias("found")).select(
        "doc_id", "found.*"
    )
    lines = expr(
        "transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n'))"
    )
    return doc_runs.withColumn("top", most_repeated_run("runs")).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "top.*",
        expr("1000 * top.length div top.period AS exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with models trained without the held-out texts and labels.

    ``is_rejected`` flags documents for which even the closest language is too poor a fit.
    """
    docs = read_documents(spark, folder)
    held_out = in_fold(*recipes.LANGUAGE_ID_HOLDOUT)
    return (
        LanguageIdentifier.fit(docs.filter(~held_out))
        .transform(docs)
        .select(
            "doc_id",
            held_out.alias("held_out"),
            col("language.closest").alias("lang_pred"),
            col("language.confidence").alias("score"),
            "language.cross_entropy",
            "language.is_rejected",
        )
    )


def _predict_holdout(
    docs: DataFrame, score: Column, holdout: tuple[int, int]
) -> DataFrame:
    scored = docs.select(
        "doc_id", in_fold(*holdout).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= recipes.SCORE_CUTOFF).cast("int")
    )
