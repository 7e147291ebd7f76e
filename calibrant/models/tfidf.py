"""TF-IDF term weighting and chi-squared feature selection.

The vocabulary grows with the corpus, so it is stored as a table and joined to the documents instead of
collected to the driver. Documents need a unique ``key`` and non-null text. If they are read more than once,
call :func:`tokenize_documents` first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    first,
    inline_outer,
    log,
    row_number,
    sort_array,
    sqrt,
    struct,
    when,
)

from calibrant.functions.text import fold_to_ascii, extract_terms
from calibrant.operators.joins import Lookup, lookup_join, estimate_size_bytes
from calibrant.operators.ordering import number_rows
from calibrant.session import materialize, materialize_columns
from calibrant.sources.tables import spread

MAX_SORTED_TERMS = 1_000_000
COMMON_TERMS = 250_000

_SQUARED_LENGTH = "sum(raw_weight * raw_weight)"


def tokenize_documents(
    documents: DataFrame, key: str, text: str, *partition_by: str
) -> DataFrame:
    """Tokenize ``text`` and materialize the result. The term array is accepted wherever raw text is."""
    if dict(documents.dtypes)[text] != "string":
        return documents
    return materialize_columns(
        spread(documents, key).withColumn(text, _terms(documents, text)), *partition_by
    )


def _terms(documents: DataFrame, text: str) -> Column:
    return (
        extract_terms(fold_to_ascii(text))
        if dict(documents.dtypes)[text] == "string"
        else col(text)
    )


def _repartition_by_key(documents: DataFrame, key: str) -> DataFrame:
    """Repartition by document key so per-document aggregations do not shuffle the exploded terms.

    The partition count is explicit because Spark would coalesce partitions that look small before the explode.
    """
    return documents.repartition(
        int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )


def _with_term_counts(documents: DataFrame, text: str) -> DataFrame:
    """Add ``_counts``, an array of ``(term, term_count)``, by run-length encoding each document's sorted terms."""
    run_ends = "filter(transform(_sorted, (term, at) -> IF(term <=> get(_sorted, at + 1), 0, at + 1)), stop -> stop > 0)"
    run_struct = "struct(get(_sorted, stop - 1) AS term, bigint(stop - coalesce(get(_ends, run - 1), 0)) AS term_count)"
    return (
        documents.withColumn(
            "_sorted", sort_array(coalesce(_terms(documents, text), array()))
        )
        .withColumn("_ends", expr(run_ends))
        .withColumn("_counts", expr(f"transform(_ends, (stop, run) -> {run_struct})"))
        .drop("_sorted", "_ends")
    )


@dataclass(frozen=True)
class Vocabulary:
    """Fitted table of ``term``, ``doc_freq`` and ``idf``. :meth:`select` adds ``chi2`` and ``term_rank``."""

    entries: Lookup

    @classmethod
    def fit(
        cls, documents: DataFrame, text: str, stop_words: DataFrame | None = None
    ) -> Vocabulary:
        """Compute each term's document frequency and IDF, excluding the single-column ``stop_words`` table."""
        # Append an empty sentinel term to every document so the same scan also counts the documents.
        doc_terms = array_append(array_distinct(_terms(documents, text)), "")
        frequencies = (
            documents.select(explode(doc_terms).alias("term"))
            .groupBy("term")
            .count()
            .toDF("term", "doc_freq")
        )
        if stop_words is not None:
            frequencies = frequencies.join(
                stop_words.toDF("term").filter("term != ''"), "term", "left_anti"
            )
        frequencies = materialize(frequencies)
        size_with_idf = estimate_size_bytes(frequencies) + 8 * count("*")
        n_documents, size_bytes = frequencies.agg(
            F.max("doc_freq"), size_with_idf
        ).first()
        idf = log((1 + (n_documents or 0)) / (1 + col("doc_freq"))) + 1
        return cls(
            Lookup(frequencies.filter("term != ''").withColumn("idf", idf), size_bytes)
        )

    @property
    def table(self) -> DataFrame:
        """The vocabulary table, with one row per term."""
        return self.entries.table

    def weigh(
        self, documents: DataFrame, key: str, text: str, keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return ``term_count``, the vocabulary columns, ``raw_weight`` and ``weight`` per document and known term.

        ``weight`` is L2-normalized within each document. ``keep_cols`` lists document columns to pass through.
        """
        with_counts = _with_term_counts(
            _repartition_by_key(documents.select(key, *keep_cols, text), key), text
        )
        # With a non-outer explode, Spark would recompute the term counts in a filter for empty documents.
        term_counts = with_counts.select(
            key, *keep_cols, inline_outer("_counts")
        ).filter("term IS NOT NULL")
        l2_norm = sqrt(expr(_SQUARED_LENGTH).over(Window.partitionBy(key)))
        return self._with_entries(term_counts).withColumn(
            "weight", col("raw_weight") / l2_norm
        )

    def gather(
        self, documents: DataFrame, key: str, text: str, entry: Column
    ) -> DataFrame:
        """Add ``_length``, the L2 norm of each document's raw weights, and the ``_entries`` array.

        ``entry`` is evaluated per known term from ``raw_weight`` and the vocabulary columns; non-null results are
        collected. The document is carried as an extra row alongside its terms, so it needs one shuffle and no join back.
        """
        document_array = array(
            struct(*[documents[i] for i in range(len(documents.columns))])
        )
        zipped = arrays_zip(
            document_array.alias("_document"),
            expr("concat(array(NULL), _counts)").alias("_count"),
        )
        exploded = _with_term_counts(_repartition_by_key(documents, key), text).select(
            col(key).alias("_key"), inline_outer(zipped)
        )
        aggregated = (
            self._with_entries(exploded.select("_key", "_document", "_count.*"))
            .groupBy("_key")
            .agg(
                first("_document", ignorenulls=True).alias("_document"),
                collect_list(when(col("term").isNotNull(), entry)).alias("_entries"),
                sqrt(expr(_SQUARED_LENGTH)).alias("_length"),
            )
        )
        columns = [
            col("_document")[field.name].alias(field.name, metadata=field.metadata)
            for field in documents.schema
        ]
        return aggregated.select(*columns, "_entries", "_length")

    def select(
        self, documents: DataFrame, key: str, text: str, label: str, n_terms: int
    ) -> Vocabulary:
        """Rank the top ``n_terms`` terms by chi-squared. Unranked terms are kept because they affect the L2 norm."""
        ranked = self.top_terms(documents, key, text, label, n_terms).drop("doc_freq")
        table = self.table.select("term", "doc_freq", "idf").join(
            ranked, "term", "left"
        )
        return Vocabulary(Lookup(materialize(table)))

    def top_terms(
        self, documents: DataFrame, key: str, text: str, label: str, n_terms: int
    ) -> DataFrame:
        """Return ``term, doc_freq, chi2, term_rank`` for the top terms by chi-squared score against ``label``."""
        if n_terms < 1:
            raise ValueError(f"At least one term must be selected, not {n_terms}.")
        weights = self.weigh(documents, key, text, [label])
        observed = weights.groupBy("term", "doc_freq", label).agg(
            F.sum("weight").alias("_observed")
        )
        class_sizes = materialize(
            documents.groupBy(label).agg(count("*").alias("_class_size"))
        )
        contingency = (
            lookup_join(observed, class_sizes, [label])
            .withColumn("_documents", class_sizes.agg(F.sum("_class_size")).scalar())
            .withColumn(
                "_expected",
                expr(
                    "sum(_observed) OVER (PARTITION BY term) * _class_size / _documents"
                ),
            )
        )
        # A class in which the term never occurs has no row here and contributes exactly its expected weight.
        chi2_present = "sum(pow(_observed - _expected, 2) / _expected)"
        chi2_absent = (
            "sum(_observed) * (max(_documents) - sum(_class_size)) / max(_documents)"
        )
        scores = contingency.groupBy("term", "doc_freq").agg(
            expr(f"{chi2_present} + {chi2_absent} AS chi2")
        )
        # Round so that ties sort deterministically regardless of floating-point summation order.
        order = [F.round("chi2", 8).desc(), col("term")]
        if n_terms > MAX_SORTED_TERMS:
            top_scores = number_rows(materialize(scores), order).filter(
                col("row_index") < n_terms
            )
            return top_scores.select(
                *scores.columns, expr("row_index + 1 AS term_rank")
            )
        rank = row_number().over(Window.orderBy(*order)).cast("long")
        return scores.orderBy(*order).limit(n_terms).withColumn("term_rank", rank)

    def save(self, path: str) -> None:
        """Write the vocabulary to a new directory as Parquet."""
        self.table.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Load a vocabulary written by :meth:`save`."""
        return cls(Lookup(spark.read.parquet(path)))

    def _with_entries(self, term_counts: DataFrame) -> DataFrame:
        """Join term counts to the vocabulary. For a large vocabulary, only rare terms use a shuffle join.

        That join is salted because out-of-vocabulary terms, such as stop words, can still be frequent and cause skew.
        Unknown terms are dropped; rows with a null term are kept.
        """
        small_lookup = self.entries if self.entries.is_small else self._common
        matched = small_lookup.attach(term_counts, ["term"], "left").filter(
            "idf IS NOT NULL OR term IS NULL"
        )
        if not self.entries.is_small:
            unmatched = small_lookup.attach(
                term_counts.filter("term IS NOT NULL"), ["term"], "left_anti"
            )
            matched = matched.unionByName(self.entries.attach(unmatched, ["term"]))
        return matched.withColumn("raw_weight", expr("term_count * idf"))

    @cached_property
    def _common(self) -> Lookup:
        return Lookup(
            materialize(
                self.table.orderBy(desc("doc_freq"), "term").limit(COMMON_TERMS)
            )
        )
