"""A text classifier that combines TF-IDF feature selection and a random forest to score raw text."""

from __future__ import annotations

import math
import random
from dataclasses import dataclass, field
from functools import cached_property, partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    expr,
    get,
    lit,
    percentile_approx,
)

from calibrant.functions.arrays import constant_array, sparse_vector
from calibrant.functions.conformal import most_probable_label
from calibrant.models.forest_votes import read_forests, sum_votes
from calibrant.models.tfidf import Vocabulary, tokenize_documents
from calibrant.operators.joins import Lookup
from calibrant.operators.labels import LabelDictionary
from calibrant.operators.splits import split_by_size_rules
from calibrant.session import run_concurrently, materialize, new_scratch_folder
from calibrant.sources.outputs import read_json, write_json

MAX_FIT_ROWS = 50_000
# In Spark's random forest, every partition shuffles statistics for every node of every tree, which costs far more
# than reading its rows. The trees are therefore split into this many subforests, each trained on fewer partitions.
N_SUBFORESTS = 4

# Spark bins a feature at its quantiles, which are all close to zero for a sparse term. Each term's non-zero weights
# are therefore discretised into this many bins up front, so Spark can split between any two of them.
_WEIGHT_STEPS = 8
# Spark's trees store one integer per row and feature; this many take about 256 MB per partition.
_CELLS_PER_PARTITION = 64_000_000
# A partition needs enough rows to justify the cost of shuffling its statistics.
_ROWS_PER_PARTITION = 2_000
_FEW_PARTITIONS = 64


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for the classifier.

    Attributes:
        n_features: The number of terms to select.
        n_trees: The number of trees in the forest.
        min_split_rows: The minimum number of rows needed to split a node. Spark has no such setting, so each leaf
            is required to have at least half this many.
        min_leaf_rows: The minimum number of rows in a leaf.
        max_depth: The maximum tree depth; Spark allows up to 30.
    """

    n_features: int = 5000
    n_trees: int = 100
    min_split_rows: int = 2
    min_leaf_rows: int = 1
    max_depth: int = 30


@dataclass(frozen=True)
class TextClassifier:
    """A fitted vocabulary, feature selection, label dictionary and random forest, with one vote per tree.

    ``groves`` holds the subforests. It is empty if there was no training data, in which case all labels are equally
    probable. For a loaded model, ``grove_folders`` holds the paths that the subforests were read from.
    """

    labels: LabelDictionary
    vocabulary: Vocabulary
    n_features: int
    groves: tuple[RandomForestClassificationModel, ...]
    grove_folders: tuple[str, ...] = field(default=(), compare=False)

    def transform(self, documents_df: DataFrame, key: str, text: str) -> DataFrame:
        """Add the class probabilities ``probs`` and the most probable label ``y_pred`` to every document."""
        return self.score(with_term_lists(documents_df, key, text, self.vocabulary))

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the same columns as :meth:`transform` to rows already processed by :func:`with_term_lists`."""
        n_labels = len(self.labels.names)
        input_cols = [name for name in rows.columns if name != "_terms"]
        forests = self._forests
        n_features = self.n_features

        def votes(positions: pa.Array, bins: pa.Array) -> pa.Array:
            return sum_votes(forests.value, n_features, n_labels, positions, bins)

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on the probabilities.
        votes_udf = arrow_udf(votes, "array<double>").asNondeterministic()
        rows = rows.withColumn("_votes", votes_udf("_terms.position", "_terms.step"))
        normalise_expr = "transform(_votes, vote -> coalesce(try_divide(vote, total), 1d / size(_votes)))"
        probs = expr(
            f"aggregate(_votes, 0d, (total, vote) -> total + vote, total -> {normalise_expr})"
        )
        return rows.select(*input_cols, probs.alias("probs")).withColumn(
            "y_pred", self.labels.decode(most_probable_label())
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder."""
        metadata = {
            "labels": self.labels.names,
            "n_features": self.n_features,
            "n_groves": len(self.groves),
        }
        write_json(spark, f"{folder}/classifier.json", metadata)
        writes = [
            partial(subforest.save, f"{folder}/forest/{index}")
            for index, subforest in enumerate(self.groves)
        ]
        run_concurrently(
            spark, [partial(self.vocabulary.save, f"{folder}/vocabulary"), *writes]
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TextClassifier:
        """Load a model written by :meth:`save`."""
        metadata = read_json(spark, f"{folder}/classifier.json")
        paths = [f"{folder}/forest/{index}" for index in range(metadata["n_groves"])]
        subforests = run_concurrently(
            spark,
            [partial(RandomForestClassificationModel.load, path) for path in paths],
        )
        vocabulary = Vocabulary.load(spark, f"{folder}/vocabulary")
        return cls(
            LabelDictionary.of(metadata["labels"]),
            vocabulary,
            metadata["n_features"],
            tuple(subforests),
            tuple(paths),
        )

    @cached_property
    def _forests(self) -> Broadcast:
        """The subforests, broadcast for scoring. Spark only exposes a forest's nodes in its saved files."""
        spark, folders = self.vocabulary.table.sparkSession, self.grove_folders
        if not folders:
            folders = [new_scratch_folder(spark, "grove") for _ in self.groves]
            run_concurrently(
                spark,
                [
                    partial(subforest.save, folder)
                    for subforest, folder in zip(self.groves, folders)
                ],
            )
        return spark.sparkContext.broadcast(read_forests(spark, folders))


class TrainingCorpus:
    """Labelled documents with precomputed term weights and ranks, reusable for fitting multiple forests.

    ``max_features`` is the maximum number of terms that a forest may use. The vocabulary and term ranks are learned
    from all ``n_documents``. The trees and their candidate split thresholds are fitted on ``rows``: a sample of at
    most ``max_fit_rows``, drawn by key and ``seed`` and stratified by label, because Spark's random forest stores an
    integer for every row and term.
    """

    def __init__(
        self,
        train: DataFrame,
        key: str,
        text: str,
        label: str,
        labels: LabelDictionary,
        stop_words: DataFrame | None = None,
        max_features: int = ForestSettings.n_features,
        max_fit_rows: int = MAX_FIT_ROWS,
        seed: int = 0,
    ):
        documents_df = sample_df = tokenize_documents(
            labels.keep(train, label).select(key, text, "label_code"), key, text
        )
        self.n_documents = documents_df.count()
        if self.n_documents > max_fit_rows:
            size_rules = {"in": lambda _: lit(max_fit_rows)}
            split_df = split_by_size_rules(
                documents_df,
                key,
                size_rules,
                "out",
                seed,
                ["label_code"],
                output="_fit",
            )
            # Materialize the sample, which is read three times, to avoid resampling the full corpus on each read.
            sample_df = materialize(split_df.filter("_fit = 'in'"))
        self.key, self.labels = key, labels
        vocabulary = Vocabulary.fit(documents_df, text, stop_words)
        ranked_vocabulary = vocabulary.select(
            documents_df, key, text, "label_code", max_features
        )
        self.vocabulary = _with_cuts(
            ranked_vocabulary, sample_df, key, text, min(self.n_documents, max_fit_rows)
        )
        self.rows, self.n_selected, self.class_sizes = run_concurrently(
            train.sparkSession,
            [
                lambda: materialize(
                    with_term_lists(sample_df, key, text, self.vocabulary).drop(text)
                ),
                lambda: self.vocabulary.table.filter("term_rank IS NOT NULL").count(),
                lambda: dict(sample_df.groupBy("label_code").count().collect()),
            ],
        )

    def fit(
        self, settings: ForestSettings, seed: int, n_groves: int = N_SUBFORESTS
    ) -> TextClassifier:
        """Fit a forest on the top ``settings.n_features`` terms, training up to ``n_groves`` subforests concurrently.

        Class weights are balanced. For most documents, a depth-limited tree splits on none of their terms, so it
        would otherwise predict the majority class for all of them.
        """
        n_features = max(1, min(settings.n_features, self.n_selected))
        n_rows = sum(self.class_sizes.values())
        if not n_rows:
            return TextClassifier(self.labels, self.vocabulary, n_features, ())
        label_codes = range(len(self.labels.names))
        class_weights = [
            n_rows / len(self.class_sizes) / self.class_sizes.get(code, 1)
            for code in label_codes
        ]
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(2, len(label_codes))}
        }
        n_groves = max(1, min(n_groves, settings.n_trees))
        n_partitions = _partition_count(n_rows, n_features, n_groves)
        # Bootstrap samples depend on partitioning and row order, so partition and sort by key for reproducibility.
        train_df = self.rows.repartition(n_partitions, self.key).sortWithinPartitions(
            self.key
        )
        train_df = train_df.select(
            _sparse_vector(n_features).alias("_features"),
            col("label_code").cast("double").alias("_label", metadata=label_metadata),
            get(constant_array(class_weights, "double"), "label_code").alias("_weight"),
        )
        train_df = materialize(train_df)

        def fit_subforest(index: int) -> RandomForestClassificationModel:
            return RandomForestClassifier(
                featuresCol="_features",
                labelCol="_label",
                weightCol="_weight",
                rawPredictionCol=f"_votes_{index}",
                probabilityCol="",
                predictionCol="",
                numTrees=len(range(index, settings.n_trees, n_groves)),
                featureSubsetStrategy="sqrt",
                maxDepth=settings.max_depth,
                maxBins=_WEIGHT_STEPS + 1,
                cacheNodeIds=True,
                # Both children must reach this size, so half of min_split_rows prevents smaller nodes from splitting.
                minInstancesPerNode=max(
                    settings.min_leaf_rows, math.ceil(settings.min_split_rows / 2)
                ),
                # Spark adds the partition index to the seed, so consecutive seeds would share bootstrap samples.
                seed=random.Random(f"{seed} grove {index}").getrandbits(31),
            ).fit(train_df)

        subforests = run_concurrently(
            train_df.sparkSession,
            [partial(fit_subforest, index) for index in range(n_groves)],
            n_groves,
        )
        return TextClassifier(
            self.labels, self.vocabulary, n_features, tuple(subforests)
        )


def fit_text_classifier(
    train: DataFrame,
    key: str,
    text: str,
    label: str,
    labels: LabelDictionary,
    seed: int,
    stop_words: DataFrame | None = None,
    settings: ForestSettings = ForestSettings(),
    max_fit_rows: int = MAX_FIT_ROWS,
) -> TextClassifier:
    """Fit the vocabulary, feature selection and forest using only ``train``; see :class:`TrainingCorpus`."""
    corpus = TrainingCorpus(
        train,
        key,
        text,
        label,
        labels,
        stop_words,
        settings.n_features,
        max_fit_rows,
        seed,
    )
    return corpus.fit(settings, seed)


def _with_cuts(
    vocabulary: Vocabulary, sample: DataFrame, key: str, text: str, n_rows: int
) -> Vocabulary:
    """Add each selected term's bin edges ``cuts``, midway between evenly spaced quantiles of its non-zero weights."""
    quantile_levels = [(index + 0.5) / _WEIGHT_STEPS for index in range(_WEIGHT_STEPS)]
    # At this accuracy the rank error is below one row, so the bin edges do not depend on partitioning or row order.
    centres = array_distinct(
        percentile_approx(col("weight").cast("float"), quantile_levels, 4 * n_rows + 1)
    )
    midpoints_expr = "transform(slice(centres, 2, size(centres)), (centre, before) -> float((centres[before] + centre) / 2))"
    weights_df = vocabulary.weigh(sample, key, text).filter("term_rank IS NOT NULL")
    bin_edges_df = (
        weights_df.groupBy("term")
        .agg(centres.alias("centres"))
        .selectExpr("term", f"{midpoints_expr} AS cuts")
    )
    return Vocabulary(
        Lookup(materialize(vocabulary.table.join(bin_edges_df, "term", "left")))
    )


def with_term_lists(
    documents_df: DataFrame, key: str, text: str, vocabulary: Vocabulary
) -> DataFrame:
    """Add ``_terms``: the feature index and weight bin of each selected term in a document, sorted by index."""
    entry_expr = "IF(term_rank IS NULL, NULL, struct(int(term_rank - 1) AS position, raw_weight, cuts))"
    # Compare in single precision to hide rounding differences in the vector norm caused by summation order.
    lower_edges_expr = "filter(coalesce(entry.cuts, array()), cut -> cut < float(entry.raw_weight / _length))"
    binned_expr = (
        f"struct(entry.position AS position, 1 + size({lower_edges_expr}) AS step)"
    )
    entries_df = vocabulary.gather(documents_df, key, text, expr(entry_expr))
    terms_df = entries_df.withColumn(
        "_terms", expr(f"sort_array(transform(_entries, entry -> {binned_expr}))")
    )
    return terms_df.drop("_entries", "_length")


def _partition_count(n_rows: int, n_features: int, n_groves: int) -> int:
    target_parallelism = min(_FEW_PARTITIONS, n_rows / _ROWS_PER_PARTITION) / n_groves
    return math.ceil(
        max(2, target_parallelism, n_rows * n_features / _CELLS_PER_PARTITION)
    )


def _sparse_vector(size: int) -> Column:
    """Build a sparse ML vector from the ``_terms`` entries whose feature index is below ``size``."""
    entries = expr(
        f"filter(coalesce(_terms, array()), entry -> entry.position < {size})"
    )
    return sparse_vector(size, entries["position"], entries["step"])
