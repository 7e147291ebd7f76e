"""Production settings for the corpus operators, shared by the queries and the corpus pipeline."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from calibrant.llm.bpe import WordBpe
from calibrant.llm.frames import word_count
from calibrant.llm.mixing import (
    Mixture,
    source_sizes,
    source_targets,
    with_cycling_weights,
)
from calibrant.llm.quality import QualityClassifier
from calibrant.llm.tables import (
    WORD_BPE_FILE,
    in_fold,
    read_corpus_table,
    tokenizer_file,
)
from calibrant.llm.toxicity import ToxicityClassifier
from calibrant.session import materialize_columns

# Classification threshold: scores at or above this value predict label 1.
SCORE_CUTOFF = 0.3
# The fold excluded from each model's training data, as (fold, n_folds).
QUALITY_HOLDOUT = (0, 5)
TOXICITY_HOLDOUT = (2, 4)
LANGUAGE_MODEL_HOLDOUT = (0, 10)
LANGUAGE_ID_HOLDOUT = (0, 5)
# Training mix: source weights (assigned round-robin), total size in epochs, and maximum copies per document.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_EPOCHS = 1.5
MAX_REPEATS = 2


def fit_quality(spark: SparkSession, folder: str) -> QualityClassifier:
    """Train the quality classifier on the labelled documents outside its held-out fold."""
    labels = read_corpus_table(spark, folder, "labels").filter(
        ~in_fold(*QUALITY_HOLDOUT)
    )
    return QualityClassifier.fit(read_corpus_table(spark, folder, "documents"), labels)


def fit_toxicity(spark: SparkSession, folder: str) -> ToxicityClassifier:
    """Train the toxicity classifier on the labelled documents outside its held-out fold."""
    labels = read_corpus_table(spark, folder, "labels").filter(
        ~in_fold(*TOXICITY_HOLDOUT)
    )
    return ToxicityClassifier.fit(read_corpus_table(spark, folder, "documents"), labels)


def word_bpe(tokenizer_dir: str | None = None) -> WordBpe:
    """Return the tokenizer used to encode training data."""
    return WordBpe(tokenizer_file(WORD_BPE_FILE, tokenizer_dir))


def document_sources() -> Column:
    """Return the source of a ``documents`` row as a single-element array."""
    return array("source")


@dataclass(frozen=True)
class SourceMix:
    """Document word counts, per-source targets, and the mixture that meets those targets."""

    sizes: DataFrame
    targets: DataFrame
    mixture: Mixture

    @classmethod
    def of(cls, docs: DataFrame, seed: int = 0) -> SourceMix:
        """Plan the training mix over all documents in ``docs``."""
        sizes = materialize_columns(
            docs.select("doc_id", "source", word_count("text").alias("size"))
        )
        sources = with_cycling_weights(
            source_sizes(sizes, document_sources()), SOURCE_WEIGHTS
        )
        targets = source_targets(
            sources,
            MIX_EPOCHS * (sizes.agg(F.sum("size")).first()[0] or 0),
            MAX_REPEATS,
        )
        return cls(
            sizes,
            targets,
            Mixture.plan(sizes, targets, MAX_REPEATS, seed, sources=document_sources()),
        )
