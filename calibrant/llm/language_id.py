"""Language identification by lowest cross-entropy across :mod:`character models <calibrant.llm.kneser_ney>`.

A fraction of the labelled texts is held out for two calibration steps. First, each language gets a conformal
cross-entropy threshold that its own texts exceed only at a configured rate; texts above it are rejected as an
unknown language. Second, temperature scaling converts cross-entropy differences into calibrated probabilities.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    exp,
    explode,
    get,
    lit,
    log,
    make_valid_utf8,
    sqrt,
    struct,
    when,
)

from calibrant.functions.arrays import constant_array
from calibrant.functions.numeric import ColumnOrName
from calibrant.functions.randomness import uniform
from calibrant.llm.batches import list_array, map_texts, sanitize_text
from calibrant.llm.frames import let, unique_column_name
from calibrant.llm.kneser_ney import CharacterModels, NGrams
from calibrant.operators.calibration import calibrate
from calibrant.session import materialize_columns
from calibrant.sources.outputs import read_json, write_json

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000

_SHARPNESS_GRID = [2.0**power for power in range(-10, 3)]


@dataclass(frozen=True)
class LanguageSettings:
    """Training and calibration settings for language identification.

    Attributes:
        order: The maximum n-gram length, in characters.
        max_ngrams: The maximum number of n-grams across all models, which bounds the data sent to tasks.
        calibration_share: The fraction of labelled texts held out from training for calibration.
        rejection_rate: The maximum expected false rejection rate for each language.
    """

    order: int = 4
    max_ngrams: int = 2_000_000
    calibration_share: float = 0.1
    rejection_rate: float = 0.01
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            self.order > 1
            and 0 <= self.calibration_share < 1
            and 0 < self.rejection_rate < 1
        ):
            raise ValueError(f"Language settings out of range: {self}.")


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with one model and threshold (bits per character) per language, with labels in code point order."""

    languages: list[str]
    models: CharacterModels
    thresholds: list[float]
    sharpness: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        settings: LanguageSettings = LanguageSettings(),
        text: str = "text",
        lang: str = "lang",
    ) -> LanguageIdentifier:
        """Fit on all labelled texts that contain a letter, without truncation or deduplication.

        Duplicate texts go to the same split, and each language gets at least one training text. A language with too
        few calibration texts for the rejection rate rejects nothing. Empty input produces no known languages.
        """
        labelled = docs.select(
            make_valid_utf8(col(lang).cast("string")), sanitize_text(text)
        ).toDF("lang", "text")
        labelled = labelled.filter(
            col("lang").isNotNull() & col("text").rlike(r"\p{L}")
        )
        split_key = uniform("text", settings.seed, "language calibration")
        min_keys = sorted(
            labelled.groupBy("lang")
            .agg(F.min(split_key))
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(min_keys) > MAX_LANGUAGES:
            raise ValueError(
                f"{lang} has over {MAX_LANGUAGES:,} values, so it cannot be naming languages."
            )
        languages = [language for language, _ in min_keys]
        cutoffs = constant_array(
            [max(min_key, 1 - settings.calibration_share) for _, min_key in min_keys],
            "double",
        )
        model_id = (
            array_position(constant_array(languages, "string"), col("lang")).cast("int")
            - 1
        )
        labelled = labelled.withColumn("model", model_id)
        is_train = split_key <= get(cutoffs, "model")

        models = CharacterModels.fit(
            labelled.filter(is_train),
            len(languages),
            settings.order,
            settings.max_ngrams,
        )
        held_out = materialize_columns(
            labelled.filter(~is_train).select(
                "model", _fits(models, "text").alias("fits")
            )
        )
        calibration = calibrate(
            held_out, get("fits.entropies", "model"), settings.rejection_rate, ["model"]
        )
        qhats = dict(calibration.table.select("model", "qhat").collect())
        return cls(
            languages,
            models,
            [qhats.get(i, math.inf) for i in range(len(min_keys))],
            _fit_sharpness(held_out),
        )

    def transform(
        self, docs: DataFrame, text: str = "text", output: str = "language"
    ) -> DataFrame:
        """Add the struct ``output``: ``closest``, ``confidence``, ``cross_entropy``, ``is_rejected`` and ``accepted``.

        ``closest`` is the language with the lowest cross-entropy (the first on ties), and ``confidence`` is its
        probability among the known languages. ``accepted`` is that language, or ``und`` if the text is rejected.
        Texts are never truncated. Null texts, texts without letters, and all texts if no language is known, are
        rejected as ``und`` with confidence 0. Identical texts get identical results, and empty input produces empty
        output. An existing column named ``output`` is replaced; all other columns are preserved.
        """
        temp_col = unique_column_name(docs, f"{output.lower()}_fits")
        scores = col(temp_col)
        entropy = when(scores["n_characters"] > 0, array_min(scores["entropies"]))
        best_index = array_position(scores["entropies"], entropy).cast("int") - 1
        closest = coalesce(
            get(constant_array(self.languages, "string"), best_index), lit(UNDETERMINED)
        )
        is_rejected = coalesce(
            entropy > get(constant_array(self.thresholds, "double"), best_index),
            lit(True),
        )
        prediction = struct(
            closest.alias("closest"),
            when(entropy.isNull(), 0.0)
            .otherwise(1 / _total_odds(scores, lit(self.sharpness)))
            .alias("confidence"),
            entropy.alias("cross_entropy"),
            is_rejected.alias("is_rejected"),
            when(is_rejected, UNDETERMINED).otherwise(closest).alias("accepted"),
        )
        return (
            docs.withColumn(temp_col, _fits(self.models, text))
            .withColumn(output, prediction)
            .drop(temp_col)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the models and calibration to a new directory for inference on unlabelled corpora and streams."""
        self.models.save(spark, f"{path}/models")
        metadata = {
            "languages": self.languages,
            "order": self.models.order,
            "sharpness": self.sharpness,
        }
        write_json(
            spark,
            f"{path}/identifier.json",
            metadata | {"thresholds": [*map(repr, self.thresholds)]},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageIdentifier:
        """Load an identifier written by :meth:`save`."""
        metadata = read_json(spark, f"{path}/identifier.json")
        models = CharacterModels.load(
            spark, f"{path}/models", len(metadata["languages"]), metadata["order"]
        )
        return cls(
            metadata["languages"],
            models,
            [*map(float, metadata["thresholds"])],
            metadata["sharpness"],
        )


def _fits(models: CharacterModels, text: ColumnOrName) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        ngrams = NGrams.of(texts, models.order)
        entropies = models.cross_entropies(ngrams)
        entropy_lists = list_array(
            entropies.ravel(), np.arange(len(texts) + 1) * entropies.shape[1]
        )
        return pa.record_batch(
            {"n_characters": np.diff(ngrams.offsets), "entropies": entropy_lists}
        ).to_struct_array()

    return map_texts(text, score_batch, "n_characters long, entropies array<double>")


def _negative_log_odds(
    entropy: Column, min_entropy: Column, scores: Column, sharpness: Column
) -> Column:
    """Return negative log odds against the closest language. Characters are correlated, so scale by sqrt(length)."""
    return sharpness * sqrt(scores["n_characters"]) * (entropy - min_entropy)


def _total_odds(scores: Column, sharpness: Column) -> Column:
    """Return the softmax denominator: the summed odds of all languages relative to the closest, itself included."""

    def sum_odds(min_entropy: Column) -> Column:
        odds = F.transform(
            scores["entropies"],
            lambda x: exp(-_negative_log_odds(x, min_entropy, scores, sharpness)),
        )
        return aggregate(odds, lit(0.0), lambda acc, x: acc + x)

    return let(array_min(scores["entropies"]), sum_odds)


def _fit_sharpness(held_out: DataFrame) -> float:
    """Return the inverse temperature with the lowest held-out log loss (the smallest on ties), or 1 for empty input."""
    scores = col("fits")
    sharpness = col("sharpness")
    neg_logit = _negative_log_odds(
        get("fits.entropies", "model"), array_min("fits.entropies"), scores, sharpness
    )
    by_sharpness = held_out.withColumn(
        "sharpness", explode(lit(_SHARPNESS_GRID))
    ).groupBy("sharpness")
    losses = by_sharpness.agg(
        F.round(avg(neg_logit + log(_total_odds(scores, sharpness))), 6)
    ).collect()
    return min(losses, key=lambda row: row[::-1], default=[1.0])[0]
