"""Test the character models against reference Kneser-Ney and on held-out texts. All languages are synthetic."""

import math
import random
import statistics
from collections import Counter

import numpy as np
import pytest
import regex

from calibrant.llm import queries
from calibrant.llm.kneser_ney import ALPHABET_SIZE
from calibrant.llm.language_id import LanguageIdentifier, LanguageSettings
from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, assign_fold
from tests.support import collect_sorted_rows

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ren", "tu", "sa"],
    "bb": ["ak", "ol", "im", "ner", "ut", "sa"],
    "cc": ["ша", "ло", "ми", "кой"],
    "unknown": ["kr", "zo", "mul", "ti", "wex"],
}
SCHEMA = "doc_id long, lang string, text string"


def generate_documents(n_texts: int, languages: list[str], seed: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for doc_id, lang in enumerate(rng.choices(languages, k=n_texts)):
        words = [
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
            for _ in range(rng.randint(5, 40))
        ]
        rows.append((doc_id, lang, rng.choice([" ", ", "]).join(words).capitalize()))
    return rows


def reference_ngrams(text: str, order: int) -> list[str]:
    words = regex.findall(
        r"[\p{L}\p{M}]+", "".join(character.lower()[0] for character in text)
    )
    padded = " " * (order - 1) + " ".join(words) + " "
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def reference_cross_entropy(train_texts: list[str], text: str, order: int) -> float:
    levels = [
        Counter(
            ngram
            for train_text in train_texts
            for ngram in reference_ngrams(train_text, order)
        )
    ]
    while len(levels) < order:
        levels.insert(0, Counter(ngram[1:] for ngram in levels[0]))

    def probability(ngram: str) -> float:
        if not ngram:
            return 1 / ALPHABET_SIZE
        counts = levels[len(ngram) - 1]
        backoff = probability(ngram[1:])
        count_freqs = Counter(counts.values())
        context_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        discount = (count_freqs[1] + 1) / (count_freqs[1] + 2 * count_freqs[2] + 2)
        return (
            (
                max(counts[ngram] - discount, 0)
                + discount * len(context_counts) * backoff
            )
            / sum(context_counts)
            if context_counts
            else backoff
        )

    return statistics.mean(
        -math.log2(probability(ngram)) for ngram in reference_ngrams(text, order)
    )


@pytest.fixture(scope="module")
def identifier(table):
    settings = LanguageSettings(calibration_share=0.4, rejection_rate=0.05)
    return LanguageIdentifier.fit(
        table(SCHEMA, generate_documents(1500, ["aa", "aa", "bb", "cc"], 1)), settings
    )


def predict_languages(identifier, docs, texts) -> list:
    return [
        prediction
        for _, prediction in collect_sorted_rows(
            identifier.transform(docs(texts)), "doc_id", "language"
        )
    ]


@pytest.mark.parametrize("order", [2, 4])
def test_cross_entropy_matches_reference_kneser_ney(table, docs, order):
    rows = generate_documents(30, ["aa", "bb"], 2)
    texts = ["Kalo, tu! 42", "akol ner", "x", "é́ ша", EDGE_CASE_TEXTS[-1]]
    fitted = LanguageIdentifier.fit(
        table(SCHEMA, rows).repartition(3), LanguageSettings(order, calibration_share=0)
    )
    for text, prediction in zip(texts, predict_languages(fitted, docs, texts)):
        entropies = {
            lang: reference_cross_entropy(
                [r[2] for r in rows if r[1] == lang], text, order
            )
            for lang in ("aa", "bb")
        }
        assert (
            prediction.cross_entropy
            == pytest.approx(min(entropies.values()))
            == entropies[prediction.closest]
        )


def test_probabilities_sum_to_one_when_pruned_to_max_ngrams(table):
    fitted = LanguageIdentifier.fit(
        table(SCHEMA, generate_documents(100, ["aa", "cc"], 3)),
        LanguageSettings(max_ngrams=200),
    )
    assert (
        50
        < sum(np.count_nonzero(masses.values) for masses in fitted.models.masses)
        <= 200
    )
    for context in (" ka", "ren", "zzz"):
        ngrams = np.column_stack(
            [
                np.tile([*map(ord, context)], (ALPHABET_SIZE, 1)),
                1 + np.arange(ALPHABET_SIZE),
            ]
        )
        assert [
            probs.sum()
            for probs in fitted.models.probabilities(ngrams.astype(np.uint32))
        ] == pytest.approx([1, 1])


def test_classifies_held_out_texts_and_rejects_unknown_languages(identifier, docs):
    rows = generate_documents(1200, list(SYLLABLES), 4)
    results = list(
        zip(
            [lang for _, lang, _ in rows],
            predict_languages(identifier, docs, [text for *_, text in rows]),
        )
    )
    known = [(lang, prediction) for lang, prediction in results if lang != "unknown"]
    assert all(
        prediction.closest == lang and 0.9 < prediction.confidence <= 1
        for lang, prediction in known
    )
    assert (
        0.01 < statistics.mean(prediction.is_rejected for _, prediction in known) < 0.09
    )
    assert {
        prediction.accepted for lang, prediction in results if lang == "unknown"
    } == {"und"}


def test_handles_edge_case_texts_duplicate_rows_and_column_collisions(
    identifier, table
):
    texts = [None, "", " 12 -- 🙂́", "kalo mitu " * 100 + "akol imut " * 100_000]
    input_df = table("doc_id long, text string", [*enumerate(texts), (None, "ша")] * 2)
    result_df = identifier.transform(
        input_df.selectExpr("*", "1 AS language_fits", "2 AS Language")
    )
    assert result_df.columns == ["doc_id", "text", "language_fits", "language"]
    actual = collect_sorted_rows(
        result_df, "doc_id", "language.closest", "language.confidence"
    )
    assert actual[::2] == actual[1::2] and [row[1] for row in actual[::2]] == [
        "cc",
        "und",
        "und",
        "und",
        "bb",
    ]
    assert [row[2] for row in actual[2:8]] == [0] * 6


def test_fits_one_text_per_language_and_breaks_ties_alphabetically(table, docs):
    rows = [
        (0, "b", "kalo"),
        (1, "a", "kalo"),
        (2, None, "mitu"),
        (3, "digits", "123"),
        (4, "nothing", None),
    ]
    fitted = LanguageIdentifier.fit(
        table(SCHEMA, rows), LanguageSettings(calibration_share=0.999)
    )
    [prediction] = predict_languages(fitted, docs, ["kalo"])
    assert fitted.languages == ["a", "b"] and (
        prediction.accepted,
        prediction.confidence,
    ) == ("a", 0.5)


def test_empty_training_set_predicts_undetermined(table, docs):
    fitted = LanguageIdentifier.fit(table(SCHEMA, []))
    assert (
        predict_languages(fitted, docs, ["kalo"]) == [("und", 0.0, None, True, "und")]
        and predict_languages(fitted, docs, []) == []
    )


def test_streaming_predictions_from_saved_identifier_match_batch(
    spark, identifier, table, tmp_path
):
    model_dir, input_dir, output_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("model", "arrivals", "named", "state")
    )
    input_df = table(
        SCHEMA, [*generate_documents(200, list(SYLLABLES), 6), (200, None, None)]
    )
    input_df.write.parquet(input_dir)
    identifier.save(spark, model_dir)
    stream_df = LanguageIdentifier.load(spark, model_dir).transform(
        spark.readStream.schema(SCHEMA).parquet(input_dir)
    )
    stream_df.writeStream.trigger(availableNow=True).start(
        output_dir, checkpointLocation=checkpoint_dir
    ).awaitTermination()
    assert collect_sorted_rows(spark.read.parquet(output_dir)) == collect_sorted_rows(
        identifier.transform(input_df)
    )


@pytest.mark.parametrize("rows", [[], [(0, "aa", "kalo")]])
def test_save_and_load_with_no_languages_or_infinite_thresholds(
    spark, table, docs, tmp_path, rows
):
    fitted = LanguageIdentifier.fit(table(SCHEMA, rows))
    fitted.save(spark, str(tmp_path / "model"))
    loaded = LanguageIdentifier.load(spark, str(tmp_path / "model"))
    assert loaded.thresholds == [math.inf] * len(rows)
    assert predict_languages(loaded, docs, ["kalo mi"]) == predict_languages(
        fitted, docs, ["kalo mi"]
    )


def test_query_excludes_held_out_documents_from_training(spark, table, tmp_path):
    rows = generate_documents(300, ["aa", "bb", "cc"], 5)
    relabelled = [
        (doc_id, "wrong" if assign_fold(doc_id, 5) == 0 else lang, text)
        for doc_id, lang, text in rows
    ]
    table(SCHEMA, relabelled).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_sorted_rows(
        queries.language_predictions(spark, str(tmp_path)),
        "doc_id",
        "held_out",
        "lang_pred",
    )
    assert actual == [
        (doc_id, assign_fold(doc_id, 5) == 0, lang) for doc_id, lang, _ in rows
    ]
