"""Tests for news ingestion, text classification, and text features against reference implementations."""

import json
import math
import re
import statistics
import sys
import unicodedata
from collections import Counter

import pytest

from calibrant.functions.text import fold_to_ascii
from calibrant.models.text_classifier import (
    ForestSettings,
    TrainingCorpus,
    fit_text_classifier,
)
from calibrant.operators.labels import LabelDictionary
from calibrant.plans import news
from calibrant.plans.news.ingest import land_news_file, load_corpus, read_articles
from tests.made_up_tables import CATEGORIES, STOP_WORDS
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    threshold,
)

SMALL_FOREST = ForestSettings(n_trees=20, max_depth=8)


def count_terms(
    synthetic_data, category_filter=lambda category: True
) -> dict[int, Counter]:
    documents = {}
    for doc_id, _, headline, category, description, _, _ in synthetic_data[
        "news_articles"
    ]:
        if category_filter(category) and None not in (headline, description):
            ascii_chars = [
                c
                for c in unicodedata.normalize(
                    "NFKD", f"{headline} {description}".lower()
                )
                if c.isascii()
            ]
            documents[doc_id] = Counter(
                term
                for term in re.findall(r"\w\w+", "".join(ascii_chars))
                if term not in STOP_WORDS
            )
    return documents


class ReferenceTfidf:
    def __init__(self, documents: dict[int, Counter]):
        self.doc_freq = Counter(
            term for counts in documents.values() for term in counts
        )
        self.idf = {
            term: math.log((1 + len(documents)) / (1 + n)) + 1
            for term, n in self.doc_freq.items()
        }

    def weights(self, counts: Counter) -> dict[str, float]:
        raw_weights = {
            term: n * self.idf[term] for term, n in counts.items() if term in self.idf
        }
        return {
            term: weight / math.hypot(*raw_weights.values())
            for term, weight in raw_weights.items()
        }


def reference_term_ranking(synthetic_data) -> list[tuple]:
    documents = count_terms(synthetic_data, CATEGORIES.__contains__)
    tfidf = ReferenceTfidf(documents)
    labels = {row[0]: row[3] for row in synthetic_data["news_articles"]}
    class_sizes = Counter(labels[doc_id] for doc_id in documents)
    observed = {term: Counter() for term in tfidf.idf}
    for doc_id, counts in documents.items():
        for term, weight in tfidf.weights(counts).items():
            observed[term][labels[doc_id]] += weight

    def chi2(term: str) -> float:
        expected = {
            label: observed[term].total() * size / len(documents)
            for label, size in class_sizes.items()
        }
        return sum(
            (observed[term][label] - value) ** 2 / value
            for label, value in expected.items()
        )

    ranked_terms = sorted(observed, key=lambda term: (-round(chi2(term), 8), term))
    return [
        (term, tfidf.doc_freq[term], chi2(term), rank)
        for rank, term in enumerate(ranked_terms, 1)
    ]


@pytest.mark.parametrize("huge", [False, True])
def test_article_tfidf(spark, made_up, made_up_tables, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    documents = count_terms(made_up)
    tfidf = ReferenceTfidf(documents)
    assert {"cafe", "fine", "straeTM", "ending"} <= set(tfidf.idf)
    expected = [
        (doc_id, term, counts[term], tfidf.doc_freq[term], weight)
        for doc_id, counts in documents.items()
        for term, weight in tfidf.weights(counts).items()
    ]
    assert_same_rows(
        collect_sorted_rows(news.article_tfidf(spark, made_up_tables)), expected
    )


@pytest.mark.parametrize("huge", [False, True])
def test_chi2_top_terms(spark, made_up, made_up_tables, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    assert_same_rows(
        collect_sorted_rows(news.chi2_top_terms(spark, made_up_tables)),
        reference_term_ranking(made_up),
    )


def test_unlabelled_articles_are_normalised_before_feature_selection(
    spark, made_up, made_up_tables, monkeypatch
):
    monkeypatch.setattr(news.features, "N_TERMS", 45)
    selected_terms = {row[0] for row in reference_term_ranking(made_up)[:45]}
    tfidf = ReferenceTfidf(count_terms(made_up, CATEGORIES.__contains__))
    expected = [
        (doc_id, term, weight)
        for doc_id, counts in count_terms(
            made_up, lambda category: category is None
        ).items()
        for term, weight in tfidf.weights(counts).items()
        if term in selected_terms
    ]
    assert_same_rows(
        collect_sorted_rows(news.unlabelled_article_features(spark, made_up_tables)),
        expected,
    )


def test_filters_articles_by_category_list_or_top_n_but_not_both(
    spark, made_up_tables, tmp_path
):
    source_path = land_news_file(spark, made_up_tables, str(tmp_path / "input"))
    assert collect_sorted_rows(
        read_articles(spark, source_path, n_categories=1).select("category").distinct()
    ) == [("CIVIC AFFAIRS",)]
    with pytest.raises(ValueError, match="not both"):
        read_articles(spark, source_path, ["A"], 3)
    corpus = load_corpus(spark, source_path, str(tmp_path / "corpus"))
    assert (
        corpus.labels.names == tuple(sorted(CATEGORIES))
        and corpus.n_malformed == corpus.malformed.count() == 7
    )
    assert (
        load_corpus(spark, source_path, str(tmp_path / "corpus")).articles.count()
        == corpus.articles.count()
    )


def assert_sets_follow_probabilities(rows) -> None:
    class_names = sorted(CATEGORIES)
    for row in rows:
        assert (
            sum(row.probs) == pytest.approx(1)
            and row.y_pred == class_names[row.probs.index(max(row.probs))]
        )
        assert row.pred_set == [
            name for name, p in zip(class_names, row.probs) if 1 - p <= row.qhat
        ]
        assert row.pred_set_size == len(row.pred_set)


@pytest.mark.parametrize("train", [[], [(1, "", "a"), (2, "x", "a"), (3, "!", "a")]])
def test_classifier_predicts_with_empty_vocabulary(table, train):
    schema = "id int, text string, label string"
    labels = LabelDictionary.of("abc")
    settings = ForestSettings(n_trees=10)
    model = fit_text_classifier(
        table(schema, train), "id", "text", "label", labels, 1, settings=settings
    )
    prediction = model.transform(
        table(schema, [(9, "unknown words", None)]), "id", "text"
    ).first()
    assert (
        len(prediction.probs) == 3
        and sum(prediction.probs) == pytest.approx(1)
        and prediction.y_pred == "a"
    )


def test_classifier_fit_on_stratified_sample_separates_classes_by_term_weight(table):
    wet_example = ("rain " * 6 + "sun", "wet")
    dry_example = ("rain " + "sun " * 6, "dry")
    rows = [
        (doc_id, *(wet_example if doc_id % 4 else dry_example)) for doc_id in range(200)
    ]
    documents_df = table("id int, text string, label string", rows)
    labels = LabelDictionary.of(["dry", "wet"])
    corpus, repartitioned_corpus = (
        TrainingCorpus(df, "id", "text", "label", labels, max_fit_rows=40, seed=3)
        for df in (documents_df, documents_df.repartition(3))
    )
    assert corpus.class_sizes == {0: 10, 1: 30} and collect_sorted_rows(
        corpus.rows, "id"
    ) == collect_sorted_rows(repartitioned_corpus.rows, "id")
    assert collect_sorted_rows(corpus.vocabulary.table, "term", "doc_freq") == [
        ("rain", 200),
        ("sun", 200),
    ]
    scored_df = corpus.fit(ForestSettings(n_trees=10), 1).transform(
        documents_df, "id", "text"
    )
    assert collect_sorted_rows(scored_df, "id", "y_pred") == [
        (doc_id, label) for doc_id, _, label in rows
    ]


def test_classifier_separates_classes_with_small_term_weights(table):
    text_by_label = {
        "faint": "hint " + "filler " * 33,
        "plain": "hint " + "filler " * 10,
        "loud": "hint filler",
    }
    rows = [
        (doc_id, text_by_label[label], label)
        for doc_id, label in enumerate([*text_by_label] * 30)
    ]
    documents_df = table("id int, text string, label string", rows)
    settings = ForestSettings(n_features=1, n_trees=10)
    model = fit_text_classifier(
        documents_df,
        "id",
        "text",
        "label",
        LabelDictionary.of(text_by_label),
        1,
        settings=settings,
    )
    [(term, bin_edges)] = collect_sorted_rows(
        model.vocabulary.table.filter("term_rank = 1"), "term", "cuts"
    )
    assert term == "hint" and bin_edges == pytest.approx([0.065, 0.403], abs=1e-3)
    perturbed_rows = [
        (0, "hint " + "filler " * 30, "faint"),
        (1, "hint " + "filler " * 11, "plain"),
        (2, "hint", "loud"),
    ]
    scored_df = model.transform(
        table("id int, text string, label string", perturbed_rows), "id", "text"
    )
    assert all(row.y_pred == row.label for row in scored_df.collect())


def test_ascii_folding_matches_nfkd_for_all_code_points_without_python_udf(table):
    characters = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    texts = [
        "|".join(characters[start : start + 4096])
        for start in range(0, len(characters), 4096)
    ]
    texts += [characters[:20_000], characters[:128], "ΟΔΟΣ İstanbul e\u0301\u0323", ""]
    texts_df = table(
        "id int, text string", [*enumerate(texts), (-1, None)]
    ).repartition(4)
    folded_df = texts_df.select("id", fold_to_ascii("text"))
    expected = [
        unicodedata.normalize("NFKD", text.lower()).encode("ascii", "ignore").decode()
        for text in texts
    ]
    assert [text for _, text in collect_sorted_rows(folded_df)] == [
        None,
        *expected,
    ] and "Python" not in get_physical_plan(folded_df)
