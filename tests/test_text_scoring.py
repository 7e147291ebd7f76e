"""Test that text scoring preserves documents with a single shuffle, and that sub-forests predict as one forest."""

import math
from collections import Counter

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import struct

from calibrant.models.text_classifier import (
    ForestSettings,
    TextClassifier,
    TrainingCorpus,
    with_term_lists,
)
from calibrant.models.tfidf import Vocabulary
from calibrant.operators.labels import LabelDictionary
from tests.support import get_physical_plan, collect_sorted_rows

LONG_TEXT = " ".join(f"word{i % 9000}" for i in range(30_000))
TEXTS = [
    None,
    "",
    "the the",
    "rain rain sun",
    "rain rain sun",
    LONG_TEXT,
    *(f"the sun word{n}" for n in range(60)),
]


@pytest.mark.parametrize("huge", [False, True])
def test_gather_preserves_columns_and_aggregates_terms_per_document(
    table, request, huge
):
    if huge:
        request.getfixturevalue("as_if_huge")
    rows = [(key, text, f"own {key}", None) for key, text in enumerate(TEXTS)]
    docs_df = table("id int, text string, term string, idf double", rows).withMetadata(
        "idf", {"unit": "none"}
    )
    vocabulary = Vocabulary.fit(
        docs_df.fillna(""), "text", table("word string", [("the",)])
    )
    result_df = vocabulary.gather(docs_df, "id", "text", struct("term", "term_count"))
    assert result_df.schema["idf"].metadata == {"unit": "none"}
    assert huge or get_physical_plan(result_df).count("Exchange hashpartitioning") == 1

    idf = dict(collect_sorted_rows(vocabulary.table, "term", "idf"))
    actual = sorted(result_df.collect())
    assert [row[:4] for row in actual] == rows
    for _, text, _, _, entries, l2_norm in actual:
        counts = Counter(word for word in (text or "").split() if word != "the")
        assert sorted(entries) == sorted(counts.items())
        assert (l2_norm or 0) == pytest.approx(
            math.hypot(*[count * idf[term] for term, count in counts.items()])
        )


def test_trees_are_weighted_equally_regardless_of_subforest_size(
    spark, table, tmp_path
):
    rows = [
        (
            key,
            f"hint{key % 3} din{key % 7} din{key % 5}",
            "abc"[key % 3 if key % 4 else 0],
        )
        for key in range(90)
    ]
    docs_df = table("id int, text string, label string", rows)
    corpus = TrainingCorpus(docs_df, "id", "text", "label", LabelDictionary.of("abc"))
    model = corpus.fit(ForestSettings(n_trees=6, max_depth=3), seed=1)
    trees = [tree for subforest in model.groves for tree in subforest.trees]
    assert [subforest.getNumTrees for subforest in model.groves] == [2, 2, 1, 1]
    assert {subforest.getFeatureSubsetStrategy() for subforest in model.groves} == {
        "sqrt"
    }
    assert len({tree.toDebugString.partition("\n")[2] for tree in trees}) == 6

    probs = dict(
        collect_sorted_rows(model.transform(docs_df, "id", "text"), "id", "probs")
    )
    for key, terms in collect_sorted_rows(
        with_term_lists(docs_df, "id", "text", model.vocabulary), "id", "_terms"
    )[:5]:
        features = Vectors.sparse(model.n_features, dict(terms))
        assert probs[key] == pytest.approx(
            sum(tree.predictProbability(features).toArray() for tree in trees) / 6
        )
    model.save(spark, str(tmp_path))
    loaded = TextClassifier.load(spark, str(tmp_path))
    assert (
        dict(
            collect_sorted_rows(loaded.transform(docs_df, "id", "text"), "id", "probs")
        )
        == probs
    )
