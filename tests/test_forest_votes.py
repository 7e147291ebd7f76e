"""Tests that batch scoring matches the votes of Spark ML's random forest models."""

import numpy as np
from pyspark.ml.linalg import Vectors

from calibrant.models.text_classifier import (
    ForestSettings,
    TrainingCorpus,
    with_term_lists,
)
from calibrant.operators.labels import LabelDictionary
from tests.support import get_physical_plan, collect_sorted_rows


def test_batch_scoring_matches_spark_ml_and_evaluates_udf_once_when_filtered(table):
    train_texts = [
        f"hint{doc_id % 3} din{doc_id % 7} " * (1 + doc_id % 2) + f"din{doc_id % 5}"
        for doc_id in range(90)
    ]
    rows = [
        (doc_id, text, "abc"[doc_id % 3 if doc_id % 4 else 0])
        for doc_id, text in enumerate(train_texts)
    ]
    train_df = table("id int, text string, label string", rows)
    corpus = TrainingCorpus(train_df, "id", "text", "label", LabelDictionary.of("abc"))
    model = corpus.fit(
        ForestSettings(n_features=7, n_trees=5, max_depth=5), seed=1, n_groves=2
    )
    texts = [None, "", "unknown", *train_texts[:20]]
    documents_df = table("id int, text string", enumerate(texts * 30))
    terms_df = with_term_lists(documents_df, "id", "text", model.vocabulary).coalesce(1)

    expected = []
    for _, terms in collect_sorted_rows(terms_df, "id", "_terms")[: len(texts)]:
        features = Vectors.sparse(
            7, {index: value for index, value in terms if index < 7}
        )
        votes = sum(
            subforest.predictRaw(features).toArray() for subforest in model.groves
        )
        expected.append((votes / np.cumsum(votes)[-1]).tolist())
    scored_df = model.score(terms_df).filter("probs[0] >= 0")
    assert get_physical_plan(scored_df).count("ArrowEvalPython") == 1
    assert [
        list(probs) for _, probs in collect_sorted_rows(scored_df, "id", "probs")
    ] == expected * 30
