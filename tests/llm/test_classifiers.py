"""Tests that the quality and toxicity classifiers learn only from labels and are accurate on held-out documents."""

import math
import random
import statistics
import string
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, struct

import corpus_pipeline
from calibrant.llm import quality, queries
from calibrant.llm.quality import QualityClassifier
from calibrant.llm.tables import read_documents
from calibrant.llm.toxicity import (
    BLANK_SUBWORDS,
    BUCKET_BITS,
    SubwordBags,
    ToxicityClassifier,
    subword_buckets,
)
from calibrant.llm.training import TrainingSample, draw_sample
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    Document,
    assign_fold,
    generate_words,
    write_corpus,
)
from tests.support import collect_sorted_rows


def make_sample(texts, labels) -> TrainingSample:
    return TrainingSample(
        pa.array(texts, pa.string()), np.array(labels, int), np.ones(len(labels))
    )


@pytest.fixture(scope="module")
def toxicity(corpus):
    return ToxicityClassifier.fit_sample(
        make_sample(*zip(*[(row.text, row.toxic) for row in corpus[:400]])), 40, 0
    )


@pytest.mark.parametrize(
    ("query", "label", "n_folds", "held_out_fold"),
    [
        (queries.quality_scores, "quality", 5, 0),
        (queries.toxicity_scores, "toxic", 4, 2),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, corpus, corpus_tables, tmp_path, query, label, n_folds, held_out_fold
):
    rows = sorted(query(spark, corpus_tables).collect())
    assert [row[:2] for row in rows] == [
        (doc.doc_id, assign_fold(doc.doc_id, n_folds) == held_out_fold)
        for doc in corpus
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    is_correct = [
        row.predicted == getattr(doc, label)
        for row, doc in zip(rows, corpus[:400])
        if row.held_out
    ]
    assert statistics.mean(is_correct) >= 0.97

    modified_docs = [
        doc._replace(
            source="other",
            **{label: 1 - (getattr(doc, label) or 0)} if row.held_out else {},
        )
        for row, doc in zip(rows, corpus)
    ]
    assert (
        sorted(query(spark, write_corpus(tmp_path, modified_docs[::-1], [])).collect())
        == rows
    )


def test_training_sample_is_bounded_balanced_and_skips_invalid_rows(table):
    rows = [
        (key, None if key == 0 else f"text {key:04}", 7) for key in range(300)
    ] * 2 + [(None, "no key", 7)]
    docs = table(
        "doc_id long, text string, label int", [*rows, (300, "long " * 1000, 7)]
    )
    label_rows = [(key, int(key % 10 == 0)) for key in range(301)] * 2 + [
        (None, 1),
        (5, None),
        (6, 2),
        (999, 1),
    ]
    labels = table("doc_id long, label int", label_rows)
    row_limited = draw_sample(docs, labels, "label", 40, 10**6, 0, "doc_id", "text")
    assert (
        np.bincount(row_limited.labels).tolist() == [20, 20]
        and len(row_limited.texts.unique()) == 40
    )
    assert np.average(row_limited.labels, weights=row_limited.weights) == pytest.approx(
        31 / 301
    )
    byte_limited = draw_sample(docs, labels, "label", 1000, 180, 0, "doc_id", "text")
    assert sum(map(len, byte_limited.texts.to_pylist())) == 180


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, param.shape)
        for name, param in quality.initial_weights(5, 0.0, rng).items()
    }
    bags = quality.PassageBags(rng.normal(size=(9, 5)), np.array([0, 1, 5, 9]))
    labels = np.array([1, 0, 1])
    sample_weights = np.array([1.0, 2.0, 0.5])

    def compute_loss(name, delta):
        scores = quality.forward(weights | {name: weights[name] + delta}, bags).scores
        return -sample_weights @ np.log(np.where(labels, scores, 1 - scores))

    for name, grad in quality.gradients(weights, bags, labels, sample_weights).items():
        delta = rng.normal(0, 1e-6, grad.shape)
        assert compute_loss(name, delta) - compute_loss(name, -delta) == pytest.approx(
            2 * np.sum(grad * delta), rel=1e-4
        )


def test_attention_detects_single_spam_passage_at_end_of_long_text():
    rng = random.Random(4)
    spam = ["BUY!!!"] * quality.PASSAGE_WORDS

    def make_document(n_passages, spam_index):
        passages = [
            spam if i == spam_index else generate_words(rng, quality.PASSAGE_WORDS)
            for i in range(n_passages)
        ]
        return " ".join(word for passage in passages for word in passage)

    sizes = [rng.randint(2, 20) for _ in range(120)]
    texts = [
        make_document(size, None if i % 2 else rng.randrange(size))
        for i, size in enumerate(sizes)
    ]
    model = QualityClassifier.fit_sample(make_sample(texts, [0, 1] * 60), 300, 0)
    good, bad = model.assess_texts(
        pa.array([make_document(100, None), make_document(100, 99)])
    ).to_pylist()
    assert good["score"] > 0.9 and bad["score"] < 0.1
    assert sum(bad["attention"]) == pytest.approx(1) and bad["attention"][99] > 0.5


def test_toxicity_detects_unseen_misspellings_via_shared_ngrams(docs, toxicity):
    # The misspelled insults are synthetic test data.
    clean = " ".join(generate_words(random.Random(5), 80))
    texts = [
        clean,
        f"{clean} nincompooop BLOCKHED! scalywag blokhead",
        f"{clean} marmalade trombone cathedral zebra",
    ]
    scores = [
        score
        for _, score in collect_sorted_rows(
            docs(texts).select("doc_id", toxicity.score())
        )
    ]
    assert scores[1] > 0.3 > max(scores[0], scores[2])


def test_projected_log_odds_match_mean_embedding_logits(docs, toxicity):
    buckets, offsets = subword_buckets(pa.array(["blockhead", "vé"]))
    assert np.diff(offsets).tolist() == [1 + 9 + 8 + 7, 1 + 2 + 1]
    mean_embedding = toxicity.embeddings[buckets].sum(axis=0) / (
        len(buckets) + BLANK_SUBWORDS
    )
    bucket_log_odds, bias = toxicity.log_odds()
    projected = (
        SubwordBags.of(pa.array(["Blockhead, VÉ"])).means(bucket_log_odds) + bias
    )
    assert projected == pytest.approx(
        np.diff(mean_embedding @ toxicity.output + toxicity.bias), rel=1e-4
    )


def word_hash(word: str) -> int:
    return int(pd.util.hash_array(np.array([word], object), categorize=False)[0])


def reference_passage_features(text: str) -> list[list[float]]:
    """Compute each passage's features one word at a time, as a reference implementation."""
    words, passages = text.encode().split(), []
    normalized = [
        word.lower().strip(string.punctuation.encode()).decode() for word in words
    ]
    n_passages = max(math.ceil(len(words) / quality.PASSAGE_WORDS), 1)
    for passage_index in range(n_passages):
        start = passage_index * len(words) // n_passages
        end = (passage_index + 1) * len(words) // n_passages
        sums = np.zeros(quality.WORD_BUCKETS + 13)
        for i, word in enumerate(words[start:end], start):
            char_classes = [
                chars.encode()
                for chars in (string.ascii_uppercase, string.digits, string.punctuation)
            ]
            style = [
                sum(byte in chars for byte in word) / len(word)
                for chars in (*char_classes, range(128, 256))
            ]
            style += [style[2] == 1, word[-1] in b".?", word[-1] in b",;:"]
            style += [math.log(len(word)), len(word) <= 3, len(word) > 20]
            style += [
                normalized[i] in normalized[max(start, i - 1) : i],
                normalized[i] in normalized[start:i],
            ]
            style.append(
                any(
                    normalized[j - 2 : j + 1] == normalized[i - 2 : i + 1]
                    for j in range(2, i)
                )
            )
            sums[word_hash(normalized[i]) % quality.WORD_BUCKETS] += 1
            sums[quality.WORD_BUCKETS :] += style
        passages.append([*np.sqrt(sums / max(end - start, 1)), math.log1p(end - start)])
    return passages


def test_quality_scores_match_reference_implementation(docs, corpus):
    model = QualityClassifier.fit_sample(
        make_sample(*zip(*[(row.text, row.quality) for row in corpus[:80]])), 8, 0
    )
    texts = [row.text for row in corpus[100:110]] + ["", "Buy 1, buy 1 now. -- " * 30]
    weights = model.weights
    for text, (_, actual) in zip(
        texts, collect_sorted_rows(docs(texts).select("doc_id", model.assess()))
    ):
        raw_attention, logits = [], []
        for features in reference_passage_features(text):
            encoding = np.tanh(
                (features - model.centre) / model.scale @ weights["encode"]
                + weights["encode_bias"]
            )
            gated = np.tanh(encoding @ weights["relevance"]) / (
                1 + np.exp(-encoding @ weights["gate"])
            )
            raw_attention.append(math.exp(gated @ weights["attend"]))
            logits.append(encoding @ weights["score"] + weights["score_bias"][0])
        assert actual.attention == pytest.approx(
            [weight / sum(raw_attention) for weight in raw_attention], rel=1e-4
        )
        assert actual.score == pytest.approx(
            1 / (1 + math.exp(-np.average(logits, weights=raw_attention))), rel=1e-4
        )


def test_toxicity_scores_match_reference_implementation(docs, corpus, toxicity):
    def hash_subwords(word: str) -> list[int]:
        padded, hashes = f"<{word}>", [word_hash(word)]
        for ngram in (
            padded[i : i + n] for n in (3, 4, 5) for i in range(len(padded) - n + 1)
        ):
            hashes.append(
                sum(
                    ord(char) * 0x9E3779B97F4A7C15**power
                    for power, char in enumerate(ngram[::-1], 1)
                )
            )
        return [hash_value % 2**64 >> (64 - BUCKET_BITS) for hash_value in hashes]

    texts = [row.text for row in corpus[:25]] + ["", "Blockhead! ... blockhead, 漢字"]
    for text, (_, actual) in zip(
        texts, collect_sorted_rows(docs(texts).select("doc_id", toxicity.score()))
    ):
        total = np.zeros(len(toxicity.output))
        weight_sum = BLANK_SUBWORDS
        for word, count in Counter(
            word.strip(string.punctuation) for word in text.lower().split()
        ).items():
            for bucket in hash_subwords(word):
                total = total + math.sqrt(count) * toxicity.embeddings[bucket]
                weight_sum = weight_sum + math.sqrt(count)
        exp_logits = np.exp(total / weight_sum @ toxicity.output + toxicity.bias)
        assert actual == pytest.approx(exp_logits[1] / exp_logits.sum(), rel=1e-3)


def test_score_cutoff_is_inclusive(spark, tmp_path, monkeypatch):
    rows = [
        Document(key, repr(score), None, None, None)
        for key, score in enumerate([math.nextafter(0.3, 0), 0.3])
    ]
    corpus_dir = write_corpus(tmp_path, rows, [])
    stub_score = col("text").cast("double").alias("score")
    for classifier in (QualityClassifier, ToxicityClassifier):
        monkeypatch.setattr(
            classifier, "fit", classmethod(lambda cls, *_: cls(None, None, None))
        )
    monkeypatch.setattr(QualityClassifier, "assess", lambda *_: struct(stub_score))
    monkeypatch.setattr(ToxicityClassifier, "score", lambda *_: stub_score)
    for query in (queries.quality_scores, queries.toxicity_scores):
        assert collect_sorted_rows(query(spark, corpus_dir), "doc_id", "predicted") == [
            (0, 0),
            (1, 1),
        ]
    filtered_df = corpus_pipeline.keep_good_documents(
        spark, read_documents(spark, corpus_dir), corpus_dir
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [(1,)]


def test_edge_case_scores_are_independent_of_batch_composition(table, corpus, toxicity):
    model = QualityClassifier.fit_sample(
        make_sample(*zip(*[(row.text, row.quality) for row in corpus[:80]])), 50, 0
    )
    texts = [*EDGE_CASE_TEXTS, "x" * 200_000, "ka lo " * 100_000, corpus[0].text]
    df = table(
        "text string, score string", [(text, "clash") for text in texts * 2]
    ).coalesce(3)
    scores = [
        tuple(row)
        for row in df.select(model.assess()["score"], toxicity.score()).collect()
    ]
    assert scores[: len(texts)] == scores[len(texts) :] and scores[0] == scores[1]
    assert all(0 <= score <= 1 for pair in scores for score in pair)


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([1, 1, 1, 1], 0.9), ([0, 0, 0, 0], 0.1)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(docs, labels, expected):
    sample = make_sample(["some words"] * len(labels), labels)
    quality_clf = QualityClassifier.fit_sample(sample, 5, 0)
    toxicity_clf = ToxicityClassifier.fit_sample(sample, 5, 0)
    scores = quality_clf.assess()["score"], toxicity_clf.score()
    assert docs(["other words"]).select(*scores).first() == pytest.approx(
        (expected, expected)
    )
