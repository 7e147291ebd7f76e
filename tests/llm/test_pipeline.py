"""Tests for chaining the corpus pipeline stages and running every query on empty tables."""

import random
import re
from collections import Counter
from functools import partial

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from calibrant.llm import licenses, pii, queries
from calibrant.llm.tables import WORD_BPE_FILE, read_documents, tokenizer_file
from calibrant.session import run_concurrently, materialize_columns
from tests.llm.made_up_corpus import Document, generate_words, write_corpus
from tests.support import get_physical_plan

SCORES_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
EXPECTED_SCHEMAS = {
    queries.license_scan: "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
    "base_labels string, labels string, score double",
    queries.bpe_round_trip: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    queries.quality_scores: SCORES_SCHEMA,
    queries.personal_data: "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
    "base_sha256 string, spans string",
    queries.language_model_scores: "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
    "train_tokens bigint, base_score double, score double",
    queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint, source string",
    queries.exact_neighbours: "query_id bigint, rank int, vec_id bigint, score bigint",
    queries.toxicity_scores: SCORES_SCHEMA,
    queries.approximate_neighbours: "query_id bigint, rank int, vec_id bigint, score double",
    queries.near_duplicates: "doc_id bigint, class_id bigint, is_kept boolean, original_id bigint, n_links bigint, "
    "linked_id bigint",
    queries.phrase_collocations: "lang string, rank bigint, phrase string, a bigint, l bigint, r bigint, n bigint, "
    "score bigint",
    queries.language_predictions: "doc_id bigint, held_out boolean, lang_pred string, score double, "
    "cross_entropy double, is_rejected boolean",
    corpus_pipeline.run: "doc_id bigint, lang string, source string, n_tokens bigint, token_ids array<int>, "
    "decoded_sha256 string",
}


def test_empty_tables_return_empty_results_with_expected_schema(
    spark, empty_corpus_tables
):
    def collect_schema_and_rows(query):
        result = query(spark, empty_corpus_tables)
        return ", ".join(map(" ".join, result.dtypes)), result.collect()

    results = run_concurrently(
        spark,
        [
            partial(collect_schema_and_rows, query)
            for query in reversed(EXPECTED_SCHEMAS)
        ],
    )
    assert results == [(schema, []) for schema in reversed(EXPECTED_SCHEMAS.values())]


@pytest.mark.parametrize(
    ("module", "query"),
    [(licenses, queries.license_scan), (pii, queries.personal_data)],
)
def test_license_and_pii_scans_use_no_python_udfs(
    spark, corpus_tables, monkeypatch, module, query
):
    plans = []

    def capture_plans(materialize_fn):
        return lambda df: plans.append(get_physical_plan(df)) or materialize_fn(df)

    for name in {"materialize", "materialize_columns"} & set(vars(module)):
        monkeypatch.setattr(module, name, capture_plans(getattr(module, name)))
    plans.append(get_physical_plan(query(spark, corpus_tables)))
    assert len(plans) > 1 and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans)
    )


def test_each_stage_is_applied_and_preserves_schema(spark, corpus, corpus_tables):
    docs = read_documents(spark, corpus_tables)
    conflicting_columns = [
        f"'mine' AS {name}"
        for name in ("score", "spans", "size", "key", "id", "tokens", "drawn_for")
    ]
    docs = docs.union(docs.where("doc_id < 5")).selectExpr("*", *conflicting_columns)
    expected_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = materialize_columns(stage(spark, docs, corpus_tables))
        results.append(docs.collect())
    filtered, deduplicated, redacted, mixed, encoded = results

    assert {row.doc_id for row in filtered if row.doc_id < 400} == {
        doc.doc_id for doc in corpus if doc.quality
    }
    dropped_ids = {row.doc_id for row in filtered} - {
        row.doc_id for row in deduplicated
    }
    assert set(range(1000, 1008)) <= dropped_ids <= set(range(1000, 1011))
    assert sorted(row.doc_id for row in redacted) == sorted(
        {row.doc_id for row in deduplicated}
    )

    texts = {
        row.doc_id: row.text and re.sub(r"user\d+@mail.example", "[EMAIL]", row.text)
        for row in deduplicated
    }
    assert all(
        row.text == texts[row.doc_id] and (row.n_chars or 0) == len(row.text or "")
        for row in redacted + mixed
    )
    assert any("[EMAIL]" in (row.text or "") for row in mixed) and all(
        set(row[5:]) == {"mine"} for row in mixed
    )
    n_before, n_after = (
        sum(len((row.text or "").split()) for row in rows) for rows in (redacted, mixed)
    )
    assert n_after == pytest.approx(1.5 * n_before, rel=0.03)
    assert max(Counter(row.doc_id for row in mixed).values()) == 2

    reference_tokenizer = Tokenizer.from_file(str(tokenizer_file(WORD_BPE_FILE)))
    expected = sorted(
        (row.doc_id, reference_tokenizer.encode(row.text or "").ids) for row in mixed
    )
    assert sorted((row.doc_id, row.token_ids) for row in encoded) == expected


def test_pipeline_does_not_truncate_long_text(spark, corpus, tmp_path):
    long_text = " ".join(generate_words(random.Random(14), 150_000))
    long_docs = [
        Document(500 + i, f"{long_text} user{i}@mail.example", "tomes", None, None)
        for i in range(2)
    ]
    folder = write_corpus(
        tmp_path, [doc._replace(source="web") for doc in corpus[:100]] + long_docs, []
    )
    expected_ids = (
        Tokenizer.from_file(str(tokenizer_file(WORD_BPE_FILE)))
        .encode(f"{long_text} [EMAIL]")
        .ids
    )
    rows = corpus_pipeline.run(spark, folder).where("doc_id >= 500").collect()
    assert [(row.doc_id, row.token_ids == expected_ids) for row in rows] == [
        (500, True)
    ]
