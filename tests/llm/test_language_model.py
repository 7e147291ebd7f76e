"""Test that the lattice sums over all segmentations and the baseline matches its formula over all training words."""

import math
import re
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from calibrant.llm import language_model, queries
from calibrant.llm.language_model import LanguageModel
from calibrant.llm.lattice import END, LONG_WORD_BYTES, Lattice, read_pieces
from calibrant.llm.tables import PIECES_FILE, tokenizer_file
from tests.llm.made_up_corpus import Document, assign_fold, write_corpus
from tests.support import assert_same_rows, collect_sorted_rows

PIECE_PROBS = {
    b" ": 0.1,
    b"a": 0.2,
    b"b": 0.1,
    b" a": 0.15,
    b"ab": 0.1,
    b"aa": 0.1,
    b"bab": 0.15,
    END: 0.1,
}


def enumerate_segmentations(word_bytes: bytes) -> list[list[bytes]]:
    if not word_bytes:
        return [[]]
    prefixes = [piece for piece in PIECE_PROBS if word_bytes.startswith(piece)]
    return [
        [piece, *rest]
        for piece in prefixes
        for rest in enumerate_segmentations(word_bytes[len(piece) :])
    ]


def weight(path: list[bytes]) -> float:
    return math.prod(PIECE_PROBS[piece] for piece in path)


def tokens(text: str | None) -> list[bytes]:
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), END]


@pytest.mark.parametrize("long_word_bytes", [0, LONG_WORD_BYTES])
def test_forward_backward_matches_brute_force(monkeypatch, long_word_bytes):
    monkeypatch.setattr("calibrant.llm.lattice.LONG_WORD_BYTES", long_word_bytes)
    words = ["", "a", "b", "abab", "aaaaaaa", "bababaab", "abaababaabab"] * 60
    lattice = Lattice(list(PIECE_PROBS))
    log_weights = np.log(list(PIECE_PROBS.values()))
    word_paths = list(
        map(
            cache(
                lambda word: enumerate_segmentations(
                    b" " + word.encode() if word else END
                )
            ),
            words,
        )
    )
    totals = [sum(map(weight, paths)) for paths in word_paths]
    assert lattice.log_probabilities(pa.array(words), log_weights) == pytest.approx(
        np.log(totals)
    )
    expected_counts = [
        sum(
            i * path.count(piece) * weight(path) / totals[i]
            for i, paths in enumerate(word_paths)
            for path in paths
        )
        for piece in PIECE_PROBS
    ]
    assert lattice.expected_counts(
        pa.array(words), np.arange(len(words)), log_weights
    ) == pytest.approx(expected_counts)


def test_very_long_word_does_not_underflow():
    lattice = Lattice([b" ", b"b"])
    score = lattice.log_probabilities(pa.array(["b" * 20_000]), np.log([0.5, 0.5]))
    assert score == pytest.approx(-20_001 * math.log(2))


def test_chunking_long_words_preserves_scores_and_counts(monkeypatch):
    pieces = read_pieces(tokenizer_file(PIECES_FILE))
    letters = np.random.default_rng(1).choice([*"etaoins"], 9001)
    lattice = Lattice(list(pieces))
    log_weights = np.log(list(pieces.values()))
    words = pa.array(
        ["".join(letters), "=" * 9024, "international" * 700, "字é🙂" * 1000, "short"]
    )

    def compute_scores_and_counts() -> list[np.ndarray]:
        counts = lattice.expected_counts(words, np.arange(1, 6), log_weights)
        return [lattice.log_probabilities(words, log_weights), counts]

    chunked = compute_scores_and_counts()
    monkeypatch.setattr("calibrant.llm.lattice.LONG_WORD_BYTES", math.inf)
    for actual, expected in zip(chunked, compute_scores_and_counts()):
        np.testing.assert_allclose(actual, expected, rtol=1e-7)


def test_loaded_pieces_are_normalized_and_cover_arbitrary_text():
    pieces = read_pieces(tokenizer_file(PIECES_FILE))
    assert (
        sum(pieces.values()) == pytest.approx(1)
        and pieces[b" the"] > pieces[b" zero"] > pieces[b"\xf0"] > 0
    )
    scores = Lattice(list(pieces)).log_probabilities(
        pa.array(["the", "\x00🙂▁"]), np.log(list(pieces.values()))
    )
    assert -200 < scores[1] < scores[0] < 0


@pytest.mark.parametrize("head_words", [30, language_model.HEAD_WORDS])
def test_baseline_is_exact_regardless_of_head_word_limit(
    spark, corpus, corpus_tables, monkeypatch, head_words
):
    monkeypatch.setattr(language_model, "HEAD_WORDS", head_words)
    counts = Counter(
        token
        for doc in corpus
        if assign_fold(doc.doc_id, 10)
        for token in tokens(doc.text)
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc.doc_id,
            not assign_fold(doc.doc_id, 10),
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            counts.total(),
        )
        + (sum(math.log10((counts[token] + 0.1) / total) for token in doc_tokens),)
        for doc in corpus
        for doc_tokens in [tokens(doc.text)]
    ]
    rows = queries.language_model_scores(spark, corpus_tables).collect()
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(-math.inf < row.score < 0 for row in rows)


def test_query_score_matches_brute_force_adaptation_and_scoring(spark, tmp_path):
    texts = ["The cat sat", "the cats  é", None, "at the end", "sat on a hat"] * 4
    prior = weights = read_pieces(tokenizer_file(PIECES_FILE))

    def enumerate_paths(word_bytes: bytes) -> list[list[bytes]]:
        prefixes = [
            word_bytes[:size]
            for size in range(1, len(word_bytes) + 1)
            if word_bytes[:size] in prior
        ]
        return (
            [
                [prefix, *rest]
                for prefix in prefixes
                for rest in enumerate_paths(word_bytes[len(prefix) :])
            ]
            if word_bytes
            else [[]]
        )

    def score_paths(token: bytes) -> list[tuple[list[bytes], float]]:
        return [
            (path, math.prod(map(weights.get, path)))
            for path in enumerate_paths(token if token == END else b" " + token)
        ]

    for _ in range(2):
        piece_counts = {
            piece: language_model.PRIOR_PIECES * prior_prob
            for piece, prior_prob in prior.items()
        }
        for scored_paths in (
            score_paths(token)
            for doc_id, text in enumerate(texts)
            if assign_fold(doc_id, 10)
            for token in tokens(text)
        ):
            for piece, prob in (
                (piece, prob) for path, prob in scored_paths for piece in path
            ):
                piece_counts[piece] += prob / sum(
                    path_prob for _, path_prob in scored_paths
                )
        total = sum(piece_counts.values())
        weights = {piece: count / total for piece, count in piece_counts.items()}
    expected = [
        sum(
            math.log10(sum(prob for _, prob in score_paths(token)))
            for token in tokens(text)
        )
        for text in texts
    ]
    corpus_dir = write_corpus(
        tmp_path,
        [Document(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)],
        [],
    )
    assert_same_rows(
        collect_sorted_rows(
            queries.language_model_scores(spark, corpus_dir), "doc_id", "score"
        ),
        [*enumerate(expected)],
    )


def test_score_sums_log_probabilities_of_words_and_end_token(table):
    rows = [
        (1, "AB \n bab", 0),
        (1, "AB \n bab", 0),
        (None, None, 0),
        (2, "", 0),
        (3, "a " * 100_000, 0),
    ]
    docs_df = table("doc_id long, text string, score int", rows)
    ab, bab, a = (
        math.log10(sum(map(weight, enumerate_segmentations(word))))
        for word in (b" ab", b" bab", b" a")
    )
    scored_df = LanguageModel.fit(
        docs_df.filter("doc_id = 3"), PIECE_PROBS, steps=0
    ).score(docs_df)
    expected = [
        (None, 1, 1, -1.0),
        *[(1, 3, 1, ab + bab - 1)] * 2,
        (2, 1, 1, -1.0),
        (3, 100_001, 100_001, 1e5 * a - 1),
    ]
    assert_same_rows(
        collect_sorted_rows(scored_df, "doc_id", "n_tokens", "n_known", "score"),
        expected,
    )


def test_weight_adaptation_favors_held_out_text_over_garbled_text(docs, corpus):
    pieces = read_pieces(tokenizer_file(PIECES_FILE))
    texts = [doc.text for doc in corpus if doc.quality]
    model = LanguageModel.fit(docs(texts[1:]), pieces)
    (before, _), (after, garbled) = (
        [
            model.lattice.log_probabilities(pa.array(text.split()), weights).sum()
            for text in (texts[0], texts[0][::-1])
        ]
        for weights in (np.log(list(pieces.values())), model.log_weights)
    )
    assert np.exp(model.log_weights).sum() == pytest.approx(1)
    assert after > 0.7 * before and after > 0.7 * garbled
