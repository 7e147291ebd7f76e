"""Tests that speculative BPE exactly matches the tokenizers library."""

import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from calibrant.llm import queries, recipes
from calibrant.llm.bpe import WordBpe
from calibrant.llm.merges import MergeTable
from calibrant.llm.tables import WORD_BPE_FILE, tokenizer_file
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def bpe():
    return recipes.word_bpe()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(tokenizer_file(WORD_BPE_FILE)))


def assert_same_as_library(bpe, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    actual = bpe.encode_texts(pa.array(texts, pa.string()))
    assert actual.to_pylist() == expected
    assert bpe.decode_ids(actual).to_pylist() == [
        library.decode(ids, skip_special_tokens=False) for ids in expected
    ]


def test_round_trip_query_digests_match_library(spark, corpus, corpus_tables, library):
    def compute_digests(text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        serialized = " ".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest() for part in serialized
        )

    assert collect_sorted_rows(queries.bpe_round_trip(spark, corpus_tables)) == [
        (row.doc_id, *compute_digests(row.text)) for row in corpus
    ]


def test_edge_case_texts_match_library(bpe, library):
    rng = random.Random(0)
    texts = [
        "It's  THEY'RE we'll ''s 'tis l'été 12,345.6",
        "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext| </w> x</w>",
        "ΟΔΟΣ İstanbul e\u0301 \u0301 ﬁ Å 한글 \u1112\u1161\u11ab 🙂\u200d🙂 ǅ ẞ ² ½ \U0001e4d0",
        "a\x1cb\x85c\xa0d\u2003e\u200bf\u3000g\x00h\r\n\x0b\x0c",
        " ".join(f"a{chr(code)}A{chr(code)}!{chr(code)}1" for code in range(0x250)),
        "a" * 5001,
        "ha" * 700 + "!" * 333,
        "".join(rng.choices("etaoinshr", k=20_000)),
        "word " * 100_000 + "end",
        "",
        " \n",
    ]
    assert_same_as_library(bpe, library, texts)
    assert_same_as_library(bpe, library, [""])


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(
        st.text(max_size=60) | st.text("aenst' !", max_size=90), min_size=1, max_size=8
    )
)
def test_arbitrary_texts_match_library(bpe, library, texts):
    assert_same_as_library(bpe, library, texts)


@pytest.mark.parametrize("seed", range(5))
def test_verify_accepts_correct_proposals_and_rejects_incorrect_ones(seed):
    rng = random.Random(seed)
    vocab = [(0,), (1,)]
    rules = []
    while len(rules) < 14:
        left, right = rng.choices(range(len(vocab)), k=2)
        if (merged := vocab[left] + vocab[right]) not in vocab and len(merged) <= 5:
            rules.append((left, right, len(vocab)))
            vocab.append(merged)

    def reference_encode(word):
        while matches := [
            (i, pos)
            for i, rule in enumerate(rules)
            for pos in range(9)
            if word[pos : pos + 2] == rule[:2]
        ]:
            rank, pos = min(matches)
            word = (*word[:pos], rules[rank][2], *word[pos + 2 :])
        return list(word)

    words = [
        word
        for length in range(1, 10)
        for word in itertools.product((0, 1), repeat=length)
    ]
    merges = MergeTable(np.array(rules), len(vocab))
    symbols = pa.array(words, pa.list_(pa.int32()))
    proposed = merges.propose(symbols)
    expected = [reference_encode(word) for word in words]
    right = [
        proposed_ids == expected_ids
        for proposed_ids, expected_ids in zip(proposed.to_pylist(), expected)
    ]
    assert merges.verify(proposed).tolist() == right and 0 < sum(right) < len(right)
    assert merges.encode(symbols).to_pylist() == expected


def test_column_functions_handle_nulls_unknown_ids_duplicates_and_name_collisions(
    table, bpe, library
):
    df = table(
        "text string, ids array<long>",
        [("Hi you", [320, None, -1, 2**40, 49407])] * 2 + [(None, None)],
    )
    result = df.select(
        bpe.encode("text"), bpe.decode("ids"), bpe.decode(bpe.encode("text"))
    )
    expected = library.encode("Hi you").ids, "a</w> <|endoftext|>", "hi</w> you</w>"
    assert collect_sorted_rows(result) == [([], "", ""), expected, expected]


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="word ends"):
        WordBpe(tokenizer_file("byte_bpe_50k.json"))
    with pytest.raises(ValueError, match="one merge"):
        MergeTable(np.array([(0, 2, 3), (0, 1, 2)]), 4)
