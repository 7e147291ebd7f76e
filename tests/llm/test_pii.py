"""Tests for pattern- and context-based PII detection. All addresses and numbers are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from calibrant.llm import queries
from calibrant.llm.pii import BootstrapSettings, redact, with_pii_spans
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    Document,
    generate_words,
    write_corpus,
)
from tests.support import collect_sorted_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        checksum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 12 <= len(digits) <= 19 and checksum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text: str | None) -> list[tuple]:
    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        ((*match.span(), kind) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda span: span[0],
    )


def test_pii_query_matches_reference_regexes(spark, tmp_path):
    rng = random.Random(6)
    parts = [
        "a@b.c",
        "x.y+z@m-1.example",
        "10.0.0.255",
        "0001.2.3.256",
        "4111 1111-1111 1111",
        "4111111111111112",
    ]
    parts += [
        "+1 (555) 010-9999",
        "000000000000",
        *"@._-+ ()019",
        " ",
        " ",
        "é",
        "🙂",
        "\n",
        "word",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(600)] + [
        "a@b.c_d@e.f",
        *EDGE_CASE_TEXTS,
    ]
    folder = write_corpus(
        tmp_path,
        [Document(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)],
        [],
    )
    rows = sorted(queries.personal_data(spark, folder).collect())
    for row, spans in zip(rows, map(plain_spans, texts), strict=True):
        expected = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("identifier")
        ] == expected
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[2] == kind for span in spans) for kind in PATTERNS
        )
    assert all(sum(row[column] for row in rows) > 30 for column in range(1, 5))


def test_long_words_long_numbers_and_many_spans_avoid_quadratic_time(docs):
    texts = [
        "a" * 300_000 + " a@b.c",
        "1" * 100_000 + " 1.1.1.1",
        "a@b" + ".c" * 50_000,
        "é a@b.c " * 10_000,
    ]
    spans = [
        doc_spans
        for _, doc_spans in collect_sorted_rows(
            with_pii_spans(docs(texts), BootstrapSettings(steps=1)), "doc_id", "spans"
        )
    ]
    assert spans[:3] == [
        [(300_001, 300_006, "email")],
        [(100_001, 100_008, "ip")],
        [(0, 100_003, "email")],
    ]
    assert spans[3] == [(8 * i + 2, 8 * i + 7, "email") for i in range(10_000)]


@pytest.mark.parametrize(
    ("steps", "huge"), [(1, True), (BootstrapSettings.steps, False)]
)
def test_bootstrap_finds_more_with_extra_steps_and_ignores_common_words(
    docs, request, steps, huge
):
    if huge:
        request.getfixturevalue("as_if_huge")
    rng = random.Random(7)
    phrases = [f"Reach me at: user{n}@mail.example" for n in range(12)] + [
        f"reach me at handle_{n}" for n in range(6)
    ]
    phrases += [f"member id handle_{n}" for n in range(6)] + ["member id QX-4471"]
    phrases += [f"the seed{n}@mail.example" for n in range(8)] + [
        "the model-2024",
        *["the end"] * 30,
    ]
    texts = [
        " ".join([*generate_words(rng, 30), phrase, *generate_words(rng, 30)])
        for phrase in phrases
    ]
    rows = with_pii_spans(docs(texts), BootstrapSettings(steps=steps)).collect()
    identifiers = [
        row.text[span.start : span.end]
        for row in rows
        for span in row.spans
        if span.kind == "identifier"
    ]
    assert sorted(identifiers) == ["QX-4471"] * (steps != 1) + [
        f"handle_{n // 2}" for n in range(12)
    ]


def reference_bootstrap(texts: list[str], settings: BootstrapSettings) -> list[tuple]:
    """Bootstrap identifier spans in pure Python. Each text must contain exactly one mention surrounded by words."""
    mentions, ngram_counts, beliefs = [], Counter(), {}
    for doc_id, text in enumerate(texts):
        match = re.search(r"\S*[@_]\S*", text)
        words, before, after = (
            tuple(re.findall("[a-z]+", part)) for part in (text, *text.split(match[0]))
        )
        ngram_counts.update([*zip(words), *zip(words, words[1:])])
        patterns = [
            ("before", before[-1:]),
            ("before", before[-2:]),
            ("after", after[:1]),
            ("after", after[:2]),
        ]
        mentions.append(((doc_id, *match.span()), match[0], patterns))
    while True:
        evidence, support, mention_scores = (
            Counter(),
            defaultdict(set),
            defaultdict(dict),
        )
        for _, instance, patterns in mentions:
            for pattern in patterns if "@" in instance or instance in beliefs else []:
                evidence[pattern] += beliefs.get(instance, 1)
                support[pattern].add(instance)
        confidence = {
            pattern: weight / (max(ngram_counts[pattern[1]], weight) + 1)
            for pattern, weight in evidence.items()
        }
        for span, instance, patterns in (
            mention for mention in mentions if "@" not in mention[1]
        ):
            best = max(
                [
                    confidence[p]
                    for p in patterns
                    if len(support[p]) >= settings.min_support
                ],
                default=0,
            )
            mention_scores[instance][span] = best * (best >= settings.min_confidence)
        previous_beliefs, beliefs = beliefs, {}
        for instance, scores in mention_scores.items():
            if sum(map(bool, scores.values())) / len(scores) >= settings.min_share:
                beliefs[instance] = settings.decay * max(scores.values())
        if all(
            belief - previous_beliefs.get(instance, -1) <= settings.tolerance
            for instance, belief in beliefs.items()
        ):
            return sorted(
                span
                for name, scores in mention_scores.items()
                for span in scores
                if scores[span] or name in beliefs
            )


def test_bootstrap_converges_and_matches_reference(docs):
    rng = random.Random(5)
    cues = [
        "alpha",
        "bravo",
        "charlie",
        "delta",
        "echo",
        "foxtrot",
        "golf",
        "hotel",
        "india",
    ]
    phrases = [f"alpha user{i}@mail.example" for i in range(90)]
    for hop, (cue, next_cue) in enumerate(zip(cues, cues[1:])):
        names = [f"x_{hop}0{i}" for i in range(4)]
        phrases += [
            f"{word} {name}" for name in names for word in [cue, *[next_cue] * 30]
        ]
    phrases += ["the x_990", *(f"the seed{i}@mail.example" for i in range(5))]
    fillers = ["the", "of", "and", "to"]
    texts = [
        " ".join([*rng.choices(fillers, k=9), phrase, *rng.choices(fillers, k=9)])
        for phrase in phrases
    ]
    settings = BootstrapSettings(min_share=0.03, tolerance=0.01)
    rows = with_pii_spans(docs(texts), settings).collect()
    actual = sorted(
        (row.doc_id, span.start, span.end)
        for row in rows
        for span in row.spans
        if span.kind == "identifier"
    )
    assert actual == reference_bootstrap(texts, settings)
    assert {texts[doc_id][start : start + 3] for doc_id, start, _ in actual} == {
        f"x_{hop}" for hop in range(8)
    }


def test_credential_assignments_seed_detection_of_bare_credentials(docs):
    # These credentials are synthetic test data.
    values = [hashlib.sha1(bytes([i])).hexdigest() for i in range(10)]
    cases = {f'token = "{value}"': 'token = "[SECRET]"' for value in values[:8]} | {
        "{'API_KEY': 'made+up/value42=='}": "{'API_KEY': '[SECRET]'}",
        "db_password:made-up-1234.second-part. Next": "db_password:[SECRET]. Next",
        f"paste the token {values[8]} there": "paste the token [IDENTIFIER] there",
    }
    clean = [
        f"commit: {values[9]}",
        "the secret: incomprehensible",
        "a token of thanks",
    ]
    redacted = [
        text
        for _, text in collect_sorted_rows(
            redact(docs([*cases, *clean]), BootstrapSettings(steps=1)), "doc_id", "text"
        )
    ]
    assert redacted == [*cases.values(), *clean]


@pytest.mark.parametrize(("n_seeds", "n_found"), [(1, 1), (5, 7)])
def test_explicit_seeds_are_detected_and_generalize_with_enough_support(
    docs, n_seeds, n_found
):
    member_ids = [f"QX-447{i}" for i in range(7)]
    texts = [*(f"member id {member_id}" for member_id in member_ids), "order QX-9000"]
    settings = BootstrapSettings(
        steps=1, seeds=tuple(member_id.lower() for member_id in member_ids[:n_seeds])
    )
    rows = with_pii_spans(docs(texts), settings).collect()
    assert (
        sorted(row.text[span.start : span.end] for row in rows for span in row.spans)
        == member_ids[:n_found]
    )


def test_redacts_cards_next_to_digits_and_in_chained_overlaps(docs):
    card = "4111111111111111"
    cases = {
        f"10.0.0.1 {card}.1.1.1.1 {card}": "[IP] [CARD].[IP] [CARD]",
        "card 4111 1111 1111 1111 12 29": "card [CARD] 12 29",
        f"{card} 5555555555554444": "[CARD] [CARD]",
        "no. 7 3782-822463-10005 1234": "no. 7 [CARD] 1234",
        "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16": "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16",
        # Matches overlap: each IP address hides the start of the next card number, and vice versa.
        "1.1.1.1" + " 41 11111111111111.1.1.1.1" * 6: "[IP]" + " [CARD].[IP]" * 6,
    }
    assert [text for _, text in collect_sorted_rows(redact(docs(cases)))] == list(
        cases.values()
    )


def test_redacted_text_contains_no_valid_pii_spans(docs):
    rng = random.Random(4)
    parts = [
        "a@b.c",
        "1.1.1.1",
        "4111111111111111",
        "41 11111111111111",
        "+1 555 010 9999",
        "12",
        *" .-+@ .",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(1000)]
    redacted = [
        text
        for _, text in collect_sorted_rows(
            redact(docs(texts), BootstrapSettings(steps=1))
        )
    ]
    assert sum(map(bool, map(plain_spans, texts))) > 700 and not any(
        map(plain_spans, redacted)
    )
    assert not any(
        re.search("(?<![0-9])4111111111111111(?![0-9])", text) for text in redacted
    )


def test_redaction_removes_all_pii_and_preserves_rows_and_columns(table):
    cases = {
        None: None,
        "": "",
        "nothing 4111111111111112 here": "nothing 4111111111111112 here",
        "\ufeff🙂 a@b.c\ufeff, 10.0.0.1": "\ufeff🙂 [EMAIL]\ufeff, [IP]",
        "root@10.0.0.1!": "[EMAIL]!",
        "+1 (555) 010-9999 192.168.100.200": "[PHONE] [IP]",
    }
    doc_ids = [None, *range(1, len(cases))]
    rows = [(doc_id, text, "mine", 1, 2) for doc_id, text in zip(doc_ids, cases)] * 2
    input_df = table("doc_id long, text string, Spans string, key int, value int", rows)
    result = redact(input_df)
    assert result.columns == input_df.columns
    assert collect_sorted_rows(result) == [
        (doc_id, text, "mine", 1, 2)
        for doc_id, text in zip(doc_ids, cases.values())
        for _ in range(2)
    ]
