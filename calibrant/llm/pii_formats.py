"""Format-based PII detection for email and IP addresses, card and phone numbers, and credentials."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    array_sort,
    concat,
    forall,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    signum,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from calibrant.llm.frames import let
from calibrant.llm.spans import matches


class PiiFormat(NamedTuple):
    """A kind of PII with its regex, a cheap prefilter on the text, and a validator for matches."""

    kind: str
    pattern: str
    may_occur: Callable[[Column], Column]
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})$"),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def passes_luhn_check(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), luhn_term)
        checksum = aggregate(terms, lit(0), lambda total, term: total + term)
        return when(length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(value), passes_luhn_check)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They prevent Java's regex engine from
# taking quadratic time on long words and from overflowing the stack on long numbers.
FORMATS = (
    PiiFormat(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda text: text.contains("@"),
        lambda value: lit(True),
    ),
    PiiFormat(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda text: text.rlike(r"\.[0-9]"),
        _is_ipv4_address,
    ),
    PiiFormat(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda text: text.rlike("[0-9]"),
        _is_card_number,
    ),
    PiiFormat(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: text.contains("+"),
        _is_phone_number,
    ),
)

# Common suffixes of credential key names, and the characters allowed in their values.
_SECRET_NAME = r"(?i:token|secret|password|passwd|(?:api|access|secret)[\x20_-]?key)"
_SECRET_CHARACTER = "[A-Za-z0-9_+/-]"
_ASSIGNMENT = r"""[=:]\x20{0,3}["']?"""
SECRET = PiiFormat(
    "secret",
    rf"""(?<!{_SECRET_CHARACTER})(?={_SECRET_CHARACTER}{{12}})(?<={_SECRET_NAME}["']?\x20{{0,3}}{_ASSIGNMENT})"""
    rf"{_SECRET_CHARACTER}++(?:\.{_SECRET_CHARACTER}++)*+=*+",
    lambda text: (text.contains("=") | text.contains(":"))
    & text.rlike(f"{_ASSIGNMENT}{_SECRET_CHARACTER}{{12}}"),
    lambda value: value.rlike("[0-9]"),
)
SEED_FORMATS = (*FORMATS, SECRET)

# Card numbers have one to five groups of at least three digits. Match the first group and capture all in a lookahead.
_GROUP = "[0-9]{3,19}+(?![0-9])"
_CARD_GROUPS = rf"(?<![0-9])(?=({_GROUP}(?:[\x20-]{_GROUP}){{0,4}}))[0-9]++"

DISCOVERED_KIND = "identifier"
KINDS = [*(pii_format.kind for pii_format in SEED_FORMATS), DISCOVERED_KIND]


def find_format_spans(text: Column) -> Column:
    """Return sorted ``(start, end, kind)`` spans for all valid matches. Substrings of invalid ones are not retried."""

    def find_spans(pii_format: PiiFormat) -> Column:
        valid_matches = F.filter(
            matches(text, lit(pii_format.pattern)),
            lambda match: pii_format.is_valid(match["value"]),
        )
        spans = transform(
            valid_matches,
            lambda match: span(match["start"], match["end"], lit(pii_format.kind)),
        )
        return when(pii_format.may_occur(text), spans).otherwise(array())

    return sort_spans(concat(*map(find_spans, SEED_FORMATS)))


def find_embedded_cards(text: Column) -> Column:
    """Return spans of valid card numbers that form whole groups in a longer digit run, e.g. before an expiry date."""

    def find_longest_card(first_group: Column, groups: Column) -> Column:
        prefixes = transform(
            groups, lambda _, index: array_join(F.slice(groups, 1, index + 1), " ")
        )
        longest = try_element_at(F.filter(prefixes, _is_card_number), lit(-1))
        return span(
            first_group["start"], first_group["start"] + length(longest), lit("card")
        )

    digit_groups = transform(
        regexp_extract_all(text, lit(_CARD_GROUPS), 1),
        lambda run: split(run, r"[\x20-]"),
    )
    cards = zip_with(matches(text, lit(_CARD_GROUPS)), digit_groups, find_longest_card)
    has_long_run = text.rlike(r"[0-9](?:[\x20-]?[0-9]){12}")
    return when(
        has_long_run, F.filter(cards, lambda card: card["end"].isNotNull())
    ).otherwise(array())


def span(start: Column, end: Column, kind: Column) -> Column:
    """Build a ``(start, end, kind)`` struct for a PII span."""
    return struct(start.alias("start"), end.alias("end"), kind.alias("kind"))


def sort_spans(spans: Column) -> Column:
    """Sort spans by start offset, then by the order of their kind in ``KINDS``."""

    def sort_key(pii_span: Column) -> Column:
        return pii_span["start"].cast("long") * len(KINDS) + array_position(
            lit(KINDS), pii_span["kind"]
        )

    return array_sort(
        spans, lambda left, right: signum(sort_key(left) - sort_key(right)).cast("int")
    )
