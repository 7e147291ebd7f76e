"""Text normalisation: tokenising for features, title-casing for labels, and strict timestamp parsing."""

from __future__ import annotations

import json
import sys
import unicodedata
from collections.abc import Iterable
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    from_json,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
)

from calibrant.functions.numeric import ColumnOrName, column

_TERM = r"[A-Za-z0-9_]{2,}"
_ISO_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?\z"
_MICROSECOND_LENGTH = len("2000-01-01T00:00:00.000000")


def fold_to_ascii(text: ColumnOrName) -> Column:
    """Lowercase the text, decompose accents and ligatures (NFKD), and drop remaining non-ASCII characters.

    Spark has no built-in Unicode normalisation. Each character folds independently of its neighbours, so a
    code point lookup table gives the same result within the JVM.
    """
    fold_map = _build_ascii_fold_map()
    single_char_map = {
        character: folded for character, folded in fold_map.items() if len(folded) == 1
    }
    multi_char_map = {
        character: folded for character, folded in fold_map.items() if len(folded) > 1
    }
    translated = translate(
        text, "".join(single_char_map), "".join(single_char_map.values())
    )
    chunks = regexp_extract_all(
        translated, lit(rf"[\x00-\x7F]++|{_character_class(multi_char_map)}"), 0
    )
    expansions = from_json(lit(json.dumps(multi_char_map)), "map<string, string>")
    expanded = transform(
        chunks,
        lambda chunk: when(F.ascii(chunk) < 128, chunk).otherwise(expansions[chunk]),
    )
    return when(octet_length(text) > length(text), array_join(expanded, "")).otherwise(
        lower(text)
    )


@cache
def _build_ascii_fold_map() -> dict[str, str]:
    """Map characters to their folded ASCII form in code point order, omitting unchanged and dropped characters."""
    characters = map(chr, range(sys.maxunicode + 1))
    candidates = (
        character
        for character in characters
        if unicodedata.decomposition(character) or character.isupper()
    )
    decomposed = (
        (character, unicodedata.normalize("NFKD", character.lower()))
        for character in candidates
    )
    return {
        character: folded
        for character, nfkd in decomposed
        if (folded := nfkd.encode("ascii", "ignore").decode())
    }


def _character_class(characters: Iterable[str]) -> str:
    """Build a regex character class from sorted characters, merging consecutive code points into ranges."""
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(map(ord, characters)), lambda entry: entry[1] - entry[0]
        )
    )
    return (
        "["
        + "".join(rf"\x{{{run[0][1]:X}}}-\x{{{run[-1][1]:X}}}" for run in runs)
        + "]"
    )


def extract_terms(folded_text: ColumnOrName) -> Column:
    """Extract all tokens of two or more ASCII letters, digits or underscores, in order."""
    return regexp_extract_all(folded_text, lit(_TERM), 0)


def title_case(text: ColumnOrName) -> Column:
    """Capitalise every run of letters: unlike ``initcap``, this turns "U.S. NEWS" into "U.S. News"."""

    def capitalise(token: Column) -> Column:
        word = concat(
            upper(left(token, lit(1))),
            substr(lower(token), _lowercase_initial_length(token) + 1),
        )
        return when(token.rlike(r"\p{L}"), word).otherwise(token)

    tokens = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(tokens, capitalise), "")


def _lowercase_initial_length(token: Column) -> Column:
    """Return the length of the first character after lowercasing (two for a dotted capital I)."""
    return length(lower(left(token, lit(1))))


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DD[THH:MM:SS[.fraction]]``, truncated to microseconds. Returns null for any other input."""
    iso_text = when(
        column(text).rlike(_ISO_DATE), substring(text, 1, _MICROSECOND_LENGTH)
    )
    return iso_text.try_cast("timestamp_ntz")
