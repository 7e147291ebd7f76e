"""License detection using exact phrase matching and an exact set-similarity join of text blocks with templates.

A block matches a template if it contains at least ``threshold`` of the template's distinct words. The join
follows Xiao et al. (2008), adapted to containment. Words are ordered by ascending corpus frequency, and three
filters prune candidate pairs that cannot reach the required overlap:

* length: the block has fewer template words than are required;
* prefix: it has none of the template's rarest ``size - required + 1`` words;
* position: too few of its words remain, counting from the first shared word.

The remaining candidates are verified exactly. Everything runs as Spark SQL, and the texts are read once and
never shuffled. Only the templates and their words are broadcast or collected.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_position,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    expr,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from calibrant.llm.frames import let, null_to_empty
from calibrant.llm.license_texts import PHRASES, TEMPLATES
from calibrant.session import materialize_columns

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class _Template:
    label: str
    length: int
    tokens: frozenset[str]
    required: int


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the key, ``n_words``, ``phrases`` and ``matches`` for each row of ``docs``.

    ``templates`` and ``phrases`` map texts to labels. Words are runs of digits, letters and non-ASCII
    characters, with A-Z lowercased, indexed from 0. The ``phrases`` column lists ``(start, label)`` for
    every exact phrase match. ``matches`` lists ``(start, label, containment)`` for every block-template pair
    at or above the threshold. Blocks are twice as long as the longest template and overlap by half, so a
    notice is always fully contained in some block, regardless of line wrapping.

    Texts are never truncated. A null or empty text yields zero words and two empty lists. Duplicate rows and
    null keys are preserved, empty input produces empty output, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}."
        )
    if not templates or not phrases or not all(map(_tokenize, [*templates, *phrases])):
        raise ValueError(
            "The scan needs templates and phrases, each with at least one word."
        )
    parsed_templates = [
        _parse_template(wording, label, threshold)
        for wording, label in templates.items()
    ]

    def extract_features(words: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            _find_phrase_positions(words, phrases).alias("phrases"),
            _blocks(words, parsed_templates).alias("blocks"),
        )

    lowercased = translate(
        null_to_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )
    features = inline(
        array(let(regexp_extract_all(lowercased, lit(WORD), 0), extract_features))
    )
    scanned = materialize_columns(
        docs.select(col(key).alias("key"), features).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    matches = (
        _similarity_join(scanned.select("row", inline("blocks")), parsed_templates)
        .groupBy("row")
        .agg(
            sort_array(collect_list(struct("start", "label", "containment"))).alias(
                "matches"
            )
        )
    )
    return scanned.join(matches, "row", "left").select(
        col("key").alias(key),
        "n_words",
        "phrases",
        coalesce("matches", array()).alias("matches"),
    )


def _tokenize(wording: str) -> list[str]:
    return re.findall(WORD, wording.encode().lower().decode())


def _parse_template(wording: str, label: str, threshold: float) -> _Template:
    words = _tokenize(wording)
    return _Template(
        label,
        len(words),
        frozenset(words),
        math.ceil(Fraction(str(threshold)) * len(set(words))),
    )


def _find_phrase_positions(words: Column, phrases: Mapping[str, str]) -> Column:
    def find_matches(phrase: list[str], label: str) -> Column:
        def matches_at(start: Column) -> Column:
            return reduce(
                Column.__and__,
                [
                    get(words, start + offset) == word
                    for offset, word in enumerate(phrase)
                ],
            )

        starts = when(
            array_contains(words, phrase[0]),
            F.filter(sequence(lit(0), size(words)), matches_at),
        )
        return transform(
            coalesce(starts, array()),
            lambda start: struct(
                start.cast("long").alias("start"), lit(label).alias("label")
            ),
        )

    return sort_array(
        concat(
            *[
                find_matches(_tokenize(phrase), label)
                for phrase, label in phrases.items()
            ]
        )
    )


def _blocks(words: Column, templates: list[_Template]) -> Column:
    """Build each block's token set, dropping words that appear in no template and so cannot affect a match."""
    vocabulary = sorted(frozenset().union(*[template.tokens for template in templates]))
    stride = max(template.length for template in templates)
    min_overlap = min(template.required for template in templates)

    def build_half_block(start: Column) -> Column:
        window = transform(
            sequence(start, start + stride - 1), lambda position: get(words, position)
        )
        return F.filter(window, lambda word: word.isin(vocabulary))

    def merge_adjacent(half_blocks: Column) -> Column:
        def build_block(first_half: Column, index: Column) -> Column:
            tokens = array_union(
                first_half, coalesce(get(half_blocks, index + 1), array())
            )
            return struct(
                (index.cast("long") * stride).alias("start"), tokens.alias("tokens")
            )

        return transform(half_blocks, build_block)

    blocks = let(
        transform(sequence(lit(0), size(words), lit(stride)), build_half_block),
        merge_adjacent,
    )
    return F.filter(blocks, lambda block: size(block["tokens"]) >= min_overlap)


def _similarity_join(blocks: DataFrame, templates: list[_Template]) -> DataFrame:
    counts = dict(
        blocks.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    vocabulary = frozenset().union(*[template.tokens for template in templates])
    sorted_tokens = sorted(vocabulary, key=lambda token: (counts.get(token, 0), token))
    token_to_rank = {token: rank for rank, token in enumerate(sorted_tokens, 1)}

    entries, prefix_tokens = [], set()
    for template in templates:
        ranks = sorted(token_to_rank[token] for token in template.tokens)
        for rank in ranks[: len(ranks) - template.required + 1]:
            prefix_tokens.add(sorted_tokens[rank - 1])
            entries.append(
                struct(*map(lit, (rank, template.label, ranks, template.required)))
            )
    index = (
        blocks.sparkSession.range(1)
        .select(inline(array(*entries)))
        .toDF("rank", "label", "wanted", "required")
    )

    ranks = sort_array(
        transform(
            "tokens",
            lambda token: array_position(lit(sorted_tokens), token).cast("int"),
        )
    )
    return (
        blocks.filter(exists("tokens", lambda token: token.isin(sorted(prefix_tokens))))
        .select("row", "start", ranks.alias("ranks"))
        .select("*", posexplode("ranks").alias("position", "rank"))
        .join(broadcast(index), "rank")
        # Acts as the length filter at position 0 and as the positional filter at later positions.
        .filter("size(ranks) - position >= required")
        .withColumn("shared", array_intersect("ranks", "wanted"))
        # Deduplicate pairs that join on multiple tokens by keeping only the row for the first shared token.
        .filter("rank = array_min(shared) AND size(shared) >= required")
        .select(
            "row",
            "start",
            "label",
            expr("size(shared) / size(wanted)").alias("containment"),
        )
    )
