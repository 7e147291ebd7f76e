"""PII detection by bootstrapped contextual extraction (based on Brin, 1998, and Agichtein and Gravano, 2000).

1. A *seed* is a value with a known format (:mod:`calibrant.llm.pii_formats`) or an identifier supplied by the
   caller. Any other token that looks like an identifier is a *candidate*. Both are *instances*.
2. A mention's *patterns* are the one or two words on either side of it, such as ``reach me at _``.
3. In the graph of patterns and instances, a pattern's confidence is the fraction of its occurrences in the
   corpus that are adjacent to an accepted instance. A trusted pattern propagates its confidence to its
   candidates, which can in turn support further patterns.

Confidence is measured over all occurrences, so a common word that happens to precede a few addresses is
never trusted. Everything runs as Spark SQL. Only mentions and counts are shuffled, unless the discovered
spans are too large to broadcast, in which case the texts are shuffled too.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    expr,
    greatest,
    inline,
    inline_outer,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    repeat,
    size,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from calibrant.llm.frames import let, unique_column_name, with_lookup
from calibrant.llm.pii_formats import (
    DISCOVERED_KIND,
    find_embedded_cards,
    find_format_spans,
    sort_spans,
    span,
)
from calibrant.llm.spans import SubstringFn, with_text_slicer, matches, replace_spans
from calibrant.operators.joins import Lookup, lookup_join
from calibrant.session import materialize, materialize_columns

CONTEXT_CHARACTERS = 64

_MENTION_PREFILTER = "[0-9@_]"
_CONTEXT_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Matches a number with optional group separators, or a token of five or more characters containing a digit, @ or _.
_CANDIDATE = (
    r"(?<![A-Za-z0-9._%+@/-])(?:\(?[0-9][\x20().0-9-]{4,}[0-9](?![A-Za-z0-9@])"
    r"|(?=[A-Za-z.%+/-]*+[0-9@_])[A-Za-z0-9@][A-Za-z0-9._%+@/-]{3,}[A-Za-z0-9])"
)


@dataclass(frozen=True)
class BootstrapSettings:
    """Thresholds for trusting patterns and accepting instances.

    A pattern is trusted if its confidence reaches ``min_confidence`` and it is adjacent to at least ``min_support``
    distinct accepted instances. A candidate is accepted if at least ``min_share`` of its mentions have a trusted
    pattern. Its belief score is ``decay`` times the highest confidence among those patterns, so scores decay with
    distance from the seeds. Iteration stops when a step finds no new instance and raises no score by more than
    ``tolerance``, or after ``steps`` iterations. Scores never decrease, so convergence is guaranteed.

    ``seeds`` lists known identifiers with no fixed format, such as member numbers, used to discover similar
    ones. They are matched case-insensitively against whole candidates.
    """

    min_confidence: float = 0.5
    min_support: int = 4
    min_share: float = 0.25
    decay: float = 0.95
    steps: int | None = None
    seeds: tuple[str, ...] = ()
    tolerance: float = 0.001

    def __post_init__(self) -> None:
        if not (
            self.tolerance > 0
            and 0 < self.decay <= 1
            and (self.steps is None or self.steps > 0)
        ):
            raise ValueError(
                f"Bootstrapping needs a positive tolerance, a decay up to 1 and a step or more: {self}."
            )


def with_pii_spans(
    docs: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
    key: str = "doc_id",
    text: str = "text",
    output: str = "spans",
) -> DataFrame:
    """Add an ``output`` column of sorted ``(start, end, kind)`` PII spans. Offsets are code points, end exclusive.

    The spans cover all known formats and, with the kind ``identifier``, every candidate that has a trusted
    pattern or is accepted. Texts are never truncated. Null or empty text has no spans. Duplicate rows and rows
    with null keys are preserved, and duplicate mentions add no support to a pattern. Empty input gives empty
    output. An existing ``output`` column is overwritten, and all other columns are preserved.
    """
    doc_key = struct(col(key).alias("id"), xxhash64(text).alias("version"))
    texts = docs.select(doc_key.alias("doc"), col(text).alias("text"))
    mentions = materialize_columns(_extract_mentions(texts))
    discovered = (
        _discover_pii_mentions(mentions, texts, settings)
        .groupBy(col("doc").alias("key"))
        .agg(
            collect_set(span(col("start"), col("end"), lit(DISCOVERED_KIND))).alias(
                "value"
            )
        )
    )
    discovered_col = unique_column_name(docs, f"{output.lower()}_discovered")
    spans = sort_spans(
        concat(find_format_spans(col(text)), coalesce(discovered_col, array()))
    )
    spans = when(col(text).rlike(_MENTION_PREFILTER), spans).otherwise(array())
    return (
        with_lookup(docs, discovered_col, doc_key, materialize(discovered))
        .withColumn(output, spans)
        .drop(discovered_col)
    )


def redact(
    docs: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
    key: str = "doc_id",
    text: str = "text",
    length: str | None = None,
) -> DataFrame:
    """Replace each span found by :func:`with_pii_spans` with a placeholder for its kind, such as ``[EMAIL]``.

    Card numbers are also masked when adjacent to other digits. Redacting one span can expose another, such as a
    phone number joined to an IP address, so modified text is rescanned until no matches remain. If ``length`` is
    given, that column is updated with the new text length. All rows and columns are preserved, and rows with no
    PII or with null text are unchanged.
    """

    def mask_spans(current_text: Column, known_spans: Column) -> Column:
        def apply_placeholders(spans: Column) -> Column:
            masked_text = replace_spans(
                current_text,
                spans,
                lambda pii_span, _: concat(lit("["), upper(pii_span["kind"]), lit("]")),
            )
            return struct(
                masked_text.alias("text"), (size(spans) > 0).alias("has_changed")
            )

        return let(
            sort_spans(concat(known_spans, find_embedded_cards(current_text))),
            apply_placeholders,
        )

    def rescan(state: Column, _: Column) -> Column:
        return when(
            state["has_changed"],
            mask_spans(state["text"], find_format_spans(state["text"])),
        ).otherwise(state)

    def mask_until_stable(initial_state: Column) -> Column:
        # SQL has no while loop. Every span contains a digit or an @, so their count bounds the number of passes.
        passes = array_repeat(
            lit(0), regexp_count(initial_state["text"], lit("[0-9@]"))
        )
        return when(
            initial_state["has_changed"],
            aggregate(passes, initial_state, rescan)["text"],
        )

    temp_col = unique_column_name(docs, "spans")
    redacted_text = let(mask_spans(col(text), col(temp_col)), mask_until_stable)
    docs = with_pii_spans(docs, settings, key, text, temp_col).withColumn(
        temp_col, redacted_text
    )
    for column, new_value in [
        (text, col(temp_col)),
        *([(length, F.length(temp_col))] if length else []),
    ]:
        docs = docs.withColumn(column, coalesce(new_value, column))
    return docs.drop(temp_col)


def _instance_hash(value: Column) -> Column:
    return xxhash64(lower(value))


def _context_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_CONTEXT_WORD), 0)


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract every seed and candidate mention with its patterns. A pattern is a side and a hash of context words."""
    text = col("text")

    def build_mentions(substring: SubstringFn, spans: Column, is_seed: bool) -> Column:
        return transform(
            spans,
            lambda match: struct(
                match["start"].alias("start"),
                match["end"].alias("end"),
                lit(is_seed).alias("is_seed"),
                _instance_hash(substring(match["start"], match["end"])).alias(
                    "instance"
                ),
                substring(
                    greatest(match["start"] - CONTEXT_CHARACTERS, lit(0)),
                    match["start"],
                ).alias("before"),
                substring(match["end"], match["end"] + CONTEXT_CHARACTERS).alias(
                    "after"
                ),
            ),
        )

    def with_candidates(seeds: Column) -> Column:
        masked_text = replace_spans(
            text, seeds, lambda _, length: repeat(lit("\n"), length)
        )
        candidates = let(masked_text, lambda masked: matches(masked, lit(_CANDIDATE)))
        return with_text_slicer(
            text,
            lambda substring: concat(
                build_mentions(substring, seeds, True),
                build_mentions(substring, candidates, False),
            ),
        )

    def build_pattern(side: str, *positions: int) -> Column:
        cue = xxhash64(*[element_at(side, position) for position in positions])
        return when(
            size(side) >= len(positions),
            struct(lit(side).alias("side"), cue.alias("cue")),
        )

    patterns = array(
        build_pattern("before", -1),
        build_pattern("before", -2, -1),
        build_pattern("after", 1),
        build_pattern("after", 1, 2),
    )
    return (
        texts.select(
            "doc",
            inline(
                when(
                    text.rlike(_MENTION_PREFILTER),
                    let(find_format_spans(text), with_candidates),
                )
            ),
        )
        .withColumns({side: _context_words(col(side)) for side in ("before", "after")})
        .select(
            "doc",
            "start",
            "end",
            "is_seed",
            "instance",
            array_compact(patterns).alias("patterns"),
        )
    )


def _count_cue_occurrences(texts: DataFrame, cues: DataFrame) -> DataFrame:
    """Count the occurrences of each cue (a hashed unigram or bigram) across the whole corpus."""
    bigrams = arrays_zip("a", F.slice("a", 2, size("a")).alias("b"))
    corpus_cues = (
        texts.select(_context_words(col("text")).alias("a"))
        .select(inline(bigrams))
        .select(
            explode(array(xxhash64("a"), xxhash64("a", coalesce("b", lit(" "))))).alias(
                "cue"
            )
        )
    )
    if Lookup(cues).is_small:
        return (
            corpus_cues.join(broadcast(cues), "cue", "left_semi").groupBy("cue").count()
        )
    return corpus_cues.groupBy("cue").count().join(cues, "cue", "left_semi")


def _discover_pii_mentions(
    mentions: DataFrame, texts: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return the candidate mentions that bootstrapping classifies as PII."""
    is_user_seed = col("instance").isin(
        [_instance_hash(lit(seed)) for seed in settings.seeds]
    )
    edges = materialize(
        mentions.select(
            "instance",
            (col("is_seed") | is_user_seed).alias("is_seed"),
            inline("patterns"),
        )
        .groupBy("side", "cue", "instance")
        .agg(count("*").alias("mentions"), F.max("is_seed").alias("is_seed"))
    )
    eligible_patterns = (
        edges.groupBy("side", "cue")
        .count()
        .filter(col("count") >= settings.min_support)
    )
    occurrences = materialize(
        _count_cue_occurrences(
            texts, materialize(eligible_patterns.select("cue").distinct())
        )
    )
    candidates = mentions.filter("NOT is_seed").select(
        "doc", "start", "end", "instance", inline_outer("patterns")
    )

    def select_trusted_patterns(scored_edges: DataFrame) -> DataFrame:
        belief = when(col("is_seed"), 1.0).otherwise(col("belief"))
        return (
            scored_edges.groupBy("side", "cue")
            .agg(
                F.sum(belief * col("mentions")).alias("evidence"),
                count(belief).alias("support"),
            )
            .filter(col("support") >= settings.min_support)
            .join(occurrences, "cue")
            .select(
                "side",
                "cue",
                expr("evidence / (greatest(count, evidence) + 1)").alias("confidence"),
            )
            .filter(col("confidence") >= settings.min_confidence)
        )

    def compute_beliefs(scored_mentions: DataFrame) -> DataFrame:
        return (
            scored_mentions.groupBy("instance")
            .agg(
                F.max("confidence").alias("best"),
                expr("count(confidence) / count(*)").alias("share"),
            )
            .filter(col("best").isNotNull() & (col("share") >= settings.min_share))
            .select("instance", (settings.decay * col("best")).alias("belief"))
        )

    def has_converged(current: DataFrame, previous: DataFrame) -> bool:
        joined = current.join(previous.toDF("instance", "before"), "instance", "left")
        return joined.filter(
            col("before").isNull() | (expr("belief - before") > settings.tolerance)
        ).isEmpty()

    scored_edges = edges.withColumn("belief", lit(None).cast("double"))
    beliefs = scored_edges.select("instance", "belief").limit(0)
    for step in itertools.count(1):
        trusted_patterns = Lookup(materialize(select_trusted_patterns(scored_edges)))
        if not trusted_patterns.size_bytes:
            return mentions.filter(is_user_seed & ~col("is_seed"))
        scored_mentions = materialize(
            trusted_patterns.attach(candidates, ["side", "cue"], "left")
            .groupBy("doc", "start", "end", "instance")
            .agg(F.max("confidence").alias("confidence"))
        )
        previous_beliefs = beliefs
        beliefs = materialize(compute_beliefs(scored_mentions))
        if step == settings.steps or has_converged(beliefs, previous_beliefs):
            break
        scored_edges = lookup_join(edges, beliefs, ["instance"], "left")
    is_pii = is_user_seed | expr("confidence IS NOT NULL OR belief IS NOT NULL")
    return lookup_join(scored_mentions, beliefs, ["instance"], "left").filter(is_pii)
