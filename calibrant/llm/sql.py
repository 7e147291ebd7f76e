"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

from calibrant.llm.license_texts import PHRASES, TEMPLATES

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_LICENSE_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"


def _labelled_words_sql(labels: dict[str, str]) -> str:
    values = ", ".join(f"($${text}$$, '{label}')" for text, label in labels.items())
    return f"SELECT text, label, {_LICENSE_WORDS} AS words FROM (VALUES {values}) AS given(text, label)"


LICENSE_SCAN_SQL = f"""
WITH phrases AS ({_labelled_words_sql(PHRASES)}),
templates AS ({_labelled_words_sql(TEMPLATES)}),
texts AS (SELECT doc_id, {_LICENSE_WORDS} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts),
places AS (
    SELECT doc_id, label, place - step AS start
    FROM placed
    JOIN (SELECT *, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS step FROM phrases) USING (word)
    GROUP BY doc_id, label, words, start HAVING count(*) = len(words)
),
blocks AS (
    SELECT DISTINCT doc_id, word, place // (SELECT max(len(words)) FROM templates) - unnest([0, 1]) AS block
    FROM placed
),
matches AS (
    SELECT doc_id, label, count(*) / len(list_distinct(words)) AS score
    FROM blocks JOIN (SELECT *, unnest(list_distinct(words)) AS word FROM templates) USING (word)
    GROUP BY doc_id, block, label, words HAVING 10 * count(*) >= 9 * len(list_distinct(words))
),
finds AS (SELECT *, 1.0::DOUBLE AS score FROM places UNION ALL BY NAME FROM matches)
SELECT doc_id, any_value(n_words) AS n_words, count(start) AS n_base, min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label) FILTER (start IS NOT NULL), '') AS base_labels,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS labels,
       coalesce(max(score), 0) AS score
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN finds USING (doc_id)
GROUP BY doc_id
"""

EXACT_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS grid
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_inner_product(asking.grid, other.grid)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS other ON other.vec_id != asking.vec_id
    WHERE asking.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

PHRASE_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array({_LOWER}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
),
places AS (SELECT *, generate_subscripts(words, 1) AS place FROM pieces),
frequent AS (
    SELECT lang, array_to_string(words[place:place + size - 1], ' ') AS phrase, size, count(*) AS a
    FROM places, range(1, 5) AS sizes(size)
    WHERE place + size - 1 <= len(words)
    GROUP BY ALL HAVING a >= 30
),
cuts AS (SELECT *, string_split(phrase, ' ') AS words, unnest(range(1, size)) AS k FROM frequent),
scored AS (
    SELECT cuts.lang, cuts.phrase, cuts.size, cuts.a, head.a AS l, tail.a AS r,
           (2000000::HUGEINT * cuts.a // (head.a + tail.a))::BIGINT AS score
    FROM cuts
    JOIN frequent AS head ON head.lang = cuts.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN frequent AS tail ON tail.lang = cuts.lang AND tail.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
),
standing AS (
    FROM scored WHERE NOT EXISTS (
        FROM frequent AS longer
        WHERE longer.lang = scored.lang AND longer.size > scored.size AND 100 * longer.a >= 80 * scored.a
          AND contains(' ' || longer.phrase || ' ', ' ' || scored.phrase || ' ')
    )
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM standing JOIN (SELECT lang, count(*) AS n FROM places GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
