"""Text scoring with a subword unigram model marginalized over all segmentations, plus a word unigram baseline.

Each text is tokenized into words, with A-Z lowercased, followed by an end-of-text token. Pieces never cross a
word boundary, so a document's lattice is the concatenation of its word lattices, and its marginal probability
is the product of theirs. The vocabulary and initial scores come from an existing tokenizer file. The vocabulary
is fixed; the scores are adapted to the corpus by expectation-maximization (EM) over all word counts.

Word counts grow with the corpus, so they stay in a DataFrame. A bounded set of the most frequent words (the
head) is sent to the tasks, which also removes the skewed keys from the join used to look up all other words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    log10,
    monotonically_increasing_id,
    octet_length,
)

from calibrant.llm.batches import (
    MEGABYTE,
    TokenizedTexts,
    list_array,
    map_texts,
    iter_slices,
    sanitize_text,
)
from calibrant.llm.lattice import Lattice
from calibrant.session import materialize_columns

SLICE_BYTES = 6 * MEGABYTE
HEAD_WORDS = 300_000
HEAD_WORD_BYTES = 48
# Total pseudo-count of the prior defined by the vocabulary's original scores.
PRIOR_PIECES = 10_000.0
ADDED_COUNT = 0.1
END_OF_TEXT = ""


@dataclass(frozen=True)
class LanguageModel:
    """Fitted piece weights for the lattice, and the ``(word, count)`` table with its total and distinct counts."""

    lattice: Lattice
    log_weights: np.ndarray
    word_counts: DataFrame
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        pieces: Mapping[bytes, float],
        steps: int = 2,
        text: str = "text",
    ) -> LanguageModel:
        """Count the words in ``docs`` and fit the piece probabilities with ``steps`` EM iterations.

        ``pieces`` comes from :func:`calibrant.llm.lattice.read_pieces`. With zero steps or empty input, its
        probabilities are unchanged. A null or empty text adds one end-of-text token. Rows are not deduplicated.
        """
        word_counts = materialize_columns(
            docs.select(sanitize_text(text))
            .mapInArrow(_count_words, "word string, count long")
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
        )
        n_tokens, n_distinct = word_counts.agg(F.sum("count"), count("*")).first()
        lattice = Lattice(list(pieces))
        prior = np.array(list(pieces.values()))
        log_weights = np.log(prior)
        for _ in range(steps):
            counts = (
                _expected_counts(word_counts, lattice, log_weights)
                + PRIOR_PIECES * prior
            )
            log_weights = np.log(counts / counts.sum())
        return cls(lattice, log_weights, word_counts, n_tokens or 0, n_distinct)

    def score(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return the key, ``n_tokens``, ``n_known``, ``word_score`` and ``score`` for each row of ``docs``.

        ``score`` is the log10 probability of the whole text over all segmentations. ``word_score`` is the sum
        over its tokens of ``log10((count + 0.1) / (N + 0.1 (V + 1)))``, for ``N`` training tokens of which ``V``
        are distinct. ``n_known`` counts the tokens that were seen during training.

        Texts are never truncated. A null or empty text has only the end-of-text token. Duplicate rows and null
        keys are preserved, empty input produces empty output, and other columns are ignored.
        """
        lattice = self.lattice
        log_weights = self.log_weights
        head_words, head_counts, head_scores = self._head()

        def score_batch(texts: pa.Array) -> pa.Array:
            tokens = _tokenize(texts)
            head_indices = (
                pc.index_in(tokens.distinct, head_words).fill_null(-1).to_numpy()
            )
            counts = head_counts[head_indices]
            scores = head_scores[head_indices]
            is_rare = head_indices < 0
            scores[is_rare] = lattice.log_probabilities(
                tokens.distinct.filter(is_rare), log_weights
            )
            rare = np.flatnonzero(is_rare[tokens.codes])
            metrics = {
                "n_tokens": np.diff(tokens.offsets),
                "n_known": tokens.totals((counts > 0).astype(np.int64)),
                "gain": tokens.totals(np.log10(1 + counts / ADDED_COUNT)),
                "score": tokens.totals(scores) / math.log(10),
                "rare": list_array(
                    tokens.distinct.take(tokens.codes[rare]),
                    np.searchsorted(rare, tokens.offsets),
                ),
            }
            return pa.record_batch(metrics).to_struct_array()

        schema = (
            "n_tokens long, n_known long, gain double, score double, rare array<string>"
        )
        scored = materialize_columns(
            docs.select(
                col(key).alias("key"),
                map_texts(text, score_batch, schema, SLICE_BYTES).alias("measures"),
            ).select("key", "measures.*", monotonically_increasing_id().alias("row"))
        )
        rare_word_stats = (
            scored.select("row", explode("rare").alias("word"))
            .join(self.word_counts, "word")
            .groupBy("row")
            .agg(
                count("*").alias("n_rare"),
                F.sum(log10(1 + col("count") / ADDED_COUNT)).alias("rare_gain"),
            )
        )
        # Every token gets the out-of-vocabulary score as a baseline; known tokens add their gain to it.
        oov_score = math.log10(
            ADDED_COUNT / (self.n_tokens + ADDED_COUNT * (self.n_distinct + 1))
        )
        return scored.join(rare_word_stats, "row", "left").select(
            col("key").alias(key),
            "n_tokens",
            expr("n_known + coalesce(n_rare, 0)").alias("n_known"),
            (col("n_tokens") * oov_score + expr("gain + coalesce(rare_gain, 0)")).alias(
                "word_score"
            ),
            "score",
        )

    def _head(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Collect the most frequent words with their counts and lattice scores. Both arrays end with a 0 sentinel."""
        lattice = self.lattice
        log_weights = self.log_weights
        score = map_texts(
            "word",
            lambda words: pa.array(lattice.log_probabilities(words, log_weights)),
            "double",
        )
        head = (
            self.word_counts.filter(octet_length("word") <= HEAD_WORD_BYTES)
            .filter(col("count") > self._count_below_head())
            .withColumn("score", score)
            .toArrow()
        )
        return (
            head["word"].combine_chunks(),
            np.append(head["count"], 0),
            np.append(head["score"], 0.0),
        )

    def _count_below_head(self) -> int:
        """Return the lowest count exceeded by at most ``HEAD_WORDS`` words. Only the count histogram is sorted."""
        histogram = (
            self.word_counts.groupBy("count")
            .agg(count("*"))
            .orderBy(desc("count"))
            .limit(HEAD_WORDS + 1)
        )
        counts, n_words = histogram.toArrow().columns
        return int(
            np.append(counts, 0)[
                np.searchsorted(np.cumsum(n_words), HEAD_WORDS, "right")
            ]
        )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    distinct = pa.concat_arrays(
        [words.distinct, pa.array([END_OF_TEXT], words.distinct.type)]
    )
    codes = np.insert(words.codes, words.offsets[1:], len(words.distinct))
    return TokenizedTexts(
        distinct, codes, words.offsets + np.arange(len(words.offsets))
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tokens in map(_tokenize, iter_slices(batch.column(0), SLICE_BYTES)):
            yield pa.record_batch(
                {"word": tokens.distinct, "count": np.bincount(tokens.codes)}
            )


def _expected_counts(
    word_counts: DataFrame, lattice: Lattice, log_weights: np.ndarray
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(log_weights))
        for batch in batches:
            piece_counts += lattice.expected_counts(
                batch["word"], batch["count"].to_numpy(), log_weights
            )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    partial_counts = word_counts.mapInArrow(count_partition, "piece long, uses double")
    piece_ids, piece_counts = partial_counts.groupBy("piece").sum("uses").toArrow()
    return np.bincount(piece_ids.to_numpy(), piece_counts.to_numpy(), len(log_weights))
