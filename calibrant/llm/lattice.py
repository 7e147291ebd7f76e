"""The lattice of all segmentations of a word into vocabulary pieces (Kudo, 2018).

Words are encoded as UTF-8 bytes with a leading space. Every single byte is a piece, so every word has at least
one path. Words of similar length are padded into one matrix to vectorize the forward and backward passes.
Very long words are split into chunks that are processed together and then combined without approximation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from calibrant.llm.batches import flatten_strings
from calibrant.llm.trie import ROOT, Trie

BLOCK_CELLS = 2**15
# At this length, a block holds so few words that loop overhead outweighs the arithmetic.
LONG_WORD_BYTES = 2**13
# Two bytes that never occur in UTF-8: the end-of-text marker, which also encodes the empty word, and padding.
END, PADDING = b"\xff", b"\xfe"

_LOG_ZERO = -1e30


def read_pieces(path: str | Path) -> dict[bytes, float]:
    """Return normalized probabilities for the pieces of a SentencePiece model, the single bytes and ``END``.

    Unigram model scores are log probabilities. BPE model scores are negated integer ranks, which are converted
    to probabilities using Zipf's law. Bytes missing from the model get the probability of its rarest piece.
    """
    model = SentencePieceProcessor(model_file=str(path))
    scores = {
        model.id_to_piece(piece).replace("▁", " ").encode(): model.get_score(piece)
        for piece in range(len(model))
        if not (
            model.is_control(piece)
            or model.is_unknown(piece)
            or model.is_byte(piece)
            or model.is_unused(piece)
        )
    }
    is_bpe = all(score.is_integer() for score in scores.values())
    weights = {
        piece: 1 / min(1 - score, len(model)) if is_bpe else math.exp(score)
        for piece, score in scores.items()
    }
    weights = (
        dict.fromkeys((bytes([byte]) for byte in range(256)), min(weights.values()))
        | weights
    )
    del weights[PADDING]
    total = sum(weights.values())
    return {piece: weight / total for piece, weight in weights.items()}


class Lattice:
    """A segmentation lattice over a fixed vocabulary. Piece weights are passed to each call as natural logarithms."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = pieces
        self._trie = Trie(dict(enumerate([*pieces, PADDING])), 256)

    def log_probabilities(self, words: pa.Array, log_weights: np.ndarray) -> np.ndarray:
        """Return each word's log probability, marginalized over all of its segmentations."""
        result = np.zeros(len(words))
        weights = _append_sentinel_weights(log_weights)
        for rows, edges in self._blocks(words):
            result[rows] = _forward(edges, weights)[-1]
        return result

    def expected_counts(
        self, words: pa.Array, counts: np.ndarray, log_weights: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts with the forward-backward algorithm, weighting the words by ``counts``."""
        expected = np.zeros(len(log_weights) + 1)
        weights = _append_sentinel_weights(log_weights)
        for rows, edges in self._blocks(words):
            alpha = _forward(edges, weights)
            beta = _backward(edges, weights)
            end, lookback, word = np.nonzero(edges >= 0)
            piece = edges[end, lookback, word]
            edge_log_prob = (
                alpha[end - lookback, word] + weights[piece] + beta[end + 1, word]
            )
            expected += np.bincount(
                piece,
                np.exp(edge_log_prob - alpha[-1, word]) * counts[rows][word],
                len(expected),
            )
        return expected[:-1]

    def _blocks(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        content, offsets = flatten_strings(words)
        content = np.append(content, PADDING[0])
        lengths = np.diff(offsets)
        length_buckets = np.floor(3 * np.log2(lengths + 1))
        for bucket in np.unique(length_buckets):
            bucket_rows = np.flatnonzero(length_buckets == bucket)
            width = lengths[bucket_rows].max() + 1
            for rows in np.array_split(
                bucket_rows,
                min(len(bucket_rows), -(-len(bucket_rows) * width // BLOCK_CELLS)),
            ):
                positions = np.arange(-1, width - 1)[:, None]
                symbols = content[
                    np.where(positions < lengths[rows], offsets[rows] + positions, -1)
                ]
                symbols[0] = np.where(lengths[rows] > 0, ord(" "), END[0])
                yield rows, self._edges(symbols)

    def _edges(self, symbols: np.ndarray) -> np.ndarray:
        """Return edges, where ``[end, lookback, word]`` is the piece spanning ``end - lookback`` to ``end``, or -1."""
        flat, n_words = symbols.ravel(), symbols.shape[1]
        cells = np.arange(len(flat))
        nodes = np.full(len(flat), ROOT)
        layers = []
        while len(cells):
            nodes = self._trie.step(nodes, flat[cells])
            layer = np.full(len(flat), -1, np.int32)
            layer[cells] = self._trie.entries(nodes)
            layers.append(layer.reshape(symbols.shape))
            active = np.flatnonzero((nodes != ROOT) & (cells + n_words < len(flat)))
            cells = cells[active] + n_words
            nodes = nodes[active]
        return np.stack(layers, axis=1)


def _append_sentinel_weights(log_weights: np.ndarray) -> np.ndarray:
    """Append log weights for padding (0) and, at index -1, for a missing edge."""
    return np.append(log_weights, [0.0, _LOG_ZERO])


def _forward(edges: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Run the forward pass. Entry ``[n, word]`` is the log total weight of paths over the first ``n`` symbols."""
    width, depth, n_words = edges.shape
    if width > LONG_WORD_BYTES:
        return _forward_chunked(edges, weights)
    alpha = np.zeros((width + 1, n_words))
    for end in range(width):
        previous = alpha[end::-1][:depth]
        alpha[end + 1] = _log_sum_exp(previous + weights[edges[end, : len(previous)]])
    return alpha


def _forward_chunked(edges: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute :func:`_forward` in about ``3 sqrt(n)`` steps for ``n`` symbols.

    The recurrence is linear in its state: the latest forward values, newest first, up to the maximum piece length.
    Each chunk therefore acts as a small transition matrix. Composing the matrices gives each chunk's initial state.
    """
    width, depth, n_words = edges.shape
    chunk_size = math.isqrt(width)
    padded = np.pad(
        edges, [(0, -width % chunk_size), (0, 0), (0, 0)], constant_values=-1
    )
    steps = padded.reshape(-1, chunk_size, depth, n_words).transpose(1, 2, 0, 3)
    n_chunks = steps.shape[2]

    def advance_state(state: np.ndarray, step_edges: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [_log_sum_exp(state + weights[step_edges])[None], state[:-1]]
        )

    transitions = np.tile(
        np.where(np.eye(depth), 0.0, _LOG_ZERO)[..., None, None], (n_chunks, n_words)
    )
    states = transitions[0].copy()
    for step_edges in steps:
        transitions = advance_state(transitions, step_edges[:, None])
    for chunk in range(n_chunks - 1):
        states[:, chunk + 1] = _log_sum_exp(
            (transitions[:, :, chunk] + states[:, chunk]).swapaxes(0, 1)
        )
    alpha = np.empty((n_chunks, chunk_size, n_words))
    for position, step_edges in enumerate(steps):
        states = advance_state(states, step_edges)
        alpha[:, position] = states[0]
    return np.concatenate([np.zeros((1, n_words)), alpha.reshape(-1, n_words)[:width]])


def _backward(edges: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Run the backward pass. Entry ``[n, word]`` is the log total weight of paths after the first ``n`` symbols."""
    reversed_edges = np.full_like(edges, -1)
    for lookback in range(edges.shape[1]):
        reversed_edges[lookback:, lookback] = edges[lookback:, lookback][::-1]
    return _forward(reversed_edges, weights)[::-1]


def _log_sum_exp(terms: np.ndarray) -> np.ndarray:
    """Compute ``log(sum(exp(terms)))`` over the first axis. ``logaddexp`` is faster only for small inputs."""
    if terms.size < 256:
        return np.logaddexp.reduce(terms)
    max_term = terms.max(axis=0)
    return max_term + np.log(np.exp(np.maximum(terms - max_term, -60.0)).sum(axis=0))
