"""Vectorized byte-pair encoding (BPE): tokenize greedily, verify, and fall back to exact merging on failure.

A token sequence is a word's BPE encoding if and only if every token encodes to itself and every adjacent
pair encodes to that pair (Berglund and van der Merwe, 2023), so any candidate can be verified pair by pair.
Words and encodings are Arrow lists of token ids; a word starts as one id per byte.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa

from calibrant.llm.batches import (
    list_array,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from calibrant.llm.trie import ROOT, Trie

NO_MERGE_RANK = np.iinfo(np.int32).max
# The longest word in a batch sets the number of vectorized steps, so words above this length are handled separately.
LOCKSTEP_SYMBOLS = 64


class MergeTable:
    """BPE merge rules in rank order, as rows of ``(left, right, merged)`` token ids."""

    def __init__(self, rules: np.ndarray, n_tokens: int):
        self._n_tokens = n_tokens
        self._left, self._right, self._merged = rules.astype(np.int32).T.copy()
        self._pairs = pd.Index(self._left.astype(np.int64) * n_tokens + self._right)
        self._made_at = np.full(n_tokens, -1)
        self._made_at[self._merged] = np.arange(len(rules))
        max_part_ranks = np.maximum(
            self._made_at[self._left], self._made_at[self._right]
        )
        if len(np.unique(self._merged)) < len(rules) or np.any(
            max_part_ranks >= np.arange(len(rules))
        ):
            raise ValueError(
                "Every token must come from one merge, which follows the merges of its parts."
            )

        token_symbols = {
            token: [token] for token in np.flatnonzero(self._made_at < 0).tolist()
        }
        for left, right, merged in rules.tolist():
            token_symbols[merged] = token_symbols[left] + token_symbols[right]
        encodings = self.merge_exactly(
            pa.array(token_symbols.values(), pa.list_(pa.int32()))
        ).to_pylist()
        reachable = {
            token: token_symbols[token]
            for token, ids in zip(token_symbols, encodings)
            if ids == [token]
        }
        self._trie = Trie(reachable, n_tokens)

    def encode(self, words: pa.ListArray) -> pa.ListArray:
        """Return the exact BPE encoding of each word."""
        candidates = self.propose(words)
        is_invalid = ~self.verify(candidates)
        return _replace_lists(
            candidates, is_invalid, self.merge_exactly(words.filter(is_invalid))
        )

    def propose(self, words: pa.ListArray) -> pa.ListArray:
        """Build candidate encodings by greedy left-to-right longest match. Long words are split into chunks."""
        symbols, offsets = flatten_lists(words)
        starts = np.flatnonzero(
            (np.arange(len(symbols)) - offsets[offsets_to_segment_ids(offsets)])
            % LOCKSTEP_SYMBOLS
            == 0
        )
        ends = np.append(starts, len(symbols))[1:]
        token_at = np.full(len(symbols), -1, np.int32)
        while len(starts):
            token_at[starts], starts = self._longest_matches(symbols, starts, ends)
            starts, ends = starts[starts < ends], ends[starts < ends]
        return list_array(
            token_at[token_at >= 0], lengths_to_offsets(token_at >= 0)[offsets]
        )

    def verify(self, candidates: pa.ListArray) -> np.ndarray:
        """Return a mask of the candidates in which all adjacent tokens are compatible.

        The merges that produced two adjacent tokens are undone in reverse rank order. The tokens are incompatible
        if, at any step, the parts at their boundary match a merge rule that would have been applied earlier.
        """
        tokens, offsets = flatten_lists(candidates)
        word_ids = offsets_to_segment_ids(offsets)
        pair_idx = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        word_ids = word_ids[pair_idx]
        left = tokens[pair_idx]
        right = tokens[pair_idx + 1]
        rank_limit = NO_MERGE_RANK
        is_valid = np.ones(len(candidates), bool)
        while len(word_ids):
            is_valid[word_ids[self._ranks(left, right) < rank_limit]] = False
            last_rank = np.maximum(self._made_at[left], self._made_at[right])
            pending = is_valid[word_ids] & (last_rank >= 0)
            word_ids = word_ids[pending]
            left = left[pending]
            right = right[pending]
            last_rank = last_rank[pending]
            # Equal ranks merge leftmost first, so a boundary merge also wins a tie with the right token's merge.
            on_right = self._made_at[right] == last_rank
            left = np.where(on_right, left, self._right[last_rank])
            right = np.where(on_right, self._left[last_rank], right)
            rank_limit = last_rank + on_right
        return is_valid

    def merge_exactly(self, words: pa.ListArray) -> pa.ListArray:
        """Repeatedly apply each word's lowest-rank merge, leftmost on ties, until no rule matches."""
        is_long = np.diff(flatten_lists(words)[1]) > LOCKSTEP_SYMBOLS
        merged = _replace_lists(
            words, ~is_long, self._merge_in_lockstep(words.filter(~is_long))
        )
        if not is_long.any():
            return merged
        pair_ranks = {
            pair: rank
            for rank, pair in enumerate(zip(self._left.tolist(), self._right.tolist()))
        }
        long_encodings = [
            self._merge_by_heap(word.as_py(), pair_ranks)
            for word in words.filter(is_long)
        ]
        return _replace_lists(merged, is_long, pa.array(long_encodings, words.type))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left.astype(np.int64) * self._n_tokens + right)
        return np.where(ranks < 0, NO_MERGE_RANK, ranks)

    def _longest_matches(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        tokens, match_ends = symbols[starts], starts + 1
        query_ids = np.arange(len(starts))
        cursor = starts
        node = np.full(len(starts), ROOT)
        while len(query_ids):
            node = self._trie.step(node, symbols[cursor])
            cursor = cursor + 1
            entry = self._trie.entries(node)
            matched = np.flatnonzero(entry >= 0)
            tokens[query_ids[matched]], match_ends[query_ids[matched]] = (
                entry[matched],
                cursor[matched],
            )
            active = np.flatnonzero((node != ROOT) & (cursor < ends[query_ids]))
            query_ids = query_ids[active]
            cursor = cursor[active]
            node = node[active]
        return tokens, match_ends

    def _merge_in_lockstep(self, words: pa.ListArray) -> pa.ListArray:
        """Merge equal-length words as one matrix. Each merge shortens a word by one, moving it to the next matrix."""
        symbols, offsets = flatten_lists(words)
        lengths = np.diff(offsets)
        token_at = np.full(len(symbols), -1, np.int32)
        max_len = lengths.max(initial=1)
        starts, tokens, ranks = (
            np.empty(0, int),
            np.empty((0, max_len), np.int32),
            np.empty((0, max_len), np.int32),
        )
        for width in range(max_len, 0, -1):
            new_starts = offsets[:-1][lengths == width]
            new_tokens = symbols[new_starts[:, None] + np.arange(width)]
            new_ranks = self._ranks(
                new_tokens.ravel(), np.roll(new_tokens, -1).ravel()
            ).reshape(-1, width)
            starts, tokens = np.concatenate([starts, new_starts]), np.concatenate(
                [tokens, new_tokens]
            )
            ranks = np.concatenate([ranks, new_ranks], dtype=np.int32)
            ranks[:, -1] = NO_MERGE_RANK

            merge_pos = ranks.argmin(axis=1)
            done = ranks[np.arange(len(merge_pos)), merge_pos] == NO_MERGE_RANK
            token_at[starts[done, None] + np.arange(width)] = tokens[done]
            keep_mask = ~done[:, None] & (np.arange(width) != merge_pos[:, None] + 1)
            starts, merge_pos = starts[~done], merge_pos[~done]
            tokens, ranks = (
                matrix[keep_mask].reshape(len(merge_pos), width - 1)
                for matrix in (tokens, ranks)
            )

            row = np.arange(len(merge_pos))
            tokens[row, merge_pos] = self._merged[ranks[row, merge_pos]]
            for pos in (merge_pos - 1, merge_pos):
                ranks[row, pos] = self._ranks(
                    tokens[row, pos], tokens[row, np.minimum(pos + 1, width - 2)]
                )
        return list_array(
            token_at[token_at >= 0], lengths_to_offsets(token_at >= 0)[offsets]
        )

    def _merge_by_heap(
        self, word: list[int], pair_ranks: dict[tuple[int, int], int]
    ) -> list[int]:
        tokens = [None, *word, None]
        prev_pos = list(range(-1, len(tokens) - 1))
        next_pos = list(range(1, len(tokens) + 1))
        heap = [
            (pair_ranks[pair], pos)
            for pos, pair in enumerate(zip(tokens, tokens[1:]))
            if pair in pair_ranks
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if pair_ranks.get((tokens[pos], tokens[right])) != rank:
                continue
            tokens[pos], tokens[right] = int(self._merged[rank]), None
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if (pair := (tokens[left], tokens[next_pos[left]])) in pair_ranks:
                    heapq.heappush(heap, (pair_ranks[pair], left))
        return [token for token in tokens if token is not None]


def _replace_lists(
    lists: pa.ListArray, mask: np.ndarray, replacements: pa.ListArray
) -> pa.ListArray:
    indices = np.where(mask, len(lists) + np.cumsum(mask) - 1, np.arange(len(lists)))
    return pa.concat_arrays([lists, replacements]).take(indices)
