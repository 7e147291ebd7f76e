"""A trie (prefix tree) with vectorised traversal."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

ROOT = 0


class Trie:
    """Maps sequences of symbols from ``range(n_symbols)`` to integer entry ids."""

    def __init__(self, sequences: Mapping[int, Sequence[int]], n_symbols: int):
        children: dict[int, int] = {}
        terminal_nodes = []
        for sequence in sequences.values():
            node = ROOT
            for symbol in sequence:
                node = children.setdefault(node * n_symbols + symbol, len(children) + 1)
            terminal_nodes.append(node)
        self._n_symbols = n_symbols
        self._edges = pd.Index(list(children), dtype=np.int64)
        self._entries = np.full(len(children) + 1, -1, np.int32)
        self._entries[terminal_nodes] = list(sequences)

    def step(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each node's child for the corresponding symbol, or ``ROOT`` if there is none."""
        return self._edges.get_indexer(nodes * self._n_symbols + symbols) + 1

    def entries(self, nodes: np.ndarray) -> np.ndarray:
        """Return the id of the entry ending at each node, or -1 for non-terminal nodes."""
        return self._entries[nodes]
