"""An Aho-Corasick automaton over word ids, stored in three flat arrays at 16 bytes per node.

Nodes are numbered in breadth-first order, so the sorted edge list serves as both the transition table and the node
list. Long inputs are split into parallel lanes, and each vectorized NumPy step advances every lane by one word.
"""

from typing import NamedTuple

import numpy as np

LANE_WORDS = 128
# Sentinel for a word that appears in no pattern. Also used as the separator between texts.
NO_WORD = -1


class Automaton(NamedTuple):
    """Array-backed automaton. Node 0 is the root, and ``edges[n]`` encodes the edge into *n* as ``parent * words + word``.

    ``fallbacks`` holds each node's failure link (its longest proper suffix), and ``matches`` its longest suffix that
    is a pattern, or 0. ``levels`` holds the first node at each depth. Every word has a depth-1 node, ``word + 1``.
    """

    edges: np.ndarray
    fallbacks: np.ndarray
    matches: np.ndarray
    levels: np.ndarray
    words: int

    @classmethod
    def build(
        cls, text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple["Automaton", np.ndarray]:
        """Return the automaton for the patterns ``text[start : start + length]`` and each pattern's terminal node."""
        vocab_size = int(text.max(initial=0)) + 1
        nodes = text[starts].astype(np.int64) + 1
        edges = [np.arange(-1, vocab_size)]
        levels = [0, 1, vocab_size + 1]
        for depth in range(1, lengths.max(initial=0)):
            active = np.flatnonzero(lengths > depth)
            level, edge_indices = np.unique(
                nodes[active] * vocab_size + text[starts[active] + depth],
                return_inverse=True,
            )
            nodes[active] = levels[-1] + edge_indices
            edges.append(level)
            levels.append(levels[-1] + len(level))
        edges = np.concatenate(edges)

        automaton = cls(
            edges,
            np.zeros(len(edges), np.int32),
            np.zeros(len(edges), np.int32),
            np.array(levels),
            vocab_size,
        )
        automaton.matches[nodes] = nodes
        for level in map(slice, levels[2:], levels[3:]):
            parents, last_words = np.divmod(edges[level], vocab_size)
            automaton.fallbacks[level] = automaton.advance(
                automaton.fallbacks[parents], last_words
            )
            automaton.matches[level] = np.maximum(
                automaton.matches[level], automaton.matches[automaton.fallbacks[level]]
            )
        return automaton, nodes

    def advance(self, nodes: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the next node for each (node, word) pair, following failure links as needed."""
        next_nodes = words + 1
        pending = np.flatnonzero((nodes > 0) & (words != NO_WORD))
        nodes = nodes[pending]
        while len(pending):
            edge_keys = nodes.astype(np.int64) * self.words + words[pending]
            children = np.searchsorted(self.edges[:-1], edge_keys)
            has_edge = self.edges[children] == edge_keys
            next_nodes[pending[has_edge]] = children[has_edge]
            nodes = self.fallbacks[nodes]
            still_pending = ~has_edge & (nodes > 0)
            pending = pending[still_pending]
            nodes = nodes[still_pending]
        return next_nodes

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and terminal node of every occurrence of every pattern."""
        # No node is deeper than the longest pattern, so this overlap is enough to put each lane in the correct state.
        overlap = len(self.levels) - 3
        padded = np.pad(
            text,
            (overlap, LANE_WORDS - len(text) % LANE_WORDS),
            constant_values=NO_WORD,
        )
        lanes = np.lib.stride_tricks.sliding_window_view(padded, overlap + LANE_WORDS)[
            ::LANE_WORDS
        ]
        states = [np.zeros(len(lanes), text.dtype)]
        for words in np.ascontiguousarray(lanes.T):
            states.append(self.advance(states[-1], words))

        nodes = self.matches[np.stack(states[-LANE_WORDS:], axis=1).ravel()]
        occurrences = [np.stack([np.flatnonzero(nodes) + 1, nodes[nodes > 0]])]
        while occurrences[-1].size:
            suffix_matches = self.matches[self.fallbacks[occurrences[-1][1]]]
            occurrences.append(
                np.stack([occurrences[-1][0], suffix_matches])[:, suffix_matches > 0]
            )
        ends, nodes = np.hstack(occurrences)
        return ends - np.searchsorted(self.levels, nodes, "right") + 1, ends, nodes
