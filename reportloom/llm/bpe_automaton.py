"""A deterministic finite automaton (DFA) that accepts exactly the token sequences produced by byte-pair encoding.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). It
starts with one state that loops on every byte. Each merge ``left + right``, in order, then adds a gadget:

- wherever a ``left`` arc is followed by a ``right`` arc, an arc for the merged token bypasses both;
- all ``left`` arcs are redirected to a copy of their target state that has no ``right`` arc.

An arc's target depends only on its label, so a state is just the set of valid next tokens. Transition table columns
are ordered so that each token is followed by all tokens that later merges form by extending it on the right. Each
gadget therefore blocks one contiguous column range, and a state's row is a short, sorted list of range boundaries.
"""

from bisect import bisect
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from reportloom.llm.words import Texts

State = tuple[int, ...]
Merge = tuple[bytes, bytes]

# Sentinel id for "no token", e.g. at the start of a word. Arrays indexed by token id reserve their last entry for it.
_NONE = -1
# One vectorized step over all words costs about as much as this many scalar steps.
_MIN_VECTORIZED_WORDS = 100


class Automaton(NamedTuple):
    """The DFA transition table, plus a trie of token labels for finding arcs that match the input bytes.

    Indexed by token id: byte ``length``, table ``column``, the target state's ``row`` offset, and ``shorter``, the
    longest token that is a proper prefix. ``closed`` holds the blocked range boundaries of all rows, concatenated.
    A trie node is an index into ``branches``, which stores ``256 * parent + byte``; the root is -1.
    ``longest`` holds the longest token on the path to each node.
    """

    length: np.ndarray
    column: np.ndarray
    row: np.ndarray
    shorter: np.ndarray
    closed: np.ndarray
    branches: pd.Index
    longest: np.ndarray

    def encode(self, words: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words with a vectorized DFA traversal and return their token ids and offsets.

        The search tries the longest token first and backtracks at dead ends. Only one path leads to each position, so
        none is entered twice and the step count is linear in word length. The last few words finish in a scalar loop.
        """
        longest_matches = self._longest_fitting(words)
        # Tokens on the current paths, each stored at the position of its last byte.
        path_tokens = np.full(len(words.data), _NONE, np.int32)
        start, end = words.bounds[:-1], words.bounds[1:]
        pos, token = start, longest_matches[start]
        while len(pos) > _MIN_VECTORIZED_WORDS:
            prev_token = np.where(pos > start, path_tokens[pos - 1], _NONE)
            is_dead_end = token == _NONE
            has_arc = ~is_dead_end & self._has_arc(prev_token, token)
            next_pos = (
                pos
                + has_arc * self.length[token]
                - is_dead_end * self.length[prev_token]
            )
            path_tokens[pos[is_dead_end] - 1] = _NONE
            path_tokens[next_pos[has_arc] - 1] = token[has_arc]
            token = np.where(
                has_arc,
                longest_matches[next_pos],
                self.shorter[np.where(is_dead_end, prev_token, token)],
            )
            active = np.flatnonzero(next_pos < end)
            start = start[active]
            end = end[active]
            pos = next_pos[active]
            token = token[active]
        for search_state in zip(
            start.tolist(), end.tolist(), pos.tolist(), token.tolist()
        ):
            self._finish(
                *search_state, memoryview(longest_matches), memoryview(path_tokens)
            )
        last_byte_positions = np.flatnonzero(path_tokens != _NONE)
        return path_tokens[last_byte_positions], last_byte_positions.searchsorted(
            words.bounds
        )

    def _finish(
        self,
        start: int,
        end: int,
        pos: int,
        token: int,
        longest_matches: memoryview,
        path_tokens: memoryview,
    ) -> None:
        """Finish encoding one word with a scalar version of the search in :meth:`encode`."""
        length, column, row, shorter, closed = map(memoryview, self[:5])
        while pos < end:
            prev_token = path_tokens[pos - 1] if pos > start else _NONE
            if token == _NONE:
                path_tokens[pos - 1] = _NONE
                pos = pos - length[prev_token]
                token = shorter[prev_token]
            elif bisect(closed, row[prev_token] + column[token]) % 2:
                token = shorter[token]
            else:
                pos += length[token]
                path_tokens[pos - 1], token = token, longest_matches[pos]

    def _has_arc(self, prev_token: np.ndarray, token: np.ndarray) -> np.ndarray:
        inverse_indices, unique_cells = pd.factorize(
            self.row[prev_token] + self.column[token]
        )
        return (self.closed.searchsorted(unique_cells, "right") % 2 == 0)[
            inverse_indices
        ]

    def _longest_fitting(self, words: Texts) -> np.ndarray:
        """Return the longest matching token at each byte position, without crossing a word boundary."""
        is_word_boundary = np.zeros(len(words.data) + 1, bool)
        is_word_boundary[words.bounds] = True
        deepest_nodes = np.zeros(len(is_word_boundary), np.int64)
        starts = np.arange(len(words.data))
        nodes = np.int64(-1)
        depth = 0
        while len(starts):
            nodes = self.branches.get_indexer(256 * nodes + words.data[starts + depth])
            matched = np.flatnonzero(nodes >= 0)
            starts = starts[matched]
            nodes = nodes[matched]
            depth = depth + 1
            deepest_nodes[starts] = nodes
            active = np.flatnonzero(~is_word_boundary[starts + depth])
            starts, nodes = starts[active], nodes[active]
        return self.longest[deepest_nodes]


def compile_merges(
    vocab: Mapping[bytes, int],
    merges: Sequence[Merge],
    added_tokens: Sequence[bytes] = (),
) -> Automaton:
    """The automaton of ``merges``, most urgent first. Each must join earlier tokens into a new one.

    ``whole_words`` are further tokens, which the splitting of texts must leave as words of their own.
    """
    columns, targets = _apply_gadgets(merges)
    targets |= dict.fromkeys(added_tokens, ())
    row_offsets = {
        state: index * len(columns)
        for index, state in enumerate(dict.fromkeys([(), *targets.values()]))
    }
    blocked_bounds = np.concatenate(
        [np.array(state, np.int64) + offset for state, offset in row_offsets.items()]
    )

    token_table = np.zeros((max(vocab.values()) + 2, 4), np.int64)
    nodes = {b"": -1}
    branches = []
    longest_match = {b"": _NONE}
    for label in sorted(targets, key=len):
        for prefix in (label[:size] for size in range(1, len(label) + 1)):
            if prefix not in nodes:
                nodes[prefix], longest_match[prefix] = (
                    len(branches),
                    longest_match[prefix[:-1]],
                )
                branches.append(256 * nodes[prefix[:-1]] + prefix[-1])
        token_table[vocab[label]] = (
            len(label),
            columns.get(label, 0),
            row_offsets[targets[label]],
            longest_match[label],
        )
        longest_match[label] = vocab[label]
    return Automaton(
        *token_table.T.copy(),
        blocked_bounds,
        pd.Index(branches),
        np.array(list(longest_match.values())[1:]),
    )


def _apply_gadgets(
    merges: Sequence[Merge],
) -> tuple[dict[bytes, int], dict[bytes, State]]:
    """Return the column index of every token and the target state of every reachable token."""
    descendant_counts: Counter[bytes] = Counter()
    for left, right in reversed(merges):
        descendant_counts[left] += 1 + descendant_counts[left + right]

    columns: dict[bytes, range] = {}
    next_column = 0
    for byte in (bytes([value]) for value in range(256)):
        columns[byte] = range(
            next_column, next_column := next_column + 1 + descendant_counts[byte]
        )
    targets: dict[bytes, State] = dict.fromkeys(columns, ())

    for left, right in merges:
        merged = left + right
        if left not in columns or right not in columns or merged in columns:
            raise ValueError(
                f"the merge of {left!r} and {right!r} does not join earlier tokens into a new one"
            )
        blocked = columns[right]
        # Allocate the new token's columns from the range of ``left``, so it has an arc in every state where ``left`` does.
        split = len(columns[left]) - 1 - descendant_counts[merged]
        columns[left], columns[merged] = columns[left][:split], columns[left][split:]
        if left in targets and right in targets:
            left_target = targets[left]
            insert_pos = bisect(left_target, blocked.start)
            if insert_pos % 2 == 0:
                targets[merged] = targets[right]
                targets[left] = (
                    *left_target[:insert_pos],
                    blocked.start,
                    blocked.stop,
                    *left_target[insert_pos:],
                )
    return {
        label: column_range.start for label, column_range in columns.items()
    }, targets
