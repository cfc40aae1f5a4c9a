"""A deterministic finite automaton (DFA) that accepts exactly the token sequences byte-pair encoding produces.

Based on Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA" (2024). Construction
starts from one state with a self-loop for each byte. Each merge of ``left`` and ``right``, in order, adds
a gadget: every transition on ``left`` gains a sibling on the merged token that leads to the target of
``right``, and ``left`` is redirected to a copy of its old target without the transition on ``right``.

A token's target does not depend on the source state, so the table only stores each state's missing
transitions. Tokens are numbered so that each gadget removes one contiguous range.
"""

from __future__ import annotations

from array import array
from bisect import bisect_right
from collections.abc import Sequence

import numpy as np

_START, _NO_TOKEN = 0, -1


class TokenAutomaton:
    def __init__(
        self,
        byte_ids: Sequence[int],
        final_byte_ids: Sequence[int],
        merges: Sequence[tuple[int, int, int]],
    ):
        """Compile ``merges``, given as ``(left, right, merged)`` token ids with the highest priority first.

        ``byte_ids`` holds each byte's token id within a word, and ``final_byte_ids`` its id at the end of a word.
        """
        self._final_shift = 0 if list(byte_ids) == list(final_byte_ids) else 256
        labels = {token: chr(byte) for byte, token in enumerate(byte_ids)}
        labels |= {
            token: chr(byte + self._final_shift)
            for byte, token in enumerate(final_byte_ids)
        }
        vocab_size = 1 + max([*labels, *(merged for _, _, merged in merges)])

        target = [_START] * vocab_size
        children = {token: [] for token in labels}
        parent_states = [_START]
        removals = []
        for left, right, merged in merges:
            if merged in children or left not in children or right not in children:
                raise ValueError(
                    f"Token {merged} is made by two merges, or before one of its parts."
                )
            parent_states.append(target[left])
            removals.append((right, children[right][-1] if children[right] else None))
            target[merged], target[left] = target[right], len(parent_states) - 1
            children[left].append(merged)
            children[merged] = []

        # Removing a token also excludes those later built on it; those built earlier keep their transitions.
        self._place, subtree_ends = _number_tokens_depth_first(
            list(labels), children, vocab_size
        )
        removed_ranges = [
            (
                self._place[token],
                subtree_ends[token] if last_child is None else self._place[last_child],
            )
            for token, last_child in removals
        ]
        gadgets = np.array(parent_states), *np.array([(0, 0), *removed_ranges]).T
        self._target = array("i", target)
        self._rows, self._gaps = _transition_table(
            np.unique(target), *gadgets, vocab_size
        )

        for (left, right, merged), is_effective in zip(
            merges, _effective_gadget_mask(*gadgets)[1:]
        ):
            if is_effective and left in labels and right in labels:
                labels[merged] = labels[left] + labels[right]
        self._index_labels(labels, vocab_size)

    def encode(self, word: bytes) -> list[int]:
        """Return the token ids along the unique path that matches ``word``.

        Uses greedy longest match with backtracking. Each prefix has only one path, so backtracking never
        reaches a position twice and the running time is linear in the word length.
        """
        longest = self._longest
        shorter = self._shorter
        length = self._length
        target = self._target
        row_offsets = self._rows
        gaps = self._gaps
        dfs_index = self._place
        symbols = (
            word[:-1].decode("latin-1") + chr(word[-1] + self._final_shift)
            if word
            else ""
        )
        path = []
        pos = 0
        state = _START
        end = len(symbols)
        while pos < end:
            stop = pos + 2
            while stop <= end and symbols[pos:stop] in longest:
                stop += 1
            token = longest[symbols[pos : stop - 1]]
            while (
                token == _NO_TOKEN
                or bisect_right(
                    gaps, dfs_index[token], row_offsets[state], row_offsets[state + 1]
                )
                & 1
            ):
                if token == _NO_TOKEN:
                    token = path.pop()
                    pos = pos - length[token]
                    state = target[path[-1]] if path else _START
                token = shorter[token]
            path.append(token)
            pos, state = pos + length[token], target[token]
        return path

    def _index_labels(self, labels: dict[int, str], vocab_size: int) -> None:
        """Map each label prefix to its longest matching token, and each token to its next shorter match."""
        self._longest = {"": _NO_TOKEN}
        self._shorter, self._length = array("i", [_NO_TOKEN] * vocab_size), array(
            "i", [0] * vocab_size
        )
        for token, label in sorted(labels.items(), key=lambda item: len(item[1])):
            for stop in range(1, len(label)):
                self._longest.setdefault(label[:stop], self._longest[label[: stop - 1]])
            self._longest[label] = token
            self._shorter[token], self._length[token] = self._longest[label[:-1]], len(
                label
            )


def _number_tokens_depth_first(
    roots: list[int], children: dict[int, list[int]], vocab_size: int
) -> tuple[array, array]:
    """Return each token's depth-first index and exclusive subtree end, visiting the newest child first."""
    dfs_index = array("i", [0] * vocab_size)
    subtree_ends = array("i", [0] * vocab_size)
    preorder, stack = [], roots[:]
    while stack:
        token = stack.pop()
        dfs_index[token] = len(preorder)
        preorder.append(token)
        stack += children[token]
    for token in reversed(preorder):
        subtree_ends[token] = (
            subtree_ends[children[token][0]]
            if children[token]
            else dfs_index[token] + 1
        )
    return dfs_index, subtree_ends


def _transition_table(
    states: np.ndarray,
    parent_states: np.ndarray,
    range_starts: np.ndarray,
    range_stops: np.ndarray,
    vocab_size: int,
) -> tuple[array, array]:
    """Return each state's row offset and, per row, the sorted boundaries of its missing transition ranges."""
    gaps = [np.empty((0, 2), np.int64)]
    row_base = states * (vocab_size + 1)
    gadget = states
    while (is_active := gadget != _START).any():
        row_base = row_base[is_active]
        gadget = gadget[is_active]
        gaps.append(
            np.column_stack(
                [row_base + range_starts[gadget], row_base + range_stops[gadget]]
            )
        )
        gadget = parent_states[gadget]
    starts, stops = np.sort(np.concatenate(gaps), axis=0).T
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > stops[:-1]
    boundaries = np.column_stack(
        [starts[is_boundary[:-1]], stops[is_boundary[1:]]]
    ).ravel()
    row_offsets = np.searchsorted(
        boundaries, np.arange(len(parent_states) + 1) * (vocab_size + 1)
    )
    return array("i", row_offsets.astype(np.intc).tobytes()), array(
        "i", (boundaries % (vocab_size + 1)).astype(np.intc).tobytes()
    )


def _effective_gadget_mask(
    parent_states: np.ndarray, range_starts: np.ndarray, range_stops: np.ndarray
) -> np.ndarray:
    """Return a mask of the gadgets that remove an existing transition. The other gadgets' merges never apply."""
    is_effective = np.ones(len(parent_states), bool)
    gadget = np.arange(len(parent_states))
    ancestor = parent_states
    while (is_active := ancestor != _START).any():
        gadget = gadget[is_active]
        ancestor = ancestor[is_active]
        is_effective[
            gadget[
                (range_starts[ancestor] <= range_starts[gadget])
                & (range_starts[gadget] < range_stops[ancestor])
            ]
        ] = False
        ancestor = parent_states[ancestor]
    return is_effective
