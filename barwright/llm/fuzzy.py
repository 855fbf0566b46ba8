"""Vectorized fuzzy matching of words against a lexicon within an edit distance.

The matcher is the intersection of a trie of the lexicon with the Levenshtein automata of its terms.
Each DFA state is the set of trie nodes reachable from the input so far, with the minimum edit count
for each. States are built lazily, and all words advance through the DFA in lockstep.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Sequence

import numpy as np

SEPARATOR, OTHER_LETTER = 0, 1
NO_TERM = -1

# Characters used to mask a letter inside a word, as in "id*ot".
_MASK_CODE_POINTS = np.array([ord(char) for char in "*!@$"])
_DEAD, _START, _UNKNOWN = 0, 1, -1

# (trie node, edit count, symbol required next to complete a transposition or 0)
_Position = tuple[int, int, int]


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for a term. Short terms get less to curb false positives."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class FuzzyTermMatcher:
    """Finds the closest term for each word. Transposing two adjacent letters counts as one edit.

    Terms must be lowercase, and matching is case-insensitive. Ties go to the earlier term.
    """

    def __init__(self, terms: Sequence[str]) -> None:
        alphabet = {
            letter: i for i, letter in enumerate(sorted(set("".join(terms))), 2)
        }
        all_characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
        self._symbols = np.strings.isalnum(all_characters).astype(np.uint16)
        for letter, symbol in alphabet.items():
            case_variants = [
                char for char in (letter, letter.upper()) if len(char) == 1
            ]
            self._symbols[
                [ord(char) for char in case_variants if char.lower() == letter]
            ] = symbol

        self._children: list[dict[int, int]] = [{}]
        self._budget = [max(map(allowed_edits, terms), default=0)]
        self._ends: dict[int, tuple[int, int]] = {}
        for index, term in enumerate(terms):
            self._insert(
                [alphabet[letter] for letter in term], index, allowed_edits(term)
            )

        self._numbers: dict[frozenset[_Position], int] = {}
        self._states: list[frozenset[_Position]] = []
        self._moves = np.full((64, len(alphabet) + 2), _UNKNOWN, np.int32)
        self._accepted = np.zeros((64, 2), np.int32)
        self._state([])
        self._state([(0, 0, 0)])

    def scan(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end, term index and edit distance of every alphanumeric run."""
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
        symbols = self._symbols[code_points]
        mask_indices = np.flatnonzero(
            np.isin(code_points, _MASK_CODE_POINTS, kind="sort")
        )
        in_word = (symbols[mask_indices - 1] != SEPARATOR) & (
            symbols[mask_indices + 1] != SEPARATOR
        )
        symbols[mask_indices[in_word]] = OTHER_LETTER
        boundaries = np.flatnonzero(np.diff(symbols != SEPARATOR))
        starts, ends = boundaries[0::2], boundaries[1::2]
        final_states = self._run(symbols[1:], starts)
        edits, terms = self._accepted[final_states].T
        return starts, ends, terms, edits

    def _run(self, symbols: np.ndarray, cursors: np.ndarray) -> np.ndarray:
        final_states = np.full(len(cursors), _DEAD)
        word_indices = np.arange(len(cursors))
        states = np.full(len(cursors), _START)
        while len(word_indices):
            states = self._step(states, symbols[cursors])
            cursors = cursors + 1
            at_word_end = symbols[cursors] == SEPARATOR
            final_states[word_indices[at_word_end]] = states[at_word_end]
            active = np.flatnonzero(~at_word_end & (states != _DEAD))
            word_indices = word_indices[active]
            states = states[active]
            cursors = cursors[active]
        return final_states

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        flat_indices = states.astype(np.int64) * self._moves.shape[1] + symbols
        for index in np.unique(
            flat_indices[self._moves.take(flat_indices) == _UNKNOWN]
        ).tolist():
            state, symbol = divmod(index, self._moves.shape[1])
            next_state = self._state(self._read(self._states[state], symbol))
            self._moves[state, symbol] = next_state
        return self._moves.take(flat_indices)

    def _read(self, positions: Iterable[_Position], symbol: int) -> Iterable[_Position]:
        for node, edits, swap_symbol in positions:
            if swap_symbol:
                if swap_symbol == symbol:
                    yield node, edits, 0
                continue
            children = self._children[node]
            if symbol in children:
                yield children[symbol], edits, 0
            if edits < self._budget[node]:
                yield node, edits + 1, 0
                for child_symbol, child in children.items():
                    yield child, edits + 1, 0
                    if symbol in self._children[child]:
                        yield self._children[child][symbol], edits + 1, child_symbol

    def _state(self, positions: Iterable[_Position]) -> int:
        """Return the state id for the closure of ``positions`` under deletions, adding it if new."""
        min_edits: dict[tuple[int, int], int] = {}
        stack = list(positions)
        while stack:
            node, edits, swap_symbol = stack.pop()
            if edits < min_edits.get((node, swap_symbol), self._budget[node] + 1):
                min_edits[node, swap_symbol] = edits
                if not swap_symbol and edits < self._budget[node]:
                    stack += [
                        (child, edits + 1, 0) for child in self._children[node].values()
                    ]
        state = frozenset(
            (node, edits, swap_symbol)
            for (node, swap_symbol), edits in min_edits.items()
        )
        if state not in self._numbers:
            self._add(state)
        return self._numbers[state]

    def _add(self, state: frozenset[_Position]) -> None:
        state_id = self._numbers[state] = len(self._states)
        self._states.append(state)
        if state_id == len(self._moves):
            self._moves = np.vstack([self._moves, np.full_like(self._moves, _UNKNOWN)])
            self._accepted = np.vstack([self._accepted, self._accepted])
        matches = [
            (edits, self._ends[node][0])
            for node, edits, swap_symbol in state
            if not swap_symbol and node in self._ends and edits <= self._ends[node][1]
        ]
        self._accepted[state_id] = min(matches, default=(0, NO_TERM))

    def _insert(self, symbols: list[int], term_index: int, max_edits: int) -> None:
        node = 0
        for symbol in symbols:
            node = self._children[node].setdefault(symbol, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._budget.append(0)
            self._budget[node] = max(self._budget[node], max_edits)
        self._ends.setdefault(node, (term_index, max_edits))
