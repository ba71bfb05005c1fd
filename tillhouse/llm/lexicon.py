"""Fuzzy-match words against a lexicon by intersecting Levenshtein automata with its trie."""

from __future__ import annotations

import bisect
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.ragged import RaggedArray

# An automaton's states are stored in a 32-bit mask, with one bit per prefix length of the word.
MAX_TERM_LENGTH = 29
_STATES = 32
# Minimum term lengths that allow one and two edits, respectively. Stems allow at most one.
_LENGTHS_PER_EDIT = (5, 9)
EDIT_DISCOUNT = 0.6
_TABLE_CELLS = 1_000_000


class Term(NamedTuple):
    """A lowercase word and its match weight. A stem matches longer words that start with it."""

    text: str
    weight: float = 1.0
    is_stem: bool = False

    def allowed_edits(self) -> int:
        """Return the maximum edit distance (insertions, deletions and substitutions) allowed for a match."""
        edits = sum(len(self.text) >= length for length in _LENGTHS_PER_EDIT)
        return min(edits, 1) if self.is_stem else edits


class Matches(NamedTuple):
    """The best match per word: term index (-1 if unmatched), edit distance and discounted weight (0 if unmatched)."""

    terms: np.ndarray
    edits: np.ndarray
    weights: np.ndarray


class _TrieNode:
    """A trie node, holding the terms that end here and the maximum edits allowed by any term in its subtree."""

    def __init__(self):
        self.children: dict[int, _TrieNode] = {}
        self.terms: list[int] = []
        self.edits = 0


class Lexicon:
    """A trie of ``terms``. ``ordinary_words`` is an allowlist of real words that resemble a term but never match.

    Prefixes of allowlisted words are not treated as misspelled stems either.
    """

    def __init__(self, terms: Iterable[Term], ordinary_words: Iterable[str] = ()):
        self.terms = sorted(term._replace(text=term.text.lower()) for term in terms)
        self.ordinary_words = sorted(
            set(ordinary_words) - {term.text for term in self.terms if not term.is_stem}
        )
        if not all(0 < len(term.text) <= MAX_TERM_LENGTH for term in self.terms):
            raise ValueError(f"a term must have 1 to {MAX_TERM_LENGTH} characters")
        self._letters = sorted(
            {ord(letter) for term in self.terms for letter in term.text}
        )
        symbols = {
            chr(code_point): symbol
            for symbol, code_point in enumerate(self._letters, 1)
        }
        self._root = _TrieNode()
        for term_index, term in enumerate(self.terms):
            node = self._root
            for letter in term.text:
                node = node.children.setdefault(symbols[letter], _TrieNode())
                node.edits = max(node.edits, term.allowed_edits())
            node.terms.append(term_index)

    def match(self, words: pa.Array) -> Matches:
        """Match each lowercase word to the term with the highest discounted weight. Ties go to the first found."""
        best = Matches(
            np.full(len(words), -1), np.zeros(len(words), int), np.zeros(len(words))
        )
        is_allowlisted = pc.is_in(
            words, pa.array(self.ordinary_words, words.type)
        ).to_numpy(zero_copy_only=False)
        batch_size = _TABLE_CELLS // (len(self._letters) + 1)
        for start in range(0, len(words), batch_size):
            for term_index, edits, word_indices, end_masks in self._intersect(
                RaggedArray.code_points(words[start : start + batch_size])
            ):
                weight = self.terms[term_index].weight * EDIT_DISCOUNT**edits
                word_indices = word_indices + start
                is_better = (best.weights[word_indices] < weight) & ~is_allowlisted[
                    word_indices
                ]
                word_indices = word_indices[is_better]
                if edits and self.terms[term_index].is_stem and len(word_indices):
                    has_allowlisted_prefix = map(
                        self._starts_ordinarily,
                        words.take(word_indices).to_pylist(),
                        end_masks[is_better].tolist(),
                    )
                    word_indices = word_indices[
                        ~np.fromiter(has_allowlisted_prefix, bool)
                    ]
                (
                    best.terms[word_indices],
                    best.edits[word_indices],
                    best.weights[word_indices],
                ) = (term_index, edits, weight)
        return best

    def _starts_ordinarily(self, word: str, end_mask: int) -> bool:
        """Return whether an allowlisted word starts with the shortest prefix of ``word`` marked in ``end_mask``."""
        prefix = word[: (end_mask & -end_mask).bit_length() - 1]
        index = bisect.bisect_left(self.ordinary_words, prefix)
        return index < len(self.ordinary_words) and self.ordinary_words[
            index
        ].startswith(prefix)

    def _intersect(
        self, words: RaggedArray
    ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Traverse the trie once for all words, yielding (term index, edits, matched word indices, accepting states).

        The automata use bit-parallel simulation (Wu and Manber, 1992): bit ``i`` of ``states[e]`` is set if the
        word's first ``i`` letters are within ``e`` edits of the node's prefix. A word is pruned from a branch once
        it has no active states.
        """
        position_masks = self._letter_places(words)
        final_states = np.where(
            words.lengths < _STATES, 1 << (words.lengths % _STATES), 0
        ).astype(np.uint32)
        initial_states = [
            np.full(len(words), 2 ** (edits + 1) - 1, np.uint32)
            for edits in range(len(_LENGTHS_PER_EDIT) + 1)
        ]
        stack = [(self._root, np.arange(len(words)), initial_states)]
        while stack:
            node, active_indices, states = stack.pop()
            for term_index in node.terms:
                term = self.terms[term_index]
                # A stem can match any proper prefix of the word.
                accept_masks = (
                    final_states[active_indices] - 1
                    if term.is_stem
                    else final_states[active_indices]
                )
                for edits in range(term.allowed_edits() + 1):
                    end_masks = states[edits] & accept_masks
                    yield term_index, edits, active_indices[end_masks != 0], end_masks[
                        end_masks != 0
                    ]
            for symbol, child in node.children.items():
                match_masks = position_masks[symbol].take(active_indices)
                next_states = [states[0] << 1 & match_masks]
                for edits in range(1, child.edits + 1):
                    next_states.append(
                        states[edits] << 1 & match_masks
                        | states[edits - 1]
                        | (states[edits - 1] | next_states[-1]) << 1
                    )
                if len(remaining := np.flatnonzero(next_states[-1] != 0)):
                    stack.append(
                        (
                            child,
                            active_indices.take(remaining),
                            [state.take(remaining) for state in next_states],
                        )
                    )

    def _letter_places(self, words: RaggedArray) -> np.ndarray:
        """Return a bitmask per trie symbol and word, marking the symbol's 1-based positions in that word."""
        symbol_lookup = np.zeros(max([0, *self._letters]) + 2, np.int32)
        symbol_lookup[self._letters] = range(1, len(self._letters) + 1)
        symbols = symbol_lookup.take(words.values, mode="clip")
        position_masks = np.zeros((len(self._letters) + 1, len(words)), np.uint32)
        active_indices = np.arange(len(words))
        for position in range(_STATES - 1):
            active_indices = active_indices[words.lengths[active_indices] > position]
            position_masks[
                symbols[words.offsets[active_indices] + position], active_indices
            ] |= np.uint32(2 << position)
        return position_masks
