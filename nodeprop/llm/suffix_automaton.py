"""Word-level suffix automaton (Blumer et al., 1985) for one shard of passages."""

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow.compute as pc

from nodeprop.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    pack_arrays,
    get_string_buffers,
    unpack_arrays,
)
from nodeprop.llm.words import Words


def _build_states(
    symbols: list[int],
) -> tuple[list[dict], list[int], list[int], list[int]]:
    """Return each state's transitions, suffix link, max length and first end position."""
    transitions = [{}]
    link = [-1]
    length = [0]
    first_end = [-1]
    last = 0
    for position, symbol in enumerate(symbols):
        state, last = last, len(transitions)
        transitions.append({})
        link.append(0)
        length.append(position + 1)
        first_end.append(position)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = link[state]
        if state < 0:
            continue
        target = transitions[state][symbol]
        if length[target] == length[state] + 1:
            link[last] = target
            continue
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        link.append(link[target])
        length.append(length[state] + 1)
        first_end.append(first_end[target])
        link[target] = link[last] = clone
        while state >= 0 and transitions[state].get(symbol) == target:
            transitions[state][symbol] = clone
            state = link[state]
    return transitions, link, length, first_end


def _transition_key(states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return states.astype(np.int64) << 32 | symbols


@dataclass(frozen=True)
class SuffixAutomaton:
    """Suffix automaton stored as flat arrays, so it serializes compactly and needs no rebuild."""

    word_bytes: np.ndarray
    word_offsets: np.ndarray
    move_keys: np.ndarray
    move_targets: np.ndarray
    link: np.ndarray
    length: np.ndarray
    first_end: np.ndarray
    passage_offsets: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray

    @classmethod
    def build(
        cls, passages: Words, doc_ids: np.ndarray, starts: np.ndarray
    ) -> "SuffixAutomaton":
        """Build the automaton from passages sorted by doc_id, then by starting word position."""
        encoded = passages.values.dictionary_encode()
        separator = len(encoded.dictionary)
        symbols = np.insert(encoded.indices.to_numpy(), passages.offsets[1:], separator)
        transitions, *state_fields = _build_states(symbols.tolist())
        out_degrees = np.fromiter(map(len, transitions), np.int64)
        edge_symbols = np.fromiter(chain.from_iterable(transitions), np.int32)
        edge_targets = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int32
        )
        edge_keys = _transition_key(
            np.repeat(np.arange(len(transitions)), out_degrees), edge_symbols
        )
        order = np.argsort(edge_keys)
        return cls(
            *get_string_buffers(encoded.dictionary),
            edge_keys[order],
            edge_targets[order],
            *(np.array(values, np.int32) for values in state_fields),
            lengths_to_offsets(passages.counts + 1),
            doc_ids,
            starts,
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "SuffixAutomaton":
        return cls(**unpack_arrays(data))

    def to_bytes(self) -> bytes:
        return pack_arrays(**vars(self))

    def first_occurrences(self, texts: Words, width: int) -> tuple[np.ndarray, ...]:
        """Find the first occurrence in this shard of each `width`-word window in `texts`.

        For each matching window, returns the index of its first word and the doc_id and start
        position of the occurrence.
        """
        vocabulary = binary_array(self.word_offsets, self.word_bytes)
        symbols = pc.index_in(texts.values, vocabulary).fill_null(-1).to_numpy()
        states = self._full_match_states(symbols, texts.offsets, width)
        ends = np.flatnonzero(states)
        match_starts = self.first_end[states[ends]] - width + 1
        passage_idx = (
            np.searchsorted(self.passage_offsets, match_starts, side="right") - 1
        )
        start = (
            self.starts[passage_idx] + match_starts - self.passage_offsets[passage_idx]
        )
        return ends - width + 1, self.doc_ids[passage_idx], start

    def _full_match_states(self, symbols: np.ndarray, offsets: np.ndarray, width: int):
        """Return the state at each word that ends a match of `width` words, and 0 elsewhere.

        This computes matching statistics capped at `width`. A match cannot span an
        out-of-vocabulary word, so the segments between such words are scanned in parallel, each
        following one transition or one suffix link per iteration.
        """
        oov_positions = np.flatnonzero(symbols < 0)
        position = np.sort(np.append(offsets[:-1], oov_positions + 1))
        stop = np.sort(np.append(offsets[1:], oov_positions))
        state = match_length = np.zeros(len(stop), np.int32)
        states = np.zeros(len(symbols), np.int32)
        is_active = stop - position >= width
        while is_active.any():
            position = position[is_active]
            stop = stop[is_active]
            state = state[is_active]
            match_length = match_length[is_active]
            lookup_keys = _transition_key(state, symbols[position])
            edge_idx = np.searchsorted(self.move_keys, lookup_keys, side="right") - 1
            has_transition = self.move_keys[edge_idx] == lookup_keys
            state = np.where(
                has_transition, self.move_targets[edge_idx], self.link[state]
            )
            match_length = np.where(
                has_transition, match_length + 1, self.length[state]
            )
            # A match grows one word at a time, so one suffix link gets it back to `width` words.
            is_full_match = match_length >= width
            suffix_state = self.link[state]
            state = np.where(
                is_full_match & (self.length[suffix_state] >= width),
                suffix_state,
                state,
            )
            states[position[is_full_match]] = state[is_full_match]
            position = position + has_transition
            is_active = position < stop
        return states
