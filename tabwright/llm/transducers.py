"""A byte-level BPE tokenizer compiled into two deterministic transducers.

``Splitter`` reads characters and emits the boundaries between pieces (pre-tokens), matching the tokenizer's split
pattern. ``BpeTokenCounter`` reads the bytes of a piece and emits the change in token count on every transition.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Callable, Iterator, Sequence
from enum import IntEnum
from functools import cache

import numpy as np

Char = IntEnum(
    "Char", "LETTER S_T_M_D R_V L E NUMBER OTHER APOSTROPHE SPACE BLANK", start=0
)
State = IntEnum(
    "State",
    "START LETTERS NUMBERS OTHERS APOSTROPHE WANTS_E WANTS_L SPACE BLANK",
    start=0,
)
CUT_HERE, CUT_BEFORE_PREVIOUS = 1, 2

# One entry in a chunk's state map: (entry state, exit state, number of tokens emitted).
Passage = tuple[int, int, int]
BETWEEN_PIECES = 0

# Characters used by the English contractions in the split pattern: 's 't 'm 'd 're 've 'll.
NAMED_CHARS = {"'": Char.APOSTROPHE, " ": Char.SPACE, "l": Char.L, "e": Char.E}
NAMED_CHARS |= dict.fromkeys("stmd", Char.S_T_M_D) | dict.fromkeys("rv", Char.R_V)
CONTRACTION_TRANSITIONS = {
    (State.APOSTROPHE, Char.S_T_M_D): State.START,
    (State.APOSTROPHE, Char.R_V): State.WANTS_E,
    (State.APOSTROPHE, Char.L): State.WANTS_L,
    (State.WANTS_E, Char.E): State.START,
    (State.WANTS_L, Char.L): State.START,
}
# State after the first character of a piece, for non-letter characters.
STATE_BY_FIRST_CHAR = {
    Char.NUMBER: State.NUMBERS,
    Char.OTHER: State.OTHERS,
    Char.APOSTROPHE: State.APOSTROPHE,
    Char.SPACE: State.SPACE,
    Char.BLANK: State.BLANK,
}


def _split_step(state: State, char: Char) -> tuple[State, int]:
    """Return the next state and the boundary flags emitted for this character."""
    if (state, char) in CONTRACTION_TRANSITIONS:
        return CONTRACTION_TRANSITIONS[state, char], 0
    if state in (State.WANTS_E, State.WANTS_L):
        next_state, cut_flags = _split_step(State.LETTERS, char)
        return next_state, cut_flags | CUT_BEFORE_PREVIOUS
    new_piece_state = STATE_BY_FIRST_CHAR.get(char, State.LETTERS)
    run_state = State.OTHERS if new_piece_state == State.APOSTROPHE else new_piece_state
    if state in (State.SPACE, State.BLANK):
        if new_piece_state in (State.SPACE, State.BLANK):
            return new_piece_state, 0
        # Split off the last whitespace character: a space prefixes the next piece, any other becomes its own piece.
        return (
            (run_state, CUT_BEFORE_PREVIOUS)
            if state == State.SPACE
            else (new_piece_state, CUT_BEFORE_PREVIOUS | CUT_HERE)
        )
    continues_run = run_state == (State.OTHERS if state == State.APOSTROPHE else state)
    return (run_state, 0) if continues_run else (new_piece_state, CUT_HERE)


def _restart_step(state: State, char: Char) -> tuple[State, int]:
    """Return the transition for a text's first character, closing any incomplete contraction in the previous text."""
    next_state, cut_flags = _split_step(State.START, char)
    return next_state, cut_flags | (
        CUT_BEFORE_PREVIOUS if state in (State.WANTS_E, State.WANTS_L) else 0
    )


class Splitter:
    """Pre-tokenizes a batch of texts with a parallel prefix scan instead of a sequential pass.

    Each chunk of characters defines a state-to-state map. There are only a few distinct maps, so each gets an ID
    and their compositions are precomputed in a lookup table (Ladner and Fischer 1980).
    """

    def __init__(self, pre_tokenize: Callable[[str], Sequence]):
        self._pre_tokenize = pre_tokenize
        self._char_of = np.full(0x110000, -1, np.int8)
        step_fns = (_split_step, _restart_step)
        transitions = np.array(
            [
                [step(state, char) for state in State]
                for step in step_fns
                for char in Char
            ],
            np.uint8,
        )
        self._cuts = transitions[:, :, 1].ravel()
        symbol_maps = [tuple(row) for row in transitions[:, :, 0].tolist()]
        maps = list(dict.fromkeys([tuple(range(len(State))), *symbol_maps]))

        def compose(first: tuple, second: tuple) -> tuple:
            return tuple(second[state] for state in first)

        for known_map in maps:
            maps.extend(
                {compose(known_map, step) for step in symbol_maps}.difference(maps)
            )
        map_ids = {state_map: index for index, state_map in enumerate(maps)}
        self._maps = np.array(maps, np.uint8)
        self._map_of_symbol = np.array(
            [map_ids[step] for step in symbol_maps], np.uint16
        )
        self._composed = np.array(
            [[map_ids[compose(first, second)] for second in maps] for first in maps],
            np.uint16,
        )

    def _classify(self, character: str) -> Char:
        """Classify a character by probing the tokenizer, whose Unicode version may differ from Python's."""
        if character in NAMED_CHARS:
            return NAMED_CHARS[character]
        for sample, char in (("a", Char.LETTER), ("1", Char.NUMBER), ("!", Char.OTHER)):
            if len(self._pre_tokenize(sample + character)) == 1:
                return char
        return Char.BLANK

    def _entry_states(self, chunks: np.ndarray) -> np.ndarray:
        """Return each chunk's entry state by composing adjacent pairs, recursing, and expanding the result."""
        if len(chunks) == 1:
            return np.array([State.START], np.uint8)
        left = chunks[::2]
        right = np.pad(chunks[1::2], (0, len(chunks) % 2))
        left_states = self._entry_states(self._composed[left, right])
        return np.column_stack([left_states, self._maps[left, left_states]]).ravel()[
            : len(chunks)
        ]

    def piece_offsets(
        self, code_points: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the piece offsets of concatenated texts. Input and output offsets both end with the total length."""
        for code_point in np.unique(
            code_points[self._char_of[code_points] < 0]
        ).tolist():
            self._char_of[code_point] = self._classify(chr(code_point))
        symbols = np.pad(self._char_of[code_points], (0, 1)).view(np.uint8)
        symbols[text_offsets] += len(Char)
        cut_flags = self._cuts[
            symbols * len(State) + self._entry_states(self._map_of_symbol[symbols])
        ]
        is_start = (cut_flags & CUT_HERE) > 0
        is_start[:-1] |= (cut_flags[1:] & CUT_BEFORE_PREVIOUS) > 0
        return np.flatnonzero(is_start)


@cache
def _byte_alphabet() -> dict[str, int]:
    """Map byte-level vocabulary characters to bytes. Printable bytes represent themselves; the rest start at U+0100."""
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    printable = {chr(byte): byte for byte in range(256) if byte not in unprintable}
    return printable | {
        chr(256 + index): byte for index, byte in enumerate(unprintable)
    }


class BpeTokenCounter:
    """Counts a piece's BPE tokens in a single pass over its bytes, without applying merges.

    A token sequence is a valid BPE encoding if and only if every adjacent pair is (Berglund and van der Merwe 2023).
    Of the tokens ending at a given byte, only one can therefore follow the token that ends at its start. A state
    lists the partial token matches, each as its vocabulary trie node, its previous token, and the offset of the count
    at its start from the current count. The state space is finite but too large to enumerate, so transitions are
    compiled lazily and cached. The cache is cleared when it reaches ``max_transitions``.
    """

    _EMITTED_BITS = 16
    _NOTHING_EMITTED = 1 << (_EMITTED_BITS - 1)
    _NO_TOKEN = -1

    def __init__(self, merges: Sequence[Sequence[str]], max_transitions: int = 1 << 20):
        self._max_transitions = max_transitions
        # Token IDs follow BPE merge order: the 256 bytes first, then one per merge.
        token_ids = dict(_byte_alphabet())
        self._parts: list[tuple[int, int] | None] = [None] * 256
        for left, right in merges:
            if (
                left + right in token_ids
                or left not in token_ids
                or right not in token_ids
            ):
                raise ValueError(
                    "Every merge must make a new token out of earlier ones."
                )
            self._parts.append((token_ids[left], token_ids[right]))
            token_ids[left + right] = len(self._parts) - 1
        self._lengths = {
            token: len(token_text) for token_text, token in token_ids.items()
        }
        self._merged = {
            parts: token for token, parts in enumerate(self._parts) if parts
        }

        self._children: dict[int, int] = {}
        self._token_at: dict[int, int] = {}
        reachable = set()
        for token_text, token in token_ids.items():
            parts = self._parts[token]
            if parts and not (reachable.issuperset(parts) and self._grow_apart(*parts)):
                continue
            reachable.add(token)
            node = 0
            for character in token_text:
                node = self._children.setdefault(
                    node << 8 | _byte_alphabet()[character], len(self._children) + 1
                )
            self._token_at[node] = token
        self._transitions: dict[int, int] = {}
        self._forget()

    def _grow_apart(self, left: int, right: int) -> bool:
        """Check that no merge across the boundary preempts either token, by undoing their merges in reverse order."""
        left_parent = right_parent = math.inf
        while left > 255 or right > 255:
            if left > right:
                left_parent, left = left, self._parts[left][1]
            else:
                right_parent, right = right, self._parts[right][0]
            boundary_merge = self._merged.get((left, right))
            if (
                boundary_merge is not None
                and boundary_merge < left_parent
                and boundary_merge <= right_parent
            ):
                return False
        return True

    def _may_follow(self, left: int, right: int) -> bool:
        return left == self._NO_TOKEN or (
            (left, right) not in self._merged and self._grow_apart(left, right)
        )

    def _forget(self) -> None:
        self._transitions.clear()
        self._states = [array("i", [0, self._NO_TOKEN, 0]).tobytes()]
        self._state_no = {self._states[0]: 0}

    def _numbered(self, state: bytes) -> int:
        state_id = self._state_no.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _compile(self, state_id: int, byte: int) -> int:
        """Compile and cache a transition, with the next state ID in the high bits and the count delta in the low."""
        state = self._states[state_id]
        if len(self._transitions) >= self._max_transitions:
            self._forget()
            state_id = self._numbered(state)
        fields, partial_matches, last_token, count_delta = (
            iter(array("i", state)),
            [],
            None,
            0,
        )
        for node, prev_token, count_offset in zip(fields, fields, fields):
            if child := self._children.get(node << 8 | byte):
                partial_matches += child, prev_token, count_offset
                if (
                    last_token is None
                    and child in self._token_at
                    and self._may_follow(prev_token, self._token_at[child])
                ):
                    last_token, count_delta = self._token_at[child], count_offset + 1
        partial_matches[2::3] = [
            count_offset - count_delta for count_offset in partial_matches[2::3]
        ]
        next_state_id = self._numbered(
            array("i", [*partial_matches, 0, last_token, 0]).tobytes()
        )
        transition = (
            next_state_id << self._EMITTED_BITS | count_delta + self._NOTHING_EMITTED
        )
        self._transitions[state_id << 8 | byte] = transition
        return transition

    def count(self, piece: bytes) -> int:
        """Count tokens by summing the per-byte deltas. A delta can be negative when a byte merges earlier tokens."""
        get_cached = self._transitions.get
        shift = self._EMITTED_BITS
        mask = (1 << self._EMITTED_BITS) - 1
        state_id = total = 0
        for byte in piece:
            transition = get_cached(state_id << 8 | byte) or self._compile(
                state_id, byte
            )
            state_id = transition >> shift
            total += transition & mask
        return total - len(piece) * self._NOTHING_EMITTED

    def _trace(self, piece: bytes) -> list[tuple[int, int, int]]:
        """Return the first and last token's byte lengths and the token count per prefix, indexed by prefix length."""
        trace = [(0, 0, 0)]
        state_id = 0
        mask = (1 << self._EMITTED_BITS) - 1
        for byte in piece:
            transition = self._transitions.get(state_id << 8 | byte) or self._compile(
                state_id, byte
            )
            state_id = transition >> self._EMITTED_BITS
            last_len = self._lengths[memoryview(self._states[state_id]).cast("i")[-2]]
            trace.append(
                (
                    trace[-last_len][0] or last_len,
                    last_len,
                    trace[-1][2] + (transition & mask) - self._NOTHING_EMITTED,
                )
            )
        return trace

    def _states_at(
        self, piece: bytes, boundary: int, max_token_bytes: int
    ) -> dict[tuple[int, int], int]:
        """Map each token span that could cover the byte at ``boundary`` to a state ID shared by both chunks."""
        spans = []
        for start in range(boundary - max_token_bytes, boundary + 1):
            node = 0
            for end, byte in enumerate(
                piece[start : start + max_token_bytes], start + 1
            ):
                if not (node := self._children.get(node << 8 | byte)):
                    break
                if end > boundary and node in self._token_at:
                    spans.append((start, end))
        return {
            span: state_id for state_id, span in enumerate(spans, BETWEEN_PIECES + 1)
        }

    def passages(
        self,
        piece: bytes,
        entry_offset: int | None,
        exit_offset: int | None,
        max_token_bytes: int,
    ) -> Iterator[Passage]:
        """Yield the state map entries for the part of a piece between two chunk boundaries.

        Each offset must be more than ``max_token_bytes`` into the piece, or None for the piece's own start or end.
        The state at a boundary is the token covering it, which is counted in the following chunk. Entries whose
        states match at every boundary contain only valid adjacent BPE pairs, so exactly one chain of entries spans
        the whole piece.
        """
        entries = (
            None
            if entry_offset is None
            else self._states_at(piece, entry_offset, max_token_bytes)
        )
        exits = (
            None
            if exit_offset is None
            else self._states_at(piece, exit_offset, max_token_bytes)
        )
        ends = {end for _, end in exits} if exits else {len(piece)}
        for start in {start for start, _ in entries} if entries else {0}:
            trace = self._trace(piece[start : max(ends)])
            for end in ends:
                first_len, last_len, n_tokens = trace[end - start]
                entry_state = (
                    entries.get((start, start + first_len))
                    if entries
                    else BETWEEN_PIECES
                )
                exit_state = (
                    exits.get((end - last_len, end)) if exits else BETWEEN_PIECES
                )
                if entry_state is not None and exit_state is not None:
                    yield entry_state, exit_state, n_tokens - bool(exits)
