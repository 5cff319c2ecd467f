"""A byte-level BPE tokenizer compiled into two deterministic transducers: a pre-tokenizer and a token counter."""

import math
from collections.abc import Mapping, Sequence
from functools import lru_cache, partial
from itertools import batched

import numpy as np
from tokenizers import pre_tokenizers

from pantrylake.llm.prefix_scan import START_STATE, transduce

# Character classes. The letters in the contractions 's 't 'm 'd 're 've and 'll get dedicated classes.
LETTER, STMD, RV, L, E, DIGIT, MARK, APOSTROPHE, SPACE, BLANK, CONTINUATION, UNKNOWN = (
    range(12)
)
_NAMED_KINDS = {"stmd": STMD, "rv": RV, "l": L, "e": E, "'": APOSTROPHE, " ": SPACE}
(
    IN_LETTERS,
    IN_DIGITS,
    IN_MARKS,
    AFTER_SPACE,
    AFTER_BLANK,
    AFTER_APOSTROPHE,
    WANTS_E,
    WANTS_L,
) = range(START_STATE + 1, 9)
# Output flags: start a word here, start one at the previous character, or undo that character's word start.
CUT, CUT_BEFORE, JOIN_BEFORE = 1, 2, 4

# Maps each merged token to (rank, left part, right part).
Merges = Mapping[bytes, tuple[int, bytes, bytes]]
_UNMERGED = (-1, b"", b"")


class PreTokenizer:
    """Nine-state transducer for the tokenizer's split pattern: contractions, same-class runs and whitespace."""

    def __init__(self):
        transitions = np.array(
            [
                _pretokenizer_transition(state, kind)
                for state in range(WANTS_L + 1)
                for kind in range(UNKNOWN)
            ]
        )
        self.targets = transitions[:, 0].copy()
        self.outputs = transitions[:, 1].astype(np.int16)
        self.kinds = np.full(0x110000, UNKNOWN, np.uint8)
        self.kinds[:128] = [
            _classify_character(chr(code_point)) for code_point in range(128)
        ]

    def step(
        self, states: np.ndarray, kinds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next states and the word boundary flags emitted by the transitions."""
        indices = states * UNKNOWN + kinds
        return self.targets[indices], self.outputs[indices]

    def word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start offset of each word in a buffer of concatenated UTF-8 texts."""
        kinds = self.kinds[:256][data]
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        for code_point in np.unique(code_points[self.kinds[code_points] == UNKNOWN]):
            self.kinds[code_point] = _classify_character(chr(code_point))
        kinds[non_ascii] = CONTINUATION
        kinds[non_ascii[data[non_ascii] >= 0xC0]] = self.kinds[code_points]

        outputs = transduce(self.step, kinds, offsets)
        prev_offsets = np.flatnonzero(outputs & CUT_BEFORE != 0) - 1
        while (is_continuation := kinds[prev_offsets] == CONTINUATION).any():
            prev_offsets -= is_continuation
        is_start = outputs & CUT != 0
        is_start[prev_offsets] = True
        is_start[np.flatnonzero(outputs == JOIN_BEFORE) - 1] = False
        return np.flatnonzero(is_start)


class TokenCounter:
    """BPE transducer over the bytes of a word. Each transition emits the change in token count.

    A token sequence is the encoding of its text if and only if every adjacent pair is unchanged when
    re-encoded on its own (Berglund and van der Merwe, 2023). A state therefore tracks every candidate for
    the next token: its prefix, the previous token, and the count at that point relative to the current
    count. A byte that merges earlier tokens emits a negative delta. The subset construction is lazy, so
    transitions are compiled on first use.
    """

    def __init__(self, merges: Merges):
        self.tokens = {
            token: token for token in [*merges, *(bytes([byte]) for byte in range(256))]
        }
        self.beginnings = {
            token[:size]: token[:size]
            for token in merges
            for size in range(1, len(token))
        }
        self.stay_apart = lru_cache(2**17)(partial(_is_valid_token_pair, merges))
        self.forget()

    def forget(self) -> None:
        """Clear all cached states and transitions. They are recompiled on demand."""
        self.states = [(b"", b"", 0)]
        self.numbers = {self.states[START_STATE]: START_STATE}
        # Each column is (packed state and byte, next state, count delta). Sorted by key, with a trailing sentinel.
        self.table = np.full((3, 1), np.iinfo(np.int64).max)

    def step(
        self, states: np.ndarray, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next states and the token count deltas emitted by the transitions."""
        keys, inverse = np.unique(states << 8 | data, return_inverse=True)
        indices = np.searchsorted(self.table[0], keys)
        is_new = self.table[0, indices] != keys
        if is_new.any():
            compiled = np.array([self._compile(key) for key in keys[is_new].tolist()]).T
            self.table = np.insert(self.table, indices[is_new], compiled, axis=1)
            indices += np.cumsum(is_new) - is_new
        return self.table[1, indices][inverse], self.table[2, indices][inverse]

    def _compile(self, key: int) -> tuple[int, int, int]:
        byte = bytes([key & 0xFF])
        candidates = [
            (prefix + byte, prev_token, count_offset)
            for prefix, prev_token, count_offset in batched(self.states[key >> 8], 3)
        ]
        last_token, delta = next(
            (self.tokens[prefix], count_offset + 1)
            for prefix, prev_token, count_offset in candidates
            if prefix in self.tokens and self.stay_apart(prev_token, prefix)
        )
        state = ()
        for prefix, prev_token, count_offset in candidates:
            if prefix in self.beginnings:
                state += (self.beginnings[prefix], prev_token, count_offset - delta)
        state += (b"", last_token, 0)
        state_id = self.numbers.setdefault(state, len(self.states))
        if state_id == len(self.states):
            self.states.append(state)
        return key, state_id, delta


def compile_merges(pairs: Sequence[Sequence[str]]) -> Merges:
    """Return the reachable merges from a tokenizer file's pairs, which encode each byte as a printable character."""
    printable = [
        byte
        for byte in range(256)
        if chr(byte).isprintable() and not chr(byte).isspace()
    ]
    byte_decoder = {
        256 + i: byte for i, byte in enumerate(sorted(set(range(256)) - set(printable)))
    }
    merges = {}
    vocab = {bytes([byte]) for byte in range(256)}
    for rank, pair in enumerate(pairs):
        left, right = (part.translate(byte_decoder).encode("latin-1") for part in pair)
        if left + right in vocab or not {left, right} <= vocab:
            raise ValueError(
                f"merge {rank} does not make a new token of two earlier ones"
            )
        vocab.add(left + right)
        if all(
            len(part) == 1 or part in merges for part in (left, right)
        ) and _is_valid_token_pair(merges, left, right):
            merges[left + right] = rank, left, right
    return merges


def _is_valid_token_pair(merges: Merges, left: bytes, right: bytes) -> bool:
    """Check that no merge across the token boundary takes priority, undoing both tokens' merges in reverse order."""
    rank_limit = math.inf
    while True:
        rank, merge_left, _ = merges.get(left + right, _UNMERGED)
        if 0 <= rank < rank_limit and merge_left == left:
            return False
        left_rank, _, left_suffix = merges.get(left, _UNMERGED)
        right_rank, right_prefix, _ = merges.get(right, _UNMERGED)
        if left_rank > right_rank:
            rank_limit, left = left_rank, left_suffix
        elif right_rank >= 0:
            # On equal ranks, the leftmost merge is applied first.
            rank_limit, right = right_rank + 1, right_prefix
        else:
            return True


def _classify_character(character: str) -> int:
    """Return a character's class by probing the tokenizer library, since classes vary between Unicode versions."""
    for characters, kind in _NAMED_KINDS.items():
        if character in characters:
            return kind
    pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    probes = {"a": LETTER, "0": DIGIT, "!": MARK}
    return next(
        (
            kind
            for probe, kind in probes.items()
            if len(pre_tokenize(probe + character)) == 1
        ),
        BLANK,
    )


def _pretokenizer_transition(state: int, kind: int) -> tuple[int, int]:
    if kind == CONTINUATION:
        return state, 0
    if state in (WANTS_E, WANTS_L):
        return (
            (START_STATE, JOIN_BEFORE)
            if kind == (E if state == WANTS_E else L)
            else _pretokenizer_transition(IN_LETTERS, kind)
        )
    if state == AFTER_APOSTROPHE:
        return {STMD: (START_STATE, 0), RV: (WANTS_E, CUT), L: (WANTS_L, CUT)}.get(
            kind
        ) or _pretokenizer_transition(IN_MARKS, kind)
    if kind in (SPACE, BLANK):
        return AFTER_SPACE if kind == SPACE else AFTER_BLANK, (
            0 if state in (AFTER_SPACE, AFTER_BLANK) else CUT
        )
    run_state = {DIGIT: IN_DIGITS, MARK: IN_MARKS, APOSTROPHE: IN_MARKS}.get(
        kind, IN_LETTERS
    )
    if state in (run_state, AFTER_SPACE):
        return run_state, CUT_BEFORE if state == AFTER_SPACE else 0
    return AFTER_APOSTROPHE if kind == APOSTROPHE else run_state, (
        CUT | CUT_BEFORE if state == AFTER_BLANK else CUT
    )
