r"""Regex-free pre-tokenization: splits texts into the pieces that byte-level BPE operates on.

The pieces are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
Each code point has a character class, and each class defines a transition function of a small finite automaton.
Function composition is associative, so a parallel prefix scan gives the state before every code point
in a logarithmic number of array operations for a whole batch of texts.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Suffixes that form one piece with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# The code points with Unicode's White_Space property.
WHITE_SPACE = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
SURROGATES = range(0xD800, 0xE000)
# End-of-text sentinel, one past the last Unicode code point.
END_MARK = sys.maxunicode + 1

# Character classes. Whitespace directly before a visible character is LEADING_SPACE if it is a plain space, otherwise
# LONE_WHITE. An apostrophe before a one- or two-letter contraction suffix is QUOTE_1 or QUOTE_2 respectively.
CLASSES = (
    LETTER,
    NUMBER,
    SYMBOL,
    WHITE,
    END,
    LEADING_SPACE,
    LONE_WHITE,
    QUOTE_1,
    QUOTE_2,
) = range(9)
# Automaton states. The first four mean that the scanner is inside a run of the class with the same number.
STATES = (
    IN_LETTERS,
    IN_NUMBER,
    IN_SYMBOLS,
    IN_WHITE,
    CLOSED,
    AFTER_SPACE,
    OWES_1,
    OWES_2,
) = range(8)
# The state after the first code point of a piece, indexed by character class.
START_STATE_BY_CLASS = (
    IN_LETTERS,
    IN_NUMBER,
    IN_SYMBOLS,
    IN_WHITE,
    CLOSED,
    AFTER_SPACE,
    CLOSED,
    OWES_1,
    OWES_2,
)


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state for a code point of the given class, and whether it starts a new piece."""
    if char_class == LETTER and state in (OWES_1, OWES_2):
        return (CLOSED if state == OWES_1 else OWES_1), False
    run_state = (
        IN_SYMBOLS
        if char_class in (QUOTE_1, QUOTE_2)
        else START_STATE_BY_CLASS[char_class]
    )
    if run_state <= IN_WHITE and state in (run_state, AFTER_SPACE):
        return run_state, False
    return START_STATE_BY_CLASS[char_class], True


def _code_point_classes() -> np.ndarray:
    code_points = np.delete(np.arange(END_MARK), SURROGATES)
    characters = pa.array(
        map(chr, code_points.tolist()), pa.string(), size=len(code_points)
    )
    classes = np.full(END_MARK + 1, SYMBOL, np.uint8)
    classes[
        code_points[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)]
    ] = LETTER
    classes[
        code_points[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)]
    ] = NUMBER
    classes[list(WHITE_SPACE)] = WHITE
    classes[END_MARK] = END
    return classes


class PieceScanner:
    """Table-driven scanner. Transition functions are numbered, starting with those of the character classes."""

    def __init__(self) -> None:
        functions = [
            tuple(_transition(state, char_class)[0] for state in STATES)
            for char_class in CLASSES
        ]
        for function in functions:
            composed = {
                _compose_transitions(function, functions[char_class])
                for char_class in CLASSES
            }
            functions.extend(sorted(composed.difference(functions)))
        self._classes = _code_point_classes()
        self._products = np.array(
            [
                [functions.index(_compose_transitions(f, g)) for g in functions]
                for f in functions
            ],
            np.uint16,
        )
        end_states = [function[CLOSED] for function in functions]
        self._begins = np.array(
            [
                [_transition(state, char_class)[1] for char_class in CLASSES]
                for state in end_states
            ]
        )

    def piece_starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the byte offset of every piece in the UTF-8 texts delimited by ``bounds``."""
        offsets = np.flatnonzero(data & 0xC0 != 0x80)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        classes = self._classify(
            np.insert(code_points, np.searchsorted(offsets, bounds), END_MARK)
        )
        is_start = self._begins.take(
            self._scan(classes.astype(np.uint16))[:-1] * len(CLASSES) + classes[1:]
        )
        return offsets[is_start[classes[1:] != END]]

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._classes.take(code_points)
        last_whitespace = np.flatnonzero(
            (classes[:-1] == WHITE) & (classes[1:] < WHITE)
        )
        classes[last_whitespace] = np.where(
            code_points[last_whitespace] == ord(" "), LEADING_SPACE, LONE_WHITE
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in CONTRACTIONS:
            lookahead = code_points.take(
                apostrophes[:, None] + np.arange(1, len(suffix) + 1), mode="clip"
            )
            is_match = (lookahead == [ord(letter) for letter in suffix]).all(axis=1)
            classes[apostrophes[is_match]] = QUOTE_1 if len(suffix) == 1 else QUOTE_2
        return classes

    def _scan(self, functions: np.ndarray) -> np.ndarray:
        """Compute an inclusive prefix scan: compose adjacent pairs, scan them recursively, then fill in the rest."""
        if len(functions) < 2:
            return functions
        pairs = self._scan(self._compose(functions[:-1:2], functions[1::2]))
        scanned = functions.copy()
        scanned[1::2] = pairs
        scanned[2::2] = self._compose(
            pairs[: (len(functions) - 1) // 2], functions[2::2]
        )
        return scanned

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._products.take(first * len(self._products) + second)


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)
