r"""Split texts into the pieces that byte-level BPE encodes separately, without running a regular expression.

The pieces are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A lookup table maps code points to character classes, and a finite-state transducer over them marks piece boundaries.
The pattern needs at most one character of lookahead, so each boundary falls at the current or the previous character.
"""

import re
import sys
from collections.abc import Iterator
from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken

from thermotrail.llm.arrays import binary_array, flatten_bytes
from thermotrail.llm.automata import Transducer
from thermotrail.llm.texts import code_points, is_continuation_byte

_Class = IntEnum(
    "_Class", "SIGN APOSTROPHE NUMBER SPACE WHITE LETTER STMD RV L E END", start=0
)
_State = IntEnum(
    "_State",
    "CLOSED SIGNS NUMBERS LETTERS APOSTROPHE AWAITS_E AWAITS_L SPACE WHITE RUN_TO_SPACE RUN_TO_WHITE",
    start=0,
)
_NO_CUT, _CUT_HERE, _CUT_BEFORE = 0, 1, 2

# Character classes for the pattern's literals and Unicode properties.
_LITERAL_CLASSES = {
    "'": _Class.APOSTROPHE,
    " ": _Class.SPACE,
    "stmd": _Class.STMD,
    "rv": _Class.RV,
    "l": _Class.L,
    "e": _Class.E,
}
_PROPERTY_CLASSES = {
    r"\p{L}": _Class.LETTER,
    r"\p{N}": _Class.NUMBER,
    r"\s": _Class.WHITE,
}
_SURROGATES = range(0xD800, 0xE000)

SAFE_SPLIT_PATTERN = r"\S(?=[ \t\r\n])"
"""A piece always ends where whitespace follows non-whitespace, so long texts can be split there safely."""


class Pieces(NamedTuple):
    """Dictionary-encoded pieces of a batch: the distinct values, each piece's index into them, and per-text offsets."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray


class Pretokenizer:
    """Splits texts using a character class lookup table and a finite-state transducer."""

    def __init__(self, classes: np.ndarray, transducer: Transducer, end_class: int):
        self._classes = classes
        self._transducer = transducer
        self._end_class = end_class

    def split(self, texts: pa.Array) -> Pieces:
        """Split non-null texts into UTF-8 byte slices that concatenate back to the original text."""
        data, offsets = flatten_bytes(texts)
        char_offsets = np.flatnonzero(~is_continuation_byte(data))
        ends = np.searchsorted(char_offsets, offsets[1:])
        flags = self._transducer.run(
            np.insert(self._classes.take(code_points(data)), ends, self._end_class)
        )
        is_boundary = (flags & _CUT_HERE) != 0
        is_boundary[:-1] |= (flags[1:] & _CUT_BEFORE) != 0
        starts = char_offsets[
            np.flatnonzero(np.delete(is_boundary, ends + np.arange(len(ends))))
        ]
        pieces = binary_array(data, np.append(starts, len(data))).dictionary_encode()
        return Pieces(
            pieces.dictionary,
            pieces.indices.to_numpy(),
            np.searchsorted(starts, offsets),
        )


def split_at_safe_boundaries(text: str, min_chars: int) -> Iterator[str]:
    """Split a text at the first `SAFE_SPLIT_PATTERN` match after every ``min_chars``, leaving its pieces unchanged."""
    pattern, start = re.compile(SAFE_SPLIT_PATTERN), 0
    while boundary := pattern.search(text, start + min_chars):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]


@cache
def compile_pretokenizer() -> Pretokenizer:
    """Build the lookup tables (about 1 MB) that tasks need to split texts."""
    return Pretokenizer(
        _class_array(),
        Transducer(len(_State), len(_Class), _transition),
        int(_Class.END),
    )


def _class_array() -> np.ndarray:
    """Build the lookup table from code point to character class.

    Character properties depend on the Unicode version, and Python's differs from the tokenizers'. They are therefore
    read once from tiktoken, which encodes only the matching characters when given a property as its pattern.
    """
    alphabet = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if code_point not in _SURROGATES
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    classes = np.full(sys.maxunicode + 1, _Class.SIGN, np.uint8)
    for pattern, kind in _PROPERTY_CLASSES.items():
        encoding = tiktoken.Encoding(
            kind.name, pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        classes[code_points(np.array(encoding.encode_ordinary(alphabet), np.uint8))] = (
            kind
        )
    for characters, kind in _LITERAL_CLASSES.items():
        classes[[ord(character) for character in characters]] = kind
    return classes


def _transition(state: int, kind: int) -> tuple[int, int]:
    run = _run_state(kind)
    start_states = {
        _Class.APOSTROPHE: _State.APOSTROPHE,
        _Class.SPACE: _State.SPACE,
        _Class.WHITE: _State.WHITE,
    }
    start_state = start_states.get(kind, run)
    match state:
        case _State.APOSTROPHE:
            suffixes = {
                _Class.STMD: _State.CLOSED,
                _Class.RV: _State.AWAITS_E,
                _Class.L: _State.AWAITS_L,
            }
            return (
                (suffixes[kind], _NO_CUT)
                if kind in suffixes
                else _transition(_State.SIGNS, kind)
            )
        case _State.AWAITS_E | _State.AWAITS_L:
            if kind == (_Class.E if state == _State.AWAITS_E else _Class.L):
                return _State.CLOSED, _NO_CUT
            # Not a contraction, so the letter after the apostrophe starts a new word.
            next_state, flags = _transition(_State.LETTERS, kind)
            return next_state, flags | _CUT_BEFORE
        case (
            _State.SPACE | _State.WHITE | _State.RUN_TO_SPACE | _State.RUN_TO_WHITE
        ) if (kind != _Class.END):
            if kind in (_Class.SPACE, _Class.WHITE):
                return run, _NO_CUT
            # Split off the last character of a whitespace run. If it is a space, it prefixes the next piece.
            flags = _NO_CUT if state in (_State.SPACE, _State.WHITE) else _CUT_BEFORE
            return (
                (run, flags)
                if state in (_State.SPACE, _State.RUN_TO_SPACE)
                else (start_state, flags | _CUT_HERE)
            )
    return (run, _NO_CUT) if state == run else (start_state, _CUT_HERE)


def _run_state(kind: int) -> int:
    """Return the state for a run of characters of the given class."""
    return {
        _Class.SIGN: _State.SIGNS,
        _Class.APOSTROPHE: _State.SIGNS,
        _Class.NUMBER: _State.NUMBERS,
        _Class.SPACE: _State.RUN_TO_SPACE,
        _Class.WHITE: _State.RUN_TO_WHITE,
        _Class.END: _State.CLOSED,
    }.get(kind, _State.LETTERS)
