"""Recompression (Jeż, 2015): parse a word sequence so that equal substrings get equal interior symbols.

Each round replaces either runs of one symbol, or pairs of a "left" and a "right" symbol, with new symbols. A new
symbol's id and side come from hashing the symbols it replaces, so all tasks of a job compute the same ids without
sharing a dictionary, which would be as large as the corpus.

Only the ends of a window can be parsed differently in different contexts. Dropping the ends in every round leaves the
window's *interior*, which depends only on the words in the window.
"""

from itertools import count
from typing import NamedTuple

import numpy as np

from thermotrail.llm.arrays import GOLDEN_GAMMA, mix64

# A run round drops both end symbols of a window and rarely shortens prose, so several pair rounds follow each one.
_PAIR_ROUNDS_PER_RUN_ROUND = 5


class Symbols(NamedTuple):
    """Symbol occurrences, each with its hash (``name``) and the word range ``[start, end)`` it covers."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray


class _Round(NamedTuple):
    """A round's output hashes, and whether each input symbol starts an output symbol or could merge left or right."""

    names: np.ndarray
    begins: np.ndarray
    fuses_left: np.ndarray
    fuses_right: np.ndarray


def top_symbols(
    word_hashes: np.ndarray, window_starts: np.ndarray, window: int
) -> Symbols:
    """Return each window's first interior symbol at the highest level where its interior is non-empty.

    Windows with identical words get the same hash at the same relative offset, regardless of their position.
    """
    n_windows = len(window_starts)
    top = Symbols(
        np.empty(n_windows, np.uint64),
        np.empty(n_windows, np.int64),
        np.empty(n_windows, np.int64),
    )
    hashes = word_hashes
    bounds = np.arange(len(word_hashes) + 1)
    active = np.arange(n_windows)
    first = window_starts
    last = window_starts + window - 1
    for level in count():
        if not len(active):
            return top
        step = (
            _compress_pairs(hashes, level)
            if level % (_PAIR_ROUNDS_PER_RUN_ROUND + 1)
            else _compress_runs(hashes)
        )
        parent = np.cumsum(step.begins) - 1
        next_first = (parent + step.fuses_left)[first]
        next_last = (parent - step.fuses_right)[last]

        finished = np.flatnonzero(next_first > next_last)
        remaining = np.flatnonzero(next_first <= next_last)
        windows = active[finished]
        symbols = first[finished]
        top.name[windows], top.start[windows], top.end[windows] = (
            hashes[symbols],
            bounds[symbols],
            bounds[symbols + 1],
        )

        active = active[remaining]
        first = next_first[remaining]
        last = next_last[remaining]
        hashes = step.names
        bounds = np.append(bounds[np.flatnonzero(step.begins)], bounds[-1])


def _compress_runs(hashes: np.ndarray) -> _Round:
    is_start = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    starts = np.flatnonzero(is_start)
    lengths = np.diff(starts, append=len(hashes)).astype(np.uint64)
    new_hashes = hashes[starts]
    runs = np.flatnonzero(lengths > 1)
    new_hashes[runs] = mix64(new_hashes[runs] + lengths[runs] * GOLDEN_GAMMA)
    can_merge = np.ones(len(hashes), bool)
    return _Round(new_hashes, is_start, can_merge, can_merge)


def _compress_pairs(hashes: np.ndarray, level: int) -> _Round:
    is_right = (hashes & np.uint64(1 << level % 64)) != 0
    is_start = np.concatenate([[True], is_right[:-1] | ~is_right[1:]])
    new_hashes = hashes.copy()
    pair_ends = np.flatnonzero(~is_start)
    new_hashes[pair_ends - 1] = mix64(
        hashes[pair_ends - 1] * GOLDEN_GAMMA + hashes[pair_ends]
    )
    return _Round(new_hashes[np.flatnonzero(is_start)], is_start, is_right, ~is_right)
