"""Deterministic finite-state transducers evaluated with a parallel prefix scan instead of a sequential loop."""

from collections.abc import Callable

import numpy as np

Transition = Callable[[int, int], tuple[int, int]]
"""Transition function mapping ``(state, input symbol)`` to ``(next state, output)``."""


class Transducer:
    """A finite-state transducer that starts in state 0 and emits one small integer per input symbol.

    Each input chunk defines a *state map* from entry state to exit state. Composition is associative and a small
    transducer has few distinct maps, so each map is assigned an id and their compositions are precomputed.
    """

    def __init__(self, num_states: int, num_symbols: int, transition: Transition):
        transitions = [
            [transition(state, symbol) for state in range(num_states)]
            for symbol in range(num_symbols)
        ]
        symbol_maps = [tuple(int(target) for target, _ in row) for row in transitions]
        maps = [*symbol_maps, tuple(range(num_states))]
        map_to_id = {state_map: map_id for map_id, state_map in enumerate(maps)}
        for state_map in maps:
            for composed in (
                _compose_state_maps(state_map, symbol_map) for symbol_map in symbol_maps
            ):
                if composed not in map_to_id:
                    map_to_id[composed] = len(maps)
                    maps.append(composed)
        self._identity = np.array([num_symbols], np.int32)
        self._targets = np.array(maps, np.int32)
        self._products = np.array(
            [
                [map_to_id[_compose_state_maps(first, second)] for second in maps]
                for first in maps
            ],
            np.int32,
        )
        self._outputs = np.array(
            [[output for _, output in row] for row in transitions], np.uint8
        )

    def run(self, symbols: np.ndarray) -> np.ndarray:
        """Run the transducer and return the output for each input symbol."""
        symbols = symbols.astype(np.int32)
        return _cells(self._outputs, symbols, self._entry_states(symbols))

    def _entry_states(self, map_ids: np.ndarray) -> np.ndarray:
        """Run a Blelloch scan: compose adjacent chunks in the up-sweep and assign entry states in the down-sweep."""
        if len(map_ids) <= 1:
            return np.zeros(len(map_ids), np.int32)
        padded = (
            np.concatenate([map_ids, self._identity]) if len(map_ids) % 2 else map_ids
        )
        left, right = padded[0::2], padded[1::2]
        states = np.empty(len(padded), np.int32)
        states[0::2] = pair_entry_states = self._entry_states(
            _cells(self._products, left, right)
        )
        states[1::2] = _cells(self._targets, left, pair_entry_states)
        return states[: len(map_ids)]


def _compose_state_maps(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _cells(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows * table.shape[1] + columns)
