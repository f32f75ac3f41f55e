"""Weighted finite-state transducers with one output symbol per input symbol. Arc weights multiply along a path."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from functools import cache
from typing import NamedTuple


class Arc(NamedTuple):
    output: Hashable
    state: Hashable
    weight: float = 1.0


class Transducer(NamedTuple):
    """A transducer defined by a ``start`` state, a transition function ``arcs`` and a ``final`` weight function.

    A state with a final weight of zero is non-accepting. States are generated lazily.
    """

    start: Hashable
    arcs: Callable[[Hashable, Hashable], Iterable[Arc]]
    final: Callable[[Hashable], float] = lambda state: 1.0

    def compose(self, other: Transducer) -> Transducer:
        """Return the composition that feeds this transducer's output into ``other``."""

        @cache
        def arcs(states: tuple, symbol: Hashable) -> tuple[Arc, ...]:
            return tuple(
                Arc(
                    second.output,
                    (first.state, second.state),
                    first.weight * second.weight,
                )
                for first in self.arcs(states[0], symbol)
                for second in other.arcs(states[1], first.output)
            )

        def final(states: tuple) -> float:
            return self.final(states[0]) * other.final(states[1])

        return Transducer((self.start, other.start), arcs, final)

    def best_path(
        self, lattice: Sequence[Sequence[tuple[Hashable, float]]]
    ) -> tuple[float, list[Hashable]]:
        """Return the weight and output of the Viterbi path, or ``(0.0, [])`` if no path is accepted.

        ``lattice`` lists the candidate ``(symbol, weight)`` pairs at each position.
        """
        paths = {self.start: (1.0, None)}
        for candidates in lattice:
            next_paths = {}
            for state, (weight, backpointer) in paths.items():
                for symbol, symbol_weight in candidates:
                    for arc in self.arcs(state, symbol):
                        path_weight = weight * symbol_weight * arc.weight
                        if (
                            arc.state not in next_paths
                            or path_weight > next_paths[arc.state][0]
                        ):
                            next_paths[arc.state] = (
                                path_weight,
                                (arc.output, backpointer),
                            )
            paths = next_paths
        final_paths = (
            (weight * self.final(state), backpointer)
            for state, (weight, backpointer) in paths.items()
        )
        weight, backpointer = max(
            final_paths, key=lambda path: path[0], default=(0.0, None)
        )
        return (weight, list(_backtrack(backpointer))[::-1]) if weight else (0.0, [])


def _backtrack(backpointer: tuple | None) -> Iterator[Hashable]:
    while backpointer:
        output, backpointer = backpointer
        yield output
