"""Probabilistic automata inferred from example strings by state merging (ALERGIA; Carrasco and Oncina, 1994)."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

_END_SYMBOL = ""
_UNSEEN_PSEUDOCOUNT = 1e-4
"""Pseudocount for a character not seen in the examples; each observed occurrence counts as 1."""


@dataclass(frozen=True)
class Automaton:
    """Probabilistic automaton with per-state symbol counts (including the end symbol) and transitions. Starts at 0."""

    counts: tuple[Counter, ...]
    moves: tuple[dict[str, int], ...]
    overall: Counter

    def log_likelihood(self, text: str) -> float:
        """Score `text`, smoothing each state with global symbol frequencies. Unseen transitions are self-loops."""
        state, score, cache = 0, 0.0, self._steps_taken
        for symbol in (*text, _END_SYMBOL):
            if (transition := cache[state].get(symbol)) is None:
                transition = cache[state][symbol] = self._log_chance(
                    state, symbol
                ), self.moves[state].get(symbol, state)
            log_prob, state = transition
            score += log_prob
        return score

    def best_log_likelihoods(self, alphabet: str) -> Iterator[float]:
        """Yield the maximum log-likelihood of any string over `alphabet` for lengths 1, 2, 3, ... indefinitely."""
        best_edges = [{} for _ in self.moves]
        for state, edges in enumerate(best_edges):
            for symbol in alphabet:
                target = self.moves[state].get(symbol, state)
                edges[target] = max(
                    edges.get(target, -math.inf), self._log_chance(state, symbol)
                )
        best = {0: 0.0}
        while True:
            paths = (
                (score + log_prob, dst)
                for state, score in best.items()
                for dst, log_prob in best_edges[state].items()
            )
            best = {state: score for score, state in sorted(paths)}
            yield max(
                score + self._log_chance(state, _END_SYMBOL)
                for state, score in best.items()
            )

    @cached_property
    def _steps_taken(self) -> list[dict[str, tuple[float, int]]]:
        """Lazily populated per-state cache mapping each symbol to its log probability and next state."""
        return [{} for _ in self.moves]

    @cached_property
    def _totals(self) -> tuple[list[int], int]:
        return [counts.total() for counts in self.counts], self.overall.total()

    def _log_chance(self, state: int, symbol: str) -> float:
        state_totals, overall_total = self._totals
        prior = (self.overall[symbol] or _UNSEEN_PSEUDOCOUNT) / overall_total
        return math.log(
            (self.counts[state][symbol] + prior) / (state_totals[state] + 1)
        )


def infer_automaton(examples: Iterable[str], alpha: float = 0.01) -> Automaton:
    """Build the prefix tree of `examples`, then merge states that are indistinguishable at significance `alpha`.

    Uses red-blue state merging, where red states are already finalized and blue edges lead out of them. The most
    frequent candidate is processed first and merged into the compatible red state with the highest likelihood.
    """
    root = _build_prefix_tree(examples)
    red_states = {root: 0}
    while blue_edges := [
        (state, key)
        for state in red_states
        for key, child in state.moves.items()
        if child not in red_states
    ]:
        parent, symbol = max(blue_edges, key=lambda edge: edge[0].counts[edge[1]])
        state = parent.moves[symbol]
        compatible_states = [
            other for other in red_states if _are_compatible(other, state, alpha)
        ]
        if compatible_states:
            parent.moves[symbol] = max(compatible_states, key=state.fit_under)
            _merge_states(parent.moves[symbol], state)
        else:
            red_states[state] = len(red_states)
    return Automaton(
        counts=tuple(state.counts for state in red_states),
        moves=tuple(
            {symbol: red_states[child] for symbol, child in state.moves.items()}
            for state in red_states
        ),
        overall=sum((state.counts for state in red_states), Counter()),
    )


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    moves: dict[str, _State] = field(default_factory=dict)

    def fit_under(self, other: _State) -> float:
        total = other.counts.total()
        return sum(
            n * math.log((other.counts[symbol] or _UNSEEN_PSEUDOCOUNT) / total)
            for symbol, n in self.counts.items()
        )


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            state = state.moves.setdefault(symbol, _State())
        state.counts[_END_SYMBOL] += 1
    return root


def _are_compatible(red_state: _State, subtree: _State, alpha: float) -> bool:
    """Check that the symbol frequencies of both states and their successors agree within the Hoeffding bound."""
    stack = [(red_state, subtree)]
    while stack:
        first, second = stack.pop()
        n, m = first.counts.total(), second.counts.total()
        bound = math.sqrt(math.log(2 / alpha) / 2) * (n**-0.5 + m**-0.5)
        if bound >= 1:
            continue
        if any(
            abs(first.counts[key] / n - second.counts[key] / m) > bound
            for key in first.counts | second.counts
        ):
            return False
        stack += [
            (first.moves[symbol], child)
            for symbol, child in second.moves.items()
            if symbol in first.moves
        ]
    return True


def _merge_states(red_state: _State, subtree: _State) -> None:
    """Merge `subtree` into `red_state`, summing the counts of states reached by the same symbols."""
    stack = [(red_state, subtree)]
    while stack:
        target, source = stack.pop()
        target.counts.update(source.counts)
        for symbol, child in source.moves.items():
            if target.moves.setdefault(symbol, child) is not child:
                stack.append((target.moves[symbol], child))
