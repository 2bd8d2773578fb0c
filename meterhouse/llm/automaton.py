"""A weighted automaton with failure arcs, used to score text with a backoff language model.

See Allauzen, Mohri and Roark, "Generalized algorithms for constructing statistical language models", 2003.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

ROOT = 0

_LANE_TOKENS = 128


@dataclass(frozen=True)
class BackoffAutomaton:
    """An automaton whose states are n-gram contexts. :data:`ROOT`, the empty context, has an arc for every symbol.

    ``arcs`` is keyed by ``state * n_symbols + symbol``. A state with no arc for the next symbol
    backs off along its failure arc to a shorter context and retries. Weights are summed along a path.
    """

    n_symbols: int
    arcs: pd.Index
    arc_targets: np.ndarray
    arc_weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray
    longest_context: int

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one symbol and return the next states and transition weights."""
        states, weights, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        for _ in range(self.longest_context + 1):
            arc_ids = self.arcs.get_indexer(
                states[pending] * self.n_symbols + symbols[pending]
            )
            has_arc = arc_ids >= 0
            matched = pending[has_arc]
            arc_ids = arc_ids[has_arc]
            pending = pending[~has_arc]
            weights[matched] += self.arc_weights[arc_ids]
            states[matched] = self.arc_targets[arc_ids]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return states, weights

    def traverse(self, symbols: np.ndarray) -> np.ndarray:
        """Return the weight of each symbol when the sequence is consumed left to right from the root.

        The input is split into lanes that advance in lockstep. A state depends only on the last few
        symbols, so warming up a lane on those symbols reproduces the previous lane's final state.
        """
        warmup_steps = self.longest_context
        starts = np.arange(0, len(symbols), _LANE_TOKENS)
        states = np.full(len(starts), ROOT)
        weights = np.empty((_LANE_TOKENS, len(starts)))
        for offset in range(-warmup_steps, 0):
            states[1:], _ = self.step(states[1:], symbols[starts[1:] + offset])
        for offset in range(_LANE_TOKENS):
            states, weights[offset] = self.step(
                states, symbols.take(starts + offset, mode="clip")
            )
        return weights.T.ravel()[: len(symbols)]
