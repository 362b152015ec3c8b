"""Viterbi decoding of the minimum-cost path through a character lattice under a character n-gram model.

A state is a context: the last three symbols of the current word. After three consecutive unambiguous characters, or
an unambiguous word boundary, all paths share one state, so the lattice splits into independent segments. These are
decoded in batches, with one vectorised step per position. A long or repetitive segment is decoded sequentially with
memoised steps, so a run of one character costs one lookup per position once the relative state costs have converged.

Costs are integers, so the path is exactly optimal and does not depend on the other inputs in the batch.
"""

from __future__ import annotations

from array import array
from collections.abc import Sequence
from functools import cache, lru_cache

import numpy as np

from reviewtide.llm.words import offsets, run_start_mask, sort_with_indices

# The alphabet consists of an end-of-word symbol, a to z, and one symbol for all non-ASCII characters.
ORDER = 4
END, FOREIGN, SYMBOLS = 0, 27, 28

# Symbol for an arc that deletes its character. The model does not score it.
DROP = SYMBOLS

_CONTEXTS = SYMBOLS ** (ORDER - 1)
_COLUMNS = SYMBOLS + 1
_CONTEXT_BITS = _CONTEXTS.bit_length()
_FIXED_POINT_SCALE = 1 << 16
_POSITIONS_PER_BATCH = 1 << 15
_LONG_STRETCH, _LONG_RUN = 1024, 48


class ViterbiDecoder:
    """Viterbi decoder for character lattices.

    ``costs`` holds the cost of each symbol after each context, and ``arcs`` the (symbol, cost) pairs for each
    position type. A position's first arc must not be a ``DROP``, and all costs must be non-negative.
    """

    def __init__(self, costs: np.ndarray, arcs: Sequence[Sequence[tuple[int, float]]]):
        scaled_costs = np.rint(
            costs.reshape(_CONTEXTS, SYMBOLS) * _FIXED_POINT_SCALE
        ).astype(np.int32)
        self._costs = np.pad(scaled_costs, [(0, 0), (0, 1)]).ravel()
        self._arcs = [
            [(symbol, round(cost * _FIXED_POINT_SCALE)) for symbol, cost in group]
            for group in arcs
        ]
        self._symbols, self._prices = map(
            np.array, zip(*[arc for group in self._arcs for arc in group])
        )
        self._counts = np.array(list(map(len, arcs)))
        self._first = offsets(self._counts)
        # Pruning threshold: a context spans three symbols, so a state behind by more than their maximum cost can't win.
        self._hopeless = (ORDER - 1) * int(self._costs.max())

    def as_written(self, type_ids: np.ndarray) -> np.ndarray:
        """Return the symbol of the first arc at each position."""
        return self._symbols[self._first[:-1]].astype(np.uint8)[type_ids]

    def cheapest_path(self, type_ids: np.ndarray) -> np.ndarray:
        """Return the decoded symbol at each position. The last position must have ``END`` as its only arc."""
        decoded = self.as_written(type_ids)
        context_size = ORDER - 1
        symbols = np.append(np.full(context_size, END, np.uint8), decoded)
        has_one_arc = np.append(
            np.ones(context_size, bool), (self._counts == 1)[type_ids]
        )
        has_one_state = np.ones(len(type_ids) + 1, bool)
        for offset in range(context_size):
            window = slice(offset, offset + len(has_one_state))
            has_one_state = has_one_arc[window] & (
                has_one_state | (symbols[window] == END)
            )

        starts, ends = np.flatnonzero(has_one_state[:-1] != has_one_state[1:]).reshape(
            -1, 2
        ).T + [[0], [1]]
        contexts, lengths = np.zeros(len(starts), np.int64), ends - starts
        for offset in range(context_size):
            contexts = _build_transition_table()[
                contexts * _COLUMNS + symbols[starts + offset]
            ]

        cumulative_repeats = offsets(
            np.append([False, False], type_ids[2:] == type_ids[:-2])
        )
        repeats = cumulative_repeats[ends] - cumulative_repeats[starts]
        is_sequential = (lengths > _LONG_STRETCH) | (repeats >= _LONG_RUN) & (
            2 * repeats > lengths
        )
        for start, end, context in zip(
            *[column[is_sequential].tolist() for column in (starts, ends, contexts)]
        ):
            decoded[start:end] = self._step_by_step(type_ids[start:end], context)

        order = np.flatnonzero(~is_sequential)[np.argsort(-lengths[~is_sequential])]
        batch_starts = np.flatnonzero(
            run_start_mask(offsets(lengths[order])[:-1] // _POSITIONS_PER_BATCH)
        )
        for batch in np.split(order, batch_starts)[1:]:
            self._side_by_side(
                type_ids, starts[batch], lengths[batch], contexts[batch], decoded
            )
        return decoded

    def _side_by_side(
        self,
        type_ids: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        contexts: np.ndarray,
        decoded: np.ndarray,
    ) -> None:
        """Decode a batch of segments, sorted longest first, into ``decoded``. States stay sorted by segment."""
        segment_ids = np.arange(len(starts))
        costs = np.zeros(len(starts), np.int64)
        backpointers = []
        for step, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()
        ):
            positions = starts[:num_active] + step
            state_types = type_ids[positions].astype(np.intp)[
                segment_ids[: segment_ids.searchsorted(num_active)]
            ]
            counts = self._counts[state_types]
            parents = np.arange(len(state_types)).repeat(counts)
            arcs = (self._first[state_types] + counts - counts.cumsum())[
                parents
            ] + np.arange(len(parents))
            symbols = self._symbols[arcs]
            cells = (contexts * _COLUMNS)[parents] + symbols
            path_costs = costs[parents] + self._prices[arcs] + self._costs[cells]

            states, order = sort_with_indices(
                (segment_ids << _CONTEXT_BITS)[parents]
                | _build_transition_table()[cells]
            )
            run_starts = np.flatnonzero(run_start_mask(states))
            index_bits = len(order).bit_length()
            best = np.minimum.reduceat(
                path_costs[order] << index_bits | order, run_starts
            )
            states = states[run_starts]
            costs = best >> index_bits
            survivors = best & (1 << index_bits) - 1
            segment_ids = states >> _CONTEXT_BITS
            contexts = states & (1 << _CONTEXT_BITS) - 1
            backpointers.append(
                (
                    positions,
                    parents[survivors].astype(np.int32),
                    symbols[survivors].astype(np.uint8),
                )
            )

        # Backtrack. Each segment has one final state, and segments that end at a step hold that step's last states.
        path = np.zeros(0, np.int32)
        for positions, parents, symbols in reversed(backpointers):
            path = np.concatenate(
                [
                    path,
                    np.arange(len(parents) - len(positions) + len(path), len(parents)),
                ]
            )
            decoded[positions], path = symbols[path], parents[path]

    def _step_by_step(self, type_ids: np.ndarray, context: int) -> list[int]:
        advance = lru_cache(_LONG_STRETCH)(self._advance)
        frontier = array("q", [context]).tobytes()
        backpointers = []
        for type_id in type_ids.tolist():
            frontier, step_backpointers = advance(frontier, type_id)
            backpointers.append(step_backpointers)
        state, symbols = 0, []
        for step_backpointers in reversed(backpointers):
            state, symbol = divmod(step_backpointers[state], _COLUMNS)
            symbols.append(symbol)
        return symbols[::-1]

    def _advance(self, frontier: bytes, type_id: int) -> tuple[bytes, array]:
        """Return the next frontier of packed (relative cost, context) states and its (parent, symbol) backpointers."""
        costs = self._costs.data
        successors = _build_transition_table().data
        candidates = {}
        for parent, state in enumerate(array("q", frontier)):
            path_cost, context = divmod(state, _CONTEXTS)
            for symbol, arc_cost in self._arcs[type_id]:
                cell = context * _COLUMNS + symbol
                successor = successors[cell]
                cost = path_cost + arc_cost + costs[cell]
                if successor not in candidates or cost < candidates[successor][0]:
                    candidates[successor] = cost, parent * _COLUMNS + symbol
        min_cost = min(candidates.values())[0]
        states = array("q")
        backpointers = array("i")
        for context, (cost, backpointer) in candidates.items():
            if cost - min_cost <= self._hopeless:
                states.append((cost - min_cost) * _CONTEXTS + context)
                backpointers.append(backpointer)
        return states.tobytes(), backpointers


@cache
def _build_transition_table() -> np.ndarray:
    """Build a flat lookup table from (context, symbol) to the next context."""
    contexts = np.arange(_CONTEXTS, dtype=np.int32)
    table = (
        contexts[:, None] * SYMBOLS + np.arange(_COLUMNS, dtype=np.int32)
    ) % _CONTEXTS
    table[:, END], table[:, DROP] = 0, contexts
    return table.ravel()
