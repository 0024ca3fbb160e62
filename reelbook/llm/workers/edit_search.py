"""Find the minimum-cost edits that make a conversation well formed, using iterative-deepening A*.

A conversation is modelled as a state machine whose *state* depends on the roles seen so far. A
*layer* represents one row or a block of rows, and lists the *moves* available from each state in
the ASCII order of their edits. A repair is a path from `START` to `END` with one move per layer.
"""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import lru_cache, partial
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)

# The next state for each (state, role initial) pair, and the role expected in each state.
_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
_EXPECTED_ROLE = {
    START: "user",
    AFTER_SYSTEM: "user",
    AFTER_USER: "assistant",
    AFTER_ASSISTANT: "user",
}
_ACCEPTING_STATES = (START, AFTER_ASSISTANT)

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
DELETE, INSERT, KEEP, REROLE = "DIKR"

# A third consecutive insertion would only return to the state reached by the first.
_MAX_INSERTIONS = 2

_CACHE_SIZE = 2**14


@dataclass(frozen=True)
class EditCosts:
    """Per-edit costs and the penalty for retaining a `truncated` row. `KEEP` has no base cost."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(astuple(self)) < 0 or self.insert < 1:
            raise ValueError(
                "Costs must not be negative, and an insertion must cost something"
            )


class Edit(NamedTuple):
    """An edit operation: its one-letter code, the role it assigns (if any), and its cost."""

    letter: str
    role: str | None
    cost: int


class Move(NamedTuple):
    """A transition through a layer to state `exit`. Only row-level moves populate `edits`."""

    exit: int
    cost: int
    edits: tuple[Edit, ...] = ()

    def then(self, edit: Edit, state: int) -> "Move":
        """Return a new move that appends `edit` and ends in `state`."""
        return Move(state, self.cost + edit.cost, (*self.edits, edit))

    @property
    def letters(self) -> str:
        """The concatenated one-letter codes of the edits."""
        return "".join(edit.letter for edit in self.edits)


Layer = Sequence[Sequence[Move]]


class IdaStarSearch:
    """Iterative-deepening A* (Korf, 1985) through `layers` to the state `goal`.

    A depth-first search prunes a path once its cost plus a lower bound on the remaining cost
    exceeds the current bound. If no path reaches the goal, the bound is raised to the lowest pruned
    cost. The first path found therefore has minimum cost, with ties broken by ASCII order.

    The transposition table stores a lower bound on the remaining cost for each depth and state. It
    is initialized from the cheapest move of each remaining layer and raised after every failure,
    so a failed state is only revisited with a larger budget.
    """

    def __init__(self, layers: Sequence[Layer], goal: int):
        self._layers = layers
        min_costs = [
            min(move.cost for moves in layer for move in moves) for layer in layers
        ]
        estimates = list(accumulate(reversed(min_costs)))[::-1]
        # States before AFTER_USER are unreachable after the first user turn, and END is terminal.
        max_state = goal if goal < AFTER_USER else AFTER_ASSISTANT
        self._table = [
            [cost if s <= max_state else math.inf for s in STATES] for cost in estimates
        ]
        self._table.append([0 if state == goal else math.inf for state in STATES])

    def path_from(self, state: int) -> list[Move] | None:
        """Return the optimal path from `state`, or None if the goal is unreachable."""
        while (bound := self._table[0][state]) < math.inf:
            if (path := self._descend(0, state, bound)) is not None:
                return path
        return None

    def _descend(self, depth: int, state: int, budget: float) -> list[Move] | None:
        if depth == len(self._layers):
            return []
        min_cost = math.inf
        next_bounds = self._table[depth + 1]
        for move in self._layers[depth][state]:
            if move.cost + next_bounds[move.exit] <= budget:
                subpath = self._descend(depth + 1, move.exit, budget - move.cost)
                if subpath is not None:
                    return [move, *subpath]
            min_cost = min(min_cost, move.cost + next_bounds[move.exit])
        self._table[depth][state] = min_cost
        return None


def row_layer(costs: EditCosts, kind: str) -> Layer:
    """Build the layer for a row whose `kind` has the format `<fault>:<role initial>`.

    Each move consists of any insertions before the row, followed by the edit to the row itself. A
    move that ends the conversation also includes any insertions after the row.
    """
    fault, _, role_initial = kind.partition(":")
    layer = []
    for state in _EXPECTED_ROLE:
        moves = [
            move
            for prefix in _insertions(costs, Move(state, 0))
            for move in _row_edits(costs, prefix, fault, role_initial)
        ]
        end_candidates = [
            candidate for move in moves for candidate in _insertions(costs, move)
        ]
        moves += [
            move._replace(exit=END)
            for move in end_candidates
            if move.exit in _ACCEPTING_STATES
        ]
        moves.sort(key=lambda move: (move.cost, move.letters), reverse=True)
        best_by_exit = {move.exit: move for move in moves}
        layer.append(sorted(best_by_exit.values(), key=lambda move: move.letters))
    return [*layer, []]


def block_layer(written: str) -> Layer:
    """Deserialize a layer from the JSON produced by `summarize`."""
    return [[Move(*move) for move in moves] for moves in json.loads(written)]


def summarize(layers: Sequence[Layer]) -> str:
    """Merge `layers` into one JSON-encoded layer of the optimal moves between each state pair."""
    searches = [IdaStarSearch(layers, goal) for goal in STATES]

    def find_moves_from(state: int) -> list[tuple[int, int]]:
        paths = filter(None, (search.path_from(state) for search in searches))
        sorted_paths = sorted(paths, key=partial(_choice_indices, layers, state))
        return [
            (path[-1].exit, sum(move.cost for move in path)) for path in sorted_paths
        ]

    return json.dumps(list(map(find_moves_from, STATES)))


def states_between(
    layers: Sequence[Layer], entry: int, goal: int
) -> list[tuple[int, int]]:
    """Return the entry and exit states of each layer along the optimal path."""
    exits = [move.exit for move in IdaStarSearch(layers, goal).path_from(entry)]
    return list(zip([entry, *exits], exits, strict=False))


def edits_between(layers: Sequence[Layer], entry: int, goal: int) -> list[tuple]:
    """Return `(row, step, *edit)` for each `Edit` on the optimal path through row layers."""
    path = enumerate(IdaStarSearch(layers, goal).path_from(entry))
    return [
        (row, step, *edit) for row, move in path for step, edit in enumerate(move.edits)
    ]


def answer_batches(
    question: Callable,
    read_layer: Callable[[str], Layer],
    result: pa.DataType,
    batches: Iterable[pa.Array],
) -> Iterator[pa.Array]:
    """Apply the `question` function to each struct of serialized layers and extra arguments.

    Results are cached because most conversations follow one of a few role and fault patterns.
    """
    read_layer = lru_cache(_CACHE_SIZE)(read_layer)

    @lru_cache(_CACHE_SIZE)
    def evaluate(layers: tuple[str, ...], *args):
        return question(list(map(read_layer, layers)), *args)

    for batch in batches:
        layers, *args = (field.to_pylist() for field in batch.flatten())
        yield pa.array(list(map(evaluate, map(tuple, layers), *args)), result)


def _insertions(costs: EditCosts, move: Move) -> Iterator[Move]:
    yield move
    for _ in range(_MAX_INSERTIONS):
        role = _EXPECTED_ROLE[move.exit]
        move = move.then(
            Edit(INSERT, role, costs.insert), _TRANSITIONS[move.exit, role[0]]
        )
        yield move


def _row_edits(
    costs: EditCosts, prefix: Move, fault: str, role_initial: str
) -> Iterator[Move]:
    state = prefix.exit
    yield prefix.then(Edit(DELETE, None, costs.delete), state)
    if fault not in (BLANK, DUPLICATE):
        role = _EXPECTED_ROLE[state]
        penalty = costs.truncated * (fault == TRUNCATED)
        if (state, role_initial) in _TRANSITIONS:
            yield prefix.then(
                Edit(KEEP, None, penalty), _TRANSITIONS[state, role_initial]
            )
        yield prefix.then(
            Edit(REROLE, role, costs.rerole + penalty), _TRANSITIONS[state, role[0]]
        )


def _choice_indices(layers: Sequence[Layer], entry: int, path: list[Move]) -> list[int]:
    """Return the index of the move taken in each layer, as a key for sorting paths by edits."""
    steps = zip(layers, [entry, *(move.exit for move in path[:-1])], path, strict=True)
    return [layer[state].index(move) for layer, state, move in steps]
