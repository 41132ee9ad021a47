"""Find the minimum-cost edits that make turns alternate, as a shortest path in a layered graph.

A node is the dialogue state between two turns, and an edge holds the edits applied to one turn. A
path's weight is packed into a single big integer. The high digits hold the cost. A fixed number of
low base-256 digits hold the edit initials from left to right, padded with zeros. The smallest
integer is therefore the minimum-cost path, with ties broken lexicographically by edit initials.

Long sequences are solved in segments. Two different paths through a segment differ in a letter
within it, so a segment can be summarised by the cost and lexicographic rank for each pair of
boundary states. Such a summary is itself a layer of edges, so the same search merges segments.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

START, PROMPTED, ASKED, ANSWERED = STATES = range(4)
# Sentinel last state: the conversation ends here, and is completed with inserts if needed.
END = -1

# A turn's symbol is its role initial or OTHER_ROLE, in upper case if the turn is truncated.
OTHER_ROLE, UNUSABLE = "o", "x"


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for retaining a ``truncated`` turn. Keep is free."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "edits must cost at least 1, and a truncated turn at least 0"
            )


class Edge(NamedTuple):
    """A state transition. ``roles`` holds the resulting role initial for each edit in ``letters``."""

    source: int
    target: int
    cost: int
    letters: bytes
    roles: str = ""


def turn_edges(symbol: str, costs: EditCosts) -> list[Edge]:
    """Return all candidate edges for one turn, allowing at most one insert before it.

    Two consecutive inserts would only add an empty exchange, and an insert before a deletion loses
    the tie-break to the same insert after it.
    """
    deletions = [Edge(state, state, costs.delete, b"D", "-") for state in STATES]
    if symbol == UNUSABLE:
        return deletions
    initial = symbol.lower()
    penalty = costs.truncated * symbol.isupper()
    retain_edges = [Edge(START, PROMPTED, penalty, b"K", "s")] if initial == "s" else []
    for state in STATES:
        next_role, next_state = _next_role_and_state(state)
        cost, letter = (
            (penalty, b"K") if initial == next_role else (penalty + costs.rerole, b"R")
        )
        retain_edges.append(Edge(state, next_state, cost, letter, next_role))
    inserts = [
        Edge(
            state,
            edge.target,
            costs.insert + edge.cost,
            b"I" + edge.letters,
            next_role + edge.roles,
        )
        for state, (next_role, next_state) in zip(
            STATES, map(_next_role_and_state, STATES)
        )
        for edge in retain_edges
        if edge.source == next_state
    ]
    return deletions + retain_edges + inserts


def find_min_cost_path(
    layers: Sequence[list[Edge]], first_state: int, last_state: int, costs: EditCosts
) -> list[Edge]:
    """Return the minimum-cost path between two states, with one edge per layer.

    If ``last_state`` is ``END``, a closing edge that completes the conversation is appended.
    """
    if last_state == END:
        missing_roles = {START: "", PROMPTED: "ua", ASKED: "a", ANSWERED: ""}
        closing_edges = [
            Edge(state, END, costs.insert * len(roles), b"I" * len(roles), roles)
            for state, roles in missing_roles.items()
        ]
        layers = [*layers, closing_edges]
    _, letters = _decode_weight(
        _min_path_weights(layers, last_state)[first_state], layers
    )
    path, state, offset = [], first_state, 0
    for edges in layers:
        edge = next(
            e
            for e in edges
            if e.source == state and letters.startswith(e.letters, offset)
        )
        path.append(edge)
        state, offset = edge.target, offset + len(edge.letters)
    return path


def summarise_layers(layers: Sequence[list[Edge]]) -> list[list[int]]:
    """Return source, target, cost and lexicographic rank of the best path for each state pair."""
    paths = [
        (first_state, last_state, *_decode_weight(weight, layers))
        for last_state in STATES
        for first_state, weight in _min_path_weights(layers, last_state).items()
    ]
    return [
        [*path[:3], rank]
        for rank, path in enumerate(sorted(paths, key=lambda path: path[3]), 1)
    ]


def summary_to_edges(summary: Sequence[Sequence[int]]) -> list[Edge]:
    """Convert the result of :func:`summarise_layers` to one layer, using the ranks as letters."""
    return [
        Edge(source, target, cost, bytes([rank]))
        for source, target, cost, rank in summary
    ]


def _next_role_and_state(state: int) -> tuple[str, int]:
    """Return the next expected role initial and the state it leads to."""
    return ("a", ANSWERED) if state == ASKED else ("u", ASKED)


def _min_path_weights(layers: Sequence[list[Edge]], last_state: int) -> dict[int, int]:
    """Return the minimum path weight to ``last_state`` from each state that can reach it."""
    bits = 8 * _max_path_letters(layers)
    letter_mask = (1 << bits) - 1
    weights = {last_state: 0}
    for edges in reversed(layers):
        suffix_weights, weights = weights, {}
        for source, target, cost, letters, _ in edges:
            if target in suffix_weights:
                suffix = suffix_weights[target]
                packed_letters = (
                    int.from_bytes(letters) << bits | suffix & letter_mask
                ) >> 8 * len(letters)
                weight = (cost + (suffix >> bits)) << bits | packed_letters
                weights[source] = min(weight, weights.get(source, weight))
    return weights


def _max_path_letters(layers: Sequence[list[Edge]]) -> int:
    """Return an upper bound on the letters in a path, given at most two per edge."""
    return 2 * len(layers)


def _decode_weight(weight: int, layers: Sequence[list[Edge]]) -> tuple[int, bytes]:
    cost, packed_letters = divmod(weight, 256 ** _max_path_letters(layers))
    return cost, packed_letters.to_bytes(_max_path_letters(layers))
