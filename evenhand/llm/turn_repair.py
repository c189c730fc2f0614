"""Minimum-cost repair of a conversation's role sequence to conform to a chat format."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

START = ""

# Maps each state to its ``(next state, cost, label)`` transitions, in priority order.
Step = Mapping[str, Sequence[tuple[str, int, Any]]]


def _default_transitions() -> dict[str, tuple[str, ...]]:
    return {
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant",),
    }


class TurnEdit(NamedTuple):
    """The edit for one turn: its assigned role, merge flag, and empty turns inserted before it."""

    role: str
    merged: bool
    inserted: tuple[str, ...]


@dataclass(frozen=True)
class TurnRules:
    """A state machine whose state is the previous turn's role, plus the cost of each repair.

    Attributes:
        follows: Allowed next roles for each state, including :data:`START`.
        final: Roles allowed to end a conversation.
        assignable: Roles that a turn may be relabelled to.
        merge_cost: Cost of merging a turn into the previous turn when their roles match.
        insert_cost: Cost of inserting an empty turn.
        relabel_cost, guess_cost: Cost of relabelling a known and an unknown role, respectively.
    """

    follows: Mapping[str, Sequence[str]] = field(default_factory=_default_transitions)
    final: Sequence[str] = ("assistant",)
    assignable: Sequence[str] = ("user", "assistant")
    merge_cost: int = 1
    insert_cost: int = 2
    relabel_cost: int = 4
    guess_cost: int = 1

    def fillers(self, state: str, targets: Sequence[str]) -> tuple[str, ...] | None:
        """Return the shortest role sequence from ``state`` to a target, or None if unreachable."""
        queue = [(state, ())]
        for current_state, path in queue:
            if current_state in targets:
                return path
            unvisited = [
                role for role in self.follows[current_state] if role not in dict(queue)
            ]
            queue += [(role, (*path, role)) for role in unvisited]
        return None

    def step(self, original_role: str | None) -> Step:
        """Build the transitions for a turn with ``original_role`` (None if unknown)."""
        change_cost = self.guess_cost if original_role is None else self.relabel_cost
        role_costs = [(original_role, 0)] if original_role else []
        role_costs += [
            (role, change_cost) for role in self.assignable if role != original_role
        ]
        transitions_by_state = {state: [] for state in self.follows}
        for state, transitions in transitions_by_state.items():
            for role, cost in role_costs:
                if role == state:
                    transitions.append(
                        (role, cost + self.merge_cost, TurnEdit(role, True, ()))
                    )
                predecessors = [
                    source
                    for source, allowed in self.follows.items()
                    if role in allowed
                ]
                if (inserted := self.fillers(state, predecessors)) is not None:
                    total_cost = cost + self.insert_cost * len(inserted)
                    transitions.append(
                        (role, total_cost, TurnEdit(role, False, inserted))
                    )
        return transitions_by_state

    def closing_step(self) -> Step:
        """Build the final transitions back to :data:`START`, inserting empty turns as needed."""
        inserted_by_state = {
            state: self.fillers(state, self.final) for state in self.follows
        }
        if None in inserted_by_state.values():
            raise ValueError("Every role must be able to lead to a final one.")
        return {
            state: [
                (
                    START,
                    self.insert_cost * len(inserted),
                    TurnEdit(START, False, inserted),
                )
            ]
            for state, inserted in inserted_by_state.items()
        }


def find_min_cost_paths(
    start_state: str, steps: Iterable[Step]
) -> list[tuple[str, int, list]]:
    """Return ``(state, cost, labels)`` for the minimum-cost path to each reachable end state.

    Ties go to the path that first takes a higher-priority transition, and results are returned in
    the same priority order. They can therefore be used as one state's transitions in a larger
    search, which then selects the same path as a single search over all the steps.
    """
    paths = [(start_state, 0, None)]
    for step in steps:
        best_paths = {}
        for state, path_cost, backpointer in paths:
            for target, cost, label in step[state]:
                if target not in best_paths or path_cost + cost < best_paths[target][1]:
                    best_paths.pop(target, None)
                    best_paths[target] = (
                        target,
                        path_cost + cost,
                        (label, backpointer),
                    )
        paths = list(best_paths.values())

    def backtrack_labels(backpointer: tuple | None) -> list:
        labels = []
        while backpointer:
            label, backpointer = backpointer
            labels.append(label)
        return labels[::-1]

    return [
        (state, cost, backtrack_labels(backpointer))
        for state, cost, backpointer in paths
    ]
