"""Find the minimum-cost edits that make roles alternate in message segments, breaking ties by prefix doubling.

A node is a position between two messages, the current state, and the segment's required exit state. Dynamic
programming computes each node's remaining cost and hence its optimal arcs. Nodes are then ranked by the first 1, 2,
4, ... op codes of their lexicographically smallest edit script (the audit string), using pointer jumping. Ranks break
ties between equal-cost paths and pointers locate any step of the chosen path, so no script is built for comparison.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

import numpy as np

from firmsift.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

# States of the automaton that accepts role initials matching `(s?(ua)+)?`.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# Per state: the role an edit can supply, the resulting state, and the insertions needed to reach an accepting state.
EXPECTED_ROLES = "user", "user", "assistant", "user"
STATE_AFTER_EXPECTED = np.array([AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER])
N_MISSING = np.array([0, 2, 1, 0])
# Codes for the first fault found in a message; SOUND means none.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
# Edit operations, in alphabetical order of their op codes.
EDIT_OP_CODES = np.frombuffer(b"DIKR", np.uint8)
DELETE, INSERT, KEEP, REROLE = range(4)


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a message is free; `truncated` is added per truncated message that is not deleted."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert < 1:
            raise ValueError(
                "no cost may be negative, and an insertion must cost something"
            )


class EditPaths:
    """Minimum-cost paths from each entry state to each exit state for a batch of segments, with lexicographic ties.

    `costs` and `ranks` are indexed by segment, entry state and exit state; the cost is infinite if no path exists. A
    path ends with the edit of the last message, so no edit script of a segment is a prefix of another, and the rank
    order holds regardless of what follows.
    """

    def __init__(
        self,
        role_initials: np.ndarray,
        faults: np.ndarray,
        offsets: np.ndarray,
        edit_costs: EditCosts,
    ) -> None:
        self._first_places = offsets[:-1] + np.arange(len(offsets) - 1)
        self._nodes = np.arange(
            (len(role_initials) + len(offsets) - 1) * len(STATES) ** 2, dtype=np.int32
        )
        self._nodes = self._nodes.reshape(-1, len(STATES), len(STATES))
        positions = np.arange(len(role_initials)) + parent_indices(offsets)
        targets, arc_costs = self._arcs(positions, role_initials, faults, edit_costs)
        remaining = self._remaining_costs(positions, offsets, targets, arc_costs)

        # An op code and a state identify an arc, so a node's smallest edit script starts with its first optimal arc.
        sources = self._nodes[positions]
        best_edits = (arc_costs + remaining[targets]).argmin(axis=0)
        has_path = np.isfinite(remaining[sources])
        self._edits, pointers = np.full(self._nodes.size, -1), self._nodes.flatten()
        self._edits[sources[has_path]] = best_edits[has_path]
        pointers[sources[has_path]] = np.take_along_axis(
            targets, best_edits[None], axis=0
        )[0][has_path]

        ranks = self._edits + 1
        self._lengths = (self._edits >= 0).astype(np.int64)
        self._jumps = []
        while (self._edits[pointers] >= 0).any():
            self._jumps.append(pointers)
            ranks = np.unique(
                ranks * (ranks.max() + 1) + ranks[pointers], return_inverse=True
            )[1]
            self._lengths = self._lengths + self._lengths[pointers]
            pointers = pointers[pointers]
        self.costs, self.ranks = (
            remaining[self._nodes[self._first_places]],
            ranks[self._nodes[self._first_places]],
        )

    def steps(
        self, entry_states: np.ndarray, exit_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return one path per segment, concatenated: each step's segment, edit, message index and source state."""
        start_nodes = self._nodes[self._first_places, entry_states, exit_states]
        lengths = self._lengths[start_nodes]
        segments = parent_indices(lengths_to_offsets(lengths))
        step_indices = concat_ranges(0, lengths)
        nodes = start_nodes[segments]
        for level, jump in enumerate(self._jumps):
            nodes = np.where(step_indices >> level & 1, jump[nodes], nodes)
        positions, states, _ = np.unravel_index(nodes, self._nodes.shape)
        return (
            segments,
            self._edits[nodes],
            positions - self._first_places[segments],
            states,
        )

    def _arcs(
        self,
        positions: np.ndarray,
        role_initials: np.ndarray,
        faults: np.ndarray,
        edit_costs: EditCosts,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the target node and cost of every arc, indexed by edit, message, state and exit state."""
        states = np.array(STATES)
        current_pos = positions[:, None]
        next_pos = positions[:, None] + 1
        is_system_prompt = (role_initials[:, None] == ord("s")) & (states == START)
        is_valid_role = is_system_prompt | (
            role_initials[:, None] == [ord(role[0]) for role in EXPECTED_ROLES]
        )
        keep_cost = np.select(
            [faults == SOUND, faults == TRUNCATED], [0, edit_costs.truncated], np.inf
        )[:, None]
        arcs = {
            DELETE: (self._nodes[next_pos, states], edit_costs.delete),
            INSERT: (self._nodes[current_pos, STATE_AFTER_EXPECTED], edit_costs.insert),
            KEEP: (
                self._nodes[
                    next_pos,
                    np.where(is_system_prompt, AFTER_SYSTEM, STATE_AFTER_EXPECTED),
                ],
                np.where(is_valid_role, keep_cost, np.inf),
            ),
            REROLE: (
                self._nodes[next_pos, STATE_AFTER_EXPECTED],
                keep_cost + edit_costs.rerole,
            ),
        }
        targets, costs = zip(*arcs.values())
        return np.stack(targets), np.stack(np.broadcast_arrays(*costs))[..., None]

    def _remaining_costs(
        self,
        positions: np.ndarray,
        offsets: np.ndarray,
        targets: np.ndarray,
        arc_costs: np.ndarray,
    ) -> np.ndarray:
        """Compute each node's cost to its exit state in a backward pass over messages, vectorized across segments."""
        lengths = np.diff(offsets)
        remaining = np.full(self._nodes.size, np.inf)
        remaining[
            self._nodes[self._first_places + lengths].diagonal(axis1=1, axis2=2)
        ] = 0
        for offset_from_end in range(1, lengths.max(initial=0) + 1):
            messages = offsets[1:][lengths >= offset_from_end] - offset_from_end
            sources = self._nodes[positions[messages]]
            successors = targets[:, messages]
            costs = arc_costs[:, messages]
            # Relax once without insertions, then once for each of up to two; a third would revisit the same state.
            for _ in range(3):
                remaining[sources] = (costs + remaining[successors]).min(axis=0)
        return remaining


def best_exit_states(
    costs: np.ndarray, ranks: np.ndarray, edit_costs: EditCosts
) -> np.ndarray:
    """Return each full conversation's cheapest exit state, including trailing insertions; the lowest rank wins ties."""
    return np.lexsort(
        (ranks[:, START], costs[:, START] + N_MISSING * edit_costs.insert)
    )[:, 0]
