"""Weighted CYK parser that finds the minimum-cost edits to make a conversation well formed.

A well-formed conversation is either empty or an optional system turn followed by user/assistant
pairs. Between two rows, the repaired conversation is in a *state*: `^` before the first turn, the
initial of the most recent role, or `$` after the end. A nonterminal is a pair of states and derives
any span of rows that can be edited to transition from the first to the second. The grammar is
in Chomsky normal form, with a rule pr -> pq qr for any three states, and a rule for each row edit.

Each row is encoded as a terminal: its role initial (x for an invalid role), uppercased if the text is
truncated, or d if the row must be deleted. `$` ends the conversation. A cell maps each nonterminal to its
minimum cost and the lexicographically smallest audit (string of edit codes, in order) with that cost.

Insertions are attached to the following terminal, so no audit of a span is a prefix of another.
The smallest audit of a span is therefore the concatenation of the smallest audits of its parts.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain, cycle

Cell = dict[str, tuple[int, str]]

WHOLE, END, DISCARD = "^$", "$", "d"

_ROLE_TRANSITIONS = ("^s", "^u", "su", "ua", "au", "^$", "a$")
_NONTERMINALS = [
    "^^",
    "^s",
    "ss",
    *(from_state + to_state for from_state in "^sua" for to_state in "ua$"),
]
_RULES = [
    (left[0] + right[1], left, right)
    for left in _NONTERMINALS
    for right in _NONTERMINALS
    if left[1] == right[0]
]
_CHART_ROWS = 12
_MAX_CELLS = 20_000


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit type, plus a penalty for `truncated` rows that are not deleted. Keeping a row is free.

    Inserted turns have no text. To keep them out of training data, set `insert` higher than `delete`.
    """

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "No cost may be negative, and free insertions would leave no least repair"
            )

    def by_edit(self) -> dict[str, int]:
        return {"K": 0, "R": self.rerole, "D": self.delete, "I": self.insert}


class CykParser:
    """CYK parser that caches chart cells by terminal string to avoid reparsing identical spans."""

    def __init__(self, costs: EditCosts = EditCosts()) -> None:
        self._terminals = {
            terminal: _apply_insertion_closure(
                _build_terminal_cell(terminal, costs), costs
            )
            for terminal in "suaxSUAXd$"
        }
        self._chart = dict(self._terminals)

    def parse(self, terminals: str) -> Cell:
        """Parse a non-empty span and return its cell.

        Filling a chart takes cubic time, so spans are parsed in chunks of `_CHART_ROWS` rows and combined with
        `merge_cells`. The result is exact because this grammar can split any derivation between any two rows.
        """
        return merge_cells(
            [
                self._fill(terminals[i : i + _CHART_ROWS])
                for i in range(0, len(terminals), _CHART_ROWS)
            ]
        )

    def _fill(self, terminals: str) -> Cell:
        if len(self._chart) > _MAX_CELLS:
            self._chart = dict(self._terminals)
        chart = self._chart
        for length in range(2, len(terminals) + 1):
            for start in range(len(terminals) - length + 1):
                if (span := terminals[start : start + length]) not in chart:
                    splits = (
                        _apply_binary_rules(chart[span[:i]], chart[span[i:]])
                        for i in range(1, length)
                    )
                    chart[span] = _select_min_cost(chain.from_iterable(splits))
        return chart[terminals]


def merge_cells(cells: Sequence[Cell]) -> Cell:
    """Merge the cells of adjacent spans into one using a bottom-up pairwise reduction."""
    while len(cells) > 1:
        pairs = (cells[i : i + 2] for i in range(0, len(cells), 2))
        cells = [
            _select_min_cost(_apply_binary_rules(*pair)) if len(pair) == 2 else pair[0]
            for pair in pairs
        ]
    return cells[0]


def get_role_initials(nonterminal: str, n_turns: int) -> str:
    """Return the role initials of the `n_turns` turns that `nonterminal` derives, alternating back from its end state."""
    from_state, to_state = nonterminal
    initials = "".join(
        initial
        for initial, _ in zip(cycle("ua" if to_state == "u" else "au"), range(n_turns))
    )[::-1]
    return (
        f"s{initials[1:]}"
        if from_state == "^" and initials.startswith("a")
        else initials
    )


def _build_terminal_cell(terminal: str, costs: EditCosts) -> Cell:
    if terminal == END:
        return {
            transition: (0, "")
            for transition in _ROLE_TRANSITIONS
            if transition[1] == END
        }
    edits = [(state * 2, (costs.delete, "D")) for state in "^sua"]
    if terminal != DISCARD:
        penalty = costs.truncated * terminal.isupper()
        edits += [
            (transition, (penalty, "K"))
            for transition in _ROLE_TRANSITIONS
            if transition[1] == terminal.lower()
        ]
        edits += [
            (transition, (costs.rerole + penalty, "R"))
            for transition in _ROLE_TRANSITIONS
            if transition[1] in "ua"
        ]
    return _select_min_cost(edits)


def _apply_insertion_closure(cell: Cell, costs: EditCosts) -> Cell:
    """Extend `cell` with the derivations reachable by inserting turns before its span."""
    insertion_cell = {
        transition: (costs.insert, "I")
        for transition in _ROLE_TRANSITIONS
        if transition[1] in "ua"
    }
    while (
        expanded_cell := _select_min_cost(
            chain(cell.items(), _apply_binary_rules(insertion_cell, cell))
        )
    ) != cell:
        cell = expanded_cell
    return cell


def _apply_binary_rules(
    left_cell: Cell, right_cell: Cell
) -> list[tuple[str, tuple[int, str]]]:
    return [
        (
            parent,
            (
                left_cell[left][0] + right_cell[right][0],
                left_cell[left][1] + right_cell[right][1],
            ),
        )
        for parent, left, right in _RULES
        if left in left_cell and right in right_cell
    ]


def _select_min_cost(derivations: Iterable[tuple[str, tuple[int, str]]]) -> Cell:
    return dict(sorted(derivations, reverse=True))
