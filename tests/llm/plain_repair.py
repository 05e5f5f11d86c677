"""Reference implementation of conversation repair that uses no grammar, for validating the operator."""

import hashlib
import re
from itertools import pairwise

ROLE_TRANSITIONS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLE_NAMES = {"u": "user", "a": "assistant"}


def detect_faults(rows):
    seen = set()
    for _, role, text in rows:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        yield (
            "blank"
            if not last_char
            else (
                "duplicate"
                if (role, text) in seen
                else None if last_char in ".!?" else "truncated"
            )
        )
        seen.add((role, text))


def find_min_cost_repair(
    rows, faults, relabel_cost=2, delete_cost=3, insert_cost=2, truncation_cost=1
):
    """Return the cost, audit trail and lines of the minimum-cost repair.

    Uses dynamic programming, tracking the best repair of each suffix for each preceding role.
    """

    def relax_insertions(best):
        for _ in range(3):
            for prev_role, next_role in [("", "u"), ("s", "u"), ("u", "a"), ("a", "u")]:
                if next_role in best:
                    cost, audit, lines = best[next_role]
                    candidate = (
                        cost + insert_cost,
                        f"I{audit}",
                        (f"{ROLE_NAMES[next_role]}:", *lines),
                    )
                    best[prev_role] = min(best.get(prev_role, candidate), candidate)
        return best

    best = relax_insertions(dict.fromkeys(["", "a"], (0, "", ())))
    for (_, role, text), fault in reversed(list(zip(rows, faults))):
        repairs = {
            prev_role: [(delete_cost + cost, f"D{audit}", lines)]
            for prev_role, (cost, audit, lines) in best.items()
        }
        relabel_edits = [("R", relabel_cost, name) for name in ROLE_NAMES.values()]
        edits = (
            [] if fault in ("blank", "duplicate") else [("K", 0, role), *relabel_edits]
        )
        for prev_role, candidates in repairs.items():
            for edit, edit_cost, name in edits:
                if name and name[0] in ROLE_TRANSITIONS[prev_role]:
                    cost, audit, lines = best[name[0]]
                    candidates.append(
                        (
                            cost + edit_cost + truncation_cost * bool(fault),
                            edit + audit,
                            (f"{name}:{text}", *lines),
                        )
                    )
        best = relax_insertions(
            {prev_role: min(candidates) for prev_role, candidates in repairs.items()}
        )
    return best[""]


def reference_report(conv_id, turns, costs=()):
    """Build the expected report for one conversation from its (turn, role, text) rows, given in any order."""
    normalized_turns = ((turn, role or "", text or "") for turn, role, text in turns)
    rows = sorted(normalized_turns, key=lambda row: (row[0] is not None, row))
    faults = list(detect_faults(rows))
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    cost, audit, lines = find_min_cost_repair(rows, faults, *costs)
    assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))
    return (
        conv_id,
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            prev_row[1][:1] + next_row[1][:1] not in ("su", "ua", "au")
            for prev_row, next_row in pairwise(rows)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )
