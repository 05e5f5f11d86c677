"""Tests for conversation repair. All turns are synthetic and deliberately corrupted."""

import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallymill.llm.repair import repair_conversations, apply_edits
from tallymill.llm.repair_grammar import WHOLE, EditCosts, CykParser
from tallymill.llm.repair_report import build_repair_report
from tallymill.llm.tables import SCHEMAS
from tallymill.sources.literals import create_dataframe
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.llm.plain_repair import find_min_cost_repair, reference_report


def make_turns_df(spark, rows):
    return create_dataframe(spark, rows, SCHEMAS["conversations"]).repartition(3)


def enumerate_repairs(terminals):
    """Yield the cost and edit script of every valid repair, with up to two insertions at each position."""
    insertions = [
        (2 * len(roles), "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    choices = [insertions]
    for terminal in terminals:
        penalty = terminal.isupper()
        keep_or_relabel = [
            (penalty, "K", terminal.lower()),
            (2 + penalty, "R", "u"),
            (2 + penalty, "R", "a"),
        ]
        choices += [
            [(3, "D", ""), *(keep_or_relabel if terminal != "d" else [])],
            insertions,
        ]
    for edits in product(*choices):
        costs, edit_codes, roles = zip(*edits)
        if re.fullmatch("(s?(ua)+)?", "".join(roles)):
            yield sum(costs), "".join(edit_codes)


def test_parser_finds_min_cost_repair():
    sequences = [
        "".join(sequence)
        for size in (0, 1, 2)
        for sequence in product("suaxSUAd", repeat=size)
    ]
    parser = CykParser()
    for terminals in [*sequences, "uuu", "sau", "Adu", "uXa", "ssa", "aUd"]:
        assert parser.parse(f"{terminals}$")[WHOLE] == min(
            enumerate_repairs(terminals)
        ), terminals


def test_parser_matches_reference_across_edit_costs():
    rng = random.Random(4)
    for costs in product((0, 2, 7), (0, 1, 3), (1, 2, 4), (0, 5)):
        parser = CykParser(EditCosts(*costs))
        for size in (*range(1, 9), 30):
            terminals = "".join(rng.choices("suuaaxSUAd", k=size))
            faults = [
                "blank" if symbol == "d" else "truncated" if symbol.isupper() else None
                for symbol in terminals
            ]
            cost, script, _ = find_min_cost_repair(
                [(0, symbol.lower(), "") for symbol in terminals], faults, *costs
            )
            assert parser.parse(f"{terminals}$")[WHOLE] == (cost, script), (
                costs,
                terminals,
            )
            assert (
                "I" not in script
                or EditCosts(*costs).insert <= EditCosts(*costs).delete
            ), (costs, terminals)
    with pytest.raises(ValueError, match="free insertions"):
        EditCosts(insert=0)


@pytest.mark.parametrize(
    ("options", "costs"),
    [
        ({}, ()),
        ({"part_bytes": 400, "fan_in": 12}, ()),
        ({"part_bytes": 2000}, (5, 1, 3, 2)),
    ],
)
def test_report_matches_reference_regardless_of_chunking(spark, options, costs):
    rng = random.Random(1)
    roles = ["user", "assistant", "system", "tool", "admin", "", None]

    def make_turn(n):
        role = roles[n % 2] if rng.random() < 0.7 else rng.choice(roles)
        text = rng.choices(
            [f"Said {n}.\n", f"Cut {n}", "Again!", " \t", None], [8, 2, 1, 1, 1]
        )[0]
        return rng.choices([n, n + 3, None], [8, 1, 1])[0], role, text

    turns_by_id = {
        conv_id: [make_turn(n) for n in range(conv_id % 15)] for conv_id in range(150)
    }
    turns_by_id[None] = [make_turn(n) for n in range(1500)]
    turns_by_id[-1] = [(n, "user", f"Question {n}?") for n in range(301)]
    turns_by_id[-2] = [(0, "assistant", "Same.")] * 100 + [
        (n, roles[n % 2], text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    turns = make_turns_df(
        spark,
        [(conv_id, *row) for conv_id, rows in turns_by_id.items() for row in rows],
    )
    turns = turns.withColumns(
        {
            name: F.lit("mine")
            for name in ("part", "place", "total", "fault", "cost", "_row")
        }
    )
    conversations = create_dataframe(
        spark, [(conv_id,) for conv_id in turns_by_id] * 2, "conv_id bigint"
    )
    report = build_repair_report(
        repair_conversations(turns, EditCosts(*costs), **options), conversations
    )
    assert_same_rows(
        report.collect(),
        [
            reference_report(*conversation, costs)
            for conversation in turns_by_id.items()
        ],
    )


def test_edits_report_faults_and_produce_repaired_turns(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Hi!"),
        (1, "user", "Hi!"),
        (4, "user", "Hello"),
    ]
    turns += [(5, "user", "So?"), (6, "assistant", "Yes."), (7, "user", "Why?")]
    edits = repair_conversations(make_turns_df(spark, [(7, *row) for row in turns]))
    assert edits.filter("edit != 'K'").orderBy("step").select(
        "step", "edit", "fault", "gap", "cost"
    ).collect() == [
        (2, "D", "duplicate", 0, 3),
        (3, "R", "truncated", 2, 3),
        (7, "I", None, 0, 2),
    ]
    texts = ["Be brief.", "Hi!", "Hello", "So?", "Yes.", "Why?", ""]
    expected = zip(range(7), ["system", *["user", "assistant"] * 3], texts)
    assert [row[1:] for row in apply_edits(edits).orderBy("turn").collect()] == list(
        expected
    )


def test_empty_input_returns_no_edits(spark):
    empty_df = make_turns_df(spark, [])
    edits = repair_conversations(empty_df)
    assert (
        apply_edits(edits).collect()
        == build_repair_report(edits, empty_df).collect()
        == []
    )
