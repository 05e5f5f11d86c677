"""Repair conversation structure using the minimum-cost edits found by `repair_grammar`.

Spark detects each row's faults and applies the edits. The parser receives one terminal symbol per row, never the text.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import derive, parse_expressions, case_when, map_lookup
from tallymill.llm.corpus import make_batch_udf, make_row_udf
from tallymill.llm.repair_grammar import (
    DISCARD,
    END,
    WHOLE,
    Cell,
    EditCosts,
    CykParser,
    merge_cells,
    get_role_initials,
)
from tallymill.operators.joins import left_join_null_safe, broadcast_if_small
from tallymill.operators.scan import with_running_values
from tallymill.sources.scratch import checkpoint, checkpoint_with_metrics, stored

PART_BYTES = 1 << 20
FAN_IN = 1024
ROLES = {"u": "user", "a": "assistant"}

_ROW_SIZE_EXPR = "64L + octet_length(role) + octet_length(text)"
_PARTS_PER_SLICE = 64
_PART_KEYS = ["conv_id", "part"]
_CELL_SCHEMA = "array<struct<symbol: string, cost: bigint, audit: string>>"
_STEPS_SCHEMA = "array<struct<edit: string, row: int, initial: string>>"
_FIRST_RANK = ord("A")


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    *,
    part_bytes: int = PART_BYTES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute repairs for rows of `conv_id`, `turn`, `role` and `text`: one row per edit, sequenced by `part`, `step`.

    `edit` is K (keep), R (change role), D (delete) or I (insert an empty turn). `role` is the repaired
    role, null for deletions, and `cost` is the edit's cost under `costs`. Ties between minimum-cost repairs
    go to the lexicographically smallest edit sequence. Each row also has its `turn`, `old_role` and first
    `fault`: `blank`, `duplicate` (same role and text as an earlier turn) or `truncated` (no terminal
    punctuation). Blank and duplicate turns are always deleted. `is_illegal` flags an invalid role
    transition from the previous row, and `gap` counts the turn numbers missing between the two.

    Rows are ordered by `turn` (nulls first), then role and text. Duplicate rows all count, a null role
    or text is treated as empty, and texts are compared without truncation. Rows with a null `conv_id` form
    one conversation, other columns are ignored, and empty input produces no edits.

    Conversations larger than `part_bytes` are split into parts and parsed in parallel. Their cells are merged
    `fan_in` at a time, and the best derivation is propagated back to the parts. Splitting does not affect the repair.
    """
    turns_df = turns.select("conv_id", "turn", "role", "text").fillna(
        "", ["role", "text"]
    )
    sizes = turns_df.groupBy("conv_id").agg(F.expr(f"sum({_ROW_SIZE_EXPR}) AS total"))
    oversized_df, metrics = checkpoint_with_metrics(
        sizes.filter(F.col("total") > part_bytes), longest="max(total)"
    )
    if metrics["longest"] is None:
        return _derive_edits(_prepare_whole_conversations(turns_df), costs)
    turns_with_size = left_join_null_safe(
        turns_df, broadcast_if_small(oversized_df), ["conv_id"]
    )
    parts = stored(
        _split_into_parts(turns_with_size.filter("total IS NOT NULL"), part_bytes)
    )
    cells = parts.select(
        *_PART_KEYS,
        make_batch_udf(partial(_parse_parts, costs), _CELL_SCHEMA)("terminals").alias(
            "cell"
        ),
    )
    parts_with_target = left_join_null_safe(
        parts,
        _select_nonterminals(cells, metrics["longest"] // part_bytes, fan_in),
        _PART_KEYS,
    )
    return _derive_edits(
        _prepare_whole_conversations(
            turns_with_size.filter("total IS NULL")
        ).unionByName(parts_with_target),
        costs,
    )


def apply_edits(edits: DataFrame) -> DataFrame:
    """Apply `edits` and return the repaired conversations as `conv_id`, zero-based `turn`, `role` and `text`."""
    retained_df = stored(
        edits.filter("edit != 'D'").select(*_PART_KEYS, "step", "role", "text")
    )
    renumbered_df = with_running_values(
        retained_df,
        ["conv_id"],
        ["part", "step"],
        sums={"turn": "1"},
        size=_ROW_SIZE_EXPR,
        slice_size=_PARTS_PER_SLICE * PART_BYTES,
    )
    return renumbered_df.select("conv_id", "turn", "role", "text")


def _prepare_whole_conversations(turns: DataFrame) -> DataFrame:
    turn_window = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns_with_position = derive(
        turns,
        place=F.row_number().over(turn_window).cast("bigint"),
        previous=F.lag(F.struct("turn", "role")).over(turn_window),
        part="0L",
        reaches_end="true",
    )
    first_position = F.min("place").over(Window.partitionBy("conv_id", "role", "text"))
    return _detect_faults(
        derive(turns_with_position, first_place=first_position)
    ).withColumn("wanted", F.lit(WHOLE))


def _split_into_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    turns_with_offset = with_running_values(
        turns,
        ["conv_id"],
        ["turn", "role", "text"],
        sums={"place": _ROW_SIZE_EXPR},
        lasts={"previous": "struct(turn, role)"},
        size=_ROW_SIZE_EXPR,
        slice_size=_PARTS_PER_SLICE * part_bytes,
    )
    split_df = stored(
        derive(
            turns_with_offset,
            part=f"place DIV {part_bytes}",
            reaches_end=f"place + {_ROW_SIZE_EXPR} = total",
            said="sha2(text, 256)",
        )
    )
    dedup_keys = ["conv_id", "role", "said"]
    return _detect_faults(
        left_join_null_safe(
            split_df,
            split_df.groupBy(*dedup_keys).agg(F.min("place").alias("first_place")),
            dedup_keys,
        )
    )


def _detect_faults(turns: DataFrame) -> DataFrame:
    """Return each part's sorted `rows`, annotated with faults, and their encoding as grammar `terminals`."""
    text = F.col("text")
    fault_rules = [
        (~text.rlike(r"[^\x20\x09-\x0D]"), "blank"),
        ("place > first_place", "duplicate"),
        (~text.rlike(r"[.!?][\x20\x09-\x0D]*+\z"), "truncated"),
    ]
    flagged_df = derive(
        turns,
        fault=case_when(fault_rules),
        initial="IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'x')",
        is_illegal="(left(previous.role, 1) || left(role, 1) NOT IN ('su', 'ua', 'au')) IS TRUE",
        gap="greatest(bigint(turn) - previous.turn - 1, 0)",
    )
    terminal_expr = f"CASE WHEN fault IS NULL THEN initial WHEN fault = 'truncated' THEN upper(initial) ELSE '{DISCARD}' END"
    row_expr = f"struct(place, {terminal_expr} AS terminal, turn, role, text, fault, is_illegal, gap)"
    parts = flagged_df.groupBy(*_PART_KEYS).agg(
        *parse_expressions(
            f"sort_array(collect_list({row_expr})) AS rows",
            f"IF(any(reaches_end), '{END}', '') AS ending",
        )
    )
    return parts.selectExpr(
        *_PART_KEYS, "rows", "array_join(rows.terminal, '') || ending AS terminals"
    )


def _select_nonterminals(cells: DataFrame, last_part: int, fan_in: int) -> DataFrame:
    """Select each part's target nonterminal (`wanted`) from the best derivation of the full conversation."""
    if last_part == 0:
        return cells.select(*_PART_KEYS, F.lit(WHOLE).alias("wanted"))
    cells_by_parent = cells.groupBy("conv_id", F.expr(f"part DIV {fan_in} AS parent"))
    aggregated_df = cells_by_parent.agg(
        F.expr("sort_array(collect_list(struct(part, cell))) AS children")
    ).toDF(*_PART_KEYS, "children")
    parents = checkpoint(
        aggregated_df.withColumn(
            "cell", make_row_udf(_merge_child_cells, _CELL_SCHEMA)("children.cell")
        )
    )
    parents_with_target = left_join_null_safe(
        parents, _select_nonterminals(parents, last_part // fan_in, fan_in), _PART_KEYS
    )
    children = derive(
        parents_with_target,
        ranks="filter(cell, entry -> entry.symbol = wanted)[0].audit",
    ).selectExpr("conv_id", "ranks", "posexplode(children) AS (n, child)")
    rank_expr = f"ascii(substring(ranks, n + 1, 1)) - {_FIRST_RANK}"
    return children.selectExpr(
        "conv_id", "child.part", f"child.cell[{rank_expr}].symbol AS wanted"
    )


def _derive_edits(parts: DataFrame, costs: EditCosts) -> DataFrame:
    steps = make_batch_udf(partial(_iter_span_edits, costs), _STEPS_SCHEMA)(
        "terminals", "wanted"
    )
    edits = parts.select(
        *_PART_KEYS, "rows", F.posexplode(steps).alias("step", "chosen")
    ).selectExpr(
        *_PART_KEYS,
        "step",
        "chosen.edit",
        "chosen.initial",
        "get(rows, chosen.row) AS row",
    )
    truncation_penalty = F.expr(
        f"IF(edit != 'D' AND row.fault = 'truncated', {costs.truncated}, 0)"
    )
    return edits.select(
        *_PART_KEYS,
        "step",
        "edit",
        F.when(F.col("edit") == "K", F.col("row.role"))
        .otherwise(map_lookup("initial", ROLES, "string"))
        .alias("role"),
        (map_lookup("edit", costs.by_edit(), "int") + truncation_penalty).alias("cost"),
        *parse_expressions(
            "ifnull(row.text, '') AS text",
            "row.turn",
            "row.role AS old_role",
            "row.fault",
        ),
        *parse_expressions(
            "row.is_illegal IS TRUE AS is_illegal", "ifnull(row.gap, 0) AS gap"
        ),
    )


def _iter_span_edits(
    costs: EditCosts, spans: Iterable[str], nonterminals: Iterable[str]
) -> Iterator[list[tuple[str, int | None, str | None]]]:
    """Yield each span's edits as a list of (edit code, source row index, repaired role initial) tuples."""
    parser = CykParser(costs)
    for terminals, nonterminal in zip(spans, nonterminals):
        _, audit = parser.parse(terminals)[nonterminal]
        row_indices, initials = count(), iter(
            get_role_initials(nonterminal, len(audit) - audit.count("D"))
        )
        yield [
            (
                edit,
                None if edit == "I" else next(row_indices),
                None if edit == "D" else next(initials),
            )
            for edit in audit
        ]


def _parse_parts(
    costs: EditCosts, spans: Iterable[str]
) -> Iterator[list[tuple[str, int, str]]]:
    """Yield each part's cell sorted by audit. The long audit strings are dropped, as merging only needs their order."""
    parser = CykParser(costs)
    for terminals in spans:
        yield [
            (symbol, cost, "")
            for symbol, cost, _ in _sort_by_audit(parser.parse(terminals))
        ]


def _merge_child_cells(
    children: list[list[dict[str, Any]]],
) -> list[tuple[str, int, str]]:
    """Merge the cells of adjacent parts. Merged audits have one letter per part, encoding that part's audit rank."""
    ranked_cells = [
        {
            entry["symbol"]: (entry["cost"], chr(rank))
            for rank, entry in enumerate(cell, _FIRST_RANK)
        }
        for cell in children
    ]
    return _sort_by_audit(merge_cells(ranked_cells))


def _sort_by_audit(cell: Cell) -> list[tuple[str, int, str]]:
    return sorted(
        ((symbol, *best) for symbol, best in cell.items()), key=lambda entry: entry[2]
    )
