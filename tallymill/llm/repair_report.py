"""Report detected faults and applied repairs, with one row per conversation."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallymill.functions.columns import parse_expressions
from tallymill.operators.joins import left_join_null_safe

TOTALS = {
    "gaps": "sum(gap)",
    **{
        fault: f"count_if(fault = '{fault}')"
        for fault in ("blank", "duplicate", "truncated")
    },
    "illegal": "count_if(is_illegal)",
    "cost": "sum(cost)",
}
_BATCH_ROWS = 4096


def build_repair_report(edits: DataFrame, conversations: DataFrame) -> DataFrame:
    """Aggregate `edits` into `TOTALS`, an `audit` and a digest for each distinct `conv_id` in `conversations`.

    `audit` lists the edit codes in order, and `repaired_sha256` hashes the repaired turns as
    `role:text` lines. Conversations without edits get zero totals, an empty audit and the hash of empty text.

    The digest requires a single ordered pass. Parts of a long conversation are hashed incrementally,
    so only its audit is ever held in memory in full.
    """
    parts = (
        edits.repartition("conv_id")
        .groupBy("conv_id", "part")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(step, edit, role || ':' || text AS line))) AS steps"
            ),
            *parse_expressions(
                *(f"{agg_expr} AS {name}" for name, agg_expr in TOTALS.items())
            ),
        )
    )
    serialized_parts = parts.selectExpr(
        "conv_id",
        "part",
        *TOTALS,
        "array_join(steps.edit, '') AS audit",
        r"binary(concat_ws('\n', steps.line)) AS lines",
    )
    schema = serialized_parts.selectExpr(
        "conv_id", *TOTALS, "audit", "audit AS repaired_sha256"
    ).schema
    arrow_schema = to_arrow_schema(schema)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        reports = (
            _merge_report_parts(conv_id, group)
            for conv_id, group in groupby(rows, lambda row: row["conv_id"])
        )
        while report_batch := list(islice(reports, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(report_batch, arrow_schema)

    report_df = serialized_parts.sortWithinPartitions("conv_id", "part").mapInArrow(
        aggregate_partition, schema
    )
    defaults = {
        **dict.fromkeys(TOTALS, 0),
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    return left_join_null_safe(
        conversations.select("conv_id").distinct(), report_df, ["conv_id"]
    ).fillna(defaults)


def _merge_report_parts(
    conv_id: Any, parts: Iterator[dict[str, Any]]
) -> dict[str, Any]:
    totals, audits, digest, separator = (
        dict.fromkeys(TOTALS, 0),
        [],
        hashlib.sha256(),
        b"",
    )
    for part in parts:
        totals = {name: total + part[name] for name, total in totals.items()}
        audits.append(part["audit"])
        if part["lines"]:
            digest.update(separator + part["lines"])
            separator = b"\n"
    return {
        "conv_id": conv_id,
        **totals,
        "audit": "".join(audits),
        "repaired_sha256": digest.hexdigest(),
    }
