"""Order field history reconstructed from the ERP change log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import derive
from tallymill.operators.temporal import build_validity_intervals
from tallymill.sources.tables import SOURCE

FIELD_KEYS = [SOURCE, "table_name", "unique_string", "field_name"]


def field_history(order_changes: DataFrame) -> DataFrame:
    """Build validity intervals for each field's `value`, with the user whose change ended each interval.

    The log only records old values, so the current value is unknown (null). A missing timestamp
    defaults to midnight on the update date. Changes with neither, or with null field keys, are
    dropped. Changes to a field at the same timestamp are deduplicated by keeping the smallest old
    value, with ties broken by user; `change_count` is the count before deduplication.
    """
    timestamped = derive(
        order_changes,
        changed_at="coalesce(update_ts, CAST(update_date AS timestamp_ntz))",
    )
    tiebreak_expr = "min(struct(isnull(old_value), old_value, isnull(update_by), update_by)) AS smallest"
    deduplicated = (
        timestamped.dropna(subset=[*FIELD_KEYS, "changed_at"])
        .groupBy(*FIELD_KEYS, "changed_at")
        .agg(F.expr(tiebreak_expr), F.count("*").alias("change_count"))
        .selectExpr(
            *FIELD_KEYS,
            "changed_at",
            "smallest.old_value AS value",
            "smallest.update_by AS ended_by",
            "change_count"
        )
    )
    return build_validity_intervals(deduplicated, FIELD_KEYS, "changed_at").fillna(
        0, ["change_count"]
    )
