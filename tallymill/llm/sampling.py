"""Deterministic, size-limited sampling of labelled rows for classifier training."""

from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators.joins import left_join_null_safe, broadcast_if_small

# Maximum fraction of the sample's byte budget that a single text may use.
_MAX_TEXT_FRACTION = 0.25


def sample_balanced(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` distinct rows, roughly balanced by `label` as far as class sizes allow.

    The hash in the `draw` column determines which rows are selected. When sorted by the added
    `priority` column, every prefix of the sample is also balanced.
    """
    label_counts = broadcast_if_small(
        df.groupBy("label").agg(F.count("*").alias("label_rows"))
    )
    priority = F.shiftrightunsigned("draw", 11) / 2.0**53 * F.col("label_rows")
    candidates = (
        left_join_null_safe(df, label_counts, ["label"])
        .withColumn("priority", priority)
        .filter(F.col("priority") < max_rows)
    )
    return (
        candidates.drop("label_rows")
        .distinct()
        .orderBy("priority", "draw")
        .limit(max_rows)
    )


def collect_labelled_sample(
    df: DataFrame, max_rows: int, max_bytes: int
) -> list[tuple[str, Any]]:
    """Collect a balanced, shuffled sample of (text, label) pairs, limited to `max_rows` rows and `max_bytes` of text.

    Pairs are deduplicated and texts are never truncated. Rows with a null text or label, and texts larger
    than a quarter of `max_bytes`, are excluded. The sample does not depend on how `df` is partitioned.
    """
    eligible_df = df.select(
        "text", "label", F.xxhash64("text", "label").alias("draw")
    ).filter(
        F.col("label").isNotNull()
        & (F.octet_length("text") <= max_bytes * _MAX_TEXT_FRACTION)
    )
    sampled_df = sample_balanced(
        eligible_df.select("label", "draw", F.octet_length("text").alias("size")),
        max_rows,
    )
    cumulative_df = sampled_df.withColumn(
        "filled", F.sum("size").over(Window.orderBy("priority", "draw"))
    )
    selected_hashes = cumulative_df.filter(F.col("filled") <= max_bytes).select("draw")
    sample = (
        eligible_df.join(F.broadcast(selected_hashes), "draw", "left_semi")
        .distinct()
        .collect()
    )
    return [
        (row.text, row.label)
        for row in sorted(sample, key=lambda row: (row.draw & 0xFFFFFFFF, row.draw))
    ]
