"""Trace lot genealogy across any number of batches to support product recalls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import derive
from tallymill.operators.blending import compute_origin_shares
from tallymill.operators.joins import left_join_null_safe, sum_by_key
from tallymill.operators.profile import union_all
from tallymill.sources.scratch import checkpoint, store_with_metrics
from tallymill.sources.tables import SOURCE, SYSTEM

# Source tables for the lots consumed and the lots produced by each batch receipt.
TABLES = ("BATCH_REC_TRL_WHS_LOT_LOC", "BATCH_REC_OUTPUT")

_SITE_KEYS = [SYSTEM, SOURCE]


def lot_genealogy(consumed_df: DataFrame, produced_df: DataFrame) -> DataFrame:
    """Return each produced lot with every `ancestor_lot` and the shortest-path `distance` in receipts.

    Rework can create cycles, but a lot is never its own ancestor. `is_origin` flags ancestors that
    no receipt produced. Each iteration joins only the longest paths to all known paths, which
    doubles the search depth, and materializes only the new pairs.
    """
    inputs_df = _get_receipt_lots(consumed_df)
    outputs_df = checkpoint(_get_receipt_lots(produced_df))
    edges_df = outputs_df.join(
        inputs_df.withColumnRenamed("lot_code", "ancestor_lot"),
        ["receipt_num", *_SITE_KEYS],
    )
    new_paths_df, max_distance = _find_new_pairs(
        edges_df.withColumn("distance", F.lit(1))
    )
    paths_df, depth = new_paths_df, 1
    while max_distance == depth:
        frontier_df = new_paths_df.filter(F.col("distance") == depth).selectExpr(
            *_SITE_KEYS, "lot_code", "ancestor_lot AS via"
        )
        extended_df = frontier_df.join(
            paths_df.withColumnRenamed("lot_code", "via"), ["via", *_SITE_KEYS]
        )
        new_paths_df, max_distance = _find_new_pairs(
            derive(extended_df, distance=f"distance + {depth}"), known=paths_df
        )
        paths_df = union_all([paths_df, new_paths_df])
        depth = 2 * depth
    produced_lots_df = outputs_df.selectExpr(
        *_SITE_KEYS, "lot_code AS ancestor_lot", "true AS was_made"
    ).distinct()
    return left_join_null_safe(
        paths_df, produced_lots_df, [SOURCE, SYSTEM, "ancestor_lot"]
    ).selectExpr(
        SOURCE,
        SYSTEM,
        "lot_code",
        "ancestor_lot",
        "distance",
        "was_made IS NULL AS is_origin",
    )


def lot_origin_shares(consumed_df: DataFrame, produced_df: DataFrame) -> DataFrame:
    """Return the `share` of each produced lot that came from each `origin_lot` (a lot no receipt produced).

    A receipt's consumed lots and a lot's producing receipts are both weighted by quantity, including
    through rework cycles. Rows without a positive quantity are ignored. Output from a receipt with
    no consumed lots has no origin, so a lot's shares can sum to less than 1.
    """
    receipt_keys = [SOURCE, SYSTEM, "receipt_num"]
    inputs_df = checkpoint(_sum_lot_quantities(consumed_df))
    fractions_df = left_join_null_safe(
        inputs_df,
        sum_by_key(inputs_df, receipt_keys, "quantity", "total"),
        receipt_keys,
    ).selectExpr(*receipt_keys, "lot_code AS input", "quantity / total AS fraction")
    edges_df = (
        _sum_lot_quantities(produced_df)
        .join(fractions_df, receipt_keys[::-1], "left")
        .selectExpr(
            SOURCE,
            SYSTEM,
            "lot_code AS node",
            "input",
            "quantity * ifnull(fraction, 1) AS weight",
        )
    )
    return compute_origin_shares(edges_df, [SOURCE, SYSTEM]).withColumnsRenamed(
        {"node": "lot_code", "origin": "origin_lot"}
    )


def _sum_lot_quantities(staged_df: DataFrame) -> DataFrame:
    lots_df = (
        staged_df.filter("quantity > 0")
        .select("receipt_num", "lot_code", *_SITE_KEYS, "quantity")
        .dropna()
    )
    return lots_df.groupBy("receipt_num", "lot_code", *_SITE_KEYS).agg(
        F.expr("sum(double(quantity)) AS quantity")
    )


def _get_receipt_lots(staged_df: DataFrame) -> DataFrame:
    return staged_df.select("receipt_num", "lot_code", *_SITE_KEYS).dropna().distinct()


def _find_new_pairs(
    paths_df: DataFrame, known: DataFrame | None = None
) -> tuple[DataFrame, int]:
    """Return the shortest distance for each pair of different lots not in `known`, and the maximum such distance."""
    pair_keys = ["lot_code", "ancestor_lot", *_SITE_KEYS]
    shortest_df = (
        paths_df.filter("lot_code != ancestor_lot")
        .groupBy(*pair_keys)
        .agg(F.min("distance").alias("distance"))
    )
    new_pairs_df = (
        shortest_df
        if known is None
        else shortest_df.join(known, pair_keys, "left_anti")
    )
    materialized_df, metrics = store_with_metrics(new_pairs_df, longest="max(distance)")
    return materialized_df, metrics["longest"] or 0
