"""FIFO matching of stock issues to receipts, by period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import case_when
from tallymill.functions.units import EXACT_KG_TYPE
from tallymill.inventory.stock import package_keys, with_exact_stock_weight
from tallymill.operators.queues import match_fifo
from tallymill.sources.lookups import Lookups
from tallymill.sources.scratch import checkpoint

STATUS_RULES = {
    "issue_period IS NULL": "ON_HAND",
    "receipt_period IS NULL": "SHORT",
    "receipt_period > issue_period": "BACKORDER",
}


def fifo_stock_matching(stock_records: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the `kg` of each package received in `receipt_period` and issued in `issue_period`.

    There is no opening stock, so an issue is a BACKORDER if it matches a later receipt and SHORT if it
    matches none. Unconsumed receipts are ON_HAND, and the rest is MATCHED. Transactions are pre-aggregated
    by period and direction, so even a high-volume package contributes at most two rows per month.
    """
    package_cols = package_keys(stock_records)
    movements = stock_records.filter("record_type = 'MOVE'").dropna(
        subset=["prod_pkg_code", "year_period"]
    )
    with_weight = with_exact_stock_weight(
        movements, lookups, "ifnull(pack_measure, 1)", multiplier="multiplier"
    )
    totals = checkpoint(
        with_weight.groupBy(
            *package_cols, "year_period", F.expr("kg > 0 AS is_in")
        ).agg(F.sum("kg").alias("kg"))
    )
    receipts = totals.selectExpr(*package_cols, "year_period AS receipt_period", "kg")
    issues = totals.selectExpr(
        *package_cols, "year_period AS issue_period", "-kg AS kg"
    )
    return match_fifo(receipts, issues, package_cols, "kg").select(
        *package_cols,
        "receipt_period",
        "issue_period",
        case_when(STATUS_RULES.items(), default="MATCHED").alias("status"),
        F.col("kg").cast(EXACT_KG_TYPE),
    )
