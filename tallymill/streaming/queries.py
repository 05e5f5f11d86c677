"""Named queries that backfill a live table from an input table and return its contents.

When rerun with the same `target`, each query resumes from its checkpoint.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallymill.consolidation.statements import LINE_KEYS
from tallymill.plans.storage import Target
from tallymill.plans.warehouse import REPORTING_TIME, Warehouse
from tallymill.sources.tables import SOURCE
from tallymill.streaming import feeds
from tallymill.streaming.inbox import backfill

BACKFILL_BATCHES = 3


def stream_new_orders(
    spark: SparkSession,
    data_dir: str,
    now: datetime = REPORTING_TIME,
    target: str | None = None,
) -> DataFrame:
    """Return new orders and their open value, updated incrementally from a stream of order headers."""
    feed = _run_backfill(
        "new_orders", Warehouse.open(spark, data_dir, now), Target(spark, target)
    )
    return feed.select(SOURCE, "order_num", "created_ts", "line_count", "revenue", "kg")


def stream_ledger_activity(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return debits and credits per account and period, updated incrementally from a stream of journal lines."""
    activity = _run_backfill(
        "ledger_activity", Warehouse.open(spark, data_dir), Target(spark, target)
    )
    return activity.drop("slice")


def stream_income_statement(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the income statement, updated incrementally from cube facts that may arrive out of order."""
    statement = _run_backfill(
        "income_statement", Warehouse.open(spark, data_dir), Target(spark, target)
    )
    return statement.select(*LINE_KEYS, "ytd_amount", "amount")


def _run_backfill(name: str, warehouse: Warehouse, target: Target) -> DataFrame:
    input_name = feeds.STREAM_SOURCE_TABLES[name]
    stream_df = backfill(
        warehouse.input(input_name),
        input_name,
        f"{target.live_folder(name)}/inbox",
        BACKFILL_BATCHES,
    )
    table, query = feeds.follow(name, stream_df, lambda: warehouse, target)
    query.awaitTermination()
    return table.read()
