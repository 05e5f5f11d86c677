"""Streaming pipelines for the new-order feed, ledger activity and the income statement.

None of them uses a watermark: postings can arrive months late and must still be counted, and state
size is bounded by the number of accounts and periods rather than by row count.
"""

from collections.abc import Callable
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.consolidation import statements
from tallymill.functions.columns import derive, parse_expressions
from tallymill.ledger.postings import MONEY_TYPE, posting_side
from tallymill.operators.measures import conditional_sums, sum_columns
from tallymill.plans.storage import Target
from tallymill.plans.warehouse import Warehouse
from tallymill.sales.lines import filter_recent_orders, is_new
from tallymill.sources.tables import SOURCE
from tallymill.streaming.live_table import LiveTable, upsert

# Maps each live table to the input table it streams from.
STREAM_SOURCE_TABLES = {
    "new_orders": "doc_headers",
    "ledger_activity": "journal_lines",
    "income_statement": "cube_facts",
}
ENTITY_BUCKETS = 16

_ORDER_KEYS = (SOURCE, "order_num")
_ACCOUNT_PERIOD_KEYS = (SOURCE, "gl_acct_ptr", "year_period")


def new_order_feed(spark: SparkSession, location: str) -> LiveTable:
    """Return the live table with one row per order that was created in the last 24 hours and has open lines."""
    schema = f"""
        {SOURCE} string, order_num bigint, created_ts timestamp_ntz, line_count bigint,
        revenue double, kg double"""
    return LiveTable(spark, location, schema, partition=SOURCE)


def start_new_orders_stream(
    headers: DataFrame,
    get_warehouse: Callable[[], Warehouse],
    feed: LiveTable,
    every: str | None = None,
) -> StreamingQuery:
    """Stream order headers into the feed, valuing them from the warehouse's order lines and master data.

    `get_warehouse` is called for each micro-batch, so it can advance `now` and pick up newly landed lines.
    The 24-hour window ends at `now`. A source's expired orders are evicted when its next order arrives.

    Each micro-batch reads only the lines within each source's range of new order numbers, or none if there
    are no new orders. The join runs as a batch query so adaptive query execution can handle size and skew.
    """

    def summarize(batch_df: DataFrame) -> DataFrame:
        warehouse = get_warehouse()
        ranges = (
            filter_recent_orders(batch_df, warehouse.now)
            .groupBy(SOURCE)
            .agg(F.min("doc_num"), F.max("doc_num"))
        )
        filters = [
            (F.col(SOURCE) == source) & F.col("doc_num").between(*bounds)
            for source, *bounds in ranges.collect()
        ]
        headers_in_range = batch_df.filter(reduce(or_, filters, F.lit(False)))
        return _aggregate_by_order(
            derive(warehouse.new_order_lines(headers_in_range), line_count="bigint(1)")
        )

    def merge(stored: DataFrame, changes: DataFrame) -> DataFrame:
        return _aggregate_by_order(
            stored.filter(is_new(get_warehouse().now)).unionByName(changes)
        )

    # An order with a null number cannot have lines and could produce null range bounds for its source.
    return feed.follow(
        headers.filter("doc_type = 'ORDER' AND doc_num IS NOT NULL"),
        merge,
        changes=summarize,
        every=every,
    )


def ledger_activity(spark: SparkSession, location: str) -> LiveTable:
    """Return the live table of debits and credits per account and period. `slice` is the period, or 0 if null."""
    schema = f"""
        {SOURCE} string, gl_acct_ptr string, year_period int, line_count bigint,
        unsigned_count bigint, debit {MONEY_TYPE}, credit {MONEY_TYPE}, net {MONEY_TYPE},
        last_created_at timestamp_ntz, slice int"""
    return LiveTable(spark, location, schema, partition="slice")


def start_ledger_activity_stream(
    journal_lines: DataFrame, activity_table: LiveTable, every: str | None = None
) -> StreamingQuery:
    """Aggregate incoming journal lines by account and posting period, and upsert the changed totals."""
    totals = (
        derive(journal_lines, side=posting_side())
        .groupBy(*_ACCOUNT_PERIOD_KEYS)
        .agg(
            *conditional_sums(
                "amount", {"debit": "side = 'DR'", "credit": "side = 'CR'"}
            ),
            *parse_expressions(
                "count(*) AS line_count",
                "count_if(side IN ('DR', 'CR') AND amount IS NOT NULL) AS signed_count",
                "max(created_at) AS last_created_at",
            ),
        )
        .selectExpr(
            *_ACCOUNT_PERIOD_KEYS,
            "line_count",
            "line_count - signed_count AS unsigned_count",
            f"cast(debit AS {MONEY_TYPE}) AS debit",
            f"cast(credit AS {MONEY_TYPE}) AS credit",
            f"cast(debit - credit AS {MONEY_TYPE}) AS net",
            "last_created_at",
            "ifnull(year_period, 0) AS slice",
        )
    )
    return activity_table.follow(
        totals, partial(upsert, keys=_ACCOUNT_PERIOD_KEYS), every=every
    )


def live_income_statement(spark: SparkSession, location: str) -> LiveTable:
    """Return the live income statement table. `slice` combines the year with one of `ENTITY_BUCKETS` hash buckets."""
    schema = """
        entity_id bigint, account_id bigint, scenario_id bigint, time_period string, period_key int,
        account_code string, ytd_amount double, amount double, slice string"""
    return LiveTable(spark, location, schema, partition="slice")


def start_income_statement_stream(
    cube_facts: DataFrame,
    warehouse: Warehouse,
    statement_table: LiveTable,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert changed year-to-date amounts and recompute period amounts for the affected years.

    For example, a late March fact that arrives after April was published also corrects April.
    """
    usd_facts = statements.convert_facts_to_usd(cube_facts, warehouse.lookups)
    ytd_income = statements.aggregate_ytd_income(
        statements.income_detail(usd_facts, warehouse.statement_accounts)
    )

    def restate_periods(stored: DataFrame, changes: DataFrame) -> DataFrame:
        return statements.with_period_amount(
            upsert(stored, changes, statements.LINE_KEYS)
        )

    bucketed = derive(
        ytd_income,
        slice=f"concat_ws('-', period_key DIV 100, pmod(hash(entity_id), {ENTITY_BUCKETS}))",
    )
    return statement_table.follow(bucketed, restate_periods, every=every)


def follow(
    name: str,
    stream_df: DataFrame,
    get_warehouse: Callable[[], Warehouse],
    target: Target,
    every: str | None = None,
) -> tuple[LiveTable, StreamingQuery]:
    """Start the streaming query for a live table in `STREAM_SOURCE_TABLES`, writing under `target`."""
    spark = target.spark
    location = target.live_folder(name)
    match name:
        case "new_orders":
            table = new_order_feed(spark, location)
            return table, start_new_orders_stream(
                stream_df, get_warehouse, table, every
            )
        case "ledger_activity":
            table = ledger_activity(spark, location)
            return table, start_ledger_activity_stream(stream_df, table, every)
        case "income_statement":
            table = live_income_statement(spark, location)
            return table, start_income_statement_stream(
                stream_df, get_warehouse(), table, every
            )
    raise ValueError(f"There is no live table {name}")


def _aggregate_by_order(df: DataFrame) -> DataFrame:
    return df.groupBy(*_ORDER_KEYS).agg(
        *parse_expressions("min(created_ts) AS created_ts"),
        *sum_columns(["line_count", "revenue", "kg"]),
    )
