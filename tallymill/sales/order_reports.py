"""Order line reports with totals. Null measures are treated as 0, and their lines are still listed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallymill.functions.columns import derive
from tallymill.operators.measures import sum_columns
from tallymill.operators.outline import RollupHierarchy
from tallymill.operators.ranking import rank_rows
from tallymill.sources.scratch import checkpoint
from tallymill.sources.tables import SOURCE


def new_orders_report(new_orders: DataFrame, by: str = "ship_date") -> DataFrame:
    """List order lines from the last 24 hours per source, sorted by the `by` date in descending order."""
    detail_cols = ["order_num", "cust_name", "product_code", by]
    report = _build_listing(
        new_orders, [SOURCE], detail_cols, ["revenue", "kg"], by, descending=True
    )
    return derive(report, position="int(position)")


def order_audit_report(order_audit: DataFrame) -> DataFrame:
    """List order lines created in the last week per source, oldest first. Totals count lines, not orders."""
    lines = derive(order_audit, line_count="bigint(1)")
    detail_cols = ["created_date", "created_by", "cust_name", "order_num"]
    report = _build_listing(
        lines, [SOURCE], detail_cols, ["line_count", "revenue", "kg"], "created_date"
    )
    return derive(report, position="int(position)")


def open_orders_report(sales: DataFrame) -> DataFrame:
    """List all open order lines across sources, earliest ship date first."""
    lines = sales.filter("kind = 'ORDER'").withColumnRenamed(
        "invoice_date", "ship_date"
    )
    detail_cols = [
        SOURCE,
        "order_num",
        "order_date",
        "ship_date",
        "sales_rep",
        "cust_code",
        "cust_name",
        "product_code",
        "product_name",
    ]
    return _build_listing(lines, [], detail_cols, ["revenue", "kg"], "ship_date")


def _build_listing(
    lines: DataFrame,
    group_cols: Sequence[str],
    detail_cols: Sequence[str],
    measures: Sequence[str],
    by: str,
    descending: bool = False,
) -> DataFrame:
    """Build a report with a grand total at level 0, a subtotal level per group column, and ranked detail rows."""
    measure_exprs = [f"ifnull({name}, 0) AS {name}" for name in measures]
    lines = checkpoint(
        lines.selectExpr(
            f"{len(group_cols) + 1} AS level", *group_cols, *detail_cols, *measure_exprs
        )
    )
    totals = RollupHierarchy([], *([key] for key in group_cols)).subtotals(
        lines.drop("level"), *sum_columns(measures)
    )
    ranked = rank_rows(lines, ["level", *group_cols], by, descending=descending)
    report = ranked.unionByName(totals, allowMissingColumns=True)
    return report.selectExpr("level", *group_cols, "position", *detail_cols, *measures)
