"""Report definitions: input tables, sort order, sheet partitioning and schedule."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.aging import discounts
from tallymill.aging import reports as aging
from tallymill.aging.open_items import union_ledgers
from tallymill.inventory import movement
from tallymill.inventory import reports as stock
from tallymill.inventory.stock import filter_lots_on_hand
from tallymill.operators.profile import union_all
from tallymill.policy import Policy
from tallymill.production import output, spend
from tallymill.sales import backlog, order_reports, volume
from tallymill.sources.reports import SHEET, ReportFolder
from tallymill.sources.tables import SOURCE

Ordering = Callable[[DataFrame], tuple[DataFrame, list[Column]]]


class Marts(Protocol):
    """Data source for reports: a `Warehouse`, or the `StoredMarts` from a previous build."""

    as_of: date
    policy: Policy

    def table(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class Report:
    """A report definition. `compute` receives the marts (for the date and policy), then the tables in `reads`."""

    name: str
    reads: tuple[str, ...]
    compute: Callable[..., DataFrame]
    order: Ordering
    control: str
    split_by: str | None = None

    def rows(self, marts: Marts) -> DataFrame:
        return self.compute(marts, *map(marts.table, self.reads))

    def write(self, df: DataFrame, folder: ReportFolder, as_of: date) -> DataFrame:
        return folder.write(self.name, as_of, *self.order(df), self.split_by)


def _order_by(*keys: str) -> Ordering:
    """Build an ascending ordering from SQL expressions. Nulls sort last so that totals follow their detail rows."""
    return lambda df: (df, [F.expr(key).asc_nulls_last() for key in keys])


_AGING_TABLES = ("open_receivables", "open_payables")
_VALUATION = ("inventory_valuation",)
_VELOCITY = ("inventory_velocity",)
_BACKLOG = ("backlog_lines",)
_SALES = ("sales_and_orders",)

AGING_SUMMARY = Report(
    "aging_summary",
    _AGING_TABLES,
    lambda _, *ledger_dfs: aging.aging_summary(union_ledgers(*ledger_dfs)),
    _order_by(SOURCE),
    control="total_usd",
    split_by="ledger",
)
AGING_DETAIL = Report(
    "aging_detail",
    _AGING_TABLES,
    lambda _, *ledger_dfs: aging.aging_detail(union_ledgers(*ledger_dfs)),
    _order_by("ledger", "position", "doc_num"),
    control="open_usd",
    split_by=SOURCE,
)
AGING_RATES_USED = Report(
    "aging_rates_used",
    _AGING_TABLES,
    lambda marts, *ledger_dfs: aging.get_applied_rates(
        union_ledgers(*ledger_dfs), marts.policy
    ),
    _order_by("currency"),
    control="rate",
    split_by="ledger",
)
INVENTORY_BY_CATEGORY = Report(
    "inventory_by_category",
    _VALUATION,
    lambda _, valuation_df: stock.build_category_report(
        filter_lots_on_hand(valuation_df)
    ),
    stock.CATEGORY_ROLLUP.depth_first,
    control="value_usd",
    split_by="scope",
)
INVENTORY_SUMMARY = Report(
    "inventory_summary",
    _VELOCITY,
    lambda _, lots_df: stock.build_summary_report(lots_df),
    stock.SUMMARY_ROLLUP.depth_first,
    control="value_usd",
    split_by="scope",
)
INVENTORY_DRILLDOWN = Report(
    "inventory_drilldown",
    _VELOCITY,
    lambda _, lots_df: stock.build_drilldown_report(lots_df),
    stock.BY_CLASS.depth_first,
    control="value_usd",
    split_by=SOURCE,
)
INVENTORY_BY_WAREHOUSE = Report(
    "inventory_by_warehouse",
    _VELOCITY,
    lambda _, lots_df: stock.build_warehouse_report(lots_df),
    stock.WAREHOUSE_ROLLUP.depth_first,
    control="value_usd",
    split_by=SOURCE,
)
IMPLIED_RATES = Report(
    "implied_rates",
    _VALUATION,
    lambda _, valuation_df: stock.implied_rates(filter_lots_on_hand(valuation_df)),
    _order_by(SOURCE),
    control="lot_count",
)
MOVEMENT_REPORT = Report(
    "movement_report",
    ("inventory_movement",),
    lambda marts, movements_df: movement.movement_report(movements_df, marts.policy),
    movement.CLASS_ROLLUP.depth_first,
    control="net_kg",
    split_by=SOURCE,
)
CLASS_MOVEMENT = Report(
    "class_movement",
    ("inventory_movement",),
    lambda marts, movements_df: movement.class_movement(
        movements_df, marts.policy.watched_stock_class, marts.policy
    ),
    movement.CROSS_SOURCE_ROLLUP.depth_first,
    control="net_kg",
)

BACKLOG_SUMMARY = Report(
    "backlog_summary",
    _BACKLOG,
    lambda marts, lines_df: backlog.summary(lines_df, marts.as_of, marts.policy),
    _order_by("position"),
    control="cy_year",
    split_by="dimension",
)
BACKLOG_DRILLDOWN = Report(
    "backlog_drilldown",
    _BACKLOG,
    lambda _, lines_df: backlog.drilldown(lines_df),
    backlog.BY_GROUP.depth_first,
    control="cy_year",
)


def variance_drilldown(
    top_dimension: backlog.TopDimension = "segment",
    order: backlog.SortOrder = "variance",
) -> Report:
    """Define a backlog variance report with one sheet per segment or sales rep."""
    return Report(
        "backlog_variance_drilldown",
        _BACKLOG,
        lambda _, lines_df: backlog.variance_drilldown(lines_df, top_dimension, order),
        backlog.build_drilldown_hierarchy(top_dimension).depth_first,
        control="bgt_year",
        split_by=top_dimension,
    )


BACKLOG_LISTING = Report(
    "backlog_listing",
    ("backlog",),
    lambda _, df: df,
    _order_by(*backlog.LISTING_ORDER),
    control="cy_year",
)
REGIONAL_BACKLOG = Report(
    "regional_backlog",
    _BACKLOG,
    lambda marts, lines_df: backlog.regional_drilldown(
        lines_df, marts.policy.region_sources
    ),
    backlog.build_drilldown_hierarchy("sales_rep").depth_first,
    control="cy_year",
)
REGIONAL_SUMMARY = Report(
    "regional_backlog_summary",
    _BACKLOG,
    lambda marts, lines_df: backlog.summary(
        backlog.filter_by_sources(lines_df, marts.policy.region_sources),
        marts.as_of,
        marts.policy,
    ),
    _order_by("position"),
    control="cy_year",
    split_by="dimension",
)
NEW_ORDERS_REPORT = Report(
    "new_orders_report",
    ("new_orders",),
    lambda _, orders_df: order_reports.new_orders_report(orders_df),
    _order_by("position", "order_num"),
    control="revenue",
    split_by=SOURCE,
)
REGIONAL_NEW_ORDERS = Report(
    "regional_new_orders",
    ("new_orders",),
    lambda marts, orders_df: order_reports.new_orders_report(
        backlog.filter_by_sources(orders_df, marts.policy.region_sources),
        by="order_date",
    ),
    _order_by("position", "order_num"),
    control="revenue",
    split_by=SOURCE,
)

VOLUME_MATRIX = Report(
    "volume_matrix",
    _SALES,
    lambda marts, sales_df: volume.volume_matrix(sales_df, marts.as_of),
    volume.BY_PACKAGE.depth_first,
    control="total_kg",
)
OPEN_VOLUME_MATRIX = Report(
    "open_volume_matrix",
    _SALES,
    lambda marts, sales_df: volume.open_order_volume(sales_df, marts.as_of),
    lambda df: (df, [*volume.BY_PACKAGE.depth_first(df)[1], F.col("year_month")]),
    control="kg",
)
OPEN_VOLUME_BY_MONTH = Report(
    "open_volume_by_month",
    _SALES,
    lambda marts, sales_df: volume.open_volume_by_month(
        volume.open_order_volume(sales_df, marts.as_of)
    ),
    volume.BY_PACKAGE.depth_first,
    control="total_kg",
)
VOLUME_SUMMARY = Report(
    "volume_summary",
    _SALES,
    lambda marts, sales_df: volume.volume_summary(sales_df, marts.as_of),
    _order_by("product_name", "prod_pkg_code"),
    control="total_kg",
)
OPEN_ORDERS_REPORT = Report(
    "open_orders_report",
    _SALES,
    lambda _, sales_df: order_reports.open_orders_report(sales_df),
    _order_by("position", SOURCE, "order_num"),
    control="revenue",
)
PRODUCTION_COST_STATEMENT = Report(
    "production_cost_statement",
    ("production_opex",),
    lambda marts, opex_df: spend.cost_statement(opex_df, marts.policy),
    spend.STATEMENT_ROLLUP.depth_first,
    control="cy_ytd",
    split_by=SOURCE,
)
PRODUCTION_VOLUME_REPORT = Report(
    "production_volume_report",
    ("production_volume_cost",),
    lambda marts, production_df: output.volume_report(production_df, marts.policy),
    _order_by("level", "measure != 'KG'", "position"),
    control="cy_ytd",
    split_by=SOURCE,
)
ORDER_AUDIT_REPORT = Report(
    "order_audit_report",
    ("order_audit",),
    lambda _, audit_df: order_reports.order_audit_report(audit_df),
    _order_by("position", "order_num"),
    control="revenue",
    split_by=SOURCE,
)
DISCOUNT_MATRIX = Report(
    "discount_matrix",
    ("payment_discounts",),
    lambda _, discounts_df: discounts.aggregate_monthly_discounts(discounts_df),
    _order_by(SOURCE, "-total_amt", "cust_name", "-year_period"),
    control="discount_amt",
)
DISCOUNTS_BY_MONTH = Report(
    "discounts_by_month",
    ("payment_discounts",),
    lambda _, discounts_df: discounts.discounts_by_month(
        discounts.aggregate_monthly_discounts(discounts_df)
    ),
    _order_by(SOURCE, "-total_amt", "cust_name"),
    control="total_amt",
)
DISCOUNT_DETAIL = Report(
    "discount_detail",
    ("payment_discounts",),
    lambda _, discounts_df: discounts.discount_detail(discounts_df),
    _order_by("position", "cust_name"),
    control="discount_amt",
    split_by=SOURCE,
)

REPORT_GROUPS = {
    "morning": (
        AGING_SUMMARY,
        AGING_DETAIL,
        AGING_RATES_USED,
        INVENTORY_BY_CATEGORY,
        INVENTORY_SUMMARY,
        INVENTORY_DRILLDOWN,
        INVENTORY_BY_WAREHOUSE,
        IMPLIED_RATES,
        MOVEMENT_REPORT,
    ),
    "afternoon": (
        BACKLOG_SUMMARY,
        BACKLOG_DRILLDOWN,
        variance_drilldown(),
        REGIONAL_BACKLOG,
        NEW_ORDERS_REPORT,
    ),
    "weekly": (
        VOLUME_MATRIX,
        OPEN_VOLUME_MATRIX,
        VOLUME_SUMMARY,
        PRODUCTION_COST_STATEMENT,
        PRODUCTION_VOLUME_REPORT,
        ORDER_AUDIT_REPORT,
        DISCOUNT_MATRIX,
        DISCOUNT_DETAIL,
    ),
    "on_request": (
        OPEN_ORDERS_REPORT,
        BACKLOG_LISTING,
        REGIONAL_SUMMARY,
        REGIONAL_NEW_ORDERS,
        CLASS_MOVEMENT,
        OPEN_VOLUME_BY_MONTH,
        DISCOUNTS_BY_MONTH,
    ),
}


def get_required_tables(reports: Iterable[Report]) -> list[str]:
    """Return the distinct names of the tables that the given reports read."""
    return list(dict.fromkeys(name for report in reports for name in report.reads))


def control_totals(report_dfs: Mapping[Report, DataFrame]) -> DataFrame:
    """Return the row count and control column sum for each written report, including subtotal rows."""
    return union_all(
        df.selectExpr(
            f"'{report.name}' AS report",
            "count(*) AS row_count",
            f"ifnull(double(sum({report.control})), 0) AS control_total",
        )
        for report, df in report_dfs.items()
    )


def count_rows_per_sheet(report_dfs: Mapping[Report, DataFrame]) -> DataFrame:
    """Count the rows on each sheet of each written report."""
    sheets_df = union_all(
        df.selectExpr(f"'{report.name}' AS report", SHEET)
        for report, df in report_dfs.items()
    )
    return sheets_df.groupBy("report", SHEET).agg(F.expr("count(*) AS row_count"))
