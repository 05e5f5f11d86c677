"""Named queries on sales, orders, budget and backlog."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallymill.ingest.erp import folder_pattern
from tallymill.ingest.raw import LandedTables, restore_latest_files
from tallymill.operators.temporal import filter_valid_at
from tallymill.plans import reports
from tallymill.plans.storage import Target
from tallymill.plans.warehouse import REPORTING_TIME, Warehouse
from tallymill.policy import Policy
from tallymill.sales import (
    budget,
    facts,
    invoice_rates,
    lines,
    order_book,
    reach,
    volume,
)
from tallymill.sales.backlog import SortOrder, TopDimension
from tallymill.sources.archive import open_archive
from tallymill.sources.scratch import checkpoint
from tallymill.sources.tables import InputTables
from tallymill.staging.erp import StagedErp
from tallymill.staging.tables import stage_from_archive

LAST_DECEMBER = date(REPORTING_TIME.year - 1, 12, 15)
REGION = Policy().region_sources


def trade_line_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weight and price per kilogram of every order and invoice line."""
    warehouse = Warehouse.open(spark, data_dir)
    weights = lines.with_line_weights(warehouse.input("trade_lines"), warehouse.lookups)
    return weights.select(
        "source_database",
        "doc_type",
        "doc_num",
        "seq_num",
        "prod_pkg_code",
        "kg",
        "price_per_kg",
    )


def scoped_trade_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order and invoice lines in scope for sales reporting, with customer, product and segment."""
    warehouse = Warehouse.open(spark, data_dir)
    scope = warehouse.sales_scope
    headers = warehouse.input("doc_headers")
    columns = [
        "source_database",
        "doc_type",
        "doc_num",
        "seq_num",
        "order_num",
        "order_date",
        "cust_code",
        "cust_name",
        "cust_group",
        "sales_rep",
        "product_code",
        "product_name",
        "prod_pkg_code",
        "country_name",
        "division",
        "segment",
    ]
    return (
        scope.invoice_lines(headers)
        .select(columns)
        .union(scope.order_lines(headers).select(columns))
    )


def invoiced_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice line's weight, revenue, cost and profit, in local currency and USD."""
    return Warehouse.open(spark, data_dir).invoiced_lines.select(
        "source_database",
        "doc_num",
        "seq_num",
        "order_num",
        "year_period",
        "invoice_date",
        "cust_code",
        "product_code",
        "segment",
        "currency",
        "shipped_kg",
        "kg",
        "dry_kg",
        "price_per_kg",
        "cost_per_kg",
        "usd_rate",
        "revenue",
        "cogs_usd",
        "profit",
        "local_revenue",
        "local_cogs",
        "local_profit_per_kg",
    )


def open_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open order lines valued at the latest rates and warehouse costs, assigned to their ship month."""
    return Warehouse.open(spark, data_dir).open_order_lines.select(
        "source_database",
        "order_num",
        "seq_num",
        "order_date",
        "ship_date",
        "year_period",
        "cust_code",
        "product_code",
        "segment",
        "currency",
        "kg",
        "price_per_kg",
        "cost_per_kg",
        "revenue",
        "cogs_usd",
        "profit",
        "local_revenue",
        "local_cogs",
    )


def sales_and_orders(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the main sales fact table: invoiced and open lines with segments, product mapping and teams."""
    return Warehouse.open(spark, data_dir, now).sales_and_orders.select(
        "kind",
        "source_database",
        "doc_num",
        "seq_num",
        "order_num",
        "year_period",
        "order_date",
        "invoice_date",
        "period_date",
        "cust_code",
        "cust_name",
        "cust_group",
        "sales_rep",
        "product_code",
        "product_name",
        "prod_pkg_code",
        "reporting_segment",
        "product_segment",
        "unified_code",
        "category",
        "category_type",
        "team",
        "focus",
        "currency",
        "shipped_kg",
        "kg",
        "revenue",
        "cogs_usd",
        "profit",
    )


def constant_currency(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Restate sales and orders at prior-year and budget rates, flagging undelivered invoices."""
    return Warehouse.open(spark, data_dir, now).constant_currency.select(
        "kind",
        "source_database",
        "doc_num",
        "seq_num",
        "year_period",
        "currency",
        "revenue",
        "cogs_usd",
        "current_rate",
        "prior_rate",
        "budget_rate",
        "revenue_prior",
        "cogs_prior",
        "revenue_budget",
        "cogs_budget",
        "is_delivered",
    )


def new_orders(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the open lines of orders created in the last 24 hours."""
    return Warehouse.open(spark, data_dir, now).new_orders.select(
        "source_database",
        "order_num",
        "seq_num",
        "created_ts",
        "remark",
        "sales_rep",
        "cust_code",
        "cust_name",
        "product_code",
        "product_name",
        "order_date",
        "ship_date",
        "revenue",
        "kg",
    )


def order_audit(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return order lines created in the last seven days, with their creator and value."""
    return Warehouse.open(spark, data_dir, now).order_audit


def price_book(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return unexpired contract prices per kilogram, in contract currency and in USD at budget rates."""
    return Warehouse.open(spark, data_dir, now).price_book


def segment_revenue_calendar(
    spark: SparkSession,
    data_dir: str,
    now: datetime = REPORTING_TIME,
    as_of: date = LAST_DECEMBER,
) -> DataFrame:
    """Return revenue by division and segment for periods around `as_of` and a year earlier, as known at `now`."""
    return facts.segment_revenue_calendar(
        Warehouse.open(spark, data_dir, now).sales_and_orders, as_of
    )


def group_scorecard(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return revenue, weight, profit and margin over 13 trailing windows, per team and customer group."""
    return Warehouse.open(spark, data_dir, now).group_scorecard


def customer_product_scorecard(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the `group_scorecard` measures per sales rep, customer and unified product."""
    return Warehouse.open(spark, data_dir, now).customer_product_scorecard


def monthly_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the budget with one row per budget line and month."""
    return Warehouse.open(spark, data_dir).monthly_budget


def budget_orphans(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return current-year budget revenue with an unmatched customer or product."""
    inputs = Warehouse.open(spark, data_dir).tables(
        "monthly_budget", "customers_by_code", "products_by_code"
    )
    return budget.budget_orphans(*inputs, now.date())


def backlog(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Compare invoiced plus open revenue with the budget and prior year, per customer and product."""
    return Warehouse.open(spark, data_dir, now).backlog


def backlog_summary(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Summarize the backlog in thousands by segment, sales rep and product division."""
    return reports.BACKLOG_SUMMARY.rows(Warehouse.open(spark, data_dir, now))


def backlog_drilldown(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Break down the backlog by customer group, segment, customer and product, ranking each level by revenue."""
    return reports.BACKLOG_DRILLDOWN.rows(Warehouse.open(spark, data_dir, now))


def backlog_variance_drilldown(
    spark: SparkSession,
    data_dir: str,
    now: datetime = REPORTING_TIME,
    top: TopDimension = "segment",
    order: SortOrder = "variance",
    target: str | None = None,
) -> DataFrame:
    """Return the backlog per `top` value, largest budget shortfall first, and write one sheet per value."""
    report = reports.variance_drilldown(top, order)
    rows = report.rows(Warehouse.open(spark, data_dir, now))
    return report.write(rows, Target(spark, target).reports(), now.date()).selectExpr(
        *rows.columns
    )


def regional_backlog(
    spark: SparkSession,
    data_dir: str,
    now: datetime = REPORTING_TIME,
    sources: Sequence[str] = REGION,
) -> DataFrame:
    """Break down one region's backlog by sales rep, customer group, customer and product."""
    return reports.REGIONAL_BACKLOG.rows(
        _open_regional_warehouse(spark, data_dir, now, sources)
    )


def regional_backlog_summary(
    spark: SparkSession,
    data_dir: str,
    now: datetime = REPORTING_TIME,
    sources: Sequence[str] = REGION,
) -> DataFrame:
    """Return `backlog_summary` for one region."""
    return reports.REGIONAL_SUMMARY.rows(
        _open_regional_warehouse(spark, data_dir, now, sources)
    )


def regional_new_orders(
    spark: SparkSession,
    data_dir: str,
    now: datetime = REPORTING_TIME,
    sources: Sequence[str] = REGION,
) -> DataFrame:
    """Return `new_orders_report` for one region, latest order date first."""
    return reports.REGIONAL_NEW_ORDERS.rows(
        _open_regional_warehouse(spark, data_dir, now, sources)
    )


def new_orders_report(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """List order lines from the last 24 hours per source, with subtotals and a grand total."""
    return reports.NEW_ORDERS_REPORT.rows(Warehouse.open(spark, data_dir, now))


def order_audit_report(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """List order lines created in the last week per source, with line counts, revenue and weight."""
    return reports.ORDER_AUDIT_REPORT.rows(Warehouse.open(spark, data_dir, now))


def open_orders_report(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """List all open order lines by ship date, with a grand total."""
    return reports.OPEN_ORDERS_REPORT.rows(Warehouse.open(spark, data_dir, now))


def volume_matrix(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return kilograms sold in each of the last twelve months, by package, source and customer."""
    return reports.VOLUME_MATRIX.rows(Warehouse.open(spark, data_dir, now))


def open_volume_matrix(
    spark: SparkSession,
    data_dir: str,
    now: datetime = REPORTING_TIME,
    target: str | None = None,
) -> DataFrame:
    """Return kilograms on order by package, source, customer and month, and write a report pivoted by month."""
    monthly_volume = checkpoint(
        reports.OPEN_VOLUME_MATRIX.rows(Warehouse.open(spark, data_dir, now))
    )
    report_dir = Target(spark, target).reports()
    reports.OPEN_VOLUME_BY_MONTH.write(
        volume.open_volume_by_month(monthly_volume), report_dir, now.date()
    )
    return monthly_volume


def volume_summary(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return each package's twelve-month sales volume and open order volume."""
    return reports.VOLUME_SUMMARY.rows(Warehouse.open(spark, data_dir, now))


def volume_forecast(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return each package's 24-month sales trend and its volume forecast for the next three months."""
    return volume.volume_forecast(
        Warehouse.open(spark, data_dir, now).sales_and_orders, now.date()
    )


def approx_customer_reach(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Estimate the number of distinct invoiced customers per year, segment and month."""
    return reach.customer_reach(Warehouse.open(spark, data_dir, now).sales_and_orders)


def _open_regional_warehouse(
    spark: SparkSession, data_dir: str, now: datetime, sources: Sequence[str]
) -> Warehouse:
    return Warehouse.open(
        spark, data_dir, now, policy=Policy(region_sources=tuple(sources))
    )


def order_book_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines added, removed or changed between each source's last two snapshots."""
    archive = open_archive(spark, data_dir, "erp_records")
    landing = restore_latest_files(
        archive, folder_pattern(order_book.TABLE), with_previous=True
    )
    staged = StagedErp(
        LandedTables(landing), InputTables(spark, data_dir).read("erp_columns")
    )
    return order_book.diff_order_lines(
        *order_book.read_last_two_snapshots(landing, staged.declared(order_book.TABLE))
    )


def invoice_rates_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every exported invoice with the ERP exchange rate effective on its date."""
    tables = (invoice_rates.INVOICE_TABLE, invoice_rates.RATE_TABLE)
    return invoice_rates.invoice_rates(*stage_from_archive(spark, data_dir, *tables))


def booked_rate_check(
    spark: SparkSession, data_dir: str, tolerance: float = invoice_rates.RATE_TOLERANCE
) -> DataFrame:
    """Check active invoices' booked rates against the nearest ERP rates for missing, inverted or deviating values."""
    warehouse = Warehouse.open(spark, data_dir)
    staged = stage_from_archive(
        spark, data_dir, invoice_rates.INVOICE_TABLE, invoice_rates.RATE_TABLE
    )
    return invoice_rates.booked_rate_check(
        *staged, warehouse.lookups, warehouse.policy, tolerance=tolerance
    )


def contract_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each invoice line with the contract prices valid on its date, reporting overlaps and overbilling."""
    return Warehouse.open(spark, data_dir).contract_price_check


def price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price agreement timeline per customer and package, with gaps, duplicates and price conflicts."""
    return Warehouse.open(spark, data_dir).price_coverage


def budget_code_suggestions(
    spark: SparkSession,
    data_dir: str,
    now: datetime = REPORTING_TIME,
    max_distance: int = 1,
) -> DataFrame:
    """Suggest all customer or product codes within `max_distance` edits of each unmatched budget code."""
    return Warehouse.open(
        spark, data_dir, now, policy=Policy(max_typing_errors=max_distance)
    ).budget_code_suggestions


def order_field_history(
    spark: SparkSession, data_dir: str, at: datetime | None = None
) -> DataFrame:
    """Return the order change log as validity intervals per field, optionally filtered to those valid at `at`."""
    history = Warehouse.open(spark, data_dir).order_field_history
    return history if at is None else filter_valid_at(history, f"TIMESTAMP_NTZ '{at}'")
