"""Named queries on receivables, payables and payment discounts."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallymill.aging import discounts, revaluation
from tallymill.aging.open_items import BOOKING_COLUMNS, union_ledgers
from tallymill.aging.reports import compute_overdue_percentiles
from tallymill.plans import reports
from tallymill.plans.storage import Target
from tallymill.plans.warehouse import REPORTING_TIME, Warehouse
from tallymill.sources.scratch import checkpoint
from tallymill.staging.tables import stage_from_archive

log = logging.getLogger(__name__)


def open_receivables(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return open receivables, aged and valued in local currency and USD."""
    return Warehouse.open(spark, data_dir, now).open_receivables.drop(*BOOKING_COLUMNS)


def open_payables(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return open supplier vouchers, aged and valued in local currency and USD."""
    return Warehouse.open(spark, data_dir, now).open_payables.drop(*BOOKING_COLUMNS)


def aging_summary(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Summarise receivables and payables by source and aging bucket, with each bucket's share."""
    return reports.AGING_SUMMARY.rows(Warehouse.open(spark, data_dir, now))


def aging_detail(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return open items ranked within each source, most overdue first, with the source total."""
    return reports.AGING_DETAIL.rows(Warehouse.open(spark, data_dir, now))


def aging_rates_used(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the exchange rates applied in the aging reports."""
    return reports.AGING_RATES_USED.rows(Warehouse.open(spark, data_dir, now))


def approx_overdue_percentiles(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the approximate p50, p90 and p99 of days overdue per ledger and source."""
    warehouse = Warehouse.open(spark, data_dir, now)
    return compute_overdue_percentiles(
        union_ledgers(warehouse.open_receivables, warehouse.open_payables)
    )


def open_item_revaluation(
    spark: SparkSession,
    data_dir: str,
    now: datetime = REPORTING_TIME,
    max_rate_age: int = revaluation.MAX_RATE_AGE,
) -> DataFrame:
    """Return the unrealised FX gain or loss on each exported non-USD open item."""
    staged = stage_from_archive(spark, data_dir, *revaluation.TABLES)
    return revaluation.revalue_open_items(*staged, now.date(), max_rate_age)


def payment_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discounted cash receipts with the customer's default payment terms."""
    return Warehouse.open(spark, data_dir).payment_discounts


def discount_matrix(
    spark: SparkSession,
    data_dir: str,
    now: datetime = REPORTING_TIME,
    target: str | None = None,
) -> DataFrame:
    """Return discounts per customer and posting month, and write a report pivoted by month."""
    monthly = checkpoint(
        reports.DISCOUNT_MATRIX.rows(Warehouse.open(spark, data_dir, now))
    )
    reports_folder = Target(spark, target).reports()
    reports.DISCOUNTS_BY_MONTH.write(
        discounts.discounts_by_month(monthly), reports_folder, now.date()
    )
    log.info("%d customers took discounts", discounts.count_customers(monthly))
    return monthly


def discount_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discounts ranked within each source, newest period first, with the source total."""
    return reports.DISCOUNT_DETAIL.rows(Warehouse.open(spark, data_dir))
