"""Named inventory queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans import reports
from tallymill.plans.storage import Target
from tallymill.plans.warehouse import REPORTING_TIME, Warehouse
from tallymill.sources.scratch import checkpoint


def inventory_valuation(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return each lot's weight, age and value on three cost bases."""
    return Warehouse.open(spark, data_dir, now).inventory_valuation.drop("lot_remark")


def inventory_movement(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return year-to-date production, purchases, sales and transfers per package, in kilograms."""
    return Warehouse.open(spark, data_dir, now).inventory_movement


def inventory_velocity(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return each lot's allocated share of trailing 365-day sales and its months on hand."""
    return Warehouse.open(spark, data_dir, now).inventory_velocity.select(
        "source_database",
        "prod_pkg_code",
        "facility",
        "lot_code",
        "kg",
        "package_sold_kg",
        "sold_kg",
        "months_on_hand",
    )


def inventory_by_category(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return stock by category, package, facility and lot, per source and overall."""
    return reports.INVENTORY_BY_CATEGORY.rows(Warehouse.open(spark, data_dir, now))


def inventory_summary(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return stock by class and package, with cost per dry kilogram and months on hand."""
    return reports.INVENTORY_SUMMARY.rows(Warehouse.open(spark, data_dir, now))


def inventory_drilldown(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return each source's stock by class, package, facility and lot."""
    return reports.INVENTORY_DRILLDOWN.rows(Warehouse.open(spark, data_dir, now))


def inventory_by_warehouse(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return each source's stock by facility, package and lot."""
    return reports.INVENTORY_BY_WAREHOUSE.rows(Warehouse.open(spark, data_dir, now))


def implied_rates(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the exchange rate implied by each source's stock values."""
    return reports.IMPLIED_RATES.rows(Warehouse.open(spark, data_dir, now))


def movement_report(
    spark: SparkSession,
    data_dir: str,
    now: datetime = REPORTING_TIME,
    target: str | None = None,
) -> DataFrame:
    """Return each source's movement by class and package. Also write the monitored class's cross-source report."""
    warehouse = Warehouse.open(spark, data_dir, now)
    movement = checkpoint(warehouse.inventory_movement)
    class_report = reports.CLASS_MOVEMENT.compute(warehouse, movement)
    reports.CLASS_MOVEMENT.write(
        class_report, Target(spark, target).reports(), warehouse.as_of
    )
    return reports.MOVEMENT_REPORT.compute(warehouse, movement)


def class_movement(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the monitored class's movement across sources, with source subtotals and a grand total."""
    return reports.CLASS_MOVEMENT.rows(Warehouse.open(spark, data_dir, now))


def fifo_stock_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each package's issues to its receipts by period (FIFO), including remaining stock and shortages."""
    return Warehouse.open(spark, data_dir).fifo_stock_matching
