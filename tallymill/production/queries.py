"""Named queries for production data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans import reports
from tallymill.plans.warehouse import REPORTING_TIME, Warehouse
from tallymill.production import genealogy
from tallymill.staging.tables import stage_from_archive


def absorption_by_journal(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return each journal's USD total on absorption accounts and its production process."""
    return Warehouse.open(spark, data_dir, now).absorption_by_journal


def production_volume_cost(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return weight produced, absorption variance and unit costs by process and product."""
    return Warehouse.open(spark, data_dir, now).production_volume_cost


def production_opex(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return production spend by process and account, with prior-year comparisons and monthly totals."""
    return Warehouse.open(spark, data_dir, now).production_opex


def production_cost_statement(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return production costs per source, broken down by cost type and account."""
    return reports.PRODUCTION_COST_STATEMENT.rows(Warehouse.open(spark, data_dir, now))


def production_volume_report(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return total and dry kilograms produced per source, with a breakdown of kilograms by process."""
    return reports.PRODUCTION_VOLUME_REPORT.rows(Warehouse.open(spark, data_dir, now))


def lot_genealogy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every produced lot with all of its ancestor lots, at any depth."""
    return genealogy.lot_genealogy(
        *stage_from_archive(spark, data_dir, *genealogy.TABLES)
    )


def lot_origin_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each origin lot's share of every produced lot, traced through blends and rework cycles."""
    return genealogy.lot_origin_shares(
        *stage_from_archive(spark, data_dir, *genealogy.TABLES)
    )


def variance_allocation(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return each journal's absorption variance allocated to its packages by weight, reconciled to the cent."""
    return Warehouse.open(spark, data_dir, now).variance_allocation
