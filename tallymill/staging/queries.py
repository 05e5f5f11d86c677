"""Named queries that build the staged tables directly from the latest landed files."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.ingest import erp
from tallymill.ingest.raw import ArchivedTables, restore_latest_files
from tallymill.sources.archive import open_archive
from tallymill.sources.tables import InputTables
from tallymill.staging.erp import collect_declared_columns
from tallymill.staging.rejects import find_rejects
from tallymill.staging.tables import stage_table


def stage_cash_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage cash receipts, setting invalid values to null without dropping rows."""
    return stage_table("stage_cash_receipts", ArchivedTables(spark, data_dir))


def stage_customer_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage customer prices, parsing their two flag formats and three price breaks."""
    return stage_table("stage_customer_prices", ArchivedTables(spark, data_dir))


def stage_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the order change log."""
    return stage_table("stage_order_changes", ArchivedTables(spark, data_dir))


def stage_cube_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage cube facts. A malformed ID, amount or timestamp fails the query."""
    return stage_table("stage_cube_facts", ArchivedTables(spark, data_dir))


def period_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's opening balance and 13 period balances per year."""
    return stage_table("period_balances", ArchivedTables(spark, data_dir))


def international_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the international HR export."""
    return stage_table("international_employees", ArchivedTables(spark, data_dir))


def export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid values and malformed records by line in the restored ERP document, master data and inventory files."""
    landing = restore_latest_files(
        open_archive(spark, data_dir, "erp_records"), erp.FOLDER
    )
    declared = collect_declared_columns(
        InputTables(spark, data_dir).read("erp_columns")
    )
    return find_rejects(landing, erp.list_landed_tables(landing), declared)
