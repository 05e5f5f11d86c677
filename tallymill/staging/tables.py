"""Registry of fixed-schema staged tables, mapping each to its raw table and staging transform."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallymill.ingest import cube as cube_files
from tallymill.ingest import hr as hr_file
from tallymill.ingest.erp import folder_pattern
from tallymill.ingest.raw import LandedTables, restore_latest_files
from tallymill.sources.archive import open_archive
from tallymill.sources.tables import InputTables, Tables
from tallymill.staging import cube, erp, hr

STAGING_TRANSFORMS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "stage_cash_receipts": ("arcash", erp.cash_receipts),
    "stage_customer_prices": ("cust_prod_price", erp.customer_prices),
    "stage_order_changes": ("audit_order", erp.order_changes),
    "period_balances": ("gl_data", erp.period_balances),
    "stage_cube_facts": (cube_files.FACTS, cube.stage_facts),
    "international_employees": (hr_file.TABLE, hr.stage_employees),
}
ERP_TABLES = ("ARCASH", "CUST_PROD_PRICE", "GL_DATA", "AUDIT_ORDER")


def stage_table(name: str, raw_tables: Tables) -> DataFrame:
    raw_table_name, transform = STAGING_TRANSFORMS[name]
    return transform(raw_tables.read(raw_table_name))


def stage_from_archive(
    spark: SparkSession, data_dir: str, *tables: str
) -> list[DataFrame]:
    """Restore ERP table files from the `erp_records` archive and stage them with their declared types."""
    landing = restore_latest_files(
        open_archive(spark, data_dir, "erp_records"), *map(folder_pattern, tables)
    )
    staged_erp = erp.StagedErp(
        LandedTables(landing), InputTables(spark, data_dir).read("erp_columns")
    )
    return [staged_erp.stage(table) for table in tables]
