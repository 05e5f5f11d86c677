"""Named queries that replay a load by restoring archived files to a folder and ingesting them.

Tables are written under `target`, or to a temporary folder if none is given.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymill.ingest import cube, erp, hr, lists
from tallymill.ingest.raw import filter_latest_files, restore_archive
from tallymill.plans.storage import RawTables, Target
from tallymill.policy import Policy
from tallymill.sources.archive import open_archive
from tallymill.sources.tables import SOURCE
from tallymill.staging.cube import FACTS_SPEC
from tallymill.staging.spec import PASSTHROUGH, TableSpec
from tallymill.staging.tables import ERP_TABLES

CASH_RECEIPT_FIELDS = [
    "system_id",
    "cust_key",
    "ref_num",
    "ref_type",
    "payment_date",
    "payment_amount",
    "discount_amt",
    "write_off_remark",
    "payment_method",
    "posted_to_gl",
    "year_period",
    "spare_char_1",
]

log = logging.getLogger(__name__)


def erp_snapshot_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load and return the raw cash receipts from each source's latest snapshot."""
    raw_store = RawTables(Target(spark, target)).open
    landing = restore_archive(spark, data_dir, erp.folder_pattern("ARCASH"))
    audit = erp.load_table("ARCASH", landing, raw_store, expected=Policy().sources)
    log.info(
        "ARCASH rows per source: %s", dict(audit.select(SOURCE, "row_count").collect())
    )
    columns = dict.fromkeys(
        [SOURCE, *CASH_RECEIPT_FIELDS, *erp.LINEAGE_COLUMNS], PASSTHROUGH
    )
    return TableSpec(columns).apply(raw_store.read("arcash"), listed_only=True)


def erp_all_tables_load(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ERP_TABLES,
    target: str | None = None,
) -> DataFrame:
    """Load `tables` and return an audit of the file read and the rows written for each source."""
    raw_store = RawTables(Target(spark, target)).open
    landing = restore_archive(spark, data_dir, erp.FOLDER)
    return erp.load_tables(tables, landing, raw_store, expected=Policy().sources)


def cube_monthly_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Reload the cube's three raw tables and return the raw facts for all periods."""
    raw_store = RawTables(Target(spark, target)).open
    cube.load_tables(restore_archive(spark, data_dir, cube.FOLDER), raw_store)
    return raw_store.read(cube.FACTS).selectExpr(*FACTS_SPEC.columns, "ingested_at")


def hr_export_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load and return the raw international HR export, mapped by position to its fixed 24-column schema."""
    raw_store = RawTables(Target(spark, target)).restricted
    return hr.load_table(restore_archive(spark, data_dir, hr.FOLDER), raw_store)


def lookup_files_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load every lookup file into its table and return the product forms."""
    landing = restore_archive(spark, data_dir, lists.FOLDER)
    tables = lists.load_lists(landing, Target(spark, target).area("lists"))
    return tables["product_form"].selectExpr(
        "product_code", "product_form", f"database AS {SOURCE}"
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report extra and missing columns in each source's latest export, relative to the other sources."""
    return erp.detect_schema_drift(
        filter_latest_files(open_archive(spark, data_dir), erp.FOLDER)
    )


def export_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, multiline, short, long and unclosed-quote records in each latest ERP snapshot."""
    return erp.audit_records(restore_archive(spark, data_dir, erp.FOLDER))
