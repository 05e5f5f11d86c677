"""Named queries that run a job end to end on a folder of input tables and return its audit results.

Tables and reports are written under `target`, or to a scratch folder if none is given.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallymill.ingest import cube, erp, hr, lists
from tallymill.ingest.raw import (
    ArchivedTables,
    LandedTables,
    restore_archive,
    restore_latest_files,
)
from tallymill.plans import jobs
from tallymill.plans.publishing import Schemas, publish_sales
from tallymill.plans.reports import REPORT_GROUPS, get_required_tables
from tallymill.plans.storage import RawTables, Target, WarehouseBuild
from tallymill.plans.warehouse import REPORTING_TIME
from tallymill.policy import Policy
from tallymill.sources.archive import open_archive
from tallymill.sources.reports import SHEET
from tallymill.sources.tables import SOURCE, InputTables
from tallymill.staging.conform import ERP_SOURCE_TABLES
from tallymill.staging.erp import StagedErp


def staging_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the raw and staging tables from landing files, and count the nulls in each staged column."""
    landing = restore_archive(spark, data_dir, erp.FOLDER, cube.FOLDER, hr.FOLDER)
    return jobs.build_staging(landing, Target(spark, target), Policy())


def stage_all_erp_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load every declared ERP table, then cast, write and profile its declared columns."""
    destination = Target(spark, target)
    raw = RawTables(destination)
    staged = StagedErp(raw, InputTables(spark, data_dir).read("erp_columns"))
    landing = restore_latest_files(
        open_archive(spark, data_dir, "export_records", "erp_records"), erp.FOLDER
    )
    erp.load_tables(staged.tables(), landing, raw.open)
    return jobs.stage_erp_tables(
        staged.tables(), staged, destination, declared_only=True
    ).select(
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        "rejected_count",
        "checksum",
    )


def conform_erp_exports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Conform the ERP exports into the document, line, party, product and stock tables, and profile them."""
    landing = restore_latest_files(
        open_archive(spark, data_dir, "erp_records"),
        *map(erp.folder_pattern, ERP_SOURCE_TABLES)
    )
    staged = StagedErp(
        LandedTables(landing), InputTables(spark, data_dir).read("erp_columns")
    )
    return jobs.profile_conformed_tables(
        jobs.conform_erp(staged, Target(spark, target))
    )


def refresh_from_exports(
    spark: SparkSession,
    data_dir: str,
    now: datetime = REPORTING_TIME,
    target: str | None = None,
) -> DataFrame:
    """Refresh the marts from the ERP exports and list files, and return totals by source and system."""
    landing = restore_latest_files(
        open_archive(spark, data_dir, "erp_records"), erp.FOLDER, lists.FOLDER
    )
    return jobs.refresh_marts(
        InputTables(spark, data_dir), landing, Target(spark, target), now, Policy()
    )


def mart_descriptions(
    spark: SparkSession,
    data_dir: str,
    now: datetime = REPORTING_TIME,
    target: str | None = None,
) -> DataFrame:
    """Materialize the receivable, ledger, inventory and sales marts, and aggregate each by its descriptive columns."""
    return jobs.describe_marts(
        WarehouseBuild.open(spark, data_dir, now, target=Target(spark, target))
    )


def sales_catalog_audit(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    schemas: Schemas = Schemas(),
) -> DataFrame:
    """Publish the sales inputs and the invoiced mart to the catalog, and return each invoice's line outcomes."""
    return publish_sales(
        InputTables(spark, data_dir),
        Target(spark, target),
        schemas,
        REPORTING_TIME,
        Policy(),
    )


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    now: datetime = REPORTING_TIME,
    target: str | None = None,
) -> DataFrame:
    """Materialize every mart and return the row counts."""
    raw = ArchivedTables(spark, data_dir)
    return jobs.build_marts(
        InputTables(spark, data_dir), raw, Target(spark, target), now, Policy()
    )


def morning_refresh(
    spark: SparkSession,
    data_dir: str,
    now: datetime = REPORTING_TIME,
    target: str | None = None,
) -> DataFrame:
    """Refresh the receivable, payable and inventory reports from landing files."""
    return _run_refresh("morning", spark, data_dir, now, target)


def afternoon_refresh(
    spark: SparkSession,
    data_dir: str,
    now: datetime = REPORTING_TIME,
    target: str | None = None,
) -> DataFrame:
    """Refresh the backlog and new-order reports from landing files."""
    return _run_refresh("afternoon", spark, data_dir, now, target)


def weekly_refresh(
    spark: SparkSession,
    data_dir: str,
    now: datetime = REPORTING_TIME,
    target: str | None = None,
) -> DataFrame:
    """Refresh the volume, production, order audit and discount reports from landing files."""
    return _run_refresh("weekly", spark, data_dir, now, target)


def report_group_run(
    spark: SparkSession,
    data_dir: str,
    group: str = "morning",
    now: datetime = REPORTING_TIME,
    target: str | None = None,
) -> DataFrame:
    """Materialize the marts for a group's per-source reports, then write the reports from those marts only."""
    destination = Target(spark, target)
    reports = [
        report for report in REPORT_GROUPS.get(group, ()) if report.split_by == SOURCE
    ]
    WarehouseBuild.open(spark, data_dir, now, target=destination).build(
        get_required_tables(reports)
    )
    return jobs.rerun_reports(reports, destination, now, Policy()).withColumnRenamed(
        SHEET, SOURCE
    )


def _run_refresh(
    group: str, spark: SparkSession, data_dir: str, now: datetime, target: str | None
) -> DataFrame:
    landing = restore_archive(spark, data_dir, erp.FOLDER, lists.FOLDER)
    inputs = InputTables(spark, data_dir)
    return jobs.refresh(
        group, inputs, landing, Target(spark, target), now, Policy(), use_lists=False
    )
