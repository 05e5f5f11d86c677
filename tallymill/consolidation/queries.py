"""Named queries on the financial cube."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.consolidation import statements
from tallymill.ingest import cube
from tallymill.plans import jobs
from tallymill.plans.storage import Target
from tallymill.plans.warehouse import Warehouse
from tallymill.sources.archive import open_archive
from tallymill.sources.tables import InputTables


def hierarchy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per root-to-member path for every cube hierarchy."""
    return Warehouse.open(spark, data_dir).hierarchy_paths.drop("ids", "names")


def account_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart of accounts with 14 ancestor levels, statement type and balance sheet section."""
    return Warehouse.open(spark, data_dir).account_dimension


def entity_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entity hierarchy with 12 ancestor levels for each consolidation view."""
    return Warehouse.open(spark, data_dir).entity_dimension


def entity_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each entity to a single business segment."""
    return Warehouse.open(spark, data_dir).entity_segments


def cube_facts_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cube facts converted to USD, flagging rows with a missing exchange rate."""
    return Warehouse.open(spark, data_dir).cube_facts_usd.select(
        "entity_id",
        "scenario_id",
        "time_period",
        "account_id",
        "flow_name",
        "data_type_name",
        "currency",
        "amount",
        "amount_usd",
        "rate_missing",
    )


def balance_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return period-end USD balances per entity, account, scenario and period."""
    return Warehouse.open(spark, data_dir).balance_sheet


def income_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period's signed income activity in USD, derived from year-to-date balances."""
    return Warehouse.open(spark, data_dir).income_statement


def income_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signed year-to-date income facts with all dimensions, for drill-down below account level."""
    return Warehouse.open(spark, data_dir).income_detail


def balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each entity's balance sheet balances, per scenario and period."""
    return statements.check_balance_sheet(Warehouse.open(spark, data_dir).balance_sheet)


def balance_sheet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance sheet with a subtotal for every node in the account hierarchy."""
    warehouse = Warehouse.open(spark, data_dir)
    return statements.roll_up_balance_sheet(
        warehouse.balance_sheet, warehouse.statement_accounts
    )


def segment_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assets, revenue and net income by business segment, without double-counting parent entities."""
    warehouse = Warehouse.open(spark, data_dir)
    return statements.build_segment_statement(
        warehouse.balance_sheet, warehouse.income_statement, warehouse.entity_segments
    )


def cube_period_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store the cube facts, merge the landed period files into them, and summarise the result."""
    destination = Target(spark, target)
    destination.cube_facts().replace_periods(
        InputTables(spark, data_dir).read("cube_facts")
    )
    return jobs.merge_cube_periods(
        open_archive(spark, data_dir).only(cube.FOLDER), destination
    )
