"""Named general ledger queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallymill.ledger import postings
from tallymill.plans.warehouse import REPORTING_TIME, Warehouse


def ledger_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's accounts, split into segments and mapped to group accounts and cost centres."""
    return Warehouse.open(spark, data_dir).ledger_accounts.drop("account_description")


def journal_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counterparty name and type parsed from each journal's remark."""
    return Warehouse.open(spark, data_dir).journals.drop(
        "year_period", "journal_remark"
    )


def general_ledger(
    spark: SparkSession,
    data_dir: str,
    now: datetime = REPORTING_TIME,
    first_period: int | None = None,
) -> DataFrame:
    """Return ledger lines in USD with accounts and counterparties. Defaults to a twelve-month lookback."""
    warehouse = Warehouse.open(spark, data_dir, now)
    ledger = (
        warehouse.general_ledger
        if first_period is None
        else warehouse.ledger_from(first_period)
    )
    return ledger.drop(*postings.AUDIT_COLUMNS)


def trial_balance(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the current year's trial balance by source, group account and month, with a running balance."""
    warehouse = Warehouse.open(spark, data_dir, now)
    current_year_postings = warehouse.postings_from(
        now.year * 100, warehouse.input("journal_lines")
    )
    return postings.build_trial_balance(current_year_postings, now.year)
