"""Named queries for workforce data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.warehouse import REPORTING_TIME, Warehouse
from tallymill.workforce import employees


def domestic_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each domestic employee's current job record with company, job, location and organisation names."""
    return Warehouse.open(spark, data_dir).domestic_employees


def employee_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return domestic and international employees in a single dimension table."""
    return Warehouse.open(spark, data_dir).employee_dimension


def current_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's latest active pay record."""
    return employees.get_current_pay(
        Warehouse.open(spark, data_dir).input("employments")
    )


def payroll_and_benefit_facts(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return payroll register totals, earnings, deductions and benefit coverage per employee and year."""
    return Warehouse.open(spark, data_dir, now).payroll_facts


def accrued_pay(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return base pay and leave accrued from job records per employee and year, to reconcile with the register."""
    return Warehouse.open(spark, data_dir, now).accrued_pay


def reporting_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's top-level manager, hierarchy depth and span of control."""
    staff = employees.get_current_jobs(
        Warehouse.open(spark, data_dir).input("employments")
    )
    return employees.build_reporting_chains(staff)
