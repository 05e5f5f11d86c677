"""Ingestion of the international HR system's export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.sources.landing import (
    FILE_PATH,
    ExportFile,
    LandingZone,
    LoadRejectedError,
)
from tallymill.sources.store import TableStore

FOLDER, FILE = "hr", "employees.csv"
TABLE = "hr_employees"

# Columns are mapped by position because the header's display labels are neither unique nor stable.
COLUMNS = (
    "employee_id",
    "first_name",
    "last_name",
    "business_unit_name",
    "business_unit_code",
    "company_name",
    "company_code",
    "legal_entity_country",
    "department_name",
    "department_code",
    "cost_center_name",
    "cost_center_code",
    "address_district",
    "address_country",
    "termination_date",
    "hire_date",
    "job_level",
    "job_title",
    "employment_type",
    "supervisor_name",
    "compensation_amount",
    "compensation_currency",
    "salary_adjustment_date",
    "status_label",
)


def read_table(landing: LandingZone) -> DataFrame:
    """Read the export as strings and add lineage columns."""
    if FILE not in landing.children(FOLDER):
        raise LoadRejectedError(f"{FOLDER}/{FILE} has not landed")
    records = landing.read([ExportFile(f"{FOLDER}/{FILE}", COLUMNS)], ",")
    records = records.withColumnRenamed(FILE_PATH, "source_file_path")
    return records.withColumn("ingestion_ts", F.current_timestamp())


def load_table(landing: LandingZone, store: TableStore) -> DataFrame:
    """Overwrite the raw table and return it. A file with no records is rejected as a failed export."""
    records = read_table(landing)
    if records.isEmpty():
        raise LoadRejectedError(f"{FOLDER}/{FILE} has no records")
    return store.replace(TABLE, records)
