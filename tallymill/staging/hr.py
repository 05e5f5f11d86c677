"""Staging of the international HR export."""

from functools import partial

from pyspark.sql import DataFrame

from tallymill.functions.parsing import HR_DATE_FORMAT, HR_TIMESTAMP_FORMAT, parse_date
from tallymill.staging.spec import PASSTHROUGH, TableSpec, decimal_parser

_TEXT_COLUMNS = [
    "employee_id",
    "first_name",
    "last_name",
    "business_unit_name",
    "company_name",
    "legal_entity_country",
    "department_name",
    "cost_center_code",
    "job_level",
    "job_title",
    "employment_type",
    "supervisor_name",
]

EMPLOYEES_SPEC = TableSpec(
    {
        **dict.fromkeys(_TEXT_COLUMNS, PASSTHROUGH),
        "hire_date": partial(parse_date, layout=HR_DATE_FORMAT),
        "termination_date": partial(parse_date, layout=HR_DATE_FORMAT),
        "salary_adjustment_date": partial(parse_date, layout=HR_TIMESTAMP_FORMAT),
        "compensation_amount": decimal_parser(18, 2),
        "compensation_currency": PASSTHROUGH,
        "status_label": PASSTHROUGH,
    }
)


def stage_employees(raw: DataFrame) -> DataFrame:
    """Parse dates and compensation, setting malformed values to null. Home addresses stay in the raw table only."""
    return EMPLOYEES_SPEC.apply(raw, listed_only=True)
