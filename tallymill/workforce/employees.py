"""Employee dimension, current jobs and pay, and the reporting hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import derive, parse_expressions
from tallymill.operators.hierarchy import build_root_paths
from tallymill.operators.selection import latest_per_key
from tallymill.sources.lookups import Lookups
from tallymill.sources.scratch import checkpoint

ACTIVE, ON_LEAVE = "A", "L"
# Retirees and people with a null pay group exist in the HR system but do not count as staff.
STAFF_FILTER = "employee_deleted IS NOT TRUE AND pay_group != 'RETIRE'"
DOMESTIC_BUSINESS_UNIT = "North America"

# Maps each label column to its (lookup list, join key).
LABEL_LOOKUPS = {
    "company_name": ("company", "company_code"),
    "job_title": ("job", "job_code"),
    "location_name": ("location", "location_code"),
    **{f"org_{n}_name": (f"org_{n}", f"org_{n}") for n in range(1, 5)},
}

_PERSON_EXPRS = [
    "concat(first_name, ' ', last_name) AS full_name",
    "termination_date IS NULL AS is_active",
]
_RECENCY_COLUMNS = ["date_in_job", "employment_id"]

DIMENSION_COLUMNS = [
    "employee_source",
    "employee_id",
    "full_name",
    "is_active",
    "job_title",
    "employment_type",
    "company_name",
    "business_unit_name",
    "department_name",
    "location_name",
    "legal_entity_country",
    "pay_group",
    "job_level",
    "hire_date",
    "termination_date",
    "compensation_amount",
    "compensation_currency",
]


def filter_non_deleted(employments: DataFrame) -> DataFrame:
    """Filter out job records that were soft-deleted by replication."""
    return employments.filter("deleted IS NOT TRUE")


def get_current_jobs(employments: DataFrame) -> DataFrame:
    """Return one job record per staff member, ranked by status (active, on leave, ended) and then recency."""
    status_priority = (
        f"CASE status_code WHEN '{ACTIVE}' THEN 2 WHEN '{ON_LEAVE}' THEN 1 ELSE 0 END"
    )
    jobs = latest_per_key(
        filter_non_deleted(employments),
        ["employee_id"],
        [status_priority, *_RECENCY_COLUMNS],
    )
    return jobs.filter(STAFF_FILTER)


def domestic_employees(
    employments: DataFrame, lookups: Lookups, *, deleted_labels: bool = False
) -> DataFrame:
    """Enrich the result of `get_current_jobs` with company, job, location and organisation level names.

    Deleted jobs, locations and levels resolve to null unless `deleted_labels` is set.
    """
    employees = get_current_jobs(employments)
    for label_column, (list_name, join_key) in LABEL_LOOKUPS.items():
        labels = lookups.table(
            list_name, f"code AS {join_key}", f"label AS {label_column}", "deleted"
        )
        if list_name != "company" and not deleted_labels:
            labels = labels.filter("deleted IS NOT TRUE")
        employees = employees.join(labels.drop("deleted"), join_key, "left")
    return employees.selectExpr(
        "employee_id",
        *_PERSON_EXPRS,
        "status_code",
        "decode(time_code, 'F', 'Full Time', 'P', 'Part Time', 'Unknown') AS employment_type",
        "pay_group",
        *LABEL_LOOKUPS,
        "supervisor_id",
        "hire_date",
        "date_in_job",
        "termination_date",
    )


def employee_dimension(
    employments: DataFrame, international_employees: DataFrame, lookups: Lookups
) -> DataFrame:
    """Union the employees of both HR systems. Their IDs are unrelated, so there is no cross-system matching."""
    domestic_df = derive(
        domestic_employees(employments, lookups, deleted_labels=True),
        employee_source="'DOMESTIC'",
        employee_id="string(employee_id)",
        business_unit_name=F.lit(DOMESTIC_BUSINESS_UNIT),
        department_name="org_4_name",
    )
    international_df = international_employees.selectExpr(
        "*", "'INTERNATIONAL' AS employee_source", *_PERSON_EXPRS
    )
    return domestic_df.unionByName(
        international_df, allowMissingColumns=True
    ).selectExpr(*DIMENSION_COLUMNS)


def get_current_pay(employments: DataFrame) -> DataFrame:
    """Return the salary from each employee's latest active job record."""
    active_jobs = filter_non_deleted(employments).filter(f"status_code = '{ACTIVE}'")
    salaries = active_jobs.selectExpr(
        "employee_id", "employment_id", "date_in_job", "annual_salary"
    )
    return latest_per_key(salaries, ["employee_id"], _RECENCY_COLUMNS)


def build_reporting_chains(employees: DataFrame) -> DataFrame:
    """Compute each employee's path in the reporting hierarchy and their direct and total report counts.

    An employee whose supervisor is not in `employees` is a root. Employees in or below a supervisor
    cycle have no path to a root, so only `direct_reports` is populated for them.
    """
    staff = checkpoint(employees.select("employee_id", "supervisor_id"))
    supervisors = staff.selectExpr(
        "employee_id AS supervisor_id", "employee_id AS parent_id"
    )
    edges = staff.join(supervisors, "supervisor_id", "left").selectExpr(
        "employee_id AS member_id", "parent_id"
    )
    chains = build_root_paths(edges).selectExpr(
        "member_id AS employee_id", "path.member_id AS chain"
    )
    # Both counts use partial aggregation, so a root that everyone reports to does not cause skew.
    direct_reports = staff.groupBy(F.expr("supervisor_id AS employee_id")).agg(
        F.expr("count(*) AS direct")
    )
    total_reports = (
        chains.selectExpr("explode(chain) AS employee_id")
        .groupBy("employee_id")
        .agg(*parse_expressions("count(*) - 1 AS total_reports"))
    )
    return (
        staff.join(chains, "employee_id", "left")
        .join(direct_reports, "employee_id", "left")
        .join(total_reports, "employee_id", "left")
        .selectExpr(
            "employee_id",
            "chain[0] AS top_id",
            "array_size(chain) - 1 AS depth",
            "array_join(cast(chain AS array<string>), '>') AS id_path",
            "ifnull(direct, 0) AS direct_reports",
            "total_reports",
        )
    )
