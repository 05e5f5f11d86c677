"""Test employee and payroll transformations. All employees and salaries are synthetic."""

from datetime import date

from tallymill.policy import PayrollPlan
from tallymill.workforce.employees import (
    get_current_pay,
    domestic_employees,
    build_reporting_chains,
)
from tallymill.workforce.payroll import payroll_facts
from tests.building import assert_rows, entry, table, make_warehouse


def make_job_records(*records):
    defaults = {"pay_group": "STAFF", "status_code": "A"}
    return [
        defaults | {"employment_id": n} | record for n, record in enumerate(records)
    ]


def job(employee, status="A", start_date=None, **values):
    return {
        "employee_id": employee,
        "status_code": status,
        "date_in_job": start_date,
    } | values


def test_top_ranked_job_record_determines_domestic_employees(spark):
    old_date = date(2020, 1, 1)
    new_date = date(2025, 1, 1)
    records = make_job_records(
        job(1, "T", new_date),
        job(1, "L", new_date),
        job(1, "A", old_date, time_code="P", annual_salary=10),
        job(1, "A", old_date, time_code="F", job_code="J"),
        job(1, "A", None),
        job(1, "A", new_date, deleted=True),
        job(2, "T", new_date),
        job(2, "L", old_date),
        job(3, "A", new_date, pay_group=None),
        job(3, "A", old_date),
        job(4, "T", old_date, employee_deleted=True),
    )
    warehouse = make_warehouse(
        spark,
        employments=records,
        lookups=[entry("job", "J", label="Miller", deleted=True)],
    )
    assert_rows(
        warehouse.domestic_employees,
        "employee_id status_code employment_type job_title",
        [(1, "A", "Full Time", None), (2, "L", "Unknown", None)],
    )
    employments_df = warehouse.input("employments")
    labelled_df = domestic_employees(
        employments_df, warehouse.lookups, deleted_labels=True
    )
    assert_rows(labelled_df, "job_title", [("Miller",), (None,)])
    assert_rows(
        get_current_pay(employments_df),
        "employee_id employment_id annual_salary",
        [(1, 3, None), (3, 8, None)],
    )


def test_reporting_chains_resolve_to_root_and_are_null_for_cycles(spark):
    supervisors = {1: None, 2: 1, 3: 2, 4: 99, 5: 5, 6: 7, 7: 6, 8: 7}
    employees_df = table(
        spark,
        "employments",
        [{"employee_id": e, "supervisor_id": s} for e, s in supervisors.items()],
    )
    assert_rows(
        build_reporting_chains(employees_df),
        "employee_id top_id depth id_path direct_reports total_reports",
        [
            (1, 1, 0, "1", 1, 2),
            (2, 1, 1, "1>2", 1, 1),
            (3, 1, 2, "1>2>3", 0, 0),
            (4, 4, 0, "4", 0, 0),
            (5, None, None, None, 1, None),
            (6, None, None, None, 1, None),
            (7, None, None, None, 2, None),
            (8, None, None, None, 0, None),
        ],
    )


def test_pay_accrues_daily_until_next_job_record(spark):
    records = make_job_records(
        job(1, "A", date(2025, 12, 22), annual_salary=1),
        job(1, "A", date(2025, 12, 22), annual_salary=3650, time_code="F"),
        job(1, "L", date(2026, 1, 6), annual_salary=3650),
        job(1, "A", date(2026, 1, 9), annual_salary=7300, time_code="P"),
        job(
            2,
            "A",
            date(2024, 2, 28),
            annual_salary=366,
            termination_date=date(2024, 3, 1),
        ),
        job(3, "A", date(2026, 1, 10)),
        job(4, "A", date(2027, 1, 1), annual_salary=1),
    )
    plans = [PayrollPlan("PENSION", "DEDUCTION", 0.1, full_time_only=True)]
    assert_rows(
        payroll_facts(table(spark, "employments", records), date(2026, 1, 10), plans),
        "employee_id pay_year fact_type code days amount",
        [
            (1, 2025, "EARNING", "BASE_PAY", 10, 100.0),
            (1, 2025, "DEDUCTION", "PENSION", 10, 10.0),
            (1, 2026, "EARNING", "BASE_PAY", 7, 90.0),
            (1, 2026, "BENEFIT", "LEAVE", 3, 30.0),
            (1, 2026, "DEDUCTION", "PENSION", 5, 5.0),
            (2, 2024, "EARNING", "BASE_PAY", 3, 3.0),
            (3, 2026, "EARNING", "BASE_PAY", 1, None),
        ],
    )


def test_payroll_register_sums_payments_and_lines_and_deduplicates_covered_days(spark):
    payment = {
        "record_type": "PAY",
        "employee_id": 1,
        "pay_date": date(2026, 1, 31),
        "tax_amount": 20,
    }
    line = {
        "record_type": "LINE",
        "pay_id": 0,
        "line_type": "EARNING",
        "code": "REG",
        "hours": 8,
        "amount": 50,
    }
    election = {"record_type": "ELECTION", "employee_id": 2, "plan_code": "MED"}
    records = [
        payment | {"gross_pay": 100, "net_pay": 80},
        payment | {"gross_pay": -30},
        payment | {"gross_pay": 9, "voided": True},
        line,
        line,
        line | {"pay_id": 2},
        line | {"line_type": "earning"},
        line | {"deleted": True},
        election | {"start_date": date(2025, 12, 30), "stop_date": date(2026, 1, 10)},
        election
        | {
            "start_date": date(2026, 1, 5),
            "stop_date": date(2026, 1, 7),
            "dependent_id": 7,
        },
        election | {"start_date": date(2026, 8, 11), "dependent_id": 7},
        election | {"start_date": date(2026, 8, 15)},
        election,
    ]
    payroll_rows = [record | {"record_id": n} for n, record in enumerate(records)]
    assert_rows(
        make_warehouse(
            spark,
            payroll_records=payroll_rows,
            employments=make_job_records(job(1), job(1)),
        ).payroll_facts,
        "fact year code record_count amount tax_amount net_pay hours covered_days dependents known_employee",
        [
            ("PAYROLL", 2026, None, 2, 70, 40, 80, None, None, None, True),
            ("EARNING", 2026, "REG", 2, 100, None, None, 16, None, None, True),
            ("BENEFIT", 2025, "MED", 1, None, None, None, None, 2, 0, False),
            ("BENEFIT", 2026, "MED", 3, None, None, None, None, 14, 1, False),
        ],
    )
