"""Payroll facts accrued from job records.

These facts give the annual cost implied by recorded salaries and statuses, for planning and for
reconciling against the payroll provider. See `register` for actual payments.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import derive
from tallymill.operators.measures import conditional_sums
from tallymill.operators.selection import latest_per_key
from tallymill.policy import PayrollPlan
from tallymill.workforce.employees import ACTIVE, ON_LEAVE, filter_non_deleted

# Salary accrues even when the pay group is null.
_PAYROLL_FILTER = "employee_deleted IS NOT TRUE AND pay_group IS DISTINCT FROM 'RETIRE'"
_PERIOD_FILTERS = {
    "worked": f"status_code = '{ACTIVE}'",
    "leave": f"status_code = '{ON_LEAVE}'",
    "full_time": f"status_code = '{ACTIVE}' AND time_code = 'F'",
}


def build_job_intervals(employments: DataFrame, as_of: date) -> DataFrame:
    """Return effective-dated job records with an inclusive end date, `last_day`.

    `last_day` is the earliest of the day before the next record, the termination date and `as_of`.
    Records are deduplicated to the last one entered per employee and day, which also bounds the window size.
    """
    dated_jobs = filter_non_deleted(employments).filter("date_in_job IS NOT NULL")
    deduplicated = latest_per_key(
        dated_jobs, ["date_in_job", "employee_id"], ["employment_id"]
    )
    next_start = F.lead("date_in_job").over(
        Window.partitionBy("employee_id").orderBy("date_in_job")
    )
    intervals = derive(
        deduplicated,
        last_day=F.least(F.date_sub(next_start, 1), "termination_date", F.lit(as_of)),
    )
    return intervals.filter(f"last_day >= date_in_job AND {_PAYROLL_FILTER}")


def payroll_facts(
    employments: DataFrame, as_of: date, plans: Sequence[PayrollPlan] = ()
) -> DataFrame:
    """Compute accrued base pay, leave valued at salary, and plan amounts per employee and year.

    Salary accrues per calendar day. `days` is the number of days a fact covers. `amount` excludes
    days with a null salary, and is null if the salary is null on every day.
    """
    yearly_intervals = build_job_intervals(employments, as_of).selectExpr(
        "*", "explode(sequence(year(date_in_job), year(last_day))) AS pay_year"
    )
    accruals = derive(
        yearly_intervals,
        days="""
            1 + datediff(
                least(last_day, make_date(pay_year, 12, 31)), greatest(date_in_job, make_date(pay_year, 1, 1))
            )""",
        daily_pay="double(annual_salary) / dayofyear(make_date(pay_year, 12, 31))",
    )
    totals = accruals.groupBy("employee_id", "pay_year").agg(
        *conditional_sums(
            "days",
            {f"{name}_days": condition for name, condition in _PERIOD_FILTERS.items()},
        ),
        *conditional_sums(
            "days * daily_pay",
            {f"{name}_pay": condition for name, condition in _PERIOD_FILTERS.items()},
            empty=None,
        ),
    )
    facts = [
        _build_fact_struct("EARNING", "BASE_PAY", "worked"),
        _build_fact_struct("BENEFIT", "LEAVE", "leave"),
    ]
    facts += [
        _build_fact_struct(
            plan.fact_type,
            plan.code,
            "full_time" if plan.full_time_only else "worked",
            plan.rate,
        )
        for plan in plans
    ]
    return totals.select("employee_id", "pay_year", F.inline(F.array(*facts))).filter(
        "days > 0"
    )


def _build_fact_struct(
    fact_type: str, code: str, period_type: str, rate: float = 1.0
) -> Column:
    return F.struct(
        F.lit(fact_type).alias("fact_type"),
        F.lit(code).alias("code"),
        F.expr(f"{period_type}_days AS days"),
        (F.col(f"{period_type}_pay") * rate).alias("amount"),
    )
