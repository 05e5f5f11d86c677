"""Payment and benefit coverage facts from the replicated payroll register."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import derive, parse_expressions

FACT_KEYS = ["fact", "employee_id", "year", "code"]
AMOUNT_COLUMNS = ["amount", "tax_amount", "net_pay", "hours", "employer_amount"]


def build_register_facts(
    payroll_records: DataFrame, employments: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate non-deleted, non-voided records to one row per `fact`, employee, year and `code`.

    PAYROLL sums payments, with gross pay as `amount`. EARNING and DEDUCTION sum their line items.
    Reversals count as negative amounts. Lines of other types or without a valid payment are excluded.
    BENEFIT gives each plan's `covered_days` and `dependents` per year, up to `as_of`.
    `record_count` is the number of payments, lines or elections. Facts for employees with no job
    record are retained, with `known_employee` set to false.
    """
    valid_records = payroll_records.filter("deleted IS NOT TRUE AND voided IS NOT TRUE")
    payments = derive(
        valid_records.filter("record_type = 'PAY'"),
        pay_id="record_id",
        year="year(pay_date)",
    )
    totals = payments.selectExpr(
        "'PAYROLL' AS fact",
        "employee_id",
        "year",
        "gross_pay AS amount",
        "tax_amount",
        "net_pay",
    )
    line_items = (
        valid_records.filter(
            "record_type = 'LINE' AND line_type IN ('EARNING', 'DEDUCTION')"
        )
        .selectExpr(
            "pay_id", "line_type AS fact", "code", "hours", "amount", "employer_amount"
        )
        .join(payments.select("pay_id", "employee_id", "year"), "pay_id")
    )
    sum_exprs = (
        f"CAST(sum({name}) AS decimal(38,2)) AS {name}" for name in AMOUNT_COLUMNS
    )
    grouped_payments = totals.unionByName(line_items, allowMissingColumns=True).groupBy(
        *FACT_KEYS
    )
    facts = grouped_payments.agg(
        *parse_expressions("count(*) AS record_count", *sum_exprs)
    ).unionByName(
        _compute_benefit_coverage(
            valid_records.filter("record_type = 'ELECTION'"), as_of
        ),
        allowMissingColumns=True,
    )
    staff_ids = employments.selectExpr("employee_id AS staff_id").distinct()
    joined = facts.join(staff_ids, F.expr("employee_id = staff_id"), "left")
    return derive(joined, known_employee="staff_id IS NOT NULL").drop("staff_id")


def _compute_benefit_coverage(elections: DataFrame, as_of: date) -> DataFrame:
    """Compute annual benefit coverage, counting each day once even when elections overlap.

    Pre-aggregating by start date limits each window partition to one row per day of the year.
    """
    intervals = derive(
        elections,
        fact="'BENEFIT'",
        code="plan_code",
        stop_date=f"least(stop_date, DATE '{as_of}')",
    )
    yearly = derive(
        derive(
            intervals.filter("start_date <= stop_date"),
            year="explode(sequence(year(start_date), year(stop_date)))",
        ),
        first_day="greatest(start_date, make_date(year, 1, 1))",
        last_day="least(stop_date, make_date(year, 12, 31))",
    )
    by_start = yearly.groupBy(*FACT_KEYS, "first_day").agg(
        *parse_expressions("max(last_day) AS last_day", "count(*) AS n")
    )
    preceding_rows = (
        Window.partitionBy(*FACT_KEYS)
        .orderBy("first_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    covered_until = F.greatest(
        F.date_sub("first_day", 1), F.max("last_day").over(preceding_rows)
    )
    coverage = derive(
        by_start, new_days=F.greatest(F.datediff("last_day", covered_until), F.lit(0))
    )
    dependents = yearly.select(*FACT_KEYS, "dependent_id").distinct()
    return (
        coverage.unionByName(dependents, allowMissingColumns=True)
        .groupBy(*FACT_KEYS)
        .agg(
            *parse_expressions(
                "sum(n) AS record_count", "int(sum(new_days)) AS covered_days"
            ),
            F.count("dependent_id").alias("dependents"),
        )
    )
