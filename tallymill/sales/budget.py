"""Transformations and checks for the manually maintained sales budget."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import derive, parse_expressions, map_lookup
from tallymill.functions.text import clean_text, global_id
from tallymill.masters.dimensions import CUSTOMER_DEFAULTS, PRODUCT_DEFAULTS
from tallymill.operators.joins import left_join_null_safe
from tallymill.operators.ranking import number_rows
from tallymill.operators.similarity import edit_distance_join
from tallymill.policy import Policy
from tallymill.sources.scratch import checkpoint
from tallymill.sources.tables import MONTHS, SOURCE

# The grain at which the budget is planned and can therefore be compared with sales.
PLANNING_KEYS = (SOURCE, "cust_code", "product_code")


def monthly_budget(budget_lines: DataFrame, policy: Policy) -> DataFrame:
    """Unpivot each budget line into 12 rows, including empty months, and map source labels to ERP names."""
    source_label = F.expr("upper(trim(source_label))")
    source = F.coalesce(
        map_lookup(source_label, policy.source_aliases, "string"), source_label
    )
    lines = derive(
        budget_lines,
        source_database=source,
        cust_uid=global_id(source, "cust_code"),
        product_uid=global_id(source, "product_code"),
    )
    stack_args = ", ".join(f"{month}, qty_{month}, rev_{month}" for month in MONTHS)
    unpivoted = lines.selectExpr(
        "*", f"stack(12, {stack_args}) AS (month_num, budget_qty, budget_rev)"
    )
    return unpivoted.selectExpr(
        SOURCE,
        "budget_year",
        "month_num",
        "make_date(budget_year, month_num, 1) AS month_date",
        "cust_code",
        "product_code",
        "cust_uid",
        "product_uid",
        "budget_qty",
        "budget_rev",
        "price AS budget_price",
    )


def with_clean_codes(df: DataFrame) -> DataFrame:
    """Trim the customer and product codes, converting blanks to null."""
    return derive(
        df, cust_code=clean_text("cust_code"), product_code=clean_text("product_code")
    )


def with_master_data(
    df: DataFrame, customers_by_code: DataFrame, products_by_code: DataFrame
) -> DataFrame:
    """Left join customer and product master data by code. Unmatched rows are flagged and filled with defaults."""
    for master, code_col in (
        (customers_by_code, "cust_code"),
        (products_by_code, "product_code"),
    ):
        df = left_join_null_safe(
            df, master.filter(f"{SOURCE} IS NOT NULL"), [SOURCE, code_col]
        )
    flagged = derive(
        df, no_customer="cust_name IS NULL", no_product="product_name IS NULL"
    )
    return flagged.fillna(CUSTOMER_DEFAULTS | PRODUCT_DEFAULTS)


def budget_orphans(
    budget: DataFrame,
    customers_by_code: DataFrame,
    products_by_code: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return current-year budget revenue for customer or product codes missing from the master data."""
    budget_totals = (
        with_clean_codes(budget.filter(f"budget_year = {as_of.year}"))
        .groupBy(*PLANNING_KEYS)
        .agg(
            *parse_expressions(
                "ifnull(sum(budget_rev), 0) AS orphan_revenue", "count(*) AS row_count"
            )
        )
    )
    return (
        with_master_data(budget_totals, customers_by_code, products_by_code)
        .filter("no_customer OR no_product")
        .selectExpr(
            *PLANNING_KEYS, "no_customer", "no_product", "orphan_revenue", "row_count"
        )
    )


def suggest_codes(
    orphans: DataFrame, masters_by_code: DataFrame, max_distance: int
) -> DataFrame:
    """Fuzzy match the unmatched codes in `budget_orphans` against master codes to suggest typo corrections.

    Candidates are all codes of the same kind and source within `max_distance` edits, ignoring case.
    `position` ranks them closest first. A code with no candidates keeps one row.
    """
    orphan_keys = ["kind", SOURCE, "orphan_code"]
    stack_expr = "stack(2, 'CUSTOMER', IF(no_customer, cust_code, NULL), 'PRODUCT', IF(no_product, product_code, NULL))"
    orphan_codes = checkpoint(
        orphans.selectExpr(
            SOURCE, "orphan_revenue", f"{stack_expr} AS (kind, orphan_code)"
        )
        .filter("orphan_code IS NOT NULL")
        .groupBy(*orphan_keys)
        .agg(F.sum("orphan_revenue").alias("orphan_revenue"))
    )
    candidates = edit_distance_join(
        orphan_codes.selectExpr(*orphan_keys, "upper(orphan_code) AS typed"),
        masters_by_code.selectExpr(
            "kind",
            SOURCE,
            "code AS master_code",
            "name AS master_name",
            "upper(code) AS known",
        ),
        ["kind", SOURCE],
        texts=("typed", "known"),
        max_distance=max_distance,
    )
    ranked = number_rows(
        candidates, orphan_keys, [F.col("distance"), F.col("master_code")]
    )
    return orphan_codes.join(ranked, orphan_keys[::-1], "left").selectExpr(
        *orphan_keys,
        "master_code",
        "master_name",
        "distance",
        "int(position) AS position",
        "orphan_revenue",
    )
