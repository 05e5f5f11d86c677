"""The main sales fact table, a union of invoiced and open lines, and its restatements."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import bucketize, derive, map_lookup
from tallymill.functions.periods import clamp_to_period, calendar_windows
from tallymill.functions.text import normalize_name
from tallymill.masters.dimensions import team_lookup
from tallymill.operators.currency import AVERAGE_RATE, with_period_rate
from tallymill.operators.measures import period_sums
from tallymill.policy import Policy
from tallymill.sales.lines import DESCRIPTION_COLUMNS, VALUATION_COLUMNS
from tallymill.sources.lookups import Lookups
from tallymill.sources.tables import SOURCE, source_join_keys, site

HISTORY_YEARS = 5


def sales_and_orders(
    invoiced: DataFrame, open_orders: DataFrame, lookups: Lookups, as_of: date
) -> DataFrame:
    """Union invoiced (SALES) and open (ORDER) lines for the current year and the previous five.

    An open line is treated as invoiced on its ship date. `period_date` is the invoice date clamped
    to the posting month, so that reports by date and by period agree.
    """
    common_cols = [*site(invoiced), *DESCRIPTION_COLUMNS, *VALUATION_COLUMNS]
    sales = invoiced.selectExpr(
        "'SALES' AS kind", *common_cols, "invoice_date", "shipped_kg"
    )
    orders = open_orders.selectExpr(
        "'ORDER' AS kind", *common_cols, "ship_date AS invoice_date", "kg AS shipped_kg"
    )
    lines = derive(
        sales.unionByName(orders).filter(
            f"year_period >= {(as_of.year - HISTORY_YEARS) * 100}"
        ),
        period_date=clamp_to_period("invoice_date", "year_period"),
        week="weekofyear(invoice_date)",
        quarter=bucketize("year_period % 100", {"Q1": 3, "Q2": 6, "Q3": 9}, "Q4"),
        group_product="concat(cust_group, product_code)",
        cust_product="concat(cust_name, product_name)",
        _product="lower(product_code)",
        _group=normalize_name("cust_group"),
    )
    excluded_orders = lookups.table("excluded_order", SOURCE, "doc_num AS order_num")
    segment_overrides = lookups.table(
        "segment_override", "code AS _product", "label AS _override"
    )
    teams = lookups.joinable(
        team_lookup(lookups).withColumnRenamed("cust_group", "_group")
    )
    enriched = (
        lookups.with_label(lines, "category_type", "lower(category)", "category_type")
        .join(excluded_orders, source_join_keys("order_num"), "left_anti")
        .join(segment_overrides, "_product", "left")
        .join(teams, "_group", "left")
    )
    with_segment = derive(enriched, reporting_segment="coalesce(_override, segment)")
    return with_segment.drop("_product", "_group", "_override")


def constant_currency(sales: DataFrame, lookups: Lookups, policy: Policy) -> DataFrame:
    """Restate `sales_and_orders` at prior-year and budget exchange rates.

    This separates growth from currency movements. Lines not covered by a restatement keep
    their USD values and have a null rate.
    """
    foreign_currencies = policy.translated_currencies.values()
    budget_rates = {
        currency: policy.budget_rates.get(currency) for currency in foreign_currencies
    }
    home_currency = map_lookup(SOURCE, policy.translated_currencies, "string")
    lines = derive(
        sales,
        _restated=F.when(F.expr("upper(currency)") == home_currency, home_currency),
        budget_rate=map_lookup("upper(currency)", budget_rates, "double"),
    )
    for rate_col, period_expr in (
        ("current_rate", "year_period"),
        ("prior_rate", "year_period - 100"),
    ):
        lines = with_period_rate(
            lines,
            lookups,
            AVERAGE_RATE,
            currency="_restated",
            period=period_expr,
            name=rate_col,
        )
    undelivered = lookups.table("undelivered", SOURCE, "doc_num", "true AS _listed")

    def convert_at_prior_rate(local_col: str, usd_col: str) -> Column:
        return F.expr(
            f"IF(_restated IS NULL, {usd_col}, try_divide({local_col}, prior_rate))"
        )

    def convert_at_budget_rate(local_col: str, usd_col: str) -> Column:
        return F.expr(
            f"IF(budget_rate IS NULL, {usd_col}, try_divide({local_col}, budget_rate))"
        )

    return derive(
        lines.join(undelivered, source_join_keys("doc_num"), "left"),
        revenue_prior=convert_at_prior_rate("local_revenue", "revenue"),
        cogs_prior=convert_at_prior_rate("local_cogs", "cogs_usd"),
        price_per_kg_prior=convert_at_prior_rate(
            "local_price_per_kg", "usd_price_per_kg"
        ),
        revenue_budget=convert_at_budget_rate("local_revenue", "revenue"),
        cogs_budget=convert_at_budget_rate("local_cogs", "cogs_usd"),
        price_per_kg_budget=convert_at_budget_rate(
            "local_price_per_kg", "usd_price_per_kg"
        ),
        cost_per_kg_budget=convert_at_budget_rate(
            "local_cost_per_kg", "usd_cost_per_kg"
        ),
        is_delivered="kind != 'SALES' OR _listed IS NULL",
    ).drop("_restated", "_listed")


def segment_revenue_calendar(sales: DataFrame, as_of: date) -> DataFrame:
    """Sum revenue by division and segment over the current- and prior-year calendar windows for `as_of`."""
    windows = calendar_windows(as_of, "cy") | calendar_windows(
        as_of, "py", years_back=1
    )
    grouped_sales = sales.groupBy("division", "reporting_segment")
    return grouped_sales.agg(*period_sums("revenue", "year_period", windows))
