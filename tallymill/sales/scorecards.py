"""Scorecards: revenue, weight, profit and margin over trailing windows, by order date and invoice date.

Columns are named `<measure>_<date>_<window>`. Measures are rev, kg, profit and margin; the date
basis is od (order date) or id (invoice date).
"""

import calendar
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tallymill.functions.columns import parse_expressions
from tallymill.functions.numbers import EPSILON
from tallymill.functions.periods import period_at
from tallymill.operators.joins import left_join_null_safe, broadcast_if_small
from tallymill.operators.measures import conditional_sums, sum_columns

UNASSIGNED = "Unassigned"
MEASURES = {"rev": "revenue", "kg": "shipped_kg", "profit": "profit"}
DATES = {"od": "order_date", "id": "invoice_date"}
# Growth windows: a trailing year minus the previous calendar year.
GROWTH = {"l12mxpy": ("l12m", "year_minus_1"), "l365dxpy": ("l365d", "year_minus_1")}


def group_scorecard(sales: DataFrame, as_of: date) -> DataFrame:
    """Build the scorecard per sales team and customer group."""
    return build_scorecard(sales, ["team", "cust_group"], as_of)


def customer_product_scorecard(
    sales: DataFrame, unified_products: DataFrame, as_of: date
) -> DataFrame:
    """Build the scorecard per team, sales rep, customer and product, with products unified across sources.

    If a unified code has multiple names, the lexicographically greatest is used.
    """
    keys = [
        "team",
        "sales_rep",
        "cust_group",
        "cust_name",
        "unified_code",
        "product_segment",
    ]
    names = unified_products.groupBy("unified_code").agg(
        *parse_expressions("max(unified_name) AS unified_name")
    )
    metrics = build_scorecard(sales, keys, as_of, labels=["category", "category_type"])
    df = left_join_null_safe(
        metrics, broadcast_if_small(names), ["unified_code"]
    ).fillna(UNASSIGNED, ["unified_name"])
    return df.selectExpr(*keys, "unified_name", *metrics.columns[len(keys) :])


def build_scorecard(
    sales: DataFrame, keys: Sequence[str], as_of: date, labels: Sequence[str] = ()
) -> DataFrame:
    """Compute 104 measures and the maximum of each label per key. Null keys and labels become "Unassigned".

    Only the base windows are aggregated; growth and margins are derived from those sums.
    """
    windows = get_trailing_windows(as_of)
    is_backlog = f"order_date > DATE '{as_of}' AND invoice_date <= DATE '{as_of}'"
    conditions = {
        f"{basis}_{window}": f"{date_col} >= DATE '{start}' AND {date_col} < DATE '{end}'"
        for basis, date_col in DATES.items()
        for window, (start, end) in windows.items()
    }
    aggregates = []
    for measure, value_col in MEASURES.items():
        filters = {
            f"{measure}_{suffix}": cond
            for suffix, cond in (conditions | {"backlog": is_backlog}).items()
        }
        aggregates += conditional_sums(value_col, filters)
    totals = (
        sales.fillna(UNASSIGNED, list(keys)).groupBy(*keys, *labels).agg(*aggregates)
    )
    if labels:
        # max() on strings requires a sort-based aggregation, so apply it to the totals instead of the input lines.
        label_aggs = parse_expressions(
            *(f"ifnull(max({label}), '{UNASSIGNED}') AS {label}" for label in labels)
        )
        totals = totals.groupBy(*keys).agg(
            *label_aggs, *sum_columns(totals.columns[-len(aggregates) :])
        )
    output_exprs = (
        f"{_value(measure, basis, window)} AS {measure}_{basis}_{window}"
        for basis in DATES
        for measure in (*MEASURES, "margin")
        for window in (*windows, "backlog", *GROWTH)
    )
    return totals.selectExpr(*keys, *labels, *output_exprs)


def get_trailing_windows(as_of: date) -> dict[str, tuple[date, date]]:
    """Return each window's half-open date range [start, end). `as_of` is treated as an incomplete day."""
    one_year = timedelta(days=365)
    month_start = as_of.replace(day=1)
    calendar_years = {
        f"year_minus_{years_ago}" if years_ago else "year_current": (
            date(as_of.year - years_ago, 1, 1),
            date(as_of.year - years_ago + 1, 1, 1),
        )
        for years_ago in (3, 2, 1, 0)
    }
    return {
        **calendar_years,
        "l12m": (_subtract_months(as_of, 12), as_of),
        "l12mya": (_subtract_months(as_of, 24), _subtract_months(as_of, 12)),
        "l365d": (as_of - one_year, as_of),
        "l365dya": (as_of - 2 * one_year, as_of - one_year),
        "l3m": (_subtract_months(month_start, 3), month_start),
        "mtd": (month_start, as_of),
    }


def _value(measure: str, basis: str, window: str) -> str:
    if measure == "margin":
        profit = _value("profit", basis, window)
        revenue = _value("rev", basis, window)
        return f"IF(abs({revenue}) > {EPSILON}, {profit} / {revenue}, 0)"
    if window in GROWTH:
        trailing, prior_year = (
            _value(measure, basis, base_window) for base_window in GROWTH[window]
        )
        return f"({trailing} - {prior_year})"
    return (
        f"{measure}_backlog" if window == "backlog" else f"{measure}_{basis}_{window}"
    )


def _subtract_months(base_date: date, months: int) -> date:
    year, month = divmod(period_at(base_date, -months), 100)
    return date(year, month, min(base_date.day, calendar.monthrange(year, month)[1]))
