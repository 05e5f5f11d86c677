"""Sales volume in kilograms per product package: actuals, open orders and forecast."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import derive, parse_expressions
from tallymill.functions.periods import period_at
from tallymill.operators.measures import (
    conditional_sums,
    period_sums,
    pivot_periods,
    sum_columns,
)
from tallymill.operators.outline import RollupHierarchy
from tallymill.sources.tables import SOURCE

SALES_LOOKBACK_MONTHS = 12
OVERDUE_MONTHS = 13
FIT_MONTHS = 24
FORECAST_MONTHS = 3

_PACKAGE_KEYS = ["product_name", "prod_pkg_code"]
BY_PACKAGE = RollupHierarchy([], _PACKAGE_KEYS, [SOURCE], ["cust_name"])
_BY_MONTH_AND_PACKAGE = RollupHierarchy(
    ["year_month"], _PACKAGE_KEYS, [SOURCE], ["cust_name"]
)


def volume_matrix(sales: DataFrame, as_of: date) -> DataFrame:
    """Return invoiced kilograms for each of the twelve months ending with the `as_of` month."""
    months = [
        period_at(as_of, -offset) for offset in reversed(range(SALES_LOOKBACK_MONTHS))
    ]
    period_ranges = {f"kg_{month}": (month, month) for month in months}
    period_ranges["total_kg"] = (months[0], months[-1])
    lines = _filter_volume_lines(sales).filter(_sales_predicate(as_of))
    rollup_df = BY_PACKAGE.subtotals(
        lines, *period_sums("kg", "year_month", period_ranges)
    )
    return rollup_df.selectExpr("level", *BY_PACKAGE.keys, *period_ranges)


def open_order_volume(sales: DataFrame, as_of: date) -> DataFrame:
    """Return open order kilograms per rollup node and month with orders, plus each node's total."""
    lines = _filter_volume_lines(sales).filter(_open_order_predicate(as_of))
    monthly_df = _BY_MONTH_AND_PACKAGE.subtotals(lines, *sum_columns(["kg"]))
    # Each node is already aggregated to one row per month, so window partitions stay small.
    node_window = Window.partitionBy("level", *BY_PACKAGE.keys)
    total = F.sum("kg").over(node_window).alias("total_kg")
    return monthly_df.select("level", *BY_PACKAGE.keys, "year_month", "kg", total)


def open_volume_by_month(open_volume_df: DataFrame) -> DataFrame:
    """Pivot `open_order_volume` to one column per month, oldest first, followed by the row total."""
    pivoted_df = pivot_periods(
        open_volume_df, ["level", *BY_PACKAGE.keys, "total_kg"], "year_month", "kg"
    )
    return pivoted_df.selectExpr("* EXCEPT (total_kg)", "total_kg")


def volume_summary(sales: DataFrame, as_of: date) -> DataFrame:
    """Return each package's trailing twelve-month sales volume and open order volume across sources."""
    predicates = {
        "actual_kg": _sales_predicate(as_of),
        "open_kg": _open_order_predicate(as_of),
    }
    lines = _filter_volume_lines(sales).filter(" OR ".join(predicates.values()))
    return (
        lines.groupBy(*_PACKAGE_KEYS)
        .agg(*conditional_sums("kg", predicates))
        .selectExpr(
            *_PACKAGE_KEYS,
            "actual_kg",
            f"actual_kg / {SALES_LOOKBACK_MONTHS} AS avg_monthly_kg",
            "open_kg",
            "actual_kg + open_kg AS total_kg",
        )
    )


def volume_forecast(sales: DataFrame, as_of: date) -> DataFrame:
    """Forecast three months of volume from a linear fit to each package's last 24 complete months.

    Months without sales count as 0 and do not affect the sums. Centring the month index on its mean
    therefore reduces the least-squares slope to a single weighted sum over the sales lines.
    """
    start_year, start_month = divmod(period_at(as_of, -FIT_MONTHS), 100)
    mean_index = (FIT_MONTHS - 1) / 2
    sum_of_squares = sum((index - mean_index) ** 2 for index in range(FIT_MONTHS))
    lines = derive(
        sales.filter(
            "kind = 'SALES' AND prod_pkg_code IS NOT NULL AND period_date IS NOT NULL"
        ).filter(
            f"year_period BETWEEN {period_at(as_of, -FIT_MONTHS)} AND {period_at(as_of, -1)}"
        ),
        month_index=f"(year(period_date) - {start_year}) * 12 + month(period_date) - {start_month}",
    )
    fitted_df = lines.groupBy(SOURCE, "prod_pkg_code").agg(
        *parse_expressions(
            "bit_count(bit_or(shiftleft(bigint(1), month_index))) AS active_months",
            f"ifnull(sum(kg), 0) / {FIT_MONTHS} AS mean_kg",
            f"ifnull(sum(kg * (month_index - {mean_index}D)), 0) / {sum_of_squares} AS slope",
        )
    )
    forecast_offsets = (
        FIT_MONTHS + step - mean_index for step in range(FORECAST_MONTHS)
    )
    forecast_expr = " + ".join(
        f"greatest(mean_kg + slope * {offset}, 0)" for offset in forecast_offsets
    )
    return derive(fitted_df, forecast_kg=forecast_expr)


def _filter_volume_lines(sales: DataFrame) -> DataFrame:
    """Keep lines with a period date and product name. `period_date` always falls within `year_period`."""
    trim_exprs = [
        f"ifnull(trim({name}), '') AS {name}" for name in (*_PACKAGE_KEYS, "cust_name")
    ]
    valid_df = sales.filter("period_date IS NOT NULL AND trim(product_name) != ''")
    return valid_df.selectExpr(
        "kind", SOURCE, *trim_exprs, "year_period AS year_month", "kg"
    )


def _sales_predicate(as_of: date) -> str:
    start_period = period_at(as_of, 1 - SALES_LOOKBACK_MONTHS)
    end_period = period_at(as_of)
    return f"(kind = 'SALES' AND year_month BETWEEN {start_period} AND {end_period})"


def _open_order_predicate(as_of: date) -> str:
    return f"(kind = 'ORDER' AND year_month >= {period_at(as_of, -OVERDUE_MONTHS)})"
