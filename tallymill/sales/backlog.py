"""Backlog tables and reports: invoiced plus open revenue compared with budget and the prior year."""

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import derive, is_in, pinned_sort_key
from tallymill.functions.numbers import HALF_CENT, round_to_cents, safe_divide
from tallymill.functions.periods import calendar_windows, period_at, full_year_range
from tallymill.operators.joins import left_join_null_safe, sum_by_key
from tallymill.operators.measures import period_sums, sum_columns
from tallymill.operators.outline import RollupHierarchy
from tallymill.policy import CATCH_ALL, Policy
from tallymill.sales.budget import PLANNING_KEYS, with_clean_codes, with_master_data
from tallymill.sources.scratch import checkpoint
from tallymill.sources.tables import SOURCE

WINDOWS = ("month", "ytd", "qtr", "next", "year")
AMOUNT_COLUMNS = [
    f"{series}_{window}" for series in ("cy", "bgt", "py") for window in WINDOWS
]
TREND_YEARS = 5
TREND_COLUMNS = [f"trend_{years_back}" for years_back in reversed(range(TREND_YEARS))]
SUMMARY_DIMENSIONS = ("segment", "sales_rep", "product_division")

_CUSTOMER = [SOURCE, "cust_code"]
_PRODUCT = ["product_code"]
SUMMARY = RollupHierarchy(["dimension"], ["member"])
BY_GROUP = RollupHierarchy([], ["cust_group"], ["segment"], _CUSTOMER, _PRODUCT)
_BY_GROUP_WITH_REP = RollupHierarchy(
    [], ["cust_group"], ["segment"], [*_CUSTOMER, "sales_rep"], _PRODUCT
)
# Sort order for the flat backlog: by segment, then groups, customers and products by descending revenue.
LISTING_ORDER = [
    f"segment = '{CATCH_ALL}'",
    "segment",
    f"cust_group = '{CATCH_ALL}'",
    "-group_total",
    "cust_group",
    "-customer_total",
    *_CUSTOMER,
    "-cy_year",
    *_PRODUCT,
]

TopDimension = Literal["segment", "sales_rep"]
SortOrder = Literal["variance", "revenue"]


def backlog_lines(
    sales: DataFrame,
    budget: DataFrame,
    customers_by_code: DataFrame,
    products_by_code: DataFrame,
    as_of: date,
) -> DataFrame:
    """Sum current-year (cy), budget (bgt), prior-year (py) and five-year trend revenue by customer and product.

    Sales and budget are unioned before aggregation, so keys on only one side need no outer join
    and no budget is lost. Master data is joined after aggregation, when there are far fewer rows.
    """
    trend_windows = {
        name: full_year_range(as_of.year - years_back)
        for years_back, name in enumerate(reversed(TREND_COLUMNS))
    }
    current_year_windows = calendar_windows(as_of, "cy")
    first_period = trend_windows[TREND_COLUMNS[0]][0]
    year_start, year_end = full_year_range(as_of.year)
    last_period = max(year_end, period_at(as_of, 1))

    actuals = sales.filter(
        f"invoice_date IS NOT NULL AND year_period BETWEEN {first_period} AND {last_period}"
    ).selectExpr(*PLANNING_KEYS, "year_period", "revenue", "true AS sold")
    budgeted = (
        budget.filter(f"budget_year BETWEEN {as_of.year} AND {last_period // 100}")
        .selectExpr(
            *PLANNING_KEYS,
            "budget_year * 100 + month_num AS year_period",
            "double(budget_rev) AS budget_rev",
            "false AS sold",
        )
        .filter(f"year_period BETWEEN {year_start} AND {last_period}")
    )
    totals = (
        with_clean_codes(actuals.unionByName(budgeted, allowMissingColumns=True))
        .groupBy(*PLANNING_KEYS)
        .agg(
            F.expr("NOT bool_or(sold) AS no_sales"),
            *period_sums(
                "revenue", "year_period", current_year_windows | trend_windows
            ),
            *period_sums(
                "revenue", "year_period", calendar_windows(as_of, "py", years_back=1)
            ),
            *period_sums("budget_rev", "year_period", calendar_windows(as_of, "bgt")),
        )
    )
    return with_master_data(totals, customers_by_code, products_by_code).selectExpr(
        *PLANNING_KEYS,
        "cust_name",
        "cust_group",
        "sales_rep",
        "product_name",
        "product_segment AS segment",
        "product_division",
        "no_sales",
        "no_sales AND no_customer AS no_customer",
        "no_sales AND no_product AS no_product",
        *AMOUNT_COLUMNS,
        *(
            f"IF(abs({name}) < {HALF_CENT}, NULL, {name}) AS {name}"
            for name in TREND_COLUMNS
        ),
    )


def backlog(lines: DataFrame) -> DataFrame:
    """Add current-year group and customer totals, computed within each segment, to `backlog_lines`."""
    lines = checkpoint(lines)
    group_keys = ["segment", "cust_group"]
    customer_keys = [*group_keys, *_CUSTOMER]
    customer_totals = sum_by_key(lines, customer_keys, "cy_year", "customer_total")
    group_totals = sum_by_key(
        customer_totals, group_keys, "customer_total", "group_total"
    )
    with_totals = left_join_null_safe(
        lines,
        left_join_null_safe(customer_totals, group_totals, group_keys),
        customer_keys,
    )
    return with_totals.selectExpr("* EXCEPT (customer_total)", "customer_total")


def filter_by_sources(df: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Filter rows to `sources`, for building a regional version of any backlog or new-order report."""
    return df.filter(is_in(SOURCE, sources))


def summary(lines: DataFrame, as_of: date, policy: Policy) -> DataFrame:
    """Summarize the backlog in thousands by segment, by sales rep and by product division.

    Comparing `budget_left` with `year_left` shows whether sales are ahead of schedule.
    """
    stack_args = ", ".join(f"'{name}', {name}" for name in SUMMARY_DIMENSIONS)
    in_thousands = lines.selectExpr(
        f"stack({len(SUMMARY_DIMENSIONS)}, {stack_args}) AS (dimension, member)",
        *(f"{name} / 1000 AS {name}" for name in (*AMOUNT_COLUMNS, *TREND_COLUMNS)),
    )
    subtotals = SUMMARY.subtotals(
        in_thousands,
        *sum_columns(AMOUNT_COLUMNS),
        *sum_columns(TREND_COLUMNS, empty=None),
    )
    segment_sort_key = pinned_sort_key(
        "IF(dimension = 'segment', member, NULL)", first=policy.leading_segments
    )
    next_year_start = date(as_of.year + 1, 1, 1)
    remaining_year_fraction = (next_year_start - as_of) / (
        next_year_start - date(as_of.year, 1, 1)
    )
    return derive(
        SUMMARY.number_siblings(subtotals, _is_catch_all("member"), segment_sort_key),
        budget_left=safe_divide("bgt_year - cy_year", "bgt_year"),
        year_left=F.lit(remaining_year_fraction),
    ).selectExpr(
        "dimension",
        "level",
        "member",
        "IF(level = 1, position, NULL) AS position",
        *AMOUNT_COLUMNS,
        *(
            f"cy_{w} - {baseline}_{w} AS var_{baseline}_{w}"
            for baseline in ("bgt", "py")
            for w in WINDOWS
        ),
        *TREND_COLUMNS,
        "budget_left",
        "year_left",
    )


def drilldown(lines: DataFrame) -> DataFrame:
    """Roll up by customer group, segment, customer and product, ranking each level by current-year revenue.

    Each group is assigned the sales rep of its largest customer within a segment.
    """
    subtotals = checkpoint(
        _BY_GROUP_WITH_REP.subtotals(lines, *sum_columns(AMOUNT_COLUMNS))
    )
    group_reps = (
        subtotals.filter("level = 3")
        .groupBy("cust_group")
        .agg(
            F.min_by(
                "sales_rep", F.struct(-round_to_cents("cy_year"), "sales_rep")
            ).alias("sales_rep")
        )
    )
    group_level = left_join_null_safe(
        subtotals.filter("level = 1").drop("sales_rep"), group_reps, ["cust_group"]
    )
    other_levels = derive(
        subtotals.filter("level != 1"), sales_rep="IF(level = 3, sales_rep, NULL)"
    )
    sort_keys = (_is_catch_all("cust_group"), round_to_cents("cy_year").desc())
    ranked = BY_GROUP.number_siblings(group_level.unionByName(other_levels), *sort_keys)
    return ranked.selectExpr(
        "level", *BY_GROUP.keys, "sales_rep", "position", *AMOUNT_COLUMNS
    )


def build_drilldown_hierarchy(top_dimension: TopDimension) -> RollupHierarchy:
    """Build the rollup hierarchy used by `drilldown_by`."""
    return RollupHierarchy([], [top_dimension], ["cust_group"], _CUSTOMER, _PRODUCT)


def drilldown_by(
    lines: DataFrame, top_dimension: TopDimension, sort_order: SortOrder
) -> DataFrame:
    """Roll up by segment or sales rep, then by customer group, customer and product.

    Variance order puts the top-level members and groups furthest under budget first. Revenue order
    sorts the top level alphabetically and groups by revenue. Customers and products always sort by revenue.
    """
    sort_amount_expr = {
        "variance": "IF(level <= 2, variance, -cy_year)",
        "revenue": "IF(level <= 1, 0, -cy_year)",
    }[sort_order]
    hierarchy = build_drilldown_hierarchy(top_dimension)
    subtotals = derive(
        hierarchy.subtotals(lines, *sum_columns(AMOUNT_COLUMNS)),
        variance="cy_year - bgt_year",
    )
    ranked = hierarchy.number_siblings(
        subtotals,
        _is_catch_all(top_dimension),
        _is_catch_all("cust_group"),
        round_to_cents(sort_amount_expr),
    )
    return ranked.selectExpr(
        "level", *hierarchy.keys, "position", *AMOUNT_COLUMNS, "variance"
    )


def variance_drilldown(
    lines: DataFrame, top_dimension: TopDimension, sort_order: SortOrder
) -> DataFrame:
    """Return the drill-down without a grand total, since it is sent to each segment or rep separately."""
    return drilldown_by(lines, top_dimension, sort_order).filter("level > 0")


def regional_drilldown(lines: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Return one region's backlog drill-down by sales rep."""
    return drilldown_by(filter_by_sources(lines, sources), "sales_rep", "revenue").drop(
        "variance"
    )


def _is_catch_all(col_name: str) -> Column:
    """Return a boolean sort key that orders the catch-all member after its siblings."""
    return F.expr(f"{col_name} <=> '{CATCH_ALL}'")
