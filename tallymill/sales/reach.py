"""Approximate distinct customer counts."""

from pyspark.sql import DataFrame

from tallymill.functions.columns import derive, parse_expressions
from tallymill.functions.periods import period_year
from tallymill.operators.outline import RollupHierarchy
from tallymill.sources.tables import SOURCE

# 2^14 registers per sketch give a standard error of 0.8 percent.
SKETCH_BITS = 14

BY_YEAR = RollupHierarchy([], ["sales_year"], ["reporting_segment"], ["year_period"])


def customer_reach(sales: DataFrame) -> DataFrame:
    """Estimate the number of distinct invoiced customers per year, segment and month.

    One HyperLogLog sketch is built per month and segment, then merged for the higher rollup levels,
    so shuffle size does not grow with the number of customers.
    """
    lines = sales.filter("kind = 'SALES' AND cust_code IS NOT NULL")
    monthly_sketches = lines.groupBy("reporting_segment", "year_period").agg(
        *parse_expressions(
            "count(*) AS line_count",
            f"hll_sketch_agg(xxhash64({SOURCE}, cust_code), {SKETCH_BITS}) AS buyers",
        )
    )
    rollup = BY_YEAR.subtotals(
        derive(monthly_sketches, sales_year=period_year("year_period")),
        "sum(line_count) AS line_count",
        "hll_sketch_estimate(hll_union_agg(buyers)) AS customers",
    )
    return rollup.selectExpr("level", *BY_YEAR.keys, "line_count", "customers")
