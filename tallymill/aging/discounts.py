"""Customer payment discounts. Amounts remain in their original currency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import derive
from tallymill.masters.dimensions import customers
from tallymill.operators.measures import pivot_periods
from tallymill.operators.outline import RollupHierarchy
from tallymill.operators.ranking import rank_rows
from tallymill.sources.lookups import Lookups
from tallymill.sources.scratch import checkpoint
from tallymill.sources.tables import SOURCE, site_join_keys, site

_CUSTOMER_KEYS = [SOURCE, "cust_name"]
_MONTHLY_ROLLUP = RollupHierarchy(["year_period"], _CUSTOMER_KEYS)


def payment_discounts(
    cash_receipts: DataFrame, parties: DataFrame, lookups: Lookups
) -> DataFrame:
    """Return discounted cash receipts joined to the customer's default payment terms."""
    terms = lookups.table(
        "terms", *lookups.site, "code AS default_terms", "label AS terms"
    )
    customer_terms = (
        customers(parties)
        .join(terms, site_join_keys(terms, "default_terms"), "left")
        .selectExpr(
            *site(parties), "party_key AS cust_key", "cust_code", "cust_name", "terms"
        )
    )
    receipt_columns = [
        "year_period",
        "ref_num",
        "ref_type",
        "payment_method",
        "payment_date",
        "discount_amt",
    ]
    return (
        cash_receipts.filter("discount_amt != 0")
        .selectExpr(*site(customer_terms), "cust_key", *receipt_columns)
        .join(customer_terms, site_join_keys(customer_terms, "cust_key"), "left")
        .selectExpr(
            *site(customer_terms), "cust_code", "cust_name", "terms", *receipt_columns
        )
    )


def aggregate_monthly_discounts(discounts: DataFrame) -> DataFrame:
    """Aggregate discounts by customer and posting month (level 1) and by month (level 0), with totals.

    Customers whose discounts net to zero are excluded from both levels. Each window partition
    holds only one row per month.
    """
    posted = derive(
        discounts.filter("year_period IS NOT NULL"),
        cust_name="ifnull(trim(cust_name), '')",
        terms="IF(trim(terms) = '', NULL, terms)",
    )
    monthly = posted.groupBy(*_CUSTOMER_KEYS, "year_period").agg(
        F.expr("sum(discount_amt) AS discount_amt"), F.expr("min(terms) AS terms")
    )
    customer_window = Window.partitionBy(*_CUSTOMER_KEYS)
    latest_terms = F.expr("max_by(terms, IF(terms IS NULL, NULL, year_period))")
    nonzero_customers = derive(
        monthly,
        terms=latest_terms.over(customer_window),
        total_amt=F.sum("discount_amt").over(customer_window),
    ).filter("total_amt != 0")
    subtotals = _MONTHLY_ROLLUP.subtotals(
        nonzero_customers, "sum(discount_amt) AS discount_amt", "min(terms) AS terms"
    )
    return derive(
        subtotals,
        terms="IF(level = 1, terms, NULL)",
        total_amt=F.sum("discount_amt").over(
            Window.partitionBy("level", *_CUSTOMER_KEYS)
        ),
    ).selectExpr(
        "level", *_CUSTOMER_KEYS, "year_period", "terms", "discount_amt", "total_amt"
    )


def discounts_by_month(monthly: DataFrame) -> DataFrame:
    """Pivot the output of `aggregate_monthly_discounts` to one column per month, newest first."""
    keys = ["level", *_CUSTOMER_KEYS, "terms", "total_amt"]
    return pivot_periods(
        monthly, keys, "year_period", "discount_amt", newest_first=True
    )


def count_customers(monthly: DataFrame) -> int:
    """Count the distinct customer names in the output of `aggregate_monthly_discounts`."""
    return monthly.filter("level = 1").select("cust_name").distinct().count()


def discount_detail(discounts: DataFrame) -> DataFrame:
    """Rank discounts within each source, newest period first, and add the source total."""
    detail_columns = [
        "year_period",
        "cust_code",
        "cust_name",
        "terms",
        "ref_num",
        "payment_date",
        "discount_amt",
    ]
    details = checkpoint(discounts.selectExpr(SOURCE, *detail_columns))
    ranked = rank_rows(
        details,
        [SOURCE],
        "year_period",
        descending=True,
        totals={"source_total": "discount_amt"},
    )
    return ranked.selectExpr(SOURCE, "position", *detail_columns, "source_total")
