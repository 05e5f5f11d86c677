"""Customer contract prices."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import derive, case_when, map_lookup
from tallymill.functions.units import is_package_unit, to_price_per_kg
from tallymill.operators.intervals import compute_coverage, aggregate_intervals
from tallymill.operators.joins import left_join_null_safe
from tallymill.policy import Policy
from tallymill.sources.lookups import Lookups
from tallymill.sources.scratch import checkpoint
from tallymill.sources.tables import SOURCE, source_join_keys

COLUMNS = [
    "source_database",
    "cust_id",
    "cust_name",
    "product_code",
    "product_name",
    "prod_pkg_code",
    "currency",
    "from_date",
    "to_date",
    "sale_um",
    "price",
    "price_per_kg",
    "price_per_kg_usd",
]


def price_book(
    prices: DataFrame,
    customer_master: DataFrame,
    product_master: DataFrame,
    lookups: Lookups,
    as_of: date,
    policy: Policy,
) -> DataFrame:
    """Return the first price break of each unexpired price, converted to a price per kilogram.

    Future-dated prices are included. USD prices use budget rates so that they are comparable with
    the budget; currencies without a budget rate are left unconverted.
    """
    unexpired = derive(
        _with_price_per_kg(
            prices.filter(f"to_date IS NULL OR to_date >= DATE '{as_of}'"), lookups
        ),
        price="breaks_price_1",
        budget_rate=F.ifnull(
            map_lookup("upper(currency)", policy.budget_rates, "double"), F.lit(1.0)
        ),
    )
    customers = customer_master.selectExpr(SOURCE, "cust_code AS cust_id", "cust_name")
    products = product_master.selectExpr(SOURCE, "product_code", "product_name")
    enriched = (
        derive(unexpired, price_per_kg_usd="try_divide(price_per_kg, budget_rate)")
        .join(customers, source_join_keys("cust_id"), "left")
        .join(products, source_join_keys("product_code"), "left")
    )
    return enriched.selectExpr(*COLUMNS)


def contract_price_check(
    invoiced_lines: DataFrame, prices: DataFrame, lookups: Lookups
) -> DataFrame:
    """Compare each invoice line with the contract prices valid on its date for its customer, package and currency.

    `status` is NONE, SINGLE or OVERLAP for zero, one or multiple matching prices. The price with the
    latest start date applies, with ties broken by lowest price. `billed_over` is the amount charged
    above that price, in invoice currency. Null start or end dates are unbounded, and flags are ignored.
    """
    join_keys = [SOURCE, "_currency", "cust_code", "prod_pkg_code"]
    invoice_cols = [
        SOURCE,
        "doc_num",
        "seq_num",
        "invoice_date",
        "cust_code",
        "prod_pkg_code",
        "currency",
        "shipped_kg",
        "price_per_kg",
    ]
    lines = checkpoint(
        invoiced_lines.selectExpr(*invoice_cols, "upper(currency) AS _currency")
    )
    price_intervals = (
        derive(
            _with_price_per_kg(prices, lookups),
            cust_code="cust_id",
            _currency="upper(currency)",
        )
        .groupBy(*join_keys, "from_date", "to_date")
        .agg(F.count("*").alias("n_prices"), F.min("price_per_kg").alias("cheapest"))
    )
    effective_prices = aggregate_intervals(
        lines,
        checkpoint(price_intervals),
        join_keys,
        "sum(n_prices) AS n_prices",
        "max(struct(from_date, -cheapest AS preference, cheapest)) AS applies",
        at="invoice_date",
        first="from_date",
        last="to_date",
    )
    return left_join_null_safe(
        lines, effective_prices, [*join_keys, "invoice_date"]
    ).selectExpr(
        *invoice_cols,
        "ifnull(n_prices, 0) AS price_count",
        "CASE WHEN n_prices > 1 THEN 'OVERLAP' WHEN n_prices = 1 THEN 'SINGLE' ELSE 'NONE' END AS status",
        "applies.from_date AS price_from_date",
        "applies.cheapest AS contract_price_per_kg",
        "(price_per_kg - applies.cheapest) * shipped_kg AS billed_over",
    )


def price_coverage(prices: DataFrame, lookups: Lookups) -> DataFrame:
    """Build a price timeline per customer, package and currency, split at every agreement start and end.

    This exposes overlaps and gaps before they affect an invoice. `agreement_count` is the number of
    agreements valid from `from_date` to `to_date`, and `price_count` is the number of distinct non-null
    prices per kilogram, rounded to six decimals. `status` is GAP, SINGLE, CONFLICT (differing prices)
    or otherwise REPEATED. Null dates are unbounded. Agreements that have a null customer, package or
    currency, or that end before they start, cannot match any invoice and are dropped.
    """
    keys = [SOURCE, "cust_id", "prod_pkg_code", "currency"]
    bounds = {"first": "from_date", "last": "to_date"}
    normalized = derive(
        _with_price_per_kg(prices, lookups),
        currency="upper(currency)",
        price="round(price_per_kg, 6)",
    )
    # The resulting intervals are disjoint per price, so counting them in a second pass counts distinct prices.
    per_price = compute_coverage(
        normalized.dropna(subset=keys),
        [*keys, "price"],
        {"agreement_count": "1"},
        **bounds,
    )
    measures = {
        "agreement_count": "agreement_count",
        "price_count": "int(price IS NOT NULL)",
    }
    intervals = compute_coverage(
        per_price.filter("agreement_count > 0"), keys, measures, **bounds
    )
    rules = [
        ("agreement_count = 0", "GAP"),
        ("agreement_count = 1", "SINGLE"),
        ("price_count > 1", "CONFLICT"),
    ]
    return derive(intervals, status=case_when(rules, default="REPEATED"))


def _with_price_per_kg(prices: DataFrame, lookups: Lookups) -> DataFrame:
    """Add `price_per_kg`, derived from the first price break."""
    price_per_kg = to_price_per_kg(
        "breaks_price_1",
        factor="factor",
        per_package=is_package_unit("sale_um"),
        package_measure="sale_measure",
        package_factor="factor",
    )
    return derive(
        lookups.with_factors(prices, factor="sale_um"), price_per_kg=price_per_kg
    )
