"""Year-to-date net stock movement per package."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import derive, pinned_sort_key
from tallymill.functions.periods import period_at
from tallymill.functions.text import clean_text
from tallymill.functions.units import dry_share
from tallymill.inventory.stock import package_keys, with_stock_weight
from tallymill.operators.joins import left_join_null_safe
from tallymill.operators.measures import conditional_sums, sum_columns
from tallymill.operators.outline import RollupHierarchy
from tallymill.operators.selection import first_per_key
from tallymill.policy import Policy
from tallymill.sources.lookups import Lookups
from tallymill.sources.tables import SOURCE, site

# The ERP module that posts each movement type.
MODULES = {
    "production_kg": "M/G",
    "purchase_kg": "P/O",
    "sales_kg": "O/E",
    "transfer_kg": "I/C",
}
WEIGHT_COLUMNS = [
    "production_kg",
    "production_dry_kg",
    "purchase_kg",
    "sales_kg",
    "transfer_kg",
    "other_kg",
    "net_kg",
]
UNCLASSIFIED = "(unclassified)"

_PACKAGE_COLUMNS = ["prod_pkg_code", "product_name"]
CLASS_ROLLUP = RollupHierarchy([SOURCE], ["product_class"], _PACKAGE_COLUMNS)
CROSS_SOURCE_ROLLUP = RollupHierarchy([], [SOURCE], _PACKAGE_COLUMNS)


def inventory_movement(
    stock_records: DataFrame, products: DataFrame, lookups: Lookups, as_of: date
) -> DataFrame:
    """Sum year-to-date kilograms by package and movement type. Inbound movements are positive.

    Transactions are aggregated before the product join, so high-volume products do not skew it.
    """
    first_period = period_at(date(as_of.year, 1, 1))
    last_period = period_at(as_of)
    ytd_records = stock_records.filter(
        f"record_type = 'MOVE' AND multiplier != 0 AND year_period BETWEEN {first_period} AND {last_period}"
    )
    movements = derive(
        with_stock_weight(ytd_records, lookups, "ifnull(pack_measure, 1)"),
        weight="multiplier * kg",
        module="ifnull(upper(module_id), '')",
    )
    conditions = {name: f"module = '{module}'" for name, module in MODULES.items()}
    conditions |= {
        "other_kg": f"module NOT IN {tuple(MODULES.values())}",
        "net_kg": "true",
    }
    package_cols = package_keys(movements)
    totals = movements.groupBy(*package_cols, "product_key").agg(
        *conditional_sums("weight", conditions)
    )

    join_keys = [*site(products), "product_key"]
    label_cols = ["product_class", "product_name"]
    product_dim = products.selectExpr(*join_keys, *label_cols, "dry_pct")
    enriched = left_join_null_safe(
        totals,
        first_per_key(product_dim, join_keys, [*label_cols, "dry_pct"]),
        join_keys,
    )
    dry_kg = F.col("production_kg") * dry_share("ifnull(dry_pct, 0)")
    return (
        derive(enriched, production_dry_kg=dry_kg)
        .groupBy(*package_cols, *label_cols)
        .agg(*sum_columns(WEIGHT_COLUMNS))
    )


def movement_report(movement: DataFrame, policy: Policy) -> DataFrame:
    """Roll up each source's movement by product class and package."""
    return _build_report(_clean_product_labels(movement), CLASS_ROLLUP, policy)


def class_movement(
    movement: DataFrame, product_class: str, policy: Policy
) -> DataFrame:
    """Roll up one product class's movement by source and package, with a grand total."""
    filtered = _clean_product_labels(movement).filter(
        F.expr("upper(product_class)") == product_class.upper()
    )
    return _build_report(filtered, CROSS_SOURCE_ROLLUP, policy)


def _clean_product_labels(movement: DataFrame) -> DataFrame:
    return derive(
        movement,
        product_class=clean_text("product_class", UNCLASSIFIED),
        product_name=clean_text("product_name", ""),
    )


def _build_report(
    movement: DataFrame, hierarchy: RollupHierarchy, policy: Policy
) -> DataFrame:
    subtotals = hierarchy.subtotals(movement, *sum_columns(WEIGHT_COLUMNS))
    numbered = hierarchy.number_siblings(
        subtotals, pinned_sort_key(SOURCE, policy.sources), F.col("product_name")
    )
    return numbered.selectExpr("level", *hierarchy.keys, "position", *WEIGHT_COLUMNS)
