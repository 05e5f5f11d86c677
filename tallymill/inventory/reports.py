"""Inventory reports.

Each rollup level is valued on the cost basis that the ERP maintains for it: pack cost down to the
package level, pool cost for a facility and lot cost for a lot. Weights are therefore additive
across levels, but values may not be.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import derive, parse_expressions, is_in
from tallymill.functions.numbers import EPSILON, safe_divide
from tallymill.functions.text import clean_text
from tallymill.inventory.stock import VALUE_COLUMNS
from tallymill.operators.outline import RollupHierarchy, with_overall
from tallymill.sources.tables import SOURCE

NO_CLASS = "(no class)"

CATEGORY_ROLLUP = RollupHierarchy(
    ["scope"], ["category"], ["prod_pkg_code"], [SOURCE, "facility"], ["lot_code"]
)
SUMMARY_ROLLUP = RollupHierarchy(["scope"], ["product_class"], ["prod_pkg_code"])
BY_CLASS = RollupHierarchy(
    [SOURCE], ["product_class"], ["prod_pkg_code"], ["facility"], ["lot_code"]
)
WAREHOUSE_ROLLUP = RollupHierarchy(
    [SOURCE], ["facility"], ["prod_pkg_code"], ["lot_code"]
)

_WEIGHT_COLUMNS = ("kg", "dry_kg", "sold_kg")


def build_category_report(lots: DataFrame) -> DataFrame:
    """Roll up on-hand lots by category, package, facility and lot, per source and overall (ALL)."""
    scoped = with_overall(lots.filter("category IS NOT NULL"), SOURCE, "scope")
    rollup = _roll_up_valuation(
        scoped,
        CATEGORY_ROLLUP,
        ["pack", "pack", "pack", "pool", "lot"],
        ["kg", "dry_kg"],
    )
    cost_dkg = safe_divide("IF(level = 4, value_local, value_usd)", "dry_kg")
    return derive(rollup, cost_dkg=_when_level_in([0, 2, 3, 4], cost_dkg)).selectExpr(
        "scope",
        "level",
        *CATEGORY_ROLLUP.keys[1:],
        "kg",
        "dry_kg",
        "value_usd",
        "cost_dkg",
    )


def build_summary_report(velocity: DataFrame) -> DataFrame:
    """Roll up stock by class and package, per source and overall (ALL).

    Ratios are null at class level because the products in a class are not comparable.
    """
    scoped = with_overall(_clean_product_class(velocity), SOURCE, "scope")
    return derive(
        _roll_up_valuation(scoped, SUMMARY_ROLLUP, ["pack", "pack", "pack"]),
        cost_dkg=_when_level_in([0, 2], safe_divide("value_usd", "dry_kg")),
        months_on_hand=_when_level_in([0, 2], _months_on_hand()),
    ).selectExpr(
        "scope",
        "level",
        *SUMMARY_ROLLUP.keys[1:],
        *_WEIGHT_COLUMNS,
        "value_usd",
        "cost_dkg",
        "months_on_hand",
    )


def build_drilldown_report(velocity: DataFrame) -> DataFrame:
    """Roll up each source's stock by class, package, facility and lot."""
    rollup = _roll_up_valuation(
        _clean_product_class(velocity),
        BY_CLASS,
        ["pack", "pack", "pack", "pool", "lot"],
    )
    return _with_unit_costs(rollup, BY_CLASS, velocity_levels=[0, 2, 3])


def build_warehouse_report(velocity: DataFrame) -> DataFrame:
    """Roll up each source's stock by facility, package and lot."""
    rollup = _roll_up_valuation(
        velocity, WAREHOUSE_ROLLUP, ["pool", "pool", "pool", "lot"]
    )
    return _with_unit_costs(rollup, WAREHOUSE_ROLLUP, velocity_levels=[0, 2])


def implied_rates(lots: DataFrame) -> DataFrame:
    """Compute the exchange rate implied by each source's on-hand lots, to validate the currency conversion."""
    totals = lots.groupBy(SOURCE).agg(
        *parse_expressions(
            "ifnull(sum(lot_value), 0) AS value_local",
            "ifnull(sum(lot_value_usd), 0) AS value_usd",
            "count(*) AS lot_count",
        )
    )
    with_rate = derive(totals, implied_rate=safe_divide("value_local", "value_usd"))
    return with_rate.selectExpr(
        SOURCE, "value_local", "value_usd", "implied_rate", "lot_count"
    )


def _clean_product_class(lots: DataFrame) -> DataFrame:
    return derive(lots, product_class=clean_text("product_class", NO_CLASS))


def _roll_up_valuation(
    lots: DataFrame,
    hierarchy: RollupHierarchy,
    basis_by_level: Sequence[str],
    weight_cols: Sequence[str] = _WEIGHT_COLUMNS,
) -> DataFrame:
    def value_expr(suffix: str) -> str:
        return f"array({', '.join(f'{basis}_{suffix}' for basis in basis_by_level)})[level]"

    rollup = hierarchy.rolled_up(lots, [*weight_cols, *VALUE_COLUMNS])
    return derive(
        rollup, value_local=value_expr("value"), value_usd=value_expr("value_usd")
    )


def _with_unit_costs(
    rollup: DataFrame, hierarchy: RollupHierarchy, velocity_levels: Sequence[int]
) -> DataFrame:
    """Add unit costs and months on hand.

    Packages (level 2) are costed in USD so sources can be compared. Deeper levels use local currency, as in the ERP.
    """
    value_expr = (
        "CASE WHEN level = 2 THEN value_usd WHEN level > 2 THEN value_local END"
    )
    ratios = {
        "cost_kg": safe_divide(value_expr, "kg"),
        "cost_dkg": safe_divide(value_expr, "dry_kg"),
        "months_on_hand": _when_level_in(velocity_levels, _months_on_hand()),
    }
    return derive(rollup, **ratios).selectExpr(
        "level", *hierarchy.keys, *_WEIGHT_COLUMNS, "value_local", "value_usd", *ratios
    )


def _months_on_hand() -> Column:
    return F.expr(f"IF(sold_kg > {EPSILON}, kg / (sold_kg / 12), NULL)")


def _when_level_in(levels: Sequence[int], value: Column) -> Column:
    return F.when(is_in("level", levels), value)
