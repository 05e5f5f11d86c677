"""Weight, valuation, age and months on hand of stock lots."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import bucketize, derive
from tallymill.functions.periods import period_at
from tallymill.functions.units import dry_share, is_package_unit, to_exact_kg, to_kg
from tallymill.masters.dimensions import select_suppliers
from tallymill.operators.currency import AVERAGE_RATE, with_period_rate
from tallymill.operators.joins import allocate, left_join_null_safe
from tallymill.policy import Policy
from tallymill.sources.lookups import Lookups
from tallymill.sources.scratch import checkpoint
from tallymill.sources.tables import site_join_keys, site

# The ERP averages cost per lot, per package at a facility (pool) and per package (pack).
COST_BASES = ("lot", "pool", "pack")
AGE_BANDS = {"0-30": 30, "31-90": 90, "91-180": 180}
OLDEST_BAND = "OVER_180"
VELOCITY_LOOKBACK = timedelta(days=365)

VALUE_COLUMNS = [
    f"{basis}_{measure}" for basis in COST_BASES for measure in ("value", "value_usd")
]


def package_keys(df: DataFrame) -> list[str]:
    """Return the key columns of a package (a product in a specific packaging)."""
    return [*site(df), "prod_pkg_code"]


def with_stock_weight(
    records: DataFrame, lookups: Lookups, package_measure: str = "pack_measure"
) -> DataFrame:
    """Add `kg` and `units_per_kg`. Unknown units default to kilograms so that no stock is dropped."""
    kg = to_kg(
        "quantity",
        factor="units_per_kg",
        in_packages=is_package_unit("qty_um"),
        package_measure=package_measure,
        package_factor="package_factor",
    )
    return derive(
        lookups.with_factors(
            records, 1.0, units_per_kg="qty_um", package_factor="measure_um"
        ),
        kg=kg,
    )


def with_exact_stock_weight(
    records: DataFrame,
    lookups: Lookups,
    package_measure: str = "pack_measure",
    multiplier: str = "1",
) -> DataFrame:
    """Add `kg` as in `with_stock_weight`, scaled by `multiplier` and typed as a decimal so that sums are exact."""
    units = lookups.table("unit", "code AS _unit", "factor AS _factor")
    with_units = derive(
        records,
        _unit=F.upper(
            F.when(is_package_unit("qty_um"), F.col("measure_um")).otherwise(
                F.col("qty_um")
            )
        ),
        _measure=F.when(is_package_unit("qty_um"), F.expr(package_measure)).otherwise(
            1
        ),
    )
    kg = to_exact_kg(
        f"quantity * {multiplier}", measure="_measure", factor="ifnull(_factor, 1)"
    )
    return derive(with_units.join(units, "_unit", "left"), kg=kg).drop(
        "_unit", "_measure", "_factor"
    )


def inventory_valuation(
    stock_records: DataFrame,
    products: DataFrame,
    parties: DataFrame,
    lookups: Lookups,
    as_of: date,
    policy: Policy,
) -> DataFrame:
    """Value every lot in an active pool on all three cost bases, in local currency and USD."""
    package_cols = package_keys(stock_records)
    packs = stock_records.filter("record_type = 'PACK'").selectExpr(
        *package_cols, "average_cost AS pack_cost"
    )
    pools = stock_records.filter("record_type = 'POOL' AND active").selectExpr(
        *package_cols, "facility", "average_cost AS pool_cost"
    )
    product_dim = products.selectExpr(
        *site(products), "product_key", "product_name", "product_class", "dry_pct"
    )
    supplier_names = (
        select_suppliers(parties)
        .filter("supplier_code IS NOT NULL")
        .groupBy(*site_join_keys(parties, "supplier_code"))
        .agg(F.expr("min(supplier_name) AS supplier_name"))
    )
    lots = (
        stock_records.filter("record_type = 'LOT'")
        .filter(F.col("facility") != policy.placeholder_facility)
        .withColumnRenamed("average_cost", "lot_cost")
        .join(
            pools.join(packs, site_join_keys(packs, "prod_pkg_code")),
            site_join_keys(pools, "prod_pkg_code", "facility"),
        )
        .join(product_dim, site_join_keys(product_dim, "product_key"))
    )
    lots = with_period_rate(
        lookups.with_source(
            left_join_null_safe(lots, supplier_names, [*site(parties), "supplier_code"])
        ),
        lookups,
        AVERAGE_RATE,
        currency="local_currency",
        period=F.lit(period_at(as_of)),
        name="rate",
    )
    lots = derive(
        lookups.with_label(
            with_stock_weight(lots, lookups),
            "stock_category",
            "upper(product_class)",
            "category",
        ),
        dry_share=dry_share("dry_pct"),
        days_old=f"datediff(DATE '{as_of}', created_date)",
    )
    age_band = F.ifnull(
        bucketize("days_old", AGE_BANDS, OLDEST_BAND), F.lit(OLDEST_BAND)
    )
    return derive(lots, age_band=age_band).selectExpr(
        *package_cols,
        "facility",
        "lot_code",
        "product_name",
        "product_class",
        "category",
        "supplier_name",
        "active",
        "days_old",
        "age_band",
        "kg",
        "kg * dry_share AS dry_kg",
        *(expr for basis in COST_BASES for expr in _valuation_exprs(basis)),
        "remark AS lot_remark",
    )


def filter_lots_on_hand(valuation: DataFrame) -> DataFrame:
    """Return the active lots with a positive weight, which are the lots shown in reports."""
    return valuation.filter("active AND kg > 0").selectExpr(
        *package_keys(valuation),
        "facility",
        "lot_code",
        "product_class",
        "category",
        "kg",
        "dry_kg",
        *VALUE_COLUMNS,
    )


def inventory_velocity(
    valuation: DataFrame, sales: DataFrame, as_of: date
) -> DataFrame:
    """Return on-hand lots with their share of the package's trailing 365-day sales and their months on hand.

    Sales reference a package but not a lot. Allocating them to lots by weight keeps `sold_kg` additive
    under any grouping. Open orders that are past their ship date count as sold.
    """
    package_cols = package_keys(valuation)
    package_sales = (
        sales.filter(
            f"invoice_date >= DATE '{as_of - VELOCITY_LOOKBACK}' AND invoice_date < DATE '{as_of}'"
        )
        .groupBy(*package_cols)
        .agg(F.expr("round(sum(kg), 6) AS package_sold_kg"))
    )
    lots = checkpoint(filter_lots_on_hand(valuation))
    allocated = allocate(
        lots,
        package_sales,
        package_cols,
        amount="package_sold_kg",
        weight="kg",
        name="sold_kg",
    )
    return derive(
        allocated, months_on_hand="IF(sold_kg > 0, kg / (sold_kg / 12), NULL)"
    )


def _valuation_exprs(basis: str) -> list[str]:
    cost_kg = f"{basis}_cost * units_per_kg"
    return [
        f"{cost_kg} AS {basis}_cost_kg",
        f"try_divide({cost_kg}, dry_share) AS {basis}_cost_dkg",
        f"kg * ({cost_kg}) AS {basis}_value",
        f"try_divide(kg * ({cost_kg}), rate) AS {basis}_value_usd",
    ]
