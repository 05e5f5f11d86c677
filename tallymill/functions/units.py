"""Conversion of quantities and prices to kilograms.

A unit's *factor* is the number of units per kilogram. Unit E means "each": one package,
whose weight is its *measure* in the package's own unit.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnLike, as_column
from tallymill.functions.numbers import to_unscaled, divide_half_up

EACH_UNIT = "E"
EXACT_KG_TYPE = "decimal(38,3)"


def is_package_unit(unit: ColumnLike) -> Column:
    """Return whether `unit` is a package count rather than a unit of weight."""
    return F.upper(as_column(unit)) == EACH_UNIT


def to_kg(
    quantity: ColumnLike,
    *,
    factor: ColumnLike,
    in_packages: Column,
    package_measure: ColumnLike,
    package_factor: ColumnLike,
) -> Column:
    """Convert a quantity to kilograms, returning null if a required factor is missing or zero."""
    quantity = as_column(quantity).cast("double")
    packaged_kg = F.try_divide(
        quantity * as_column(package_measure), as_column(package_factor)
    )
    return F.when(in_packages, packaged_kg).otherwise(
        F.try_divide(quantity, as_column(factor))
    )


def to_exact_kg(
    quantity: ColumnLike, *, measure: ColumnLike, factor: ColumnLike
) -> Column:
    """Compute quantity * measure / factor (scales 4, 8 and 8), rounded half away from zero to the gram."""
    grams = divide_half_up(
        to_unscaled(quantity, 4) * to_unscaled(measure, 8), to_unscaled(factor, 8) * 10
    )
    return (grams / 1000).cast(EXACT_KG_TYPE)


def to_price_per_kg(
    price: ColumnLike,
    *,
    factor: ColumnLike,
    per_package: Column,
    package_measure: ColumnLike,
    package_factor: ColumnLike,
) -> Column:
    """Return the price per kilogram, or null if a required factor is missing or the package measure is zero."""
    price = as_column(price).cast("double")
    packaged_price_per_kg = F.try_divide(price, as_column(package_measure)) * as_column(
        package_factor
    )
    return F.when(per_package, packaged_price_per_kg).otherwise(
        price * as_column(factor)
    )


def dry_share(percent: ColumnLike) -> Column:
    """Convert a dry matter percentage to a fraction. The ERP stores 0 for products that are 100% dry."""
    percent = as_column(percent).cast("double")
    return F.when(percent == 0, 1.0).otherwise(percent / 100)
