"""Exchange rate lookups. Rate lists are keyed by currency and period; the USD rate is always 1."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnLike, as_column, derive, parse_expressions
from tallymill.operators.temporal import Direction, as_of_join
from tallymill.policy import USD
from tallymill.sources.lookups import Lookups
from tallymill.sources.tables import SOURCE, SYSTEM

# Quoted as currency units per USD: divide to convert to USD.
AVERAGE_RATE = "avg_rate"
SPOT_RATE = "spot_rate"
# Quoted as USD per currency unit: multiply to convert to USD.
FORECAST_RATE = "forecast_rate"


def with_period_rate(
    df: DataFrame,
    lookups: Lookups,
    rate_list: str,
    *,
    currency: ColumnLike,
    period: ColumnLike,
    name: str,
) -> DataFrame:
    """Add the exchange rate for `period`, or null if it is missing. There is no fallback to other periods."""
    currency = as_column(currency)
    rates = lookups.joinable(_get_rates(lookups, rate_list))
    join_condition = (currency == F.expr("_currency")) & (
        as_column(period) == F.expr("_period")
    )
    return _with_rate(df.join(rates, join_condition, "left"), currency, name)


def with_latest_rate(
    df: DataFrame, lookups: Lookups, rate_list: str, *, currency: ColumnLike, name: str
) -> DataFrame:
    """Add the exchange rate from each currency's latest period, regardless of the row's date."""
    currency = as_column(currency)
    latest_rate_exprs = parse_expressions(
        "max(_period) AS _period", "max_by(_rate, _period) AS _rate"
    )
    rates = lookups.joinable(
        _get_rates(lookups, rate_list).groupBy("_currency").agg(*latest_rate_exprs)
    )
    return _with_rate(
        df.join(rates, currency == F.expr("_currency"), "left"), currency, name
    )


def with_as_of_rate(
    df: DataFrame,
    staged_rates: DataFrame,
    *,
    at: str,
    direction: Direction = "backward",
    max_gap: timedelta | None = None,
) -> DataFrame:
    """Add the `rate` (currency units per USD) in effect in each row's ERP system on the date `at`.

    The `currency` column must be uppercase. Only positive rates quoted from USD are used, and each
    is valid from its `rate_date` until the next one. If a day has several rates, the last one entered
    is used. USD rows have a null `rate_date`, and both columns are null when no rate is found.
    `direction` and `max_gap` are passed to `as_of_join`. `df` is read twice.
    """
    keys = [SOURCE, SYSTEM, "currency"]
    tiebreakers = ["effective_time", "exchange_rate"]
    rates = derive(
        staged_rates.filter(
            f"upper(from_currency) = '{USD}' AND upper(to_currency) != '{USD}' AND exchange_rate > 0"
        ),
        currency="upper(to_currency)",
        rate_date="date_effective",
    ).select(*keys, "rate_date", *tiebreakers)
    joined = as_of_join(
        df,
        rates,
        keys,
        at=at,
        since="rate_date",
        prefer=tiebreakers,
        direction=direction,
        max_gap=max_gap,
    )
    return derive(
        joined, rate=f"CAST(IF(currency = '{USD}', 1, exchange_rate) AS decimal(18,8))"
    ).drop(*tiebreakers)


def _get_rates(lookups: Lookups, rate_list: str) -> DataFrame:
    columns = ("code AS _currency", "year_period AS _period", "double(factor) AS _rate")
    return lookups.entries(rate_list, *columns)


def _with_rate(joined: DataFrame, currency: Column, name: str) -> DataFrame:
    rate = F.when(currency == USD, 1.0).otherwise(F.expr("_rate"))
    return joined.select(
        F.expr("* EXCEPT (_currency, _period, _rate)"), rate.alias(name)
    )
