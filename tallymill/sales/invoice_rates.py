"""As-of joins between invoices and the ERP's effective-dated exchange rates."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import derive, case_when, is_in
from tallymill.operators.currency import with_as_of_rate
from tallymill.policy import USD, Policy
from tallymill.sources.lookups import Lookups
from tallymill.sources.scratch import checkpoint
from tallymill.sources.tables import SOURCE, SYSTEM

INVOICE_TABLE = "INVOICE_HDR"
RATE_TABLE = "GL_EXCH_RATE"
# If rates are entered twice a year, every date is within one quarter of a rate.
MAX_RATE_GAP = timedelta(days=92)
RATE_TOLERANCE = 0.05

_INVOICE_COLUMNS = [SOURCE, SYSTEM, "invoice_num", "invoice_date", "invoice_currency"]


def invoice_rates(staged_invoices: DataFrame, staged_rates: DataFrame) -> DataFrame:
    """Return each invoice with the `rate` (invoice currency per USD) effective in its system on the invoice date.

    A rate stays effective until the next one; `rate_age` shows how stale it is, in days. The
    `status` is FOUND or NO_RATE, or USD for an invoice that needs no rate.
    """
    invoices = derive(
        staged_invoices,
        invoice_num="try_cast(invoice_num AS bigint)",
        currency="upper(invoice_currency)",
    ).select(*_INVOICE_COLUMNS, "currency")
    return with_as_of_rate(
        checkpoint(invoices), staged_rates, at="invoice_date"
    ).selectExpr(
        *_INVOICE_COLUMNS,
        f"CASE WHEN currency = '{USD}' THEN 'USD' WHEN rate_date IS NULL THEN 'NO_RATE' ELSE 'FOUND' END AS status",
        "rate",
        "rate_date",
        "datediff(invoice_date, rate_date) AS rate_age",
    )


def booked_rate_check(
    staged_invoices: DataFrame,
    staged_rates: DataFrame,
    lookups: Lookups,
    policy: Policy,
    *,
    tolerance: float = RATE_TOLERANCE,
    max_gap: timedelta = MAX_RATE_GAP,
) -> DataFrame:
    """Validate the `booked_rate` of each invoice not marked as cancelled against its ERP system's rates.

    Revenue is converted at the booked rate, so an error propagates to every sales figure. The
    `expected_rate` is home currency per invoice currency, or the inverse for sources with inverse
    quotes. It is the cross rate of the two USD rates nearest the invoice date, in either direction,
    within `max_gap`. `deviation` is the fraction by which the booked rate exceeds the expected rate.

    The `status` is the first that applies: NOT_BOOKED (no positive booked rate), NO_RATE (no expected
    rate), OK (within `tolerance`), INVERTED (within `tolerance` of the inverse), otherwise OFF.
    """
    invoices = derive(
        lookups.with_source(staged_invoices.filter("cancelled IS NOT TRUE")),
        invoice_num="try_cast(invoice_num AS bigint)",
        booked_rate="invoice_currency_conversion_rate",
    ).select(*_INVOICE_COLUMNS, "local_currency", "booked_rate")
    with_rates = invoices
    for rate_col, currency_expr in {
        "billed": "upper(invoice_currency)",
        "home": "local_currency",
    }.items():
        with_currency = checkpoint(derive(with_rates, currency=currency_expr))
        joined = with_as_of_rate(
            with_currency,
            staged_rates,
            at="invoice_date",
            direction="nearest",
            max_gap=max_gap,
        )
        with_rates = joined.selectExpr(
            *with_rates.columns, f"double(rate) AS {rate_col}"
        )

    is_inverse_quote = is_in(SOURCE, policy.dollar_sources) & ~is_in(
        SOURCE, policy.direct_quote_sources
    )
    rate_cases = [
        ("upper(invoice_currency) = local_currency", 1.0),
        (is_inverse_quote, F.expr("billed / home")),
    ]
    with_expected_rate = with_rates.select(
        *invoices.columns,
        case_when(rate_cases, F.expr("home / billed")).alias("expected_rate"),
    )
    status_cases = [
        ("(booked_rate > 0) IS NOT TRUE", "NOT_BOOKED"),
        ("expected_rate IS NULL", "NO_RATE"),
        (F.abs("deviation") <= tolerance, "OK"),
        (F.expr("abs(booked_rate * expected_rate - 1)") <= tolerance, "INVERTED"),
    ]
    return derive(
        derive(with_expected_rate, deviation="booked_rate / expected_rate - 1"),
        status=case_when(status_cases, "OFF"),
    )
