"""FX revaluation of open receivables and payables: the change in USD value since booking."""

from datetime import date

from pyspark.sql import DataFrame

from tallymill.functions.columns import derive, case_when
from tallymill.operators.currency import with_as_of_rate
from tallymill.policy import USD
from tallymill.sources.scratch import checkpoint
from tallymill.sources.tables import SOURCE, SYSTEM

# ERP tables for open receivables, supplier vouchers and effective-dated exchange rates.
TABLES = ("AROPEN", "APINVHDR", "GL_EXCH_RATE")
MAX_RATE_AGE = 31

_ITEM_COLUMNS = [
    SOURCE,
    SYSTEM,
    "ledger",
    "doc_num",
    "doc_date",
    "currency",
    "exposure",
]


def revalue_open_items(
    receivables: DataFrame,
    vouchers: DataFrame,
    rates: DataFrame,
    as_of: date,
    max_rate_age: int = MAX_RATE_AGE,
) -> DataFrame:
    """Value each non-USD open item in the staged `TABLES` at the rates effective on its document date and `as_of`.

    `exposure` is the open amount in the item's currency, positive for inflows. Both USD values are
    rounded to the cent so that their difference, `unrealised_gain`, can be posted directly.
    `status` is NO_RATE if either rate is missing, STALE if either was more than `max_rate_age`
    days old, and VALUED otherwise.

    Items with no currency or date are kept as NO_RATE, and duplicates are preserved. Items dated
    after `as_of` are excluded, as are vouchers that are closed, voided, or have a null `closed`
    or `inv_status`.
    """
    rates = checkpoint(rates)
    as_of_sql = f"DATE '{as_of}'"
    items = _select_open_items(receivables, vouchers).filter(
        f"(currency = '{USD}' OR doc_date > {as_of_sql}) IS NOT TRUE"
    )
    booked = _with_usd_value(
        checkpoint(derive(items, as_of=as_of_sql)), rates, "doc_date", "booked"
    )
    status_rules = [
        ("booked_rate IS NULL OR closing_rate IS NULL", "NO_RATE"),
        (f"greatest(booked_rate_age, closing_rate_age) > {max_rate_age}", "STALE"),
    ]
    return derive(
        _with_usd_value(booked, rates, "as_of", "closing").drop("as_of"),
        unrealised_gain="closing_usd - booked_usd",
        status=case_when(status_rules, default="VALUED"),
    )


def _select_open_items(receivables: DataFrame, vouchers: DataFrame) -> DataFrame:
    ar_items = derive(
        receivables,
        ledger="'AR'",
        doc_num="ref_num",
        doc_date="ref_date",
        exposure="IF(ref_type IN ('CM', 'CA'), -open_amt, open_amt)",
    )
    ap_items = derive(
        vouchers.filter("NOT closed AND inv_status != 'VOIDED'"),
        ledger="'AP'",
        doc_num="string(voucher_number)",
        doc_date="invoice_date",
        exposure="IF(voucher_type = 'DM', open_amount, -open_amount)",
    )
    ar, ap = (
        derive(items, currency="upper(entered_currency)").select(*_ITEM_COLUMNS)
        for items in (ar_items, ap_items)
    )
    return ar.union(ap).filter("exposure != 0")


def _with_usd_value(
    items: DataFrame, rates: DataFrame, date_column: str, prefix: str
) -> DataFrame:
    """Add the exchange rate, rate age and USD value as of `date_column`.

    The amount is cast to decimal(18,2) first, because Spark would keep only six decimal places
    when dividing a wider decimal.
    """
    usd_value_sql = (
        "try_cast(try_cast(exposure AS decimal(18,2)) / rate AS decimal(18,2))"
    )
    return with_as_of_rate(items, rates, at=date_column).selectExpr(
        *items.columns,
        f"rate AS {prefix}_rate",
        f"datediff({date_column}, rate_date) AS {prefix}_rate_age",
        f"{usd_value_sql} AS {prefix}_usd",
    )
