"""Aging and valuation of open receivables and payables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import bucketize, derive, map_lookup, is_in
from tallymill.functions.numbers import negate_for_kinds
from tallymill.ledger.accounts import get_postable_accounts
from tallymill.operators.currency import SPOT_RATE, with_latest_rate
from tallymill.policy import USD, Policy
from tallymill.sources.lookups import Lookups
from tallymill.sources.tables import SOURCE, site_join_keys, source_join_keys, site

# Inclusive upper bound of each bucket, in days overdue. A receivable due today is late; a payable is not.
RECEIVABLE_BUCKETS = {
    "DUE_LATER": -31,
    "DUE_SOON": -1,
    "LATE_30": 30,
    "LATE_60": 60,
    "LATE_90": 90,
}
PAYABLE_BUCKETS = RECEIVABLE_BUCKETS | {"DUE_SOON": 0}
OLDEST_BUCKET = "LATE_OVER_90"

COLUMNS = [
    "doc_num",
    "ref_type",
    "party_code",
    "party_name",
    "currency",
    "due_date",
    "days_overdue",
    "bucket",
    "open_signed",
    "open_local",
    "rate",
    "amount_usd",
    "open_usd",
]
# Booking attributes and the responsible sales rep. A source may contain several companies,
# identified by the first segment of the account number.
BOOKING_COLUMNS = ("division", "company", "local_currency", "doc_date", "sales_rep")


def open_receivables(
    doc_headers: DataFrame,
    parties: DataFrame,
    lookups: Lookups,
    as_of: date,
    policy: Policy,
) -> DataFrame:
    """Return open receivables aged by invoice due date. Items with no matching invoice get a null bucket."""
    invoices = doc_headers.filter("doc_type = 'INVOICE'").selectExpr(
        *site(doc_headers), "doc_num AS invoice_num", "ref_type", "due_date"
    )
    items = doc_headers.filter(
        f"doc_type = 'RECEIVABLE' AND year_period >= {policy.first_receivable_year * 100}"
    ).drop("due_date")
    return _age_items(
        _join_open_items_to_parties(items, parties, "CUSTOMER", lookups).join(
            invoices, site_join_keys(invoices, "invoice_num", "ref_type"), "left"
        ),
        lookups,
        as_of,
        buckets=RECEIVABLE_BUCKETS,
        credit_types=["CM", "CA"],
        converts=F.col("currency")
        == map_lookup(SOURCE, policy.translated_currencies, "string"),
    )


def open_payables(
    doc_headers: DataFrame,
    parties: DataFrame,
    lookups: Lookups,
    as_of: date,
    policy: Policy,
) -> DataFrame:
    """Return aged open supplier vouchers, excluding closed and voided ones."""
    items = doc_headers.filter(
        "doc_type = 'VOUCHER' AND NOT closed AND inv_status != 'VOIDED'"
    )
    return _age_items(
        _join_open_items_to_parties(items, parties, "SUPPLIER", lookups),
        lookups,
        as_of,
        buckets=PAYABLE_BUCKETS,
        credit_types=["DM"],
        converts=is_in("currency", policy.payable_currencies),
    )


def union_ledgers(receivables: DataFrame, payables: DataFrame) -> DataFrame:
    """Union receivables and payables for the aging reports, with `ledger` set to AR or AP."""
    return derive(receivables, ledger="'AR'").unionByName(
        derive(payables, ledger="'AP'")
    )


def _join_open_items_to_parties(
    items: DataFrame, parties: DataFrame, party_type: str, lookups: Lookups
) -> DataFrame:
    """Join open items on postable accounts to their parties, dropping parties on the exclusion list."""
    excluded_parties = lookups.table(
        f"excluded_{party_type.lower()}", SOURCE, "code AS party_code"
    )
    included_parties = (
        parties.filter(f"party_type = '{party_type}'")
        .selectExpr(
            *site(parties), "party_key", "party_code", "party_name", "sales_rep"
        )
        .join(excluded_parties, source_join_keys("party_code"), "left_anti")
    )
    return (
        items.filter("open_amount != 0")
        .join(
            lookups.joinable(get_postable_accounts(lookups)),
            ["gl_acct_ptr", *lookups.site],
        )
        .join(included_parties, site_join_keys(parties, "party_key"))
    )


def _age_items(
    items: DataFrame,
    lookups: Lookups,
    as_of: date,
    *,
    buckets: dict[str, int],
    credit_types: Sequence[str],
    converts: Column,
) -> DataFrame:
    """Add aging buckets and signed, local and USD amounts.

    Items matching the `converts` predicate use the latest spot rate; all others are treated as USD.
    """
    currency = F.when(converts, F.col("currency")).otherwise(USD)
    signed = derive(
        with_latest_rate(items, lookups, SPOT_RATE, currency=currency, name="rate"),
        days_overdue=f"datediff(DATE '{as_of}', due_date)",
        amount_signed=negate_for_kinds("amount", "ref_type", credit_types),
        open_signed=negate_for_kinds("open_amount", "ref_type", credit_types),
    )
    return derive(
        lookups.with_source(signed),
        bucket=bucketize("days_overdue", buckets, OLDEST_BUCKET),
        open_local="double(open_signed) * currency_rate",
        amount_usd="try_divide(double(amount_signed), rate)",
        open_usd="try_divide(double(open_signed), rate)",
        company="left(number, 2)",
    ).selectExpr(*site(items), *COLUMNS, *BOOKING_COLUMNS)
