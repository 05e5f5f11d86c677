"""Tests for unrealised FX gains, using synthetic open items and hand-calculated expected values."""

from datetime import date
from decimal import Decimal

from tallymill.aging.revaluation import revalue_open_items
from tallymill.sources.literals import create_dataframe
from tests.building import assert_rows

JANUARY, JUNE, JULY, AUGUST, SEPTEMBER = (
    date(2026, month, 1) for month in (1, 6, 7, 8, 9)
)


def make_staged_df(spark, rows, schema, *literal_exprs):
    return create_dataframe(spark, rows, schema).selectExpr(
        "*", "'EU' AS source_database", "'S1' AS system_id", *literal_exprs
    )


def test_currency_appreciation_yields_gain_on_receivables_and_loss_on_payables(spark):
    rates_df = make_staged_df(
        spark,
        [(JUNE, Decimal("0.8")), (AUGUST, Decimal("0.3")), (SEPTEMBER, Decimal("0.1"))],
        "date_effective date, exchange_rate decimal(18,8)",
        "'USD' AS from_currency",
        "'EUR' AS to_currency",
        "'09:00' AS effective_time",
    )
    receivables_df = make_staged_df(
        spark,
        [
            ("invoice", "IN", JUNE, "eur"),
            ("invoice", "IN", JUNE, "eur"),
            ("credit", "CM", JULY, "EUR"),
            ("early", "IN", JANUARY, "EUR"),
            ("undated", None, None, None),
            ("future", "IN", SEPTEMBER, "EUR"),
            ("dollars", "IN", JUNE, "usd"),
        ],
        "ref_num string, ref_type string, ref_date date, entered_currency string",
        "100.02 AS open_amt",
    )
    vouchers_df = make_staged_df(
        spark,
        [
            (1, "IN", False, "OPEN"),
            (2, "DM", False, "OPEN"),
            (3, "IN", True, "OPEN"),
            (4, "IN", False, "VOIDED"),
        ],
        "voucher_number int, voucher_type string, closed boolean, inv_status string",
        f"DATE '{JUNE}' AS invoice_date",
        "'EUR' AS entered_currency",
        "24.00 AS open_amount",
    )
    expected = [
        *[("invoice", "VALUED", "125.03", "333.40", "208.37")] * 2,
        ("credit", "STALE", "-125.03", "-333.40", "-208.37"),
        ("early", "NO_RATE", None, "333.40", None),
        ("undated", "NO_RATE", None, None, None),
        ("1", "VALUED", "-30", "-80", "-50"),
        ("2", "VALUED", "30", "80", "50"),
    ]
    assert_rows(
        revalue_open_items(
            receivables_df, vouchers_df, rates_df, date(2026, 8, 14), max_rate_age=13
        ),
        "doc_num status booked_usd closing_usd unrealised_gain",
        [
            (doc_num, status, *(amount and Decimal(amount) for amount in amounts))
            for doc_num, status, *amounts in expected
        ],
    )
