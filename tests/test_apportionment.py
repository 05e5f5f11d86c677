"""Tests for largest-remainder apportionment, verified with exact rational arithmetic."""

import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest

from tallymill.operators.apportionment import apportion
from tallymill.production.variances import variance_allocation
from tallymill.sources.literals import create_dataframe
from tests.building import assert_rows, entry, table, make_warehouse


@pytest.mark.usefixtures("small_slices")
def test_shares_match_reference_and_sum_to_total_with_hot_key(spark):
    rng = random.Random(9)
    cases = {
        "hot": ("1234567890123456.77", 300),
        None: ("-0.05", 7),
        "zero": ("0", 3),
        "alone": ("9.99", 1),
    }
    rows, expected = [], []
    for key, (amount, n_rows) in cases.items():
        weights = [
            Decimal(rng.choice([1, 1, 7, 123_456_789_012])) / 1000
            for _ in range(n_rows)
        ]
        quotas = [
            abs(Fraction(amount)) * 100 * Fraction(weight) / Fraction(sum(weights))
            for weight in weights
        ]
        cents = [math.floor(quota) for quota in quotas]
        for n in sorted(range(n_rows), key=lambda n: cents[n] - quotas[n])[
            : int(sum(quotas)) - sum(cents)
        ]:
            cents[n] += 1
        rows += [(key, n, Decimal(amount), weight) for n, weight in enumerate(weights)]
        expected += [
            (key, n, (Decimal(share) / 100).copy_sign(Decimal(amount)))
            for n, share in enumerate(cents)
        ]
        assert sum(
            share for row_key, _, share in expected if row_key == key
        ) == Decimal(amount)
    input_df = create_dataframe(
        spark, rows, "key string, n int, amount decimal(38,2), weight decimal(38,3)"
    )
    shares = apportion(
        input_df, ["key"], amount="amount", weight="weight", name="share", ties=["n"]
    )
    assert_rows(shares, "key n share", expected)


def test_journal_variance_is_allocated_to_packages_or_left_unallocated(spark):
    schema = "source_database string, journal_number bigint, account_num string, signed_amount decimal(18,2)"
    lines = [
        (1, "9", Decimal(-1)),
        (1, "other", Decimal(1)),
        (2, "9", Decimal(4)),
        (3, "9", None),
    ]
    produced_quantities = [
        (1, None, 5),
        (1, "B", 5),
        (1, "A", 6),
        (1, "A", -1),
        (1, "returned", -2),
        (2, "A", 0),
    ]
    receipts = [
        {
            "source_database": "US",
            "record_type": "RECEIPT",
            "journal_number": n,
            "prod_pkg_code": code,
            "quantity": kg,
        }
        for n, code, kg in produced_quantities
    ]
    allocation = variance_allocation(
        create_dataframe(spark, [("US", *line) for line in lines], schema),
        table(spark, "stock_records", receipts),
        make_warehouse(spark, lookups=[entry("absorption_account", "9")]).lookups,
    )
    allocated_rows = [
        (1, code, Decimal(cents) / 100, False)
        for code, cents in {"A": -34, "B": -33, None: -33}.items()
    ]
    assert_rows(
        allocation,
        "journal_number prod_pkg_code allocated unallocated",
        [*allocated_rows, (2, None, 4, True), (3, None, 0, True)],
    )
