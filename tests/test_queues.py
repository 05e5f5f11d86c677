"""Tests for FIFO matching, compared against a pure-Python reference queue."""

import random
from collections import Counter
from decimal import Decimal
from itertools import zip_longest

import pytest

from tallymill.operators.queues import match_fifo
from tallymill.sources.literals import create_dataframe
from tests.building import assert_rows, entry, make_warehouse


@pytest.mark.usefixtures("small_slices")
def test_match_fifo_agrees_with_unit_level_reference_queue(spark):
    rng = random.Random(5)
    keys = ["hot", None, "a", "b"]
    supplies, demands = (
        [
            (
                rng.choices(keys, [15, 2, 1, 1])[0],
                n,
                rng.choice([-1, 0, 1, 2, 2, 3, 40]),
            )
            for n in range(200)
        ]
        for _ in range(2)
    )
    supplies.append(("never asked for", 0, 7))
    expected = []
    for key in [*keys, "never asked for"]:
        queues = (
            [n for row_key, n, units in rows if row_key == key for _ in range(units)]
            for rows in (supplies, demands)
        )
        expected += [
            (key, *pair, units) for pair, units in Counter(zip_longest(*queues)).items()
        ]
    matched_df = match_fifo(
        create_dataframe(spark, supplies, "key string, came int, units bigint"),
        create_dataframe(spark, demands, "key string, went int, units bigint"),
        ["key"],
        "units",
    )
    assert_rows(matched_df, "key came went units", expected)


def test_stock_matching_rounds_to_grams_and_does_not_net_within_period(spark):
    def make_movement(package, period, multiplier, quantity, **unit_fields):
        keys = {
            "source_database": "US",
            "record_type": "MOVE",
            "prod_pkg_code": package,
            "year_period": period,
        }
        return keys | {"multiplier": multiplier, "quantity": quantity} | unit_fields

    movements = [
        make_movement("A", 1, 1, 10, qty_um="lb"),
        make_movement("A", 1, -1, 8),
        make_movement("A", 2, -1, -4),
        make_movement("A", None, 1, 99),
        make_movement("A", 3, 0, 99),
        make_movement("A", 3, 1, 99, qty_um="VOID"),
        # Exactly 1.0005 kg, which would round down if multiplied as doubles.
        make_movement("B", 1, -1, 2.5, qty_um="e", pack_measure=0.4002),
    ]
    warehouse = make_warehouse(
        spark, stock_records=movements, lookups=[entry("unit", "VOID", factor=0)]
    )
    assert_rows(
        warehouse.fifo_stock_matching,
        "prod_pkg_code receipt_period issue_period status kg",
        [
            ("A", 1, 1, "MATCHED", 5),
            ("A", 2, 1, "BACKORDER", 3),
            ("A", 2, None, "ON_HAND", 1),
            ("B", None, 1, "SHORT", Decimal("1.001")),
        ],
    )
