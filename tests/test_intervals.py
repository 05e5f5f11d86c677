"""Tests of the binned interval join and interval coverage, against brute-force pairwise comparisons."""

import random
from datetime import date, timedelta
from itertools import pairwise

import pytest

from tallymill.operators.intervals import compute_coverage, interval_join
from tallymill.sales.prices import contract_price_check, price_coverage
from tallymill.sources.literals import create_dataframe
from tests.building import assert_rows, make_warehouse
from tests.comparison import get_physical_plan

INTERVALS_SCHEMA = "key string, first date, last date, interval int"
POINTS_SCHEMA = "key string, day date, point int"


def run_interval_join(spark, points, intervals, keys=("key",)):
    dfs = create_dataframe(spark, points, POINTS_SCHEMA), create_dataframe(
        spark, intervals, INTERVALS_SCHEMA
    )
    return interval_join(*dfs, keys, at="day", first="first", last="last")


def test_interval_join_matches_each_pair_once_for_any_interval_length(spark):
    rng = random.Random(4)

    def random_date():
        near_epoch = date(1970, 1, 1) + timedelta(
            round(rng.gauss(0, 10 ** rng.randint(0, 4)))
        )
        return rng.choices([near_epoch, None, date(9999, 12, 31)], [12, 1, 1])[0]

    points = [(rng.choice(["a", "b", None]), random_date(), n) for n in range(200)]
    intervals = [
        (rng.choice(["a", "b", None]), random_date(), random_date(), n)
        for n in range(200)
    ]
    expected = [
        (point_id, interval_id)
        for point_key, day, point_id in points
        for interval_key, start, end, interval_id in intervals
        if point_key
        and day
        and point_key == interval_key
        and (start or day) <= day <= (end or day)
    ]
    assert_rows(run_interval_join(spark, points, intervals), "point interval", expected)


def test_keyless_interval_join_handles_long_intervals_without_nested_loop(spark):
    # Exploding these intervals to one row per day would produce about sixty billion rows.
    intervals = [
        (None, date(2026, 1, 1) + timedelta(n), date(9999, 12, 31), n)
        for n in range(20_000)
    ]
    joined = run_interval_join(spark, [(None, date(2026, 1, 3), 0)], intervals, keys=())
    assert_rows(joined, "interval", [(0,), (1,), (2,)])
    assert "NestedLoop" not in get_physical_plan(
        joined
    ) and "Cartesian" not in get_physical_plan(joined)


def test_contract_price_check_counts_overlaps_and_selects_latest_then_lowest_price(
    spark,
):
    january, june, july = (date(2026, month, 1) for month in (1, 6, 7))
    price_rows = [
        (None, june, 9.0),
        (june, None, 3.0),
        (june, None, 3.0),
        (june, july, 2.0),
        (july, january, 1.0),
    ]
    prices = create_dataframe(
        spark, price_rows, "from_date date, to_date date, breaks_price_1 double"
    ).selectExpr(
        "*",
        "'US' AS source_database",
        "'C' AS cust_id",
        "'P' AS prod_pkg_code",
        "'usd' AS currency",
        "'LB' AS sale_um",
        "0 AS sale_measure",
    )
    invoice_dates = [(january,), (june,), (date(2030, 1, 1),), (None,)]
    invoice_lines = create_dataframe(
        spark, invoice_dates, "invoice_date date"
    ).selectExpr(
        "*",
        "'US' AS source_database",
        "1 AS doc_num",
        "1 AS seq_num",
        "'C' AS cust_code",
        "'P' AS prod_pkg_code",
        "'USD' AS currency",
        "10d AS shipped_kg",
        "5d AS price_per_kg",
    )
    assert_rows(
        contract_price_check(invoice_lines, prices, make_warehouse(spark).lookups),
        "price_count status price_from_date billed_over",
        [
            (1, "SINGLE", None, -130.0),
            (4, "OVERLAP", june, 10.0),
            (2, "OVERLAP", june, -10.0),
            (0, "NONE", None, None),
        ],
    )


@pytest.mark.usefixtures("small_slices")
def test_coverage_spans_are_contiguous_and_match_daily_totals(spark):
    rng = random.Random(5)
    days = [date(1969, 11, 1) + timedelta(n) for n in range(130)]

    def random_interval(interval_id):
        start = rng.choice(days[5:-10])
        ends = [start + timedelta(rng.randint(-2, 6)), None, date(9999, 12, 30)]
        key = rng.choices(["hot", "a", "b", None], [20, 1, 1, 1])[0]
        return (
            key,
            rng.choices([start, None], [40, 1])[0],
            rng.choices(ends, [40, 1, 1])[0],
            interval_id,
        )

    def get_active_rows(rows, key, day):
        return [
            row
            for row in rows
            if row[0] == key and (row[1] or day) <= day <= (row[2] or day)
        ]

    intervals = [random_interval(n) for n in range(150)] * 2
    measures = {"n": "1", "total": "interval"}
    df = create_dataframe(spark, intervals, INTERVALS_SCHEMA)
    spans = compute_coverage(
        df, ["key"], measures, first="first", last="last"
    ).collect()
    assert any(span.n == 0 for span in spans)
    for key in ("hot", "a", "b", None):
        key_spans = sorted(
            (span for span in spans if span.key == key),
            key=lambda span: span.first or date.min,
        )
        assert all(
            previous.last + timedelta(1) == current.first
            for previous, current in pairwise(key_spans)
        )
        for day in days:
            values = [row[3] for row in get_active_rows(intervals, key, day)]
            assert (
                [span[3:] for span in get_active_rows(key_spans, key, day)] or [(0, 0)]
            ) == [(len(values), sum(values))]
    assert (
        compute_coverage(
            df.limit(0), ["key"], measures, first="first", last="last"
        ).collect()
        == []
    )


def test_price_coverage_classifies_gaps_duplicates_and_conflicts(spark):
    def may(day):
        return date(2026, 5, day)

    price_rows = [
        ("C", "usd", None, may(4), 10.0, "KG"),
        ("C", "USD", may(3), may(9), 5.0, "LB"),
        ("C", "USD", may(8), may(9), 11.0, "KG"),
        ("C", "USD", may(20), date.max, 7.0, "unknown"),
        ("C", "USD", may(15), may(12), 1.0, "KG"),
        (None, "USD", None, None, 1.0, "KG"),
        ("C", "EUR", None, None, 9.0, "KG"),
    ]
    schema = "cust_id string, currency string, from_date date, to_date date, breaks_price_1 double, sale_um string"
    prices = create_dataframe(spark, price_rows, schema).selectExpr(
        "*", "'US' AS source_database", "'P' AS prod_pkg_code", "0 AS sale_measure"
    )
    assert_rows(
        price_coverage(prices, make_warehouse(spark).lookups),
        "currency from_date to_date agreement_count price_count status",
        [
            ("USD", None, may(2), 1, 1, "SINGLE"),
            ("USD", may(3), may(4), 2, 1, "REPEATED"),
            ("USD", may(5), may(7), 1, 1, "SINGLE"),
            ("USD", may(8), may(9), 2, 2, "CONFLICT"),
            ("USD", may(10), may(19), 0, 0, "GAP"),
            ("USD", may(20), date.max, 1, 0, "SINGLE"),
            ("EUR", None, None, 1, 1, "SINGLE"),
        ],
    )
