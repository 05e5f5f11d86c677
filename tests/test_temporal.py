"""Test as-of joins and field history against reference implementations."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pandas as pd
import pytest

from tallymill.operators.temporal import as_of_join, filter_valid_at
from tallymill.policy import Policy
from tallymill.sales.invoice_rates import booked_rate_check, invoice_rates
from tallymill.sales.order_history import field_history
from tallymill.sources.literals import create_dataframe
from tests.building import assert_rows, make_warehouse


@pytest.mark.usefixtures("small_slices")
def test_as_of_join_matches_brute_force_search(spark):
    rng = random.Random(3)

    def generate_rows(n_rows):
        keys = rng.choices(["hot", "a", "b", None], [12, 1, 1, 1], k=n_rows)
        return [(key, rng.choice([None, *range(200)]), n) for n, key in enumerate(keys)]

    rows = generate_rows(300) * 2
    versions = generate_rows(60)
    expected = []
    for key, at, n in rows:
        candidates = [
            (since, v)
            for right_key, since, v in versions
            if key == right_key and None not in (key, at, since)
        ]
        expected.append(
            (
                n,
                *max(
                    (version for version in candidates if version[0] <= at),
                    default=(None, None),
                ),
            )
        )
    joined_df = as_of_join(
        create_dataframe(spark, rows, "key string, at int, n int"),
        create_dataframe(spark, versions, "key string, since int, value int"),
        ["key"],
        at="at",
        since="since",
    )
    assert_rows(joined_df, "n since value", expected)


@pytest.mark.usefixtures("small_slices")
@pytest.mark.parametrize(
    ("direction", "max_gap"),
    [("backward", 3), ("forward", None), ("nearest", 4), ("nearest", 0)],
)
def test_as_of_join_matches_pandas_for_each_direction_and_max_gap(
    spark, direction, max_gap
):
    rng = random.Random(5)
    rows = [
        (key, at)
        for at in range(120)
        for key in ("hot", "hot", *rng.sample("abcdef", 1))
    ]
    versions = [
        (key, since)
        for since in range(10, 110)
        for key in ("hot", "a", "b")
        if rng.random() < 0.15
    ]
    expected = pd.merge_asof(
        pd.DataFrame(rows, columns=["key", "at"]),
        pd.DataFrame(versions, columns=["key", "since"]),
        by="key",
        left_on="at",
        right_on="since",
        direction=direction,
        tolerance=max_gap,
    )
    joined_df = as_of_join(
        create_dataframe(
            spark, [*rows, ("hot", None), (None, 50)], "key string, at int"
        ),
        create_dataframe(
            spark, [*versions, ("hot", None), (None, 50)], "key string, since int"
        ),
        ["key"],
        at="at",
        since="since",
        direction=direction,
        max_gap=max_gap,
    )
    matches = [
        (key, at, None if pd.isna(since) else int(since))
        for key, at, since in expected.itertuples(index=False)
    ]
    assert_rows(
        joined_df, "key at since", [*matches, ("hot", None, None), (None, 50, None)]
    )


def test_booked_rates_are_validated_against_nearest_cross_rate(spark):
    recent_date = date(2026, 6, 25)
    old_date = date(2025, 1, 1)
    quotes = [
        ("EUR", date(2026, 5, 1), "0.5"),
        ("EUR", date(2026, 7, 1), "0.8"),
        ("RMB", date(2026, 6, 1), "8"),
    ]
    cases = [
        ("CN", "eur", recent_date, "10.4", 10.0, "OK"),
        ("CN", "EUR", recent_date, "0.1", 10.0, "INVERTED"),
        ("CN", "EUR", recent_date, "16", 10.0, "OFF"),
        ("CN", "USD", recent_date, "0", 8.0, "NOT_BOOKED"),
        ("US", "EUR", recent_date, "1.25", 1.25, "OK"),
        ("HK", "EUR", recent_date, "0.8", 0.8, "OK"),
        ("CN", "EUR", old_date, "10", None, "NO_RATE"),
        ("CN", "RMB", old_date, "1", 1.0, "OK"),
        ("CN", None, None, "1", None, "NO_RATE"),
    ]
    invoices = [
        (source, "S1", n, invoice_date, currency, Decimal(booked_rate), cancelled)
        for n, (source, currency, invoice_date, booked_rate, *_) in enumerate(cases)
        for cancelled in (True, None)
    ]
    result_df = booked_rate_check(
        create_dataframe(
            spark,
            invoices,
            "source_database string, system_id string, invoice_num int, invoice_date date, invoice_currency string, "
            "invoice_currency_conversion_rate decimal(18,8), cancelled boolean",
        ),
        create_dataframe(
            spark,
            [
                (db, "S1", "USD", ccy, dt, None, Decimal(rate))
                for db in ("CN", "US", "HK")
                for ccy, dt, rate in quotes
            ],
            "source_database string, system_id string, from_currency string, to_currency string, "
            "date_effective date, effective_time string, exchange_rate decimal(18,8)",
        ),
        make_warehouse(spark).lookups,
        Policy(),
    )
    assert_rows(
        result_df,
        "invoice_num expected_rate status",
        [(n, *case[-2:]) for n, case in enumerate(cases)],
    )


def test_as_of_join_keeps_partitions_balanced_for_skewed_key(spark):
    skewed_df = spark.range(0, 8000, 1, 8).selectExpr(
        "'EUR' AS currency", "id % 10 AS day"
    )
    rates_df = spark.range(3).selectExpr("'EUR' AS currency", "id * 4 AS since")
    partitions = (
        as_of_join(skewed_df, rates_df, ["currency"], at="day", since="since")
        .rdd.glom()
        .collect()
    )
    assert [len(partition) for partition in partitions] == [1000] * 8
    assert all(
        row.since == row.day // 4 * 4 for partition in partitions for row in partition
    )


def test_invoice_uses_latest_valid_rate_from_same_system(spark):
    jul_1, jul_2, jul_30 = (date(2026, 7, day) for day in (1, 2, 30))
    rates = [
        ("S1", "usd", "eur", jul_1, "09:00", "0.9"),
        ("S1", "USD", "EUR", jul_1, "17:00", "0.8"),
        ("S1", "USD", "EUR", jul_1, None, "0.95"),
        ("S1", "USD", "EUR", jul_2, None, "0"),
        ("S1", "GBP", "EUR", jul_2, None, "1.2"),
        ("S1", "USD", "EUR", jul_30, None, "0.7"),
        ("S1", "USD", "USD", jul_1, None, "2"),
        (None, "USD", "EUR", jul_1, None, "3"),
    ]
    invoices = [
        ("S1", 1, jul_2, "Eur"),
        ("S2", 2, jul_2, "EUR"),
        (None, 3, jul_2, "EUR"),
        ("S1", 4, jul_2, "usd"),
    ]
    result_df = invoice_rates(
        create_dataframe(
            spark,
            [("EU", *invoice) for invoice in invoices],
            "source_database string, system_id string, invoice_num int, invoice_date date, invoice_currency string",
        ),
        create_dataframe(
            spark,
            [("EU", *rate[:-1], Decimal(rate[-1])) for rate in rates],
            "source_database string, system_id string, from_currency string, to_currency string, "
            "date_effective date, effective_time string, exchange_rate decimal(18,8)",
        ),
    )
    assert_rows(
        result_df,
        "invoice_num status rate rate_age",
        [
            (1, "FOUND", Decimal("0.8"), 1),
            (2, "NO_RATE", None, None),
            (3, "NO_RATE", None, None),
            (4, "USD", 1, None),
        ],
    )


def make_change_log(spark, changes):
    schema = "field_name string, update_ts timestamp_ntz, update_date date, old_value int, update_by string"
    keys = (
        "'US' AS source_database",
        "'ORDER_HDR' AS table_name",
        "'7' AS unique_string",
    )
    return create_dataframe(spark, changes, schema).selectExpr("*", *keys)


@pytest.mark.usefixtures("small_slices")
def test_field_history_matches_reverse_replay_of_change_log(spark):
    rng = random.Random(8)
    timestamps = [
        datetime(2026, 3, day, hour) for day in range(1, 20) for hour in range(0, 24, 3)
    ]
    changes = [
        (name, rng.choice(timestamps), None, rng.randrange(9), None)
        for name in ["hot"] * 300 + ["rare"] * 3
    ]
    history_df = field_history(make_change_log(spark, changes)).cache()
    for as_of in [
        datetime(2000, 1, 1),
        changes[0][1],
        datetime(2026, 3, 8, 2, 30),
        datetime(2030, 1, 1),
    ]:
        expected = {"hot": None, "rare": None}
        for name, _, _, old_value, _ in sorted(
            (change for change in changes if change[1] > as_of), reverse=True
        ):
            expected[name] = old_value
        assert_rows(
            filter_valid_at(history_df, f"TIMESTAMP_NTZ '{as_of}'"),
            "field_name value",
            expected.items(),
        )
    n_timestamps = len({ts for name, ts, *_ in changes if name == "hot"})
    assert_rows(
        history_df.unpersist().where("field_name = 'hot' AND is_current"),
        "version",
        [(n_timestamps + 1,)],
    )


def test_field_history_merges_same_timestamp_changes_and_falls_back_to_date(spark):
    day = date(2026, 7, 1)
    midnight = datetime(2026, 7, 1)
    noon = datetime(2026, 7, 1, 12)
    changes = [
        ("f", None, day, None, "Ann"),
        ("f", midnight, day, 5, None),
        ("f", midnight, day, 5, "Bo"),
        ("f", noon, day, 5, "Cy"),
        ("f", None, None, 1, "Di"),
        (None, noon, day, 1, "Ed"),
    ]
    assert_rows(
        field_history(make_change_log(spark, changes)),
        "version valid_from valid_to value ended_by change_count is_current",
        [
            (1, None, midnight, 5, "Bo", 3, False),
            (2, midnight, noon, 5, "Cy", 1, False),
            (3, noon, None, None, None, 0, True),
        ],
    )
