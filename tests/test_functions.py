from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallymill.functions import parsing, periods
from tallymill.functions.columns import (
    bucketize,
    case_when,
    map_lookup,
    pinned_sort_key,
)
from tallymill.functions.numbers import round_to_cents, negate_for_kinds, safe_divide
from tallymill.functions.text import clean_text, global_id, normalize_name
from tallymill.functions.units import dry_share
from tallymill.sources.literals import create_dataframe


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression over column `v` maps each key of `cases` to its value."""

    def assert_cases(column, cases, value_type="string"):
        df = create_dataframe(spark, [(value,) for value in cases], f"v {value_type}")
        assert dict(df.select("v", column).collect()) == cases

    return assert_cases


def test_clean_text_trims_spaces_only(check):
    check(clean_text("v"), {" a b ": "a b", "\ta": "\ta", "  ": None, None: None})
    check(clean_text("v", "none"), {"": "none", None: "none", "é": "é"})


def test_normalize_name_lowercases_and_strips_quotes_and_whitespace(check):
    check(normalize_name("v"), {'\t"Acme GROUP" ': "acme group", None: None})


def test_global_id_is_null_for_blank_or_null_code(check):
    check(global_id("'US'", "v"), {" c1 ": "US-C1", " ": None, None: None})


def test_map_lookup_handles_special_characters_and_empty_mapping(check):
    mapping = {"a'\\\"": "复检", "b": None, None: "never"}
    check(
        map_lookup("v", mapping, "string"),
        {"a'\\\"": "复检", "b": None, "c": None, None: None},
    )
    check(map_lookup("v", {}, "double"), {"a": None})


def test_case_when_uses_first_matching_rule(check):
    check(
        case_when([("v > 5", "big"), ("v > 0", "small")], "none"),
        {9: "big", 1: "small", None: "none"},
        "int",
    )
    check(case_when([], "none"), {1: "none"}, "int")


def test_bucketize_upper_bound_is_inclusive(check):
    check(
        bucketize("v", {"a": 0, "b": 30}, "c"),
        {-1: "a", 0: "a", 30: "b", 31: "c", None: None},
        "int",
    )


def test_pinned_sort_key_orders_pinned_values_first_or_last(check):
    check(
        pinned_sort_key("v", first=["b", "a"], last=["c"]),
        {"b": -2, "a": -1, "x": 0, None: 0, "c": 1},
    )


def test_safe_divide_returns_null_for_near_zero_denominator(check):
    check(
        safe_divide("1", "v"),
        {4.0: 0.25, -4.0: -0.25, 1e-13: None, 0.0: None, None: None},
        "double",
    )


def test_round_to_cents_rounds_half_up_despite_floating_point_error(check):
    check(
        round_to_cents("v"),
        {12.345 - 1e-12: 12.35, 12.345 + 1e-12: 12.35, 12.3449: 12.34},
        "double",
    )


def test_negate_for_kinds_preserves_sign_for_unlisted_kinds(check):
    check(negate_for_kinds("5", "v", ["CM"]), {"CM": -5, "cm": 5, None: 5})


def test_dry_share_treats_zero_percent_as_fully_dry(check):
    check(dry_share("v"), {0.0: 1.0, 60.0: 0.6, None: None}, "double")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_parsers_round_half_up_and_return_null_for_invalid_input(
    check, configure, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = {
        " 17.5 ": "17.50",
        "0.005": "0.01",
        "-0.005": "-0.01",
        "+.5": "0.50",
        "99.994": "99.99",
    }
    invalid = ["99.995", "9" * 40, "1,204.50", "1e1", "NaN", "?", "", "1\n", None]
    check(
        parsing.parse_decimal("v", 4, 2),
        {text: Decimal(n) for text, n in valid.items()} | dict.fromkeys(invalid),
    )
    check(parsing.parse_whole("v", "int"), {"12.5": 13, "007": 7, "2147483648": None})


def test_flag_dialects(check):
    inputs = [" true ", "False", "yes", "NO", "t", "0", "?", None]
    for dialect, expected in [
        (parsing.TRUE_FALSE, [True, False, None, None, None, None, None, None]),
        (parsing.YES_NO, [None, None, True, False, None, None, None, None]),
        (parsing.ANY_FLAG, [True, False, True, False, True, False, None, None]),
    ]:
        check(
            parsing.parse_flag("v", dialect), dict(zip(inputs, expected, strict=True))
        )


def test_parse_date_requires_valid_date_in_exact_format(check):
    check(
        parsing.parse_date("v", parsing.ERP_TIMESTAMP_FORMAT),
        {
            "2024-02-29 23:59:59.9999999": date(2024, 2, 29),
            "2025-02-29 00:00:00.0000000": None,
            "2025-01-01 24:00:00.0000000": None,
            "2025-01-01 00:00:00.000": None,
            "2025-01-01": None,
        },
    )
    check(
        parsing.parse_date("v", parsing.HR_DATE_FORMAT),
        {"03/10/2025": date(2025, 3, 10), "3/10/2025": None},
    )


@pytest.mark.parametrize("zone", ["America/New_York", "Pacific/Apia"])
def test_timestamp_parsing_ignores_session_time_zone(check, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    nonexistent_local_times = {
        "2026030802:30:00": datetime(2026, 3, 8, 2, 30),
        "2011123012:00:00": datetime(2011, 12, 30, 12),
    }
    check(
        parsing.parse_time("v", parsing.ERP_COMPACT_TIMESTAMP_FORMAT),
        nonexistent_local_times,
    )
    check(
        parsing.parse_date("v", parsing.HR_TIMESTAMP_FORMAT),
        {"2026-08-11T23:30:00Z": date(2026, 8, 11)},
    )
    check(
        parsing.parse_time("v", parsing.CUBE_TIMESTAMP_FORMAT),
        {
            "8/2/2026 12:00:07 AM": datetime(2026, 8, 2, 0, 0, 7),
            "12/13/2026 1:30:00 PM": datetime(2026, 12, 13, 13, 30),
        },
    )


def test_strict_parser_allows_null_and_raises_on_malformed_input(check, configure):
    configure({"spark.sql.ansi.enabled": "false"})
    strict_expr = parsing.make_strict_parser(parsing.parse_whole, "id")(F.col("v"))
    check(strict_expr, {"1": 1, None: None})
    with pytest.raises(PySparkException, match="Malformed id: x"):
        check(strict_expr, {"x": None})


def test_calendar_windows_handle_year_boundary():
    assert periods.calendar_windows(date(2025, 12, 15), "py", years_back=1) == {
        "py_month": (202412, 202412),
        "py_ytd": (202400, 202412),
        "py_qtr": (202410, 202412),
        "py_next": (202501, 202501),
        "py_year": (202400, 202499),
    }
    assert periods.calendar_windows(date(2024, 2, 29), "py", years_back=1)[
        "py_qtr"
    ] == (202301, 202303)
    assert periods.period_at(date(2026, 1, 31), -13) == 202412


def test_dates_are_clamped_to_period_bounds(check):
    in_period = date(2026, 1, 15)
    clamped = {
        date(2025, 12, 30): date(2026, 1, 1),
        date(2027, 1, 5): date(2026, 1, 31),
    }
    check(
        periods.clamp_to_period("v", "202601"),
        {**clamped, in_period: in_period, None: None},
        "date",
    )
    check(periods.clamp_to_period("v", "202613"), {in_period: None}, "date")


def test_parse_cube_period_returns_sortable_integer(check):
    malformed = dict.fromkeys(["2026M02", "2026M13", "2026Q1", "26M2", "2026M2\n"])
    check(
        periods.parse_cube_period("v"),
        {"2026M2": 202602, "2026M10": 202610, **malformed},
    )
