"""Tests for reports, using small inputs and hand-calculated expected values."""

from datetime import date
from decimal import Decimal

from tallymill.aging.reports import get_applied_rates
from tallymill.consolidation.statements import build_segment_statement
from tallymill.ledger.postings import build_trial_balance
from tallymill.policy import Policy
from tallymill.production.spend import cost_statement, production_opex
from tallymill.sales import backlog
from tallymill.sales.prices import price_book
from tallymill.sources.literals import create_dataframe
from tests.building import assert_rows, entry, make_warehouse

TODAY = date(2026, 8, 14)


def test_trial_balance_accumulates_ytd_and_counts_unvalued_lines(spark):
    rows = [
        (202512, 99, 99.0),
        (202601, 10, 20.0),
        (202601, -4, None),
        (202603, -7, -14.0),
    ]
    postings_df = create_dataframe(
        spark, rows, "posting_period int, signed_amount int, amount_usd double"
    ).selectExpr(
        "*",
        "posting_period AS year_period",
        "'EU' AS source_database",
        "'4000' AS group_account",
    )
    assert_rows(
        build_trial_balance(postings_df, 2026),
        "posting_period line_count unvalued_count debit credit ytd_net net_usd",
        [(202601, 2, 1, 10, 4, 6, 20.0), (202603, 1, 0, 0, 7, -1, -14.0)],
    )


def test_production_opex_and_cost_statement_totals(spark):
    accounts = [
        ("1-1", "MILL", "MATERIAL"),
        ("1-2", "SITE", "MATERIAL"),
        *((code, "MILL", "FIXED") for code in "23"),
    ]
    lookup_rows = [
        entry("process_account", code, label=process, category=category)
        for code, process, category in accounts
    ]
    rows = [
        ("11", 202608, 5.0),
        ("12", 202601, 7.0),
        ("2", 202607, 3.0),
        ("2", 202507, 1.0),
        ("2", 202609, 50.0),
    ]
    rows += [("3", 202602, 10.0), ("unlisted", 202608, 99.0)]
    postings_df = create_dataframe(
        spark, rows, "account_num string, posting_period int, amount_usd double"
    )
    lookups = make_warehouse(spark, lookups=lookup_rows).lookups
    opex_df = production_opex(
        postings_df.selectExpr("*", "'US' AS source_database"), lookups, TODAY
    )
    assert_rows(
        opex_df.filter("category = 'FIXED'"),
        "account_num cy_month cy_qtr cy_ytd var_ytd process_ytd",
        [("2", None, 53.0, 3.0, 2.0, 13.0), ("3", None, None, 10.0, None, 13.0)],
    )
    statement_df = cost_statement(opex_df, Policy())
    expected_sections = [("MATERIAL", 7.0, 0.0), ("OVERHEAD", 13.0, 1.0)]
    assert_rows(
        statement_df.filter("level = 0"), "section cy_ytd py_ytd", expected_sections
    )
    assert_rows(
        statement_df.filter("level = 3"),
        "account_num position",
        [("12", 1), ("3", 1), ("2", 2)],
    )


def test_price_book_converts_units_and_excludes_expired_prices(spark):
    rows = [
        ("LB", "eur", TODAY),
        ("E", "XXX", None),
        ("?", "USD", None),
        ("KG", "USD", date(2026, 8, 13)),
    ]
    prices_df = create_dataframe(
        spark, rows, "sale_um string, currency string, to_date date"
    ).selectExpr(
        "*",
        "'US' AS source_database",
        "'C' AS cust_id",
        "'P' AS product_code",
        "'P-1' AS prod_pkg_code",
        "DATE '2030-01-01' AS from_date",
        "6.0 AS breaks_price_1",
        "4.0 AS sale_measure",
    )
    warehouse = make_warehouse(spark)
    policy = Policy(budget_rates={"EUR": 0.5})
    price_book_df = price_book(
        prices_df,
        warehouse.customer_master,
        warehouse.product_master,
        warehouse.lookups,
        TODAY,
        policy,
    )
    expected = [
        ("LB", Decimal(6), 12.0, 24.0),
        ("E", Decimal(6), 1.5, 1.5),
        ("?", Decimal(6), None, None),
    ]
    assert_rows(price_book_df, "sale_um price price_per_kg price_per_kg_usd", expected)


def test_segment_statement_aggregates_only_leaf_entities(spark):
    def make_amounts_df(rows, label_col):
        df = create_dataframe(
            spark, rows, f"entity_id int, {label_col} string, amount double"
        )
        return df.selectExpr("*", "1 AS scenario_id", "'2026M7' AS time_period")

    balances_df = make_amounts_df(
        [(1, "Assets", 5.0), (1, "Liab_and_Equity", 4.0), (9, "Assets", 99.0)],
        "bs_section",
    )
    income_df = make_amounts_df(
        [(1, "4000", 10.0), (2, "4100", 2.0), (2, "5000", -7.0), (9, "4000", 99.0)],
        "account_code",
    )
    members = [(1, "INKS", True), (2, "INKS", True), (9, "INKS", False)]
    segments_df = create_dataframe(
        spark, members, "entity_id int, segment string, is_leaf boolean"
    )
    assert_rows(
        build_segment_statement(balances_df, income_df, segments_df),
        "segment assets liabilities_equity revenue net_income entity_count",
        [("INKS", 5.0, 4.0, 12.0, 5.0, 2)],
    )


def test_backlog_summary_is_in_thousands_with_pinned_segments(spark):
    rows = [
        ("NEW BUSINESS", 0.0, 1000.0),
        ("ADHESIVES", 500.0, 0.0),
        ("COATINGS", 1500.0, 3000.0),
        ("PAPER", 0.0, 0.0),
    ]
    lines_df = create_dataframe(
        spark, rows, "segment string, cy_year double, bgt_year double"
    )
    zero_fill_exprs = [
        f"0D AS {name}"
        for name in (*backlog.AMOUNT_COLUMNS, *backlog.TREND_COLUMNS)
        if name not in lines_df.columns
    ]
    lines_df = lines_df.selectExpr(
        "*", "'Ivo' AS sales_rep", "'INKS' AS product_division", *zero_fill_exprs
    )
    summary_df = backlog.summary(lines_df, TODAY, Policy()).filter(
        "dimension = 'segment'"
    )
    assert_rows(
        summary_df,
        "member position var_bgt_year budget_left",
        [
            (None, None, -2.0, 0.5),
            ("COATINGS", 1, -1.5, 0.5),
            ("ADHESIVES", 2, 0.5, None),
            ("PAPER", 3, 0.0, None),
            ("NEW BUSINESS", 4, -1.0, 1.0),
        ],
    )
    assert summary_df.first().year_left == 140 / 365


def test_applied_rate_comes_from_most_overdue_item(spark):
    rows = [
        ("AR", "EUR", 0.9, 5),
        ("AR", "EUR", 0.12345678, 40),
        ("AR", "EUR", 0.1, None),
        ("AP", "XXX", 1.0, 9),
    ]
    items_df = create_dataframe(
        spark, rows, "ledger string, currency string, rate double, days_overdue int"
    )
    expected = [("AR", "EUR", 0.123457), ("AR", "USD", 1.0), ("AP", "USD", 1.0)]
    assert_rows(get_applied_rates(items_df, Policy()), "ledger currency rate", expected)
