from datetime import date, datetime

import pytest

from tallymill.sales import backlog, lines, scorecards, volume
from tallymill.sources.literals import create_dataframe
from tests.building import assert_rows, entry, make_warehouse

SOURCES = ("US", "EU", "HK")
JULY = date(2026, 7, 10)
LOOKUPS = [
    *(entry("packaging", "BAG", source, factor=50, label="lb") for source in SOURCES),
    *(entry("country", "XA", source, label="Xanadu") for source in SOURCES),
    entry("packaging", "VOID", "US", factor=0, label="KG"),
    entry("sales_division", "DIRECT"),
    entry("sales_class", "FINISHED"),
    entry("avg_rate", "EUR", year_period=202507, factor=0.4),
    entry("avg_rate", "EUR", year_period=202607, factor=0.8),
    entry("avg_rate", "EUR", year_period=202612, factor=0.5),
]


def header(number, doc_type, source="US", **values):
    defaults = {"party_key": 1, "doc_date": JULY, "ship_date": JULY, "currency": "USD"}
    invoice_defaults = {
        "order_num": 0,
        "year_period": 202607,
        "currency_rate": 1,
        "cogs_rate": 1,
    }
    invoice_defaults |= {"shipto_country": "XA", "cancelled": False}
    keys = {"doc_num": number, "doc_type": doc_type, "source_database": source}
    return (
        keys | defaults | (invoice_defaults if doc_type == "INVOICE" else {}) | values
    )


def line(number, doc_type, source="US", **values):
    """Build a trade line record, defaulting to 10 kg at a price of 8 per kg with a total COGS of 30."""
    defaults = {
        "product_key": 1,
        "packaging_code": "BAG",
        "prod_pkg_code": "P1-BAG",
        "facility": "W",
    }
    defaults |= {
        "quantity": 10,
        "qty_um": "KG",
        "gross_price": 8,
        "price_um": "KG",
        "cogs": 30,
    }
    defaults |= {"order_status": "open", "cancelled": False, "closed": False}
    return (
        {"doc_num": number, "doc_type": doc_type, "source_database": source}
        | defaults
        | values
    )


@pytest.fixture
def trading(spark):
    """Return a warehouse factory: one customer, product and cost pool per source, one default line per header."""

    def build(headers, trade_lines=None, lookups=(), **kwargs):
        def make_rows_per_source(**values):
            return [{"source_database": source, **values} for source in SOURCES]

        default_lines = [
            line(doc["doc_num"], doc["doc_type"], doc["source_database"])
            for doc in headers
        ]
        customer = {
            "party_type": "CUSTOMER",
            "cust_division": "direct",
            "country": "XA",
        }
        cost_pool = {"record_type": "POOL", "prod_pkg_code": "P1-BAG", "facility": "W"}
        return make_warehouse(
            spark,
            doc_headers=[*headers, *(header(0, "ORDER", source) for source in SOURCES)],
            trade_lines=trade_lines or default_lines,
            parties=make_rows_per_source(
                party_key=1, party_code="C1", party_name="Ostra", **customer
            ),
            products=make_rows_per_source(
                product_key=1,
                product_code="P1",
                product_name="Gum",
                product_class="Finished",
            ),
            stock_records=make_rows_per_source(
                standard_cost=1, average_cost=3, **cost_pool
            ),
            lookups=[*LOOKUPS, *lookups],
            **kwargs,
        )

    return build


def test_converts_weights_and_prices_to_kg(trading):
    cases = [
        ("INVOICE", {"qty_um": "e", "price_um": "E"}, 250.0, 0.32),
        ("INVOICE", {"qty_um": " ", "price_um": "lb"}, 250.0, 16.0),
        ("INVOICE", {"qty_um": None, "price_um": None}, 250.0, None),
        ("INVOICE", {"qty_um": "LB"}, 5.0, 8.0),
        ("ORDER", {"qty_um": "LB"}, 10.0, 8.0),
        ("INVOICE", {"qty_um": "GAL"}, None, 8.0),
        (
            "INVOICE",
            {"qty_um": "E", "price_um": "E", "packaging_code": "VOID"},
            0.0,
            None,
        ),
    ]
    rows = [
        line(n, doc_type, **values) for n, (doc_type, values, _, _) in enumerate(cases)
    ]
    warehouse = trading([], [*rows, line(99, "ORDER", packaging_code="UNKNOWN")])
    weights_df = lines.with_line_weights(
        warehouse.input("trade_lines"), warehouse.lookups
    )
    assert_rows(
        weights_df,
        "doc_num kg price_per_kg",
        [(n, *case[2:]) for n, case in enumerate(cases)],
    )


def test_invoice_currency_conversion_is_source_specific(trading):
    invoices = [
        header(1, "INVOICE", "US", currency="EUR", currency_rate=2),
        header(2, "INVOICE", "HK", currency="EUR", currency_rate=2),
        header(3, "INVOICE", "EU", currency="eur"),
        header(4, "INVOICE", "EU", currency="USD", currency_rate=0.5),
        header(5, "INVOICE", "EU", currency="EUR", year_period=202606),
        header(6, "INVOICE", "HK", currency_rate=0),
        header(7, "INVOICE", cancelled=None),
        header(8, "INVOICE", order_num=404),
        header(9, "INVOICE", year_period=200712),
    ]
    assert_rows(
        trading(invoices).invoiced_lines,
        "doc_num revenue cogs_usd local_revenue",
        [
            (1, 160.0, 60.0, 160.0),
            (2, 40.0, 15.0, 160.0),
            (3, 100.0, 37.5, 80.0),
            (4, 80.0, 30.0, 40.0),
            (5, None, None, 80.0),
            (6, None, None, 0.0),
        ],
    )


def test_price_credit_reverses_revenue_but_not_weight(trading):
    credit = line(1, "INVOICE", quantity=-10, cogs=None, cm_dm_type="Price")
    invoiced_df = trading(
        [header(1, "INVOICE", ref_type="cm")], [credit]
    ).invoiced_lines
    assert_rows(
        invoiced_df,
        "shipped_kg kg revenue cost_per_kg local_profit_per_kg",
        [(-10.0, 0.0, -80.0, 0.0, -8.0)],
    )


def test_first_matching_rule_determines_segment(trading):
    rules = [
        entry("segment_rule", "020", "US", label="SECOND"),
        entry("segment_rule", "010", "US", category="FINISHED", label="FIRST"),
        entry("segment_rule", "005", detail="PAINT", label="OTHER INDUSTRY"),
    ]
    headers = [
        header(1, "INVOICE"),
        header(2, "INVOICE", "HK"),
        header(3, "ORDER", "HK"),
    ]
    sales_df = trading(headers, lookups=rules).sales_and_orders
    assert_rows(
        sales_df, "doc_num reporting_segment", [(1, "FIRST"), (2, "OTHER"), (3, None)]
    )


def test_open_orders_use_latest_rate_and_matching_fiscal_period(trading):
    calendar = [
        entry(
            "calendar", year_period=202609, begin_date=JULY, end_date=date(2026, 9, 30)
        ),
        entry("calendar", year_period=202608, begin_date=JULY, end_date=JULY),
    ]
    orders = [
        header(1, "ORDER", "US", currency="EUR"),
        header(2, "ORDER", "EU", ship_date=date(2027, 1, 5)),
        header(3, "ORDER", "HK", currency="XXX"),
    ]
    assert_rows(
        trading(orders, lookups=calendar).open_order_lines,
        "order_num year_period revenue local_revenue cogs_usd",
        [
            (1, 202608, 160.0, 160.0, 20.0),
            (2, 202701, 80.0, 40.0, 40.0),
            (3, 202607, None, None, 30.0),
        ],
    )


def test_new_orders_cutoff_is_exactly_24_hours_ago(trading):
    timestamps = [
        " 2026081315:00:00 ",
        "2027010100:00:00",
        "2026081314:59:59",
        "20260814",
        None,
    ]
    orders = [
        header(n, "ORDER", created_date_time=ts)
        for n, ts in enumerate(timestamps, start=1)
    ]
    assert_rows(trading(orders).new_orders, "order_num", [(1,), (2,)])


def test_constant_currency_restates_amounts_and_unit_prices(trading):
    invoices = [header(1, "INVOICE", "EU", currency="EUR"), header(2, "INVOICE", "US")]
    restated_df = trading(
        invoices, lookups=[entry("undelivered", source="US", doc_num=2)]
    ).constant_currency
    assert_rows(
        restated_df,
        "prior_rate revenue_prior price_per_kg_prior price_per_kg_budget cost_per_kg_budget is_delivered",
        [
            (0.4, 200.0, 20.0, 8 / 0.8547, 3 / 0.8547, True),
            (None, 80.0, 8.0, 8.0, 3.0, False),
        ],
    )


def test_backlog_next_month_rolls_over_at_year_end(trading):
    periods = [202512, 202601, 202601, 202602, 202501, 202513]
    budget = [
        {
            "source_label": " usa",
            "budget_year": year,
            "cust_code": "C1 ",
            "product_code": "P1",
            **monthly_revenue,
        }
        for year, monthly_revenue in [
            (2025, {"rev_1": 1, "rev_12": 2}),
            (2026, {"rev_1": 4, "rev_2": 8}),
        ]
    ]
    warehouse = trading(
        [
            header(n, "INVOICE", year_period=period)
            for n, period in enumerate(periods, start=1)
        ],
        budget_lines=budget,
        now=datetime(2025, 12, 15),
    )
    assert_rows(
        warehouse.backlog_lines,
        "cy_month cy_ytd cy_year cy_next py_next bgt_next bgt_year",
        [(80.0, 160.0, 240.0, 160.0, 80.0, 4.0, 3.0)],
    )


def test_backlog_retains_budget_without_sales_or_master_data(trading):
    keys = [
        ("US", "C1", "P1"),
        ("US", "c1", "P1"),
        ("US", " ", "P9"),
        (None, None, None),
        ("CN", "99999", "P1"),
    ]
    budget = [
        {
            "source_label": source,
            "cust_code": customer,
            "product_code": product,
            "budget_year": 2026,
            "rev_3": 10,
        }
        for source, customer, product in keys
    ]
    backlog_df = trading([header(1, "INVOICE")], budget_lines=budget).backlog
    assert_rows(
        backlog_df,
        "cust_code cust_group no_sales no_customer no_product bgt_year",
        [
            ("C1", "Ostra", False, False, False, 10.0),
            ("c1", "NEW BUSINESS", True, True, False, 10.0),
            (None, "NEW BUSINESS", True, True, True, 10.0),
            (None, "NEW BUSINESS", True, True, True, 10.0),
            ("99999", "PLANNED GROWTH", True, False, True, 10.0),
        ],
    )
    groups_df = backlog.variance_drilldown(backlog_df, "sales_rep", "variance").filter(
        "level = 2"
    )
    expected = [
        (1, "PLANNED GROWTH", -10.0),
        (2, "Ostra", 70.0),
        (3, "NEW BUSINESS", -30.0),
    ]
    assert_rows(groups_df, "position cust_group variance", expected)


def test_customer_deduplication_keeps_one_intact_row_per_code(spark):
    rows = [("Beta", "A", "A"), (" Alpha", "Z", None), ("Alpha", "Z", "Yara")]
    parties = [
        {"source_database": "us", "party_type": "CUSTOMER", "party_code": " C1"}
        | {"party_name": name, "group_id": group, "sales_rep": rep}
        for name, group, rep in rows
    ]
    customers_df = make_warehouse(spark, parties=parties).customers_by_code.filter(
        "cust_code = 'C1'"
    )
    assert_rows(
        customers_df,
        "source_database cust_name cust_group sales_rep",
        [("US", "Alpha", "Z", "NEW BUSINESS")],
    )


def test_trailing_windows_handle_leap_day():
    windows = scorecards.get_trailing_windows(date(2024, 2, 29))
    assert windows["l12m"] == (date(2023, 2, 28), date(2024, 2, 29))
    assert windows["l12mya"] == (date(2022, 2, 28), date(2023, 2, 28))
    assert windows["l365d"] == (date(2023, 3, 1), date(2024, 2, 29))
    assert windows["l3m"] == (date(2023, 11, 1), date(2024, 2, 1))


def test_scorecard_windows_growth_and_margins(spark):
    today = date(2026, 8, 14)
    sales_df = create_dataframe(
        spark,
        [
            (None, date(2025, 1, 1), date(2025, 8, 13), 100.0, 1.0, 10.0),
            (None, date(2025, 1, 1), date(2025, 8, 14), 200.0, 2.0, 20.0),
            (None, date(2026, 9, 1), date(2026, 8, 13), 400.0, 4.0, 160.0),
            ("Unassigned", None, today, 800.0, 8.0, None),
        ],
        "team string, order_date date, invoice_date date, revenue double, shipped_kg double, profit double",
    )
    (scorecard,) = scorecards.build_scorecard(sales_df, ["team"], today).collect()
    assert len(scorecard) == 1 + 104
    assert (
        scorecard.rev_id_l12m,
        scorecard.rev_id_l12mya,
        scorecard.rev_id_year_minus_1,
    ) == (600, 100, 300)
    assert (
        scorecard.kg_id_mtd,
        scorecard.kg_id_year_current,
        scorecard.kg_od_year_current,
    ) == (4, 12, 4)
    assert (scorecard.rev_od_backlog, scorecard.rev_id_backlog) == (400, 400)
    assert (
        scorecard.rev_id_l12mxpy,
        scorecard.profit_id_l12mxpy,
        scorecard.margin_id_l12mxpy,
    ) == (300, 150, 0.5)
    assert (scorecard.margin_id_l12m, scorecard.margin_id_l3m) == (0.3, 0)


def test_forecast_extrapolates_linear_trend_clamped_at_zero(spark):
    months = [date(2024 + (7 + n) // 12, (7 + n) % 12 + 1, 1) for n in range(25)]
    series = {"rising": [*range(1, 25), 9999], "falling": [*range(25, 1, -1), 9999]}
    sales_df = create_dataframe(
        spark,
        [
            ("SALES", "US", package, month, month.year * 100 + month.month, float(kg))
            for package, weights in series.items()
            for month, kg in zip(months, weights, strict=True)
        ],
        "kind string, source_database string, prod_pkg_code string, period_date date, year_period int, kg double",
    )
    assert_rows(
        volume.volume_forecast(sales_df, date(2026, 8, 14)),
        "prod_pkg_code active_months slope forecast_kg",
        [("rising", 24, 1.0, 25.0 + 26 + 27), ("falling", 24, -1.0, 1.0)],
    )
