from datetime import date, timedelta
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tallymill.aging import discounts
from tallymill.aging.open_items import union_ledgers
from tallymill.aging.reports import aging_summary
from tallymill.consolidation import statements
from tallymill.plans import jobs
from tallymill.plans.storage import Target
from tallymill.sources.literals import create_dataframe
from tests.building import (
    assert_rows,
    entry,
    write_landing_folder,
    table,
    make_warehouse,
)
from tests.small_cube import EDGES, fact


def test_missing_fx_rate_is_flagged_without_fallback(spark):
    facts = [
        fact(1, "2026M2", 10, currency="EUR"),
        fact(2, "2026M3", 10, currency="EUR"),
        fact(3, "2026M02", 10, currency="EUR"),
        fact(4, "whenever", 10),
        fact(5, "2026M2", 10, currency=None),
    ]
    rates = [entry("forecast_rate", "EUR", year_period=202602, factor=1.25)]
    assert_rows(
        make_warehouse(spark, cube_facts=facts, lookups=rates).cube_facts_usd,
        "account_id amount_usd rate_missing",
        [
            (1, 12.5, False),
            (2, None, True),
            (3, None, True),
            (4, 10.0, False),
            (5, None, None),
        ],
    )


def test_income_statement_skips_missing_months_and_resets_each_year(spark):
    facts = [
        fact(11, "2025M2", 20),
        fact(11, "2025M10", 100),
        fact(11, "2026M1", 7),
        fact(12, "2026M1", 3),
    ]
    facts += [
        fact(12, "2026M1", 99, flow_name="Movement"),
        fact(12, "2026M1", 99, data_type_name="CFStmt_Calc"),
    ]
    assert_rows(
        make_warehouse(spark, cube_facts=facts, hierarchy_edges=EDGES).income_statement,
        "account_code period_key ytd_amount amount",
        [
            ("4000", 202502, 20.0, 20.0),
            ("4000", 202510, 100.0, 80.0),
            ("4000", 202601, 7.0, 7.0),
            ("5000", 202601, -3.0, -3.0),
        ],
    )


def test_balance_sheet_does_not_double_count_shared_accounts(spark):
    facts = [
        fact(6, "2026M1", 50),
        fact(8, "2026M1", 49),
        fact(6, "2026M1", 5, entity_id=2),
    ]
    warehouse = make_warehouse(spark, cube_facts=facts, hierarchy_edges=EDGES)
    balance_check = statements.check_balance_sheet(warehouse.balance_sheet)
    assert_rows(
        balance_check,
        "entity_id assets is_balanced",
        [(1, 50.0, True), (2, 5.0, False)],
    )
    rollup = statements.roll_up_balance_sheet(
        warehouse.balance_sheet, warehouse.statement_accounts
    )
    expected = [("1>2>3>4", 5.0), ("1>2>3>4>5", 5.0), ("1>2>3>4>5>6", 5.0)]
    assert_rows(rollup.filter("entity_id = 2"), "node_path amount", expected)


def test_merge_overwrites_only_incoming_period_partitions(spark, tmp_path):
    target = Target(spark, str(tmp_path / "warehouse"))
    existing_facts = [
        fact(1, "2026M1", 1),
        fact(1, "2026M2", 2),
        fact(1, "2026M2", 3, entity_id=2),
    ]
    target.cube_facts().replace_periods(table(spark, "cube_facts", existing_facts))
    january_files = sorted(tmp_path.rglob("period_folder=p2026M1/*"))
    header = "EntityID,TimePeriod,Amount\n"
    landing = write_landing_folder(
        spark,
        tmp_path,
        {"cube/facts_a.csv": f"{header}1,2026M2,20\n1,2026M2,20\n1,2026M3,30\n"},
    )

    expected = [
        ("2026M1", "KEPT", 1.0),
        ("2026M2", "REPLACED", 40.0),
        ("2026M3", "ADDED", 30.0),
    ]
    assert_rows(
        jobs.merge_cube_periods(landing, target), "time_period action amount", expected
    )
    jobs.merge_cube_periods(landing, target)
    with pytest.raises((PySparkException, Py4JJavaError), match="Malformed amount"):
        jobs.merge_cube_periods(
            write_landing_folder(
                spark, tmp_path, {"cube/facts_b.csv": f"{header}1,2026M1,n/a\n"}
            ),
            target,
        )
    assert_rows(
        target.cube_facts().read(), "amount", [(1.0,), (20.0,), (20.0,), (30.0,)]
    )
    assert january_files == sorted(tmp_path.rglob("period_folder=p2026M1/*")) != []


def test_period_values_round_trip_through_storage(spark, tmp_path):
    fact_store = Target(spark, str(tmp_path)).cube_facts()
    periods = ["", None, "007", "a/b"]
    fact_store.replace_periods(
        table(spark, "cube_facts", [fact(1, period, 1) for period in periods])
    )
    assert_rows(fact_store.read(), "time_period", [(period,) for period in periods])


def test_initial_merge_succeeds_without_existing_table(spark, tmp_path):
    landing = write_landing_folder(
        spark, tmp_path, {"cube/facts_a.csv": "TimePeriod\n2026M2\n"}
    )
    assert_rows(
        jobs.merge_cube_periods(landing, Target(spark, str(tmp_path / "new"))),
        "action",
        [("ADDED",)],
    )


def test_account_numbers_are_segmented_by_source_and_mapped_ignoring_dashes(spark):
    numbers = [
        ("US", " 112233334444 "),
        ("EU", "11223"),
        ("XX", "1-2"),
        ("US", "%122"),
        ("US", " "),
    ]
    lookups = [
        entry("account", str(n), source, label=number)
        for n, (source, number) in enumerate(numbers)
    ]
    lookups += [
        entry("account_map", "11-22-3333-4444", "US", label="69900"),
        entry("account_map", "112233334444", "US", label="69100"),
        entry("center_map", "12", "XX", label="CC_OWN"),
        entry("center_fallback", "6", label="CC_SHORT"),
        entry("center_fallback", "69", label="CC_LONG"),
    ]
    assert_rows(
        make_warehouse(spark, lookups=lookups).ledger_accounts,
        "account_num seg_4 group_account cost_center",
        [
            ("11-22-3333-4444", "4444", "69100", "CC_LONG"),
            ("11-22-3-", "", None, "CC_MISSING"),
            ("1-2", None, None, "CC_OWN"),
        ],
    )


def test_extracts_counterparties_from_remarks(spark):
    cases = {
        "Paid Supplier  Velm GmbH ": ("Velm GmbH", "Supplier"),
        "paid SUPPLIER Velm": ("", "Supplier"),
        "Customer: Ostra, via Supplier Velm": ("Velm", "Customer"),
        "Cust Name Ostra, Ltd., Cust ID 7": ("Ostra, Ltd.", "Customer"),
        "Check 1, Velm, Payment Dt 01/02/2026": ("Velm", "Vendor"),
        "Voucher # 4, 01/02/2026, 复检, Reference # 9": ("复检", "Vendor"),
        "Accrual": (None, None),
        None: (None, None),
    }
    headers = [
        {"doc_type": "JOURNAL", "journal_number": n, "remark": text}
        for n, text in enumerate(cases)
    ]
    assert_rows(
        make_warehouse(spark, doc_headers=headers).journals,
        "journal_number counterparty counterparty_type",
        [(n, *expected) for n, expected in enumerate(cases.values())],
    )


def test_ledger_converts_currency_by_account_type_without_invoice_fan_out(spark):
    journal = {"source_database": "EU", "origin": "I/N", "journal_number": 1}
    warehouse = make_warehouse(
        spark,
        journal_lines=[
            journal
            | {
                "gl_acct_ptr": account,
                "credit_debit": credit_debit,
                "amount": 8,
                "year_period": period,
            }
            for account, credit_debit, period in [
                ("AS", " dr", 202602),
                ("EX", "CR", 202603),
                ("EX", "??", 202603),
                ("EX", "DR", 202513),
                ("ST", "DR", 202603),
                ("EX", "DR", 202507),
            ]
        ],
        doc_headers=[
            *(
                journal | {"doc_type": "JOURNAL", "year_period": period}
                for period in (202603, 202513)
            ),
            *(journal | {"doc_type": "INVOICE", "party_key": key} for key in (1, 2)),
        ],
        parties=[
            {
                "source_database": "EU",
                "party_type": "CUSTOMER",
                "party_key": key,
                "party_name": name,
            }
            for key, name in [(1, "Zed"), (2, "Ostra")]
        ],
        lookups=[
            *(
                entry("account", kind, "EU", label="1122", category=kind)
                for kind in ("AS", "EX", "ST")
            ),
            entry("spot_rate", "EUR", year_period=202603, factor=0.5),
            entry("avg_rate", "EUR", year_period=202603, factor=0.8),
        ],
    )
    assert_rows(
        warehouse.general_ledger,
        "account_type period_end quarter half amount_usd party_name",
        [
            ("AS", date(2026, 3, 31), "Q1", "H1", 16.0, "Ostra"),
            ("EX", date(2026, 3, 31), "Q1", "H1", -10.0, "Ostra"),
            ("EX", date(2026, 3, 31), "Q1", "H1", None, "Ostra"),
            ("EX", None, None, None, None, None),
        ],
    )
    assert warehouse.ledger_from(202501).count() == 5


def test_aging_bucket_boundaries_for_receivables_and_payables(spark):
    common_buckets = {
        -31: "DUE_LATER",
        -30: "DUE_SOON",
        -1: "DUE_SOON",
        1: "LATE_30",
        30: "LATE_30",
        31: "LATE_60",
    }
    common_buckets |= {
        60: "LATE_60",
        61: "LATE_90",
        90: "LATE_90",
        91: "LATE_OVER_90",
        None: None,
    }
    base_item = {
        "source_database": "US",
        "party_key": 1,
        "ref_type": "IN",
        "gl_acct_ptr": "1",
        "open_amount": 1,
    }
    headers = []
    for doc_num, days_overdue in enumerate([*common_buckets, 0]):
        due_date = (
            None
            if days_overdue is None
            else date(2026, 8, 14) - timedelta(days_overdue)
        )
        headers += [
            base_item
            | {"doc_type": "INVOICE", "doc_num": doc_num, "due_date": due_date},
            base_item
            | {"doc_type": "RECEIVABLE", "invoice_num": doc_num, "year_period": 202601},
            base_item
            | {
                "doc_type": "VOUCHER",
                "due_date": due_date,
                "closed": False,
                "inv_status": "OPEN",
            },
        ]
    warehouse = make_warehouse(
        spark,
        doc_headers=headers,
        parties=[
            {"source_database": "US", "party_key": 1, "party_type": t}
            for t in ("CUSTOMER", "SUPPLIER")
        ],
        lookups=[entry("account", "1", "US", label="1122")],
    )
    items = union_ledgers(warehouse.open_receivables, warehouse.open_payables)
    expected = [
        (ledger, *boundary)
        for ledger in ("AR", "AP")
        for boundary in common_buckets.items()
    ]
    assert_rows(
        items,
        "ledger days_overdue bucket",
        [*expected, ("AR", 0, "LATE_30"), ("AP", 0, "DUE_SOON")],
    )
    assert_rows(
        aging_summary(items).filter("level = 0"),
        "ledger unbucketed total_usd past_due_share",
        [("AR", 1.0, 11.0, 8 / 11), ("AP", 1.0, 11.0, 7 / 11)],
    )


def test_discount_pivot_excludes_customers_with_zero_net_discount(spark):
    rows = [
        (" Ostra", 202601, "Net 10", 1),
        ("Ostra", 202602, "Net 30", 2),
        ("Ostra", 202603, " ", 4),
        ("Ostra", None, "Net 90", 8),
        ("Velm", 202512, None, 5),
        ("Velm", 202601, None, -5),
    ]
    discounts_taken = create_dataframe(
        spark,
        [("US", *row[:3], Decimal(row[3])) for row in rows],
        "source_database string, cust_name string, year_period int, terms string, discount_amt decimal(38,2)",
    )
    monthly = discounts.aggregate_monthly_discounts(discounts_taken)
    pivoted = discounts.discounts_by_month(monthly)
    assert pivoted.columns[-3:] == [
        "discount_amt_202603",
        "discount_amt_202602",
        "discount_amt_202601",
    ]
    assert sorted(pivoted.collect()) == [
        (0, None, None, None, 7, 4, 2, 1),
        (1, "US", "Ostra", "Net 30", 7, 4, 2, 1),
    ]
    assert discounts.count_customers(monthly) == 1
