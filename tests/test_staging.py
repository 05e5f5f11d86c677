"""Test type casting and conforming of hand-written exports. The malformed values are intentionally synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tallymill.ingest.raw import LandedTables
from tallymill.plans import jobs
from tallymill.plans.storage import Target
from tallymill.plans.warehouse import REPORTING_TIME
from tallymill.policy import Policy
from tallymill.sources.landing import LoadRejectedError
from tallymill.sources.literals import create_dataframe
from tallymill.sources.tables import OverlaidTables
from tallymill.staging import cube, erp
from tallymill.staging.conform import conform_cube
from tests.building import (
    BASIC_LOOKUPS,
    InMemoryTables,
    assert_rows,
    entry,
    write_landing_folder,
    table,
)

JULY = "2026-07-01 00:00:00.0000000"


def raw(spark, **values):
    return create_dataframe(
        spark, [tuple(values.values())], ", ".join(f"{name} string" for name in values)
    )


@pytest.fixture(scope="module")
def erp_columns(data_root):
    return pq.read_table(f"{data_root}/sf0.001/erp_columns.parquet").to_pylist()


@pytest.mark.parametrize(
    ("name", "header", "column", "text", "value"),
    [
        (
            "INVOICE_HDR",
            "Posted-to-GL-Time",
            "posted_to_gl_time",
            "14:05:00",
            "14:05:00",
        ),
        ("ORDER_HDR", "Net-Days-to-Age-Due-Date", "net_days_to_age_due_date", "30", 30),
        ("ORDER_TRL", "Quantity-Out-of-Range", "is_quantity_out_of_range", "YES", True),
        ("INV_TRANSACT", "Update-Cost", "update_cost", "TRUE", True),
        ("GL_ACCTS", "Active", "active", "y", False),
        ("LOT", "Local-Review-Date", "local_review_date", " next week ", "next week"),
        ("ARCASH", "Payment-date", "payment_date", JULY, date(2026, 7, 1)),
        (
            "AUDIT_ORDER",
            "Update-Date-Time",
            "update_date_time",
            "2026070108:00:00",
            datetime(2026, 7, 1, 8),
        ),
        (
            "CUST_PROD_PRICE",
            "Breaks-Price@2",
            "breaks_price_2",
            "1.23455",
            Decimal("1.2346"),
        ),
        ("GL_DATA", "GL-Year", "fiscal_year", "2026", 2026),
    ],
)
def test_column_types_follow_declared_schema_not_header_names(
    spark, tmp_path, erp_columns, name, header, column, text, value
):
    landing = write_landing_folder(
        spark, tmp_path, {f"erp/US/{name}/2026/08/14/08/a.csv": f"{header}\n{text}"}
    )
    staged = erp.StagedErp(
        LandedTables(landing), table(spark, "erp_columns", erp_columns)
    )
    assert_rows(staged.stage(name), column, [(value,)])


def test_audit_distinguishes_rejected_values_from_blanks(spark, tmp_path, erp_columns):
    export = {
        "erp/US/AROPEN/2026/08/14/08/AROPEN.csv": "Ref-Num|Amount\na|1\nb| \nc|1,5\n"
    }
    staged = erp.StagedErp(
        LandedTables(write_landing_folder(spark, tmp_path, export)),
        table(spark, "erp_columns", erp_columns),
    )
    audit_df = jobs.stage_erp_tables(
        ["AROPEN"], staged, Target(spark, str(tmp_path / "warehouse"))
    )
    assert_rows(
        audit_df.filter("column_name IN ('ref_num', 'amount', 'open_amt')"),
        "column_name row_count null_count rejected_count",
        [("ref_num", 3, 0, 0), ("amount", 3, 2, 1), ("open_amt", 3, 3, 0)],
    )


def test_order_change_with_invalid_time_preserves_date(spark):
    changes_df = erp.order_changes(
        raw(spark, old_value="123456789", update_date_time="2026070125:00:00")
    )
    assert_rows(
        changes_df, "old_value update_ts update_date", [(None, None, date(2026, 7, 1))]
    )


@pytest.mark.parametrize(
    ("year", "rows"),
    [("2022", 1), ("2021", 0), ("2022.4", 0), ("2021.99999", 0), ("FY25", 0)],
)
def test_period_balances_treat_invalid_or_missing_amounts_as_zero(spark, year, rows):
    balances_df = erp.period_balances(
        raw(spark, gl_year=year, debit_fwd="1.005", debits_1="?", credits_1="2")
    )
    assert_rows(
        balances_df,
        "per_0 per_1 per_13",
        [(Decimal("1.01"), Decimal(-2), Decimal(0))] * rows,
    )


@pytest.mark.parametrize("column", ["entity_id", "amount", "update_time"])
def test_malformed_cube_value_raises(spark, column):
    with pytest.raises(PySparkException, match=f"Malformed {column}"):
        cube.stage_facts(raw(spark, **{column: "1,5"})).collect()


@pytest.mark.parametrize(
    "text", ["NaN", "Infinity", "inf", "12d", "7F", "0x1p3", "1e999"]
)
def test_cube_amounts_and_rates_must_be_finite_decimal_numbers(spark, text):
    for stage in (cube.stage_facts, cube.stage_rates):
        with pytest.raises((PySparkException, Py4JJavaError), match="Malformed"):
            stage(raw(spark, amount=text, rate=text, ingested_at="now")).collect()


def test_cube_facts_parse_scientific_notation_and_treat_none_string_as_null(spark):
    assert_rows(
        cube.stage_facts(raw(spark, amount="1.5E-3", ic=" None ")),
        "amount ic",
        [(0.0015, None)],
    )


EXPORTS = {
    "CUST": "Cust-key|Cust-code|Cust-name|Cust-division|Country|Default-sales-agent-2\n7|C7| Ostra |DIRECT|XA|Ivo",
    "SUPPNAME": "Supplier-key|Supplier-code|Supplier-name\n7|S7|Velm",
    "PRODUCT": "Product-key|Product-code|Product-name|Product-class|UM-conversion-percentage\n3|P3|Gum|FIN|50",
    "FREE_FIELD_DATA": "Program-ID|Sequence-1|Data-Key|Data-Value\nProdfmnt|10|0003|PAPER\nCustfmnt|3|07|KEY",
    "PACKAGING": "Packaging-code|Measure|Unit-of-meas\nBAG|50|LB",
    "COUNTRY": "Country-code|Country-name\nXA|Xanadu",
    "PAYMENT_TERMS": "Terms-code|Description\nT1|Net 30",
    "GL_ACCTS": "GL-Acct-Ptr|GL-Acct|Account-Type|Description\n1|112233334444|AS|Cash",
    "ORDER_HDR": f"Order-num|Cust-key|Order-date|Ship-date|Order-currency|FOB-remark\n5|7|{JULY}|{JULY}|USD|",
    "ORDER_TRL": "Order-num|Product-key|Packaging-code|Prod-pkg-code|Ship-from-warehouse|Quantity-open|Qty-UM"
    "|Gross-price|Price-UM|Order-status|Cancelled|Closed\n5|3|BAG|P3-BAG|W|1|E|4|KG|Open|N|0",
    "INVOICE_HDR": "Invoice-num|Order-num|Cust-key|Ref-type|Year-Period|Invoice-date|Due-date|Invoice-currency"
    "|Invoice-currency-conversion-rate|COGS-currency-conversion-rate|Shipto-country|Cancelled|Journal-number"
    f"\n9|5|7|IN|202607|{JULY}|{JULY}|USD|1|1|XA|FALSE|11",
    "INVOICE_TRL": "Invoice-num|Product-key|Packaging-code|Ship-from-warehouse|Quantity-shipped|Qty-UM"
    "|Gross-price|Price-UM|COGS\n9|3|BAG|W|2|E|4|KG|150",
    "AROPEN": "Ref-Num|Ref-type|Ref-date|Cust-key|Open-amt|GL-Acct-Ptr|Year-Period|Entered-Currency"
    f"|Ent-Currency-Conversion-Rate\n9|IN|{JULY}|7|200|1|202607|USD|1",
    "APINVHDR": "Voucher-number|Voucher-type|Supplier-key|Invoice-date|Open-amount|AP-GL-Acct-Ptr|Closed"
    f"|Inv-status|Entered-Currency|Ent-Currency-Conversion-Rate\n4|DM|7|{JULY}|30|1|FALSE|OPEN|USD|1",
    "GL_ENTRY_HEADER": "Origin|Journal-number|Posting-year|Posting-period|Remark\nI/N|11|2026|7|July",
    "GL_ENTRY_TRAILER": "Origin|Journal-number|GL-Acct-Ptr|Posting-year-period|Credit-debit|Amount"
    f"|Created-Date-Time\nI/N|11|1|202607|CR|200|{JULY}",
    "PROD_PKG": "Product-key|Prod-pkg-code|Average-cost\n3|P3-BAG|1",
    "WHS_PROD_PKG": "Product-key|Prod-pkg-code|Facility|Average-cost|Standard-cost|Active\n3|P3-BAG|W|2|1|yes",
    "PROD_PKG_WHS_LOT": "Product-key|Packaging-code|Prod-pkg-code|Facility|Lot-code|Inv-amount@1|Unit-of-meas"
    "|Weight|Weight-UM\n3|1|P3-BAG|W|L1|10|KG||",
    "LOT": "Lot-code|Product-key|Packaging-code|Average-cost|Supplier-ID|Created-date|Internal-key"
    f"\nL1|3|1|3|S7|{JULY}|88",
    "REMARKS": "Remark-type|Remark-key|Remark-data\nLot|88|damp\nLOT|88|sampled",
    "INV_TRANSACT": "Product-key|Module-ID|Amount|Unit-of-meas|Measure|Cost-UM|Inv-mult@1|Year-Period"
    "\n3|O/E|2|E|50|LB|-1|202607",
    "ARCASH": "Cust-key|Discount-amt|Year-Period\n7|4|202607",
    "CUST_PROD_PRICE": "Cust-ID",
    "GL_DATA": "GL-Year",
    "AUDIT_ORDER": "Table-Name",
    "BATCH_REC_HDR": "Product-code|Quantity-manufactured|Qty-manufactured-UM|Posted-journal-number"
    "|Posting-year|Posting-period\nP3|6|KG|12|2026|7",
}
CUBE_EXPORTS = {
    "cube/facts_2026M7.csv": "EntityID,Currency,TimePeriod,Amount\n1,EUR,2026M7,10.4",
    "cube/hierarchy.csv": "DimensionType,ParentID,ChildID,ChildName\nEntity,-2,1,Group",
    "cube/fxrates.csv": "TimePeriod,RateType,SourceCurrency,DestinationCurrency,Rate"
    "\n2026M7,AverageRate_Fcst,EUR,USD,1.25\n2026M7,BudgetRate,EUR,USD,9",
}


@pytest.fixture
def files(erp_columns):
    """Return the export files, with all declared ERP headers and each ERP record duplicated across two systems."""

    def build_full_export(table_name, text):
        header, *records = text.split("\n")
        provided = f"System-ID|{header}".lower().split("|")
        declared = [
            column["header_name"]
            for column in erp_columns
            if column["table_name"] == table_name
        ]
        assert set(provided[1:]) <= {field.lower() for field in declared}
        headers = [
            "System-ID",
            header,
            *(field for field in declared if field.lower() not in provided),
        ]
        return "\n".join(
            [
                "|".join(headers),
                *(
                    f"{system}|{record}"
                    for system in ("S1", "S2")
                    for record in records
                ),
            ]
        )

    return {
        f"erp/US/{name}/2026/08/14/08/a.csv": build_full_export(name, text)
        for name, text in EXPORTS.items()
    } | CUBE_EXPORTS


@pytest.fixture
def curated(spark, erp_columns):
    sales_scope = [entry("sales_division", "DIRECT"), entry("sales_class", "FIN")]
    lookups = [
        *BASIC_LOOKUPS,
        *sales_scope,
        entry("product_map", "P3", "US", label="U3"),
    ]
    return InMemoryTables(spark, lookups=lookups, erp_columns=erp_columns)


@pytest.fixture
def target(spark, tmp_path):
    return Target(spark, str(tmp_path / "warehouse"))


def assert_rows_per_system(df, columns, expected):
    assert_rows(
        df,
        f"system_id {columns}",
        [(system, *row) for system in ("S1", "S2") for row in expected],
    )


def test_erp_exports_load_into_marts_without_mixing_systems(
    spark, tmp_path, files, curated, target
):
    landed = LandedTables(write_landing_folder(spark, tmp_path / "landing", files))
    inputs = OverlaidTables(conform_cube(landed, curated.read("lookups")), curated)
    warehouse = jobs.start_build(
        inputs, landed, target, REPORTING_TIME, Policy(), conform=True
    )

    assert_rows_per_system(
        warehouse.sales_and_orders,
        "kind cust_name product_segment unified_code kg revenue profit",
        [
            ("SALES", "Ostra", "PAPER", "U3", 50.0, 200.0, 50.0),
            ("ORDER", "Ostra", "PAPER", "U3", 25.0, 100.0, 50.0),
        ],
    )
    assert_rows_per_system(
        warehouse.customer_master.filter("cust_key = 7"), "cust_segment", [("KEY",)]
    )
    assert_rows_per_system(
        warehouse.open_receivables,
        "party_name days_overdue open_usd",
        [("Ostra", 44, 200.0)],
    )
    assert_rows_per_system(
        warehouse.open_payables, "party_name open_usd", [("Velm", -30.0)]
    )
    assert_rows_per_system(
        warehouse.general_ledger,
        "account_num posting_period amount_usd party_name",
        [("11-22-3333-4444", 202607, -200.0, "Ostra")],
    )
    assert_rows_per_system(
        warehouse.inventory_valuation,
        "supplier_name days_old dry_kg pack_value pool_value lot_value",
        [("Velm", 44, 5.0, 10.0, 20.0, 30.0)],
    )
    assert_rows_per_system(warehouse.inventory_movement, "sales_kg", [(-50.0,)])
    receipts_df = (
        target.area("conformed").read("stock_records").filter("record_type = 'RECEIPT'")
    )
    assert_rows_per_system(
        receipts_df, "product_key journal_number year_period", [(3, 12, 202607)]
    )
    assert_rows_per_system(warehouse.open_receivables, "sales_rep", [("Ivo",)])
    assert_rows_per_system(warehouse.inventory_valuation, "lot_remark", [("damp",)])
    assert_rows_per_system(
        warehouse.general_ledger,
        "account_description journal_remark created_at",
        [("Cash", "July", datetime(2026, 7, 1))],
    )
    assert_rows_per_system(
        warehouse.sales_and_orders,
        "week quarter group_product cust_product",
        [(27, "Q3", "OstraP3", "OstraGum")] * 2,
    )
    assert_rows(warehouse.cube_facts_usd, "amount_usd", [(13.0,)])
    assert_rows(warehouse.entity_dimension, "entity_code is_leaf", [("Group", True)])


def test_header_missing_from_all_sources_raises_with_header_name(
    spark, tmp_path, files, curated, target
):
    modified_files = {
        path: text.replace("Account-Type", "Kind") for path, text in files.items()
    }
    landed = LandedTables(
        write_landing_folder(spark, tmp_path / "landing", modified_files)
    )
    with pytest.raises(
        LoadRejectedError, match="GL_ACCTS: no source exports Account-Type"
    ):
        jobs.start_build(
            curated, landed, target, REPORTING_TIME, Policy(), conform=True
        )
    assert not (tmp_path / "warehouse").exists()


def test_refresh_builds_reports_from_erp_exports_and_updated_lookup(
    spark, tmp_path, files, curated, target
):
    # The lookup file overrides the conversion to 5 lb per kg, so a 50 lb bag weighs 10 kg instead of 25.
    lookup_files = {
        "lists/weight_conversion.csv": "WEIGHT,CONVERSION\nKG,1\ne,1\nlb,5\nLB,4"
    }
    landing = write_landing_folder(spark, tmp_path / "landing", files | lookup_files)
    audit_df = jobs.refresh(
        "weekly", curated, landing, target, REPORTING_TIME, Policy(), conform=True
    )
    assert_rows(
        audit_df.filter("row_count > 0"),
        "report row_count control_total",
        [
            ("volume_matrix", 4, 4 * 40.0),
            ("open_volume_matrix", 4, 4 * 20.0),
            ("volume_summary", 2, 60.0),
            ("discount_matrix", 2, 2 * 8.0),
            ("discount_detail", 2, 8.0),
        ],
    )


def test_stages_only_latest_load_of_hierarchy_and_rates(spark):
    loads = [
        ("1", "not even a number", datetime(2026, 7, 1)),
        ("2", "1.5", datetime(2026, 8, 1)),
    ]
    df = create_dataframe(
        spark, loads, "child_id string, rate string, ingested_at timestamp_ntz"
    )
    assert_rows(cube.stage_hierarchy(df), "child_id", [(2,)])
    assert_rows(cube.stage_rates(df), "rate", [(1.5,)])


def test_cube_refresh_stages_files_and_preserves_marts_on_malformed_input(
    spark, tmp_path, target
):
    hierarchy_header = "DimensionType,DimID,ParentID,ParentName,ChildID,ChildName,ChildDescription,UpdateTime"
    files = CUBE_EXPORTS | {
        "cube/hierarchy.csv": f"{hierarchy_header}\nEntity,4,-2, Root ,1,Group, All ,8/3/2026 9:05:41 PM"
    }
    files["cube/fxrates.csv"] = files["cube/fxrates.csv"].replace("1.25", "0.000000001")
    audit_df = jobs.refresh_cube(
        write_landing_folder(spark, tmp_path, files), target
    ).filter("table_name = 'cube_facts_usd'")
    assert audit_df.collect() == [
        ("cube_facts_usd", "2026M7", 1, pytest.approx(1.04e-8, rel=1e-9, abs=0))
    ]
    assert_rows(
        target.area("staging").read("cube_hierarchy"),
        "dim_id parent_name child_description update_time source_file",
        [(4, "Root", "All", datetime(2026, 8, 3, 21, 5, 41), "cube/hierarchy.csv")],
    )

    mart_files_before = sorted(tmp_path.glob("warehouse/finance/**/*.parquet"))
    malformed_files = {
        "cube/hierarchy.csv": files["cube/hierarchy.csv"].replace("8/3", "18/3")
    }
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="Malformed update_time"
    ):
        jobs.refresh_cube(
            write_landing_folder(spark, tmp_path, malformed_files), target
        )
    assert sorted(tmp_path.glob("warehouse/finance/**/*.parquet")) == mart_files_before
