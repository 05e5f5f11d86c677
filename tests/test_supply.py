from datetime import date

import pytest

from tallymill.inventory import reports
from tallymill.inventory.stock import inventory_velocity
from tallymill.production.output import production_volume_cost
from tallymill.sources.literals import create_dataframe
from tests.building import assert_rows, entry, make_warehouse

TODAY = date(2026, 8, 14)
PRODUCT = {"source_database": "EU", "product_key": 1}


def record(record_type, package="A", **values):
    return (
        PRODUCT
        | {
            "record_type": record_type,
            "prod_pkg_code": package,
            "facility": "W",
            "active": True,
        }
        | values
    )


@pytest.fixture(scope="module")
def valuation(spark):
    lots = [
        record(
            "LOT",
            lot_code="L1",
            quantity=20,
            qty_um="lb",
            average_cost=3,
            created_date=date(2026, 7, 15),
        ),
        record(
            "LOT",
            lot_code="L2",
            quantity=3,
            qty_um="E",
            pack_measure=10,
            measure_um="odd",
        ),
        record(
            "LOT",
            "B",
            lot_code="L3",
            quantity=5,
            average_cost=3,
            created_date=date(2026, 7, 14),
        ),
        record("LOT", lot_code="no pool", quantity=5, facility="elsewhere"),
        record("LOT", lot_code="placeholder", quantity=5, facility="TBD_WHS"),
    ]
    pools = [record("POOL", package, average_cost=2) for package in "AB"] + [
        record("POOL", facility="TBD_WHS")
    ]
    return make_warehouse(
        spark,
        stock_records=[
            *lots,
            *pools,
            *(record("PACK", package, average_cost=1) for package in "AB"),
        ],
        products=[PRODUCT | {"dry_pct": 50}],
        lookups=[entry("avg_rate", "EUR", year_period=202608, factor=0.5)],
    ).inventory_valuation


@pytest.fixture(scope="module")
def velocity(spark, valuation):
    sales = [
        ("A", date(2025, 8, 14), 120.0),
        ("A", date(2025, 8, 13), 9.0),
        ("A", TODAY, 9.0),
    ]
    sales += [("B", date(2026, 1, 1), -6.0), ("not in stock", date(2026, 1, 1), 9.0)]
    schema = (
        "source_database string, prod_pkg_code string, invoice_date date, kg double"
    )
    return inventory_velocity(
        valuation,
        create_dataframe(spark, [("EU", *row) for row in sales], schema),
        TODAY,
    )


def test_lots_are_valued_at_lot_pool_and_pack_cost(valuation):
    assert_rows(
        valuation,
        "lot_code age_band kg dry_kg lot_cost_dkg lot_value_usd pool_value pack_value",
        [
            ("L1", "0-30", 10.0, 5.0, 12.0, 120.0, 40.0, 20.0),
            ("L2", "OVER_180", 30.0, 15.0, None, None, 60.0, 30.0),
            ("L3", "31-90", 5.0, 2.5, 6.0, 30.0, 10.0, 5.0),
        ],
    )


def test_sales_are_allocated_to_lots_by_weight(velocity):
    expected = [("L1", 30.0, 4.0), ("L2", 90.0, 4.0), ("L3", -6.0, None)]
    assert_rows(velocity, "lot_code sold_kg months_on_hand", expected)


def test_each_drilldown_level_uses_its_own_cost_basis(velocity):
    assert_rows(
        reports.build_drilldown_report(velocity).filter("prod_pkg_code = 'A'"),
        "level product_class lot_code value_local cost_kg months_on_hand",
        [
            (2, "(no class)", None, 50.0, 2.5, 4.0),
            (3, "(no class)", None, 100.0, 2.5, 4.0),
            (4, "(no class)", "L1", 60.0, 6.0, None),
            (4, "(no class)", "L2", 0.0, 0.0, None),
        ],
    )


@pytest.mark.parametrize(("share_variance", "variance"), [(False, 160.0), (True, 80.0)])
def test_production_volume_cost_for_journal_with_two_receipts(
    spark, share_variance, variance
):
    receipt = record(
        "RECEIPT", journal_number=1, year_period=202608, packaging_code="BAG"
    )
    warehouse = make_warehouse(
        spark,
        stock_records=[
            receipt
            | {"quantity": 10, "qty_um": "KG", "average_cost": 2, "standard_cost": 1},
            receipt | {"quantity": 3, "qty_um": "e", "standard_cost": 5},
            receipt | {"quantity": 99, "journal_number": 2},
            receipt | {"quantity": 99, "journal_number": None},
        ],
        products=[PRODUCT | {"dry_pct": 25}],
        lookups=[entry("packaging", "BAG", "EU", factor=20, label="LB")],
    )
    absorption_df = create_dataframe(
        spark,
        [("EU", 1, "MILL", 80.0), ("EU", 2, None, 7.0)],
        "source_database string, journal_number bigint, process string, variance_usd double",
    )
    rows = production_volume_cost(
        warehouse.input("stock_records"),
        warehouse.product_master,
        absorption_df,
        warehouse.lookups,
        TODAY,
        share_variance=share_variance,
    ).collect()
    result = {row.measure: row for row in rows}
    assert (len(rows), len(rows[0])) == (7, 8 + 18)
    assert (
        result["KG"].process,
        result["KG"].cy_ytd,
        result["DRY_KG"].m08,
        result["KG"].py_ytd,
    ) == ("MILL", 40, 10, None)
    assert (
        result["AVG_COST"].cy_month,
        result["STD_COST"].cy_qtr,
        result["STD_COST"].m07,
    ) == (0.5, 4, None)
    assert result["VARIANCE_USD"].cy_ytd == variance
    assert (result["VARIANCE_PER_KG"].m08, result["VARIANCE_PER_DRY_KG"].m08) == (
        variance / 40,
        variance / 10,
    )
