"""Ingestion tests using hand-written landing folders. All employee records and malformed files are synthetic."""

from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tallymill.ingest import cube, erp, hr, lists
from tallymill.sources.landing import LoadRejectedError
from tallymill.sources.store import TableStore
from tests.building import assert_rows, write_landing_folder

SNAPSHOTS = {
    "erp/US/CASH/2025/12/31/23/CASH_20251231_230000.csv": "Key|Amount\nstale|0\n",
    "erp/US/CASH/2026/08/14/08/CASH_20260814_080000.csv": "Key|Amount\nsame hour|0\n",
    "erp/US/CASH/2026/08/14/08/CASH_20260814_084500.csv": 'Key|Amount\n1|"2\n0"\n1|"2\n0"\n',
    "erp/US/CASH/2026/08/14/08/notes.txt": "not an export",
    "erp/Eu/CASH/2026/08/14/08/CASH_20260814_084500.CSV": "Spare@1|Key\r\nx| 2\r\n",
    "erp/CN/CASH/2026/08/14/08/CASH_20260814_084500.csv": "Key|Amount\nolder hour|0\n",
    "erp/CN/CASH/2026/08/14/14/": "",
    "erp/CL/CASH/2026/08/14/08/CASH_20260814_084500.csv": "Amount|Key\n",
}
CUBE_FILES = {
    "cube/facts_2026M1.csv": "TimePeriod,CostCenterID\n2026M1,None\n",
    "cube/facts_2026M2.csv": "CostCenterID,TimePeriod\n7,2026M2\n",
    "cube/facts_2026M2.csv.bak": "Other\n1\n",
    "cube/hierarchy.csv": "ChildID\n1\n",
    "cube/fxrates.csv": "Rate\n1.5\n",
}


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "raw"))


def test_loads_only_latest_snapshot_per_source(spark, tmp_path, store, caplog):
    audit = erp.load_table(
        "CASH", write_landing_folder(spark, tmp_path, SNAPSHOTS), store, expected=["HK"]
    )
    assert_rows(
        store.read("cash"),
        "source_database key amount spare_1",
        [("US", "1", "2\n0", None), ("US", "1", "2\n0", None), ("EU", " 2", None, "x")],
    )
    assert_rows(
        audit,
        "source_database status column_count row_count",
        [
            ("US", "LOADED", 2, 2),
            ("EU", "LOADED", 2, 1),
            ("CL", "LOADED", 2, 0),
            ("CN", "NO_FILE", None, 0),
            ("HK", "NO_FOLDER", None, 0),
        ],
    )
    assert "skipped source CN" in caplog.text
    assert "source EU lacks columns ['Amount']" in caplog.text


def test_empty_file_loads_as_empty_snapshot(spark, tmp_path, store):
    landing = write_landing_folder(
        spark, tmp_path, SNAPSHOTS | {"erp/CN/CASH/2026/08/14/14/CASH_1.csv": ""}
    )
    audit = erp.load_table("CASH", landing, store).filter("source_database = 'CN'")
    assert_rows(audit, "status column_count row_count", [("LOADED", 0, 0)])


def test_load_below_min_sources_preserves_existing_table(spark, tmp_path, store):
    store.replace("cash", spark.range(1))
    with pytest.raises(
        LoadRejectedError, match="3 sources have a file, 4 are required"
    ):
        erp.load_table(
            "CASH",
            write_landing_folder(spark, tmp_path, SNAPSHOTS),
            store,
            min_sources=4,
        )
    assert_rows(store.read("cash"), "id", [(0,)])


def test_table_without_sources_fails_job_but_other_tables_load(spark, tmp_path, store):
    store.replace("gone", spark.range(1))
    with pytest.raises(LoadRejectedError, match="GONE"):
        erp.load_tables(
            ["GONE", "CASH"], write_landing_folder(spark, tmp_path, SNAPSHOTS), store
        )
    assert store.read("gone").count() == 1
    assert store.read("cash").count() == 3


def test_schema_drift_ignores_column_order_and_skipped_sources(spark, tmp_path):
    assert_rows(
        erp.detect_schema_drift(write_landing_folder(spark, tmp_path, SNAPSHOTS)),
        "column_name source_database drift",
        [
            ("Amount", "US", "EXTRA"),
            ("Amount", "CL", "EXTRA"),
            ("Amount", "EU", "MISSING"),
            ("Spare@1", "EU", "EXTRA"),
            ("Spare@1", "US", "MISSING"),
            ("Spare@1", "CL", "MISSING"),
        ],
    )


def test_cube_load_reads_all_periods_and_overwrites_reexported_period(
    spark, tmp_path, store
):
    assert cube.load_tables(
        write_landing_folder(spark, tmp_path, CUBE_FILES), store
    ) == ["2026M1", "2026M2"]
    reexport = {"cube/facts_2026M2.csv": "TimePeriod,CostCenterID\n2026M2,8\n"}
    cube.load_tables(write_landing_folder(spark, tmp_path, reexport), store)
    assert_rows(
        store.read(cube.FACTS),
        "cost_center_id source_file",
        [("None", "cube/facts_2026M1.csv"), ("8", "cube/facts_2026M2.csv")],
    )
    assert_rows(
        store.read(cube.RATES), "rate source_file", [("1.5", "cube/fxrates.csv")]
    )


@pytest.mark.parametrize(
    "files",
    [
        {path: text for path, text in CUBE_FILES.items() if "facts" not in path},
        {path: text for path, text in CUBE_FILES.items() if "fxrates" not in path},
        CUBE_FILES | {"cube/facts_2026M3.csv": "TimePeriod\n2026M3\n"},
    ],
    ids=["no facts", "no rates", "other columns"],
)
def test_cube_load_writes_nothing_on_missing_file_or_schema_mismatch(
    spark, tmp_path, store, files
):
    with pytest.raises(LoadRejectedError):
        cube.load_tables(write_landing_folder(spark, tmp_path, files), store)
    assert not any(map(store.exists, cube.FILE_PATTERNS))


def test_hr_columns_are_mapped_by_position(spark, tmp_path, store):
    long_record = ",".join(map(str, range(1, 27)))
    landing = write_landing_folder(
        spark, tmp_path, {"hr/employees.csv": f"Name,Name\n007, Zoë\n{long_record}\n"}
    )
    expected = [("007", " Zoë", None), ("1", "2", "24")]
    assert_rows(
        hr.load_table(landing, store), "employee_id first_name status_label", expected
    )


@pytest.mark.parametrize(
    "files", [{}, {"hr/employees.csv": "Id,Name\n"}], ids=["absent", "header only"]
)
def test_missing_or_empty_hr_export_preserves_existing_table(
    spark, tmp_path, store, files
):
    store.replace(hr.TABLE, spark.range(1))
    with pytest.raises(LoadRejectedError):
        hr.load_table(write_landing_folder(spark, tmp_path, files), store)
    assert store.read(hr.TABLE).count() == 1


def test_load_lists_parses_numeric_columns_and_keeps_codes_as_strings(
    spark, tmp_path, store
):
    files = {
        "lists/rates.csv": "\N{BYTE ORDER MARK}PERIOD,RATE,CODE\n202601,0.76,007\n",
        "lists/old.txt": "",
    }
    tables = lists.load_lists(write_landing_folder(spark, tmp_path, files), store)
    assert list(tables) == ["rates"]
    assert_rows(tables["rates"], "period rate code", [(202601, Decimal("0.76"), "007")])
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="Malformed rate in lists/rates.csv"
    ):
        lists.load_lists(
            write_landing_folder(spark, tmp_path, {"lists/rates.csv": "RATE\nO.76\n"}),
            store,
        )
    assert store.read("rates").count() == 1


def test_load_lists_logs_unused_files_and_rejects_missing_columns(
    spark, tmp_path, store, caplog
):
    lists.load_lists(
        write_landing_folder(
            spark, tmp_path, {"lists/fiscal_calender.csv": "PERIOD\n202601\n"}
        ),
        store,
    )
    assert "No mart reads lists/fiscal_calender.csv" in caplog.text
    with pytest.raises(
        LoadRejectedError, match="lacks PERIOD_BEGIN_DATE, PERIOD_END_DATE"
    ):
        lists.load_lists(
            write_landing_folder(
                spark, tmp_path, {"lists/fiscal_calendar.csv": "PERIOD\n202601\n"}
            ),
            store,
        )
