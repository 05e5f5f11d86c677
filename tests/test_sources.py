from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallymill.ingest import erp
from tallymill.ingest.raw import filter_latest_files
from tallymill.plans.warehouse import REPORTING_TIME, Warehouse
from tallymill.sources import lookups as lookups_module
from tallymill.sources.archive import LandingArchive
from tallymill.sources.landing import ExportFile, LandingFolder, LoadRejectedError
from tallymill.sources.literals import create_dataframe
from tallymill.sources.lookups import Lookups
from tallymill.sources.reports import ReportFolder
from tallymill.sources.scratch import get_checkpoint_dir
from tallymill.sources.store import TableStore
from tallymill.sources.tables import CatalogTables, InputTables, OverlaidTables
from tests.building import BASIC_LOOKUPS, assert_rows, write_landing_folder, table
from tests.comparison import assert_same_rows, get_physical_plan

DAY = date(2026, 8, 14)


def make_archive(spark, records):
    """Build a LandingArchive from (path, header, record) tuples, stored in reverse order."""
    rows = [
        {
            "record_id": n * 10,
            "file_path": path,
            "header_text": header,
            "record_text": text,
        }
        for n, (path, header, text) in enumerate(records)
    ]
    return LandingArchive(table(spark, "export_records", rows[::-1]))


def test_replace_overwrites_rows_and_schema(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace("t", spark.range(5))
    store.replace("t", spark.range(2).selectExpr("string(id) AS name"))
    assert store.read("t").columns == ["name"]
    assert_rows(store.read("t"), "name", [("0",), ("1",)])


def test_replace_with_empty_dataframe_writes_empty_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace("t", spark.range(5))
    for name in ("t", "new"):
        store.replace(name, spark.range(5).filter("id > 9").toDF("other"))
        assert store.read(name).columns == ["other"]
        assert store.read(name).isEmpty()


def test_failed_replace_preserves_existing_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace("t", spark.range(3))
    with pytest.raises((PySparkException, Py4JJavaError), match="broken"):
        store.replace(
            "t",
            spark.range(0, 40, 1, 4).selectExpr(
                "IF(id = 39, raise_error('broken'), id) AS id"
            ),
        )
    assert_rows(store.read("t"), "id", [(0,), (1,), (2,)])


def test_restored_files_match_archived_bytes(spark, tmp_path):
    archive = make_archive(
        spark,
        [
            ("a/one.csv", "x,y", '1,"two\nlines"'),
            ("a/one.csv", "a later header", "é,"),
            ("a/one.csv", None, None),
            ("a/header.csv", "x,y", None),
            ("a/_marker", None, None),
            ("b/empty/", None, None),
        ],
    )
    archive.restore(str(tmp_path))
    assert (tmp_path / "a/one.csv").read_bytes().decode() == 'x,y\n1,"two\nlines"\né,\n'
    assert (tmp_path / "a/header.csv").read_text() == "x,y\n"
    assert (tmp_path / "a/_marker").read_text() == ""
    assert (tmp_path / "b/empty").is_dir()
    with pytest.raises(FileExistsError):
        archive.restore(str(tmp_path))


def test_restore_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(LoadRejectedError, match="lead out"):
        make_archive(spark, [("a/../../one.csv", "x", "1")]).restore(
            str(tmp_path / "landing")
        )


@pytest.mark.parametrize("form", ["archive", "files", "parts"])
def test_all_landing_formats_return_same_records(spark, tmp_path, form):
    fields_by_record = {
        ' 007 ,"a,b"': (" 007 ", "a,b"),
        '"say \\"hi\\"","two\nlines"': ('say "hi"', "two\nlines"),
        '"",复检': (None, "复检"),
        "short": ("short", None),
        "1,2,beyond": ("1", "2"),
        "x,y": ("x", "y"),
        ",": (None, None),
    }
    path = "a/one [copy].csv"
    records = [(path, "\N{BYTE ORDER MARK}x,y", text) for text in fields_by_record]
    landing = make_archive(spark, [*records, ("a/two.csv", "z,x", "8,9")])
    if form != "archive":
        landing = landing.restore(
            str(tmp_path), part_bytes=30 if form == "parts" else 10_000
        )
        assert (tmp_path / path).is_dir() == (form == "parts")
    exports = [
        ExportFile(name, landing.header(name, ",")) for name in (path, "a/two.csv")
    ]
    expected = [(x, y, None, path) for x, y in fields_by_record.values()] + [
        ("9", None, "8", "a/two.csv")
    ]
    assert_rows(landing.read(exports, ","), "x y z _file_path", expected)


def test_report_sheets_are_sorted_across_part_files(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(0, 3000, 1, 4).selectExpr(
        "id", "IF(id % 3 = 0, 'A/B', NULL) AS part", "-id AS _order"
    )
    folder = ReportFolder(spark, str(tmp_path))
    assert folder.write("r", DAY, df, [F.col("_order")], "part").columns == [
        "id",
        "part",
        "sheet",
    ]
    sheet_dirs = sorted(Path(folder.locate("r", DAY)).glob("sheet=*"))
    assert [sheet_dir.name for sheet_dir in sheet_dirs] == ["sheet=A%2FB", "sheet=ALL"]
    for sheet_dir in sheet_dirs:
        files = sorted(sheet_dir.glob("*.parquet"))
        ids = [
            n for file in files for n in pq.ParquetFile(file).read()["id"].to_pylist()
        ]
        assert len(files) > 1
        assert ids == sorted(ids, reverse=True)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_report_overwrites_only_target_date(spark, tmp_path, file_format):
    folder = ReportFolder(spark, str(tmp_path), file_format)
    df = create_dataframe(
        spark, [("US", ' a "b",\nc '), ("EU", None)], "source string, text string"
    )
    yesterday_df = folder.write("r", date(2026, 8, 13), df, [], "source")
    folder.write("r", DAY, df, [], "source")
    today_df = folder.write("r", DAY, df.filter("source = 'US'"), [], "source")
    assert_same_rows(today_df.collect(), [("US", ' a "b",\nc ', "US")])
    assert yesterday_df.count() == 2


def test_lookups_are_broadcast_only_within_file_size_threshold(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table(spark, "lookups", BASIC_LOOKUPS).write.parquet(str(tmp_path / "the lookups"))

    def get_join_plan():
        units_df = Lookups(spark.read.parquet(str(tmp_path / "the lookups"))).table(
            "unit", "code"
        )
        return get_physical_plan(
            spark.range(3).selectExpr("string(id) AS code").join(units_df, "code")
        )

    assert "BroadcastHashJoin" in get_join_plan()
    monkeypatch.setattr(lookups_module, "MAX_BROADCAST_BYTES", 10)
    assert "Broadcast" not in get_join_plan()


def test_warehouse_reads_from_catalog(spark):
    table(spark, "budget_lines", [{"budget_year": 2026}]).createOrReplaceGlobalTempView(
        "budget_lines"
    )
    tables = CatalogTables(spark, "global_temp")
    assert Warehouse(tables, tables, REPORTING_TIME).monthly_budget.count() == 12


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("name", ["_x.csv", ".x.csv"])
def test_reads_exports_with_hidden_file_names(spark, tmp_path, name):
    landing = write_landing_folder(
        spark, tmp_path, {f"erp/US/T/2026/08/14/08/{name}": "A\n1\n2\n"}
    )
    assert_rows(erp.read_table(landing, "T"), "a", [("1",), ("2",)])


def test_non_multiline_csv_is_split_across_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    write_landing_folder(
        spark,
        tmp_path,
        {
            "erp/US/T/2026/08/14/08/a.csv": "A\n"
            + "".join(f"{n}\n" for n in range(2000))
        },
    )
    df = erp.read_table(LandingFolder(spark, str(tmp_path), multiline=False), "T")
    assert df.select(F.spark_partition_id()).distinct().count() > 4
    assert_rows(df, "a", [(str(n),) for n in range(2000)])


def test_file_listing_excludes_stale_snapshots(spark):
    history = [
        (f"erp/US/T/2026/07/{day:02}/08/a.csv", "A", "old") for day in range(1, 30)
    ]
    latest = [
        ("erp/us/T/2026/08/01/08/a.csv", "A", "new"),
        ("erp/EU/T/2026/08/01/08/", None, None),
    ]
    archive = make_archive(
        spark, [*history, ("erp/EU/T/2026/07/01/08/a.csv", "A", "old"), *latest]
    )
    assert_rows(
        filter_latest_files(archive, "erp").files(),
        "file_path",
        [(path,) for path, _, _ in latest],
    )
    with_previous = filter_latest_files(archive, "erp", with_previous=True)
    assert with_previous.files().count() == 3
    assert (
        erp.find_previous_snapshot(
            with_previous, erp.find_snapshots(with_previous, "T")[1]
        ).path
        == history[-1][0]
    )


def test_large_lookups_with_unused_entries_do_not_change_results(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    list_names = "source unit sales_division sales_class segment_rule category_type stock_category center_fallback"
    unused_df = spark.range(2500).selectExpr(
        f"explode(split('{list_names}', ' ')) AS list_name",
        "'unused' || id AS code",
        "'unused' || id AS source_database",
    )
    inputs = InputTables(spark, data_dir)
    padded_inputs = OverlaidTables(
        {
            "lookups": inputs.read("lookups").unionByName(
                unused_df, allowMissingColumns=True
            )
        },
        inputs,
    )
    for name in ("sales_and_orders", "inventory_valuation", "ledger_accounts"):
        results = [
            Warehouse(tables, tables, REPORTING_TIME).table(name).collect()
            for tables in (padded_inputs, inputs)
        ]
        assert_same_rows(*results)
