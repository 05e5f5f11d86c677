"""Tests for catalog tables: table replacement, bucketed joins and the published mart audit."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import ParseException, PySparkException

from tallymill import cli
from tallymill.plans import analysis, publishing
from tallymill.plans.storage import Target
from tallymill.sales import lines
from tallymill.sales.line_audit import join_lines_to_headers
from tallymill.sources.catalog import BucketSpec, CatalogStore, TableNameConflictError
from tallymill.sql_definitions import definition
from tests.building import assert_rows
from tests.comparison import assert_matches_sql, get_physical_plan


def run_cli(spark, command):
    return cli.run(spark, cli.parse_arguments(command.split()))


def test_replace_updates_table_rows_schema_and_bucketing(spark, tmp_path):
    store = CatalogStore(spark, str(tmp_path / "it's here"), "replaced")
    store.replace("t", spark.range(9), BucketSpec(["id"], 4))
    with pytest.raises((PySparkException, Py4JJavaError), match="broken"):
        store.replace(
            "t",
            spark.range(9).selectExpr("IF(id = 8, raise_error('broken'), id) AS id"),
            BucketSpec(["id"], 2),
        )
    assert_rows(spark.sql("SELECT * FROM replaced.t WHERE id = 7"), "id", [(7,)])

    store.replace(
        "t", spark.range(2).selectExpr("string(id) AS name"), BucketSpec(["name"], 3)
    )
    assert_rows(
        spark.sql("SELECT * FROM replaced.t WHERE name = '1'"), "name", [("1",)]
    )
    assert (
        store.replace("t", spark.range(0).toDF("other"), BucketSpec(["other"], 2))
        .distinct()
        .collect()
        == []
    )
    assert store.read("t").columns == spark.table("replaced.t").columns == ["other"]
    assert [
        table.name
        for table in spark.catalog.listTables("replaced")
        if not table.isTemporary
    ] == ["t"]


def test_published_headers_and_lines_join_without_shuffle(
    spark, data_root, tmp_path, configure
):
    data_dir = f"{data_root}/sf0.001"
    audit = run_cli(
        spark,
        f"publish-sales --data {data_dir} --target {tmp_path} --schemas own own marts --buckets 5",
    )
    assert_matches_sql(audit, definition("sales_catalog_audit"), data_dir)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(
        join_lines_to_headers(
            spark.table("own.trade_lines"), spark.table("own.doc_headers")
        )
    )
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_mart_reconciliation_mismatch_fails_job(
    spark, data_root, tmp_path, monkeypatch
):
    monkeypatch.setattr(lines, "invoiced_lines", lambda *_: spark.range(1))
    with pytest.raises(publishing.MartReconciliationError, match="has 1 rows"):
        run_cli(
            spark,
            f"publish-sales --data {data_root}/sf0.001 --target {tmp_path} --schemas odd odd odd",
        )


def test_build_reads_and_publishes_catalog_tables(spark, data_root, tmp_path):
    source_store = CatalogStore(spark, str(tmp_path / "replica"), "hr")
    for name in ("employments", "payroll_records"):
        source_store.replace(
            name, spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        )
    audit = run_cli(
        spark,
        f"build-payroll --data catalog:hr --target {tmp_path} --publish workforce=gold_hr",
    )
    assert (
        dict(audit.collect())["payroll_facts"]
        == spark.table("gold_hr.payroll_facts").count()
        > 0
    )


def test_replace_does_not_overwrite_managed_table_or_view(spark, tmp_path):
    spark.sql("CREATE SCHEMA shared LOCATION ?", [str(tmp_path / "theirs")])
    spark.range(5).write.saveAsTable("shared.kept")
    spark.sql("CREATE VIEW shared.seen AS SELECT * FROM shared.kept")
    store = CatalogStore(spark, str(tmp_path / "ours"), "shared")
    for name in ("kept", "seen"):
        with pytest.raises(TableNameConflictError, match=name):
            store.replace(name, spark.range(3))
        assert spark.table(f"shared.{name}").count() == 5
    assert store.names() == []


def test_register_tables_recovers_names_and_bucketing_from_files(
    spark, tmp_path, configure
):
    target = Target(spark, str(tmp_path / "it's here"))
    df = spark.range(90).selectExpr("id", "id % 30 AS doc", "'US' AS site")
    bucket_spec = BucketSpec(["doc", "site"], 3)
    target.schema("lasting").replace("lines", df, bucket_spec)
    target.schema("lasting").replace("headers", df.drop("id").distinct(), bucket_spec)
    target.schema("lasting").replace("none", df.limit(0), bucket_spec)
    target.area("derived").replace("a-copy", target.schema("lasting").read("lines"))
    spark.sql("DROP SCHEMA lasting CASCADE")

    for _ in range(2):
        tables = analysis.register_tables(target).select(
            "table_name", "column_count", "bucket_keys", "bucket_count"
        )
        assert sorted(map(tuple, tables.collect())) == [
            ("derived.a_copy", 3, None, None),
            ("lasting.headers", 2, ["doc", "site"], 3),
            ("lasting.lines", 3, ["doc", "site"], 3),
            ("lasting.none", 3, None, None),
        ]
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined = spark.sql(
        "SELECT id FROM lasting.lines JOIN lasting.headers USING (doc, site)"
    )
    assert "SortMergeJoin" in get_physical_plan(
        joined
    ) and "Exchange" not in get_physical_plan(joined)
    assert_rows(joined, "id", [(n,) for n in range(90)])
    assert (
        spark.sql(
            "SELECT * FROM derived.a_copy JOIN lasting.headers USING (doc, site)"
        ).count()
        == 90
    )


def test_sql_command_is_read_only_and_preserves_row_order(spark, tmp_path):
    target = Target(spark, str(tmp_path / "one"))
    target.area("asked").replace("numbers", spark.range(0, 20, 1, 4))
    target.area("workforce").replace("people", spark.range(2))

    def run_sql(statement, *options):
        return cli.run(
            spark,
            cli.parse_arguments(
                ["sql", statement, "--target", target.location, *options]
            ),
        )

    for statement in (
        "INSERT OVERWRITE asked.numbers VALUES (1)",
        "DROP TABLE asked.numbers",
    ):
        with pytest.raises(ParseException):
            run_sql(statement)
    assert [
        row.id
        for row in run_sql("SELECT id FROM asked.numbers ORDER BY id DESC; ").collect()
    ] == [*range(19, -1, -1)]
    assert_rows(
        run_cli(spark, f"tables --target {target.location}"),
        "table_name",
        [("asked.numbers",)],
    )
    assert (
        run_sql(
            "SELECT * FROM staff.people -- all",
            "--restricted",
            "--publish",
            "workforce=staff",
        ).count()
        == 2
    )

    other_target = Target(spark, str(tmp_path / "other"))
    with pytest.raises(FileNotFoundError):
        analysis.register_tables(other_target)
    other_target.area("asked").replace("numbers", spark.range(1))
    with pytest.raises(TableNameConflictError, match="names the files at"):
        analysis.register_tables(other_target)
    assert spark.table("asked.numbers").count() == 20
