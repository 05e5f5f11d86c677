"""Tests for job failure handling, idempotent reruns and the CLI."""

from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallymill import cli
from tallymill.ingest.lists import load_lists
from tallymill.plans import jobs
from tallymill.plans.reports import REPORT_GROUPS, get_required_tables
from tallymill.plans.storage import Target, WarehouseBuild
from tallymill.plans.warehouse import REPORTING_TIME
from tallymill.policy import Policy
from tallymill.sources.archive import open_archive
from tallymill.sources.landing import LoadRejectedError
from tallymill.sources.tables import InputTables, OverlaidTables
from tallymill.sql_definitions import definition
from tests.building import assert_rows, write_landing_folder
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql


@pytest.fixture(scope="module")
def data(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def landing(spark, data, tmp_path_factory):
    folder = tmp_path_factory.mktemp("landing")
    open_archive(spark, data).restore(str(folder))
    return folder


def list_parquet_files(folder):
    return sorted(Path(folder).rglob("*.parquet"))


def test_failed_mart_keeps_existing_data_and_blocks_only_downstream_marts(
    spark, data, tmp_path
):
    inputs = InputTables(spark, data)
    target = Target(spark, str(tmp_path))
    mart_names = ["income_statement", "monthly_budget"]
    WarehouseBuild(inputs, inputs, REPORTING_TIME, target=target).build(mart_names)
    table_paths = [
        "finance/cube_facts_usd",
        "finance/income_detail",
        "finance/income_statement",
        "sales/monthly_budget",
    ]
    files_before = {path: list_parquet_files(tmp_path / path) for path in table_paths}

    failing_df = inputs.read("cube_facts").withColumn(
        "amount", F.expr("double(raise_error('unreadable'))")
    )
    failing_inputs = OverlaidTables({"cube_facts": failing_df}, inputs)
    with pytest.raises((PySparkException, Py4JJavaError), match="unreadable"):
        WarehouseBuild(failing_inputs, inputs, REPORTING_TIME, target=target).build(
            mart_names
        )
    assert all(files_before.values())
    assert [
        path
        for path in table_paths
        if list_parquet_files(tmp_path / path) != files_before[path]
    ] == ["sales/monthly_budget"]


def test_nothing_is_built_after_failed_load(spark, data, tmp_path):
    target = Target(spark, str(tmp_path / "warehouse"))
    empty_landing = write_landing_folder(
        spark, tmp_path / "landing", {"erp/US/ARCASH/2026/08/14/08/": ""}
    )
    with pytest.raises(LoadRejectedError):
        jobs.refresh(
            "morning",
            InputTables(spark, data),
            empty_landing,
            target,
            REPORTING_TIME,
            Policy(),
        )
    with pytest.raises(LoadRejectedError):
        jobs.build_staging(empty_landing, target, Policy())
    assert list_parquet_files(tmp_path) == []


def test_empty_report_group_writes_nothing(spark, tmp_path):
    assert jobs.rerun_reports(
        [], Target(spark, str(tmp_path)), REPORTING_TIME, Policy()
    ).isEmpty()
    assert list(tmp_path.iterdir()) == []


def test_rerunning_reports_from_stored_marts_is_idempotent(spark, data, tmp_path):
    target = Target(spark, str(tmp_path))
    WarehouseBuild.open(spark, data, target=target).build(
        get_required_tables(REPORT_GROUPS["on_request"])
    )
    arguments = cli.parse_arguments(
        f"report on_request --target {tmp_path} --now 2026-08-14 --format csv".split()
    )
    first_run_rows = cli.run(spark, arguments).collect()
    assert {row.report for row in first_run_rows} >= {
        "open_orders_report",
        "open_volume_by_month",
        "discounts_by_month",
    }
    assert_same_rows(cli.run(spark, arguments).collect(), first_run_rows)
    assert {path.name for path in tmp_path.glob("reports/*/*")} == {
        "report_date=2026-08-14"
    }


@pytest.mark.parametrize(
    "command",
    [
        "load-erp",
        "load-cube",
        "load-hr",
        "load-lists",
        "stage-erp --tables ARCASH --data {}",
        "merge-cube",
    ],
)
def test_load_commands_report_written_row_counts(
    spark, data, landing, tmp_path, command
):
    command = command.format(data)
    audit_df = cli.run(
        spark,
        cli.parse_arguments(
            f"{command} --landing {landing} --target {tmp_path}".split()
        ),
    )
    assert audit_df.agg(F.sum("row_count")).first()[0] > 0


def test_follow_command_ingests_inbox_files(spark, data, tmp_path):
    InputTables(spark, data).read("journal_lines").repartition(2).write.parquet(
        f"{tmp_path}/inbox"
    )
    command = f"follow ledger_activity --inbox {tmp_path}/inbox --data {data} --target {tmp_path} --files-per-batch 1"
    (audit_row,) = cli.run(spark, cli.parse_arguments(command.split())).collect()
    assert audit_row.row_count == len(
        run_sql(definition("stream_ledger_activity"), data)[1]
    )


def test_query_command_propagates_reporting_time(spark, data, tmp_path):
    for year in (2026, 2040):
        cli.main(
            f"query budget_orphans --data {data} --now {year}-08-14 --output {tmp_path}/{year}".split()
        )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/2026"), definition("budget_orphans"), data
    )
    assert spark.read.parquet(f"{tmp_path}/2040").isEmpty()


def test_stored_audit_is_not_truncated_to_preview_rows(spark, data, tmp_path):
    header = "|".join(f"Spare-{n}" for n in range(cli.PREVIEW_ROWS))
    write_landing_folder(
        spark, tmp_path, {"erp/US/COUNTRY/2026/08/14/08/a.csv": f"{header}\nx"}
    )
    cli.main(
        f"stage-erp --landing {tmp_path} --data {data} --target {tmp_path} --single-line".split()
    )
    audit_df = Target(spark, str(tmp_path)).area("audits").read("stage-erp")
    assert dict(audit_df.groupBy("is_declared").count().collect()) == {
        True: 6,
        False: cli.PREVIEW_ROWS,
    }


def test_payroll_uses_policy_file_pay_plans_and_writes_to_restricted_area(
    spark, data, tmp_path
):
    policy_path = tmp_path / "policy.toml"
    policy_path.write_text(
        'sources = ["US"]\npay_plans = [{code = "PENSION", fact_type = "DEDUCTION", rate = 0.1}]'
    )
    assert Policy.from_file(str(policy_path)).sources == ("US",)
    cli.main(
        f"build-payroll --data {data} --target {tmp_path} --policy {policy_path} --now 2026-08-14".split()
    )
    assert {path.name for path in tmp_path.glob("restricted/workforce/*")} == {
        "payroll_facts",
        "accrued_pay",
    }
    assert (
        not Target(spark, str(tmp_path))
        .area("workforce")
        .read("accrued_pay")
        .filter("code = 'PENSION'")
        .isEmpty()
    )


def test_updated_exchange_rate_file_changes_revenue_in_next_build(
    spark, data, tmp_path
):
    inputs = InputTables(spark, data)
    target = Target(spark, str(tmp_path / "warehouse"))
    revenues = []
    for rate in (1, 2):
        csv_rows = "".join(f"\n{period},{rate}" for period in range(202601, 202609))
        load_lists(
            write_landing_folder(
                spark, tmp_path, {"lists/exch_rate_eur.csv": f"PERIOD,RATE{csv_rows}"}
            ),
            target.area("lists"),
        )
        jobs.build_marts(
            inputs, inputs, target, REPORTING_TIME, Policy(), names=["invoiced_lines"]
        )
        eur_lines_df = (
            target.area("sales")
            .read("invoiced_lines")
            .filter("source_database = 'EU' AND currency = 'EUR'")
        )
        assert eur_lines_df.filter(
            "year_period < 202601 AND revenue IS NOT NULL"
        ).isEmpty()
        revenues.append(eur_lines_df.agg(F.sum("revenue")).first()[0])
    assert revenues[0] == pytest.approx(2 * revenues[1])


def test_refresh_lists_updates_marts_unless_any_file_is_malformed(
    spark, data, tmp_path
):
    inputs = InputTables(spark, data)
    accounts = [
        row.code
        for row in inputs.read("lookups")
        .filter("list_name = 'process_account'")
        .collect()
    ]
    sales_query = f"SELECT doc_num, category FROM ({definition('sales_and_orders')}) WHERE kind = 'SALES'"
    ((invoice, category),) = run_sql(
        f"{sales_query} AND source_database = 'US' AND category NOT NULL LIMIT 1", data
    )[1]
    files = {
        "fiscal_calendar": "PERIOD,PERIOD_BEGIN_DATE,PERIOD_END_DATE\n203001,2000-01-01,9999-12-31",
        "undelivered_invoices": f"DATABASE,INVOICE_NUM\nUS,{invoice}\nUS,{invoice}",
        "product_category": f"PRODUCT_CATEGORIES,CATEGORY_TYPE\n{category.upper()},Edited",
        "production_process_accounts": "\nP,EDITED,T,".join(
            ["process,category,type,account_num", *accounts]
        ),
    }
    write_landing_folder(
        spark, tmp_path, {f"lists/{name}.csv": text for name, text in files.items()}
    )
    command = f"refresh-lists --landing {tmp_path} --data {data} --target {tmp_path} --now 2026-08-14".split()
    audit_df = cli.run(spark, cli.parse_arguments(command))
    assert_rows(
        audit_df.filter("source_database = 'US' AND value IS NOT NULL"),
        "mart value",
        [
            ("open_order_lines", "203001"),
            ("constant_currency", "true"),
            ("constant_currency", "false"),
            ("sales_and_orders", "Edited"),
            ("production_opex", "EDITED"),
        ],
    )
    undelivered_rows = run_sql(
        f"{sales_query} AND source_database = 'US' AND doc_num = {invoice}", data
    )[1]
    assert_rows(
        audit_df.filter("value = 'false'"), "row_count", [(len(undelivered_rows),)]
    )

    files_before = list_parquet_files(tmp_path / "sales")
    write_landing_folder(
        spark,
        tmp_path,
        {
            "lists/fiscal_calendar.csv": files["fiscal_calendar"].replace(
                "12-31", "13-31"
            )
        },
    )
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="Malformed period_end_date"
    ):
        cli.run(spark, cli.parse_arguments(command))
    assert list_parquet_files(tmp_path / "sales") == files_before


def test_sales_fact_files_have_non_overlapping_period_ranges(
    spark, data, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    WarehouseBuild.open(spark, data, target=Target(spark, str(tmp_path))).build(
        ["constant_currency"]
    )
    for name in ("sales_and_orders", "constant_currency"):
        files = list_parquet_files(tmp_path / "sales" / name)
        periods_by_file = [
            pq.ParquetFile(file).read()["year_period"].to_pylist() for file in files
        ]
        assert len(files) > 4
        assert all(
            max(earlier) < min(later) for earlier, later in pairwise(periods_by_file)
        )
