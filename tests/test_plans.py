"""Scalability checks on physical plans, run with automatic broadcast joins disabled."""

import re

import pytest

from tallymill.functions.columns import derive, is_in
from tallymill.operators.joins import broadcast_if_small
from tallymill.operators.layout import repartition_by_value_range
from tallymill.plans.warehouse import REPORTING_TIME, TABLES, Warehouse
from tallymill.sources.archive import open_archive
from tallymill.sources.tables import InputTables, OverlaidTables
from tallymill.staging.conform import (
    ERP_LISTS,
    TABLE_MAPPINGS,
    LOOKUP_MAPPINGS,
    build_erp_inputs,
)
from tests.comparison import get_physical_plan

EXPENSIVE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)


@pytest.fixture
def warehouse(spark, data_root, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    return Warehouse.open(spark, f"{data_root}/sf0.001")


def get_operator_subtrees(plan, operator):
    """Yield the text of the subtree below each occurrence of `operator` in the plan."""
    lines = plan.splitlines()
    depths = [len(re.match(r"[ :+-]*", line).group()) for line in lines]
    for start, line in enumerate(lines):
        if operator in line:
            end = next(
                (n for n in range(start + 1, len(lines)) if depths[n] <= depths[start]),
                len(lines),
            )
            yield "\n".join(lines[start + 1 : end])


def get_scanned_tables(plan):
    return set(re.findall(r"/(\w+)\.parquet", plan))


def get_table_scan(plan, table):
    (scan,) = (line for line in plan.splitlines() if f"/{table}.parquet" in line)
    return scan


def test_plans_avoid_expensive_operators_and_broadcast_only_lookups(warehouse):
    for name in TABLES:
        plan = get_physical_plan(warehouse.table(name))
        assert not [
            operator for operator in EXPENSIVE_OPERATORS if operator in plan
        ], name
        for broadcast_side in get_operator_subtrees(plan, "BroadcastExchange"):
            assert get_scanned_tables(broadcast_side) <= {"lookups"}, name


@pytest.mark.parametrize(
    "name",
    ["stage_cash_receipts", "product_master", "monthly_budget", "cube_facts_usd"],
)
def test_row_level_transformations_do_not_shuffle(warehouse, name):
    assert "Exchange hashpartitioning" not in get_physical_plan(warehouse.table(name))


def test_ledger_pushes_down_period_filter_and_shuffles_journal_lines_once(warehouse):
    plan = get_physical_plan(warehouse.general_ledger)
    assert "GreaterThanOrEqual(year_period,202508)" in get_table_scan(
        plan, "journal_lines"
    )
    shuffles = [
        subtree
        for subtree in get_operator_subtrees(plan, "Exchange hashpartitioning")
        if "journal_lines" in get_scanned_tables(subtree)
    ]
    assert len(shuffles) == 1


def test_scorecard_broadcasts_product_names_to_avoid_shuffle(warehouse):
    plan = get_physical_plan(warehouse.customer_product_scorecard)
    assert re.findall(r"(\w+Join) \[coalesce\(unified_code#", plan) == [
        "BroadcastHashJoin"
    ]


def test_ledger_count_by_period_does_not_scan_parties(warehouse):
    assert "parties" not in get_scanned_tables(
        get_physical_plan(warehouse.general_ledger.groupBy("posting_period").count())
    )


@pytest.mark.parametrize(
    ("name", "list_name"),
    [
        ("absorption_by_journal", "absorption_account"),
        ("production_opex", "process_account"),
    ],
)
def test_production_tables_filter_accounts_before_any_shuffle(
    warehouse, name, list_name
):
    plan = get_physical_plan(warehouse.table(name))
    assert "remark" not in get_table_scan(plan, "journal_lines")
    for subtree in get_operator_subtrees(plan, "Exchange hashpartitioning"):
        assert list_name in subtree or "journal_lines" not in get_scanned_tables(
            subtree
        )


def test_scan_count_is_independent_of_source_system_count(spark, data_root):
    inputs = InputTables(spark, f"{data_root}/sf0.001")
    tables = {name: inputs.read(name) for name in TABLE_MAPPINGS}
    tables[ERP_LISTS] = inputs.read("lookups").where(
        is_in("list_name", LOOKUP_MAPPINGS)
    )
    baseline_count = Warehouse(inputs, inputs, REPORTING_TIME).invoiced_lines.count()
    scan_counts = set()
    for n_systems in (2, 200):
        system_id_expr = f"explode(CAST(sequence(1, {n_systems}) AS array<string>))"
        replicated_tables = {
            name: derive(df, system_id=system_id_expr) for name, df in tables.items()
        }
        lines_df = Warehouse(
            build_erp_inputs(replicated_tables, inputs), inputs, REPORTING_TIME
        ).invoiced_lines
        assert [
            count for _, count in lines_df.groupBy("system_id").count().collect()
        ] == [baseline_count] * n_systems
        scan_counts.add(get_physical_plan(lines_df).count("Scan"))
    assert len(scan_counts) == 1


def test_order_audit_pushes_down_date_filter_to_header_scan(warehouse):
    scan = get_table_scan(get_physical_plan(warehouse.order_audit), "doc_headers")
    assert "GreaterThanOrEqual(created_date,2026-08-07)" in scan


def test_new_orders_push_down_filters_to_header_and_line_scans(warehouse):
    scan = get_table_scan(get_physical_plan(warehouse.new_orders), "doc_headers")
    assert "GreaterThanOrEqual(created_date_time,2026081315)" in scan
    batch_df = warehouse.input("doc_headers").where(
        "doc_num BETWEEN 5 AND 7 OR doc_num BETWEEN 70 AND 90"
    )
    assert "LessThanOrEqual(doc_num,90)" in get_table_scan(
        get_physical_plan(warehouse.new_order_lines(batch_df)), "trade_lines"
    )


def test_archive_listing_pushes_down_path_filter_and_prunes_text_columns(
    spark, data_root, warehouse
):
    scan = get_table_scan(
        get_physical_plan(
            open_archive(spark, f"{data_root}/sf0.001").only("erp/*/ARCASH").paths()
        ),
        "export_records",
    )
    assert "StringStartsWith(file_path,erp/)" in scan and "_text" not in scan
    assert "StringStartsWith(file_path,hr/)" in get_table_scan(
        get_physical_plan(warehouse.international_employees), "export_records"
    )


def test_range_repartition_splits_skewed_period_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(6000).selectExpr(
        "id", "IF(id < 3000, 7, nullif(id % 40, 0)) AS period", "id / 3 AS amount"
    )
    partitions = (
        repartition_by_value_range(df, "period", rows_per_piece=100)
        .rdd.glom()
        .collect()
    )
    assert sorted(row for partition in partitions for row in partition) == df.collect()
    assert max(map(len, partitions)) < 1500
    periods = [row.period or 0 for partition in partitions for row in partition]
    assert periods == sorted(periods)


def test_range_repartition_shuffles_once_without_materializing_input(
    spark, tmp_path, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    spark.range(500).selectExpr("id", "id % 20 AS period").write.parquet(
        f"{tmp_path}/facts.parquet"
    )
    plan = get_physical_plan(
        repartition_by_value_range(
            spark.read.parquet(f"{tmp_path}/facts.parquet"), "period"
        )
    )
    assert get_scanned_tables(plan) == {"facts"}
    assert (
        len(re.findall(r"\bExchange ", plan)) == 1 and "rangepartitioning" not in plan
    )


@pytest.mark.parametrize("n_rows", [0, 1, 300])
def test_range_repartition_preserves_duplicates_and_null_periods(spark, n_rows):
    df = spark.range(n_rows).selectExpr(
        "int(NULL) AS period", "id % 2 AS kind", "map(1, 2) AS notes"
    )
    assert sorted(
        repartition_by_value_range(df, "period", rows_per_piece=100).collect()
    ) == sorted(df.collect())


def test_dimension_over_byte_limit_is_not_broadcast(spark, warehouse):
    dim_df = spark.range(10).selectExpr("id", "repeat('x', 1000) AS name")
    plans = [
        get_physical_plan(
            spark.range(99).join(broadcast_if_small(dim_df, max_bytes=n), "id")
        )
        for n in (20_000, 5_000)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


@pytest.mark.parametrize(
    ("name", "table", "key"),
    [
        ("invoiced_lines", "doc_headers", "party_key"),
        ("invoiced_lines", "trade_lines", "product_key"),
        ("general_ledger", "journal_lines", "journal_number"),
        ("inventory_valuation", "stock_records", "supplier_code"),
    ],
)
def test_aqe_splits_skewed_join_key_across_tasks(
    spark, data_root, configure, name, table, key
):
    # Scale Spark's size thresholds down to match the sample data.
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    inputs = InputTables(spark, f"{data_root}/sf0.1")
    df = inputs.read(table).where("source_database = 'US'")
    most_frequent_key = (
        df.groupBy(key)
        .count()
        .dropna()
        .orderBy("count", key, ascending=False)
        .first()[key]
    )
    skewed_df = derive(
        df, **{key: f"IF(pmod(hash(*), 3) = 0, {most_frequent_key!r}, {key})"}
    ).repartition(8)
    result_df = Warehouse(
        OverlaidTables({table: skewed_df}, inputs), inputs, REPORTING_TIME
    ).table(name)
    assert result_df.collect()
    assert re.search(
        rf"SortMergeJoin\(skew=true\) \[(coalesce\()?{key}#",
        get_physical_plan(result_df),
    )
