"""Tests of the pipeline from sample ERP exports to marts, against Python and SQL reference implementations."""

import csv
import re
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallymill.plans import queries
from tallymill.plans.storage import Target
from tallymill.production.queries import lot_genealogy, lot_origin_shares
from tallymill.sales.queries import order_book_changes
from tallymill.sql_definitions import definition
from tallymill.staging.conform import TABLE_MAPPINGS, LOOKUP_MAPPINGS
from tallymill.staging.queries import export_rejects
from tests.comparison import assert_same_rows, run_sql, solve_origin_shares

FLAG_DIALECTS = {
    "flag_true_false": {"TRUE": True, "FALSE": False},
    "flag_yes_no": {"YES": True, "NO": False},
    "flag_any": dict.fromkeys("YES Y TRUE T 1".split(), True)
    | dict.fromkeys("NO N FALSE F 0".split(), False),
}
AMOUNT_COLUMNS = {
    "invoiced_lines": "revenue",
    "open_order_lines": "revenue",
    "sales_and_orders": "revenue",
    "new_orders": "revenue",
    "general_ledger": "amount_usd",
    "open_receivables": "open_usd",
    "open_payables": "open_usd",
    "inventory_valuation": "lot_value_usd",
    "inventory_movement": "net_kg",
    "production_opex": "cy_ytd",
}


def reference_parse_value(text, data_type):
    trimmed = text.strip(" ")
    if size := re.fullmatch(r"decimal\((\d+),(\d+)\)", data_type):
        precision, scale = map(int, size.groups())
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", trimmed) or abs(
            Decimal(trimmed)
        ) >= 10 ** (precision - scale):
            return None
        return Decimal(trimmed).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
    if data_type in ("date", "time", "packed_time"):
        size, fmt = (
            (16, "%Y%m%d%H:%M:%S")
            if data_type == "packed_time"
            else (27, "%Y-%m-%d %H:%M:%S.%f")
        )
        try:
            timestamp = datetime.strptime(text[:26] if len(text) == size else "", fmt)
        except ValueError:
            return None
        return timestamp.date() if data_type == "date" else timestamp
    if data_type.startswith("flag_"):
        return (
            FLAG_DIALECTS[data_type].get(trimmed.upper())
            if data_type in FLAG_DIALECTS
            else trimmed.upper() == "TRUE"
        )
    return (text if data_type == "raw" else trimmed) or None


@pytest.fixture(scope="module")
def data(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def snapshots(data):
    """Return the expected staged records of each snapshot by table and source, oldest snapshot first."""
    schemas = defaultdict(list)
    rows_by_path = defaultdict(list)
    for column in pq.read_table(f"{data}/erp_columns.parquet").to_pylist():
        schemas[column["table_name"]].append(column)
    for record in pq.read_table(f"{data}/erp_records.parquet").to_pylist():
        path = record["file_path"]
        if path.startswith("erp/") and record["record_text"] is not None:
            lines = [
                record["header_text"].lstrip("\N{BYTE ORDER MARK}"),
                record["record_text"],
            ]
            fields = dict(zip(*csv.reader(lines, delimiter="\x01", escapechar="\\")))
            rows_by_path[path].append(
                {
                    column["column_name"]: reference_parse_value(
                        fields.get(column["header_name"], ""), column["data_type"]
                    )
                    for column in schemas[path.split("/")[2]]
                }
            )
    by_table = defaultdict(lambda: defaultdict(list))
    for path in sorted(rows_by_path):
        by_table[path.split("/")[2]][path.split("/")[1].upper()].append(
            rows_by_path[path]
        )
    return by_table


def get_latest_snapshot_rows(snapshots, table):
    return [
        row | {"source_database": source}
        for source, files in snapshots[table].items()
        for row in files[-1]
    ]


def test_staging_parses_every_table_with_its_declared_schema(
    spark, data, snapshots, tmp_path
):
    profile = queries.stage_all_erp_tables(spark, data, str(tmp_path)).collect()
    assert len({row.table_name for row in profile}) == 34
    declared_columns = pq.read_table(
        f"{data}/erp_columns.parquet", columns=["table_name", "column_name"]
    ).to_pylist()
    assert sorted(row[:2] for row in profile) == sorted(
        tuple(column.values()) for column in declared_columns
    )
    reject_counts = Counter(
        row.table_name
        for row in export_rejects(spark, data).filter("flaw = 'BAD_VALUE'").collect()
    )
    assert reject_counts.total() > 0
    for table in snapshots:
        assert reject_counts[table] == sum(
            row.rejected_count for row in profile if row.table_name == table
        )
    for layer, has_column in (("raw", True), ("staging", False)):
        assert (
            "local_review_date" in pq.read_table(tmp_path / layer / "lot").column_names
        ) == has_column
    for table in snapshots:
        expected = get_latest_snapshot_rows(snapshots, table)
        actual = pq.read_table(
            tmp_path / "staging" / table.lower(), columns=list(expected[0])
        ).to_pylist()
        assert_same_rows(
            [tuple(row.values()) for row in actual],
            [tuple(row.values()) for row in expected],
        )


def test_conformed_rows_are_profiled_or_quarantined(spark, data, snapshots, tmp_path):
    profile = queries.conform_erp_exports(spark, data, str(tmp_path))
    groups = defaultdict(list)
    for row in get_latest_snapshot_rows(snapshots, "APINVHDR"):
        groups[
            row["source_database"],
            row["system_id"] if row["voucher_number"] is not None else None,
        ].append(row)
    column_metrics = {
        "doc_date": ("invoice_date", lambda day: (day - date(1970, 1, 1)).days),
        "ref_type": ("voucher_type", len),
        "open_amount": ("open_amount", float),
        "closed": ("closed", int),
    }
    expected = []
    for (key, rows), (column, (source_column, to_number)) in product(
        groups.items(), column_metrics.items()
    ):
        values = [
            to_number(row[source_column])
            for row in rows
            if row[source_column] is not None
        ]
        expected += (
            [(*key, column, len(rows), len(rows) - len(values), float(sum(values)))]
            if key[1]
            else []
        )
    vouchers = profile.filter(
        f"kind = 'VOUCHER' AND column_name IN {tuple(column_metrics)}"
    ).drop("table_name", "kind")
    assert_same_rows(vouchers.collect(), expected)
    store = Target(spark, str(tmp_path)).area("conformed")
    for name in ("doc_headers", "trade_lines", "journal_lines", "parties", "products"):
        row_count = sum(
            len(get_latest_snapshot_rows(snapshots, feed.table))
            for feed in TABLE_MAPPINGS[name].values()
        )
        assert (
            store.read(name).count()
            + store.read("set_aside").filter(f"table_name = '{name}'").count()
            == row_count
        )


def test_marts_are_built_independently_per_system(spark, data, tmp_path):
    audit = queries.refresh_from_exports(
        spark, data, target=str(tmp_path / "warehouse")
    ).collect()

    def read_conformed(name, system):
        rows = pq.read_table(
            tmp_path / "warehouse/conformed" / name,
            filters=[("system_id", "=", system)],
        )
        return rows.drop(["system_id", "table_state"])

    expected = []
    systems = {row.system_id for row in audit}
    shared = pq.read_table(
        tmp_path / "warehouse/conformed/lookups",
        filters=[("list_name", "not in", [*LOOKUP_MAPPINGS])],
    )
    for system in systems:
        system_dir = tmp_path / system
        system_dir.mkdir()
        lookups = pa.concat_tables(
            [shared.drop("table_state"), read_conformed("erp_lists", system)],
            promote_options="default",
        )
        for name, rows in {
            "lookups": lookups,
            **{name: read_conformed(name, system) for name in TABLE_MAPPINGS},
        }.items():
            pq.write_table(rows, system_dir / f"{name}.parquet")
        marts = {
            mart: (definition(mart), amount) for mart, amount in AMOUNT_COLUMNS.items()
        }
        ytd_sql = f"FROM ({definition('production_volume_cost_values')}) WHERE span = 'cy_ytd'"
        marts["production_volume_cost"] = (ytd_sql, "IF(measure = 'KG', value, 0)")
        for mart, (sql, amount) in marts.items():
            totals_sql = f"SELECT '{mart}', source_database, '{system}', count(*), coalesce(sum({amount}), 0)"
            expected += run_sql(
                f"{totals_sql} FROM ({sql}) GROUP BY 2", str(system_dir)
            )[1]
    assert len(systems) > 1
    assert_same_rows(audit, expected)


def test_lot_genealogy_matches_breadth_first_search(spark, data, snapshots):
    def get_receipt_lots(table):
        columns = ("source_database", "system_id", "receipt_num", "lot_code")
        return {
            key
            for row in get_latest_snapshot_rows(snapshots, table)
            if None not in (key := tuple(map(row.get, columns)))
        }

    receipt_inputs, lot_inputs, expected = defaultdict(set), defaultdict(set), []
    for *receipt, lot in get_receipt_lots("BATCH_REC_TRL_WHS_LOT_LOC"):
        receipt_inputs[*receipt].add(lot)
    for source, system, receipt, lot in get_receipt_lots("BATCH_REC_OUTPUT"):
        lot_inputs[source, system, lot] |= receipt_inputs[source, system, receipt]
    for *site, lot in lot_inputs:
        visited, frontier, distance = {lot}, {lot}, 0
        while (
            frontier := {
                parent
                for node in frontier
                for parent in lot_inputs.get((*site, node), ())
            }
            - visited
        ):
            visited, distance = visited | frontier, distance + 1
            expected += [
                (*site, lot, ancestor, distance, (*site, ancestor) not in lot_inputs)
                for ancestor in frontier
            ]
    assert max(row[4] for row in expected) > 4
    assert_same_rows(lot_genealogy(spark, data).collect(), expected)


def test_lot_origin_shares_match_linear_system_solution(spark, data, snapshots):
    def get_edges(table):
        columns = (
            "source_database",
            "system_id",
            "receipt_num",
            "lot_code",
            "quantity",
        )
        rows = [
            values
            for row in get_latest_snapshot_rows(snapshots, table)
            if None not in (values := tuple(map(row.get, columns)))
        ]
        return [
            ((*site, number, "receipt"), (*site, lot), float(kg))
            for *site, number, lot, kg in rows
            if kg > 0
        ]

    inputs = get_edges("BATCH_REC_TRL_WHS_LOT_LOC")
    outputs = get_edges("BATCH_REC_OUTPUT")
    receipts_with_inputs = {receipt for receipt, _, _ in inputs}
    edges = [
        *inputs,
        *(
            (lot, receipt if receipt in receipts_with_inputs else None, kg)
            for receipt, lot, kg in outputs
        ),
    ]
    shares = solve_origin_shares(edges)
    expected = [
        (*node, origin[-1], share)
        for (node, origin), share in shares.items()
        if len(node) == 3
    ]
    assert_same_rows(lot_origin_shares(spark, data).collect(), expected)


def test_order_changes_match_diff_of_last_two_snapshots(spark, data, snapshots):
    expected = []
    for source, files in snapshots["ORDER_TRL"].items():
        lines_by_key = defaultdict(lambda: ([], []))
        for side, rows in enumerate([[], *files][-2:]):
            for row in rows:
                lines_by_key[row["system_id"], row["order_num"], row["seq_num"]][
                    side
                ].append(row)
        for key, (old, new) in lines_by_key.items():
            if Counter(map(str, old)) != Counter(map(str, new)):
                quantities = [
                    [qty for row in rows if (qty := row["quantity_open"]) is not None]
                    for rows in (old, new)
                ]
                change = "CHANGED" if old and new else "ADDED" if new else "REMOVED"
                expected.append(
                    (
                        source,
                        *key,
                        change,
                        len(old),
                        len(new),
                        *(sum(q) if q else None for q in quantities),
                    )
                )
    assert {row[4] for row in expected} == {"ADDED", "REMOVED", "CHANGED"}
    assert_same_rows(order_book_changes(spark, data).collect(), expected)


def test_descriptive_column_totals_reconcile_with_marts(spark, data):
    totals = (
        queries.mart_descriptions(spark, data)
        .groupBy("mart", "column_name")
        .sum("row_count", "abs_total")
    )
    rows = totals.collect()
    assert len(rows) == 8
    for mart, _, *metrics in rows:
        sql = f"SELECT count(*), sum(abs({AMOUNT_COLUMNS[mart]})) FROM ({definition(mart)})"
        assert_same_rows([metrics], run_sql(sql, data)[1])
