"""Tests for reporting invalid values and malformed records by line number, using synthetic exports."""

import pytest

from tallymill import cli
from tallymill.sources.landing import LandingFolder, LoadRejectedError
from tallymill.staging.erp import DeclaredColumn
from tallymill.staging.rejects import find_rejects
from tests.building import assert_rows, write_landing_folder, table

HOUR_PARTITION = "2026/08/14/08"
DECLARED_COLUMNS = [
    DeclaredColumn("Amount@1", "amount", "decimal(4,2)"),
    DeclaredColumn("Remark", "remark", "text"),
    DeclaredColumn("Open", "is_open", "flag_yes_no"),
    DeclaredColumn("Due", "due", "date"),
]


def test_rejects_are_reported_at_record_start_line(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "50"})
    files = {
        f"erp/US/T/{HOUR_PARTITION}/a.csv": 'Amount@1|Remark|Open\n99.99|"two\nlines"|no\n\n99.995|"a\n\nb"|Y\n  ||\n1,5\n',
        f"erp/eu/t/{HOUR_PARTITION}/a.csv/1.csv": 'OPEN|Other|Due\nyes|?|2026-02-30 00:00:00.0000000|extra\n"ne\nver|closed\n',
        f"erp/CN/T/{HOUR_PARTITION}/a.csv": "",
        "erp/US/T/2025/01/01/00/stale.csv": "Open\nperhaps\n",
        f"erp/US/UNDECLARED/{HOUR_PARTITION}/a.csv": "Open|B\nperhaps\n",
    }
    write_landing_folder(spark, tmp_path / "landing", files)
    columns_df = table(
        spark,
        "erp_columns",
        [{"table_name": "T", **column._asdict()} for column in DECLARED_COLUMNS],
    )
    columns_df.write.parquet(str(tmp_path / "erp_columns.parquet"))
    rejects_df = find_rejects(
        LandingFolder(spark, str(tmp_path / "landing")),
        ["t", "T", "UNDECLARED"],
        {"T": DECLARED_COLUMNS},
    )
    expected = [
        ("T", "US", None, 5, "BAD_VALUE", "Amount@1", "99.995"),
        ("T", "US", None, 5, "BAD_VALUE", "Open", "Y"),
        ("T", "US", None, 9, "BAD_VALUE", "Amount@1", "1,5"),
        ("T", "US", None, 9, "SHORT_RECORD", None, None),
        ("T", "EU", "1.csv", 2, "BAD_VALUE", "Due", "2026-02-30 00:00:00.0000000"),
        ("T", "EU", "1.csv", 2, "LONG_RECORD", None, None),
        ("T", "EU", "1.csv", 3, "BAD_VALUE", "Open", "ne\nver\x01closed"),
        ("T", "EU", "1.csv", 3, "UNCLOSED_QUOTE", None, None),
        ("UNDECLARED", "US", None, 2, "SHORT_RECORD", None, None),
    ]
    compared_columns = (
        "table_name source_database part line_number flaw header_name value"
    )
    configure({"spark.sql.files.maxPartitionBytes": "128m"})
    assert_rows(rejects_df, compared_columns, expected)

    command = f"check-erp --landing {tmp_path}/landing --data {tmp_path} --target {tmp_path}/warehouse"
    assert_rows(
        cli.run(spark, cli.parse_arguments(command.split())), compared_columns, expected
    )
    assert [folder.name for folder in (tmp_path / "warehouse").iterdir()] == ["audits"]


def test_oversized_record_is_detected_without_being_materialized(spark, tmp_path):
    write_landing_folder(
        spark,
        tmp_path,
        {f"erp/US/T/{HOUR_PARTITION}/a.csv": 'A|B\n1|2\n3|"open\n' + "4|5\n" * 99},
    )
    landing = LandingFolder(spark, str(tmp_path), max_record_bytes=20)
    assert_rows(
        find_rejects(landing, ["T"], {}), "line_number flaw", [(3, "OVERSIZED_RECORD")]
    )
    with pytest.raises(LoadRejectedError):
        find_rejects(landing, ["ABSENT"], {})
