"""Tests comparing split CSV reads with Spark's single-task reader. All files and their defects are synthetic."""

import random
import re

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallymill.ingest import erp
from tallymill.sources.landing import ExportFile, LandingFolder
from tallymill.sources.store import TableStore
from tests.building import assert_rows, write_landing_folder
from tests.comparison import assert_same_rows, get_physical_plan

FIELDS = [
    "",
    "plain",
    " padded ",
    "复检",
    '5" pipe',
    'a"b"c',
    "back\\slash",
    '""',
    '"a,b"',
    '"two\nlines"',
    '"\n"',
    '"\n\n,\n"',
    '"say \\"hi\\""',
    '"\\"\n\\""',
    '"ends with \\\\"',
    '"a\\\nb"',
    '",\n"',
    '"x\n1,2,3\ny"',
    "#no comment",
]


def read_split_and_whole(spark, folder, file_name="a.csv"):
    export = ExportFile(file_name, ("x", "y", "z"))
    return [
        LandingFolder(spark, str(folder), whole_file_bytes=size).read([export], ",")
        for size in (0, 1 << 30)
    ]


@pytest.mark.parametrize(
    ("line_end", "last_end"), [("\n", "\n"), ("\r\n", "\r\n"), ("\r", "\r"), ("\n", "")]
)
def test_split_read_matches_whole_file_read(
    spark, tmp_path, configure, line_end, last_end
):
    configure({"spark.sql.files.maxPartitionBytes": "400"})
    rng = random.Random(len(line_end) + len(last_end))
    records = [
        ",".join(rng.choices(FIELDS, k=rng.choice([1, 3, 3, 4]))) for _ in range(700)
    ]
    records.insert(300, 'long,"' + "over many splits\n" * 150 + '",field')
    text = (
        "\n".join(["\N{BYTE ORDER MARK}x,y,z", *records]).replace("\n", line_end)
        + last_end
    )
    write_landing_folder(spark, tmp_path, {"a.csv": text})
    split_df, whole_df = read_split_and_whole(spark, tmp_path)
    assert_same_rows(split_df.collect(), whole_df.collect())
    assert split_df.count() == sum(map(bool, records))
    assert [
        df.select(F.spark_partition_id()).distinct().count() > 20
        for df in (split_df, whole_df)
    ] == [True, False]
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(split_df))


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_split_read_matches_whole_file_read_on_fuzzed_input(
    spark, tmp_path, configure, line_end
):
    configure({"spark.sql.files.maxPartitionBytes": "1500"})
    tokens = ["a", " ", ",", ",", '"', '"', "\r", ",\n", line_end]
    fuzzed_text = "".join(random.Random(line_end).choices(tokens, k=20_000))
    # The last line closes any open quoted field without starting a new one.
    write_landing_folder(
        spark,
        tmp_path,
        {"a.csv": line_end.join(["x,y,z", f"a{fuzzed_text}", 'a"a', ""])},
    )
    split_rows, whole_rows = (
        df.collect() for df in read_split_and_whole(spark, tmp_path)
    )
    assert len(whole_rows) > 1000
    assert_same_rows(split_rows, whole_rows)


@pytest.mark.parametrize(
    "text", ["x,y,z\r\n1,a\n2,b\r\n", "x,y,z\r1,a\n2,b\r", 'x,y,z\n1,"a"\\\n2,b\n']
)
def test_split_read_separates_records_that_whole_file_read_would_merge(
    spark, tmp_path, text
):
    write_landing_folder(spark, tmp_path, {"a.csv": text})
    assert_rows(read_split_and_whole(spark, tmp_path)[0], "x", [("1",), ("2",)])


def test_rejects_part_files_with_inconsistent_line_endings(spark, tmp_path):
    write_landing_folder(
        spark,
        tmp_path,
        {"a.csv/1.csv": "x,y,z\n1,2,3\n", "a.csv/2.csv": "x,y,z\r4,5,6\r"},
    )
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="a.csv has parts that end their lines"
    ):
        read_split_and_whole(spark, tmp_path)


def test_record_with_unclosed_quote_is_bounded_by_max_record_bytes(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "400"})
    path = "erp/US/T/2026/08/14/08/a.csv"
    max_size_record = '"' + "x\n" * 9 + '"'
    write_landing_folder(
        spark,
        tmp_path / "landing",
        {path: f'A|B\n1|2\n{max_size_record}\n{"y" * 21}\n3|"open\n' + "4|5\n" * 999},
    )
    landing = LandingFolder(
        spark,
        str(tmp_path / "landing"),
        whole_file_bytes=0,
        max_record_bytes=len(max_size_record),
    )
    assert_rows(
        landing.records([path], erp.SEPARATOR),
        "record n_lines is_unclosed",
        [
            ("1\x012", 1, False),
            (max_size_record, 10, False),
            (None, 1, False),
            (None, 1000, True),
        ],
    )

    store = TableStore(spark, str(tmp_path / "raw"))
    store.replace("t", spark.range(3))
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="a.csv has a record of over 20 bytes"
    ):
        erp.load_table("T", landing, store)
    assert store.read("t").count() == 3


def test_each_part_file_has_its_own_header_and_quote_state(spark, tmp_path):
    write_landing_folder(
        spark,
        tmp_path,
        {
            "a.csv/1.csv": 'x,y,z\n1,"never\ncloses',
            "a.csv/2.csv": 'x,y,z\n2,"a\r\nb",3\n',
        },
    )
    for df in read_split_and_whole(spark, tmp_path):
        assert_rows(df, "x y z", [("1", "never\ncloses", None), ("2", "a\r\nb", "3")])


def test_reads_field_with_many_escaped_quotes(spark, tmp_path):
    write_landing_folder(
        spark,
        tmp_path,
        {"a.csv": 'x,y,z\n"' + '\\"' * 100_000 + '\n"' + "," * 5000 + "\n"},
    )
    assert_rows(
        read_split_and_whole(spark, tmp_path)[0], "x", [('"' * 100_000 + "\n",)]
    )


def test_audit_counts_multiline_and_malformed_records(spark, tmp_path):
    files = {
        "erp/US/T/2026/08/14/08/a.csv": 'A|B\n1|2\n"x|\ny"|2\n\n1\n1|2|3\n1|"open\n2|2\n',
        "erp/EU/T/2026/08/14/08/a.csv": "A|B\n",
        "erp/CN/T/2026/08/14/08/a.csv": "",
    }
    assert_rows(
        erp.audit_records(write_landing_folder(spark, tmp_path, files)),
        "source_database record_count multiline_count short_count long_count unclosed_count",
        [("US", 5, 2, 1, 1, 1), ("EU", 0, 0, 0, 0, 0), ("CN", 0, 0, 0, 0, 0)],
    )


def test_line_numbers_are_correct_across_splits_line_endings_and_file_names(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    rng, files, expected = random.Random(8), {}, []
    line_endings = {
        "a b%20[1].csv": "\n",
        "复检#.csv": "\r\n",
        "c.csv": "\r",
        "d.csv/one +.csv": "\n",
        "d.csv/two.csv": "\n",
    }
    for path, line_end in {**line_endings, "_hidden.csv": "\n"}.items():
        export, _, part = path.partition("/")
        lines = ["x,y,z"]
        for record in (
            ",".join(rng.choices(FIELDS, k=rng.choice([1, 3]))) for _ in range(120)
        ):
            expected += (
                [(export, part or None, len(lines) + 1, record)] if record else []
            )
            lines += record.split("\n")
        files[path] = line_end.join(lines)
    landing = write_landing_folder(spark, tmp_path / "in {here}", files)
    records_df = landing.records(list(landing.children("")), ",", numbered=True)
    assert_rows(records_df, "export part line_number record", expected)
