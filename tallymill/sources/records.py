"""Parallel reader for CSV files whose quoted fields may contain line breaks.

Spark can split a text file at any line, but a task cannot tell whether its first line starts a
record or continues a quoted field. It can, however, compute each line's quote state transition: a
line either *forces* a fixed end state, leaves the state unchanged, or *flips* it. Transitions
compose, so a prefix scan within each split and another across a file's splits resolve the state of
every line. These scans shuffle only the transitions, not the text.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallymill.functions.columns import derive, parse_expressions
from tallymill.operators.joins import left_join_null_safe, broadcast_if_small
from tallymill.operators.profile import union_all
from tallymill.sources.files import Folder, as_pattern
from tallymill.sources.literals import create_dataframe
from tallymill.sources.scratch import checkpoint, stored

MAX_RECORD_BYTES = 128 << 20

_SPLIT_KEYS = ["file", "split"]
_RECORD_COLUMNS = ["export", "record", "n_lines", "is_unclosed"]


@dataclass(frozen=True)
class TextFile:
    """A file or directory of part files, and the line ending of its header: LF, CRLF or CR."""

    location: str
    line_end: str


def read_records(
    spark: SparkSession,
    files: Mapping[str, TextFile],
    separator: str,
    max_record_bytes: int = MAX_RECORD_BYTES,
    *,
    numbered: bool = False,
) -> DataFrame:
    """Read each file's records, excluding the header, as `export`, `record`, `n_lines` and `is_unclosed`.

    Record boundaries match Spark's multiline reader. Lines end with the header's line ending or LF,
    and line endings inside quotes are normalised to LF. Blank lines are skipped, and a backslash
    escapes a quote. An opening quote only counts at the start of a field, and an unclosed one extends
    to the end of the file's last line. Two kinds of malformed input make Spark's reader merge records
    that stay separate here: a backslash directly after a closing quote, and a bare LF after unquoted
    text in a CR or CRLF file.

    Records over `max_record_bytes` are not assembled and have a null `record`, so an unmatched quote
    cannot pull the rest of a large file into one task. A part file that uses CR where LF is expected
    fails the job, since the whole file could be mistaken for its header.

    `numbered` adds each record's starting `line_number` (the header is line 1) and, if the export is a
    directory, its `part` file name. Files with the same line ending are read in a single scan.
    """
    by_line_end = defaultdict(list)
    for file in files.values():
        by_line_end[file.line_end].append(file.location)
    raw_df = union_all(
        _lines(spark, locations, line_end, separator)
        for line_end, locations in by_line_end.items()
    )
    # `split` and `row` order a file's lines, but are not deterministic across reads.
    indexed_df = raw_df.withColumn("row", F.monotonically_increasing_id()).join(
        _map_files_to_exports(spark, files), "file", "left"
    )
    lines = stored(
        derive(
            indexed_df,
            export="ifnull(export, raise_error('An export changed while it was read'))",
        )
    )
    transitions = _with_prefix_transition(lines.drop("line", "part"), _split_window())
    split_states = broadcast_if_small(_compute_split_start_states(transitions))
    fragments = checkpoint(_pieces(transitions, split_states))
    sizes = fragments.groupBy("first_row").agg(
        F.expr(f"sum(n_bytes + 1) - 1 > {max_record_bytes} AS is_oversized")
    )
    flagged_fragments = left_join_null_safe(
        fragments.drop("n_bytes"), sizes.filter("is_oversized"), ["first_row"]
    )
    records = _records(
        lines.join(broadcast_if_small(flagged_fragments), "row", "left"),
        max_record_bytes,
    )
    if not numbered:
        return records.select(*_RECORD_COLUMNS)
    return records.join(split_states, _SPLIT_KEYS).selectExpr(
        *_RECORD_COLUMNS, "part", "row - top_row + top_line AS line_number"
    )


def count_fields(record: Column, separator: str) -> Column:
    """Count the fields in a CSV record."""
    _, field, sep = _build_field_patterns(separator)
    return F.regexp_count(record, F.lit(rf"(?s)\G{field}{sep}")) + 1


def _build_field_patterns(separator: str) -> tuple[str, str, str]:
    """Return regexes for the rest of a field after its opening quote, a whole field, and the separator."""
    sep = re.escape(separator)
    remainder = rf'(?:[^"\\]++|\\.)*+"[^{sep}]*+'
    return remainder, rf'(?:"{remainder}|(?!")[^{sep}]*+)', sep


def _lines(
    spark: SparkSession, locations: Sequence[str], line_end: str, separator: str
) -> DataFrame:
    """Read the files as lines and compute each line's quote state transition."""
    remainder, field, sep = _build_field_patterns(separator)
    line = F.col("value")
    has_quote = F.col("value").contains('"')

    def ends_quoted(first_field: str) -> Column:
        return ~line.rlike(rf"(?s)\A{first_field}(?:{sep}{field})*+\z")

    # Without `lineSep`, Spark splits lines on CR, LF or CRLF.
    text_df = spark.read.text(
        list(map(as_pattern, locations)), lineSep=None if line_end == "\r" else "\n"
    )
    has_trailing_cr = line.endswith("\r") & F.lit(line_end == "\r\n")
    lines = text_df.select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.when(has_trailing_cr, F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("line"),
        (has_quote & ends_quoted(field)).alias("from_outside"),
        (~has_quote | ends_quoted(remainder)).alias("from_inside"),
    )
    return lines.selectExpr(
        *_SPLIT_KEYS,
        "line",
        "octet_length(line) AS n_bytes",
        r"contains(line, '\r') AS has_other_end",
        "IF(from_outside = from_inside, from_inside, NULL) AS forces",
        "from_outside AND NOT from_inside AS flips",
    )


def _map_files_to_exports(
    spark: SparkSession, files: Mapping[str, TextFile]
) -> DataFrame:
    """Map each `file` path hash to its `export` and `part` file name."""
    listing = [
        (uri, name, part)
        for name, file in files.items()
        for part, uri in Folder(spark, file.location).scanned_files().items()
    ]
    return derive(
        create_dataframe(spark, listing, "file string, export string, part string"),
        file="xxhash64(file)",
    )


def _compute_split_start_states(lines: DataFrame) -> DataFrame:
    """Compute the parser state at the start of each split.

    `enters_quoted` is true if the split starts inside quotes, `open_row` is the first row of the
    record it then continues, and `top_line` is the split's first line number.
    """
    # The start state is not known yet, so track each split's last record start for both cases.
    splits = lines.groupBy(*_SPLIT_KEYS).agg(
        *parse_expressions(
            f"max_by({_next_quote_state_sql(_before('boolean(NULL)'))}, row) AS forces",
            "count_if(flips) % 2 = 1 AS flips",
            f"max(IF({_before('false')}, NULL, row)) AS from_outside",
            f"max(IF({_before('true')}, NULL, row)) AS from_inside",
            "min(row) AS top_row",
            "count(*) AS n_lines",
        )
    )
    file_window = Window.partitionBy("file").orderBy("split")
    split_states = derive(
        _with_prefix_transition(splits, file_window), enters_quoted=_before("false")
    )
    last_record_start = F.last(
        F.expr("IF(enters_quoted, from_inside, from_outside)"), ignorenulls=True
    )
    return split_states.select(
        *_SPLIT_KEYS,
        "enters_quoted",
        "top_row",
        (
            F.zeroifnull(F.sum("n_lines").over(_preceding_rows_window(file_window))) + 1
        ).alias("top_line"),
        last_record_start.over(_preceding_rows_window(file_window)).alias("open_row"),
        F.first("top_row").over(file_window).alias("header_row"),
    )


def _pieces(lines: DataFrame, split_states: DataFrame) -> DataFrame:
    """Return header lines and multiline record fragments, each with the `first_row` of its header or record."""
    line_states = derive(
        lines.join(split_states, _SPLIT_KEYS), starts_quoted=_before("enters_quoted")
    )
    annotated_lines = derive(
        line_states,
        ends_quoted=_next_quote_state_sql("starts_quoted"),
        first_row=F.coalesce(
            F.max(F.expr("IF(starts_quoted, NULL, row)")).over(_split_window()),
            "open_row",
        ),
    )
    error_expr = (
        "raise_error(export || ' has parts that end their lines in different ways')"
    )
    in_header = f"IF(row = header_row AND has_other_end, {error_expr}, first_row = header_row) AS in_header"
    return annotated_lines.filter(
        "starts_quoted OR ends_quoted OR row = header_row"
    ).selectExpr("row", "first_row", "n_bytes", "ends_quoted", in_header)


def _records(annotated_lines: DataFrame, max_record_bytes: int) -> DataFrame:
    """Assemble records from lines, concatenating fragments. Each keeps the `split` and `row` of its first line."""
    file_keys = ["export", "part", "file"]
    single_line_records = annotated_lines.filter(
        "first_row IS NULL AND n_bytes > 0"
    ).selectExpr(
        *file_keys,
        "split",
        "row",
        f"IF(n_bytes > {max_record_bytes}, NULL, line) AS record",
        "1L AS n_lines",
        "false AS is_unclosed",
    )
    sorted_lines_expr = "sort_array(collect_list(IF(is_oversized, NULL, struct(split, row, line)))).line"
    multiline_records = (
        annotated_lines.filter("NOT in_header")
        .groupBy("first_row", *file_keys)
        .agg(
            *parse_expressions(
                "min(split) AS split",
                rf"IF(any(is_oversized), NULL, array_join({sorted_lines_expr}, '\n')) AS record",
                "count(*) AS n_lines",
                "every(ends_quoted) AS is_unclosed",
            )
        )
    )
    return single_line_records.unionByName(
        multiline_records.withColumnRenamed("first_row", "row")
    )


def _split_window() -> WindowSpec:
    return Window.partitionBy(*_SPLIT_KEYS).orderBy("row")


def _with_prefix_transition(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the composed transition of all preceding rows as `base` and `flipped`.

    A row's start state is `base`, or the initial state if `base` is null, inverted if `flipped`.
    """
    preceding = _preceding_rows_window(window)
    df = transitions.withColumn("flipped", F.count_if("flips").over(preceding) % 2 == 1)
    return df.withColumn(
        "base",
        F.last(F.expr("forces != (flipped != flips)"), ignorenulls=True).over(
            preceding
        ),
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _before(initial_state: str) -> str:
    """Return SQL for whether a line or split starts inside quotes, given the prefix scan's initial state."""
    return f"(coalesce(base, {initial_state}) != flipped)"


def _next_quote_state_sql(start_state: str) -> str:
    """Return SQL for whether a line or split ends inside quotes, given its start state."""
    return f"coalesce(forces, {start_state} != flips)"
