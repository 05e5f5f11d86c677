"""Archive of landing files, stored as a table with one row per CSV record.

A file is reconstructed from the header with the lowest `record_id`, followed by its non-null records.
A null record is a placeholder for a file, or for a directory if the path ends in a slash.
"""

import math
import re
import uuid
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import parse_expressions, case_when, is_in
from tallymill.sources.files import Folder
from tallymill.sources.landing import (
    FILE_PATH,
    ExportFile,
    LandingZone,
    LandingFolder,
    LoadRejectedError,
    parse_fields,
)
from tallymill.sources.literals import create_dataframe
from tallymill.sources.tables import InputTables

MIN_PART_BYTES = 1024 * 1024
MAX_PART_BYTES = 128 * 1024 * 1024
_CONCURRENT_MOVES = 16


class LandingArchive(LandingZone):
    """A landing zone backed by the archive table, so even a single large file is read in parallel."""

    def __init__(self, records: DataFrame):
        self.spark = records.sparkSession
        self._records = records

    def only(self, *folders: str) -> "LandingArchive":
        """Return the archive filtered to the given directories.

        The top-level directory filter is pushed down to the scan. Below that level, matching is
        case-insensitive and `*` matches any name.
        """
        patterns = "|".join(
            re.escape(folder).replace(r"\*", "[^/]+") for folder in folders
        )
        path = F.col("file_path")
        prefix_filter = reduce(
            or_, (path.startswith(f"{folder.partition('/')[0]}/") for folder in folders)
        )
        return LandingArchive(
            self._records.filter(prefix_filter & path.rlike(f"(?i)^({patterns})/"))
        )

    def paths(self) -> DataFrame:
        """Return the distinct `file_path` values, scanning only that column."""
        return self._records.select("file_path").distinct()

    def of_paths(self, paths: DataFrame) -> "LandingArchive":
        """Return the archive filtered to `paths`, which must be small enough to collect to the driver."""
        return LandingArchive(
            self._records.filter(
                is_in("file_path", (row.file_path for row in paths.collect()))
            )
        )

    def files(self) -> DataFrame:
        """Return file metadata: each `file_path` with its `header` and `size`."""
        # Aggregating a string column requires a sort, so pre-aggregate to distinct headers first.
        header_stats = self._records.groupBy("file_path", "header_text").agg(
            *parse_expressions(
                "min(record_id) AS first_id",
                "sum(octet_length(record_text) + 1) AS size",
            )
        )
        return header_stats.groupBy("file_path").agg(
            *parse_expressions(
                "min_by(header_text, first_id) FILTER (WHERE header_text IS NOT NULL) AS header",
                "sum(size) AS size",
            )
        )

    def children(self, folder: str) -> dict[str, bool]:
        return self._tree.get(folder, {})

    def header_line(self, path: str) -> str:
        return self._headers[path] or ""

    def read(self, exports: Sequence[ExportFile], separator: str) -> DataFrame:
        paths_by_layout = defaultdict(list)
        for export in exports:
            paths_by_layout[export.columns].append(export.path)
        fields = parse_fields("record_text", max(map(len, paths_by_layout)), separator)
        layout_id = case_when(
            (is_in("file_path", paths), i)
            for i, paths in enumerate(paths_by_layout.values())
        )
        records = (
            self._records.filter(
                is_in("file_path", (export.path for export in exports))
            )
            .filter("record_text != ''")
            .select(
                F.col("file_path").alias(FILE_PATH), layout_id.alias("_layout"), fields
            )
        )
        column_names = dict.fromkeys(
            name for columns in paths_by_layout for name in columns
        )
        return records.select(
            *(_extract_field(name, list(paths_by_layout)) for name in column_names),
            FILE_PATH,
        )

    def restore(self, location: str, part_bytes: int | None = None) -> LandingFolder:
        """Restore the archived files to a new landing directory so a load can be replayed.

        A file larger than `part_bytes` becomes a directory of part files, so no task holds all of it.
        By default, parts are sized like Spark's input splits to spread the work across all cores.
        """
        folder = Folder(self.spark, location)
        if folder.children():
            raise FileExistsError(f"{location} is not empty")
        entries = self.files().collect()
        if unsafe_paths := [
            entry.file_path for entry in entries if ".." in entry.file_path.split("/")
        ]:
            raise LoadRejectedError(
                f"Archived paths lead out of the landing folder: {unsafe_paths}"
            )
        files = [entry for entry in entries if not entry.file_path.endswith("/")]
        if part_bytes is None:
            bytes_per_core = (
                sum(file.size or 0 for file in files)
                // self.spark.sparkContext.defaultParallelism
            )
            part_bytes = min(max(bytes_per_core, MIN_PART_BYTES), MAX_PART_BYTES)
        part_counts = [
            max(1, math.ceil((file.size or 0) / part_bytes)) for file in files
        ]
        staging_dir = f"_restored-{uuid.uuid4().hex}"
        self._write_parts(files, part_counts, folder.locate(staging_dir))
        _move_parts_into_place(folder, staging_dir, [file.file_path for file in files])
        for entry in entries:
            if entry.file_path.endswith("/"):
                folder.make_folder(entry.file_path)
        return LandingFolder(self.spark, location)

    def _write_parts(
        self, files: list[Row], part_counts: list[int], location: str
    ) -> None:
        """Write one text file per part under `part=<file>-<part>`, each starting with the header."""
        manifest = create_dataframe(
            self.spark,
            [
                (file.file_path, i, part_counts[i], file.header)
                for i, file in enumerate(files)
            ],
            "file_path string, file_id int, parts int, header string",
        )
        headers = manifest.filter("header IS NOT NULL").selectExpr(
            "file_id",
            "explode(sequence(0, parts - 1)) AS n",
            "NULL AS record_id",
            "header AS line",
        )
        records = self._records.filter("record_text IS NOT NULL").join(
            manifest, "file_path"
        )
        lines = headers.union(
            records.selectExpr(
                "file_id", "pmod(hash(record_id), parts)", "record_id", "record_text"
            )
        )
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism, sum(part_counts) - len(files)
        )
        (
            lines.selectExpr("concat_ws('-', file_id, n) AS part", "record_id", "line")
            .repartition(num_partitions, "part")
            .sortWithinPartitions("part", "record_id")
            .drop("record_id")
            .write.option("maxRecordsPerFile", 0)
            .partitionBy("part")
            .text(location)
        )

    @cached_property
    def _headers(self) -> dict[str, str | None]:
        return dict(self.files().select("file_path", "header").collect())

    @cached_property
    def _tree(self) -> dict[str, dict[str, bool]]:
        tree = defaultdict(dict)
        for path in self._headers:
            segments = path.split("/")
            for depth, name in enumerate(segments):
                if name:
                    tree["/".join(segments[:depth])][name] = depth < len(segments) - 1
        return dict(tree)


def open_archive(spark: SparkSession, data_dir: str, *tables: str) -> LandingArchive:
    """Open the union of the input `tables` in `data_dir` as an archive. Defaults to `export_records`."""
    return LandingArchive(
        reduce(
            DataFrame.union,
            map(InputTables(spark, data_dir).read, tables or ["export_records"]),
        )
    )


def _move_parts_into_place(folder: Folder, staging_dir: str, paths: list[str]) -> None:
    """Move the output of `_write_parts` from `staging_dir` to the original file paths."""
    part_dirs_by_path = defaultdict(list)
    for name, is_dir in folder.children(staging_dir).items():
        if is_dir:
            file_id = int(name.removeprefix("part=").partition("-")[0])
            part_dirs_by_path[paths[file_id]].append(f"{staging_dir}/{name}")

    def restore_file(path: str) -> None:
        part_dirs = part_dirs_by_path.get(path, [])
        if not part_dirs:
            folder.make_empty_file(path)
        for index, part_dir in enumerate(part_dirs):
            (text_file,) = folder.data_files(part_dir)
            folder.move(
                f"{part_dir}/{text_file}",
                path if len(part_dirs) == 1 else f"{path}/part-{index:05}.csv",
            )

    with ThreadPoolExecutor(_CONCURRENT_MOVES) as pool:
        list(pool.map(restore_file, paths))


def _extract_field(name: str, layouts: list[tuple[str, ...]]) -> Column:
    """Select column `name` by its position in each record's layout."""
    when_clauses = " ".join(
        f"WHEN {i} THEN _{columns.index(name)}"
        for i, columns in enumerate(layouts)
        if name in columns
    )
    return F.expr(f"CASE _layout {when_clauses} END").alias(name)
