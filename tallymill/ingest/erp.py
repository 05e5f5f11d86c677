"""Ingestion of ERP snapshots, landed as `erp/<source>/<TABLE>/<yyyy>/<MM>/<dd>/<HH>/<name>.csv`.

Each file is a full snapshot of one table from one source, so exactly one file per source is loaded.
Sources run different ERP releases with different schemas, so columns are matched by name.
"""

import logging
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.concurrency import map_concurrently
from tallymill.functions.columns import derive, map_lookup
from tallymill.operators.measures import conditional_sums
from tallymill.sources.landing import (
    FILE_PATH,
    ExportFile,
    LandingZone,
    LandingFolder,
    LoadRejectedError,
)
from tallymill.sources.literals import create_dataframe
from tallymill.sources.records import count_fields
from tallymill.sources.store import TableStore
from tallymill.sources.tables import SOURCE

FOLDER = "erp"
SEPARATOR = "\x01"
LINEAGE_COLUMNS = ("source_file_path", "ingestion_ts")
LOADED = "LOADED"
NO_FILE = "NO_FILE"
NO_FOLDER = "NO_FOLDER"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Snapshot:
    """Status and file metadata of one source's snapshot of a table."""

    source: str
    status: str
    path: str | None = None
    header: tuple[str, ...] | None = None


def column_name(header_name: str) -> str:
    """Normalize a header to a column name, e.g. `Breaks-Price@1` to `breaks_price_1`."""
    return re.sub(r"\W", "_", header_name.lower())


def folder_pattern(table: str) -> str:
    """Return a glob pattern matching the table's folder in every source."""
    return f"{FOLDER}/*/{table}"


def filter_latest_paths(paths: DataFrame, *, with_previous: bool = False) -> DataFrame:
    """Filter `file_path` rows to the latest hour folder per source and table, keeping all non-ERP paths.

    `with_previous` also keeps the CSV file immediately preceding that folder.
    """
    parsed_paths = derive(
        paths, part="split(file_path, '/')", is_csv="file_path ILIKE '%.csv'"
    )
    partition_keys = "get(part, 0), upper(get(part, 1)), upper(get(part, 2))"
    hour_key = "slice(part, 4, greatest(least(size(part) - 4, 4), 0))"
    is_latest = (
        f"rank() OVER (PARTITION BY {partition_keys} ORDER BY {hour_key} DESC) = 1"
    )
    flagged_paths = derive(parsed_paths, kept=f"part[0] != '{FOLDER}' OR {is_latest}")
    if with_previous:
        is_previous = f"is_csv AND lead(kept) OVER (PARTITION BY {partition_keys}, is_csv ORDER BY file_path)"
        flagged_paths = derive(flagged_paths, kept=f"kept OR {is_previous}")
    return flagged_paths.filter("kept").select("file_path")


def list_landed_tables(landing: LandingZone) -> list[str]:
    """List the tables that have a folder in at least one source."""
    return sorted({table for _, table, _ in _list_table_folders(landing)})


def find_snapshots(
    landing: LandingZone, table: str, expected: Iterable[str] = ()
) -> list[Snapshot]:
    """Find each source's latest snapshot of `table`, with a status entry for `expected` sources without one.

    A source is skipped if its latest hour folder has no CSV file. Falling back to an older folder
    would load stale data as current.
    """
    folders_by_source: dict[str, list[str]] = {source: [] for source in expected}
    for source, landed_table, folder in _list_table_folders(landing):
        if landed_table == table.upper():
            folders_by_source.setdefault(source, []).append(folder)
    return [
        _find_latest_snapshot(landing, source, folders_by_source[source])
        for source in sorted(folders_by_source)
    ]


def find_previous_snapshot(landing: LandingZone, snapshot: Snapshot) -> Snapshot:
    """Find the CSV file immediately preceding a loaded snapshot in path order, for the same source and table."""

    def iter_earlier_paths(folder: str) -> Iterator[str]:
        for name, is_folder in sorted(
            landing.children(folder).items(), key=_path_sort_key, reverse=True
        ):
            path = f"{folder}/{name}"
            if path < snapshot.path and _is_csv(name):
                yield path
            elif path < snapshot.path and is_folder:
                yield from iter_earlier_paths(path)

    snapshot_key = (snapshot.source, snapshot.path.split("/")[2].upper())
    path = max(
        next(iter_earlier_paths(folder), "")
        for source, table, folder in _list_table_folders(landing)
        if (source, table) == snapshot_key
    )
    if not path:
        return Snapshot(snapshot.source, NO_FILE)
    return Snapshot(snapshot.source, LOADED, path, landing.header(path, SEPARATOR))


def read_snapshots(
    landing: LandingZone,
    table: str,
    snapshots: Sequence[Snapshot],
    min_sources: int = 1,
) -> DataFrame:
    """Read the snapshots into one raw table, rejecting the load if too few sources have a file."""
    loaded_snapshots = [snapshot for snapshot in snapshots if snapshot.status == LOADED]
    if len(loaded_snapshots) < max(min_sources, 1):
        raise LoadRejectedError(
            f"{table}: {len(loaded_snapshots)} sources have a file, {min_sources} are required"
        )
    exports = [
        ExportFile(snapshot.path, tuple(map(column_name, snapshot.header)))
        for snapshot in loaded_snapshots
    ]
    records = derive(
        landing.read(exports, SEPARATOR),
        source_database=map_lookup(
            FILE_PATH,
            {snapshot.path: snapshot.source for snapshot in loaded_snapshots},
            "string",
        ),
        source_file_path=FILE_PATH,
        ingestion_ts="current_timestamp()",
    )
    column_names = dict.fromkeys(name for export in exports for name in export.columns)
    return records.select(SOURCE, *column_names, *LINEAGE_COLUMNS)


def read_table(landing: LandingZone, table: str) -> DataFrame:
    """Read the raw table that `load_table` would write."""
    return read_snapshots(landing, table, find_snapshots(landing, table))


def load_table(
    table: str,
    landing: LandingZone,
    store: TableStore,
    *,
    expected: Iterable[str] = (),
    min_sources: int = 1,
) -> DataFrame:
    """Overwrite one raw table and return an audit row per source, with row counts from the stored table."""
    snapshots = find_snapshots(landing, table, expected)
    _log_snapshot_warnings(table, snapshots)
    stored_table = store.replace(
        table.lower(), read_snapshots(landing, table, snapshots, min_sources)
    )
    row_counts = stored_table.groupBy(SOURCE).count()
    snapshot_metadata = _snapshots_to_df(landing.spark, {table: snapshots})
    return snapshot_metadata.join(row_counts, SOURCE, "left").selectExpr(
        "table_name",
        SOURCE,
        "status",
        "file_path",
        "array_size(header) AS column_count",
        "coalesce(count, 0) AS row_count",
    )


def load_tables(
    tables: Sequence[str],
    landing: LandingZone,
    store: TableStore,
    *,
    expected: Sequence[str] = (),
    min_sources: int = 1,
) -> DataFrame:
    """Load every table and return the audit rows. A rejected load fails the job after all have been attempted."""
    if not tables:
        raise LoadRejectedError("There are no ERP tables to load")
    audits = map_concurrently(
        landing.spark,
        tables,
        lambda table: load_table(
            table, landing, store, expected=expected, min_sources=min_sources
        ),
    )
    return reduce(DataFrame.union, audits.values())


def detect_schema_drift(landing: LandingZone) -> DataFrame:
    """Report the columns that only some sources export, labeled EXTRA or MISSING for each source."""
    snapshots_by_table = {
        table: find_snapshots(landing, table) for table in list_landed_tables(landing)
    }
    headers = _snapshots_to_df(landing.spark, snapshots_by_table).filter(
        f"status = '{LOADED}'"
    )
    column_sources = (
        headers.selectExpr("table_name", SOURCE, "explode(header) AS column_name")
        .groupBy("table_name", "column_name")
        .agg(F.collect_set(SOURCE).alias("holders"))
    )
    table_sources = headers.groupBy("table_name").agg(
        F.collect_set(SOURCE).alias("sources")
    )
    drifted_columns = column_sources.join(table_sources, "table_name").filter(
        "size(holders) < size(sources)"
    )
    return drifted_columns.withColumn(SOURCE, F.explode("sources")).selectExpr(
        "table_name",
        SOURCE,
        "column_name",
        f"IF(array_contains(holders, {SOURCE}), 'EXTRA', 'MISSING') AS drift",
    )


def audit_records(landing: LandingFolder) -> DataFrame:
    """Count the total, multiline and malformed records in each snapshot that a load would read.

    The loaded table hides malformed records: short records are padded with nulls, extra fields are
    dropped, and an unclosed quote consumes all subsequent records.
    """
    snapshots_by_table = {
        table: find_snapshots(landing, table) for table in list_landed_tables(landing)
    }
    paths = [
        snapshot.path
        for snapshots in snapshots_by_table.values()
        for snapshot in snapshots
        if snapshot.status == LOADED
    ]
    if not paths:
        raise LoadRejectedError("There are no ERP snapshots to audit")
    grouped_records = landing.records(paths, SEPARATOR).groupBy(
        F.col("export").alias("file_path"),
        count_fields(F.col("record"), SEPARATOR).alias("n_fields"),
        "n_lines",
        "is_unclosed",
    )
    files = _snapshots_to_df(landing.spark, snapshots_by_table).filter(
        f"status = '{LOADED}'"
    )
    metric_filters = {
        "record_count": "true",
        "multiline_count": "n_lines > 1",
        "short_count": "n_fields < size(header)",
        "long_count": "n_fields > size(header)",
        "unclosed_count": "is_unclosed",
    }
    grouped_by_file = files.join(grouped_records.count(), "file_path", "left").groupBy(
        "table_name", SOURCE, "file_path"
    )
    return grouped_by_file.agg(*conditional_sums("count", metric_filters))


def _is_csv(name: str) -> bool:
    return name.lower().endswith(".csv")


def _path_sort_key(child: tuple[str, bool]) -> str:
    name, is_folder = child
    return f"{name}/" if is_folder and not _is_csv(name) else name


def _list_subfolders(landing: LandingZone, folder: str) -> list[str]:
    return [name for name, is_folder in landing.children(folder).items() if is_folder]


def _list_table_folders(landing: LandingZone) -> list[tuple[str, str, str]]:
    """List (source, table, folder) tuples. Folders are named manually, so source and table are uppercased."""
    return [
        (source.upper(), table.upper(), f"{FOLDER}/{source}/{table}")
        for source in _list_subfolders(landing, FOLDER)
        for table in _list_subfolders(landing, f"{FOLDER}/{source}")
    ]


def _find_latest_snapshot(
    landing: LandingZone, source: str, folders: list[str]
) -> Snapshot:
    """Find the latest snapshot by following the latest partition at each level, avoiding a full listing."""
    if not folders:
        return Snapshot(source, NO_FOLDER)
    for _ in ("year", "month", "day", "hour"):
        subfolders = [
            (name, folder)
            for folder in folders
            for name in _list_subfolders(landing, folder)
        ]
        latest_partition = max((name for name, _ in subfolders), default=None)
        folders = [
            f"{folder}/{name}"
            for name, folder in subfolders
            if name == latest_partition
        ]
    files = [
        (name, f"{folder}/{name}")
        for folder in folders
        for name in landing.children(folder)
        if _is_csv(name)
    ]
    if not files:
        return Snapshot(source, NO_FILE)
    _, path = max(files)
    return Snapshot(source, LOADED, path, landing.header(path, SEPARATOR))


def _snapshots_to_df(
    spark: SparkSession, snapshots_by_table: Mapping[str, Sequence[Snapshot]]
) -> DataFrame:
    return create_dataframe(
        spark,
        [
            (table, snapshot.source, snapshot.status, snapshot.path, snapshot.header)
            for table, snapshots in snapshots_by_table.items()
            for snapshot in snapshots
        ],
        f"table_name string, {SOURCE} string, status string, file_path string, header array<string>",
    )


def _log_snapshot_warnings(table: str, snapshots: Sequence[Snapshot]) -> None:
    all_columns = {name for snapshot in snapshots for name in snapshot.header or ()}
    for snapshot in snapshots:
        if snapshot.status != LOADED:
            log.warning(
                "%s: skipped source %s (%s)", table, snapshot.source, snapshot.status
            )
        elif missing_columns := all_columns.difference(snapshot.header):
            log.warning(
                "%s: source %s lacks columns %s",
                table,
                snapshot.source,
                sorted(missing_columns),
            )
