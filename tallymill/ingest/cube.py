"""Ingestion of financial cube exports: one facts file per period, member hierarchies and FX rates."""

import logging
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.concurrency import map_concurrently
from tallymill.sources.landing import (
    FILE_PATH,
    ExportFile,
    LandingZone,
    LoadRejectedError,
)
from tallymill.sources.store import TableStore

FOLDER = "cube"
FACTS = "cube_facts"
HIERARCHY = "cube_hierarchy"
RATES = "cube_fxrates"
FILE_PATTERNS = {
    FACTS: r"facts_.*\.csv",
    HIERARCHY: r"hierarchy\.csv",
    RATES: r"fxrates\.csv",
}

log = logging.getLogger(__name__)


def column_name(header_name: str) -> str:
    """Convert a header to snake case, e.g. `CostCenterID` to `cost_center_id`."""
    return re.sub(r"(?<=[a-z])(?=[A-Z])", "_", header_name).lower()


def read_table(landing: LandingZone, table: str) -> DataFrame:
    """Read one raw cube table from all of its files.

    Each facts file holds a single period, so all of them are read. They come from one system, so
    a column mismatch is rejected as a corrupt export rather than treated as schema drift.
    """
    file_names = sorted(
        name
        for name in landing.children(FOLDER)
        if re.fullmatch(FILE_PATTERNS[table], name)
    )
    if not file_names:
        raise LoadRejectedError(
            f"{table}: no file matches {FOLDER}/{FILE_PATTERNS[table]}"
        )
    paths = [f"{FOLDER}/{name}" for name in file_names]
    exports = [
        ExportFile(path, tuple(map(column_name, landing.header(path, ","))))
        for path in paths
    ]
    for export in exports[1:]:
        if mismatched_columns := set(export.columns) ^ set(exports[0].columns):
            raise LoadRejectedError(
                f"{export.path} and {paths[0]} differ in {sorted(mismatched_columns)}"
            )
    records = landing.read(exports, ",").withColumnRenamed(FILE_PATH, "source_file")
    return records.withColumn("ingested_at", F.current_timestamp())


def load_tables(landing: LandingZone, store: TableStore) -> list[str]:
    """Validate all files, then overwrite the three raw tables and return the loaded periods."""
    tables = {table: read_table(landing, table) for table in FILE_PATTERNS}
    stored_tables = map_concurrently(
        landing.spark, tables, lambda table: store.replace(table, tables[table])
    )
    period_rows = (
        stored_tables[FACTS].select("time_period").dropna().distinct().collect()
    )
    periods = sorted(row.time_period for row in period_rows)
    log.info("%s holds periods %s", FACTS, periods)
    return periods
