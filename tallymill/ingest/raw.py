"""Read raw tables by name, either from a store or directly from the landing zone."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.ingest import cube, erp, hr
from tallymill.sources.archive import LandingArchive, open_archive
from tallymill.sources.landing import LandingZone, LandingFolder
from tallymill.sources.scratch import new_scratch_dir


class LandedTables:
    """Read raw tables from the landing zone, returning the rows a load would write without persisting them."""

    def __init__(self, landing: LandingZone):
        self._landing = landing

    def read(self, name: str) -> DataFrame:
        if name in cube.FILE_PATTERNS:
            return cube.read_table(self._landing, name)
        if name == hr.TABLE:
            return hr.read_table(self._landing)
        return erp.read_table(self._landing, name)


class ArchivedTables:
    """`LandedTables` backed by the archive in `data_dir`, which only needs to exist once a table is read."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        folder_by_table = {
            **dict.fromkeys(cube.FILE_PATTERNS, cube.FOLDER),
            hr.TABLE: hr.FOLDER,
        }
        folder = folder_by_table.get(name, erp.folder_pattern(name))
        return LandedTables(
            filter_latest_files(open_archive(self._spark, self._data_dir), folder)
        ).read(name)


def filter_latest_files(
    archive: LandingArchive, *folders: str, with_previous: bool = False
) -> LandingArchive:
    """Filter an archive to `folders`, skipping stale ERP snapshots so that history adds almost no load time."""
    selected = archive.only(*folders)
    if any(folder.partition("/")[0] == erp.FOLDER for folder in folders):
        return selected.of_paths(
            erp.filter_latest_paths(selected.paths(), with_previous=with_previous)
        )
    return selected


def restore_latest_files(
    archive: LandingArchive, *folders: str, with_previous: bool = False
) -> LandingFolder:
    """Restore the files selected by `filter_latest_files` to a scratch directory."""
    latest_files = filter_latest_files(archive, *folders, with_previous=with_previous)
    return latest_files.restore(new_scratch_dir(archive.spark, "landing"))


def restore_archive(spark: SparkSession, data_dir: str, *folders: str) -> LandingFolder:
    """Restore the latest files from the `export_records` archive in `data_dir`."""
    return restore_latest_files(open_archive(spark, data_dir), *folders)
