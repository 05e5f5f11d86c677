"""Warehouse storage layer: table locations, materialization and access to stored tables."""

import logging
import threading
from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallymill.concurrency import map_concurrently
from tallymill.consolidation.fact_table import CubeFactTable
from tallymill.ingest import hr
from tallymill.operators.layout import repartition_by_value_range
from tallymill.plans.warehouse import TABLES, Table, Warehouse
from tallymill.policy import Policy
from tallymill.sources.catalog import CatalogStore
from tallymill.sources.files import Folder
from tallymill.sources.reports import ReportFolder
from tallymill.sources.scratch import new_scratch_dir
from tallymill.sources.store import TableStore
from tallymill.sources.tables import Tables

# Subject areas that contain PII. They share one folder so that access to them can be granted separately.
RESTRICTED_AREAS = ("workforce", "raw_workforce")

log = logging.getLogger(__name__)


class Target:
    """Output location for jobs, containing one table store per subject area and the reports."""

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        schemas: Mapping[str, str] | None = None,
    ):
        """`location` defaults to a new scratch folder. `schemas` maps areas to the catalog schemas to publish to."""
        self.spark = spark
        self.location = location or new_scratch_dir(spark, "warehouse")
        self._schemas = schemas or {}

    def area(self, name: str) -> TableStore:
        parent_dir = (
            f"{self.location}/restricted" if name in RESTRICTED_AREAS else self.location
        )
        if name in self._schemas:
            return CatalogStore(self.spark, f"{parent_dir}/{name}", self._schemas[name])
        return TableStore(self.spark, f"{parent_dir}/{name}")

    def schema(self, name: str) -> CatalogStore:
        """Return the store for a catalog schema, backed by its own folder."""
        return CatalogStore(self.spark, f"{self.location}/schemas/{name}", name)

    def named_stores(self, *, restricted: bool = False) -> list[CatalogStore]:
        """Return a catalog store for each area and schema that has tables, using its published name if it has one."""
        area_roots = (
            [self.location, f"{self.location}/restricted"]
            if restricted
            else [self.location]
        )
        schemas_by_dir = {
            **dict.fromkeys(area_roots, self._schemas),
            f"{self.location}/schemas": {},
        }
        return [
            CatalogStore(
                self.spark, f"{parent_dir}/{name}", schema_names.get(name, name)
            )
            for parent_dir, schema_names in schemas_by_dir.items()
            for name, is_folder in sorted(
                Folder(self.spark, parent_dir).children().items()
            )
            if is_folder and TableStore(self.spark, f"{parent_dir}/{name}").names()
        ]

    def cube_facts(self) -> CubeFactTable:
        """Return the fact table that periods are merged into. Its path lets `inputs` serve as an input folder."""
        return CubeFactTable(self.spark, f"{self.location}/inputs/cube_facts.parquet")

    def live_folder(self, name: str) -> str:
        return f"{self.location}/live/{name}"

    def reports(self, file_format: str = "parquet") -> ReportFolder:
        return ReportFolder(self.spark, f"{self.location}/reports", file_format)


class RawTables:
    """Table provider for the raw tables ingested into a target."""

    def __init__(self, target: Target):
        self.open = target.area("raw")
        self.restricted = target.area("raw_workforce")

    def read(self, name: str) -> DataFrame:
        return (self.restricted if name == hr.TABLE else self.open).read(name)


class WarehouseBuild(Warehouse):
    """A single build that overwrites each table on first access and reads it from storage afterwards.

    Reading a table triggers its build, so dependency order is implicit. If a table fails to build,
    its existing data is preserved and the error propagates to every downstream table.
    """

    def __init__(
        self,
        inputs: Tables,
        raw: Tables,
        now: datetime,
        policy: Policy | None = None,
        *,
        target: Target,
    ):
        super().__init__(inputs, raw, now, policy)
        self._target = target
        self._locks = {name: threading.Lock() for name in TABLES}
        self._failures: dict[str, Exception] = {}

    def build(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Materialize the given tables and their dependencies, building independent tables concurrently."""
        return map_concurrently(self._target.spark, names, self.table)

    def tables(self, *names: str) -> list[DataFrame]:
        return list(self.build(names).values())

    def provide(self, table: Table) -> DataFrame:
        with self._locks[table.name]:
            if table.name in self._failures:
                raise self._failures[table.name]
            if table.name not in self._provided:
                try:
                    df = table.compute(self)
                    if table.cluster_by:
                        df = repartition_by_value_range(df, table.cluster_by)
                    self._provided[table.name] = self._target.area(table.area).replace(
                        table.name, df
                    )
                except Exception as exc:
                    log.error("%s was not replaced", table.name)
                    self._failures[table.name] = exc
                    raise
            return self._provided[table.name]


class StoredMarts:
    """Reader for the tables that a previous build wrote to a target. Nothing is recomputed from inputs."""

    def __init__(self, target: Target, now: datetime, policy: Policy | None = None):
        self._target = target
        self.as_of = now.date()
        self.policy = policy or Policy()

    def table(self, name: str) -> DataFrame:
        return self._target.area(TABLES[name].area).read(name)
