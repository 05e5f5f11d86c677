"""Access to curated reference data: rates, units, mappings, exclusions and rules."""

from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnLike, as_column, derive
from tallymill.sources.files import Folder
from tallymill.sources.tables import SOURCE, site

MAX_BROADCAST_BYTES = 8 * 1024 * 1024


class Lookups:
    """Lookup lists from a `lookups` table with one row per list and key. Lookups use joins regardless of size.

    Lists maintained in the ERP (countries, packagings, terms and accounts) are keyed by `site`.
    """

    def __init__(self, entries: DataFrame):
        self._entries = entries
        self.site = site(entries)

    def entries(self, list_name: str, *columns: str) -> DataFrame:
        """Select the given SQL expressions from one lookup list."""
        return self._entries.filter(f"list_name = '{list_name}'").selectExpr(*columns)

    def joinable(self, lookup_df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a DataFrame derived only from lookups, if the lookup files are small.

        If they are too large or their size is unknown, no hint is added and Spark may shuffle instead.
        """
        return F.broadcast(lookup_df) if self._is_small else lookup_df

    def table(self, list_name: str, *columns: str) -> DataFrame:
        """Return one lookup list for joining to a large table, with a broadcast hint if eligible."""
        return self.joinable(self.entries(list_name, *columns))

    def with_label(
        self, rows: DataFrame, list_name: str, code: ColumnLike, name: str
    ) -> DataFrame:
        """Look up the label for `code` and add it as column `name`."""
        return self._with_value(rows, list_name, code, "label", name)

    def with_factors(
        self, rows: DataFrame, default: float | None = None, **units: str
    ) -> DataFrame:
        """Add a conversion factor (units per kilogram) for each of `units`, matched case-insensitively."""
        for name, unit in units.items():
            rows = self._with_value(
                rows, "unit", f"upper({unit})", "double(factor)", name
            )
        return (
            rows
            if default is None
            else derive(
                rows, **{name: F.ifnull(name, F.lit(default)) for name in units}
            )
        )

    def with_source(self, rows: DataFrame) -> DataFrame:
        """Add the `division` and accounting currency (`local_currency`) of each row's source."""
        sources = self.table(
            "source", SOURCE, "label AS division", "category AS local_currency"
        )
        return rows.join(sources, SOURCE, "left")

    def listed(self, rows: DataFrame, list_name: str, code: ColumnLike) -> DataFrame:
        """Keep the rows whose `code` appears in the lookup list."""
        return rows.join(
            self.table(list_name, "code AS _code"),
            as_column(code) == F.col("_code"),
            "left_semi",
        )

    def _with_value(
        self, rows: DataFrame, list_name: str, code: ColumnLike, value: str, name: str
    ) -> DataFrame:
        lookup_df = self.table(list_name, "code AS _code", f"{value} AS {name}")
        return rows.join(lookup_df, as_column(code) == F.col("_code"), "left").drop(
            "_code"
        )

    @cached_property
    def _is_small(self) -> bool:
        files = [unquote(uri) for uri in self._entries.inputFiles()]
        sizes = (Folder(self._entries.sparkSession, file).size() for file in files)
        return bool(files) and sum(sizes) <= MAX_BROADCAST_BYTES
