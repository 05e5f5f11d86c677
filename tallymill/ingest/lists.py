"""Ingestion of manually maintained lookup files, one table per file."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.concurrency import map_concurrently
from tallymill.functions.parsing import (
    LOOKUP_DATE_FORMAT,
    Parser,
    parse_date,
    make_strict_parser,
)
from tallymill.operators.currency import AVERAGE_RATE, SPOT_RATE
from tallymill.operators.selection import latest_per_key
from tallymill.sources.landing import (
    FILE_PATH,
    ExportFile,
    LandingZone,
    LoadRejectedError,
)
from tallymill.sources.store import TableStore
from tallymill.sources.tables import SOURCE
from tallymill.staging.spec import BIGINT, INT, RATE, PASSTHROUGH, TableSpec

FOLDER = "lists"

# Numeric and date columns, applied to any lookup file that has them. Types are declared because
# schema inference would strip leading zeros from codes.
TYPED_COLUMNS = {
    "period": INT,
    "month_number": INT,
    "invoice_num": BIGINT,
    "rate": RATE,
    "conversion": RATE,
    **dict.fromkeys(
        ["period_begin_date", "period_end_date"],
        partial(parse_date, layout=LOOKUP_DATE_FORMAT),
    ),
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LookupFileSpec:
    """Spec for a file that replaces a list in `lookups`, or only the rows whose code is `series`.

    `keys` and `values` map lookup columns to file columns. `spelling` normalizes the case of a
    code to match the lookup key that marts use.
    """

    list_name: str
    keys: Mapping[str, str]
    values: Mapping[str, str] = field(default_factory=dict)
    spelling: Callable[[str], Column] | None = None
    series: str | None = None

    def replace_in(self, lookups: DataFrame, records: DataFrame) -> DataFrame:
        """Replace this list or series with `records`, dropping null keys and deduplicating by highest value."""
        entries = records.select(
            *(
                F.col(header).alias(name)
                for name, header in {**self.keys, **self.values}.items()
            )
        )
        if self.spelling:
            entries = entries.withColumn("code", self.spelling("code"))
        entries = latest_per_key(
            entries.dropna(subset=[*self.keys]),
            [*self.keys],
            [*self.values, *self.keys],
        )
        scope = {"list_name": F.lit(self.list_name)} | (
            {"code": F.lit(self.series)} if self.series else {}
        )
        unchanged_entries = lookups.filter(F.array(*scope) != F.array(*scope.values()))
        return unchanged_entries.unionByName(
            entries.withColumns(scope), allowMissingColumns=True
        )


# Lookup files used by marts, keyed by file name without the extension.
LOOKUP_FILES = {
    "weight_conversion": LookupFileSpec(
        "unit", {"code": "weight"}, {"factor": "conversion"}, F.upper
    ),
    "fiscal_calendar": LookupFileSpec(
        "calendar",
        {"year_period": "period"},
        {"begin_date": "period_begin_date", "end_date": "period_end_date"},
    ),
    "undelivered_invoices": LookupFileSpec(
        "undelivered", {SOURCE: "database", "doc_num": "invoice_num"}
    ),
    "product_category": LookupFileSpec(
        "category_type",
        {"code": "product_categories"},
        {"label": "category_type"},
        F.lower,
    ),
    "production_process_accounts": LookupFileSpec(
        "process_account",
        {"code": "account_num"},
        {"label": "process", "category": "category", "detail": "type"},
    ),
    "product_map": LookupFileSpec(
        "product_map",
        {SOURCE: "database", "code": "product_code"},
        {"label": "unified_code", "category": "category"},
    ),
}
# Rate file names consist of one of these prefixes followed by the currency code.
RATE_FILES = {"exch_rate": AVERAGE_RATE, "exch_spot_rate": SPOT_RATE}


def list_file(name: str) -> LookupFileSpec | None:
    """Return the spec for the named lookup file, or None if no mart uses it."""
    prefix, _, currency = name.rpartition("_")
    if prefix in RATE_FILES and currency:
        return LookupFileSpec(
            RATE_FILES[prefix],
            {"year_period": "period"},
            {"factor": "rate"},
            series=currency.upper(),
        )
    return LOOKUP_FILES.get(name)


def list_lookup_files(landing: LandingZone) -> list[str]:
    """List the lookup file names without their extension."""
    files = landing.children(FOLDER)
    return sorted(name.removesuffix(".csv") for name in files if name.endswith(".csv"))


def read_lookup_file(
    landing: LandingZone, name: str, parsers: Mapping[str, Parser] = TYPED_COLUMNS
) -> DataFrame:
    """Read one lookup file, lowercasing its column names.

    The job fails on a malformed number or date, or if a column that marts need is missing. A file
    that no mart uses logs a warning, since a misspelled name would otherwise leave its lookup stale.
    """
    path = f"{FOLDER}/{name}.csv"
    spec = list_file(name)
    columns = tuple(column.lower() for column in landing.header(path, ","))
    if spec is None:
        log.warning("No mart reads %s", path)
    elif missing_columns := sorted(
        {*spec.keys.values(), *spec.values.values()}.difference(columns)
    ):
        raise LoadRejectedError(f"{path} lacks {', '.join(missing_columns).upper()}")
    strict_parsers = {
        column: make_strict_parser(parsers[column], f"{column} in {path}")
        for column in columns
        if column in parsers
    }
    records = landing.read([ExportFile(path, columns)], ",").drop(FILE_PATH)
    return TableSpec(strict_parsers, default=PASSTHROUGH).apply(records)


def load_lists(landing: LandingZone, store: TableStore) -> dict[str, DataFrame]:
    """Overwrite one table per lookup file and return the tables by name."""
    return map_concurrently(
        landing.spark,
        list_lookup_files(landing),
        lambda name: store.replace(name, read_lookup_file(landing, name)),
    )


def apply_lookup_overrides(
    lookups: DataFrame, overrides: Mapping[str, DataFrame]
) -> DataFrame:
    """Overwrite lists and rate series in `lookups` with the loaded files, dropping entries a file omits."""
    for name, records in overrides.items():
        if spec := list_file(name):
            lookups = spec.replace_in(lookups, records)
    return lookups
