"""Staging of the cube's exports.

These are the published financial statements, so a malformed number or timestamp fails the job instead
of silently becoming null.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.parsing import (
    CUBE_TIMESTAMP_FORMAT,
    Parser,
    parse_float,
    parse_time,
    make_strict_parser,
)
from tallymill.functions.text import clean_text
from tallymill.ingest import cube as files
from tallymill.operators.selection import filter_latest_load
from tallymill.sources.tables import Tables
from tallymill.staging.spec import TEXT, PASSTHROUGH, TableSpec


def _strict_parsers(data_type: str, *column_names: str) -> dict[str, Parser]:
    return {
        name: make_strict_parser(lambda text: text.try_cast(data_type), name)
        for name in column_names
    }


def _parse_partner(text: Column) -> Column:
    """Parse the intercompany partner, converting the cube's "None" placeholder to null."""
    return F.nullif(clean_text(text), F.lit("None"))


_UPDATE_TIME_PARSERS = {
    "update_time": make_strict_parser(
        partial(parse_time, layout=CUBE_TIMESTAMP_FORMAT), "update_time"
    )
}

FACTS_SPEC = TableSpec(
    {
        **_strict_parsers("bigint", "entity_id"),
        **dict.fromkeys(("entity_name", "currency"), PASSTHROUGH),
        **_strict_parsers("bigint", "scenario_id"),
        "time_period": PASSTHROUGH,
        **_strict_parsers("bigint", "account_id"),
        **dict.fromkeys(("flow_name", "origin"), PASSTHROUGH),
        "ic": _parse_partner,
        "data_type_name": PASSTHROUGH,
        **_strict_parsers("bigint", "district_id", "cost_center_id"),
        "amount": make_strict_parser(parse_float, "amount"),
        **_UPDATE_TIME_PARSERS,
        "source_file": PASSTHROUGH,
    }
)
HIERARCHY_SPEC = TableSpec(
    {
        **_strict_parsers("bigint", "parent_id", "child_id", "sibling_sort_order"),
        **_strict_parsers("int", "aggregation"),
        "child_description": TEXT,
    },
    conventions={
        **_strict_parsers("int", "dim_id"),
        **_UPDATE_TIME_PARSERS,
        "parent_*": TEXT,
    },
    default=PASSTHROUGH,
)
RATES_SPEC = TableSpec(
    {"rate": make_strict_parser(parse_float, "rate")},
    conventions=_UPDATE_TIME_PARSERS,
    default=PASSTHROUGH,
)


def stage_facts(raw: DataFrame, *lineage: str) -> DataFrame:
    """Stage the facts for all periods, keeping the source file and any additional `lineage` columns."""
    return TableSpec(
        {**FACTS_SPEC.columns, **dict.fromkeys(lineage, PASSTHROUGH)}
    ).apply(raw, listed_only=True)


def stage_hierarchy(raw: DataFrame) -> DataFrame:
    """Stage the hierarchy edges from the latest load. Each load is a full snapshot of all hierarchies."""
    return HIERARCHY_SPEC.apply(filter_latest_load(raw, "ingested_at"))


def stage_rates(raw: DataFrame) -> DataFrame:
    """Stage the exchange rates from the latest load. Each load is a full snapshot of all periods."""
    return RATES_SPEC.apply(filter_latest_load(raw, "ingested_at"))


def stage_tables(raw: Tables) -> dict[str, DataFrame]:
    """Return the three staged tables keyed by raw table name, each with its source file and ingestion time."""
    return {
        files.FACTS: stage_facts(raw.read(files.FACTS), "ingested_at"),
        files.HIERARCHY: stage_hierarchy(raw.read(files.HIERARCHY)),
        files.RATES: stage_rates(raw.read(files.RATES)),
    }
