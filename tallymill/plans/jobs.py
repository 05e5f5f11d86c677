"""Job entry points for a scheduler. Each job overwrites its output, so an interrupted job is safe to rerun.

Each job returns an audit computed from the data it wrote.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.concurrency import map_concurrently, run_concurrently
from tallymill.functions.columns import derive, is_in
from tallymill.ingest import cube, erp, hr, lists
from tallymill.ingest.raw import LandedTables
from tallymill.operators.profile import (
    profile_columns,
    count_nulls,
    count_rows,
    union_all,
    totals_by_value,
    compute_control_totals,
)
from tallymill.plans.reports import (
    REPORT_GROUPS,
    Marts,
    Report,
    control_totals,
    count_rows_per_sheet,
    get_required_tables,
)
from tallymill.plans.storage import RawTables, StoredMarts, Target, WarehouseBuild
from tallymill.plans.warehouse import MARTS, REPORTING_TIME
from tallymill.policy import Policy
from tallymill.sources.landing import LandingZone
from tallymill.sources.literals import create_dataframe
from tallymill.sources.reports import SHEET
from tallymill.sources.scratch import checkpoint
from tallymill.sources.tables import SOURCE, SYSTEM, OverlaidTables, Tables, site
from tallymill.staging.conform import (
    ALL,
    ERP_LISTS,
    ERP_SOURCE_TABLES,
    TABLE_MAPPINGS,
    DISCRIMINATOR_COLUMNS,
    ConformedErp,
    conform_cube,
    build_cube_inputs,
    build_erp_inputs,
)
from tallymill.staging.cube import stage_tables
from tallymill.staging.erp import StagedErp
from tallymill.staging.spec import TEXT
from tallymill.staging.tables import ERP_TABLES, STAGING_TRANSFORMS, stage_table

# Marts sourced only from the ERP, mapped to the amount used for their control totals.
CONTROL_AMOUNTS = {
    **dict.fromkeys(
        ["invoiced_lines", "open_order_lines", "sales_and_orders", "new_orders"],
        "revenue",
    ),
    "general_ledger": "amount_usd",
    **dict.fromkeys(["open_receivables", "open_payables"], "open_usd"),
    "inventory_valuation": "lot_value_usd",
    "inventory_movement": "net_kg",
    "production_opex": "cy_ytd",
    "production_volume_cost": "IF(measure = 'KG', cy_ytd, NULL)",
}
# Marts that depend on the calendar, undelivered, category and process-account files, mapped to the column
# each file determines and the amount to sum by that column.
LISTED_COLUMNS = {
    "open_order_lines": ("year_period", "revenue"),
    "constant_currency": ("is_delivered", "revenue"),
    "sales_and_orders": ("category_type", "revenue"),
    "production_opex": ("category", "cy_ytd"),
}
# Tables written by the cube refresh, each with its audit grouping column and the amount to sum.
CUBE_STAGED = {
    "facts": (cube.FACTS, "time_period", "amount"),
    "edges": (cube.HIERARCHY, "dimension_type", "sibling_sort_order"),
    "rates": (cube.RATES, "time_period", "rate"),
}
CUBE_MARTS = {
    "account_dimension": ("statement_type", "depth"),
    "entity_dimension": ("consolidation_view", "depth"),
    "cube_facts_usd": ("time_period", "amount_usd"),
    **dict.fromkeys(["balance_sheet", "income_statement"], ("time_period", "amount")),
}
DESCRIPTIVE_COLUMNS = {
    "open_receivables": ["sales_rep"],
    "general_ledger": ["account_description", "journal_remark"],
    "inventory_valuation": ["lot_remark"],
    "sales_and_orders": ["week", "quarter", "group_product", "cust_product"],
}


def build_staging(landing: LandingZone, target: Target, policy: Policy) -> DataFrame:
    """Load the ERP, cube and HR files and stage them if all loads succeed. Returns null counts per column."""
    raw = RawTables(target)
    run_concurrently(
        target.spark,
        lambda: erp.load_tables(ERP_TABLES, landing, raw.open, expected=policy.sources),
        lambda: cube.load_tables(landing, raw.open),
        lambda: hr.load_table(landing, raw.restricted),
    )

    def stage_and_write(name: str) -> DataFrame:
        raw_table, _ = STAGING_TRANSFORMS[name]
        area = "workforce" if raw_table == hr.TABLE else "staging"
        return target.area(area).replace(name, stage_table(name, raw))

    return count_nulls(
        map_concurrently(target.spark, STAGING_TRANSFORMS, stage_and_write)
    )


def stage_erp_tables(
    tables: Sequence[str],
    staged_erp: StagedErp,
    target: Target,
    *,
    declared_only: bool = False,
) -> DataFrame:
    """Cast raw ERP tables and write them to staging, with either all columns or only the declared ones.

    Returns a profile of each column, including `is_declared` and `rejected_count`, the number of
    values that became null because they could not be cast.
    """

    def write_and_profile(table: str) -> DataFrame:
        staged_df = _store_staged(table, staged_erp, target, declared_only).drop(
            SOURCE, *erp.LINEAGE_COLUMNS
        )
        blank_counts = count_nulls({table: staged_erp.stage(table, TEXT)}).selectExpr(
            "column_name", "null_count AS blanks"
        )
        profile_df = profile_columns(staged_df, staged_df.columns).join(
            blank_counts, "column_name"
        )
        return profile_df.select(
            F.lit(table).alias("table_name"),
            is_in(
                "column_name",
                (column.column_name for column in staged_erp.declared(table)),
            ).alias("is_declared"),
            F.expr("* EXCEPT (blanks)"),
            F.expr("greatest(null_count - blanks, 0) AS rejected_count"),
        ).transform(checkpoint)

    return union_all(map_concurrently(target.spark, tables, write_and_profile).values())


def merge_cube_periods(landing: LandingZone, target: Target) -> DataFrame:
    """Merge the landed period files into the stored cube facts. Returns totals per period."""
    return target.cube_facts().merge(
        stage_table("stage_cube_facts", LandedTables(landing))
    )


def refresh_cube(landing: LandingZone, target: Target) -> DataFrame:
    """Load the cube's fact, hierarchy and rate files into raw and staging tables, then build `CUBE_MARTS`.

    The marts have no other inputs and are left unchanged if a file is missing or a number or timestamp
    is malformed. Returns each stored table's row count and control total per `slice`.
    """
    raw = RawTables(target)
    store = target.area("staging")
    cube.load_tables(landing, raw.open)
    typed_tables = stage_tables(raw)
    stored_tables = map_concurrently(
        target.spark, typed_tables, lambda name: store.replace(name, typed_tables[name])
    )
    # Cube tables do not depend on the reporting time.
    build = WarehouseBuild(
        OverlaidTables(build_cube_inputs(stored_tables), raw),
        raw,
        REPORTING_TIME,
        target=target,
    )
    audit_specs = {
        name: (df, *CUBE_MARTS[name]) for name, df in build.build(CUBE_MARTS).items()
    }
    audit_specs |= {
        name: (stored_tables[table], *columns)
        for name, (table, *columns) in CUBE_STAGED.items()
    }
    return union_all(
        compute_control_totals(
            df, amount, table_name=F.lit(name), slice=F.col(group_by)
        )
        for name, (df, group_by, amount) in audit_specs.items()
    )


def conform_erp(staged_erp: StagedErp, target: Target) -> dict[str, DataFrame]:
    """Overwrite and return the conformed ERP tables and lists. Nothing is written if a mapped header is missing.

    Rows missing their system or first key are quarantined in the `set_aside` table as JSON, with the reason.
    """
    conformed = ConformedErp(staged_erp)
    store = target.area("conformed")
    validated_tables = map_concurrently(target.spark, TABLE_MAPPINGS, conformed.table)
    tables = {
        name: df.filter("reason IS NULL").drop("reason")
        for name, df in validated_tables.items()
    }
    tables[ERP_LISTS] = conformed.lists()
    quarantine_df = union_all(
        df.filter("reason IS NOT NULL").selectExpr(
            f"'{name}' AS table_name", "reason", "to_json(struct(*)) AS record"
        )
        for name, df in validated_tables.items()
    )
    outputs = tables | {"set_aside": quarantine_df}
    stored_tables = map_concurrently(
        target.spark, outputs, lambda name: store.replace(name, outputs[name])
    )
    return {name: stored_tables[name] for name in tables}


def profile_conformed_tables(conformed: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every column of the conformed ERP tables by record type, source and system."""

    def profile_table(name: str) -> DataFrame:
        df = derive(
            conformed[name],
            table_name=F.lit(name),
            kind=DISCRIMINATOR_COLUMNS.get(name, F.lit(ALL)),
        )
        return profile_columns(
            df,
            conformed[name].drop(SYSTEM).columns,
            ["table_name", "kind", SOURCE, SYSTEM],
        )

    return union_all(map(profile_table, TABLE_MAPPINGS))


def start_build(
    inputs: Tables,
    raw: Tables,
    target: Target,
    now: datetime,
    policy: Policy,
    *,
    conform: bool = False,
    list_files: Mapping[str, DataFrame] | None = None,
) -> WarehouseBuild:
    """Create a warehouse build in which the loaded `list_files` override the corresponding lookup lists.

    If `conform` is set, the ERP tables are first derived from `raw`, so `inputs` need not provide them.
    """
    if list_files:
        lookups = target.area("conformed").replace(
            "lookups", lists.apply_lookup_overrides(inputs.read("lookups"), list_files)
        )
        inputs = OverlaidTables({"lookups": lookups}, inputs)
    if conform:
        inputs = build_erp_inputs(
            conform_erp(StagedErp(raw, inputs.read("erp_columns")), target), inputs
        )
    return WarehouseBuild(inputs, raw, now, policy, target=target)


def build_marts(
    inputs: Tables,
    raw: Tables,
    target: Target,
    now: datetime,
    policy: Policy,
    *,
    conform: bool = False,
    names: Sequence[str] = tuple(MARTS),
) -> DataFrame:
    """Rebuild the tables in `names` (all marts by default) in dependency order. Returns their row counts.

    List files already loaded into `target` are applied. If `conform` is set, `inputs` provides only the
    manually maintained tables, and the ERP and cube tables are derived from `raw`.
    """
    if conform:
        inputs = OverlaidTables(conform_cube(raw, inputs.read("lookups")), inputs)
    build = start_build(
        inputs,
        raw,
        target,
        now,
        policy,
        conform=conform,
        list_files=target.area("lists").read_all(),
    )
    return count_rows(build.build(names), "mart")


def refresh_marts(
    curated: Tables, landing: LandingZone, target: Target, now: datetime, policy: Policy
) -> DataFrame:
    """Load landed ERP exports and list files into raw, staging and conformed tables, then build the ERP marts.

    Nothing is built unless every load succeeds. Returns each mart's row count and control total per
    source and system.
    """
    raw = RawTables(target)
    tables, list_files = _load_raw_tables(
        landing, target, policy, required=ERP_SOURCE_TABLES
    )
    staged_erp = StagedErp(raw, curated.read("erp_columns"))
    map_concurrently(
        target.spark, tables, lambda table: _store_staged(table, staged_erp, target)
    )
    marts = start_build(
        curated, raw, target, now, policy, conform=True, list_files=list_files
    ).build(CONTROL_AMOUNTS)
    return union_all(
        compute_control_totals(
            df,
            CONTROL_AMOUNTS[name],
            mart=F.lit(name),
            **{key: F.col(key) for key in site(df)},
        )
        for name, df in marts.items()
    )


def refresh_lists(
    inputs: Tables, landing: LandingZone, target: Target, now: datetime, policy: Policy
) -> DataFrame:
    """Load the list files and, if all loads succeed, rebuild the marts in `LISTED_COLUMNS`.

    Returns each mart's row count and control total per source and `value` of its list-driven column,
    so comparing the audits of two runs shows the effect of an edit.
    """
    list_files = lists.load_lists(landing, target.area("lists"))
    marts = start_build(
        inputs, RawTables(target), target, now, policy, list_files=list_files
    ).build(LISTED_COLUMNS)
    return union_all(
        compute_control_totals(
            marts[name],
            amount,
            mart=F.lit(name),
            source_database=F.col(SOURCE),
            value=F.col(column).cast("string"),
        )
        for name, (column, amount) in LISTED_COLUMNS.items()
    )


def describe_marts(build: WarehouseBuild) -> DataFrame:
    """Write the marts in `DESCRIPTIVE_COLUMNS` and return their totals for each value of those columns."""
    return union_all(
        totals_by_value(
            df, DESCRIPTIVE_COLUMNS[name], SOURCE, CONTROL_AMOUNTS[name]
        ).select(F.lit(name).alias("mart"), "*")
        for name, df in build.build(DESCRIPTIVE_COLUMNS).items()
    )


def write_reports(
    reports: Sequence[Report],
    marts: Marts,
    target: Target,
    file_format: str = "parquet",
) -> dict[Report, DataFrame]:
    """Overwrite each report's output for the marts' as-of date and return the written reports."""
    report_store = target.reports(file_format)
    return map_concurrently(
        target.spark,
        reports,
        lambda report: report.write(report.rows(marts), report_store, marts.as_of),
    )


def rerun_reports(
    reports: Sequence[Report],
    target: Target,
    now: datetime,
    policy: Policy,
    file_format: str = "parquet",
) -> DataFrame:
    """Write reports from the stored marts without reloading. Returns row counts per sheet."""
    if not reports:
        return create_dataframe(
            target.spark, [], f"report string, {SHEET} string, row_count bigint"
        )
    return count_rows_per_sheet(
        write_reports(reports, StoredMarts(target, now, policy), target, file_format)
    )


def refresh(
    report_group: str,
    inputs: Tables,
    landing: LandingZone,
    target: Target,
    now: datetime,
    policy: Policy,
    file_format: str = "parquet",
    *,
    conform: bool = False,
    use_lists: bool = True,
) -> DataFrame:
    """Run the load, build and report phases for a report group. Returns each report's row count and control total.

    Each phase starts only if the previous one succeeded, so no report mixes stale and fresh data.
    See `start_build` for `conform`. If `use_lists` is false, list files are loaded but not applied.
    """
    reports = REPORT_GROUPS[report_group]
    _, list_files = _load_raw_tables(
        landing,
        target,
        policy,
        required=[*ERP_TABLES, *(ERP_SOURCE_TABLES if conform else ())],
    )
    build = start_build(
        inputs,
        RawTables(target),
        target,
        now,
        policy,
        conform=conform,
        list_files=list_files if use_lists else None,
    )
    build.build(get_required_tables(reports))
    return control_totals(write_reports(reports, build, target, file_format))


def _load_raw_tables(
    landing: LandingZone, target: Target, policy: Policy, required: Sequence[str]
) -> tuple[list[str], dict[str, DataFrame]]:
    """Load the ERP tables and list files. The load fails if a `required` table's directories are missing."""
    tables = sorted({*erp.list_landed_tables(landing), *required})
    list_files = {}
    run_concurrently(
        target.spark,
        lambda: erp.load_tables(
            tables, landing, RawTables(target).open, expected=policy.sources
        ),
        lambda: list_files.update(lists.load_lists(landing, target.area("lists"))),
    )
    return tables, list_files


def _store_staged(
    table: str, staged_erp: StagedErp, target: Target, declared_only: bool = False
) -> DataFrame:
    return target.area("staging").replace(
        table.lower(), staged_erp.stage(table, declared_only=declared_only)
    )
