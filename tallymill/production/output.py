"""Production volume and unit cost, computed from batch receipts and their journals."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import derive, parse_expressions, pinned_sort_key
from tallymill.functions.numbers import EPSILON
from tallymill.functions.units import dry_share
from tallymill.inventory.stock import with_stock_weight
from tallymill.operators.joins import allocate, left_join_null_safe
from tallymill.operators.measures import period_sums, sum_columns
from tallymill.operators.outline import RollupHierarchy
from tallymill.policy import Policy
from tallymill.production.windows import (
    COMPARISON_COLUMNS,
    MONTHLY_COLUMNS,
    COLUMNS_WITH_VARIANCES,
    build_production_windows,
)
from tallymill.sources.lookups import Lookups
from tallymill.sources.scratch import checkpoint
from tallymill.sources.tables import SOURCE, site_join_keys, site

PRODUCT_KEYS = [
    "process",
    "product_code",
    "product_name",
    "product_segment",
    "packaging_code",
    "prod_pkg_code",
]

_TOTALS = ("kg", "dry_kg", "variance_usd")
# Each unit cost is a ratio of two sums. Receipts without a cost still count toward the weight.
_RATIOS = {
    "avg_cost": ("at_average", "kg"),
    "std_cost": ("at_standard", "kg"),
    "variance_per_kg": ("variance_usd", "kg"),
    "variance_per_dry_kg": ("variance_usd", "dry_kg"),
}
VOLUME_ROLLUP = RollupHierarchy([SOURCE, "measure"], ["process"])


def get_journal_keys(df: DataFrame) -> list[str]:
    """Return the join keys that link a batch receipt to its journal."""
    return [*site(df), "journal_number"]


def batch_receipts(stock_records: DataFrame, lookups: Lookups) -> DataFrame:
    """Return finished batch receipts with `pack_measure` and `measure_um` from the packaging lookup."""
    packaging_lookup = lookups.table(
        "packaging",
        *lookups.site,
        "code AS packaging_code",
        "factor AS pack_measure",
        "label AS measure_um",
    )
    receipts = stock_records.filter("record_type = 'RECEIPT'").drop(
        "pack_measure", "measure_um"
    )
    return receipts.join(
        packaging_lookup, site_join_keys(packaging_lookup, "packaging_code"), "left"
    )


def absorption_by_journal(postings: DataFrame, lookups: Lookups) -> DataFrame:
    """Return each journal's USD total on absorption accounts and the process those accounts map to."""
    absorption_accounts = lookups.table(
        "absorption_account", "code AS account_num", "label AS process"
    )
    return (
        postings.join(absorption_accounts, "account_num")
        .groupBy(*get_journal_keys(postings))
        .agg(
            *parse_expressions(
                "max(process) AS process",
                "sum(amount_usd) AS variance_usd",
                "count(*) AS line_count",
            )
        )
    )


def production_volume_cost(
    stock_records: DataFrame,
    product_master: DataFrame,
    absorption: DataFrame,
    lookups: Lookups,
    as_of: date,
    *,
    share_variance: bool = False,
) -> DataFrame:
    """Aggregate weight, absorption variance and unit costs by process and product over 18 period windows.

    Each `measure` gets its own row. A receipt takes its journal's process and is dropped if there
    is none. By default, each receipt carries its journal's full variance. With `share_variance`, the
    variance is allocated across the journal's receipts by weight, so it reconciles with the ledger.
    """
    journal_keys = get_journal_keys(absorption)
    product_keys = [*site(stock_records), *PRODUCT_KEYS]
    receipts = (
        left_join_null_safe(
            batch_receipts(stock_records, lookups), absorption, journal_keys
        )
        .filter("process IS NOT NULL")
        .join(product_master, site_join_keys(product_master, "product_key"), "left")
    )
    receipt_measures = derive(
        with_stock_weight(receipts, lookups), dry_share=dry_share("dry_pct")
    ).selectExpr(
        *product_keys,
        "journal_number",
        "year_period",
        "variance_usd",
        "kg",
        "kg * dry_share AS dry_kg",
        "kg * average_cost AS at_average",
        "kg * standard_cost AS at_standard",
    )
    if share_variance:
        journal_totals = absorption.selectExpr(*journal_keys, "variance_usd AS whole")
        allocated = allocate(
            checkpoint(receipt_measures),
            journal_totals,
            journal_keys,
            amount="whole",
            weight="kg",
            name="share",
        )
        receipt_measures = derive(
            allocated, variance_usd="IF(variance_usd IS NULL, NULL, share)"
        )

    windows = build_production_windows(as_of)
    agg_exprs = []
    for value_col in (*_TOTALS, "at_average", "at_standard"):
        named_windows = {
            f"{value_col}_{window}": periods for window, periods in windows.items()
        }
        agg_exprs += period_sums(value_col, "year_period", named_windows, empty=None)
    measure_exprs = {
        value_col: [f"{value_col}_{w}" for w in windows] for value_col in _TOTALS
    }
    for name, (amount, weight) in _RATIOS.items():
        measure_exprs[name] = [
            f"IF(abs({weight}_{w}) > {EPSILON}, {amount}_{w} / {weight}_{w}, NULL)"
            for w in windows
        ]
    stack_args = ", ".join(
        f"'{name.upper()}', {', '.join(exprs)}" for name, exprs in measure_exprs.items()
    )
    return (
        receipt_measures.groupBy(*product_keys)
        .agg(*agg_exprs)
        .selectExpr(
            *product_keys,
            f"stack({len(measure_exprs)}, {stack_args}) AS (measure, {', '.join(windows)})",
        )
    )


def volume_report(volume_cost: DataFrame, policy: Policy) -> DataFrame:
    """Report total and dry kilograms per source, with a breakdown of kilograms by process."""
    weights = volume_cost.filter("measure IN ('KG', 'DRY_KG')")
    subtotals = VOLUME_ROLLUP.subtotals(
        weights, *sum_columns([*COMPARISON_COLUMNS, *MONTHLY_COLUMNS])
    ).filter("level = 0 OR measure = 'KG'")
    # Processes come from the absorption account lookup, so each window partition has only a few rows.
    process_window = Window.partitionBy(SOURCE, "level").orderBy(
        pinned_sort_key("process", last=[policy.site_process]), "process"
    )
    return derive(subtotals, position=F.row_number().over(process_window)).selectExpr(
        SOURCE,
        "level",
        "measure",
        "process",
        "IF(level = 1, position, NULL) AS position",
        *COLUMNS_WITH_VARIANCES,
    )
