"""Production spend from the ledger."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import derive, map_lookup, is_in
from tallymill.functions.numbers import round_to_cents
from tallymill.functions.periods import full_year_range
from tallymill.functions.text import remove_dashes
from tallymill.operators.measures import period_sums, sum_columns
from tallymill.operators.outline import RollupHierarchy
from tallymill.policy import Policy
from tallymill.production.windows import (
    COMPARISON_COLUMNS,
    MONTHLY_COLUMNS,
    COLUMNS_WITH_VARIANCES,
    get_first_period,
    build_production_windows,
)
from tallymill.sources.lookups import Lookups
from tallymill.sources.tables import SOURCE, site_join_keys, site

# Maps each cost category to its section of the cost statement.
SECTIONS = {
    "MATERIAL": "MATERIAL",
    "VARIABLE": "OVERHEAD",
    "FIXED": "OVERHEAD",
    "ABSORPTION": "ABSORPTION",
}
STATEMENT_ROLLUP = RollupHierarchy(
    [SOURCE, "section"], ["category"], ["cost_type"], ["account_num"]
)


def filter_production_lines(
    journal_lines: DataFrame, accounts: DataFrame, lookups: Lookups
) -> DataFrame:
    """Filter journal lines to the accounts used by production tables, to avoid shuffling unrelated lines."""
    account_codes = lookups.entries("process_account", "code").union(
        lookups.entries("absorption_account", "code")
    )
    production_accounts = accounts.join(
        lookups.joinable(account_codes),
        remove_dashes("account_num") == remove_dashes("code"),
        "left_semi",
    )
    return journal_lines.join(
        lookups.joinable(production_accounts),
        site_join_keys(production_accounts, "gl_acct_ptr"),
        "left_semi",
    )


def production_opex(postings: DataFrame, lookups: Lookups, as_of: date) -> DataFrame:
    """Sum USD spend by process and account for each period window; windows without postings are null.

    `postings` must go back to January of the prior year. The result has at most one row per site and
    configured account regardless of ledger size, which also bounds the `process_ytd` window partitions.
    """
    lookup_cols = ("code", "label AS process", "category", "detail AS cost_type")
    process_accounts = derive(
        lookups.table("process_account", *lookup_cols), _digits=remove_dashes("code")
    )
    period_filter = f"posting_period BETWEEN {get_first_period(as_of)} AND {full_year_range(as_of.year)[1]}"
    process_keys = [*site(postings), "category", "process"]
    account_totals = (
        derive(postings.filter(period_filter), _digits=remove_dashes("account_num"))
        .join(process_accounts, "_digits")
        .groupBy(*process_keys, "cost_type", "account_num")
        .agg(
            *period_sums(
                "amount_usd",
                "posting_period",
                build_production_windows(as_of),
                empty=None,
            )
        )
    )
    with_process_ytd = derive(
        account_totals,
        process_ytd=F.sum("cy_ytd").over(Window.partitionBy(*process_keys)),
    )
    return with_process_ytd.selectExpr(
        *process_keys,
        "cost_type",
        "account_num",
        *COLUMNS_WITH_VARIANCES,
        "IF(category IS NULL OR process IS NULL, NULL, process_ytd) AS process_ytd",
    )


def cost_statement(opex: DataFrame, policy: Policy) -> DataFrame:
    """Report material, overhead and absorption per source, broken down by cost type and account.

    For the policy's `site_material_sources`, material costs count only if booked to the site process.
    """
    is_non_site_material = (
        is_in(SOURCE, policy.site_material_sources)
        & F.expr("category = 'MATERIAL'")
        & ~F.col("process").eqNullSafe(policy.site_process)
    )
    costs = derive(
        opex.filter(~is_non_site_material),
        section=map_lookup("category", SECTIONS, "string"),
    )
    subtotals = STATEMENT_ROLLUP.subtotals(
        costs.filter("section IS NOT NULL"),
        *sum_columns([*COMPARISON_COLUMNS, *MONTHLY_COLUMNS]),
    )
    return STATEMENT_ROLLUP.number_siblings(
        subtotals, round_to_cents("cy_ytd").desc()
    ).selectExpr(
        "level",
        *STATEMENT_ROLLUP.keys,
        "IF(level >= 2, position, NULL) AS position",
        *COLUMNS_WITH_VARIANCES,
    )
