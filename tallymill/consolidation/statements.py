"""Balance sheet and income statement in USD.

Parent entities have their own consolidated rows in the cube, so any aggregation across entities
first filters to leaf entities to avoid double counting.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import derive, parse_expressions
from tallymill.functions.numbers import EPSILON
from tallymill.functions.periods import (
    CUBE_PERIOD_PATTERN,
    parse_cube_period,
    format_cube_period,
    period_year,
)
from tallymill.operators.currency import FORECAST_RATE
from tallymill.operators.joins import broadcast_if_small
from tallymill.operators.measures import conditional_sums, sum_columns
from tallymill.operators.selection import first_per_key
from tallymill.policy import USD
from tallymill.sources.lookups import Lookups

# Cube dimension members for closing balances, the derived cash-flow layer, the two statement
# types and the two sides of the balance sheet.
CLOSING_FLOW = "EndBalLoad"
CASH_FLOW_LAYER = "CFStmt_Calc"
BALANCE_SHEET, INCOME_STATEMENT = "BS", "IS"
BALANCE_SIDE_FILTERS = {
    "assets": "bs_section = 'Assets'",
    "liabilities_equity": "bs_section = 'Liab_and_Equity'",
}
IS_REVENUE = "startswith(account_code, '4')"
SECTION_DEPTH = 3
BALANCE_TOLERANCE_USD = 1

STATEMENT_KEYS = ("entity_id", "scenario_id", "time_period")
LINE_KEYS = ("entity_id", "account_id", "scenario_id", "time_period")


def convert_facts_to_usd(cube_facts: DataFrame, lookups: Lookups) -> DataFrame:
    """Add `amount_usd` to the facts. A missing rate is flagged and yields null, never the local amount."""
    rates = lookups.table(
        FORECAST_RATE, "code AS currency", "year_period", "double(factor) AS rate"
    )
    period_rates = rates.select(
        "currency", format_cube_period("year_period").alias("time_period"), "rate"
    )
    return derive(
        cube_facts.join(period_rates, ["time_period", "currency"], "left"),
        amount_usd=f"IF(currency = '{USD}', amount, amount * rate)",
        rate_missing=f"IF(currency != '{USD}', rate IS NULL, currency != '{USD}')",
    )


def statement_accounts(account_dimension: DataFrame) -> DataFrame:
    """Return each statement's leaf accounts, deduplicating those that belong to several groups."""
    leaf_accounts = account_dimension.filter(
        f"is_leaf AND statement_type IN ('{BALANCE_SHEET}', '{INCOME_STATEMENT}')"
    ).selectExpr(
        "statement_type", "account_id", "account_code", "bs_section", "id_path"
    )
    order_by = ["id_path", "account_code", "bs_section"]
    return broadcast_if_small(
        first_per_key(leaf_accounts, ["statement_type", "account_id"], order_by)
    )


def balance_sheet(facts_usd: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return closing balances per entity, account, scenario and period."""
    return (
        _get_closing_balances(facts_usd, accounts, BALANCE_SHEET, "left_semi")
        # max() on strings forces a sort-based aggregation, so pre-aggregate with the labels as grouping keys.
        .groupBy(*LINE_KEYS, "entity_name", "currency")
        .agg(F.sum("amount_usd").alias("amount_usd"))
        .groupBy(*LINE_KEYS)
        .agg(
            *parse_expressions(
                "max(entity_name) AS entity_code",
                "max(currency) AS currency",
                "sum(amount_usd) AS amount",
            )
        )
        .join(_filter_by_statement(accounts, BALANCE_SHEET), "account_id")
        .selectExpr(
            *LINE_KEYS,
            "entity_code",
            "currency",
            "account_code",
            "bs_section",
            "id_path",
            "amount",
        )
    )


def income_detail(facts_usd: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return year-to-date income facts with all dimensions, negating non-revenue amounts."""
    return _get_closing_balances(
        facts_usd, accounts, INCOME_STATEMENT, "inner"
    ).selectExpr(
        "entity_id",
        "entity_name",
        "account_id",
        "account_code",
        "id_path",
        "scenario_id",
        "time_period",
        "district_id",
        "cost_center_id",
        "ic",
        "origin",
        "data_type_name",
        "currency",
        f"IF({IS_REVENUE}, amount_usd, -amount_usd) AS amount",
    )


def aggregate_ytd_income(detail: DataFrame) -> DataFrame:
    """Sum `income_detail` by entity, account, scenario and month."""
    totals = detail.groupBy(*LINE_KEYS, "account_code").agg(
        F.expr("sum(amount) AS ytd_amount")
    )
    period_totals = derive(totals, period_key=parse_cube_period("time_period"))
    return period_totals.filter(
        F.col("time_period").rlike(CUBE_PERIOD_PATTERN)
    ).selectExpr(*LINE_KEYS, "period_key", "account_code", "ytd_amount")


def with_period_amount(ytd_income: DataFrame) -> DataFrame:
    """Add the period `amount`: the YTD amount minus the previous available one in the same year.

    Activity in a missing month rolls into the next one. Each window partition has at most twelve rows.
    """
    year_window = Window.partitionBy(
        "entity_id", "account_id", "scenario_id", period_year("period_key")
    )
    previous_ytd = F.lag("ytd_amount", default=0.0).over(
        year_window.orderBy("period_key")
    )
    return ytd_income.withColumn("amount", F.col("ytd_amount") - previous_ytd)


def income_statement(detail: DataFrame) -> DataFrame:
    """Return each period's signed activity and year-to-date amount."""
    return with_period_amount(aggregate_ytd_income(detail))


def check_balance_sheet(balances: DataFrame) -> DataFrame:
    """Flag whether assets equal liabilities plus equity, within a one-dollar rounding tolerance."""
    balance_totals = balances.groupBy(*STATEMENT_KEYS).agg(
        *conditional_sums("amount", BALANCE_SIDE_FILTERS),
        F.expr("count(*) AS account_count"),
    )
    tolerance = BALANCE_TOLERANCE_USD + EPSILON
    return derive(
        balance_totals, is_balanced=f"abs(assets - liabilities_equity) <= {tolerance}"
    )


def roll_up_balance_sheet(balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute subtotals for every node of the ragged account hierarchy, from sections down to leaves.

    Paths are exploded into ancestors once per account rather than once per balance row.
    """
    ancestors = (
        _filter_by_statement(accounts, BALANCE_SHEET)
        .selectExpr(
            "account_id",
            "id_path",
            "posexplode(split(id_path, '>')) AS (depth, member)",
        )
        .filter(f"depth >= {SECTION_DEPTH}")
        .selectExpr(
            "account_id",
            "substring_index(id_path, '>', depth + 1) AS node_path",
            "bigint(member) AS member_id",
            "depth",
        )
    )
    return (
        balances.join(broadcast_if_small(ancestors), "account_id")
        .groupBy(*STATEMENT_KEYS, "node_path", "member_id", "depth")
        .agg(*parse_expressions("sum(amount) AS amount", "count(*) AS leaf_count"))
    )


def build_segment_statement(
    balances: DataFrame, income: DataFrame, entity_segments: DataFrame
) -> DataFrame:
    """Aggregate assets, revenue and net income by business segment, before intercompany eliminations."""
    income_filters = {"revenue": IS_REVENUE, "net_income": "true"}
    balance_totals = balances.groupBy(*STATEMENT_KEYS).agg(
        *conditional_sums("amount", BALANCE_SIDE_FILTERS)
    )
    income_totals = income.groupBy(*STATEMENT_KEYS).agg(
        *conditional_sums("amount", income_filters)
    )
    leaf_entities = entity_segments.filter("is_leaf").select("entity_id", "segment")
    return (
        balance_totals.unionByName(income_totals, allowMissingColumns=True)
        .join(leaf_entities, "entity_id")
        .groupBy("segment", "scenario_id", "time_period")
        .agg(
            *sum_columns([*BALANCE_SIDE_FILTERS, *income_filters]),
            F.expr("count(DISTINCT entity_id) AS entity_count"),
        )
    )


def _filter_by_statement(accounts: DataFrame, statement_type: str) -> DataFrame:
    return accounts.filter(f"statement_type = '{statement_type}'")


def _get_closing_balances(
    facts_usd: DataFrame, accounts: DataFrame, statement_type: str, how: str
) -> DataFrame:
    """Return closing balances, excluding movement flows and the cash-flow layer to avoid double counting."""
    closing_facts = facts_usd.filter(
        f"flow_name = '{CLOSING_FLOW}' AND data_type_name != '{CASH_FLOW_LAYER}'"
        " AND amount_usd IS NOT NULL"
    )
    return closing_facts.join(
        _filter_by_statement(accounts, statement_type), "account_id", how
    )
