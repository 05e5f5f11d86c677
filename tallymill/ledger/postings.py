"""Journal lines enriched with accounts, periods and USD amounts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import derive, parse_expressions, is_in
from tallymill.functions.periods import period_start, period_year
from tallymill.ledger.counterparties import JOURNAL_KEYS
from tallymill.operators.currency import AVERAGE_RATE, SPOT_RATE, with_period_rate
from tallymill.policy import USD, Policy
from tallymill.sources.lookups import Lookups
from tallymill.sources.tables import SOURCE, site_join_keys, site

# Assets, liabilities and equity convert at the closing rate. Statistical accounts are non-monetary.
BALANCE_TYPES = ("AS", "LI", "EQ")
STATISTICAL = "ST"
MONEY_TYPE = "decimal(38,2)"

LEDGER_COLUMNS = [
    "origin",
    "journal_number",
    "seq_number",
    "gl_acct_ptr",
    "year_period",
    "posting_period",
    "period_start",
    "period_end",
    "quarter",
    "half",
    "account_num",
    "account_type",
    "group_account",
    "cost_center",
    "section",
    "center_function",
    "signed_amount",
    "amount_usd",
    "counterparty",
    "party_name",
]
AUDIT_COLUMNS = [
    "division",
    "local_currency",
    "rate",
    "statement",
    "counterparty_type",
    "remark",
    "created_at",
    "account_description",
    "journal_remark",
]


def posting_side() -> Column:
    """Return a journal line's debit/credit indicator (DR or CR), trimmed and uppercased."""
    return F.expr("upper(trim(credit_debit))")


def build_usd_postings(
    journal_lines: DataFrame,
    journals: DataFrame,
    accounts: DataFrame,
    lookups: Lookups,
    first_period: int,
    policy: Policy,
) -> DataFrame:
    """Return lines on non-statistical accounts from `first_period` onward, signed and converted to USD.

    The header's period determines the exchange rate. A line whose header is missing or in an adjustment
    period is kept with a null posting period, and has a USD amount only if it was booked in USD.
    """
    financial_accounts = lookups.joinable(
        accounts.filter(f"account_type != '{STATISTICAL}'")
    )
    lines = derive(
        journal_lines.filter(f"year_period >= {first_period}"),
        fiscal_year=period_year("year_period"),
        side=posting_side(),
    )
    headers = derive(
        journals.filter(
            f"year_period > {first_period // 100 * 100} AND year_period % 100 BETWEEN 1 AND 12"
        ),
        fiscal_year=period_year("year_period"),
    ).withColumnRenamed("year_period", "posting_period")
    # Join accounts after the shuffle, since their labels would triple the shuffle size.
    with_headers = lines.join(
        headers,
        site_join_keys(headers, "journal_number", "origin", "fiscal_year"),
        "left",
    )
    postings = lookups.with_source(
        with_headers.join(financial_accounts, site_join_keys(accounts, "gl_acct_ptr"))
    )

    currency = F.when(is_in(SOURCE, policy.dollar_sources), USD).otherwise(
        F.col("local_currency")
    )
    for rate_type in (SPOT_RATE, AVERAGE_RATE):
        postings = with_period_rate(
            postings,
            lookups,
            rate_type,
            currency=currency,
            period="posting_period",
            name=rate_type,
        )
    postings = derive(
        postings,
        signed_amount="CASE side WHEN 'DR' THEN amount WHEN 'CR' THEN -amount END",
        rate=f"IF(account_type IN {BALANCE_TYPES}, {SPOT_RATE}, {AVERAGE_RATE})",
    )
    return derive(postings, amount_usd="try_divide(double(signed_amount), rate)")


def general_ledger(
    journal_lines: DataFrame,
    journals: DataFrame,
    journal_parties: DataFrame,
    accounts: DataFrame,
    lookups: Lookups,
    first_period: int,
    policy: Policy,
) -> DataFrame:
    """Enrich `build_usd_postings` output with calendar attributes and counterparties for analysis and audit."""
    # Unlike a null-safe join, this preserves the partitioning of `journal_parties` and is optimized away
    # when `party_name` is not read.
    with_parties = journals.join(
        journal_parties, site_join_keys(journals, *reversed(JOURNAL_KEYS)), "left"
    )
    postings = derive(
        build_usd_postings(
            journal_lines, with_parties, accounts, lookups, first_period, policy
        ),
        period_start=period_start("posting_period"),
    )
    return derive(
        postings,
        period_end="last_day(period_start)",
        quarter="concat('Q', (posting_period % 100 + 2) DIV 3)",
        half="concat('H', (posting_period % 100 + 5) DIV 6)",
    ).selectExpr(*site(postings), *LEDGER_COLUMNS, *AUDIT_COLUMNS)


def build_trial_balance(postings: DataFrame, year: int) -> DataFrame:
    """Compute debits, credits and the running balance for `year`, by source, group account and month."""
    account_keys = [SOURCE, "group_account"]
    monthly_totals = (
        postings.filter(
            f"year_period >= {year * 100} AND posting_period DIV 100 = {year}"
        )
        .groupBy(*account_keys, "posting_period")
        .agg(
            *parse_expressions(
                "count(*) AS line_count",
                "count_if(amount_usd IS NULL) AS unvalued_count",
                "sum(greatest(signed_amount, 0)) AS debit",
                "sum(greatest(-signed_amount, 0)) AS credit",
                "ifnull(sum(amount_usd), 0) AS net_usd",
            )
        )
    )
    ytd_window = Window.partitionBy(*account_keys).orderBy("posting_period")
    net = F.expr("debit - credit")
    return derive(
        monthly_totals, net=net, ytd_net=F.sum(net).over(ytd_window)
    ).selectExpr(
        *account_keys,
        "posting_period",
        "line_count",
        "unvalued_count",
        *(
            f"cast({name} AS {MONEY_TYPE}) AS {name}"
            for name in ("debit", "credit", "net", "ytd_net")
        ),
        "net_usd",
    )
