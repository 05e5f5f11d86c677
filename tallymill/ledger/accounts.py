"""Map each source's accounts to group accounts and cost centres."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import derive, map_lookup
from tallymill.functions.text import remove_dashes
from tallymill.policy import Policy
from tallymill.sources.lookups import Lookups
from tallymill.sources.tables import SOURCE, source_join_keys

MISSING_COST_CENTER = "CC_MISSING"
SEGMENTS = ("seg_1", "seg_2", "seg_3", "seg_4")


def get_postable_accounts(lookups: Lookups) -> DataFrame:
    """Return the accounts that can be posted to. Numbers starting with % are templates and are excluded."""
    accounts = lookups.entries(
        "account",
        *lookups.site,
        "code AS gl_acct_ptr",
        "category AS account_type",
        "trim(label) AS number",
        "detail AS account_description",
    )
    return accounts.filter("number != '' AND NOT startswith(number, '%')")


def ledger_accounts(lookups: Lookups, policy: Policy) -> DataFrame:
    """Return one row per postable account, with its segments, group account, cost centre and their labels."""
    with_segments = derive(get_postable_accounts(lookups), **_parse_segments(policy))
    concat_args = ", '-', ".join(SEGMENTS)
    with_account_num = derive(
        with_segments, account_num=f"ifnull(concat({concat_args}), number)"
    )
    mapped_accounts = (
        derive(with_account_num, _digits=remove_dashes("account_num"))
        .join(
            _get_account_mapping(lookups, "account_map", "group_account"),
            source_join_keys("_digits"),
            "left",
        )
        .join(
            _get_account_mapping(lookups, "center_map", "own_center"),
            source_join_keys("_digits"),
            "left",
        )
        .join(_get_fallback_cost_centers(lookups), "group_account", "left")
    )
    sections = lookups.table(
        "account_tree",
        "code AS group_account",
        "label AS section",
        "category AS statement",
    )
    center_functions = lookups.table(
        "center_tree", "code AS cost_center", "label AS center_function"
    )
    return (
        derive(
            mapped_accounts,
            cost_center=f"coalesce(own_center, fallback_center, '{MISSING_COST_CENTER}')",
        )
        .join(sections, "group_account", "left")
        .join(center_functions, "cost_center", "left")
        .selectExpr(
            *lookups.site,
            "gl_acct_ptr",
            "account_type",
            *SEGMENTS,
            "account_num",
            "group_account",
            "cost_center",
            "section",
            "statement",
            "center_function",
            "account_description",
        )
    )


def _parse_segments(policy: Policy) -> dict[str, Column]:
    """Split the account number into fixed-width segments, which are null if the source's layout is unknown."""
    layouts = policy.account_layouts.items()
    return {
        name: F.substring(
            "number",
            map_lookup(
                SOURCE,
                {source: sum(widths[:i]) + 1 for source, widths in layouts},
                "int",
            ),
            map_lookup(
                SOURCE, {source: widths[i] for source, widths in layouts}, "int"
            ),
        )
        for i, name in enumerate(SEGMENTS)
    }


def _get_account_mapping(
    lookups: Lookups, list_name: str, output_col: str
) -> DataFrame:
    """Return one label per source and account number, deduplicating numbers listed with and without dashes."""
    entries = derive(
        lookups.entries(list_name, SOURCE, "code", "label"),
        _digits=remove_dashes("code"),
    )
    return lookups.joinable(
        entries.groupBy(SOURCE, "_digits").agg(F.min("label").alias(output_col))
    )


def _get_fallback_cost_centers(lookups: Lookups) -> DataFrame:
    """Look up each group account's fallback cost centre by longest prefix match."""
    group_accounts = lookups.entries("account_map", "label AS group_account")
    prefix_lengths = group_accounts.selectExpr(
        "*", "explode(sequence(0, length(group_account))) AS digits"
    )
    prefixes = derive(prefix_lengths, code="left(group_account, digits)")
    matches = prefixes.join(lookups.table("center_fallback", "code", "label"), "code")
    return lookups.joinable(
        matches.groupBy("group_account").agg(
            F.max_by("label", "digits").alias("fallback_center")
        )
    )
