"""Aging reports built on the output of `union_ledgers`. AR and AP are always aggregated separately."""

from pyspark.sql import DataFrame

from tallymill.aging.open_items import OLDEST_BUCKET, RECEIVABLE_BUCKETS
from tallymill.functions.columns import derive, parse_expressions, is_in
from tallymill.functions.numbers import HALF_CENT
from tallymill.operators.measures import conditional_sums
from tallymill.operators.outline import RollupHierarchy
from tallymill.operators.ranking import rank_rows
from tallymill.operators.selection import first_per_key
from tallymill.policy import USD, Policy
from tallymill.sources.literals import create_dataframe
from tallymill.sources.scratch import checkpoint
from tallymill.sources.tables import SOURCE

BUCKETS = [name.lower() for name in (*RECEIVABLE_BUCKETS, OLDEST_BUCKET)]
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

SOURCE_ROLLUP = RollupHierarchy(["ledger"], [SOURCE])


def aging_summary(items: DataFrame) -> DataFrame:
    """Sum open USD amounts by source and bucket, with each bucket's share and the past-due share.

    Items without a due date are reported as `unbucketed` and excluded from the total and shares.
    """
    conditions = {name: f"bucket = '{name.upper()}'" for name in BUCKETS}
    conditions["unbucketed"] = "bucket IS NULL"
    subtotals = SOURCE_ROLLUP.subtotals(
        items, *conditional_sums("open_usd", conditions)
    )
    share_numerators = {f"share_{name}": name for name in BUCKETS}
    share_numerators["past_due_share"] = " + ".join(
        name for name in BUCKETS if name.startswith("late")
    )
    return derive(subtotals, total_usd=" + ".join(BUCKETS)).selectExpr(
        "ledger",
        "level",
        SOURCE,
        *conditions,
        "total_usd",
        *(
            f"IF(abs(total_usd) < {HALF_CENT}, NULL, ({numerator}) / total_usd) AS {name}"
            for name, numerator in share_numerators.items()
        ),
    )


def aging_detail(items: DataFrame) -> DataFrame:
    """Rank items within each ledger and source, most overdue first, and add the source total."""
    group_keys = ["ledger", SOURCE]
    detail_columns = [
        "doc_num",
        "party_code",
        "party_name",
        "due_date",
        "days_overdue",
        "bucket",
        "open_usd",
    ]
    details = checkpoint(
        items.selectExpr(*group_keys, *detail_columns).fillna(
            0, ["days_overdue", "open_usd"]
        )
    )
    ranked = rank_rows(
        details,
        group_keys,
        "days_overdue",
        descending=True,
        totals={"source_total": "open_usd"},
    )
    return ranked.selectExpr(*group_keys, "position", *detail_columns, "source_total")


def get_applied_rates(items: DataFrame, policy: Policy) -> DataFrame:
    """Return the rate applied to the most overdue item per ledger and currency, plus a USD rate of 1."""
    foreign_items = items.filter(
        is_in("currency", policy.payable_currencies)
    ).selectExpr(
        "ledger", "currency", "rate", "ifnull(days_overdue, 0) AS days_overdue"
    )
    applied_rates = first_per_key(
        foreign_items, ["ledger", "currency"], ["-days_overdue", "rate"]
    )
    usd_rates = create_dataframe(
        items.sparkSession,
        [("AR", USD, 1.0), ("AP", USD, 1.0)],
        "ledger string, currency string, rate double",
    )
    return applied_rates.selectExpr(
        "ledger", "currency", "round(rate, 6) AS rate"
    ).union(usd_rates)


def compute_overdue_percentiles(items: DataFrame) -> DataFrame:
    """Compute approximate percentiles of days overdue per ledger and source, using bounded-size sketches."""
    quantiles = ", ".join(map(str, PERCENTILES.values()))
    grouped = items.filter("days_overdue IS NOT NULL").groupBy("ledger", SOURCE)
    return grouped.agg(
        *parse_expressions(
            "count(*) AS item_count",
            f"approx_percentile(days_overdue, array({quantiles}), {PERCENTILE_ACCURACY}) AS found",
        )
    ).selectExpr(
        "ledger",
        SOURCE,
        "item_count",
        *(f"found[{i}] AS {name}" for i, name in enumerate(PERCENTILES)),
    )
