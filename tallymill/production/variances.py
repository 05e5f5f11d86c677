"""Allocation of each journal's absorption variance to the packages it produced."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import derive
from tallymill.inventory.stock import with_exact_stock_weight
from tallymill.ledger.postings import MONEY_TYPE
from tallymill.operators.apportionment import apportion
from tallymill.operators.joins import sum_by_key
from tallymill.production.output import batch_receipts, get_journal_keys
from tallymill.sources.lookups import Lookups


def variance_allocation(
    postings: DataFrame, stock_records: DataFrame, lookups: Lookups
) -> DataFrame:
    """Allocate each journal's absorption total (`journal_amount`, in home currency) to its packages by `kg`.

    The `allocated` amounts reconcile to the cent, so they can be posted. A journal with no package
    of positive weight keeps its full amount in a single row, flagged as `unallocated`.
    """
    journal_keys = get_journal_keys(postings)
    grouped_postings = lookups.listed(
        postings, "absorption_account", "account_num"
    ).groupBy(*journal_keys)
    journal_totals = grouped_postings.agg(
        F.expr(f"CAST(ifnull(sum(signed_amount), 0) AS {MONEY_TYPE}) AS journal_amount")
    )
    receipts = with_exact_stock_weight(batch_receipts(stock_records, lookups), lookups)
    package_weights = sum_by_key(
        receipts, [*journal_keys, "prod_pkg_code"], "kg", "kg"
    ).filter("kg > 0")
    allocation_basis = derive(
        journal_totals.join(package_weights, journal_keys[::-1], "left"),
        weight="ifnull(kg, 1)",
    )
    allocations = apportion(
        allocation_basis,
        journal_keys,
        amount="journal_amount",
        weight="weight",
        name="allocated",
        ties=["prod_pkg_code"],
    )
    return allocations.selectExpr(
        *journal_keys,
        "prod_pkg_code",
        "kg",
        "journal_amount",
        "allocated",
        "kg IS NULL AS unallocated",
    )
