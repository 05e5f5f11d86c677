"""Publish the sales tables to the Spark catalog so that analysts can query them by name."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tallymill.concurrency import map_concurrently
from tallymill.plans.storage import Target
from tallymill.plans.warehouse import Warehouse
from tallymill.policy import Policy
from tallymill.sales.line_audit import invoice_line_outcomes
from tallymill.sources.catalog import BucketSpec
from tallymill.sources.scratch import checkpoint_with_metrics
from tallymill.sources.tables import (
    CatalogTables,
    OverlaidTables,
    Tables,
    site_join_keys,
)

# Maps each published input table to its join key, which is also used for bucketing.
SALES_INPUTS = {
    "trade_lines": "doc_num",
    "doc_headers": "doc_num",
    "parties": "party_key",
    "products": "product_key",
}


class MartReconciliationError(Exception):
    """Raised when a published mart's row count does not reconcile with its inputs."""


@dataclass(frozen=True)
class Schemas:
    """Catalog schema names for the input tables, lookups and mart."""

    inputs: str = "silver"
    lookups: str = "reference"
    marts: str = "gold_sales"


def publish_sales(
    inputs: Tables,
    target: Target,
    schemas: Schemas,
    now: datetime,
    policy: Policy,
    num_buckets: int | None = None,
) -> DataFrame:
    """Overwrite the sales inputs in the catalog, build `invoiced_lines` from them, and audit every invoice line.

    `num_buckets` defaults to the number of shuffle partitions. Returns the `invoice_line_outcomes`,
    or raises `MartReconciliationError` if they do not reconcile with the mart's row count.
    """
    spark = target.spark
    num_buckets = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def publish_input(name: str) -> None:
        df = inputs.read(name)
        target.schema(schemas.inputs).replace(
            name, df, BucketSpec(site_join_keys(df, SALES_INPUTS[name]), num_buckets)
        )

    map_concurrently(spark, SALES_INPUTS, publish_input)
    lookups_df = target.schema(schemas.lookups).replace(
        "lookups", inputs.read("lookups")
    )
    catalog_tables = OverlaidTables(
        {"lookups": lookups_df}, CatalogTables(spark, schemas.inputs)
    )
    warehouse = Warehouse(catalog_tables, catalog_tables, now, policy)
    published_count = (
        target.schema(schemas.marts)
        .replace("invoiced_lines", warehouse.invoiced_lines)
        .count()
    )

    outcomes_df, metrics = checkpoint_with_metrics(
        invoice_line_outcomes(
            *map(catalog_tables.read, SALES_INPUTS), warehouse.lookups, policy
        ),
        rows="coalesce(sum(mart_rows), 0)",
    )
    if metrics["rows"] != published_count:
        raise MartReconciliationError(
            f"invoiced_lines has {published_count} rows, but its inputs give {metrics['rows']}"
        )
    return outcomes_df
