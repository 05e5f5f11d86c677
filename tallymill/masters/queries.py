"""Named queries on master data."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallymill.masters import dimensions
from tallymill.masters.segment_model import compute_holdout_accuracy, suggest_segments
from tallymill.plans.warehouse import Warehouse
from tallymill.sources.scratch import checkpoint

log = logging.getLogger(__name__)


def customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with their group and segment, including the budget placeholder customer."""
    return Warehouse.open(spark, data_dir).customer_master


def product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with the segment read from their source's custom field slot."""
    return Warehouse.open(spark, data_dir).product_master.select(
        "source_database",
        "product_key",
        "product_code",
        "product_name",
        "product_class",
        "product_division",
        "product_segment",
    )


def masters_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned customers and products, deduplicated by source and code to prevent join fan-out."""
    warehouse = Warehouse.open(spark, data_dir)
    return dimensions.masters_by_code(
        warehouse.customers_by_code, warehouse.products_by_code
    )


def team_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned lookup table that maps customer groups to sales teams."""
    return dimensions.team_lookup(Warehouse.open(spark, data_dir).lookups)


def product_segment_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a segment for every product and log the holdout accuracy."""
    suggestions = checkpoint(
        suggest_segments(Warehouse.open(spark, data_dir).product_master)
    )
    log.info(
        "Accuracy of segment suggestions on TEST products: %s",
        compute_holdout_accuracy(suggestions),
    )
    return suggestions
