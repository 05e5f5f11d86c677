"""Distributed connected components for graphs of any size."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import left_join_null_safe
from tallymill.sources.scratch import checkpoint, store_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in `edges` (`one`, `other`) with its `component`, identified by a representative node.

    Each iteration assigns every node to its neighbour with the smallest hash (including itself),
    then contracts the resulting groups into the nodes of the next iteration. Comparing hashes rather
    than ids shrinks long chains by a constant factor per iteration. High-degree nodes are partially
    aggregated before each shuffle, and adaptive query execution splits their skewed join partitions.
    """
    mappings = []
    edges, n_edges = _deduplicate_edges(edges)
    for seed in count():
        if not n_edges:
            break
        endpoints = F.array("one", "other")
        min_node = F.when(
            F.xxhash64("one", F.lit(seed)) < F.xxhash64("other", F.lit(seed)),
            endpoints[0],
        ).otherwise(endpoints[1])
        candidates = edges.select(
            F.explode(endpoints).alias("node"), min_node.alias("offer")
        )
        mapping = candidates.groupBy("node").agg(
            F.min_by("offer", F.xxhash64("offer", F.lit(seed))).alias("component")
        )
        mappings.append(checkpoint(mapping))
        edges, n_edges = _deduplicate_edges(
            _relabel(_relabel(edges, "one", mappings[-1]), "other", mappings[-1])
        )

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = checkpoint(_relabel(mapping, "component", components))
    return components


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    normalized = edges.filter("one <> other").selectExpr(
        "least(one, other) AS one", "greatest(one, other) AS other"
    )
    unique_edges, metrics = store_with_metrics(normalized.distinct(), links="count(*)")
    return unique_edges, metrics["links"]


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with its group from `mapping`, leaving unmapped nodes unchanged."""
    joined = left_join_null_safe(df, mapping.toDF(column, "_group"), [column])
    return joined.withColumn(column, F.coalesce("_group", column)).drop("_group")
