"""Compute the composition of each node in a possibly cyclic graph, where nodes are weighted blends of their inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallymill.functions.columns import derive, parse_expressions
from tallymill.operators.joins import left_join_null_safe
from tallymill.operators.profile import union_all
from tallymill.sources.scratch import checkpoint, store_with_metrics

# Prevents weights from underflowing on long paths, which could leave a node with a total weight of zero.
_MIN_WEIGHT = 1e-300


def compute_origin_shares(
    edges: DataFrame, group_keys: Sequence[str], tolerance: float = 1e-9
) -> DataFrame:
    """Compute each `origin`'s `share` of every `node` it reaches. `edges` has `node`, `input` and a positive `weight`.

    An origin is an input that never appears as a node. Null inputs and cycles with no external
    input represent material of unknown origin, so a node's shares can sum to less than 1. The shares
    are the minimal solution of the blending equations, each accurate to a relative `tolerance`.

    Each node is a weighted sum of terms. An iteration replaces every term that references a node
    with that node's own terms, doubling the path length covered, and eliminates self-references.
    If an iteration increases no share by more than the tolerance, neither can all later iterations
    combined. The iteration count is therefore logarithmic in the longest path or the slowest-converging
    cycle. Nodes that are fully resolved to origins are stored once and never recomputed.
    """
    edges = checkpoint(edges)
    nodes = edges.selectExpr(*group_keys, "node AS input", "true AS is_node").distinct()
    terms = derive(
        left_join_null_safe(edges, nodes, [*group_keys, "input"]),
        is_node="is_node IS NOT NULL",
        known="0d",
    )
    resolved: list[DataFrame] = []
    while True:
        blends, metrics = store_with_metrics(
            _normalise_terms(terms, group_keys),
            is_open="any(is_node)",
            has_grown=f"any(NOT is_node AND input IS NOT NULL AND weight > known * (1 + {tolerance}))",
        )
        all_blends = union_all([*resolved, blends])
        if not (metrics["is_open"] and metrics["has_grown"]):
            shares = all_blends.filter("NOT is_node AND input IS NOT NULL")
            return shares.selectExpr(
                *group_keys, "node", "input AS origin", "weight AS share"
            )
        resolved.append(blends.filter("NOT is_open"))
        terms = _substitute_terms(blends.filter("is_open"), all_blends, group_keys)


def _normalise_terms(terms: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Drop self-loops, merge terms by node and input, and normalise each node's weights to sum to 1.

    `known` holds the part of each weight found in earlier iterations. Dividing by the sum of the
    remaining terms solves for the self-loop without losing precision when its weight is close to 1.
    """
    node_keys = [*group_keys, "node"]
    merged = (
        terms.filter("node IS DISTINCT FROM input")
        .groupBy(*node_keys, "input", "is_node")
        .agg(*parse_expressions("sum(weight) AS weight", "sum(known) AS known"))
    )
    totals = merged.groupBy(*node_keys).agg(
        *parse_expressions("sum(weight) AS total", "any(is_node) AS is_open")
    )
    return derive(
        left_join_null_safe(merged, totals, node_keys), weight="weight / total"
    ).drop("total")


def _substitute_terms(
    blends: DataFrame, all_blends: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Replace each term in `blends` that references a node with that node's terms from `all_blends`."""
    first_hop = blends.filter("is_node").selectExpr(
        *group_keys, "node", "input AS via", "weight AS part"
    )
    second_hop = all_blends.selectExpr(
        *group_keys, "node AS via", "input", "is_node", "weight"
    )
    expanded = first_hop.join(
        second_hop, ["via", *reversed(group_keys)], "left"
    ).selectExpr(
        *group_keys,
        "node",
        "input",
        "is_node IS TRUE AS is_node",
        f"greatest(part * ifnull(weight, 1), {_MIN_WEIGHT}) AS weight",
        "0d AS known",
    )
    return expanded.unionByName(
        derive(blends.filter("NOT is_node"), known="weight").drop("is_open")
    )
