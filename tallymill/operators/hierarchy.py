"""Flatten parent-child hierarchies into paths."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import MAX_BROADCAST_ROWS
from tallymill.sources.scratch import checkpoint_with_metrics

# Number of joins between checkpoints. With four, successive iterations cover 5, 25, 125, ... levels.
HOPS_PER_PASS = 4


def build_root_paths(edges: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Return one row per root-to-member path, with no depth limit.

    `edges` has `member_id` and `parent_id`, which is null for roots. `group_keys` are the columns
    that identify each tree. The result has those columns, `member_id` and `path`: an array of structs,
    ordered from the root down, containing `member_id` and any additional columns of `edges`.

    A member with multiple parents has multiple paths. Paths never revisit a member, and members
    that are unreachable from any root are dropped.

    Paths are built bottom-up by prepending the partial paths of ancestors (pointer jumping). This keeps
    the iteration count logarithmic in the depth and avoids processing a root's whole subtree in one task.
    """
    struct_fields = ", ".join(
        name for name in edges.columns if name not in (*group_keys, "parent_id")
    )
    paths = edges.selectExpr(
        *group_keys, "member_id", "parent_id", f"array(struct({struct_fields})) AS path"
    )
    can_broadcast = False
    while True:
        parent_paths = paths.toDF(*(f"above_{name}" for name in paths.columns))
        pending = paths.filter("parent_id IS NOT NULL")
        for _ in range(HOPS_PER_PASS):
            pending = _extend_paths(
                pending,
                F.broadcast(parent_paths) if can_broadcast else parent_paths,
                group_keys,
            )
        paths, metrics = checkpoint_with_metrics(
            paths.filter("parent_id IS NULL").union(pending),
            unfinished="count(parent_id)",
            steps="sum(size(path))",
        )
        if not metrics["unfinished"]:
            return paths.drop("parent_id")
        can_broadcast = metrics["steps"] <= MAX_BROADCAST_ROWS


def _extend_paths(
    paths: DataFrame, parent_paths: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Prepend the parent's paths to each incomplete path, dropping orphans and cycles."""
    # Completed paths never match. They are partitioned by their own id to avoid skew on a null join key.
    conditions = [f"{name} = above_{name}" for name in group_keys]
    conditions += [
        "coalesce(parent_id, member_id) = above_member_id",
        "parent_id IS NOT NULL",
    ]
    return (
        paths.join(parent_paths, F.expr(" AND ".join(conditions)), "left")
        .filter(
            "parent_id IS NULL OR NOT arrays_overlap(path.member_id, above_path.member_id)"
        )
        .selectExpr(
            *group_keys,
            "member_id",
            "above_parent_id AS parent_id",
            "IF(above_path IS NULL, path, concat(above_path, path)) AS path",
        )
    )
