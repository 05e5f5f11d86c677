"""Hierarchical rollups for drill-down reports: subtotals, row numbering and sort order."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnLike, as_column
from tallymill.operators.joins import left_join_null_safe
from tallymill.operators.measures import sum_columns
from tallymill.operators.ranking import POSITION, number_rows
from tallymill.sources.scratch import checkpoint

ALL = "ALL"


class RollupHierarchy:
    """The levels of a report, each defined by the key columns it adds to its parent level.

    `RollupHierarchy([], ["class"], ["package"])` has a grand total at level 0, classes at level 1 and
    their packages at level 2. Each report row is a *node*. Keys below a node's `level` are null,
    so use `level` to distinguish a subtotal from an actual null key.
    """

    def __init__(self, *levels: Sequence[str]):
        self._added = dict(enumerate(levels))
        self.keys = [key for keys in levels for key in keys]

    def subtotals(self, df: DataFrame, *measures: ColumnLike) -> DataFrame:
        """Compute one node per level and key in a single aggregation. Empty input produces no nodes."""
        grouping_sets = {level: self._keys_through(level) for level in self._added}
        level_cases = " ".join(
            f"WHEN {2 ** (len(self.keys) - len(keys)) - 1} THEN {level}"
            for level, keys in grouping_sets.items()
        )
        return df.groupingSets(list(grouping_sets.values()), *self.keys).agg(
            F.expr(f"CASE grouping_id() {level_cases} END AS level"),
            *map(as_column, measures),
        )

    def rolled_up(self, df: DataFrame, amounts: Sequence[str]) -> DataFrame:
        """Compute `subtotals` for plain sums, optimized for a leaf level with nearly one node per input row.

        The leaf level is aggregated once, and only its parents' totals are expanded into grouping sets.
        """
        *upper_levels, _ = self._added.values()
        parent_rollup = RollupHierarchy(*upper_levels)
        leaves = checkpoint(
            df.groupBy(*self.keys).agg(
                F.lit(len(upper_levels)).alias("level"), *sum_columns(amounts)
            )
        )
        parents = leaves.groupBy(*parent_rollup.keys).agg(*sum_columns(amounts))
        return leaves.unionByName(
            parent_rollup.subtotals(parents, *sum_columns(amounts)),
            allowMissingColumns=True,
        )

    def number_siblings(self, nodes: DataFrame, *order: Column) -> DataFrame:
        """Add a `position` column numbering each parent's children, sorted by `order` and then by key."""
        parent_key_exprs = [
            f"IF(level > {level}, {key}, NULL) AS {key}"
            for level, keys in self._added.items()
            for key in keys
        ]
        children = nodes.withColumn(
            "_parent", F.expr(f"struct(level, {', '.join(parent_key_exprs)})")
        )
        numbered_df = number_rows(
            children, ["_parent"], [*order, *map(F.asc_nulls_last, self.keys)]
        )
        return numbered_df.withColumn(POSITION, F.expr(f"int({POSITION})")).drop(
            "_parent"
        )

    def depth_first(self, nodes: DataFrame) -> tuple[DataFrame, list[Column]]:
        """Return the nodes with any required helper columns, and sort keys that put parents before children.

        Siblings are ordered by `position` if that column exists, and otherwise by key.
        """
        has_position = POSITION in nodes.columns
        df = self._with_ancestor_positions(nodes) if has_position else nodes
        sort_keys = []
        for level, keys in self._added.items():
            sort_keys.append(F.expr(f"level >= {level}"))
            if has_position and keys:
                sort_keys.append(F.col(f"_position_{level}"))
            sort_keys.extend(map(F.asc_nulls_last, keys))
        return df, sort_keys

    def _with_ancestor_positions(self, nodes: DataFrame) -> DataFrame:
        """Add ancestor positions, propagating them on keys alone so that the wide rows are joined only once."""
        *upper_levels, leaf_level = [
            level for level, keys in self._added.items() if keys
        ]
        nodes = checkpoint(nodes)
        path_dfs, path_df = [], None
        for level in upper_levels:
            level_df = nodes.filter(f"level = {level}")
            level_df = level_df.selectExpr(
                *self._keys_through(level), f"{POSITION} AS _position_{level}"
            )
            path_df = (
                level_df
                if path_df is None
                else left_join_null_safe(
                    level_df, path_df, self._keys_through(level - 1)
                )
            )
            path_dfs.append(path_df.withColumn("_anchor", F.lit(level)))
        keyed_nodes = nodes.selectExpr(
            "*",
            f"{POSITION} AS _position_{leaf_level}",
            f"least(level, {leaf_level - 1}) AS _anchor",
        )
        positions = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), path_dfs
        )
        return left_join_null_safe(
            keyed_nodes, positions, ["_anchor", *self._keys_through(leaf_level - 1)]
        )

    def _keys_through(self, last_level: int) -> list[str]:
        return [
            key
            for level, keys in self._added.items()
            if level <= last_level
            for key in keys
        ]


def with_overall(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Emit each row twice, with `output_column` set to its `column` value and to ALL, for side-by-side totals."""
    return df.withColumn(output_column, F.explode(F.array(column, F.lit(ALL))))
