"""Dimension tables built by flattening the cube's account and entity hierarchies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.hierarchy import build_root_paths
from tallymill.operators.selection import first_per_key, filter_latest_load

ROOT_PARENT = -2
ACCOUNT_LEVELS = 14
ENTITY_LEVELS = 12


def hierarchy_paths(hierarchy_edges: DataFrame) -> DataFrame:
    """Return one row per root-to-member path for every hierarchy in the latest load.

    Sorting by `sort_path` gives the cube's display order. `ids` and `names` hold the path's
    members, starting at the root.
    """
    edges = filter_latest_load(hierarchy_edges, "ingested_at").selectExpr(
        "dimension_type",
        "child_id AS member_id",
        f"nullif(parent_id, {ROOT_PARENT}) AS parent_id",
        "child_name AS name",
        "sibling_sort_order AS sort_order",
        "aggregation",
    )
    parents = edges.selectExpr(
        "dimension_type", "parent_id AS member_id", "false AS is_leaf"
    )
    paths = build_root_paths(edges, ["dimension_type"])
    padded_sort_orders = (
        "transform(path.sort_order, sort_order -> lpad(sort_order, 20, '0'))"
    )
    return paths.join(
        parents.distinct(), ["dimension_type", "member_id"], "left"
    ).selectExpr(
        "dimension_type",
        "member_id",
        "element_at(path, -1).name AS member_name",
        "element_at(path, -1).aggregation AS aggregation",
        "size(path) - 1 AS depth",
        f"{_concat_path_sql('cast(path.member_id AS array<string>)', '>')} AS id_path",
        f"{_concat_path_sql('path.name', ' > ')} AS name_path",
        f"{_concat_path_sql(padded_sort_orders, '~')} AS sort_path",
        "ifnull(is_leaf, true) AS is_leaf",
        "path.member_id AS ids",
        "path.name AS names",
    )


def account_dimension(paths: DataFrame) -> DataFrame:
    """Build the chart of accounts, one row per path, with statement type and balance sheet section."""
    label_depths = {"statement_type": 2, "bs_section": 3}
    return _flatten_hierarchy(paths, "Account", label_depths, ACCOUNT_LEVELS)


def entity_dimension(paths: DataFrame) -> DataFrame:
    """Build the entity dimension, in which entities repeat for each consolidation view.

    Filter to one view before joining to facts.
    """
    label_depths = {"consolidation_view": 1, "segment": 2}
    return _flatten_hierarchy(paths, "Entity", label_depths, ENTITY_LEVELS)


def entity_segments(paths: DataFrame, view: str) -> DataFrame:
    """Return one row per entity in a consolidation view, so that joins to facts do not fan out."""
    view_paths = paths.filter("dimension_type = 'Entity'").filter(
        F.expr("get(names, 1)") == view
    )
    entities = view_paths.selectExpr(
        "member_id AS entity_id",
        "member_name AS entity_code",
        "get(names, 2) AS segment",
        "name_path",
        "depth",
        "is_leaf",
        "id_path",
    )
    return first_per_key(entities, ["entity_id"], ["id_path", "name_path"]).drop(
        "id_path"
    )


def _flatten_hierarchy(
    paths: DataFrame, dimension_type: str, label_depths: dict[str, int], num_levels: int
) -> DataFrame:
    """Flatten a hierarchy's top `num_levels` levels into columns, for tools that cannot read arrays."""
    prefix = dimension_type.lower()
    return paths.filter(f"dimension_type = '{dimension_type}'").selectExpr(
        f"member_id AS {prefix}_id",
        f"member_name AS {prefix}_code",
        "depth",
        "is_leaf",
        "id_path",
        "sort_path",
        *(f"get(names, {depth}) AS {label}" for label, depth in label_depths.items()),
        *(
            f"get({field}s, {i}) AS level_{i}_{field}"
            for i in range(num_levels)
            for field in ("id", "name")
        ),
    )


def _concat_path_sql(array_sql: str, separator: str) -> str:
    """Build SQL that concatenates an array. Any null element yields null, as a partial path would be misleading."""
    return f"IF(forall({array_sql}, piece -> piece IS NOT NULL), array_join({array_sql}, '{separator}'), NULL)"
