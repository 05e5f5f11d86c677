import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallymill.operators.hierarchy import build_root_paths
from tallymill.operators.joins import (
    allocate,
    left_join_null_safe,
    broadcast_if_small,
    sum_by_key,
)
from tallymill.operators.measures import pivot_periods, sum_columns
from tallymill.operators.outline import RollupHierarchy
from tallymill.operators.profile import count_nulls
from tallymill.operators.ranking import number_rows, rank_rows
from tallymill.operators.selection import (
    first_per_key,
    filter_latest_load,
    latest_per_key,
)
from tallymill.sources.literals import create_dataframe
from tests.building import assert_rows
from tests.comparison import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with about half its rows in one group, tied values, and null group keys and values."""
    choice = random.Random(7).choice
    groups = ["hot"] * 4 + ["a", "b", "", None]
    values = [*range(12), None]
    return create_dataframe(
        spark,
        [(n, choice(groups), choice(values)) for n in range(900)],
        "id int, g string, v int",
    )


def test_number_rows_matches_row_number_on_skewed_groups(skewed, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    order_by = [F.desc_nulls_last("v"), F.col("id")]
    expected_df = skewed.withColumn(
        "position", F.row_number().over(Window.partitionBy("g").orderBy(*order_by))
    )
    assert_same_rows(
        number_rows(skewed, ["g"], order_by).collect(), expected_df.collect()
    )


@pytest.mark.parametrize("window_rows", [0, 200])
def test_number_rows_matches_row_number_when_some_or_all_groups_are_split(
    skewed, configure, window_rows
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    order_by = [F.desc_nulls_last("v"), F.col("id")]
    expected_df = skewed.withColumn(
        "position", F.row_number().over(Window.partitionBy("g").orderBy(*order_by))
    )
    numbered_df = number_rows(skewed, ["g"], order_by, window_rows)
    assert "_slice" in get_physical_plan(numbered_df)
    assert_same_rows(numbered_df.collect(), expected_df.collect())


def test_small_groups_are_numbered_in_one_shuffle(skewed):
    numbered_df = number_rows(skewed, ["g"], [F.col("id")])
    assert get_physical_plan(numbered_df).count(
        "Exchange"
    ) == 1 and "Join" not in get_physical_plan(numbered_df)
    assert numbered_df.dtypes == [*skewed.dtypes, ("position", "bigint")]


@pytest.mark.parametrize("descending", [False, True])
def test_rank_rows_matches_window_rank(skewed, descending):
    window = Window.partitionBy("g")
    order_by = F.desc_nulls_last("v") if descending else F.asc_nulls_last("v")
    expected_df = skewed.select(
        "*", F.rank().over(window.orderBy(order_by)), F.sum("id").over(window)
    )
    ranked_df = rank_rows(
        skewed, ["g"], "v", descending=descending, totals={"total": "id"}
    )
    assert_same_rows(ranked_df.collect(), expected_df.collect())


def test_null_safe_join_allows_aqe_skew_join_optimization(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "nullif(IF(id % 2 = 0, 0, id), 1) AS k"
    )
    joined_df = left_join_null_safe(df, sum_by_key(df, ["k"], "id", "total"), ["k"])
    assert all(row.total is not None for row in joined_df.collect())
    assert "skew=true" in get_physical_plan(joined_df)


def test_dimension_is_broadcast_only_within_row_limit(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    fact_df = spark.range(100)
    dim_df = spark.range(10)
    assert "BroadcastHashJoin" in get_physical_plan(
        fact_df.join(broadcast_if_small(dim_df, max_rows=10), "id")
    )
    shuffle_join_df = fact_df.join(broadcast_if_small(dim_df, max_rows=9), "id")
    assert "Broadcast" not in get_physical_plan(shuffle_join_df)
    assert shuffle_join_df.count() == 10


def test_allocate_distributes_amounts_by_weight(spark):
    weights_df = create_dataframe(
        spark, [("a", 1.0), ("a", 3.0), ("b", 2.0), ("c", 0.0)], "k string, w double"
    )
    amounts_df = create_dataframe(
        spark, [("a", -8.0), ("c", 5.0), ("d", 1.0)], "k string, amount double"
    )
    allocated_df = allocate(
        weights_df, amounts_df, ["k"], amount="amount", weight="w", name="share"
    )
    expected = [("a", -8.0, -2.0), ("a", -8.0, -6.0), ("b", 0.0, 0.0), ("c", 5.0, 0.0)]
    assert_rows(allocated_df, "k amount share", expected)


def test_first_and_latest_per_key_return_whole_rows_with_nulls_last(spark):
    rows = [
        ("a", None, "u"),
        ("a", 1, None),
        ("a", 1, "x"),
        ("a", 2, None),
        (None, None, "y"),
    ]
    df = create_dataframe(spark, rows, "k string, n int, t string")
    assert_rows(
        first_per_key(df, ["k"], ["n", "t"]),
        "k n t",
        [("a", 1, "x"), (None, None, "y")],
    )
    assert_rows(
        latest_per_key(df, ["k"], ["n", "t"]),
        "k n t",
        [("a", 2, None), (None, None, "y")],
    )


def test_first_per_key_applies_partial_group_limit_before_shuffle(skewed):
    plan = get_physical_plan(first_per_key(skewed, ["g"], ["v"]))
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .* Partial", plan
    )


def test_filter_latest_load_keeps_all_rows_of_latest_load(spark):
    loads_df = create_dataframe(
        spark, [(1, "old"), (2, "new"), (2, "new")], "load int, v string"
    )
    assert_rows(filter_latest_load(loads_df, "load"), "v", [("new",), ("new",)])


def test_rollup_numbers_siblings_and_sorts_parents_first(spark):
    hierarchy = RollupHierarchy([], ["a"], ["b"])
    rows = [("x", "p", 1), ("x", None, 5), ("y", "p", 4), ("y", "q", 4), (None, "p", 7)]
    subtotals_df = hierarchy.subtotals(
        create_dataframe(spark, rows, "a string, b string, v int"), *sum_columns(["v"])
    )
    result_df, order_by = hierarchy.depth_first(
        hierarchy.number_siblings(subtotals_df, F.desc("v"))
    )
    assert result_df.orderBy(*order_by).select(
        "level", "a", "b", "v", "position"
    ).collect() == [
        (0, None, None, 21, 1),
        (1, "y", None, 8, 1),
        (2, "y", "p", 4, 1),
        (2, "y", "q", 4, 2),
        (1, None, None, 7, 2),
        (2, None, "p", 7, 1),
        (1, "x", None, 6, 3),
        (2, "x", None, 5, 1),
        (2, "x", "p", 1, 2),
    ]


def test_rollup_without_positions_sorts_by_keys(spark):
    hierarchy = RollupHierarchy(["a"], ["b"])
    df = create_dataframe(
        spark,
        [(None, "p", 1), ("x", None, 2), ("x", "q", 4)],
        "a string, b string, v int",
    )
    result_df, order_by = hierarchy.depth_first(
        hierarchy.subtotals(df, *sum_columns(["v"]))
    )
    assert result_df.orderBy(*order_by).select("level", "v").collect() == [
        (0, 6),
        (1, 4),
        (1, 2),
        (0, 1),
        (1, 1),
    ]


def test_rollup_of_empty_input_has_no_grand_total(spark):
    assert (
        RollupHierarchy([], ["a"])
        .subtotals(create_dataframe(spark, [], "a string, v int"), *sum_columns(["v"]))
        .isEmpty()
    )


def test_pivot_creates_zero_filled_column_per_distinct_period(spark):
    df = create_dataframe(
        spark,
        [("a", 202601, 1), ("a", 202601, 2), ("b", 202512, 4)],
        "k string, p int, v int",
    )
    pivoted_df = pivot_periods(df, ["k"], "p", "v", newest_first=True)
    assert pivoted_df.columns == ["k", "v_202601", "v_202512"]
    assert_same_rows(pivoted_df.collect(), [("a", 3, 0), ("b", 0, 4)])
    assert pivot_periods(df.limit(0), ["k"], "p", "v").columns == ["k"]


def test_count_nulls_includes_empty_tables(spark):
    df = create_dataframe(spark, [(1, None), (2, 3)], "a int, b int")
    profile_df = count_nulls({"filled": df, "empty": df.limit(0).select("a")})
    assert_same_rows(
        profile_df.collect(),
        [("filled", "a", 2, 0), ("filled", "b", 2, 1), ("empty", "a", 0, 0)],
    )


def enumerate_paths(edges, path=()):
    """Yield every acyclic path from a root using depth-first search."""
    for member, parent in edges:
        if parent == (path[-1] if path else None) and member not in path:
            yield (*path, member)
            yield from enumerate_paths(edges, (*path, member))


def test_root_paths_match_reference_traversal(spark):
    choice = random.Random(3).choice
    graphs = {
        f"tangle {n}": [
            (choice(range(9)), choice([None, *range(10)])) for _ in range(18)
        ]
        for n in range(12)
    }
    graphs["deep"] = [(n, n - 1 if n else None) for n in range(140)]
    graphs["ring without a root"] = [(n, (n + 1) % 30) for n in range(30)]
    graphs["own parent"] = [(1, None), (1, 1), (2, 1), (2, 1)]
    edges_df = create_dataframe(
        spark,
        [(name, *edge) for name, edges in graphs.items() for edge in edges],
        "tree string, member_id int, parent_id int",
    )
    actual = (
        build_root_paths(edges_df, ["tree"]).select("tree", "path.member_id").collect()
    )
    expected = [
        (name, path)
        for name, edges in graphs.items()
        for path in enumerate_paths(edges)
    ]
    assert_same_rows([(name, tuple(path)) for name, path in actual], expected)


def test_root_paths_are_empty_for_empty_input(spark):
    assert build_root_paths(
        create_dataframe(spark, [], "member_id int, parent_id int")
    ).isEmpty()
