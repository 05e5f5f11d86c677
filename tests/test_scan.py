"""Test running aggregates over groups split into slices against a plain Python reference loop."""

import random

import pytest
from pyspark.sql import functions as F

from tallymill.operators.scan import with_running_values
from tallymill.sources.literals import create_dataframe
from tests.building import assert_rows


@pytest.mark.parametrize(
    ("within", "slice_size"), [(["key"], 40), (["key"], 10_000), ([], 100)]
)
def test_running_values_match_reference_implementation(spark, within, slice_size):
    rng = random.Random(1)
    keys = rng.choices(["hot", None, "a", "b"], [20, 10, 1, 1], k=600)
    rows = [(key, n, n if rng.random() < 0.02 else None) for n, key in enumerate(keys)]
    expected, state = [], {}
    for key, n, value in reversed(rows):
        group = key if within else "all"
        count, total, last = state.get(group, (0, 0, None))
        expected.append((n, count, total, last))
        state[group] = (
            count + 1,
            total + (value or 0),
            last if value is None else value,
        )
    result_df = with_running_values(
        create_dataframe(spark, rows, "key string, n int, value int").repartition(3),
        within,
        [F.desc("n")],
        sums={"count": "1", "total": "value"},
        lasts={"last": "value"},
        slice_size=slice_size,
    )
    assert_rows(result_df, "n count total last", expected)


def test_skewed_group_of_identical_rows_is_split_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(3000).selectExpr("'same' AS key", "0 AS time")
    partitions = (
        with_running_values(df, ["key"], ["time"], sums={"before": "1"}, slice_size=100)
        .rdd.glom()
        .collect()
    )
    assert sorted(row.before for partition in partitions for row in partition) == list(
        range(3000)
    )
    assert max(map(len, partitions)) < 1200
