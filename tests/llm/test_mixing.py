import math
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallymill.llm.mixing import (
    MixConfig,
    capped_weights,
    mix_sources,
    schedule_sources,
    summarize_sources,
)
from tallymill.sources.literals import create_dataframe
from tests.comparison import get_physical_plan


def sources(spark, sizes):
    names = [name for name, size in sizes.items() for _ in range(size)]
    rows = [(n, f"text {n}", name) for n, name in enumerate(names)]
    return create_dataframe(
        spark, rows, "doc_id bigint, text string, source string"
    ).repartition(3)


def make_weights_df(spark, weights):
    return create_dataframe(spark, weights.items(), "source string, weight double")


def reference_schedule(sizes, weights):
    """Return the source for each slot, earliest deadline first, stopping when the selected source is exhausted."""
    shares = {
        name: Fraction(weight, sum(weights.values()))
        for name, weight in weights.items()
    }
    scheduled_counts, order = Counter(), []
    while True:
        released = [
            name
            for name, share in shares.items()
            if scheduled_counts[name] // share <= len(order)
        ]
        name = min(
            released,
            key=lambda name: (
                math.ceil((scheduled_counts[name] + 1) / shares[name]),
                name,
            ),
        )
        if scheduled_counts[name] == sizes.get(name, 0):
            return order
        scheduled_counts[name] += 1
        order.append(name)


@pytest.mark.parametrize(
    "weights",
    [
        {"a": 5, "b": 3, "c": 2},
        {"a": 23, **dict.fromkeys("bcdefg", 1)},
        {"a": 9, "g": 1},
    ],
)
def test_schedule_is_earliest_deadline_first_and_within_one_block_of_target(
    spark, weights
):
    sizes = {"a": 300, **dict.fromkeys("bcdefg", 50)}
    rows = schedule_sources(
        sources(spark, sizes), make_weights_df(spark, weights)
    ).collect()
    selected_rows = sorted(
        (row for row in rows if row.selected), key=lambda row: row.slot
    )
    assert len(rows) == 600
    assert [(row.slot, row.source) for row in selected_rows] == list(
        enumerate(reference_schedule(sizes, weights))
    )
    assert all(row.release <= row.slot < row.deadline for row in selected_rows)
    scheduled_counts = Counter()
    for n_slots, row in enumerate(selected_rows, start=1):
        scheduled_counts[row.source] += 1
        assert all(
            abs(
                scheduled_counts[name]
                - Fraction(n_slots * weights[name], sum(weights.values()))
            )
            < 1
            for name in weights
        )


def test_size_based_blocks_with_multiple_epochs(spark):
    docs = sources(spark, {"a": 10, None: 100}).withColumn(
        "tokens", F.expr("IF(source = 'a', 5, 10)")
    )
    mixed_df = mix_sources(
        docs,
        make_weights_df(spark, {"a": 0.5, None: 0.5}),
        MixConfig(size="tokens", block_size=10, epochs=2),
    )
    rows = mixed_df.collect()
    assert [row.source for row in rows] == ["a", "a", None] * 10
    assert set(Counter(row.doc_id for row in rows if row.source == "a").values()) == {2}


def test_weight_for_missing_source_raises_with_source_name(spark):
    docs = sources(spark, {"a": 10, "b": 10})
    weights_df = make_weights_df(spark, {"a": 1, "B": 1})
    with pytest.raises(ValueError, match=r"no documents: \['B'\]"):
        schedule_sources(docs, weights_df)
    assert schedule_sources(docs.limit(0), weights_df).collect() == []


def test_schedule_handles_tiny_weight_and_uses_sort_merge_join(spark):
    schedule = schedule_sources(
        sources(spark, {"a": 1000, "b": 1000}),
        make_weights_df(spark, {"a": 0.999999, "b": 0.000001}),
    )
    assert sorted(summarize_sources(schedule).collect()) == [
        ("a", 0.999999, 1000, 0),
        ("b", 0.000001, 0, 1000),
    ]
    assert Counter(row.slot for row in schedule.collect()) == {
        None: 1000,
        **dict.fromkeys(range(1000), 1),
    }
    assert re.search(r"SortMergeJoin \[stream#\d+L, turn#", get_physical_plan(schedule))


@pytest.mark.parametrize(
    ("sizes", "thinned"),
    [
        (
            {
                **{f"s{n}": 1000 for n in range(10)},
                **{f"tiny{n}": 1 for n in range(1000)},
            },
            {},
        ),
        ({"nearly all": 5000, "stray": 1}, {"nearly all": 4999}),
        ({"one": 600, "other": 400}, {}),
        ({"hot": 400, **{f"s{n}": 60 for n in range(10)}}, {"hot": 250}),
    ],
)
def test_default_weights_downsample_only_sources_above_cap(spark, sizes, thinned):
    assert dict(capped_weights(sources(spark, sizes)).collect()) == sizes | thinned


def test_mix_downsamples_only_large_source_and_keeps_small_sources(spark, configure):
    sizes = {"hot": 700, None: 300, **{f"tiny{n}": 1 for n in range(200)}}
    docs = sources(spark, sizes)
    weights_df = capped_weights(docs)
    assert dict(weights_df.collect()) == sizes | {"hot": 300}
    rows = mix_sources(docs, weights_df, MixConfig(range_slots=192)).collect()
    assert Counter(row.source for row in rows) == pytest.approx(
        dict(weights_df.collect()), rel=0.05
    )
    assert Counter(row.source for row in rows if row.source != "hot") == {
        n: sizes[n] for n in sizes if n != "hot"
    }
    configure({"spark.sql.shuffle.partitions": "3"})
    assert mix_sources(docs, weights_df, MixConfig(range_slots=192)).collect() == rows


def test_many_skewed_sources_retain_weights_and_all_documents(spark):
    sizes = {f"s{n:03}": math.ceil(9000 / n**1.5) for n in range(1, 501)}
    total = sum(sizes.values())
    docs = make_weights_df(spark, sizes).selectExpr(
        "source", "explode(sequence(1, int(weight))) AS doc_id", "source AS text"
    )
    rows = sorted(
        schedule_sources(docs, make_weights_df(spark, sizes)).collect(),
        key=lambda row: row.slot,
    )
    assert total > 20_000
    assert [row.slot for row in rows if row.selected] == list(range(total))
    scheduled_counts = Counter()
    for row in rows:
        share = Fraction(sizes[row.source], total)
        assert row.weight == float(share)
        # A source lags its target most just before it is scheduled, and leads it most just after.
        assert row.slot * share - scheduled_counts[row.source] < 1
        scheduled_counts[row.source] += 1
        assert scheduled_counts[row.source] - (row.slot + 1) * share < 1


@pytest.mark.parametrize(("range_slots", "divisor"), [(7, 1), (100, 1000)])
def test_range_partitioned_schedule_matches_sequential_reference(
    spark, range_slots, divisor
):
    weights = {f"s{n * 7 % 30:02}": 211 // n**2 + n % 4 + 1 for n in range(1, 31)}
    sizes = {name: 2 * weight for name, weight in weights.items()}
    weights_df = make_weights_df(
        spark, {name: weight / divisor for name, weight in weights.items()}
    )
    rows = mix_sources(
        sources(spark, sizes), weights_df, MixConfig(range_slots=range_slots)
    ).collect()
    assert [row.source for row in rows] == reference_schedule(sizes, weights)
