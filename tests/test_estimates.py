"""Tests that compare approximate queries and model predictions with exact results or baselines."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallymill.aging.queries import approx_overdue_percentiles
from tallymill.masters.segment_model import compute_holdout_accuracy, suggest_segments
from tallymill.plans.warehouse import Warehouse
from tallymill.sales.queries import approx_customer_reach
from tallymill.sales.reach import customer_reach
from tallymill.sources.literals import create_dataframe
from tallymill.sql_definitions import definition
from tests.building import assert_rows
from tests.comparison import run_sql


@pytest.fixture(scope="module")
def data(data_root):
    return f"{data_root}/sf0.01"


def test_customer_reach_is_within_five_percent(spark, data):
    exact = {
        row[:4]: row[4:] for row in run_sql(definition("exact_customer_reach"), data)[1]
    }
    estimated = {
        tuple(row[:4]): row[4:] for row in approx_customer_reach(spark, data).collect()
    }
    assert estimated.keys() == exact.keys()
    for group_key, (line_count, customer_count) in exact.items():
        assert estimated[group_key][0] == line_count
        assert estimated[group_key][1] == pytest.approx(customer_count, rel=0.05, abs=2)


def test_customer_reach_is_accurate_at_high_cardinality(spark):
    sales = spark.range(400_000).selectExpr(
        "'SALES' AS kind",
        "IF(id < 200000, 'US', 'EU') AS source_database",
        "string(id % 100000) AS cust_code",
        "string(NULL) AS reporting_segment",
        "202601 + int(id % 3) AS year_period",
    )
    assert customer_reach(sales).filter("level = 0").first().customers == pytest.approx(
        200_000, rel=0.05
    )


def test_overdue_percentiles_are_within_rank_tolerance(spark, data):
    days_by_group = defaultdict(list)
    items_sql = f"SELECT ledger, source_database, days_overdue FROM ({definition('aged_items')}) ORDER BY ALL"
    for ledger, source, overdue in run_sql(items_sql, data)[1]:
        if overdue is not None:
            days_by_group[ledger, source].append(overdue)
    rows = approx_overdue_percentiles(spark, data).collect()
    assert len(rows) == len(days_by_group)
    for ledger, source, count, *percentiles in rows:
        assert count == len(days_by_group[ledger, source])
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            ranks = [
                rank
                for rank, overdue in enumerate(days_by_group[ledger, source], start=1)
                if overdue == value
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.01 * count + 1
            )


def test_segment_suggestions_beat_baseline_without_label_leakage(spark, data):
    product_master = Warehouse.open(spark, data).product_master
    labelled = product_master.filter("product_segment IS NOT NULL").selectExpr(
        "product_key % 5 = 0", "upper(product_class)", "product_segment"
    )
    train_counts, holdout = defaultdict(Counter), []
    for is_test, product_class, segment in labelled.collect():
        if is_test:
            holdout.append((product_class, segment))
        else:
            train_counts[product_class][segment] += 1
    mode_by_class = {
        product_class: counts.most_common(1)[0][0]
        for product_class, counts in train_counts.items()
    }
    baseline = sum(
        mode_by_class.get(product_class) == segment
        for product_class, segment in holdout
    ) / len(holdout)

    suggestions = suggest_segments(product_master)
    assert compute_holdout_accuracy(suggestions) > baseline + 0.1
    masked = product_master.withColumn(
        "product_segment", F.expr("IF(product_key % 5 = 0, 'SPOILED', product_segment)")
    )
    columns = "source_database product_key suggested_segment"
    assert_rows(
        suggest_segments(masked.repartition(5)),
        columns,
        suggestions.select(*columns.split()).collect(),
    )


@pytest.mark.parametrize(
    ("labels", "suggested"), [(["B", "B", "A"], "B"), ([None], None)]
)
def test_unseen_product_falls_back_to_most_frequent_segment_or_null(
    spark, labels, suggested
):
    train_rows = [("US", 1, label, "Gum", "FINISHED", "Resins") for label in labels]
    products = create_dataframe(
        spark,
        [*train_rows, ("US", 2, None, None, None, None)],
        """source_database string, product_key bigint, product_segment string,
        product_name string, product_class string, product_division string""",
    )
    unseen = suggest_segments(products).filter("product_key = 2")
    assert_rows(unseen, "role suggested_segment", [("UNLABELLED", suggested)])
