"""Suggest segments for unlabelled products, which are otherwise reported under the catch-all segment.

The model is naive Bayes over a product's class, division and name tokens. Counts are kept in a
DataFrame, so the vocabulary size is unbounded. Weights are summed as decimals, so predictions
are deterministic regardless of aggregation order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import derive
from tallymill.operators.joins import left_join_null_safe, broadcast_if_small
from tallymill.operators.selection import first_per_key
from tallymill.sources.scratch import checkpoint
from tallymill.sources.tables import SOURCE

# Hold out one in every N labelled products to measure accuracy.
HOLD_OUT_EVERY = 5
# Smoothing pseudocount per feature, distributed across segments in proportion to their size.
PRIOR_PRODUCTS = 5

_DESCRIPTION_COLUMNS = ["product_name", "product_class", "product_division"]
_FEATURES = r"""
    explode(array_union(
        regexp_extract_all(ifnull(product_name, ''), r'[\p{L}\p{N}]+', 0),
        array('class:' || ifnull(product_class, ''), 'division:' || ifnull(product_division, ''))
    )) AS feature
"""


def suggest_segments(product_master: DataFrame) -> DataFrame:
    """Return every product with its `role` (TRAIN, TEST or UNLABELLED) and a `suggested_segment`.

    The model is fitted on TRAIN rows only. Products with no features seen in training fall back to
    the most frequent training segment.
    """
    role_expr = f"""
        CASE WHEN product_segment IS NULL THEN 'UNLABELLED'
             WHEN product_key % {HOLD_OUT_EVERY} = 0 THEN 'TEST' ELSE 'TRAIN' END AS role
    """
    text_exprs = [f"upper({name}) AS {name}" for name in _DESCRIPTION_COLUMNS]
    products = checkpoint(
        product_master.selectExpr(
            SOURCE, "product_key", "product_segment", role_expr, *text_exprs
        )
    )
    training = products.filter("role = 'TRAIN'").withColumnRenamed(
        "product_segment", "segment"
    )
    counts = training.groupBy("segment").agg(F.expr("count(*) AS products"))
    priors = counts.select(
        "segment",
        (F.col("products") / training.groupBy().count().scalar()).alias("share"),
    )
    majority_segment = counts.agg(
        F.expr("min_by(segment, struct(-products, segment))")
    ).scalar()

    predictions = _predict(
        products.select(*_DESCRIPTION_COLUMNS).distinct(),
        _compute_feature_log_odds(training, priors),
    )
    suggestions = derive(
        left_join_null_safe(products, predictions, _DESCRIPTION_COLUMNS),
        suggested_segment=F.coalesce("segment", majority_segment),
    )
    return suggestions.selectExpr(
        SOURCE, "product_key", "product_segment", "role", "suggested_segment"
    )


def compute_holdout_accuracy(suggestions: DataFrame) -> float | None:
    """Return the prediction accuracy on TEST products, or None if there are none."""
    accuracy_expr = "avg(int(suggested_segment <=> product_segment))"
    return suggestions.filter("role = 'TEST'").selectExpr(accuracy_expr).first()[0]


def _compute_feature_log_odds(training: DataFrame, priors: DataFrame) -> DataFrame:
    """Compute the log-odds weight of each (feature, segment) pair seen in training."""
    counts = (
        training.selectExpr("segment", _FEATURES).groupBy("feature", "segment").count()
    )
    weight_expr = f"cast(log1p(count / ({PRIOR_PRODUCTS} * share)) AS decimal(18,9))"
    return broadcast_if_small(
        derive(left_join_null_safe(counts, priors, ["segment"]), weight=weight_expr)
    )


def _predict(descriptions: DataFrame, feature_weights: DataFrame) -> DataFrame:
    scores = (
        descriptions.selectExpr(*_DESCRIPTION_COLUMNS, _FEATURES)
        .join(feature_weights, "feature")
        .groupBy(*_DESCRIPTION_COLUMNS, "segment")
        .agg(F.expr("sum(weight) + ln(max(share)) AS score"))
    )
    return first_per_key(scores, _DESCRIPTION_COLUMNS, ["-score", "segment"]).drop(
        "score"
    )
