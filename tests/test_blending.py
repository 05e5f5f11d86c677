"""Tests for origin shares in blends, verified by solving the equivalent linear system."""

import random

import pytest

from tallymill.operators.blending import compute_origin_shares
from tallymill.sources.literals import create_dataframe
from tests.comparison import solve_origin_shares


def collect_origin_shares(spark, recipes):
    df = create_dataframe(
        spark,
        [(1, *recipe) for recipe in recipes],
        "site int, node int, input int, weight double",
    )
    return {
        (row.node, row.origin): row.share
        for row in compute_origin_shares(df, ["site"]).collect()
    }


def test_shares_match_linear_solver_on_cyclic_graph(spark):
    rng = random.Random(6)
    inputs = [None, *range(50)]
    recipes = [
        (node, rng.choice(inputs), rng.uniform(0.1, 9))
        for node in range(40)
        for _ in range(node % 3 + 1)
    ]
    assert collect_origin_shares(spark, recipes) == pytest.approx(
        solve_origin_shares(recipes), rel=1e-7, abs=0
    )


def test_slow_cycles_converge_and_tiny_shares_are_preserved(spark):
    origin, other_origin = -1, -2
    # The five-node cycle consumes almost only its own rework. The chain dilutes the origin 1000x per step.
    cycle = [(n, (n + 1) % 5, 1e4) for n in range(5)] + [
        (0, origin, 1.0),
        (0, other_origin, 3.0),
    ]
    chain = [(n, n + 1 if n < 29 else origin, 1.0) for n in range(10, 30)] + [
        (n, other_origin, 999.0) for n in range(10, 30)
    ]
    closed_loops = [
        (50, 51, 1.0),
        (51, 50, 1.0),
        (52, 52, 1.0),
        (53, 50, 1.0),
        (53, 52, 1.0),
        (53, origin, 2.0),
    ]
    shares = collect_origin_shares(spark, [*cycle, *chain, *closed_loops])
    assert [shares[n, origin] for n in range(5)] == pytest.approx([0.25] * 5, rel=1e-8)
    assert shares[10, origin] == pytest.approx(1e-60, rel=1e-8, abs=0)
    assert {pair: share for pair, share in shares.items() if pair[0] >= 50} == {
        (53, origin): 0.5
    }


def test_empty_input_returns_no_shares(spark):
    assert collect_origin_shares(spark, []) == {}
