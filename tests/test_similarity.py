"""Test the edit-distance join against a brute-force comparison of all pairs."""

import random
from itertools import product

import pytest

from tallymill.operators.similarity import edit_distance_join
from tallymill.sources.literals import create_dataframe
from tests.building import assert_rows, make_warehouse
from tests.comparison import get_physical_plan


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, start=1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize(
    ("max_distance", "prefix_length"), [(0, 32), (1, 32), (2, 32), (2, 3)]
)
def test_edit_distance_join_matches_brute_force(spark, max_distance, prefix_length):
    rng = random.Random(7)
    left, right = (
        [
            (rng.choice("xy"), "".join(rng.choices("01éè😀", [5, 5, 1, 1, 1], k=n % 9)))
            for n in range(150)
        ]
        for _ in range(2)
    )
    expected = [
        (a, b, edit_distance(a, b))
        for (key_a, a), (key_b, b) in product(left, right)
        if key_a == key_b
    ]
    pairs_df = edit_distance_join(
        create_dataframe(
            spark, [*left, (None, "0"), ("x", None)], "key string, typed string"
        ),
        create_dataframe(
            spark, [*right, (None, "0"), ("x", None)], "key string, known string"
        ),
        ["key"],
        texts=("typed", "known"),
        max_distance=max_distance,
        prefix_length=prefix_length,
    )
    assert_rows(
        pairs_df,
        "typed known distance",
        [pair for pair in expected if pair[2] <= max_distance],
    )
    assert "NestedLoop" not in get_physical_plan(
        pairs_df
    ) and "Cartesian" not in get_physical_plan(pairs_df)


def test_orphan_code_gets_ranked_suggestions_or_single_null_row(spark):
    budget_rows = [
        ("US", "c12", 5),
        ("US", "c12", 2),
        ("US", "C21", 1),
        (None, "C12", 3),
    ]
    warehouse = make_warehouse(
        spark,
        budget_lines=[
            {
                "source_label": source,
                "budget_year": 2026,
                "cust_code": code,
                "rev_1": revenue,
            }
            for source, code, revenue in budget_rows
        ],
        parties=[
            {"source_database": "US", "party_type": "CUSTOMER", "party_code": code}
            for code in ("C12", "C13", "C112")
        ],
    )
    assert_rows(
        warehouse.budget_code_suggestions,
        "orphan_code master_code distance position orphan_revenue",
        [
            ("c12", "C12", 0, 1, 7),
            ("c12", "C112", 1, 2, 7),
            ("c12", "C13", 1, 3, 7),
            ("C21", None, None, None, 1),
            ("C12", None, None, None, 3),
        ],
    )
