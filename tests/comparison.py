"""Test helpers for comparing rows in any order, validating against DuckDB and inspecting query plans."""

import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

Rows = Sequence[Sequence[object]]


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run `sql` in DuckDB over the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that `result` has the columns and rows produced by `sql`, and return the number of rows compared."""
    columns, expected = run_sql(sql, data_dir)
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)
    return len(expected)


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert multiset equality, comparing floats within a tolerance and all other values exactly."""
    unmatched: dict[tuple, list[tuple]] = {}
    for row in expected:
        unmatched.setdefault(_exact_match_key(row), []).append(tuple(row))
    unexpected = []
    for row in map(tuple, actual):
        candidates = unmatched.get(_exact_match_key(row), [])
        match_index = next(
            (
                i
                for i, candidate in enumerate(candidates)
                if _floats_close(row, candidate)
            ),
            None,
        )
        if match_index is None:
            unexpected.append(row)
        else:
            del candidates[match_index]
    missing = [row for rows in unmatched.values() for row in rows]
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {sorted(unexpected, key=repr)[:2]};\n"
        f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:2]}"
    )


def solve_origin_shares(edges: Rows) -> dict[tuple, float]:
    """Compute each origin's share of every reachable node by Gauss-Jordan elimination on (node, input, weight) rows."""
    weights = defaultdict(Counter)
    for node, source, weight in edges:
        weights[node][source] += weight
    equations = {
        node: {name: coef / row.total() for name, coef in row.items()}
        for node, row in weights.items()
    }
    for pivot, terms in equations.items():
        self_coef = terms.pop(pivot, 0)
        terms.update({name: coef / (1 - self_coef) for name, coef in terms.items()})
        for equation in equations.values():
            if factor := equation.pop(pivot, 0):
                equation.update(
                    {
                        name: equation.get(name, 0) + factor * coef
                        for name, coef in terms.items()
                    }
                )
    return {
        (node, name): coef
        for node, terms in equations.items()
        for name, coef in terms.items()
        if name is not None
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if `df` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def _exact_match_key(row: Sequence[object]) -> tuple:
    return tuple(float if isinstance(value, float) else value for value in row)


def _floats_close(actual: tuple, expected: tuple) -> bool:
    return all(
        math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
        for a, b in zip(actual, expected, strict=True)
        if isinstance(a, float)
    )
