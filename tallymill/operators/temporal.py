"""Temporal operators: as-of joins and conversion of change logs to validity intervals."""

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnLike, as_column, derive
from tallymill.operators.joins import left_join_null_safe, broadcast_if_small
from tallymill.operators.profile import union_all
from tallymill.operators.scan import with_running_values
from tallymill.operators.selection import first_per_key, latest_per_key
from tallymill.sources.scratch import checkpoint

Direction = Literal["backward", "forward", "nearest"]

_SORT_ORDERS = {"backward": [F.asc], "forward": [F.desc], "nearest": [F.asc, F.desc]}


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    since: str,
    prefer: Sequence[ColumnLike] = (),
    direction: Direction = "backward",
    max_gap: timedelta | float | None = None,
) -> DataFrame:
    """Left join each row to the latest version with the same `keys` and `since` <= `at`.

    The `forward` direction instead matches the earliest version with `since` >= `at`, and `nearest` picks
    the closer of the two, or the older on a tie. Versions more than `max_gap` from `at` are ignored.

    Every input row appears exactly once, with nulls if unmatched. Null keys and timestamps never
    match. Versions with the same timestamp are deduplicated by keeping the largest `prefer` values,
    nulls last, and then the largest values in their remaining columns.

    Only the distinct keys and timestamps of `df` are merged with the versions, and the result is
    joined back, so the rows of a hot key are never sorted together. `df` is read twice.
    """
    if direction not in _SORT_ORDERS:
        raise ValueError(f"direction must be one of {', '.join(_SORT_ORDERS)}")
    value_columns = versions.drop(*keys).columns
    deduped_versions = latest_per_key(
        versions.dropna(subset=[*keys, since]),
        [*keys, since],
        [*prefer, *value_columns],
    )
    changes = deduped_versions.select(
        *keys, F.col(since).alias(at), F.struct(*value_columns).alias("_version")
    )
    events = checkpoint(
        changes.unionByName(
            df.select(*keys, at).dropna().distinct(), allowMissingColumns=True
        )
    )
    filled_df = union_all(
        with_running_values(
            events,
            keys,
            [sort_order(at), "_version IS NULL"],
            lasts={"_found": "_version"},
        )
        for sort_order in _SORT_ORDERS[direction]
    )
    matches = filled_df.filter("_version IS NULL AND _found IS NOT NULL").select(
        *keys, at, "_found.*"
    )
    gap = F.abs(F.col(at) - F.col(since))
    if max_gap is not None:
        matches = matches.filter(gap <= max_gap)
    if direction == "nearest":
        matches = first_per_key(matches, [*keys, at], [gap, since])
    return left_join_null_safe(df, broadcast_if_small(matches), [*keys, at])


def build_validity_intervals(
    changes: DataFrame, keys: Sequence[str], changed_at: str
) -> DataFrame:
    """Build validity intervals from a change log with one row per key and `changed_at`.

    Each change closes a `version` and supplies its value columns. A version is valid from `valid_from`
    (inclusive, null for the first) to `valid_to` (exclusive). Each key also gets an open-ended
    `is_current` version with null values, so every instant falls in exactly one version per key.
    """
    value_columns = changes.drop(*keys, changed_at).columns
    changes = checkpoint(changes)
    interval_ends = changes.unionByName(
        changes.select(*keys).distinct(), allowMissingColumns=True
    )
    versions = with_running_values(
        interval_ends,
        keys,
        [F.asc_nulls_last(changed_at)],
        sums={"version": "1"},
        lasts={"valid_from": changed_at},
    )
    return derive(
        versions,
        version="int(version + 1)",
        valid_to=changed_at,
        is_current=F.isnull(changed_at),
    ).select(*keys, "version", "valid_from", "valid_to", *value_columns, "is_current")


def filter_valid_at(versions: DataFrame, as_of: ColumnLike) -> DataFrame:
    """Filter the output of `build_validity_intervals` to the version of each key that is valid at `as_of`."""
    as_of = as_column(as_of)
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= as_of)
    return versions.filter(
        has_started & (F.isnull("valid_to") | (F.col("valid_to") > as_of))
    )
