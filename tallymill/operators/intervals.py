"""Binned range joins and overlap and gap detection for date intervals.

No single bin width suits both a one-week interval and a contract that ends in 9999. Each interval
uses the smallest width of 8, 64, 512, ... days that exceeds its length, so it spans at most two
bins. Each date probes one bin for every width in use.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnLike, as_column, derive
from tallymill.operators.joins import broadcast_if_small
from tallymill.operators.scan import with_running_values
from tallymill.sources.scratch import checkpoint

_BITS_PER_WIDTH = 3
# Sentinel for an unbounded endpoint, in days since the Unix epoch. No date lies beyond it.
_UNBOUNDED_DAY = 1 << 31


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    first: str,
    last: str,
) -> DataFrame:
    """Inner join `points` to `intervals` on `keys` where the date `at` is between `first` and `last`, inclusive.

    A null `first` or `last` is treated as unbounded. Reversed intervals, null keys and a null `at`
    never match. `intervals` is read twice.
    """
    day_ranges = _to_day_numbers(intervals, first, last)
    with_width = derive(
        day_ranges,
        _bits=f"int(ceil(length(bin(_last - _first)) / {_BITS_PER_WIDTH}) * {_BITS_PER_WIDTH})",
    )
    binned = derive(
        with_width, _bin="explode(sequence(_first >> _bits, _last >> _bits))"
    )
    points_with_widths = points.withColumn(
        "_bits", with_width.agg(F.collect_set("_bits")).scalar()
    )
    probes = derive(
        derive(points_with_widths, _bits="explode(_bits)"),
        _bin=f"bigint(unix_date({at})) >> _bits",
    )
    joined = probes.join(binned, ["_bin", "_bits", *reversed(keys)]).filter(
        f"unix_date({at}) BETWEEN _first AND _last"
    )
    return joined.drop("_bin", "_bits", "_first", "_last")


def aggregate_intervals(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    *aggregates: ColumnLike,
    at: str,
    first: str,
    last: str,
) -> DataFrame:
    """Aggregate the matching intervals for each distinct key and date, ready to join back to `points`.

    Points are deduplicated first, so each key and date is joined to the intervals only once.
    """
    joined = interval_join(
        points.select(*keys, at).distinct(),
        intervals,
        keys,
        at=at,
        first=first,
        last=last,
    )
    return broadcast_if_small(
        joined.groupBy(*keys, at).agg(*map(as_column, aggregates))
    )


def compute_coverage(
    intervals: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, ColumnLike],
    *,
    first: str,
    last: str,
) -> DataFrame:
    """Split each key's timeline at interval boundaries and sum `totals` over the intervals covering each span.

    Spans run from `first` to `last` inclusive and are contiguous from the key's earliest start to
    its latest end. Each entry in `totals` sums an integer or decimal value, so it is exactly 0 in
    gaps. Null dates mean unbounded in both input and output. Reversed intervals are ignored, and
    null keys form their own group.

    Uses a sweep line: each interval adds its values on its first day and subtracts them the day after
    its last, and a running sum gives the totals. As a result, n overlapping intervals produce 2n rows
    rather than one per pair. Hot keys are scanned in slices.
    """
    events_expr = "inline(array(struct(_first AS _day, 1 AS _sign), struct(_last + 1 AS _day, -1 AS _sign)))"
    events = derive(_to_day_numbers(intervals, first, last), **totals).selectExpr(
        *keys, *totals, events_expr
    )
    deltas = events.groupBy(*keys, "_day").agg(
        *(F.expr(f"sum(_sign * {name}) AS {name}") for name in totals)
    )
    running_sums = {name: name for name in totals}
    spans = with_running_values(
        checkpoint(deltas), keys, ["_day"], sums=running_sums, lasts={"_start": "_day"}
    )
    return spans.filter("_start IS NOT NULL").selectExpr(
        *keys,
        f"date_from_unix_date(int(nullif(_start, {-_UNBOUNDED_DAY}))) AS {first}",
        f"date_from_unix_date(int(nullif(_day - 1, {_UNBOUNDED_DAY}))) AS {last}",
        *totals,
    )


def _to_day_numbers(intervals: DataFrame, first: str, last: str) -> DataFrame:
    """Add the endpoints as epoch days in `_first` and `_last`, and drop reversed intervals."""
    return derive(
        intervals,
        _first=f"ifnull(bigint(unix_date({first})), {-_UNBOUNDED_DAY})",
        _last=f"ifnull(bigint(unix_date({last})), {_UNBOUNDED_DAY})",
    ).filter("_first <= _last")
