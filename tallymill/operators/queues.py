"""Set-based first-in, first-out (FIFO) matching of quantities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import derive
from tallymill.operators.scan import with_running_values
from tallymill.sources.scratch import checkpoint


def match_fifo(
    supply_df: DataFrame, demand_df: DataFrame, keys: Sequence[str], quantity: str
) -> DataFrame:
    """Allocate supply to demand in FIFO order within each key.

    Each side is ordered by its remaining columns, from left to right, whose names must not overlap
    between the two sides. The result has all of those columns plus the matched `quantity`. Unmatched
    remainders have nulls for the other side. Quantities must be integers or decimals, so totals are
    preserved exactly. Non-positive quantities are ignored.

    Running sums map both sides onto one cumulative axis, where each row's end is a boundary. The interval
    between adjacent boundaries belongs to the first supply and demand rows ending at or after its upper bound.
    This yields fewer matches than input rows, avoids joining the two sides, and spreads a hot key across tasks.
    """

    def prepare_side(df: DataFrame, side: str) -> DataFrame:
        payload = F.struct(*df.drop(*keys, quantity).columns)
        return df.filter(F.col(quantity) > 0).select(
            *keys, quantity, F.lit(side).alias("_side"), payload.alias(side)
        )

    union_df = checkpoint(
        prepare_side(supply_df, "_supply").unionByName(
            prepare_side(demand_df, "_demand"), allowMissingColumns=True
        )
    )
    offsets = with_running_values(
        union_df, [*keys, "_side"], ["_supply", "_demand"], sums={"_start": quantity}
    )
    boundaries = derive(
        offsets,
        _mark=f"explode(IF(_start = 0, array({quantity}, 0), array(_start + {quantity})))",
    )
    fill_columns = {"_upper": "_mark", "_giver": "_supply", "_taker": "_demand"}
    intervals = with_running_values(
        checkpoint(boundaries), keys, [F.desc("_mark")], lasts=fill_columns
    )
    return intervals.filter("_upper > _mark").selectExpr(
        *keys, "_giver.*", "_taker.*", f"_upper - _mark AS {quantity}"
    )
