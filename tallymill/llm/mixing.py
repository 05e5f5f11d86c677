"""Weighted interleaving of sources using proportionate-fair (Pfair) scheduling.

For a source of weight w, block j (zero-based) is scheduled no earlier than its release slot,
floor(j / w), and before its deadline, ceil((j + 1) / w). Filling each slot with the released block
that has the earliest deadline meets every deadline (Baruah et al., "Proportionate Progress", 1996),
so after any number of slots every source is less than one block from its target share.

The schedule is periodic, with a cycle length equal to the sum of the integer weights. At most one
cycle is computed block by block; each document's slot is then derived from its offset in its source.
"""

import logging
import math
from collections.abc import Container
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnLike, as_column, derive, parse_expressions
from tallymill.llm.deadlines import assign_slots
from tallymill.operators.joins import left_join_null_safe, broadcast_if_small
from tallymill.operators.ranking import POSITION, number_rows
from tallymill.sources.scratch import checkpoint, checkpoint_with_metrics, stored

MAX_SHARE = 0.25

_UNLISTED_STREAM = -1
_DOUBLE_DIGITS = 15
_SLOT_EXPR = "try_add(try_multiply(block DIV quota, cycle), cycle_slot)"
_SCHEDULE_COLUMNS = [
    "weight",
    "epoch",
    "offset",
    "block",
    "release",
    "deadline",
    "slot",
    "selected",
]
_MAX_LOGGED_SOURCES = 20

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MixConfig:
    """Mixing options: sources are shuffled with `seed`, repeated `epochs` times and split into blocks of `block_size`.

    `size` is the expression for a document's size, such as 1 or a token count; null counts as 0.
    `range_slots` is the number of slots assigned per batch, which affects the plan but not the result.
    """

    size: ColumnLike = "1"
    block_size: int = 1
    epochs: int = 1
    range_slots: int = 4096
    seed: int = 0


def capped_weights(
    docs: DataFrame, max_share: float = MAX_SHARE, mix: MixConfig = MixConfig()
) -> DataFrame:
    """Return a target `weight` per `source` that downsamples sources above `max_share` of the corpus to that cap.

    Other sources are weighted by their size, so they are kept in full. Downsampling exists to boost
    those sources, so a large source loses at most their combined size. Adding tiny sources therefore
    leaves sources below the cap unaffected, and reduces one above it by at most the added size.
    """
    sizes, metrics = checkpoint_with_metrics(
        docs.groupBy("source").agg(F.sum(_size(mix)).alias("size")),
        size="coalesce(sum(size), 0)",
    )
    cap = math.ceil(max_share * metrics["size"])
    uncapped_total = (
        sizes.filter(F.col("size") <= cap).agg(F.zeroifnull(F.sum("size"))).scalar()
    )
    return sizes.select(
        "source",
        F.least("size", F.greatest(F.lit(cap), F.col("size") - uncapped_total)).alias(
            "weight"
        ),
    )


def schedule_sources(
    docs: DataFrame, weights: DataFrame, mix: MixConfig = MixConfig()
) -> DataFrame:
    """Assign each row of `docs`, once per `epoch`, a `slot` in the mix defined by `weights` (`source`, `weight`).

    A document belongs to the `block` containing its `offset` within its source. The block's
    `release` and `deadline` and the effective `weight` are also added. The mix ends when the first
    source is exhausted, and rows before that point are marked `selected`. Other rows have a null slot,
    release and deadline, so the cost scales with the number of documents regardless of the weights.

    Each source keeps its own weight. Integer weights are matched exactly, and fractional weights to
    double precision (15 digits of their total). Deadline ties are broken by source name.

    Null is treated as a regular source, duplicate weights are summed, and duplicate rows are all
    counted. The text only seeds the ordering and may be null, empty or very long. Sources without a
    positive weight get no slots. A weighted source with no documents raises a ValueError naming it,
    unless `docs` is empty, which returns no rows. Added columns overwrite existing ones of the same
    name and all others are preserved. Each source is distributed across all tasks.
    """
    return _build_schedule(_with_shuffle_key(docs, mix), weights, mix).select(
        *_restore_input_columns(docs, without=_SCHEDULE_COLUMNS), *_SCHEDULE_COLUMNS
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, mix: MixConfig = MixConfig()
) -> DataFrame:
    """Return the rows selected by `schedule_sources`, unchanged and sorted in training order.

    Scheduling runs on row keys only. The sources with the most dropped rows are logged.
    """
    prepared = _with_shuffle_key(docs, mix)
    non_text_cols = (
        f"own_{n}" for n, name in enumerate(docs.columns) if name != "text"
    )
    keyed = prepared.withColumn("key", F.xxhash64(F.to_json(F.struct(*non_text_cols))))
    schedule = stored(
        _build_schedule(
            stored(keyed.select("source", "size", "draw", "key")), weights, mix
        )
    )
    for summary in (
        summarize_sources(schedule)
        .filter("n_dropped > 0")
        .orderBy(F.desc("n_dropped"))
        .take(_MAX_LOGGED_SOURCES)
    ):
        log.info(
            "The mix keeps %(n_kept)d rows of source %(source)s and drops %(n_dropped)d",
            summary.asDict(),
        )
    positions = schedule.filter("selected").select("draw", "key", "slot", "offset")
    rows = keyed.dropDuplicates(["draw", "key"]).join(
        positions.hint("merge"), ["draw", "key"]
    )
    return rows.orderBy("slot", "offset").select(*_restore_input_columns(docs))


def summarize_sources(schedule: DataFrame) -> DataFrame:
    """Return the `weight` and the kept and dropped row counts for each `source` in a schedule."""
    counts = parse_expressions(
        "count_if(selected) AS n_kept", "count_if(NOT selected) AS n_dropped"
    )
    return schedule.groupBy("source", "weight").agg(*counts)


def _with_shuffle_key(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """Alias the columns of `docs` by position, and add `source`, `size` and the seeded shuffle key `draw`."""
    aliases = (f"own_{n}" for n in range(len(docs.columns)))
    shuffle_key = F.xxhash64(F.lit(mix.seed), "doc_id", "text")
    return docs.select("*", "source", _size(mix), shuffle_key).toDF(
        *aliases, "source", "size", "draw"
    )


def _build_schedule(
    prepared: DataFrame, weights: DataFrame, mix: MixConfig
) -> DataFrame:
    streams = _build_streams(weights)
    # Slices are ranges of the shuffle key, so the slice count affects the plan but not the result.
    slice_bits = (
        4 * int(prepared.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length()
    rows = derive(
        left_join_null_safe(
            prepared, broadcast_if_small(streams.select("source", "stream")), ["source"]
        ),
        stream=f"coalesce(stream, {_UNLISTED_STREAM})",
        slice=f"shiftright(draw, {64 - slice_bits})",
    )
    sizes = rows.groupBy("stream", "slice").agg(F.sum("size").alias("size"))
    slices, metrics = checkpoint_with_metrics(sizes, has_rows="count(*) > 0")
    stream_sizes = streams.join(
        slices.groupBy("stream").agg(F.sum("size").alias("supply")), "stream", "left"
    ).fillna(0)
    if metrics["has_rows"] and (
        empty_sources := stream_sizes.filter("supply = 0")
        .orderBy("stream")
        .take(_MAX_LOGGED_SOURCES)
    ):
        raise ValueError(
            f"Sources have a weight but no documents: {[row.source for row in empty_sources]}"
        )
    n_blocks = f"(supply * {mix.epochs} + {mix.block_size - 1}) DIV {mix.block_size}"
    stream_stats = derive(stream_sizes.drop("source"), n_blocks=n_blocks)
    cycle_slots = _schedule_cycle(stream_stats, mix.range_slots).hint("merge")
    first_missing_blocks = derive(
        stream_stats, block="n_blocks", turn="n_blocks % quota"
    )
    end_slot = (
        first_missing_blocks.join(cycle_slots, ["stream", "turn"])
        .agg(F.min(F.expr(_SLOT_EXPR)))
        .first()[0]
    )

    blocks = (
        _with_offset(rows, slices)
        .join(broadcast_if_small(stream_stats.drop("n_blocks")), "stream", "left")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(mix.epochs - 1))))
        .withColumn("offset", F.expr("offset + epoch * supply"))
        .withColumn("block", F.expr(f"offset DIV {mix.block_size}"))
        .withColumn("turn", F.expr("block % quota"))
        .join(cycle_slots, ["stream", "turn"], "left")
    )
    flagged = derive(
        blocks,
        weight="quota / cycle",
        selected=f"({_SLOT_EXPR} < {end_slot or 0}) IS TRUE",
    )
    timing_exprs = {"slot": _SLOT_EXPR, **_release_deadline_exprs("block")}
    return derive(
        flagged,
        **{name: f"IF(selected, {expr}, NULL)" for name, expr in timing_exprs.items()},
    )


def _restore_input_columns(
    docs: DataFrame, without: Container[str] = ()
) -> list[Column]:
    """Restore the column names of `docs`, which `_with_shuffle_key` aliases by position to avoid name collisions."""
    return [
        F.col(f"own_{n}").alias(name)
        for n, name in enumerate(docs.columns)
        if name.lower() not in without
    ]


def _size(mix: MixConfig) -> Column:
    return F.greatest(as_column(mix.size).cast("bigint"), F.lit(0))


def _build_streams(weights: DataFrame) -> DataFrame:
    """Assign each source a `stream` id in name order, and convert its weight to an integer `quota` of slots per `cycle`."""
    totals = weights.groupBy("source").agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    is_integral = f"every(weight = rint(weight)) AND sum(weight) < {2**61}"
    valid_weights, metrics = checkpoint_with_metrics(
        totals.filter("weight > 0 AND weight < double('inf')"),
        scale=f"IF({is_integral}, 1, pow(10, {_DOUBLE_DIGITS} - ceil(log10(sum(weight)))))",
    )
    quotas = derive(
        valid_weights,
        quota=F.greatest(
            F.rint(F.col("weight") * metrics["scale"]).cast("bigint"), F.lit(1)
        ),
    )
    with_cycle = quotas.select(
        "source", "quota", quotas.agg(F.sum("quota")).scalar().alias("cycle")
    )
    numbered = number_rows(with_cycle, ["cycle"], [F.asc_nulls_last("source")])
    return checkpoint(numbered.withColumnRenamed(POSITION, "stream"))


def _schedule_cycle(streams: DataFrame, range_slots: int) -> DataFrame:
    """Assign a `cycle_slot` to each `turn` in a stream's quota, stopping when the first stream is exhausted."""
    horizon_expr = (
        f"least({_release_deadline_exprs('least(n_blocks, quota)')['deadline']}, cycle)"
    )
    horizon = streams.selectExpr(f"coalesce(min({horizon_expr}), 0)").first()[0]
    turn_counts, metrics = checkpoint_with_metrics(
        derive(
            streams,
            n_turns=f"({_product(str(horizon), 'quota')} + cycle - 1) DIV cycle",
        ),
        n_turns="coalesce(sum(n_turns), 0)",
    )
    chunks = derive(
        turn_counts, piece=f"explode(sequence(0, n_turns - 1, {range_slots}))"
    )
    n_partitions = int(streams.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    turns = derive(
        chunks.repartition(n_partitions, "stream", "piece"),
        turn=f"explode(sequence(piece, least(piece + {range_slots}, n_turns) - 1))",
    )
    blocks = derive(turns, **_release_deadline_exprs("turn")).select(
        "stream", "turn", "release", "deadline"
    )
    slots = assign_slots(blocks, metrics["n_turns"], range_slots).filter(
        F.col("slot") < horizon
    )
    return stored(slots.withColumnRenamed("slot", "cycle_slot"))


def _release_deadline_exprs(block: str) -> dict[str, str]:
    scaled = _product(block, "cycle")
    return {
        "release": f"{scaled} DIV quota",
        "deadline": f"({scaled} + cycle + quota - 1) DIV quota",
    }


def _product(left: str, right: str) -> str:
    """Return SQL for the exact product of two bigints, using decimals to avoid overflow."""
    return f"CAST({left} AS decimal(19, 0)) * {right}"


def _with_offset(rows: DataFrame, slices: DataFrame) -> DataFrame:
    """Add `offset`: the total size of the stream's preceding slices and of the preceding rows in the same slice."""

    def sum_preceding(window: WindowSpec) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - F.col("size")

    slice_offsets = slices.select(
        "stream",
        "slice",
        sum_preceding(Window.partitionBy("stream").orderBy("slice")).alias("offset"),
    )
    offset_in_slice = sum_preceding(
        Window.partitionBy("slice", "stream").orderBy("draw", "size")
    )
    return rows.join(slice_offsets, ["slice", "stream"]).withColumn(
        "offset", F.col("offset") + offset_in_slice
    )
