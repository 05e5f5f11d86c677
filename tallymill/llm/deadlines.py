"""Earliest-deadline-first (EDF) scheduling over any number of slots, parallelized by slot range.

Implements the tree method of Dekel and Sahni ("Binary Trees and Parallel Scheduling Algorithms", 1983).
An interval of slots schedules the earliest deadlines among its initial backlog and the blocks it
would schedule with no backlog. A bottom-up pass finds the latter for single ranges, then for
intervals of doubling length. A top-down pass then splits each interval's blocks between its halves.

A block that is released and due within one interval is always scheduled there. Each level therefore
keeps only the blocks that cross an interval boundary (at most one per stream and boundary) and an
aggregate count of the rest.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import derive
from tallymill.llm.corpus import bind
from tallymill.sources.scratch import stored

_BLOCK_KEYS = ["stream", "turn"]


def assign_slots(blocks: DataFrame, n_blocks: int, slots_per_range: int) -> DataFrame:
    """Assign each block (`stream`, `turn`, `release`, `deadline`) a `slot`, matching sequential EDF from slot 0.

    Deadline ties go to the lower stream. The blocks must be able to meet their deadlines and
    leave no slot empty. The result does not depend on `slots_per_range`.
    """
    local_slots = _assign_slots_in_ranges(
        derive(blocks, start=_release_interval_sql(slots_per_range)), slots_per_range
    )
    if n_blocks <= slots_per_range:
        return local_slots
    # Force a sort-merge join: Spark underestimates exploded rows and would broadcast them regardless of size.
    flagged = derive(
        blocks.join(local_slots.hint("merge"), _BLOCK_KEYS, "left"),
        fits="slot IS NOT NULL",
        size="1L",
    )
    starts = _compute_interval_starts(
        _get_unresolved_blocks(flagged, slots_per_range), slots_per_range, n_blocks
    )
    return _assign_slots_in_ranges(
        _with_interval_start(blocks, starts, slots_per_range), slots_per_range
    )


def _release_interval_sql(length: int) -> str:
    return f"release - release % {length}"


def _get_unresolved_blocks(blocks: DataFrame, length: int) -> DataFrame:
    """Return blocks that span intervals of `length`, plus a summary row per interval with the `size` of the rest.

    `fits` indicates whether a block would be scheduled in its release interval if there were no backlog.
    """
    start = _release_interval_sql(length)
    crosses_boundary = f"release DIV {length} < (deadline - 1) DIV {length}"
    summary = {
        "stream": "NULL",
        "turn": "NULL",
        "release": start,
        "deadline": f"{start} + 1",
        "fits": "true",
    }
    merged = derive(
        blocks,
        **{
            name: f"IF({crosses_boundary}, {name}, {value})"
            for name, value in summary.items()
        },
    )
    return stored(merged.groupBy(*summary).agg(F.sum("size").alias("size")))


def _compute_interval_starts(
    blocks: DataFrame, length: int, n_blocks: int
) -> DataFrame:
    """Return the `start` of the interval of `length` assigned to each block from `_get_unresolved_blocks`."""
    assigned = derive(blocks, start=_release_interval_sql(2 * length))
    if 2 * length < n_blocks:
        second_half = derive(
            assigned,
            stop=f"start + {2 * length}",
            contends=f"fits = (release >= start + {length})",
        )
        parent_blocks = _get_unresolved_blocks(
            derive(
                _resolve_slot_contention(second_half, length),
                fits="IF(contends, wins, fits)",
            ),
            2 * length,
        )
        assigned = _with_interval_start(
            blocks,
            _compute_interval_starts(parent_blocks, 2 * length, n_blocks),
            2 * length,
        )
    contends_sql = f"release < start OR (release < start + {length} AND fits)"
    first_half = _resolve_slot_contention(
        derive(assigned, stop=f"start + {length}", contends=contends_sql), length
    )
    return stored(
        first_half.filter("stream IS NOT NULL").selectExpr(
            *_BLOCK_KEYS, "IF(wins, start, stop) AS start"
        )
    )


def _with_interval_start(
    blocks: DataFrame, starts: DataFrame, length: int
) -> DataFrame:
    return derive(
        blocks.join(starts, _BLOCK_KEYS, "left"),
        start=f"ifnull(start, {_release_interval_sql(length)})",
    )


def _resolve_slot_contention(blocks: DataFrame, n_slots: int) -> DataFrame:
    """Add `wins`, which is true if a block flagged `contends` gets one of the `n_slots` slots before `stop`.

    Each window partition holds only a few boundary-crossing blocks per stream and two summary rows.
    """
    by_deadline = Window.partitionBy("stop").orderBy("deadline", *_BLOCK_KEYS)
    cumulative_size = F.sum(F.expr("IF(contends, size, 0)")).over(by_deadline)
    return blocks.withColumn("wins", F.col("contends") & (cumulative_size <= n_slots))


def _assign_slots_in_ranges(blocks: DataFrame, slots_per_range: int) -> DataFrame:
    """In deadline order, assign each block the first free `slot` in its range at or after its release, if any.

    Each range begins at `start`. Free and assigned slots are tracked in strings, which are cheaper to update than arrays.
    """

    def schedule_block(state: Column, block: Column) -> Column:
        def reserve_slot(position: Column) -> Column:
            free = F.overlay(state["free"], F.lit("x"), position)
            taken = F.concat_ws(
                " ",
                state["taken"],
                F.concat_ws(",", block["stream"], block["turn"], position - 1),
            )
            return F.when(
                position > 0, F.struct(free.alias("free"), taken.alias("taken"))
            ).otherwise(state)

        return bind(
            F.position(F.lit("."), state["free"], block["earliest"] + 1), reserve_slot
        )

    block_sql = (
        "struct(deadline, stream, turn, int(greatest(release - start, 0)) AS earliest)"
    )
    # Rows are small but expensive to process, so set the partition count to stop AQE from coalescing them.
    n_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = blocks.repartition(n_partitions, "start").groupBy("start")
    by_deadline = ranges.agg(F.expr(f"sort_array(collect_list({block_sql})) AS blocks"))
    initial_state = F.struct(
        F.repeat(F.lit("."), slots_per_range).alias("free"), F.lit("").alias("taken")
    )
    entries = F.regexp_extract_all(
        F.aggregate("blocks", initial_state, schedule_block)["taken"], F.lit(r"\S+"), 0
    )
    assignments = by_deadline.select("start", F.explode(entries).alias("entry"))
    parsed = derive(assignments, entry="CAST(split(entry, ',') AS array<bigint>)")
    return parsed.selectExpr(
        "entry[0] AS stream", "entry[1] AS turn", "start + entry[2] AS slot"
    )
