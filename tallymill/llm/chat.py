"""Convert conversations to training examples: one per reply, with all earlier turns as context.

A turn is formatted as `<|im_start|>role\\ntext<|im_end|>\\n`. Within the text, `<` and `|` separated by
zero or more backslashes are escaped with an extra backslash, so text cannot inject a special token and
the original can always be recovered. Roles are URL-encoded, which leaves plain names unchanged.

The total size of a conversation's examples is quadratic in its length. They are therefore delta-encoded
by `build_reply_segments`, which keeps each turn once, and rebuilt on read by `reconstruct_examples`.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import derive, parse_expressions
from tallymill.llm.corpus import bind
from tallymill.operators.joins import left_join_null_safe, broadcast_if_small
from tallymill.operators.scan import with_running_values
from tallymill.sources.scratch import stored

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
SLICE_BYTES = 64 << 20
PART_CHARS = 1 << 18


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def expand_replies(turns: DataFrame, *, reply_role: str = "assistant") -> DataFrame:
    """Explode rows of `conv_id`, `turn`, `role` and `text` into one `trainable` example per reply.

    An example's `text` is the conversation's first `n_turns` turns, with no limit, ending with the
    reply. The loss mask, from `loss_start` to `loss_end`, covers only the reply's text. Trailing
    turns without a reply produce an extra example that is not `trainable`, so the example flagged
    `is_last` always contains the full conversation.

    Turns are ordered by `turn` (nulls last), then by role and text. Duplicate rows are kept, a null
    role or text is treated as empty, and text is never truncated. Rows with a null `conv_id` form one
    conversation, other columns are ignored, and empty input produces no examples.

    The output of `build_reply_segments` is written to the shared directory, and the examples are read back from there.
    """
    return reconstruct_examples(
        stored(build_reply_segments(turns, reply_role=reply_role))
    )


def build_reply_segments(
    turns: DataFrame, *, reply_role: str = "assistant", slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Delta-encode the `expand_replies` examples for storage: each holds only the text added since the previous one.

    An example's full text is the concatenation of its conversation's `addition` values up to its own
    `n_turns`. The earlier additions make up its first `context_chars` characters.
    """
    normalized = derive(
        turns.select("conv_id", "turn", "role", "text").fillna("", ["role", "text"]),
        is_reply=F.col("role") == reply_role,
    )
    formatted_turn = F.concat(
        F.lit(TURN_START),
        F.url_encode("role"),
        F.lit("\n"),
        escape(F.col("text")),
        F.lit(TURN_END),
    )
    with_offsets = with_running_values(
        normalized,
        ["conv_id"],
        [F.asc_nulls_last("turn"), "role", "text"],
        sums={
            "place": "1",
            "offset": F.length(formatted_turn),
            "example": "int(is_reply)",
        },
        size="64L + octet_length(text)",
        slice_size=slice_bytes,
    )
    loss_end = f"max(offset + length(shown)) - {len(TURN_END)}"
    segments = (
        with_offsets.withColumn("shown", formatted_turn)
        .groupBy("conv_id", "example")
        .agg(
            *parse_expressions(
                "max(place) + 1 AS n_turns",
                "min(offset) AS context_chars",
                "array_join(sort_array(collect_list(struct(place, shown))).shown, '') AS addition",
                "any(is_reply) AS trainable",
                rf"ifnull(max(IF(is_reply, offset + instr(shown, '\n'), NULL)), {loss_end}) AS loss_start",
                f"{loss_end} AS loss_end",
            )
        )
    )
    return segments.drop("example")


def reconstruct_examples(
    segments: DataFrame, part_chars: int = PART_CHARS
) -> DataFrame:
    """Rebuild the `expand_replies` examples from stored `build_reply_segments` output, which is scanned several times.

    Examples are bucketed by segment start offset into ranges of `part_chars` characters, so a long
    conversation is distributed across many tasks.
    """
    bucketed = derive(segments, part=f"context_chars DIV {part_chars}")
    last_parts = broadcast_if_small(
        bucketed.filter("part > 0")
        .groupBy("conv_id")
        .agg(F.max("part").alias("last_part"))
    )
    with_last_part = left_join_null_safe(bucketed, last_parts, ["conv_id"]).fillna(
        0, ["last_part"]
    )
    segments_agg = F.expr(
        "sort_array(collect_list(struct(n_turns, trainable, loss_start, loss_end, addition))) AS own"
    )
    single_part = (
        with_last_part.filter("last_part = 0")
        .groupBy("conv_id", "part", "last_part")
        .agg(segments_agg)
    )
    multi_part = (
        with_last_part.filter("last_part > 0")
        .groupBy("conv_id", "part", "last_part")
        .agg(segments_agg)
    )
    context_chunks = multi_part.filter("part < last_part").selectExpr(
        "conv_id",
        "struct(part, array_join(own.addition, '') AS text) AS piece",
        "explode(sequence(part + 1, last_part)) AS later_part",
    )
    contexts = context_chunks.groupBy("conv_id", F.col("later_part").alias("part")).agg(
        F.expr("array_join(sort_array(collect_list(piece)).text, '') AS context")
    )
    with_context = left_join_null_safe(
        multi_part, contexts.hint("merge"), ["conv_id", "part"]
    )
    examples = single_part.unionByName(
        with_context, allowMissingColumns=True
    ).selectExpr(
        "conv_id",
        "context",
        "part = last_part AS ends",
        "own.addition AS additions",
        "posexplode(own) AS (n, example)",
    )
    return examples.selectExpr(
        "conv_id",
        "example.n_turns",
        "concat_ws('', context, slice(additions, 1, n + 1)) AS text",
        "example.trainable",
        "int(example.loss_start) AS loss_start",
        "int(example.loss_end) AS loss_end",
        "ends AND n = size(additions) - 1 AS is_last",
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation back into its original turns, as structs of `role` and `text`."""

    def parse_turn(turn: Column) -> Column:
        return bind(
            F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), "\n", 2),
            lambda fields: F.struct(
                F.url_decode(fields[0]).alias("role"), unescape(fields[1]).alias("text")
            ),
        )

    return F.transform(
        F.array_remove(F.split(text, re.escape(TURN_END)), ""), parse_turn
    )


def loss_text() -> Column:
    """Return the unescaped text covered by the loss mask of an `expand_replies` row."""
    return unescape(F.expr("substring(text, loss_start + 1, loss_end - loss_start)"))
