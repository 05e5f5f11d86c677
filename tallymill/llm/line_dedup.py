"""Corpus-wide deduplication of lines or paragraphs."""

from collections.abc import Iterable, Sequence
from itertools import chain
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnLike, as_column
from tallymill.llm.corpus import (
    KEY,
    document_key,
    make_batch_udf,
    text_hash,
    join_document_results,
)
from tallymill.llm.text_units import SEPARATORS, TextUnits, TextSegmenter
from tallymill.operators.selection import first_per_key

_RESULT_SCHEMA = "struct<text: string, n_removed: bigint, removed_chars: bigint, removed: array<struct<start: int, end: int>>>"


def remove_repeated_units(
    docs: DataFrame,
    *,
    unit: str = "line",
    min_words: int = 5,
    sentence_words: int | None = 8,
    passage_words: int = 20,
    run_words: int = 50,
    rank: Sequence[ColumnLike] = (),
) -> DataFrame:
    """Keep only the first occurrence in the corpus of every line or paragraph of at least `min_words` words.

    Units are compared by their words, ignoring case, Unicode form, whitespace, quotes and sentence
    punctuation. Signs and symbols are significant, so +5 does not match -5. Shorter units, such as
    headings and closing braces, are never removed on their own. Occurrences are ordered by `rank`,
    then by id (ascending, nulls last), then by position in the text.

    To detect passages embedded in a line, each sentence of at least `sentence_words` words is also
    a unit. A shorter sentence forms two units, extended to `passage_words` words with the preceding
    and the following sentences respectively, so it is removed only if its context is duplicated too.
    Finally, every run of `run_words` words contributes a content-defined window covering over three
    quarters of the run. Duplicate passages of that length are therefore always detected, regardless
    of alignment or punctuation; by default at most 11 words remain at either end.
    Set `sentence_words` to None to disable sentence and window units.

    A text with words but no other units is treated as one unit, so it is deduplicated at any length.

    Every row is returned with its deduplicated `text` and `removed`, the non-overlapping spans
    deleted from the original text. `n_removed` and `removed_chars` are their count and total length.
    A null text stays null. Rows with the same id and text count as one document and get the same
    result. Added columns overwrite existing ones of the same name and all others are preserved.
    Empty input returns no rows. Very long texts are normalised in chunks and need a few times their
    own size in memory.

    To avoid skew, units shared by many documents are reduced to one row per task before the shuffle.
    Only first occurrences are joined back to their documents, so such units are never a join key.
    """
    segmenter = TextSegmenter(
        SEPARATORS[unit], min_words, sentence_words, passage_words, run_words
    )
    digests_udf = make_batch_udf(
        lambda texts: (units.digests() for units in segmenter.cut(texts)),
        "array<binary>",
    )
    dedup_udf = make_batch_udf(
        lambda texts, firsts: map(
            _remove_duplicate_units, segmenter.cut(texts), firsts
        ),
        _RESULT_SCHEMA,
    )

    sort_keys = {f"rank_{n}": as_column(value) for n, value in enumerate(rank)}
    sort_keys |= {"doc_id": F.col("doc_id"), "text_hash": text_hash()}
    keyed = docs.select(
        *(value.alias(name) for name, value in sort_keys.items()), "text"
    )
    units = keyed.select(
        *sort_keys, F.posexplode(digests_udf("text")).alias("place", "digest")
    )
    first_occurrences = first_per_key(units, ["digest"], [*sort_keys, "place"])
    positions = first_occurrences.groupBy("doc_id", "text_hash").agg(
        F.collect_list("place").alias("places")
    )
    doc_results = positions.select(
        document_key(F.col("text_hash")).alias(KEY), "places"
    )
    return join_document_results(
        docs, doc_results, lambda result: dedup_udf("text", result["places"])
    )


def _remove_duplicate_units(
    units: TextUnits, firsts: list[int] | None
) -> tuple[Any, ...]:
    """Build a result row by removing all units except `firsts`, the indices of corpus-wide first occurrences."""
    text = units.text
    duplicates = np.delete(units.spans, firsts or [], axis=0)
    removed = [
        (start, _find_removal_end(text, start, end))
        for start, end in _merge_spans(sorted(zip(*duplicates.T.tolist())))
    ]
    bounds = [0, *chain.from_iterable(removed), None]
    deduped_text = text and "".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return (
        deduped_text,
        len(removed),
        sum(end - start for start, end in removed),
        removed,
    )


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge adjacent or overlapping spans. The input must be sorted by start offset."""
    merged: list[list[int]] = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _find_removal_end(text: str, start: int, end: int) -> int:
    """Return the end offset of a removal, including the trailing newline only if the span starts a line."""
    if start == 0 or text[start - 1] == "\n":
        return end + (text[end - 1] != "\n" and text.startswith("\n", end))
    return start + len(text[start:end].rstrip("\n"))
