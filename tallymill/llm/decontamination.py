"""Detect and remove benchmark contamination in training text using word n-gram overlap.

Words are runs of digits, ASCII letters and non-ASCII characters, with only A-Z lowercased.
Each benchmark item yields all its n-grams of `window_words` words; a shorter item yields a single n-gram.
"""

import math
import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import derive
from tallymill.llm.corpus import (
    KEY,
    bind,
    document_key,
    unique_column_name,
    join_document_results,
)
from tallymill.operators.joins import left_join_null_safe, broadcast_if_small
from tallymill.sources.scratch import checkpoint

NGRAM_SIZE = 13
MAX_HIT_PERCENT = 5
# Approximate maximum number of hashes per broadcast set. Larger benchmarks need one corpus scan per set.
HASHES_PER_SET = 4_000_000

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = f"[^{_SEPARATORS}]+"


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = NGRAM_SIZE,
    hashes_per_set: int = HASHES_PER_SET,
) -> DataFrame:
    """Return one row per document with its n-gram overlap with `benchmark` (`item_id`, `text`).

    The result is the `overlaps` input of the functions below. `n_words` is the word count, `hit_words`
    the sorted zero-based positions of words in any match, and `item_ids` the sorted ids of matched items.
    Texts are never truncated, and null text has no words. Items without words yield no n-grams, and items
    with a null id match but are not listed. Duplicate rows and extra columns in either input are ignored.
    An empty benchmark matches nothing, and an empty corpus returns no rows.

    The corpus is filtered map-side against a broadcast set of n-gram hashes. Only the candidate
    matches are shuffled, to be verified by exact word comparison.
    """
    ngrams = checkpoint(_build_benchmark_ngrams(benchmark, window_words))
    counts_by_length = dict(ngrams.groupBy("length").count().collect()) or {
        window_words: 1
    }
    lengths = sorted(counts_by_length)
    n_sets = math.ceil(sum(counts_by_length.values()) / hashes_per_set)
    hash_sets = (
        ngrams.select("hash").filter(F.pmod("hash", n_sets) == n) for n in range(n_sets)
    )
    candidates = reduce(
        DataFrame.union,
        (
            checkpoint(_find_candidate_ngrams(docs, hashes, lengths))
            for hashes in hash_sets
        ),
    )

    verified = left_join_null_safe(
        candidates.filter("length > 0"), ngrams.select("window", "items"), ["window"]
    )
    hits = derive(
        verified.filter("items IS NOT NULL"),
        places="sequence(start, start + length - 1)",
    )
    return (
        hits.unionByName(candidates.filter("length = 0"), allowMissingColumns=True)
        .groupBy(KEY, "n_words")
        .agg(
            _collect_array_union(F.col("places")).alias("hit_words"),
            _collect_array_union(F.col("items")).alias("item_ids"),
        )
    )


def measure_contamination(
    docs: DataFrame, overlaps: DataFrame, max_hit_percent: int = MAX_HIT_PERCENT
) -> DataFrame:
    """Add or overwrite `n_words`, `n_hit`, `item_ids` and `contaminated`, preserving all other columns.

    A document is contaminated if it has matches and they cover at least `max_hit_percent` percent of its words.
    """
    metrics = derive(
        overlaps,
        n_hit="bigint(size(hit_words))",
        contaminated=_is_heavily_contaminated(max_hit_percent),
    )
    return join_document_results(
        docs,
        metrics.select(KEY, "n_words", "n_hit", "item_ids", "contaminated"),
        lambda result: result,
    )


def drop_contaminated(
    docs: DataFrame, overlaps: DataFrame, max_hit_percent: int = MAX_HIT_PERCENT
) -> DataFrame:
    """Drop the rows that `measure_contamination` would flag as contaminated, leaving the rest unchanged."""
    key_col = unique_column_name(docs, "_key")
    contaminated_keys = broadcast_if_small(
        overlaps.filter(_is_heavily_contaminated(max_hit_percent)).select(
            F.col(KEY).alias(key_col)
        )
    )
    return docs.join(contaminated_keys, document_key() == F.col(key_col), "left_anti")


def remove_hit_words(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Remove matched words and their trailing punctuation and whitespace from `text`, keeping every row."""

    def clean_text(overlap: Column) -> Column:
        def join_unmatched(tokens: Column) -> Column:
            unmatched_indices = F.array_except(
                F.sequence(F.lit(0), F.size(tokens) - 1), overlap["hit_words"]
            )
            return F.array_join(F.transform(unmatched_indices, lambda i: tokens[i]), "")

        tokens = F.regexp_extract_all(
            "text", F.lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0
        )
        cleaned = F.concat(
            F.regexp_extract("text", f"^[{_SEPARATORS}]*", 0),
            bind(tokens, join_unmatched),
        )
        return F.struct(
            F.when(overlap.isNotNull(), cleaned).otherwise(F.col("text")).alias("text")
        )

    return join_document_results(
        docs, overlaps.filter("size(hit_words) > 0"), clean_text
    )


def _build_benchmark_ngrams(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct n-gram (`window`) with its `length`, `hash` and source `items`."""
    items = _with_words(benchmark.select("item_id", "text")).filter("size(words) > 0")
    starts = items.withColumn(
        "length", F.least(F.size("words"), F.lit(window_words))
    ).withColumn("start", F.explode(F.expr("sequence(0, size(words) - length)")))
    ngrams = starts.groupBy(
        _ngram_text().alias("window"), "length", _ngram_hash().alias("hash")
    )
    return ngrams.agg(F.sort_array(F.collect_set("item_id")).alias("items"))


def _find_candidate_ngrams(
    docs: DataFrame, hashes: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    """Return the n-grams in `docs` of the given `lengths` whose hash is in `hashes`.

    An empty sentinel n-gram at the end of each text always matches, so the same scan yields every word count.
    """
    tokenized = _with_words(docs.select(document_key().alias(KEY), "text"))
    starts = tokenized.withColumn(
        "start", F.explode(F.expr("sequence(0, size(words))"))
    )
    spans = derive(
        derive(starts, length=F.explode(F.lit(list(lengths)))),
        length="IF(start < size(words), length, 0)",
    )
    ngrams = spans.filter("start + length <= size(words)").withColumn(
        "hash", _ngram_hash()
    )
    lookup_hashes = hashes.union(
        docs.sparkSession.sql("SELECT xxhash64(CAST(array() AS array<bigint>))")
    )
    return ngrams.join(F.broadcast(lookup_hashes), "hash", "left_semi").select(
        KEY,
        F.size("words").cast("bigint").alias("n_words"),
        "start",
        "length",
        _ngram_text().alias("window"),
    )


def _extract_words() -> Column:
    return F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(_WORD_PATTERN), 0)


def _with_words(df: DataFrame) -> DataFrame:
    """Add `words` and their `hashes`. Hashes ignore all case for speed; verification removes false positives."""
    hashes = F.transform("words", lambda word: F.xxhash64(F.lower(word)))
    return df.withColumn("words", _extract_words()).withColumn("hashes", hashes)


def _ngram_hash() -> Column:
    return F.expr("xxhash64(slice(hashes, start + 1, length))")


def _ngram_text() -> Column:
    text = F.expr("concat_ws(' ', slice(words, start + 1, length))")
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _collect_array_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))


def _is_heavily_contaminated(max_hit_percent: int) -> Column:
    return F.expr(
        f"size(hit_words) > 0 AND 100L * size(hit_words) >= {max_hit_percent} * n_words"
    )
