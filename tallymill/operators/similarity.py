"""Fuzzy joins by edit distance for short strings, such as manually entered codes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_LENGTH = 32


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    texts: tuple[str, str],
    max_distance: int,
    prefix_length: int = PREFIX_LENGTH,
) -> DataFrame:
    """Join rows with equal `keys` whose `texts` columns (left, right) are within `max_distance` edits.

    The output `distance` is the Levenshtein distance in code points. Nulls never match.

    Uses symmetric deletion: matching strings, and their prefixes, become equal after deleting up to
    `max_distance` characters from each. Candidates are joined on the hashed deletion variants of their
    first `prefix_length` characters, then verified on the full strings. The prefix length only caps the
    number of join keys per string and never causes missed matches. Unlike n-grams, these keys stay
    selective for codes like C000123, so candidates scale with the result rather than the cross product.
    """
    if max_distance < 0:
        raise ValueError("max_distance must not be negative")

    def build_blocking_keys(df: DataFrame, text_column: str) -> DataFrame:
        variant_hashes = _hash_deletion_variants(
            F.left(text_column, F.lit(prefix_length)), max_distance
        )
        return (
            df.select(*keys, text_column)
            .dropna()
            .distinct()
            .withColumn("_remnant", F.explode(variant_hashes))
        )

    left_text, right_text = texts
    candidates = build_blocking_keys(left, left_text).join(
        build_blocking_keys(right, right_text), ["_remnant", *keys]
    )
    scored_df = candidates.select(
        *keys,
        left_text,
        right_text,
        F.levenshtein(left_text, right_text, max_distance).alias("distance"),
    )
    matches = scored_df.filter("distance >= 0").distinct()
    return left.join(matches, [left_text, *keys]).join(right, [right_text, *keys])


def _hash_deletion_variants(text: Column, max_deletions: int) -> Column:
    """Hash each distinct variant of `text` with up to `max_deletions` characters deleted."""

    def generate_deletions(variant: Column) -> Column:
        positions = F.sequence(F.lit(0), F.length(variant))
        return F.transform(
            positions, lambda i: F.concat(F.left(variant, i), F.substr(variant, i + 2))
        )

    variants = F.array(text)
    for _ in range(max_deletions):
        variants = F.array_distinct(
            F.flatten(F.transform(variants, generate_deletions))
        )
    return F.transform(variants, lambda variant: F.xxhash64(variant))
