"""Exact near-duplicate detection by Jaccard similarity of word n-grams, with no false negatives.

Intersection sizes are the product of the document-by-shingle incidence matrix and its transpose.
The product is computed in row blocks, skipping pairs that size-based bounds rule out. At threshold
t, a set of n shingles can have at most (1 - t) n shingles, its *slack*, missing from a similar set.

1. Screening: a set with more unique shingles than its slack has no match. Counting one hash range
   is enough to prune most documents, so their remaining shingles are never shuffled.
2. Prefix filtering: two similar sets share one of their slack + 1 rarest shingles, their *prefixes*.
   Boilerplate shared by many documents is not rare, so it generates no candidate pairs.
3. Blocking: each set is assigned to a block of its *pivot*, the most typical set it shares a prefix
   shingle with, and each block is multiplied with itself and its pivot. The cost of connecting a
   large cluster of near-duplicates therefore scales with its size rather than its number of pairs.
4. Merging: where a prefix shingle still spans several components, sets in the smaller ones are
   multiplied with the blocks of the larger. This finds every remaining link between components.

Counting links per document requires multiplying all blocks of a component. Each set is first
reduced to its symmetric difference with the component's *core*, the shingles in a majority of its
sets. This preserves all pairwise distances and shrinks a near-duplicate to a few shingles.

Shingles are compared by 64-bit hashes.
"""

import re
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tallymill.functions.columns import derive, parse_expressions
from tallymill.llm.components import connected_components
from tallymill.llm.corpus import KEY, document_key, replace_text
from tallymill.llm.overlap_product import compute_hamming_distances, spanning_links
from tallymill.operators.joins import left_join_null_safe, broadcast_if_small
from tallymill.sources.scratch import store_with_metrics, stored

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TEXT_CHUNK_PATTERN = re.compile(rb"(?s).{1,1000000}\S*")
# The screened hash range covers this multiple of a set's slack, so unmatched sets rarely pass by chance.
_SCREEN_MARGIN = 5 / 3
_PROFILE_SCHEMA = "struct<digest: binary, n_shingles: bigint, screened: array<bigint>>"
_BLOCK_KEYS = ["pivot", "block"]
_SMALL_SET_COUNT = 32
_RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length in words, and the minimum Jaccard similarity, in percent, for two sets to be linked."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "A shingle needs a word, and min_percent must be from 1 to 100"
            )

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Return the sorted, distinct hashes of a text's shingles."""
        chunks = (
            match[0].lower().split()
            for match in _TEXT_CHUNK_PATTERN.finditer(text or b" ")
        )
        word_hashes = np.concatenate(
            [np.fromiter(map(xxh3_64_intdigest, chunk), np.uint64) for chunk in chunks]
        )
        hashes = word_hashes
        for n in range(1, min(self.shingle_words, word_hashes.size)):
            hashes = hashes[:-1] * _HASH_MULTIPLIER + word_hashes[n:]
        sorted_hashes = np.sort(hashes).view(np.int64)
        return np.concatenate(
            [
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            ]
        )

    def profile(self, text: bytes | None) -> tuple[bytes, int, np.ndarray]:
        """Return the digest and size of the text's shingle set, and its shingles in the screened hash range."""
        shingles = self.shingles(text)
        fraction = min(_SCREEN_MARGIN * (100 - self.min_percent) / 100, 1)
        return (
            xxh3_128_digest(shingles),
            shingles.size,
            shingles[shingles.view(np.uint64) < int(fraction * 2**64)],
        )

    def slack(self) -> str:
        return f"n_shingles * {100 - self.min_percent} DIV 100"


@dataclass(frozen=True)
class BlockingConfig:
    """Approximate limits on sets and shingles per block. Blocks are also capped at one task's share of the sets.

    These settings do not affect the result.
    """

    sets: int = 1024
    shingles: int = 1 << 19


def jaccard_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    blocking: BlockingConfig = BlockingConfig(),
    *,
    count_links: bool = False,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the smallest id in its connected component) for each row.

    Texts of any length are split in full on ASCII whitespace, with A to Z lowercased. A text shorter
    than one shingle counts as a single shingle. A null or blank text has an empty set and matches
    nothing. Duplicate rows are treated like any other duplicates. Rows with a null id are matched,
    but are skipped when choosing the component id. Other columns are ignored, and empty input
    returns no rows.

    `count_links` adds `n_links`, the exact number of other rows similar to each row. Pairs are never
    materialized as rows, but the cost becomes quadratic in the number of distinct sets per component.
    """
    keyed = docs.select("doc_id", document_key().alias(KEY), "text")
    profiled = replace_text(keyed, similarity.profile, "set", _PROFILE_SCHEMA)
    profiles = stored(
        profiled.select(
            "doc_id", KEY, "set.*", F.monotonically_increasing_id().alias("node")
        )
    )

    candidates = stored(_select_candidate_sets(profiles, similarity))
    texts = keyed.join(broadcast_if_small(candidates.select(KEY, "node")), KEY).select(
        "node", "text"
    )
    rows = stored(
        replace_text(
            texts.dropDuplicates(["node"]),
            similarity.shingles,
            "shingles",
            "array<bigint>",
        )
    )
    prefixes, metrics = store_with_metrics(
        _build_prefix_index(rows, similarity), n_sets="approx_count_distinct(node)"
    )
    sets_per_task = max(
        metrics["n_sets"]
        // int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _SMALL_SET_COUNT,
    )
    components = _find_components(
        rows,
        prefixes,
        similarity,
        replace(blocking, sets=min(blocking.sets, sets_per_task)),
    )

    members = derive(
        candidates.join(components, "node", "left"), component="ifnull(component, node)"
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    id_lookup = broadcast_if_small(
        left_join_null_safe(members, component_ids, ["component"]).select(
            "digest", "component_id"
        )
    )
    clustered = derive(
        left_join_null_safe(profiles, id_lookup, ["digest"]),
        component_id="ifnull(component_id, doc_id)",
    )
    if not count_links:
        return clustered.select(*_RESULT_COLUMNS)
    copy_counts = profiles.groupBy("digest").agg(F.count("*").alias("n_copies"))
    link_counts = _count_links(
        stored(members.join(copy_counts, "digest")), rows, similarity, blocking
    )
    return left_join_null_safe(clustered, link_counts, ["digest"]).selectExpr(
        *_RESULT_COLUMNS, "ifnull(n_links, 0) AS n_links"
    )


def _select_candidate_sets(
    profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct sets that may have an exact or near duplicate, with a `node` id and a representative document."""
    by_shingle = profiles.select(
        "node", F.explode("screened").alias("shingle")
    ).groupBy("shingle")
    singletons = by_shingle.agg(
        *parse_expressions("count(*) AS n_holders", "min(node) AS node")
    ).filter("n_holders = 1")
    with_counts = profiles.filter("n_shingles > 0").join(
        singletons.groupBy("node").count(), "node", "left"
    )
    return (
        with_counts.filter(f"ifnull(count, 0) <= {similarity.slack()}")
        .groupBy("digest")
        .agg(
            *parse_expressions(
                "min(node) AS node", "min(doc_id) AS first_id", f"min({KEY}) AS {KEY}"
            )
        )
    )


def _build_prefix_index(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per `node` and prefix `shingle` that also occurs in another set.

    If the shingle is the rarest one a pair shares, only later shingles can add to the overlap. This gives
    `reach`, an upper bound on the matching set's size. `oddness` is the fraction of shingles unique to the set.
    """
    postings = rows.selectExpr(
        "node", "bigint(size(shingles)) AS n_shingles", "explode(shingles) AS shingle"
    )
    frequencies = postings.groupBy("shingle").count().filter("count > 1")
    shared = left_join_null_safe(
        postings, frequencies.hint("merge"), ["shingle"]
    ).filter("count IS NOT NULL")
    by_frequency = shared.groupBy("node", "n_shingles").agg(
        F.expr("sort_array(collect_list(struct(count, shingle))).shingle AS shared")
    )
    prefix = f"slice(shared, 1, int(greatest({similarity.slack()} + 1 - (n_shingles - size(shared)), 0)))"
    exploded = by_frequency.selectExpr(
        "node",
        "n_shingles",
        "size(shared) AS n_shared",
        f"posexplode({prefix}) AS (n, shingle)",
    )
    percent = similarity.min_percent
    return exploded.selectExpr(
        "node",
        "shingle",
        "n_shingles",
        f"bigint(n_shared - n) * {100 + percent} DIV {percent} - n_shingles AS reach",
        "1 - n_shared / n_shingles AS oddness",
    )


def _find_components(
    rows: DataFrame,
    prefixes: DataFrame,
    similarity: SimilarityConfig,
    blocking: BlockingConfig,
) -> DataFrame:
    """Return the connected `component` of every `node` in the prefix index."""
    pivots = prefixes.groupBy("shingle").agg(
        F.expr("min(struct(oddness, node)) AS typical")
    )
    by_node = left_join_null_safe(prefixes, pivots, ["shingle"]).groupBy(
        "node", "n_shingles"
    )
    assignments = stored(
        _assign_blocks(
            by_node.agg(F.expr("min(typical).node AS pivot")),
            ["pivot"],
            "block",
            blocking,
        )
    )

    non_pivots = assignments.filter("node != pivot").select(*_BLOCK_KEYS, "node")
    block_nodes = non_pivots.union(non_pivots.select(*_BLOCK_KEYS, "pivot").distinct())
    intra_block_links = _links(
        derive(block_nodes, label="node", is_guest="false", visit="0L"),
        rows,
        similarity,
    )
    members = _relabel_components(
        derive(assignments, component="node"), connected_components(intra_block_links)
    )
    sizes = members.groupBy("component").count()
    members = stored(
        derive(
            left_join_null_safe(members, sizes, ["component"]),
            standing="struct(count, component)",
        ).drop("count")
    )

    probe_side, metrics = store_with_metrics(
        _assign_blocks(
            _find_candidate_blocks(prefixes, members), _BLOCK_KEYS, "visit", blocking
        ),
        rows="count(*)",
    )
    if metrics["rows"]:
        build_side = derive(
            members.join(
                probe_side.select(*_BLOCK_KEYS, "visit").distinct(), _BLOCK_KEYS
            ),
            is_guest="false",
        )
        comparisons = build_side.unionByName(
            derive(probe_side, is_guest="true"), allowMissingColumns=True
        )
        cross_block_links = _links(
            derive(comparisons, label="component"), rows, similarity
        )
        members = _relabel_components(members, connected_components(cross_block_links))
    return members.select("node", "component")


def _find_candidate_blocks(prefixes: DataFrame, members: DataFrame) -> DataFrame:
    """Pair each set with every other block that may contain a match from a larger component."""
    postings = prefixes.join(members.drop("n_shingles"), "node")
    largest = postings.groupBy("shingle").agg(F.max("standing").alias("largest"))
    probes = left_join_null_safe(postings, largest, ["shingle"]).filter(
        "standing < largest"
    )
    block_bounds = postings.groupBy(
        "shingle", F.struct(*_BLOCK_KEYS).alias("host")
    ).agg(
        *parse_expressions(
            "max(standing) AS top_standing",
            "min(n_shingles) AS least_size",
            "max(reach) AS top_reach",
        )
    )
    candidates = probes.join(block_bounds, "shingle").filter(
        "host != struct(pivot, block) AND standing < top_standing AND least_size <= reach AND n_shingles <= top_reach"
    )
    return candidates.select("host.*", "node", "n_shingles", "component").distinct()


def _assign_blocks(
    sets: DataFrame, keys: list[str], name: str, blocking: BlockingConfig
) -> DataFrame:
    """Hash-partition each key's sets into as many blocks as needed, adding the block number as column `name`."""
    load = F.sum(F.greatest("n_shingles", F.lit(blocking.shingles // blocking.sets)))
    block_counts = sets.groupBy(*keys).agg(
        F.ceil(load / blocking.shingles).alias("n_blocks")
    )
    return (
        left_join_null_safe(sets, block_counts, keys)
        .withColumn(name, F.pmod(F.xxhash64("node"), "n_blocks"))
        .drop("n_blocks")
    )


def _links(
    meetings: DataFrame, rows: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return links between the `label`s of similar sets.

    Within each block and `visit`, the probe side (`is_guest`) is compared with the build side.
    If there are no probe rows, the build side is compared with itself.
    """
    blocks = meetings.select(*_BLOCK_KEYS, "visit", "node", "label", "is_guest").join(
        rows.hint("merge"), "node"
    )
    batches = blocks.groupBy(*_BLOCK_KEYS, "visit")
    return batches.applyInArrow(
        lambda sets: _find_similar_pairs(sets, similarity.min_percent),
        "one bigint, other bigint",
    )


def _find_similar_pairs(sets: pa.Table, min_percent: int) -> pa.Table:
    build_side = sets.filter(pc.invert(sets["is_guest"]))
    probe_side = (
        sets.filter(sets["is_guest"]) if len(build_side) < len(sets) else build_side
    )
    pairs = spanning_links(
        probe_side["shingles"].combine_chunks(),
        build_side["shingles"].combine_chunks(),
        min_percent,
    )
    return pa.table(
        {
            "one": probe_side["label"].to_numpy()[pairs[:, 0]],
            "other": build_side["label"].to_numpy()[pairs[:, 1]],
        }
    )


def _relabel_components(members: DataFrame, mapping: DataFrame) -> DataFrame:
    joined = left_join_null_safe(
        members, mapping.toDF("component", "merged"), ["component"]
    )
    return derive(joined, component="ifnull(merged, component)").drop("merged")


def _count_links(
    members: DataFrame,
    rows: DataFrame,
    similarity: SimilarityConfig,
    blocking: BlockingConfig,
) -> DataFrame:
    """Return `n_links` per `digest`: the number of documents with a similar set, excluding the document itself."""
    blocks = stored(
        _assign_blocks(
            stored(_diff_against_core(members, rows)), ["component"], "block", blocking
        )
    )
    component_blocks = blocks.groupBy("component").agg(
        F.collect_set("block").alias("partners")
    )
    repartitioned = left_join_null_safe(
        blocks, component_blocks, ["component"]
    ).repartition("node")
    replicated = derive(repartitioned, partner="explode(partners)").drop("partners")
    block_pairs = derive(
        replicated, low="least(block, partner)", high="greatest(block, partner)"
    )
    partial_counts = block_pairs.groupBy("component", "low", "high").applyInArrow(
        lambda sets: _count_similar(sets, similarity.min_percent),
        "node bigint, n_similar bigint",
    )
    totals = partial_counts.groupBy("node").agg(F.sum("n_similar").alias("n_similar"))
    return members.join(totals, "node", "left").selectExpr(
        "digest", "ifnull(n_similar, n_copies) - 1 AS n_links"
    )


def _diff_against_core(members: DataFrame, rows: DataFrame) -> DataFrame:
    """Return each set's `size` and its symmetric difference with the core as `shingles`, skipping singleton components."""
    sizes = members.groupBy("component").agg(F.count("*").alias("n_sets"))
    clustered = (
        left_join_null_safe(members, sizes, ["component"])
        .filter("n_sets > 1")
        .join(rows.hint("merge"), "node")
    )
    frequencies = (
        derive(clustered, shingle="explode(shingles)")
        .groupBy("component", "n_sets", "shingle")
        .count()
    )
    cores = (
        frequencies.filter("2 * count > n_sets")
        .groupBy("component")
        .agg(F.collect_list("shingle").alias("core"))
    )
    diff_expr = (
        "ifnull(array_except(shingles, core) || array_except(core, shingles), shingles)"
    )
    diffs = left_join_null_safe(
        clustered, cores.hint("merge"), ["component"]
    ).selectExpr(
        "component",
        "node",
        "n_copies",
        "bigint(size(shingles)) AS size",
        f"{diff_expr} AS shingles",
    )
    return derive(diffs, n_shingles="size(shingles)")


def _count_similar(sets: pa.Table, min_percent: int) -> pa.Table:
    """For each set in a block pair, count the similar documents in the other block. A block may be paired with itself."""
    low, high = (
        sets.filter(pc.equal(sets["block"], sets[side])) for side in ("low", "high")
    )
    distances = compute_hamming_distances(
        low["shingles"].combine_chunks(), high["shingles"].combine_chunks()
    )
    size_sums = np.add.outer(low["size"].to_numpy(), high["size"].to_numpy())
    is_similar = (100 + min_percent) * distances <= (100 - min_percent) * size_sums
    counts = [
        pa.table(
            {"node": low["node"], "n_similar": is_similar @ high["n_copies"].to_numpy()}
        )
    ]
    if len(low) < len(sets):
        counts.append(
            pa.table(
                {
                    "node": high["node"],
                    "n_similar": is_similar.T @ low["n_copies"].to_numpy(),
                }
            )
        )
    return pa.concat_tables(counts)
