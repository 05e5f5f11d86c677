import random
import re

import numpy as np
import pytest
import xxhash

from tallymill.llm import simhash
from tallymill.llm.components import connected_components
from tallymill.llm.gray_index import GrayIndex, gray_rank
from tallymill.llm.queries import simhash_groups
from tallymill.llm.tables import read_table
from tallymill.sources.literals import create_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    corpus,
    generate_text,
)


def plain_fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def close_pairs(fingerprints, max_distance):
    return {
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    }


def reference_components(edges):
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node |= dict.fromkeys(merged, merged)
    return set(map(frozenset, component_by_node.values()))


def make_clustered_fingerprints():
    """Generate random walks that flip a few bits per step, plus a dense cluster varying only in the top 11 bits."""
    rng = random.Random(5)
    fingerprints = {rng.getrandbits(11) << 53 for _ in range(150)}
    for _ in range(25):
        fingerprint = rng.getrandbits(64)
        for _ in range(15):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))
            )
            fingerprints.add(fingerprint)
    return np.array(sorted(fingerprints), np.uint64)


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 77, 2**40 + 5, 2**64 - 1], np.uint64)
    assert (gray_rank(ranks ^ (ranks >> 1)) == ranks).all()


@pytest.mark.parametrize("max_distance", [1, 2, 5])
def test_index_close_pairs_match_brute_force(max_distance):
    fingerprints = make_clustered_fingerprints()
    index = GrayIndex(np.zeros(fingerprints.size), fingerprints)
    pairs = [
        index.leaves[np.stack(batch, axis=1)].tolist()
        for batch in index.close_pairs(max_distance)
    ]
    assert {tuple(sorted(pair)) for batch in pairs for pair in batch} == close_pairs(
        fingerprints.tolist(), max_distance
    )


@pytest.mark.parametrize(("max_distance", "bucket_size"), [(2, 2048), (2, 6), (3, 40)])
def test_splitting_oversized_buckets_preserves_components(
    spark, configure, max_distance, bucket_size
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    fingerprints = make_clustered_fingerprints().view(np.int64).tolist()
    edges = simhash.find_near_duplicate_edges(
        create_dataframe(spark, zip(fingerprints), "fingerprint bigint"),
        max_distance,
        bucket_size,
    )
    assert reference_components(edges.collect()) == reference_components(
        close_pairs(fingerprints, max_distance)
    )


def test_connected_components_on_long_chain_and_large_star(spark):
    edges = [
        *zip(range(200), range(1, 201)),
        *((1000, n) for n in range(1001, 1400)),
        (-1, -2),
        (-2, -1),
    ]
    rows = connected_components(
        create_dataframe(spark, edges, "one bigint, other bigint")
    ).collect()
    assert reference_components(rows) == reference_components(edges)
    assert (len(rows), len({row.component for row in rows})) == (603, 3)


def test_edge_case_fingerprints_match_reference(spark):
    rows = collect_sorted_by_id(
        simhash.near_duplicate_groups(corpus(spark, EDGE_CASE_TEXTS))
    )
    assert [row.fingerprint % 2**64 for row in rows] == list(
        map(plain_fingerprint, EDGE_CASE_TEXTS)
    )
    assert [row.component_id for row in rows[:5]] == [0, 0, 0, 0, 4]


def test_groups_match_brute_force(spark, data_root, tmp_path):
    originals = read_table(spark, f"{data_root}/sf0.001", "documents").select(
        "doc_id", "text"
    )
    near_duplicates = originals.selectExpr("doc_id + 1000", "text || ' more'")
    originals.union(near_duplicates).write.parquet(f"{tmp_path}/documents.parquet")
    docs = collect_sorted_by_id(read_table(spark, str(tmp_path), "documents"))
    fingerprints = {doc.doc_id: plain_fingerprint(doc.text) for doc in docs}
    groups = reference_components(
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", min(group))
        for group in groups
        for doc_id in group
    )
    assert collect_sorted_by_id(simhash_groups(spark, str(tmp_path))) == expected
    assert len(groups) < len(set(fingerprints.values())) < len(docs)


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 5000)
    text_a = generate_text(2, 50)
    text_b = generate_text(3, 50)
    rows = [
        (None, long_text),
        (7, long_text),
        (5, f"{long_text} end"),
        (5, f"{long_text} end"),
        (5, text_a),
        (None, text_b),
        (None, text_b),
    ]
    deduplicated = simhash.drop_near_duplicates(
        create_dataframe(spark, rows, "doc_id bigint, text string")
    ).collect()
    assert sorted(deduplicated, key=str) == sorted([rows[2], rows[4], rows[5]], key=str)
