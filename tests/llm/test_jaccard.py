import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from tallymill.llm import jaccard
from tallymill.llm.jaccard import BlockingConfig, SimilarityConfig, jaccard_groups
from tallymill.llm.overlap_product import compute_hamming_distances, count_overlaps
from tallymill.llm.queries import near_copy_groups
from tallymill.sql_definitions import definition
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, make_edge_case_corpus


def reference_groups(texts, similarity):
    def extract_shingles(text):
        words = (text or "").encode().lower().split()
        return set(
            zip(*(words[n:] for n in range(min(similarity.shingle_words, len(words)))))
        )

    shingle_sets, component_ids, n_links = (
        list(map(extract_shingles, texts)),
        list(range(len(texts))),
        Counter(),
    )
    for (n, left_set), (m, right_set) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left_set & right_set)
        if overlap and 100 * overlap >= similarity.min_percent * (
            len(left_set) + len(right_set) - overlap
        ):
            n_links.update([n, m])
            merged = {component_ids[n], component_ids[m]}
            component_ids = [
                min(merged) if component_id in merged else component_id
                for component_id in component_ids
            ]
    return [
        (n, len(shingles), component_ids[n], n_links[n])
        for n, shingles in enumerate(shingle_sets)
    ]


def test_near_copy_groups_match_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert (
        assert_matches_sql(
            near_copy_groups(spark, data_dir), definition("near_copy_groups"), data_dir
        )
        == 1000
    )


@pytest.mark.parametrize(
    ("similarity", "blocking"),
    [
        (SimilarityConfig(4, 85), BlockingConfig(sets=5)),
        (SimilarityConfig(1, 60), BlockingConfig(shingles=2000)),
    ],
)
def test_groups_match_all_pairs_comparison(spark, similarity, blocking):
    rng = random.Random(1)
    word_lists = [
        [f"w{rng.randrange(5000)}" for _ in range(size)]
        for size in (8, 40, 60, 90, 200)
    ]
    # Mutate earlier documents so that similarities fall on both sides of the threshold and matches form chains.
    for _ in range(250):
        words = list(rng.choice(word_lists))
        for _ in range(rng.randint(0, 3)):
            position = rng.randrange(len(words) + 1)
            inserted = rng.choices(
                ["x", "Y", f"new{rng.random()}"], k=rng.randint(0, 3)
            )
            words[position : position + rng.randint(0, 2)] = inserted
        word_lists.append(words)
    word_lists += [
        rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(1, 7))
        for _ in range(150)
    ]
    # Boundary case: sharing 17 of 20 shingles gives exactly 85% similarity.
    word_lists += [
        [f"{prefix}{n}" for n in range(size)]
        for prefix, size in [("at", 23), ("at", 20), ("off", 23), ("off", 19)]
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:6],
        f"{EDGE_CASE_TEXTS[-1]} more",
        *map(" ".join, word_lists),
    ]
    groups = jaccard_groups(
        corpus(spark, texts), similarity, blocking, count_links=True
    )
    assert_same_rows(groups.collect(), reference_groups(texts, similarity))


def test_counts_links_in_chain_without_core_when_broadcast_is_disabled(
    spark, monkeypatch, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(jaccard, "broadcast_if_small", lambda df: df)
    chain = [" ".join(f"w{k}" for k in range(n, n + 20)) for n in range(90)]
    texts = [*chain, *chain[::7], "alone", "twice", "Twice", None, None]
    similarity = SimilarityConfig(1, 80)
    groups = jaccard_groups(
        corpus(spark, texts), similarity, BlockingConfig(sets=16), count_links=True
    )
    assert_same_rows(groups.collect(), reference_groups(texts, similarity))


def test_large_group_and_common_passage_do_not_replicate_sets_across_blocks(
    spark, monkeypatch
):
    base = [f"w{n}" for n in range(200)]
    captured_dfs = []
    original_links = jaccard._links
    near_duplicates = [
        " ".join([*base[: n % 200], f"own{n}", *base[n % 200 :]]) for n in range(1500)
    ]
    partial_overlaps = [
        " ".join([*base[:120], *(f"q{n}x{k}" for k in range(40))]) for n in range(1500)
    ]
    monkeypatch.setattr(
        jaccard,
        "_links",
        lambda blocks_df, *args: captured_dfs.append(blocks_df)
        or original_links(blocks_df, *args),
    )
    groups = jaccard_groups(
        corpus(spark, [*near_duplicates, *partial_overlaps]),
        blocking=BlockingConfig(sets=100),
    ).collect()
    assert all(
        row.component_id == (0 if row.doc_id < 1500 else row.doc_id) for row in groups
    )
    assert sum(blocks_df.count() for blocks_df in captured_dfs) < 1600


def test_count_overlaps_handles_rare_and_common_elements():
    rng = random.Random(2)
    sets = [
        {*rng.sample(range(3000), 40), *rng.sample(range(-1500, 0), 700)}
        for _ in range(160)
    ]
    left, right = sets[:70], sets[70:]
    counts = count_overlaps(
        *(pa.array(map(sorted, side), pa.list_(pa.int64())) for side in (left, right))
    )
    assert counts.tolist() == [
        [len(left_set & right_set) for right_set in right] for left_set in left
    ]


@pytest.mark.parametrize(
    ("left", "right"),
    [([[]], [[]]), ([[]], [[1, 2]]), ([[1, 2], [], [2, 3, 4]], [[], [2, 3]])],
)
def test_hamming_distances_handle_empty_sets(left, right):
    distances = compute_hamming_distances(
        *(pa.array(side, pa.list_(pa.int64())) for side in (left, right))
    )
    assert distances.tolist() == [
        [len({*left_set} ^ {*right_set}) for right_set in right] for left_set in left
    ]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = make_edge_case_corpus(spark)
    null_id_docs = docs.filter("doc_id = 5").withColumn("doc_id", docs.doc_id + None)
    rows = (
        jaccard_groups(docs.unionByName(null_id_docs))
        .select("doc_id", "component_id")
        .collect()
    )
    assert_same_rows(
        rows, [*((row.doc_id, row.doc_id) for row in docs.collect()), (None, 5)]
    )
    assert jaccard_groups(docs.limit(0)).collect() == []
    assert jaccard_groups(docs.limit(0), count_links=True).collect() == []
