import math
import re
from collections import Counter

import numpy as np
import pytest

from tallymill.llm import search as searching
from tallymill.llm.queries import best_documents
from tallymill.llm.score_tiles import Entries, build_item_tiles
from tallymill.llm.search import ScoringConfig, TilingConfig, search
from tallymill.llm.tables import SCHEMAS
from tallymill.sources.literals import create_dataframe
from tallymill.sql_definitions import definition
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, make_edge_case_corpus


def count_terms(text):
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


def reference_search(docs, items, top_k, k1=8, b=75):
    doc_terms = [
        (doc_id, terms) for doc_id, text in docs if (terms := count_terms(text))
    ]
    n_docs = len(doc_terms)
    n_terms = sum(terms.total() for _, terms in doc_terms)
    doc_freq = Counter(term for _, terms in doc_terms for term in terms)

    def compute_bm25(query_terms, terms):
        length_norm = 100 - b + b * terms.total() * n_docs // n_terms
        return sum(
            query_terms[term]
            * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * terms[term] // (1000 * terms[term] + k1 * length_norm))
            for term in query_terms.keys() & terms.keys()
        )

    for item_id, text in set(items):
        query_terms = count_terms(text)
        ranked = sorted(
            (-compute_bm25(query_terms, terms), doc_id is None, doc_id)
            for doc_id, terms in doc_terms
        )
        yield from (
            (item_id, n + 1, doc_id, -neg_score)
            for n, (neg_score, _, doc_id) in enumerate(ranked[:top_k])
            if neg_score
        )


def test_best_documents_matches_sql_definition(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert (
        assert_matches_sql(
            best_documents(spark, data_dir), definition("best_documents"), data_dir
        )
        == 400
    )


@pytest.mark.parametrize(
    "tiling",
    [TilingConfig(), TilingConfig(block_bytes=300_000, items=3, terms=50, documents=7)],
)
def test_ranking_matches_reference_regardless_of_tiling(spark, tiling):
    docs = list(
        enumerate([*EDGE_CASE_TEXTS, *(generate_text(n, 5 + n) for n in range(60))])
    )
    docs += [
        (doc_id, "Tied copies") for doc_id in [None, None, 500, *range(530, 499, -1)]
    ] + [(None, "no id")]
    items = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "tied",
                "ID",
                "unheard of",
                "École école",
                "ka " * 9000,
                generate_text(3, 12),
            ]
        )
    )
    items += [items[-1], (None, "words"), (4, "a second text of one id: x")]
    result = search(
        create_dataframe(spark, docs, "doc_id bigint, text string").repartition(3),
        create_dataframe(spark, items, SCHEMAS["benchmark"]),
        top_k=4,
        tiling=tiling,
    )
    assert_same_rows(result.collect(), list(reference_search(docs, items, 4)))


@pytest.mark.parametrize(
    ("vocabulary_bytes", "n_passes", "k1", "b"), [(1 << 20, 1, 12, 100), (1, 3, 0, 0)]
)
def test_blocks_share_indexing_pass_with_custom_scoring(
    spark, monkeypatch, vocabulary_bytes, n_passes, k1, b
):
    index_calls, original_index = [], searching._index
    monkeypatch.setattr(
        searching,
        "_index",
        lambda *args: index_calls.append(args) or original_index(*args),
    )
    docs = [(n, f"{generate_text(n, 5 + 3 * n)} only{n % 4}") for n in range(40)]
    items = [(n, f"only{n} {generate_text(n, 9)}") for n in range(3)]
    result = search(
        create_dataframe(spark, docs, "doc_id bigint, text string"),
        create_dataframe(spark, items, SCHEMAS["benchmark"]),
        scoring=ScoringConfig(k1, b),
        tiling=TilingConfig(block_bytes=300, vocabulary_bytes=vocabulary_bytes),
    )
    assert_same_rows(result.collect(), list(reference_search(docs, items, 10, k1, b)))
    assert len(index_calls) == n_passes


def test_scores_are_exact_beyond_double_precision():
    terms = np.arange(300)
    weights = 2**34 + np.arange(300) * 7 + 1
    impacts = 999_999 - np.arange(300) * 2
    (tile,) = build_item_tiles(
        Entries(np.zeros(300, int), terms, weights),
        n_items=1,
        tile_items=8,
        tile_terms=256,
    )
    expected = sum(
        int(weight) * int(impact) for weight, impact in zip(weights, impacts)
    )
    assert (
        float(expected)
        != expected
        == int(tile.scores(Entries(np.zeros(300, int), terms, impacts), 1)[0, 0])
    )


def test_handles_edge_case_and_empty_inputs(spark):
    docs = make_edge_case_corpus(spark)
    items = docs.withColumnRenamed("doc_id", "item_id").selectExpr(
        "*", "0 AS offset", "0 AS block", "0 AS item"
    )
    rows = docs.select("doc_id", "text").collect()
    assert_same_rows(
        search(docs, items).collect(), list(reference_search(rows, rows, 10))
    )
    assert (
        search(docs.limit(0), items).collect()
        == search(docs, items.limit(0)).collect()
        == []
    )
