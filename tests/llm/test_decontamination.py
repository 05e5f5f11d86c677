import random
import re

import pytest

from tallymill.llm import decontamination
from tallymill.llm.queries import benchmark_overlap
from tallymill.llm.tables import SCHEMAS
from tallymill.sources.literals import create_dataframe
from tallymill.sql_definitions import definition
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    corpus,
    generate_text,
)


def tokenize_words(text):
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_overlap(text, items, window_size):
    words = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item_words = tokenize_words(item)
        length = min(window_size, len(item_words))
        windows = set(zip(*(item_words[n:] for n in range(length))))
        for start, window in enumerate(zip(*(words[n:] for n in range(length)))):
            if window in windows:
                hit_positions.update(range(start, start + length))
                item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(item_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def test_benchmark_overlap_matches_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    assert (
        assert_matches_sql(
            benchmark_overlap(spark, data_dir),
            definition("benchmark_overlap"),
            data_dir,
        )
        == 200
    )


@pytest.mark.parametrize(("size", "hashes_per_set"), [(13, 10_000), (4, 20)])
def test_overlaps_match_brute_force_search(spark, size, hashes_per_set):
    rng = random.Random(2)
    long_item = generate_text(1, 30)
    items = [
        (10, long_item),
        (9, long_item),
        (9, long_item),
        (3, "a b c"),
        (4, "École"),
        (None, "two WORDS"),
        (5, "?!"),
        (6, None),
    ]
    texts = [" ".join(rng.choices("abcAB", k=40)) for _ in range(20)]
    texts += [
        long_item.upper(),
        long_item[:80],
        f"{long_item[40:170]} {generate_text(2, 400)}",
        "école",
        "a b",
        *EDGE_CASE_TEXTS,
    ]
    docs = corpus(spark, texts)
    benchmark = create_dataframe(spark, items, SCHEMAS["benchmark"])
    overlaps = decontamination.find_overlaps(
        docs, benchmark, window_words=size, hashes_per_set=hashes_per_set
    )
    expected = [reference_overlap(text, items, size) for text in texts]
    contamination_df = decontamination.measure_contamination(docs, overlaps)
    assert [
        (row.n_words, row.n_hit, row.item_ids, row.contaminated)
        for row in collect_sorted_by_id(contamination_df)
    ] == expected
    clean_rows = collect_sorted_by_id(decontamination.drop_contaminated(docs, overlaps))
    assert [row.text for row in clean_rows] == [
        text for text, overlap in zip(texts, expected) if not overlap[-1]
    ]


def test_removes_words_matching_benchmark(spark):
    docs = corpus(
        spark, ["- Before. Red, green; BLUE! After", "red green blue", "red blue", None]
    )
    overlaps = decontamination.find_overlaps(
        docs, create_dataframe(spark, [(1, "red green blue")], SCHEMAS["benchmark"])
    )
    assert [
        row.text
        for row in collect_sorted_by_id(
            decontamination.remove_hit_words(docs, overlaps)
        )
    ] == [
        "- Before. After",
        "",
        "red blue",
        None,
    ]


def test_empty_benchmark_drops_no_documents(spark):
    docs = corpus(spark, ["some words", None])
    overlaps = decontamination.find_overlaps(
        docs, create_dataframe(spark, [], SCHEMAS["benchmark"])
    )
    assert decontamination.drop_contaminated(docs, overlaps).count() == 2
