import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymill.llm import grammar, queries, tokenizing
from tallymill.llm.tables import read_table
from tallymill.llm.token_shards import (
    read_token_shards,
    get_tokenizer_path,
    write_token_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    corpus,
    generate_text,
)


def reference_token_ids(texts, tokenizer_file=queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(tokenizer_file)))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(0, 3), max_size=200),
    st.integers(1, 6),
    st.integers(2, 4),
    st.data(),
)
def test_grammar_compression_round_trips_any_range(pattern, repeats, min_count, data):
    ids = pattern * repeats
    compressed = grammar.compress(np.array(ids), 4, min_count)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert compressed.expand(0, len(ids)).tolist() == ids
    assert compressed.expand(start, stop).tolist() == ids[start:stop]
    assert all(
        n < min_count
        for (left, right), n in Counter(pairwise(compressed.sequence)).items()
        if left != right
    )


def test_repetitive_input_compresses_to_few_symbols():
    assert grammar.compress(np.zeros(1 << 16), 1).sequence.size < 8
    assert grammar.compress(np.tile(np.arange(1000), 7), 1000).sequence.size <= 9


def test_cached_word_encoding_matches_reference_tokenizer():
    rng = random.Random(3)
    alphabet = [
        *"abJHWst'.,!<|= \n\t19Éßíÿ×ǰΣİ日😀\x00\x1c\x85\xa0̸̱́̌　",
        "'ll",
        "the ",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(3000)]
    texts += [text or "" for text in EDGE_CASE_TEXTS] + [
        "a" * 16,
        "a" * 17,
        "a" * 16,
        "a\x00",
        "a",
    ]
    tokenizer_json = get_tokenizer_path(queries.TOKENIZER_FILE).read_text(
        encoding="utf-8"
    )
    assert isinstance(
        tokenizing.create_encoder(tokenizer_json), tokenizing.WordwiseEncoder
    )
    encoder = tokenizing.WordwiseEncoder(tokenizer_json, slot_bits=8, pool_size=20_000)
    actual = []
    for start in range(0, len(texts), 2):
        ids, counts = encoder.encode(
            [text.encode() for text in texts[start : start + 2]]
        )
        actual += [
            doc_tokens.tolist() for doc_tokens in np.split(ids, np.cumsum(counts)[:-1])
        ]
    assert actual == reference_token_ids(texts)


def test_token_stream_contains_all_documents_in_id_order(spark, data_root):
    docs = collect_sorted_by_id(read_table(spark, f"{data_root}/sf0.01", "documents"))
    expected, start = [], 0
    for doc, ids in zip(docs, reference_token_ids(doc.text for doc in docs)):
        expected.append(
            (
                doc.doc_id,
                start,
                len(ids) + 1,
                zlib.crc32(np.array([*ids, 2], "<u4").tobytes()),
            )
        )
        start += len(ids) + 1
    assert (
        collect_sorted_by_id(queries.token_stream(spark, f"{data_root}/sf0.01"))
        == expected
    )


@pytest.mark.parametrize(
    ("name", "end_id"), [(queries.TOKENIZER_FILE, 2), ("byte_bpe_50k.json", 70_000)]
)
def test_reads_ranges_across_shards_and_partitions(
    spark, configure, tmp_path, name, end_id
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [*(generate_text(n, 50) for n in range(60)), *EDGE_CASE_TEXTS]
    shards_dir = str(tmp_path / "store")
    write_token_shards(
        corpus(spark, texts),
        shards_dir,
        get_tokenizer_path(name),
        end_id,
        shard_bytes=1000,
    )
    stream = [
        token_id
        for ids in reference_token_ids(texts, name)
        for token_id in (*ids, end_id)
    ]
    for start, stop in [
        (0, None),
        (17, 18),
        (333, 7001),
        (len(stream) - 5, len(stream) + 5),
        (9, 9),
    ]:
        chunks = sorted(
            read_token_shards(spark, shards_dir, start, stop).collect(),
            key=lambda row: row.start,
        )
        assert (
            np.frombuffer(b"".join(row.ids for row in chunks), "<u4").tolist()
            == stream[start:stop]
        )
    assert spark.read.parquet(shards_dir).select("part").distinct().count() > 1
