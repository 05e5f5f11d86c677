import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallymill.llm import byte_network, language, queries, toxicity
from tallymill.llm.sampling import collect_labelled_sample
from tallymill.llm.tables import read_table
from tallymill.sources.literals import create_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    corpus,
    generate_text,
)


def test_sample_is_bounded_balanced_and_deterministic(spark):
    labelled_df = spark.range(3000).selectExpr(
        "format_string('text %05d', least(id, 2000)) AS text", "int(id < 40) AS label"
    )
    sample = collect_labelled_sample(labelled_df, max_rows=60, max_bytes=10_000)
    assert len(set(sample)) == len(sample) == 60
    assert 20 <= sum(label for _, label in sample) <= 40
    assert (
        collect_labelled_sample(
            labelled_df.repartition(5), max_rows=60, max_bytes=10_000
        )
        == sample
    )
    assert len(collect_labelled_sample(labelled_df, max_rows=60, max_bytes=205)) == 20


def test_toxicity_on_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    rows = (
        queries.toxicity_scores(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id", "left")
        .collect()
    )
    assert len(rows) == 10_000
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert (
        np.mean([row.predicted for row in rows if row.held_out and row.toxic == 1])
        > 0.8
    )
    assert (
        np.mean([row.predicted for row in rows if row.held_out and row.toxic == 0])
        < 0.01
    )


def test_skip_grams_capture_word_order(spark):
    # The synthetic insult is "blarg ... fnord"; the same words in reverse order are non-toxic.
    texts = [
        f"{generate_text(n, 8)} {'fnord w{} blarg' if n % 2 else 'blarg w{} fnord'}".format(
            n
        )
        for n in range(200)
    ]
    docs = corpus(spark, texts)
    model = toxicity.train_toxicity_model(
        docs, docs.selectExpr("doc_id", "1 - doc_id % 2 AS toxic")
    )
    unseen_texts = [
        f"{'pad ' * 50_000} BLARG unseen fnord",
        "fnord unseen blarg",
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted_by_id(
        toxicity.score_toxicity(corpus(spark, unseen_texts), model)
    )
    assert [row.predicted for row in rows[:2]] == [1, 0]
    assert (
        rows[2].score
        == rows[3].score
        == pytest.approx(1 / (1 + np.exp(-model.intercept)))
    )
    assert model.features.size < 20


def test_toxicity_generalises_to_unseen_inflections_of_short_stem(spark):
    # The synthetic insults share the stem "zug", and each toxic text uses a different suffix.
    insults = [
        f"zug{first}{second}" for first in "abcdefghijklmnopqrst" for second in "aeio"
    ]
    texts = [
        f"{generate_text(n, 30)} {insults[n // 2] if n % 2 else ''} {generate_text(n + 500, 30)}"
        for n in range(160)
    ]
    docs = corpus(spark, texts)
    model = toxicity.train_toxicity_model(
        docs, docs.filter("doc_id < 120").selectExpr("doc_id", "doc_id % 2 AS toxic")
    )
    held_out_rows = collect_sorted_by_id(
        toxicity.score_toxicity(docs.filter("doc_id >= 120"), model)
    )
    assert [row.predicted for row in held_out_rows] == [0, 1] * 20


def plain_features(text):
    def mix_hash(value):
        return value * 0x9E3779B97F4A7C15 % 2**64

    words = re.findall(r"\w+", (text or "").casefold())
    unigrams = [xxh3_64_intdigest(word.encode()) for word in words]
    hashes = {
        *unigrams,
        *(
            mix_hash(mix_hash(a + gap) ^ b)
            for gap in (1, 2, 3)
            for a, b in zip(unigrams, unigrams[gap:])
        ),
    }
    for word in set(words):
        stem_hash = 0
        for length, letter in enumerate(word[:7], start=1):
            stem_hash = mix_hash(stem_hash ^ ord(letter))
            hashes.update([stem_hash] if length >= 3 else [])
    return {value >> 32 for value in hashes}


def test_toxicity_scores_match_reference_scorer(spark):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, 12, "south") for n in range(20))]
    weights = {
        feature: rng.gauss(0, 0.01)
        for feature in sorted(set().union(*map(plain_features, texts)))[::2]
    }
    model = toxicity.ToxicityModel(
        np.array(list(weights), np.uint32), np.array(list(weights.values())), 0.3
    )
    margins = [
        0.3 + sum(weights.get(feature, 0) for feature in plain_features(text))
        for text in texts
    ]
    scores = [
        row.score
        for row in collect_sorted_by_id(
            toxicity.score_toxicity(corpus(spark, texts), model)
        )
    ]
    assert scores == pytest.approx([1 / (1 + math.exp(-margin)) for margin in margins])


def test_language_predictions_match_reference_forward_pass(spark):
    samples = [generate_text(1, 200, name).encode() for name in SYLLABLES]
    network = byte_network.train_network(
        samples, np.array([0, 1]), filters_per_width=2, steps=10
    )

    def predict_proba(window):
        pooled = []
        for n, width in enumerate([2, 2, 3, 3, 4, 4]):
            kernel = network.filters[:, n].reshape(4, -1)
            responses = (
                sum(
                    kernel[k] @ network.embedding[window[offset + k]]
                    for k in range(width)
                )
                for offset in range(64)
            )
            pooled.append(max(max(responses) + network.filter_bias[n], 0))
        exp_logits = np.exp(pooled @ network.output + network.output_bias)
        return exp_logits / exp_logits.sum()

    texts = [
        generate_text(n, 1 + 7 * n, name) for n in range(5) for name in SYLLABLES
    ] + EDGE_CASE_TEXTS[7:11]
    rows = collect_sorted_by_id(
        language.identify_language(
            corpus(spark, texts), language.LanguageModel([*SYLLABLES], network)
        )
    )
    for row, text in zip(rows, texts, strict=True):
        data = f" {text.lower()}".encode()
        windows = [
            data[start : start + 67].ljust(67) for start in range(0, len(data), 64)
        ]
        letter_counts = [
            len(re.findall(rb"[a-z\x80-\xff]", window)) for window in windows
        ]
        probs = sum(
            n * predict_proba(window) for n, window in zip(letter_counts, windows)
        ) / sum(letter_counts)
        assert (row.lang_pred, row.score) == (
            [*SYLLABLES][probs.argmax()],
            pytest.approx(probs.max(), abs=1e-5),
        )


def test_ftrl_matches_published_update_rule():
    optimiser = toxicity.FtrlOptimiser(
        alpha=0.5, beta=1.0, l1=0.1, l2=0.2, epochs=3, min_updates=0
    )
    z = grad_sq_sum = weight = 0.0
    for _ in range(3):
        gradient = 1 / (1 + np.exp(-weight)) - 1
        z += (
            gradient
            - weight * (np.sqrt(grad_sq_sum + gradient**2) - np.sqrt(grad_sq_sum)) / 0.5
        )
        grad_sq_sum += gradient**2
        weight = -(z + 0.1) / ((1 + np.sqrt(grad_sq_sum)) / 0.5 + 0.2)
    assert optimiser.fit([np.array([0])], [1], n_features=2) == pytest.approx(
        [weight, 0]
    )


def test_language_accuracy_on_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = (
        queries.document_languages(spark, data_dir)
        .join(read_table(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    assert len(rows) == 1000
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97


def test_language_id_uses_full_text_and_is_undetermined_without_letters(spark):
    rows = [
        (generate_text(n, 40, name), name) for n in range(20) for name in SYLLABLES
    ] + [("123", "digits"), ("abc", None)]
    model = language.train_language_model(
        create_dataframe(spark, rows, "text string, lang string"), steps=100
    )
    assert model.languages == ["north", "south"]
    bilingual_texts = [
        f"{generate_text(1, 300)} {generate_text(2, n_words, 'south')}"
        for n_words in (3000, 300)
    ]
    docs = corpus(spark, [*bilingual_texts, *EDGE_CASE_TEXTS]).withColumn(
        "lang", F.lit("north")
    )
    result = collect_sorted_by_id(language.identify_language(docs, model))
    assert result[0].lang_pred == "south"
    assert all(0 <= row.score <= 1 for row in result)
    assert [row.text for row in result if row.lang_pred == "und"] == [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "\n\n",
        "12 345 ?!",
    ]
    retained_ids = [
        row.doc_id
        for row in collect_sorted_by_id(
            language.filter_identified_documents(docs, model, min_score=0.8)
        )
    ]
    assert retained_ids == [row.doc_id for row in result if row.score >= 0.8]
    assert 0 in retained_ids and 1 not in retained_ids


@pytest.mark.parametrize("size", [1, 63, 64, 65, 500])
def test_window_strides_cover_every_byte(size):
    text = random.Random(size).randbytes(size)
    assert (
        byte_network.split_into_windows(text)[:, : byte_network.STRIDE].tobytes()[
            1 : size + 1
        ]
        == text
    )


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    trained = byte_network.train_network(
        [b"ab", b"cd"], np.array([0, 1]), filters_per_width=2, steps=1
    )
    network = byte_network.ByteNetwork(*(array.astype(float) for array in trained))
    windows = rng.integers(0, 256, (4, byte_network.WINDOW_SIZE))
    classes = np.array([0, 1, 1, 0])

    def compute_loss(model):
        return -np.log(model.predict(windows)[np.arange(4), classes]).mean()

    for name, gradient in network.gradients(windows, classes)._asdict().items():
        step = rng.normal(0, 1e-8, gradient.shape)
        perturbed = network._replace(**{name: getattr(network, name) + step})
        assert compute_loss(perturbed) - compute_loss(network) == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
