"""End-to-end tests for the corpus CLI. All texts, chat turns, insults and credentials are synthetic."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tallymill.llm import cli, language, models, token_shards, toxicity
from tallymill.llm.tables import SCHEMAS
from tallymill.sources.literals import create_dataframe
from tests.llm.corpora import SYLLABLES, collect_sorted_by_id, generate_text


@pytest.fixture
def store(spark, tmp_path):
    def write_table(name, rows):
        create_dataframe(spark, rows, SCHEMAS[name]).coalesce(1).write.parquet(
            f"{tmp_path}/{name}"
        )
        return f"{tmp_path}/{name}"

    return write_table


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command, input_path, *options):
        cli.run(
            spark,
            cli.parse_arguments(
                [command, input_path, f"{tmp_path}/{command}", *map(str, options)]
            ),
        )
        return f"{tmp_path}/{command}"

    return run_command


def test_commands_chain_from_documents_to_tokens(spark, store, run):
    texts = [
        generate_text(0, 60),
        generate_text(0, 60),
        "too short",
        generate_text(3, 60),
        f"{generate_text(4, 60)}\n{generate_text(0, 50)}",
    ]
    docs_path = store(
        "documents", [(n, text, "north", "web", 0) for n, text in enumerate(texts)]
    )
    docs_path = run("dedup-lines", run("dedup-near", run("clean", docs_path)))
    docs_path = run(
        "mix",
        run(
            "decontaminate",
            docs_path,
            "--benchmark",
            store("benchmark", [(1, generate_text(3, 20))]),
        ),
    )
    mixed_rows = spark.read.parquet(docs_path).orderBy("slot").collect()
    assert {row.doc_id: row.text for row in mixed_rows} == {
        0: texts[0],
        4: f"{generate_text(4, 60)}\n",
    }

    tokenizer_path = token_shards.get_tokenizer_path("word_bpe_49k.json")
    tokens_path = run(
        "write-tokens",
        docs_path,
        "--tokenizer",
        tokenizer_path,
        "--end-id",
        2,
        "--order",
        "slot",
    )
    stream = (
        token_shards.read_token_shards(spark, tokens_path).orderBy("start").collect()
    )
    assert [row.doc_id for row in stream] == [row.doc_id for row in mixed_rows]


def test_saved_models_predict_training_labels(spark, store, run):
    languages = [*SYLLABLES] * 30
    texts = [
        generate_text(n, 30, name) + " blarg fnord" * (n % 3 == 0)
        for n, name in enumerate(languages)
    ]
    docs_path = store(
        "documents", [(n, text, languages[n], "web", 0) for n, text in enumerate(texts)]
    )
    identified_path = run(
        "identify-language", docs_path, "--model", run("train-language", docs_path)
    )
    assert [
        row.lang_pred
        for row in collect_sorted_by_id(spark.read.parquet(identified_path))
    ] == languages

    model_path = run(
        "train-toxicity",
        docs_path,
        "--labels",
        store("labels", [(n, 1, int(n % 3 == 0)) for n in range(60)]),
    )
    scored_path = run("score-toxicity", docs_path, "--model", model_path)
    assert [
        row.predicted for row in collect_sorted_by_id(spark.read.parquet(scored_path))
    ] == [1, 0, 0] * 20
    with pytest.raises(ValueError, match="no language model"):
        models.load_language_model(spark, model_path)


def test_empty_language_model_round_trips(spark, tmp_path):
    models.save_language_model(
        spark, language.LanguageModel([], None), f"{tmp_path}/model"
    )
    assert models.load_language_model(
        spark, f"{tmp_path}/model"
    ) == language.LanguageModel([], None)


def test_rejects_toxicity_model_with_incompatible_features(
    spark, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(toxicity, "STEM_LETTERS", [5])
        models.save_toxicity_model(
            spark,
            toxicity.ToxicityModel(np.arange(2), np.ones(2), 0.0),
            f"{tmp_path}/model",
        )
    with pytest.raises(ValueError, match="other features"):
        models.load_toxicity_model(spark, f"{tmp_path}/model")


def test_existing_output_is_not_overwritten(spark, store, run):
    docs_path = store("documents", [(1, "password=made-up-value", None, None, 0)])
    scanned_path = run("scan-secrets", docs_path)
    with pytest.raises(AnalysisException, match="already exists"):
        run("scan-secrets", docs_path)
    assert [row.secrets for row in spark.read.parquet(scanned_path).collect()] == [
        [("assign", 9, 22)]
    ]


def test_format_chats_writes_one_example_per_reply(spark, store, run):
    turns_path = store(
        "conversations",
        [(1, n, role, "hi") for n, role in enumerate(["user", "assistant"] * 2)],
    )
    assert sorted(
        row.n_turns
        for row in spark.read.parquet(run("format-chats", turns_path)).collect()
    ) == [2, 4]


def test_format_chats_keeps_full_history_of_long_conversation(spark, store, run):
    turns_path = store(
        "conversations",
        [(1, n, role, "hi") for n, role in enumerate(["user"] * 512 + ["assistant"])],
    )
    (example,) = (
        spark.read.parquet(run("format-chats", turns_path))
        .filter("trainable")
        .collect()
    )
    assert example.text.count("<|im_start|>") == 513
    assert example.text[example.loss_start :] == "hi<|im_end|>\n"


def test_repair_chats_and_search_commands(spark, store, run):
    turns_path = store(
        "conversations", [(1, 5, "user", "Hi."), (1, 6, "user", "Hello.")]
    )
    repaired_df = spark.read.parquet(run("repair-chats", turns_path)).orderBy("turn")
    assert repaired_df.collect() == [
        (1, 0, "user", "Hi."),
        (1, 1, "assistant", "Hello."),
    ]
    docs_path = store(
        "documents", [(n, generate_text(n, 40), None, None, 0) for n in range(5)]
    )
    results_path = run(
        "search",
        docs_path,
        "--items",
        store("benchmark", [(9, generate_text(3, 20))]),
        "--top",
        1,
    )
    assert [row[:3] for row in spark.read.parquet(results_path).collect()] == [
        (9, 1, 3)
    ]
