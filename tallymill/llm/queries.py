"""Named queries that run each corpus operator with default settings on a full table in a corpus directory."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnLike
from tallymill.llm import (
    chat,
    decontamination,
    language,
    mixing,
    secret_scan,
    simhash,
    token_shards,
    toxicity,
)
from tallymill.llm.corpus import bind
from tallymill.llm.jaccard import SimilarityConfig, jaccard_groups
from tallymill.llm.line_dedup import remove_repeated_units
from tallymill.llm.quality import clean_lines
from tallymill.llm.search import search
from tallymill.llm.tables import read_table
from tallymill.sources.scratch import new_scratch_dir

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=4, min_percent=85)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and sentences seen in earlier documents, returning the deduplicated text and removed spans."""
    docs = remove_repeated_units(read_table(spark, data_dir, "documents"))
    return docs.select("doc_id", "text", "n_removed", "removed_chars", "removed")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels in one of five folds are `held_out` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = toxicity.train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token shards in id order, then read back their offsets and checksums."""
    return store_and_list_tokens(
        read_table(spark, data_dir, "documents"), new_scratch_dir(spark, "tokens")
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, `kept` flag and text with low-quality lines removed."""
    return clean_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_navigation",
        "n_boilerplate",
        "n_punctuation",
        "lost_words",
        "text",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of secrets matching known patterns, plus all spans as a string.

    Pattern spans cover the full match, so the span of an assignment starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return secret_scan.scan_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of four folds is `held_out` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = language.identify_language(
        docs, language.train_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct 4-word shingle count and the smallest id in its `NEAR_DUPLICATE_SIMILARITY` group."""
    return jaccard_groups(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, a digest of the matched item ids and a contamination flag."""
    docs = read_table(spark, data_dir, "documents")
    overlaps = decontamination.find_overlaps(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.measure_contamination(docs, overlaps).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        "contaminated",
    )


def source_schedule(
    spark: SparkSession,
    data_dir: str,
    weights_fn: Callable[[DataFrame], DataFrame] = mixing.capped_weights,
) -> DataFrame:
    """Return each document's slot in the data mix, if any. `weights_fn` computes target weights from the documents.

    The default downsamples sources with more than a quarter of the documents and keeps all others in full.
    """
    docs = read_table(spark, data_dir, "documents")
    return mixing.schedule_sources(docs, weights_fn(docs)).select(
        "doc_id", "source", "weight", "block", "release", "deadline", "slot", "selected"
    )


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents matching each benchmark item's terms, with ranks and scores."""
    return search(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as training examples, then compute per-conversation metrics and digests from the full examples.

    Turns are parsed from the last example before the shuffle. Only the loss text is aggregated, to compute its digest.
    """

    def digest_turns(parsed_turns: Column) -> Column:
        serialized_turns = F.transform(
            parsed_turns,
            lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
        )
        return F.struct(
            F.size(parsed_turns).alias("size"),
            F.sha2(F.array_join(serialized_turns, ""), 256).alias("sha256"),
        )

    examples = chat.expand_replies(turns).select(
        "conv_id",
        F.length("text").alias("n_chars"),
        F.when(
            F.col("is_last"), bind(chat.parse_turns(F.col("text")), digest_turns)
        ).alias("turns"),
        F.when(
            F.col("trainable"), F.struct("n_turns", chat.loss_text().alias("text"))
        ).alias("loss"),
    )
    conversations = examples.groupBy("conv_id").agg(
        F.max("turns").alias("turns"),
        F.array_join(F.sort_array(F.collect_list("loss"))["text"], "").alias("loss"),
        F.sum("n_chars").alias("formatted_chars"),
        F.count("loss").alias("n_examples"),
    )
    return conversations.selectExpr(
        "conv_id",
        "bigint(turns.size) AS n_turns",
        "turns.sha256 AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
        "n_examples",
    )


def store_and_list_tokens(
    docs: DataFrame, output_dir: str, order: Sequence[ColumnLike] | None = ("doc_id",)
) -> DataFrame:
    """Write token shards to `output_dir`, then read back each document's offset, token count and checksum."""
    token_shards.write_token_shards(
        docs,
        output_dir,
        token_shards.get_tokenizer_path(TOKENIZER_FILE),
        EOS_TOKEN_ID,
        order=order,
    )
    tokenized_docs = token_shards.read_token_shards(docs.sparkSession, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _in_fold(fold: int, *, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
