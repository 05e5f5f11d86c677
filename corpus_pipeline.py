"""Corpus pipeline: language identification, deduplication, decontamination, source mixing and tokenization.

Each stage consumes the previous stage's output. All but the last return input rows unmodified,
passing through any extra columns regardless of name. No stage truncates long texts, and an empty
input produces an empty result.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm import decontamination, language, mixing, simhash
from tallymill.llm.queries import store_and_list_tokens
from tallymill.llm.tables import read_table
from tallymill.sources.scratch import new_scratch_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or do not clearly match a language labelled in `docs`.

    Classification uses only the text, so duplicate rows are all kept or all dropped. Rows with a
    null `lang` are excluded from training.
    """
    return language.filter_identified_documents(
        docs, language.train_language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate cluster.

    Exact duplicates are reduced to one row. Null and empty texts form a single cluster.
    """
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark in `sf_dir`.

    Duplicate rows are all kept or all dropped. Null and empty texts are kept.
    """
    overlaps = decontamination.find_overlaps(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, overlaps)


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    target: Callable[[DataFrame], DataFrame] = mixing.capped_weights,
) -> DataFrame:
    """Sample rows using the source weights from `target` and return them in training order.

    By default, sources with over 25% of the rows are downsampled and all others are kept in full.
    A null source is its own group. Duplicate rows and null or empty texts are all counted.
    """
    return mixing.mix_sources(docs, target(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token shards in the storage order of `docs`, and return each row's position and `store` path.

    Duplicate rows and null ids are all written. A null or empty text is encoded as just the end token.
    """
    location = new_scratch_dir(spark, "tokens")
    return store_and_list_tokens(docs, location, order=None).withColumn(
        "store", F.lit(location)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs
