"""Corpus CLI. Each subcommand reads one Parquet table and writes a new output directory."""

import argparse
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm import (
    chat,
    decontamination,
    language,
    mixing,
    models,
    simhash,
    token_shards,
    toxicity,
)
from tallymill.llm.jaccard import SimilarityConfig, jaccard_groups
from tallymill.llm.line_dedup import remove_repeated_units
from tallymill.llm.quality import clean_lines
from tallymill.llm.repair import repair_conversations, apply_edits
from tallymill.llm.repair_grammar import EditCosts
from tallymill.llm.search import TOP_K, ScoringConfig, search
from tallymill.llm.secret_scan import scan_secrets
from tallymill.llm.text_units import SEPARATORS
from tallymill.session import session_builder


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="tallymill.llm", description="Prepare text for language-model training."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument("input", help="the Parquet table to read")
        subparser.add_argument(
            "output", help="the folder to write, which must not exist yet"
        )
        return subparser

    add_command(
        "clean",
        "Remove failing lines, and drop the documents that are not worth keeping",
    )
    add_command("scan-secrets", "Add the spans of each text's credentials")
    add_command("train-language", "Learn a language model from the column lang")

    add_option = add_command(
        "format-chats", "Turn conversation rows into one example per reply"
    ).add_argument
    add_option(
        "--segments",
        action="store_true",
        help="store each turn once, with every example naming its context",
    )

    add_option = add_command(
        "repair-chats", "Make conversations alternate, without blank or repeated turns"
    ).add_argument
    add_option(
        "--edits",
        action="store_true",
        help="write the edits with their faults and costs instead of the turns",
    )
    cost_names = ("REROLE", "DELETE", "INSERT", "TRUNCATED")
    add_option(
        "--costs",
        type=int,
        nargs=4,
        default=[],
        metavar=cost_names,
        help="what the edits cost (default: 2 3 2 1)",
    )

    add_option = add_command(
        "identify-language", "Add each text's language and its probability"
    ).add_argument
    add_option("--model", required=True, help="the output of train-language")

    add_option = add_command(
        "train-toxicity", "Learn a toxicity model from labelled documents"
    ).add_argument
    add_option("--labels", required=True, help="a Parquet table of doc_id and toxic")

    add_option = add_command(
        "score-toxicity", "Add each text's toxicity score"
    ).add_argument
    add_option("--model", required=True, help="the output of train-toxicity")

    add_option = add_command(
        "dedup-lines", "Cut what an earlier document already says"
    ).add_argument
    add_option(
        "--unit",
        choices=list(SEPARATORS),
        default="line",
        help="what is compared as a whole",
    )

    add_option = add_command(
        "dedup-near", "Keep one document of each group of near duplicates"
    ).add_argument
    add_option(
        "--max-distance",
        type=int,
        default=simhash.MAX_DISTANCE,
        help="the bits in which fingerprints may differ",
    )

    add_option = add_command(
        "group-copies",
        "Name each document's group of near copies by Jaccard similarity",
    ).add_argument
    add_option(
        "--words",
        type=int,
        default=SimilarityConfig.shingle_words,
        help="the words of a shingle",
    )
    add_option(
        "--percent",
        type=int,
        default=SimilarityConfig.min_percent,
        help="the similarity from which documents link",
    )
    add_option(
        "--count-links",
        action="store_true",
        help="also count the documents that each one links with",
    )

    add_option = add_command(
        "decontaminate", "Drop the documents that overlap with test items"
    ).add_argument
    add_option("--benchmark", required=True, help="a Parquet table of item_id and text")
    add_option(
        "--cut",
        action="store_true",
        help="keep every document, and cut out the overlapping words",
    )

    add_option = add_command(
        "search", "Rank the documents for each item by the terms that they share"
    ).add_argument
    add_option("--items", required=True, help="a Parquet table of item_id and text")
    add_option(
        "--top", type=int, default=TOP_K, help="how many documents to list per item"
    )
    add_option(
        "--k1-tenths",
        type=int,
        default=ScoringConfig.k1_tenths,
        help="how slowly a term's repeats stop counting",
    )
    add_option(
        "--b-percent",
        type=int,
        default=ScoringConfig.b_percent,
        help="how much a document's length weighs against it",
    )

    add_option = add_command(
        "mix",
        "Select documents to target weights, and add their slot in the training order",
    ).add_argument
    add_option(
        "--weights",
        help="a Parquet table of source and weight (default: the sources' sizes, up to --max-share)",
    )
    add_option(
        "--max-share",
        type=float,
        default=mixing.MAX_SHARE,
        help="the part of the corpus that one source may keep",
    )
    add_option(
        "--totals",
        action="store_true",
        help="write only how many rows each source would keep and drop",
    )
    add_option(
        "--seed", type=int, default=0, help="decides the order within each source"
    )

    add_option = add_command(
        "write-tokens", "Encode the texts and write them as token shards"
    ).add_argument
    add_option(
        "--tokenizer",
        type=Path,
        required=True,
        help="a local JSON file of the tokenizers library",
    )
    add_option(
        "--end-id", type=int, required=True, help="the id to append to each document"
    )
    add_option(
        "--order",
        nargs="+",
        default=["doc_id"],
        help="the columns to order the stream by, such as slot",
    )
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one subcommand. If the output already exists, fail without modifying it."""
    df = spark.read.parquet(args.input)
    match args.command:
        case "train-language":
            models.save_language_model(
                spark, language.train_language_model(df), args.output
            )
        case "train-toxicity":
            model = toxicity.train_toxicity_model(df, spark.read.parquet(args.labels))
            models.save_toxicity_model(spark, model, args.output)
        case "write-tokens":
            token_shards.write_token_shards(
                df, args.output, args.tokenizer, args.end_id, order=args.order
            )
        case _:
            _transform(spark, df, args).write.parquet(args.output)


def _transform(
    spark: SparkSession, df: DataFrame, args: argparse.Namespace
) -> DataFrame:
    match args.command:
        case "clean":
            return clean_lines(df).filter("kept")
        case "scan-secrets":
            return scan_secrets(df)
        case "format-chats":
            return (
                chat.build_reply_segments(df)
                if args.segments
                else chat.expand_replies(df)
            )
        case "repair-chats":
            edits = repair_conversations(df, EditCosts(*args.costs))
            return edits if args.edits else apply_edits(edits)
        case "identify-language":
            return language.identify_language(
                df, models.load_language_model(spark, args.model)
            )
        case "score-toxicity":
            return toxicity.score_toxicity(
                df, models.load_toxicity_model(spark, args.model)
            )
        case "dedup-lines":
            return remove_repeated_units(df, unit=args.unit)
        case "dedup-near":
            return simhash.drop_near_duplicates(df, max_distance=args.max_distance)
        case "group-copies":
            return jaccard_groups(
                df,
                SimilarityConfig(args.words, args.percent),
                count_links=args.count_links,
            )
        case "decontaminate":
            overlaps = decontamination.find_overlaps(
                df, spark.read.parquet(args.benchmark)
            )
            return (
                decontamination.remove_hit_words
                if args.cut
                else decontamination.drop_contaminated
            )(df, overlaps)
        case "search":
            scoring = ScoringConfig(args.k1_tenths, args.b_percent)
            return search(
                df, spark.read.parquet(args.items), top_k=args.top, scoring=scoring
            )
        case "mix":
            weights = (
                spark.read.parquet(args.weights)
                if args.weights
                else mixing.capped_weights(df, args.max_share)
            )
            schedule = mixing.schedule_sources(
                df, weights, mixing.MixConfig(seed=args.seed)
            )
            return (
                mixing.summarize_sources(schedule)
                if args.totals
                else schedule.filter("selected")
            )
    raise ValueError(f"Unknown command {args.command}")


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    run(session_builder(f"tallymill {args.command}").getOrCreate(), args)
