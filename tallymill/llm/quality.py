"""Line-level quality filtering: remove non-prose lines, then flag documents that lost too many words."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.corpus import bind, with_struct_fields

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 5
LINE_RULES = ("navigation", "boilerplate", "punctuation")

SENTENCE_END_PATTERN = r"(?:[.!?…؟।][\"'”’»)\]]*(?=\s|\z)|[。！？][」』）]*)"
MENU_SEPARATOR_PATTERN = r" [|>»›•·/] "
# Link and button labels, matched against the entire line.
NAVIGATION_LINES = (
    "home",
    "menu",
    "search",
    "log ?in",
    "sign (?:in|up)",
    "register",
    "next",
    "previous",
    "read more",
    "share",
    "back to top",
    "skip to (?:main )?content",
    "contact us",
    "about us",
    r"page \d+ of \d+",
)
# Legal notices and site boilerplate, matched at the start of a sentence.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    r"(?:copyright|©|\(c\)) (?:\(c\) |© )?\d{4}",
    r"(?:this \w+ is )?(?:licensed|released|distributed) under (?:(?:the|an?) .{1,60}licen[cs]e|cc[ -]?(?:by|0))",
    "(?:this|our) (?:web ?)?site uses cookies",
    "we use cookies to (?:analy[sz]e|enhance|ensure|give you|improve|personali[sz]e|provide)",
    "by (?:clicking|continuing|using).{1,80} you (?:accept|agree|consent)",
    r"(?:(?:read|see) )?(?:our )?(?:(?:privacy|cookie) policy|terms of (?:use|service))(?! *\p{L})",
    "(?:please )?enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum dolor",
)
_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}]"


@dataclass(frozen=True)
class QualityRules:
    """Line and document quality thresholds. Ratios are relative to the line's or document's word count."""

    # Lines up to this length must end with terminal punctuation. Longer lines only need to contain a sentence ending.
    fragment_words: int = 10
    max_symbol_share: float = 0.3
    max_shouted_share: float = 0.3
    max_separator_share: float = 0.2
    # Longer lines are treated as prose, even if they mention a licence or cookies.
    notice_words: int = 30
    navigation_lines: tuple[str, ...] = NAVIGATION_LINES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES

    min_words: int = 10
    max_repeat_percent: int = 20
    max_lost_percent: int = 50


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Remove low-quality lines from `text` and set `kept` for documents that pass the quality checks.

    Metrics are computed on the original text: `n_words` and `word_chars` count words and their characters,
    `n_symbols` markup symbols, `n_dup_lines` non-blank duplicates of an earlier line, and `n_repeat_words`
    words covered by a repeated 5-gram. `base_failed` flags documents with too few words or too much
    repetition. `n_navigation`, `n_boilerplate` and `n_punctuation` count removed lines by the first
    rule they fail, and `lost_words` counts the words in those lines.

    `kept` is true unless `base_failed` is set or more than `max_lost_percent` of the words are removed.
    Each row, including duplicates, is evaluated independently with no truncation or shuffle. Null text
    is treated as empty and stays null. Output columns overwrite existing columns of the same name,
    other columns pass through, and empty input produces empty output.
    """

    def build_result(words: Column, lines: Column, n_repeat_words: Column) -> Column:
        lost_words = F.aggregate(
            lines,
            F.lit(0).cast("bigint"),
            lambda acc, line: acc + F.nvl2(line["failed"], line["n_words"], F.lit(0)),
        )
        n_words = F.size(words).cast("bigint")
        base_failed = (n_words < rules.min_words) | (
            100 * n_repeat_words > rules.max_repeat_percent * n_words
        )
        non_blank_lines = F.filter(lines, lambda line: line["n_words"] > 0)["text"]
        valid_lines = F.filter(lines, lambda line: line["failed"].isNull())["text"]
        counts = {
            "n_words": n_words,
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.coalesce(
                F.regexp_count("text", F.lit(SYMBOL_PATTERN)), F.lit(0)
            ),
            "n_dup_lines": F.size(non_blank_lines)
            - F.size(F.array_distinct(non_blank_lines)),
            "n_repeat_words": n_repeat_words,
            **{
                f"n_{rule}": _count_occurrences(lines["failed"], rule)
                for rule in LINE_RULES
            },
            "lost_words": lost_words,
        }
        return F.struct(
            F.when(F.col("text").isNotNull(), F.array_join(valid_lines, "\n")).alias(
                "text"
            ),
            *(value.cast("bigint").alias(name) for name, value in counts.items()),
            base_failed.alias("base_failed"),
            (
                ~base_failed & (100 * lost_words <= rules.max_lost_percent * n_words)
            ).alias("kept"),
        )

    def evaluate_document(lines: Column) -> Column:
        return bind(
            F.flatten(lines["words"]),
            lambda words: bind(
                _count_repeated_words(words),
                lambda n_repeat_words: build_result(words, lines, n_repeat_words),
            ),
        )

    evaluated_lines = F.transform(
        F.split(F.coalesce("text", F.lit("")), "\n"),
        lambda line: _evaluate_line(line, rules),
    )
    return with_struct_fields(docs, bind(evaluated_lines, evaluate_document))


def _evaluate_line(line: Column, rules: QualityRules) -> Column:
    """Return a struct of the line, its words and the first rule it `failed`, if any. Blank lines pass."""

    def apply_rules(words: Column) -> Column:
        n_words = F.size(words)

        def exceeds_ratio(pattern: str, max_ratio: float) -> Column:
            return F.regexp_count(line, F.lit(pattern)) > max_ratio * n_words

        def matches_short_line(pattern: str) -> Column:
            return (n_words <= rules.notice_words) & line.rlike(f"(?i){pattern}")

        is_link = matches_short_line(
            rf"\A{_NON_ALPHANUMERIC_PATTERN}*+(?:{_join_patterns(rules.navigation_lines)}){_NON_ALPHANUMERIC_PATTERN}*+\z"
        )
        is_boilerplate = matches_short_line(
            rf"(?:\A{_NON_ALPHANUMERIC_PATTERN}*?|[.!?|] ++)(?:{_join_patterns(rules.boilerplate_phrases)})"
        )
        is_fragment = F.when(
            n_words <= rules.fragment_words,
            ~line.rlike(rf"{SENTENCE_END_PATTERN}\s*\z"),
        ).otherwise(~line.rlike(SENTENCE_END_PATTERN))
        is_noisy = exceeds_ratio(
            f"{SYMBOL_PATTERN}+", rules.max_symbol_share
        ) | exceeds_ratio("[!?]{2,}", rules.max_shouted_share)
        failed_rule = (
            F.when(n_words == 0, None)
            .when(
                is_link
                | exceeds_ratio(MENU_SEPARATOR_PATTERN, rules.max_separator_share),
                "navigation",
            )
            .when(is_boilerplate, "boilerplate")
            .when(is_fragment | is_noisy, "punctuation")
        )
        return F.struct(
            line.alias("text"),
            words.alias("words"),
            n_words.alias("n_words"),
            failed_rule.alias("failed"),
        )

    return bind(F.regexp_extract_all(line, F.lit(WORD_PATTERN), 0), apply_rules)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Candidate duplicates are found by sorting n-gram hashes, and only those are compared exactly.
    """

    def hash_ngram(start: Column) -> Column:
        return F.xxhash64(
            *(words[start + offset] for offset in range(REPEAT_NGRAM_SIZE))
        )

    def count_covered_words(starts: Column) -> Column:
        candidate_starts = _duplicate_ngram_starts(
            F.transform(starts, lambda start: _keyed_ngram(hash_ngram(start), start))
        )
        candidate_ngrams = F.transform(
            candidate_starts,
            lambda start: _keyed_ngram(
                F.slice(words, start + 1, REPEAT_NGRAM_SIZE), start
            ),
        )
        duplicate_starts = _duplicate_ngram_starts(candidate_ngrams)
        covered_positions = F.flatten(
            F.transform(
                duplicate_starts,
                lambda start: F.sequence(start, start + REPEAT_NGRAM_SIZE - 1),
            )
        )
        all_distinct = F.size(
            F.array_distinct(F.transform(starts, hash_ngram))
        ) == F.size(starts)
        return F.when(all_distinct, 0).otherwise(
            F.size(F.array_distinct(covered_positions))
        )

    last_start = F.size(words) - REPEAT_NGRAM_SIZE
    return (
        F.when(
            last_start > 0, bind(F.sequence(F.lit(0), last_start), count_covered_words)
        )
        .otherwise(0)
        .cast("bigint")
    )


def _keyed_ngram(key: Column, start: Column) -> Column:
    return F.struct(key.alias("key"), start.alias("start"))


def _duplicate_ngram_starts(ngrams: Column) -> Column:
    """Return the start positions of the `_keyed_ngram` structs whose key occurs more than once."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["key"] == F.get(sorted_ngrams, i - 1)["key"]) | (
                ngram["key"] == F.get(sorted_ngrams, i + 1)["key"]
            )

        return F.filter(sorted_ngrams, is_duplicate)["start"]

    return bind(F.sort_array(ngrams), find_duplicate_starts)


def _count_occurrences(values: Column, value: str) -> Column:
    return F.size(F.filter(values, lambda x: x == value))


def _join_patterns(patterns: tuple[str, ...]) -> str:
    return "|".join(patterns) or "(?!)"
