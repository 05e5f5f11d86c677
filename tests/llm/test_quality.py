import re
from collections import Counter

import numpy as np

from tallymill.llm import quality
from tallymill.llm.quality import QualityRules, clean_lines
from tallymill.llm.queries import line_quality
from tallymill.llm.tables import read_table
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    corpus,
    generate_text,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = list(zip(*(words[n:] for n in range(5))))
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(5)
        }
    )
    metrics = [
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    ]
    return [*metrics, n_repeated, len(words) < 10 or 100 * n_repeated > 20 * len(words)]


def test_metrics_match_reference(spark, data_root):
    texts = [
        doc.text
        for doc in read_table(spark, f"{data_root}/sf0.001", "documents").collect()
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        "a b c d e\n \n \na b c\nd e\na b c",
    ]
    assert [
        [row[name] for name in METRIC_COLUMNS]
        for row in collect_sorted_by_id(clean_lines(corpus(spark, texts)))
    ] == [reference_metrics(text or "") for text in texts]


def reference_failure_reason(line):
    n_words = len(re.findall(r"[^ \t-\r]+", line))
    first_alnum = next(
        (n for n, character in enumerate(line) if character.isalnum()), len(line)
    )
    starts = [
        *range(first_alnum + 1),
        *(match.end() for match in re.finditer("[.!?|] +", line)),
    ]
    phrases = [
        re.compile(phrase.replace(r"\p{L}", r"[^\W\d_]"), re.I)
        for phrase in quality.BOILERPLATE_PHRASES
    ]
    ends = [
        match.end()
        for match in re.finditer(
            quality.SENTENCE_END_PATTERN.replace(r"\z", r"\Z"), line, re.ASCII
        )
    ]
    is_link = any(
        re.fullmatch(rf"(?i){link}[\W_]*", line[first_alnum:])
        for link in quality.NAVIGATION_LINES
    )
    if is_link or len(re.findall(quality.MENU_SEPARATOR_PATTERN, line)) > 0.2 * n_words:
        return "navigation"
    if n_words <= 30 and any(
        phrase.match(line, start) for phrase in phrases for start in starts
    ):
        return "boilerplate"
    has_sentence_end = ends and (
        n_words > 10 or ends[-1] == len(line.rstrip(" \t\v\f\r"))
    )
    is_noisy = any(
        len(re.findall(pattern, line)) > 0.3 * n_words
        for pattern in ("[#*$%&|<>]+", "[!?]{2,}")
    )
    return "punctuation" if n_words and (is_noisy or not has_sentence_end) else None


def test_cleaned_text_and_kept_flag_match_reference(spark, data_root):
    texts = [
        doc.text
        for doc in read_table(spark, f"{data_root}/sf0.01", "documents").collect()
    ] + EDGE_CASE_TEXTS[1:]
    for row, text in zip(
        collect_sorted_by_id(clean_lines(corpus(spark, texts))), texts
    ):
        failures = [reference_failure_reason(line) for line in text.split("\n")]
        cleaned = "\n".join(
            line for line, failure in zip(text.split("\n"), failures) if not failure
        )
        (n_words, *_, base_failed), n_remaining = (
            reference_metrics(text),
            reference_metrics(cleaned)[0],
        )
        assert (row.text, row.lost_words) == (cleaned, n_words - n_remaining)
        assert row.kept == (not base_failed and 2 * n_remaining >= n_words)
        assert [row[f"n_{rule}"] for rule in quality.LINE_RULES] == list(
            map(failures.count, quality.LINE_RULES)
        )


def test_keeps_prose_containing_navigation_or_boilerplate_keywords(spark):
    texts = [
        "Нажмите на кнопку Home, чтобы вернуться на главный экран вашего нового телефона.",
        "Το menu του εστιατορίου αλλάζει κάθε εβδομάδα ανάλογα με την εποχή.",
        "She always uses cookies and cream when she bakes this cake for her children.",
        "Only doctors who are licensed under state law may prescribe this medicine to a patient.",
        "Privacy policy became a question for the courts after the second of these cases.",
    ]
    assert [
        (row.text, row.kept)
        for row in collect_sorted_by_id(clean_lines(corpus(spark, texts)))
    ] == [(t, True) for t in texts]


def test_removes_failing_lines_and_counts_them_by_rule(spark):
    valid = [
        generate_text(1, 50),
        "",
        'She said "stop."',
        f"{generate_text(2, 30)} It says all rights reserved and breaks",
    ]
    navigation = ["Home | News | Shop | Help.", "» Read more"]
    boilerplate = ["Copyright 2020 Nobody.", "This site uses cookies."]
    punctuation = [
        "A heading",
        "BUY!! NOW!!",
        "a### b$$$ c.",
        " ".join(f"keyword{n}" for n in range(20)),
    ]
    (row,) = clean_lines(
        corpus(spark, ["\n".join([*navigation, *valid, *boilerplate, *punctuation])])
    ).collect()
    assert row.text == "\n".join(valid)
    assert (
        row.n_navigation,
        row.n_boilerplate,
        row.n_punctuation,
        row.lost_words,
        row.kept,
    ) == (2, 2, 4, 44, True)


def test_rejects_documents_exceeding_word_loss_limit_or_failing_base_rules(spark):
    invalid_lines = [" ".join(f"w{n}" for n in range(size)) for size in (20, 21)]
    docs = corpus(
        spark,
        [
            *(f"{generate_text(1, 20)}\n{line}" for line in invalid_lines),
            generate_text(1, 9),
            f"{generate_text(1, 20)} " * 2,
            None,
        ],
    )
    assert [row.kept for row in collect_sorted_by_id(clean_lines(docs))] == [
        True,
        False,
        False,
        False,
        False,
    ]
    lenient_rows = collect_sorted_by_id(
        clean_lines(docs, QualityRules(max_lost_percent=60, navigation_lines=()))
    )
    assert lenient_rows[1].kept and lenient_rows[-1].text is None


def test_line_quality_agrees_with_labels_without_shuffle(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert not re.search(
        "Exchange|Python", get_physical_plan(line_quality(spark, data_dir))
    )
    rows = (
        line_quality(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert np.mean([row.kept for row in rows if row.quality == 1]) > 0.97
    assert np.mean([row.kept for row in rows if row.quality == 0]) < 0.2
