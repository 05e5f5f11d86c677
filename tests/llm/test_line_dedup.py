import random
import re
import tracemalloc

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import text_units, word_windows
from tallymill.llm.line_dedup import remove_repeated_units
from tallymill.llm.text_units import SEPARATORS, TextSegmenter
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    corpus,
    generate_text,
)


def test_line_dedup_matches_sequential_scan(spark):
    rng = random.Random(1)
    lines = [generate_text(n, rng.randint(1, 9)) for n in range(60)]
    texts = [
        "".join(f"{line}\n" for line in rng.choices(lines, k=6)) for _ in range(80)
    ]
    seen, expected = set(), []
    for text in texts:
        retained_lines = []
        for line in text.splitlines(keepends=True):
            if len(line.split()) < 5 or line not in seen:
                retained_lines.append(line)
            seen.add(line)
        expected.append("".join(retained_lines))
    result = remove_repeated_units(corpus(spark, texts))
    assert [row.text for row in collect_sorted_by_id(result)] == expected
    assert "Partial" in get_physical_plan(result).partition("WindowGroupLimit")[2]


def reference_units(text):
    """Return each unit's words and starting word index. Assumes full stops are the only punctuation."""
    words = text.lower().replace(".", "").split()

    def split_into_spans(separator):
        stops = np.cumsum(
            [len(segment.split()) for segment in re.split(separator, text)]
        ).tolist()
        return [
            (start, stop) for start, stop in zip([0, *stops], stops) if stop > start
        ]

    sentences = split_into_spans(r"(?<=\.) |\n")
    spans = {span for span in split_into_spans("\n") if span[1] - span[0] >= 5}
    for start, stop in sentences:
        forward_spans = [(start, end) for _, end in sentences if end - start >= 20][:1]
        backward_spans = [
            (first, stop) for first, _ in sentences if stop - first >= 20
        ][-1:]
        spans.update(
            [(start, stop)] if stop - start >= 8 else forward_spans + backward_spans
        )
    for start in range(len(words) - 49):
        run = [f"{word} ".encode() for word in words[start : start + 50]]
        offsets = np.cumsum([0, *map(len, run)])
        spans.add(
            tuple(
                start
                + word_windows.select_windows(
                    b"".join(run), offsets, np.array([0, 50]), 50
                )[0]
            )
        )
    return [(tuple(words[start:stop]), start) for start, stop in sorted(spans)]


def test_sentence_and_window_dedup_matches_sequential_scan(spark):
    rng = random.Random(4)
    sentences = [generate_text(n, rng.randint(1, 10)) for n in range(300)]
    starts = [[rng.randrange(300) for _ in range(3)] for _ in range(40)]
    texts = [
        "".join(
            sentence + rng.choice("  \n")
            for n in doc_starts
            for sentence in sentences[n : n + 2 + n % 20]
        )
        for doc_starts in starts
    ]
    seen, expected = set(), []
    for text in texts:
        removed_indices = set()
        for words, start in reference_units(text):
            removed_indices.update(
                range(start, start + len(words)) if words in seen else ()
            )
            seen.add(words)
        expected.append(
            [word for n, word in enumerate(text.split()) if n not in removed_indices]
        )
    assert [
        row.text.split()
        for row in collect_sorted_by_id(remove_repeated_units(corpus(spark, texts)))
    ] == expected


def test_lines_differing_by_sign_or_symbol_are_not_duplicates(spark):
    texts = [
        "if (a < b) return x + y;",
        "if (a > b) return x - y;",
        "if (a != b) return x + y;",
        "if (a = b) return x + y;",
        "The balance changed by +500 today.",
        "The balance changed by -500 today.",
        "It rose by 1.5 or so.",
        "It rose by 1, 5 or so.",
        "C++",
        "C#",
    ]
    assert [
        row.text
        for row in collect_sorted_by_id(remove_repeated_units(corpus(spark, texts)))
    ] == texts


def test_chunked_segmentation_bounds_memory_and_preserves_units(monkeypatch):
    def segment_text(text):
        (units,) = TextSegmenter(SEPARATORS["line"], 5, 8, 20, 50).cut([text])
        return units.spans.tolist(), units.digests()

    text = f"{generate_text(1, 3000)} 1.5 a!=b “ﬁn?!” " * 3
    expected = segment_text(text)
    long_text = text * 60
    tracemalloc.start()
    segment_text(long_text)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 12 * len(long_text)
    monkeypatch.setattr(text_units, "_CHARACTERS_AT_ONCE", 7)
    monkeypatch.setattr(word_windows, "_RUNS_AT_ONCE", 30)
    assert segment_text(text) == expected


def test_units_are_normalised_and_offsets_refer_to_original_text(spark):
    texts = [
        "The ﬁrst café opens at nine.",
        "😀 Hi\n  the FIRST  café, opens at nine\nBye",
    ]
    first, second = collect_sorted_by_id(remove_repeated_units(corpus(spark, texts)))
    assert (first.text, first.removed) == (texts[0], [])
    assert (second.text, second.removed, second.n_removed, second.removed_chars) == (
        "😀 Hi\nBye",
        [(5, 39)],
        1,
        34,
    )


def test_sentence_dedup_removes_duplicate_passage_within_line(spark):
    passage = generate_text(7, 60).replace("\n", " ")
    texts = [
        f"{generate_text(n, 20)} {passage} {generate_text(n + 10, 20)}"
        for n in range(3)
    ]
    result = collect_sorted_by_id(remove_repeated_units(corpus(spark, texts)))
    assert [row.text for row in result] == [
        texts[0],
        *(text.replace(f"{passage} ", "") for text in texts[1:]),
    ]
    assert [
        row.text
        for row in collect_sorted_by_id(
            remove_repeated_units(corpus(spark, texts), sentence_words=None)
        )
    ] == texts


def test_short_sentences_are_removed_only_within_duplicate_passage(spark):
    passage = f"Yes. {generate_text(1, 20)} Not so.\nA heading\n{generate_text(2, 30)} Why? The end."
    texts = [
        f"{generate_text(n + 3, 20)} {passage} {generate_text(n + 10, 20)}"
        for n in range(2)
    ]
    distinct_passage = f"Yes. {generate_text(20, 20)} Not so.\nA heading\n{generate_text(21, 30)} Why? The end."
    result = collect_sorted_by_id(
        remove_repeated_units(corpus(spark, [*texts, distinct_passage]))
    )
    assert [row.text for row in result] == [
        texts[0],
        texts[1].replace(f"{passage} ", ""),
        distinct_passage,
    ]
    assert [texts[1][start:end] for start, end in result[1].removed] == [f"{passage} "]


def test_duplicate_texts_with_short_lines_are_removed_entirely(spark):
    short_text = "Opening hours\nNine to five\nClosed on Sundays\n"
    retained_texts = [
        short_text,
        "Hello",
        "Opening hours\nNine to six",
        f"Hello\n{generate_text(1, 10)}",
        "?!",
        "?!",
        None,
    ]
    duplicates = [short_text, short_text.upper().replace("\n", "!\n"), " hello."]
    result = collect_sorted_by_id(
        remove_repeated_units(corpus(spark, [*retained_texts, *duplicates]))
    )
    assert [row.text for row in result] == [*retained_texts, "", "", ""]
    assert [row.removed for row in result[len(retained_texts) :]] == [
        [(0, len(text))] for text in duplicates
    ]


def test_removal_does_not_merge_lines_or_leave_blank_lines(spark):
    passage = f"Well.\n{generate_text(1, 30)}\nThe end"
    texts = [
        passage,
        f"Before\n{passage}\nAfter",
        f"{generate_text(2, 10)} Well.\n{generate_text(1, 30)}\nAfter",
    ]
    result = collect_sorted_by_id(remove_repeated_units(corpus(spark, texts)))
    assert [row.text for row in result] == [
        passage,
        "Before\nAfter",
        f"{generate_text(2, 10)} \nAfter",
    ]


def test_first_occurrences_are_kept_and_removed_spans_restore_input(spark):
    rng = random.Random(2)
    sentences = [
        f"{generate_text(n, rng.randint(1, 9))[:-1]} s{n}." for n in range(200)
    ]
    starts = [rng.randrange(200) for _ in range(60)]
    texts = [
        "".join(sentence + rng.choice("  \n") for sentence in sentences[n : n + 12] * 2)
        for n in starts
    ]
    result = collect_sorted_by_id(remove_repeated_units(corpus(spark, texts)))
    for row, text in zip(result, texts):
        restored = row.text
        for start, end in row.removed:
            restored = restored[:start] + text[start:end] + restored[start:]
        assert restored == text
    for sentence in sentences:
        matching_rows = [row for row, text in zip(result, texts) if sentence in text]
        assert not matching_rows or sentence in matching_rows[0].text
    assert sum(len(row.text) for row in result) < 1.2 * sum(
        len(sentence) + 1 for sentence in sentences
    )


def test_long_duplicate_runs_are_detected_at_any_offset(spark):
    rng = random.Random(3)
    shared_words = [f"w{n}" for n in range(300)]
    excerpts = []
    for _ in range(150):
        start = rng.randrange(200)
        excerpts.append(shared_words[start : start + rng.choice([50, 51, 60, 100])])
    unique_words = [
        [f"own{n}x{k}" for k in range(rng.randrange(80))] for n in range(len(excerpts))
    ]
    texts = [
        " ".join([*words[::2], *excerpt, *words[1::2]])
        for words, excerpt in zip(unique_words, excerpts)
    ]
    first, *others = collect_sorted_by_id(
        remove_repeated_units(corpus(spark, [", ".join(shared_words).upper(), *texts]))
    )
    assert first.n_removed == 0
    for row, words, excerpt in zip(others, unique_words, excerpts):
        remaining_words = row.text.split()
        removed_indices = [
            n for n, word in enumerate(excerpt) if word not in remaining_words
        ]
        assert removed_indices == list(
            range(removed_indices[0], removed_indices[-1] + 1)
        )
        assert (
            removed_indices[0] <= 11
            and removed_indices[-1] >= len(excerpt) - 12
            and len(removed_indices) >= 39
        )
        assert set(words) <= set(remaining_words)


def test_long_single_word_run_is_kept_only_in_first_document(spark):
    texts = [
        f"{generate_text(n, 10)} {'la ' * length}{generate_text(n + 5, 10)}"
        for n, length in enumerate([70, 200, 55])
    ]
    first, *others = collect_sorted_by_id(remove_repeated_units(corpus(spark, texts)))
    assert first.text == texts[0]
    for row, text in zip(others, texts[1:]):
        assert row.text.replace("la ", "") == text.replace("la ", "")
        assert row.text.count("la ") <= min(2 * 11, text.count("la ") - 39)


def test_paragraph_dedup_respects_custom_rank(spark):
    shared = "one two three\nfour five six"
    docs = corpus(
        spark, [f"{shared}\n \nIntro", f"{shared}\nand more", f"Title\n\n{shared}"]
    )
    result = collect_sorted_by_id(
        remove_repeated_units(docs, unit="paragraph", rank=["-doc_id"])
    )
    assert [row.text for row in result] == [
        "Intro",
        f"{shared}\nand more",
        f"Title\n\n{shared}",
    ]


def test_texts_without_duplicates_are_unchanged(spark):
    texts = [*EDGE_CASE_TEXTS, f"{generate_text(1, 10)} ---"]
    assert [
        (row.text, row.n_removed)
        for row in collect_sorted_by_id(remove_repeated_units(corpus(spark, texts)))
    ] == [(text, 0) for text in texts]


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aBﬁé½😀 .!\n\0", max_size=40)),
    st.sampled_from(list(SEPARATORS)),
)
def test_segmentation_is_independent_of_batching(texts, unit):
    def segment_batch(batch):
        segmenter = TextSegmenter(
            SEPARATORS[unit],
            min_words=2,
            sentence_words=3,
            passage_words=5,
            run_words=4,
        )
        return [
            (units.spans.tolist(), units.digests()) for units in segmenter.cut(batch)
        ]

    assert segment_batch(texts) == [segment_batch([text])[0] for text in texts]
