"""Tests for secret scanning. All credentials are fake, either generated from a seed or handwritten."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest

from tallymill.llm import secret_scan
from tallymill.llm.queries import secret_spans
from tallymill.llm.tables import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted_by_id, corpus


def random_string(seed, size, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=size))


def collect_secrets(spark, texts, **options):
    rows = collect_sorted_by_id(
        secret_scan.scan_secrets(corpus(spark, texts), **options)
    )
    return [
        [(span.kind, row.text[span.start : span.end]) for span in row.secrets]
        for row in rows
    ]


def test_detects_known_secret_patterns(spark):
    texts = [
        '😀 API_Key\' : "hunter2" password=short',
        "paſſword=abcdefg toKen=abcdefg",
        "secret=token=abcdefg",
        f"AKIA{'A' * 16} AKIA{'A' * 15}",
        f"token={'a' * 24} {'b' * 23}",
    ]
    assert collect_secrets(spark, texts) == [
        [("assign", "hunter2")],
        [],
        [("assign", "token=abcdefg")],
        [("access", f"AKIA{'A' * 16}")],
        [("assign", "a" * 24), ("hex", "a" * 24)],
    ]


def test_incremental_entropy_matches_shannon_formula():
    text = random_string(1, 300, "abcdefg") + "a" * 40
    expected = [
        -sum(
            n / 20 * math.log2(n / 20)
            for n in Counter(text[start : start + 20]).values()
        )
        for start in range(len(text) - 19)
    ]
    assert list(secret_scan.iter_window_entropies(text, 20)) == pytest.approx(
        expected, abs=1e-9
    )


def test_detects_entire_random_strings_even_inside_long_runs(spark):
    keys = [random_string(n, 40) for n in range(200)]
    assert (
        sum(
            spans == [("entropy_base64", key)]
            for key, spans in zip(keys, collect_secrets(spark, keys))
        )
        >= 198
    )
    upper_hex = random_string(1, 32, "0123456789ABCDEF")
    hex_spans, ((_, embedded_match),) = collect_secrets(
        spark, [f"id {upper_hex}.", f"{'z' * 5000}{keys[0]}{'z' * 5000}"]
    )
    assert hex_spans == [("entropy_hex", upper_hex)]
    assert keys[0] in embedded_match and len(embedded_match) < 60


@pytest.mark.parametrize(
    ("alphabet", "least_found"),
    [
        (string.ascii_lowercase + string.digits, {16: 0.95, 24: 0.98, 32: 0.99}),
        (string.ascii_uppercase + "234567", {16: 0.9, 26: 0.98, 32: 0.99}),
        (string.ascii_letters + string.digits + "+/", {16: 0.9, 22: 0.9}),
    ],
)
def test_detects_short_and_small_alphabet_keys_without_duplicates(
    spark, alphabet, least_found
):
    keys = [
        random_string(n, size, alphabet) for size in least_found for n in range(1000)
    ]
    hits = Counter(
        len(key)
        for key, spans in zip(keys, collect_secrets(spark, keys))
        if [text for _, text in spans] == [key]
    )
    assert all(
        hits[size] >= 1000 * min_recall for size, min_recall in least_found.items()
    ), hits


def test_ignores_short_words_and_substrings_of_allow_listed_strings(spark):
    digest = random_string(1, 52, string.ascii_lowercase + string.digits)
    assert not any(
        collect_secrets(
            spark,
            ["uncopyrightables", "QuickBrownFoxJumps", "a1b2" * 5, f"sha256-{digest}"],
        )
    )


def test_allow_list_suppresses_only_entropy_findings(spark):
    non_secrets = [
        "AbstractQuickBrownFoxJumpingFactory",
        "/usr/share/doc/python-xyz/v2/changelog",
        f"sha512-{random_string(1, 60)}",
        string.ascii_lowercase,
        "31415926535897932384626433".replace("3", "0", 2)[:22],
    ]
    assert not any(collect_secrets(spark, [*non_secrets, *EDGE_CASE_TEXTS]))
    assert all(collect_secrets(spark, non_secrets[:4], allow_list=()))
    assert collect_secrets(
        spark, [f"token={random_string(1, 40)}"], allow_list=[".*"]
    ) == [[("assign", random_string(1, 40))]]


def test_allow_listed_word_does_not_suppress_or_extend_adjacent_key_span(spark):
    key = random_string(3, 40)
    templates = [
        "PROD_AUTH={}",
        "EXAMPLE_AUTH={}",
        "/examples/{}",
        "hooks/{}/placeholder",
        "example{}",
        "{}==",
    ]
    assert collect_secrets(spark, [template.format(key) for template in templates]) == [
        [("entropy_base64", key)]
    ] * len(templates)


def reference_entropy_spans(text, rule):
    for run in re.finditer(f"[{rule.characters}]{{{rule.shortest},}}", text):
        size, width = len(run[0]), min(len(run[0]), rule.window)
        mask = ["."] * size
        for start in range(size - width + 1):
            probabilities = [
                n / width for n in Counter(run[0][start : start + width]).values()
            ]
            if -sum(p * math.log2(p) for p in probabilities) > rule.bits * math.log(
                width, rule.window
            ):
                mask[start : start + width] = "x" * width
        filled_mask = re.sub(
            rf"(?<!\.)\.{{1,{width - 1}}}(?!\.)",
            lambda gap: "x" * len(gap[0]),
            "".join(mask),
        )
        yield from (
            (rule.kind, run[0][span.start() : span.end()])
            for span in re.finditer("x+", filled_mask)
        )


@pytest.mark.parametrize(
    "rule", secret_scan.CHARACTER_CLASSES, ids=lambda rule: rule.kind
)
def test_entropy_spans_match_brute_force(spark, rule):
    # Offset the threshold so no window equals it exactly; otherwise rounding would determine the result.
    rule, rng = rule._replace(bits=rule.bits + 1e-6), random.Random(5)
    alphabets = [
        "ab",
        "0",
        " ",
        string.hexdigits,
        string.ascii_lowercase,
        string.ascii_uppercase + string.digits,
    ]
    runs = [
        random_string(n, rng.randint(1, 45), rng.choice(alphabets)) for n in range(1500)
    ]
    texts = ["".join(runs[n : n + 10]) for n in range(0, len(runs), 10)]
    expected = [list(reference_entropy_spans(text, rule)) for text in texts]
    spans_by_doc = collect_secrets(spark, texts, classes=[rule], allow_list=())
    assert (
        any(expected)
        and [[span for span in spans if span[0] == rule.kind] for spans in spans_by_doc]
        == expected
    )


def test_query_lists_base_spans_sorted_by_start_and_kind(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = (
        secret_spans(spark, data_dir)
        .join(read_table(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    assignment = r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]{6,})"""
    for row in rows:
        spans = [
            ("assign", *match.span())
            for match in re.finditer(assignment, row.text, re.ASCII | re.IGNORECASE)
        ]
        spans += [
            ("access", *match.span())
            for match in re.finditer("AKIA[A-Z0-9]{16,}", row.text)
        ]
        spans += [
            ("hex", *match.span())
            for match in re.finditer("[0-9a-f]+", row.text)
            if len(match[0]) >= 24
        ]
        expected = [
            "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row.n_assign + row.n_access + row.n_hex == len(expected)
        assert set(expected) <= set(row.spans.split(","))
    assert any(row.n_assign and row.n_hex for row in rows)


def test_query_reports_full_assignment_spans_but_checks_only_values(spark, tmp_path):
    expected = {
        '😀 API_Key\' : "hunter2" password=short': "assign:2:21",
        "secret=token=abcdefg": "assign:0:20",
        "secret=token: abcdefg": "",
        f"token={'a' * 24} AKIA{'A' * 16}": "assign:0:30,hex:6:30,access:31:51",
        None: "",
    }
    corpus(spark, list(expected)).write.parquet(f"{tmp_path}/documents.parquet")
    for row, spans in zip(
        collect_sorted_by_id(secret_spans(spark, str(tmp_path))),
        expected.values(),
        strict=True,
    ):
        assert (row.spans, row.base_sha256) == (
            spans,
            hashlib.sha256(spans.encode()).hexdigest(),
        )
        assert [row.n_assign, row.n_access, row.n_hex] == [
            spans.count(kind) for kind in ("assign", "access", "hex")
        ]
