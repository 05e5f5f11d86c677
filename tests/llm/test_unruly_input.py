"""Tests for every operator with nulls, duplicate rows, conflicting column names and empty input."""

import re

import pytest

from tallymill.llm import decontamination, language, mixing, simhash, toxicity
from tallymill.llm.jaccard import jaccard_groups
from tallymill.llm.line_dedup import remove_repeated_units
from tallymill.llm.quality import clean_lines
from tallymill.llm.queries import store_and_list_tokens
from tallymill.llm.secret_scan import scan_secrets
from tallymill.sources.scratch import new_scratch_dir
from tests.comparison import get_physical_plan
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, make_edge_case_corpus


def scored(docs):
    labels = docs.selectExpr("doc_id", "nullif(doc_id % 3, 2) AS toxic", "label")
    return toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, labels))


def identified(docs):
    return language.identify_language(
        docs, language.train_language_model(docs, steps=20)
    )


def measured(docs, judge=decontamination.measure_contamination):
    benchmark = docs.where("doc_id < 2").withColumnRenamed("doc_id", "item_id")
    return judge(docs, decontamination.find_overlaps(docs, benchmark))


# Maps each name to its operator and the conflicting columns that it overwrites or drops.
OPERATORS = {
    "lines": (remove_repeated_units, []),
    "toxicity": (scored, ["Score"]),
    "tokens": (
        lambda docs: store_and_list_tokens(
            docs, new_scratch_dir(docs.sparkSession, "tokens")
        ),
        CONFLICTING_COLUMN_NAMES,
    ),
    "quality": (clean_lines, ["n_words"]),
    "secrets": (scan_secrets, []),
    "language": (identified, ["Score"]),
    "simhash": (simhash.near_duplicate_groups, CONFLICTING_COLUMN_NAMES),
    "contamination": (measured, ["n_words"]),
    "cutting": (lambda docs: measured(docs, decontamination.remove_hit_words), []),
    "jaccard": (jaccard_groups, CONFLICTING_COLUMN_NAMES),
    "mixing": (
        lambda docs: mixing.schedule_sources(docs, mixing.capped_weights(docs)),
        ["slot"],
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_all_rows_and_passthrough_columns(spark, name):
    operator, excluded_columns = OPERATORS[name]
    docs = make_edge_case_corpus(spark)
    result = operator(docs)
    rows = result.collect()
    assert sorted(str(row.doc_id) for row in rows) == sorted(
        str(row.doc_id) for row in docs.collect()
    )
    assert all(
        row[column] == "mine"
        for row in rows
        for column in CONFLICTING_COLUMN_NAMES
        if column not in excluded_columns
    )
    if name in ("quality", "contamination", "mixing"):
        assert not re.search(
            "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(result)
        )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert OPERATORS[name][0](make_edge_case_corpus(spark).limit(0)).collect() == []
