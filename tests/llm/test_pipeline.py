from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallymill.llm.tables import SCHEMAS
from tallymill.sources.literals import create_dataframe
from tests.llm.corpora import SYLLABLES, generate_text, make_edge_case_corpus
from tests.llm.test_mixing import reference_schedule


def test_pipeline_applies_all_stages(spark, tmp_path):
    languages = [*SYLLABLES]
    benchmark_text = generate_text(900, 40)
    rows = [
        (
            n,
            generate_text(n, 80, languages[n % 2]),
            languages[n % 2],
            "small" if n < 10 else "large",
        )
        for n in range(99)
    ]
    rows += [(99, generate_text(99, 5000), "north", "small")]
    rejected_texts = [
        "12 34",
        None,
        rows[0][1].upper(),
        f"{rows[99][1]} end",
        f"{generate_text(901, 100)} {benchmark_text}",
    ]
    rows += [
        (n, text, "north", "small") for n, text in enumerate(rejected_texts, start=100)
    ]
    for name, records in {
        "documents": [(*row, 0) for row in rows],
        "benchmark": [(1, benchmark_text)],
    }.items():
        create_dataframe(spark, records, SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    stream = (
        corpus_pipeline.run_pipeline(spark, str(tmp_path)).orderBy("start").collect()
    )
    assert [row.start + row.n_tokens for row in stream[:-1]] == [
        row.start for row in stream[1:]
    ]
    source_order = [rows[row.doc_id][3] for row in stream]
    assert {
        row.doc_id for row, source in zip(stream, source_order) if source == "small"
    } == {*range(10), 99}
    # Downsampling may drop up to 11 of the 89 "large" rows; mixing stops when a 12th "small" document is required.
    assert source_order == reference_schedule(
        {"small": 11, "large": 89}, {"small": 11, "large": 78}
    )
    assert Counter(source_order) == {"small": 11, "large": 85}


def test_token_stream_follows_numeric_part_file_order(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.openCostInBytes": "1",
            "spark.sql.files.maxPartitionBytes": "8k",
        }
    )
    names = [
        "part-00002-x-c999",
        "part-00002-x-c1000",
        "part-10001-x-c000",
        "part-99999-x-c000",
        "part-100000-x-c000",
    ]
    for n, name in enumerate(names):
        columns = {
            "doc_id": range(-30 * n, -30 * n - 30, -1),
            "text": [generate_text(k, 10 + 40 * n) for k in range(30)],
        }
        pq.write_table(
            pa.table(columns), tmp_path / f"{name}.snappy.parquet", row_group_size=4
        )
    stream = (
        corpus_pipeline.write_tokens(spark, spark.read.parquet(str(tmp_path)), "")
        .orderBy("start")
        .collect()
    )
    assert [-row.doc_id for row in stream] == list(range(150))


@pytest.mark.parametrize(
    ("stage", "n_rows"),
    list(zip(dict(corpus_pipeline.STAGES).values(), [21, 20, 24, 21, 24])),
)
def test_stages_handle_edge_cases_and_empty_input(spark, data_root, stage, n_rows):
    docs = make_edge_case_corpus(spark)
    data_dir = f"{data_root}/sf0.001"
    result = stage(spark, docs, data_dir)
    rows = result.collect()
    assert len(rows) == n_rows
    if stage is not corpus_pipeline.write_tokens:
        assert result.dtypes == docs.dtypes
        assert Counter(rows) <= Counter(docs.collect())
    assert stage(spark, docs.limit(0), data_dir).collect() == []
