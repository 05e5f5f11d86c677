"""Test live tables with hand-built micro-batches, including failure recovery and restarts."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tallymill.functions.columns import derive
from tallymill.plans.warehouse import Warehouse
from tallymill.sources.literals import create_dataframe
from tallymill.sources.tables import InputTables, OverlaidTables
from tallymill.sql_definitions import definition
from tallymill.streaming import feeds, live_table
from tallymill.streaming.inbox import read_inbox
from tallymill.streaming.queries import stream_new_orders
from tests.building import assert_rows, table, make_warehouse
from tests.comparison import assert_matches_sql
from tests.small_cube import EDGES, fact


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that appends one file to the inbox and returns a stream reading one file per micro-batch."""

    def append_to_inbox(table_name, records):
        inbox_dir = str(tmp_path / "inbox")
        table(spark, table_name, records).coalesce(1).write.mode("append").parquet(
            inbox_dir
        )
        return read_inbox(spark, table_name, inbox_dir, files_per_batch=1)

    return append_to_inbox


def make_journal_line(period, credit_debit, amount):
    return {
        "source_database": "US",
        "year_period": period,
        "credit_debit": credit_debit,
        "amount": amount,
    }


def test_late_arriving_month_recomputes_following_month(spark, tmp_path, arrive):
    warehouse = make_warehouse(spark, hierarchy_edges=EDGES)
    statement = feeds.live_income_statement(spark, str(tmp_path / "statement"))

    def ingest_facts(*facts):
        feeds.start_income_statement_stream(
            arrive("cube_facts", list(facts)), warehouse, statement
        ).awaitTermination()

    ingest_facts(
        fact(11, "2025M12", 5), fact(11, "2026M1", 10), fact(11, "2026M4", 100)
    )
    assert_rows(
        statement.read(),
        "time_period amount",
        [("2025M12", 5.0), ("2026M1", 10.0), ("2026M4", 90.0)],
    )
    prior_year_files = sorted(tmp_path.rglob("slice=2025-*/*"))

    ingest_facts(fact(11, "2026M3", 60), fact(11, "2026M1", 10))
    expected = [("2025M12", 5.0), ("2026M1", 20.0), ("2026M3", 40.0), ("2026M4", 40.0)]
    assert_rows(statement.read(), "time_period amount", expected)
    assert prior_year_files == sorted(tmp_path.rglob("slice=2025-*/*")) != []


def test_stream_recovers_from_partial_partition_overwrite(
    spark, tmp_path, arrive, monkeypatch
):
    activity = feeds.ledger_activity(spark, str(tmp_path / "activity"))
    first_batch = [
        make_journal_line(202601, "DR", 5),
        make_journal_line(202602, "DR", 1),
        make_journal_line(None, "??", 9),
    ]
    feeds.start_ledger_activity_stream(
        arrive("journal_lines", first_batch), activity
    ).awaitTermination()
    original_overwrite = live_table.overwrite_partitions

    def write_one_row_then_fail(df, location, column):
        original_overwrite(df.limit(1), location, column)
        raise OSError("stopped")

    lines_df = arrive(
        "journal_lines",
        [make_journal_line(202601, " cr ", 2), make_journal_line(None, "DR", None)],
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(live_table, "overwrite_partitions", write_one_row_then_fail)
        feeds.start_ledger_activity_stream(lines_df, activity).awaitTermination()
    feeds.start_ledger_activity_stream(
        arrive("journal_lines", [make_journal_line(202601, "DR", 1)]), activity
    ).awaitTermination()
    assert_rows(
        activity.read(),
        "year_period line_count unsigned_count net",
        [
            (202601, 3, 0, Decimal(4)),
            (202602, 1, 0, Decimal(1)),
            (None, 2, 2, Decimal(0)),
        ],
    )


def test_batch_replay_is_idempotent(spark, tmp_path):
    sink = live_table.LiveTable(
        spark, str(tmp_path), "n int, part string", partition="part"
    )
    assert sink.read().isEmpty()
    for batch_id in (0, 1, 1, 2):
        sink.apply(
            create_dataframe(spark, [(batch_id, "a")], "n int, part string"),
            batch_id,
            lambda a, b: a.union(b),
        )
    assert_rows(sink.read(), "n", [(0,), (1,), (2,)])


def test_backfill_is_idempotent(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    aborted_run_dir = tmp_path / "live/new_orders/inbox/_history-of-a-stopped-run"
    spark.read.parquet(f"{data_dir}/doc_headers.parquet").write.parquet(
        str(aborted_run_dir / "arrival=0")
    )
    for _ in range(2):
        feed_df = stream_new_orders(spark, data_dir, target=str(tmp_path))
        assert (
            assert_matches_sql(feed_df, definition("stream_new_orders"), data_dir) > 0
        )


def test_restarted_feed_evicts_expired_orders(spark, data_root, tmp_path, arrive):
    data_dir = f"{data_root}/sf0.001"
    sample = Warehouse.open(spark, data_dir)
    open_order_keys_df = sample.open_order_lines.selectExpr(
        "source_database", "doc_num", "'ORDER' AS doc_type"
    )
    order = (
        sample.input("doc_headers")
        .join(open_order_keys_df, open_order_keys_df.columns)
        .first()
        .asDict()
    )
    feed = feeds.new_order_feed(spark, str(tmp_path / "feed"))
    for day in (14, 20):
        headers_df = arrive(
            "doc_headers", [order | {"created_date_time": f"202608{day}09:00:00"}]
        )
        warehouse = Warehouse.open(spark, data_dir, datetime(2026, 8, day, 15))
        feeds.start_new_orders_stream(
            headers_df, lambda: warehouse, feed
        ).awaitTermination()
        assert_rows(feed.read(), "created_ts", [(datetime(2026, 8, day, 9),)])


def test_running_feed_reads_new_lines_and_advances_time_window(
    spark, data_root, tmp_path, arrive
):
    sample = Warehouse.open(spark, f"{data_root}/sf0.001")
    open_order_keys_df = sample.open_order_lines.selectExpr(
        "source_database", "doc_num", "'ORDER' AS doc_type"
    )
    order = (
        sample.input("doc_headers")
        .join(open_order_keys_df, open_order_keys_df.columns)
        .first()
        .asDict()
    )
    arrive("doc_headers", [order | {"created_date_time": "2026081409:00:00"}])
    headers_df = arrive(
        "doc_headers",
        [
            order
            | {"doc_num": -order["doc_num"], "created_date_time": " 2026082009:00:00"}
        ],
    )
    overrides = {"trade_lines": derive(sample.input("trade_lines"), doc_num="-doc_num")}
    inputs = OverlaidTables(overrides, InputTables(spark, f"{data_root}/sf0.001"))
    refreshed = Warehouse(inputs, inputs, datetime(2026, 8, 20, 15))
    feed = feeds.new_order_feed(spark, str(tmp_path / "feed"))
    feeds.start_new_orders_stream(
        headers_df, lambda: sample if feed.read().isEmpty() else refreshed, feed
    ).awaitTermination()
    assert_rows(
        feed.read(),
        "order_num created_ts",
        [(-order["doc_num"], datetime(2026, 8, 20, 9))],
    )


def test_null_order_number_does_not_fail_stream(spark, tmp_path, arrive):
    unnumbered_order = {
        "source_database": "US",
        "doc_type": "ORDER",
        "created_date_time": "2026081409:00:00",
    }
    warehouse = make_warehouse(spark)
    feed = feeds.new_order_feed(spark, str(tmp_path / "feed"))
    feeds.start_new_orders_stream(
        arrive("doc_headers", [unnumbered_order]), lambda: warehouse, feed
    ).awaitTermination()
    assert feed.read().isEmpty()


def test_batch_rewrites_only_affected_partitions(spark, tmp_path, arrive):
    activity = feeds.ledger_activity(spark, str(tmp_path / "activity"))
    files = []
    for batch in (
        [make_journal_line(202601, "DR", 5), make_journal_line(202602, "DR", 1)],
        [make_journal_line(202602, "CR", 1)],
    ):
        feeds.start_ledger_activity_stream(
            arrive("journal_lines", batch), activity
        ).awaitTermination()
        files.append(set(tmp_path.glob("activity/rows/*/*.parquet")))
    assert {file.parent.name for file in files[0] ^ files[1]} == {"slice=202602"}
