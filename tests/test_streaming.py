"""Tests that streaming results are independent of batching, arrival order and restarts."""

import random
from datetime import datetime, timedelta

import pytest

from tests import awkward
from tests.support import (
    append_rows,
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    write_inputs,
)
from tillworks.catalog import QUERIES
from tillworks.definitions import load_definition
from tillworks.sources.inputs import Inputs
from tillworks.sources.tables import Table
from tillworks.streaming import clickstream

STATIC_TABLES = ("raw_customers", "raw_products")
FILE_SINK_QUERIES = ["stream_bronze_orders", "stream_cart_checkouts"]
TABLE_SINK_QUERIES = [
    name for name in QUERIES if "stream_" in name and name not in FILE_SINK_QUERIES
]


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that appends a random third of the edge-case rows and returns their path."""
    tables = awkward.tables()
    input_dir = tmp_path / "inputs"
    write_inputs(input_dir, {table: tables.pop(table) for table in STATIC_TABLES})
    for records in tables.values():
        random.Random(2).shuffle(records)

    def append_batch(batch_index: int) -> str:
        for table, records in tables.items():
            append_rows(input_dir, table, records[batch_index::3])
        return str(input_dir)

    return append_batch


@pytest.mark.parametrize("name", FILE_SINK_QUERIES)
def test_recovers_from_failure_between_batch_write_and_checkpoint_commit(
    spark, deliver, tmp_path, name
):
    job_dir = str(tmp_path / "job")
    for batch_index in (0, 1):
        QUERIES[name](spark, deliver(batch_index), job_dir)
    for commit_file in ("1", ".1.crc"):
        next(tmp_path.glob(f"job/*/progress/commits/{commit_file}")).unlink()
    data_dir = deliver(2)
    assert_matches_sql(
        QUERIES[name](spark, data_dir, job_dir), load_definition(name), data_dir
    )


def test_late_view_merges_sessions_without_rewriting_earlier_ones(spark, tmp_path):
    input_dir = tmp_path / "inputs"
    job = clickstream.ViewSessions(spark, str(tmp_path / "job"))
    views = Inputs(spark, write_inputs(input_dir, {})).stream("feed_views")
    times = {
        minutes: datetime(2026, 1, 1) + timedelta(minutes=minutes)
        for minutes in range(200)
    }
    for batch in ([0, 100, 160], [130]):
        records = [
            ("user_1", times[n], 1, 10, 50, 0, False, True, times[n].date())
            for n in batch
        ]
        append_rows(input_dir, "feed_views", records)
        job.run(views)
    assert_rows_equal(
        job.result(),
        [
            ("user_1", times[0], times[0], 1, 1, 10),
            ("user_1", times[100], times[160], 3, 3, 30),
        ],
    )
    changes = spark.read.parquet(f"{job.sessions.path}/*-changes-*").select(
        "session_start"
    )
    assert_rows_equal(changes.distinct(), [(times[100],), (times[160],)])


@pytest.mark.parametrize(
    ("job_type", "tables"),
    [
        (clickstream.HourlyLogins, ["feed_logins"]),
        (clickstream.TrendingProducts, ["feed_views"]),
        (clickstream.CartCheckouts, ["feed_views", "feed_checkouts"]),
    ],
)
def test_watermark_evicts_state_and_drops_only_older_events(
    spark, tmp_path, job_type, tables
):
    input_dir = tmp_path / "inputs"
    job = job_type(spark, str(tmp_path / "job"), lateness="4 days")
    streams = list(map(Inputs(spark, write_inputs(input_dir, {})).stream, tables))
    state_metrics = []
    for days in ([1, 20], [2, 17]):
        for ts in (datetime(2026, 1, day) for day in days):
            paid_at = ts + timedelta(minutes=6)
            append_rows(input_dir, "feed_logins", [("u", ts, *[None] * 6, ts.date())])
            append_rows(
                input_dir, "feed_views", [("u", ts, 1, *[None] * 4, True, ts.date())]
            )
            append_rows(
                input_dir, "feed_checkouts", [("u", paid_at, *[None] * 5, ts.date())]
            )
        query = job.start(*streams)
        query.awaitTermination()
        state_metrics += [batch.stateOperators[0] for batch in query.recentProgress]
    assert sum(state.numRowsRemoved for state in state_metrics) > 0
    result = job.result()
    time_col = "checkout_time" if "checkout_time" in result.columns else "window_start"
    output_days = {
        ts.day for (ts,) in collect_rows(result.select(time_col)) if ts and ts.hour == 0
    }
    assert output_days == {1, 17, 20}


def test_running_checkout_gate_updates_status_as_checkouts_arrive(spark, tmp_path):
    input_dir = tmp_path / "inputs"
    job = clickstream.CheckoutGate(spark, str(tmp_path / "job"))
    checkouts = Inputs(spark, write_inputs(input_dir, {})).stream("feed_checkouts")
    query = job.start(checkouts, every="100 milliseconds")
    try:
        for value, status in [(0.3, "merge"), (-0.3, "alarm"), (0.01, "merge")]:
            checkout = (
                "user_1",
                None,
                1,
                value,
                "card",
                False,
                False,
                awkward.FIRST_DAY,
            )
            append_rows(input_dir, "feed_checkouts", [checkout])
            query.processAllAvailable()
            assert_rows_equal(job.result().select("status"), [(status,)])
    finally:
        query.stop()
