"""Tests for feed landing, bundling and snapshots. All service responses are synthetic."""

import json
import re
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, inline, lit, spark_partition_id

from tests.support import assert_rows_equal, collect_rows
from tillworks.clickstream import envelopes, extracts
from tillworks.clickstream.payloads import decode_payloads
from tillworks.feeds import CHECKOUTS, LOGINS, FeedTables
from tillworks.operators.frames import literal_frame
from tillworks.plans import snapshots
from tillworks.plans.bundles import BundleStore, bundle_records
from tillworks.plans.feed_run import validate_landed_feeds, ingest_feeds
from tillworks.plans.landing import LandingZone
from tillworks.sources.feed_service import FeedSource, RecordedTransport
from tillworks.sources.inputs import Inputs

DAYS = [date(2026, 1, day) for day in (1, 2, 3)]


def service(spark, checkouts: dict[date, str]) -> FeedSource:
    """Build a stub feed source with one login, no views and the given checkouts for each day."""
    responses = [
        (feed, day, 1, 200, body)
        for day, checkout_body in checkouts.items()
        for feed, body in {
            "logins": "[{}]",
            "views": "[]",
            "checkouts": checkout_body,
        }.items()
    ]
    schema = "feed string, ds date, run_no int, http_status int, body string"
    return FeedSource(RecordedTransport(literal_frame(spark, responses, schema)))


def values(*totals) -> str:
    return json.dumps([{"total_value": total} for total in totals], indent=2)


def test_ingest_lands_all_days_and_bundles_only_valid_days(spark, tmp_path, caplog):
    bodies = [values(20, None, "30", True), values(0.1, 0.2, -0.3), values(20)[:-1]]
    source = service(spark, dict(zip(DAYS, bodies, strict=True)))
    assert_rows_equal(
        ingest_feeds(spark, str(tmp_path), source, DAYS[0], DAYS[2]),
        [
            (DAYS[0], 1, 0, 4, 20.0, "merge", 5),
            (DAYS[1], 1, 0, 3, 0.0, "alarm", 0),
            (DAYS[2], 1, 0, None, None, "failed", 0),
        ],
    )
    assert f"the checkouts of {DAYS[1]} total 0 or less" in caplog.text
    assert (
        f"checkouts for {DAYS[2]}: 1 of 1 attempts failed (broken body)" in caplog.text
    )
    assert LandingZone(spark, str(tmp_path)).read(LOGINS).count() == 3
    (file,) = tmp_path.glob("bundles/*/part-*")
    bundle = json.loads(file.read_text())
    assert bundle["login_users"] == [dict.fromkeys(LOGINS.fields)]
    assert bundle["product_users"] == []


def test_empty_rerun_clears_partition_and_failed_rerun_preserves_it(spark, tmp_path):
    root = str(tmp_path)
    ingest_feeds(
        spark, root, service(spark, dict.fromkeys(DAYS, values(20))), DAYS[0], DAYS[2]
    )
    rerun_source = service(
        spark, dict(zip(DAYS, [values(99), "[]", "{}"], strict=True))
    )
    report = ingest_feeds(spark, root, rerun_source, DAYS[1], DAYS[2])
    assert_rows_equal(
        report.select("status", "n_bundled"), [("alarm", 0), ("failed", 2)]
    )
    landed = LandingZone(spark, root).read(CHECKOUTS).select("ds", "total_value")
    assert_rows_equal(landed, [(DAYS[0], 20.0), (DAYS[2], 20.0)])
    assert_rows_equal(
        BundleStore(spark, root).read().select("ds"), [(DAYS[0],), (DAYS[2],)]
    )


def test_large_partition_is_split_into_bundles_without_loss_or_duplicates(
    spark, awkward_inputs, tmp_path
):
    feeds = Inputs(spark, awkward_inputs).all_feeds()
    bundles = BundleStore(spark, str(tmp_path))
    bundles.write(feeds)
    bundles.write(feeds, size=7)
    for feed, records in feeds.items():
        assert_rows_equal(bundles.read().select(inline(feed.bundle_key), "ds"), records)
    assert (
        max(sum(map(len, document[:3])) for document in collect_rows(bundles.read()))
        <= 7
    )


def test_duplicate_records_are_bundled_in_jvm_within_size_limit(
    spark, sample, configure
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k"})
    logins, views, checkouts = (
        feed.limit(0) for feed in Inputs(spark, sample).all_feeds()
    )
    null_cols = {name: lit(None).cast(dtype) for name, dtype in logins.dtypes}
    duplicates_df = spark.range(0, 20_000, 1, 8).withColumns(
        null_cols | {"ds": lit(DAYS[0])}
    )
    documents = bundle_records(FeedTables(duplicates_df, views, checkouts), size=300)
    sizes = [len(json.loads(text)["login_users"]) for _, text in documents.collect()]
    assert (sum(sizes), max(sizes)) == (20_000, 300)
    plan = documents._jdf.queryExecution().executedPlan().toString()
    assert "skewed" in plan
    assert not re.search("Python|Arrow|Pandas", plan)


def test_bundling_limits_records_per_task_for_large_partition(
    spark, sample, monkeypatch
):
    monkeypatch.setattr("tillworks.plans.bundles.RECORDS_PER_SLICE", 500)
    logins, views, checkouts = (
        feed.limit(0) for feed in Inputs(spark, sample).all_feeds()
    )
    null_cols = {name: lit(None).cast(dtype) for name, dtype in logins.dtypes}
    overrides = {"ds": lit(DAYS[0]), "user_id": col("id").cast("string")}
    skewed_df = spark.range(30_000).withColumns(null_cols | overrides)
    documents = bundle_records(FeedTables(skewed_df, views, checkouts), size=300)
    records_per_task = Counter()
    for partition_id, text in collect_rows(
        documents.select(spark_partition_id(), "json")
    ):
        records_per_task[partition_id] += len(json.loads(text)["login_users"])
    assert records_per_task.total() == 30_000
    assert max(records_per_task.values()) < 7_500


def test_landed_files_are_validated_and_bundled_without_feed_service(spark, tmp_path):
    def write_feed_file(feed: str, day: date, content: str) -> None:
        (tmp_path / feed).mkdir(exist_ok=True)
        (tmp_path / feed / f"{day}.json").write_text(content)

    write_feed_file("checkouts", DAYS[0], values(20, None, 20))
    write_feed_file("checkouts", DAYS[1], "[]")
    write_feed_file("logins", DAYS[0], "[{}, {}]")
    write_feed_file("logins", DAYS[2], "[{}]")
    null_counts = (None, None, None)
    assert_rows_equal(
        validate_landed_feeds(spark, str(tmp_path), DAYS[0], DAYS[2]),
        [
            (DAYS[0], 40.0, "merge", 2, 0, 3),
            (DAYS[1], 0.0, "alarm", *null_counts),
            (DAYS[2], None, "failed", *null_counts),
        ],
    )
    write_feed_file("views", DAYS[1], "[{}")
    with pytest.raises(Exception, match="Not a JSON array"):
        validate_landed_feeds(spark, str(tmp_path), DAYS[0], DAYS[1])
    write_feed_file("checkouts", DAYS[0], values(-1))
    rerun_report = validate_landed_feeds(spark, str(tmp_path), DAYS[0], DAYS[0])
    assert_rows_equal(rerun_report, [(DAYS[0], -1.0, "alarm", *null_counts)])


def test_save_snapshots_reads_only_current_snapshot(spark, tmp_path):
    schema = "run_at timestamp_ntz, body string"
    for year in (2024, 2025):
        run_df = literal_frame(spark, [(datetime(year, 1, 1), "{}")], schema)
        (file,) = snapshots.save_snapshots(run_df, str(tmp_path)).inputFiles()
        assert f"snapshot={year}0101_000000" in file


def test_save_snapshots_preserves_other_snapshots(spark, tmp_path):
    def save_run(second: int, *bodies: str):
        run_at = datetime(2025, 12, 3, 14, 5, second, 900_000)
        rows = [(run_at, body) for body in bodies]
        run_df = literal_frame(spark, rows, "run_at timestamp_ntz, body string")
        return collect_rows(snapshots.save_snapshots(run_df, str(tmp_path)))

    aliased_payload = {
        "product_users": [{}],
        "product_page_users": [{}, 1],
        "note": "a\n  b",
    }
    text = json.dumps(aliased_payload, indent=4)
    assert save_run(8, text, text, "[]") == [("20251203_140508", 2, 1, 0, 6, 0)]
    assert (
        save_run(9, "{}") == save_run(9, "{}") == [("20251203_140509", 1, 0, 0, 0, 0)]
    )
    stored = collect_rows(
        snapshots.read_snapshots(spark, str(tmp_path)).orderBy("snapshot")
    )
    assert [json.loads(body) for body, _ in stored] == [
        aliased_payload,
        aliased_payload,
        {},
    ]


def test_count_records_by_key_uses_last_value_of_duplicate_key(spark):
    body = r'{"a": [1], "A": [], "a": [null, [1, 2]], "b": "[1]", "c\"": {"d": [1]}, "": [""]}'
    documents = literal_frame(spark, [(1, body)], "envelope_id bigint, body string")
    expected = [("a", 2), ("A", 0), ("b", None), ('c"', None), ("", 1)]
    assert_rows_equal(
        envelopes.count_records_by_key(documents).drop("envelope_id"), expected
    )


def test_bundles_round_trip_to_source_tables(spark, awkward_inputs, tmp_path):
    feeds = Inputs(spark, awkward_inputs).all_feeds()
    bundles = BundleStore(spark, str(tmp_path))
    bundles.write(feeds)
    documents = spark.read.text(bundles.folder).toDF("body", "envelope_id")
    parsed_tables = envelopes.parse_feed_tables(documents)
    for (feed, records), table in zip(feeds.items(), parsed_tables, strict=True):
        assert_rows_equal(table.select(*feed.fields, "envelope_id"), records)


def test_get_earliest_logins_uses_default_limit_unless_overridden(spark, sample):
    logins = Inputs(spark, sample).feed(LOGINS)
    days = (date(2025, 12, 1), date(2025, 12, 5))
    rows_by_limit = {
        limit: collect_rows(extracts.get_earliest_logins(logins, *days, limit))
        for limit in (None, 0, -1, 3)
    }
    assert Counter(map(len, rows_by_limit.values())) == {50: 2, 0: 1, 3: 1}
    assert rows_by_limit[3] == rows_by_limit[None][:3]


@pytest.mark.parametrize("body", ['[{}]],"ended":true}', '[1]],"found":[[{}]'])
def test_json_injection_in_body_is_flagged_as_malformed(spark, body):
    decoded = decode_payloads(literal_frame(spark, [(body,)], "body string"), LOGINS)
    assert collect_rows(decoded.select("position", "malformed")) == [(0, True)]
