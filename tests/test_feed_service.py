"""Tests for the HTTP feed source."""

import json
from datetime import date

import pytest

from tests import stand_in
from tests.support import assert_rows_equal, collect_rows
from tillworks.feeds import LOGINS
from tillworks.plans.snapshots import build_snapshot_request
from tillworks.sources.feed_service import FeedServiceError, FeedSource
from tillworks.sources.http_transport import HttpTransport, basic_authorization

# Dummy credentials for testing only.
AUTHORIZATION = basic_authorization("shop", "not-a-real-password")
FIRST, SECOND = date(2026, 1, 1), date(2026, 1, 2)


def transport(spark, log_dir, *statuses, **options) -> HttpTransport:
    opener = stand_in.opener(log_dir, statuses)
    return HttpTransport(
        spark, "http://feeds.invalid/", retry_wait=0, opener=opener, **options
    )


def test_each_day_is_requested_once_across_multiple_actions(spark, tmp_path):
    source = FeedSource(transport(spark, tmp_path, limit=7), AUTHORIZATION)
    logins_df = source.read(LOGINS, FIRST, SECOND).select("ds", "user_id")
    for _ in range(2):
        assert_rows_equal(
            logins_df, [(day, f"loginUsers-{day}") for day in (FIRST, SECOND)]
        )
    assert stand_in.read_logged_requests(tmp_path) == [
        {
            "line": "POST http://feeds.invalid/loginUsers",
            "payload": {"start_date": str(day), "end_date": str(day), "limit": 7},
            "authorization": AUTHORIZATION,
            "timeout": 30,
        }
        for day in (FIRST, SECOND)
    ]
    assert AUTHORIZATION not in repr(source)


def test_timeouts_and_server_errors_are_retried_and_logged(spark, tmp_path, caplog):
    logins_df = FeedSource(transport(spark, tmp_path, None, 503)).read(
        LOGINS, FIRST, FIRST
    )
    assert collect_rows(logins_df.select("run_no")) == [(3,)]
    assert "2 of 3 attempts failed (HTTP 503)" in caplog.text


def test_unauthorized_response_raises_without_retry(spark, tmp_path):
    with pytest.raises(FeedServiceError, match="HTTP 401"):
        FeedSource(transport(spark, tmp_path, 401)).read(LOGINS, FIRST, FIRST)
    assert len(stand_in.read_logged_requests(tmp_path)) == 1


def make_stub_source(spark, body: str, n_cut_off: int = 0) -> FeedSource:
    opener = stand_in.make_stub_opener_factory(body.encode(), n_cut_off)
    return FeedSource(
        HttpTransport(spark, "http://feeds.invalid", retry_wait=0, opener=opener)
    )


@pytest.mark.parametrize("indent", [None, 2])
def test_large_response_is_chunked_without_losing_or_duplicating_records(spark, indent):
    # Synthetic IDs that mimic JSON record and string boundaries.
    user_ids = [
        f"{n}{suffix}"
        for n in range(1500)
        for suffix in ('"},{"', "},{", "\\", "]é😀[")
    ]
    records = [
        {"user_id": user_id, "more": [{}, {"a": [{}, {}]}]} for user_id in user_ids
    ]
    source = make_stub_source(
        spark, json.dumps(records, indent=indent, ensure_ascii=False)
    )
    bodies = collect_rows(source.fetch(FIRST, FIRST, [LOGINS]).responses.select("body"))
    assert max(len(body) for (body,) in bodies) < 20_000
    assert_rows_equal(
        source.read(LOGINS, FIRST, FIRST).select("user_id"), zip(user_ids)
    )


def test_truncated_response_is_discarded_and_retried(spark):
    user_ids = ["long" * 20_000, *map(str, range(9000))]
    source = make_stub_source(
        spark, json.dumps([{"user_id": user_id} for user_id in user_ids]), n_cut_off=1
    )
    logins_df = source.read(LOGINS, FIRST, FIRST).select("run_no", "user_id")
    assert_rows_equal(logins_df, [(2, user_id) for user_id in user_ids])


# These response bodies are intentionally malformed.
@pytest.mark.parametrize("layout", ["[@,]", "[@,,@]", "[@],[@]", "[@,1,@]", "[@"])
def test_malformed_json_anywhere_in_large_response_raises(spark, layout):
    source = make_stub_source(spark, layout.replace("@", ",".join(["{}"] * 20_000)))
    with pytest.raises(FeedServiceError, match="broken body"):
        source.read(LOGINS, FIRST, FIRST)


def test_snapshot_request_omits_unset_parameters(spark, tmp_path):
    http_transport = transport(spark, tmp_path, 404)
    request = build_snapshot_request(spark, FIRST, None, None)
    with pytest.raises(FeedServiceError):
        http_transport.envelopes(request, None)
    assert http_transport.envelopes(request, None).count() == 1
    assert stand_in.read_logged_requests(tmp_path)[0]["payload"] == {
        "start_date": str(FIRST)
    }
