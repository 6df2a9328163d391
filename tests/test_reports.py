"""Report tests on small synthetic datasets with hand-calculated expected results."""

import math
from datetime import date, datetime, timedelta

import pytest

from tests.support import assert_rows_equal, write_inputs
from tillworks.catalog import QUERIES

NOON = datetime(2025, 12, 10, 12)
DAY = NOON.date()

CUSTOMERS = [(1, "A", None, "Pune", "MH", "IN"), (2, "B", None, None, "MH", "IN")]
PRODUCTS = [
    (10, "Pen", "Office", "Ink", "5", "2"),
    (11, "Pad", "Office", None, "9", "4"),
]
ORDERS = [
    (100, 1, 10, "2025-10-01", "1", "0", "70"),
    (101, 1, 10, "2025-10-08", "3", "0.1", "140"),
    (102, 2, 11, "2025-11-15", "2", "0", "20"),
    (103, 1, 10, "2025-12-20", "3", "0", "10"),
    (104, 2, 11, "unknown", "1", "x", "10"),
]
PAYMENTS = [
    (1, 100, "2025-10-01", "70", "card", "paid"),
    (2, 100, "2025-10-01", "70", "card", " PAID"),
    (3, 100, "2025-10-05", "70", "card", "refunded"),
    (4, 101, "unknown", "140", "cod", "paid"),
    (5, 102, "2025-11-15", "20", "card", "failed"),
    (6, 102, "2025-11-18", "15", "upi", "paid"),
    (7, 103, "2025-12-20", "10", "upi", "paid"),
    (8, 103, "2025-12-20", "10", "upi", "paid"),
]
OCTOBER, NOVEMBER, DECEMBER = (date(2025, month, 1) for month in (10, 11, 12))

EXPECTED_RETAIL_REPORTS = {
    "sales_trend": [
        ("Office", OCTOBER, 70.0, 10.0, 70.0, None),
        ("Office", date(2025, 10, 8), 140.0, 20.0, 210.0, 2.0),
        ("Office", date(2025, 11, 15), 20.0, 20 / 7, 20.0, None),
        ("Office", date(2025, 12, 20), 10.0, 10 / 7, 10.0, None),
    ],
    "category_margin_rollup": [
        ("subcategory", "Office", "Ink", 3, 220.0, 14.0, 206.0, 206 / 220),
        ("subcategory", "Office", None, 2, 30.0, 12.0, 18.0, 0.6),
        ("category", "Office", None, 5, 250.0, 26.0, 224.0, 0.896),
        ("total", None, None, 5, 250.0, 26.0, 224.0, 0.896),
    ],
    "region_sales_rollup": [
        ("city", "IN", "MH", "Pune", 3, 1, 1, 220.0),
        ("city", "IN", "MH", None, 2, 1, 1, 30.0),
        ("state", "IN", "MH", None, 5, 2, 2, 250.0),
        ("country", "IN", None, None, 5, 2, 2, 250.0),
        ("total", None, None, None, 5, 2, 2, 250.0),
    ],
    "discount_effectiveness": [
        ("Office", 0, 3, 100.0, 2.0, 28.0, 1.0),
        ("Office", 10, 1, 140.0, 3.0, 134.0, 1.5),
        ("Office", None, 1, 10.0, 1.0, 6.0, 0.5),
    ],
    "product_abc_classes": [(10, 220.0, 1, 0.88, "A"), (11, 30.0, 2, 1.0, "B")],
    "customer_cohort_retention": [
        (OCTOBER, 0, 1, 1, 1.0, 210.0),
        (OCTOBER, 2, 1, 1, 1.0, 10.0),
        (NOVEMBER, 0, 1, 1, 1.0, 20.0),
    ],
    "monthly_revenue_bridge": [
        (OCTOBER, 0.0, 210.0, 0.0, 0.0, 0.0, 0.0, 210.0),
        (NOVEMBER, 210.0, 20.0, 0.0, 0.0, 0.0, 210.0, 20.0),
        (DECEMBER, 20.0, 0.0, 10.0, 0.0, 0.0, 20.0, 10.0),
    ],
    "second_order_curve": [(7, 1, 0, 2, 0.5), (47, 0, 1, 1, 0.5)],
    "order_payment_reconciliation": [
        (100, 70.0, 3, 70.0, 0.0, "settled"),
        (101, 140.0, 1, 140.0, 0.0, "settled"),
        (102, 20.0, 2, 15.0, 5.0, "underpaid"),
        (103, 10.0, 2, 20.0, -10.0, "overpaid"),
        (104, 10.0, 0, 0.0, 10.0, "unpaid"),
    ],
    "payment_retry_recovery": [
        ("card", 2, 1, 1, 1, 15.0, 3.0),
        ("upi", 1, 0, 0, 0, 0.0, None),
    ],
    "double_charges": [
        (100, 1, 70.0, OCTOBER, 2, 1, 70.0, 0.0),
        (103, 1, 10.0, date(2025, 12, 20), 2, 7, 0.0, 10.0),
    ],
    "receivables_ageing": [(2, 2, 0.0, 5.0, 0.0, 0.0, 10.0, 15.0)],
}


def minutes_after_noon(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def make_login(user, minutes, duration=60, referrer="ad", device="mobile"):
    return (
        user,
        minutes_after_noon(minutes),
        device,
        "Edge",
        referrer,
        duration,
        "US",
        False,
        minutes_after_noon(minutes).date(),
    )


def make_checkout(user, minutes, value):
    return (
        user,
        minutes_after_noon(minutes),
        1,
        value,
        "card",
        False,
        False,
        minutes_after_noon(minutes).date(),
    )


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](spark, write_inputs(tmp_path, tables))


@pytest.mark.parametrize("name", EXPECTED_RETAIL_REPORTS)
def test_retail_report_matches_expected_rows(report, name):
    tables = {
        "raw_customers": CUSTOMERS,
        "raw_products": PRODUCTS,
        "raw_orders": ORDERS,
    }
    assert_rows_equal(
        report(name, raw_payments=PAYMENTS, **tables), EXPECTED_RETAIL_REPORTS[name]
    )


def test_payments_are_deduplicated_to_smallest_row_before_validation(report):
    amounts = [(1, "9"), (1, "8"), (2, "-1"), (2, "5"), (None, "5")]
    raw = [(key, 100, "never", amount, " UPI", "paid") for key, amount in amounts]
    assert_rows_equal(
        report("clean_payments", raw_payments=raw),
        [(1, 100, None, 8.0, " UPI", "paid")],
    )


def test_peak_concurrency_counts_sessions_in_every_hour_they_span(report):
    logins = [make_login("a", 0, seconds) for seconds in (29, 600, 601, 0, None)]
    logins += [make_login("b", 90, 3 * 3600), make_login("c", 600, -5)]
    assert_rows_equal(
        report("peak_concurrent_sessions", feed_logins=logins),
        [
            (minutes_after_noon(0), 5, 3, minutes_after_noon(0)),
            (minutes_after_noon(60), 1, 1, minutes_after_noon(90)),
            *(
                (minutes_after_noon(minutes), 0, 1, minutes_after_noon(minutes))
                for minutes in (120, 180, 240)
            ),
            (minutes_after_noon(600), 1, 0, None),
        ],
    )


def test_funnel_delays_have_no_upper_bound(report):
    views = [
        ("a", minutes_after_noon(minutes), 10, 5, 10, 0, False, True, DAY)
        for minutes in (-1, 90)
    ]
    tables = {
        "feed_logins": [make_login("a", 0)],
        "feed_checkouts": [make_checkout("a", 4410, 20.0)],
    }
    assert_rows_equal(
        report("funnel_delays", feed_views=views, **tables),
        [
            ("login_to_view", None, 1, 0.5),
            ("login_to_view", 90, 1, 0.5),
            ("cart_to_checkout", 3 * 1440, 1, 1.0),
        ],
    )


def test_checkout_is_attributed_evenly_to_logins_in_preceding_week(report):
    logins = [
        make_login("a", -8 * 1440, referrer="social"),
        make_login("a", 0, referrer="google"),
    ]
    logins += [make_login("a", 1), make_login("a", 2), make_login("a", 9)]
    checkouts = [make_checkout("a", 5, 90.0), make_checkout("b", 5, 20.0)]
    assert_rows_equal(
        report("referrer_credit", feed_logins=logins, feed_checkouts=checkouts),
        [("google", 1 / 3, 30.0), ("ad", 2 / 3, 60.0), ("unattributed", 1.0, 20.0)],
    )


def test_flags_bots_at_nine_active_hours_or_sixteen_events(report):
    logins = [make_login(f"{n} hours", 60 * hour) for n in (8, 9) for hour in range(n)]
    logins += [
        make_login(f"{n} events", minute) for n in (15, 16) for minute in range(n)
    ]
    expected = [("9 hours", 9, 1, 1, 9, 1), ("16 events", 16, 1, 1, 1, 16)]
    assert_rows_equal(report("suspected_bots", feed_logins=logins), expected)


def test_detects_drift_in_device_distribution(report):
    logins = [make_login("a", 0), make_login("a", 1440, device="tablet")]
    drift = report("feed_label_drift", feed_logins=logins)
    # With additive smoothing of 0.5 on each of four labels, two shares swap between 1/2 and 1/6.
    expected = [(day(0), None), (day(1), 2 * (1 / 2 - 1 / 6) * math.log(3))]
    assert_rows_equal(drift.filter("field = 'device'").select("ds", "drift"), expected)


def test_user_counts_as_weekly_active_for_seven_days(report):
    logins = [make_login("a", 0), make_login("a", 1), make_login("b", 7 * 1440)]
    inactive_day_rows = [(day(offset), 0, 1, 1, 0) for offset in range(1, 7)]
    expected = [(day(0), 1, 1, 1, 1), *inactive_day_rows, (day(7), 1, 1, 2, 1)]
    assert_rows_equal(report("rolling_active_users", feed_logins=logins), expected)


def test_login_extracts_return_earliest_logins_in_requested_range(report):
    logins = [make_login("z", -1440), make_login("b", 0), make_login("a", 0)]
    requests = [
        (1, NOON, None, None, 0),
        (2, NOON, day(-1), DAY, 1),
        (3, NOON, DAY, DAY, -1),
    ]
    actual = report(
        "login_extracts",
        feed_logins=logins,
        feed_envelopes=[(*r, "{}") for r in requests],
    )
    assert_rows_equal(
        actual,
        [(1, 1, "a", NOON), (1, 2, "b", NOON), (2, 1, "z", minutes_after_noon(-1440))],
    )


def test_quality_report_counts_every_violation_per_record(report):
    logins = [make_login("a", 0, 29)] * 2 + [make_login(None, 0, device="Mobile")]
    logins.append((*make_login("b", -1440)[:-1], DAY))
    expected = [("logins", DAY, 4, 1, 1, 1, 2, 1)]
    assert_rows_equal(report("feed_quality_report", feed_logins=logins), expected)


def test_anomaly_baseline_is_median_of_prior_passing_days(report):
    checkouts = [
        make_checkout("a", 1440 * n, total)
        for n, total in enumerate([100, 0, 201, 75, 200])
    ]
    assert_rows_equal(
        report("checkout_total_anomalies", feed_checkouts=checkouts),
        [
            (day(0), 100.0, None, "unknown"),
            (day(1), 0.0, 100.0, "alarm"),
            (day(2), 201.0, 100.0, "high"),
            (day(3), 75.0, 150.5, "low"),
            (day(4), 200.0, 100.0, "normal"),
        ],
    )


def test_attempt_fails_if_any_response_fails(report):
    outcomes = [(1, 200, "[]"), (1, 503, None), (2, 200, "[]"), (3, 200, "[")]
    responses = [
        (n, "views", DAY, attempt, NOON, *rest)
        for n, (attempt, *rest) in enumerate(outcomes)
    ]
    expected = [("views", DAY, 3, 2, 4, 2, 2, "broken body")]
    assert_rows_equal(report("feed_service_health", feed_responses=responses), expected)


def test_exports_only_changed_orders(report):
    updates = [ORDERS[0], (*ORDERS[1][:6], "141"), (*ORDERS[2][:4], "0", "0", "20")]
    updates = [
        (*order, date(2026, 1, 1)) for order in [*updates, (105, *ORDERS[3][1:])]
    ]
    changes = report("export_order_changes", raw_orders=ORDERS, order_updates=updates)
    assert_rows_equal(
        changes.select("change", "order_id", "quantity", "changed_columns"),
        [
            ("update", 101, 3, "order_amount"),
            ("delete", 102, 2, None),
            ("insert", 105, 3, None),
        ],
    )
