"""Edge case tests for column expressions. Malformed strings are synthetic test data."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, localtimestamp

from tests.support import assert_rows_equal, collect_rows
from tillworks.functions import conversions, json_text, money, times
from tillworks.functions.columns import sort_key
from tillworks.operators.frames import literal_frame


def assert_maps(spark, column_fn, cases: dict, data_type: str = "string") -> None:
    input_df = literal_frame(spark, [(value,) for value in cases], f"cell {data_type}")
    assert_rows_equal(input_df.select("cell", column_fn(col("cell"))), cases.items())


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_to_double_parses_numbers_or_returns_null(spark, either_ansi_mode):
    valid = {
        "5": 5.0,
        " \t-1.5\r\n": -1.5,
        "1.299000e+01": 12.99,
        "+.5": 0.5,
        "5.": 5.0,
    }
    non_finite = {
        "Infinity": math.inf,
        "-Infinity": -math.inf,
        "1e999": math.inf,
        "NaN": math.nan,
    }
    blank = ["", " ", " 5", None]
    invalid = ["$5", "5,10", "10%", "1.5d", "1f", "0x1p3", "1e", ".", "1.2.", *blank]
    assert_maps(
        spark, conversions.to_double, valid | non_finite | dict.fromkeys(invalid)
    )


def test_to_int_truncates_toward_zero_within_32_bit_range(spark, either_ansi_mode):
    truncated = {"2.9": 2, "-2.9": -2, "0.5": 0, "1e3": 1000, "2147483647.9": 2**31 - 1}
    invalid = ["2147483648", "-2147483649", "NaN", "Infinity", "two"]
    assert_maps(spark, conversions.to_int, truncated | dict.fromkeys(invalid))


def test_to_long_accepts_only_64_bit_integers(spark, either_ansi_mode):
    valid = {"007": 7, " -7 ": -7, "9223372036854775807": 2**63 - 1}
    invalid = ["9223372036854775808", "7.0", "1e3", ""]
    assert_maps(spark, conversions.to_long, valid | dict.fromkeys(invalid))


def test_to_date_parses_dates_or_returns_null(spark, either_ansi_mode):
    full_dates = dict.fromkeys(
        [
            "2025-03-04",
            "2025-3-4",
            "\t2025-03-04 ",
            "2025-03-04T23:59",
            "2025-03-04 noon",
        ],
        date(2025, 3, 4),
    )
    partial_dates = {"2025": date(2025, 1, 1), "2025-07": date(2025, 7, 1)}
    invalid = [
        "04/03/2025",
        "2025-02-30",
        "20250304",
        "2025-03-04x",
        "2025-",
        "tbd",
        "",
        None,
    ]
    assert_maps(
        spark, conversions.to_date, full_dates | partial_dates | dict.fromkeys(invalid)
    )


def test_fold_text_lowercases_and_trims_only_spaces(spark):
    cases = {" ÉVA@X.test ": "éva@x.test", "\tA ": "\ta ", "  ": "", None: None}
    assert_maps(spark, conversions.fold_text, cases)


def test_json_shape_checks_validate_entire_string(spark):
    malformed = [
        "[{}",
        "[{}] x",
        "[{}][{}]",
        "[{}],[{}]",
        "[{},]",
        "[{'a':1}]",
        "",
        None,
    ]
    other_shapes = ["{}", "[1]", "[null]", '["{}"]', "[[]]", "null"]
    arrays = dict.fromkeys(["[]", ' [{"a": [1]}, {}]\n'], True)
    assert_maps(
        spark,
        json_text.is_array_of_objects,
        arrays | dict.fromkeys(malformed + other_shapes, False),
    )
    objects = {"{}": True, '{"a":[': False, "{}}": False, "[{}]": False, '"{}"': False}
    assert_maps(spark, json_text.is_object, objects)


def test_money_sum_is_exact_regardless_of_partitioning(spark):
    amounts_df = literal_frame(spark, [(0.1,), (0.2,), (-0.3,)] * 1000, "amount double")
    for n_partitions in (1, 7):
        assert collect_rows(
            amounts_df.repartition(n_partitions).agg(money.money_sum("amount"))
        ) == [(0.0,)]


def test_money_sum_preserves_sub_cent_precision(spark):
    amounts_df = literal_frame(spark, [(0.004,), (0.004,), (None,)], "amount double")
    sums_df = amounts_df.agg(
        money.money_sum("amount"), money.rounded_money_sum("amount")
    )
    assert_rows_equal(sums_df, [(0.008, 0.01)])


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    dst_gap_ts = datetime(2026, 3, 8, 2, 30, 9, 500_000)
    for column_fn, expected in [
        (lambda ts: times.time_bucket_start(ts, 3600), datetime(2026, 3, 8, 2)),
        (times.to_instant, dst_gap_ts.replace(tzinfo=UTC)),
        (
            lambda ts: times.from_instant(times.to_instant(ts)),
            dst_gap_ts.replace(microsecond=0),
        ),
        (times.iso_text, "2026-03-08T02:30:09.5"),
        (times.snapshot_label, "20260308_023009"),
    ]:
        assert_maps(spark, column_fn, {dst_gap_ts: expected}, "timestamp_ntz")


def test_in_date_range_includes_full_start_and_end_dates(spark):
    cases = {
        datetime(2025, 11, 30, 23, 59, 59, 999_999): False,
        datetime(2025, 12, 1): True,
        datetime(2025, 12, 5, 23, 59, 59, 999_999): True,
        datetime(2025, 12, 6): False,
    }
    start_date = date(2025, 12, 1)
    end_date = date(2025, 12, 5)
    assert_maps(
        spark,
        lambda ts: times.in_date_range(ts, start_date, end_date),
        cases,
        "timestamp_ntz",
    )


def test_in_date_range_defaults_to_today(spark):
    now = localtimestamp()
    actual_df = spark.range(1).select(
        times.in_date_range(now),
        times.in_date_range(now - times.seconds_interval(86_400)),
    )
    assert collect_rows(actual_df) == [(True, False)]


def test_min_sort_key_returns_whole_row_with_nulls_last(spark):
    pairs_df = literal_frame(
        spark, [(None, 1), (2, None), (2, 9), (3, 0)], "a int, b int"
    )
    min_row_df = pairs_df.agg(F.min(sort_key(["a", "b"])).alias("row"))
    assert collect_rows(min_row_df.select("row.a", "row.b")) == [(2, 9)]
