"""Tests for the scans and shuffles in physical plans, which determine query cost at scale."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, when

from tillworks.catalog import QUERIES
from tillworks.entities import ORDERS, PAYMENTS
from tillworks.feeds import VIEWS
from tillworks.operators import skew
from tillworks.operators.joins import lookup
from tillworks.operators.merging import filter_by_incoming_keys
from tillworks.operators.skew import frequent_items
from tillworks.operators.timelines import (
    build_partial_sessions,
    find_extendable_sessions,
)
from tillworks.retail.queries import load_silver
from tillworks.retail.silver import attach_payment
from tillworks.session import get_size_in_bytes
from tillworks.sources.inputs import Inputs
from tillworks.sources.scratch import materialize


@pytest.fixture
def plan(capsys):
    """Return a function that captures a DataFrame's physical plan as text."""

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def scanned_columns(plan_text: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan_text)))
    )


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("upload_readiness", {"batch_id", "entity", "arrived_at"}),
        ("checkout_gate", {"ds", "total_value"}),
        ("funnel_conversion", {"ds", "added_to_cart"}),
        ("approx_hot_products", {"product_id"}),
    ],
)
def test_unused_columns_are_pruned(spark, shop, plan, name, columns):
    assert scanned_columns(plan(QUERIES[name](spark, shop))) == columns


def test_daily_sales_does_not_scan_payments_or_customer_details(spark, shop, plan):
    assert not scanned_columns(plan(QUERIES["daily_sales"](spark, shop))) & {
        "amount",
        "email",
    }


def test_hot_key_detection_scans_only_key_column(spark, shop, plan):
    frequent_keys_df = frequent_items(
        Inputs(spark, shop).raw(ORDERS), col("customer_id"), 5, 50
    )
    assert scanned_columns(plan(frequent_keys_df)) == {"customer_id"}


def test_hot_customer_and_product_keys_are_detected_in_one_scan(
    spark, shop, as_if_large, monkeypatch
):
    scan_spy = Mock(wraps=skew._commonest)
    monkeypatch.setattr(skew, "_commonest", scan_spy)
    QUERIES["daily_sales"](spark, shop)
    assert scan_spy.call_count == 1


def test_date_range_filter_is_pushed_down(spark, shop, plan):
    plan_text = plan(QUERIES["cart_views_in_window"](spark, shop))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(view_time.*LessThan\(view_time",
        plan_text,
    )


def test_incoming_key_range_is_pushed_down_to_target_scan(spark, sample, plan):
    inputs = Inputs(spark, sample)
    plan_text = plan(
        filter_by_incoming_keys(
            inputs.raw(ORDERS), inputs.table("order_updates"), "order_id"
        )
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(order_id", plan_text)


def test_large_batch_uses_shuffled_hash_join_without_sorting_target(
    spark, sample, plan, as_if_large
):
    inputs = Inputs(spark, sample)
    plan_text = plan(
        filter_by_incoming_keys(
            inputs.raw(ORDERS), inputs.table("order_updates"), "order_id"
        )
    )
    assert "ShuffledHashJoin LeftSemi BuildRight" in plan_text
    assert "Sort" not in plan_text


def test_new_view_time_bound_is_pushed_down_to_stored_sessions_scan(spark, shop, plan):
    new_sessions_df = build_partial_sessions(
        Inputs(spark, shop).feed(VIEWS), "user_id", "view_time", 1800, {}
    )
    plan_text = plan(
        find_extendable_sessions(
            materialize(new_sessions_df), new_sessions_df, "user_id", 1800
        )
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(session_end", plan_text)


def test_partial_deduplication_runs_before_single_shuffle(spark, shop, plan):
    plan_text = plan(QUERIES["clean_orders"](spark, shop))
    assert "row_number(), 1, Partial" in plan_text
    assert count_shuffles(plan_text) == 1


def test_attach_payment_reuses_deduplication_shuffles(spark, shop, plan, as_if_large):
    silver = load_silver(spark, shop)
    assert (
        count_shuffles(
            plan(attach_payment(silver.clean(ORDERS), silver.clean(PAYMENTS)))
        )
        == 3
    )


@pytest.mark.parametrize(
    "name", ["silver_orders", "funnel_link", "checkout_attribution"]
)
def test_large_tables_use_equi_joins_without_broadcast(
    spark, sample, plan, as_if_large, name
):
    assert not re.search(
        "Broadcast|Cartesian|Python", plan(QUERIES[name](spark, sample))
    )


def test_join_keys_are_salted_only_above_broadcast_threshold(
    spark, shop, plan, configure
):
    assert "_salt" not in plan(QUERIES["daily_sales"](spark, shop))
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    assert "_salt" in plan(QUERIES["daily_sales"](spark, shop))


def test_aqe_splits_skewed_join_against_deduplicated_lookup(
    spark, plan, configure, as_if_large
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    fact_df = spark.range(0, 20_000, 1, 4).withColumn(
        "k", when(col("id") < 100, col("id"))
    )
    joined_df = lookup(fact_df, fact_df.select("k").distinct(), ["k"])
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in plan(joined_df)


@pytest.mark.parametrize(
    ("text", "size"), [("-1", -1), ("10MB", 10 * 2**20), ("512b", 512)]
)
def test_get_size_in_bytes_parses_spark_size_strings(spark, configure, text, size):
    configure({"spark.sql.autoBroadcastJoinThreshold": text})
    assert get_size_in_bytes(spark, "spark.sql.autoBroadcastJoinThreshold") == size
