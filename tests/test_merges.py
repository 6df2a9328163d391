"""Tests for incremental merges, including out-of-order batches, replays and failure recovery."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    with_injected_failure,
    collect_rows,
)
from tillworks.definitions import load_definition
from tillworks.entities import CUSTOMERS, ORDERS
from tillworks.operators.frames import literal_frame
from tillworks.plans.customer_history import CustomerHistory
from tillworks.plans.order_merge import DailySalesStore, OrderStore
from tillworks.retail.queries import load_silver
from tillworks.sources.inputs import SCHEMAS, Inputs


def split_delivery_batches(spark, data_dir: str, table_name: str) -> list:
    updates_df = Inputs(spark, data_dir).table(table_name)
    delivery_dates = sorted(collect_rows(updates_df.select("delivered_on").distinct()))
    return [updates_df.filter(col("delivered_on") == day) for (day,) in delivery_dates]


def test_order_merge_handles_out_of_order_and_replayed_batches(
    spark, awkward_inputs, tmp_path
):
    store = OrderStore(spark, str(tmp_path))
    store.start(load_silver(spark, awkward_inputs).clean(ORDERS))
    first_df, second_df, third_df = split_delivery_batches(
        spark, awkward_inputs, "order_updates"
    )
    with pytest.raises(Exception, match="stopped"):
        store.merge(with_injected_failure(third_df))
    for batch_df in (second_df, third_df, first_df, second_df):
        store.merge(batch_df)
    assert_matches_sql(store.read(), load_definition("upsert_orders"), awkward_inputs)


def test_refresh_writes_only_old_and_new_order_dates(spark, shop, tmp_path):
    silver = load_silver(spark, shop)
    new_day = date(2024, 1, 9)
    store = DailySalesStore(spark, str(tmp_path), silver.dimensions)
    store.start(silver.clean(ORDERS))
    date_update = (102, 1, 11, str(new_day), "1", "0", "3", date(2026, 1, 1))
    store.refresh(literal_frame(spark, [date_update], SCHEMAS["order_updates"]))
    daily_sales_df = store.read().select("order_day", "total_revenue")
    assert_rows_equal(
        daily_sales_df,
        [(date(2024, 1, 1), 30.0), (date(2024, 1, 2), 5.0), (new_day, 3.0)],
    )
    changes_df = spark.read.parquet(f"{store.table.path}/*-changes*").select(
        "order_day"
    )
    assert set(collect_rows(changes_df)) == {(None,), (new_day,)}


def test_refresh_updates_daily_totals_without_reaggregating_stored_orders(
    spark, shop, tmp_path
):
    silver = load_silver(spark, shop)
    day = date(2024, 1, 1)
    store = DailySalesStore(spark, str(tmp_path), silver.dimensions)
    store.start(silver.clean(ORDERS))
    # Remove the day's other order from storage so that only the stored total can account for it.
    store.orders.table.replace(store.orders.table.read().filter("order_id = 100"))
    for delivery_day, amount, revenue in ((1, "Infinity", math.inf), (2, "11", 31.0)):
        update = (100, 1, 10, str(day), "2", "0", amount, date(2026, 1, delivery_day))
        store.refresh(literal_frame(spark, [update], SCHEMAS["order_updates"]))
        assert (day, 2, 4, revenue, revenue / 2) in collect_rows(store.read())


def test_customer_history_merge_handles_incremental_and_replayed_batches(
    spark, awkward_inputs, tmp_path
):
    history = CustomerHistory(spark, str(tmp_path))
    history.start(load_silver(spark, awkward_inputs).clean(CUSTOMERS))
    first_df, second_df, third_df = split_delivery_batches(
        spark, awkward_inputs, "customer_updates"
    )
    for batch_df in (first_df, second_df, third_df, first_df):
        history.merge(batch_df)
    assert_matches_sql(
        history.read(), load_definition("customer_history"), awkward_inputs
    )
