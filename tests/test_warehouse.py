"""Tests for uploads, event tables, the sales star schema and erasure. All data is synthetic."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import assert_matches_sql, assert_rows_equal, collect_rows
from tillworks.definitions import load_definition
from tillworks.entities import CUSTOMERS, ORDERS, PRODUCTS
from tillworks.operators.frames import literal_frame, union_all
from tillworks.plans import erasure, exports
from tillworks.plans.customer_history import CustomerHistory
from tillworks.plans.event_tables import EventTables
from tillworks.plans.sales_star import SalesStarSchema
from tillworks.retail.cleaning import clean
from tillworks.retail.queries import load_silver
from tillworks.sources.inputs import SCHEMAS, Inputs


def test_event_loads_are_order_independent_and_idempotent(
    spark, awkward_inputs, tmp_path
):
    feeds = Inputs(spark, awkward_inputs).all_feeds()
    tables = EventTables(spark, str(tmp_path))
    days = sorted(
        day
        for (day,) in collect_rows(
            union_all(feed.select("ds") for feed in feeds).distinct()
        )
    )
    for start_date, end_date in [(days[1], days[-1]), (days[0], days[1])]:
        tables.load(feeds, start_date, end_date)
    files = set(tmp_path.glob("events/**/*.parquet"))
    tables.load(feeds, days[0], days[-1])
    assert set(tmp_path.glob("events/**/*.parquet")) == files
    assert_matches_sql(
        tables.inventory(), load_definition("build_event_tables"), awkward_inputs
    )


def test_star_rebuild_keeps_surrogate_keys_and_joins_customer_as_of_order_date(
    spark, shop, tmp_path
):
    silver = load_silver(spark, shop)
    star = SalesStarSchema(spark, str(tmp_path))
    history = CustomerHistory(spark, str(tmp_path))
    history.start(silver.clean(CUSTOMERS))
    products = silver.clean(PRODUCTS)
    orders = silver.clean(ORDERS)
    star.build(history.read(), products.filter("product_id = 11"), orders)
    address_update = (2, "Bo", None, "York", "WY", "UK", date(2024, 1, 2))
    history.merge(literal_frame(spark, [address_update], SCHEMAS["customer_updates"]))
    star.build(history.read(), products, orders)
    assert_rows_equal(
        star.read().select("order_id", "customer_key", "product_key", "city"),
        [
            (100, 1, 2, "Pune"),
            (101, 2, 2, "Leeds"),
            (102, 1, 1, "Pune"),
            (106, 4, 2, "York"),
        ],
    )


def test_single_file_export_avoids_shuffle(spark, tmp_path):
    spark.range(0, 100, 1, 4).write.parquet(f"{tmp_path}/stored")
    source = spark.read.parquet(f"{tmp_path}/stored")
    sc = spark.sparkContext
    sc.setJobGroup("single-file", "")
    try:
        exported = exports.export_parquet(source, f"{tmp_path}/copy", n_files=1)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert_rows_equal(exported, source)
    assert len(exported.inputFiles()) == 1
    tracker = sc.statusTracker()
    (job_id,) = tracker.getJobIdsForGroup("single-file")
    assert len(tracker.getJobInfo(job_id).stageIds) == 1
