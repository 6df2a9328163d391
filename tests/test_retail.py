"""Silver and gold table tests on a small dataset with hand-calculated expected results."""

from datetime import date

import pytest
from pyspark.sql.functions import concat, lit

from tests import small_shop
from tests.support import assert_rows_equal, collect_rows
from tillworks.entities import PRODUCTS
from tillworks.operators.frames import literal_frame
from tillworks.retail import gold, queries
from tillworks.retail.cleaning import clean
from tillworks.retail.silver import Silver
from tillworks.sources.inputs import Inputs


def test_customer_deduplication_keeps_smallest_row(spark, shop):
    customers = queries.silver_customers(spark, shop)
    ada = (1, "Ada", "ada@example.com", "Pune", "MH", "IN")
    assert_rows_equal(customers, [ada, *small_shop.CUSTOMERS[2:4]])


def test_products_allow_zero_price_and_reject_negative_or_unparseable_values(
    spark, shop
):
    expected = [
        (10, "Pen", "Office", "Ink", 5.0, 2.0),
        (11, "Gift", None, "Promo", 0.0, 0.0),
    ]
    assert_rows_equal(queries.silver_products(spark, shop), expected)


def test_strict_cleaning_error_includes_column_and_unparseable_value(spark, shop):
    with pytest.raises(Exception, match="products.price: abc"):
        collect_rows(clean(Inputs(spark, shop).raw(PRODUCTS), PRODUCTS, strict=True))


def test_order_joins_first_payment_regardless_of_status(spark, shop):
    jan_1, jan_2 = date(2024, 1, 1), date(2024, 1, 2)
    assert_rows_equal(
        queries.silver_orders(spark, shop),
        [
            (
                100,
                10,
                1,
                jan_1,
                2,
                0.1,
                10.0,
                "Pen",
                "Office",
                1,
                "card",
                "failed",
                10.0,
            ),
            (101, 10, 2, jan_1, 2, 0.0, 20.0, "Pen", "Office", 3, "upi", "paid", 20.0),
            (102, 11, 1, None, 1, 0.0, 0.0, "Gift", None, None, None, None, 0.0),
            (106, 10, 2, jan_2, 1, 0.0, 5.0, "Pen", "Office", None, None, None, 5.0),
        ],
    )


def test_rejected_orders_are_quarantined_with_raw_values(spark, shop, tmp_path):
    reasons = {
        1: "duplicate",
        4: "no_customer",
        5: "no_product",
        6: "bad_quantity",
        7: "duplicate",
        8: "null_key",
    }
    queries.rejected_orders(spark, shop, str(tmp_path))
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/quarantine/orders/*"),
        [(*small_shop.ORDERS[index], reason) for index, reason in reasons.items()],
    )


def test_product_rejection_cascades_to_orders_and_payments(spark, shop):
    expected = [(5, 104, 30.0, "order_rejected"), (6, 999, 7.0, "orphan")]
    assert_rows_equal(queries.invalid_payments(spark, shop), expected)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.daily_sales, small_shop.EXPECTED_DAILY_SALES),
        (
            queries.product_performance,
            [
                (10, "Pen", "Office", 3, 5, 35.0, 35 / 3),
                (11, "Gift", None, 1, 1, 0.0, 0.0),
            ],
        ),
        (queries.customer_analytics, [(2, 2, 3, 25.0, 12.5), (1, 2, 3, 10.0, 5.0)]),
        (
            queries.category_sales,
            [("Office", 3, 5, 35.0, 35 / 3), (None, 1, 1, 0.0, 0.0)],
        ),
        (
            queries.payment_analytics,
            [
                ("upi", "paid", 1, 20.0),
                ("card", "failed", 1, 10.0),
                ("card", "paid", 1, 10.0),
            ],
        ),
        (queries.overall_kpi, [(4, 2, 2, 6, 35.0, 8.75)]),
    ],
)
def test_gold_tables_are_sorted_in_report_order(spark, shop, query, expected):
    assert collect_rows(query(spark, shop)) == expected


def test_spend_ranking_rounds_to_cents_and_breaks_ties_by_lowest_id(spark):
    rows = [(1, 1, 0.3), (2, 1, 0.1), (2, 1, 0.2), (3, 1, 0.301), (4, 1, 0.31)]
    orders = literal_frame(
        spark, rows, "customer_id int, quantity int, order_amount double"
    )
    top_customers = gold.CUSTOMER_ANALYTICS.preview(gold.customer_analytics(orders), 3)
    assert collect_rows(top_customers.select("position", "customer_id")) == [
        (1, 4),
        (2, 1),
        (3, 2),
    ]


def test_supports_string_keys_and_preserves_extra_columns(spark, shop):
    def read_raw(entity):
        string_ids = {name: concat(lit("id-"), name) for name in entity.ids}
        return (
            Inputs(spark, shop)
            .raw(entity)
            .withColumns(string_ids | {"shop.note": lit("x")})
        )

    orders = Silver(read_raw).orders().select("order_id", "`shop.note`")
    assert_rows_equal(
        orders, [(f"id-{order_id}", "x") for order_id in (100, 101, 102, 106)]
    )
