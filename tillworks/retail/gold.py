"""The six gold tables and their previews.

Silver orders are unique by ``order_id``, so a row count gives the order count without the extra
shuffle of a distinct count. Unpaid orders are included, and null keys form their own group.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_distinct,
    try_divide,
)

from tillworks.entities import ORDERS, PAYMENTS, Entity
from tillworks.functions.columns import coalesce_zero
from tillworks.functions.money import money_sum, round_to_cents
from tillworks.operators.ranking import top_k


def daily_sales(orders: DataFrame) -> DataFrame:
    """Aggregate order count, items, revenue and average order value by day."""
    return orders.groupBy(col("order_date").alias("order_day")).agg(*_measures())


def product_performance(orders: DataFrame) -> DataFrame:
    """Aggregate order count, quantity, revenue and average order value by product."""
    by_product = orders.groupBy("product_id", "product_name", "category")
    return by_product.agg(*_measures(items="total_quantity"))


def product_totals(orders: DataFrame) -> DataFrame:
    """Compute `product_performance` without the product name and category columns."""
    return orders.groupBy("product_id").agg(*_measures(items="total_quantity"))


def customer_analytics(orders: DataFrame) -> DataFrame:
    """Aggregate order count, items, spend and average order value by customer."""
    return orders.groupBy("customer_id").agg(*_measures(money="total_spend"))


def category_sales(
    orders: DataFrame, per_product: DataFrame | None = None
) -> DataFrame:
    """Aggregate order count, quantity, revenue and average order value by category.

    If the orders' `product_performance` is provided, roll it up instead of rescanning the orders.
    """
    rolled_up = per_product is not None
    source_df = per_product if rolled_up else orders
    return source_df.groupBy("category").agg(
        *_measures(items="total_quantity", rolled_up=rolled_up)
    )


def payment_analytics(payments: DataFrame) -> DataFrame:
    """Aggregate order count and amount by payment method and status.

    An order may be counted in several groups.
    """
    return payments.groupBy("payment_method", "payment_status").agg(
        count_distinct("order_id").alias("total_orders"),
        money_sum("amount").alias("total_payment_amount"),
    )


def overall_kpi(
    orders: DataFrame,
    per_product: DataFrame | None = None,
    per_customer: DataFrame | None = None,
) -> DataFrame:
    """Return the overall KPIs as one row. Only customers and products with orders are counted.

    If both `product_performance` and `customer_analytics` are provided, the orders are not read.
    """
    rolled_up = per_product is not None and per_customer is not None
    if rolled_up:
        source_df = per_product.unionByName(
            per_customer.select("customer_id"), allowMissingColumns=True
        )
        n_customers = count("customer_id")
    else:
        source_df = orders
        n_customers = count_distinct("customer_id")
    n_orders, *other_measures = _measures(mean="aov", rolled_up=rolled_up)
    return source_df.agg(
        n_orders,
        n_customers.alias("total_customers"),
        count_distinct("product_id").alias("total_products"),
        *other_measures,
    )


def _measures(
    items: str = "total_items",
    money: str = "total_revenue",
    mean: str = "average_order_value",
    *,
    rolled_up: bool = False,
) -> list[Column]:
    """Build aggregate expressions over orders, or over `product_performance` if ``rolled_up``."""
    if rolled_up:
        n_orders = coalesce_zero(F.sum("total_orders"))
        n_items = F.sum("total_quantity")
        amount = money_sum("total_revenue")
    else:
        n_orders = count("*")
        n_items = F.sum("quantity")
        amount = money_sum("order_amount")
    return [
        n_orders.alias("total_orders"),
        n_items.alias(items),
        amount.alias(money),
        try_divide(amount, n_orders).alias(mean),
    ]


@dataclass(frozen=True)
class GoldTable:
    """Definition of a gold table: its source, key columns and monetary column.

    ``build`` takes the ``source`` DataFrame, followed by the ``rolls_up`` tables if available.
    """

    build: Callable[..., DataFrame]
    keys: tuple[str, ...]
    money: str = "total_revenue"
    source: Entity = ORDERS
    ranked_by_money: bool = True
    rolls_up: tuple["GoldTable", ...] = ()

    @property
    def name(self) -> str:
        return self.build.__name__

    def report_order(self) -> list[Column]:
        """Return the report's sort expressions. Amounts are compared after rounding to cents."""
        key_order = [asc_nulls_first(key) for key in self.keys]
        return (
            [round_to_cents(self.money).desc(), *key_order]
            if self.ranked_by_money
            else key_order
        )

    def report(self, df: DataFrame) -> DataFrame:
        """Return all rows sorted in report order."""
        return df.orderBy(*self.report_order())

    def preview(self, df: DataFrame, k: int = 10) -> DataFrame:
        """Return the first ``k`` rows of the report with row numbers, avoiding a full sort."""
        return top_k(df, self.report_order(), k)


DAILY_SALES = GoldTable(daily_sales, ("order_day",), ranked_by_money=False)
PRODUCT_PERFORMANCE = GoldTable(product_performance, ("product_id",))
CUSTOMER_ANALYTICS = GoldTable(
    customer_analytics, ("customer_id",), money="total_spend"
)
CATEGORY_SALES = GoldTable(
    category_sales, ("category",), rolls_up=(PRODUCT_PERFORMANCE,)
)
PAYMENT_ANALYTICS = GoldTable(
    payment_analytics,
    ("payment_method", "payment_status"),
    money="total_payment_amount",
    source=PAYMENTS,
)
OVERALL_KPI = GoldTable(
    overall_kpi, (), rolls_up=(PRODUCT_PERFORMANCE, CUSTOMER_ANALYTICS)
)

GOLD_TABLES = (
    DAILY_SALES,
    PRODUCT_PERFORMANCE,
    CUSTOMER_ANALYTICS,
    CATEGORY_SALES,
    PAYMENT_ANALYTICS,
    OVERALL_KPI,
)
