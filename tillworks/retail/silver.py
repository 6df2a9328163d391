"""Build the silver tables by enforcing referential integrity between the cleaned entities.

Rejections cascade: rejecting a product also rejects its orders and their payments.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, isnull, lit, when

from tillworks.entities import CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS, Entity
from tillworks.functions.columns import named
from tillworks.operators.joins import salted_join
from tillworks.operators.ranking import dedup_by_key
from tillworks.operators.skew import HotKeyDetector
from tillworks.retail.cleaning import clean

PRODUCT_DETAILS = ("product_name", "category")
PAYMENT_DETAILS = ("payment_id", "payment_method", "payment_status")
MISSING_PARENT = "_missing_parent"


@dataclass(frozen=True)
class Dimensions:
    """The cleaned customer and product dimensions, unique by key, that orders must reference."""

    customers: DataFrame
    products: DataFrame

    def check(
        self,
        orders: DataFrame,
        *,
        like: DataFrame | None = None,
        customer_columns: Sequence[str] = (),
        product_columns: Sequence[str] = PRODUCT_DETAILS,
    ) -> DataFrame:
        """Left join customer and product details to orders and add the `MISSING_PARENT` column.

        Its value is ``no_customer``, ``no_product``, or null if both keys match. ``like`` is a
        cheaper-to-scan DataFrame of roughly the same orders, used to detect hot join keys.
        """
        customer_columns = [*customer_columns, lit(True).alias("_customer")]
        product_columns = [*product_columns, lit(True).alias("_product")]
        orders = self._join(orders, "left", like, customer_columns, product_columns)
        missing_parent = when(isnull("_customer"), "no_customer").when(
            isnull("_product"), "no_product"
        )
        return orders.withColumn(MISSING_PARENT, missing_parent).drop(
            "_customer", "_product"
        )

    def valid(
        self,
        orders: DataFrame,
        *,
        like: DataFrame | None = None,
        customer_columns: Sequence[str] = (),
        product_columns: Sequence[str] = PRODUCT_DETAILS,
    ) -> DataFrame:
        """Return orders that match both dimensions, with the same detail columns as `check`."""
        return self._join(orders, "inner", like, customer_columns, product_columns)

    def _join(
        self,
        orders: DataFrame,
        how: str,
        like: DataFrame | None,
        customer_columns: Sequence[Column | str],
        product_columns: Sequence[Column | str],
    ) -> DataFrame:
        detector = HotKeyDetector(
            orders if like is None else like, ["customer_id"], ["product_id"]
        )
        customers = self.customers.select("customer_id", *customer_columns)
        products = self.products.select("product_id", *product_columns)
        orders = salted_join(
            orders, customers, "customer_id", how, by=ORDERS.key, like=detector
        )
        return salted_join(
            orders, products, "product_id", how, by=ORDERS.key, like=detector
        )


def first_payment_per_order(payments: DataFrame) -> DataFrame:
    """Return the details of each order's lowest-ID payment, regardless of status or date."""
    details = payments.select("order_id", *PAYMENT_DETAILS)
    return dedup_by_key(details, ["order_id"], [asc("payment_id")])


def attach_payment(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Left join `first_payment_per_order` to orders, leaving nulls where there is no payment.

    Both sides are unique by ``order_id`` and already partitioned by it after deduplication,
    so the join cannot be skewed and needs no shuffle.
    """
    return orders.join(first_payment_per_order(payments), "order_id", "left")


def as_silver_orders(orders: DataFrame) -> DataFrame:
    """Project valid, enriched orders to the silver schema and add ``revenue``.

    Revenue is the amount charged. It is already net of the discount, which is not applied again.
    """
    id_columns = ("order_id", "product_id", "customer_id")
    detail_columns = (*PRODUCT_DETAILS, *PAYMENT_DETAILS)
    other_columns = map(
        named, orders.drop(*id_columns, *detail_columns, "revenue").columns
    )
    return orders.select(
        *id_columns,
        *other_columns,
        *detail_columns,
        col("order_amount").alias("revenue"),
    )


def filter_matched_payments(
    payments: DataFrame, orders: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Return the clean payments that match an order, with ``order_id`` as the first column."""
    order_ids = orders.select("order_id")
    matched = salted_join(
        payments, order_ids, "order_id", "left_semi", by=PAYMENTS.key, like=like
    )
    return matched.select("order_id", *map(named, matched.drop("order_id").columns))


@dataclass(frozen=True)
class Silver:
    """The silver tables as lazy plans over raw or bronze tables, usable without materialization.

    Attributes:
        raw: function that returns an entity's uncleaned rows.
        strict: whether an unparseable value fails the job instead of becoming null.
    """

    raw: Callable[[Entity], DataFrame]
    strict: bool = False

    def clean(self, entity: Entity) -> DataFrame:
        """Clean a single entity. For customers and products, the result is the silver table."""
        return clean(self.raw(entity), entity, strict=self.strict)

    @cached_property
    def dimensions(self) -> Dimensions:
        """Clean products and distinct customer IDs. Customers have no value checks to apply."""
        customer_ids = (
            self.raw(CUSTOMERS)
            .select("customer_id")
            .filter("customer_id IS NOT NULL")
            .distinct()
        )
        return Dimensions(customer_ids, self.clean(PRODUCTS))

    def sales(
        self,
        customer_columns: Sequence[str] = (),
        product_columns: Sequence[str] = PRODUCT_DETAILS,
    ) -> DataFrame:
        """Return the silver orders with the requested dimension columns and no payment details."""
        dimensions = self.dimensions
        if customer_columns:
            dimensions = Dimensions(self.clean(CUSTOMERS), dimensions.products)
        return dimensions.valid(
            self.clean(ORDERS),
            like=self.raw(ORDERS),
            customer_columns=customer_columns,
            product_columns=product_columns,
        )

    def per_customer(self, aggregate: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Aggregate valid orders by ``customer_id``.

        Unknown customers are filtered out after aggregation rather than before. This avoids a
        shuffle of the orders and leaves no hot customer keys in the join.
        """
        summary = aggregate(self._orders_of(self.dimensions.products, PRODUCTS.key))
        return summary.join(self.dimensions.customers, CUSTOMERS.key, "left_semi")

    def per_product(self, aggregate: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Aggregate like `per_customer`, but by ``product_id``, and add `PRODUCT_DETAILS`."""
        summary = aggregate(self._orders_of(self.dimensions.customers, CUSTOMERS.key))
        products = self.dimensions.products.select(PRODUCTS.key, *PRODUCT_DETAILS)
        return products.join(summary, PRODUCTS.key)

    def orders(self) -> DataFrame:
        """Return the silver orders: one row per valid order, with its product and one payment."""
        orders_with_payment = attach_payment(self.clean(ORDERS), self.clean(PAYMENTS))
        return as_silver_orders(
            self.dimensions.valid(orders_with_payment, like=self.raw(ORDERS))
        )

    def payments(self) -> DataFrame:
        """Return the silver payments: all clean payments that reference a valid order."""
        return filter_matched_payments(
            self.clean(PAYMENTS), self.sales(), like=self.raw(PAYMENTS)
        )

    def _orders_of(self, dimension: DataFrame, join_key: str) -> DataFrame:
        orders = self.clean(ORDERS)
        raw_orders = self.raw(ORDERS)
        return salted_join(
            orders, dimension.select(join_key), join_key, by=ORDERS.key, like=raw_orders
        )
