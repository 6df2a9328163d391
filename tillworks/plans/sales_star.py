"""Star schema linking each order fact to its product and its customer as of the order date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, isnull, lit, row_number, when

from tillworks.functions.columns import coalesce_zero
from tillworks.operators.joins import lookup, salted_join
from tillworks.operators.running import with_range_blocks, with_preceding_aggregates
from tillworks.operators.skew import HotKeyDetector
from tillworks.sources.tables import KeyedTable, Table

_MEASURES = ("order_date", "quantity", "order_amount")


class SalesStarSchema:
    """The ``dim_customer``, ``dim_product`` and ``fact_orders`` tables under one root path.

    Surrogate key mappings are stored alongside them. Keys are persisted before the tables that use
    them and are never reused, so an interrupted build cannot leave a fact referencing the wrong row.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.customers = Table(spark, f"{root}/dim_customer")
        self.products = Table(spark, f"{root}/dim_product")
        self.facts = Table(spark, f"{root}/fact_orders")

    def build(
        self, customer_history: DataFrame, products: DataFrame, orders: DataFrame
    ) -> None:
        """Overwrite all three tables, excluding orders with an unknown customer or product.

        Orders that are undated or predate their customer's history use the earliest version.
        """
        keyed_history = self._with_keys(
            customer_history, "customer_key", ["customer_id", "valid_from"]
        )
        version_window = Window.partitionBy("customer_id").orderBy(
            asc_nulls_first("valid_from")
        )
        effective_from = when(
            row_number().over(version_window) > 1, col("valid_from")
        ).alias("since")
        dim_customer = self.customers.replace(keyed_history)
        versions = dim_customer.select(
            "customer_id", "customer_key", effective_from, "valid_to"
        )
        products = self.products.replace(
            self._with_keys(products, "product_key", ["product_id"])
        )

        detector = HotKeyDetector(orders, ["customer_id"], ["product_id"])
        order_date = col("order_date")
        has_started = isnull("since") | (col("since") <= order_date)
        has_expired = (order_date >= col("valid_to")).eqNullSafe(True)
        customer_orders = salted_join(
            orders, versions, "customer_id", by="order_id", like=detector
        )
        customer_orders = customer_orders.filter(has_started & ~has_expired)
        facts = salted_join(
            customer_orders, products, "product_id", by="order_id", like=detector
        )
        order_columns = orders.drop("customer_id", "product_id").columns
        self.facts.replace(facts.select(*order_columns, "customer_key", "product_key"))

    def read(self) -> DataFrame:
        """Return the facts joined with customer location and product category."""
        facts = self.facts.read().select(
            "order_id", "customer_key", "product_key", *_MEASURES
        )
        customer_columns = ("customer_id", "valid_from", "city", "state", "country")
        customers = self.customers.read().select("customer_key", *customer_columns)
        products = self.products.read().select("product_key", "product_id", "category")
        return lookup(
            lookup(facts, customers, ["customer_key"]), products, ["product_key"]
        )

    def _with_keys(
        self, df: DataFrame, surrogate_key: str, natural_key: Sequence[str]
    ) -> DataFrame:
        """Add a surrogate key to each row, looking up its existing key or assigning the next one."""
        key_table = KeyedTable(self.spark, f"{self.root}/{surrogate_key}s", natural_key)
        new_keys, max_key = df.select(*natural_key), 0
        if key_table.exists():
            new_keys = lookup(new_keys, key_table.read(), natural_key, "left_anti")
            (max_key,) = (
                key_table.read().agg(coalesce_zero(F.max(surrogate_key))).first()
            )
        numbered = with_preceding_aggregates(
            with_range_blocks(new_keys, natural_key),
            [],
            natural_key,
            sums={surrogate_key: lit(1)},
        )
        key_table.upsert(
            numbered.withColumn(surrogate_key, col(surrogate_key) + max_key + 1)
        )
        return lookup(df, key_table.read(), natural_key)
