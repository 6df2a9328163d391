"""Structured Streaming jobs for uploads, orders and payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    isnull,
    lit,
    unix_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tillworks.entities import INGESTED_AT, ORDERS, PAYMENTS
from tillworks.functions.columns import sort_key
from tillworks.functions.money import rounded_money_sum
from tillworks.operators.merging import find_upserts
from tillworks.retail import ledger
from tillworks.retail.cleaning import with_audit_timestamp, conform
from tillworks.retail.silver import Dimensions
from tillworks.streaming.job import StreamJob, cached
from tillworks.uploads import parsing


class BronzeOrders(StreamJob):
    """Appends the lines of uploaded order files to bronze and quarantines malformed lines.

    Both outputs are partitions of one sink (``table=bronze`` and ``table=quarantine``), so each
    micro-batch is parsed once and committed to both atomically.
    """

    SCHEMA = (
        "file_id bigint, line_no int, order_id bigint, customer_id bigint, product_id bigint, "
        "order_date date, quantity int, discount double, order_amount double, line string, "
        f"{INGESTED_AT} timestamp, table string"
    )

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.path = f"{self.folder}/orders"

    def writer(self, files: DataFrame) -> DataStreamWriter:
        malformed = col("malformed")
        lines = (
            with_audit_timestamp(parsing.parse_typed_rows(files, ORDERS), INGESTED_AT)
            .withColumn("line", when(malformed, col("line")))
            .withColumn("table", when(malformed, "quarantine").otherwise("bronze"))
            .drop(malformed)
        )
        return (
            lines.writeStream.format("parquet")
            .partitionBy("table")
            .option("path", self.path)
        )

    def bronze(self) -> DataFrame:
        """Return all well-formed lines as typed rows."""
        return self._lines().filter(col("table") == "bronze").drop("line", "table")

    def quarantine(self) -> DataFrame:
        """Return the raw text of all malformed lines."""
        quarantined = self._lines().filter(col("table") == "quarantine")
        return quarantined.select("file_id", "line_no", "line", INGESTED_AT)

    def result(self) -> DataFrame:
        """Return the bronze and quarantined row counts and the total order amount per file."""
        lines = self.bronze().unionByName(self.quarantine(), allowMissingColumns=True)
        return lines.groupBy("file_id").agg(
            count_if(isnull("line")).alias("n_rows"),
            count("line").alias("n_quarantined"),
            rounded_money_sum("order_amount").alias("amount_total"),
        )

    def _lines(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(self.path)


class DailySales(StreamJob):
    """Maintains daily sales from raw orders, whose duplicates may arrive arbitrarily late.

    One deduplicated record is stored per order. When a duplicate with a lower sort key arrives,
    the old record is subtracted from its day's totals and the new one is added, so each
    micro-batch updates the totals incrementally.
    """

    def __init__(self, spark: SparkSession, root: str, dimensions: Dimensions):
        super().__init__(spark, root)
        self.dimensions = dimensions
        self.orders = self.own_keyed_table("orders", [ORDERS.key])
        self.days = self.own_table("daily_sales")

    def writer(self, orders: DataFrame) -> DataStreamWriter:
        typed_orders = conform(orders.select(*ORDERS.columns), ORDERS)
        return typed_orders.writeStream.foreachBatch(self._merge)

    def result(self) -> DataFrame:
        return self.days.read().drop("exact_revenue")

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            changes = self.orders.upsert(self._changes(batch_df), batch_id)
        previous_totals = self.days.read() if self.days.exists() else None
        updated_totals = ledger.apply_deltas(
            ledger.compute_deltas(changes),
            previous_totals,
            ledger.select_oversized_amounts(self.orders.read()),
        )
        self.days.replace(updated_totals, batch_id)

    def _changes(self, batch_df: DataFrame) -> DataFrame:
        """Return the incoming records to upsert, each with its ``counts`` flag."""
        if self.orders.exists():
            existing = self.orders.read().select(*ORDERS.columns, "counts")
        else:
            existing = batch_df.limit(0).withColumn("counts", lit(False))
        upserts = find_upserts(
            existing, batch_df, ORDERS.key, sort_key(ORDERS.columns[1:])
        )
        return ledger.with_flags(upserts, self.dimensions, like=batch_df)


class PaymentStatus(StreamJob):
    """Upserts each order's latest payment by date, then by id, regardless of arrival order."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = self.own_keyed_table("current_payments", ["order_id"])

    def writer(self, payments: DataFrame) -> DataStreamWriter:
        descending_keys = {
            "age": -unix_date("payment_date"),
            "id_age": bitwise_not("payment_id"),
        }
        columns = [PAYMENTS.key, *PAYMENTS.cells]
        latest_payments = (
            conform(payments, PAYMENTS)
            .filter(PAYMENTS.is_valid())
            .withColumns(descending_keys)
            .groupBy("order_id")
            .agg(F.min(sort_key([*descending_keys, *columns])).alias("current"))
            .select("order_id", *(f"current.{name}" for name in columns))
        )
        return latest_payments.writeStream.outputMode("update").foreachBatch(
            self.table.upsert
        )

    def result(self) -> DataFrame:
        return self.table.read()
