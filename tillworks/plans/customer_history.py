"""SCD Type 2 customer history, which preserves the versions that a daily overwrite would lose."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_first, isnull, lag, lead, lit, struct

from tillworks.entities import CUSTOMERS
from tillworks.operators.merging import filter_by_incoming_keys
from tillworks.operators.ranking import dedup_by_key, ascending_nulls_last
from tillworks.retail.cleaning import conform
from tillworks.sources.tables import KeyedTable

_ATTRIBUTES = list(CUSTOMERS.cells)
_VERSION_KEY = ["customer_id", "valid_from"]


class CustomerHistory:
    """Table of customer versions, valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    A null ``valid_from`` means no lower bound, and a null ``valid_to`` marks the current version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(spark, f"{root}/customer_history", ["customer_id"])

    def start(self, customers: DataFrame) -> None:
        """Overwrite the table with the silver customers as initial versions."""
        null_date = lit(None).cast("date")
        initial_versions = customers.select(
            "customer_id", null_date.alias("valid_from"), *_ATTRIBUTES
        )
        self.table.replace(
            initial_versions.withColumns(
                {"valid_to": null_date, "is_current": lit(True)}
            )
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(self, updates: DataFrame) -> None:
        """Merge raw customer rows with a ``delivered_on`` column. Batches must be merged in order.

        A row that changes any attribute closes the current version and opens a new one. Only
        customers in the batch are rewritten.
        """
        incoming = conform(updates, CUSTOMERS).withColumnRenamed(
            "delivered_on", "valid_from"
        )
        existing = filter_by_incoming_keys(self.read(), incoming, CUSTOMERS.key)
        versions = existing.select(*_VERSION_KEY, *_ATTRIBUTES).unionByName(
            incoming.select(*_VERSION_KEY, *_ATTRIBUTES)
        )
        self.table.upsert(_drop_unchanged_states(versions))


def _drop_unchanged_states(versions: DataFrame) -> DataFrame:
    """Keep versions that differ from the previous one. The window holds at most one row per day."""
    window = Window.partitionBy("customer_id").orderBy(asc_nulls_first("valid_from"))
    attributes = struct(*_ATTRIBUTES)
    return (
        dedup_by_key(versions, _VERSION_KEY, ascending_nulls_last(_ATTRIBUTES))
        .withColumn("_changed", ~attributes.eqNullSafe(lag(attributes).over(window)))
        .filter("_changed")
        .drop("_changed")
        .withColumn("valid_to", lead("valid_from").over(window))
        .withColumn("is_current", isnull("valid_to"))
    )
