"""Incrementally merge batches of new, corrected and cancelled orders without rebuilding tables."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, isnull, lit, struct, unix_date, when

from tillworks.entities import ORDERS
from tillworks.functions.columns import concat_matching_names, sort_key
from tillworks.operators.joins import lookup
from tillworks.operators.merging import REPLACED, find_upserts
from tillworks.plans.exports import export_parquet
from tillworks.retail import ledger
from tillworks.retail.cleaning import conform
from tillworks.retail.silver import Dimensions
from tillworks.sources.scratch import ScratchFolder
from tillworks.sources.tables import KeyedTable


class OrderStore:
    """Table of clean orders, each with the delivery date of its current version.

    The latest ``delivered_on`` takes precedence, and ties resolve to the smallest row. If that row
    is invalid, it cancels the order. It is retained as a tombstone so that a late or replayed
    older batch cannot restore the order.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(spark, f"{root}/orders", [ORDERS.key])

    def start(self, clean_orders: DataFrame, flag_cols: Sequence[str] = ()) -> None:
        """Overwrite the table with a full load, storing ``flag_cols`` with each order."""
        null_delivered_on = lit(None).cast("date").alias("delivered_on")
        self.table.replace(
            clean_orders.select(*ORDERS.columns, null_delivered_on, *flag_cols)
        )

    def read(self) -> DataFrame:
        """Return the active orders, excluding tombstones."""
        return self.table.read().filter(ORDERS.is_valid())

    def merge(self, updates: DataFrame) -> None:
        """Atomically insert, update and cancel orders from raw rows with a ``delivered_on`` column."""
        self.commit(self.changes(updates))

    def changes(self, updates: DataFrame) -> DataFrame:
        """Return the rows that `merge` would upsert, each with the row it replaces."""
        latest_first = struct(isnull("delivered_on"), -unix_date("delivered_on"))
        precedence = struct(latest_first, sort_key(ORDERS.columns[1:]))
        incoming = conform(updates.select(*ORDERS.columns, "delivered_on"), ORDERS)
        return find_upserts(self.table.read(), incoming, ORDERS.key, precedence)

    def commit(self, changes: DataFrame) -> None:
        """Upsert the result of `changes`."""
        self.table.upsert(changes.drop(REPLACED))

    def merge_and_export(self, updates: DataFrame, path: str) -> DataFrame:
        """Merge ``updates`` and overwrite ``path`` with a Parquet change feed for downstream copies.

        The export precedes the commit, so a job interrupted in between finds the same changes on
        rerun. Rerunning a completed merge finds none, so use a separate path for each batch.
        """
        with ScratchFolder(updates.sparkSession) as scratch:
            changes = scratch.keep(self.changes(updates))
            exported = export_parquet(change_feed(changes), path)
            self.commit(changes)
        return exported


def change_feed(changes: DataFrame) -> DataFrame:
    """Return CDC rows with a ``change`` of ``insert``, ``update`` or ``delete``, omitting no-ops.

    Updates list their ``changed_columns``, and deletes carry the values of the deleted row.
    """
    old_row = col(REPLACED)
    was_active, is_active = (
        ORDERS.is_valid(get_col).eqNullSafe(True) for get_col in (old_row.getField, col)
    )
    changed_cols = concat_matching_names(
        {name: ~old_row[name].eqNullSafe(col(name)) for name in ORDERS.columns}
    )
    change_type = (
        when(is_active & ~was_active, "insert")
        .when(is_active & (changed_cols != ""), "update")
        .when(was_active & ~is_active, "delete")
    )
    output_cols = {
        name: when(is_active, col(name)).otherwise(old_row[name])
        for name in ORDERS.columns
    }
    return changes.filter(change_type.isNotNull()).select(
        change_type.alias("change"),
        *(expr.alias(name) for name, expr in output_cols.items()),
        "delivered_on",
        when(was_active & is_active, changed_cols).alias("changed_columns"),
    )


class DailySalesStore:
    """Daily sales table, kept in sync with an `OrderStore` under the same root."""

    def __init__(self, spark: SparkSession, root: str, dimensions: Dimensions):
        self.spark = spark
        self.dimensions = dimensions
        self.orders = OrderStore(spark, root)
        self.table = KeyedTable(spark, f"{root}/daily_sales", ["order_day"])

    def start(self, clean_orders: DataFrame) -> None:
        """Overwrite both tables with a full load."""
        with self._flagged(clean_orders) as orders:
            self.orders.start(orders, ledger.FLAG_COLUMNS)
        stored = self.orders.table.read()
        self.table.replace(
            ledger.apply_deltas(
                ledger.compute_deltas(stored),
                None,
                ledger.select_oversized_amounts(stored),
            )
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("exact_revenue")

    def refresh(self, updates: DataFrame) -> None:
        """Merge a batch and apply the changed orders' deltas to only the affected days.

        Changes are committed under a batch ID, each with the row it replaces. Daily sales are then
        committed under the same ID. If the job is interrupted in between, the next refresh catches up.
        """
        batch_id = self._post_last_changes() + 1
        with self._flagged(self.orders.changes(updates)) as changes:
            self.orders.table.upsert(changes, batch_id)
        self._post_last_changes()

    @contextmanager
    def _flagged(self, orders: DataFrame) -> Iterator[DataFrame]:
        """Yield the orders with their flag columns. The result is only valid inside the context.

        The orders are materialized first so that hot key detection does not recompute them, and
        no task holds their sort in memory together with the customers and products.
        """
        with ScratchFolder(self.spark) as scratch:
            yield ledger.with_flags(scratch.keep(orders), self.dimensions)

    def _post_last_changes(self) -> int:
        """Apply the latest order batch to daily sales if pending. Return the last applied batch ID."""
        (orders_batch_id, changes), (sales_batch_id, _) = (
            self.orders.table.last_batch(),
            self.table.last_batch(),
        )
        if orders_batch_id is None or orders_batch_id == sales_batch_id:
            return sales_batch_id or 0
        deltas = ledger.compute_deltas(changes)
        affected_days = deltas.select("order_day").distinct()

        def filter_to_affected_days(df: DataFrame) -> DataFrame:
            # Safe to broadcast: there is at most one row per calendar day.
            return lookup(df, broadcast(affected_days), ["order_day"], "left_semi")

        current_sales = self.table.read()
        oversized = ledger.select_oversized_amounts(self.orders.table.read())
        updated_sales = ledger.apply_deltas(
            deltas,
            filter_to_affected_days(current_sales),
            filter_to_affected_days(oversized),
        )
        self.table.upsert(updated_sales, orders_batch_id, clear=affected_days)
        return orders_batch_id
