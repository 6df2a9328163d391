"""Erase customer PII from every storage location without affecting sales figures."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from tillworks.entities import CUSTOMERS
from tillworks.operators.joins import lookup
from tillworks.plans.exports import SILVER_LAYOUTS, export_parquet
from tillworks.plans.lake import BRONZE, SILVER, Lake
from tillworks.sources.tables import PlainTable


def redact_pii(customers: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """Set the PII columns to null for the customers in ``customer_ids``, keeping all rows."""
    erase_flags = (
        customer_ids.select(CUSTOMERS.key)
        .dropna()
        .distinct()
        .withColumn("_erase", lit(True))
    )
    redacted_cols = {
        name: when(isnull("_erase"), col(name)) for name in CUSTOMERS.cells
    }
    return (
        lookup(customers, erase_flags, [CUSTOMERS.key], "left")
        .withColumns(redacted_cols)
        .drop("_erase")
    )


def erase_customers(
    lake: Lake, target_dirs: Mapping[str, str], customer_ids: DataFrame
) -> dict[str, DataFrame]:
    """Redact the given customers in bronze, silver and the silver exports, and read each back.

    Each table is replaced atomically before its superseded versions and exports are overwritten
    with the redacted rows, so an interrupted erasure is always safe to rerun.
    ``target_dirs`` maps each export layout to its directory.
    """
    redacted_by_layer = {}
    for layer in (BRONZE, SILVER):
        table = lake.table(layer, CUSTOMERS.name)
        redacted_by_layer[layer] = lake.store(
            layer, CUSTOMERS.name, redact_pii(table.read(), customer_ids)
        )
        for version_path in table.superseded():
            PlainTable(lake.spark, version_path, lake.file_format).replace(
                redacted_by_layer[layer]
            )
    return redacted_by_layer | export_customers(lake, target_dirs)


def export_customers(
    lake: Lake, target_dirs: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Export only the silver customers table in each layout, and read the exports back."""
    customers = lake.read(SILVER, CUSTOMERS.name)
    return {
        layout: export_parquet(
            customers, f"{target_dir}/{SILVER_LAYOUTS[layout]}{CUSTOMERS.name}"
        )
        for layout, target_dir in target_dirs.items()
    }
