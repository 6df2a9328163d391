"""Export stored tables as plain Parquet for loading into a warehouse."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tillworks.entities import ENTITIES, ORDERS, PAYMENTS, PRODUCTS, Entity
from tillworks.operators.frames import with_labels, union_all
from tillworks.plans.lake import GOLD, SILVER, Lake, column_names, control_totals
from tillworks.retail.gold import GOLD_TABLES, GoldTable
from tillworks.session import run_concurrently
from tillworks.sources.folders import count_files

# Table name prefix for each silver export layout.
SILVER_LAYOUTS = {"prefixed": "silver_", "clean": ""}

_SILVER_MONEY_COLUMNS = {PRODUCTS: "price", ORDERS: "order_amount", PAYMENTS: "amount"}


def export_parquet(df: DataFrame, path: str, n_files: int | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and read it back. Row order is not guaranteed.

    Each file is written by one task, so set ``n_files`` no lower than the loader requires. If it
    is unset, the input partitioning is kept and there is no shuffle. A single file also avoids a
    shuffle, but one task then streams the entire input, so ``df`` should come from a stored table.
    """
    if n_files:
        df = df.coalesce(1) if n_files == 1 else df.repartition(n_files)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export_gold(lake: Lake, target_dir: str, n_files: int | None = None) -> DataFrame:
    """Export each gold table to ``<target_dir>/<name>`` and return a summary of the files."""

    def export_table(table: GoldTable) -> DataFrame:
        df = lake.read(GOLD, table.name)
        exported = export_parquet(df, f"{target_dir}/{table.name}", n_files)
        n_rows, money_total = control_totals(table.money)
        summary = exported.agg(
            _n_files(exported), n_rows, column_names(exported), money_total
        )
        return with_labels(summary, folder=table.name)

    return union_all(run_concurrently(lake.spark, export_table, GOLD_TABLES).values())


def export_silver(
    lake: Lake, target_dirs: Mapping[str, str], n_files: int | None = None
) -> DataFrame:
    """Export the silver tables and return a summary of the files.

    ``target_dirs`` maps each requested layout in `SILVER_LAYOUTS` to its directory.
    """

    def export_table(job: tuple[str, Entity]) -> DataFrame:
        layout, entity = job
        name = SILVER_LAYOUTS[layout] + entity.name
        exported = export_parquet(
            lake.read(SILVER, entity.name), f"{target_dirs[layout]}/{name}", n_files
        )
        summary = exported.agg(
            _n_files(exported), *control_totals(_SILVER_MONEY_COLUMNS.get(entity))
        )
        return with_labels(summary, layout=layout, folder=name)

    jobs = [(layout, entity) for layout in target_dirs for entity in ENTITIES]
    return union_all(run_concurrently(lake.spark, export_table, jobs).values())


def _n_files(df: DataFrame) -> Column:
    return lit(count_files(df)).alias("n_files")
