"""Shared constants and helpers for working with the corpus tables.

The tables are ``documents(doc_id, text, lang, source, n_chars)``, ``pages(page_id, url, html)``
and ``embeddings(vec_id, embedding)``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, count, lit

from tillworks.llm.arrays import uniform
from tillworks.sources.scratch import ScratchFolder

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum size, in cells (rows times columns), of a table that is broadcast.
MAX_BROADCAST_CELLS = 3_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def coalesce_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a null-filled ``text``, to avoid conflicts with other columns."""
    return docs.select(
        col("doc_id").cast("bigint"), coalesce_empty("text").alias("text")
    )


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``df`` fits in `MAX_BROADCAST_CELLS`. Assumes small cell values."""
    return broadcast(df) if n_rows * len(df.columns) <= MAX_BROADCAST_CELLS else df


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table and hint a broadcast if it is small. Assumes small cell values."""
    lookup_df, metrics = ScratchFolder(df.sparkSession).keep_measured(
        df, n_rows=count("*")
    )
    return broadcast_if_small(lookup_df, metrics["n_rows"])


def training_sample(df: DataFrame, n_rows: int) -> DataFrame:
    """Sample at most ``n_rows`` rows deterministically, based only on their content."""
    sample_key = uniform(*df.columns)
    # Prefilter to about twice the sample size, regardless of how the input is partitioned.
    candidates = df.filter(sample_key * df.count() < 2 * n_rows)
    return candidates.orderBy(sample_key).limit(n_rows)
