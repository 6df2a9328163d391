"""Shared test helpers for locating sample data, building input tables and comparing rows."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.sources.inputs import SCHEMAS

# Force large-table query plans: no broadcast joins, salted hot keys and no partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings_changed(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def sample_dir(name: str) -> str:
    """Return the directory of a sample dataset, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def write_inputs(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all input tables to ``data_dir``. Those missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        append_rows(data_dir, name, tables.get(name, []))
    return str(data_dir)


def append_rows(data_dir: Path, name: str, records: Sequence[tuple]) -> None:
    """Atomically add a file to an input table, so a running stream never reads a partial file."""
    schema = SCHEMAS[name]
    schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(pa.Table.from_pylist(row_dicts, schema), table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(table_dir / f"part-{part_number:04d}.parquet")


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(statement).to_arrow_table()


def with_injected_failure(df: DataFrame) -> DataFrame:
    """Return ``df`` with a filter that fails on evaluation, simulating an interrupted job."""
    return df.where(assert_true(spark_partition_id() < 0, "stopped").isNull())


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as plain tuples, preserving their order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, counting duplicates and allowing float rounding."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for found, wanted in zip(actual, expected, strict=False):
        assert len(found) == len(wanted), f"found {found}, wanted {wanted}"
        assert all(map(_values_match, found, wanted)), f"found {found}, wanted {wanted}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, statement: str, data_dir: str
) -> None:
    """Assert that ``result`` has the same columns and rows as the SQL statement's output."""
    expected = run_sql(statement, data_dir)
    assert result.schema.names == expected.schema.names
    assert_rows_equal(collect_rows(result), collect_rows(expected))


def reference_page_rank(edges: list[tuple]) -> dict:
    """Compute PageRank by power iteration, with enough steps to converge to double precision."""
    nodes, edge_indices = np.unique(np.array(edges), return_inverse=True)
    src, dst = edge_indices.T
    out_degree = np.bincount(src, minlength=len(nodes))
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(250):
        contributions = 0.85 * np.bincount(
            dst, scores[src] / out_degree[src], len(nodes)
        )
        scores = contributions + (1 - contributions.sum()) / len(nodes)
    return dict(zip(nodes.tolist(), scores.tolist(), strict=True))


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so rounding differences do not reorder rows."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value + 0:.6g}" for value in row if isinstance(value, float)]
