"""Parse whole CSV files in a ``content`` column into lines, typed rows and column types."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    bit_and,
    col,
    count,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
)

from tillworks.entities import Entity
from tillworks.functions import csv_text
from tillworks.functions.conversions import to_long

LINES_PER_CHUNK = 2_000


def parse_lines(files: DataFrame, chunk_size: int = LINES_PER_CHUNK) -> DataFrame:
    """Split files into one row per non-empty line.

    Output columns: ``file_id, entity, header, line_no, line, cells, malformed``.
    The header is line 0. A line is malformed if it has an unclosed quote or its cell count differs
    from the header's. Files are repartitioned in chunks, so a large file is parsed in parallel.
    """
    lines = col("lines")
    file_lines = files.select(
        "file_id", "entity", csv_text.split_lines(col("content")).alias("lines")
    )
    offsets = sequence(lit(0), size(lines), lit(chunk_size))
    chunks = file_lines.select(
        "file_id",
        "entity",
        inline(
            transform(
                offsets,
                lambda offset: struct(
                    offset.alias("offset"),
                    csv_text.split_cells(get(lines, 0)).alias("header"),
                    F.slice(lines, offset + 1, chunk_size).alias("lines"),
                ),
            )
        ),
    )
    indexed_lines = chunks.repartition("file_id", "offset").select(
        "file_id",
        "entity",
        "header",
        "offset",
        posexplode(lines).alias("index", "line"),
    )
    line = col("line")
    return indexed_lines.withColumn("cells", csv_text.split_cells(line)).select(
        "file_id",
        "entity",
        "header",
        (col("offset") + col("index")).alias("line_no"),
        "line",
        "cells",
        ((size("cells") != size("header")) | csv_text.has_open_quote(line)).alias(
            "malformed"
        ),
    )


def parse_raw_rows(files: DataFrame, entity: Entity) -> DataFrame:
    """Parse the entity's data lines into rows, casting ids to long and leaving other cells raw.

    Cells are mapped by header name, so columns may appear in any order. Missing columns are null,
    unknown columns are ignored, and all cells of a malformed line are null. ``line`` is the raw text.
    """
    lines = parse_lines(files.filter(col("entity") == entity.name)).filter(
        "line_no > 0"
    )
    cells = {
        name: when(~col("malformed"), get("cells", array_position("header", name) - 1))
        for name in entity.columns
    }
    ids = (to_long(col(name)).alias(name) for name in entity.ids)
    parsed_rows = lines.withColumns(cells)
    return parsed_rows.select(
        "file_id", "line_no", *ids, *entity.cells, "malformed", "line"
    )


def parse_typed_rows(files: DataFrame, entity: Entity) -> DataFrame:
    """Cast the output of `parse_raw_rows` to the entity's types. Supports streaming input."""
    typed_columns = {
        name: cell_type.convert(col(name)) for name, cell_type in entity.cells.items()
    }
    return parse_raw_rows(files, entity).withColumns(typed_columns)


def infer_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type per file and header position from all well-formed lines."""
    is_header = col("line_no") == 0
    header_cell_pairs = when(
        is_header | ~col("malformed"), arrays_zip("header", "cells")
    )
    cells = parse_lines(files).select(
        "file_id",
        "entity",
        "line_no",
        posexplode(header_cell_pairs).alias("index", "pair"),
    )
    value = when(~is_header, col("pair.cells"))
    return cells.groupBy(
        "file_id",
        "entity",
        (col("index") + 1).alias("position"),
        col("pair.header").alias("column_name"),
    ).agg(
        csv_text.narrowest_type(bit_and(csv_text.fitting_types(value))).alias(
            "data_type"
        ),
        count(value).alias("n_values"),
    )
