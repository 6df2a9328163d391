"""Load uploaded CSV files into bronze. Each upload is accepted or rejected as a whole."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, desc, when

from tillworks.entities import ENTITIES, INGESTED_AT, Entity
from tillworks.operators.frames import with_labels, union_all
from tillworks.operators.ranking import dedup_by_key
from tillworks.plans.lake import BRONZE, Lake
from tillworks.plans.retail_run import bronze_types, refuse_drift
from tillworks.retail.cleaning import with_audit_timestamp
from tillworks.session import run_concurrently
from tillworks.sources.scratch import ScratchFolder, materialize
from tillworks.uploads import admission, parsing

# Layer and name of the table that stores malformed lines.
QUARANTINE_TABLE = ("quarantine", "upload_lines")


def load_uploads(
    lake: Lake, files: DataFrame, run_at: datetime | None = None
) -> DataFrame:
    """Rebuild the four bronze tables from all valid uploads, preserving the raw values.

    A re-uploaded file supersedes the previous one. An upload is ``incomplete`` if any entity's file
    is missing, ``refused`` if any file fails schema validation, and ``loaded`` otherwise.
    Every line of a loaded upload is written to bronze or, if malformed, to the quarantine table.
    Returns each upload's ``status`` and its row count in each of those five tables.
    """
    for entity in ENTITIES:
        raw_types = {
            field.name: field.dataType.simpleString() for field in entity.raw_schema
        }
        refuse_drift(
            entity, raw_types | {"file_id": "bigint"}, bronze_types(lake, entity)
        )
    file_statuses = materialize(_latest_files_with_status(files))
    accepted_files = files.join(
        file_statuses.filter(col("status") == "loaded"), "file_id", "left_semi"
    )

    with ScratchFolder(lake.spark) as scratch:

        def load_entity(entity: Entity) -> DataFrame:
            parsed_lines = scratch.keep(parsing.parse_raw_rows(accepted_files, entity))
            valid_rows = parsed_lines.filter("NOT malformed").select(
                *entity.columns, "file_id"
            )
            lake.store(
                BRONZE,
                entity.name,
                with_audit_timestamp(valid_rows, INGESTED_AT, run_at),
            )
            return parsed_lines.filter("malformed").select("file_id", "line_no", "line")

        malformed_lines = union_all(
            run_concurrently(lake.spark, load_entity, ENTITIES).values()
        )
        tables = {entity.name: lake.read(BRONZE, entity.name) for entity in ENTITIES}
        tables["quarantined"] = lake.store(*QUARANTINE_TABLE, malformed_lines)

    stored_rows = union_all(
        with_labels(df.select("file_id"), to=name) for name, df in tables.items()
    )
    count_exprs = (
        F.sum(when(col("to") == name, col("count"))).alias(f"n_{name}")
        for name in tables
    )
    row_counts = file_statuses.join(
        stored_rows.groupBy("file_id", "to").count(), "file_id", "left"
    )
    return row_counts.groupBy("batch_id", "status").agg(*count_exprs).fillna(0)


def _latest_files_with_status(files: DataFrame) -> DataFrame:
    """Return the latest file per upload and entity, with the upload's ``status``."""
    entity_files = files.filter(
        col("entity").isin([entity.name for entity in ENTITIES])
    )
    latest_first = [desc("arrived_at"), desc("file_id")]
    latest_files = dedup_by_key(
        entity_files.drop("content"), ["batch_id", "entity"], latest_first
    )
    schema_checks = admission.check_schema(entity_files).select("file_id", "accepted")
    batch_window = Window.partitionBy("batch_id")
    status = (
        when(count("*").over(batch_window) < len(ENTITIES), "incomplete")
        .when(bool_and("accepted").over(batch_window), "loaded")
        .otherwise("refused")
    )
    return latest_files.join(schema_checks, "file_id").withColumn("status", status)
