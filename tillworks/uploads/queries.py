"""Reports on the uploaded CSV files in a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.entities import ORDERS
from tillworks.sources.inputs import Inputs
from tillworks.uploads import admission, parsing


def _read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).table("csv_files")


def csv_scan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the uploaded order files into one typed row per data line, flagging malformed lines."""
    return parsing.parse_typed_rows(_read_csv_files(spark, data_dir), ORDERS).drop(
        "line"
    )


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each uploaded file from all its well-formed lines."""
    return parsing.infer_types(_read_csv_files(spark, data_dir)).drop("entity")


def bronze_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each uploaded file's schema drift and compatibility with its bronze table."""
    return admission.check_schema(_read_csv_files(spark, data_dir))


def upload_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each upload has all four files and whether they arrived on time."""
    return admission.check_readiness(_read_csv_files(spark, data_dir))
