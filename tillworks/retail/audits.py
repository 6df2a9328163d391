"""Data quality audits for cast failures, conflicting duplicates and rejected rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tillworks.entities import ORDERS, PAYMENTS, Entity
from tillworks.functions.columns import all_not_null, named, concat_matching_names
from tillworks.functions.conversions import is_unparseable
from tillworks.operators.frames import explode_range, with_labels
from tillworks.operators.joins import salted_join
from tillworks.operators.ranking import dedup_by_key, ascending_nulls_last
from tillworks.retail.cleaning import conform, tie_break_columns
from tillworks.retail.silver import MISSING_PARENT, Dimensions, Silver
from tillworks.sources.scratch import materialize

_COPY_COUNT = "_copies"


def audit_casts(raw: DataFrame, entity: Entity) -> DataFrame:
    """Count the unparseable values in each numeric or date column.

    These values become null in lenient mode and fail the job in strict mode.
    All columns are audited in one scan. ``example`` is the smallest unparseable value.
    """
    audit_exprs = []
    for name, column_type in entity.cells.items():
        if column_type.upload_type == "string":
            continue
        raw_value = col(name)
        unparseable_value = when(
            is_unparseable(raw_value, column_type.convert(raw_value)),
            raw_value.cast("string"),
        )
        audit_exprs.append(
            struct(
                lit(name).alias("column_name"),
                count("*").alias("n_rows"),
                count_if(raw_value.isNull()).alias("n_null"),
                count(unparseable_value).alias("n_unreadable"),
                F.min(unparseable_value).alias("example"),
            )
        )
    column_stats = raw.agg(array(*audit_exprs).alias("audits")).select(inline("audits"))
    return with_labels(column_stats, table_name=entity.name)


def find_duplicate_keys(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return the row count, distinct version count and conflicting columns per duplicate key."""
    key = entity.key
    value_columns = entity.columns[1:]
    versions = _count_duplicate_versions(
        raw.select(*entity.columns).filter(isnotnull(key)), entity
    )
    report = versions.groupBy(col(key).alias("key_value")).agg(
        F.sum(_COPY_COUNT).alias("n_rows"),
        count("*").alias("n_versions"),
        concat_matching_names(
            {name: _has_conflicting_values(name) for name in value_columns}
        ).alias("differing_columns"),
    )
    return with_labels(report, table_name=entity.name)


def _count_duplicate_versions(df: DataFrame, entity: Entity) -> DataFrame:
    """Count the occurrences of each distinct row that has a duplicate key.

    Duplicate keys are detected from the key column alone, so only their rows are compared in full.
    The salt includes the input partition ID, so even exact duplicates are spread across tasks.
    """
    key = entity.key
    duplicate_keys = df.groupBy(key).count().filter(col("count") > 1).select(key)
    salt = struct(*entity.columns, spark_partition_id())
    duplicates = salted_join(df, duplicate_keys, key, "left_semi", by=salt)
    return duplicates.groupBy(*map(named, df.columns)).agg(
        count("*").alias(_COPY_COUNT)
    )


def _has_conflicting_values(column_name: str) -> Column:
    is_partially_null = count(column_name).between(1, count("*") - 1)
    return is_partially_null | (F.min(column_name) != F.max(column_name))


def find_rejected_orders(raw: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return the raw order rows excluded from silver, each with the first matching ``reason``.

    Ranking a key's duplicates would sort them all in one task. Instead, identical rows are counted,
    the retained rows are subtracted, and the remainder is exploded across many tasks.
    """
    columns = [named(name) for name in raw.columns]

    def conform_and_dedup(df: DataFrame) -> DataFrame:
        df = conform(df.select(*columns, struct(*columns).alias("_raw")), ORDERS)
        return dedup_by_key(
            df, [ORDERS.key], ascending_nulls_last(tie_break_columns(df, ORDERS))
        )

    has_ids = all_not_null(*ORDERS.ids)
    versions = materialize(_count_duplicate_versions(raw.filter(has_ids), ORDERS))
    dropped_counts = (
        versions.unionByName(
            conform_and_dedup(versions).select("_raw.*", lit(-1).alias(_COPY_COUNT))
        )
        .groupBy(*columns)
        .agg(F.sum(_COPY_COUNT).alias(_COPY_COUNT))
    )
    duplicates = explode_range(
        dropped_counts, lit(1), col(_COPY_COUNT), "_copy"
    ).select(*columns)

    reason = (
        when(isnull("quantity") | (col("quantity") <= 0), "bad_quantity")
        .when(isnull("order_amount") | (col("order_amount") < 0), "bad_amount")
        .otherwise(col(MISSING_PARENT))
    )
    checked_orders = dimensions.check(
        conform_and_dedup(raw), like=raw, product_columns=()
    )
    return (
        raw.filter(~has_ids)
        .withColumn("reason", lit("null_key"))
        .unionByName(duplicates.withColumn("reason", lit("duplicate")))
        .unionByName(
            checked_orders.select("_raw.*", reason.alias("reason")).dropna(
                subset="reason"
            )
        )
    )


def find_invalid_payments(silver: Silver) -> DataFrame:
    """Return the cleaned payments that have no valid order, with the rejection reason.

    ``reason`` is ``orphan`` if the order is missing from the raw data, else ``order_rejected``.
    """
    raw_order_ids = (
        silver.raw(ORDERS).select("order_id", lit(False).alias("_valid")).dropna()
    )
    valid_order_ids = silver.sales().select("order_id", lit(True).alias("_valid"))
    order_validity = (
        raw_order_ids.unionByName(valid_order_ids)
        .groupBy("order_id")
        .agg(F.max("_valid").alias("_valid"))
    )
    clean_payments = silver.clean(PAYMENTS)
    raw_payments = silver.raw(PAYMENTS)
    payments = salted_join(
        clean_payments,
        order_validity,
        "order_id",
        "left",
        by=PAYMENTS.key,
        like=raw_payments,
    )
    reason = when(isnull("_valid"), "orphan").when(~col("_valid"), "order_rejected")
    return payments.withColumn("reason", reason).dropna(subset="reason").drop("_valid")
