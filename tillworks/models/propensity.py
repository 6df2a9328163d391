"""Propensity models for add-to-cart, payment failure and customer repurchase."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    datediff,
    explode,
    isnotnull,
    lit,
    when,
)

from tillworks.analytics.payments import normalize_payment_labels
from tillworks.feeds import CHECKOUTS, VIEWS
from tillworks.functions.money import money_sum
from tillworks.models.logistic import quantized_log1p, fit_probability
from tillworks.sources.scratch import materialize


def cart_propensity(views: DataFrame, cutoff: date) -> DataFrame:
    """Score views on or after ``cutoff`` with their add-to-cart ``probability``.

    Values outside the feed's valid range are recording errors and are treated as missing.
    """
    features = [col("added_to_wishlist")]
    for name, bounds in VIEWS.ranges.items():
        valid_value = when(col(name).between(*bounds), col(name))
        features += [valid_value, valid_value.isNull()]
    is_train = col("ds") < cutoff
    probability = fit_probability(
        views.filter(is_train), features, col("added_to_cart")
    )
    return views.filter(~is_train).withColumn("probability", probability)


def payment_failure_risk(payments: DataFrame, cutoff: date) -> DataFrame:
    """Score paid and failed payments on or after ``cutoff`` with their failure ``probability``.

    Null and unknown methods share the risk learned from such payments before the cutoff.
    """
    status = col("payment_status")
    method = col("payment_method")
    amount = col("amount")
    labeled = materialize(
        normalize_payment_labels(payments)
        .filter(isnotnull("payment_date") & status.isin("paid", "failed"))
        .select(
            "payment_id",
            "payment_date",
            method,
            amount,
            (status == "failed").alias("failed"),
        )
    )
    one_hot = [method == name for name in CHECKOUTS.labels["payment_method"]]
    is_train = col("payment_date") < cutoff
    probability = fit_probability(
        labeled.filter(is_train),
        [quantized_log1p(amount), amount == 0, *one_hot],
        col("failed"),
    )
    return labeled.filter(~is_train).select(
        "payment_id", "failed", probability.alias("probability")
    )


def repurchase_chance(
    orders: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Score customers known at ``cutoff`` with their ``probability`` of ordering in the horizon.

    The model trains on a snapshot taken one horizon earlier, whose labels are known by the cutoff.
    The returned ``repurchased`` column is the actual outcome and does not affect the prediction.
    """
    train_cutoff = cutoff - timedelta(days=horizon_days)
    age_days = datediff("as_of", "order_date")
    is_past = age_days > 0
    snapshots = materialize(
        orders.withColumn("as_of", explode(lit([train_cutoff, cutoff])))
        .groupBy("customer_id", "as_of")
        .agg(
            F.min(when(is_past, age_days)).alias("recency_days"),
            F.max(when(is_past, age_days)).alias("tenure_days"),
            count_if(is_past).alias("n_orders"),
            count_if(age_days.between(1, horizon_days)).alias("n_recent"),
            money_sum(when(is_past, col("order_amount"))).alias("spend"),
            bool_or(age_days.between(1 - horizon_days, 0)).alias("repurchased"),
        )
        .filter(col("n_orders") > 0)
    )
    log_scaled_cols = ("recency_days", "tenure_days", "n_orders", "n_recent")
    features = [quantized_log1p(col(name)) for name in log_scaled_cols]
    features += [
        col("recency_days"),
        F.round(col("recency_days") / col("tenure_days"), 2),
    ]
    probability = fit_probability(
        snapshots.filter(col("as_of") == train_cutoff), features, col("repurchased")
    )
    return snapshots.filter(col("as_of") == cutoff).select(
        "customer_id", "recency_days", "repurchased", probability.alias("probability")
    )
