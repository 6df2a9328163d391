"""Payment analytics: reconciliation, duplicate charges, receivables aging and retry recovery."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from tillworks.functions.columns import coalesce_zero
from tillworks.functions.conversions import fold_text
from tillworks.functions.money import money_sum, rounded_money_sum, round_to_cents
from tillworks.operators.joins import lookup

# Inclusive age ranges, in days, for reporting unpaid orders.
AGING_BUCKETS = {
    "1_30": (1, 30),
    "31_60": (31, 60),
    "61_90": (61, 90),
    "over_90": (91, math.inf),
}


def normalize_payment_labels(payments: DataFrame) -> DataFrame:
    """Trim and lowercase the payment method and status, which the silver layer stores as is."""
    label_cols = ("payment_method", "payment_status")
    return payments.withColumns({name: fold_text(col(name)) for name in label_cols})


def reconcile(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile each order's amount against its payments and refunds.

    ``outcome`` is the first match among ``settled``, ``overpaid``, ``refunded``, ``unpaid`` and
    ``underpaid``.
    """
    status = col("payment_status")
    amount = col("amount")
    balance = col("balance")
    signed_amount = when(status == "paid", amount).when(status == "refunded", -amount)
    per_order = normalize_payment_labels(payments).groupBy("order_id")
    payment_totals = per_order.agg(
        count("*").alias("n_payments"),
        rounded_money_sum(signed_amount).alias("net_paid"),
        bool_or(status == "refunded").alias("refunded"),
    )
    outcome = (
        when(balance == 0, "settled")
        .when(balance < 0, "overpaid")
        .when(col("refunded"), "refunded")
        .when(col("net_paid") == 0, "unpaid")
        .otherwise("underpaid")
    )
    return (
        orders.select("order_id", "order_amount")
        .join(payment_totals, "order_id", "left")
        .withColumns({name: coalesce_zero(name) for name in ("n_payments", "net_paid")})
        .withColumn("balance", round_to_cents(col("order_amount") - col("net_paid")))
        .withColumn("outcome", outcome)
        .drop("refunded")
    )


def double_charges(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Find orders paid in full more than once on the same day, with the ``excess`` to refund.

    Equal installments are excluded, since each is less than the order amount. The excess is the
    sum of the duplicate charges, capped at the overpayment remaining after refunds.
    """
    status = col("payment_status")
    amount = col("amount")
    repeated_payments = (
        _filter_paid(payments)
        .filter(isnotnull("payment_date") & (amount > 0))
        .groupBy("order_id", "payment_date", "amount")
        .agg(
            count("*").alias("n_charges"), F.min("payment_id").alias("first_payment_id")
        )
        .filter("n_charges > 1")
    )
    billed = orders.select(
        "order_id", "customer_id", col("order_amount").alias("amount")
    )
    per_order = lookup(repeated_payments, billed, ["order_id", "amount"]).groupBy(
        *billed.columns
    )
    duplicates = per_order.agg(
        F.min("payment_date").alias("payment_date"),
        F.sum("n_charges").alias("n_charges"),
        F.min("first_payment_id").alias("first_payment_id"),
        F.sum(col("n_charges") - 1).alias("n_too_many"),
    )
    totals = (
        rounded_money_sum(when(status == label, amount)).alias(label)
        for label in ("paid", "refunded")
    )
    overpayment = col("paid") - col("refunded") - amount
    excess = greatest(least(amount * col("n_too_many"), overpayment), lit(0.0))
    return (
        duplicates.join(
            normalize_payment_labels(payments).groupBy("order_id").agg(*totals),
            "order_id",
        )
        .withColumn("excess", round_to_cents(excess))
        .drop("n_too_many", "paid")
    )


def receivables_aging(orders: DataFrame, payments: DataFrame, day: date) -> DataFrame:
    """Compute each customer's outstanding balance at the start of ``day``, by `AGING_BUCKETS`.

    Undated payments count as received, and undated orders get a separate bucket. Refunds do not
    increase the outstanding balance.
    """

    def is_null_or_before_cutoff(date_col: str) -> Column:
        return isnull(date_col) | (col(date_col) < day)

    received = _filter_paid(payments).filter(is_null_or_before_cutoff("payment_date"))
    payment_totals = received.groupBy("order_id").agg(money_sum("amount").alias("paid"))
    owed = col("owed")
    age = datediff(lit(day), "order_date")
    buckets = {
        f"{name}_days": age.between(*bounds) for name, bounds in AGING_BUCKETS.items()
    }
    bucket_totals = (
        rounded_money_sum(when(is_in_bucket, owed)).alias(f"owed_{name}")
        for name, is_in_bucket in (buckets | {"undated": age.isNull()}).items()
    )
    return (
        orders.filter(is_null_or_before_cutoff("order_date"))
        .join(payment_totals, "order_id", "left")
        .withColumn("owed", round_to_cents(col("order_amount") - coalesce_zero("paid")))
        .filter(owed > 0)
        .groupBy("customer_id")
        .agg(
            count("*").alias("open_orders"),
            *bucket_totals,
            rounded_money_sum(owed).alias("owed"),
        )
    )


def _filter_paid(payments: DataFrame) -> DataFrame:
    return normalize_payment_labels(payments).filter(col("payment_status") == "paid")


def retry_recovery(payments: DataFrame) -> DataFrame:
    """Compute failure and recovery metrics, grouped by the method of each order's first payment.

    If the first payment failed, the first successful one must come after it, so two ``min``
    aggregates per order are enough and its payments do not need to be sorted.
    """
    attempt = struct(
        "payment_date", "payment_id", "payment_method", "payment_status", "amount"
    )
    per_order = (
        normalize_payment_labels(payments.filter(isnotnull("payment_date")))
        .groupBy("order_id")
        .agg(
            F.min(attempt).alias("first"),
            F.min(when(col("payment_status") == "paid", attempt)).alias("paid"),
        )
    )
    first_attempt = col("first")
    first_failed = first_attempt["payment_status"] == "failed"
    recovery = when(first_failed, col("paid"))
    same_method = recovery["payment_method"].eqNullSafe(first_attempt["payment_method"])
    days_to_recover = datediff(recovery["payment_date"], first_attempt["payment_date"])
    return per_order.groupBy(first_attempt["payment_method"].alias("first_method")).agg(
        count("*").alias("n_orders"),
        count_if(first_failed).alias("n_failed"),
        count(recovery).alias("n_recovered"),
        count_if(recovery.isNotNull() & ~same_method).alias("n_switched"),
        coalesce_zero(money_sum(recovery["amount"])).alias("recovered_amount"),
        avg(days_to_recover).alias("mean_days_to_recover"),
    )
