"""Queries that compute silver tables, gold tables and audits directly from an input directory."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.entities import CUSTOMERS, ENTITIES, ORDERS, PAYMENTS, PRODUCTS
from tillworks.operators.frames import union_all
from tillworks.retail import audits, gold
from tillworks.retail.silver import Silver
from tillworks.sources.inputs import Inputs
from tillworks.sources.scratch import folder_or_scratch
from tillworks.sources.tables import Table


def load_silver(spark: SparkSession, data_dir: str) -> Silver:
    """Return lazily evaluated silver tables over the raw tables in ``data_dir``."""
    return Silver(Inputs(spark, data_dir).raw)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, deduplicated and validated orders, before referential integrity checks."""
    return load_silver(spark, data_dir).clean(ORDERS)


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, deduplicated and validated payments, before they are matched to orders."""
    return load_silver(spark, data_dir).clean(PAYMENTS)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer, with trimmed strings and a lowercase email."""
    return load_silver(spark, data_dir).clean(CUSTOMERS)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product whose price and cost are parseable and non-negative."""
    return load_silver(spark, data_dir).clean(PRODUCTS)


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean orders of known customers and products, with product details and one payment."""
    return load_silver(spark, data_dir).orders()


def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all clean payments that reference a valid order."""
    return load_silver(spark, data_dir).payments()


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per day, earliest first. Orders with a null date form their own group."""
    return gold.DAILY_SALES.report(
        gold.daily_sales(load_silver(spark, data_dir).sales())
    )


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per product, highest revenue first."""
    products = load_silver(spark, data_dir).per_product(gold.product_totals)
    return gold.PRODUCT_PERFORMANCE.report(products)


def customer_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases per customer, highest spend first."""
    customers = load_silver(spark, data_dir).per_customer(gold.customer_analytics)
    return gold.CUSTOMER_ANALYTICS.report(customers)


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per category, highest revenue first."""
    return gold.CATEGORY_SALES.report(
        gold.category_sales(load_silver(spark, data_dir).sales())
    )


def payment_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts and amounts per payment method and status, highest amount first."""
    payments = load_silver(spark, data_dir).payments()
    return gold.PAYMENT_ANALYTICS.report(gold.payment_analytics(payments))


def overall_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, buyers, products sold, items, revenue and average order value as one row."""
    return gold.overall_kpi(load_silver(spark, data_dir).sales())


def first_sales_days(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the earliest ``k`` days of sales. The null date, if present, sorts first."""
    return gold.DAILY_SALES.preview(
        gold.daily_sales(load_silver(spark, data_dir).sales()), k
    )


def top_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by revenue."""
    products = load_silver(spark, data_dir).per_product(gold.product_totals)
    return gold.PRODUCT_PERFORMANCE.preview(products, k)


def top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by spend."""
    customers = load_silver(spark, data_dir).per_customer(gold.customer_analytics)
    return gold.CUSTOMER_ANALYTICS.preview(customers, k)


def cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unparseable values in each numeric and date column."""
    inputs = Inputs(spark, data_dir)
    typed_entities = (PRODUCTS, ORDERS, PAYMENTS)
    return union_all(
        audits.audit_casts(inputs.raw(entity), entity) for entity in typed_entities
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in the raw tables and the columns in which their rows conflict."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        audits.find_duplicate_keys(inputs.raw(entity), entity) for entity in ENTITIES
    )


def rejected_orders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write order rows excluded from silver to quarantine and return their IDs and reasons."""
    silver = load_silver(spark, data_dir)
    quarantine = Table(spark, f"{folder_or_scratch(spark, root)}/quarantine/orders")
    quarantined_orders = quarantine.replace(
        audits.find_rejected_orders(silver.raw(ORDERS), silver.dimensions)
    )
    return quarantined_orders.select(*ORDERS.ids, "reason")


def invalid_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean payments excluded from silver because their order is unknown or rejected."""
    payments = audits.find_invalid_payments(load_silver(spark, data_dir))
    return payments.select("payment_id", "order_id", "amount", "reason")
