"""Analytics queries that run directly on a directory of input tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics import customers, payments, products, sales
from tillworks.entities import CUSTOMERS, PAYMENTS, PRODUCTS
from tillworks.feeds import VIEWS
from tillworks.retail.gold import product_totals
from tillworks.retail.queries import load_silver
from tillworks.sources.inputs import Inputs

# Default as-of date for the customer and receivables reports.
REPORT_DAY = date(2026, 1, 1)


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily category revenue with 7-day average, month to date and week-over-week ratio."""
    return sales.sales_trend(load_silver(spark, data_dir).sales())


def category_margin_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, cost of goods and margin by subcategory, category and grand total."""
    product_columns = ("category", "subcategory", "cost")
    return sales.margin_rollup(
        load_silver(spark, data_dir).sales(product_columns=product_columns)
    )


def discount_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare items and margin per order across discount levels within each category."""
    product_columns = ("category", "cost")
    return sales.discount_effect(
        load_silver(spark, data_dir).sales(product_columns=product_columns)
    )


def region_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, customers, products and revenue by customer city, state and country."""
    return sales.region_rollup(
        load_silver(spark, data_dir).sales(customer_columns=sales.REGION_COLUMNS)
    )


def approx_monthly_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly and overall KPIs with approximate distinct customer and product counts."""
    return sales.monthly_kpi(load_silver(spark, data_dir).sales())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median, p90 and p99 order value per category."""
    return sales.order_value_quantiles(load_silver(spark, data_dir).sales())


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products per month and category, with their revenue share."""
    return products.best_sellers(load_silver(spark, data_dir).sales())


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue rank, cumulative share and ABC class of each product sold."""
    return products.classify_abc(
        load_silver(spark, data_dir).per_product(product_totals)
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that customers order on the same day, with confidence and lift."""
    return products.find_co_purchased_pairs(load_silver(spark, data_dir).sales())


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size in customers' purchase histories."""
    return products.find_frequent_itemsets(load_silver(spark, data_dir).sales())


def product_interest_vs_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's views and cart adds with its orders over the views feed's dates."""
    silver = load_silver(spark, data_dir)
    views = Inputs(spark, data_dir).feed(VIEWS)
    return products.interest_vs_sales(silver.clean(PRODUCTS), views, silver.sales())


def approx_hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with at least 0.5% of all views, with approximate view counts."""
    return products.find_frequently_viewed_products(Inputs(spark, data_dir).feed(VIEWS))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention and revenue for each first-purchase cohort."""
    return customers.cohort_retention(load_silver(spark, data_dir).sales())


def customer_rfm(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    measures = load_silver(spark, data_dir).per_customer(
        partial(customers.rfm_measures, day=day)
    )
    return customers.rfm_scores(measures)


def monthly_revenue_bridge(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Break down monthly revenue change into acquisition, churn, expansion and contraction."""
    return customers.revenue_bridge(load_silver(spark, data_dir).sales(), day)


def second_order_curve(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Estimate the time to a customer's second order, accounting for right-censoring."""
    return customers.second_order_curve(load_silver(spark, data_dir).sales(), day)


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated order's sequence number in its customer's order history."""
    return customers.order_sequence(load_silver(spark, data_dir).sales())


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that likely belong to one person, linked by current or historical emails."""
    inputs = Inputs(spark, data_dir)
    updates = inputs.table("customer_updates").drop("delivered_on")
    return customers.resolve_identities(inputs.raw(CUSTOMERS).unionByName(updates))


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paid amount and outstanding balance for each order."""
    silver = load_silver(spark, data_dir)
    return payments.reconcile(silver.sales(), silver.clean(PAYMENTS))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders charged in full more than once on the same day, with the amount to refund."""
    silver = load_silver(spark, data_dir)
    return payments.double_charges(silver.sales(), silver.clean(PAYMENTS))


def receivables_ageing(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return each customer's outstanding balance, bucketed by order age."""
    silver = load_silver(spark, data_dir)
    return payments.receivables_aging(silver.sales(), silver.clean(PAYMENTS), day)


def payment_retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recovery rate and time to recovery for orders whose first payment failed."""
    return payments.retry_recovery(load_silver(spark, data_dir).payments())
