"""Entry points that train and apply each model on a directory of input tables.

Each takes a cutoff date. Earlier rows are used for training and later rows for evaluation.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks.analytics.customers import rfm_measures
from tillworks.analytics.queries import REPORT_DAY
from tillworks.feeds import VIEWS
from tillworks.models import forecast, propensity, recommendations, segments
from tillworks.retail.queries import load_silver
from tillworks.sources.inputs import Inputs

LAST_QUARTER = date(2025, 10, 1)
LAST_FOUR_WEEKS = date(2025, 12, 4)
LAST_FORTNIGHT = date(2025, 12, 18)


def cart_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_FORTNIGHT
) -> DataFrame:
    """Predict the add-to-cart probability of each page view on or after the cutoff."""
    return propensity.cart_propensity(Inputs(spark, data_dir).feed(VIEWS), cutoff)


def payment_failure_risk(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_QUARTER
) -> DataFrame:
    """Predict failure probability from amount and method for payments on or after the cutoff."""
    return propensity.payment_failure_risk(
        load_silver(spark, data_dir).payments(), cutoff
    )


def customer_repurchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_QUARTER
) -> DataFrame:
    """Predict each customer's probability of ordering again within 90 days of the cutoff."""
    return propensity.repurchase_chance(load_silver(spark, data_dir).sales(), cutoff)


def customer_segments(
    spark: SparkSession, data_dir: str, cutoff: date = REPORT_DAY
) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    rfm = load_silver(spark, data_dir).per_customer(partial(rfm_measures, day=cutoff))
    return segments.segment_customers(rfm)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_QUARTER
) -> DataFrame:
    """Recommend ten products per customer, excluding those they ordered before the cutoff."""
    orders = load_silver(spark, data_dir).sales()
    return recommendations.recommend(orders.filter(col("order_date") < cutoff))


def category_sales_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_FOUR_WEEKS
) -> DataFrame:
    """Return forecast and actual daily orders per category for four weeks from the cutoff."""
    return forecast.forecast_orders(load_silver(spark, data_dir).sales(), cutoff)
