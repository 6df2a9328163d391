"""Compare models with naive baselines on holdout data and check for leakage past the cutoff."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.support import assert_rows_equal, collect_rows, run_sql, sample_dir
from tillworks.catalog import QUERIES
from tillworks.definitions import load_definition, inline_dependencies
from tillworks.feeds import VIEWS
from tillworks.models import forecast, propensity, queries, recommendations, segments
from tillworks.models.recommendations import SHRINKAGE, RULE_WEIGHT, SIGNIFICANCE
from tillworks.operators.frames import literal_frame
from tillworks.retail.queries import load_silver
from tillworks.sources.inputs import Inputs
from tillworks.sources.scratch import materialize


def query_to_pandas(name: str, spark, data_dir: str) -> pd.DataFrame:
    return QUERIES[name](spark, data_dir).toArrow().to_pandas()


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    u_statistic = scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2
    return u_statistic / (n_positive * n_negative)


def assert_beats_baseline(
    labels: pd.Series, probability: pd.Series, baseline: pd.Series, tolerance: float = 0
):
    """Assert AUC exceeds the baseline's minus ``tolerance`` and Brier score beats the best constant."""
    assert len(labels) >= 1000
    assert (
        area_under_curve(labels, probability)
        > area_under_curve(labels, baseline) - tolerance
    )
    assert ((probability - labels) ** 2).mean() < labels.var(ddof=0)


def test_cart_propensity_beats_scroll_depth_baseline(spark, sample):
    views = query_to_pandas("cart_propensity", spark, sample).dropna(
        subset="added_to_cart"
    )
    baseline = views.scroll_depth_percent.fillna(0)
    assert_beats_baseline(views.added_to_cart.astype(bool), views.probability, baseline)


def test_payment_failure_risk_beats_amount_baseline(spark, sample):
    silver_payments = run_sql(load_definition("silver_payments"), sample).to_pandas()
    payments = query_to_pandas("payment_failure_risk", spark, sample).merge(
        silver_payments, validate="1:1"
    )
    assert (payments.payment_date >= queries.LAST_QUARTER).all()
    assert_beats_baseline(payments.failed, payments.probability, payments.amount)


def test_repurchase_model_is_comparable_to_recency_baseline(spark, sample):
    customers = query_to_pandas("customer_repurchase_model", spark, sample)
    assert_beats_baseline(
        customers.repurchased, customers.probability, -customers.recency_days, 0.02
    )


@pytest.mark.parametrize(
    "name", ["cart_propensity", "payment_failure_risk", "customer_repurchase_model"]
)
def test_edge_case_rows_get_valid_probabilities(spark, awkward_inputs, name):
    probability = query_to_pandas(name, spark, awkward_inputs).probability
    assert len(probability) > 0
    assert probability.between(0, 1).all()


def test_post_cutoff_labels_do_not_leak_into_cart_propensity(spark, sample):
    views_df = Inputs(spark, sample).feed(VIEWS)
    cutoff = queries.LAST_FORTNIGHT
    flipped_df = views_df.withColumn(
        "added_to_cart", col("added_to_cart") == (col("ds") < cutoff)
    )
    scored_dfs = [
        propensity.cart_propensity(df, cutoff) for df in (views_df, flipped_df)
    ]
    assert_rows_equal(*(df.drop("added_to_cart") for df in scored_dfs))


@pytest.mark.parametrize(
    ("model", "outcome"),
    [
        (propensity.repurchase_chance, "repurchased"),
        (forecast.forecast_orders, "actual_orders"),
    ],
)
def test_post_cutoff_orders_do_not_leak_into_predictions(spark, sample, model, outcome):
    orders_df = load_silver(spark, sample).sales()
    cutoff = queries.LAST_QUARTER
    train_df = orders_df.where(col("order_date") < cutoff)
    assert_rows_equal(
        model(orders_df, cutoff).drop(outcome), model(train_df, cutoff).drop(outcome)
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segmentation_converges_to_compact_clusters(spark, scale):
    customers = query_to_pandas("customer_segments", spark, sample_dir(scale))
    log_features = np.log1p(customers[["recency_days", "frequency", "monetary"]])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers.segment).mean()
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert (
        distances[customers.index, customers.segment].sum()
        <= 0.4 * scaled_features.size
    )


def test_segmentation_recovers_five_clusters_with_constant_feature(spark):
    profiles = [(400, 0.0), (1, 9.0), (300, 200.0), (2, 5e3), (200, 1e6)]
    customers = [(n % 5, profiles[n % 5][0], 1, profiles[n % 5][1]) for n in range(40)]
    schema = "kind int, recency_days int, frequency bigint, monetary double"
    segmented_df = segments.segment_customers(literal_frame(spark, customers, schema))
    assert_rows_equal(
        segmented_df.select("kind", "segment").distinct(), [(n, n) for n in range(5)]
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recommendations_beat_popularity_baseline(spark, scale):
    data_dir = sample_dir(scale)
    statement = f"""-- uses: valid_orders
        SELECT DISTINCT customer_id, product_id, order_date >= '{queries.LAST_QUARTER}' AS later
        FROM valid_orders WHERE order_date NOTNULL"""
    orders = run_sql(inline_dependencies(statement), data_dir).to_pandas()
    join_keys = ["customer_id", "product_id"]
    train_orders = orders[~orders.later]
    holdout_pairs = set(
        orders[orders.later][join_keys].itertuples(index=False, name=None)
    )
    purchases_by_customer = train_orders.groupby("customer_id").product_id.agg(set)
    best_sellers = (
        train_orders.groupby("product_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline_pairs = {
        (customer, product)
        for customer, purchased in purchases_by_customer.items()
        for product in [
            item
            for item in best_sellers[: len(purchased) + 10]
            if item not in purchased
        ][:10]
    }

    recs = query_to_pandas("product_recommendations", spark, data_dir).sort_values(
        "position"
    )
    recs_by_customer = recs.groupby("customer_id")
    assert recs_by_customer.position.agg(list).to_dict() == dict.fromkeys(
        purchases_by_customer.index, list(range(1, 11))
    )
    assert recs_by_customer.score.is_monotonic_decreasing.all()
    assert recs.merge(train_orders, on=join_keys).empty
    recommended_pairs = set(recs[join_keys].itertuples(index=False, name=None))
    assert len(recommended_pairs) == len(recs)
    assert len(recommended_pairs & holdout_pairs) > len(baseline_pairs & holdout_pairs)


def test_filtering_rules_by_significance_does_not_reduce_hits(spark):
    sales_df = materialize(load_silver(spark, sample_dir("sf0.1")).sales())
    join_keys = ["customer_id", "product_id"]
    is_holdout = sales_df.order_date >= queries.LAST_QUARTER

    def count_hits(significance: float) -> int:
        recs_df = recommendations.recommend(
            sales_df.where(~is_holdout), significance=significance
        )
        return recs_df.join(sales_df.where(is_holdout), join_keys, "left_semi").count()

    assert count_hits(SIGNIFICANCE) >= count_hits(float("-inf"))


def make_orders(spark, histories: list[list[int]]):
    """Build a DataFrame of same-day orders from purchase histories, numbering customers from 1."""
    purchases = [
        (customer, product, queries.LAST_QUARTER)
        for customer, products in enumerate(histories, 1)
        for product in products
    ]
    return literal_frame(
        spark, purchases, "customer_id int, product_id int, order_date date"
    )


def test_recommends_all_unpurchased_products_when_fewer_than_k_remain(spark):
    orders_df = make_orders(spark, [[10, 11, 12], [10, 10]])
    assert_rows_equal(
        recommendations.recommend(orders_df).drop("score"), [(2, 1, 11), (2, 2, 12)]
    )


def test_co_purchased_niche_product_outranks_best_seller(spark, as_if_large):
    other_histories = [[product] for product in range(100, 300)]
    orders_df = make_orders(
        spark, [[20], [30], *[[20, 21]] * 4, *[[10]] * 9, *other_histories]
    )
    top_recs_df = recommendations.recommend(orders_df, k=1).where("customer_id <= 2")
    assert_rows_equal(
        top_recs_df.select("customer_id", "product_id"), [(1, 21), (2, 10)]
    )


def test_recommendations_match_brute_force_scoring(spark, as_if_large):
    rng, catalog = random.Random(4), range(40)
    product_pools = rng.choices([catalog[:8], catalog], k=99)
    histories = [rng.sample(pool, rng.randint(1, 5)) for pool in product_pools]
    histories.append(list(catalog[2:]))
    purchases = [
        (customer, product, date(2025, 1, 1) + timedelta(days=day))
        for customer, products in enumerate(histories)
        for day, product in enumerate(products)
    ]
    buyer_counts = Counter(product for _, product, _ in purchases)
    pair_counts = Counter(
        frozenset(pair) for products in histories for pair in pairwise(products)
    )

    def compute_confidence(antecedent: int, consequent: int) -> float:
        adjusted_count = pair_counts[frozenset((antecedent, consequent))] - 1
        expected_count = (
            2 * buyer_counts[antecedent] * buyer_counts[consequent] / len(purchases)
        )
        is_significant = (
            adjusted_count > expected_count + SIGNIFICANCE * expected_count**0.5
        )
        return (
            is_significant * adjusted_count / (2 * buyer_counts[antecedent] + SHRINKAGE)
        )

    def compute_score(purchased: list[int], product: int) -> float:
        total_confidence = sum(
            compute_confidence(antecedent, product) for antecedent in purchased
        )
        return buyer_counts[product] / len(
            purchases
        ) + RULE_WEIGHT * total_confidence / (len(purchased) + 2)

    expected = []
    for customer, purchased in enumerate(histories):
        scores = sorted(
            (
                compute_score(purchased, candidate)
                for candidate in buyer_counts.keys() - purchased
            ),
            reverse=True,
        )
        expected += [
            (customer, position, score) for position, score in enumerate(scores[:3], 1)
        ]
    orders_df = literal_frame(
        spark, purchases, "customer_id int, product_id int, order_date date"
    )
    assert_rows_equal(
        recommendations.recommend(orders_df, k=3).drop("product_id"), expected
    )


def test_low_confidence_best_seller_rules_are_scored_without_join_explosion(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(recommendations, "OWNED_PER_HEAT", 2)
    histories = [[0, niche, niche + 1000] for niche in range(10, 310) for _ in range(4)]
    histories += [[0, niche] for niche in range(10, 310) for _ in range(niche % 5)]
    histories += [[0, 1, niche + 1000] for niche in range(10, 310)]
    histories += [[product] for product in range(320, 370) for _ in range(product)]
    purchases = [
        (customer, product, date(2025, 1, day))
        for customer, products in enumerate(histories)
        for day, product in enumerate(products, 1)
    ]
    buyer_counts = Counter(product for _, product, _ in purchases)
    popularity = np.array([buyer_counts[product] for product in range(1310)]) / len(
        purchases
    )
    confidence = np.zeros((len(popularity), len(popularity)))
    pair_counts = Counter(
        pair
        for purchased in histories
        for pair in pairwise(purchased + purchased[-2::-1])
    )
    for (antecedent, consequent), count in pair_counts.items():
        expected_count = 2 * buyer_counts[antecedent] * popularity[consequent]
        if count - 1 > expected_count + SIGNIFICANCE * expected_count**0.5:
            confidence[antecedent, consequent] = (count - 1) / (
                2 * buyer_counts[antecedent] + SHRINKAGE
            )
    expected = []
    for customer, purchased in enumerate(histories):
        scores = popularity + RULE_WEIGHT * confidence[purchased].sum(axis=0) / (
            len(purchased) + 2
        )
        top_scores = np.sort(np.delete(scores, purchased))[::-1][:2].tolist()
        expected += [
            (customer, position, score) for position, score in enumerate(top_scores, 1)
        ]

    joined_dfs = []

    def spy_on_join(join_fn):
        def wrapper(*args, **kwargs):
            joined_dfs.append(join_fn(*args, **kwargs))
            return joined_dfs[-1]

        return wrapper

    for name in ("lookup", "salted_join"):
        monkeypatch.setattr(
            recommendations, name, spy_on_join(getattr(recommendations, name))
        )
    orders_df = literal_frame(
        spark, purchases, "customer_id int, product_id int, order_date date"
    )
    assert_rows_equal(
        recommendations.recommend(orders_df, k=2).drop("product_id"), expected
    )
    cross_join_size = buyer_counts[0] * np.count_nonzero(confidence[0])
    assert max(df.count() for df in joined_dfs) < 5 * len(purchases) < cross_join_size


def test_forecast_captures_weekly_seasonality_and_ignores_spikes_and_undated_orders(
    spark,
):
    monday = date(2025, 12, 1)
    days = [monday - timedelta(days=days_ago) for days_ago in range(1, 71)]
    regular_orders = [
        (None, day) for day in days for _ in range(30 if day.weekday() >= 5 else 10)
    ]
    spike_orders = [
        order for order in regular_orders if order[1] >= monday - timedelta(days=7)
    ] * 5
    edge_cases = [
        ("Rare", days[-1]),
        ("Undated", None),
        ("Later", monday),
        (None, monday),
    ]
    orders_df = literal_frame(
        spark,
        regular_orders + spike_orders + edge_cases,
        "category string, order_date date",
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(forecast.forecast_orders(orders_df, monday, days=7))
    }
    assert Counter(category for category, _ in actual) == {None: 7, "Rare": 7}
    assert actual[None, monday] == (1, pytest.approx(10, rel=0.01))
    assert actual[None, monday + timedelta(days=6)] == (0, pytest.approx(30, rel=0.01))
    assert actual["Rare", monday] == (0, 0)


def test_forecast_error_is_at_least_10_percent_below_recent_mean_baseline(spark):
    data_dir = sample_dir("sf0.1")
    cutoff = queries.LAST_FOUR_WEEKS
    statement = f"""-- uses: valid_orders
        SELECT category, count_if(order_date >= DATE '{cutoff}' - 28) / 28 AS recent_mean
        FROM valid_orders WHERE order_date < '{cutoff}' GROUP BY ALL"""
    recent_means = run_sql(inline_dependencies(statement), data_dir).to_pandas()
    forecasts = query_to_pandas("category_sales_forecast", spark, data_dir).merge(
        recent_means
    )
    assert len(forecasts) == 28 * len(recent_means)
    assert (forecasts.forecast_orders >= 0).all()
    errors = (
        forecasts[["forecast_orders", "recent_mean"]]
        .sub(forecasts.actual_orders, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_orders <= 0.9 * errors.recent_mean
