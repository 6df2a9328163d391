"""Tests that approximate queries stay within their documented error bounds."""

import pytest

from tests.support import assert_rows_equal, reference_page_rank, collect_rows, run_sql
from tillworks.catalog import QUERIES
from tillworks.definitions import has_definition, inline_dependencies


@pytest.fixture(params=["sample", "awkward_inputs"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(statement: str, data_dir: str) -> list[tuple]:
    return collect_rows(run_sql(inline_dependencies(statement), data_dir))


def assert_close_counts(
    estimated: list[tuple], exact: list[tuple], n_exact: int
) -> None:
    """Assert that the first ``n_exact`` columns are equal and the rest are within 5% or +/-2."""
    assert_rows_equal(
        [row[:n_exact] for row in estimated], [row[:n_exact] for row in exact]
    )
    for estimated_row, exact_row in zip(sorted(estimated), sorted(exact), strict=True):
        assert estimated_row[n_exact:] == pytest.approx(
            exact_row[n_exact:], rel=0.05, abs=2
        )


def test_approx_monthly_kpi_is_within_tolerance(spark, data_dir):
    statement = """-- uses: valid_orders
        SELECT period, count(*), sum(order_amount),
               count(DISTINCT customer_id), count(DISTINCT product_id)
        FROM valid_orders,
             unnest(['all', coalesce(strftime(order_date, '%Y-%m'), 'undated')]) t(period)
        GROUP BY period"""
    estimated = collect_rows(QUERIES["approx_monthly_kpi"](spark, data_dir))
    assert_close_counts(estimated, query_exact_rows(statement, data_dir), 3)


def test_approx_weekly_users_are_within_tolerance(spark, data_dir):
    statement = """-- uses: feed_events
        SELECT date_trunc('week', ds)::DATE, label, count(*), count(DISTINCT ds),
               count(DISTINCT user_id)
        FROM feed_events, unnest([feed, 'any']) t(label)
        WHERE user_id IS NOT NULL
        GROUP BY ALL"""
    estimated = collect_rows(QUERIES["approx_weekly_users"](spark, data_dir))
    assert_close_counts(estimated, query_exact_rows(statement, data_dir), 4)


def test_approx_order_value_quantiles_are_within_rank_error(spark, data_dir):
    statement = """-- uses: valid_orders
        SELECT category, list(order_amount ORDER BY order_amount) FROM valid_orders GROUP BY ALL"""
    amounts_by_category = dict(query_exact_rows(statement, data_dir))
    estimated = collect_rows(QUERIES["approx_order_value_quantiles"](spark, data_dir))
    assert len(estimated) == len(amounts_by_category)
    for category, n_orders, min_amount, *quantiles, max_amount in estimated:
        amounts = amounts_by_category[category]
        assert (n_orders, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = [rank for rank, amount in enumerate(amounts, 1) if amount == value]
            assert (
                min(abs(rank - probability * n_orders) for rank in ranks)
                <= 0.005 * n_orders + 1
            )


def test_approx_hot_products_finds_heavy_hitters(spark, data_dir):
    statement = "SELECT product_id, count(*) FROM feed_views WHERE product_id NOTNULL GROUP BY ALL"
    views = dict(query_exact_rows(statement, data_dir))
    total = sum(views.values())
    reported = collect_rows(QUERIES["approx_hot_products"](spark, data_dir))
    assert {row[0] for row in reported} >= {
        key for key, n in views.items() if n >= 0.005 * total
    }
    for product, estimate, total_views in reported:
        assert views[product] >= 0.004 * total
        assert estimate == pytest.approx(views[product], abs=0.001 * total)
        assert total_views == total


def test_product_view_rank_matches_reference_page_rank(spark, data_dir):
    transitions = query_exact_rows(
        "-- uses: product_moves\nFROM product_moves", data_dir
    )
    ranked = collect_rows(QUERIES["product_view_rank"](spark, data_dir))
    assert {row[0]: row[3] for row in ranked} == pytest.approx(
        reference_page_rank(transitions), rel=0.01
    )
    assert (
        sum(row[1] for row in ranked)
        == sum(row[2] for row in ranked)
        == len(transitions)
    )


APPROXIMATE_QUERIES = [
    name for name in QUERIES if not (has_definition(name) or name.startswith("export_"))
]


@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
def test_approximate_queries_return_no_rows_for_empty_input(spark, empty_inputs, name):
    assert collect_rows(QUERIES[name](spark, empty_inputs)) == []
