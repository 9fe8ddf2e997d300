"""Tests that sketch-based estimates match the exact results within their error bounds."""

import math

import pytest

from staymetrics import catalog
from staymetrics.analytics.queries import (
    approx_booking_price_quartiles,
    approx_unique_viewers,
)
from staymetrics.quality.queries import approx_distinct_values
from tests.compare import run_sql


@pytest.fixture(params=["awkward", "empty", pytest.param(None, id="generated")])
def data_dir(request, folder_of):
    return folder_of(request.param or request.config.getoption("--accuracy-tables"))


def run_reference_sql(data_dir, sql, *query_names):
    """Substitute the named queries for the {} placeholders, run the SQL and return its rows."""
    table = run_sql(
        data_dir,
        sql.format(*(f"({catalog.build_query_sql(name)})" for name in query_names)),
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_counts_exact_and_estimates_near(actual_df, expected, abs_tol):
    estimates = {row[:-1]: row[-1] for row in actual_df.collect()}
    assert estimates == pytest.approx(
        {row[:-1]: row[-1] for row in expected}, rel=0.05, abs=abs_tol
    )


def test_price_quartiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dir
):
    sql = """
        SELECT cityname, list(total_price ORDER BY total_price)
        FROM {} LEFT JOIN {} USING (apartment_id) WHERE total_price IS NOT NULL GROUP BY ALL
    """
    prices_by_city = dict(
        run_reference_sql(data_dir, sql, "curated_bookings", "listing_cities")
    )
    actual_rows = approx_booking_price_quartiles(spark, data_dir).collect()
    assert len(actual_rows) == len(prices_by_city)
    for city, count, *quartiles in actual_rows:
        assert count == len(prices_by_city[city])
        for prob, quartile in zip([0.25, 0.5, 0.75], quartiles):
            min_rank = math.floor((prob - 0.01) * count)
            max_rank = math.ceil((prob + 0.01) * count)
            assert quartile in prices_by_city[city][max(min_rank - 1, 0) : max_rank]
