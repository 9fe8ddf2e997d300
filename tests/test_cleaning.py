"""Tests for the order of curation steps and for inputs that differ from the declared schema."""

from decimal import Decimal

from pyspark.sql import Observation

from staymetrics.operators.cleaning import curate, curate_with_metrics, to_raw
from staymetrics.operators.frames import create_small_dataframe
from staymetrics.schemas import APARTMENT_ATTRIBUTES
from tests.compare import bag
from tests.made_up import attributes, curated, make_delivered_df

ROWS = [
    attributes(1),
    attributes(1, cityname=" Alder\t"),
    attributes(2, pets_allowed=None),
    attributes(2, pets_allowed=""),
    attributes(2, pets_allowed="False"),
    attributes(3, fee="9.5"),
    attributes(3, fee="9.50"),
    attributes(4, bathrooms="two"),
    attributes(5, address="  ", pets_allowed=None),
    attributes(None),
]


def test_deduplicates_before_filling_nulls_and_casting(spark):
    curated_df = curated(spark, APARTMENT_ATTRIBUTES, ROWS)
    assert bag(curated_df.select("id", "bathrooms", "fee", "pets_allowed")) == {
        (1, 1, Decimal(10), "Cats"): 1,
        (2, 1, Decimal(10), "False"): 2,
        (3, 1, Decimal("9.5"), "Cats"): 2,
        (4, None, Decimal(10), "Cats"): 1,
    }


def test_metrics_count_all_dropped_rows_without_changing_output(spark):
    source_df = make_delivered_df(spark, APARTMENT_ATTRIBUTES, ROWS)
    observation = Observation()
    observed_df = curate_with_metrics(source_df, APARTMENT_ATTRIBUTES, observation)
    assert bag(observed_df) == bag(curate(source_df, APARTMENT_ATTRIBUTES))
    assert observation.get == {
        "rows_read": 10,
        "repeats_dropped": 2,
        "values_filled": 2,
        "incomplete_dropped": 2,
    }


def test_skips_missing_columns_and_keeps_undeclared_columns(spark):
    source_df = create_small_dataframe(
        spark, [("7", " x "), ("8", "")], "id string, `view.from ``roof``` string"
    )
    assert bag(to_raw(source_df, APARTMENT_ATTRIBUTES)) == {(7, "x"): 1, (8, None): 1}
    assert bag(curate(source_df, APARTMENT_ATTRIBUTES)) == {(7, "x"): 1}


def test_casts_typed_database_columns_to_declared_types(spark):
    source_df = create_small_dataframe(
        spark, [(7, 1.5, 12.345)], "id int, bathrooms double, fee double"
    )
    typed_df = to_raw(source_df, APARTMENT_ATTRIBUTES)
    assert typed_df.dtypes == [
        ("id", "bigint"),
        ("bathrooms", "int"),
        ("fee", "decimal(10,2)"),
    ]
    assert bag(typed_df) == {(7, 1, Decimal("12.35")): 1}
