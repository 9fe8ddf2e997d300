"""Tests that partition counts scale with input size to keep task sizes bounded."""

import re
from contextlib import ExitStack
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from staymetrics import catalog
from staymetrics.operators import sizing
from staymetrics.schemas import BOOKINGS, ORIGIN_BOOKINGS, USER_VIEWING
from staymetrics.streaming import replay
from staymetrics.streaming.jobs import STREAMS
from tests.compare import bag
from tests.made_up import booking, view, write_tables
from tests.plans import get_physical_plan


@pytest.fixture
def fewest_partitions(spark, tmp_path_factory, monkeypatch):
    """Provide a function that returns a query's minimum shuffle partitions for an input size."""
    plans = []
    original_init = DataFrameWriter.__init__

    def init_and_record_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    def get_min_partitions(query_name, num_rows):
        bookings = [booking(n, user_id=n) for n in range(num_rows)]
        views = [view(n) for n in range(num_rows)]
        tables = {BOOKINGS: bookings, ORIGIN_BOOKINGS: bookings, USER_VIEWING: views}
        data_dir = write_tables(tmp_path_factory.mktemp("sized"), tables)
        plans.clear()
        plans.append(get_physical_plan(catalog.queries()[query_name](spark, data_dir)))
        return min(
            map(int, re.findall(r"hashpartitioning\(.*, (\d+)\), ", "\n".join(plans)))
        )

    monkeypatch.setattr(DataFrameWriter, "__init__", init_and_record_plan)
    monkeypatch.setattr(sizing, "TASK_BYTES", 2**15)
    return get_min_partitions


def replay_stream(spark, base_dir, name, tables):
    """Replay a stream and return its output rows and state store partition count."""
    job = replay.replay(
        spark, STREAMS[name], write_tables(base_dir, tables), f"{base_dir}/job", 1
    )
    return bag(job.read()), len(
        list((base_dir / "job/checkpoint/state/0").glob("[0-9]*"))
    )


def test_overlapping_small_tasks_contexts_restore_session_config(spark):
    original_conf = spark.conf.getAll
    first_stack = ExitStack()
    second_stack = ExitStack()
    for stack in (first_stack, second_stack):
        stack.enter_context(sizing.small_tasks(spark.range(1)))
    first_stack.close()
    with second_stack:
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(
            sizing.TASK_BYTES
        )
    assert spark.conf.getAll == original_conf


def test_state_partitions_scale_with_rows_regardless_of_compression(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(replay, "HISTORY_ROWS_PER_PARTITION", 30)
    daily_views, partitions = replay_stream(
        spark, tmp_path, "daily_listing_views", {USER_VIEWING: [view()] * 300}
    )
    assert daily_views == {(1, date(2021, 3, 1), 300, 0, 1): 1}
    assert partitions == 10


def test_export_comparison_partitions_scale_with_input_size(fewest_partitions):
    small, large = (
        fewest_partitions("exported_booking_differences", n) for n in (10, 20_000)
    )
    assert large >= 2 * small


def test_conversion_funnel_partitions_scale_with_input_size(fewest_partitions):
    small, large = (
        fewest_partitions("view_to_booking_conversion", n) for n in (10, 20_000)
    )
    assert large >= 2 * small


def test_wide_rows_get_more_state_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(replay, "HISTORY_ROWS_PER_PARTITION", 24)
    bookings = [booking(n) for n in range(90)]
    customers, partitions = replay_stream(
        spark, tmp_path, "repeat_customers", {BOOKINGS: bookings}
    )
    assert customers == {(1, 90, 89, date(2021, 3, 1), date(2021, 3, 1)): 1}
    assert partitions == 10
