import math

import pytest
from pyspark.sql import functions as F

from meterloom import Settings, schemas
from meterloom.plans.ingest.curation import curate
from meterloom.plans.metering import billing, flow
from meterloom.plans.metering.hourly import device_hours
from meterloom.plans.metering.queries import top_devices_by_usage
from meterloom.sources.tables import empty_dataframe, read_feed, read_table
from tests.builders import (
    HOUR,
    at,
    batches,
    make_readings_df,
    make_rate_card_df,
    reading,
    registry,
    sample,
    make_batch,
)
from tests.compare import assert_frames_equal, get_physical_plan, collect_sorted_rows

METERING_COLUMNS = ("delivered_units", "active_seconds")


def test_delivered_units_are_trapezoidal_integral_of_rate(spark):
    readings = make_readings_df(
        spark, sample(0, value=50.0, rate=10.0), sample(10, value=60.0, rate=20.0)
    )
    assert collect_sorted_rows(device_hours(readings)) == [
        ("d1", "s1", "pump", at(0), 2, 55.0, 50.0, 60.0, 150.0, 10)
    ]


def test_timestamps_are_floored_to_seconds_unless_disabled(spark):
    readings = make_readings_df(spark, sample(60.95), sample(120.293))
    assert collect_sorted_rows(device_hours(readings), *METERING_COLUMNS) == [
        (60.0, 60)
    ]
    exact_hourly = device_hours(readings, Settings(whole_seconds=False))
    assert collect_sorted_rows(exact_hourly, *METERING_COLUMNS) == [
        (pytest.approx(59.343), 59)
    ]


def test_interval_across_hour_boundary_counts_only_in_continuous_metering(spark):
    readings = make_readings_df(
        spark, sample(HOUR - 10, rate=0.0), sample(HOUR + 10, rate=2.0)
    )
    assert collect_sorted_rows(device_hours(readings), *METERING_COLUMNS) == [
        (0.0, 0),
        (0.0, 0),
    ]
    assert collect_sorted_rows(
        flow.compute_continuous_hourly_usage(readings), *METERING_COLUMNS
    ) == [(5.0, 10.0), (15.0, 10.0)]


@pytest.mark.parametrize(
    "rates", [(1.0, 1.0, None), (math.nan, 1.0, 1.0), (math.inf, -math.inf)]
)
def test_hour_with_undefined_integral_is_billed_as_zero(spark, rates):
    hourly = device_hours(
        make_readings_df(spark, *(sample(n, rate=rate) for n, rate in enumerate(rates)))
    )
    assert collect_sorted_rows(hourly, "delivered_units") == [(None,)]
    assert collect_sorted_rows(
        billing.compute_billing(hourly, make_rate_card_df(spark)), "amount"
    ) == [(0.0,)]
    assert collect_sorted_rows(
        billing.find_unbilled_hours(hourly, make_rate_card_df(spark)), "reason"
    ) == [("no_rate",)]


def test_active_seconds_use_state_at_interval_start(spark):
    readings = make_readings_df(
        spark, sample(0, state="IDLE"), sample(10), sample(25, state="IDLE")
    )
    assert collect_sorted_rows(device_hours(readings), "active_seconds") == [(15,)]


def test_timestamp_ties_keep_array_order_and_site_comes_from_first_reading(spark):
    raw_batches = batches(
        spark,
        make_batch("b1", [reading(0, rate=1.0), reading(0, rate=3.0)], site_id=None),
        make_batch("b0", [reading(10, rate=5.0)]),
    )
    hourly = device_hours(curate(raw_batches, registry(spark)))
    assert collect_sorted_rows(hourly, "site_id", "delivered_units") == [(None, 40.0)]


def test_billing_credits_reverse_flow_and_excludes_unpriced_types(spark):
    samples = [
        sample(second, rate=-2.0, device_id=device_type, device_type=device_type)
        for device_type in ("pump", "free", "unlisted")
        for second in (0, 10)
    ]
    billed = billing.compute_billing(
        device_hours(make_readings_df(spark, *samples)),
        make_rate_card_df(spark, pump=0.5, free=None),
    )
    assert collect_sorted_rows(billed) == [("s1", at(0), "pump", -20.0, -10.0, "EUR")]


def test_directional_flow_splits_interval_at_zero_crossing(spark):
    readings = make_readings_df(spark, sample(0, rate=3.0), sample(40, rate=-1.0))
    assert collect_sorted_rows(
        flow.compute_directional_flow(readings), "forward_units", "reverse_units"
    ) == [(45, 5)]


def test_as_of_billing_matches_standard_billing_without_rate_changes(
    spark, awkward_dir
):
    hourly = device_hours(read_feed(spark, awkward_dir))
    rate_card = read_table(spark, awkward_dir, "rate_card")
    as_of_billing = billing.compute_billing_as_of(
        hourly, rate_card, empty_dataframe(spark, schemas.RATE_CHANGES)
    )
    assert_frames_equal(
        as_of_billing.select(*schemas.BILLING.names),
        billing.compute_billing(hourly, rate_card),
    )


def test_hourly_aggregates_are_independent_of_row_order_and_partitioning(
    spark, awkward_dir
):
    readings = read_feed(spark, awkward_dir)
    shuffled = readings.repartition(5, "reading_id").sortWithinPartitions(
        F.hash("reading_id")
    )
    assert_frames_equal(device_hours(shuffled), device_hours(readings))


def test_top_devices_query_prunes_columns_and_pushes_down_filters_and_limit(
    spark, awkward_dir
):
    plan = get_physical_plan(top_devices_by_usage(spark, awkward_dir), "formatted")
    assert "PushedFilters: [IsNotNull(device_id), IsNotNull(ts)]" in plan
    assert (
        "<reading_id:bigint,batch_id:string,device_id:string,ts:timestamp,rate:double>"
        in plan
    )
    assert "row_number(), 10, Partial" in plan
