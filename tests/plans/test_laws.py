"""Invariants that must hold within and across query results for any input data."""

import functools

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, lit

from meterloom import schemas
from meterloom.catalogue import discover_queries
from meterloom.plans.ingest.curation import curate, deduplicate_batches
from meterloom.plans.metering import billing, flow
from meterloom.plans.metering.hourly import device_hours, aggregate_hourly_from_batches
from meterloom.plans.signals.outliers import detect_mahalanobis_outliers
from meterloom.settings import DEFAULT_CUTOFF
from meterloom.sources.tables import empty_dataframe, read_feed, read_table, read_tables
from tests.compare import assert_frames_equal, load_readings_as_pandas


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def result(spark, tables_dir):
    @functools.cache
    def run_query(name):
        result_pdf = discover_queries()[name](spark, tables_dir).toArrow().to_pandas()
        assert len(result_pdf) > 0
        return result_pdf

    return run_query


def test_dedup_counts_all_copies_and_ignores_row_order_and_retries(
    spark, tables_dir, result
):
    batches, devices = read_tables(spark, tables_dir, "raw_batches", "devices")
    assert result("batch_dedup")["copies"].sum() == batches.count()
    headers = batches.drop("readings")
    assert_frames_equal(
        deduplicate_batches(headers.orderBy(desc("line_number"))),
        deduplicate_batches(headers),
    )
    retries = batches.withColumn("source_file", concat(lit("z"), "source_file"))
    assert_frames_equal(
        curate(retries.union(batches), devices), curate(batches, devices)
    )


def test_dq_summary_reconciles_with_audit_and_anomalies(result):
    summary = result("dq_summary").iloc[0]
    anomalies = result("dq_anomalies")
    dropped_count = result("precommissioning_audit")["dropped_readings"].sum()
    assert summary["pre_commissioning_dropped"] == dropped_count
    for severity, rules in {"error": ("r1", "r4"), "warning": ("r2", "r3")}.items():
        rule_total = sum(summary[f"anomalies_{rule}"] for rule in rules)
        assert summary[f"anomalies_{severity}"] == rule_total
        assert (anomalies["severity"] == severity).sum() == rule_total


def test_invoices_and_exposures_reconcile_with_hourly_billing(result):
    hourly_billing = result("hourly_billing").assign(
        day_utc=lambda pdf: pdf["hour_utc"].dt.date
    )
    group_keys_by_query = {
        "monthly_site_invoice": ["currency"],
        "billing_anomaly_exposure": ["site_id", "day_utc", "currency"],
    }
    for name, keys in group_keys_by_query.items():
        totals = (
            dict(pdf.groupby(keys)["amount"].sum())
            for pdf in (result(name), hourly_billing)
        )
        assert next(totals) == pytest.approx(next(totals))


def test_as_of_billing_matches_standard_billing_without_rate_changes(spark, tables_dir):
    hourly = aggregate_hourly_from_batches(
        *read_tables(spark, tables_dir, "raw_batches", "devices")
    )
    rate_card = read_table(spark, tables_dir, "rate_card")
    as_of_billing = billing.compute_billing_as_of(
        hourly, rate_card, empty_dataframe(spark, schemas.RATE_CHANGES)
    )
    assert_frames_equal(
        as_of_billing.select(*schemas.BILLING.names),
        billing.compute_billing(hourly, rate_card),
    )


def test_net_flow_equals_metered_usage(spark, tables_dir):
    readings = read_feed(spark, tables_dir).where(F.abs("rate") < float("inf"))
    flows = flow.compute_directional_flow(readings).toArrow().to_pandas()
    flows = flows.set_index(["device_id", "day_utc"])
    hourly = device_hours(readings).toArrow().to_pandas()
    metered = hourly.groupby(["device_id", hourly["hour_utc"].dt.date])[
        "delivered_units"
    ].sum()
    assert dict(flows["forward_units"] - flows["reverse_units"]) == pytest.approx(
        dict(metered)
    )


def test_covered_seconds_never_exceed_one_hour(result):
    assert result("continuous_metering")["covered_seconds"].between(0, 3600).all()


def test_downsampling_sets_each_flag_once_per_device_hour(result):
    chart = result("chart_downsample")
    hourly_flags = chart.select_dtypes(bool).groupby(
        [chart["device_id"], chart["ts"].dt.floor("h")]
    )
    assert (
        hourly_flags.sum().to_numpy().tolist() == [[1, 1, 1, 1]] * hourly_flags.ngroups
    )
    assert hourly_flags.size().between(1, 4).all()


def test_registry_validity_periods_do_not_overlap_per_device(result):
    history = result("registry_history").sort_values(["device_id", "version_no"])
    has_previous = history["version_no"] > 1
    assert (
        has_previous.any()
        and (history["valid_from"] >= history["valid_to"].shift())[has_previous].all()
    )


def test_consecutive_episodes_have_different_states(result):
    episodes = result("state_episodes").sort_values(["device_id", "episode_no"])
    states = episodes["state"].fillna("no state")
    assert (states != states.shift())[episodes["episode_no"] > 1].all()


def test_mahalanobis_outliers_are_invariant_to_unit_conversion(spark, data_root):
    readings = read_feed(spark, f"{data_root}/sf0.01")
    conversions = {
        "rate": col("rate") * 3600,
        "temperature": col("temperature") * 1.8 + 32,
    }
    outliers = detect_mahalanobis_outliers(readings, DEFAULT_CUTOFF)
    assert outliers.count() > 0
    assert_frames_equal(
        detect_mahalanobis_outliers(readings.withColumns(conversions), DEFAULT_CUTOFF),
        outliers,
    )


def test_spike_count_does_not_increase_with_threshold(result):
    sweep = result("spike_threshold_sweep").sort_values("threshold")
    assert sweep.groupby("history_rows")["hits"].is_monotonic_decreasing.all()


def test_trailing_baseline_requires_thirty_prior_readings(result, tables_dir):
    readings = load_readings_as_pandas(tables_dir, "device_id").sort_values(
        ["ts", "batch_id", "reading_id"]
    )
    prior_counts = readings.set_index("reading_id").groupby("device_id").cumcount()
    assert (
        prior_counts[
            result("trailing_baseline").dropna(subset="mu")["reading_id"]
        ].min()
        == 30
    )


def test_ewma_stays_within_running_min_and_max(result, tables_dir):
    readings = load_readings_as_pandas(tables_dir).merge(
        result("value_ewma")[["reading_id", "smoothed"]]
    )
    readings = readings.sort_values(["ts", "batch_id", "reading_id"])
    values = readings.groupby("device_id")["value"]
    assert readings["smoothed"].between(values.cummin(), values.cummax()).all()
