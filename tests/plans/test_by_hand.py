"""Test queries on small inputs against manually computed results."""

from datetime import date

import pytest

from meterloom.catalogue import discover_queries
from meterloom.operators.hot_keys import GROUP_ROWS_OPTION
from meterloom.plans.ingest import curation
from tests.builders import HOUR, at, device, reading, sample, make_batch, write_tables
from tests.compare import collect_sorted_rows

DAY = 24 * HOUR
SEPTEMBER_30 = date(2025, 9, 30)
OCTOBER_1 = date(2025, 10, 1)
RATE_CARD = [
    {"device_type": "pump", "unit_price": 0.5, "currency": "EUR"},
    {"device_type": "fan", "unit_price": 2.0, "currency": "EUR"},
    {"device_type": "oven", "unit_price": 3.0, "currency": "CHF"},
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on raw batches, flat readings and any other tables."""

    def run_query(name, batches=(), samples=(), **tables):
        tables = {"devices": [device()], "rate_card": RATE_CARD} | tables
        raw_batches = [
            {"source_file": "a", "line_number": n, **b} for n, b in enumerate(batches)
        ]
        flat_readings = [{"reading_id": n, **row} for n, row in enumerate(samples)]
        tables_dir = write_tables(
            tmp_path, raw_batches=raw_batches, flat_readings=flat_readings, **tables
        )
        return collect_sorted_rows(discover_queries()[name](spark, tables_dir))

    return run_query


def make_delivery_batch(hour, units, **envelope):
    """Build a batch of two readings, ten seconds apart, whose rate integrates to `units`."""
    readings = [reading(hour * HOUR + second, rate=units / 10) for second in (0, 10)]
    return make_batch(f"{hour} {envelope}", readings, **envelope)


def test_retry_is_attributed_to_sending_site(run):
    batches = [
        make_batch("b1", [reading(-1), reading(0)]),
        make_batch("b1", [reading(0)], site_id="s2"),
        make_batch(None, [], site_id="s2"),
        make_batch(None, [reading(0)], site_id=None),
    ]
    assert run("site_ingest_funnel", batches) == [
        ("s1", 1, 1, 0, 0, 2, 1, 1),
        ("s2", 2, 1, 1, 1, 0, 0, 0),
        (None, 1, 0, 1, 0, 0, 0, 0),
    ]


def test_flags_commissioning_dates_that_are_too_early_or_too_late(run):
    times = {
        "early": [2 * DAY, 2 * DAY + 120],
        "late": [-4 * DAY, 0, 60, 120],
        "never": [-120, -60],
        "once": [0],
        "tested": [-60, 0, 60],
    }
    samples = [
        sample(second, device_id=name) for name in times for second in times[name]
    ]
    clock_reset_sample = sample(-9000 * DAY, device_id="tested", ingested_at=at(30))
    devices = [device(name) for name in times]
    assert run(
        "registry_schedule_audit", (), [*samples, clock_reset_sample], devices=devices
    ) == [
        ("early", 60, 120.0, True, at(0), at(2 * DAY), 0, True),
        ("late", 60, 60.0, False, at(0), at(-4 * DAY), 1, True),
        ("never", 60, 60.0, False, at(0), at(-120), 2, True),
        ("once", 60, None, False, at(0), at(0), 0, False),
        ("tested", 60, 60.0, False, at(0), at(-60), 1, False),
    ]


def test_billing_uses_latest_price_revision_as_of_hour_start(run):
    def make_revision(revision_id, seconds, price, currency="EUR"):
        metadata = {"revision_id": revision_id, "valid_from": at(seconds)}
        return metadata | {
            "device_type": "pump",
            "unit_price": price,
            "currency": currency,
        }

    changes = [
        make_revision(9, 1, 1.0),
        make_revision(2, 2 * HOUR, 7.0),
        make_revision(3, 2 * HOUR, 4.0, "CHF"),
    ]
    batches = [make_delivery_batch(hour, 10) for hour in range(4)]
    invalid_change = make_revision(10, 3 * HOUR, None)
    assert run(
        "billing_with_price_history", batches, rate_changes=[*changes, invalid_change]
    ) == [
        ("s1", at(0), "pump", 10, None, 0.5, 5, "EUR"),
        ("s1", at(HOUR), "pump", 10, 9, 1, 10, "EUR"),
        ("s1", at(2 * HOUR), "pump", 10, 3, 4, 40, "CHF"),
        ("s1", at(3 * HOUR), "pump", 10, 3, 4, 40, "CHF"),
    ]


def test_invoice_totals_are_grouped_by_utc_month_and_currency(run):
    batches = [
        make_delivery_batch(22, 10),
        make_delivery_batch(23, -30),
        make_delivery_batch(24, 10),
    ]
    batches += [
        make_delivery_batch(1, 10, device_id=t, device_type=t)
        for t in ("fan", "oven", "x")
    ]
    assert run("monthly_site_invoice", batches) == [
        ("s1", date(2025, 9, 1), "fan", "EUR", 1, 10, 20, 10),
        ("s1", date(2025, 9, 1), "oven", "CHF", 1, 10, 30, 30),
        ("s1", date(2025, 9, 1), "pump", "EUR", 2, -20, -10, 10),
        ("s1", OCTOBER_1, "pump", "EUR", 1, 10, 5, 5),
    ]


def test_exposure_counts_hour_with_multiple_anomalies_once(run):
    anomalous_batch = make_batch(
        "b", [reading(HOUR, state="FAULT", value=-1.0), reading(HOUR + 6, value=2e3)]
    )
    exposure = run(
        "billing_anomaly_exposure",
        [make_delivery_batch(0, 10), anomalous_batch, make_delivery_batch(24, 20)],
    )
    assert exposure == [
        ("s1", SEPTEMBER_30, "EUR", 2, 1, 8, 3),
        ("s1", OCTOBER_1, "EUR", 1, 0, 10, 0),
    ]


def test_history_skips_noop_upserts_and_resumes_after_delete(run):
    def make_change(change_id, seconds, kind="upsert", **fields):
        return device(
            change_id=change_id, change_kind=kind, changed_at=at(seconds), **fields
        )

    changes = [
        make_change(1, 10),
        make_change(3, 20, site_id="s2"),
        make_change(2, 20, site_id="outvoted"),
    ]
    changes += [make_change(4, 30, "delete"), make_change(5, 35, "rename")]
    changes += [make_change(6, 40, site_id="s2")] * 2
    assert run("registry_history", device_changes=changes) == [
        ("d1", 1, "s1", "pump", 60, at(0), None, at(20)),
        ("d1", 2, "s2", "pump", 60, at(0), at(20), at(30)),
        ("d1", 3, "s2", "pump", 60, at(0), at(40), None),
    ]


def test_completeness_assigns_slot_to_its_start_date(run):
    samples = [sample(hour * HOUR) for hour in (-1, 0, 0, 9, 25, 50)]
    # Ten-hour slots start at hours 0, 10 and 20 (day 1), 30 and 40 (day 2), and 50 (day 3).
    assert run(
        "daily_completeness", (), samples, devices=[device(expected_interval_s=36_000)]
    ) == [
        ("d1", SEPTEMBER_30, 3, 2, 2 / 3),
        ("d1", OCTOBER_1, 2, 0, 0),
        ("d1", date(2025, 10, 2), 1, 1, 1),
    ]


def test_outage_requires_site_wide_reading_gap_over_one_hour(run):
    times = [
        ("d1", -9000),
        ("d1", 0),
        ("d2", 1),
        ("d3", 3601),
        ("d3", 3601),
        ("d1", 7201.5),
    ]
    samples = [sample(second, device_id=name) for name, second in times]
    assert run("site_outages", (), samples) == [("s1", at(3601), at(7201.5), 3600.5, 2)]


def test_adjacent_or_hour_crossing_periods_are_not_counted_as_concurrent(run):
    periods = {
        "a": (0, 10),
        "b": (10, 30),
        "c": (20, 50),
        "d": (40, 50),
        "e": (25, HOUR),
    }
    samples = [
        sample(second, device_id=name, state=state)
        for name, period in periods.items()
        for second, state in zip(period, ("ACTIVE", "IDLE"))
    ]
    assert run("site_peak_concurrency", (), samples) == [
        ("s1", SEPTEMBER_30, 2, at(20))
    ]


def test_detects_forward_clock_skew_and_clock_resets(run):
    skews = {0: 60, 100: 61, 200: 500, 300: -30 * DAY, 400: -31 * DAY}
    samples = [
        sample(second + skew, ingested_at=at(second)) for second, skew in skews.items()
    ]
    faults = run("device_clock_faults", (), [*samples, sample(0, device_id="sound")])
    assert faults == [("d1", 5, 2, 1, 500, at(100), at(400))]


def test_reading_counts_as_resent_only_if_duplicated_under_another_batch_id(run):
    first_batch = make_batch("b1", [reading(0), reading(0), reading(5)])
    second_batch = make_batch("b2", [reading(0), reading(5, value=51.0), reading(DAY)])
    assert run("resent_readings", [first_batch, first_batch, second_batch]) == [
        ("d1", SEPTEMBER_30, 5, 1)
    ]


def test_rate_coherence_correlates_device_with_leave_one_out_mean(run):
    slopes = {"a": 2.0, "b": 3.0, "contrary": -1.0, "flat": 0.0}
    samples = [
        sample(hour * HOUR, device_id=name, rate=slope * hour)
        for name, slope in slopes.items()
        for hour in range(12)
    ]
    coherence = run("site_rate_coherence", (), samples)
    assert [row[:4] for row in coherence] == [("s1", name, 12, 3) for name in slopes]
    assert [row[4] for row in coherence] == pytest.approx([1, 1, -1, None])


def test_offset_is_zero_for_site_with_single_probe(run):
    samples = [sample(hour * HOUR, temperature=20.0 + hour) for hour in range(30)]
    assert run("temperature_offset_calibration", (), samples) == [("s1", "d1", 30, 0)]


def test_only_exact_time_aggregates_preserve_fractional_seconds(run):
    batches = [make_batch("b1", [reading(0.75, rate=2.0), reading(2.0, rate=6.0)])]
    assert run("hourly_aggregates", batches)[0][-2:] == (8, 2)
    assert run("hourly_aggregates_exact_time", batches)[0][-2:] == (5, 1)


def test_billing_materializes_readings_only_for_hot_device_key(
    run, monkeypatch, set_option
):
    materialized_labels = []
    original_materialize = curation.materialize

    def materialize_spy(df, label):
        materialized_labels.append(label)
        return original_materialize(df, label)

    monkeypatch.setattr(curation, "materialize", materialize_spy)
    batches = [make_batch("b1", [reading(second) for second in range(101)])]
    expected = [("s1", at(0), "pump", 100, 50, "EUR")]
    assert (run("hourly_billing", batches), materialized_labels) == (expected, [])
    set_option(GROUP_ROWS_OPTION, 8)
    assert (run("hourly_billing", batches), materialized_labels) == (
        expected,
        ["readings"],
    )
