"""Small synthetic telemetry tables with a high density of edge cases.

Timestamps lie on a coarse grid, so ties and exact boundary values are common. The feed is skewed:
one device accounts for a third of it, with many rows sharing one timestamp or having none. Every
nullable field is sometimes null.
"""

import json
import math
from random import Random

from tests.builders import HOUR, at, iso_timestamp

DEVICES = ["hot", "d1", "d2", "d3", "d4", "D1", "d1 ", "dü", "stranger"]
SITES = ["s1", "s2", 'depot, bay "3"']
TYPES = ["pump", "meter", "free", "vague", "unlisted"]
FILES = [
    f"raw/readings/2025-{hour}.ndjson"
    for hour in (
        "09-30T01",
        "09-30T01 copy+1",
        "09-30T19",
        "09-30T23",
        "10-01T02",
        "10-02T00",
    )
]
STATES = ["ACTIVE"] * 12 + ["IDLE"] * 3 + ["FAULT"] * 3 + ["fault", "ACTIVE ", "", None]


def tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    raw_batches = _generate_batches(rng)
    return {
        "flat_readings": _generate_flat_readings(rng),
        "raw_batches": raw_batches,
        "raw_lines": [_make_raw_line(rng, batch) for batch in raw_batches],
        "devices": [
            {"device_id": device_id, **_random_device_attributes(rng)}
            for device_id in [*DEVICES[:-1], "spare"]
        ],
        "device_changes": _generate_device_changes(rng),
        "rate_card": [
            {"device_type": "pump", "unit_price": 0.5, "currency": "EUR"},
            {"device_type": "meter", "unit_price": 1.25, "currency": "CHF"},
            {"device_type": "free", "unit_price": math.nan, "currency": "EUR"},
            {"device_type": "vague", "unit_price": 2.0, "currency": None},
        ],
        "rate_changes": [
            {
                "revision_id": revision_id,
                "device_type": _maybe_null(rng, rng.choice(TYPES)),
                "unit_price": rng.choice([0.25, 0.75, 3.0, 4.0, None, math.nan]),
                "currency": _maybe_null(rng, rng.choice(["EUR", "CHF"])),
                "valid_from": _maybe_null(rng, at(rng.randrange(40, 56) * 1800)),
            }
            for revision_id in range(40)
        ],
    }


def _maybe_null(rng: Random, value, null_probability: float = 0.05):
    return None if rng.random() < null_probability else value


def _random_event_seconds(rng: Random) -> float:
    """Return an event time within hours of midnight, occasionally with large clock skew."""
    if rng.random() < 0.02:
        return rng.choice([-9400, -2, 2, 3, 4]) * 24 * HOUR
    return (
        20 * HOUR
        + rng.randrange(96) * 300
        + rng.choice([0, 0, 0, 0.001, -0.001, 61.95])
    )


def _maybe_edge_value(
    rng: Random, value: float, *edge_values: float | None
) -> float | None:
    return rng.choice(edge_values) if rng.random() < 0.03 else value


def _random_measurement(rng: Random, *extremes: float) -> dict:
    value = round(rng.gauss(100, 3), 2)
    boundary_values = (0.0, -0.0, 1000.0, 1001.5, -1.0)
    return {
        "value": _maybe_edge_value(
            rng, value, None, math.nan, *boundary_values, *extremes
        ),
        "rate": _maybe_edge_value(
            rng, rng.randrange(-64, 192) / 64, None, math.nan, 0.0, *extremes
        ),
        "state": rng.choice(STATES),
        "temperature": _maybe_edge_value(
            rng, round(rng.gauss(20, 2), 2), None, math.nan, *extremes
        ),
    }


def _random_envelope(rng: Random, device_id: str) -> dict:
    attribute_index = DEVICES.index(device_id) + (rng.random() < 0.1)
    return {
        "device_id": _maybe_null(rng, device_id, 0.02),
        "site_id": _maybe_null(rng, SITES[attribute_index % len(SITES)]),
        "device_type": _maybe_null(rng, TYPES[attribute_index % len(TYPES)]),
    }


def _random_device_id(rng: Random) -> str:
    return rng.choices(DEVICES, [30, 20, 15, 12, 10, 1, 1, 5, 6])[0]


def _generate_flat_readings(rng: Random) -> list[dict]:
    def make_row(device_id: str, seconds: float | None, **overrides) -> dict:
        delay = rng.choice([-90, 0, 30.5, HOUR, HOUR + 1])
        return {
            **_random_envelope(rng, device_id),
            **_random_measurement(rng, math.inf, -math.inf),
            "batch_id": rng.choice(["a", "b", "", None]),
            "ts": None if seconds is None else at(seconds),
            "ingested_at": _maybe_null(rng, at(max(seconds or 0, 0) + delay)),
            **overrides,
        }

    rows = [
        make_row(_random_device_id(rng), _maybe_null(rng, _random_event_seconds(rng)))
        for _ in range(2000)
    ]
    rows += [make_row("hot", rng.choice([22 * HOUR, None])) for _ in range(300)]
    rows += [
        make_row("d2", 30 * HOUR + minute // 2 * 60, value=77.0) for minute in range(90)
    ]
    rows += [
        make_row(device_id, hour * HOUR)
        for device_id in ("hot", "d3", "d4")
        for hour in range(20)
    ]
    rows += rng.sample(rows, 100)
    rng.shuffle(rows)
    reading_ids = rng.sample(range(10**6), len(rows))
    return [
        {**row, "reading_id": reading_id}
        for reading_id, row in zip(reading_ids, rows, strict=True)
    ]


def _generate_batches(rng: Random) -> list[dict]:
    rows = []
    for source_file in FILES:
        for line_number in range(45):
            start, step = _random_event_seconds(rng), rng.choice([0, 60, 300, -300])
            readings = [
                {
                    "ts": _maybe_null(rng, iso_timestamp(start + index * step), 0.02),
                    **_random_measurement(rng),
                }
                for index in range(rng.choice([0, 1, 4, 12, 12]))
            ]
            rows.append(
                {
                    "batch_id": _maybe_null(rng, f"b{rng.randrange(500)}"),
                    **_random_envelope(rng, _random_device_id(rng)),
                    "ingested_at": _maybe_null(
                        rng, iso_timestamp(_random_event_seconds(rng))
                    ),
                    "readings": _maybe_null(
                        rng, [_maybe_null(rng, r, 0.01) for r in readings]
                    ),
                }
                | (rng.choice(rows) if rows and rng.random() < 0.15 else {})
                | {"source_file": source_file, "line_number": line_number}
            )
    return rows + [
        {
            **row,
            "batch_id": f"resent{resent_line}",
            "source_file": FILES[-1],
            "line_number": resent_line,
        }
        for resent_line, row in enumerate(rows[::30], 45)
    ]


def _make_raw_line(rng: Random, batch: dict) -> dict:
    """Serialize the batch as a JSON line, occasionally corrupting it on purpose."""
    lineage = {name: batch[name] for name in ("source_file", "line_number")}
    payload = {name: value for name, value in batch.items() if name not in lineage}
    payload |= rng.choice(
        [{}, {}, {"firmware": "2.1"}, {"Firmware": 3}, {"relay": {"hop": 1}}]
    )
    text = json.dumps(payload).replace("NaN", "null")
    corrupted_lines = [
        "",
        text[:-9],
        f"[{text}]",
        f"{text} tail",
        text.replace('"device_id"', '"Device_id"'),
        text.replace("-09-30T", "-09-31T"),
        text.replace('"rate": ', '"rate": "1", "was": '),
        text.replace('"state": ', '"battery": 7, "state": '),
    ]
    return {
        **lineage,
        "line_text": rng.choice(corrupted_lines) if rng.random() < 0.3 else text,
    }


def _random_device_attributes(rng: Random) -> dict:
    return {
        "site_id": _maybe_null(rng, rng.choice(SITES)),
        "device_type": _maybe_null(rng, rng.choice(TYPES)),
        "expected_interval_s": rng.choice(
            [60, 60, 299, 300, 300, 301, 100_000, 0, None]
        ),
        "commissioned_at": _maybe_null(rng, at(rng.choice([-50, 0, 20.5, 21]) * HOUR)),
    }


def _generate_device_changes(rng: Random) -> list[dict]:
    attribute_sets = [
        _random_device_attributes(rng),
        _random_device_attributes(rng),
        dict.fromkeys(_random_device_attributes(rng)),
    ]
    changes = [
        {
            "change_id": change_id,
            "device_id": _maybe_null(rng, _random_device_id(rng)),
            **rng.choice(attribute_sets),
            "change_kind": rng.choice(
                ["upsert"] * 6 + ["delete"] * 2 + ["UPSERT", None]
            ),
            "changed_at": _maybe_null(rng, at(rng.randrange(40, 56) * 1800)),
        }
        for change_id in range(120)
    ]
    return changes + rng.sample(changes, 10)
