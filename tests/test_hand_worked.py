"""Check jobs against hand-computed results on small synthetic inputs."""

import pytest

from lastleg.plans import get_all_jobs
from tests.comparison import assert_same_rows
from tests.samples import at, event, format_timestamp, write_dataset

HOURS_PER_WEEK = 7 * 24


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name: str, events: list[dict], **tables: list[dict]):
        return get_all_jobs()[name](
            spark, write_dataset(tmp_path, {"shipment_events": events, **tables})
        )

    return run_job


def make_shipment_events(shipment_id: str, *statuses: str) -> list[dict]:
    return [event(shipment_id, status, hours) for hours, status in enumerate(statuses)]


def test_outcome_odds_match_markov_chain_absorption_probabilities(run):
    # IN_TRANSIT loops or moves to DELIVERED with equal probability. From CREATED, half of the paths end undelivered.
    events = make_shipment_events(
        "a", "created", "in_transit", "in_transit", "delivered", "created"
    ) + make_shipment_events("b", "created")
    expected = [
        ("swift", "CREATED", 2, 0.5, 1 + 2 / 2),
        ("swift", "IN_TRANSIT", 2, 1.0, 2.0),
    ]
    assert_same_rows(run("delivery_outcome_odds", events), expected)


def test_sequence_violations(run):
    statuses = [
        "created",
        "???",
        "in_transit",
        "picked_up",
        "failed_delivery",
        "delivered",
        "delivered",
        "created",
    ]
    assert_same_rows(
        run(
            "sequence_violations",
            make_shipment_events("a", *statuses) * 2
            + make_shipment_events("b", "delivered"),
        ),
        [
            ("a", at(2), "swift", "CREATED", "IN_TRANSIT", "SKIPPED"),
            ("a", at(3), "swift", "IN_TRANSIT", "PICKED_UP", "BACKWARD"),
            ("a", at(4), "swift", "PICKED_UP", "FAILED_DELIVERY", "SKIPPED"),
            ("a", at(7), "swift", "DELIVERED", "CREATED", "AFTER_DELIVERY"),
        ],
    )


def test_handoffs_skip_scans_without_a_carrier(run):
    scans = [
        ("a", 0, "x"),
        ("a", 1, None),
        ("a", 3, "y"),
        ("a", 4, "x"),
        ("a", 10, "y"),
        ("b", 0, "x"),
        ("b", 1, "x"),
    ]
    events = [
        event(shipment_id, hours=hours, carrier_id=carrier)
        for shipment_id, hours, carrier in scans
    ]
    assert_same_rows(
        run("carrier_handoffs", events),
        [("x", "y", 2, 1, (3 + 6) / 2), ("y", "x", 1, 1, 1.0)],
    )


def test_promise_revisions_ignore_subsecond_changes(run):
    promised_times = [
        format_timestamp(at(48)),
        format_timestamp(at(48.0001)),
        None,
        format_timestamp(at(50)),
        format_timestamp(at(47)),
    ]
    events = [
        event("a", hours=hours, estimated_delivery_ts=timestamp)
        for hours, timestamp in enumerate(promised_times)
    ]
    events += make_shipment_events("b", "created", "delivered")
    assert_same_rows(
        run("promise_revisions", events), [("a", at(48), at(47), 2, -3600)]
    )


LATE_EVENTS = [
    event(hours=10, _ingested_at=at(10)),
    event(hours=1, _ingested_at=at(10)),
    event(hours=9.5, _ingested_at=at(11)),
    event(status="delivered", hours=7, _ingested_at=at(11)),
]


def test_late_event_audit_flags_only_events_behind_30_minute_watermark(run):
    assert_same_rows(
        run("late_event_audit", LATE_EVENTS), [("swift", 4, 1, 1, (90 + 240) / 2)]
    )


def test_lateness_sweep_counts_dropped_events_per_threshold(run):
    assert_same_rows(
        run("lateness_limit_sweep", LATE_EVENTS).filter("limit_minutes <= 360"),
        [
            (5, 4, 2, 1, 0.5),
            (30, 4, 1, 1, 0.25),
            (120, 4, 1, 1, 0.25),
            (360, 4, 0, 0, 0.0),
        ],
    )


def test_trend_window_spans_calendar_weeks_not_rows(run):
    attempts = [
        (0, "delivered"),
        (1, "failed_delivery"),
        (1, "delivered"),
        (4, "failed_delivery"),
    ]
    events = [
        event(status=status, hours=week * HOURS_PER_WEEK, carrier_id=None)
        for week, status in attempts
    ]
    assert_same_rows(
        run(
            "carrier_weekly_trend",
            [*events, event(status="delivered", hours=HOURS_PER_WEEK)],
        ).drop("service_level"),
        [
            (at(0), None, 1.0, None, 1.0, 1),
            (at(HOURS_PER_WEEK), None, 0.5, 1.0, 2 / 3, 2),
            (at(HOURS_PER_WEEK), "swift", 1.0, None, 1.0, 1),
            (at(4 * HOURS_PER_WEEK), None, 0.0, None, 1 / 3, 1),
        ],
    )


def test_reconciliation_uses_latest_booking(run):
    def make_booking(
        booking_id: int, shipment_id: str | None, hours: int | None, city: str = "Birch"
    ) -> dict:
        fields = {
            "service_level": "standard",
            "destination_city": city,
            "created_at": hours and at(hours),
        }
        return {"booking_id": booking_id, "shipment_id": shipment_id, **fields}

    bookings = [
        make_booking(1, "a", 2),
        make_booking(2, "a", None, "Elm"),
        make_booking(3, "b", 1),
        make_booking(4, "b", 1, "birch"),
    ]
    bookings += [make_booking(5, "c", 1), make_booking(6, None, 1)]
    assert_same_rows(
        run(
            "booking_reconciliation",
            [event("a"), event("b"), event("d")],
            shipment_bookings=bookings,
        ),
        [
            ("a", 2, 1, "CREATED", "AGREES"),
            ("b", 2, 4, "CREATED", "DIFFERS"),
            ("c", 1, 5, None, "NEVER_SCANNED"),
            ("d", 0, None, "CREATED", "NOT_BOOKED"),
        ],
    )


def test_duplicate_events_inflate_success_rate(run):
    events = [event(status="delivered")] * 3 + [event(status="failed_delivery")]
    assert_same_rows(
        run("redelivery_impact", events),
        [(at(0), "swift", "standard", 4, 75.0, 2, 50.0)],
    )


def test_city_spelling_audit_flags_unicode_normalization_variants(run):
    composed = "\N{LATIN CAPITAL LETTER E WITH ACUTE}lm"
    decomposed = "E\N{COMBINING ACUTE ACCENT}lm"
    events = [
        event(origin_city=city) for city in (composed, composed, decomposed, "Elm")
    ]
    assert_same_rows(run("city_spelling_audit", events), [(decomposed, 1, composed, 2)])
