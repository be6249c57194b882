"""Tests for lag features computed from daily curves, checked against an hour-by-hour reference implementation."""

import random
from datetime import date, datetime, time, timedelta

from tests.support import rows
from wattshed.domain import LAG_DEPTH, TEMPERATURE_INPUTS
from wattshed.operators.features import join_daily_weather_and_demand, lagged_hours

CURVES_SCHEMA = "level string, zone string, day date, curve array<double>"


def compute_lag_rows(frame, weather: list[tuple], loads: list[tuple]) -> list[tuple]:
    daily_df = join_daily_weather_and_demand(
        frame(weather, f"{CURVES_SCHEMA}, hours int"), [frame(loads, CURVES_SCHEMA)]
    )
    return rows(lagged_hours(daily_df), "zone", "ts", "demand_mwh", *TEMPERATURE_INPUTS)


def test_lags_span_partial_days_missing_days_and_days_without_weather(frame):
    """One zone has at most one weather hour per day, so each lag is from a different day. The period spans a DST change."""
    rng = random.Random(7)
    weather = []
    loads = []
    expected = []

    def make_curve(hours: list[int]) -> list[float | None]:
        return [
            rng.random() if hour in hours and rng.random() < 0.9 else None
            for hour in range(24)
        ]

    for zone, hour_counts in {
        "mixed": (0, 1, 2, 7, 23, 24),
        "none": (0,),
        "single": (0, 1),
        "whole": (24,),
    }.items():
        history = [None] * LAG_DEPTH
        for offset in sorted(rng.sample(range(60), 50)):
            day, hours = date(2021, 8, 1) + timedelta(offset), rng.sample(
                range(24), rng.choice(hour_counts)
            )
            temperatures = make_curve(hours)
            load = make_curve(rng.sample(range(24), rng.choice((0, 5, 24))))
            if hours:
                weather.append(
                    (
                        "commune",
                        zone,
                        day,
                        temperatures,
                        sum(1 << hour for hour in hours),
                    )
                )
            if any(load):
                loads.append(("commune", zone, day, load))
            for hour in range(24):
                lags = [None] * (LAG_DEPTH + 1)
                if hour in hours:
                    history.insert(0, temperatures[hour])
                    lags = history[: LAG_DEPTH + 1]
                if hour in hours or load[hour] is not None:
                    expected.append(
                        (zone, datetime.combine(day, time(hour)), load[hour], *lags)
                    )
    assert compute_lag_rows(frame, weather, loads) == expected


def test_empty_input_returns_no_rows(frame):
    assert compute_lag_rows(frame, [], []) == []
