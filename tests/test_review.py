"""Peers, weekly changes, exposure and peak use on small tables made up for the tests."""

import datetime as dt

import numpy as np
import pytest

from fleetlens.operators.cleaning import clean_typed
from fleetlens.operators.motion import flagged_readings
from fleetlens.operators.peers import compare_with_peers
from fleetlens.operators.usage import peak_usage, unsafe_exposure
from fleetlens.plans.review import with_week_before
from fleetlens.schemas import READINGS_DDL

DAY = dt.datetime(2024, 3, 4)


def all_compared(rows: list[tuple], peers: int) -> dict[str, tuple]:
    """What compare_with_peers returns, from all pairs."""
    found = {}
    for name, x, y, score in rows:
        others = sorted((float(np.hypot(x - a, y - b)), theirs) for other, a, b, theirs in rows if other != name)
        if len(others) > peers:
            others = [o for o in others if o[0] - others[peers - 1][0] < 1e-9]
        scores = [theirs for _, theirs in others]
        found[name] = (len(scores), pytest.approx(np.mean(scores)) if scores else None, sum(s > score for s in scores))
    return found


@pytest.mark.parametrize("count,cell", [(600, 40), (600, 4096), (11, 4), (8, 4096), (1, 4096), (0, 4096)])
def test_peers_equal_a_comparison_of_all_vehicles(spark, count, cell):
    draw = np.random.default_rng(count)
    # A third of the vehicles stand at one point, others on a grid with many equal distances, the rest anywhere.
    places = np.where(np.arange(count)[:, None] % 3 == 1, draw.integers(0, 4, (count, 2)) / 2, draw.normal(0, 1, (count, 2)))
    places[::3] = 0.25
    rows = [(f"V{i}", float(x), float(y), float(draw.integers(0, 5))) for i, (x, y) in enumerate(places)]
    table = spark.createDataFrame(rows, "VehicleID string, x double, y double, score double")
    found = {r[0]: tuple(r[1:]) for r in compare_with_peers(table, cell_vehicles=cell).collect()}
    assert found == all_compared(rows, 10)


def test_only_the_week_before_counts(spark):
    week = [(DAY + dt.timedelta(weeks=n)).date() for n in range(5)]
    rows = [("V1", week[0], 50.0, 1, "Medium Risk"), ("V1", week[1], 20.0, 0, "High Risk"), ("V1", week[3], 90.0, 2, "Low Risk")]
    rows += [("V2", week[3], 10.0, 0, "High Risk"), ("V2", week[4], 95.0, 2, "Low Risk"), ("V1", week[4], 91.0, 2, "Low Risk")]
    table = spark.createDataFrame(rows, "VehicleID string, week_start date, Safety_Score double, Risk_Cluster int, Risk_Label string")
    found = {(r["VehicleID"], week.index(r["week_start"])): (r["Previous_Score"], r["Change"]) for r in with_week_before(table).collect()}
    assert found == {
        ("V1", 0): (None, "New"), ("V1", 1): (50.0, "Riskier"), ("V1", 3): (None, "New"), ("V1", 4): (90.0, "Same"),
        ("V2", 3): (None, "New"), ("V2", 4): (10.0, "Safer"),
    }


def test_exposure_takes_each_step_once(spark):
    seconds = [(0, 90.0), (10, 100.0), (20, 3.0), (50, 90.0), (200, 90.0)]  # the last gap is too long for a step
    rows = [(i, "V1", DAY + dt.timedelta(seconds=s), speed, 900.0, DAY) for i, (s, speed) in enumerate(seconds)]
    rows.append((9, "V2", DAY, 90.0, 900.0, DAY))
    for loaded in (rows, rows + rows):
        table = flagged_readings(clean_typed(spark.createDataFrame(loaded, READINGS_DDL)))
        found = {(r["VehicleID"], r["Event"]): r for r in unsafe_exposure(table).collect()}
        assert len(found) == 10
        over, idle, single = found["V1", "OverSpeed"], found["V1", "Idle"], found["V2", "OverSpeed"]
        assert (over["episodes"], over["seconds"], over["event_seconds"]) == (2, 50, 20)
        assert over["distance_km"] == pytest.approx((90 * 10 + 100 * 10 + 3 * 30) / 3600)
        assert over["per_100_km"] == pytest.approx(200 / over["distance_km"])
        assert (idle["episodes"], idle["event_seconds"], idle["time_share"]) == (1, 30, 0.6)
        assert (single["episodes"], single["distance_km"], single["per_100_km"], single["time_share"]) == (1, 0.0, None, None)


def test_peak_use_around_midnight(spark):
    def at(hours: float) -> dt.datetime:
        return DAY + dt.timedelta(hours=hours)

    trips = [
        ("V1", at(1), at(2)), ("V2", at(2), at(3)),  # both on the road at 2:00 only
        ("V3", at(23), at(25)), ("V4", at(23.5), at(24)),  # V4 ends at midnight and so touches the second day
        ("V1", at(24.5), at(24.5)), ("V5", at(47), at(73)),
    ]
    table = spark.createDataFrame(trips, "VehicleID string, trip_start timestamp, trip_end timestamp")
    found = {(r["Date"] - DAY.date()).days: tuple(r[1:]) for r in peak_usage(table).collect()}
    assert found == {
        0: (4, 2, at(2), 3.5),
        1: (4, 2, at(24), 2.0),
        2: (1, 1, at(48), 24.0),
        3: (1, 1, at(72), 1.0),
    }
    assert peak_usage(table.limit(0)).count() == 0
