"""A vehicle id that sends very many readings is cut into pieces of bounded size."""

import datetime as dt
import random

from pyspark.sql import functions as F

from fleetlens.operators.cleaning import clean_typed
from fleetlens.operators.motion import flagged_readings
from fleetlens.operators.sequence import BUCKET, cut_crowded
from fleetlens.operators.sessions import event_episodes, trip_sessions
from fleetlens.schemas import READINGS_DDL
from tests.compare import frames_equal

START = dt.datetime(2024, 3, 4)


def readings(spark):
    """Readings made up for the test: V0 crowds two quarters of an hour, one of them mostly at a single time."""
    draw = random.Random(5)
    rows = [("V0", START + dt.timedelta(seconds=draw.random() ** 3 * 900)) for _ in range(3000)]
    rows += [("V0", START + dt.timedelta(hours=2, seconds=draw.choice([0, 0, 0, draw.randrange(900)]))) for _ in range(800)]
    rows += [(f"V{draw.randrange(1, 9)}", START + dt.timedelta(seconds=draw.randrange(20_000))) for _ in range(700)]
    rows += [("V0", START + dt.timedelta(hours=hour)) for hour in range(3, 9)]
    made = [(i, v, at, float(draw.randrange(120)), float(draw.randrange(600, 5000)), at) for i, (v, at) in enumerate(rows)]
    return clean_typed(spark.createDataFrame(made + made[::50], READINGS_DDL))


def test_pieces_are_small_unless_times_tie(spark):
    clean = readings(spark)
    cut = cut_crowded(clean, ["VehicleID"], 200, 900)
    assert frames_equal(cut.drop(BUCKET).toPandas(), clean.toPandas()) is None
    times = cut.groupBy("VehicleID", BUCKET, "timestamp").count()
    for piece in times.groupBy("VehicleID", BUCKET).agg(F.sum("count").alias("rows"), F.max("count").alias("tied")).collect():
        assert piece["rows"] <= 200 or piece["rows"] - piece["tied"] <= 200 < piece["tied"]


def test_results_do_not_depend_on_the_cuts(spark):
    clean = readings(spark).cache()
    cut = cut_crowded(clean, ["VehicleID"], 200, 900)
    whole = flagged_readings(clean)
    assert frames_equal(flagged_readings(cut).drop(BUCKET).toPandas(), whole.toPandas()) is None
    assert frames_equal(event_episodes(flagged_readings(cut)).toPandas(), event_episodes(whole).toPandas()) is None
    assert frames_equal(trip_sessions(cut).toPandas(), trip_sessions(clean).toPandas()) is None


def test_nothing_is_cut_where_nothing_is_crowded(spark):
    clean = readings(spark)
    assert cut_crowded(clean, ["VehicleID"], 5000, 900) is clean
    assert cut_crowded(clean.limit(0), ["VehicleID"], 5000, 900).isEmpty()
