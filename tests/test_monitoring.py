"""Late readings, drifting engines, the whole-fleet report and streams that land in any order."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from fleetlens.config import COUNT_COLUMNS
from fleetlens.operators import vehicle_days
from fleetlens.operators.cleaning import clean_typed
from fleetlens.operators.drift import engine_rpm_drift
from fleetlens.operators.motion import flagged_readings
from fleetlens.operators.rollups import daily_summary, safety_daily
from fleetlens.plans import fleet
from fleetlens.schemas import IMU_DDL, RAW_FEED_DDL, READINGS_DDL
from fleetlens.sources.day_store import DayStore
from fleetlens.sources.reports import read_report
from fleetlens.streaming import jobs
from tests.compare import frames_equal

DAY = dt.datetime(2024, 3, 4)


def made_readings(seed: int, count: int = 400) -> list[tuple]:
    """Readings made up for the test: many late, some days late, with ties and copies."""
    draw = random.Random(seed)
    rows = []
    for i in range(count):
        at = DAY + dt.timedelta(days=draw.randrange(5), seconds=draw.randrange(40) + draw.choice([0, 0, 86_390]))
        late = dt.timedelta(hours=draw.choice([0, 0, 1, 20, 50]), seconds=draw.randrange(30))
        row = (i, draw.choice(["V1", "V1", "V2"]), at, float(draw.randrange(120)), float(draw.randrange(600, 5000)), at + late)
        rows += [row] * draw.choice([1, 1, 1, 2])
    return rows


def test_published_counts_equal_a_rerun_of_each_day(spark):
    clean = clean_typed(spark.createDataFrame(made_readings(1), READINGS_DDL)).cache()
    found = vehicle_days.pieces_as_published(clean).toPandas()
    rerun = None
    for date in sorted(r["Date"] for r in clean.select("Date").distinct().collect()):
        cutoff = F.lit(date + dt.timedelta(days=1)).cast("timestamp")
        day = safety_daily(flagged_readings(clean.filter(F.col("received_at") < cutoff))).filter(F.col("Date") == F.lit(date))
        rerun = day if rerun is None else rerun.union(day)
    assert frames_equal(found, rerun.select(*found.columns).toPandas()) is None
    final = vehicle_days.day_pieces(clean).withColumn("before", vehicle_days.last_of_day_before())
    final = vehicle_days.joined_days(final, F.col("before")).toPandas()
    assert frames_equal(final, safety_daily(flagged_readings(clean)).select(*final.columns).toPandas()) is None


@pytest.mark.parametrize("spread", [60.0, 0.1])
def test_drift_equals_a_direct_fit_for_each_day(spark, spread):
    draw = np.random.default_rng(3)
    rows = [
        (i, "V1", DAY + dt.timedelta(days=i % 6, seconds=i), round(70 + spread * draw.random(), 2), float(draw.integers(1900, 2100)), DAY)
        for i in range(600)
    ]
    rows += [(9001, "V2", DAY, 50.0, 2000.0, DAY), (9002, "V2", DAY + dt.timedelta(days=1), 50.0, 2100.0, DAY)]
    # A sensor code and a reset clock.
    rows += [(9003, "V1", DAY, 70.0, 65535.0, DAY), (9004, "V1", dt.datetime(1970, 1, 2), 10.0, 900.0, DAY)]
    found = {(r["VehicleID"], r["Date"]): r for r in engine_rpm_drift(clean_typed(spark.createDataFrame(rows, READINGS_DDL))).collect()}
    for day in range(1, 6):
        past = np.array([r[3:5] for r in rows[:600] if (r[2] - DAY).days < day])
        now = np.array([r[3:5] for r in rows[:600] if (r[2] - DAY).days == day])
        slope, start = np.polyfit(past[:, 0] - 70, past[:, 1], 1)
        row = found["V1", (DAY + dt.timedelta(days=day)).date()]
        assert row["baseline_readings"] == len(past)
        assert row["Expected_RPM"] == pytest.approx(start + slope * (now[:, 0].mean() - 70), rel=1e-9)
        assert row["rpm_ratio"] == pytest.approx(now[:, 1].mean() / row["Expected_RPM"])
    assert found["V2", (DAY + dt.timedelta(days=1)).date()]["Expected_RPM"] is None
    assert len(found) == 8


def test_one_vehicle_in_three_feeds_and_spellings(spark, tmp_root):
    readings = spark.createDataFrame([(1, "vh1 ", DAY, 10.0, 900.0, DAY), (2, " ", DAY, 10.0, 900.0, DAY)], READINGS_DDL)
    lines = [("VH1", "2024-03-04 00:00:01", "90", "5000", "a.csv", 2), ("Vh1", "2024-03-04 00:00:02", "10", "900", "a.csv", 3)]
    imu = spark.createDataFrame([(1, " VH1", DAY + dt.timedelta(seconds=1), 3.0, 900.0, 9.0), (2, "VH2", DAY, 20.0, 900.0, None)], IMU_DDL)
    args = (readings, spark.createDataFrame(lines, RAW_FEED_DDL), imu, tmp_root)
    for _ in range(2):  # a rerun replaces the reports
        found = {r["VehicleID"]: r for r in fleet.whole_fleet_report(*args).collect()}
        assert set(found) == {"VH1", "VH2"}
        assert [found["VH1"][c] for c in (*COUNT_COLUMNS, "Total_Records")] == [1, 1, 1, 1, 1, 4]
        assert read_report(spark, tmp_root, "safety_daily").agg(F.sum("Records")).first()[0] == 5


def test_streams_are_right_whatever_the_order_of_files(spark, tmp_path):
    rows = made_readings(2, 200)
    # The same messages sent again later, as units do.
    again = [(*r[:5], r[5] + dt.timedelta(days=2)) for r in rows[::7]]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")

    def land(part: list[tuple]) -> None:
        spark.createDataFrame(part, READINGS_DDL).coalesce(1).write.mode("append").parquet(landing)

    everything = spark.createDataFrame(rows + again, READINGS_DDL)
    for part in (again, rows[100:], rows[:100]):  # the latest first; each run resumes from its checkpoint
        land(part)
        once = jobs.stream_dedupe(spark, landing, f"{out}/once", f"{out}/once-progress")
        scores = jobs.stream_safety_scores(spark, landing, f"{out}/scores", f"{out}/scores-progress")
    first = {r["reading_id"]: r["at"] for r in everything.groupBy("reading_id").agg(F.min("received_at").alias("at")).collect()}
    assert sorted((r["reading_id"], r["received_at"]) for r in once.collect()) == sorted(first.items())
    whole = safety_daily(flagged_readings(clean_typed(everything)))
    want = whole.groupBy("VehicleID").agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS], F.sum("Records").alias("Total_Records"))
    got = scores.select(*want.columns).toPandas()
    assert frames_equal(got, want.toPandas()) is None


def test_stored_days_are_updated_without_broadcasts(spark, tmp_path, monkeypatch):
    written, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *args: written.append(self._df) or write(self, *args))
    store = DayStore(spark, str(tmp_path))
    rows = made_readings(2, 200)
    for name, part in (("late", rows[50:]), ("early", rows[:50])):
        days = store.add(spark.createDataFrame(part, READINGS_DDL), name)
        store.update_daily_summary(days)
        store.update_safety_daily(days)
    plans = [spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple") for df in written]
    assert len(plans) > 10 and not any("BroadcastExchange" in plan for plan in plans)
    clean = clean_typed(spark.createDataFrame(rows, READINGS_DDL))
    for got, want in ((store.daily_summary(), daily_summary(clean)), (store.safety_daily(), safety_daily(flagged_readings(clean)))):
        assert frames_equal(got.toPandas(), want.select(*got.columns).toPandas()) is None


def test_a_csv_with_both_time_columns_keeps_its_rows(spark, tmp_path):
    from fleetlens.operators.cleaning import clean_readings
    from fleetlens.sources.tables import read_readings

    (tmp_path / "a.csv").write_text("deviceID,timestamp,timeStamp,gps_speed,rpm\nV1,junk,2024-03-04 00:00:01,50,900\n")
    [row] = clean_readings(read_readings(spark, str(tmp_path), "csv")).collect()
    assert row["timestamp"] == DAY + dt.timedelta(seconds=1)
