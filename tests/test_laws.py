"""Laws of the approximate, clustering and incremental jobs, checked against brute force."""

import datetime as dt
import pathlib

import pandas as pd
from pyspark.sql import functions as F

from fleetlens.operators import clustering, insights
from fleetlens.plans import clusters, incremental, insights as insight_jobs
from fleetlens.plans.common import clean, load


def test_approx_percentiles_are_close_ranks(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = insight_jobs.approx_speed_percentiles(spark, folder).toPandas().set_index("VehicleID")
    speeds = clean(spark, folder).select("VehicleID", "gps_speed").toPandas()
    for vid, grp in speeds.groupby("VehicleID"):
        s = sorted(grp["gps_speed"])
        n = len(s)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got.loc[vid, col]
            lo = sum(1 for x in s if x < v)
            hi = sum(1 for x in s if x <= v)
            assert v in s
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
        assert got.loc[vid, "p50"] <= got.loc[vid, "p90"] <= got.loc[vid, "p99"]


def test_approx_active_vehicles_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = insight_jobs.approx_daily_active_vehicles(spark, folder).toPandas().set_index("Date")
    exact = clean(spark, folder).groupBy("Date").agg(F.count_distinct("VehicleID").alias("n")).toPandas().set_index("Date")
    for d, row in exact.iterrows():
        assert abs(got.loc[d, "active_vehicles_est"] - row["n"]) <= 0.05 * row["n"]


def test_delay_percentiles_occur(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = insight_jobs.approx_arrival_delay_percentiles(spark, folder).toPandas()
    delays = insights.arrival_delays(load(spark, folder, "readings")).dropna().toPandas()
    for _, r in got.iterrows():
        day = delays[delays["arrival_date"] == r["arrival_date"]]["delay_s"].round(6).tolist()
        assert round(r["p50_delay_s"], 6) in day and round(r["p99_delay_s"], 6) in day


def test_profile_mix_and_elbow(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    mix = clusters.driving_profile_mix(spark, folder).toPandas()
    sums = mix.groupby("VehicleID")["share"].sum()
    assert ((sums - 1.0).abs() < 1e-9).all()
    elbow = clusters.elbow_sweep(spark, folder).toPandas().sort_values("k")
    assert list(elbow["k"]) == list(range(2, 9))
    assert (elbow["clusters_found"] <= elbow["k"]).all()
    assert elbow["cost"].iloc[-1] <= elbow["cost"].iloc[0]


def test_anomalies_are_far_from_every_centroid(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    c = clean(spark, folder)
    model = clustering.driving_model(c)
    far = clusters.driving_anomalies(spark, folder).toPandas()
    assert (far["distance"] > 4.0).all()
    assigned = model.assign(c, distance="distance")
    assert assigned.filter("distance > 4.0").count() == len(far)


def test_incremental_merge_resumes_and_replays(spark, tmp_root):
    # Made-up readings for the test: two arrival days, a late row and an exact copy.
    t = dt.datetime
    rows = [
        (1, "V1", t(2024, 3, 4, 10, 0, 0), 50.0, 2000.0, t(2024, 3, 4, 10, 0, 1)),
        (2, "V1", t(2024, 3, 4, 10, 0, 2), 90.0, 4500.0, t(2024, 3, 4, 10, 0, 3)),
        (2, "V1", t(2024, 3, 4, 10, 0, 2), 90.0, 4500.0, t(2024, 3, 4, 10, 0, 3)),
        (3, "V1", t(2024, 3, 4, 10, 0, 1), 60.0, 2100.0, t(2024, 3, 5, 9, 0, 0)),
        (4, "V2", t(2024, 3, 5, 8, 0, 0), 0.0, 700.0, t(2024, 3, 5, 8, 0, 5)),
        (5, None, t(2024, 3, 5, 8, 0, 0), 1.0, 700.0, t(2024, 3, 5, 8, 0, 5)),
    ]
    schema = "reading_id BIGINT, VehicleID STRING, timestamp TIMESTAMP, gps_speed DOUBLE, rpm DOUBLE, received_at TIMESTAMP"
    df = spark.createDataFrame(rows, schema)
    first_day = df.filter(F.to_date("received_at") == F.lit("2024-03-04").cast("date"))
    incremental.run_daily_merge(spark, first_day, tmp_root)  # a run stopped after one batch
    resumed = incremental.run_daily_merge(spark, df, tmp_root).toPandas()
    store = incremental.DayStore(spark, tmp_root)
    store.update_daily_summary(store.add(first_day, "2024-03-04"))  # a replayed batch
    replayed = store.daily_summary().toPandas()
    from fleetlens.operators.cleaning import clean_typed
    from fleetlens.operators.rollups import daily_summary
    from tests.compare import frames_equal

    want = daily_summary(clean_typed(df)).toPandas()
    assert frames_equal(resumed, want) is None
    assert frames_equal(replayed, want) is None
    safety = incremental.run_safety_merge(spark, df, f"{tmp_root}/safety").toPandas()
    v1 = safety[safety["VehicleID"] == "V1"].iloc[0]
    assert v1["Records"] == 4 and v1["OverSpeed_Count"] == 2 and v1["HighRPM_Count"] == 2
    assert isinstance(safety, pd.DataFrame)


def test_an_arrival_day_that_grows_is_applied_again(spark, tmp_root):
    from fleetlens.operators.cleaning import clean_typed
    from fleetlens.operators.motion import READING_ORDER, flagged_readings
    from fleetlens.operators.rollups import daily_summary, safety_daily
    from tests.compare import frames_equal

    t = dt.datetime
    # Made-up readings for the test: three active days that arrive out of order on two days.
    rows = [(i, "V1", t(2024, 3, d, 10, 0, s), 20.0 * s, 2000.0, t(2024, 3, a, 12, 0, 0)) for i, (d, s, a) in enumerate(
        [(4, 1, 7), (4, 2, 7), (5, 1, 8), (5, 3, 7), (6, 0, 7), (6, 4, 8), (4, 5, 7), (5, 5, 7)]
    )]
    schema = "reading_id BIGINT, VehicleID STRING, timestamp TIMESTAMP, gps_speed DOUBLE, rpm DOUBLE, received_at TIMESTAMP"
    whole = spark.createDataFrame(rows, schema)
    incremental.run_daily_merge(spark, whole.filter("reading_id < 6"), f"{tmp_root}/daily")
    incremental.run_safety_merge(spark, whole.filter("reading_id < 6"), f"{tmp_root}/safety")
    daily = incremental.run_daily_merge(spark, whole, f"{tmp_root}/daily").toPandas()
    safety = incremental.run_safety_merge(spark, whole, f"{tmp_root}/safety").toPandas()
    assert frames_equal(daily, daily_summary(clean_typed(whole)).toPandas()) is None
    assert frames_equal(safety, safety_daily(flagged_readings(clean_typed(whole), READING_ORDER)).select(*safety.columns).toPandas()) is None
    # A late reading recounts its own day and the vehicle's next one, and reads no other day.
    store = incremental.DayStore(spark, f"{tmp_root}/safety")
    before = {d.name: {f.name for f in d.iterdir()} for d in pathlib.Path(store.root, "safety_daily").glob("Date=*")}
    late = store.add(whole.filter("reading_id = 6"), "again")
    assert {r["timestamp"].day for r in store.readings(late).collect()} == {4}
    store.update_safety_daily(late)
    after = {d.name: {f.name for f in d.iterdir()} for d in pathlib.Path(store.root, "safety_daily").glob("Date=*")}
    assert {d[-2:] for d in after if after[d] != before.get(d)} == {"04", "05"}


def test_pipeline_counts_reports_and_reruns(spark, tmp_root):
    import pytest

    from fleetlens.operators.cleaning import MissingColumnsError
    from fleetlens.plans.pipeline import REPORTS, run_pipeline
    from fleetlens.sources.reports import read_report

    t = dt.datetime
    # Made-up readings for the test, with a null speed, a negative speed and an untimed row.
    rows = [
        (1, "V1", t(2024, 3, 4, 10, 0, 0), 50.0, 2000.0, t(2024, 3, 4, 10, 0, 1)),
        (2, "V1", t(2024, 3, 4, 10, 0, 2), 90.0, 4500.0, t(2024, 3, 4, 10, 0, 3)),
        (3, "V2", t(2024, 3, 4, 11, 0, 0), 0.0, 700.0, t(2024, 3, 4, 11, 0, 1)),
        (4, "V2", t(2024, 3, 4, 11, 0, 1), 9.0, 900.0, t(2024, 3, 4, 11, 0, 2)),
        (5, "V3", t(2024, 3, 4, 12, 0, 0), 30.0, 1500.0, t(2024, 3, 4, 12, 0, 1)),
        (6, "V4", t(2024, 3, 4, 12, 0, 0), 130.0, 5500.0, t(2024, 3, 4, 12, 0, 1)),
        (7, "V1", t(2024, 3, 4, 10, 0, 4), None, 2000.0, t(2024, 3, 4, 10, 0, 5)),
        (8, "V1", t(2024, 3, 4, 10, 0, 5), -2.0, 2000.0, t(2024, 3, 4, 10, 0, 6)),
        (9, "V1", None, 40.0, 2000.0, t(2024, 3, 4, 10, 0, 6)),
    ]
    schema = "reading_id BIGINT, VehicleID STRING, timestamp TIMESTAMP, gps_speed DOUBLE, rpm DOUBLE, received_at TIMESTAMP"
    df = spark.createDataFrame(rows, schema)
    result = run_pipeline(df, tmp_root)
    assert (result.rows_loaded, result.rows_kept) == (9, 6)
    assert result.tables["safety_summary"].count() == 4
    assert {r["feature_a"] for r in result.correlation.collect()} == {"gps_speed", "rpm"}
    rerun = run_pipeline(df.filter("VehicleID <> 'V4'"), tmp_root)
    for name in REPORTS:
        assert read_report(spark, tmp_root, name).count() == rerun.tables[name].count()
    assert read_report(spark, tmp_root, "safety_summary").count() == 3
    with pytest.raises(MissingColumnsError, match="rpm"):
        run_pipeline(df.drop("rpm"), tmp_root)
