"""Operators on small hand-built inputs, including odd rows, with values derived by hand."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlens.config import SafetyConfig
from fleetlens.operators import cleaning, clustering, insights, rollups, scoring
from fleetlens.operators.motion import derive_acceleration, flagged_readings, with_acceleration
from fleetlens.operators.ranking import global_row_number
from fleetlens.operators.sequence import with_previous, with_running_sum
from fleetlens.sources import snapshot
from fleetlens.sources.reports import read_report, write_report

RAW = "deviceID STRING, timeStamp STRING, gps_speed STRING, rpm STRING"
TYPED = "reading_id BIGINT, VehicleID STRING, timestamp TIMESTAMP, gps_speed DOUBLE, rpm DOUBLE"


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def test_time_formats_and_dirty_rows(spark):
    rows = [
        ("A", "0403-2024 05:06:01", "40", "1500"),
        ("A", "202403-04 05:06:02", "40", "1500"),
        ("A", "0403-2024", "40", "1500"),
        ("A", "03/04/2024 05:06:03", "40", "1500"),
        ("A", "2024/03/04 05:06:04", "40", "1500"),
        ("A", "04-03-2024 05:06:05", "40", "1500"),
        ("A", "2024-03-04 05:06:06", "40", "1500"),
        ("A", "04-03-2024", "40", "1500"),
        ("A", "2024/03/04 05:06:07", "0", "-5"),
        ("A", "31-02-2024", "40", "1500"),
        ("A", "3/4/2024 05:06:08", "40", "1500"),
        ("A", "05:06:08", "40", "1500"),
        (None, "2024/03/04 05:06:09", "40", "1500"),
        ("A", "2024/03/04 05:06:10", None, "1500"),
        ("A", "2024/03/04 05:06:11", "40", None),
        ("A", "2024/03/04 05:06:12", "-1", "1500"),
        ("A", "2024/03/04 05:06:13", "n/a", "1500"),
    ]
    raw = spark.createDataFrame(rows, RAW)
    kept = cleaning.clean_readings(raw).collect()
    assert len(kept) == 9
    assert {r["Date"] for r in kept} == {dt.date(2024, 3, 4)}
    counts = cleaning.ingest_counts(raw).first()
    assert (counts["rows_loaded"], counts["rows_kept"]) == (17, 9)
    reasons = cleaning.split_csv_lines(raw.withColumn("file_name", F.lit("f")).withColumn("line_no", F.lit(1)))
    got = sorted(r["reason"] for r in reasons.filter("reason IS NOT NULL").collect())
    assert got == sorted(["bad_timestamp"] * 3 + ["missing_vehicle", "bad_speed", "bad_rpm", "negative_speed", "bad_speed"])


def test_iso_text_with_fraction_and_trailing_space(spark):
    raw = spark.createDataFrame(
        [("A", "2024-03-04T05:06:07.123", "1", "1"), ("A", " 2024-03-04 05:06:06 ", " 12.5 ", "900"), ("A", "2024-03-04T05:06:07", "NaN", "1")],
        RAW,
    )
    out = cleaning.typed_readings(raw).orderBy("gps_speed").collect()
    assert out[0]["gps_speed"] is None  # NaN text counts as missing
    assert out[1]["timestamp"] == ts("2024-03-04 05:06:07.123")
    assert out[2]["gps_speed"] == 12.5


def test_schema_variants(spark):
    with pytest.raises(cleaning.MissingColumnsError, match="rpm"):
        cleaning.clean_readings(spark.createDataFrame([("A", "2024-03-04 00:00:00", "1")], "deviceID STRING, timeStamp STRING, gps_speed STRING"))
    no_time = spark.createDataFrame([("A", "1", "1")], "VehicleID STRING, gps_speed STRING, rpm STRING")
    assert cleaning.clean_readings(no_time).count() == 0
    both = spark.createDataFrame([("dev", "veh", "2024-03-04 00:00:00", "1", "1")], "deviceID STRING, VehicleID STRING, timeStamp STRING, gps_speed STRING, rpm STRING")
    assert cleaning.clean_readings(both).first()["VehicleID"] == "veh"


def _edges(spark):
    rows = [
        (1, "A", ts("2024-03-04 23:59:54"), 0.0, 800.0),
        (2, "A", ts("2024-03-04 23:59:56"), 36.0, 4000.0),
        (3, "A", ts("2024-03-04 23:59:56"), 80.0, 4001.0),
        (4, "A", ts("2024-03-04 23:59:58"), 81.0, 3000.0),
        (5, "A", ts("2024-03-05 00:00:00"), 45.0, 2000.0),
        (6, "A", ts("2024-03-05 00:00:10"), 5.0, 900.0),
        (7, "B", ts("2024-03-04 10:00:00"), 0.0, 800.0),
        (8, "B", ts("2024-03-04 10:00:01"), 9.0, 1200.0),
        (9, "B", ts("2024-03-04 10:00:02"), 0.0, 800.0),
        (10, "C", ts("2024-03-04 10:00:00.100"), 50.0, 2000.0),
        (11, "C", ts("2024-03-04 10:00:00.900"), 60.0, 2000.0),
        (12, "C", ts("2024-03-04 10:00:01.100"), 63.6, 2000.0),
        (13, "D", ts("2024-03-04 10:00:00"), 120.0, 5000.0),
    ]
    return cleaning.clean_typed(spark.createDataFrame(rows, TYPED))


@pytest.mark.parametrize("bucket", [900, 1])
def test_acceleration_and_flags_at_edges(spark, bucket):
    cfg = SafetyConfig(sequence_bucket_seconds=bucket)
    out = {r["reading_id"]: r for r in flagged_readings(_edges(spark), cfg=cfg).collect()}
    acc = {k: (None if v["acceleration"] is None else round(v["acceleration"], 6)) for k, v in out.items()}
    assert acc == {1: None, 2: 5.0, 3: None, 4: 0.138889, 5: -5.0, 6: -1.111111, 7: None, 8: 2.5, 9: -2.5,
                   10: None, 11: None, 12: 1.0, 13: None}
    assert out[8]["Harsh_Accel"] == 0 and out[9]["Harsh_Brake"] == 0  # strict thresholds
    assert out[2]["HighRPM"] == 0 and out[3]["OverSpeed"] == 0 and out[6]["Idle"] == 0
    assert out[5]["Harsh_Brake"] == 1 and out[5]["Date"] == dt.date(2024, 3, 5)


def test_scores_and_labels_at_edges(spark):
    daily = rollups.safety_daily(flagged_readings(_edges(spark)))
    a_days = {r["Date"]: r for r in daily.filter("VehicleID = 'A'").collect()}
    assert a_days[dt.date(2024, 3, 4)]["Records"] == 4 and a_days[dt.date(2024, 3, 5)]["Harsh_Brake_Count"] == 1
    scored = scoring.score_safety(rollups.safety_summary(daily))
    got = {r["VehicleID"]: r["Safety_Score"] for r in scored.collect()}
    assert got == {"A": 52.33, "B": 89.33, "C": 100.0, "D": 0.0}
    labels = {r["VehicleID"]: r["Risk_Label"] for r in clustering.risk_buckets(scored).collect()}
    assert labels == {"A": "Medium Risk", "B": "Low Risk", "C": "Low Risk", "D": "High Risk"}


def test_supplied_acceleration_is_used_as_is(spark):
    vals = [None, float("nan"), 2.5, 2.51, -2.5, -2.51]
    rows = [(i, "V", ts(f"2024-03-04 10:00:0{i}"), 50.0, 2000.0, a) for i, a in enumerate(vals)]
    df = cleaning.clean_typed(spark.createDataFrame(rows, TYPED + ", acceleration DOUBLE"))
    x = with_acceleration(df)
    from fleetlens.operators.motion import flag_events

    out = flag_events(x).orderBy("reading_id").collect()
    assert [r["Harsh_Accel"] for r in out] == [0, 0, 0, 1, 0, 0]
    assert [r["Harsh_Brake"] for r in out] == [0, 0, 0, 0, 0, 1]
    assert out[1]["acceleration"] is None
    assert "Window" not in x._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "counts,total,score",
    [
        ((0, 0, 0, 0, 0), 0, 100.0),
        ((0, 10, 0, 0, 0), 10, 84.0),
        ((0, 0, 1, 0, 0), 10, 96.0),
        ((0, 0, 0, 1, 0), 10, 92.0),
        ((0, 0, 0, 0, 1), 10, 91.0),
        ((1, 0, 0, 0, 0), 32, 98.12),
        ((1, 0, 1, 0, 1), 1, 0.0),
    ],
)
def test_score_formula(spark, counts, total, score):
    cols = "VehicleID STRING, OverSpeed_Count BIGINT, Idle_Count BIGINT, HighRPM_Count BIGINT, Harsh_Accel_Count BIGINT, Harsh_Brake_Count BIGINT, Total_Records BIGINT"
    df = spark.createDataFrame([("V", *counts, total)], cols)
    r = scoring.score_safety(df).first()
    assert r["Safety_Score"] == score
    assert r["Records"] == max(total, 1)


@pytest.mark.parametrize(
    "scores,labels",
    [
        ([], []),
        ([70.0], ["Unknown"]),
        ([99.0, 100.0], ["High Risk", "Medium Risk"]),
        ([100.0, 100.0, 100.0], ["High Risk"] * 3),
        ([10.0, 12.0, 50.0, 52.0, 90.0, 92.0], ["High Risk"] * 2 + ["Medium Risk"] * 2 + ["Low Risk"] * 2),
    ],
)
def test_risk_buckets(spark, scores, labels):
    df = spark.createDataFrame([(f"V{i}", s) for i, s in enumerate(scores)], "VehicleID STRING, Safety_Score DOUBLE")
    out = clustering.risk_buckets(df).orderBy("Safety_Score", "VehicleID").collect()
    assert [r["Risk_Label"] for r in out] == labels


def test_driving_clusters_recover_separated_groups(spark):
    centres = [(10, 900), (40, 4500), (70, 1800), (110, 5000)]
    rows = [(float(s + ds), float(r + dr)) for s, r in centres for ds in (-1, 0, 1) for dr in (-20, 0, 20)]
    df = spark.createDataFrame(rows, "gps_speed DOUBLE, rpm DOUBLE")
    model = clustering.driving_model(df)
    out = clustering.driving_clusters(df, model).collect()
    by_centre = {}
    for r in out:
        c = min(range(4), key=lambda i: abs(r["gps_speed"] - centres[i][0]))
        by_centre.setdefault(c, set()).add(r["Cluster"])
    assert by_centre == {0: {0}, 1: {1}, 2: {2}, 3: {3}}
    assert clustering.driving_clusters(df.limit(3), clustering.driving_model(df.limit(3))).count() == 0


def test_kmeans_result_is_a_fixed_point(spark, data_dir):
    from fleetlens.plans.common import clean

    c = clean(spark, f"{data_dir}/sf0.001")
    model = clustering.driving_model(c)
    z = model.assign(standardized := c.select("gps_speed", "rpm"))
    means = (
        z.select(model.scaling.z("gps_speed").alias("a"), model.scaling.z("rpm").alias("b"), "Cluster")
        .groupBy("Cluster").agg(F.avg("a").alias("a"), F.avg("b").alias("b")).orderBy("Cluster").collect()
    )
    for r in means:
        a, b = model.result.centers[r["Cluster"]]
        assert abs(r["a"] - a) < 1e-9 and abs(r["b"] - b) < 1e-9
    assert standardized.count() == z.count()


def test_standardize_and_constant_correlation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "gps_speed DOUBLE, rpm DOUBLE")
    sc = clustering.fit_scaling(df)
    z = sorted(r[0] for r in df.select(sc.z("gps_speed")).collect())
    assert z == [-1.0, 1.0]
    assert {r[0] for r in df.select(sc.z("rpm")).collect()} == {0.0}
    corr = {(r["feature_a"], r["feature_b"]): r["corr"] for r in insights.correlation_matrix(df).collect()}
    assert corr[("gps_speed", "gps_speed")] == 1.0 and corr[("gps_speed", "rpm")] is None and corr[("rpm", "rpm")] is None


def test_bucketed_previous_equals_plain_window(spark):
    # Made-up readings for the test: one hot vehicle, ties and exact copies.
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        v = "HOT" if rnd.random() < 0.5 else f"V{rnd.randint(1, 5)}"
        t = ts("2024-03-04 00:00:00") + dt.timedelta(seconds=rnd.randint(0, 5000))
        rows.append((i % 550, v, t, float(rnd.randint(0, 120)), float(rnd.randint(600, 5000))))
    df = spark.createDataFrame(rows, TYPED)
    order = ["timestamp", "reading_id", "gps_speed", "rpm"]
    w = Window.partitionBy("VehicleID").orderBy(*order)
    want = df.select("*", F.lag("gps_speed").over(w).alias("p"), F.sum(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("n"))
    for bucket in (1, 37, 100000):
        got = with_previous(df, ["VehicleID"], order, ["gps_speed"], bucket)
        got = with_running_sum(got.withColumn("one", F.lit(1)), ["VehicleID"], order, "one", "n", bucket)
        a = sorted((r["VehicleID"], r["timestamp"], r["reading_id"], r["gps_speed"], r["rpm"], r["prev_gps_speed"], r["n"]) for r in got.collect())
        b = sorted((r["VehicleID"], r["timestamp"], r["reading_id"], r["gps_speed"], r["rpm"], r["p"], r["n"]) for r in want.collect())
        assert a == b


def test_global_row_number_is_consecutive(spark):
    df = spark.createDataFrame([(f"V{i:03d}", float(i % 7)) for i in range(200)], "VehicleID STRING, Safety_Score DOUBLE")
    got = global_row_number(df, ["Safety_Score", "VehicleID"], "pos").orderBy("pos").collect()
    assert [r["pos"] for r in got] == list(range(1, 201))
    assert [(r["Safety_Score"], r["VehicleID"]) for r in got] == sorted((r["Safety_Score"], r["VehicleID"]) for r in got)


def test_reports_roundtrip_empty_and_missing(spark, tmp_root):
    from fleetlens.schemas import DAILY_SUMMARY_DDL

    empty = spark.createDataFrame([], DAILY_SUMMARY_DDL)
    write_report(empty, tmp_root, "daily_summary")
    assert read_report(spark, tmp_root, "daily_summary").count() == 0
    missing = read_report(spark, tmp_root, "safety_daily")
    assert missing.count() == 0 and "OverSpeed_Count" in missing.columns
    rows = spark.createDataFrame([(" V1", dt.date(2024, 3, 4), 1.5, 2.0, 900.0, 1000.0, 2)], DAILY_SUMMARY_DDL)
    write_report(rows, tmp_root, "daily_summary")
    assert read_report(spark, tmp_root, "daily_summary").first()["VehicleID"] == " V1"


def test_snapshot_skips_empty_and_falls_back(spark, tmp_root):
    from fleetlens.schemas import SAFETY_SUMMARY_DDL

    store = snapshot.DocumentStore(format="json", root=f"{tmp_root}/store")
    one = spark.createDataFrame([("V1", 1, 0, 0, 0, 0, 5, 5, 40.0, 0, "High Risk")], SAFETY_SUMMARY_DDL)
    assert snapshot.publish_snapshot({"safety_summary": one}, store) == {"safety_summary": "published"}
    empty = spark.createDataFrame([], SAFETY_SUMMARY_DDL)
    assert snapshot.publish_snapshot({"safety_summary": empty}, store) == {"safety_summary": "skipped_empty"}
    assert snapshot.read_snapshot(spark, store, "safety_summary").count() == 1
    gone = snapshot.DocumentStore(format="json", root=f"{tmp_root}/no_store")
    write_report(one, f"{tmp_root}/reports", "safety_summary")
    tables, source = snapshot.load_dashboard_tables(spark, gone, f"{tmp_root}/reports")
    assert source == "reports" and tables["safety_summary"].count() == 1 and tables["daily_summary"].count() == 0


def test_plans_stay_in_the_jvm_and_push_filters(spark, data_dir):
    from fleetlens.plans import safety

    plan = safety.flag_events(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
    df = safety.clean_readings(spark, f"{data_dir}/sf0.001")
    scan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    pushed = [line for line in scan.splitlines() if "PushedFilters" in line][0]
    assert "IsNotNull(VehicleID)" in pushed and "GreaterThanOrEqual(gps_speed,0.0)" in pushed


def test_derive_acceleration_ignores_extra_columns(spark):
    out = derive_acceleration(_edges(spark).withColumn("extra", F.lit("x")))
    assert "extra" in out.columns and out.count() == 13


@pytest.mark.parametrize("bucket", [900, 1])
def test_trips_and_episodes_with_copies(spark, bucket):
    from fleetlens.operators.sessions import event_episodes, trip_sessions

    cfg = SafetyConfig(sequence_bucket_seconds=bucket)
    # Made-up readings for the test: an exact copy opens each trip, then a gap over ten minutes.
    rows = [
        (1, "V", ts("2024-03-04 10:00:00"), 90.0, 2000.0),
        (1, "V", ts("2024-03-04 10:00:00"), 90.0, 2000.0),
        (2, "V", ts("2024-03-04 10:00:05"), 95.0, 2000.0),
        (3, "V", ts("2024-03-04 10:00:10"), 20.0, 2000.0),
        (4, "V", ts("2024-03-04 10:20:00"), 85.0, 2000.0),
        (4, "V", ts("2024-03-04 10:20:00"), 85.0, 2000.0),
    ]
    df = cleaning.clean_typed(spark.createDataFrame(rows, TYPED))
    trips = sorted((r["trip_start"], r["readings"]) for r in trip_sessions(df, cfg=cfg).collect())
    assert trips == [(ts("2024-03-04 10:00:00"), 4), (ts("2024-03-04 10:20:00"), 2)]
    eps = sorted(
        (r["episode_no"], r["readings"])
        for r in event_episodes(flagged_readings(df, cfg=cfg), cfg=cfg).filter("Event = 'OverSpeed'").collect()
    )
    assert eps == [(1, 3), (2, 2)]


def test_csv_source_keeps_exact_text_and_missing_path_fails(spark, tmp_root):
    from pyspark.errors import AnalysisException

    from fleetlens.sources.tables import read_raw_csv, read_readings

    with pytest.raises(AnalysisException):
        read_readings(spark, f"{tmp_root}/nowhere.csv", "csv").collect()
    # Made-up export lines for the test: padding, an empty id, a decimal comma and a null id.
    lines = [
        "deviceID,timeStamp,gps_speed,rpm,file_name,line_no",
        'VH1 ,2024-03-04 10:00:00, 12.5 ,900,f.csv,2',
        '"",2024-03-04 10:00:01,10,900,f.csv,3',
        'VH2,2024-03-04 10:00:02,"12,5",900,f.csv,4',
        ',2024-03-04 10:00:03,10,900,f.csv,5',
    ]
    path = f"{tmp_root}/exports"
    import os

    os.makedirs(path)
    with open(f"{path}/part.csv", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    raw = read_raw_csv(spark, path)
    split = {r["line_no"]: r for r in cleaning.split_csv_lines(raw).collect()}
    assert split[2]["reason"] is None and split[2]["VehicleID"] == "VH1 " and split[2]["gps_speed"] == 12.5
    assert split[3]["reason"] == "missing_vehicle" and split[5]["reason"] == "missing_vehicle"
    assert split[4]["reason"] == "bad_speed"


def test_dedupe_keeps_first_arrival_then_most_complete_copy(spark):
    t = dt.datetime
    # Made-up messages for the test: a resend, and two copies that tie on arrival time.
    rows = [
        (1, "V1", t(2024, 3, 4, 10), 50.0, 900.0, t(2024, 3, 4, 10, 0, 5)),
        (1, "V1", t(2024, 3, 4, 10), 50.0, 900.0, t(2024, 3, 5, 9)),
        (2, None, t(2024, 3, 4, 11), 60.0, 900.0, t(2024, 3, 4, 11, 0, 5)),
        (2, "V2", t(2024, 3, 4, 11), 60.0, 900.0, t(2024, 3, 4, 11, 0, 5)),
    ]
    schema = "reading_id BIGINT, VehicleID STRING, timestamp TIMESTAMP, gps_speed DOUBLE, rpm DOUBLE, received_at TIMESTAMP"
    out = {r["reading_id"]: r for r in insights.dedupe_readings(spark.createDataFrame(rows, schema)).collect()}
    assert out[1]["received_at"] == t(2024, 3, 4, 10, 0, 5)
    assert out[2]["VehicleID"] == "V2"


def test_only_tied_readings_are_aggregated(spark):
    one, two = ts("2024-03-04 00:00:01"), ts("2024-03-04 00:00:02")
    rows = [(1, "A", one, 10.0, 900.0), (1, "A", one, 10.0, 900.0), (2, "A", one, 12.0, 900.0), (3, "A", two, 5.0, 900.0), (4, "B", one, 5.0, 900.0)]
    found = insights.timestamp_ties(spark.createDataFrame(rows, TYPED))
    assert [tuple(r) for r in found.collect()] == [("A", one, 3, 2, 10.0, 12.0)]
    plan = found._sc._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "simple")
    assert "Window" in plan and "Aggregate" not in plan[plan.rindex("Window") :]
