"""Values that real feeds hold and reports must carry: odd ids, odd numbers, constant features."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.functions.numeric import number_from_text
from fleetlens.functions.timeparse import parse_time_text
from fleetlens.operators import cleaning, clustering
from fleetlens.plans import ingest
from fleetlens.sources.reports import read_report, write_report


def test_only_plain_numbers_are_read(spark):
    texts = ["12", " 3.5 ", "-1", "1e3", ".5", "12d", "5f", "NaN", "0x10", "", None, "1,5"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(number_from_text(F.col("t")).alias("n")).collect()
    assert [r["n"] for r in rows] == [12.0, 3.5, -1.0, 1000.0, 0.5] + [None] * 7


def test_fractions_of_up_to_nine_digits(spark):
    df = spark.createDataFrame([("2025-09-01T10:00:00.123456789",), ("2025-09-01T10:00:00.5",), ("2025-09-01T10:00:00",)], "t string")
    assert [r["x"].microsecond for r in df.select(parse_time_text(F.col("t")).alias("x")).collect()] == [123456, 500000, 0]


def test_parsed_timestamps_can_be_stored(spark, data_dir, tmp_root):
    out = ingest.parse_timestamps(spark, f"{data_dir}/sf0.001")
    out.write.parquet(f"{tmp_root}/parsed")
    assert spark.read.parquet(f"{tmp_root}/parsed").count() == out.count()


def test_reports_keep_ids_exactly(spark, tmp_root):
    # Made-up ids for the test.
    ids = ["", "a\nb", 'q"uo"te', "com,ma", " outer ", "back\\slash", "V1"]
    rows = [(i, dt.date(2025, 9, 1), 1.0, 2.0, 3.0, 4.0, 5) for i in ids]
    df = spark.createDataFrame(rows, "VehicleID string, Date date, Avg_Speed double, Max_Speed double, Avg_RPM double, Max_RPM double, Records long")
    write_report(df, tmp_root, "daily_summary")
    assert sorted(r["VehicleID"] for r in read_report(spark, tmp_root, "daily_summary").collect()) == sorted(ids)


def test_a_missing_report_is_an_error_only_when_just_written(spark, tmp_root):
    assert read_report(spark, tmp_root, "daily_summary").count() == 0
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_report(spark, tmp_root, "daily_summary", check=False).count()


def test_counts_agree_with_cleaning_on_an_empty_id(spark):
    df = spark.createDataFrame([("", dt.datetime(2025, 9, 1), 1.0, 2.0)], "VehicleID string, timestamp timestamp, gps_speed double, rpm double")
    assert cleaning.typed_counts(df).first()["rows_kept"] == cleaning.clean_typed(df).count() == 1


def test_constant_speed_scales_to_zero(spark):
    df = spark.createDataFrame([(0.1, 1.0), (0.1, 2.0), (0.1, 4.0)], "gps_speed double, rpm double")
    for scaling in (clustering.fit_scaling(df), clustering.fit_scaling_weighted(df.withColumn("_mult", F.lit(1.0)))):
        assert {r["z_gps_speed"] for r in clustering.standardize(df, scaling).collect()} == {0.0}


def test_kmeans_starts_from_all_points_and_settles(spark):
    draws = np.random.default_rng(3)
    centres = np.array([[0.0, 0.0], [6.0, 0.0], [0.0, 6.0], [6.0, 6.0]])
    points = centres[draws.integers(0, 4, 24_000)] + draws.normal(0, 0.5, (24_000, 2))
    df = spark.createDataFrame(points.tolist(), "x double, y double").repartition(70)
    fit = clustering.fit_kmeans(df, ("x", "y"), [4], restarts=10)[4]
    best = ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum()
    assert fit.cost <= 1.01 * best
    with pytest.raises(RuntimeError, match="not settled"):
        clustering.fit_kmeans(df, ("x", "y"), [4], restarts=1, max_iter=1)
