"""Reports and snapshots are replaced as a whole."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.schemas import DAILY_SUMMARY_DDL
from fleetlens.sources.reports import read_report, write_report
from fleetlens.sources.snapshot import DocumentStore, publish_snapshot, read_snapshot

NAME = "daily_summary"


def summary(spark, *vehicles: str):
    return spark.createDataFrame([(v, dt.date(2024, 3, 4), 1.0, 2.0, 900.0, 1000.0, 2) for v in vehicles], DAILY_SUMMARY_DDL)


def broken(df):
    """The same table, of which one row can't be computed."""
    return df.repartition(4, "VehicleID").withColumn("Records", F.when(F.col("VehicleID") == "V3", F.raise_error("made up")).otherwise(F.col("Records")))


def ids(df) -> list[str]:
    return sorted(r["VehicleID"] for r in df.collect())


def test_a_failed_rewrite_leaves_the_old_report(spark, tmp_root):
    write_report(summary(spark, "V0"), tmp_root, NAME)
    write_report(summary(spark, "V1", "V2"), tmp_root, NAME)
    for _ in range(2):
        with pytest.raises(Exception, match="made up"):
            write_report(broken(summary(spark, "V3", "V4", "V5")), tmp_root, NAME)
        assert ids(read_report(spark, tmp_root, NAME)) == ["V1", "V2"]
    write_report(summary(spark, "V6"), tmp_root, NAME)
    assert ids(read_report(spark, tmp_root, NAME)) == ["V6"]


def test_an_open_report_stays_whole_and_can_be_rewritten_from_itself(spark, tmp_root):
    write_report(summary(spark, "V1", "V2"), tmp_root, NAME)
    before = read_report(spark, tmp_root, NAME)
    write_report(before.filter("VehicleID = 'V1'"), tmp_root, NAME)
    assert ids(before) == ["V1", "V2"]
    assert ids(read_report(spark, tmp_root, NAME)) == ["V1"]


def test_files_of_other_programs_are_read(spark, tmp_path):
    (tmp_path / NAME).mkdir()
    header = "VehicleID,Date,Avg_Speed,Max_Speed,Avg_RPM,Max_RPM,Records"
    (tmp_path / NAME / "part.csv").write_text(f"{header}\nV1,2024-03-04,1.0,2.0,900.0,1000.0,2\n")
    assert ids(read_report(spark, str(tmp_path), NAME)) == ["V1"]


def test_a_failed_upload_leaves_the_old_snapshot(spark, tmp_root):
    store = DocumentStore(format="json", root=tmp_root)
    assert publish_snapshot({NAME: summary(spark, "V1")}, store) == {NAME: "published"}
    assert publish_snapshot({NAME: broken(summary(spark, "V2", "V3", "V4"))}, store)[NAME].startswith("failed")
    assert ids(read_snapshot(spark, store, NAME)) == ["V1"]
