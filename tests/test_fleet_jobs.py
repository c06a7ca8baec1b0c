"""Jobs whose results depend on fitted clusters or stored files, checked against the tables they come from."""

import os

import numpy as np
import pytest

from fleetlens.plans import batch, clusters, ingest, safety_sql
from fleetlens.plans.common import clean
from tests.compare import frames_equal
from tests.conftest import duck_for


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


def test_preview_holds_the_slowest_readings_with_their_clusters(spark, folder):
    preview = clusters.cluster_preview(spark, folder).toPandas()
    readings = clean(spark, folder).select("gps_speed", "rpm").toPandas().sort_values(["gps_speed", "rpm"]).head(200)
    assert preview[["gps_speed", "rpm"]].to_numpy().tolist() == readings.to_numpy().tolist()
    whole = clusters.driving_clusters(spark, folder).toPandas()
    cluster = dict(zip(zip(whole["gps_speed"], whole["rpm"]), whole["Cluster"]))
    assert [cluster[pair] for pair in zip(preview["gps_speed"], preview["rpm"])] == preview["Cluster"].tolist()


def test_accelerometer_readings_take_the_nearest_cluster_of_the_main_readings(spark, folder):
    main = clusters.driving_clusters(spark, folder).toPandas()
    features = ["gps_speed", "rpm"]
    mean, deviation = main[features].mean().to_numpy(), main[features].std(ddof=0).to_numpy()
    # In a settled k-means, each centroid is the mean of its cluster.
    centroids = (main.groupby("Cluster")[features].mean().to_numpy() - mean) / deviation
    imu = clean(spark, folder, "imu_readings").select("reading_id", *features).toPandas().drop_duplicates("reading_id").set_index("reading_id")
    found = clusters.assign_driving_clusters_imu(spark, folder).toPandas()
    assert len(found) == clean(spark, folder, "imu_readings").count()
    points = (imu.loc[found["reading_id"], features].to_numpy() - mean) / deviation
    away = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(found["distance"], away.min(axis=1), atol=1e-6)
    assert np.allclose(away[np.arange(len(found)), found["Cluster"]], away.min(axis=1), atol=1e-6)


@pytest.mark.parametrize("job", [batch.write_reports, batch.publish_snapshot, batch.snapshot_fallback])
def test_stored_summaries_equal_the_sql(spark, folder, job):
    want = duck_for(folder).sql(safety_sql.LABELLED_SUMMARY).df()
    for _ in range(2):  # a rerun replaces what is stored
        assert frames_equal(job(spark, folder).toPandas(), want, rel=1e-7, abs_tol=1e-7) is None


def test_required_columns_by_table(spark, folder, tmp_path):
    assert all(r["missing"] == [] and r["has_time"] for r in ingest.require_columns(spark, folder).collect())
    for name, columns in (("readings", "1 AS deviceID, 2 AS rpm"), ("raw_feed", "1 AS x, 2 AS timeStamp"), ("imu_readings", "1 AS VehicleID")):
        spark.range(1).selectExpr(*columns.split(", ")).write.parquet(f"{tmp_path}/{name}.parquet")
    found = {r["table_name"]: (r["missing"], r["has_time"]) for r in ingest.require_columns(spark, str(tmp_path)).collect()}
    assert found == {
        "readings": (["gps_speed"], False),
        "raw_feed": (["VehicleID", "gps_speed", "rpm"], True),
        "imu_readings": (["gps_speed", "rpm"], False),
    }
