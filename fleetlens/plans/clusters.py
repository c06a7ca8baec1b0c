"""Clustering jobs: standardized features, risk buckets and driving-pattern clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT_CONFIG
from fleetlens.operators import clustering
from fleetlens.operators.cleaning import clean_typed
from fleetlens.plans.common import clean, load, scored
from fleetlens.sources.reports import read_report, write_report
from fleetlens.sources.storage import job_path


def standardize_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Z-scores of speed and RPM for every clean reading."""
    c = clean(spark, sf_dir)
    scaling = clustering.fit_scaling(c)
    return c.select("reading_id", scaling.z("gps_speed").alias("z_speed"), scaling.z("rpm").alias("z_rpm"))


def risk_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vehicle's score with its risk cluster and label."""
    return clustering.risk_buckets(scored(spark, sf_dir))


def cluster_mean_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean score and size of each risk cluster."""
    return clustering.cluster_mean_scores(clustering.risk_buckets(scored(spark, sf_dir))).select(
        "Risk_Cluster", "Risk_Label", "vehicles", "mean_score"
    )


def risk_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vehicles and fleet share per risk label."""
    return clustering.risk_distribution(clustering.risk_buckets(scored(spark, sf_dir)))


def driving_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every clean reading in one of four driving patterns; writes the driving_clusters report."""
    c = clean(spark, sf_dir)
    model = clustering.driving_model(c, DEFAULT_CONFIG)
    root = job_path(spark, "driving_clusters", sf_dir, "reports")
    write_report(clustering.driving_clusters(c, model), root, "driving_clusters")
    return read_report(spark, root, "driving_clusters")


def cluster_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 200 clustered readings with the smallest speed, then RPM."""
    c = clean(spark, sf_dir)
    model = clustering.driving_model(c, DEFAULT_CONFIG)
    return clustering.driving_clusters(c, model).orderBy("gps_speed", "rpm").limit(200)


def elbow_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """k-means cost of the driving readings for k = 2..8."""
    c = clean(spark, sf_dir)
    ks = list(range(2, 9))
    _, fits = clustering.fit_driving_model(c, DEFAULT_CONFIG, ks)
    rows = [(k, fits[k].cost, fits[k].clusters_found) for k in ks if k in fits]
    return spark.createDataFrame(rows, "k INT, cost DOUBLE, clusters_found INT")


def driving_profile_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vehicle's share of readings in each driving cluster."""
    c = clean(spark, sf_dir)
    model = clustering.driving_model(c, DEFAULT_CONFIG)
    if model.result is None:
        return c.select("VehicleID").limit(0).withColumns(
            {"Cluster": F.lit(None).cast("int"), "readings": F.lit(None).cast("bigint"), "share": F.lit(None).cast("double")}
        )
    g = model.assign(c).groupBy("VehicleID", "Cluster").agg(F.count(F.lit(1)).alias("readings"))
    total = F.sum("readings").over(Window.partitionBy("VehicleID"))
    return g.withColumn("share", F.col("readings") / total)


def assign_driving_clusters_imu(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accelerometer units' readings assigned to the driving clusters fitted on the main readings."""
    model = clustering.driving_model(clean(spark, sf_dir), DEFAULT_CONFIG)
    imu = clean_typed(load(spark, sf_dir, "imu_readings"))
    if model.result is None:
        return imu.select("reading_id", "VehicleID").limit(0).withColumns(
            {"Cluster": F.lit(None).cast("int"), "distance": F.lit(None).cast("double")}
        )
    return model.assign(imu, distance="distance").select("reading_id", "VehicleID", "Cluster", "distance")


def driving_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean readings farther than 4 standardized units from every driving centroid."""
    c = clean(spark, sf_dir)
    model = clustering.driving_model(c, DEFAULT_CONFIG)
    cols = ("reading_id", "VehicleID", "timestamp", "gps_speed", "rpm", "Cluster", "distance")
    if model.result is None:
        return c.limit(0).withColumns({"Cluster": F.lit(None).cast("int"), "distance": F.lit(None).cast("double")}).select(*cols)
    x = model.assign(c, distance="distance")
    return x.filter(F.col("distance") > DEFAULT_CONFIG.anomaly_distance).select(*cols)
