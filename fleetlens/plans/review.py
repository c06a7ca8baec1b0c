"""Jobs for those who run the fleet: who became riskier, who drives unsafely for their roads, and how many vehicles are needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.operators import clustering, peers, sessions, usage
from fleetlens.operators.motion import flagged_readings
from fleetlens.operators.rollups import weekly_counts
from fleetlens.operators.scoring import score_records
from fleetlens.plans.common import clean, clean_in_pieces, flagged, scored
from fleetlens.sources.reports import read_report, write_report
from fleetlens.sources.storage import job_path, stored


def with_week_before(labelled: DataFrame) -> DataFrame:
    """Each vehicle-week beside the same vehicle's week before, and whether the vehicle became riskier or safer.

    ``labelled`` has VehicleID, week_start, Safety_Score, Risk_Cluster (0 is the riskiest) and Risk_Label.  Only the
    week that starts seven days earlier counts; without one the vehicle is New.
    """
    before = Window.partitionBy("VehicleID").orderBy(F.unix_date("week_start")).rangeBetween(-7, -7)
    moved = F.col("Risk_Cluster") - F.first("Risk_Cluster").over(before)
    change = F.when(moved < 0, "Riskier").when(moved > 0, "Safer").when(moved == 0, "Same").otherwise("New")
    return labelled.select(
        "VehicleID",
        "week_start",
        "Safety_Score",
        "Risk_Label",
        F.first("Safety_Score").over(before).alias("Previous_Score"),
        F.first("Risk_Label").over(before).alias("Previous_Label"),
        change.alias("Change"),
    )


def weekly_risk_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vehicle's risk label each week beside the week before; also writes how many vehicles moved between labels.

    All weeks are grouped together, so labels compare between weeks.  Weeks of 1970 come from reset clocks and are left out.
    """
    weeks = score_records(weekly_counts(flagged(spark, sf_dir))).filter("year(date_add(week_start, 3)) <> 1970")
    # The risk groups take one score per id; here a vehicle's week is the id.
    week = F.struct("VehicleID", "week_start").alias("VehicleID")
    labelled = clustering.risk_buckets(weeks.select(week, "Safety_Score")).select("VehicleID.*", "Safety_Score", "Risk_Cluster", "Risk_Label")
    changes = stored(with_week_before(labelled), "weekly-risk")
    root = job_path(spark, "weekly_risk_changes", sf_dir, "reports")
    write_report(changes, root, "weekly_risk")
    moves = changes.groupBy("week_start", "Previous_Label", "Risk_Label").agg(F.count("*").alias("vehicles"))
    write_report(moves, root, "weekly_risk_moves")
    return read_report(spark, root, "weekly_risk", check=False)


def unsafe_driving_exposure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per vehicle and unsafe event: episodes per 100 km, and the share of recorded time spent in that state."""
    return usage.unsafe_exposure(flagged_readings(clean_in_pieces(spark, sf_dir))).select(
        "VehicleID", "Event", "episodes", "distance_km", "seconds", "event_seconds", "per_100_km", "time_share"
    )


def peer_safety_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vehicle's safety score beside those of the ten vehicles nearest to it in mean speed and RPM."""
    means = clean(spark, sf_dir).groupBy("VehicleID").agg(F.avg("gps_speed").alias("Avg_Speed"), F.avg("rpm").alias("Avg_RPM"))
    vehicles = stored(means.join(scored(spark, sf_dir).select("VehicleID", "Safety_Score"), "VehicleID"), "vehicles")
    scaled = clustering.standardize(vehicles, clustering.fit_scaling(vehicles, ("Avg_Speed", "Avg_RPM")))
    compared = peers.compare_with_peers(
        scaled.select("VehicleID", F.col("z_Avg_Speed").alias("x"), F.col("z_Avg_RPM").alias("y"), F.col("Safety_Score").alias("score"))
    )
    return vehicles.join(compared, "VehicleID").select(
        "VehicleID", "Avg_Speed", "Avg_RPM", "Safety_Score", "peers", "Peer_Score", "safer_peers"
    )


def fleet_peak_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per day: how many vehicles were on the road at the busiest moment, and how many were used at all."""
    trips = sessions.trip_sessions(clean_in_pieces(spark, sf_dir)).select("VehicleID", "trip_start", "trip_end")
    return usage.peak_usage(stored(trips, "trips"))
