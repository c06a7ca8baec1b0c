"""Episodes, trips and distance: sequential logic over each vehicle's ordered readings.

All three use the bucketed previous-row and running-sum helpers, so a vehicle
with a huge history is still split across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.config import COUNT_COLUMNS, DEFAULT_CONFIG, EVENTS, KMH_TO_MPS, SafetyConfig
from fleetlens.functions.flags import flag_columns
from fleetlens.functions.score import nonzero_records, safety_score
from fleetlens.functions.timeparse import epoch_seconds, seconds_between
from fleetlens.operators.motion import READING_ORDER
from fleetlens.operators.sequence import BUCKET, materialize, with_previous, with_running_sum


def event_episodes(flagged: DataFrame, order: Sequence[str] = READING_ORDER, cfg: SafetyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Maximal runs of consecutive readings of one vehicle carrying the same flag.

    A reading starts an episode of an event when its flag is 1 and the
    previous reading's is not.  Readings tied on the whole order are exact
    copies; among them the one with a derived acceleration comes first, the
    order in which the acceleration itself was derived.
    """
    x = materialize(flagged.withColumn("_acc_missing", F.col("acceleration").isNull()))
    full_order = [*order, "_acc_missing"]
    x = with_previous(x, ["VehicleID"], full_order, list(EVENTS), cfg.sequence_bucket_seconds, prefix="_prev_")
    long = x.select(
        "VehicleID",
        *full_order,
        *[c for c in x.columns if c == BUCKET],
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(e).alias("Event"),
                        F.col(e).alias("_flag"),
                        F.coalesce(F.col(f"_prev_{e}"), F.lit(0)).alias("_prev_flag"),
                    )
                    for e in EVENTS
                ]
            )
        ),
    ).filter(F.col("_flag") == 1)
    long = materialize(long.withColumn("_start", (F.col("_prev_flag") == 0).cast("int")))
    numbered = with_running_sum(
        long, ["VehicleID", "Event"], full_order, "_start", "episode_no", cfg.sequence_bucket_seconds
    )
    return numbered.groupBy("VehicleID", "Event", "episode_no").agg(
        F.min("timestamp").alias("start_ts"),
        F.max("timestamp").alias("end_ts"),
        F.count(F.lit(1)).alias("readings"),
        F.max("gps_speed").alias("max_speed"),
    )


def trip_sessions(clean: DataFrame, order: Sequence[str] = READING_ORDER, cfg: SafetyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Trips: a vehicle's readings split where the gap to the previous reading exceeds the trip gap."""
    x = with_previous(clean, ["VehicleID"], order, ["timestamp"], cfg.sequence_bucket_seconds)
    gap = seconds_between("timestamp", "prev_timestamp")
    x = x.withColumn("_new", F.when(F.col("prev_timestamp").isNull() | (gap > cfg.trip_gap_seconds), 1).otherwise(0))
    x = materialize(x)
    numbered = with_running_sum(x, ["VehicleID"], order, "_new", "_trip", cfg.sequence_bucket_seconds)
    return numbered.groupBy("VehicleID", "_trip").agg(
        F.min("timestamp").alias("trip_start"),
        F.max("timestamp").alias("trip_end"),
        F.count(F.lit(1)).alias("readings"),
        F.avg("gps_speed").alias("avg_speed"),
        F.max("gps_speed").alias("max_speed"),
    ).drop("_trip")


def daily_distance(clean: DataFrame, order: Sequence[str] = READING_ORDER, cfg: SafetyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Kilometres per vehicle and day: previous speed x whole-second gap, for gaps of 1..max seconds."""
    x = with_previous(clean, ["VehicleID"], order, ["timestamp", "gps_speed"], cfg.sequence_bucket_seconds)
    dt = epoch_seconds("timestamp") - epoch_seconds("prev_timestamp")
    ok = F.col("prev_timestamp").isNotNull() & (dt > 0) & (dt <= cfg.distance_max_gap_seconds)
    km = F.col("prev_gps_speed") * dt / F.lit(3600.0)
    x = x.select("VehicleID", "Date", F.when(ok, km).alias("_km"), ok.alias("_ok"))
    return x.groupBy("VehicleID", "Date").agg(
        F.coalesce(F.sum("_km"), F.lit(0.0)).alias("distance_km"),
        F.count_if(F.col("_ok")).alias("pairs"),
    )


def vehicle_day_report(clean: DataFrame, order: Sequence[str] = READING_ORDER, cfg: SafetyConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per vehicle and day: readings, mean and max speed, estimated kilometres, the five
    event counts and the day's safety score.

    Acceleration and distance both need the previous reading, so one bucketed
    lookup feeds both, and one aggregation builds the row.
    """
    x = clean.withColumn("speed_mps", F.col("gps_speed") * F.lit(KMH_TO_MPS))
    x = with_previous(x, ["VehicleID"], order, ["timestamp", "speed_mps", "gps_speed"], cfg.sequence_bucket_seconds)
    dt = epoch_seconds("timestamp") - epoch_seconds("prev_timestamp")
    x = x.withColumn("acceleration", F.when(dt > 0, (F.col("speed_mps") - F.col("prev_speed_mps")) / dt))
    near = F.col("prev_timestamp").isNotNull() & (dt > 0) & (dt <= cfg.distance_max_gap_seconds)
    x = x.withColumns(flag_columns(cfg)).withColumn("_km", F.when(near, F.col("prev_gps_speed") * dt / F.lit(3600.0)))
    g = x.groupBy("VehicleID", "Date").agg(
        F.count(F.lit(1)).alias("Records"),
        F.avg("gps_speed").alias("Avg_Speed"),
        F.max("gps_speed").alias("Max_Speed"),
        F.coalesce(F.sum("_km"), F.lit(0.0)).alias("distance_km"),
        *[F.sum(e).cast("bigint").alias(c) for e, c in zip(EVENTS, COUNT_COLUMNS)],
    )
    return g.withColumn("Safety_Score", safety_score(nonzero_records(F.col("Records")), cfg))
