"""How much vehicles are on the road, and how much of that time and distance they drive unsafely."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT_CONFIG, EVENTS, SafetyConfig
from fleetlens.functions.timeparse import epoch_seconds
from fleetlens.operators.motion import READING_ORDER
from fleetlens.operators.sequence import with_previous, with_running_sum

_MICROS_PER_HOUR = 3_600_000_000


def unsafe_exposure(flagged: DataFrame, order: tuple[str, ...] = READING_ORDER, cfg: SafetyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Five rows per vehicle, one for each unsafe event: its episodes, and the distance and time driven with it.

    A reading starts an episode where it has the flag and the vehicle's previous reading has not, so counting starts
    counts episodes.  Each step between two readings of 1 to ``cfg.distance_max_gap_seconds`` seconds takes speed and flags from its earlier reading.
    Copies of a reading are no seconds apart and add no step.  One lookup and one aggregation serve all events.
    """
    # Of readings tied in order, the one whose acceleration could be derived comes first, as when it was derived.
    x = flagged.withColumn("_acc_missing", F.col("acceleration").isNull())
    x = with_previous(x, ["VehicleID"], [*order, "_acc_missing"], ["timestamp", "gps_speed", *EVENTS], cfg.sequence_bucket_seconds)
    dt = epoch_seconds("timestamp") - epoch_seconds("prev_timestamp")
    x = x.withColumn("_dt", F.when((dt > 0) & (dt <= cfg.distance_max_gap_seconds), dt))

    def total(value):
        return F.coalesce(F.sum(value), F.lit(0))

    per_event = [
        column
        for e in EVENTS
        for column in (
            F.count_if((F.col(e) == 1) & (F.coalesce(f"prev_{e}", F.lit(0)) == 0)).alias(f"_episodes_{e}"),
            total(F.when(F.col(f"prev_{e}") == 1, F.col("_dt"))).alias(f"_seconds_{e}"),
        )
    ]
    km = F.col("prev_gps_speed") * F.col("_dt") / F.lit(3600.0)
    vehicles = x.groupBy("VehicleID").agg(total(km).cast("double").alias("distance_km"), total("_dt").alias("seconds"), *per_event)
    events = F.array(
        *[F.struct(F.lit(e).alias("Event"), F.col(f"_episodes_{e}").alias("episodes"), F.col(f"_seconds_{e}").alias("event_seconds")) for e in EVENTS]
    )
    return vehicles.select("VehicleID", "distance_km", "seconds", F.inline(events)).withColumns(
        {
            "per_100_km": F.when(F.col("distance_km") > 0, F.lit(100.0) * F.col("episodes") / F.col("distance_km")),
            "time_share": F.when(F.col("seconds") > 0, F.col("event_seconds") / F.col("seconds")),
        }
    )


def peak_usage(trips: DataFrame, cfg: SafetyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per day: vehicles used, the most trips in progress at one instant and when that was first so, and hours driven.

    ``trips`` (VehicleID, trip_start, trip_end) never overlap for one vehicle; both ends belong to a trip, and a trip
    over midnight counts on each day that it touches.  Starts and ends at one instant are added up before they are
    sorted, and a day's running total is computed in pieces, so that a large fleet's day is spread over many tasks.
    """
    dates = F.explode(F.sequence(F.to_date("trip_start"), F.to_date("trip_end"))).alias("Date")
    midnight, next_midnight = F.col("Date").cast("timestamp"), F.date_add("Date", 1).cast("timestamp")
    parts = trips.select("VehicleID", "trip_start", "trip_end", dates).select(
        "VehicleID", "Date", F.greatest("trip_start", midnight).alias("start"), F.least("trip_end", next_midnight).alias("end")
    )
    micros = F.sum(F.unix_micros("end") - F.unix_micros("start")).alias("micros")
    used = parts.groupBy("Date", "VehicleID").agg(micros).groupBy("Date").agg(
        F.count("*").alias("vehicles_used"), (F.sum("micros") / F.lit(float(_MICROS_PER_HOUR))).alias("vehicle_hours")
    )
    # At one instant, starts come before ends, since a trip is still in progress when it ends.
    moves = F.inline(F.array(*[F.struct(F.col(at).alias("at"), F.lit(leaves).alias("leaves")) for at, leaves in (("start", 0), ("end", 1))]))
    changes = parts.select("Date", moves).groupBy("Date", "at", "leaves").agg(F.sum(1 - 2 * F.col("leaves")).alias("change"))
    running = with_running_sum(changes, ["Date"], ["at", "leaves"], "change", "on_road", cfg.sequence_bucket_seconds, time_col="at")
    peaks = running.filter("leaves = 0").groupBy("Date").agg(F.min(F.struct((-F.col("on_road")).alias("less"), "at")).alias("peak"))
    return used.join(peaks, "Date").select(
        "Date", "vehicles_used", (-F.col("peak.less")).alias("peak_vehicles"), F.col("peak.at").alias("peak_at"), "vehicle_hours"
    )
