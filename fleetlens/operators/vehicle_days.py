"""Safety counts built from separate vehicle-days, joined where one day follows another.

Only a day's first reading takes its acceleration from another day.  So each day is counted by itself, along with its
first and last reading, and the missing acceleration is added later from the reading that came before the day.
Late readings then change their own day and that one link, and the same days can be joined as of any moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.config import COUNT_COLUMNS, DEFAULT_CONFIG, EVENTS, KMH_TO_MPS, SafetyConfig
from fleetlens.functions.flags import is_harsh_accel, is_harsh_brake
from fleetlens.functions.numeric import clip
from fleetlens.functions.score import raw_score, safety_score
from fleetlens.functions.timeparse import epoch_seconds
from fleetlens.operators.motion import READING_ORDER, flag_events
from fleetlens.operators.scoring import score_records

DAY = ["VehicleID", "Date"]

def _reading() -> Column:
    """A reading with all that its successor needs; compares in reading order."""
    return F.struct(*READING_ORDER)


def _acceleration(time: Column, speed: Column, earlier_time: Column, earlier_speed: Column) -> Column:
    """The change of speed in m/s² between two readings; null when no whole second has passed."""
    dt = epoch_seconds(time) - epoch_seconds(earlier_time)
    return F.when(dt > 0, (speed * F.lit(KMH_TO_MPS) - earlier_speed * F.lit(KMH_TO_MPS)) / dt)


def day_pieces(clean: DataFrame, cfg: SafetyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per vehicle and day: the five counts, Records, and the ``first`` and ``last`` reading.

    The first reading has no acceleration yet, see :func:`joined_days`.  One vehicle's day is little enough for one
    task, so a single shuffle and sort serve the lookup of previous readings and the counts.
    """
    day = Window.partitionBy(*DAY).orderBy(*READING_ORDER)
    change = _acceleration(F.col("timestamp"), F.col("gps_speed"), F.lag("timestamp").over(day), F.lag("gps_speed").over(day))
    flagged = flag_events(clean.withColumn("acceleration", change), cfg)
    return flagged.groupBy(*DAY).agg(
        *[F.sum(e).cast("bigint").alias(c) for e, c in zip(EVENTS, COUNT_COLUMNS)],
        F.count("*").alias("Records"),
        F.min(_reading()).alias("first"),
        F.max(_reading()).alias("last"),
    )


def joined_days(pieces: DataFrame, before: Column, cfg: SafetyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The daily safety counts of ``pieces``, where each day's first reading follows the reading ``before``."""
    change = _acceleration(F.col("first.timestamp"), F.col("first.gps_speed"), before["timestamp"], before["gps_speed"])
    counts = {
        "Harsh_Accel_Count": F.col("Harsh_Accel_Count") + is_harsh_accel(change, cfg.harsh_accel_mps2),
        "Harsh_Brake_Count": F.col("Harsh_Brake_Count") + is_harsh_brake(change, cfg.harsh_brake_mps2),
    }
    return pieces.withColumns(counts).select(*DAY, *COUNT_COLUMNS, "Records")


def last_of_day_before() -> Column:
    """The last reading of the vehicle's previous day in a table of pieces."""
    return F.lag("last").over(Window.partitionBy("VehicleID").orderBy("Date"))


def pieces_as_published(clean: DataFrame, cfg: SafetyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily safety counts as they stood at the midnight that ended each day, from the readings received by then.

    A day's first reading follows the latest reading of any earlier day that had arrived by that midnight.  Both
    conditions hold from one day on for each reading, so a running maximum over those days finds it, and no
    vehicle-day is computed anew for another day's cut-off.
    """
    arrived = F.to_date("received_at")
    pieces = day_pieces(clean.filter(arrived <= F.col("Date")), cfg)
    seen = clean.groupBy("VehicleID", F.greatest(arrived, F.date_add("Date", 1)).alias("Date")).agg(F.max(_reading()).alias("seen"))
    both = pieces.unionByName(seen, allowMissingColumns=True)
    so_far = Window.partitionBy("VehicleID").orderBy("Date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return joined_days(both.withColumn("seen", F.max("seen").over(so_far)).filter("Records IS NOT NULL"), F.col("seen"), cfg)


def published_and_final_scores(clean: DataFrame, cfg: SafetyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per vehicle and day: records and safety score as published at the day's end, and from all readings received since."""

    def scores(counts: DataFrame, name: str) -> DataFrame:
        return score_records(counts, cfg).select(*DAY, F.col("Records").alias(f"Records_{name}"), F.col("Safety_Score").alias(f"Score_{name}"))

    final = day_pieces(clean, cfg).withColumn("_before", last_of_day_before())
    final = scores(joined_days(final, F.col("_before"), cfg), "Final")
    both = final.join(scores(pieces_as_published(clean, cfg), "Published"), DAY, "left")
    return both.withColumn("Records_Published", F.coalesce("Records_Published", F.lit(0).cast("long")))


def leave_one_day_out(daily: DataFrame, cfg: SafetyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per vehicle: its score, and how far the score moves when one of its days is left out.

    ``daily`` holds the safety counts per vehicle and day.  Returns days, the lowest and highest score without one
    day, and their jackknife standard error; all three are null for a vehicle with one day.
    """
    sums = (*COUNT_COLUMNS, "Records")
    vehicle = Window.partitionBy("VehicleID")
    totals = daily.withColumns({f"_all_{c}": F.sum(c).over(vehicle) for c in sums}).withColumn("_days", F.count("*").over(vehicle))
    others = totals.withColumns({c: F.col(f"_all_{c}") - F.col(c) for c in sums})
    without = others.withColumn("_without", F.when(F.col("_days") > 1, clip(raw_score(F.col("Records"), cfg), 0.0, cfg.score_base)))
    days = F.count("*")
    found = without.groupBy("VehicleID").agg(
        *[F.first(f"_all_{c}").alias(c) for c in sums],
        days.alias("days"),
        F.min("_without").alias("Lowest_Score"),
        F.max("_without").alias("Highest_Score"),
        F.when(days > 1, F.round(F.sqrt(F.var_pop("_without") * (days - 1)), 6)).alias("Std_Error"),
    )
    return found.withColumn("Safety_Score", safety_score(F.col("Records"), cfg))
