"""Dashboard and report queries over the rollups and clean readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.config import COUNT_COLUMNS, DEFAULT_CONFIG, SafetyConfig
from fleetlens.functions.numeric import round_half_even
from fleetlens.functions.timeparse import seconds_between
from fleetlens.operators.scoring import score_safety


def fleet_overview(daily: DataFrame, cfg: SafetyConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row: distinct vehicles, vehicle-day rows and the unweighted mean score (2 decimals).

    ``daily`` holds one row per vehicle and day (``safety_daily``).  The
    vehicle rollup also counts its days, so one chain of aggregations gives
    all three figures; empty input gives 0, 0 and a null score.
    """
    per_vehicle = daily.groupBy("VehicleID").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS],
        F.sum("Records").cast("bigint").alias("Total_Records"),
        F.count(F.lit(1)).alias("_days"),
    )
    x = score_safety(per_vehicle, cfg)
    return x.agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.coalesce(F.sum("_days"), F.lit(0)).cast("bigint").alias("vehicle_days"),
        round_half_even(F.avg("Safety_Score"), 2).alias("avg_score"),
    )


def list_vehicles(df: DataFrame) -> DataFrame:
    """Distinct vehicle ids, compared exactly."""
    return df.select("VehicleID").distinct()


def speed_trend(daily: DataFrame, vehicle: str | None = None) -> DataFrame:
    """One vehicle's daily mean and max speed, in date order.

    With no vehicle given, the smallest id (byte order) is used, as the
    dashboard's first choice.  The filter is on a plain column, so it reaches
    the scan.
    """
    if vehicle is None:
        first = daily.agg(F.min("VehicleID").alias("VehicleID"))
        sel = daily.join(first, "VehicleID", "left_semi")
    else:
        sel = daily.filter(F.col("VehicleID") == F.lit(vehicle))
    return sel.select("Date", "Avg_Speed", "Max_Speed").orderBy("Date")


def leading_speed_trends(daily: DataFrame, n: int = 3) -> DataFrame:
    """Daily mean and max speed of the first ``n`` vehicles in id order.

    The ``n`` ids come from a distributed top-k; a semi join against those
    ``n`` rows (broadcast, size fixed by ``n``) selects their days.
    """
    first = daily.select("VehicleID").distinct().orderBy("VehicleID").limit(n)
    sel = for_vehicles(daily, first)
    return sel.select("VehicleID", "Date", "Avg_Speed", "Max_Speed").orderBy("VehicleID", "Date")


def for_vehicles(daily: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Rows of the chosen vehicles (a semi join; ``vehicles`` must be small and bounded)."""
    return daily.join(F.broadcast(vehicles.select("VehicleID")), "VehicleID", "left_semi")


def event_comparison(summary: DataFrame) -> DataFrame:
    """Whichever of the five count columns exist, in long form: VehicleID, Event, Count."""
    present = [c for c in COUNT_COLUMNS if c in summary.columns]
    return summary.unpivot("VehicleID", present, "Event", "Count")


def _pearson(sa: Column, sb: Column, cov: Column) -> Column:
    """Population covariance over the product of population deviations; null if either is constant."""
    return F.when((sa > 0) & (sb > 0), cov / (sa * sb))


def correlation_matrix(df: DataFrame, cols: tuple[str, str] = ("gps_speed", "rpm")) -> DataFrame:
    """Pearson matrix in long form (feature_a, feature_b, corr) from one aggregation.

    Population covariance over the product of population deviations; null
    when either feature is constant or there are no rows; exactly 1 on the
    diagonal otherwise.
    """
    a, b = cols
    stats = df.agg(
        F.stddev_pop(a).alias("sa"),
        F.stddev_pop(b).alias("sb"),
        F.covar_pop(a, b).alias("cab"),
    )
    sa, sb, cab = F.col("sa"), F.col("sb"), F.col("cab")
    diag_a = F.when(sa > 0, F.lit(1.0))
    diag_b = F.when(sb > 0, F.lit(1.0))
    off = _pearson(sa, sb, cab)
    rows = F.array(
        F.struct(F.lit(a).alias("feature_a"), F.lit(a).alias("feature_b"), diag_a.alias("corr")),
        F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), off.alias("corr")),
        F.struct(F.lit(b).alias("feature_a"), F.lit(a).alias("feature_b"), off.alias("corr")),
        F.struct(F.lit(b).alias("feature_a"), F.lit(b).alias("feature_b"), diag_b.alias("corr")),
    )
    return stats.select(F.inline(rows))


def correlation_by_vehicle(df: DataFrame) -> DataFrame:
    """Per vehicle: readings and the speed-RPM Pearson correlation (null below 2 readings or if constant)."""
    g = df.groupBy("VehicleID").agg(
        F.count(F.lit(1)).alias("readings"),
        F.stddev_pop("gps_speed").alias("sa"),
        F.stddev_pop("rpm").alias("sb"),
        F.covar_pop("gps_speed", "rpm").alias("cab"),
    )
    corr = F.when(F.col("readings") >= 2, _pearson(F.col("sa"), F.col("sb"), F.col("cab")))
    return g.select("VehicleID", "readings", corr.alias("corr"))


def speed_rpm_histogram(df: DataFrame, speed_width: float = 10.0, rpm_width: float = 500.0) -> DataFrame:
    """Readings per (speed bin, RPM bin); bins are floor(x / width) * width."""
    sb = F.lit(speed_width) * F.floor(F.col("gps_speed") / F.lit(speed_width))
    rb = F.lit(rpm_width) * F.floor(F.col("rpm") / F.lit(rpm_width))
    return (
        df.select(sb.cast("double").alias("speed_bin"), rb.cast("double").alias("rpm_bin"))
        .groupBy("speed_bin", "rpm_bin")
        .agg(F.count(F.lit(1)).alias("readings"))
    )


def approx_speed_percentiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per vehicle: approximate median, 90th and 99th percentile speed (values that occur)."""
    p = F.percentile_approx("gps_speed", [0.5, 0.9, 0.99], accuracy)
    g = df.groupBy("VehicleID").agg(p.alias("p"))
    return g.select("VehicleID", *[F.col("p")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_daily_active_vehicles(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: HyperLogLog++ estimate of distinct active vehicles."""
    return df.groupBy("Date").agg(F.approx_count_distinct("VehicleID", rsd).cast("double").alias("active_vehicles_est"))


def timestamp_ties(df: DataFrame) -> DataFrame:
    """(vehicle, exact timestamp) pairs held by two or more readings.

    Nearly every reading is alone at its time, so aggregating all of them would keep each one in memory as a group.
    A window drops those first; only tied readings are aggregated, in the same shuffle.  That has four parts for each
    part of the scan, so a task's share stays small however large the table is.
    """
    moment = ["VehicleID", "timestamp"]
    at_once = F.count("*").over(Window.partitionBy(*moment))
    spread = df.select(*moment, "reading_id", "gps_speed").repartition(4 * max(1, df.rdd.getNumPartitions()), *moment)
    tied = spread.withColumn("_at_once", at_once).filter("_at_once >= 2")
    return tied.groupBy(*moment).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("reading_id").alias("distinct_ids"),
        F.min("gps_speed").alias("speed_min"),
        F.max("gps_speed").alias("speed_max"),
    )


def arrival_delays(raw: DataFrame) -> DataFrame:
    """Every reading's UTC arrival day and delay in seconds (null without a device time)."""
    return raw.select(
        F.to_date("received_at").alias("arrival_date"),
        seconds_between("received_at", "timestamp").alias("delay_s"),
    )


def late_arrival_counts(raw: DataFrame, late_seconds: float = 600.0) -> DataFrame:
    """Per arrival day: rows, rows stored more than ``late_seconds`` after device time,
    rows without a device time, and the largest delay."""
    d = arrival_delays(raw)
    return d.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay_s") > late_seconds).alias("late"),
        F.count_if(F.col("delay_s").isNull()).alias("no_time"),
        F.max("delay_s").alias("max_delay_s"),
    )


def approx_arrival_delay_percentiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per arrival day: approximate median and 99th percentile of the ingest delay."""
    d = arrival_delays(raw).filter(F.col("delay_s").isNotNull())
    g = d.groupBy("arrival_date").agg(F.percentile_approx("delay_s", [0.5, 0.99], accuracy).alias("p"))
    return g.select("arrival_date", F.col("p")[0].alias("p50_delay_s"), F.col("p")[1].alias("p99_delay_s"))


def dedupe_readings(raw: DataFrame) -> DataFrame:
    """One row per message id: the copy with the earliest ``received_at``.

    A partial aggregation (``min`` of a struct led by ``received_at``), so a
    message resent many times costs one row per map task before the shuffle.
    Should copies tie on arrival time yet differ, the most complete one (fewest
    nulls, then smallest values) is kept.
    """
    return dedupe_by_first_arrival(raw, "reading_id", "received_at")


def dedupe_by_first_arrival(df: DataFrame, key: str, arrival: str) -> DataFrame:
    """One row per ``key``: the earliest ``arrival``, then the copy with the fewest nulls."""
    cols = [c for c in df.columns if c not in (key, arrival)]
    nulls = sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))
    g = df.groupBy(key).agg(F.min(F.struct(F.col(arrival), nulls.alias("_nulls"), *cols)).alias("_first"))
    return g.select(key, *[F.col(f"_first.{c}").alias(c) for c in cols], F.col(f"_first.{arrival}").alias(arrival))
