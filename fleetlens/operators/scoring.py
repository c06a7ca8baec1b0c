"""Safety scores and the rankings built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.config import COUNT_COLUMNS, DEFAULT_CONFIG, EVENTS, SafetyConfig
from fleetlens.functions.score import nonzero_records, safety_score
from fleetlens.operators.ranking import global_row_number


def score_safety(summary: DataFrame, cfg: SafetyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``Records`` (the record count, or 1 when 0) and ``Safety_Score``.

    An absent count column counts as zero and an absent ``Total_Records`` as 1.
    """
    missing = {c: F.lit(0).cast("bigint") for c in COUNT_COLUMNS if c not in summary.columns}
    if "Total_Records" not in summary.columns:
        missing["Total_Records"] = F.lit(1).cast("bigint")
    x = summary.withColumns(missing) if missing else summary
    x = x.withColumn("Records", nonzero_records(F.col("Total_Records")))
    return x.withColumn("Safety_Score", safety_score(F.col("Records"), cfg))


def score_records(counts: DataFrame, cfg: SafetyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Score rows that carry their own ``Records`` (vehicle-days, vehicle-weeks)."""
    return counts.withColumn("Safety_Score", safety_score(nonzero_records(F.col("Records")), cfg))


def penalty_breakdown(scored: DataFrame, cfg: SafetyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Five rows per vehicle: each event's count, rate, weight and the points it takes off."""
    parts = [
        F.struct(
            F.lit(e).alias("Event"),
            F.col(c).alias("Count"),
            (F.col(c) / F.col("Records")).alias("rate"),
            F.lit(cfg.weight(e)).alias("weight"),
        )
        for e, c in zip(EVENTS, COUNT_COLUMNS)
    ]
    x = scored.select("VehicleID", F.inline(F.array(*parts)))
    return x.withColumn("points", F.lit(cfg.score_scale) * F.col("weight") * F.col("rate"))


def top_risky(scored: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` lowest scores, ties by VehicleID, with their rank 1..n.

    Spark plans this as a distributed top-k (each task keeps its n best);
    only the n winners are ranked.
    """
    top = scored.orderBy("Safety_Score", "VehicleID").limit(n)
    w = Window.orderBy("Safety_Score", "VehicleID")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "VehicleID", "Safety_Score", "Total_Records"
    )


def safety_ranking(scored: DataFrame) -> DataFrame:
    """All vehicles, worst score first; ``position`` counts from 1, ties by VehicleID."""
    ranked = global_row_number(scored.select("VehicleID", "Safety_Score"), ["Safety_Score", "VehicleID"], "position")
    return ranked.select("position", "VehicleID", "Safety_Score").orderBy("position")


def score_percentile_rank(scored: DataFrame) -> DataFrame:
    """(vehicles with a strictly lower score) / (n - 1), 0 for a single vehicle.

    Scores have two decimals in [0, 100], so the score histogram has at most
    10,001 rows whatever the fleet size; the cumulative counts run over that
    histogram and are broadcast back.
    """
    hist = scored.groupBy("Safety_Score").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("Safety_Score").rowsBetween(Window.unboundedPreceding, -1)
    below = hist.select(
        "Safety_Score",
        F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_below"),
        F.sum("_n").over(Window.partitionBy(F.lit(1))).alias("_total"),
    )
    x = scored.select("VehicleID", "Safety_Score").join(F.broadcast(below), "Safety_Score")
    pct = F.when(F.col("_total") > 1, F.col("_below") / (F.col("_total") - 1)).otherwise(F.lit(0.0))
    return x.select("VehicleID", "Safety_Score", pct.alias("pct_rank"))


def daily_worst_vehicle(daily_scores: DataFrame) -> DataFrame:
    """Per day: the vehicle with the lowest daily score (ties by VehicleID), how many share that
    score, and the chosen vehicle's readings.  Two partial aggregations, no join."""
    per_score = daily_scores.groupBy("Date", "Safety_Score").agg(
        F.count(F.lit(1)).alias("tied_vehicles"),
        F.min(F.struct("VehicleID", "Records")).alias("_first"),
    )
    worst = per_score.groupBy("Date").agg(F.min(F.struct("Safety_Score", "tied_vehicles", "_first")).alias("_w"))
    return worst.select(
        "Date",
        F.col("_w._first.VehicleID").alias("VehicleID"),
        F.col("_w.Safety_Score").alias("Safety_Score"),
        F.col("_w.tied_vehicles").alias("tied_vehicles"),
        F.col("_w._first.Records").alias("Records"),
    )
