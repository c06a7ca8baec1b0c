"""Find engines that turn faster or slower than their own past predicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# What a unit reports in place of an engine speed it can't read, and the year of a clock that has been reset.
SENSOR_CODE = 65535
RESET_YEAR = 1970


def usable_readings(clean: DataFrame) -> DataFrame:
    """Clean readings without clock faults and sensor codes."""
    return clean.filter((F.year("Date") != RESET_YEAR) & (F.col("rpm") > 0) & (F.col("rpm") != SENSOR_CODE))


def engine_rpm_drift(clean: DataFrame) -> DataFrame:
    """Per vehicle and day: mean speed and RPM, and the RPM that the vehicle's earlier days predict at that speed.

    The prediction is the least-squares line of RPM on speed through all readings of earlier days.  Each day is
    reduced to its means and centred sums, which add up to those of all days so far; means count from the vehicle's
    first day, so the sums stay exact even where speeds barely differ.  It is null while all speeds are equal.
    """
    x, y = F.col("gps_speed"), F.col("rpm")
    days = usable_readings(clean).groupBy("VehicleID", "Date").agg(
        F.count("*").alias("n"),
        F.avg(x).alias("Avg_Speed"),
        F.avg(y).alias("Avg_RPM"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_sxy(y, x).alias("sxy"),
        F.min(x).alias("low"),
        F.max(x).alias("high"),
    )
    by_date = Window.partitionBy("VehicleID").orderBy("Date")
    earlier = by_date.rowsBetween(Window.unboundedPreceding, -1)
    start = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n, dx, dy = F.col("n"), F.col("dx"), F.col("dy")
    days = days.withColumns({"x0": F.first("Avg_Speed").over(start), "y0": F.first("Avg_RPM").over(start)})
    days = days.withColumns({"dx": F.col("Avg_Speed") - F.col("x0"), "dy": F.col("Avg_RPM") - F.col("y0")})
    days = days.withColumns(
        {
            "before": F.coalesce(F.sum(n).over(earlier), F.lit(0)),
            "sum_x": F.sum(n * dx).over(earlier),
            "sum_y": F.sum(n * dy).over(earlier),
            "square": F.sum(F.col("sxx") + n * dx * dx).over(earlier),
            "product": F.sum(F.col("sxy") + n * dx * dy).over(earlier),
            "differ": F.min("low").over(earlier) < F.max("high").over(earlier),
        }
    )
    mean_x, mean_y = F.col("sum_x") / F.col("before"), F.col("sum_y") / F.col("before")
    slope = (F.col("product") - F.col("sum_x") * mean_y) / (F.col("square") - F.col("sum_x") * mean_x)
    expected = F.when(F.col("differ"), F.col("y0") + mean_y + slope * (dx - mean_x))
    return days.select("VehicleID", "Date", "Avg_Speed", "Avg_RPM", F.col("before").alias("baseline_readings"), expected.alias("Expected_RPM")).withColumn(
        "rpm_ratio", F.when(F.col("Expected_RPM") > 0, F.col("Avg_RPM") / F.col("Expected_RPM"))
    )
