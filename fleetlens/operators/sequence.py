"""Skew-safe "previous row" and running sums over each vehicle's ordered history.

A plain ``Window.partitionBy("VehicleID")`` sends a vehicle's whole history to
one task; one factory-default id can hold a large share of all readings, so
that task would dominate the job.  These helpers instead cut each history into
time buckets (``floor(epoch / bucket_seconds)``), run the window per
(vehicle, bucket), and patch the first row of every bucket from the last row
of the vehicle's previous non-empty bucket.  The patch table has one row per
occupied (vehicle, bucket), so the only per-vehicle window runs over bucket
summaries, not readings.  The result is exactly that of the unbucketed window:
the ordering starts with the time column, so buckets are contiguous ranges of
the order.

``cut_crowded`` measures the table first and cuts buckets that hold too many
rows at quantiles of their times.  The helpers then use its pieces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.sources.storage import stored

BUCKET = "_seq_bucket"
_FIRST = "_seq_first"
_LAST = "_seq_last"


def time_bucket(time_col: str, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(time_col)) / F.lit(float(bucket_seconds) * 1_000_000.0))


def cut_crowded(
    df: DataFrame, key: Sequence[str], most_rows: int, bucket_seconds: int, time_col: str = "timestamp"
) -> DataFrame:
    """``df`` with pieces of at most ``most_rows`` rows for the helpers below; rows of one timestamp stay together.

    Each measuring step looks only at what the step before found crowded: keys first, then their time buckets, then
    the quantiles of those.  Where no bucket is crowded, ``df`` comes back as it is and whole buckets serve.  There
    are under four cuts for every ``most_rows`` rows of the table, which bounds the table of cuts that is broadcast.
    """
    key = list(key)
    spots = df.select(*key, time_bucket(time_col, bucket_seconds).alias(BUCKET), F.unix_micros(time_col).alias("_at"))

    def crowded(rows: DataFrame, *by: str) -> DataFrame:
        return stored(rows.groupBy(*by).agg(F.count("*").alias("_rows")).filter(F.col("_rows") > most_rows), "crowded")

    keys = crowded(spots, *key)
    if keys.isEmpty():
        return df
    spots = spots.join(F.broadcast(keys.select(*key)), key, "left_semi")
    # A bucket of level n holds up to 2**n times the rows allowed and is cut into twice as many pieces.
    buckets = crowded(spots, *key, BUCKET).withColumn("_level", F.ceil(F.log2(F.col("_rows") / most_rows)))
    levels = [r["_level"] for r in buckets.select("_level").distinct().collect()]
    if not levels:
        return df
    quantiles = [
        F.percentile_approx(F.when(F.col("_level") == n, F.col("_at")), [i / 2 ** (n + 1) for i in range(1, 2 ** (n + 1))], 100 * 2**n)
        for n in levels
    ]
    found = spots.join(F.broadcast(buckets.drop("_rows")), [*key, BUCKET]).groupBy(*key, BUCKET)
    cuts = stored(found.agg(F.array_distinct(F.coalesce(*quantiles)).alias("_cuts")), "cuts")
    placed = df.withColumn(BUCKET, time_bucket(time_col, bucket_seconds)).join(F.broadcast(cuts), [*key, BUCKET], "left")
    earlier = F.size(F.filter(F.coalesce("_cuts", F.array().cast("array<bigint>")), lambda cut: cut < F.unix_micros(time_col)))
    return placed.select(*[F.col(f"`{c}`") for c in df.columns], F.struct(F.col(BUCKET).alias("bucket"), earlier.alias("piece")).alias(BUCKET))


def _in_pieces(df: DataFrame, time_col: str, bucket_seconds: int) -> DataFrame:
    return df if BUCKET in df.columns else df.withColumn(BUCKET, time_bucket(time_col, bucket_seconds))


def _tiebreak(df: DataFrame, used: list[str]) -> list[str]:
    """Columns of atomic type not already in the ordering, to break remaining ties."""
    return [
        f"`{name}`"
        for name, dtype in df.dtypes
        if name not in used and not dtype.startswith(("array", "map", "struct", "variant"))
    ]


def with_previous(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    bucket_seconds: int,
    time_col: str = "timestamp",
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each carried column: its value on the previous row
    of the same key in ``order`` (null on the key's first row).

    ``order`` must start with ``time_col``.  Rows equal on every ``order``
    column must be equal on every carried column (they are interchangeable).

    One window per (key, bucket) gives every row but a bucket's first its
    previous row.  The first and last row of each bucket (at most two rows per
    bucket) then go through a per-key window ordered by bucket, which hands
    each first row the last row of the key's previous non-empty bucket.  The
    two parts are unioned, so there is no join, and both read the same
    shuffle of the input.
    """
    key, order, carry = list(key), list(order), list(carry)
    if order[0] != time_col:
        raise ValueError("the ordering must start with the bucketing time column")
    t = _in_pieces(df, time_col, bucket_seconds)
    # The window runs once per branch; ordering on every other column as well
    # makes both runs place rows the same way (only identical rows stay tied).
    w = Window.partitionBy(*key, BUCKET).orderBy(*order, *_tiebreak(df, [*key, *order]))
    within = t.select(
        "*",
        (F.row_number().over(w) == 1).alias(_FIRST),
        F.lead(F.lit(1)).over(w).isNull().alias(_LAST),
        *[F.lag(c).over(w).alias(f"_in_{i}") for i, c in enumerate(carry)],
    )
    cols = [F.col(f"`{c}`") for c in df.columns]
    rest = within.filter(~F.col(_FIRST)).select(
        *cols, *[F.col(f"_in_{i}").alias(prefix + c) for i, c in enumerate(carry)]
    )
    wb = Window.partitionBy(*key).orderBy(BUCKET, _LAST)
    edges = within.filter(F.col(_FIRST) | F.col(_LAST)).select(
        "*", *[F.lag(c).over(wb).alias(f"_pt_{i}") for i, c in enumerate(carry)]
    )
    firsts = edges.filter(F.col(_FIRST)).select(
        *cols, *[F.col(f"_pt_{i}").alias(prefix + c) for i, c in enumerate(carry)]
    )
    return rest.unionByName(firsts)


def with_running_sum(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    bucket_seconds: int,
    time_col: str = "timestamp",
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to and including this one.

    Same bucketing as ``with_previous``: per-bucket running sums plus the
    total of all earlier buckets of the key.  Rows tied on the whole order
    are summed largest value first.
    """
    key, order = list(key), list(order)
    if order[0] != time_col:
        raise ValueError("the ordering must start with the bucketing time column")
    t = _in_pieces(df, time_col, bucket_seconds)
    # Among rows tied on the whole order (copies), the one that counts comes
    # first: a copy's start mark is set only on the copy placed first.
    w = (
        Window.partitionBy(*key, BUCKET)
        .orderBy(*order, F.col(value).desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within = t.withColumn("_rs_in", F.sum(value).over(w))
    totals = within.groupBy(*key, BUCKET).agg(F.sum(value).alias("_rs_b"))
    wb = Window.partitionBy(*key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*key, BUCKET, F.coalesce(F.sum("_rs_b").over(wb), F.lit(0)).alias("_rs_off"))
    joined = within.join(offsets, on=[*key, BUCKET], how="left")
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], (F.col("_rs_off") + F.col("_rs_in")).alias(out))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and continue from it.

    Multi-stage sequence operators call this between stages: each stage reads
    its input in two branches, so without it every earlier stage would be
    recomputed once per later branch.  It also cuts the lineage, so a lost
    executor only repeats the current stage.  The table goes when the session's
    JVM ends.
    """
    return stored(df, "sequence")
