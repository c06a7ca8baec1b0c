"""Standardization, seeded multi-start k-means, driving-pattern clusters and risk buckets.

k-means runs as Spark aggregations over the distinct (feature, weight)
points: every Lloyd iteration of every restart is one pass that returns
only per-cluster sums (centroids and costs) to the driver.  All restarts
(and, for an elbow sweep, all k) advance together in the same pass, so ten
restarts cost about as much as one.  Seeding is k-means++ (D²-weighted
sampling) done with an exponential race keyed by a hash, so it is
deterministic whatever the partitioning.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT_CONFIG, SafetyConfig

FEATURES = ("gps_speed", "rpm")
RISK_LABELS = ("High Risk", "Medium Risk", "Low Risk")
SINGLE_LABEL = "Unknown"
# Standardized units below which a centroid counts as unmoved.
_SETTLED = 1e-10

# The per-partition numpy steps below run in Python workers; ship this
# module's code with them instead of requiring the package on every worker.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Scaling:
    """Mean and population deviation of each feature; a constant feature scales to 0."""

    columns: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]
    rows: int

    def z(self, name: str, source: str | None = None) -> Column:
        i = self.columns.index(name)
        src = F.col(source or name)
        if not self.stds[i] or self.stds[i] == 0.0 or math.isnan(self.stds[i]):
            return F.when(src.isNotNull(), F.lit(0.0))
        return (src - F.lit(self.means[i])) / F.lit(self.stds[i])


def fit_scaling(df: DataFrame, cols: tuple[str, ...] = FEATURES) -> Scaling:
    """Means and population deviations over all rows (one aggregation; scalars to the driver)."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in cols:
        spread = F.when(F.min(c) < F.max(c), F.stddev_pop(c)).otherwise(F.lit(0.0))
        aggs += [F.avg(c).alias(f"m_{c}"), spread.alias(f"s_{c}")]
    r = df.agg(*aggs).first()
    means = tuple(float(r[f"m_{c}"]) if r[f"m_{c}"] is not None else 0.0 for c in cols)
    stds = tuple(float(r[f"s_{c}"]) if r[f"s_{c}"] is not None else 0.0 for c in cols)
    return Scaling(tuple(cols), means, stds, int(r["n"]))


def fit_scaling_weighted(counts: DataFrame, cols: tuple[str, ...] = FEATURES, weight: str = "_mult") -> Scaling:
    """Means and population deviations from distinct values and their multiplicities.

    Two small aggregations (weighted mean, then weighted squared deviation
    from it) over a table bounded by the value domain give the same figures
    as a pass over every row.
    """
    w = F.col(weight)
    first = counts.agg(F.sum(w).alias("n"), *[F.sum(w * F.col(c)).alias(f"s_{c}") for c in cols]).first()
    n = float(first["n"] or 0.0)
    if n == 0:
        return Scaling(tuple(cols), tuple(0.0 for _ in cols), tuple(0.0 for _ in cols), 0)
    means = tuple(float(first[f"s_{c}"]) / n for c in cols)
    squares = {c: F.sum(w * (F.col(c) - F.lit(m)) * (F.col(c) - F.lit(m))) for c, m in zip(cols, means)}
    # Rounding gives a constant feature a tiny deviation; it has none.
    second = counts.agg(
        *[F.when(F.min(c) < F.max(c), q).otherwise(F.lit(0.0)).alias(f"q_{c}") for c, q in squares.items()]
    ).first()
    stds = tuple(math.sqrt(max(float(second[f"q_{c}"]), 0.0) / n) for c in cols)
    return Scaling(tuple(cols), means, stds, int(n))


def standardize(df: DataFrame, scaling: Scaling, prefix: str = "z_") -> DataFrame:
    return df.withColumns({f"{prefix}{c}": scaling.z(c) for c in scaling.columns})


@dataclass(frozen=True)
class KMeansResult:
    """Centroids in standardized units, numbered by ascending first feature, then second."""

    centers: tuple[tuple[float, ...], ...]
    cost: float
    sizes: tuple[float, ...]
    iterations: int

    @property
    def clusters_found(self) -> int:
        return sum(1 for s in self.sizes if s > 0)


def _sqdist(zcols: list[Column], center) -> Column:
    total = None
    for zc, c in zip(zcols, center):
        d = (zc - F.lit(float(c))) * (zc - F.lit(float(c)))
        total = d if total is None else total + d
    return total


def nearest(zcols: list[Column], centers) -> tuple[Column, Column]:
    """(cluster id, squared distance) of the nearest centroid; ties go to the lower id."""
    dists = [_sqdist(zcols, c) for c in centers]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    cid = None
    for j in range(len(dists) - 1, -1, -1):
        cid = F.lit(j) if cid is None else F.when(dists[j] == best, F.lit(j)).otherwise(cid)
    return cid.cast("int"), best


_MASK64 = (1 << 64) - 1


def _mix64(h: np.ndarray) -> np.ndarray:
    """splitmix64 finalizer over uint64 arrays (wrapping arithmetic)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _point_uniform(X: np.ndarray, seed: int, step: int) -> np.ndarray:
    """A uniform (0, 1) draw per point that depends only on its coordinates, the seed and the step,
    so sampling is the same however the points are partitioned."""
    bits = np.ascontiguousarray(X, dtype=np.float64).view(np.uint64)
    start = (seed * 0x9E3779B97F4A7C15 + (step + 1) * 0xD1B54A32D192ED03) & _MASK64
    h = np.full(X.shape[0], start, dtype=np.uint64)
    with np.errstate(over="ignore"):
        for d in range(X.shape[1]):
            h = _mix64(h ^ bits[:, d])
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def _sqdists(X: np.ndarray, C: np.ndarray) -> np.ndarray:
    diff = X[:, None, :] - C[None, :, :]
    return (diff * diff).sum(axis=2)


def _to_blocks(points: DataFrame, zcols):
    """The points as a cached RDD with one (features, weights) numpy block per partition.

    Converted once; every later pass only unpickles its block, so an
    iteration costs one small job rather than a columnar transfer of all points.
    """
    import pickle

    def pack(it):
        import pandas as pd

        xs, ws = [], []
        for pdf in it:
            if len(pdf):
                xs.append(pdf[list(zcols)].to_numpy(dtype=np.float64))
                ws.append(pdf["_w"].to_numpy(dtype=np.float64))
        if xs:
            yield pd.DataFrame({"blk": [pickle.dumps((np.concatenate(xs), np.concatenate(ws)), protocol=5)]})

    packed = points.mapInPandas(pack, "blk BINARY")
    return packed.rdd.map(lambda row: pickle.loads(row.blk)).persist(StorageLevel.MEMORY_AND_DISK)


def _tree_depth(blocks) -> int:
    """Combine partial results directly for few partitions, in a tree for many."""
    return 1 if blocks.getNumPartitions() <= 64 else 2


def _seed_step(blocks, dim: int, chosen: dict[int, list], seeds: dict[int, int], step: int):
    """One k-means++ draw per restart: the point minimising -log(u) / (w * D²) (an exponential
    race, i.e. sampling proportional to w * D²).  Each partition proposes its local winner."""

    def race(block):
        X, w = block
        best = {}
        for r, seed in seeds.items():
            C = np.asarray(chosen[r], dtype=np.float64).reshape(-1, dim)
            weight = w * (_sqdists(X, C).min(axis=1) if len(C) else 1.0)
            u = _point_uniform(X, seed, step)
            with np.errstate(divide="ignore"):
                key = np.where(weight > 0, -np.log(u) / np.where(weight > 0, weight, 1.0), np.inf)
            i = int(np.argmin(key))
            if np.isfinite(key[i]):
                best[r] = (float(key[i]), tuple(X[i].tolist()))
        return best

    def pick(a, b):
        out = dict(a)
        for r, v in b.items():
            if r not in out or v[0] < out[r][0]:
                out[r] = v
        return out

    won = blocks.map(race).treeReduce(pick, depth=_tree_depth(blocks))
    return {r: p for r, (_, p) in won.items()}


def _lloyd_step(blocks, dim: int, centers: dict[int, np.ndarray]):
    """Per restart and cluster: weight, weighted coordinate sums and weighted squared distances
    of the points nearest to it.  Partitions emit partial sums, combined in a tree."""

    def partial(block):
        X, w = block
        out = {}
        for i, C in centers.items():
            d2 = _sqdists(X, C)
            a = d2.argmin(axis=1)
            W = np.bincount(a, weights=w, minlength=len(C))
            S = np.stack([np.bincount(a, weights=w * X[:, d], minlength=len(C)) for d in range(dim)], axis=1)
            Q = np.bincount(a, weights=w * d2[np.arange(len(a)), a], minlength=len(C))
            out[i] = (W, S, Q)
        return out

    def add(a, b):
        return {i: (a[i][0] + b[i][0], a[i][1] + b[i][1], a[i][2] + b[i][2]) for i in a}

    return blocks.map(partial).treeReduce(add, depth=_tree_depth(blocks))


def _renumber(centers, sizes):
    order = sorted(range(len(centers)), key=lambda j: tuple(centers[j]))
    return tuple(tuple(centers[j]) for j in order), tuple(sizes[j] for j in order)


def fit_kmeans(
    points: DataFrame,
    zcols: tuple[str, ...],
    ks: list[int],
    restarts: int = 10,
    seed: int = 42,
    max_iter: int = 300,
    weight: str | None = None,
) -> dict[int, KMeansResult]:
    """Best of ``restarts`` seeded k-means++ runs, Lloyd-iterated to a fixed point, for each k.

    ``points`` holds the standardized features (and an optional weight, e.g.
    the multiplicity of a distinct point).  Runs are seeded by k-means++ draws
    over all points, one pass per draw.  Then all runs advance together, one
    Spark pass per Lloyd iteration, until the sizes stay and no centroid moves
    by more than rounding can explain.  A best run that has not settled after
    ``max_iter`` passes raises an error.  Returns centroids renumbered by ascending coordinates, the total weighted squared
    distance and cluster sizes.
    """
    zcols = tuple(zcols)
    dim = len(zcols)
    pts = points.select(*zcols, (F.col(weight) if weight else F.lit(1.0)).cast("double").alias("_w"))
    # Spread the points over every core: adaptive execution would otherwise
    # merge a small aggregate into one partition.
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    blocks = _to_blocks(pts.repartition(parallelism), zcols)
    try:
        runs = [(k, seed + r) for k in ks for r in range(restarts)]
        chosen: dict[int, list] = {i: [] for i in range(len(runs))}
        for step in range(max(ks)):
            todo = {i: s for i, (k, s) in enumerate(runs) if step < k}
            got = _seed_step(blocks, dim, {i: chosen[i] for i in todo}, todo, step)
            for i, p in got.items():
                chosen[i].append(p)
        centers = {i: np.asarray(c, dtype=np.float64) for i, c in chosen.items() if c}
        cost = {i: math.inf for i in centers}
        sizes = {i: np.zeros(len(c)) for i, c in centers.items()}
        active = set(centers)
        it = 0
        while active and it < max_iter:
            it += 1
            sums = _lloyd_step(blocks, dim, {i: centers[i] for i in sorted(active)})
            for i in list(active):
                W, S, Q = sums[i]
                new = centers[i].copy()
                nz = W > 0
                new[nz] = S[nz] / W[nz][:, None]
                sizes[i] = W
                cost[i] = float(Q.sum())
                # Partial sums may be added in another order each time, so the last digits can differ.
                if np.allclose(new, centers[i], rtol=0, atol=_SETTLED):
                    active.discard(i)
                centers[i] = new
        results: dict[int, KMeansResult] = {}
        for k in ks:
            cands = [i for i, (kk, _) in enumerate(runs) if kk == k and i in centers]
            if not cands:
                continue
            best = min(cands, key=lambda i: (cost[i], i))
            if best in active:
                raise RuntimeError(f"k-means with k={k} has not settled after {max_iter} passes; raise max_iter")
            c, sz = _renumber([tuple(map(float, row)) for row in centers[best]], list(map(float, sizes[best])))
            results[k] = KMeansResult(c, cost[best], sz, it)
        return results
    finally:
        blocks.unpersist()


def driving_features(df: DataFrame) -> DataFrame:
    """Speed and RPM of every reading that has both, as fed to clustering and correlation."""
    return df.select(F.col("gps_speed").cast("double"), F.col("rpm").cast("double")).dropna()


def value_counts(df: DataFrame, cols: tuple[str, ...] = FEATURES) -> DataFrame:
    """Distinct (speed, rpm) values with their multiplicity, written once for reuse.

    Bounded by the value domain, not the row count; aggregated before the shuffle.
    """
    from fleetlens.operators.sequence import materialize

    return materialize(df.groupBy(*cols).agg(F.count(F.lit(1)).cast("double").alias("_mult")))


def weighted_points(df: DataFrame, scaling: Scaling, counts: DataFrame | None = None) -> DataFrame:
    """Distinct (speed, rpm) points with their multiplicity, standardized.

    k-means over weighted distinct points is exactly k-means over the rows,
    and the distinct set is bounded by the value domain, not the row count.
    """
    g = counts if counts is not None else df.groupBy(*scaling.columns).agg(F.count(F.lit(1)).cast("double").alias("_mult"))
    return g.select(*[scaling.z(c).alias(f"z_{c}") for c in scaling.columns], "_mult")


@dataclass(frozen=True)
class DrivingModel:
    scaling: Scaling
    result: KMeansResult | None

    def assign(self, df: DataFrame, cluster: str = "Cluster", distance: str | None = None) -> DataFrame:
        """Add the nearest driving cluster (and optionally the distance to it) in standardized units."""
        zcols = [self.scaling.z(c) for c in self.scaling.columns]
        cid, d2 = nearest(zcols, self.result.centers)
        out = {cluster: cid}
        if distance:
            out[distance] = F.sqrt(d2)
        return df.withColumns(out)


def fit_driving_model(
    clean: DataFrame, cfg: SafetyConfig = DEFAULT_CONFIG, ks: list[int] | None = None
) -> tuple[Scaling, dict[int, KMeansResult]]:
    """Standardize clean readings and fit k-means for each k (default: the configured k)."""
    ks = ks or [cfg.driving_k]
    counts = value_counts(clean, FEATURES)
    scaling = fit_scaling_weighted(counts, FEATURES)
    if scaling.rows == 0:
        return scaling, {}
    pts = weighted_points(clean, scaling, counts)
    fits = fit_kmeans(pts, tuple(f"z_{c}" for c in FEATURES), ks, cfg.restarts, cfg.seed, cfg.max_iter, "_mult")
    return scaling, fits


def driving_model(clean: DataFrame, cfg: SafetyConfig = DEFAULT_CONFIG) -> DrivingModel:
    """The k = 4 driving-pattern model; no model when there are fewer readings than clusters.

    Readings are read once: their distinct (speed, rpm) counts give both the
    scaling and the weighted points the fit runs on.
    """
    counts = value_counts(clean, FEATURES)
    scaling = fit_scaling_weighted(counts, FEATURES)
    if scaling.rows < cfg.driving_k:
        return DrivingModel(scaling, None)
    pts = weighted_points(clean, scaling, counts)
    fits = fit_kmeans(
        pts, tuple(f"z_{c}" for c in FEATURES), [cfg.driving_k], cfg.restarts, cfg.seed, cfg.max_iter, "_mult"
    )
    return DrivingModel(scaling, fits[cfg.driving_k])


def driving_clusters(clean: DataFrame, model: DrivingModel) -> DataFrame:
    """Every clean reading's raw speed and RPM with its driving cluster (empty without a model)."""
    base = driving_features(clean)
    if model.result is None:
        return base.limit(0).withColumn("Cluster", F.lit(None).cast("int"))
    return model.assign(base)


# ---------------------------------------------------------------- risk buckets


def _optimal_breaks(pdf):
    """Exact 1-D k-means (k = min(3, distinct scores)) over a weighted score histogram.

    Optimal groups are contiguous in score order; with prefix sums the
    best one or two cut points are found by vectorized search.  Returns the
    upper score bound of each group but the last.
    """
    import pandas as pd

    h = pdf.sort_values("Safety_Score")
    x = h["Safety_Score"].to_numpy(dtype=float)
    w = h["_n"].to_numpy(dtype=float)
    d = len(x)
    k = min(3, d)
    if k <= 1:
        return pd.DataFrame({"b0": [None], "b1": [None]}, dtype=float)
    xc = x - np.average(x, weights=w)
    W = np.concatenate([[0.0], np.cumsum(w)])
    S1 = np.concatenate([[0.0], np.cumsum(w * xc)])
    S2 = np.concatenate([[0.0], np.cumsum(w * xc * xc)])

    def sse(a, b):  # points a..b-1, vectorized in either bound
        ww = W[b] - W[a]
        s1 = S1[b] - S1[a]
        return (S2[b] - S2[a]) - np.where(ww > 0, s1 * s1 / np.where(ww > 0, ww, 1.0), 0.0)

    if k == 2:
        cuts = np.arange(1, d)
        costs = sse(0, cuts) + sse(cuts, d)
        c = int(cuts[int(np.argmin(costs))])
        return pd.DataFrame({"b0": [x[c - 1]], "b1": [None]}, dtype=float)
    best = (math.inf, 1, 2)
    for i in range(1, d - 1):
        js = np.arange(i + 1, d)
        costs = sse(0, i) + sse(i, js) + sse(js, d)
        jj = int(np.argmin(costs))
        if costs[jj] < best[0]:
            best = (float(costs[jj]), i, int(js[jj]))
    _, i, j = best
    return pd.DataFrame({"b0": [x[i - 1]], "b1": [x[j - 1]]}, dtype=float)


def risk_buckets(scored: DataFrame) -> DataFrame:
    """Cluster vehicles by score into up to three groups (exact 1-D k-means optimum) and
    name them High, Medium, Low Risk from the lowest mean score up.

    Scores have two decimals in [0, 100], so the histogram the cut points are
    searched over has at most 10,001 rows whatever the fleet size; it is
    solved in one pandas task and only the cut points reach the driver.  A
    single vehicle gets cluster 0 and 'Unknown'; no vehicles give no rows.
    """
    from fleetlens.operators.sequence import materialize

    # The scores feed three steps (histogram size, cut search, labels); write them once.
    base = materialize(scored.select("VehicleID", "Safety_Score"))
    hist = base.groupBy("Safety_Score").agg(F.count(F.lit(1)).cast("double").alias("_n"))
    stats = hist.agg(F.sum("_n").alias("n"), F.count(F.lit(1)).alias("d")).first()
    n = int(stats["n"] or 0)
    if n == 0:
        return base.withColumns({"Risk_Cluster": F.lit(None).cast("int"), "Risk_Label": F.lit(None).cast("string")}).limit(0)
    if n == 1:
        return base.withColumns({"Risk_Cluster": F.lit(0), "Risk_Label": F.lit(SINGLE_LABEL)})
    cuts = (
        hist.withColumn("_g", F.lit(0))
        .groupBy("_g")
        .applyInPandas(_optimal_breaks, "b0 double, b1 double")
        .first()
    )
    score = F.col("Safety_Score")
    cluster = F.lit(0)
    if cuts["b0"] is not None:
        cluster = F.when(score <= F.lit(cuts["b0"]), F.lit(0))
        if cuts["b1"] is not None:
            cluster = cluster.when(score <= F.lit(cuts["b1"]), F.lit(1)).otherwise(F.lit(2))
        else:
            cluster = cluster.otherwise(F.lit(1))
    clustered = base.withColumn("Risk_Cluster", cluster.cast("int"))
    means = clustered.groupBy("Risk_Cluster").agg(F.avg("Safety_Score").alias("mean_score"))
    return attach_risk_labels(clustered, rank_risk_clusters(means)).select(
        "VehicleID", "Safety_Score", "Risk_Cluster", "Risk_Label"
    )


def rank_risk_clusters(means: DataFrame) -> DataFrame:
    """Name clusters from the lowest mean score up: High, Medium, Low Risk; later ranks reuse the last.

    ``means`` has one row per cluster (at most three), so the window over it is tiny.
    """
    from pyspark.sql import Window

    rank = F.row_number().over(Window.orderBy("mean_score", "Risk_Cluster"))
    labels = F.array(*[F.lit(s) for s in RISK_LABELS])
    return means.select("Risk_Cluster", F.element_at(labels, F.least(rank, F.lit(len(RISK_LABELS)))).alias("Risk_Label"))


def attach_risk_labels(clustered: DataFrame, labels: DataFrame) -> DataFrame:
    """Look up each vehicle's label by its cluster (``labels`` has one row per cluster)."""
    return clustered.join(F.broadcast(labels), "Risk_Cluster", "left")


def cluster_mean_scores(labelled: DataFrame) -> DataFrame:
    """Per risk cluster: its label, vehicles and mean score."""
    return labelled.groupBy("Risk_Cluster", "Risk_Label").agg(
        F.count(F.lit(1)).alias("vehicles"), F.avg("Safety_Score").alias("mean_score")
    )


def risk_distribution(labelled: DataFrame) -> DataFrame:
    """Vehicles per risk label and their share of the fleet (1 decimal), largest first."""
    from pyspark.sql import Window

    from fleetlens.functions.numeric import round_half_even

    g = labelled.groupBy("Risk_Label").agg(F.count(F.lit(1)).alias("vehicles"))
    total = F.sum("vehicles").over(Window.partitionBy(F.lit(1)))
    return g.select(
        "Risk_Label", "vehicles", round_half_even(F.lit(100.0) * F.col("vehicles") / total, 1).alias("pct")
    ).orderBy(F.desc("vehicles"), "Risk_Label")
