"""Compare each vehicle with those that drive most like it."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.sources.storage import stored

# Farther by less than this counts as equally far.
_SAME_DISTANCE = 1e-9
_SAMPLE_POINTS = 50_000
_BLOCK = 500
_POINT = ["x", "y", "score"]


def plane_cells(sample: np.ndarray, depth: int) -> np.ndarray:
    """2**depth rectangles (low x, low y, high x, high y) that tile the plane and share the sample about equally."""
    cells = [(sample, np.array([-np.inf, -np.inf, np.inf, np.inf]))]
    for _ in range(depth):
        halves = []
        for points, sides in cells:
            axis = int(np.ptp(points, axis=0).argmax()) if len(points) else 0
            cut = np.median(points[:, axis]) if len(points) else sides[axis]
            below, above = sides.copy(), sides.copy()
            below[axis + 2] = above[axis] = cut
            inside = points[:, axis] < cut
            halves += [(points[inside], below), (points[~inside], above)]
        cells = halves
    return np.array([sides for _, sides in cells])


def _reached(points: pd.DataFrame, cells: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, cell) wherever a cell comes within a row's radius."""
    gaps = [
        np.maximum(np.maximum(cells[:, axis] - points[name].to_numpy()[:, None], points[name].to_numpy()[:, None] - cells[:, axis + 2]), 0)
        for axis, name in enumerate(("x", "y"))
    ]
    return np.nonzero(np.hypot(*gaps) <= radius[:, None])


def _distances(some: pd.DataFrame, points: pd.DataFrame) -> np.ndarray:
    return np.hypot(*[some[c].to_numpy()[:, None] - points[c].to_numpy() for c in ("x", "y")])


def compare_with_peers(vehicles: DataFrame, peers: int = 10, cell_vehicles: int = 4096) -> DataFrame:
    """(VehicleID, peers, Peer_Score, safer_peers) for ``vehicles`` (VehicleID, x, y, score), a row each.

    A vehicle's peers are the ``peers`` others nearest to it in x and y, and all others as far away as the last of
    them; with fewer others, all are.  Peer_Score is their mean score, null without any, and safer_peers counts those with a higher one.

    The search is exact.  The plane is cut into cells of about ``cell_vehicles`` points.  The nearest in a vehicle's
    own cell bound how far its peers can be, and only cells within that distance are searched.  Vehicles alike in all
    three figures are one point with a count.
    """
    points = stored(vehicles.groupBy(*_POINT).agg(F.count("*").alias("n")), "points")
    count = points.count()
    depth = max(0, math.ceil(math.log2(max(1, count) / cell_vehicles)))
    sample = points.select("x", "y").sample(min(1.0, _SAMPLE_POINTS / max(1, count)), seed=1).toPandas().to_numpy(float) if depth else np.zeros((0, 2))
    cells = plane_cells(sample, depth)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, y = (batch[c].to_numpy()[:, None] for c in ("x", "y"))
            inside = (cells[:, 0] <= x) & (x < cells[:, 2]) & (cells[:, 1] <= y) & (y < cells[:, 3])
            yield batch.assign(cell=inside.argmax(axis=1))

    def bound(cell: pd.DataFrame) -> pd.DataFrame:
        radius = np.full(len(cell), np.inf)
        if len(cell) > peers:
            for low in range(0, len(cell), _BLOCK):
                near = np.partition(_distances(cell.iloc[low : low + _BLOCK], cell), peers, axis=1)
                radius[low : low + _BLOCK] = near[:, peers] + _SAME_DISTANCE
        return cell.assign(radius=radius)

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), _BLOCK):
                part = batch.iloc[low : low + _BLOCK]
                row, cell = _reached(part, cells, part["radius"].to_numpy())
                yield part.iloc[row].assign(cell=cell)

    def meet(asking: pd.DataFrame, cell: pd.DataFrame) -> pd.DataFrame:
        found = []
        for low in range(0, len(asking), _BLOCK):
            part = asking.iloc[low : low + _BLOCK]
            away = _distances(part, cell)
            row, other = np.nonzero(away <= part["radius"].to_numpy()[:, None])
            met = part[_POINT].iloc[row].reset_index(drop=True).assign(distance=away[row, other])
            theirs = cell.iloc[other].reset_index(drop=True)
            itself = (met[_POINT] == theirs[_POINT]).all(axis=1)
            n = theirs["n"] - itself
            met = met.assign(n=n, total=n * theirs["score"], safer=n * (theirs["score"] > met["score"]))
            found.append(met[n > 0].groupby([*_POINT, "distance"], as_index=False).sum())
        return pd.concat(found) if found else pd.DataFrame(columns=[*_POINT, "distance", "n", "total", "safer"])

    point = "x double, y double, score double, n long"
    placed = stored(points.mapInPandas(place, f"{point}, cell long"), "placed")
    asking = placed.groupBy("cell").applyInPandas(bound, f"{point}, cell long, radius double")
    asking = asking.mapInPandas(spread, f"{point}, cell long, radius double")
    near = asking.groupBy("cell").cogroup(placed.groupBy("cell")).applyInPandas(
        meet, "x double, y double, score double, distance double, n long, total double, safer long"
    )
    closer = Window.partitionBy(*_POINT).orderBy("distance")
    ranked = near.withColumn("_so_far", F.sum("n").over(closer))
    last = F.min(F.when(F.col("_so_far") >= peers, F.col("distance"))).over(Window.partitionBy(*_POINT))
    chosen = ranked.withColumn("_last", last).filter(F.col("_last").isNull() | (F.col("distance") - F.col("_last") < _SAME_DISTANCE))
    sums = chosen.groupBy(*_POINT).agg(
        F.sum("n").alias("peers"), (F.sum("total") / F.sum("n")).alias("Peer_Score"), F.sum("safer").alias("safer_peers")
    )
    return vehicles.join(sums, _POINT, "left").select("VehicleID", "peers", "Peer_Score", "safer_peers").fillna(0, ["peers", "safer_peers"])
