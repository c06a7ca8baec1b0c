"""Approximate nearest neighbours with a forest of random-projection trees."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.sources.storage import stored

# Rows of one leaf that a task compares at a time.
_PIECE_ROWS = 4096
# Queries compared with all vectors to learn how far to search.
_TRIED_QUERIES = 200


class Forest:
    """Trees of hyperplanes through the origin, fitted on a sample; all nodes lie in common arrays.

    ``left`` and ``right`` name child nodes; a leaf is stored as -1 - its number.
    """

    def __init__(self, sample: np.ndarray, trees: int, leaf_rows: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.normals: list[np.ndarray] = []
        self.left: list[int] = []
        self.right: list[int] = []
        self.leaves = 0
        self.roots = [self._grow(sample, np.arange(len(sample)), leaf_rows, rng) for _ in range(trees)]
        width = sample.shape[1]
        self.normals = np.array(self.normals, np.float32).reshape(-1, width)
        self.left, self.right = np.array(self.left, np.int64), np.array(self.right, np.int64)

    def _grow(self, sample: np.ndarray, rows: np.ndarray, leaf_rows: int, rng: np.random.Generator) -> int:
        if len(rows) > leaf_rows:
            a, b = sample[rng.choice(rows, 2, replace=False)]
            side = sample[rows] @ (a - b) > 0
            # Copies of one vector cannot be split; neither is a plane kept that splits off next to nothing.
            if min(side.sum(), (~side).sum()) * 20 >= len(rows):
                node = len(self.normals)
                self.normals.append(a - b)
                self.left.append(0)
                self.right.append(0)
                self.left[node] = self._grow(sample, rows[~side], leaf_rows, rng)
                self.right[node] = self._grow(sample, rows[side], leaf_rows, rng)
                return node
        self.leaves += 1
        return -self.leaves

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        out = np.empty((len(vectors), len(self.roots)), np.int64)
        for tree, root in enumerate(self.roots):
            node = np.full(len(vectors), root)
            while len(inner := np.flatnonzero(node >= 0)):
                at = node[inner]
                side = np.einsum("ij,ij->i", vectors[inner], self.normals[at]) > 0
                node[inner] = np.where(side, self.right[at], self.left[at])
            out[:, tree] = -1 - node
        return out

    def walk(self, vector: np.ndarray) -> Iterator[int]:
        """All leaves in order of promise over all trees.

        One queue serves the whole forest.  A branch is as promising as the worst plane crossed on the way.
        """
        margins = self.normals @ vector
        queue = [(-np.inf, root) for root in self.roots]
        heapq.heapify(queue)
        while queue:
            worst, node = heapq.heappop(queue)
            while node >= 0:
                margin = margins[node]
                near, far = (self.right[node], self.left[node]) if margin > 0 else (self.left[node], self.right[node])
                heapq.heappush(queue, (max(worst, abs(margin)), far))
                node = near
            yield int(-1 - node)

    def search(self, vector: np.ndarray, sizes: np.ndarray, enough: int) -> list[int]:
        """The most promising leaves that hold ``enough`` rows together."""
        found, rows = [], 0
        for leaf in self.walk(vector):
            found.append(leaf)
            rows += sizes[leaf]
            if rows >= enough:
                break
        return found


def _usable(embedding: Column) -> Column:
    whole = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return whole & F.exists(embedding, lambda x: x != 0)


def _matrix(column: pd.Series, dtype: type = np.float64) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(dtype) if len(column) else np.zeros((0, 1), dtype)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """The directions of float64 vectors, safe for very large and very small ones."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _enough(forest: Forest, sizes: np.ndarray, vectors: DataFrame, asked: pd.DataFrame, k: int, recall: float) -> int:
    """How many rows each search must reach to find a share ``recall`` of the true neighbours of the queries ``asked``.

    The true ones come from comparing these queries with all ``vectors`` (vec_ids, embedding).
    """
    units, own = _unit(_matrix(asked["embedding"])), asked["vec_id"].to_numpy()

    def closest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: list[list[tuple]] = [[] for _ in own]
        for batch in batches:
            if not len(batch):
                continue
            table, ids = _unit(_matrix(batch["embedding"])), batch["vec_ids"].to_numpy()
            far = -(table @ units.T)
            # One vector may hold the query's own id only.
            top = np.argsort(far, axis=0, kind="stable")[: k + 1]
            for q in range(len(own)):
                leaves = forest.leaves_of(table[top[:, q]])
                hits = [(far[i, q], v, at.tolist()) for i, at in zip(top[:, q], leaves) for v in ids[i] if v != own[q]]
                best[q] = sorted(best[q] + hits)[:k]
        yield pd.DataFrame([(q, *hit) for q, hits in enumerate(best) for hit in hits], columns=["query", "far", "vec_id", "leaves"])

    found = vectors.mapInPandas(closest, "query long, far double, vec_id long, leaves array<long>")
    best = F.slice(F.sort_array(F.collect_list(F.struct("far", "vec_id", "leaves"))), 1, k)
    needed = []
    for row in found.groupBy("query").agg(best.alias("best")).collect():
        missing, rows = [set(hit["leaves"]) for hit in row["best"]], 0
        for leaf in forest.walk(units[row["query"]]):
            left = [leaves for leaves in missing if leaf not in leaves]
            needed += [rows + 1] * (len(missing) - len(left))
            missing, rows = left, rows + int(sizes[leaf])
            if not missing:
                break
    return sorted(needed)[int(np.ceil(recall * len(needed))) - 1] if needed else 0


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    trees: int = 16,
    leaf_rows: int = 256,
    candidates: int = 32_000,
    sample_rows: int = 20_000,
    recall: float = 0.93,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest of ``vectors`` to each of ``queries`` by cosine.

    Both have (vec_id, embedding).  The trees are fitted on at most about ``sample_rows`` vectors, every distinct
    vector is indexed, and each query is compared exactly with the rows of the most promising leaves, ``candidates``
    or more with repeats between trees: as many as a sample of the queries, compared with all vectors, needs to find
    a share ``recall`` of its true neighbours.  Ties go to the smaller vec_id.  A query never finds its own vec_id;
    with fewer than k other rows it finds all.  Null, zero and non-finite vectors, those with null components or
    another length than most, and rows without an id take no part.  Repeated rows count once.
    """
    usable = vectors.filter(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).select("vec_id", "embedding")
    sizes = usable.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    result = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], result)
    usable = usable.filter(F.size("embedding") == sizes["width"]).dropDuplicates(["vec_id", "embedding"])
    # Each distinct vector is indexed once.  Of its copies, a result takes k at most, besides the query itself.
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    usable = usable.withColumn("place", place).filter(F.col("place") <= k + 1)
    usable = stored(usable.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("vec_ids")), "vectors")
    share = min(1.0, sample_rows / usable.count())
    # A hash picks the sample, so it does not depend on how the table is laid out.
    chosen = usable.filter((F.xxhash64("vec_ids") / 2.0**64 + 0.5) < share).select("embedding")
    sample = _unit(_matrix(chosen.toPandas()["embedding"])) if share else np.zeros((0, sizes["width"]))
    if not len(sample):
        sample = np.ones((1, sizes["width"]))
    forest = Forest(sample, trees, max(2, round(leaf_rows * share)))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                leaves = forest.leaves_of(_unit(_matrix(batch["embedding"])))
                yield pd.DataFrame(
                    {
                        "leaf": leaves.ravel(),
                        "vec_ids": np.repeat(batch["vec_ids"].to_numpy(), trees),
                        "embedding": np.repeat(batch["embedding"].to_numpy(), trees),
                    }
                )

    kind = vectors.schema["embedding"].dataType.simpleString()
    indexed = stored(usable.mapInPandas(index, f"leaf long, vec_ids array<long>, embedding {kind}"), "index")
    held = np.zeros(forest.leaves, np.int64)
    for row in indexed.groupBy("leaf").count().collect():
        held[row["leaf"]] = row["count"]
    pieces = -(-held // _PIECE_ROWS)

    asked = queries.filter(F.col("vec_id").isNotNull() & _usable(F.col("embedding")) & (F.size("embedding") == sizes["width"]))
    # Repeats between trees aside, this many rows must hold k others.
    enough = max(candidates, trees * (k + 1))
    if held.sum() > enough:
        tried = asked.orderBy(F.xxhash64("vec_id"), "vec_id").limit(_TRIED_QUERIES).toPandas()
        if len(tried):
            enough = max(enough, _enough(forest, held, usable, tried, k, recall))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for query_id, vector, unit in zip(batch["vec_id"], batch["embedding"], _unit(_matrix(batch["embedding"])) if len(batch) else []):
                leaves = forest.search(unit, held, enough)
                slots = [(leaf, piece) for leaf in leaves for piece in range(pieces[leaf])]
                yield pd.DataFrame(slots, columns=["leaf", "piece"]).assign(query_id=query_id, vector=[vector] * len(slots))

    routed = asked.mapInPandas(
        route, f"leaf long, piece long, query_id long, vector {queries.schema['embedding'].dataType.simpleString()}"
    )
    counts = F.create_map(*[F.lit(int(x)) for leaf in np.flatnonzero(pieces > 1) for x in (leaf, pieces[leaf])]) if (pieces > 1).any() else None
    spread = F.lit(1) if counts is None else F.coalesce(counts[F.col("leaf").cast("int")], F.lit(1))
    pieced = indexed.withColumn("piece", F.pmod(F.xxhash64("vec_ids"), spread.cast("long")))

    def compare(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, table = np.concatenate(rows["vec_ids"].to_numpy()), _matrix(rows["embedding"])
        row = np.repeat(np.arange(len(rows)), rows["vec_ids"].map(len))
        lengths = np.sqrt((table * table).sum(axis=1))
        found = []
        for query_id, vector in zip(asked["query_id"], _matrix(asked["vector"])):
            score = ((table * vector).sum(axis=1) / (lengths * np.sqrt((vector * vector).sum())))[row]
            score[ids == query_id] = -np.inf
            best = np.lexsort((ids, -score))[: k + np.count_nonzero(ids == query_id)]
            best = best[ids[best] != query_id][:k]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[best], "score": score[best]}))
        return pd.concat(found)

    found = routed.groupBy("leaf", "piece").cogroup(pieced.groupBy("leaf", "piece")).applyInPandas(
        compare, "query_id long, vec_id long, score double"
    )
    best = F.slice(F.sort_array(F.collect_set(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k)
    ranked = found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("place", "hit"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.far")).alias("score"))
