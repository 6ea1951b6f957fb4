"""Clusters of vectors around centroids, by exact integer k-means.

Each round builds a vantage-point tree over the centroids and broadcasts it.
Every vector searches it best first: it measures its distance to a node's
centroid and then visits the nearer half before the farther one, which it skips
if the triangle inequality rules out a nearer or equally near centroid there.
Components are integers, so sums, distances and ties are exact and runs agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.session import stored

#: Components are cut off at this size, so that squared distances fit 64 bits.
LARGEST = 2**27
#: Bounds held at once while a batch searches the tree.
OPEN_BOUNDS = 2_000_000
LEAF = 4


@dataclass
class VantageTree:
    """Centroids in a binary tree of arrays: each node has a vantage point and two halves around it.

    ``near`` and ``far`` are child nodes (-1: none), and ``spans`` gives the least and
    the largest distance of either half from the vantage point.  A leaf holds
    several centroids, the first of which is its vantage point.
    """

    points: np.ndarray
    members: list[np.ndarray]
    children: np.ndarray
    spans: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> VantageTree:
        members: list[np.ndarray] = []
        children: list[list[int]] = []
        spans: list[list[list[float]]] = []
        todo = [(np.arange(len(points)), -1, 0)]
        while todo:
            own, parent, side = todo.pop()
            node = len(members)
            if parent >= 0:
                children[parent][side] = node
            children.append([-1, -1])
            spans.append([[0.0, 0.0], [0.0, 0.0]])
            if len(own) <= LEAF:
                members.append(own)
                continue
            members.append(own[:1])
            apart = np.sqrt(squared(points[own[1:]], points[own[0]]).astype(float))
            order = np.argsort(apart, kind="stable")
            for half, at in enumerate(np.array_split(order, 2)):
                spans[node][half] = [apart[at[0]], apart[at[-1]]]
                todo.append((own[1:][at], node, half))
        return cls(points, members, np.array(children), np.array(spans))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number, squared distance) of each vector's nearest centroid; of equally near ones the first."""
        at_once = max(1, OPEN_BOUNDS // len(self.members))
        parts = [self.search(vectors[i : i + at_once]) for i in range(0, len(vectors), at_once)]
        return tuple(np.concatenate(p) for p in zip(*parts, strict=True))

    def search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        found = np.full(len(vectors), len(self.points))
        # each vector's own queue: the least distance that a node's centroids can have, inf if closed
        bounds = np.full((len(vectors), len(self.members)), np.inf)
        bounds[:, 0] = 0
        searching = np.arange(len(vectors))
        while len(searching):
            nodes = bounds[searching].argmin(axis=1)
            least = bounds[searching, nodes]
            # inclusive: an equally near centroid of a smaller number may be there
            more = (least < np.inf) & (least * least <= best[searching].astype(float) * (1 + 1e-12))
            searching, nodes = searching[more], nodes[more]
            order = np.argsort(nodes, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(nodes[order])) + 1) if len(order) else []:
                self.visit(nodes[own[0]], searching[own], vectors, bounds, best, found)
        return found, best

    def visit(self, node: int, rows: np.ndarray, vectors, bounds, best, found) -> None:
        """Measure the centroids of a node for some vectors, and open its halves."""
        least = bounds[rows, node]
        bounds[rows, node] = np.inf
        vantage = None
        for centroid in self.members[node]:
            distance = squared(vectors[rows], self.points[centroid])
            vantage = distance if vantage is None else vantage
            better = (distance < best[rows]) | ((distance == best[rows]) & (centroid < found[rows]))
            best[rows[better]] = distance[better]
            found[rows[better]] = centroid
        apart = np.sqrt(vantage.astype(float))
        for half, child in enumerate(self.children[node]):
            if child >= 0:
                low, high = self.spans[node][half]
                # a little less than the exact bound, for what roots lose in rounding
                bound = np.maximum(low - apart, apart - high) - 1e-12 * (apart + high)
                bounds[rows, child] = np.maximum(np.maximum(bound, least), 0)


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    gap = a - b
    return np.einsum("ij,ij->i", gap, gap)


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.int64).reshape(-1, dims)


def whole_vectors(vectors: DataFrame, dims: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) with components floor(scale * x), of vectors with ``dims`` finite components."""
    x = F.transform(F.col(vector_col), lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    limited = lambda v: F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), v * float(scale))))
    kept = vectors.where((F.size(vector_col) == dims) & finite)
    return kept.select(F.col(id_col).alias("id"), F.transform(x, lambda v: limited(v).cast("int")).alias("vector"))


def cluster(
    vectors: DataFrame,
    k: int = 8,
    rounds: int = 10,
    dims: int = 64,
    scale: int = 1024,
    seed: str = "3:",
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, list[list[int]]]:
    """((id, cluster, distance) of every vector, the final centroids) after ``rounds`` rounds.

    Components become floor(scale * x), at most 2^27 in size.  Vectors of another length
    than ``dims``, and those with null, NaN or infinite components, are left
    out.  The first centroids are the ``k`` vectors whose ids have the smallest
    SHA-256 after ``seed`` (a null id counts as empty); fewer vectors make fewer
    clusters.  A centroid becomes the floor of its vectors' mean; one without
    vectors stays.  Repeated rows count each time, and other columns are ignored.
    The driver holds the centroids only.
    """
    spark = vectors.sparkSession
    whole = stored(whole_vectors(vectors, dims, scale, id_col, vector_col), "vectors")
    order = F.sha2(F.concat(F.lit(seed), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = whole.select(order.alias("order"), "vector").orderBy("order", "vector").limit(k).collect()
    centroids = [list(r["vector"]) for r in first]
    if not centroids:
        empty = whole.select(F.col("id").alias(id_col), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
        return empty, []
    for _ in range(rounds):
        parts = cluster_sums(spark, whole, centroids).select("cluster", "n", F.posexplode("sums").alias("at", "part"))
        # exact: sums may pass 64 bits over a whole corpus
        total = F.sum(F.col("part").cast("decimal(38,0)"))
        for r in parts.groupBy("cluster", "at").agg(F.sum("n").alias("n"), total.alias("total")).collect():
            centroids[r["cluster"]][r["at"]] = int(r["total"]) // r["n"]
    return assign(spark, whole, centroids).withColumnRenamed("id", id_col), centroids


def cluster_sums(spark: SparkSession, whole: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """(cluster, n, sums): each task's vectors added up by their nearest centroid."""
    tree, dims = spark.sparkContext.broadcast(VantageTree.build(np.array(centroids))), len(centroids[0])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(tree.value.points), np.int64)
        sums = np.zeros((len(counts), dims), np.int64)
        for batch in batches:
            own = matrix(batch.column("vector"), dims)
            nearest, _ = tree.value.nearest(own)
            counts += np.bincount(nearest, minlength=len(counts))
            np.add.at(sums, nearest, own)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
            ["cluster", "n", "sums"],
        )

    return whole.select("vector").mapInArrow(work, "cluster long, n long, sums array<long>")


def assign(spark: SparkSession, whole: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """(id, cluster, distance): each vector's nearest centroid and the squared distance to it."""
    tree, dims = spark.sparkContext.broadcast(VantageTree.build(np.array(centroids))), len(centroids[0])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                nearest, distance = tree.value.nearest(matrix(batch.column("vector"), dims))
                columns = [batch.column("id"), pa.array(nearest.astype(np.int32)), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    return whole.mapInArrow(work, f"id {whole.schema['id'].dataType.simpleString()}, cluster int, distance long")


def cluster_report(vectors: DataFrame, id_col: str = "vec_id", **options) -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every vector in a cluster.

    Inertia is the distance summed over the cluster and over all vectors; the
    digest is that of the centroid's components, joined by commas.  Options are
    those of ``cluster``.
    """
    spark = vectors.sparkSession
    assigned, centroids = cluster(vectors, id_col=id_col, **options)
    assigned = stored(assigned, "clusters")
    inertia = {r[0]: r[1] for r in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    rows = [
        (c, own, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
        for c, own in inertia.items()
    ]
    figures = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(figures), "cluster").select(id_col, "cluster", "distance", *figures.columns[1:])
