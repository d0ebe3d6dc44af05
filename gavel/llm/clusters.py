"""Clustering of vectors around centroids, exactly, with heap-ordered bounds.

Components are scaled to integers, so every distance, sum and mean is exact and a result does
not depend on how the rows are spread over tasks.

A vector's *gap* is how much nearer its own centroid is than the next one. It keeps its cluster
for as long as the centroids have moved by less than the gap. Each cluster therefore keeps a heap
of its vectors by gap, offset by how far the centroids had drifted when the gap was measured:
drifting on changes no entry, and a round pops only the vectors whose gap has expired, compares
those with all centroids, and pushes them again. Heaps are kept as sorted runs, from which the
expired entries are popped together.

The vectors stay where they were read. They are packed into blocks that each hold their own heaps,
and a round is one narrow pass over the blocks, which sends only the change of the centroids' sums
to the driver. A lost block is computed again from the input.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.vectors import matrix
from gavel.session import run_folder

# Scaled components up to this size have squared distances that fit a 64-bit integer.
LARGEST = 1 << 27
# Products of components up to this size add up exactly as doubles.
EXACT = 1 << 22
# More than the rounding errors of the square roots in a gap and its drift.
SLACK = 1e-3


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every point to every centroid (integers)."""
    largest = max(np.abs(points).max(initial=0), np.abs(centroids).max(initial=0))
    if largest > EXACT:
        return np.stack([((points - c) ** 2).sum(axis=1) for c in centroids], axis=1)
    a, b = points.astype(np.float64), centroids.astype(np.float64)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


@dataclass
class Heaps:
    """Members of each cluster, by the drift at which their gap expires."""

    members: list[np.ndarray]
    expiry: list[np.ndarray]

    @classmethod
    def new(cls, size: int, clusters: int) -> "Heaps":
        """All members expired, in an extra last heap that stands for no cluster."""
        none = [np.zeros(0, np.int32)] * clusters, [np.zeros(0)] * clusters
        return cls([*none[0], np.arange(size, dtype=np.int32)], [*none[1], np.full(size, -np.inf)])

    def pop(self, drift: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Take out the members whose gap has expired; also tells where they were."""
        taken, origin = [], []
        for k, expiry in enumerate(self.expiry):
            n = int(np.searchsorted(expiry, drift[k] + SLACK, side="right"))
            taken.append(self.members[k][:n])
            origin.append(np.full(n, k))
            self.members[k], self.expiry[k] = self.members[k][n:], expiry[n:]
        return np.concatenate(taken), np.concatenate(origin)

    def push(self, members: np.ndarray, cluster: np.ndarray, expiry: np.ndarray) -> None:
        for k in np.unique(cluster):
            own = np.flatnonzero(cluster == k)
            own = own[np.argsort(expiry[own], kind="stable")]
            at = np.searchsorted(self.expiry[k], expiry[own])
            self.members[k] = np.insert(self.members[k], at, members[own])
            self.expiry[k] = np.insert(self.expiry[k], at, expiry[own])

    def clusters(self) -> np.ndarray:
        out = np.zeros(sum(map(len, self.members)), np.int32)
        for k, members in enumerate(self.members):
            out[members] = k
        return out

    def columns(self) -> dict[str, pa.Array]:
        """One row of a block's heaps."""
        return {"sizes": pa.array([[len(m) for m in self.members]], pa.list_(pa.int32())),
                "members": pa.array([np.concatenate(self.members).tobytes()]), "expiry": pa.array([np.concatenate(self.expiry).tobytes()])}

    @classmethod
    def read(cls, row: pa.RecordBatch) -> "Heaps":
        sizes, members, expiry = (row[name][0].as_py() for name in ("sizes", "members", "expiry"))
        cuts = np.cumsum(sizes)[:-1]
        return cls(np.split(np.frombuffer(members, np.int32), cuts), np.split(np.frombuffer(expiry), cuts))


def reassign(points: np.ndarray, heaps: Heaps, centroids: np.ndarray, drift: np.ndarray) -> np.ndarray:
    """Bring ``heaps`` up to date with moved centroids.

    Returns by how much each cluster's sum of components, and its count (last), have changed.
    """
    popped, origin = heaps.pop(np.append(drift, 0.0))
    change = np.zeros((len(centroids) + 1, points.shape[1] + 1), np.int64)
    if len(popped):
        distances = squared_distances(points[popped], centroids)
        nearest = distances.argmin(axis=1)
        gap = np.full(len(popped), np.inf)
        if len(centroids) > 1:
            two = np.sqrt(np.partition(distances, 1, axis=1)[:, :2].astype(np.float64))
            gap = two[:, 1] - two[:, 0]
        heaps.push(popped, nearest, gap + drift[nearest])
        moved = np.flatnonzero(nearest != origin)
        rows = np.column_stack([points[popped[moved]], np.ones(len(moved), np.int64)])
        for k in range(len(change)):
            change[k] = rows[nearest[moved] == k].sum(axis=0) - rows[origin[moved] == k].sum(axis=0)
    return change[:-1]


def _packed(batches, size: int, scale: int, clusters: int):
    for batch in batches:
        values, rows = matrix(batch.column(1), size)
        values = values * scale
        small = np.abs(values).max(axis=1, initial=0) <= LARGEST
        points, rows = np.floor(values[small]).astype(np.int64), rows[small]
        if len(rows):
            kind = np.min_scalar_type(-int(np.abs(points).max()) - 1)
            ids = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), batch.column(0).take(pa.array(rows)))
            yield pa.RecordBatch.from_pydict({"ids": ids, "points": pa.array([points.astype(kind).tobytes()]),
                                              **Heaps.new(len(rows), clusters).columns(), "change": pa.array([[0]])})


def _blocks(batches, size: int) -> Iterator[tuple[pa.Array, np.ndarray, Heaps]]:
    """Ids, points and heaps of each block."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1)
            ids, data = row["ids"].flatten(), row["points"][0].as_py()
            points = np.frombuffer(data, f"i{len(data) // (len(ids) * size)}").reshape(-1, size).astype(np.int64)
            yield ids, points, Heaps.read(row)


def _round(batches, centroids: np.ndarray, drift: np.ndarray):
    for batch in batches:
        for k, (_, points, heaps) in enumerate(_blocks([batch], centroids.shape[1])):
            change = reassign(points, heaps, centroids, drift)
            row = batch.slice(k, 1)
            yield pa.RecordBatch.from_pydict({"ids": row["ids"], "points": row["points"], **heaps.columns(), "change": pa.array([change.ravel().tolist()])})


def _assigned(batches, centroids: np.ndarray, drift: np.ndarray):
    for ids, points, heaps in _blocks(batches, centroids.shape[1]):
        reassign(points, heaps, centroids, drift)
        cluster, distance = heaps.clusters(), np.zeros(len(points), np.int64)
        for k, centroid in enumerate(centroids):
            own = cluster == k
            distance[own] = squared_distances(points[own], centroid[None])[:, 0]
        yield pa.RecordBatch.from_arrays([ids, pa.array(cluster), pa.array(distance)], ["id", "cluster", "distance"])


@dataclass
class Clustering:
    assigned: DataFrame
    """``id``, ``cluster`` and ``distance`` (squared, in scaled units) of each vector."""
    centroids: list[list[int]]
    """In scaled units; fewer than asked for if there are fewer vectors."""


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", size: int = 64,
                    clusters: int = 8, rounds: int = 10, seed: int = 3, scale: int = 1024) -> Clustering:
    """Cluster the vectors of ``size`` components by their squared distance.

    A component x counts as the integer floor(scale * x). The first centroids are the vectors whose
    id and seed have the smallest digests. Each round assigns every vector to its nearest centroid
    (of equally near ones the first) and moves each centroid to the floor of its vectors' mean; a
    centroid without vectors stays. At the end, vectors are assigned once more.

    Vectors that are NULL, have another size, or hold a NULL, a non-finite or a huge component (over
    2**27 when scaled) are left out. Each row counts, also repeated ones. Without usable vectors
    the result is empty.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").alias("vector"))
    x = "transform(vector, x -> floor(double(x) * {}))".format(int(scale))
    usable = f"size(vector) = {int(size)} AND forall(vector, x -> coalesce(abs(double(x) * {int(scale)}) <= {LARGEST}, false))"
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")).cast("binary"), 256)
    first = rows.where(usable).select(digest.alias("digest"), F.expr(x).alias("vector")).orderBy("digest", "vector").limit(clusters).collect()
    id_type = rows.schema["id"].dataType.simpleString()
    if not first:
        return Clustering(spark.createDataFrame([], f"id {id_type}, cluster int, distance bigint"), [])

    centroids = np.array([r["vector"] for r in first], np.int64)
    clusters, drift = len(centroids), np.zeros(len(centroids))
    totals = [[0] * (size + 1) for _ in first]
    schema = f"ids array<{id_type}>, points binary, sizes array<int>, members binary, expiry binary, change array<bigint>"
    blocks = rows.mapInArrow(lambda it, s=size, c=scale, k=clusters: _packed(it, s, c, k), schema)
    for _ in range(rounds):
        before = blocks
        blocks = before.mapInArrow(lambda it, c=centroids, d=drift: _round(it, c, d), schema).persist(StorageLevel.DISK_ONLY)
        changes = blocks.select(F.posexplode("change")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("by")).collect()
        for r in changes:
            totals[r["pos"] // (size + 1)][r["pos"] % (size + 1)] += int(r["by"])
        before.unpersist()
        moved = np.array([[v // t[-1] for v in t[:-1]] if t[-1] else c for t, c in zip(totals, centroids.tolist())], np.int64)
        step = np.sqrt(((moved - centroids).astype(np.float64) ** 2).sum(axis=1))
        others = np.array([np.delete(step, k).max(initial=0) for k in range(clusters)])
        centroids, drift = moved, drift + step + others

    folder = run_folder(spark, "clusters")
    blocks.mapInArrow(lambda it, c=centroids, d=drift: _assigned(it, c, d), f"id {id_type}, cluster int, distance bigint").write.parquet(folder)
    blocks.unpersist()
    return Clustering(spark.read.parquet(folder), centroids.tolist())
