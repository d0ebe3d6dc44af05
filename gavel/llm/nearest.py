"""Nearest vectors by inner product, with multiprobe p-stable hashing.

Each table of the index cuts the space into cells: random projections of a vector, shifted and
divided by a width, are rounded down. A query visits its own cell and then neighbouring ones, in
the order of how likely they are to hold its neighbours, judged by how near its projections lie to
the borders of the cell. What it finds in all tables is ranked by the exact inner product.

For an inner product, vectors are first brought to the unit sphere: each gets one more component
that makes all equally long, so the largest inner product becomes the smallest distance.

How many projections a table uses is fitted. For a bounded number of queries the true neighbours
among all vectors are found by comparing with every one, and the finest cells are used that still
lead to a given share of these. Every vector is indexed.

Vectors and the queries that visit them meet in a shuffle by cell. Crowded cells are dealt out over
several tasks, and each task holds one cell's part at a time while the queries pass by.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.llm.vectors import matrix
from gavel.llm.words import mix
from gavel.session import run_folder

PROJECTIONS = 24
WIDTHS = (2.0, 3.0)
# Vectors that are held in memory at once, and inner products.
CELL_ROWS = 1 << 16
TILE = 1 << 22


def likely_perturbations(projections: int, probes: int) -> list[tuple[int, ...]]:
    """Sets of borders to cross, likeliest first; a border stands for its rank by distance.

    Of two borders of one projection at most one is crossed; their ranks add up to the last rank.
    The order follows from the expected squared distances of the ranks.
    """
    n = 2 * projections
    rank = np.arange(1, n + 1)
    mirrored = n + 1 - rank
    near = rank * (rank + 1) / (4 * (projections + 1) * (projections + 2))
    far = 1 - mirrored / (projections + 1) + mirrored * (mirrored + 1) / (4 * (projections + 1) * (projections + 2))
    cost = np.where(rank <= projections, near, far).tolist()
    found: list[tuple[int, ...]] = [()]
    queue = [(cost[0], (0,))]
    while queue and len(found) < probes:
        total, crossed = heapq.heappop(queue)
        if all(n - 1 - r not in crossed for r in crossed):
            found.append(crossed)
        last = crossed[-1]
        if last + 1 < n:
            heapq.heappush(queue, (total + cost[last + 1], (*crossed, last + 1)))
            heapq.heappush(queue, (total + cost[last + 1] - cost[last], (*crossed[:-1], last + 1)))
    return found


@dataclass(frozen=True)
class Tables:
    """Hash tables for vectors of up to ``longest`` in length."""

    directions: np.ndarray
    """For each table and projection a direction, of one component more than the vectors."""
    shifts: np.ndarray
    width: float
    longest: float
    probes: int

    @classmethod
    def draw(cls, size: int, longest: float, tables: int, probes: int, seed: int) -> "Tables":
        random = np.random.default_rng(seed)
        directions = random.standard_normal((tables, PROJECTIONS, size + 1))
        return cls(directions, random.uniform(0, 1, (tables, PROJECTIONS)), 1.0, longest, probes)

    def cut(self, projections: int, width: float) -> "Tables":
        """The same with fewer projections and cells of another width, in units of a usual distance."""
        return Tables(self.directions[:, :projections], self.shifts[:, :projections], width, self.longest, self.probes)

    def _projected(self, vectors: np.ndarray, last: np.ndarray) -> np.ndarray:
        points = np.column_stack([vectors, last])
        return np.einsum("tpd,nd->tnp", self.directions, points, optimize=True) / self.width + self.shifts[:, None, :]

    @staticmethod
    def _keys(cells: np.ndarray) -> np.ndarray:
        """A number for each cell; of two cells with the same number, both are visited."""
        tables = mix(np.arange(1, len(cells) + 1, dtype=np.uint64))
        key = np.broadcast_to(tables[:, None], cells.shape[:-1])
        for k in range(cells.shape[-1]):
            key = mix(key + cells[..., k].astype(np.int64).view(np.uint64))
        return key.view(np.int64)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector in every table (vectors x tables)."""
        vectors = vectors / self.longest
        last = np.sqrt(np.maximum(0, 1 - (vectors * vectors).sum(axis=1)))
        return self._keys(np.floor(self._projected(vectors, last))).T

    def visits(self, queries: np.ndarray) -> np.ndarray:
        """The cells that each query visits (queries x visits); some may repeat."""
        queries = queries / np.linalg.norm(queries, axis=1)[:, None]
        places = self._projected(queries, np.zeros(len(queries)))
        own = np.floor(places)
        below = places - own
        projections = own.shape[-1]
        order = np.argsort(np.concatenate([below, 1 - below], axis=-1), axis=-1, kind="stable")
        # The farther border of a projection has the mirrored rank of the nearer one.
        order[..., projections:] = (order[..., :projections][..., ::-1] + projections) % (2 * projections)
        out = []
        for crossed in likely_perturbations(projections, self.probes):
            cell = own.copy()
            for rank in crossed:
                border = order[..., rank, None]
                at = border % projections
                np.put_along_axis(cell, at, np.take_along_axis(cell, at, -1) + np.where(border < projections, -1, 1), -1)
            out.append(self._keys(cell))
        return np.concatenate(out).T if len(queries) else np.zeros((0, len(out) * len(own)), np.int64)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Of each row of ``a`` with the same row of ``b``, always added up in the same order."""
    return (a * b).sum(axis=-1)


def best(queries: np.ndarray, own: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """For each query its ``k`` nearest of ``vectors``: query, place of the vector, and score.

    ``ids`` ascend; a vector with the query's own id is left out, and ties go to smaller ids.
    """
    step = max(1, TILE // max(1, len(vectors)))
    for a in range(0, len(queries), step):
        part = queries[a: a + step]
        scores = part @ vectors.T
        scores[own[a: a + step, None] == ids] = -np.inf
        if len(ids) > k:
            # Matrix products round differently than exact scores, so what lies within rounding of the last place stays.
            last = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]
            last = last - 1e-12 * np.linalg.norm(part, axis=1) * np.linalg.norm(vectors, axis=1).max()
        else:
            last = np.full(len(part), -np.inf)
        query, place = np.nonzero((scores >= last[:, None]) & (scores > -np.inf))
        exact = inner_products(part[query], vectors[place])
        order = np.lexsort((place, -exact, query))
        query, place, exact = query[order], place[order], exact[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        yield query[rank < k] + a, place[rank < k], exact[rank < k]


def _as_vectors(column: pa.Array, size: int) -> np.ndarray:
    """Packed vectors of single or double precision."""
    if not len(column):
        return np.zeros((0, size))
    data = b"".join(column.to_pylist())
    return np.frombuffer(data, f"f{len(data) // (len(column) * size)}").reshape(-1, size).astype(np.float64)


def _search(batches, size: int, k: int):
    """Rows of a cell's part come together, its vectors by id before the queries that visit it."""
    cell, ids, vectors = None, [], []
    for batch in batches:
        keys = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).cast(pa.int8()).to_numpy()], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            key, own, rows = tuple(keys[a, :2]), batch.column(3)[a:b].to_numpy(), _as_vectors(batch.column(4)[a:b], size)
            if key != cell:
                cell, ids, vectors = key, [], []
            if not keys[a, 2]:
                ids.append(own)
                vectors.append(rows)
                continue
            if not ids:
                continue
            if len(ids) > 1:
                ids, vectors = [np.concatenate(ids)], [np.concatenate(vectors)]
            for query, place, score in best(rows, own, ids[0], vectors[0], k):
                begins = np.searchsorted(query, np.arange(query[0], query[-1] + 2)) if len(query) else np.zeros(1, np.int64)
                found = pa.StructArray.from_arrays([pa.array(-score), pa.array(ids[0][place])], ["far", "id"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[query[begins[:-1]]] if len(query) else own[:0]), pa.ListArray.from_arrays(pa.array(begins, pa.int32()), found)], ["query_id", "found"])


def _merged(found: DataFrame, k: int, *keys: str) -> DataFrame:
    """The ``k`` nearest of the lists ``found``, each once."""
    near = F.array_sort(F.flatten(F.collect_list("found")))
    lists = found.groupBy(*keys).agg(near.alias("found"))
    once = F.filter("found", lambda x, i: (i == 0) | (x != F.get("found", i - 1)))
    return lists.withColumn("found", F.slice(once, 1, k))


def _meet(rows: DataFrame, visits: DataFrame, size: int, k: int) -> DataFrame:
    """Search the vectors of each (cell, part) for all queries that visit it."""
    both = rows.withColumn("query", F.lit(False)).unionByName(visits.withColumn("query", F.lit(True)))
    order = ["cell", "part", "query", "id"]
    met = both.select(*order, "vector").repartition("cell", "part").sortWithinPartitions(*order)
    return _merged(met.mapInArrow(lambda it: _search(it, size, k), "query_id bigint, found array<struct<far: double, id: bigint>>"), k, "query_id")


def _hashed(tables: Tables, size: int, visits: bool):
    def run(batches):
        for batch in batches:
            vectors = _as_vectors(batch.column(1), size)
            cells = tables.visits(vectors) if visits else tables.cells(vectors)
            cells = np.sort(cells, axis=1)
            new = np.ones(cells.shape, bool)
            new[:, 1:] = cells[:, 1:] != cells[:, :-1]
            rows = pa.array(np.nonzero(new)[0])
            yield pa.RecordBatch.from_arrays([pa.array(cells[new]), batch.column(0).take(rows), batch.column(1).take(rows)], ["cell", "id", "vector"])
    return run


def _scan(batches, queries: np.ndarray, own: np.ndarray, k: int):
    """The nearest vectors of a task's rows for a few queries, with the vectors themselves."""
    size = queries.shape[1]
    ids, vectors, kept = np.zeros(0, np.int64), np.zeros((0, size)), []
    for batch in batches:
        ids = np.concatenate([ids, batch.column(0).to_numpy()])
        vectors = np.concatenate([vectors, _as_vectors(batch.column(1), size)])
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        kept = [np.concatenate(x) for x in zip(*best(queries, own, ids, vectors, k))]
        used = np.unique(kept[1])
        ids, vectors, kept[1] = ids[used], vectors[used], np.searchsorted(used, kept[1])
    if kept:
        query, place, score = kept
        found = pa.StructArray.from_arrays([pa.array(-score), pa.array(ids[place]), pa.array([v.tobytes() for v in vectors[place]], pa.binary())], ["far", "id", "vector"])
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.ListArray.from_arrays(pa.array(np.arange(len(query) + 1), pa.int32()), found)], ["query", "found"])


def fit_tables(rows: DataFrame, queries: DataFrame, size: int, longest: float, k: int, recall: float,
               tables: int, probes: int, seed: int, sample: int) -> Tables:
    """The tables with the least work that find ``recall`` of the true neighbours of ``sample`` queries.

    Work is judged by how many of 20 x ``sample`` vectors share a cell with a query's visits.
    """
    def drawn(df: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
        taken = df.orderBy(F.xxhash64("id", F.lit(seed)), "id", "vector").limit(n).toArrow().combine_chunks()
        batch = taken.to_batches()[0] if len(taken) else None
        return (batch.column(0).to_numpy(), _as_vectors(batch.column(1), size)) if batch else (np.zeros(0, np.int64), np.zeros((0, size)))

    own, asked = drawn(queries, sample)
    _, others = drawn(rows, 20 * sample)
    drafts = Tables.draw(size, longest, tables, probes, seed)
    if not len(asked):
        return drafts.cut(1, WIDTHS[0])
    nearest = rows.mapInArrow(lambda it: _scan(it, asked, own, k), "query bigint, found array<struct<far: double, id: bigint, vector: binary>>")
    # In two steps, so that no task merges the lists of all others.
    nearest = _merged(nearest.withColumn("task", F.spark_partition_id() % 256), k, "query", "task")
    pairs = _merged(nearest, k, "query").select("query", F.explode("found.vector").alias("vector")).toArrow()
    query, near = pairs["query"].to_numpy(), _as_vectors(pairs["vector"].combine_chunks(), size)

    def work(t: Tables) -> float:
        visits, cells = np.sort(t.visits(asked), axis=1), t.cells(others)
        new = np.ones(visits.shape, bool)
        new[:, 1:] = visits[:, 1:] != visits[:, :-1]
        visited, times = np.unique(visits[new], return_counts=True)
        at = np.minimum(np.searchsorted(visited, cells), len(visited) - 1)
        return float(np.where(visited[at] == cells, times[at], 0).sum())

    def share(t: Tables) -> float:
        return float((t.visits(asked)[query][:, :, None] == t.cells(near)[:, None, :]).any(axis=(1, 2)).mean()) if len(near) else 1.0

    fitting = [t for t in (drafts.cut(n, width) for n in range(1, PROJECTIONS + 1) for width in WIDTHS) if share(t) >= recall]
    return min(fitting, key=work, default=drafts.cut(1, 1e9))


def nearest_vectors(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20,
                    recall: float = 0.95, tables: int = 2, probes: int = 16, seed: int = 13, sample: int = 100) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each vector that ``is_query`` selects.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``, ties by smaller id. Ids are
    integers; a query is never its own neighbour. Vectors of the commonest size take part, without
    those that are NULL, zero or too long to square, or hold a NULL or a non-finite component.
    Repeated rows count once. An id with several vectors is searched for with all of them and may
    be found as often. A query finds less than ``k`` only if there are no more; one that finds too
    few in the cells it visits is compared with every vector.
    """
    spark = vectors.sparkSession
    given = vectors.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{vector_col}`").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query"))
    given = given.where("id IS NOT NULL AND vector IS NOT NULL AND size(vector) > 0")
    single = given.schema["vector"].dataType.elementType.simpleString() == "float"
    common = given.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    empty = spark.createDataFrame([], "query_id bigint, rank int, id bigint, score double")
    if common is None:
        return empty
    size = common["size"]

    def packed(batches):
        for batch in batches:
            values, rows = matrix(batch.column(1), size)
            length = np.sqrt((values * values).sum(axis=1))
            usable = (length > 0) & np.isfinite(length)
            rows = pa.array(rows[usable])
            data = [v.tobytes() for v in values[usable].astype(np.float32 if single else np.float64)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), pa.array(data, pa.binary()), batch.column(2).take(rows), pa.array(length[usable])],
                                             ["id", "vector", "query", "length"])

    usable = given.mapInArrow(packed, "id bigint, vector binary, query boolean, length double")
    longest = usable.agg(F.max("length")).first()[0]
    if longest is None:
        return empty
    rows, queries = usable.select("id", "vector"), usable.where("query").select("id", "vector")
    index = fit_tables(rows, queries, size, longest, k, recall, tables, probes, seed, sample)

    folder = run_folder(spark, "nearest")
    hashed = "cell bigint, id bigint, vector binary"
    cells = rows.mapInArrow(_hashed(index, size, visits=False), hashed)
    crowded = cells.groupBy("cell").count().where(F.col("count") > CELL_ROWS).select("cell", F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("parts"))
    crowded.write.parquet(f"{folder}/crowded")
    crowded = spark.read.parquet(f"{folder}/crowded")
    parts = F.coalesce("parts", F.lit(1))
    dealt = cells.join(crowded, "cell", "left").withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int")).drop("parts")
    visits = queries.mapInArrow(_hashed(index, size, visits=True), hashed).join(crowded, "cell", "left")
    visits = visits.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts")
    _meet(dealt, visits, size, k).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")

    # Queries that found too few in their cells are compared with all vectors, in parts.
    few = queries.join(found.where(F.size("found") >= k).select(F.col("query_id").alias("id")), "id", "left_anti")
    total = rows.count()
    if total > k and few.take(1):
        count = -(-total // CELL_ROWS)
        everywhere = few.select(F.lit(0).cast("bigint").alias("cell"), F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("part"), "id", "vector")
        whole = rows.select(F.lit(0).cast("bigint").alias("cell"), F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias("part"), "id", "vector")
        found = _merged(found.unionByName(_meet(whole, everywhere, size, k)), k, "query_id")
    return found.select("query_id", F.posexplode("found").alias("rank", "f")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "f.id", (-F.col("f.far")).alias("score"))
