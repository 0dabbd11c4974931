"""Exact top-k inner-product search by a cover tree over queries and data together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.tables import cut_lineage

#: Components are scaled by this and rounded down, so scores are exact integers.
SCALE = 64
#: Nodes of the tree's top level at most, and the vectors that one should hold.
MOST_NODES = 256
NODE_ROWS = 4096
#: Vectors of a block, the part of a node that one task handles at once.
BLOCK_ROWS = 2048
#: Nodes below each block.
CHILDREN = 16
#: Vectors that the top level's centres are chosen from.
SAMPLE_ROWS = 4096


def cover(points: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` points that cover all others, each the farthest from those before it.

    The distance at which it stops covers every point and separates the centres.
    """
    chosen = [0]
    distance = np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < most and distance.max() > 0:
        chosen.append(int(distance.argmax()))
        distance = np.minimum(distance, np.linalg.norm(points - points[chosen[-1]], axis=1))
    return points[chosen]


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each point the number of its nearest centre."""
    return ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def radius(points: np.ndarray, centre: np.ndarray) -> float:
    return float(np.linalg.norm(points - centre, axis=1).max()) if len(points) else 0.0


def highest_product(a: np.ndarray, a_radius: float, b: np.ndarray, b_radius: float) -> float:
    """No vectors within these radii of ``a`` and ``b`` have a larger inner product."""
    bound = a @ b + a_radius * np.linalg.norm(b) + b_radius * np.linalg.norm(a) + a_radius * b_radius
    return float(bound + 1e-9 * abs(bound) + 1e-6)


def products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Exact integer inner products; floating point where it is exact, as it is faster."""
    if not len(queries) or not len(data):
        return np.zeros((len(queries), len(data)), dtype=np.int64)
    size = float(np.abs(queries).max()) * float(np.abs(data).max()) * queries.shape[1]
    if size < 2 ** 53:
        return (queries.astype(np.float64) @ data.astype(np.float64).T).astype(np.int64)
    return queries @ data.T


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> tuple[int, DataFrame]:
    """The common width, and ``vec_id, vector`` with the scaled integers as bytes.

    Shorter vectors are filled up with zeros.  Vectors that are null or hold null,
    infinite or undefined components are left out.
    """
    width = vectors.agg(F.max(F.size(vector_col))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = [], []
            for vec_id, vector in zip(batch.column("vec_id").to_pylist(), batch.column("vector")):
                values = np.array(vector.values.to_numpy(zero_copy_only=False), dtype=np.float64)
                if np.isfinite(values).all():
                    ids.append(vec_id)
                    rows.append(np.pad(np.floor(SCALE * values).astype("<i8"), (0, width - len(values))).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(rows, pa.binary())], ["vec_id", "vector"])

    return width, (vectors.where(F.col(vector_col).isNotNull() & F.col(id_col).isNotNull())
                   .select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).alias("vector"))
                   .mapInArrow(run, "vec_id bigint, vector binary").groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _matrix(raw: bytes, width: int) -> np.ndarray:
    return np.frombuffer(raw, dtype="<i8").reshape(-1, width)


def nearest_by_product(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` vectors of the highest inner product: ``query_id, rank, vec_id, score``.

    ``is_query`` says by ``vec_id`` which vectors are queries.  Every other vector
    is a candidate; ties go to the smaller id, and rows that repeat an id count once.

    A cover tree holds queries and data: centres from a bounded sample form its
    top, every vector belongs to the nearest, and blocks of a node have children
    of their own.  A first look inside a query's own block gives its kth score so
    far.  Pairs of nodes, blocks and children are then left out if not even their
    covering radii allow a product that reaches the worst such score of the
    group of queries.
    """
    spark = vectors.sparkSession
    width, integers = integer_vectors(vectors, id_col, vector_col)
    stored = cut_lineage(integers)
    rows = stored.count()
    if not rows or not width:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    sample = stored.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).collect()
    centres = cover(np.stack([np.frombuffer(r.vector, dtype="<i8") for r in sample]).astype(np.float64),
                    min(MOST_NODES, -(-rows // NODE_ROWS)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(b"".join(batch.column("vector").to_pylist()), width).astype(np.float64)
            node = nearest(points, centres).astype(np.int32) if len(points) else np.zeros(0, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(node)], [*batch.schema.names, "node"])

    placed = cut_lineage(stored.withColumn("is_query", F.coalesce(is_query, F.lit(False)))
                         .mapInArrow(assign, "vec_id bigint, vector binary, is_query boolean, node int"))
    held = dict(placed.groupBy("node").count().collect())
    parts = F.array(*(F.lit(-(-held.get(i, 1) // BLOCK_ROWS)) for i in range(len(centres))))

    def build(table: pa.Table) -> pa.Table:
        node = table.column("node")[0].as_py()
        ids = table.column("vec_id").to_numpy()
        points = _matrix(b"".join(table.column("vector").to_pylist()), width)
        asks = table.column("is_query").to_numpy()
        below = cover(points.astype(np.float64), CHILDREN)
        child = nearest(points.astype(np.float64), below)
        order = np.lexsort((ids, child))
        scores = products(points[asks], points)
        scores[ids[asks][:, None] == ids[None, :]] = np.iinfo(np.int64).min
        kth = (np.sort(scores, axis=1)[:, -k] if len(ids) > k else np.full(asks.sum(), np.iinfo(np.int64).min))
        row = {"node": node, "ids": ids[order].tobytes(), "data": points[order].tobytes(),
               "child": child[order].astype("<i4").tobytes(), "data_radius": radius(points, centres[node]),
               "query_ids": ids[asks].tobytes(), "queries": points[asks].tobytes(), "kth": kth.tobytes(),
               "query_radius": radius(points[asks], centres[node]), "worst": float(kth.min()) if len(kth) else None}
        return pa.Table.from_pylist([row], schema=pa.schema([
            ("node", pa.int32()), *((c, pa.binary()) for c in ("ids", "data", "child")), ("data_radius", pa.float64()),
            *((c, pa.binary()) for c in ("query_ids", "queries", "kth")), ("query_radius", pa.float64()), ("worst", pa.float64())]))

    blocks = cut_lineage(placed.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.get(parts, F.col("node"))))
                         .groupBy("node", "part").applyInArrow(
        build, "node int, ids binary, data binary, child binary, data_radius double, "
               "query_ids binary, queries binary, kth binary, query_radius double, worst double"))
    nodes = blocks.groupBy("node").agg(F.max("data_radius").alias("data_radius"), F.max("query_radius").alias("query_radius"),
                                       F.min("worst").alias("worst")).collect()
    pairs = [(q.node, d.node) for q in nodes if q.worst is not None for d in nodes
             if highest_product(centres[q.node], q.query_radius, centres[d.node], d.data_radius) >= q.worst]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                queries, kth = _matrix(row["queries"], width), np.frombuffer(row["kth"], dtype="<i8")
                query_ids, ids = np.frombuffer(row["query_ids"], dtype="<i8"), np.frombuffer(row["ids"], dtype="<i8")
                data, child = _matrix(row["data"], width), np.frombuffer(row["child"], dtype="<i4")
                centre = centres[row["query_node"]]
                near = np.zeros(len(ids), dtype=bool)
                for c in np.unique(child):
                    own = data[child == c]
                    middle = own.mean(axis=0)
                    near[child == c] = highest_product(centre, row["query_radius"], middle, radius(own, middle)) >= row["worst"]
                ids, scores = ids[near], products(queries, data[near])
                found = []
                for i, query_id in enumerate(query_ids):
                    good = np.flatnonzero((scores[i] >= kth[i]) & (ids != query_id))
                    best = good[np.lexsort((ids[good], -scores[i][good]))[:k]]
                    found.append((np.full(len(best), query_id), ids[best], scores[i][best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])

    asked = (blocks.where("worst is not null").select(
                F.col("node").alias("query_node"), "query_ids", "queries", "kth", "query_radius", "worst")
             .join(spark.createDataFrame(pairs, "query_node int, node int"), "query_node"))
    found = (blocks.select("node", "ids", "data", "child").join(asked, "node")
             .mapInArrow(search, "query_id bigint, vec_id bigint, score bigint"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
