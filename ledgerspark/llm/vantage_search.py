"""Nearest neighbours by largest inner product, through vantage-point trees.

The distinct vectors are dealt into shards of bounded size, each with a tree of
its own. Vectors are lengthened by one component so that all have one norm;
then the largest inner product is the smallest distance and the triangle
inequality holds. A leaf is skipped if its smallest possible distance, times a
tunable factor, exceeds the query's current k-th distance. Factor one skips
only what cannot matter and is exact; larger factors skip more.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.staging import stored

SHARD_VECTORS = 32_768
BLOCK_QUERIES = 2_048
BLOCKS_PER_TASK = 16
LEAF_VECTORS = 256
PRUNING_FACTOR = 4.0


class VantageTree:
    """Vectors in leaves, with the range of distances from each vantage point above a leaf to its members."""

    def __init__(self, vectors: np.ndarray, leaf: int = LEAF_VECTORS):
        self.vectors = vectors.astype(np.float64)
        norms = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.norm = float(np.sqrt(norms.max()))
        self._points = np.column_stack([self.vectors, np.sqrt(np.maximum(self.norm**2 - norms, 0))])
        self.leaves: list[np.ndarray] = []
        vantage: list[int] = []
        bounds: list[list[tuple[int, float, float]]] = []
        todo: list[tuple[np.ndarray, list[tuple[int, float, float]]]] = [(np.arange(len(vectors)), [])]
        while todo:
            members, above = todo.pop()
            if len(members) <= leaf:
                self.leaves.append(members)
                bounds.append(above)
                continue
            middle = self._points[members].mean(axis=0)
            far = members[np.square(self._points[members] - middle).sum(axis=1).argmax()]
            distance = np.sqrt(np.square(self._points[members] - self._points[far]).sum(axis=1))
            order = distance.argsort(kind="stable")
            for half in np.array_split(order, 2):
                reach = (len(vantage), float(distance[half[0]]), float(distance[half[-1]]))
                todo.append((members[half], [*above, reach]))
            vantage.append(int(far))
        self._vantage, self._bounds = np.array(vantage, int), bounds

    def search(self, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray, int]:
        """For each query the places and inner products of its ``k`` best vectors found (place -1: none), and the pairs compared.

        Of vectors with equal products, those in earlier places are taken.
        """
        queries = queries.astype(np.float64)
        scale = self.norm / np.sqrt(np.einsum("ij,ij->i", queries, queries))
        lowest = self._lowest(queries * scale[:, None])
        score = np.full((len(queries), k), -np.inf)
        place = np.full((len(queries), k), -1)
        compared = 0

        def visit(leaf: int, some: np.ndarray) -> None:
            nonlocal compared
            members = self.leaves[leaf]
            compared += len(some) * len(members)
            both = np.hstack([score[some], queries[some] @ self.vectors[members].T])
            places = np.hstack([place[some], np.broadcast_to(members, (len(some), len(members)))])
            best = np.argpartition(-both, k - 1, axis=1)[:, :k]
            last = np.take_along_axis(both, best, 1).min(axis=1)
            for row in np.flatnonzero((both >= last[:, None]).sum(axis=1) > k):
                best[row] = np.lexsort((places[row], -both[row]))[:k]
            score[some], place[some] = np.take_along_axis(both, best, 1), np.take_along_axis(places, best, 1)

        home = lowest.argmin(axis=1)
        for leaf in range(len(self.leaves)):
            if len(some := np.flatnonzero(home == leaf)):
                visit(leaf, some)
        for leaf in np.argsort(lowest.mean(axis=0)):
            worst = np.sqrt(np.maximum(2 * self.norm**2 - 2 * scale * score.min(axis=1), 0))
            if len(some := np.flatnonzero((factor * lowest[:, leaf] <= worst * (1 + 1e-9)) & (home != leaf))):
                visit(int(leaf), some)
        return place, score, compared

    def _lowest(self, queries: np.ndarray) -> np.ndarray:
        """The smallest distance that each leaf's members can have from each query."""
        lowest = np.zeros((len(queries), len(self.leaves)))
        if len(self._vantage):
            inner = queries @ self.vectors[self._vantage].T
            distance = np.sqrt(np.maximum(2 * self.norm**2 - 2 * inner, 0))
            for leaf, above in enumerate(self._bounds):
                for node, near, far in above:
                    d = distance[:, node]
                    np.maximum(lowest[:, leaf], np.maximum(near - d, d - far), out=lowest[:, leaf])
        return lowest


def usable(embedding: Column) -> Column:
    """Whether a vector has only finite components, and one that is not zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def nearest_vectors(embeddings: DataFrame, is_query: Column, k: int = 20, factor: float = PRUNING_FACTOR) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query row, its own row left out.

    ``embeddings`` has ``vec_id`` and ``embedding``. Null and zero vectors and
    those with null or non-finite components take no part; only vectors of as
    many components as the query are compared. Equal scores go to the smaller
    ``vec_id``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``
    in double precision. Of equal vectors only the ``k + 1`` smallest ids are
    kept in the index, as no other can be among the results.
    """
    rows = embeddings.where(usable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"), is_query.alias("asks"))
    order = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = rows.withColumn("n", order).where(F.col("n") <= k + 1).groupBy("embedding").agg(F.collect_list("vec_id").alias("ids"))
    distinct = stored(distinct, "vectors")
    asked = stored(rows.where("asks").select("vec_id", "embedding"), "vectors")
    shards = max(1, -(-distinct.count() // SHARD_VECTORS))
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    copies = -(-blocks // BLOCKS_PER_TASK)

    def index(table: pa.Table) -> pa.Table:
        table = table.take(np.argsort([min(ids) for ids in table.column("ids").to_pylist()]))
        tree = VantageTree(_matrix(table.column("embedding")))
        return _packed(table, "shard", (tree, table.column("ids").to_pylist()))

    def block(table: pa.Table) -> pa.Table:
        return _packed(table, "block", (table.column("vec_id").to_numpy(), _matrix(table.column("embedding"))))

    width = F.size("embedding").alias("width")
    sharded = distinct.select(width, F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int").alias("shard"), "embedding", "ids")
    trees = sharded.groupBy("width", "shard").applyInArrow(index, "width int, shard int, packed binary")
    trees = trees.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    blocked = asked.select(width, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), "embedding", "vec_id")
    queries = blocked.groupBy("width", "block").applyInArrow(block, "width int, block int, packed binary")
    queries = queries.select("width", (F.col("block") % copies).alias("copy"), F.col("packed").alias("queries"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, asking in zip(batch.column("packed"), batch.column("queries")):
                (tree, ids), (query_ids, vectors) = pickle.loads(packed.as_py()), pickle.loads(asking.as_py())
                places, _, _ = tree.search(vectors, min(k + 1, len(ids)), factor)
                out = [_best(query, vector, tree, ids, found, k) for query, vector, found in zip(query_ids.tolist(), vectors, places)]
                columns = [np.concatenate(c) for c in zip(*out)]
                yield pa.record_batch(columns, ["query_id", "vec_id", "score"])

    found = trees.join(queries, ["width", "shard", "copy"]).select("packed", "queries").mapInArrow(searched, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _best(query: int, vector: np.ndarray, tree: VantageTree, ids: list[list[int]], places: np.ndarray, k: int):
    places = places[places >= 0]
    scores = (tree.vectors[places] * vector.astype(np.float64)).sum(axis=1)
    pairs = sorted((-s, i) for s, p in zip(scores.tolist(), places.tolist()) for i in ids[p] if i != query)[:k]
    return np.full(len(pairs), query), np.array([i for _, i in pairs], np.int64), np.array([-s for s, _ in pairs], float)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten()
    return flat.to_numpy().reshape(len(column), -1)


def _packed(table: pa.Table, key: str, value) -> pa.Table:
    schema = pa.schema([("width", pa.int32()), (key, pa.int32()), ("packed", pa.binary())])
    return pa.Table.from_pylist([{"width": table["width"][0].as_py(), key: table[key][0].as_py(), "packed": pickle.dumps(value)}], schema)
