"""Nearest neighbours by inner product with an inverted multi-index.

Vectors are cut into two halves and each half is quantised by its own k-means codebook, so a
vector falls into one of k * k cells. A query visits cells in falling order of summed inner
products with the two centroids, found with a heap, until it has covered a set share of the
index. The entries of those cells are then scored exactly.

Equal vectors are indexed once with their smallest ids, which is all that a top-n list can
show of them, and searched for once.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.llm.store import written

# The codebooks are fitted on at most so many distinct vectors, chosen by hash.
FIT_ROWS = 20_000
# Entries meet queries in blocks of about so many rows.
BLOCK_ROWS = 4096
QUERY_ROWS = 16_384


def _halves(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    cut = matrix.shape[1] // 2
    return matrix[:, :cut], matrix[:, cut:]


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) - 2 * points @ centres.T).argmin(1)


def _k_means(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    centres = points[np.random.default_rng(0).permutation(len(points))[:k]].copy()
    for _ in range(rounds):
        cell = _nearest(points, centres)
        for c in np.unique(cell):
            centres[c] = points[cell == c].mean(0)
    return centres


@dataclass
class MultiIndex:
    """Two codebooks and the number of entries in each cell."""

    left: np.ndarray
    right: np.ndarray
    sizes: np.ndarray | None = None

    @classmethod
    def fit(cls, sample: np.ndarray, codes: int) -> MultiIndex:
        return cls(*(_k_means(half, min(codes, len(half))) for half in _halves(sample)))

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        one, two = _halves(vectors)
        return _nearest(one, self.left) * len(self.right) + _nearest(two, self.right)

    def nearness(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inner products of the query's halves with the centroids of each codebook."""
        one, two = (half[0] for half in _halves(query[None, :]))
        return self.left @ one, self.right @ two

    def visited(self, query: np.ndarray, wanted: float) -> tuple[list[int], float]:
        """Cells in falling order of summed inner product until they hold ``wanted`` entries.

        The second value is the least sum among them, so the cells can be told by their sums.
        """
        left, right = self.nearness(query)
        order = np.argsort(-right)
        minus, columns, width = (-right[order]).tolist(), order.tolist(), len(right)
        # Each left centroid waits with the best right one that it has not met yet.
        heap = [(minus[0] - x, i, 0, -x) for i, x in enumerate(left.tolist())]
        heapq.heapify(heap)
        found, covered, last = [], 0, 0.0
        while heap and covered < wanted:
            last, i, j, own = heap[0]
            cell = i * width + columns[j]
            if self.sizes[cell]:
                found.append(cell)
                covered += self.sizes[cell]
            if j + 1 < width:
                heapq.heapreplace(heap, (minus[j + 1] + own, i, j + 1, own))
            else:
                heapq.heappop(heap)
        # Sums may differ in their last digits when they are worked out again.
        return found, -last - 1e-9 * (np.abs(left).max() + np.abs(right).max())


def _blocks(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks of each cell: small cells share one, large ones are split."""
    first, split = np.zeros(len(sizes), np.int64), np.ones(len(sizes), np.int64)
    block = held = 0
    for cell, size in enumerate(sizes):
        if held and held + size > BLOCK_ROWS:
            block, held = block + 1, 0
        first[cell], split[cell] = block, max(1, -(-size // BLOCK_ROWS))
        block, held = block + split[cell] - 1, held + size if split[cell] == 1 else BLOCK_ROWS
    return first, split


def _best(index: MultiIndex, n: int):
    """For one block of entries and one of queries: each query's best ``n`` ids in the cells it visits."""
    codes = MultiIndex(index.left, index.right)

    def search(entries: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(entries) and len(queries):
            stored = np.stack(entries["vector"].to_numpy()).astype(float)
            cell, ids = entries["cell"].to_numpy(), entries["ids"].to_numpy()
            first = np.array([i[0] for i in ids])
            row, column = np.divmod(cell, len(codes.right))
            for a, b, vector, reach in queries[["h1", "h2", "vector", "reach"]].itertuples(index=False):
                left, right = codes.nearness(np.asarray(vector, float))
                near = np.flatnonzero(left[row] + right[column] >= reach)
                if not len(near):
                    continue
                score = stored[near] @ np.asarray(vector, float)
                if len(near) > n:  # keep ties with the n-th score
                    keep = score >= np.partition(score, -n)[-n]
                    near, score = near[keep], score[keep]
                order = np.lexsort((first[near], -score))[:n]
                found = sorted((-s, int(i)) for s, e in zip(score[order], near[order]) for i in ids[e])[:n]
                rows.append((a, b, [(-s, i) for s, i in found]))
        return pd.DataFrame({"h1": np.array([r[0] for r in rows], np.int64),
                             "h2": np.array([r[1] for r in rows], np.int64),
                             "scores": [[s for s, _ in r[2]] for r in rows],
                             "near": [[i for _, i in r[2]] for r in rows]})
    return search


def nearest_neighbours(vectors: DataFrame, is_query, top: int = 20, codes: int = 128,
                       coverage: float = 0.45, least: int = 2000, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``top`` rows found nearest to each query row.

    ``is_query`` is a condition on ``vectors``; all rows are indexed. Nearness is the inner
    product in double precision, ties going to the smaller id, and a row never finds itself.
    ``coverage`` is the share of the index, and ``least`` the number of entries, that a query
    visits at least; recall grows with it. Vectors that are null, all zero, hold null or
    non-finite components, or differ in length from most take no part, nor do null keys.
    A repeated key counts once per distinct vector. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    empty = "query_id long, rank int, vec_id long, score double"
    v = F.col("vector")
    usable = (vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                             F.coalesce(is_query, F.lit(False)).alias("asks"))
              .where(F.col("id").isNotNull() & v.isNotNull()
                     & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                     & F.exists(v, lambda x: x != 0)))
    lengths = usable.groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], empty)
    # Two 64-bit hashes stand for the vector as a join key.
    usable = (usable.where(F.size(v) == lengths["n"])
              .withColumn("h1", F.xxhash64(v)).withColumn("h2", F.xxhash64(F.lit(1), v)))
    # One id more than asked for, since a query drops its own. The limit holds before the shuffle too.
    rank = F.row_number().over(Window.partitionBy("h1", "h2").orderBy("id"))
    entries = written(usable.withColumn("__rank", rank).where(F.col("__rank") <= top + 1)
                      .groupBy("h1", "h2").agg(F.sort_array(F.collect_list("id")).alias("ids"),
                                               F.first("vector").alias("vector")), "index-entries")
    sample = entries.orderBy("h1", "h2").limit(FIT_ROWS).select("vector").toPandas()
    index = MultiIndex.fit(np.stack(sample["vector"].to_numpy()), codes)

    @F.pandas_udf("int")
    def cell_of(batch: pd.Series) -> pd.Series:
        return pd.Series(index.cells(np.stack(batch.to_numpy())) if len(batch) else [], dtype="int32")

    celled = written(entries.withColumn("cell", cell_of(v)), "index-cells")
    # A count per cell: codes * codes rows at most.
    sizes = np.zeros(len(index.left) * len(index.right), np.int64)
    for row in celled.groupBy("cell").count().collect():
        sizes[row["cell"]] = row["count"]
    index.sizes, (first, split) = sizes, _blocks(sizes)
    wanted = max(coverage * sizes.sum(), least)

    @F.pandas_udf("reach double, blocks array<long>")
    def route(batch: pd.Series) -> pd.DataFrame:
        visited = [index.visited(np.asarray(q), wanted) for q in batch]
        blocks = [sorted({b for c in cells for b in range(first[c], first[c] + split[c])}) for cells, _ in visited]
        return pd.DataFrame({"reach": [reach for _, reach in visited], "blocks": blocks})

    asking = usable.where("asks").select("id", "h1", "h2")
    searched = celled.join(asking.select("h1", "h2").distinct(), ["h1", "h2"], "left_semi")
    parts = max(1, -(-asking.count() // QUERY_ROWS))
    queries = (searched.withColumn("__r", route(v))
               .select(*[F.col(c).alias(c) for c in ("h1", "h2", "vector")], "__r.reach",
                       F.explode("__r.blocks").alias("block"))
               .withColumn("part", F.pmod("h1", F.lit(parts))))

    @F.pandas_udf("long")
    def block_of(cells: pd.Series, spread: pd.Series) -> pd.Series:
        return pd.Series(first[cells] + spread % split[cells])

    indexed = (celled.withColumn("block", block_of("cell", "h2"))
               .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
               .select("block", "part", "cell", "ids", v.alias("vector")))
    found = (indexed.groupBy("block", "part").cogroup(queries.groupBy("block", "part"))
             .applyInPandas(_best(index, top + 1), "h1 long, h2 long, scores array<double>, near array<long>"))
    pair = F.transform(F.arrays_zip("scores", "near"),
                       lambda x: F.struct((-x["scores"]).alias("minus"), x["near"].alias("id")))
    # One short list per block and query.
    merged = found.groupBy("h1", "h2").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list(pair))), 1, top + 1).alias("found"))
    own = F.col("__asking")
    return (asking.withColumnRenamed("id", "__asking").join(merged, ["h1", "h2"])
            .select(own.alias("query_id"), F.posexplode(
                F.slice(F.filter("found", lambda x: x["id"] != own), 1, top)).alias("rank", "__x"))
            .select("query_id", (F.col("rank") + 1).cast("int").alias("rank"),
                    F.col("__x.id").alias("vec_id"), (-F.col("__x.minus")).alias("score")))
