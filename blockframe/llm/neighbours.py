"""Approximate nearest neighbours by multiprobe p-stable hashing.

Every vector is scaled to length one, so that the nearest by cosine is also
the nearest by distance, and hashed into one bucket per table: random normal
(2-stable) projections, cut into cells. A query looks into its own bucket and
into those reached by small steps over the nearest cell borders, in the order
of their estimated success. All candidates are ranked by the exact cosine of
the original vectors.

Copies of a vector are searched once: only the smallest ids of each distinct
vector are carried, as many as one query can return. Buckets are split into
slices of bounded size and each slice meets its queries in blocks.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockframe.session import bound_arrow_batches, ship_package

SLICE = 20_000  # vectors of a bucket, or queries, that are compared in one group
SCORES = 2_000_000  # cosines held at once


def probe_order(hashes: int, probes: int) -> np.ndarray:
    """The ``probes`` likeliest sets of border steps, as 0/1 rows over borders ranked by distance.

    The 2 * hashes borders around a query are ranked from near to far. What a
    set of steps costs is estimated from the expected squared distances of its
    ranks; no set crosses both borders of one cell.
    """
    n = 2 * hashes
    cost = [j * (j + 1) / (4 * (hashes + 1) * (hashes + 2)) if j <= hashes else
            1 - (n + 1 - j) / (hashes + 1) + (n + 1 - j) * (n + 2 - j) / (4 * (hashes + 1) * (hashes + 2))
            for j in range(1, n + 1)]
    chosen, heap = [()], [(cost[0], (0,))]
    while heap and len(chosen) < probes:
        total, steps = heapq.heappop(heap)
        if len({min(j, n - 1 - j) for j in steps}) == len(steps):
            chosen.append(steps)
        after = steps[-1] + 1
        if after < n:
            heapq.heappush(heap, (total - cost[after - 1] + cost[after], steps[:-1] + (after,)))
            heapq.heappush(heap, (total + cost[after], steps + (after,)))
    table = np.zeros((len(chosen), n), dtype=np.int64)
    for row, steps in zip(table, chosen):
        row[list(steps)] = 1
    return table


class Tables:
    """Random projections for vectors of any one dimension, the same on every machine."""

    def __init__(self, tables: int, hashes: int, width: float, probes: int, seed: int):
        self.tables, self.hashes, self.width, self.seed = tables, hashes, width, seed
        self.order = probe_order(hashes, probes)

    def _cells(self, rows: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng([self.seed, table, rows.shape[1]])
        lines = rng.normal(size=(rows.shape[1], self.hashes))
        at = (rows @ lines + rng.uniform(0, self.width, self.hashes)) / self.width
        return np.floor(at).astype(np.int64), at - np.floor(at)

    def buckets(self, vectors: list, probe: bool) -> list[list[str]]:
        """Keys of the buckets that each vector lies in or, for queries, probes."""
        keys: list[list[str]] = [[] for _ in vectors]
        sizes = np.array([len(v) for v in vectors])
        for size in np.unique(sizes):
            mine = np.flatnonzero(sizes == size)
            rows = np.array([vectors[i] for i in mine], dtype=float)
            rows /= np.abs(rows).max(axis=1, keepdims=True)
            rows /= np.linalg.norm(rows, axis=1, keepdims=True)
            for table in range(self.tables):
                cells, inside = self._cells(rows, table)
                for i, cell, part in zip(mine, cells, inside):
                    found = cell[None]
                    if probe:
                        ranked = np.argsort(np.concatenate([part, 1 - part]), kind="stable")
                        step = np.zeros((2 * self.hashes, self.hashes), dtype=np.int64)
                        step[np.arange(len(ranked)), ranked % self.hashes] = np.where(ranked < self.hashes, -1, 1)
                        found = cell + self.order @ step
                    head = f"{size}:{table}:"
                    keys[i].extend(head + ",".join(map(str, c)) for c in found.tolist())
        return keys


def _usable(vector: str) -> str:
    return (f"{vector} is not null and size({vector}) > 0 and exists({vector}, x -> x <> 0) and "
            f"forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors)
    # scale first, so that squares of very large or small components stay finite
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    return rows


def nearest_of(queries: pd.DataFrame, members: pd.DataFrame, count: int) -> pd.DataFrame:
    """The ``count`` nearest among ``members(v, ids)`` of each of the ``queries(vec_id, v)``.

    A few queries at a time are scored against all members, so memory is
    bounded by ``SCORES`` however many queries and members meet.
    """
    found = []
    if len(queries) and len(members):
        a, b = _unit(queries["v"]), _unit(members["v"])
        asked, ids = queries["vec_id"].tolist(), members["ids"].tolist()
        keep, step = min(count + 1, len(b)), max(1, SCORES // len(b))
        for start in range(0, len(a), step):
            score = a[start:start + step] @ b.T
            limit = np.partition(score, -keep, axis=1)[:, -keep]
            for query, row, least in zip(asked[start:start + step], score, limit):
                near = [(-row[j], i) for j in np.flatnonzero(row >= least) for i in ids[j] if i != query]
                found.extend((query, i, -s) for s, i in heapq.nsmallest(count, near))
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 5, tables: int = 2, hashes: int = 6,
            width: float = 2.5, probes: int = 100, seed: int = 7) -> DataFrame:
    """The ``count`` nearest vectors found for each query: ``query_id, rank, vec_id, score``.

    Both inputs hold ``(vec_id, embedding)``. ``score`` is the cosine in double
    precision; ties go to the smaller vec_id, and a query never finds its own
    id. Null or zero vectors, those with null or non-finite components, and
    null ids take no part; vectors of different lengths are not compared.
    Repeated rows count once. A query whose buckets hold fewer than ``count``
    vectors is compared with all, so it finds fewer only if there are no more.
    Fewer, wider cells or more ``probes`` raise
    recall and work: the defaults reach 0.9 on vectors without any clusters,
    where a query has to see most buckets, and clustered ones need far fewer.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    bound_arrow_batches(spark)
    hashing = Tables(tables, hashes, width, probes, seed)

    def keys(probe: bool):
        @F.pandas_udf("array<string>")
        def udf(rows: pd.Series) -> pd.Series:
            return pd.Series(hashing.buckets(list(rows), probe), dtype=object)
        return udf

    ready = lambda df: df.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where(
        f"vec_id is not null and {_usable('v')}")
    first = Window.partitionBy("v").orderBy("vec_id")
    distinct = (ready(vectors).withColumn("n", F.dense_rank().over(first)).where(F.col("n") <= count + 1)
                .groupBy("v").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")))
    asked = ready(queries).dropDuplicates(["vec_id"])

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return nearest_of(left, right, count)

    def best(members: DataFrame, probing: DataFrame, n_asked: int) -> DataFrame:
        """The nearest that queries ``(vec_id, v, bucket)`` find among the members ``(v, ids, bucket)`` of their buckets."""
        blocks = max(1, math.ceil(n_asked / SLICE))
        slices = members.groupBy("bucket").agg(F.ceil(F.count("*") / SLICE).cast("int").alias("slices")).checkpoint()
        spread = (members.join(slices, "bucket")
                  .withColumn("slice", F.pmod(F.xxhash64(F.col("ids")[0]), F.col("slices")))
                  .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
        probing = (probing.join(slices, "bucket")
                   .withColumn("slice", F.explode(F.expr("sequence(0L, slices - 1L)")))
                   .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")))
        place = ["bucket", "slice", "block"]
        pairs = (probing.select("vec_id", "v", *place).groupBy(*place)
                 .cogroup(spread.select("ids", "v", *place).groupBy(*place))
                 .applyInPandas(compare, "query_id long, vec_id long, score double"))
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
                .select("query_id", "rank", "vec_id", "score"))

    found = best(distinct.select("v", "ids", F.explode(keys(False)("v")).alias("bucket")).checkpoint(),
                 asked.select("vec_id", "v", F.explode(keys(True)("v")).alias("bucket")), asked.count()).checkpoint()
    # a query whose buckets hold too few is compared with every vector of its length
    enough = found.where(F.col("rank") == count).select(F.col("query_id").alias("vec_id"))
    short = asked.join(enough, "vec_id", "left_anti").withColumn("bucket", F.size("v")).checkpoint()
    if short.isEmpty():
        return found
    everything = distinct.select("v", "ids", F.size("v").alias("bucket")).join(short.select("bucket").distinct(), "bucket", "left_semi")
    whole = best(everything, short, short.count())
    return found.join(enough.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").unionByName(whole)
