"""Exact search for the largest inner products between query vectors and all vectors.

Vectors are cut into blocks by descending length. Each task holds one block and lets the queries
stream past it, so its memory does not depend on the number of queries. Within a block, vectors are
tried in order of length after a rotation onto the block's singular directions: the first few
coordinates hold most of the product, and the rest is at most the product of the two remaining
lengths (Cauchy-Schwarz). Only pairs that may still reach a query's best scores are multiplied out,
in whole numbers.

A query's first threshold comes from the block of the longest vectors, which every task gets; it
also tells which later blocks are too short to matter, so the query is never sent there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir

BLOCK = 8_192
STEP = 1_024
PAIRS = 1 << 17
LOWEST = np.iinfo(np.int64).min
ROUNDING = 1e-9


class SortedBlock:
    """Whole-number vectors of one size, longest first, with their rotated coordinates."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        lengths = np.linalg.norm(vectors.astype(np.float64), axis=1)
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.vectors, self.lengths = ids[order], vectors[order], lengths[order]
        points = self.vectors.astype(np.float64)
        # Eigenvectors of the Gram matrix are the singular directions, the weightiest last.
        self.rotation = np.linalg.eigh(points.T @ points)[1][:, ::-1]
        self.points = points @ self.rotation
        size = vectors.shape[1]
        self.stops = sorted({max(1, size // 4), max(1, size // 2)})
        self.rests = [np.linalg.norm(self.points[:, stop:], axis=1) for stop in self.stops]

    def best(self, own: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> pd.DataFrame:
        """The ``k`` largest products of each query that reach ``least``, as (query, id, score).

        ``own`` holds the ids that the queries themselves have; they are left out.
        """
        least = least.copy()
        points = queries.astype(np.float64)
        lengths = np.linalg.norm(points, axis=1)
        points = points @ self.rotation
        rests = [np.linalg.norm(points[:, stop:], axis=1) for stop in self.stops]
        found = pd.DataFrame({"query": np.zeros(0, np.int64), "id": np.zeros(0, np.int64), "score": np.zeros(0, np.int64)})
        for start in range(0, len(self.ids), STEP):
            part = slice(start, start + STEP)
            slack = ROUNDING * lengths * self.lengths[start]
            open_ = np.flatnonzero(lengths * self.lengths[start] + slack >= least)
            if not len(open_):
                break
            partial, begin = 0.0, 0
            floor = (least[open_] - slack[open_])[:, None]
            for stop, mine, theirs in zip(self.stops, rests, self.rests):
                partial = partial + points[open_, begin:stop] @ self.points[part, begin:stop].T
                begin = stop
                possible = partial + np.outer(mine[open_], theirs[part]) >= floor
                if not possible.any():
                    break
            rows, columns = np.nonzero(possible)
            rows, columns = open_[rows], columns + start
            other = own[rows] != self.ids[columns]
            rows, columns = rows[other], columns[other]
            scores = np.concatenate([np.zeros(0, np.int64)] + [
                np.einsum("ij,ij->i", queries[rows[i:i + PAIRS]], self.vectors[columns[i:i + PAIRS]])
                for i in range(0, len(rows), PAIRS)])
            good = scores >= least[rows]
            more = pd.DataFrame({"query": rows[good], "id": self.ids[columns[good]], "score": scores[good]})
            if len(more):
                found = pd.concat([found, more]).sort_values(["query", "score", "id"], ascending=[True, False, True])
                place = found.groupby("query").cumcount()
                found = found[place < k]
                last = found[place[place < k] == k - 1]
                least[last["query"]] = np.maximum(least[last["query"]], last["score"])
        return found


def _blocks(part: pd.DataFrame) -> dict[int, SortedBlock]:
    """Blocks by vector size."""
    return {size: SortedBlock(rows["id"].to_numpy(np.int64), np.stack(rows["v"]).astype(np.int64))
            for size, rows in part.groupby(part["v"].str.len())}


def _search(blocks: dict[int, SortedBlock], queries: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    """Best products of the queries within the blocks, with the queries' own columns."""
    for size, rows in queries.groupby(queries["v"].str.len()):
        if size in blocks:
            own = rows["id"].to_numpy(np.int64)
            found = blocks[size].best(own, np.stack(rows["v"]).astype(np.int64), rows["least"].to_numpy(np.int64), k)
            place = found["query"].to_numpy()
            yield pd.DataFrame({"number": rows["number"].to_numpy()[place], "query_id": own[place],
                                "vec_id": found["id"].to_numpy(), "score": found["score"].to_numpy()})


def whole_vectors(vectors: DataFrame, scale: int, vec_id: str, vector: str) -> DataFrame:
    """``(id, v)`` with components ``floor(scale * x)``; rows without id or with unusable vectors are left out."""
    value = F.col(vector).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vec_id).isNotNull() & finite & (F.size(vector) > 0)).select(
        F.col(vec_id).cast("long").alias("id"), F.transform(value, lambda x: F.floor(scale * x)).alias("v"))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024,
                 vec_id: str = "vec_id", vector: str = "embedding", block: int = BLOCK) -> DataFrame:
    """For each row of ``queries``, the ``k`` rows of ``vectors`` with the largest inner product.

    Components count as ``floor(scale * x)``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; of equal scores the smaller id comes first, and a query with fewer than ``k``
    partners lists them all. Both tables have the columns ``vec_id`` and ``vector``; further columns are
    ignored. Rows of ``vectors`` with the query's id are the query itself and left out; rows that repeat
    both id and vector count once there, while each row of ``queries`` gets its own list. Vectors that are
    NULL or empty or hold NULL, NaN or infinite components take no part, nor do rows without an id;
    vectors of different sizes are never compared. Scores are exact up to the range of a long. A task holds
    about ``block`` vectors.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    # Of equal vectors only the smallest ids can be listed: k, and one more for the query itself.
    same = Window.partitionBy("v").orderBy("id")
    candidates = (whole_vectors(vectors, scale, vec_id, vector).withColumn("place", F.dense_rank().over(same))
                  .where(F.col("place") <= k + 1).drop("place").dropDuplicates(["v", "id"]))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    count = max(1, -(-vectors.count() // block))
    stored = (candidates.withColumn("length", length).repartitionByRange(count, F.desc("length"), "id")
              .withColumn("block", F.spark_partition_id()).checkpoint())

    # One number for each block, in descending order of length.
    longest = stored.groupBy("block").agg(F.max("length").alias("length")).orderBy("block").toPandas()
    first = stored.where(F.col("block") == int(longest["block"].min() if len(longest) else 0)).select("id", "v").toPandas()
    shipped = spark.sparkContext.broadcast((_blocks(first) if len(first) else {}, longest))

    def with_threshold(batches):
        seeds, lengths = shipped.value
        for batch in batches:
            batch["least"] = LOWEST
            best = pd.concat([pd.DataFrame({"number": [], "score": []}), *_search(seeds, batch, k)])
            kth = best.groupby("number")["score"].agg(["min", "size"])
            kth = kth[kth["size"] == k]["min"]
            batch["least"] = batch["number"].map(kth).fillna(LOWEST).astype(np.int64)
            own = np.array([np.linalg.norm(np.asarray(v, np.float64)) for v in batch["v"]])
            reach = own[:, None] * lengths["length"].to_numpy() * (1 + ROUNDING) >= batch["least"].to_numpy()[:, None]
            batch["blocks"] = [lengths["block"].to_numpy()[row].tolist() for row in reach]
            yield batch

    asked = whole_vectors(queries, scale, vec_id, vector).withColumn("number", F.monotonically_increasing_id())
    asked = asked.mapInPandas(with_threshold, "id long, v array<long>, number long, least long, blocks array<int>").checkpoint()
    both = stored.select("block", F.lit(None).cast("long").alias("number"), "id", "v", F.lit(0).cast("long").alias("least")).union(
        asked.select(F.explode("blocks").alias("block"), "number", "id", "v", "least"))

    def compared(batches):
        """Rows come block by block, vectors before queries."""
        at, held, blocks = None, [], {}
        for batch in batches:
            for place, rows in batch.groupby("block"):
                if place != at:
                    at, held, blocks = place, [], None
                new = rows["number"].isna()
                if new.any():
                    held.append(rows.loc[new, ["id", "v"]])
                if not new.all():
                    if blocks is None:
                        blocks = _blocks(pd.concat(held))
                        held = []
                    yield from _search(blocks, rows[~new], k)

    found = both.repartition(count, "block").sortWithinPartitions("block", F.col("number").isNotNull()).mapInPandas(
        compared, "number long, query_id long, vec_id long, score long")
    order = Window.partitionBy("number").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
