"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the space again and again by a random direction, at a place taken from a bounded
sample of vectors, until leaves are small whatever the table's size. Vectors near a split go to both
sides, so close pairs seldom part, and many trees find the rest. Vectors that meet in a leaf are compared exactly. Every pair is counted in
the first leaf it shares only, which a task can tell from the leaves that come with each vector;
so no table of pairs is built and nothing needs to be removed later. Equal vectors are one
row from the start.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir
from .components import connected_components

TREES = 6
SAMPLE = 20_000
# Leaves are split until they should hold this many vectors of the whole table.
LEAF_VECTORS = 400
# The fewest sampled vectors that can tell where to split. Leaves that are still too large then are
# split further by directions through the centre of these.
FEWEST = 16
# Vectors this close to a split, as a share of the farthest that linked vectors can lie apart
# along any direction, go to both sides.
SPILL = 0.06
BLOCK = 2_000


class Leaf(NamedTuple):
    """An end of a sampled tree; vectors that reach it are split ``levels`` more times around ``centre``."""

    number: int
    centre: np.ndarray
    levels: int


class Forest(NamedTuple):
    trees: list
    margin: float
    directions: np.ndarray  # of the splits below the leaves


def _directions(n: int, size: int, rng: np.random.Generator) -> np.ndarray:
    out = rng.standard_normal((n, size))
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _split(points: np.ndarray, margin: float, share: float, rng: np.random.Generator, leaves: list) -> tuple | Leaf:
    """A tree of (direction, threshold, left, right) over sampled points, with leaves at its ends."""
    levels = max(0, int(np.ceil(np.log2(max(len(points), 1) / share / LEAF_VECTORS))))
    if levels and len(points) > FEWEST:
        # Of a few random directions, that with the fewest vectors near the split.
        tried = _directions(4, points.shape[1], rng)
        along = points @ tried.T
        thresholds = np.median(along, axis=0)
        best = int((np.abs(along - thresholds) <= margin).sum(axis=0).argmin())
        along, threshold = along[:, best], float(thresholds[best])
        left, right = along <= threshold + margin, along > threshold - margin
        if max(left.sum(), right.sum()) < 0.9 * len(points):
            return (tried[best], threshold, _split(points[left], margin, share, rng, leaves),
                    _split(points[right], margin, share, rng, leaves))
        levels = 0  # These vectors are too close to each other to be parted.
    leaves.append(Leaf(len(leaves), points.mean(axis=0), levels))
    return leaves[-1]


def grow_forest(sample: np.ndarray, least: float, share: float = 1.0, trees: int = TREES, seed: int = 7) -> Forest:
    """Trees for pairs of cosine ``least`` or more, over unit vectors that are this ``share`` of all."""
    rng, leaves = np.random.default_rng(seed), []
    margin = SPILL * float(np.sqrt(2 - 2 * least))
    grown = [_split(sample, margin, share, rng, leaves) for _ in range(trees)]
    return Forest(grown, margin, _directions(max(leaf.levels for leaf in leaves), sample.shape[1], rng))


def leaves_of(points: np.ndarray, forest: Forest) -> list[list[int]]:
    """For each vector, the ascending numbers of all leaves it reaches."""
    out: list[list[int]] = [[] for _ in points]
    margin = forest.margin

    def descend(node: tuple | Leaf, rows: np.ndarray) -> None:
        if not len(rows):
            return
        if isinstance(node, Leaf):
            codes = np.full(len(rows), node.number, np.int64)
            for direction in forest.directions[:node.levels]:
                along = (points[rows] - node.centre) @ direction
                left, right = along <= margin, along > -margin
                rows = np.concatenate([rows[left], rows[right]])
                codes = np.concatenate([codes[left] * 2, codes[right] * 2 + 1])
            # Leaves of different depth keep apart by the length of their codes.
            for row, code in zip(rows.tolist(), (codes * 64 + node.levels).tolist()):
                out[row].append(code)
            return
        direction, threshold, left, right = node
        along = points[rows] @ direction
        descend(left, rows[along <= threshold + margin])
        descend(right, rows[along > threshold - margin])

    for tree in forest.trees:
        descend(tree, np.arange(len(points)))
    return [sorted(x) for x in out]


def _unit(vectors: pd.Series) -> np.ndarray:
    points = np.stack([np.asarray(v, np.float64) for v in vectors])
    # Scaled first, so that squares of very large or small components stay finite.
    points /= np.abs(points).max(axis=1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def near_vectors(vectors: DataFrame, least: float = 0.95, vec_id: str = "vec_id", vector: str = "embedding",
                 trees: int = TREES, sample: int = SAMPLE) -> DataFrame:
    """Each vector's links to vectors of cosine ``least`` or more, and its group.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id reachable, itself included) and ``kept`` (whether the row
    has that id). Vectors that are NULL, empty or zero or hold NULL, NaN or infinite components
    are linked to nothing, as are vectors of different lengths. Rows that repeat an id are one
    node of the graph, and each row counts as a link of the others.

    The trees are fitted on at most ``sample`` vectors; all vectors are indexed and compared.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    value = F.col(vector).cast("array<double>")
    usable = F.coalesce(F.forall(value, finite) & F.exists(value, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.when(usable, value).alias("v"))
    distinct = rows.where("v is not null and vec_id is not null").groupBy("v").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint()

    # The smallest hashes lie below this bound, so that tasks do not hand over ``sample`` vectors each.
    total = max(distinct.count(), 1)
    share = min(1.0, (sample + 8 * sample**0.5) / total)
    place = F.xxhash64("id")
    picked = distinct.where(place <= F.lit(int(-(2**63) + share * (2**64 - 2**12)))).orderBy(place).limit(sample).select(
        "v", F.size("v").alias("size")).toPandas()
    forests = {size: grow_forest(_unit(part["v"]), least, len(picked) / total, trees) for size, part in picked.groupby("size")}
    shipped = spark.sparkContext.broadcast(forests)

    def routed(batches):
        for batch in batches:
            for size, part in batch.groupby(batch["v"].str.len()):
                # A length that the sample lacks is compared in one leaf, which is cut into blocks.
                forest = shipped.value.get(size)
                part = part.assign(size=size, leaves=leaves_of(_unit(part["v"]), forest) if forest else [[0]] * len(part))
                yield part[["id", "copies", "v", "size", "leaves"]]

    leaf_rows = distinct.mapInPandas(
        routed, "id long, copies long, v array<double>, size int, leaves array<long>").withColumn("leaf", F.explode("leaves"))
    blocks = leaf_rows.groupBy("size", "leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    leaf_rows = leaf_rows.join(blocks, ["size", "leaf"]).withColumn("own", own).withColumn(
        "other", F.explode(F.expr("sequence(0, blocks - 1)"))).withColumn(
        "p", F.least("own", "other")).withColumn("q", F.greatest("own", "other"))

    def compared(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        _, leaf, p, q = key
        points, copies = _unit(part["v"]), part["copies"].to_numpy(np.float64)
        linked = points @ points.T >= least
        np.fill_diagonal(linked, False)
        if p != q:
            own = part["own"].to_numpy()
            linked &= own[:, None] != own
        earlier = [[x for x in leaves if x < leaf] for leaves in part["leaves"]]
        columns = {x: i for i, x in enumerate(sorted({x for leaves in earlier for x in leaves}))}
        there = np.zeros((len(part), len(columns)), np.float32)
        for row, leaves in enumerate(earlier):
            there[row, [columns[x] for x in leaves]] = 1
        first = linked & (there @ there.T == 0)
        ids = part["id"].to_numpy()
        nearest = np.where(linked.any(axis=1), np.where(linked, ids, np.iinfo(np.int64).max).min(axis=1), ids)
        # The smallest id that each vector reaches within this leaf.
        reach = np.minimum(ids, nearest)
        while True:
            further = np.minimum(reach, np.where(linked, reach, np.iinfo(np.int64).max).min(axis=1))
            if (further == reach).all():
                break
            reach = further
        out = pd.DataFrame({"id": ids, "links": (first @ copies).astype(np.int64), "reach": reach})
        return out[(out["links"] > 0) | (out["reach"] != out["id"])]

    found = leaf_rows.groupBy("size", "leaf", "p", "q").applyInPandas(compared, "id long, links long, reach long").checkpoint()
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("reach").alias("b"))).distinct()
    by_vector = distinct.join(links, "id", "left").join(groups, "id", "left").select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "vec_id")
    return rows.join(by_vector, "v", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"))
