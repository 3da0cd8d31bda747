"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links``, whose columns are ``a`` and ``b``.

    A component is named by its smallest id. Each step points the neighbours of every id to the
    smallest of them, first the larger ones, then the others, until no link changes; the number
    of steps grows with the logarithm of the longest path. Each step is written to the shared
    checkpoint folder, so a lost executor costs that step at most. Links with NULL are left out.
    """
    shared_dir(links.sparkSession)
    links = links.where("a is not null and b is not null and a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    state = None
    while True:
        # Larger neighbours of u go to the smallest id that u knows, itself included.
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        pointed = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        # Smaller neighbours of u, and u itself, go to the smallest of them.
        pointed = pointed.where("u <> v").distinct()
        least = pointed.groupBy("u").agg(F.min("v").alias("m"))
        links = (pointed.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", F.col("m").alias("v")))
                 .where("u <> v").distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    members = links.select(F.col("u").alias("id"), F.col("v").alias("component"))
    roots = links.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return members.union(roots)
