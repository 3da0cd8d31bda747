"""Unmatched rows of two results paired one to one, to name what changed in them.

Rows may form a pair if they agree in enough identifying columns. They are paired within groups that share
such columns, the most similar first. Copies of a row are one row with a number, and a group that is too
large for one task is dealt to several, again and again until one of its sides is used up.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir

GROUP_ROWS = 50_000


def _pair_group(rows: pd.DataFrame, columns: list[str], key: tuple[str, ...]) -> pd.DataFrame:
    """Pair the rows of one group, those with the most equal columns first; ``n`` is how often a pair occurs."""
    plain = rows[columns].astype(object)
    values = list(plain.where(plain.notna(), None).itertuples(index=False, name=None))
    left = dict(enumerate(rows["n"].tolist()))
    source, target = ([i for i, is_source in enumerate(rows["is_source"]) if is_source == side] for side in (True, False))
    others = [i for i, c in enumerate(columns) if c not in key]
    found = []
    for size in range(len(others), -1, -1):
        for equal in combinations(others, size):
            if not source or not target:
                break
            waiting: dict[tuple, list[int]] = {}
            for i in target:
                waiting.setdefault(tuple(values[i][c] for c in equal), []).append(i)
            for i in source:
                partners = waiting.get(tuple(values[i][c] for c in equal), [])
                while partners and left[i]:
                    n = min(left[i], left[partners[-1]])
                    found.append((*values[i], *values[partners[-1]], n))
                    left[i] -= n
                    left[partners[-1]] -= n
                    if not left[partners[-1]]:
                        partners.pop()
            source, target = [i for i in source if left[i]], [i for i in target if left[i]]
    return pd.DataFrame(found, columns=[f"{side}{i}" for side in "st" for i in range(len(columns))] + ["n"])


def pair_rows(leftovers: DataFrame, columns: list[str], identity: list[str], least: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Pairs of source and target rows that agree in at least ``least`` of the ``identity`` columns, NULLs not counting.

    ``leftovers`` has the distinct rows over ``columns`` of either side, ``is_source`` and their number ``n``; no row is on
    both sides. Returns ``source_row``, ``target_row`` and ``changed_columns`` (ascending), one row per pair. No row is in two
    pairs, and of two rows that may form a pair, at least one is paired. The number of equal columns is close to the best
    possible where identities tell persons apart, and at least half of it if all rows look alike.
    """
    shared_dir(leftovers.sparkSession)
    types = {f.name: f.dataType.simpleString() for f in leftovers.schema.fields}
    schema = ", ".join([f"{side}{i} {types[c]}" for side in "st" for i, c in enumerate(columns)] + ["n long"])
    side = lambda name: F.struct(*[F.col(f"{name}{i}").alias(c) for i, c in enumerate(columns)])
    rest = leftovers.select(*columns, "is_source", F.col("n").cast("long").alias("n")).checkpoint()
    pairs, step = [], 0
    for key in (key for size in range(len(identity), least - 1, -1) for key in combinations(identity, size)):
        while True:
            step += 1
            groups = rest.dropna(subset=list(key)).groupBy(*key).agg(
                F.count_if("is_source").alias("_s"), F.count_if(~F.col("is_source")).alias("_t"),
                F.ceil(F.count("*") / group_rows).alias("_parts")).where("_s > 0 and _t > 0").drop("_s", "_t").checkpoint()
            most = groups.agg(F.max("_parts")).first()[0]
            if most is None:
                break
            dealt = rest.join(groups, list(key)).withColumn("_part", F.pmod(F.xxhash64(*columns, F.lit(step)), "_parts"))
            found = dealt.groupBy(*key, "_part").applyInPandas(
                lambda _, rows: _pair_group(rows, columns, key), schema).checkpoint()
            pairs.append(found)
            used = [found.select(side(name).alias("r"), F.lit(name == "s").alias("is_source"), (-F.col("n")).alias("n")) for name in "st"]
            rest = rest.union(used[0].union(used[1]).select("r.*", "is_source", "n").select(*rest.columns)).groupBy(
                *columns, "is_source").agg(F.sum("n").alias("n")).where("n > 0").checkpoint()
            if most == 1:
                break
    if not pairs:
        pairs = [leftovers.sparkSession.createDataFrame([], schema)]
    changed = F.array_compact(F.array(*[F.when(~F.col(f"s{i}").eqNullSafe(F.col(f"t{i}")), F.lit(c))
                                        for i, c in sorted(enumerate(columns), key=lambda x: x[1])]))
    return reduce(DataFrame.union, pairs).withColumn("_copy", F.explode(F.sequence(F.lit(1), "n"))).select(
        side("s").alias("source_row"), side("t").alias("target_row"), changed.alias("changed_columns"))
