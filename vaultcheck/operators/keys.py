"""Key discovery: the shortest sets of columns that tell all different rows of a table apart.

A set of columns can only be a key if it has as many distinct values as the table has distinct rows.
Sketches of those numbers rule out nearly every set, many in one scan; what remains is grouped and
confirmed exactly.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import comparable

# A sketch with 2^12 slots is off by 1.3 %, so a key never falls short of this share by chance.
SKETCH_BITS = 12
SHARE = 0.9
SKETCHES_PER_SCAN = 200
CONFIRMED_AT_ONCE = 8

ColumnSet = tuple[str, ...]


def _fingerprint(columns: ColumnSet) -> Column:
    """A 64-bit hash in which NULL differs from being left out."""
    return F.xxhash64(*[x for c in columns for x in (F.col(c), F.col(c).isNull())])


def _estimates(rows: DataFrame, sets: list[ColumnSet]) -> dict[ColumnSet, float]:
    """About how many distinct values each set of columns has."""
    out = {}
    for start in range(0, len(sets), SKETCHES_PER_SCAN):
        part = sets[start:start + SKETCHES_PER_SCAN]
        found = rows.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(_fingerprint(s), F.lit(SKETCH_BITS))).alias(f"n{i}")
                           for i, s in enumerate(part)]).first()
        out |= {s: float(found[i]) for i, s in enumerate(part)}
    return out


def _confirmed(rows: DataFrame, sets: list[ColumnSet], everything: ColumnSet) -> dict[ColumnSet, int]:
    """The sets that are keys, with the number of distinct rows.

    Each set's values are grouped; two different rows in one group have different fingerprints.
    """
    whole = F.struct(_fingerprint(everything), _fingerprint(everything[::-1]))
    keys = {}
    for start in range(0, len(sets), CONFIRMED_AT_ONCE):
        part = sets[start:start + CONFIRMED_AT_ONCE]
        counted = [rows.select(*s, whole.alias("whole")).groupBy(*s).agg(F.min("whole").alias("a"), F.max("whole").alias("b")).agg(
            F.lit(i).alias("set"), F.count("*").alias("groups"), F.count_if(F.col("a") != F.col("b")).alias("shared"))
            for i, s in enumerate(part)]
        keys |= {part[r["set"]]: r["groups"] for r in reduce(DataFrame.union, counted).collect() if r["shared"] == 0}
    return keys


def shortest_keys(table: DataFrame) -> tuple[list[list[str]], int]:
    """All keys of the fewest columns that any key of ``table`` has, and how many rows repeat another one.

    Rows that repeat as a whole count as one. NULL equals NULL, strings compare exactly. Names within a
    key and the keys themselves ascend. A table without rows has no key.
    """
    names = table.columns
    rows = comparable(table.toDF(*[f"c{i}" for i in range(len(names))]))
    columns = tuple(rows.columns)
    total = table.count()
    if total == 0:
        return [], 0
    single = [(c,) for c in columns]
    # At most how many distinct values a set has: as estimated, or as its parts allow.
    most = _estimates(rows, list(dict.fromkeys([*single, columns])))
    needed = SHARE * most[columns]
    for size in range(1, len(columns) + 1):
        sets = list(combinations(columns, size))
        if size > 1:
            for s in sets:
                bound = min(most[s[:i] + s[i + 1:]] * most[(c,)] for i, c in enumerate(s))
                most[s] = min(bound, most.get(s, math.inf))
            most |= _estimates(rows, [s for s in sets if most[s] >= needed])
        keys = _confirmed(rows, [s for s in sets if most[s] >= needed], columns)
        if keys:
            found = sorted(sorted(names[int(c[1:])] for c in key) for key in keys)
            return found, total - next(iter(keys.values()))
    raise AssertionError("all columns together are a key")
