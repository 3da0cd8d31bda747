"""Row positions of a sorted result, computed without a global sort into one task.

``value_runs`` collapses a frame to its distinct rows with their counts; after a
total sort the copies of a value are contiguous, so each value occupies a run of
positions ``[first_pos, last_pos]``. Runs come from prefix sums: the distinct
values are range-partitioned (balanced, since a value occurs once however often
its row repeats), checkpointed so the sampled range bounds cannot change between
uses, summed within each partition, and offset by the totals of the partitions
before it: a table with one row per partition, broadcast back. Where no value is
frequent enough to crowd a task, rows are range-partitioned first and counted in
place, which saves a shuffle.

``positional_differences`` compares two sorted results position by position: a
source row at position p differs unless the target row at p is the same value,
which happens exactly where the value's source run overlaps its target run. Both
results are counted and numbered together, so each distinct value has its two runs
in one row, and only differing positions are ever materialised, in bounded chunks
spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir
from .sequence import crowded_partitions

FIRST, LAST, COUNT = "first_pos", "last_pos", "run_n"
CHUNK = 1 << 20  # positions materialised per task step for one run


def value_runs(df: DataFrame, cols: Iterable[str], partitions: int | None = None,
               group: Iterable[str] = (), counts: dict[str, Column] | None = None,
               even: bool = False) -> DataFrame:
    """Distinct rows over ``cols`` with their run of 1-based positions in ascending order.

    The order is by ``cols`` in turn, ascending with NULLs first; strings compare by
    code point. With ``group``, positions restart at 1 for each group value, so
    several sorted results are numbered in one pass.

    ``counts`` numbers several results side by side: it maps a prefix to the aggregate
    that counts a value's rows in one result. Each value then has a run per prefix,
    with its last position before its first where that result does not hold the value.

    ``even`` tells that no value has many times the rows of an average partition, so that
    copies need not be collapsed before rows are range-partitioned. It is not for
    floating-point columns, where equal zeros can differ in sign.
    """
    cols, group = list(cols), list(group)
    counts = counts or {"": F.count("*")}
    spark = df.sparkSession
    shared_dir(spark)  # checkpoints need the shared folder
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_first() for c in cols]

    def by_range(rows: DataFrame) -> DataFrame:
        return rows.repartitionByRange(parts, *[F.col(g).asc_nulls_first() for g in group],
                                       *order).withColumn("_pid", F.spark_partition_id())

    if even:
        # Equal rows share a range partition, so they are counted where they are. The window
        # takes one sort, a group there would hold two hash tables at once.
        equal = Window.partitionBy("_pid", *group, *cols).orderBy("_pid")
        whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ranged = (by_range(df)
                  .select("_pid", *group, *cols, F.row_number().over(equal).alias("_copy"),
                          *[n.over(whole).alias(p + COUNT) for p, n in counts.items()])
                  .filter(F.col("_copy") == 1).drop("_copy"))
    else:
        ranged = by_range(df.groupBy(*group, *cols).agg(*[n.alias(p + COUNT)
                                                          for p, n in counts.items()]))
    ranged = ranged.checkpoint(eager=True)
    running = Window.partitionBy("_pid", *group).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[F.sum(p + COUNT).over(running).alias(f"{p}_cum") for p in counts])
    # One row per range partition and group: windows over it are tiny.
    totals = ranged.groupBy("_pid", *group).agg(*[F.sum(p + COUNT).alias(f"{p}_tot")
                                                  for p in counts])
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *group, *[
        F.coalesce(F.sum(f"{p}_tot").over(before), F.lit(0)).alias(f"{p}_off") for p in counts])
    runs = local.join(F.broadcast(offsets), ["_pid", *group])
    positions = []
    for p in counts:
        last = F.col(f"{p}_off") + F.col(f"{p}_cum")
        positions += [F.col(p + COUNT), (last - F.col(p + COUNT) + 1).cast("bigint").alias(p + FIRST),
                      last.cast("bigint").alias(p + LAST)]
    return runs.select(*group, *cols, *positions)


def expand_positions(intervals: DataFrame, lo: str, hi: str, name: str,
                     chunk: int = CHUNK, even: bool = False) -> DataFrame:
    """One row per position of each ``[lo, hi]`` interval, long intervals split into chunks.

    Chunks are spread over the cluster, unless ``even`` tells that each partition has its
    share of positions already.
    """
    chunked = (intervals.withColumn("_c", F.explode(F.sequence(F.col(lo), F.col(hi),
                                                               F.lit(chunk).cast("bigint"))))
                        .withColumn("_c_end", F.least(F.col("_c") + chunk - 1, F.col(hi))))
    spread = chunked if even else chunked.repartition("_c")
    return (spread.withColumn(name, F.explode(F.sequence(F.col("_c"), F.col("_c_end"))))
                  .drop("_c", "_c_end", lo, hi))


def positional_differences(stacked: DataFrame, side: str, cols: Iterable[str]) -> DataFrame:
    """Source positions whose row differs from the target row at the same position.

    ``stacked`` holds both results, told apart by ``side`` (0 source, 1 target); each
    is sorted by ``cols`` and numbered in one pass. Positions past the end of the
    target count as differing, target rows past the end of the source do not.
    Output: ``row_position`` and the source row.
    """
    cols = list(cols)
    parts = int(stacked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    floating = any(t in kind for _, kind in stacked.select(*cols).dtypes for t in ("float", "double"))
    even = not floating and not crowded_partitions(stacked, cols, parts)
    runs = value_runs(stacked, cols, parts, even=even,
                      counts={"_source_": F.count_if(F.col(side) == 0),
                              "_target_": F.count_if(F.col(side) == 1)})
    first, last = F.col("_source_" + FIRST), F.col("_source_" + LAST)
    lo = F.greatest(first, F.col("_target_" + FIRST))
    hi = F.least(last, F.col("_target_" + LAST))
    pieces = F.when(lo <= hi, F.array(
        F.struct(first.alias("a"), (lo - 1).alias("b")),
        F.struct((hi + 1).alias("a"), last.alias("b")))).otherwise(
        F.array(F.struct(first.alias("a"), last.alias("b"))))
    intervals = (runs.select(*cols, F.explode(pieces).alias("_iv"))
                     .select(*cols, F.col("_iv.a").alias("_a"), F.col("_iv.b").alias("_b"))
                     .filter(F.col("_a") <= F.col("_b")))
    return expand_positions(intervals, "_a", "_b", "row_position", even=even).select(
        "row_position", *cols)
