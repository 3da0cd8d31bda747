"""The previous version of each version, without sending a whole entity to one task.

A plain ``lag`` over ``Window.partitionBy(entity)`` sorts every entity in a single
task. That is the cheapest way for nearly all entities, but a placeholder entity
holding a large share of a satellite would sort that share alone. So the rows are
first counted by the shuffle partition their entity falls into. Entities of crowded
partitions are sequenced by ranges instead, all others by the window.

By ranges, rows are first collapsed to their distinct (entity, start, load, end)
tuples with a count: copies of a tuple are adjacent in the order and each copy's
predecessor is its twin, so only the first copy needs the previous distinct tuple.
The tuples are range-partitioned over the whole order, which splits a hot entity
across partitions, and checkpointed so the sampled bounds stay fixed while they are
used twice. Within a partition the previous tuple comes from a window over
(partition, entity); for the first tuple of an entity in a partition it is the last
tuple of the preceding partitions, read from a table with one row per partition (a
proven size bound) broadcast back.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir

COPIES = "copies"
PREV_END = "prev_end"
CROWDED = 2  # times the average rows of a shuffle partition


def _key_partition(key: list[str], partitions: int) -> Column:
    """The shuffle partition that a row goes to when rows are placed by ``key``."""
    return F.pmod(F.hash(*(key or [F.lit(0)])), F.lit(partitions))


def crowded_partitions(df: DataFrame, key: list[str], partitions: int) -> list[int]:
    """Shuffle partitions that would get far more than their share of rows placed by ``key``.

    One pass over the key columns; a task sends on one count per partition.
    """
    sizes = df.groupBy(_key_partition(key, partitions).alias("_p")).count().collect()
    most = CROWDED * sum(n for _, n in sizes) / partitions
    return sorted(p for p, n in sizes if n > most)


def ranged_tuples(df: DataFrame, key: list[str], partitions: int | None = None) -> DataFrame:
    """Distinct ``key`` tuples with their ``copies``, range-partitioned over ``key`` in order.

    Each row carries ``_pid``, its partition; the frame is checkpointed, so the
    partition a tuple belongs to cannot change between the frame's uses.
    """
    spark = df.sparkSession
    shared_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    asc = [F.col(c).asc_nulls_first() for c in key]
    tuples = df.groupBy(*key).agg(F.count("*").alias(COPIES))
    return (tuples.repartitionByRange(parts, *asc)
                  .withColumn("_pid", F.spark_partition_id())
                  .checkpoint(eager=True))


def version_sequence(df: DataFrame, entity: Iterable[str], start: str, load: str | None,
                     end: str, partitions: int | None = None, split: bool = True) -> DataFrame:
    """Version tuples with ``copies`` (the rows each stands for) and ``prev_end``.

    ``prev_end`` is the end of the previous tuple of the same entity in the order start,
    load, end (ascending, NULLs first), NULL for an entity's first tuple. Equal rows come
    as one tuple with its copies where an entity is split over tasks, else one by one,
    each after its twin. NULL entity values form one entity. ``split=False`` uses one
    window per entity whatever its size: for tables known to be small, as it saves
    counting the rows.
    """
    entity = list(entity)
    order_cols = [start] + ([load] if load else []) + [end]
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    crowded = crowded_partitions(df, entity, parts) if split else []
    if not crowded:
        return _sequence_by_entity(df, entity, order_cols)
    in_crowd = _key_partition(entity, parts).isin(crowded)
    return _sequence_by_ranges(df.filter(in_crowd), entity, order_cols, parts).unionByName(
        _sequence_by_entity(df.filter(~in_crowd), entity, order_cols))


def _sequence_by_entity(df: DataFrame, entity: list[str], order_cols: list[str]) -> DataFrame:
    """``version_sequence`` row by row, with each entity sorted in one task."""
    per_entity = Window.partitionBy(*entity).orderBy(*[F.col(c).asc_nulls_first()
                                                       for c in order_cols])
    return df.select(*entity, *order_cols, F.lit(1).cast("bigint").alias(COPIES),
                     F.lag(order_cols[-1]).over(per_entity).alias(PREV_END))


def _sequence_by_ranges(df: DataFrame, entity: list[str], order_cols: list[str],
                        partitions: int) -> DataFrame:
    """``version_sequence`` with the versions of an entity spread over range partitions."""
    key, end = entity + order_cols, order_cols[-1]
    ranged = ranged_tuples(df, key, partitions)

    within = Window.partitionBy("_pid", *entity).orderBy(*[F.col(c).asc_nulls_first()
                                                           for c in order_cols])
    local = (ranged.withColumn("_lag", F.lag(end).over(within))
                   .withColumn("_first", F.row_number().over(within) == 1))

    # Last tuple of every range partition, then, per partition, that of the nearest
    # non-empty partition before it. Both tables have one row per partition.
    last = ranged.groupBy("_pid").agg(
        F.max_by(F.struct(*entity, F.col(end).alias("_end")), F.struct(*key)).alias("_last"))
    before = Window.orderBy("_pid")
    carry = last.select("_pid", F.lag("_last").over(before).alias("_carry"))

    joined = local.join(F.broadcast(carry), "_pid", "left")
    same_entity = F.lit(True)
    for c in entity:
        same_entity = same_entity & F.col(c).eqNullSafe(F.col("_carry")[c])
    from_carry = F.when(F.col("_carry").isNotNull() & same_entity, F.col("_carry")["_end"])
    prev = F.when(F.col("_first"), from_carry).otherwise(F.col("_lag"))
    return joined.select(*key, COPIES, prev.alias(PREV_END))


def weighted(flag_first, flag_copies) -> F.Column:
    """Rows a tuple contributes: its first copy by ``flag_first``, the other copies by
    ``flag_copies`` (their predecessor is an identical twin)."""
    first = F.when(F.coalesce(flag_first, F.lit(False)), 1).otherwise(0)
    rest = F.when(F.coalesce(flag_copies, F.lit(False)), F.col(COPIES) - 1).otherwise(0)
    return first + rest


def with_next(df: DataFrame, entity: Iterable[str], order: str, name: str,
              partitions: int | None = None) -> DataFrame:
    """``df`` with the entity's next value of ``order`` as column ``name``, NULL for its last row.

    Rows are unique in (entity, ``order``) and ``order`` is never NULL. They are range-partitioned
    like version tuples, so an entity of any size is spread over tasks; the last row of an entity in
    a partition takes the first value of the following one.
    """
    spark, entity = df.sparkSession, list(entity)
    shared_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, *[F.col(c).asc_nulls_first() for c in [*entity, order]])
                .withColumn("_pid", F.spark_partition_id())
                .checkpoint(eager=True))
    within = Window.partitionBy("_pid", *entity).orderBy(order)
    # One row per range partition.
    first = ranged.groupBy("_pid").agg(F.min(F.struct(*entity, order)).alias("_first"))
    carry = first.select("_pid", F.lead("_first").over(Window.orderBy("_pid")).alias("_carry"))
    same_entity = F.col("_carry").isNotNull()
    for c in entity:
        same_entity = same_entity & F.col(c).eqNullSafe(F.col("_carry")[c])
    following = F.coalesce("_lead", F.when(same_entity, F.col("_carry")[order]))
    return (ranged.withColumn("_lead", F.lead(order).over(within))
                  .join(F.broadcast(carry), "_pid", "left")
                  .select(*df.columns, following.alias(name)))
