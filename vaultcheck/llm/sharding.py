"""Stable assignment of documents to shards by a permutation-filled lookup table.

Every shard has its own preference order over the slots of a table of prime size. Shards take
turns, each claiming the first slot on its list that is still free, until the table is full.
Shards end up with equal shares of the slots (one slot more or less), and when a shard joins
or leaves, only about its own share of the documents moves. A document's shard is the owner
of the slot its key hashes to, one lookup in a table whose size never depends on the data.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The owner of each slot, as an index into ``shards``.

    A shard's preference order starts at an offset and advances by a stride, both taken from
    its name. The size must be prime, so that every stride reaches every slot.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("name at least one shard, and none twice")
    if not _is_prime(size) or size < len(shards):
        raise ValueError("the table size must be a prime not below the number of shards")
    at, stride = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        at.append(int.from_bytes(digest[:8]) % size)
        stride.append(int.from_bytes(digest[8:16]) % (size - 1) + 1)
    owner = [-1] * size
    for turn in range(size):
        shard = turn % len(shards)
        while owner[at[shard]] >= 0:
            at[shard] = (at[shard] + stride[shard]) % size
        owner[at[shard]] = shard
    return owner


def slot_of(*keys: str | Column, size: int = TABLE_SIZE) -> Column:
    """The slot a row's key falls on; rows with equal keys, NULLs included, share one."""
    return F.pmod(F.xxhash64(*keys), F.lit(size)).cast("int")


def assign_shards(rows: DataFrame, keys: list[str], shards: list[str], size: int = TABLE_SIZE,
                  shard_column: str = "shard") -> DataFrame:
    """The rows with the name of their shard as ``shard_column``, which must be a new name.

    The table, one row for each of the ``size`` slots, is broadcast. Rows are not moved.
    """
    if shard_column in rows.columns:
        raise ValueError(f"the rows already have a column {shard_column}")
    slot = "_slot"
    while slot in (*rows.columns, shard_column):
        slot += "_"
    owners = ",".join(map(str, lookup_table(shards, size)))
    names = F.array(*map(F.lit, shards))
    table = (rows.sparkSession.range(1)
             .select(F.posexplode(F.split(F.lit(owners), ",")).alias(slot, "owner"))
             .select(slot, names[F.col("owner").cast("int")].alias(shard_column)))
    placed = rows.withColumn(slot, slot_of(*keys, size=size))
    return placed.join(F.broadcast(table), slot).drop(slot)
