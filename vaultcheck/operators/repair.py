"""Rebuild the version history of a satellite whose loads left repeats, overlaps and gaps."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import ntz
from .sequence import with_next


def repair_history(df: DataFrame, entity: Iterable[str], as_of: dt.datetime,
                   start: str = "effective_start_dt", end: str = "effective_end_dt",
                   load: str = "load_dt", row_hash: str = "hash_id") -> DataFrame:
    """The satellite with one version per entity and start, each closed where the next begins.

    Of versions with the same start the one loaded last stays; equal load times are decided
    by row hash, end and then the other columns, NULL lowest. An entity's last version keeps its end
    if that lies after its start and not after ``as_of``; otherwise it is open. Versions
    without a start can't be placed and are left out (see ``unplaced``). All columns are kept,
    and repairing the result again changes nothing.
    """
    entity = list(entity)
    first = [load, row_hash, end]
    rest = [c for c in df.columns if c not in (*entity, start, *first)]
    versions = df.where(F.col(start).isNotNull()).groupBy(*entity, start).agg(
        F.max(F.struct(*first, *rest)).alias("_version")).select(*entity, start, "_version.*")
    own = F.when((F.col(end) > F.col(start)) & (F.col(end) <= ntz(as_of)), F.col(end))
    return with_next(versions, entity, start, "_next").withColumn(
        end, F.coalesce("_next", own)).select(*df.columns)


def unplaced(df: DataFrame, start: str = "effective_start_dt") -> DataFrame:
    """The rows that have no start and so no place in a history, for quarantine."""
    return df.where(F.col(start).isNull())
