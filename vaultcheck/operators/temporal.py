"""Version-history audits of type-2 satellites.

A version is valid over ``[start, end)``; a NULL end marks the current version.
Single-row tests (inverted, beyond tolerance, ending in the future) are one
aggregate; sequence tests (gaps and overlaps between consecutive versions of an
entity) read the previous version's end from ``version_sequence``, which splits a
hot entity over many tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import ntz
from .sequence import COPIES, PREV_END, version_sequence, weighted
from .vault import END, LOAD, OWNER, START

DEFAULT_TOLERANCE = dt.timedelta(minutes=60)


def _plus(col: Column, delta: dt.timedelta) -> Column:
    """``col + delta``, to the microsecond, for zoneless or zoned timestamps."""
    micros = int(delta / dt.timedelta(microseconds=1))
    return F.timestamp_add("MICROSECOND", F.lit(micros), col)


def _true(c: Column) -> Column:
    """A predicate where NULL counts as false."""
    return F.coalesce(c, F.lit(False))


def audit_time(as_of: dt.datetime | None) -> Column:
    """The audit time as a zoneless timestamp; the session's local time when not given."""
    return ntz(as_of) if as_of is not None else F.localtimestamp()


def fault_flags(start: str = START, end: str = END, as_of: dt.datetime | None = None,
                tolerance: dt.timedelta = DEFAULT_TOLERANCE) -> dict[str, Column]:
    """The single-row interval tests of a closed version, NULL comparisons being false."""
    s, e = F.col(start), F.col(end)
    closed = e.isNotNull()
    plus_tol = _plus(e, tolerance)
    return {
        "inverted": _true(closed & (s >= e)),
        "beyond_tolerance": _true(closed & (s > plus_tol)),
        "before_tolerance": _true(closed & (s < plus_tol)),
        "future_end": _true(closed & (e > audit_time(as_of))),
    }


def interval_counts(df: DataFrame, start: str = START, end: str = END,
                    as_of: dt.datetime | None = None,
                    tolerance: dt.timedelta = DEFAULT_TOLERANCE) -> DataFrame:
    """One row with every single-row count, from one scan.

    ``start_after_end_plus_1h`` counts starts beyond end + tolerance;
    ``start_before_end_plus_1h`` is the literal test of the original audit (start
    before end + tolerance). A start exactly on the boundary is in neither.
    ``end_in_future`` compares with ``as_of``, by default the session's local time.
    """
    flags = fault_flags(start, end, as_of, tolerance)
    closed = df.filter(F.col(end).isNotNull())  # every count concerns closed versions
    return closed.agg(F.count_if(flags["inverted"]).alias("start_after_or_equals_end"),
                      F.count_if(flags["beyond_tolerance"]).alias("start_after_end_plus_1h"),
                      F.count_if(flags["before_tolerance"]).alias("start_before_end_plus_1h"),
                      F.count_if(flags["future_end"]).alias("end_in_future"))


def interval_fault_rows(df: DataFrame, as_of: dt.datetime | None, keep: Iterable[str],
                        start: str = START, end: str = END,
                        tolerance: dt.timedelta = DEFAULT_TOLERANCE) -> DataFrame:
    """Closed versions failing any single-row test, with the three flags."""
    flags = fault_flags(start, end, as_of, tolerance)
    df = df.filter(F.col(end).isNotNull())  # only closed versions can fail; pushed to the scan
    picked = [flags["inverted"].alias("inverted"),
              flags["beyond_tolerance"].alias("beyond_tolerance"),
              flags["future_end"].alias("future_end")]
    out = df.select(*keep, *picked)
    return out.filter(F.col("inverted") | F.col("beyond_tolerance") | F.col("future_end"))


def with_previous_end(df: DataFrame, entity: Iterable[str], start: str = START,
                      load: str | None = LOAD, end: str = END) -> DataFrame:
    """Add ``prev_end`` to every row with a window per entity.

    Versions of an entity are ordered by start, load time and end, ascending with
    NULLs first. Simple, but each entity is sorted in one task; the audits below use
    ``version_sequence``, which splits hot entities.
    """
    order = [start] + ([load] if load else []) + [end]
    w = Window.partitionBy(*entity).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return df.withColumn(PREV_END, F.lag(end).over(w))


def _sequence(df: DataFrame, entity: Iterable[str], start: str, load: str | None,
              end: str, split: bool = True) -> DataFrame:
    return version_sequence(df, list(entity), start, load, end, split=split)


def sequence_counts(df: DataFrame, entity: Iterable[str], start: str = START,
                    load: str | None = LOAD, end: str = END, split: bool = True) -> DataFrame:
    """One row: versions starting after (a gap) or before (an overlap) the previous end.

    A repeated row's predecessor is its twin, so its copies count when they start
    after (before) their own end. ``split`` as in ``version_sequence``.
    """
    seq = _sequence(df, entity, start, load, end, split)
    s, e, p = F.col(start), F.col(end), F.col(PREV_END)
    return seq.agg(
        F.coalesce(F.sum(weighted(s > p, s > e)), F.lit(0)).cast("bigint")
         .alias("gap_btw_start_and_prevend"),
        F.coalesce(F.sum(weighted(s < p, s < e)), F.lit(0)).cast("bigint")
         .alias("overlapping_versions"))


def _sequence_rows(df: DataFrame, entity: list[str], start: str, load: str | None, end: str,
                   after: bool) -> DataFrame:
    """Versions starting after (``after``) or before their previous version's end.

    A tuple's first copy compares with the previous distinct tuple; its other copies
    follow an identical twin and compare with their own end. Output: the entity,
    start, load, end and ``prev_end``, one row per qualifying row.
    """
    cols = list(dict.fromkeys([*entity, start] + ([load] if load else []) + [end]))
    seq = _sequence(df, entity, start, load, end)
    s, e, p = F.col(start), F.col(end), F.col(PREV_END)
    beyond = (lambda a, b: a > b) if after else (lambda a, b: a < b)
    first = F.when(F.coalesce(beyond(s, p), F.lit(False)), F.array(p)).otherwise(F.array())
    copies = F.when(F.coalesce(beyond(s, e), F.lit(False)) & (F.col(COPIES) > 1),
                    F.array_repeat(e, (F.col(COPIES) - 1).cast("int"))).otherwise(F.array())
    return seq.select(*cols, F.explode(F.concat(first, copies)).alias(PREV_END))


def interval_gap_rows(df: DataFrame, entity: Iterable[str], start: str = START,
                      load: str | None = LOAD, end: str = END) -> DataFrame:
    """The versions that start after their entity's previous version ended, with the gap."""
    rows = _sequence_rows(df, list(entity), start, load, end, after=True)
    return rows.withColumn(
        "gap_us", F.timestamp_diff("MICROSECOND", F.col(PREV_END), F.col(start)))


def interval_overlap_rows(df: DataFrame, entity: Iterable[str], start: str = START,
                          load: str | None = LOAD, end: str = END) -> DataFrame:
    """The versions that start before their entity's previous version ended, with the overlap."""
    rows = _sequence_rows(df, list(entity), start, load, end, after=False)
    return rows.withColumn(
        "overlap_us", F.timestamp_diff("MICROSECOND", F.col(start), F.col(PREV_END)))


def temporal_summary(df: DataFrame, entity: Iterable[str], as_of: dt.datetime | None,
                     start: str = START, load: str | None = LOAD, end: str = END,
                     tolerance: dt.timedelta = DEFAULT_TOLERANCE,
                     by: Iterable[str] = ()) -> DataFrame:
    """Every history audit in one row (per ``by`` group), from one pass over version tuples."""
    seq = _sequence(df, entity, start, load, end)
    flags = fault_flags(start, end, as_of, tolerance)
    n = F.col(COPIES)
    s, e, p = F.col(start), F.col(end), F.col(PREV_END)

    def rows_where(flag):
        return F.coalesce(F.sum(F.when(flag, n).otherwise(0)), F.lit(0)).cast("bigint")

    return seq.groupBy(*by).agg(
        rows_where(flags["inverted"]).alias("start_after_or_equals_end"),
        rows_where(flags["beyond_tolerance"]).alias("start_after_end_plus_1h"),
        rows_where(flags["before_tolerance"]).alias("start_before_end_plus_1h"),
        rows_where(flags["future_end"]).alias("end_in_future"),
        F.coalesce(F.sum(weighted(s > p, s > e)), F.lit(0)).cast("bigint")
         .alias("gap_btw_start_and_prevend"))


ENTITY = ("h_person_sid", OWNER)
