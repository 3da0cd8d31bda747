"""Source-to-target reconciliation.

A source result S (rows read from an operational replica) is compared with a
target result T (the same rows as the vault holds them). Every row-level
comparison here is one ``groupBy`` over the union of both sides, tagged by side:
a single shuffle whose partial aggregation collapses hot values (a placeholder id
holding a large share of the rows) before anything moves, and no join, so
duplicate or NULL keys can neither multiply nor vanish.

A side may arrive pre-aggregated, with a weight column saying how many rows each
row stands for; the vault cases use that to count join products without
building them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ..functions.columns import (col_list, common_type, comparable_column, differs,
                                 literal_frame, type_name)
from .position import positional_differences

SIDE = "_side"
WEIGHT = "_weight"
SOURCE_N = "source_n"
TARGET_N = "target_n"

STATUSES = ("missing", "extra", "duplicate", "changed", "clean")

MISMATCH_TYPE = ArrayType(StructType([
    StructField("column_name", StringType()),
    StructField("source_type", StringType()),
    StructField("target_type", StringType()),
]))


# ---------------------------------------------------------------- metadata-level

def _value_fields(df: DataFrame, weight: str | None = None) -> list:
    return [f for f in df.schema.fields if f.name != weight]


def mismatched_columns(source: DataFrame, target: DataFrame, source_weight: str | None = None,
                       target_weight: str | None = None) -> list[tuple[str, str | None, str | None]]:
    """Columns whose types differ, or that exist on one side only, sorted by name.

    Works on the two schemas alone; nullability is ignored. A missing side's type is None.
    """
    s_types = {f.name: type_name(f.dataType) for f in _value_fields(source, source_weight)}
    t_types = {f.name: type_name(f.dataType) for f in _value_fields(target, target_weight)}
    out = []
    for name in sorted(set(s_types) | set(t_types)):
        s, t = s_types.get(name), t_types.get(name)
        if s != t:
            out.append((name, s, t))
    return out


def recon_types(source: DataFrame, target: DataFrame) -> DataFrame:
    """One row per column whose type differs or that exists on one side only."""
    rows = mismatched_columns(source, target)
    return literal_frame(source.sparkSession, rows,
                         "column_name string, source_type string, target_type string")


def shared_columns(source: DataFrame, target: DataFrame, source_weight: str | None = None,
                   target_weight: str | None = None) -> list[str]:
    t_names = {f.name for f in _value_fields(target, target_weight)}
    return [f.name for f in _value_fields(source, source_weight) if f.name in t_names]


def completion_pct(source_cnt: Column, target_cnt: Column) -> Column:
    """100 * target / source; 0 for an empty target, NULL when only the source is empty."""
    return (F.when(target_cnt == 0, F.lit(0.0))
             .when(source_cnt == 0, F.lit(None).cast("double"))
             .otherwise(F.lit(100.0) * target_cnt / source_cnt))


# ---------------------------------------------------------------- stacking

def _stack(source: DataFrame, target: DataFrame, cols: list[str],
           source_weight: str | None = None, target_weight: str | None = None) -> DataFrame:
    """Both sides projected onto ``cols`` and stacked, with a side tag and a row weight.

    Columns whose types differ are compared in a common type (wider numeric, else string).
    """
    s_types = {f.name: f.dataType for f in source.schema.fields}
    t_types = {f.name: f.dataType for f in target.schema.fields}

    def project(df, types, other, weight, side):
        exprs = []
        for c in cols:
            ct = common_type(types[c], other[c])
            exprs.append(comparable_column(c, ct) if types[c] == ct
                         else F.col(c).cast(ct).alias(c))
        w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
        return df.select(*exprs, w.alias(WEIGHT), F.lit(side).cast("tinyint").alias(SIDE))

    return project(source, s_types, t_types, source_weight, 0).unionByName(
        project(target, t_types, s_types, target_weight, 1))


# ---------------------------------------------------------------- counts

def recon_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Row counts of both sides, their signed difference and the completion percentage."""
    tagged = source.select(F.lit(0).alias(SIDE)).unionByName(target.select(F.lit(1).alias(SIDE)))
    counts = tagged.agg(F.count_if(F.col(SIDE) == 0).alias("source_cnt"),
                        F.count_if(F.col(SIDE) == 1).alias("target_cnt"))
    return counts.select(
        "source_cnt", "target_cnt",
        (F.col("source_cnt") - F.col("target_cnt")).alias("diff_cnt"),
        completion_pct(F.col("source_cnt"), F.col("target_cnt")).alias("completion_pct"))


# ---------------------------------------------------------------- multiset

def occurrence_counts(source: DataFrame, target: DataFrame, cols: Iterable[str] | None = None,
                      source_weight: str | None = None,
                      target_weight: str | None = None) -> DataFrame:
    """Each distinct row value over ``cols`` with its number of occurrences per side."""
    cols = (list(cols) if cols is not None
            else shared_columns(source, target, source_weight, target_weight))
    side, w = F.col(SIDE), F.col(WEIGHT)
    return (_stack(source, target, cols, source_weight, target_weight)
            .groupBy(*cols)
            .agg(F.sum(F.when(side == 0, w).otherwise(0)).cast("bigint").alias(SOURCE_N),
                 F.sum(F.when(side == 1, w).otherwise(0)).cast("bigint").alias(TARGET_N)))


def recon_rows_multiset(source: DataFrame, target: DataFrame, cols: Iterable[str] | None = None,
                        source_weight: str | None = None,
                        target_weight: str | None = None) -> DataFrame:
    """Row values whose number of occurrences differs between the sides.

    Equal to ``exceptAll`` both ways, in one shuffle. NULL equals NULL because
    grouping treats NULLs as one value.
    """
    return (occurrence_counts(source, target, cols, source_weight, target_weight)
            .filter(F.col(SOURCE_N) != F.col(TARGET_N)))


def multiset_totals(counts: DataFrame, by: Iterable[str] = ()) -> DataFrame:
    """Totals over ``occurrence_counts``: both row counts and each side's unmatched rows."""
    s, t = F.col(SOURCE_N), F.col(TARGET_N)

    def total(c: Column, name: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name)

    return counts.groupBy(*by).agg(total(s, "source_cnt"), total(t, "target_cnt"),
                                   total(F.greatest(s - t, F.lit(0)), "source_only_cnt"),
                                   total(F.greatest(t - s, F.lit(0)), "target_only_cnt"))


# ---------------------------------------------------------------- keyed

def keyed_alignment(source: DataFrame, target: DataFrame, keys: str | Iterable[str],
                    cols: Iterable[str] | None = None) -> DataFrame:
    """One row per key value: its row count per side and a status.

    Status by precedence: ``missing`` (no target row), ``extra`` (no source row),
    ``duplicate`` (more than one row on a side), ``changed`` (one row each, some
    other column differs null-safely), else ``clean``. ``changed_columns`` names
    the differing columns, sorted, for changed keys. A NULL key is a value of its own.
    """
    keys = col_list(keys)
    cols = list(cols) if cols is not None else shared_columns(source, target)
    values = [c for c in cols if c not in keys]
    side = F.col(SIDE)
    aggs = [F.count_if(side == 0).alias(SOURCE_N), F.count_if(side == 1).alias(TARGET_N)]
    if values:
        # With exactly one row per side these pick that row; other keys never read them.
        aggs += [F.any_value(F.when(side == 0, F.struct(*values)), True).alias("_s"),
                 F.any_value(F.when(side == 1, F.struct(*values)), True).alias("_t")]
    grouped = _stack(source, target, keys + values).groupBy(*keys).agg(*aggs)
    s_n, t_n = F.col(SOURCE_N), F.col(TARGET_N)
    diff_flags = [(c, differs(F.col("_s")[c], F.col("_t")[c])) for c in sorted(values)]
    changed = F.lit(False)
    for _, flag in diff_flags:
        changed = changed | flag
    status = (F.when(t_n == 0, "missing").when(s_n == 0, "extra")
               .when((s_n > 1) | (t_n > 1), "duplicate")
               .when(changed, "changed").otherwise("clean"))
    if diff_flags:
        names = F.array_compact(F.array(*[F.when(flag, F.lit(c)) for c, flag in diff_flags]))
    else:
        names = F.array().cast("array<string>")
    return grouped.select(*keys, status.alias("status"),
                          F.when(status == "changed", names).alias("changed_columns"), s_n, t_n)


def recon_rows_keyed(source: DataFrame, target: DataFrame, keys: str | Iterable[str],
                     cols: Iterable[str] | None = None) -> DataFrame:
    """Keys that are not clean, with status, changed columns and both row counts."""
    keys = col_list(keys)
    return (keyed_alignment(source, target, keys, cols)
            .filter(F.col("status") != "clean")
            .select(*keys, "status", "changed_columns", SOURCE_N, TARGET_N))


def _unpivot_counts(df: DataFrame, names: list[str], name_col: str, value_col: str) -> DataFrame:
    return df.unpivot([], names, name_col, value_col)


def recon_key_status_counts(source: DataFrame, target: DataFrame, keys: str | Iterable[str],
                            cols: Iterable[str] | None = None) -> DataFrame:
    """Number of key values in each of the five statuses, zeros included."""
    counted = keyed_alignment(source, target, keys, cols).agg(
        *[F.count_if(F.col("status") == s).alias(s) for s in STATUSES])
    return _unpivot_counts(counted, list(STATUSES), "status", "key_cnt")


def recon_changed_columns(source: DataFrame, target: DataFrame, keys: str | Iterable[str],
                          cols: Iterable[str] | None = None) -> DataFrame:
    """Per non-key column, how many changed keys differ in it; every column listed."""
    keys = col_list(keys)
    cols = list(cols) if cols is not None else shared_columns(source, target)
    values = [c for c in cols if c not in keys]
    changed = keyed_alignment(source, target, keys, cols).filter(F.col("status") == "changed")
    counted = changed.agg(*[F.count_if(F.array_contains("changed_columns", c)).alias(c)
                            for c in values])
    return _unpivot_counts(counted, values, "column_name", "changed_key_cnt")


# ---------------------------------------------------------------- positional

def recon_rows_positional(source: DataFrame, target: DataFrame,
                          order_by: Iterable[str] | None = None) -> DataFrame:
    """Source rows that differ from the target row at the same sorted position.

    Both sides are sorted by ``order_by`` then the remaining shared columns (so equal
    rows are interchangeable and the result is unique), ascending with NULLs first,
    and numbered from 1. This is the original row-by-row report: one lost row shifts
    every later position, so prefer the keyed or multiset comparisons for diagnosis.
    """
    cols = shared_columns(source, target)
    first = list(order_by) if order_by is not None else []
    cols = first + [c for c in cols if c not in first]
    return positional_differences(_stack(source, target, cols), SIDE, cols)


# ---------------------------------------------------------------- summary

def _mismatch_literal(mismatches: list) -> Column:
    if not mismatches:
        return F.array().cast(MISMATCH_TYPE)
    return F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.lit(s).cast("string").alias("source_type"),
                 F.lit(t).cast("string").alias("target_type")) for n, s, t in mismatches])


def summary_columns(source: DataFrame, target: DataFrame, source_weight: str | None = None,
                    target_weight: str | None = None, ignore: Iterable[str] = ()) -> list[Column]:
    """The summary metrics as columns over ``multiset_totals`` output."""
    ignore = set(ignore)
    src = source.drop(*ignore) if ignore else source
    tgt = target.drop(*ignore) if ignore else target
    mismatches = mismatched_columns(src, tgt, source_weight, target_weight)
    return [
        F.col("source_cnt"), F.col("target_cnt"),
        (F.col("source_cnt") - F.col("target_cnt")).alias("diff_cnt"),
        completion_pct(F.col("source_cnt"), F.col("target_cnt")).alias("completion_pct"),
        F.lit(len(_value_fields(src, source_weight))).cast("bigint").alias("source_col_cnt"),
        F.lit(len(mismatches)).cast("bigint").alias("mismatched_col_cnt"),
        _mismatch_literal(mismatches).alias("mismatched_cols"),
        F.col("source_only_cnt").alias("rows_diff_values_cnt"),
        F.col("target_only_cnt"),
    ]


def recon_summary(source: DataFrame, target: DataFrame, source_weight: str | None = None,
                  target_weight: str | None = None,
                  order_by: Iterable[str] | None = None) -> DataFrame:
    """All metrics of one pair in one row.

    Row differences are counted as multisets: ``rows_diff_values_cnt`` is the source
    rows left over when both sides are paired one-to-one with equal rows (over the
    shared columns), ``target_only_cnt`` the target rows left over, so that
    ``diff_cnt = rows_diff_values_cnt - target_only_cnt``. Type mismatches come from
    the schemas alone.

    With ``order_by`` (unweighted sides only), ``rows_diff_values_cnt`` is instead the
    original positional count: source rows differing from the target row at the same
    sorted position; ``target_only_cnt`` is then the target rows past the source's end.
    """
    totals = multiset_totals(occurrence_counts(source, target, None, source_weight,
                                               target_weight))
    if order_by is not None:
        # Two one-row frames combined by stacking and aggregating, not by a join.
        none = F.lit(None).cast("bigint")
        counts = totals.select("source_cnt", "target_cnt", none.alias("_positional"))
        positional = recon_rows_positional(source, target, order_by).agg(
            none.alias("source_cnt"), none.alias("target_cnt"),
            F.count("*").alias("_positional"))
        both = counts.unionByName(positional).agg(
            *[F.max(c).alias(c) for c in ("source_cnt", "target_cnt", "_positional")])
        totals = both.select(
            "source_cnt", "target_cnt", F.col("_positional").alias("source_only_cnt"),
            F.greatest(F.col("target_cnt") - F.col("source_cnt"), F.lit(0))
             .alias("target_only_cnt"))
    return totals.select(*summary_columns(source, target, source_weight, target_weight))


def recon_summary_by(source: DataFrame, target: DataFrame, tag: str, values: Iterable[str],
                     source_weight: str | None = None,
                     target_weight: str | None = None) -> DataFrame:
    """``recon_summary`` for each tag value of a ``tag`` column on both sides, in one pass.

    Every value in ``values`` gets a row, zeros included when it has no rows at all.
    """
    values = list(values)
    counts = occurrence_counts(source, target, None, source_weight, target_weight)
    s, t, g = F.col(SOURCE_N), F.col(TARGET_N), F.col(tag)
    metrics = (("source_cnt", s), ("target_cnt", t),
               ("source_only_cnt", F.greatest(s - t, F.lit(0))),
               ("target_only_cnt", F.greatest(t - s, F.lit(0))))
    wide = counts.agg(*[
        F.coalesce(F.sum(F.when(g == v, m)), F.lit(0)).cast("bigint").alias(f"_{i}_{name}")
        for i, v in enumerate(values) for name, m in metrics])
    totals = wide.select(F.inline(F.array(*[
        F.struct(F.lit(v).alias(tag), *[F.col(f"_{i}_{name}").alias(name) for name, _ in metrics])
        for i, v in enumerate(values)])))
    return totals.select(tag, *summary_columns(source, target, source_weight, target_weight,
                                               ignore=[tag]))
