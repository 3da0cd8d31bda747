"""Column-level building blocks: null-safe comparison, recoding, stripping, type names."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DataType, DecimalType, DoubleType, FloatType, IntegerType,
                               LongType, MapType, ShortType, StringType, StructType)

# Source gender codes and the labels the vault spells out for them.
GENDER_LABELS = {"F": "Female", "M": "Male", "UNK": "Unknown"}
# Label the vault stores for any other code, NULL included: the text "None", not NULL.
UNMAPPED_GENDER_LABEL = "None"

# Leading or trailing white space in the Unicode sense (tabs, newlines, no-break
# spaces, ...), as Python's str.strip removes it; Spark's trim only removes blanks.
_OUTER_WHITESPACE = r"(?U)\A\s+|\s+\z"

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
_NUMERIC = _INTEGRAL + (FloatType, DoubleType, DecimalType)


def col_list(cols: str | Iterable[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def differs(a: Column, b: Column) -> Column:
    """True when two values differ, NULL counting as a value equal to NULL."""
    return ~a.eqNullSafe(b)


def any_true(flags: Iterable[Column]) -> Column:
    """OR across columns that never yields NULL."""
    flags = [F.coalesce(f, F.lit(False)) for f in flags]
    if not flags:
        return F.lit(False)
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def recode(col: Column | str, mapping: Mapping[str, str], default: str) -> Column:
    """Simple CASE: exact matches map to their label, anything else (NULL too) to ``default``."""
    col = F.col(col) if isinstance(col, str) else col
    out = None
    for code, label in mapping.items():
        out = (F.when(col == F.lit(code), F.lit(label)) if out is None
               else out.when(col == F.lit(code), F.lit(label)))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def gender_label(col: Column | str) -> Column:
    """Recode a source gender code to the vault's label; unknown or missing codes become 'None'."""
    return recode(col, GENDER_LABELS, UNMAPPED_GENDER_LABEL)


def strip_outer_whitespace(col: Column | str) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(col, _OUTER_WHITESPACE, "")


def type_name(dtype: DataType) -> str:
    """A type in Spark SQL notation, such as 'bigint', 'date' or 'timestamp_ntz'."""
    return dtype.simpleString()


def common_type(a: DataType, b: DataType) -> DataType:
    """Type two differently typed columns are compared in: wider numeric, else string."""
    if a == b:
        return a
    if isinstance(a, _INTEGRAL) and isinstance(b, _INTEGRAL):
        return LongType()
    if isinstance(a, _NUMERIC) and isinstance(b, _NUMERIC):
        return DoubleType()
    return StringType()


def align_columns(source: DataFrame, target: DataFrame,
                  cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Project both sides onto ``cols``, casting columns whose types differ to a common type."""
    s_types = {f.name: f.dataType for f in source.schema.fields}
    t_types = {f.name: f.dataType for f in target.schema.fields}
    s_cols, t_cols = [], []
    for c in cols:
        ct = common_type(s_types[c], t_types[c])
        s_cols.append(F.col(c).cast(ct).alias(c) if s_types[c] != ct else F.col(c))
        t_cols.append(F.col(c).cast(ct).alias(c) if t_types[c] != ct else F.col(c))
    return source.select(*s_cols), target.select(*t_cols)


def literal_frame(spark: SparkSession, rows: list[tuple], schema: StructType | str) -> DataFrame:
    """A small frame of metadata rows (column names, table names) built from literals.

    Stays in the JVM: unlike ``createDataFrame`` it needs no Python worker. Only for
    rows whose number is bounded by a schema or a catalog, never for table data.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                       for f in schema.fields])
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name)
                          for v, f in zip(row, schema.fields)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def comparable_column(name: str, dtype: DataType) -> Column:
    """A column as a value Spark can group and compare null-safely.

    Maps support neither grouping nor ``<=>``; they become their entries sorted by key,
    which is equal exactly when the maps are.
    """
    if isinstance(dtype, MapType):
        return F.array_sort(F.map_entries(F.col(name))).alias(name)
    return F.col(name)


def comparable(df: DataFrame) -> DataFrame:
    """``df`` with every map column replaced by its sorted entries."""
    if not any(isinstance(f.dataType, MapType) for f in df.schema.fields):
        return df
    return df.select(*[comparable_column(f.name, f.dataType) for f in df.schema.fields])
