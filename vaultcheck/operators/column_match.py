"""Which column of one table holds the values of which column of another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType


def _value(name: str, dtype: DataType) -> tuple[str, Column]:
    """The type under which a column's values are compared, and the values as text; times count as their dates."""
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return "date", F.to_date(F.col(name)).cast("string")
    return dtype.simpleString(), F.col(name).cast("string")


def _values(table: DataFrame, side: str) -> DataFrame:
    """The distinct values of every column: (side, column, type, value), NULLs left out."""
    names = table.columns
    plain = table.toDF(*[f"c{i}" for i in range(len(names))])
    fields = []
    for name, field in zip(names, plain.schema.fields):
        dtype, value = _value(field.name, field.dataType)
        fields.append(F.struct(F.lit(name).alias("column"), F.lit(dtype).alias("type"), value.alias("value")))
    return plain.select(F.explode(F.array(*fields)).alias("f")).select(F.lit(side).alias("side"), "f.*").where("value is not null").distinct()


def column_overlaps(source: DataFrame, target: DataFrame) -> DataFrame:
    """For each pair of columns of one type that share values: shared values by all values of either.

    Each distinct value is shuffled once, with the few columns that hold it; repeated values collapse before.
    """
    values = _values(source, "source").unionByName(_values(target, "target"))
    sizes = values.groupBy("side", "column").agg(F.count("*").alias("n"))
    held = values.groupBy("type", "value").agg(*[
        F.collect_list(F.when(F.col("side") == side, F.col("column"))).alias(side) for side in ("source", "target")])
    shared = held.where((F.size("source") > 0) & (F.size("target") > 0)).select(
        F.explode("source").alias("source_column"), "target").select("source_column", F.explode("target").alias("target_column")).groupBy(
        "source_column", "target_column").agg(F.count("*").alias("shared"))
    size = lambda side: sizes.where(F.col("side") == side).select(F.col("column").alias(f"{side}_column"), F.col("n").alias(f"{side}_n"))
    return shared.join(size("source"), "source_column").join(size("target"), "target_column").select(
        "source_column", "target_column", (F.col("shared") / (F.col("source_n") + F.col("target_n") - F.col("shared"))).alias("overlap"))


def best_matches(overlaps: DataFrame) -> DataFrame:
    """Pairs of which neither column overlaps more with another one; ties are all kept."""
    best = lambda side: F.max("overlap").over(Window.partitionBy(side))
    return overlaps.withColumn("s", best("source_column")).withColumn("t", best("target_column")).where(
        "overlap = s and overlap = t").drop("s", "t")
