"""A result table kept as a log of per-batch upserts.

Without a transactional table format, a micro-batch cannot rewrite rows in place.
Instead batch ``N`` writes the rows it inserts or changes under ``batch_id=N``,
replacing that one partition (dynamic partition overwrite). Replaying a batch
after a restart, which Structured Streaming does with the same rows and id,
therefore rewrites the same partition: nothing is lost or counted twice.

Readers resolve the log: per key, the row with the greatest version, where the
version is the batch id (for running aggregates, whose latest value is the
truth) or a value column (for current-state tables, where a late older version
must not win). A read costs one aggregation over the log, whose size is the rows
the batches changed: small for running aggregates, at most the stream's rows for a
current-state table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..functions.columns import literal_frame

BATCH_ID = "batch_id"


class UpsertLog:
    def __init__(self, path: str, keys: Iterable[str], schema: StructType,
                 version: Column | None = None):
        self.path = path
        self.keys = list(keys)
        self.schema = schema
        self.version = version

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch's upserts; idempotent for a replayed batch id."""
        (rows.select(*self.schema.names)
             .withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
             .write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy(BATCH_ID)
             .parquet(self.path))

    def _log(self, spark: SparkSession) -> DataFrame:
        stored = StructType(self.schema.fields + [StructField(BATCH_ID, LongType())])
        try:
            return spark.read.schema(stored).parquet(self.path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return literal_frame(spark, [], stored)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table: per key, the row with the greatest version."""
        log = self._log(spark)
        values = [c for c in self.schema.names if c not in self.keys]
        order = (F.struct(self.version, F.col(BATCH_ID)) if self.version is not None
                 else F.col(BATCH_ID))
        best = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), order).alias("_row"))
        return best.select(*self.keys, *[F.col("_row")[c].alias(c) for c in values]).select(
            *self.schema.names)
