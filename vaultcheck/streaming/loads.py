"""Load monitoring from a satellite read as a stream.

Running aggregates live in Structured Streaming's state store (RocksDB when the
session selects it), which is checkpointed with the query's progress, so a
restart resumes exactly where the last committed batch ended. Each batch's
changed aggregates (update mode) go to an ``UpsertLog``. No watermark is set:
these checks count every row however late it arrives, so state is kept per key
for as long as the query runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..operators.vault import LOAD, OWNER, SOURCE, START
from .upsert_log import UpsertLog

LATE_AFTER_US = 24 * 3600 * 1_000_000  # a version loaded more than a day after it took effect


def read_table_stream(spark: SparkSession, folder: str, pattern: str, schema: StructType,
                      files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` whose names match ``pattern``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def load_volume(rows: DataFrame) -> DataFrame:
    """Rows loaded per load date, source system and owner (a NULL load time is its own date)."""
    return (rows.groupBy(F.to_date(LOAD).alias("load_date"), SOURCE, OWNER)
                .agg(F.count("*").alias("rows_loaded")))


def hash_occurrences(rows: DataFrame, col: str = "hash_id") -> DataFrame:
    """Rows per row-hash value; NULL hashes form one value."""
    return rows.groupBy(col).agg(F.count("*").alias("row_cnt"))


def late_loads(rows: DataFrame, late_after_us: int = LATE_AFTER_US) -> DataFrame:
    """Per owner: versions considered, those loaded late, and the largest delay in microseconds."""
    timed = rows.filter(F.col(START).isNotNull() & F.col(LOAD).isNotNull())
    delay = F.timestamp_diff("MICROSECOND", F.col(START), F.col(LOAD))
    return (timed.groupBy(OWNER)
                 .agg(F.count("*").alias("loaded_rows"),
                      F.count_if(delay > late_after_us).alias("late_rows"),
                      F.max(delay).alias("max_delay_us")))


def run_aggregate(aggregated: DataFrame, log: UpsertLog, checkpoint: str,
                  keep: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Run a streaming aggregate until the available input is consumed.

    Update mode emits the groups a batch changed with their running values;
    ``keep`` can narrow them (for instance to hash values seen twice) before they
    are written to the log.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(keep(batch) if keep else batch, batch_id)

    query = (aggregated.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(upsert)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query


def current_state(rows: DataFrame, log: UpsertLog, checkpoint: str,
                  entity: list[str], version: list[str], cols: list[str]) -> StreamingQuery:
    """Keep, per entity, the row with the greatest version, from a stream of versions.

    Each batch is reduced to its best row per entity and upserted; the log resolves
    entities by version, so a version that arrives after a newer one never replaces it.
    """
    order = F.struct(*[F.col(c) for c in version], *[F.col(c) for c in cols if c not in version])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        best = batch.groupBy(*entity).agg(F.max_by(F.struct(*cols), order).alias("_row"))
        log.write_batch(best.select(*entity, *[F.col("_row")[c].alias(c) for c in cols]),
                        batch_id)

    query = (rows.writeStream
             .option("checkpointLocation", checkpoint)
             .foreachBatch(upsert)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query
