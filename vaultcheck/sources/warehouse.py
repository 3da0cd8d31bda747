"""A warehouse environment: named tables under one root, read with declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from .schemas import SCHEMAS


CATALOG_PREFIX = "catalog:"


@dataclass
class Warehouse:
    """Tables of one environment (``uat`` or ``prod``).

    ``root`` holds one Parquet table per name, laid out by ``layout``. Any Spark
    source works through ``fmt``; a name without a declared schema is read with the
    schema stored in its files. ``sql`` runs a query with bound parameters against
    the tables registered as temporary views.
    """

    spark: SparkSession
    root: str
    env: str = "prod"
    fmt: str = "parquet"
    layout: str = "{name}.parquet"
    schemas: dict = field(default_factory=lambda: dict(SCHEMAS))
    database: str | None = None

    @classmethod
    def open(cls, spark: SparkSession, location: str, env: str = "prod") -> "Warehouse":
        """A warehouse from a folder of tables, or ``catalog:<database>`` for catalog tables."""
        if location.startswith(CATALOG_PREFIX):
            return cls.from_catalog(spark, location[len(CATALOG_PREFIX):], env)
        return cls(spark, location, env=env)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str, env: str = "prod") -> "Warehouse":
        """Tables of a Spark catalog database, read by name with the catalog's schemas."""
        return cls(spark, root="", env=env, database=database)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{self.layout.format(name=name)}"

    def table(self, name: str) -> DataFrame:
        if self.database is not None:
            return self.spark.table(f"`{self.database}`.`{name}`")
        reader = self.spark.read.format(self.fmt)
        schema = self.schemas.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.path(name))

    def names(self) -> list[str]:
        """Names of the tables that this environment holds."""
        if self.database is not None:
            return sorted(t.name for t in self.spark.catalog.listTables(self.database))
        before, after = self.layout.split("{name}")
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.root)
        store = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        found = [f.getPath().getName() for f in store.listStatus(folder)]
        return sorted(f[len(before):len(f) - len(after)] for f in found
                      if f.startswith(before) and f.endswith(after))

    def file_version(self, name: str) -> str | None:
        """Time and size of a table that is stored as one file; None for a folder of files or a catalog table."""
        if self.database is not None:
            return None
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        status = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).getFileStatus(path)
        return f"{status.getModificationTime()}-{status.getLen()}" if status.isFile() else None

    def tables(self, *names: str) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in names}

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """The table read as a stream of its files, with its declared schema.

        A table stored as a folder of part files streams that folder; a table stored
        as one file streams its parent folder filtered to that file name.
        """
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if self.database is not None:
            return reader.table(f"`{self.database}`.`{name}`")
        path = self.path(name)
        reader = reader.format(self.fmt).schema(self.schemas[name])
        local = path[len("file:"):] if path.startswith("file:") else path
        if "://" not in local and os.path.isfile(local):
            folder, file_name = os.path.split(path)
            return reader.option("pathGlobFilter", file_name).load(folder)
        return reader.load(path)

    def sql(self, text: str, args: dict | None = None, tables: tuple[str, ...] = ()) -> DataFrame:
        """Run Spark SQL over the named tables, each visible under its own name."""
        for name in tables:
            self.table(name).createOrReplaceTempView(name)
        return self.spark.sql(text, args=args or {})
