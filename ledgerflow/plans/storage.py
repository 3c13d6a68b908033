"""Persisted tables under the shared storage root.

Marts and facts are written as Parquet tables and read back, which both
publishes them and cuts the lineage of everything built on them. Each job run
writes under its own folder, so a re-run never overwrites a path that a
running plan still reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import new_run_path


class TableStore:
    """A folder of Parquet tables, one sub-folder per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_run(cls, spark: SparkSession, job: str) -> "TableStore":
        return cls(spark, new_run_path(spark, job))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path(name) + "/_SUCCESS")
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
              mode: str = "overwrite") -> DataFrame:
        """Write ``df`` as table ``name`` and return the table as written."""
        writer = df.write.mode(mode).option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
