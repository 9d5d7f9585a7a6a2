"""Table sinks: append, snapshot replace, partitioned publish and staging.

Tables are Parquet folders under a warehouse root on shared storage.  A
written table is also the lineage cut of a job: later stages read it back
instead of recomputing its inputs, and a lost executor only costs the
partitions it was writing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from promoscope.session import run_folder
from promoscope.sources.weekly import WeeklyTable


class Warehouse:
    """A folder of Parquet tables addressed by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[str, object] = {}

    @classmethod
    def for_run(cls, spark: SparkSession, label: str) -> Warehouse:
        """A fresh warehouse for one run, under ``spark.checkpoint.dir``."""
        return cls(spark, run_folder(spark, label))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def by_week(self, name: str) -> WeeklyTable:
        """The table ``name`` that refreshes change week by week."""
        return WeeklyTable(self.spark, self.path(name), "week_end_date")

    def read(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        reader = self.spark.read
        schema = self._schemas.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.path(name))
        return df.select(*columns) if columns else df

    def find(self, name: str) -> DataFrame | None:
        """The stored table, or None if there is none."""
        try:
            return self.read(name)
        except AnalysisException:
            return None

    def _remember(self, df: DataFrame, name: str) -> None:
        self._schemas[name] = df.schema

    def append(self, df: DataFrame, name: str) -> None:
        """Create the table if absent, then append the rows."""
        df.write.mode("append").parquet(self.path(name))
        self._remember(df, name)

    def replace(self, df: DataFrame, name: str) -> None:
        """Create the table if absent, then replace all of its rows."""
        df.write.mode("overwrite").parquet(self.path(name))
        self._remember(df, name)

    def publish(self, df: DataFrame, name: str, partition_by: Sequence[str] = (),
                cluster_by: Sequence[str] = ()) -> None:
        """Store a table partitioned by ``partition_by`` and sorted by
        ``cluster_by`` inside each partition.

        Rows are rebalanced on the partition columns: adaptive execution
        gives each partition value its own tasks, splits a heavy value over
        several tasks and merges light ones, without a sampling pass over the
        input.  Each task sorts its rows, so files are clustered.
        """
        keys = [*partition_by, *cluster_by]
        out = df
        if partition_by:
            out = out.hint("rebalance", *partition_by)
        if keys:
            out = out.sortWithinPartitions(*keys)
        writer = out.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "static")
        writer.parquet(self.path(name))
        self._remember(df, name)

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it read back: a durable lineage cut."""
        self.replace(df, name)
        return self.read(name, df.columns)
