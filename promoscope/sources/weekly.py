"""Parquet tables that are partitioned by week and change a few weeks at a time.

A change is written to a folder of its own first and noted as pending.  Then
Spark's dynamic partition overwrite puts its weeks in place of the old ones.  A
job that stops half-way may leave some weeks old and some new; the next one
repeats the overwrite from the folder before it does anything else.

Columns evolve on read: old weeks keep their files, columns that they lack are
NULL and columns that the table has dropped are not read.  One job at a time
may write to a table.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from promoscope.session import run_folder

# Types that the Parquet reader widens by itself.
WIDER = {("int", "bigint"), ("smallint", "int"), ("smallint", "bigint"), ("float", "double"), ("int", "double")}


def readable_as(stored: StructType, wanted: StructType) -> bool:
    """Whether files with the columns ``stored`` can be read as ``wanted``."""
    have = {f.name: f.dataType.simpleString() for f in stored.fields}
    return all(have.get(f.name, f.dataType.simpleString()) == f.dataType.simpleString()
               or (have[f.name], f.dataType.simpleString()) in WIDER for f in wanted.fields)


class WeeklyTable:
    """A table partitioned by the date column ``column``, which is never null."""

    def __init__(self, spark: SparkSession, path: str, column: str):
        self.spark, self.path, self.column = spark, path, column
        columns = self._note("columns")
        self.schema = StructType.fromJson(json.loads(columns)) if columns else None
        staged = self._note("pending")
        if staged:
            self._put_in_place(staged)

    def _note(self, name: str) -> str | None:
        """The text noted under ``name`` beside the table's weeks."""
        try:
            found = self.spark.read.schema("note string").parquet(f"{self.path}/_{name}").first()
        except AnalysisException:
            return None
        return found["note"] if found else None

    def _write_note(self, name: str, text: str | None) -> None:
        (self.spark.range(1, numPartitions=1).select(F.lit(text).cast("string").alias("note"))
         .write.mode("overwrite").parquet(f"{self.path}/_{name}"))

    @property
    def exists(self) -> bool:
        return self.schema is not None

    def read(self, weeks: Column | None = None) -> DataFrame:
        """The table, or only the weeks that meet a condition on the partition column."""
        if self.schema is None:
            raise ValueError(f"no table at {self.path}")
        try:
            rows = self.spark.read.schema(self.schema).parquet(self.path).select(*self.schema.names)
        except AnalysisException:       # emptied: there are no weeks
            return self.spark.createDataFrame([], self.schema)
        return rows if weeks is None else rows.filter(weeks)

    def follow(self, schema: StructType) -> None:
        """Take over the columns of ``schema``.

        Stored weeks are left alone unless a column's new type can't be read from the old one."""
        if self.schema == schema:
            return
        if not readable_as(self.schema, schema):
            have = set(self.schema.names)
            self.replace(self.read().select(*[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
                                              for f in schema.fields]))
        self._write_note("columns", schema.json())
        self.schema = schema

    def replace(self, rows: DataFrame, cluster_by: Sequence[str] = ()) -> None:
        """Replace the whole table; ``rows`` may read it.

        Nothing can read a table that isn't there yet, so its rows are written once."""
        if self.exists:
            rows = self.spark.read.schema(rows.schema).parquet(self._stage(rows, cluster_by))
        self._writer(rows, cluster_by).option("partitionOverwriteMode", "static").parquet(self.path)
        self._write_note("columns", rows.schema.json())
        self.schema = rows.schema

    def replace_weeks(self, rows: DataFrame, cluster_by: Sequence[str] = (), restartable: bool = True) -> None:
        """Replace the weeks that occur in ``rows``, which may read the table.

        A table that a stopped job builds anew needn't be ``restartable``: its weeks are
        written once, and Spark puts them in place when all are complete."""
        if not restartable:
            self._overwrite_weeks(rows, cluster_by)
            return
        staged = self._stage(rows, cluster_by)
        self._write_note("pending", staged)
        self._put_in_place(staged, cluster_by)

    def _stage(self, rows: DataFrame, cluster_by: Sequence[str]) -> str:
        path = run_folder(self.spark, "weeks")
        rows.write.parquet(path)
        return path

    def _writer(self, rows: DataFrame, cluster_by: Sequence[str]):
        """Rebalanced on the week, so that several tasks share a heavy one."""
        return (rows.hint("rebalance", self.column).sortWithinPartitions(self.column, *cluster_by)
                .write.mode("overwrite").partitionBy(self.column))

    def _put_in_place(self, staged: str, cluster_by: Sequence[str] = ()) -> None:
        self._overwrite_weeks(self.spark.read.schema(self.schema).parquet(staged), cluster_by)
        self._write_note("pending", None)

    def _overwrite_weeks(self, rows: DataFrame, cluster_by: Sequence[str]) -> None:
        self._writer(rows, cluster_by).option("partitionOverwriteMode", "dynamic").parquet(self.path)
