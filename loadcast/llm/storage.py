"""Intermediate tables in the cluster's shared folder, which cut lineage and outlive executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcast.sources.tables import scratch_path


class Workspace:
    """Tables that one run writes for itself. ``drop`` deletes those no longer needed."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self._paths: dict[int, str] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        """Write the rows as Parquet and read them back."""
        path = scratch_path(self.spark, self.name)
        df.write.parquet(path)
        kept = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(kept)] = path
        return kept

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that ``keep`` of this object returned."""
        jvm = self.spark.sparkContext._jvm
        for table in tables:
            path = jvm.org.apache.hadoop.fs.Path(self._paths.pop(id(table)))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
