"""Intermediate tables in the cluster's shared folder, deleted as soon as they have served."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from velostar.operators import shared_dir

#: Tables whose files have a size (bytes) between these are not sent whole to every task, though Spark, judging by the files,
#: could do so: numbers take many times more memory there. Larger ones it does not send, smaller ones it may.
SHUFFLED_FILES = 2 << 20, 32 << 20


class Scratch:
    """A folder for the intermediate tables of one job.

    Tables are written as Parquet, so later stages neither recompute them nor lose them with an executor,
    and read only the columns they need.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{shared_dir(spark)}/velostar-steps-{uuid.uuid4().hex}"
        self._written: list[tuple[DataFrame, str]] = []
        self._names = 0

    def write(self, df: DataFrame) -> DataFrame:
        """`df`, written and read from there."""
        path = f"{self.folder}/{self._names}"
        self._names += 1
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        folder, system = self._on_disk(path)
        if SHUFFLED_FILES[0] < system.getContentSummary(folder).getLength() <= SHUFFLED_FILES[1]:
            stored = stored.hint("merge")
        self._written.append((stored, path))
        return stored

    def _on_disk(self, path: str):
        """The path as Hadoop knows it, and its file system."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return folder, folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def keep_only(self, *tables: DataFrame) -> None:
        """Delete what was written but for these `tables`; nothing may read the others any more."""
        for stored, path in list(self._written):
            if not any(stored is t for t in tables):
                folder, system = self._on_disk(path)
                system.delete(folder, True)
                self._written.remove((stored, path))
