"""Small helpers the operators share: cutting lineage, binding values, rendering columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.session import work_dir


# Lets Spark delete a query's shuffle files as soon as it has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return a scan of it: it is computed
    once, later stages survive lost executors, and plans stay short. The shuffle files behind it
    are of no more use and go at once, so the disk a long job takes is that of its largest step."""
    return _write(df, work_dir(df.sparkSession, purpose))


class Successive:
    """Tables stored one after the other, each made from the one before, which then goes."""

    def __init__(self, purpose: str) -> None:
        self.purpose, self.path = purpose, None

    def store(self, df: DataFrame) -> DataFrame:
        spark, old = df.sparkSession, self.path
        self.path = work_dir(spark, self.purpose)
        out = _write(df, self.path)
        if old:
            folder = spark._jvm.org.apache.hadoop.fs.Path(old)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        return out


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row. Naming a costly expression inside a
    lambda function would evaluate it again for every element."""
    return F.transform(F.array(value), body)[0]
