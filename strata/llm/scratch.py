"""Tables that a job writes to the shared checkpoint folder for itself and removes when it has used them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from strata.session import run_dir


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run has written."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def written(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """Write ``df`` once as Parquet under ``spark.checkpoint.dir`` and read it back; the files go when the block ends.

    Results that outlive the block must not read from it lazily.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        remove(spark, path)
