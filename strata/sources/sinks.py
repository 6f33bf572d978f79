"""Writers that make reruns safe: append only rows whose key is not stored yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _existing(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def append_new(df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Append the rows of ``df`` whose ``keys`` are not yet in the table at ``path``.

    Parquet has no transactions, so every writer in the library derives its keys
    repeatably (the same input gives the same ids) and calls this before
    appending: a job rerun after a stop adds nothing twice.  Returns the rows
    that were appended (read back lazily by key).
    """
    spark = df.sparkSession
    stored = _existing(spark, path, df.schema)
    fresh = df
    if stored is not None:
        known = stored.select(*[F.col(k).alias(f"_stored_{k}") for k in keys])
        same = [F.col(k).eqNullSafe(F.col(f"_stored_{k}")) for k in keys]  # a key may hold nulls
        fresh = df.join(known, same, "left_anti")
    fresh.write.mode("append").parquet(path)
    return fresh


def stored_batches(spark: SparkSession, table: str) -> list[int]:
    """The numbers of the batches that have been written whole to a table with one folder (``batch_id=N``) for each."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    found = [int(n.removeprefix("batch_id=")) for n in names if n.startswith("batch_id=")]
    return sorted(n for n in found if finished(spark, f"{table}/batch_id={n}"))


def finished(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has run to its end (Spark marks it so)."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)
