"""Batch and streaming readers for the catalog tables, always with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one catalog table stored as ``<root>/<name>.parquet``."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


class Catalog:
    """Lazy access to the tables under one storage root: ``Catalog(spark, root).versions``."""

    def __init__(self, spark: SparkSession, root: str):
        from strata.session import RECOMMENDED_CONF, ship_package

        self.spark, self.root = spark, root
        # the catalog's times are UTC; day boundaries and time text follow the session zone
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        # Python gets reply bodies a few MB at a time, however many rows that is
        batch_bytes = "spark.sql.execution.arrow.maxBytesPerBatch"
        spark.conf.set(batch_bytes, RECOMMENDED_CONF[batch_bytes])
        ship_package(spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
