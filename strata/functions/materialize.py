"""Materialising an intermediate result in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.storagelevel import StorageLevel

from strata.session import shared_dir


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it as a reliable checkpoint and return a DataFrame reading it.

    Used where one intermediate feeds several branches (so its input is read
    once) and to end the lineage of iterative plans.  The rows are persisted
    while the checkpoint is written, so they are computed a single time; the
    checkpoint lives in the shared folder named by ``spark.checkpoint.dir`` and
    survives the loss of any executor.
    """
    shared_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    cut = kept.checkpoint(eager=True)
    kept.unpersist()
    return cut
