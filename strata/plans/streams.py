"""Named streaming jobs: each streams one table under a storage root to completion and returns its sink.

Every run gets a fresh folder under the session's shared checkpoint location
(``spark.checkpoint.dir``); the stream runs with an available-now trigger, so
it processes every file present and stops.  The same functions in
``strata.streaming.jobs`` run continuously with a processing-time trigger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.analysis import input_totals
from strata.session import run_dir
from strata.sources.tables import Catalog
from strata.streaming import jobs as S


# When the clock of the timer stream starts.
TIMERS_START = dt.datetime(2025, 7, 1)


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _versions_stream(spark: SparkSession, root: str, out: str) -> str:
    cat = Catalog(spark, root)
    _finish(S.run_commit_observations(spark, root, cat.versions, out, name="observations"))
    return f"{out}/versions"


def stream_commit_observations(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "stream_commit_observations")
    return spark.read.parquet(_versions_stream(spark, root, out)).drop("batch_id")


def stream_search_documents(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalog(spark, root)
    out = run_dir(spark, "stream_search_documents")
    sink = _versions_stream(spark, root, out)
    _finish(S.run_search_documents(spark, sink, cat.datasets, cat.tag_links, cat.flow_outputs, out))
    return spark.read.parquet(f"{out}/documents")


def stream_due_flows(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalog(spark, root)
    out = run_dir(spark, "stream_due_flows")
    sink = _versions_stream(spark, root, out)
    _finish(S.run_due_flows(spark, sink, cat.flows, cat.flow_inputs, cat.versions, out))
    return S.current_firings(spark.read.parquet(f"{out}/firings"))


def stream_apply_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Records and cases of each input of the tasks that landed versions make due."""
    cat = Catalog(spark, root)
    out = run_dir(spark, "stream_apply_tasks")
    _finish(S.run_apply_tasks(
        spark, root, lambda: cat.landed_files, cat.flows, cat.flow_inputs, cat.versions, input_totals, out,
        name="landed_versions",
    ))
    return spark.read.parquet(f"{out}/task_outputs").select(
        "flow_id", "task_no", "alias", "kwargs", "data_id", "version", F.col("reason").isNull().alias("readable"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records"), "cases",
    )


def stream_ingest_payloads(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalog(spark, root)
    out = run_dir(spark, "stream_ingest_payloads")
    _finish(S.run_ingest_payloads(spark, root, cat.versions, out, name="payloads"))
    return spark.read.parquet(f"{out}/outcomes").drop("batch_id")


def stream_record_task_results(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalog(spark, root)
    out = run_dir(spark, "stream_record_task_results")
    _finish(S.run_envelope_quarantine(spark, root, out, name="task_results"))
    _finish(S.run_record_task_results(spark, root, cat.versions, out, name="task_results"))
    return spark.read.parquet(f"{out}/records").drop("batch_id")


def stream_failure_report(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalog(spark, root)
    out = run_dir(spark, "stream_failure_report")
    _finish(S.run_failure_report(spark, root, cat.flows, out, name="task_results"))
    return spark.read.parquet(f"{out}/failures")


def stream_current_versions(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset: its current version, when a poll last confirmed it, and the polls without a change since."""
    out = run_dir(spark, "stream_current_versions")
    _finish(S.run_current_versions(spark, root, Catalog(spark, root).versions, out, name="observations"))
    return S.current_versions(spark, out)


def stream_timer_flows(spark: SparkSession, root: str) -> DataFrame:
    """Every start of a timed flow while the polls came in, with the number of ticks that it stands for."""
    out = run_dir(spark, "stream_timer_flows")
    _finish(S.run_timer_flows(spark, root, Catalog(spark, root).flows, TIMERS_START, out, name="observations"))
    return spark.read.schema("flow_id string, tick timestamp, ticks long").parquet(f"{out}/firings")
