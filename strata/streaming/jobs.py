"""Streaming forms of versioning, ingestion, run recording, firing and publishing.

Jobs that compare a row with what came before it hand each micro-batch to the
batch operator of the same name (``foreachBatch``), so a dataset that holds
most of a batch is spread over tasks there as in the batch job.  The history a
batch follows is the catalog's, kept as one row per dataset when the stream
first starts, and the versions that the stream's earlier batches appended;
snapshots of both keep what a batch reads from growing with the stream's age.

Each batch appends to its own folder of every table.  Its rows have repeatable
keys and are worked out from earlier batches only, so a batch replayed after a
crash adds just the rows still missing: nothing is lost or repeated, and a
second stream may follow the ``versions`` table.

Jobs that look at rows one by one append through Spark's file sink.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from strata.functions.materialize import materialize
from strata.operators import analysis, ingest, lineage, staleness
from strata.operators import versions as V
from strata.operators.flows import flow_input_arrays, flow_tasks
from strata.operators.search import dataset_documents, document_columns
from strata.schemas import OBSERVATIONS, PAYLOADS, TASK_RESULTS, VERSIONS
from strata.sources.sinks import append_new, finished, stored_batches

VERSION_ROWS = T.StructType([
    T.StructField("data_id", T.StringType()), T.StructField("version", T.IntegerType()),
    T.StructField("seq", T.LongType()), T.StructField("checksum", T.StringType()),
    T.StructField("created_at", T.TimestampType()), T.StructField("file_name", T.StringType()),
    T.StructField("file_type", T.StringType()), T.StructField("size", T.LongType()),
    T.StructField("encoding", T.StringType()),
])

# What a later batch needs to know of a dataset's history.
HEAD_COLUMNS = ["data_id", "version", "seq", "version_id", "checksum", "created_at"]

# (table, its rows of this batch, key columns)
BatchTable = tuple[str, DataFrame, list[str]]


def _static(spark: SparkSession, path: str, build: Callable[[], DataFrame], keys: list[str]) -> DataFrame:
    """The side of a stream that stays as it was at the first start: written then, completed if that was cut short."""
    if not finished(spark, path):
        append_new(build(), path, keys)
    return spark.read.parquet(path)


def _heads(versions: DataFrame) -> DataFrame:
    """One row per dataset in the versions layout: its head, with the highest stored position."""
    return V.stored_heads(versions).select(
        "data_id", F.col("head_version").alias("version"), F.col("stored_seq").alias("seq"),
        F.col("head_version_id").alias("version_id"), F.col("head_checksum").alias("checksum"),
        F.col("head_created_at").alias("created_at"),
    )


def _earlier(spark: SparkSession, table: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """What the batches before ``batch_id`` appended to a table."""
    with_batch = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    try:
        rows = spark.read.schema(with_batch).parquet(table)
    except AnalysisException:  # the first batch
        return spark.createDataFrame([], schema)
    return rows.filter(F.col("batch_id") < batch_id).drop("batch_id")


BATCHES_PER_SNAPSHOT = 20


def _kept_state(spark: SparkSession, first: DataFrame, table: str, batch_id: int, reduce: Callable[[DataFrame], DataFrame],
                batches_per_snapshot: int) -> DataFrame:
    """What the batches before ``batch_id`` left of a table: ``reduce`` keeps what later batches need, one row per key.

    ``first`` is the state before any batch.  Every ``batches_per_snapshot`` batches the state is written to
    ``<table>_snapshots``; a batch reads the last snapshot and the rows appended since, however old the stream is.
    """
    def since(last: int, before: int) -> DataFrame:
        rows = first if last < 0 else spark.read.schema(first.schema).parquet(f"{snapshots}/batch_id={last}")
        for n in range(max(last, 0), before):
            if finished(spark, f"{table}/batch_id={n}"):
                rows = rows.unionByName(spark.read.schema(first.schema).parquet(f"{table}/batch_id={n}"))
        return rows

    snapshots = f"{table}_snapshots"
    last = max((n for n in stored_batches(spark, snapshots) if n <= batch_id), default=-1)
    due = batch_id - batch_id % batches_per_snapshot
    if due > max(last, 0):
        append_new(reduce(since(last, due)), f"{snapshots}/batch_id={due}", [first.columns[0]])
        last = due
    return since(last, batch_id)


def _start_batches(stream: DataFrame, out_dir: str, name: str, step: Callable[[DataFrame, int], list[BatchTable]],
                   available_now: bool, processing_time: str | None = None):
    """Start ``stream``; ``step(batch, batch_id)`` gives the tables of a batch, appended in its order."""
    def write(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        try:
            for table, rows, keys in step(kept, batch_id):
                append_new(rows, f"{out_dir}/{table}/batch_id={batch_id}", keys)
        finally:
            kept.unpersist()

    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{out_dir}/checkpoints/{name}")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()


def _start(df: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
           processing_time: str | None = None):
    w = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start(sink)


def _source(spark: SparkSession, location: str, schema: T.StructType, name: str | None, max_files: int | None):
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if name:  # the table may be one file or a folder of files; Spark streams either only by a pattern
        location = f"{location.rstrip('/')}/{{{name}.parquet}}"
    return reader.parquet(location)


def run_commit_observations(
    spark: SparkSession, source: str, versions: DataFrame, out_dir: str, name: str | None = None,
    max_files: int | None = None, available_now: bool = True, batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
):
    """Start the versioning stream: ``source`` folder of observation files → ``out_dir/versions``."""
    stored = _static(spark, f"{out_dir}/heads", lambda: _heads(versions), ["data_id"])

    def step(batch: DataFrame, batch_id: int) -> list[BatchTable]:
        history = _kept_state(spark, stored, f"{out_dir}/versions", batch_id, _heads, batches_per_snapshot)
        return [("versions", V.commit_observations(history, batch), ["data_id", "version"])]

    return _start_batches(_source(spark, source, OBSERVATIONS, name, max_files), out_dir, "versions", step, available_now)


def _new_versions(spark: SparkSession, sink: str, max_files: int | None = None) -> DataFrame:
    """The versions that another stream appends to ``sink``, batch folder by batch folder."""
    schema = T.StructType(VERSION_ROWS.fields + [T.StructField("batch_id", T.LongType())])
    return _source(spark, sink, schema, None, max_files).drop("batch_id")


CURRENT_VERSIONS = T.StructType([
    T.StructField("data_id", T.StringType()), T.StructField("version", T.IntegerType()),
    T.StructField("checksum", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("checked_at", T.TimestampType()), T.StructField("unchanged_polls", T.LongType()),
    T.StructField("last_seq", T.LongType()),
])


def _newest_rows(rows: DataFrame) -> DataFrame:
    """Each dataset's row of the latest batch."""
    others = [f.name for f in CURRENT_VERSIONS.fields if f.name != "data_id"]
    return rows.groupBy("data_id").agg(F.max(F.struct("batch_id", *others)).alias("_r")).select(
        "data_id", *[F.col(f"_r.{c}").alias(c) for c in others])


def _current_rows(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """The latest whole snapshot and the rows that batches changed since, as the batches before ``before`` left them."""
    last = (before if before is not None else 1 << 62) - 1
    at = max((n for n in stored_batches(spark, f"{out_dir}/snapshots") if n <= last), default=None)
    if at is None:
        return spark.createDataFrame([], CURRENT_VERSIONS)
    later = [n for n in stored_batches(spark, f"{out_dir}/changes") if at < n <= last]
    rows = spark.read.schema(CURRENT_VERSIONS).parquet(f"{out_dir}/snapshots/batch_id={at}").withColumn("batch_id", F.lit(at))
    for n in later:
        changed = spark.read.schema(CURRENT_VERSIONS).parquet(f"{out_dir}/changes/batch_id={n}")
        rows = rows.unionByName(changed.withColumn("batch_id", F.lit(n)))
    return _newest_rows(rows) if later else rows.drop("batch_id")


def current_versions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table that ``run_current_versions`` keeps, whole at any time while the stream runs."""
    return _current_rows(spark, out_dir).drop("last_seq")


def updated_versions(current: DataFrame, polls: DataFrame) -> DataFrame:
    """The rows of ``current`` that a batch of polls changes, and those of datasets not seen before."""
    heads = current.join(polls.select("data_id").distinct(), "data_id", "left_semi")
    # the comparison follows the current version and the last poll taken, whose contents are the same
    history = heads.select(
        "data_id", F.coalesce("version", F.lit(0)).alias("version"), F.col("last_seq").alias("seq"),
        F.lit(None).cast("string").alias("version_id"), "checksum", F.lit(None).cast("timestamp").alias("created_at"))
    taken = V.observation_changes(history, polls.select("data_id", "seq", "checksum", "received_at"))
    by_version = taken.groupBy("data_id", "version").agg(
        F.max(F.when(F.col("changed"), F.struct("seq", "checksum"))).alias("made"), F.count_if(~F.col("changed")).alias("repeats"),
        F.max(F.struct("seq", "received_at")).alias("last"))
    newest = by_version.groupBy("data_id").agg(
        F.max_by(F.struct("version", "made", "repeats"), F.coalesce("version", F.lit(0))).alias("n"), F.max("last").alias("last"))
    made = F.col("n.made").isNotNull()
    return newest.join(heads, "data_id", "left").select(
        "data_id", F.when(made, F.col("n.version")).otherwise(F.col("version")).alias("version"),
        F.when(made, F.col("n.made.checksum")).otherwise(F.col("checksum")).alias("checksum"),
        F.when(made, F.col("n.made.seq")).otherwise(F.col("seq")).alias("seq"), F.col("last.received_at").alias("checked_at"),
        (F.col("n.repeats") + F.when(made, 0).otherwise(F.coalesce("unchanged_polls", F.lit(0)))).alias("unchanged_polls"),
        F.col("last.seq").alias("last_seq"))


def run_current_versions(
    spark: SparkSession, source: str, versions: DataFrame, out_dir: str, name: str | None = None,
    max_files: int | None = None, available_now: bool = True, batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
):
    """Keep one row per dataset as polls arrive: current version, last check, and polls without a change since.

    Each batch appends only the rows it changed to ``changes``; every ``batches_per_snapshot`` batches the whole table
    goes to ``snapshots``.  A batch reads one snapshot and the few changes after it, however long the stream has run.
    Polls at or below the last one taken of their dataset are replays and are skipped.  Read the table with
    :func:`current_versions`.
    """
    def first() -> DataFrame:
        heads = V.latest_versions(versions, ["checksum"]).join(
            versions.groupBy("data_id").agg(F.max("seq").alias("last_seq")), "data_id")
        return heads.select("data_id", "version", "checksum", "seq", F.lit(None).cast("timestamp").alias("checked_at"),
                            F.lit(0).cast("long").alias("unchanged_polls"), "last_seq")

    _static(spark, f"{out_dir}/snapshots/batch_id=-1", first, ["data_id"])

    def step(batch: DataFrame, batch_id: int) -> list[BatchTable]:
        current = _current_rows(spark, out_dir, batch_id)
        changed = materialize(updated_versions(current, batch))
        if (batch_id + 1) % batches_per_snapshot:
            return [("changes", changed, ["data_id"])]
        kept = current.join(changed.select("data_id"), "data_id", "left_anti")
        return [("snapshots", kept.unionByName(changed), ["data_id"])]

    return _start_batches(_source(spark, source, OBSERVATIONS, name, max_files), out_dir, "current_versions", step, available_now)


TICKS = T.StructType([
    T.StructField("flow_id", T.StringType()), T.StructField("tick", T.TimestampType()), T.StructField("ticks", T.LongType()),
])


def run_timer_flows(
    spark: SparkSession, source: str, flows: DataFrame, starts_at: dt.datetime, out_dir: str, name: str | None = None,
    max_files: int | None = None, available_now: bool = True,
):
    """Fire INGESTION and TIMER flows at every tick of their timers → ``out_dir/firings`` (flow_id, tick, ticks).

    Time is what the polls say: the clock starts at ``starts_at`` and then shows the latest ``received_at``.  Ticks
    missed before the start fire once for all of them, at the last; later ones fire each.  The clock is the only state,
    one row a batch, so polls neither move nor cancel ticks, and a restart goes on where the last whole batch ended.
    """
    timers = _static(spark, f"{out_dir}/timers", lambda: staleness.timed_flows(flows), ["flow_id"])
    start = F.lit(starts_at).cast("timestamp")

    def step(batch: DataFrame, batch_id: int) -> list[BatchTable]:
        earlier = [n for n in stored_batches(spark, f"{out_dir}/clock") if n < batch_id]
        stopped = spark.read.parquet(f"{out_dir}/clock/batch_id={max(earlier)}").first().at if earlier else None
        before = start if stopped is None else F.timestamp_micros(F.lit(stopped))
        seen = batch.agg(F.max("received_at").alias("seen")).where("seen IS NOT NULL")
        shown = seen.select(F.unix_micros(F.greatest("seen", before)).alias("at")).first()
        if shown is None:  # no polls, so no time has passed
            return [("firings", spark.createDataFrame([], TICKS), ["flow_id", "tick"])]
        fired = staleness.ticks_between(timers, before, F.timestamp_micros(F.lit(shown.at))).withColumn("ticks", F.lit(1).cast("long"))
        if stopped is None:
            missed = staleness.overdue_flows(timers, start)
            fired = fired.unionByName(missed.select("flow_id", F.col("last_tick").alias("tick"), F.col("ticks_missed").alias("ticks")))
        return [("firings", fired, ["flow_id", "tick"]), ("clock", spark.createDataFrame([(shown.at,)], "at long"), ["at"])]

    return _start_batches(_source(spark, source, OBSERVATIONS, name, max_files), out_dir, "timers", step, available_now)


def run_search_documents(
    spark: SparkSession, versions_sink: str, datasets: DataFrame, tag_links: DataFrame, flow_outputs: DataFrame,
    out_dir: str, available_now: bool = True,
):
    """Publish a document for every version the versioning stream appends to ``versions_sink``."""
    docs = _static(spark, f"{out_dir}/dataset_docs", lambda: dataset_documents(datasets, tag_links, flow_outputs),
                   ["data_id"])
    joined = _new_versions(spark, versions_sink).join(docs, "data_id")
    cols = [c for c in document_columns(joined)]
    out = joined.select(*cols).drop("visible_to").select(
        "data_id", "version", "subject", "name", "description", "created_by", "tags", "source", "checksum",
        "file_size", "created", "url",
    )
    return _start(out, f"{out_dir}/documents", f"{out_dir}/checkpoints/documents", available_now)


FIRINGS = T.StructType([
    T.StructField("flow_id", T.StringType()), T.StructField("policy", T.IntegerType()),
    T.StructField("fired_at", T.TimestampType()),
])


def fired_flows(flows: DataFrame, firings: DataFrame) -> DataFrame:
    """Flows with each earlier firing counted as an execution, so that only later changes make them due again."""
    last = firings.groupBy("flow_id").agg(F.max("fired_at").alias("_at"), F.lit(True).alias("_fired"))
    # a flow fired on inputs without any time has run all the same: every time is later than that
    at = F.when(F.col("_fired"), F.coalesce(F.greatest("last_executed", "_at"), F.timestamp_seconds(F.lit(0))))
    return flows.join(last, "flow_id", "left").withColumn("last_executed", F.coalesce(at, "last_executed")).select(
        *flows.columns
    )


def run_due_flows(
    spark: SparkSession, versions_sink: str, flows: DataFrame, flow_inputs: DataFrame, versions: DataFrame,
    out_dir: str, available_now: bool = True, max_files: int | None = None, batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
):
    """Fire ANY/ALL flows as the versioning stream commits new versions of their inputs → ``out_dir/firings``.

    A firing moves the flow's last execution to its newest input, so an ALL flow waits until every input has changed
    again.
    """
    stored = _static(spark, f"{out_dir}/firing_heads", lambda: _heads(versions), ["data_id"])

    def step(batch: DataFrame, batch_id: int) -> list[BatchTable]:
        arrived = batch.withColumn("version_id", F.lit(None).cast("string")).select(*HEAD_COLUMNS)
        seen = _kept_state(spark, stored, f"{out_dir}/input_versions", batch_id, _heads, batches_per_snapshot)
        none = spark.createDataFrame([], FIRINGS)
        fired = _kept_state(spark, none, f"{out_dir}/firings", batch_id, current_firings, batches_per_snapshot)
        due = staleness.fired_by_batch(fired_flows(flows, fired), flow_inputs, seen, arrived)
        return [("input_versions", _heads(arrived), ["data_id"]), ("firings", due, ["flow_id"])]

    return _start_batches(_new_versions(spark, versions_sink, max_files), out_dir, "firings", step, available_now)


def run_apply_tasks(
    spark: SparkSession, source: str, read_files: Callable[[], DataFrame], flows: DataFrame, flow_inputs: DataFrame,
    versions: DataFrame, fn: analysis.FrameFunction, out_dir: str, name: str | None = None,
    max_files: int | None = None, available_now: bool = True,
):
    """Run the tasks of the flows that newly landed versions make due, on the exact records of their inputs.

    Tables under ``out_dir``: ``task_outputs`` (one row per task and input, with the reason if it could not be read) and
    ``firings``.  ``read_files`` opens the landing store anew for each batch, since files land while the stream runs.
    ``fn`` is described at ``analysis.apply_tasks_landed``.
    """
    stored = _static(spark, f"{out_dir}/heads", lambda: _heads(versions), ["data_id"])
    sweeps = flow_tasks(flows).join(flow_input_arrays(flow_inputs), "flow_id")

    def step(batch: DataFrame, batch_id: int) -> list[BatchTable]:
        landed = _earlier(spark, f"{out_dir}/landed", batch_id, VERSIONS)
        none = spark.createDataFrame([], FIRINGS)
        fired = _kept_state(spark, none, f"{out_dir}/firings", batch_id, current_firings, BATCHES_PER_SNAPSHOT)
        before = stored.unionByName(landed.select(*HEAD_COLUMNS))
        due = materialize(staleness.fired_by_batch(fired_flows(flows, fired), flow_inputs, before, batch))
        outputs = analysis.apply_tasks_landed(
            sweeps.join(due, "flow_id", "left_semi"), before.unionByName(batch.select(*HEAD_COLUMNS)),
            landed.unionByName(batch), read_files(), fn,
        )
        return [("landed", batch, ["version_id"]), ("task_outputs", outputs, ["flow_id", "task_no", "alias"]),
                ("firings", due, ["flow_id"])]

    arrived = _source(spark, source, VERSIONS, name, max_files).dropDuplicates(["version_id"])
    return _start_batches(arrived, out_dir, "task_outputs", step, available_now)


def current_firings(firings: DataFrame) -> DataFrame:
    """The latest firing of each flow."""
    last = firings.groupBy("flow_id").agg(F.max(F.struct("fired_at", "policy")).alias("f"))
    return last.select("flow_id", "f.policy", "f.fired_at")


def run_ingest_payloads(
    spark: SparkSession, source: str, versions: DataFrame, out_dir: str, name: str | None = None,
    max_files: int | None = None, available_now: bool = True, batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
):
    """Ingest landing replies as a stream: land bodies, append versions, quarantine failures, record outcomes.

    Tables under ``out_dir``: ``landing``, ``versions``, ``payload_failures`` and ``outcomes``.  Replies of a dataset
    follow each other batch by batch, and by ``fetch_id`` within one; a reply sent again is skipped.
    """
    stored = _static(spark, f"{out_dir}/heads", lambda: _heads(versions), ["data_id"])

    def step(batch: DataFrame, batch_id: int) -> list[BatchTable]:
        history = _kept_state(spark, stored, f"{out_dir}/versions", batch_id, _heads, batches_per_snapshot)
        described = materialize(ingest.descriptors(batch))
        failed = described.filter(F.col("reason").isNotNull()).select("fetch_id", "data_id", "reason", "fetched_at")
        return [
            ("landing", ingest.landing_rows(batch), ["file_name"]),
            ("versions", ingest.payload_versions(described, history), ["version_id"]),
            ("payload_failures", failed, ["fetch_id"]),
            ("outcomes", ingest.payload_outcomes(described, history), ["fetch_id"]),
        ]

    replies = _source(spark, source, PAYLOADS, name, max_files).dropDuplicates(["fetch_id"])
    return _start_batches(replies, out_dir, "outcomes", step, available_now)


def run_failure_report(
    spark: SparkSession, source: str, flows: DataFrame, out_dir: str, name: str | None = None,
    max_files: int | None = None, available_now: bool = True,
):
    """Emit one failure notice per failed run, however often its envelope is delivered."""
    owners = _static(
        spark, f"{out_dir}/owners",
        lambda: flows.select("flow_id", F.when(F.col("email") != "", F.col("email")).alias("email")),
        ["flow_id"],
    )
    env = _source(spark, source, TASK_RESULTS, name, max_files)
    failed = env.filter(F.col("status") == lineage.FAILED).select(
        "run_id", "flow_id", "endpoint", "function_id", "error", "submitted_at"
    ).dropDuplicates(["run_id"])
    out = failed.join(owners, "flow_id", "left").select(
        "run_id", "flow_id", "email", "endpoint", "function_id", "error", "submitted_at"
    )
    return _start(out, f"{out_dir}/failures", f"{out_dir}/checkpoints/failures", available_now)


def _valid_envelopes(env: DataFrame) -> DataFrame:
    """Succeeded envelopes without violations, checked row by row (no aggregation, stream-safe)."""
    from strata.functions.columns import is_integer_text, is_task_time

    bad_in = F.when(F.col("input_data").isNull(), F.lit(True)).otherwise(
        F.exists(F.map_values("input_data"), lambda r: r["id"].isNull())
    )
    bad_out = F.exists(
        F.coalesce(F.map_values("output_data"), F.array()),
        lambda o: o["id"].isNull() | o["file_bn"].isNull()
        | (o["size"].isNotNull() & ~is_integer_text(o["size"]))
        | (o["created_at"].isNotNull() & ~is_task_time(o["created_at"])),
    )
    return env.filter((F.col("status") == lineage.SUCCEEDED) & ~bad_in & ~F.coalesce(bad_out, F.lit(False)))


def run_record_task_results(
    spark: SparkSession, source: str, versions: DataFrame, out_dir: str, name: str | None = None,
    max_files: int | None = None, available_now: bool = True,
):
    """Record returned runs as a stream: append the versions they create, their links and the runs.

    Tables under ``out_dir``: ``versions``, ``records`` (one row per run, role and
    alias) and ``runs``.  Invalid envelopes go to ``envelope_violations`` through
    ``run_envelope_quarantine``.  Runs may finish in any order; each is recorded once.
    """
    stored = _static(
        spark, f"{out_dir}/history", lambda: versions.select(*HEAD_COLUMNS, "file_name", "encoding"), ["version_id"]
    )

    def step(batch: DataFrame, batch_id: int) -> list[BatchTable]:
        made = _earlier(spark, f"{out_dir}/versions", batch_id, versions.schema)
        history = stored.select(*HEAD_COLUMNS).unionByName(made.select(*HEAD_COLUMNS))
        ins, outs = lineage.recorded_runs(batch, stored, history)
        outs = materialize(outs)
        return [
            ("versions", lineage.new_run_versions(outs, history), ["version_id"]),
            ("records", lineage.run_rows(ins, outs), ["run_id", "role", "alias"]),
            ("runs", batch.select("run_id", "flow_id"), ["run_id"]),
        ]

    returned = _valid_envelopes(_source(spark, source, TASK_RESULTS, name, max_files)).dropDuplicates(["run_id"])
    return _start_batches(returned, out_dir, "records", step, available_now)


def run_envelope_quarantine(
    spark: SparkSession, source: str, out_dir: str, name: str | None = None, max_files: int | None = None,
    available_now: bool = True,
):
    """Quarantine every violation of the envelopes as they arrive, each (run, path) once."""
    env = _source(spark, source, TASK_RESULTS, name, max_files)
    bad = lineage.envelope_violations(env)
    return _start(bad, f"{out_dir}/envelope_violations", f"{out_dir}/checkpoints/envelope_violations", available_now)
