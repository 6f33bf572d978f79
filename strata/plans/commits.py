"""Jobs that write: they read the catalog under ``root`` and append their results to tables under ``store``.

Tables are Parquet folders ``<store>/<name>.parquet``; ``root`` and ``store``
are usually the same storage root.  Every row written has a key derived from
its input (version ids from dataset and arrival, flow ids from request ids,
landing names from fetch ids), and every append first removes keys already
stored, so a job that is stopped and run again adds nothing twice.

Nothing is rewritten in place: a flow's execution time moves by appending to
``flow_executions`` and a search document is replaced by appending a newer
one; readers derive the current state (``current_flows``,
``current_documents``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from strata.functions.materialize import materialize
from strata.operators import cascade, catalog, file_drop, ingest, landed, lineage, record_checks, search, staleness
from strata.operators import flows as flow_ops
from strata.operators import versions as V
from strata.schemas import TABLES
from strata.sources.sinks import append_new, finished, stored_batches
from strata.sources.tables import Catalog, table_path


def _path(store: str, name: str) -> str:
    return table_path(store, name)


# Tables whose files are sorted on write, so readers of one dataset skip row groups by min/max statistics.
SORT_KEYS = {"versions": ["data_id", "version"], "observations": ["data_id", "seq"], "tag_links": ["data_id"]}


def _append(df: DataFrame, store: str, name: str, keys: list[str]) -> None:
    if name in TABLES:
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in TABLES[name].fields])
    if name in SORT_KEYS:
        df = df.sortWithinPartitions(*SORT_KEYS[name])
    append_new(df, _path(store, name), keys)


def commit_poll_log(spark: SparkSession, root: str, store: str) -> None:
    """Append the poll log's new versions and report the unchanged polls with the version they repeat.

    ``committed_polls`` is written last and says up to which poll each dataset's log has been committed.  Later polls
    are compared with the history without their own versions, so those that a stopped run has appended neither hide
    polls nor move numbers.
    """
    c = Catalog(spark, root)
    observations = c.observations
    try:
        done = spark.read.parquet(_path(store, "committed_polls")).groupBy("data_id").agg(F.max("seq").alias("_done"))
        observations = observations.join(done, "data_id", "left").filter("_done IS NULL OR seq > _done").drop("_done")
    except AnalysisException:  # nothing has been committed yet
        pass
    versions = _without(c.versions, observations.select(V.version_id_for("data_id", "seq").alias("version_id")))
    new = materialize(V.as_version_rows(V.commit_observations(versions, observations)))
    _append(V.unchanged_observations(versions, observations), store, "unchanged_observations", ["data_id", "seq"])
    _append(new, store, "versions", ["version_id"])
    append_new(observations.groupBy("data_id").agg(F.max("seq").alias("seq")), _path(store, "committed_polls"),
               ["data_id", "seq"])


def register_datasets(spark: SparkSession, root: str, store: str, as_of: dt.datetime | None = None) -> None:
    """Append accepted registration requests as datasets, their tags as links, and rejects with a reason."""
    c = Catalog(spark, root)
    reg = catalog.register_dataset_requests(c.dataset_requests)
    rows = reg.filter("accepted").select(
        *catalog.DATASET_FIELDS, F.coalesce(F.lit(as_of).cast("timestamp"), F.col("submitted_at")).alias("registered_at")
    )
    _append(reg.filter(~F.col("accepted")).select("request_id", "reason", "submitted_at"), store,
            "dataset_request_rejects", ["request_id"])
    _append(catalog.requested_tags(reg, c.tag_links), store, "tag_links", ["data_id", "tag_id"])
    _append(rows, store, "datasets", ["data_id"])


def register_flows(spark: SparkSession, root: str, store: str) -> None:
    """Append new flows, their output datasets, both edge sets, unseen functions and rejected requests."""
    c = Catalog(spark, root)
    out = flow_ops.registration_outcomes(c.flow_requests, c.flows, c.datasets)
    flows = flow_ops.registered_flow_rows(c.flow_requests, out)
    datasets, inputs, outputs = flow_ops.registered_edges(c.flow_requests, out)
    functions = flow_ops.new_functions(
        c.flow_requests.join(out.filter(F.col("outcome") == "registered").select("request_id"), "request_id"),
        c.flows,
    )
    _append(out.filter(F.col("outcome") == "rejected").select("request_id", "reason"), store,
            "flow_request_rejects", ["request_id"])
    # tags sent with a flow request label the datasets the new flow writes
    tagged = outputs.join(
        flow_ops.registered_flow_rows(c.flow_requests, out).select("flow_id").join(
            out.select("flow_id", "request_id"), "flow_id"
        ).join(c.flow_requests.select("request_id", "tags"), "request_id"),
        "flow_id",
    ).select("data_id", "tags", F.lit(True).alias("accepted"))
    _append(catalog.requested_tags(tagged, c.tag_links), store, "tag_links", ["data_id", "tag_id"])
    _append(functions, store, "functions", ["function_id"])
    _append(datasets, store, "datasets", ["data_id"])
    _append(inputs, store, "flow_inputs", ["flow_id", "alias"])
    _append(outputs, store, "flow_outputs", ["flow_id", "data_id"])
    _append(flows, store, "flows", ["flow_id"])


def _unprocessed_payloads(spark: SparkSession, payloads: DataFrame, store: str) -> DataFrame:
    """Replies not yet handled by an earlier ingestion run (neither recorded as a run nor as a failure)."""
    seen = []
    for name, col, cond in (("runs", "run_id", F.col("kind") == "ingestion"), ("payload_failures", "fetch_id", None)):
        try:
            t = spark.read.parquet(_path(store, name))
        except Exception:
            continue
        t = t.filter(cond) if cond is not None else t
        seen.append(t.select(F.col(col).alias("fetch_id")))
    for s in seen:
        payloads = payloads.join(s, "fetch_id", "left_anti")
    return payloads


def _without(versions: DataFrame, own_ids: DataFrame) -> DataFrame:
    """The history before a batch: without versions that an earlier, stopped run of the same batch has appended.

    Every table of the batch is worked out from it, so a rerun, or a later step of the same run, numbers alike.
    """
    return versions.join(own_ids.select("version_id").distinct(), "version_id", "left_anti").select(*versions.columns)


def ingest_replies(spark: SparkSession, root: str, store: str) -> None:
    """Land accepted bodies, then append their new versions, the failures, and one ingestion run each.

    The runs are written last: they mark replies as handled, so a job stopped
    before them handles the same replies again and the keyed appends add
    nothing twice.
    """
    c = Catalog(spark, root)
    payloads = _unprocessed_payloads(spark, c.payloads, store)
    own = payloads.select(V.version_id_for("data_id", F.lit("fetch"), "fetch_id").alias("version_id"))
    versions = _without(c.versions, own)
    outcomes = materialize(ingest.ingest_sources(payloads, versions))
    append_new(ingest.landing_rows(payloads), _path(store, "landing"), ["file_name"])
    _append(ingest.ingestion_versions(payloads, versions), store, "versions", ["version_id"])
    accepted = outcomes.filter(F.col("outcome") != "failed")
    _append(accepted.select(F.col("fetch_id").alias("run_id"), "data_id", "version"), store, "run_outputs",
            ["run_id", "data_id"])
    fails = ingest.ingest_failure_report(payloads, c.flows, c.flow_outputs)
    _append(fails, store, "payload_failures", ["fetch_id"])
    runs = accepted.join(ingest.ingestion_flows(c.flows, c.flow_outputs).select("data_id", "flow_id"), "data_id", "left")
    _append(runs.select(F.col("fetch_id").alias("run_id"), "flow_id", F.lit("ingestion").alias("kind")), store,
            "runs", ["run_id", "kind"])


def _changed_files(names: DataFrame, taken: DataFrame) -> DataFrame:
    """The files that no earlier run has taken as they are now."""
    last = taken.groupBy("path").agg(F.max(F.struct("batch_id", "changed_at")).alias("_last"))
    same = F.col("_last").isNotNull() & F.col("_last.changed_at").eqNullSafe(F.col("changed_at"))
    return names.join(last, "path", "left").filter(~same).select(*names.columns)


def ingest_dropped_files(spark: SparkSession, folder: str, root: str, store: str) -> None:
    """Commit the files of ``folder`` that are new or rewritten since the last run, keeping a copy of each new version.

    ``taken_files`` lists what each run took and is written last, so a stopped run is done again under its own number
    and gives the same versions.
    """
    c = Catalog(spark, root)
    log = _path(store, "taken_files")
    run = max(stored_batches(spark, log), default=-1) + 1
    names = file_drop.dropped_files(spark, folder).select("path", "changed_at")
    if run:
        names = _changed_files(names, spark.read.parquet(log).filter(F.col("batch_id") < run))
    names = materialize(names)
    if names.isEmpty():
        return
    since = names.agg(F.min(F.unix_micros("changed_at"))).first()[0]
    files = file_drop.dropped_files(spark, folder, since).join(names.select("path"), "path", "left_semi")
    described = materialize(file_drop.describe_files(files))
    own = described.select(V.version_id_for("data_id", F.lit("file"), "path", F.lit(run)).alias("version_id"))
    versions = _without(c.versions, own)
    outcomes = materialize(file_drop.file_outcomes(described, versions))
    made = outcomes.filter(F.col("outcome") == "new_version").select("path")
    append_new(files.join(made, "path", "left_semi").select(
        F.col("number").alias("fetch_id"), file_drop.landed_file_name("path", "file_format", run).alias("file_name"),
        F.md5("body").alias("checksum"), F.octet_length("body").cast("bigint").alias("size"), "data_id", "body",
    ), _path(store, "landing"), ["file_name"])
    _append(file_drop.file_versions(outcomes, described, versions, run), store, "versions", ["version_id"])
    failed = outcomes.filter(F.col("outcome") == "failed").select("path", F.lit(run).alias("run"), "data_id", "reason")
    append_new(failed, _path(store, "file_failures"), ["path", "run"])
    append_new(described.select("path", "changed_at"), f"{log}/batch_id={run}", ["path"])


def record_runs(spark: SparkSession, root: str, store: str) -> None:
    """Record returned runs: quarantine bad envelopes, append versions, runs and links, re-check dependants.

    Runs already in ``runs`` are skipped, so a redelivered or replayed batch records nothing twice.
    """
    c = Catalog(spark, root)
    try:
        done = spark.read.parquet(_path(store, "runs")).filter(F.col("kind") == "analysis").select("run_id")
        results = c.task_results.join(done, "run_id", "left_anti")
    except Exception:
        results = c.task_results
    outputs = results.select("run_id", F.explode("output_data").alias("alias", "o"))
    own = outputs.select(V.version_id_for("o.id", F.lit("run"), "run_id", "alias").alias("version_id"))
    versions = _without(c.versions, own)
    _append(lineage.envelope_violations(results), store, "envelope_violations", ["run_id", "path"])
    ins, outs = lineage.recorded_runs(results, versions)
    outs = materialize(outs)
    new_versions = lineage.new_run_versions(outs, versions)
    # flows to re-check: every reader of a dataset that got a new version, keyed by that version
    recheck = c.flow_inputs.select("flow_id", "data_id").distinct().join(
        new_versions.select("data_id", "version"), "data_id"
    )
    _append(recheck, store, "rechecks", ["flow_id", "data_id", "version"])
    _append(ins.select("run_id", "data_id", "version", "found"), store, "run_inputs", ["run_id", "data_id"])
    _append(outs.select("run_id", "data_id", "version", F.col("changed").alias("created")), store, "run_outputs",
            ["run_id", "data_id"])
    _append(new_versions, store, "versions", ["version_id"])
    runs = lineage.counted_envelopes(results).select("run_id", "flow_id").distinct()
    _append(runs.withColumn("kind", F.lit("analysis")), store, "runs", ["run_id", "kind"])


def _executed_flows(c: Catalog, store: str) -> DataFrame:
    """The flows with the executions that earlier jobs have recorded."""
    try:
        return current_flows(c.flows, c.spark.read.parquet(_path(store, "flow_executions")))
    except AnalysisException:  # nothing has been recorded yet
        return c.flows


def run_cascade(spark: SparkSession, root: str, store: str, fn: cascade.WaveFunction = cascade.greatest_value) -> None:
    """Run every analysis that newly landed versions set off; append the versions they make and the runs with their exact inputs.

    Each wave is stored when it is done, and a job stopped and run again goes on after the last one stored: a flow of
    an earlier wave does not run twice.  ``cascaded_versions`` lists the landed versions followed so far and is
    written last.  New versions, and executions, get the time of the newest version followed.
    """
    c = Catalog(spark, root)
    log = _path(store, "cascaded_versions")
    run = max(stored_batches(spark, log), default=-1) + 1
    landed_versions, results = c.landed_versions, None
    if run:
        landed_versions = landed_versions.join(spark.read.parquet(log).filter(F.col("batch_id") < run), "version_id", "left_anti")
        results = _cascade_results(spark, store, run)
    if landed_versions.isEmpty():
        return

    def keep(name: str, wave: int, keys: list[str], build: Callable[[], DataFrame]) -> DataFrame:
        path = f"{_path(store, name)}/batch_id={run}/step={wave}"
        if not finished(spark, path):
            append_new(build(), path, keys)
        return spark.read.parquet(path)

    fresh = keep("cascade_starts", 0, ["version_id"], lambda: landed_versions.select("version_id", "data_id", "created_at"))
    outcomes = cascade.cascade_new_versions(
        _executed_flows(c, store), c.flow_inputs, c.flow_outputs, c.versions, c.landed_versions, c.landed_files, fn, fresh, results, keep)
    at = F.timestamp_micros(F.lit(fresh.agg(F.coalesce(F.max(F.unix_micros("created_at")), F.lit(0))).first()[0]))
    ran = outcomes.filter(F.col("outcome").isin("new_version", "unchanged")).withColumn("run_id", F.xxhash64("flow_id", F.lit(run)))
    made = ran.filter(F.col("outcome") == "new_version").select(
        V.version_id_for("data_id", F.lit("cascade"), "flow_id", F.lit(run)).alias("version_id"), "data_id", "version",
        F.md5(F.coalesce(F.col("result").cast("string"), F.lit(""))).alias("checksum"), at.alias("created_at"))
    history = _without(c.versions, made).unionByName(c.landed_versions)
    missing = [F.lit(None).alias(f.name) for f in TABLES["versions"].fields if f.name not in (*made.columns, "seq")]
    _append(V.arrival_seq(made.select("*", *missing), history), store, "versions", ["version_id"])
    runs = ran.select("run_id", "flow_id").distinct()
    if not runs.isEmpty():
        read = spark.read.parquet(f"{_path(store, 'cascade_inputs')}/batch_id={run}").join(runs, "flow_id")
        _append(read.select("run_id", "data_id", "version", F.coalesce("found", F.lit(False)).alias("found")).distinct(), store,
                "run_inputs", ["run_id", "data_id", "version"])
    _append(ran.select("run_id", "data_id", "version", (F.col("outcome") == "new_version").alias("created")), store, "run_outputs",
            ["run_id", "data_id"])
    append_new(runs.select("flow_id", at.alias("executed_at")), _path(store, "flow_executions"), ["flow_id", "executed_at"])
    _append(runs.withColumn("kind", F.lit("cascade")), store, "runs", ["run_id", "kind"])
    append_new(fresh.select("version_id"), f"{log}/batch_id={run}", ["version_id"])


def _cascade_results(spark: SparkSession, store: str, before: int) -> DataFrame | None:
    """The versions that cascades before number ``before`` made, each with the result it holds."""
    try:
        outcomes = spark.read.parquet(_path(store, "cascade_outcomes"))
    except AnalysisException:  # none of them set off a flow
        return None
    return outcomes.filter((F.col("batch_id") < before) & (F.col("outcome") == "new_version")).select(
        "data_id", "version", F.col("result").alias("value"))


def schedule(spark: SparkSession, root: str, store: str, as_of: dt.datetime) -> None:
    """Expand the flows due at ``as_of`` into tasks, submit them, and record ``as_of`` as their execution.

    Executions recorded by earlier calls count, so a flow does not fire again for the same changes.
    """
    c = Catalog(spark, root)
    due = materialize(staleness.schedule_due_flows(_executed_flows(c, store), c.flow_inputs, c.versions, as_of))
    tasks = flow_ops.expand_tasks(c.flows, c.flow_inputs, c.flow_outputs).join(due.select("flow_id"), "flow_id", "left_semi")
    submitted = tasks.withColumn("submitted_at", F.lit(as_of).cast("timestamp"))
    append_new(submitted, _path(store, "submitted_tasks"), ["flow_id", "task_no", "submitted_at"])
    fired = due.select("flow_id", F.lit(as_of).cast("timestamp").alias("executed_at"))
    append_new(fired, _path(store, "flow_executions"), ["flow_id", "executed_at"])


def mark_executed(spark: SparkSession, root: str, store: str) -> None:
    """Record each flow's latest submitted run as an execution (a failed run still counts)."""
    c = Catalog(spark, root)
    latest = c.task_results.join(c.flows.select("flow_id"), "flow_id", "left_semi").groupBy("flow_id").agg(
        F.max("submitted_at").alias("executed_at")
    ).filter(F.col("executed_at").isNotNull())
    append_new(latest, _path(store, "flow_executions"), ["flow_id", "executed_at"])


def current_flows(flows: DataFrame, executions: DataFrame) -> DataFrame:
    """Flows with last_executed moved forward to their latest recorded execution."""
    latest = executions.groupBy("flow_id").agg(F.max("executed_at").alias("_e"))
    return flows.join(latest, "flow_id", "left").withColumn(
        "last_executed", F.greatest("last_executed", "_e")
    ).select(*flows.columns)


def publish_documents(spark: SparkSession, root: str, store: str) -> None:
    """Append the search documents whose content is new; a newer document of a version replaces the older."""
    c = Catalog(spark, root)
    docs = search.publish_search_documents(c.versions, c.datasets, c.tag_links, c.flow_outputs)
    stamped = docs.withColumn("doc_hash", F.md5(F.to_json(F.struct(*docs.columns)))).withColumn(
        "published_at", F.current_timestamp()
    )
    path = _path(store, "search_documents")
    try:
        stamped = stamped.join(_latest_documents(spark.read.parquet(path)), ["version_id", "doc_hash"], "left_anti")
    except AnalysisException:  # nothing has been published yet
        pass
    stamped.write.mode("append").parquet(path)


def _latest_documents(documents: DataFrame) -> DataFrame:
    """(version_id, doc_hash) of the document published last for each version."""
    latest = documents.groupBy("version_id").agg(F.max(F.struct("published_at", "doc_hash")).alias("_l"))
    return latest.select("version_id", F.col("_l.doc_hash").alias("doc_hash"))


def current_documents(documents: DataFrame) -> DataFrame:
    """The latest published document of each version."""
    current = documents.join(_latest_documents(documents), ["version_id", "doc_hash"])
    return current.dropDuplicates(["version_id"]).drop("doc_hash", "published_at")


def quarantine_observations(spark: SparkSession, root: str, store: str) -> None:
    c = Catalog(spark, root)
    bad = ingest.validate_observations(c.observations, c.datasets, c.flows)
    append_new(bad, _path(store, "observation_quarantine"), ["data_id", "seq", "reason"])


def quarantine_records(spark: SparkSession, root: str, store: str) -> None:
    """Append the stored records that fail a data rule, once for each rule."""
    c = Catalog(spark, root)
    records = landed.read_stored_versions(c.landed_versions, c.landed_files, "created_at")
    bad = record_checks.failing_records(records, "version_id", record_checks.REPORT_RULES, record_checks.RECORD_KEY)
    append_new(bad, _path(store, "record_quarantine"), ["version_id", "record_no", "rule"])


def notify_failures(spark: SparkSession, root: str, store: str) -> None:
    """Append failed runs and failed fetches to the notification tables (each once)."""
    c = Catalog(spark, root)
    append_new(lineage.failure_report(c.task_results, c.flows), _path(store, "run_failures"), ["run_id"])
    append_new(ingest.ingest_failure_report(c.payloads, c.flows, c.flow_outputs), _path(store, "fetch_failures"),
               ["fetch_id"])


def merge_tags(spark: SparkSession, root: str, store: str, additions: DataFrame) -> None:
    """Append label links not stored yet, each once."""
    c = Catalog(spark, root)
    _append(catalog.new_tag_links(c.tag_links, additions), store, "tag_links", ["data_id", "tag_id"])
