"""Returned analysis runs: envelope checks, output commits and version-level provenance.

A run envelope names the versions it read (``input_data``) and the files it
produced (``output_data``).  Recording a batch of envelopes commits every output
by the same change rule as polling (so an unchanged output repeats the head and
still gets a run), resolves every input to an exact version, and yields the
run → version edges.  Repeated deliveries of a run_id are whole-row copies and
count once; they are removed after the maps are exploded, on narrow rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.arguments import argument_hash
from strata.functions.columns import integer_text, is_integer_text, is_task_time, parse_task_time
from strata.functions.materialize import materialize
from strata.operators.catalog import resolve
from strata.operators.versions import sequence_changes, stored_heads
from strata.schemas import NO_FUNCTION

SUCCEEDED, FAILED, ACTIVE = "SUCCEEDED", "FAILED", "ACTIVE"


def envelope_violations(task_results: DataFrame) -> DataFrame:
    """One row per violation of an envelope: (run_id, path, problem).

    Built in one pass with higher-order functions over the two maps, then
    exploded; copies of a delivery give identical rows, removed at the end.
    """
    def v(path, problem):
        return F.struct(path.alias("path"), F.lit(problem).alias("problem"))

    inputs = F.when(
        F.col("input_data").isNull(), F.array(v(F.lit("input_data"), "missing"))
    ).otherwise(
        F.transform(
            F.filter(F.map_entries("input_data"), lambda e: e["value"]["id"].isNull()),
            lambda e: v(F.concat(F.lit("input_data."), e["key"], F.lit(".id")), "missing"),
        )
    )

    def output_checks(e):
        o, key = e["value"], e["key"]

        def at(field):
            return F.concat(F.lit("output_data."), key, F.lit("." + field))

        checks = F.array(
            F.when(o["id"].isNull(), v(at("id"), "missing")),
            F.when(o["file_bn"].isNull(), v(at("file_bn"), "missing")),
            F.when(o["size"].isNotNull() & ~is_integer_text(o["size"]), v(at("size"), "not_integer")),
            F.when(o["created_at"].isNotNull() & ~is_task_time(o["created_at"]), v(at("created_at"), "bad_time")),
        )
        return F.filter(checks, lambda c: c.isNotNull())

    outputs = F.flatten(F.transform(F.coalesce(F.map_entries("output_data"), F.array()), output_checks))
    found = task_results.select("run_id", F.explode(F.concat(inputs, outputs)).alias("v"))
    return found.select("run_id", "v.path", "v.problem").dropDuplicates(["run_id", "path", "problem"])


def counted_envelopes(task_results: DataFrame) -> DataFrame:
    """Succeeded envelopes without violations (copies are still present; callers dedupe narrow rows)."""
    ok = task_results.filter(F.col("status") == SUCCEEDED)
    bad = envelope_violations(ok).select("run_id").distinct()
    return ok.join(bad, "run_id", "left_anti")


def run_inputs_raw(envelopes: DataFrame) -> DataFrame:
    """(run_id, flow_id, alias, data_id, given version) per input entry, one per run and alias."""
    return envelopes.select("run_id", "flow_id", F.explode("input_data").alias("alias", "ref")).select(
        "run_id", "flow_id", "alias", F.col("ref.id").alias("data_id"), F.col("ref.version").alias("given_version")
    ).dropDuplicates(["run_id", "alias"])


def normalized_outputs(envelopes: DataFrame) -> DataFrame:
    """Typed file metadata per output entry of the given envelopes, one per run and alias."""
    e = envelopes.select(
        "run_id", "flow_id", "completed_at", F.explode("output_data").alias("alias", "o")
    ).dropDuplicates(["run_id", "alias"])
    return e.select(
        "run_id", "flow_id", "alias",
        F.col("o.id").alias("data_id"),
        F.col("o.file_bn").alias("file_name"),
        F.col("o.file_format").alias("file_format"),
        F.col("o.checksum").alias("checksum"),
        integer_text(F.col("o.size")).alias("size"),
        F.coalesce(parse_task_time(F.col("o.created_at")), F.col("completed_at")).alias("created_at"),
        F.coalesce(F.col("o.encoding"), F.lit("utf-8")).alias("encoding"),
    )


def normalize_task_outputs(task_results: DataFrame) -> DataFrame:
    """Each counted output entry as typed file metadata ready to commit."""
    return normalized_outputs(counted_envelopes(task_results)).drop("flow_id")


def output_commits(outputs: DataFrame, versions: DataFrame) -> DataFrame:
    """Outputs committed per dataset in (run_id, alias) order against the stored head.

    ``changed`` marks a new version; ``version`` is the new number or the one it repeats.
    """
    rows = outputs.withColumnRenamed("run_id", "_run")
    committed = sequence_changes(rows, stored_heads(versions), "_run", tiebreak="alias", skip_stored=False)
    return committed.withColumnRenamed("_run", "run_id")


def recorded_runs(task_results: DataFrame, versions: DataFrame,
                  heads: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(inputs, outputs) of the counted runs: resolved input versions and committed outputs.

    Inputs resolve against ``versions``; outputs are committed after them too, or after ``heads`` when the history has
    moved on since (a stream's later batches).

    The counted envelopes (checked once) are materialised in the shared
    checkpoint folder, so the inputs and outputs branches do not each re-read
    and re-check the envelopes.
    """
    env = materialize(
        counted_envelopes(task_results)
        .select("run_id", "flow_id", "completed_at", "input_data", "output_data")
        .dropDuplicates(["run_id"])
    )
    raw_in = run_inputs_raw(env)
    ins = resolve(raw_in, versions, "given_version").select(
        "run_id", "flow_id", "alias", "data_id", F.col("version").cast("int").alias("version"), "found"
    )
    outs = output_commits(normalized_outputs(env), versions if heads is None else heads)
    return ins, outs


def record_task_results(task_results: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per (run, role, alias): inputs resolved to versions, outputs committed or repeated."""
    return run_rows(*recorded_runs(task_results, versions))


def run_rows(ins: DataFrame, outs: DataFrame) -> DataFrame:
    """Inputs and outputs of recorded runs (``recorded_runs``) as one table of links."""
    in_rows = ins.select(
        "run_id", "flow_id", F.lit("input").alias("role"), "alias", "data_id", "version", "found",
        F.lit(None).cast("boolean").alias("created"),
    )
    out_rows = outs.select(
        "run_id", "flow_id", F.lit("output").alias("role"), "alias", "data_id", "version",
        F.lit(True).alias("found"), F.col("changed").alias("created"),
    )
    return in_rows.unionByName(out_rows)


def new_run_versions(outs: DataFrame, versions: DataFrame) -> DataFrame:
    """The versions that recorded outputs create, in the stored versions layout (ids repeatable)."""
    from strata.operators.versions import arrival_seq, version_id_for

    made = outs.filter("changed")
    rows = made.select(
        version_id_for("data_id", F.lit("run"), "run_id", "alias").alias("version_id"), "data_id", "version",
        F.col("run_id").alias("seq"), "checksum", "created_at", "file_name", F.col("file_format").alias("file_type"),
        "size", "encoding",
    )
    return arrival_seq(rows, versions).select(*rows.columns)


def version_lineage(task_results: DataFrame, versions: DataFrame) -> DataFrame:
    """One-hop edges: input version → run → output version (NULL inputs for a run without any)."""
    ins, outs = recorded_runs(task_results, versions)
    o = outs.select("run_id", "flow_id", F.col("alias").alias("out_alias"), F.col("data_id").alias("out_data_id"),
                    F.col("version").alias("out_version"))
    i = ins.select("run_id", F.col("alias").alias("in_alias"), F.col("data_id").alias("in_data_id"),
                   F.col("version").alias("in_version"), F.col("found").alias("in_found"))
    return o.join(i, "run_id", "left").select(
        "run_id", "flow_id", "in_alias", "in_data_id", "in_version", "in_found", "out_alias", "out_data_id",
        "out_version",
    )


def irreproducible_runs(task_results: DataFrame) -> DataFrame:
    """Outputs that came back different for the same function, arguments and exact input versions.

    Runs without a function, with an unnamed or unversioned input, or with keyword arguments that are not JSON are left
    out, since nothing says that they should agree.  Runs are reduced to one row per content before contents are
    compared, so an analysis that ran very often costs one row per task.
    """
    key = ["function_id", "arg_hash", "alias"]
    loose = F.exists(F.map_values("input_data"), lambda r: r.isNull() | r["id"].isNull() | r["version"].isNull())
    runs = task_results.filter(
        (F.col("status") == SUCCEEDED) & (F.col("function_id") != NO_FUNCTION) & F.col("input_data").isNotNull() & ~loose
    ).dropDuplicates(["run_id"])
    outputs = runs.select(
        "run_id", "function_id", argument_hash(F.col("kwargs"), F.col("input_data")).alias("arg_hash"), "output_data"
    ).filter(F.col("arg_hash").isNotNull()).select(
        "run_id", "function_id", "arg_hash", F.explode("output_data").alias("alias", "o")
    )
    contents = materialize(outputs.filter(F.col("o.checksum").isNotNull()).groupBy(
        *key, F.col("o.checksum").alias("checksum")
    ).agg(F.count(F.lit(1)).alias("runs"), F.min("run_id").alias("run_id")))
    differing = contents.groupBy(*key).agg(
        F.count(F.lit(1)).alias("contents"), F.sum("runs").alias("runs"), F.min("run_id").alias("first_run")
    ).filter(F.col("contents") >= 2)
    later = contents.select(*key, "run_id").join(differing, key).filter(F.col("run_id") > F.col("first_run"))
    return later.groupBy(*key, "contents", "runs", "first_run").agg(F.min("run_id").alias("differing_run")).select(
        *key, "contents", "runs", "first_run", "differing_run"
    )


def run_records(task_results: DataFrame, versions: DataFrame) -> DataFrame:
    """Each recorded run with sorted arrays of its input and output versions."""
    ins, outs = recorded_runs(task_results, versions)
    in_arr = ins.groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct("data_id", "version", "found"))).alias("inputs")
    )
    out_arr = outs.groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct("data_id", "version"))).alias("outputs"))
    runs = counted_envelopes(task_results).select("run_id", "flow_id").distinct()
    return runs.join(in_arr, "run_id", "left").join(out_arr, "run_id", "left").select(
        "run_id", "flow_id",
        F.coalesce("inputs", F.array().cast("array<struct<data_id:string,version:int,found:boolean>>")).alias("inputs"),
        F.coalesce("outputs", F.array().cast("array<struct<data_id:string,version:int>>")).alias("outputs"),
    )


def distinct_runs(task_results: DataFrame) -> DataFrame:
    """One row per run_id with its scalar fields (copies are whole-row equal)."""
    return task_results.select(
        "run_id", "flow_id", "function_id", "endpoint", "status", "submitted_at", "completed_at"
    ).dropDuplicates(["run_id"])


def flow_run_stats(task_results: DataFrame) -> DataFrame:
    """Per flow: run counts by status, last submission and mean completion time."""
    runs = distinct_runs(task_results)
    secs = (F.unix_micros("completed_at") - F.unix_micros("submitted_at")) / F.lit(1_000_000.0)
    return runs.groupBy("flow_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == SUCCEEDED).alias("succeeded"),
        F.count_if(F.col("status") == FAILED).alias("failed"),
        F.count_if(F.col("status") == ACTIVE).alias("active"),
        F.max("submitted_at").alias("last_submitted_at"),
        F.avg(secs).alias("mean_seconds"),
    )


def failure_report(task_results: DataFrame, flows: DataFrame) -> DataFrame:
    """Each failed run once, with the owner's address for notification."""
    failed = task_results.filter(F.col("status") == FAILED).select(
        "run_id", "flow_id", "endpoint", "function_id", "error", "submitted_at"
    ).dropDuplicates(["run_id"])
    owners = flows.select("flow_id", F.when(F.col("email") != "", F.col("email")).alias("email"))
    return failed.join(owners, "flow_id", "left").select(
        "run_id", "flow_id", "email", "endpoint", "function_id", "error", "submitted_at"
    )


FLOW_RUN_STATS_SQL = """
WITH r AS (SELECT DISTINCT run_id, flow_id, status, submitted_at, completed_at FROM task_results)
SELECT flow_id, count(*) AS runs, count(*) FILTER (WHERE status = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (WHERE status = 'FAILED') AS failed, count(*) FILTER (WHERE status = 'ACTIVE') AS active,
       max(submitted_at) AS last_submitted_at,
       avg((epoch_us(completed_at) - epoch_us(submitted_at)) / 1e6) AS mean_seconds
FROM r GROUP BY flow_id
"""

FAILURE_REPORT_SQL = """
WITH r AS (SELECT DISTINCT run_id, flow_id, endpoint, function_id, error, submitted_at FROM task_results
           WHERE status = 'FAILED')
SELECT r.run_id, r.flow_id, CASE WHEN f.email <> '' THEN f.email END AS email, r.endpoint, r.function_id, r.error,
       r.submitted_at
FROM r LEFT JOIN flows f USING (flow_id)
"""
