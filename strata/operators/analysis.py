"""Analyses: run a user function once per task on the rows of its resolved input versions.

A task is one element of a flow's parameter sweep.  Its inputs resolve to
exact versions (pinned, or the head); a version's rows are the records of its
own landed file, which must still have the version's checksum.  Rows are brought to their
tasks by a join on (data_id, version) and each task's rows are handed to the
user function as one pandas frame by ``groupBy(task).applyInPandas`` — the
group is bounded by the size of the task's input versions, never by a table.

Outputs are fingerprinted without depending on row order or partitioning
(the sum of per-row 64-bit hashes as a 38-digit decimal, with the row count),
and recorded as runs: outputs that differ from the head become versions.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.catalog import resolve
from strata.functions.materialize import materialize
from strata.operators.ingest import ingestion_versions, landing_rows
from strata.operators.landed import MISSING, read_stored_versions, standing_versions, stored_texts
from strata.operators.versions import latest_versions, sequence_changes, stored_heads

TaskFunction = Callable[[pd.DataFrame, dict], pd.DataFrame]

TASK_KEY = ["flow_id", "task_no"]


def task_inputs(tasks: DataFrame, versions: DataFrame) -> DataFrame:
    """(flow_id, task_no, alias, data_id, version, found) for every input of every task."""
    e = tasks.select(*TASK_KEY, F.explode("inputs").alias("i")).select(
        *TASK_KEY, F.col("i.alias").alias("alias"), F.col("i.data_id").alias("data_id"),
        F.col("i.version").alias("pinned_version"),
    )
    r = resolve(e, versions, "pinned_version")
    return r.select(*TASK_KEY, "alias", "data_id", F.col("version").cast("int").alias("version"), "found")


def input_rows(tasks: DataFrame, versions: DataFrame, files: DataFrame) -> DataFrame:
    """Records of the versions that ``tasks`` read, each from its own landed file, keyed by (data_id, version).

    Only the files of those versions are decoded.  A version without a readable file gives no rows
    (``landed.unreadable_versions`` names the reason).
    """
    read = task_inputs(tasks, versions).select("data_id", "version").distinct()
    wanted = standing_versions(versions).join(read, ["data_id", "version"], "left_semi")
    return read_stored_versions(wanted, files).drop("version_id")


def with_replies(versions: DataFrame, payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The history once the accepted replies are committed, and the files that they land.

    The new versions are kept in the shared checkpoint folder, since heads, inputs and files are all looked up in them.
    """
    new = materialize(ingestion_versions(payloads, versions))
    return versions.unionByName(new), landing_rows(payloads).select("file_name", "body")


def apply_tasks(tasks: DataFrame, rows: DataFrame, versions: DataFrame, fn: TaskFunction,
                schema: T.StructType) -> DataFrame:
    """Run ``fn(rows_of_task, kwargs)`` once per task; each output row is tagged with its task.

    ``rows`` holds input records keyed by (data_id, version).  A task with no
    rows still runs once, on an empty frame.  Rows are hashed to tasks and
    sorted by task within each partition; the Python side walks the Arrow
    batches, carrying a task whose rows continue into the next batch, so each
    task's frame is built once without a separate Arrow exchange per task.
    """
    ins = task_inputs(tasks, versions)
    joined = ins.join(rows, ["data_id", "version"], "left")
    with_kwargs = joined.join(tasks.select(*TASK_KEY, "kwargs"), TASK_KEY)
    out_schema = T.StructType(
        [T.StructField("flow_id", T.StringType()), T.StructField("task_no", T.IntegerType())] + schema.fields
    )
    row_cols = [c for c in rows.columns if c not in ("data_id", "version")]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        import json

        key = pdf[TASK_KEY].iloc[0]
        kwargs = json.loads(pdf["kwargs"].iloc[0]) if pdf["kwargs"].iloc[0] else {}
        data = pdf.dropna(subset=[row_cols[0]]) if row_cols else pdf
        res = fn(data[["alias", "data_id", "version", *row_cols]].reset_index(drop=True), kwargs)
        res = res.copy()
        res.insert(0, "task_no", int(key["task_no"]))
        res.insert(0, "flow_id", key["flow_id"])
        return res[[f.name for f in out_schema.fields]]

    no_input = tasks.join(ins.select(*TASK_KEY).distinct(), TASK_KEY, "left_anti").select(
        *TASK_KEY, "kwargs", *[F.lit(None).cast(t).alias(c) for c, t in
                               [("alias", "string"), ("data_id", "string"), ("version", "int"), ("found", "boolean")]],
        *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in row_cols],
    )
    grouped = with_kwargs.select(*no_input.columns).unionByName(no_input)
    names = [f.name for f in out_schema.fields]

    def walk(batches):
        carry = None
        for pdf in batches:
            if carry is not None and len(carry):
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            last = (pdf["flow_id"] == pdf["flow_id"].iloc[-1]) & (pdf["task_no"] == pdf["task_no"].iloc[-1])
            done, carry = pdf[~last], pdf[last]
            for _, group in done.groupby(TASK_KEY, sort=False):
                yield run(group)
        if carry is not None and len(carry):
            yield run(carry)
        yield pd.DataFrame({n: pd.Series(dtype=object) for n in names})

    by_task = grouped.repartition(*TASK_KEY).sortWithinPartitions(*TASK_KEY)
    return by_task.mapInPandas(walk, out_schema)


AREA_TOTALS = T.StructType([
    T.StructField("area_code", T.StringType()), T.StructField("records", T.LongType()),
    T.StructField("cases", T.LongType()), T.StructField("deaths", T.LongType()), T.StructField("tests", T.LongType()),
])


def area_totals(rows: pd.DataFrame, kwargs: dict) -> pd.DataFrame:
    """A task function: per area, the number of records and the sums of cases, deaths and tests.

    ``min_cases`` in the keyword arguments drops records with fewer cases.
    """
    if rows.empty:
        return pd.DataFrame({f.name: pd.Series(dtype=object) for f in AREA_TOTALS.fields})
    r = rows
    min_cases = kwargs.get("min_cases") if isinstance(kwargs, dict) else None
    if isinstance(min_cases, (int, float)):
        r = r[r["cases"].fillna(0) >= min_cases]
    g = r.groupby("area_code", dropna=False)
    out = pd.DataFrame({
        "records": g.size(),
        "cases": g["cases"].sum(min_count=1),
        "deaths": g["deaths"].sum(min_count=1),
        "tests": g["tests"].sum(min_count=1),
    }).reset_index()
    for c in ("records", "cases", "deaths", "tests"):
        out[c] = out[c].astype("Int64")
    return out[[f.name for f in AREA_TOTALS.fields]]


def output_fingerprints(outputs: DataFrame, key: list[str]) -> DataFrame:
    """Per key: an order-independent checksum of the output rows, their count and total JSON size."""
    value_cols = [c for c in outputs.columns if c not in key]
    row_json = F.to_json(F.struct(*value_cols))
    h = F.xxhash64(row_json).cast("decimal(38,0)")
    agg = outputs.groupBy(*key).agg(
        F.sum(h).alias("_h"), F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length(row_json)).alias("size")
    )
    schema_text = ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in outputs.schema.fields if f.name in value_cols)
    return agg.select(
        *key, F.md5(F.concat_ws("|", F.lit(schema_text), F.col("rows").cast("string"), F.col("_h").cast("string"))).alias(
            "checksum"
        ), "rows", F.col("size").cast("bigint").alias("size"),
    )


def analyse(tasks: DataFrame, versions: DataFrame, files: DataFrame, flow_outputs: DataFrame,
            fn: TaskFunction | None = None, schema: T.StructType | None = None,
            transform: "FrameFunction | None" = None) -> DataFrame:
    """Run due tasks and commit their outputs: one row per (task, output dataset) with version and outcome.

    The analysis is either a per-task pandas function ``fn`` with its output
    ``schema``, or a DataFrame ``transform`` over all tasks' rows (see
    ``apply_tasks_frame``).  Each task's output table is fingerprinted and
    committed to every output dataset of its flow after its stored
    head, in an order that depends on the flow and task alone.
    """
    # The task list and the fingerprints are materialised: the ordered commit reads its
    # input several times and the user function must run once per task, not once per read.
    tasks = materialize(tasks)
    rows = input_rows(tasks, versions, files)
    if transform is not None:
        out = apply_tasks_frame(tasks, rows, versions, transform)
    else:
        out = apply_tasks(tasks, rows, versions, fn, schema)
    prints = output_fingerprints(out, TASK_KEY)
    all_tasks = tasks.select(*TASK_KEY)
    prints = materialize(all_tasks.join(prints, TASK_KEY, "left").select(
        *TASK_KEY, F.coalesce("checksum", F.md5(F.lit("empty"))).alias("checksum"),
        F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
    ))
    targets = prints.join(flow_outputs.select("flow_id", "data_id").distinct(), "flow_id")
    # Task outputs arrive together, so any repeatable order will do.  A 40-bit hash of the flow spreads the outputs of a
    # dataset with very many producers over the scan's buckets; a flow's tasks stay in sweep order.
    place = F.pmod(F.xxhash64("flow_id"), F.lit(1 << 40))
    arrival = F.concat(F.col("flow_id"), F.lit("#"), F.lpad(F.col("task_no").cast("string"), 10, "0"))
    committed = sequence_changes(
        targets.select("data_id", "checksum", place.alias("_pos"), arrival.alias("_arrival"), "flow_id", "task_no", "rows",
                       "size"),
        stored_heads(versions), "_pos", tiebreak="_arrival", skip_stored=False,
    )
    return committed.select(
        "flow_id", "task_no", "data_id", "checksum", "rows", "size", "version",
        F.when(F.col("changed"), F.lit("new_version")).otherwise(F.lit("unchanged")).alias("outcome"),
    )


FrameFunction = Callable[[DataFrame], DataFrame]


def task_rows(tasks: DataFrame, rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Every task's input rows tagged with the task key, alias and kwargs (no grouping)."""
    ins = task_inputs(tasks, versions)
    return ins.join(rows, ["data_id", "version"]).join(tasks.select(*TASK_KEY, "kwargs"), TASK_KEY)


def apply_tasks_frame(tasks: DataFrame, rows: DataFrame, versions: DataFrame, fn: FrameFunction) -> DataFrame:
    """Run an analysis written as a DataFrame transform over all tasks at once.

    For inputs too large for one pandas frame: ``fn`` receives every task's
    rows tagged with ``flow_id``, ``task_no``, ``alias`` and ``kwargs`` and must
    keep the task key in its grouping, so Spark spreads each task over many
    partitions and aggregates partially before any shuffle.
    """
    return fn(task_rows(tasks, rows, versions))


def area_totals_frame(rows: DataFrame) -> DataFrame:
    """``area_totals`` as a DataFrame transform: per task and area, records and sums of the counts."""
    min_cases = F.get_json_object("kwargs", "$.min_cases").try_cast("double")
    kept = rows.filter(min_cases.isNull() | (F.coalesce(F.col("cases"), F.lit(0)) >= min_cases))
    return kept.groupBy(*TASK_KEY, "area_code").agg(
        F.count(F.lit(1)).alias("records"), F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"),
        F.sum("tests").alias("tests"),
    )


def apply_tasks_landed(tasks: DataFrame, heads: DataFrame, landed: DataFrame, files: DataFrame,
                       fn: FrameFunction) -> DataFrame:
    """Run an analysis on the landed files of each task's inputs: one row per task and input with what ``fn`` returns.

    ``heads`` holds at least the newest version of each dataset, ``landed`` the versions whose files were kept.  ``fn``
    gets the records tagged as in ``apply_tasks_frame`` and returns rows keyed by task and alias.  ``reason`` tells why
    an input could not be read; its results are NULL.
    """
    newest = latest_versions(heads, []).select("data_id", F.col("version").alias("_head"))
    ins = tasks.select(*TASK_KEY, "kwargs", F.explode("inputs").alias("i")).select(
        *TASK_KEY, "kwargs", "i.alias", "i.data_id", F.col("i.version").alias("_pinned")
    ).join(newest, "data_id", "left")
    ins = materialize(ins.select(*TASK_KEY, "alias", "kwargs", "data_id", F.coalesce("_pinned", "_head").alias("version")))
    key = ["data_id", "version"]
    wanted = standing_versions(landed).join(ins.select(*key).distinct(), key, "left_semi")
    state = stored_texts(wanted, files).select(*key, F.coalesce("reason", F.lit("")).alias("_state"))
    results = fn(ins.join(read_stored_versions(wanted, files).drop("version_id"), key))
    reason = F.coalesce("_state", F.lit(MISSING))
    return ins.join(state, key, "left").withColumn("reason", F.when(reason != "", reason)).drop("_state").join(
        results, [*TASK_KEY, "alias"], "left"
    )


def input_totals(rows: DataFrame) -> DataFrame:
    """An analysis: per task and input, the number of records and the sum of their cases."""
    return rows.groupBy(*TASK_KEY, "alias").agg(F.count(F.lit(1)).alias("records"), F.sum("cases").alias("cases"))
