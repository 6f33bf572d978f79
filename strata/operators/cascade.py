"""Everything that new versions set off: analyses run in waves, each after those whose results it reads.

A wave holds the flows that wait for nothing any more.  Its flows all run at once: their inputs are settled, and their
results are committed to each output dataset in the order of the flows' ids.  Flows that wait for themselves never
become free and are reported as blocked.  There are as many rounds as waves; between them only "is anything left?" reaches
the driver.  Flows wait on datasets, not on one another, so a dataset with many writers and readers costs their sum.

Each wave joins the same tables again, so only small ones are broadcast: every broadcast passes through the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.materialize import materialize
from strata.operators.landed import read_stored_versions, standing_versions
from strata.operators.staleness import due_flows_all, due_flows_any
from strata.operators.versions import latest_versions, sequence_changes, stored_heads
from strata.schemas import POLICY_ALL_INPUT, POLICY_ANY_INPUT

VERSION = ["data_id", "version"]

# Takes one row per flow and input with the input's ``value``; returns one ``result`` per flow.
WaveFunction = Callable[[DataFrame], DataFrame]

# Stores the rows that a function builds, given a table name, the wave and the key columns, and returns them as stored.
# Rows stored whole for that wave before are returned instead, and nothing is built.
KeepWave = Callable[[str, int, list[str], Callable[[], DataFrame]], DataFrame]

# Versions made by the cascade are newer than any earlier run.
_NOW = dt.datetime(9999, 1, 1)

# Flow ids are placed by their first 40 bits; this many places go to one task when a dataset has very many writers.
_PLACES_PER_TASK = 1 << 28


@contextmanager
def _small_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Joins run in this block broadcast tables of up to 256 KB; larger ones are shuffled."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, before if before == "-1" else "256k")  # -1: none at all
    try:
        yield
    finally:
        spark.conf.set(threshold, before)


def greatest_value(inputs: DataFrame) -> DataFrame:
    """An analysis: the greatest value among a flow's inputs, NULL when none has one."""
    return inputs.groupBy("flow_id").agg(F.max("value").alias("result"))


def affected_flows(inputs: DataFrame, outputs: DataFrame, changed: DataFrame) -> DataFrame:
    """The flows (one column) that read a ``changed`` dataset, directly or through the outputs of other such flows."""
    def readers(datasets: DataFrame) -> DataFrame:
        return inputs.join(datasets.select("data_id").distinct(), "data_id", "left_semi").select("flow_id").distinct()

    frontier = found = materialize(readers(changed))
    while not frontier.isEmpty():
        frontier = materialize(readers(outputs.join(frontier, "flow_id", "left_semi")).join(found, "flow_id", "left_anti"))
        found = found.unionByName(frontier)
    return found


def _stored_values(inputs: DataFrame, outputs: DataFrame, versions: DataFrame, landed: DataFrame, files: DataFrame,
                   results: DataFrame | None) -> DataFrame:
    """The versions that the flows can meet, pinned ones and heads, with their result or the cases in their file as ``value``."""
    columns = [*VERSION, "seq", "version_id", "created_at"]
    history = versions.select(*columns).unionByName(landed.select(*columns))
    touched = inputs.select("data_id").unionByName(outputs.select("data_id")).distinct()
    heads = latest_versions(history.join(touched, "data_id", "left_semi"), [])
    pinned = inputs.filter("pinned_version IS NOT NULL").select("data_id", F.col("pinned_version").alias("version"))
    met = materialize(heads.select(*VERSION).unionByName(pinned).distinct())
    kept = standing_versions(landed.join(met, VERSION, "left_semi"))
    values = read_stored_versions(kept, files).groupBy(*VERSION).agg(F.sum("cases").alias("value"))
    if results is not None:
        values = values.join(results, VERSION, "left_anti").unionByName(results.select(*VERSION, "value"))
    return standing_versions(history.join(met, VERSION, "left_semi")).join(values, VERSION, "left")


def cascade_new_versions(flows: DataFrame, flow_inputs: DataFrame, flow_outputs: DataFrame, versions: DataFrame,
                         landed: DataFrame, files: DataFrame, fn: WaveFunction = greatest_value,
                         fresh: DataFrame | None = None, results: DataFrame | None = None,
                         keep: KeepWave | None = None) -> DataFrame:
    """Run what the ``landed`` versions set off: one row per affected flow and output dataset, with the outcome.

    ``versions`` is the history before them.  A flow runs when its ANY or ALL policy finds it due, counting versions
    that the cascade has made so far.  A result unlike the value of the output's head becomes its next version.
    Where an earlier cascade has followed some landed versions, ``fresh`` holds the others and ``results`` the
    versions it made (data_id, version, value).  ``keep`` stores each wave's ``cascade_inputs`` and ``cascade_outcomes``.
    """
    with _small_broadcasts(flows.sparkSession):
        return materialize(_run_waves(flows, flow_inputs, flow_outputs, versions, landed, files, fn, fresh, results, keep))


def _run_waves(flows: DataFrame, flow_inputs: DataFrame, flow_outputs: DataFrame, versions: DataFrame, landed: DataFrame,
               files: DataFrame, fn: WaveFunction, fresh: DataFrame | None, results: DataFrame | None, keep: KeepWave | None) -> DataFrame:
    flows = flows.filter(F.col("policy").isin(POLICY_ANY_INPUT, POLICY_ALL_INPUT)).select("flow_id", "policy", "last_executed")
    inputs = flow_inputs.join(flows, "flow_id", "left_semi").select("flow_id", "alias", "data_id", "pinned_version")
    outputs = flow_outputs.join(flows, "flow_id", "left_semi").select("flow_id", "data_id").distinct()
    left = affected_flows(inputs, outputs, landed if fresh is None else fresh)
    flows = materialize(flows.join(left, "flow_id", "left_semi"))
    inputs = materialize(inputs.join(left, "flow_id", "left_semi"))
    outputs = materialize(outputs.join(left, "flow_id", "left_semi"))

    def store(rows: DataFrame) -> DataFrame:
        return rows.select(*VERSION, "seq", "version_id", "created_at", "value", F.col("value").cast("string").alias("checksum"))

    stored = materialize(store(_stored_values(inputs, outputs, versions, landed, files, results)))
    place = F.coalesce(F.conv(F.substring(F.replace("flow_id", F.lit("-"), F.lit("")), 1, 10), 16, 10).cast("bigint"), F.lit(0))
    wave, waves = 0, []
    while True:
        awaited = outputs.join(left, "flow_id", "left_semi").select("data_id").distinct()
        waiting = inputs.join(awaited, "data_id", "left_semi").select("flow_id").distinct()
        free = materialize(left.join(waiting, "flow_id", "left_anti"))
        if free.isEmpty():
            break
        wave += 1
        left = materialize(left.join(free, "flow_id", "left_anti"))
        heads = stored_heads(stored)

        def due_inputs() -> DataFrame:
            ready = flows.join(free, "flow_id", "left_semi")
            due = due_flows_any(ready, inputs, stored).unionByName(due_flows_all(ready, inputs, stored)).filter("due")
            return inputs.join(due, "flow_id", "left_semi").join(heads.select("data_id", "head_version"), "data_id", "left").select(
                "flow_id", "alias", "data_id", F.coalesce("pinned_version", "head_version").alias("version")
            ).join(stored.select(*VERSION, "value", F.lit(True).alias("found")), VERSION, "left")

        def outcomes() -> DataFrame:
            returned = fn(read).select("flow_id", "result", F.col("result").cast("string").alias("checksum"), place.alias("_place"))
            return sequence_changes(
                returned.join(outputs, "flow_id"), heads, "_place", tiebreak="flow_id", skip_stored=False, rows_per_bucket=_PLACES_PER_TASK,
            ).select("flow_id", "data_id", F.lit(wave).alias("wave"),
                     F.when(F.col("changed"), F.lit("new_version")).otherwise(F.lit("unchanged")).alias("outcome"), "result", "version")

        if keep is None:
            read = due_inputs()
            ran = materialize(outcomes())
        else:
            read = keep("cascade_inputs", wave, ["flow_id", "alias"], due_inputs)
            ran = keep("cascade_outcomes", wave, ["flow_id", "data_id"], outcomes)
        idle = outputs.join(free, "flow_id", "left_semi").join(ran, ["flow_id", "data_id"], "left_anti")
        waves += [ran, idle.select("flow_id", "data_id", F.lit(wave).alias("wave"), F.lit("not_due").alias("outcome"))]
        made = ran.filter(F.col("outcome") == "new_version").select(
            *VERSION, F.lit(0).cast("bigint").alias("seq"), F.col("flow_id").alias("version_id"), F.lit(_NOW).alias("created_at"),
            F.col("result").alias("value"))
        stored = stored.unionByName(store(made))
    out = outputs.join(left, "flow_id", "left_semi").select(
        "flow_id", "data_id", F.lit(None).cast("int").alias("wave"), F.lit("blocked").alias("outcome"),
        F.lit(None).cast("bigint").alias("result"), F.lit(None).cast("int").alias("version"))
    for rows in waves:
        out = out.unionByName(rows, allowMissingColumns=True)
    return out
