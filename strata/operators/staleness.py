"""Which analyses are due: changed inputs for ANY/ALL flows, missed timer ticks for INGESTION/TIMER flows.

Freshness compares each input dataset's head time with the flow's last
execution.  Inputs are joined to one head row per dataset and then counted per
flow, so the result is one partial aggregate per flow; a dataset read by many
flows only fans out along its own edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.schemas import (
    DEFAULT_TIMER_SECONDS,
    POLICY_ALL_INPUT,
    POLICY_ANY_INPUT,
    POLICY_INGESTION,
    POLICY_TIMER,
)
from strata.operators.versions import commit_observations, latest_versions


def head_times(versions: DataFrame) -> DataFrame:
    """Per dataset: the head's version and created_at (head = highest version, ties highest seq)."""
    return latest_versions(versions, ["created_at"]).select(
        "data_id", F.col("version").alias("head_version"), F.col("created_at").alias("head_created_at")
    )


def input_freshness(flows: DataFrame, flow_inputs: DataFrame, versions: DataFrame) -> DataFrame:
    """Per flow of ``flows``: number of inputs and number of fresh inputs.

    An input is fresh when its head's created_at is strictly after the flow's
    last_executed; no head, a NULL time or a never-run flow count as not fresh.
    """
    edges = flow_inputs.join(flows.select("flow_id", "last_executed"), "flow_id")
    fresh = F.col("head_created_at") > F.col("last_executed")
    return (
        edges.join(head_times(versions), "data_id", "left")
        .groupBy("flow_id")
        .agg(F.count(F.lit(1)).alias("inputs"), F.count_if(F.coalesce(fresh, F.lit(False))).alias("fresh_inputs"))
    )


def _due(flows: DataFrame, flow_inputs: DataFrame, versions: DataFrame, policy: int) -> DataFrame:
    chosen = flows.filter(F.col("policy") == policy).select("flow_id", "last_executed")
    counts = input_freshness(chosen, flow_inputs, versions)
    out = chosen.join(counts, "flow_id", "left").select(
        "flow_id",
        F.coalesce("inputs", F.lit(0)).cast("bigint").alias("inputs"),
        F.coalesce("fresh_inputs", F.lit(0)).cast("bigint").alias("fresh_inputs"),
        F.col("last_executed").isNull().alias("never_run"),
    )
    if policy == POLICY_ANY_INPUT:
        rule = F.col("fresh_inputs") > 0
    else:
        rule = F.col("fresh_inputs") == F.col("inputs")
    return out.withColumn("due", F.col("never_run") | rule)


def due_flows_any(flows: DataFrame, flow_inputs: DataFrame, versions: DataFrame) -> DataFrame:
    """ANY-input flows: due when never run or some input's head is newer than the last execution."""
    return _due(flows, flow_inputs, versions, POLICY_ANY_INPUT)


def due_flows_all(flows: DataFrame, flow_inputs: DataFrame, versions: DataFrame) -> DataFrame:
    """ALL-input flows: due when never run or every input's head is newer (no inputs: always due)."""
    return _due(flows, flow_inputs, versions, POLICY_ALL_INPUT)


def ticks(flows: DataFrame, as_of) -> DataFrame:
    """Timer ticks of INGESTION and TIMER flows between their last execution and ``as_of``.

    Ticks are registered_at + k * timer for k >= 1 (timer defaults to a day).
    Integer microsecond arithmetic with floor division, so boundaries are exact.
    """
    as_of = F.lit(as_of).cast("timestamp")
    timer_us = F.coalesce(F.col("timer"), F.lit(DEFAULT_TIMER_SECONDS)).cast("bigint") * F.lit(1_000_000)
    reg = F.unix_micros("registered_at")
    since = F.unix_micros(F.coalesce("last_executed", "registered_at"))

    def floor_div(a: Column) -> Column:
        # a - pmod(a, t) is an exact multiple of t, so the quotient is exact
        return ((a - F.pmod(a, F.col("_t"))) / F.col("_t")).cast("bigint")

    base = flows.filter(F.col("policy").isin(POLICY_INGESTION, POLICY_TIMER)).select(
        "flow_id", "policy", "registered_at", timer_us.alias("_t"),
        (since - reg).alias("_ds"), (F.unix_micros(as_of) - reg).alias("_da"),
    ).filter(F.col("_t") > 0)
    k_max = floor_div(F.col("_da")).cast("bigint")
    k_min = F.greatest(F.lit(1).cast("bigint"), floor_div(F.col("_ds")).cast("bigint") + 1)
    out = base.select("*", k_max.alias("_kmax"), k_min.alias("_kmin"))

    def tick(k: Column) -> Column:
        return F.timestamp_micros(F.unix_micros("registered_at") + k * F.col("_t"))

    return out.select(
        "flow_id", "policy",
        F.greatest(F.col("_kmax") - F.col("_kmin") + 1, F.lit(0)).cast("bigint").alias("ticks_missed"),
        F.when(F.col("_kmax") >= 1, tick(F.col("_kmax"))).alias("last_tick"),
        tick(F.greatest(F.col("_kmax") + 1, F.lit(1))).alias("next_tick"),
    )


def overdue_flows(flows: DataFrame, as_of) -> DataFrame:
    """INGESTION and TIMER flows with at least one tick since their last execution."""
    return ticks(flows, as_of).filter(F.col("ticks_missed") > 0)


def timed_flows(flows: DataFrame) -> DataFrame:
    """The flows that a timer starts, with the columns that say when."""
    return flows.filter(F.col("policy").isin(POLICY_INGESTION, POLICY_TIMER)).select(
        "flow_id", "policy", F.coalesce("timer", F.lit(DEFAULT_TIMER_SECONDS)).alias("timer"), "registered_at", "last_executed"
    )


def ticks_between(flows: DataFrame, after, until) -> DataFrame:
    """Every timer tick since each flow's last execution that is later than ``after`` and not after ``until``."""
    n = F.col("ticks_missed")
    earlier = ticks(flows, after).select("flow_id", n.alias("_earlier"))
    new = ticks(flows, until).select("flow_id", "last_tick", n.alias("_all")).join(earlier, "flow_id").join(
        timed_flows(flows).select("flow_id", "timer"), "flow_id"
    ).select("flow_id", "last_tick", "timer", (F.col("_all") - F.col("_earlier")).alias("_n")).filter("_n > 0")
    # counted back from the last tick in runs of 10,000, so that a fast timer needs no long array
    new = new.withColumn("_from", F.expr("explode(sequence(0L, _n - 1, 10000L))"))
    new = new.withColumn("_back", F.expr("explode(sequence(_from, least(_from + 9999, _n - 1)))"))
    at = F.unix_micros("last_tick") - F.col("_back") * F.col("timer") * F.lit(1_000_000)
    return new.select("flow_id", F.timestamp_micros(at).alias("tick"))


def schedule_due_flows(flows: DataFrame, flow_inputs: DataFrame, versions: DataFrame, as_of) -> DataFrame:
    """Every flow due at ``as_of`` under its policy, with the reason."""
    def reasons(due: DataFrame) -> DataFrame:
        return due.filter("due").select(
            "flow_id", F.when(F.col("never_run"), F.lit("never_run")).otherwise(F.lit("inputs_changed")).alias("reason")
        )

    changed = reasons(_due(flows, flow_inputs, versions, POLICY_ANY_INPUT)).unionByName(
        reasons(_due(flows, flow_inputs, versions, POLICY_ALL_INPUT))
    )
    changed = changed.join(flows.select("flow_id", "policy"), "flow_id").select(
        "flow_id", "policy", "reason", F.lit(None).cast("bigint").alias("ticks_missed"),
        F.lit(None).cast("timestamp").alias("next_tick"),
    )
    timed = overdue_flows(flows, as_of).select(
        "flow_id", "policy", F.lit("timer").alias("reason"), "ticks_missed", "next_tick"
    )
    return changed.unionByName(timed)


def changed_datasets(versions: DataFrame, observations: DataFrame) -> DataFrame:
    """Datasets to which the poll batch gives at least one new version."""
    return commit_observations(versions, observations).select("data_id").distinct()


def dependent_flows(flow_inputs: DataFrame, changed: DataFrame) -> DataFrame:
    """Flows reading at least one changed dataset, with the sorted changed inputs."""
    hit = flow_inputs.select("flow_id", "data_id").join(changed.select("data_id").distinct(), "data_id", "left_semi")
    return hit.distinct().groupBy("flow_id").agg(F.array_sort(F.collect_list("data_id")).alias("changed_inputs"))


def mark_flows_executed(flows: DataFrame, task_results: DataFrame) -> DataFrame:
    """Each flow's last_executed moved forward to its latest submitted run (any status)."""
    latest = task_results.groupBy("flow_id").agg(F.max("submitted_at").alias("_latest"))
    return flows.select("flow_id", "last_executed").join(latest, "flow_id", "left").select(
        "flow_id", F.greatest("last_executed", "_latest").alias("last_executed")
    )


def updated_flows(flows: DataFrame, task_results: DataFrame) -> DataFrame:
    """The whole flows table with last_executed moved forward (for rewriting the table)."""
    moved = mark_flows_executed(flows, task_results).withColumnRenamed("last_executed", "_moved")
    return flows.join(moved, "flow_id").withColumn("last_executed", F.col("_moved")).select(*flows.columns)


DUE_FLOWS_SQL = """
WITH heads AS (SELECT data_id, created_at AS head_created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY data_id ORDER BY version DESC, seq DESC, version_id DESC) rn FROM versions)
  WHERE rn = 1),
c AS (SELECT f.flow_id, count(i.data_id) AS inputs,
             count(*) FILTER (WHERE h.head_created_at > f.last_executed) AS fresh_inputs
      FROM flows f LEFT JOIN flow_inputs i ON i.flow_id = f.flow_id LEFT JOIN heads h ON h.data_id = i.data_id
      WHERE f.policy = {policy} GROUP BY f.flow_id)
SELECT c.flow_id, c.inputs, c.fresh_inputs, f.last_executed IS NULL AS never_run,
       f.last_executed IS NULL OR {rule} AS due
FROM c JOIN flows f USING (flow_id)
"""

DUE_FLOWS_ANY_SQL = DUE_FLOWS_SQL.format(policy=2, rule="c.fresh_inputs > 0")
DUE_FLOWS_ALL_SQL = DUE_FLOWS_SQL.format(policy=3, rule="c.fresh_inputs = c.inputs")

OVERDUE_FLOWS_SQL = """
WITH b AS (SELECT flow_id, policy, registered_at, coalesce(timer, 86400) * 1000000 AS t,
                  epoch_us(coalesce(last_executed, registered_at)) - epoch_us(registered_at) AS ds,
                  epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(registered_at) AS da
           FROM flows WHERE policy IN (0, 1) AND coalesce(timer, 86400) > 0),
k AS (SELECT *, CAST(floor(da / t) AS BIGINT) AS kmax, greatest(1, CAST(floor(ds / t) AS BIGINT) + 1) AS kmin FROM b)
SELECT flow_id, policy, kmax - kmin + 1 AS ticks_missed,
       make_timestamp(epoch_us(registered_at) + kmax * t) AS last_tick,
       make_timestamp(epoch_us(registered_at) + (kmax + 1) * t) AS next_tick
FROM k WHERE kmax >= kmin
"""

MARK_FLOWS_EXECUTED_SQL = """
SELECT f.flow_id, CASE WHEN f.last_executed IS NULL THEN r.latest WHEN r.latest IS NULL THEN f.last_executed
                       ELSE greatest(f.last_executed, r.latest) END AS last_executed
FROM flows f LEFT JOIN (SELECT flow_id, max(submitted_at) AS latest FROM task_results GROUP BY flow_id) r USING (flow_id)
"""


def fired_by_batch(flows: DataFrame, flow_inputs: DataFrame, versions: DataFrame, new_versions: DataFrame) -> DataFrame:
    """ANY/ALL flows that a batch of new versions makes due, fired at the newest input head time.

    Heads are taken after the batch; only flows with an input that received a
    new version are considered.  This is the batch form of the firing stream.
    """
    after = versions.select("data_id", "version", "seq", "version_id", "created_at").unionByName(
        new_versions.select(
            "data_id", "version", "seq", F.lit(None).cast("string").alias("version_id"), "created_at"
        )
    )
    heads = latest_versions(after).select("data_id", F.col("created_at").alias("head_created_at"))
    chosen = flows.filter(F.col("policy").isin(POLICY_ANY_INPUT, POLICY_ALL_INPUT)).select(
        "flow_id", "policy", "last_executed"
    )
    touched = flow_inputs.select("flow_id", "data_id").join(new_versions.select("data_id").distinct(), "data_id")
    touched = touched.select("flow_id").distinct()
    edges = flow_inputs.select("flow_id", "data_id").join(chosen, "flow_id").join(heads, "data_id", "left")
    fresh = F.col("head_created_at") > F.col("last_executed")
    per_flow = edges.groupBy("flow_id", "policy", "last_executed").agg(
        F.count(F.lit(1)).alias("inputs"), F.count_if(F.coalesce(fresh, F.lit(False))).alias("fresh"),
        F.max("head_created_at").alias("fired_at"),
    ).join(touched, "flow_id", "left_semi")
    due = F.col("last_executed").isNull() | F.when(
        F.col("policy") == POLICY_ANY_INPUT, F.col("fresh") > 0
    ).otherwise(F.col("fresh") == F.col("inputs"))
    return per_flow.filter(due).select("flow_id", "policy", "fired_at")

SCHEDULE_DUE_FLOWS_SQL = f"""
SELECT flow_id, 2 AS policy, CASE WHEN never_run THEN 'never_run' ELSE 'inputs_changed' END AS reason,
       CAST(NULL AS BIGINT) AS ticks_missed, CAST(NULL AS TIMESTAMP) AS next_tick
FROM ({DUE_FLOWS_ANY_SQL}) WHERE due
UNION ALL
SELECT flow_id, 3, CASE WHEN never_run THEN 'never_run' ELSE 'inputs_changed' END, NULL, NULL
FROM ({DUE_FLOWS_ALL_SQL}) WHERE due
UNION ALL
SELECT flow_id, policy, 'timer', ticks_missed, next_tick FROM ({OVERDUE_FLOWS_SQL})
"""
