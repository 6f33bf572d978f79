"""Operational reports: how healthy each polled source is, and how far each flow's outputs lag its inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.ingest import screened
from strata.operators.staleness import head_times


def source_fetch_health(payloads: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per polled source: fetches, accepted ones, failures by reason, last success and failures since it.

    Two partial aggregates over the replies (per source) and one join of the
    replies to the per-source last success; no window over a source's history.
    """
    s = screened(payloads).select("data_id", "fetch_id", "fetched_at", "reason")
    per = s.groupBy("data_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason") == "status").alias("status_failures"),
        F.count_if(F.col("reason") == "charset").alias("charset_failures"),
        F.max("fetched_at").alias("last_fetch_at"),
        F.max(F.when(F.col("reason").isNull(), F.col("fetched_at"))).alias("last_ok_at"),
    )
    since = s.join(per.select("data_id", "last_ok_at"), "data_id").groupBy("data_id").agg(
        F.count_if(F.col("reason").isNotNull() & (F.col("last_ok_at").isNull() | (F.col("fetched_at") > F.col("last_ok_at"))))
        .alias("failures_since_ok")
    )
    sources = datasets.filter(F.col("url").isNotNull()).select("data_id", "url")
    return sources.join(per, "data_id").join(since, "data_id").select(
        "data_id", "url", "fetches", "accepted", "status_failures", "charset_failures", "last_fetch_at", "last_ok_at",
        "failures_since_ok",
    )


def flow_output_lag(flows: DataFrame, flow_inputs: DataFrame, flow_outputs: DataFrame, versions: DataFrame) -> DataFrame:
    """Per flow with inputs and outputs: newest input head time, oldest output head time and the gap in seconds.

    A positive lag means some output was last refreshed before the newest input
    change; datasets without a head time are left out of both sides.
    """
    heads = head_times(versions).filter(F.col("head_created_at").isNotNull())
    ins = flow_inputs.select("flow_id", "data_id").distinct().join(heads, "data_id").groupBy("flow_id").agg(
        F.max("head_created_at").alias("newest_input_at")
    )
    outs = flow_outputs.select("flow_id", "data_id").distinct().join(heads, "data_id").groupBy("flow_id").agg(
        F.min("head_created_at").alias("oldest_output_at")
    )
    lag = (F.unix_micros("newest_input_at") - F.unix_micros("oldest_output_at")) / F.lit(1_000_000.0)
    return flows.select("flow_id", "policy").join(ins, "flow_id").join(outs, "flow_id").select(
        "flow_id", "policy", "newest_input_at", "oldest_output_at", lag.alias("lag_seconds")
    )


FLOW_OUTPUT_LAG_SQL = """
WITH h AS (SELECT data_id, created_at AS t FROM (
  SELECT *, row_number() OVER (PARTITION BY data_id ORDER BY version DESC, seq DESC, version_id DESC) rn FROM versions)
  WHERE rn = 1 AND created_at IS NOT NULL),
i AS (SELECT flow_id, max(h.t) AS newest_input_at FROM (SELECT DISTINCT flow_id, data_id FROM flow_inputs) e
      JOIN h USING (data_id) GROUP BY flow_id),
o AS (SELECT flow_id, min(h.t) AS oldest_output_at FROM (SELECT DISTINCT flow_id, data_id FROM flow_outputs) e
      JOIN h USING (data_id) GROUP BY flow_id)
SELECT f.flow_id, f.policy, i.newest_input_at, o.oldest_output_at,
       (epoch_us(i.newest_input_at) - epoch_us(o.oldest_output_at)) / 1e6 AS lag_seconds
FROM flows f JOIN i USING (flow_id) JOIN o USING (flow_id)
"""


def orphan_datasets(datasets: DataFrame, flow_outputs: DataFrame, versions: DataFrame) -> DataFrame:
    """Catalog datasets with no source URL and no producing flow: nothing can ever give them a new version.

    ``versions`` counts what they hold today, so empty leftovers can be told
    apart from frozen datasets that still carry history.
    """
    produced = flow_outputs.select("data_id").distinct()
    counts = versions.groupBy("data_id").agg(F.count(F.lit(1)).alias("versions"))
    return (
        datasets.filter(F.col("url").isNull())
        .join(produced, "data_id", "left_anti")
        .join(counts, "data_id", "left")
        .select("data_id", "name", "collection_url", F.coalesce("versions", F.lit(0)).cast("bigint").alias("versions"))
    )


def ingestion_runs(outcomes: DataFrame, flows: DataFrame, flow_outputs: DataFrame) -> DataFrame:
    """One ingestion run per accepted reply, linked to the version it made or repeated and to its flow."""
    from strata.operators.ingest import ingestion_flows

    accepted = outcomes.filter(F.col("outcome") != "failed")
    return accepted.join(ingestion_flows(flows, flow_outputs).select("data_id", "flow_id"), "data_id", "left").select(
        F.col("fetch_id").alias("run_id"), "flow_id", "data_id", "version", (F.col("outcome") == "new_version").alias(
            "created"
        ),
    )


ORPHAN_DATASETS_SQL = """
SELECT d.data_id, d.name, d.collection_url, CAST(coalesce(v.n, 0) AS BIGINT) AS versions
FROM datasets d LEFT JOIN (SELECT data_id, count(*) AS n FROM versions GROUP BY data_id) v USING (data_id)
WHERE d.url IS NULL AND d.data_id NOT IN (SELECT data_id FROM flow_outputs)
"""
