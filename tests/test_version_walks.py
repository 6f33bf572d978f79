"""Outdated results against all pairs of ancestors; the current-version table and timers as streams, batch by batch."""

import datetime as dt
import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from strata.operators import graph, staleness
from strata.plans import jobs
from strata.sources.tables import Catalog
from strata.streaming import jobs as S

from .test_streaming import land, root, split_files


def outdated(pairs, newest):
    """From (version, ancestor, depth) and each dataset's newest number."""
    found = defaultdict(list)
    for node, (data_id, version), depth in pairs:
        if version < newest[data_id]:
            found[node].append((depth, version - newest[data_id], data_id, version))
    return {
        (*node, node[1] == newest[node[0]], min(a[0] for a in ancestors), *min(a[1:] for a in ancestors)[1:],
         -min(a[1] for a in ancestors))
        for node, ancestors in found.items()
    }


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_outdated_versions(spark, folder):
    pairs = [((r.data_id, r.version), (r.anc_data_id, r.anc_version), r.depth)
             for r in jobs.trace_upstream_versions(spark, root(folder)).collect()]
    newest = {}
    results = jobs.record_task_results(spark, root(folder)).where("role = 'output'").select("data_id", "version")
    for r in results.unionByName(Catalog(spark, root(folder)).versions.select("data_id", "version")).collect():
        newest[r.data_id] = max(newest.get(r.data_id, 0), r.version or 0)
    got = [tuple(r) for r in jobs.outdated_versions(spark, root(folder)).collect()]
    assert len(got) == len(set(got)) and set(got) == outdated(pairs, newest)


def test_outdated_versions_on_a_cycle(spark):
    edges = [("a", 1, "b", 1), ("b", 1, "c", 1), ("c", 1, "b", 1), ("c", 1, "d", 2), ("a", 2, "d", 2), ("d", 2, "e", 1)]
    lineage = spark.createDataFrame([(True, *e) for e in edges],
                                    "in_found boolean, in_data_id string, in_version int, out_data_id string, out_version int")
    versions = spark.createDataFrame([("a", 3), ("c", 4)], "data_id string, version int")
    got = {tuple(r) for r in graph.outdated_versions(lineage, versions).collect()}
    assert got == {("b", 1, True, 1, "c", 1, 3), ("c", 1, False, 2, "c", 1, 3), ("d", 2, True, 1, "c", 1, 3), ("e", 1, True, 2, "c", 1, 3)}


def expected_current(versions, observations):
    """One row per dataset, worked out poll by poll."""
    heads, polls = {}, defaultdict(dict)
    for v in versions:
        h = heads.setdefault(v.data_id, [None, None, None, -1])
        h[:3] = max([h[:3], [v.version, v.seq, v.checksum]], key=lambda x: (x[0] or 0, x[1] or 0))
        h[3] = max(h[3], v.seq)
    for o in observations:
        polls[o.data_id][o.seq] = o
    rows = set()
    for data_id in heads.keys() | polls.keys():
        version, seq, checksum, last = heads.get(data_id, (None, None, None, -1))
        checked, unchanged = None, 0
        for s in sorted(s for s in polls[data_id] if s > last):
            o = polls[data_id][s]
            checked, unchanged = o.received_at, unchanged + 1
            if o.checksum != checksum:
                version, seq, checksum, unchanged = (version or 0) + 1, s, o.checksum, 0
        rows.add((data_id, version, checksum, seq, checked, unchanged))
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_current_versions_over_batches_and_a_restart(spark, folder):
    cat, work = Catalog(spark, root(folder)), tempfile.mkdtemp()
    parts, watched = split_files(cat.observations, "seq", 5, f"{work}/parts"), f"{work}/in"
    for upto in (2, 5, 5):  # the last start finds nothing new
        land(parts, watched, upto)
        S.run_current_versions(spark, watched, cat.versions, f"{work}/out", max_files=1, batches_per_snapshot=2).awaitTermination()
        seen = spark.read.schema(cat.observations.schema).parquet(watched).collect()
        got = [tuple(r) for r in S.current_versions(spark, f"{work}/out").collect()]
        assert len(got) == len(set(got)) and set(got) == expected_current(cat.versions.collect(), seen)
    assert len(os.listdir(f"{work}/out/snapshots")) == 3


def test_polls_without_any_content(spark):
    polls = spark.createDataFrame([("a", 1, None), ("a", 2, None), ("b", 1, "x"), ("b", 1, "x"), ("b", 2, None)],
                                  "data_id string, seq long, checksum string").withColumn("received_at", F.timestamp_seconds("seq"))
    rows = S.updated_versions(spark.createDataFrame([], S.CURRENT_VERSIONS), polls).drop("checked_at").collect()
    assert {tuple(r) for r in rows} == {("a", None, None, None, 2, 2), ("b", 2, None, 2, 0, 2)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_timers_over_batches_and_a_restart(spark, folder):
    start = dt.datetime(2025, 7, 1)
    cat, work = Catalog(spark, root(folder)), tempfile.mkdtemp()
    parts, watched = split_files(cat.observations, "seq", 4, f"{work}/parts"), f"{work}/in"
    for upto in (2, 4, 4):
        land(parts, watched, upto)
        S.run_timer_flows(spark, watched, cat.flows, start, f"{work}/out", max_files=1).awaitTermination()
    firings = spark.read.parquet(f"{work}/out/firings").select("flow_id", "tick", "ticks")
    end = max(start, cat.observations.agg(F.max("received_at")).first()[0])
    want = {}
    for f in cat.flows.where("policy IN (0, 1)").collect():
        timer = dt.timedelta(seconds=86400 if f.timer is None else f.timer)
        since, missed = f.last_executed or f.registered_at, []
        if timer >= dt.timedelta(seconds=1):
            tick = f.registered_at + timer * max(1, (since - f.registered_at) // timer + 1)
            while tick <= end:
                if tick <= start:
                    missed.append(tick)
                else:
                    want[f.flow_id, tick] = 1
                tick += timer
        if missed:
            want[f.flow_id, missed[-1]] = len(missed)
    got = firings.collect()
    assert len(got) == len(want) and {(r.flow_id, r.tick): r.ticks for r in got} == want
    total = firings.groupBy("flow_id").agg(F.sum("ticks")).collect()
    assert {tuple(r) for r in total} == {(r.flow_id, r.ticks_missed) for r in staleness.overdue_flows(cat.flows, end).collect()}
