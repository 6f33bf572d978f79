"""Streams equal their batch forms over several micro-batches and across a restart."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.operators import ingest, lineage, search, staleness
from strata.operators import versions as V
from strata.schemas import FLOW_INPUTS, FLOWS, PAYLOADS, TASK_RESULTS, VERSIONS
from strata.sources.tables import Catalog
from strata.streaming import jobs as S

from .oracle import spark_rows


def root(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def same(a, b):
    ca, ra = spark_rows(a)
    cb, rb = spark_rows(b.select(*ca))
    return sorted(map(repr, ra)) == sorted(map(repr, rb))


def split_files(df, order_col, parts, folder):
    """Write ``df`` as ``parts`` files in ``order_col`` ranges, the order a poller would land them."""
    q = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0)
    bounds = [None] + q + [None]
    paths = []
    for i in range(parts):
        lo, hi = bounds[i], bounds[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(order_col) > lo)
        if hi is not None:
            cond = cond & (F.col(order_col) <= hi)
        path = os.path.join(folder, f"part{i}")
        df.filter(cond).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def land(paths, into, upto):
    """Copy the first ``upto`` parts into the watched folder, stamped so they arrive in order."""
    os.makedirs(into, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for f in os.listdir(p):
            target = os.path.join(into, f"{i:03d}-{f}")
            if f.endswith(".parquet") and not os.path.exists(target):
                shutil.copy(os.path.join(p, f), target)
                os.utime(target, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_versioning_stream_across_restart(spark, folder):
    cat = Catalog(spark, root(folder))
    work = tempfile.mkdtemp(prefix="strata-stream-")
    paths = split_files(cat.observations, "seq", 4, os.path.join(work, "parts"))
    src, out = os.path.join(work, "landing"), os.path.join(work, "out")
    land(paths, src, 2)
    S.run_commit_observations(spark, src, cat.versions, out, max_files=1, batches_per_snapshot=2).awaitTermination()
    land(paths, src, 4)
    S.run_commit_observations(spark, src, cat.versions, out, max_files=1, batches_per_snapshot=2).awaitTermination()
    got = spark.read.parquet(f"{out}/versions").drop("batch_id")
    assert same(got, V.commit_observations(cat.versions, cat.observations))
    snapshot = spark.read.parquet(f"{out}/versions_snapshots/batch_id=2")  # one row per dataset, whatever came before
    assert snapshot.count() == snapshot.select("data_id").distinct().count() > 0

    S.run_search_documents(spark, f"{out}/versions", cat.datasets, cat.tag_links, cat.flow_outputs, out).awaitTermination()
    docs = spark.read.parquet(f"{out}/documents")
    want = search.documents_for_new_versions(
        V.commit_observations(cat.versions, cat.observations), cat.datasets, cat.tag_links, cat.flow_outputs
    )
    assert same(docs, want)

    S.run_due_flows(spark, f"{out}/versions", cat.flows, cat.flow_inputs, cat.versions, out).awaitTermination()
    fired = S.current_firings(spark.read.parquet(f"{out}/firings"))
    want = staleness.fired_by_batch(
        cat.flows, cat.flow_inputs, cat.versions, V.commit_observations(cat.versions, cat.observations)
    )
    assert same(fired, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_and_record_streams_across_restart(spark, folder):
    cat = Catalog(spark, root(folder))
    work = tempfile.mkdtemp(prefix="strata-stream-")
    pay_parts = split_files(cat.payloads, "fetch_id", 3, os.path.join(work, "pay"))
    run_parts = split_files(cat.task_results, "run_id", 3, os.path.join(work, "runs"))
    psrc, rsrc, out = os.path.join(work, "p"), os.path.join(work, "r"), os.path.join(work, "out")
    for upto in (1, 3):
        land(pay_parts, psrc, upto)
        land(run_parts, rsrc, upto)
        S.run_ingest_payloads(spark, psrc, cat.versions, f"{out}/i", max_files=1, batches_per_snapshot=2).awaitTermination()
        S.run_record_task_results(spark, rsrc, cat.versions, f"{out}/r", max_files=1).awaitTermination()
        S.run_envelope_quarantine(spark, rsrc, f"{out}/r", max_files=1).awaitTermination()
        S.run_failure_report(spark, rsrc, cat.flows, f"{out}/f", max_files=1).awaitTermination()
    assert same(spark.read.parquet(f"{out}/i/outcomes").drop("batch_id"), ingest.ingest_sources(cat.payloads, cat.versions))
    assert same(spark.read.parquet(f"{out}/r/records").drop("batch_id"),
                lineage.record_task_results(cat.task_results, cat.versions))
    assert same(spark.read.parquet(f"{out}/i/versions").drop("batch_id"),
                ingest.ingestion_versions(cat.payloads, cat.versions))
    landed = spark.read.parquet(f"{out}/i/landing").drop("batch_id", "body", "data_id")
    assert same(landed, ingest.write_payloads(cat.payloads))
    ins, outs = lineage.recorded_runs(cat.task_results, cat.versions)
    assert same(spark.read.parquet(f"{out}/r/versions").drop("batch_id"), lineage.new_run_versions(outs, cat.versions))
    assert same(spark.read.parquet(f"{out}/f/failures"), lineage.failure_report(cat.task_results, cat.flows))
    assert same(spark.read.parquet(f"{out}/r/envelope_violations"), lineage.envelope_violations(cat.task_results))


def test_lower_ids_in_later_batches_are_kept(spark):
    """Replies and runs arrive out of order, and some arrive again: each gets exactly one outcome."""
    t0 = dt.datetime(2025, 1, 1)
    work = tempfile.mkdtemp(prefix="strata-order-")
    no_versions = spark.createDataFrame([], VERSIONS)

    def reply(fetch_id, body):
        return (fetch_id, "d", "u", t0, 200, "text/csv", None, bytearray(body))

    def run(run_id, checksum):
        return {"run_id": run_id, "flow_id": "f", "status": "SUCCEEDED", "submitted_at": t0, "input_data": {},
                "output_data": {"o": {"id": "e", "file_bn": f"n{run_id}", "checksum": checksum}}}

    replies = [[reply(7, b"x")], [reply(5, b"y"), reply(7, b"x")], [reply(6, b"y")]]
    runs = [[run(7, "x")], [run(5, "y"), run(7, "x")], [run(6, "y")]]
    for kind, batches, schema in (("p", replies, PAYLOADS), ("r", runs, TASK_RESULTS)):
        parts = [os.path.join(work, f"{kind}{i}") for i in range(3)]
        for path, rows in zip(parts, batches):
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
        land(parts, os.path.join(work, kind), 3)
    out = os.path.join(work, "out")
    S.run_ingest_payloads(spark, os.path.join(work, "p"), no_versions, f"{out}/i", max_files=1).awaitTermination()
    S.run_record_task_results(spark, os.path.join(work, "r"), no_versions, f"{out}/r", max_files=1).awaitTermination()
    got = spark.read.parquet(f"{out}/i/outcomes").select("fetch_id", "outcome", "version").collect()
    assert sorted(map(tuple, got)) == [(5, "new_version", 2), (6, "unchanged", 2), (7, "new_version", 1)]
    got = spark.read.parquet(f"{out}/r/records").select("run_id", "created", "version").collect()
    assert sorted(map(tuple, got)) == [(5, True, 2), (6, False, 2), (7, True, 1)]
    assert sorted(r.run_id for r in spark.read.parquet(f"{out}/r/runs").collect()) == [5, 6, 7]


def test_batch_cut_short_is_completed(spark):
    """A crash may leave some files of a batch; its replay adds only the missing rows."""
    cat = Catalog(spark, root("sf0.001"))
    want = V.commit_observations(cat.versions, cat.observations)
    work = tempfile.mkdtemp(prefix="strata-crash-")
    src, out = os.path.join(work, "landing"), os.path.join(work, "out")
    cat.observations.coalesce(1).write.parquet(os.path.join(work, "part"))
    land([os.path.join(work, "part")], src, 1)
    want.filter("version % 2 = 0").write.parquet(f"{out}/versions/batch_id=0")
    S.run_commit_observations(spark, src, cat.versions, out).awaitTermination()
    assert same(spark.read.parquet(f"{out}/versions").drop("batch_id"), want)


def test_flow_waits_for_changes_after_its_last_firing(spark):
    t0 = dt.datetime(2025, 1, 1)

    def at(hours):
        return t0 + dt.timedelta(hours=hours)

    flows = spark.createDataFrame(
        [("any", "fn", "{}", None, None, None, 2, at(10), "ep", "h1", t0),
         ("all", "fn", "{}", None, None, None, 3, at(10), "ep", "h2", t0),
         ("new", "fn", "{}", None, None, None, 3, None, "ep", "h3", t0)], FLOWS,
    )
    ins = spark.createDataFrame([(f, d, d, None) for f in ("any", "all", "new") for d in ("a", "b")], FLOW_INPUTS)
    stored = spark.createDataFrame(
        [("va1", "a", 1, 1, "c1", t0, None, None, None, None), ("vb1", "b", 1, 1, "c1", at(12), None, None, None, None)],
        VERSIONS,
    )
    work = tempfile.mkdtemp(prefix="strata-fire-")
    sink = os.path.join(work, "versions")
    # a changes, a changes again, a version of a comes with an old time, then b changes too
    arrivals = [("a", 2, 15), ("a", 3, 20), ("a", 4, 5), ("b", 2, 25), ("a", 5, 30)]
    parts = [os.path.join(work, f"b{i}") for i in range(len(arrivals))]
    for part, (data_id, version, hours) in zip(parts, arrivals):
        row = (data_id, version, version, f"c{version}", at(hours), None, None, None, None)
        spark.createDataFrame([row], S.VERSION_ROWS).coalesce(1).write.parquet(part)
    out = os.path.join(work, "out")
    for upto in (2, 5):  # stopped and started again in between
        land(parts, sink, upto)
        S.run_due_flows(spark, sink, flows, ins, stored, out, max_files=1, batches_per_snapshot=2).awaitTermination()
    fired = spark.read.parquet(f"{out}/firings")
    assert sorted((r.batch_id, r.flow_id, r.fired_at) for r in fired.collect()) == [
        (0, "all", at(15)), (0, "any", at(15)), (0, "new", at(15)), (1, "any", at(20)), (3, "any", at(25)),
        (4, "all", at(30)), (4, "any", at(30)), (4, "new", at(30)),
    ]
    assert {r.fired_at for r in S.current_firings(fired).collect()} == {at(30)}
