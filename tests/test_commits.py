"""Write jobs append their rows once: a second run after completion adds nothing."""

import datetime as dt
import os
import shutil
import tempfile

import pytest

from strata.operators import versions as V
from strata.plans import commits
from strata.sources.tables import Catalog


def copied_tables():
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    work = tempfile.mkdtemp(prefix="strata-store-")
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.makedirs(os.path.join(work, f))
            shutil.copy(os.path.join(src, f), os.path.join(work, f, "part-0.parquet"))
    return work


@pytest.fixture()
def store():
    return copied_tables()


def counts(spark, store):
    out = {}
    for name in sorted(os.listdir(store)):
        if name.endswith(".parquet"):
            out[name] = spark.read.parquet(os.path.join(store, name)).count()
    return out


def test_jobs_are_rerunnable(spark, store):
    cat = Catalog(spark, store)
    want_new = V.commit_observations(cat.versions, cat.observations).count()
    before = counts(spark, store)
    jobs = [
        lambda: commits.commit_poll_log(spark, store, store),
        lambda: commits.register_datasets(spark, store, store),
        lambda: commits.register_flows(spark, store, store),
        lambda: commits.ingest_replies(spark, store, store),
        lambda: commits.record_runs(spark, store, store),
        lambda: commits.schedule(spark, store, store, dt.datetime(2026, 1, 1)),
        lambda: commits.mark_executed(spark, store, store),
        lambda: commits.publish_documents(spark, store, store),
        lambda: commits.quarantine_observations(spark, store, store),
        lambda: commits.notify_failures(spark, store, store),
    ]
    commits.commit_poll_log(spark, store, store)
    after_commit = counts(spark, store)
    assert after_commit["versions.parquet"] == before["versions.parquet"] + want_new
    for job in jobs[1:]:
        job()
    first = counts(spark, store)
    for job in jobs:
        job()
    second = counts(spark, store)
    assert first == second
    again = Catalog(spark, store)
    flows = commits.current_flows(again.flows, spark.read.parquet(os.path.join(store, "flow_executions.parquet")))
    assert flows.count() == again.flows.count()
