"""Write jobs stopped after every append and run again leave the same tables as one clean run."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from strata.functions.arguments import identity_text
from strata.operators import ingest
from strata.plans import commits
from strata.sources.tables import Catalog
from tests.test_commits import copied_tables


class Stopped(Exception):
    pass


def rows(spark, root, name, columns):
    return sorted(map(repr, spark.read.parquet(os.path.join(root, f"{name}.parquet")).select(*columns).collect()))


TABLES = {"versions": ["version_id", "data_id", "version", "seq", "checksum"], "run_outputs": ["run_id", "data_id", "version"],
          "runs": ["run_id", "kind"]}


@pytest.mark.parametrize("job", [commits.ingest_replies, commits.record_runs])
def test_stopped_after_each_append(spark, monkeypatch, job):
    store, other = copied_tables(), copied_tables()
    job(spark, store, store)
    append, stop_after = commits.append_new, 1
    while True:
        done = 0

        def counted(*args):
            nonlocal done
            if done == stop_after:
                raise Stopped
            done += 1
            return append(*args)

        monkeypatch.setattr(commits, "append_new", counted)
        try:
            job(spark, other, other)
            break
        except Stopped:
            stop_after += 1
    assert stop_after > 3
    for name, columns in TABLES.items():
        assert rows(spark, other, name, columns) == rows(spark, store, name, columns), name
    outputs = spark.read.parquet(os.path.join(store, "run_outputs.parquet"))
    stored = Catalog(spark, store).versions.select("data_id", "version")
    assert outputs.where("version IS NOT NULL").join(stored, ["data_id", "version"], "left_anti").count() == 0


@pytest.mark.parametrize("kept", [0.2, 0.7])
def test_poll_log_stopped_during_an_append(spark, monkeypatch, kept):
    """Any part of a commit's rows may be there when it stopped; running it again gives the tables of one clean run."""
    store, other = copied_tables(), copied_tables()
    commits.commit_poll_log(spark, store, store)
    commits.commit_poll_log(spark, store, store)
    append = commits.append_new

    def part(df, path, keys):
        if path.endswith("versions.parquet"):
            append(df.where(F.pmod(F.xxhash64("version_id"), F.lit(100)) < 100 * kept), path, keys)
            raise Stopped
        return append(df, path, keys)

    monkeypatch.setattr(commits, "append_new", part)
    with pytest.raises(Stopped):
        commits.commit_poll_log(spark, other, other)
    monkeypatch.undo()
    commits.commit_poll_log(spark, other, other)
    assert rows(spark, other, "versions", TABLES["versions"]) == rows(spark, store, "versions", TABLES["versions"])
    for name in ("unchanged_observations", "committed_polls"):
        assert rows(spark, other, name, ["data_id", "seq"]) == rows(spark, store, name, ["data_id", "seq"]), name


def test_polls_of_a_source_are_committed_in_time_order(spark):
    sources = spark.createDataFrame([(f"d{i}", f"http://made.up/{i}") for i in range(20)], "data_id string, url string")
    none = Catalog(spark, copied_tables()).versions.limit(0)
    polls = []
    for day in (3, 1, 2):
        fetched = ingest.fetch_sources(sources, lambda url, day=day: (200, "text/csv", f"{url},{day}".encode()))
        polls.append(ingest.as_payloads(fetched, dt.datetime(2026, 1, day)))
    payloads = polls[0].unionByName(polls[1]).unionByName(polls[2])
    assert payloads.select("fetch_id").distinct().count() == 60
    made = ingest.ingest_sources(payloads, none).join(payloads.select("fetch_id", F.dayofmonth("fetched_at").alias("day")), "fetch_id")
    assert made.where("version = day").count() == 60


def test_a_second_schedule_fires_nothing_new(spark):
    store, at = copied_tables(), dt.datetime(2026, 1, 1)
    commits.schedule(spark, store, store, at)
    commits.schedule(spark, store, store, at + dt.timedelta(seconds=1))
    fired = spark.read.parquet(os.path.join(store, "flow_executions.parquet"))
    again = fired.groupBy("flow_id").count().where("count > 1").select("flow_id")
    c = Catalog(spark, store)
    always = c.flows.where("policy = 3").join(c.flow_inputs, "flow_id", "left_anti").select("flow_id")
    assert fired.count() > 0 and again.join(always, "flow_id", "left_anti").count() == 0


def test_a_document_can_return_to_earlier_content(spark):
    store = copied_tables()
    path = os.path.join(store, "datasets.parquet")
    datasets = spark.createDataFrame(spark.read.parquet(path).collect(), Catalog(spark, store).datasets.schema)
    for name in ("first name", "second name", "first name"):
        datasets.withColumn("name", F.lit(name)).write.mode("overwrite").parquet(path)
        spark.catalog.refreshByPath(path)
        commits.publish_documents(spark, store, store)
        published = spark.read.parquet(os.path.join(store, "search_documents.parquet"))
        now = commits.current_documents(published)
        assert now.count() == published.select("version_id").distinct().count()
        assert now.where(F.to_json(F.struct("*")).contains(name)).count() == now.count()


def test_constants_that_are_not_json():
    assert identity_text('{"a": NaN}', None) is None and identity_text("[-Infinity]", None) is None
    assert identity_text('{"a": 1}', None) is not None


def test_csv_fields_at_both_ends(spark):
    lines = [",A1,North,1,2,3", '"a,""b""",x,', ",", "", "a"]
    df = spark.createDataFrame([(x,) for x in lines], "line string").select(ingest._csv_fields(F.col("line")))
    assert [r[0] for r in df.collect()] == [["", "A1", "North", "1", "2", "3"], ['a,"b"', "x", ""], ["", ""], [""], ["a"]]
