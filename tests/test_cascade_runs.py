"""The job that runs cascades: its tables hold what the report says, once, also after stops and for later versions."""

import datetime as dt
import os
import tempfile

import pytest

from strata.operators.cascade import cascade_new_versions, greatest_value
from strata.plans import commits
from strata.schemas import TABLES
from strata.sources.tables import Catalog

from .test_commits import copied_tables


class Stopped(Exception):
    pass


def table(spark, store, name):
    return spark.read.parquet(os.path.join(store, f"{name}.parquet"))


def contents(spark, store):
    columns = {"versions": ["version_id", "data_id", "version", "seq", "checksum", "created_at"], "runs": ["run_id", "flow_id", "kind"],
               "run_inputs": ["run_id", "data_id", "version", "found"], "run_outputs": ["run_id", "data_id", "version", "created"],
               "flow_executions": ["flow_id", "executed_at"]}
    return {name: sorted(map(repr, table(spark, store, name).select(*cols).collect())) for name, cols in columns.items()}


def test_stops_change_nothing(spark, monkeypatch):
    store, other = copied_tables(), copied_tables()
    c = Catalog(spark, store)
    report = cascade_new_versions(c.flows, c.flow_inputs, c.flow_outputs, c.versions, c.landed_versions, c.landed_files)
    want = {(r.flow_id, r.data_id, r.version, r.outcome == "new_version") for r in report.collect() if r.outcome in ("new_version", "unchanged")}
    before = c.versions.count()
    commits.run_cascade(spark, store, store)
    clean = contents(spark, store)
    outputs = table(spark, store, "run_outputs").join(table(spark, store, "runs"), "run_id")
    assert {(r.flow_id, r.data_id, r.version, r.created) for r in outputs.collect()} == want
    assert len(clean["versions"]) == before + sum(w[3] for w in want) > before
    commits.run_cascade(spark, store, store)
    assert contents(spark, store) == clean

    append, flows_run = commits.append_new, []

    def fn(inputs):
        flows_run.append({r.flow_id for r in inputs.select("flow_id").distinct().collect()})
        return greatest_value(inputs)

    for appends in (3, 4, 3):  # in the first wave or soon after, in a later one, and among the final tables
        left = appends

        def stopping(*args):
            nonlocal left
            if not left:
                raise Stopped
            left -= 1
            return append(*args)

        monkeypatch.setattr(commits, "append_new", stopping)
        with pytest.raises(Stopped):
            commits.run_cascade(spark, other, other, fn)
    monkeypatch.undo()
    commits.run_cascade(spark, other, other, fn)
    assert contents(spark, other) == clean
    ran = {w[0] for w in want}
    assert set().union(*flows_run) == ran


def test_later_versions_build_on_earlier_results(spark):
    """b reads s and writes t; d reads t and r and writes u.  First s lands with 9 cases, then r with 4 and later with 20."""
    store = tempfile.mkdtemp(prefix="strata-cascade-")

    def add(name, *rows):
        schema = TABLES[name]
        spark.createDataFrame([[r.get(f.name) for f in schema.fields] for r in rows], schema).write.mode("append").parquet(
            f"{store}/{name}.parquet")

    def land(data_id, version, day, cases):
        name = f"{data_id}{version}"
        add("landed_versions", dict(version_id=name, data_id=data_id, version=version, seq=version, created_at=dt.datetime(2024, 2, day),
                                    file_name=name, file_type="csv"))
        add("landed_files", dict(file_name=name, body=f"cases\n{cases}\n".encode()))
        commits.run_cascade(spark, store, store)

    add("flows", *[dict(flow_id=f, policy=2, last_executed=dt.datetime(2024, 1, 1)) for f in "bd"])
    add("flow_inputs", *[dict(flow_id=f, data_id=d, alias=d) for f, d in ("bs", "dt", "dr")])
    add("flow_outputs", dict(flow_id="b", data_id="t"), dict(flow_id="d", data_id="u"))
    add("versions")
    land("s", 1, 1, 9)
    land("r", 1, 2, 4)
    land("r", 2, 3, 20)
    outcomes = table(spark, store, "cascade_outcomes").select("batch_id", "flow_id", "wave", "outcome", "result", "version").collect()
    assert sorted(map(tuple, outcomes)) == [
        (0, "b", 1, "new_version", 9, 1), (0, "d", 2, "new_version", 9, 1), (1, "d", 1, "unchanged", 9, 1), (2, "d", 1, "new_version", 20, 2)]
    links = table(spark, store, "run_inputs").join(table(spark, store, "runs"), "run_id").select("flow_id", "data_id", "version", "found")
    assert sorted(map(str, map(tuple, links.collect()))) == sorted(map(str, [
        ("b", "s", 1, True), ("d", "t", 1, True), ("d", "r", None, False), ("d", "t", 1, True), ("d", "r", 1, True), ("d", "t", 1, True),
        ("d", "r", 2, True)]))
    assert sorted((r.data_id, r.version) for r in Catalog(spark, store).versions.collect()) == [("t", 1), ("u", 1), ("u", 2)]
