"""Flow identity, registration, task expansion and run recording against plain-Python rules."""

import datetime as dt
import hashlib
import json
import os
from collections import defaultdict

import pytest

from strata.functions.arguments import identity_text
from strata.operators import flows as flow_ops
from strata.plans import jobs
from strata.schemas import FLOW_REQUESTS
from strata.sources.tables import Catalog

from .brute import changes


def root(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def test_identity_example_and_key_order():
    inputs = json.dumps({"data1": {"id": "d1", "version": 1}})
    text = identity_text('{"arg1": 2, "arg2": 1}', inputs)
    assert hashlib.md5(text.encode()).hexdigest() == "33173c02a44f205707a262f8cb206c9f"
    assert identity_text('{"arg2":1,   "arg1":2}', inputs) == text
    assert identity_text('{"x": "\\u00e9"}', None) == identity_text('{"x": "é"}', None)
    assert '1.0' in identity_text('{"a": 1.0}', None) and '1000.0' in identity_text('{"a": 1e3}', None)
    assert identity_text("not json", None) is None


def test_argument_hash_in_spark_matches_python(spark):
    reqs = Catalog(spark, root("sf0.01")).flow_requests.collect()
    got = {r.request_id: r.arg_hash for r in jobs.argument_hash(spark, root("sf0.01")).collect()}
    for r in reqs:
        refs = {k: {"id": v.id, **({"version": v.version} if v.version is not None else {})}
                for k, v in (r.input_data or {}).items()}
        text = identity_text(r.flow_kwargs, json.dumps(refs))
        assert got[r.request_id] == (None if text is None else hashlib.md5(text.encode()).hexdigest())


def test_stored_flows_follow_the_same_rule(spark):
    cat = Catalog(spark, root("sf0.01"))
    ins = defaultdict(dict)
    for i in cat.flow_inputs.collect():
        ins[i.flow_id][i.alias] = {"id": i.data_id, **({"version": i.pinned_version} if i.pinned_version is not None else {})}
    flows = cat.flows.collect()
    same = sum(
        1 for f in flows
        if (t := identity_text(f.function_args, json.dumps(ins[f.flow_id]))) and hashlib.md5(t.encode()).hexdigest() == f.arg_hash
    )
    assert same >= len(flows) * 0.8


def test_sweep_gives_distinct_tasks(spark):
    flows = spark.createDataFrame(
        [("f1", "fn", '[{"arg1": 2, "arg2": 1}, {"arg2": 3, "arg1": 4}]', None, None, None, 3, None, "ep", "h",
          dt.datetime(2024, 1, 1)),
         ("f2", "fn", '{"a": 1}', None, None, None, 3, None, "ep", "h2", dt.datetime(2024, 1, 1)),
         ("f3", "fn", '[]', None, None, None, 3, None, "ep", "h3", dt.datetime(2024, 1, 1)),
         ("f4", "fn", 'oops', None, None, None, 3, None, "ep", "h4", dt.datetime(2024, 1, 1))],
        Catalog(spark, root("odd")).flows.schema,
    )
    tasks = flow_ops.flow_tasks(flows).collect()
    got = sorted((t.flow_id, t.task_no, json.loads(t.kwargs) if t.kwargs else None) for t in tasks)
    assert got == [("f1", 0, {"arg1": 2, "arg2": 1}), ("f1", 1, {"arg1": 4, "arg2": 3}), ("f2", 0, {"a": 1})]


def test_registration_rules(spark):
    t = dt.datetime(2025, 1, 1)
    out = {"o": {"collection_uuid": "c", "collection_url": "https://c", "url": None}}
    reqs = [
        (1, t, None, "fn", '{"a": 1}', {}, out, "d", 2, None, None, None),           # rejected: endpoint
        (2, t + dt.timedelta(1), "ep", "fn", '{"a":1}', {}, out, "d", 2, None, None, None),  # registered
        (3, t + dt.timedelta(2), "ep", "fn", '{ "a" : 1 }', {}, out, "d", 0, None, None, None),  # duplicate of 2
        (4, t, "ep", "fn", '{"b": 1}', {}, out, "d", 0, None, None, None),           # rejected: url
        (5, t, "ep", "fn", '{"c": 1}', {"x": {"id": "nope", "version": None}}, out, "d", 1, None, None, None),  # input
    ]
    req = spark.createDataFrame(reqs, FLOW_REQUESTS)
    cat = Catalog(spark, root("odd"))
    got = {r.request_id: (r.outcome, r.reason, r.timer) for r in flow_ops.registration_outcomes(req, cat.flows, cat.datasets).collect()}
    assert got[1] == ("rejected", "endpoint", None)
    assert got[2] == ("registered", None, None)
    assert got[3] == ("duplicate", None, 86400)
    assert got[4] == ("rejected", "url", 86400)
    assert got[5] == ("rejected", "input", 86400)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_record_task_results_matches_brute_force(spark, folder):
    cat = Catalog(spark, root(folder))
    from strata.operators import lineage
    env = lineage.counted_envelopes(cat.task_results).dropDuplicates(["run_id"]).collect()
    versions = [r.asDict() for r in cat.versions.collect()]
    exists = {(v["data_id"], v["version"]) for v in versions}
    head = {}
    for v in versions:
        head[v["data_id"]] = max(head.get(v["data_id"], 0), v["version"])
    want = set()
    outs = []
    for e in env:
        for alias, ref in (e.input_data or {}).items():
            ver = ref.version if ref.version is not None else head.get(ref.id)
            want.add((e.run_id, "input", alias, ref.id, ver, (ref.id, ver) in exists, None))
        for alias, o in (e.output_data or {}).items():
            outs.append({"data_id": o.id, "run_id": e.run_id, "alias": alias, "checksum": o.checksum})
    for r in changes(versions, outs, skip_stored=False, pos="run_id", tiebreak="alias"):
        want.add((r["run_id"], "output", r["alias"], r["data_id"], r["version"], True, r["changed"]))
    got = {(r.run_id, r.role, r.alias, r.data_id, r.version, r.found, r.created)
           for r in jobs.record_task_results(spark, root(folder)).collect()}
    assert got == want
