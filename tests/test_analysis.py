"""Task functions run once per task on exactly that task's resolved input rows."""

import hashlib
import json
import os
from collections import defaultdict

import pandas as pd

from strata.operators import analysis
from strata.operators import flows as flow_ops
from strata.plans import jobs
from strata.schemas import FLOW_INPUTS, LANDED_FILES, VERSIONS
from strata.sources.tables import Catalog


def test_apply_tasks_matches_python(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    cat = Catalog(spark, root)
    expanded = flow_ops.expand_tasks(cat.flows, cat.flow_inputs, cat.flow_outputs)
    tasks = expanded.collect()
    versions, files = analysis.with_replies(cat.versions, cat.payloads)
    rows = analysis.input_rows(expanded, versions, files).toPandas()
    assert len(rows)
    heads = {r.data_id: r.version for r in versions.groupBy("data_id").max("version")
             .withColumnRenamed("max(version)", "version").collect()}
    by_version = defaultdict(list)
    for r in rows.itertuples(index=False):
        by_version[(r.data_id, r.version)].append(r)
    want = {}
    for t in tasks:
        recs = []
        for i in t.inputs:
            v = i.version if i.version is not None else heads.get(i.data_id)
            recs.extend(by_version.get((i.data_id, v), []))
        kwargs = json.loads(t.kwargs)
        mc = kwargs.get("min_cases") if isinstance(kwargs, dict) else None
        agg = defaultdict(lambda: [0, 0, 0, 0, False, False, False])
        for r in recs:
            if isinstance(mc, (int, float)) and (0 if pd.isna(r.cases) else r.cases) < mc:
                continue
            a = agg[r.area_code]
            a[0] += 1
            for k, col in enumerate(("cases", "deaths", "tests")):
                val = getattr(r, col)
                if not pd.isna(val):
                    a[1 + k] += int(val)
                    a[4 + k] = True
        for area, a in agg.items():
            want[(t.flow_id, t.task_no, area)] = (a[0], a[1] if a[4] else None, a[2] if a[5] else None,
                                                   a[3] if a[6] else None)
    got = {(r.flow_id, r.task_no, r.area_code): (r.records, r.cases, r.deaths, r.tests)
           for r in jobs.apply_tasks(spark, root).collect()}
    assert got == want


def test_output_fingerprint_ignores_row_order(spark):
    a = spark.createDataFrame([("f", 0, "x", 1), ("f", 0, "y", 2)], "flow_id string, task_no int, k string, v int")
    b = spark.createDataFrame([("f", 0, "y", 2), ("f", 0, "x", 1)], "flow_id string, task_no int, k string, v int")
    fa = analysis.output_fingerprints(a.repartition(2), ["flow_id", "task_no"]).first()
    fb = analysis.output_fingerprints(b.coalesce(1), ["flow_id", "task_no"]).first()
    assert fa.checksum == fb.checksum and fa.rows == 2


def test_frame_form_equals_pandas_form(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    cat = Catalog(spark, root)
    tasks = flow_ops.expand_tasks(cat.flows, cat.flow_inputs, cat.flow_outputs)
    versions, files = analysis.with_replies(cat.versions, cat.payloads)
    rows = analysis.input_rows(tasks, versions, files)
    a = analysis.apply_tasks(tasks, rows, versions, analysis.area_totals, analysis.AREA_TOTALS)
    b = analysis.apply_tasks_frame(tasks, rows, versions, analysis.area_totals_frame)
    key = lambda r: (r.flow_id, r.task_no, r.area_code)
    assert {key(r): (r.records, r.cases, r.deaths, r.tests) for r in a.collect()} == {
        key(r): (r.records, r.cases, r.deaths, r.tests) for r in b.collect()
    }


def test_tasks_read_the_versions_they_name(spark):
    """A pinned version gives its own records, an altered file none, and each output is committed to its dataset."""
    head = b"report_date,area_code,area_name,cases,deaths,tests\n"
    bodies = {"f1": head + b"2025-01-01,A,x,1,0,5\n", "f2": head + b"2025-01-01,A,x,8,0,5\n", "f3": b"cut"}
    files = spark.createDataFrame([(n, bytearray(b)) for n, b in bodies.items()], LANDED_FILES)
    checksum = {n: hashlib.md5(b).hexdigest() for n, b in bodies.items()} | {"f3": "0" * 32}
    versions = spark.createDataFrame([
        (f"v{n}", data_id, n, n, checksum[f"f{n}"], None, f"f{n}", "csv", None, None)
        for n, data_id in ((1, "d"), (2, "d"), (3, "e"))
    ], VERSIONS)
    inputs = spark.createDataFrame([("old", "d", "x", 1), ("head", "d", "x", None), ("bad", "e", "x", None)], FLOW_INPUTS)
    outputs = spark.createDataFrame([(f, "out") for f in ("old", "head", "bad")], "flow_id string, data_id string")
    flows = spark.createDataFrame([(f, "fn", "{}", "ep") for f in ("old", "head", "bad")],
                                  "flow_id string, function_id string, function_args string, user_endpoint string")
    tasks = flow_ops.expand_tasks(flows, inputs, outputs)
    rows = analysis.input_rows(tasks, versions, files)
    totals = analysis.apply_tasks(tasks, rows, versions, analysis.area_totals, analysis.AREA_TOTALS).collect()
    assert {(r.flow_id, r.cases) for r in totals} == {("old", 1), ("head", 8)}
    done = analysis.analyse(tasks, versions, files, outputs, transform=analysis.area_totals_frame).collect()
    assert sorted((r.version, r.outcome) for r in done) == [(n, "new_version") for n in (1, 2, 3)]
    assert {r.flow_id: r.rows for r in done} == {"old": 1, "head": 1, "bad": 0}


def test_due_flows_are_analysed(spark):
    """Every due task commits one output for each dataset that its flow writes."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    cat = Catalog(spark, root)
    rows = jobs.analyse_due_flows(spark, root).collect()
    writes = {(r.flow_id, r.data_id) for r in cat.flow_outputs.collect()}
    assert rows and {(r.flow_id, r.data_id) for r in rows} <= writes
    assert len({(r.flow_id, r.task_no, r.data_id) for r in rows}) == len(rows)
    assert any(r.rows for r in rows)
