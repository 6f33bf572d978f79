"""Stored versions read back from their files, their revisions, the store's audit, and runs that cannot be repeated."""

import csv
import datetime as dt
import hashlib
import json
import os
import re

import pytest

from strata.functions.arguments import identity_text
from strata.operators import lineage
from strata.plans import jobs
from strata.schemas import NO_FUNCTION, TASK_RESULTS
from strata.sources.tables import Catalog

CODECS = {None: "utf-8", "utf-8": "utf-8", "utf8": "utf-8", "iso-8859-1": "latin-1", "latin1": "latin-1",
          "windows-1252": "cp1252", "cp1252": "cp1252"}


def root(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def as_date(text):
    try:
        return dt.date.fromisoformat(text) if text and re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
    except ValueError:
        return None


def as_count(value):
    if isinstance(value, str):
        value = int(value) if re.fullmatch("[0-9]+", value) else None
    return value if isinstance(value, int) and not isinstance(value, bool) and abs(value) < 2**63 else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flow_lookup(spark, folder):
    cat = Catalog(spark, root(folder))
    ids = {r.flow_id for t in (cat.task_results, cat.observations) for r in t.select("flow_id").distinct().collect()}
    records = {r.flow_id: tuple(r)[1:] for r in jobs.flow_records(spark, root(folder)).collect()}
    rows = jobs.lookup_flows(spark, root(folder)).collect()
    got = {r.flow_id: tuple(r)[1:] for r in rows}
    assert len(rows) == len(got) and got == {
        i: (i in records, *records.get(i, (None,) * 10)) for i in ids if i is not None
    }


def plain_irreproducible(task_results):
    groups, seen = {}, set()
    for r in sorted(task_results.collect(), key=lambda r: r.run_id):
        refs = r.input_data
        if r.run_id in seen or r.status != "SUCCEEDED" or r.function_id in (None, NO_FUNCTION) or refs is None:
            continue
        seen.add(r.run_id)
        if any(x is None or x.id is None or x.version is None for x in refs.values()):
            continue
        text = identity_text(r.kwargs, json.dumps({a: {"id": x.id, "version": x.version} for a, x in refs.items()}))
        for alias, o in (r.output_data or {}).items() if text else ():
            if o.checksum is not None:
                key = (r.function_id, hashlib.md5(text.encode()).hexdigest(), alias)
                groups.setdefault(key, []).append((r.run_id, o.checksum))
    return {(*k, len({c for _, c in g}), len(g), g[0][0], next(i for i, c in g if c != g[0][1]))
            for k, g in groups.items() if len({c for _, c in g}) > 1}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_irreproducible_runs_match_plain_grouping(spark, folder):
    results = Catalog(spark, root(folder)).task_results
    assert {tuple(r) for r in lineage.irreproducible_runs(results).collect()} == plain_irreproducible(results)


def test_irreproducible_run_is_named(spark):
    def run(run_id, kwargs, checksum, version=1, status="SUCCEEDED"):
        return {"run_id": run_id, "flow_id": "f", "function_id": "fn", "status": status, "kwargs": kwargs,
                "input_data": {"x": {"id": "d", "version": version}}, "output_data": {"o": {"id": "e", "checksum": checksum}}}

    rows = [run(5, '{"a":1,"b":2}', "p"), run(3, '{"b": 2, "a": 1}', "p"), run(7, '{"a":1,"b":2}', "q"),
            run(7, '{"a":1,"b":2}', "q"), run(8, '{"a":1,"b":2}', "r", version=None), run(9, "7", "s"),
            run(4, '{"a":1,"b":2}', "t", status="FAILED"), run(10, '{"a":1,"b":2}', "u", version=2)]
    got = lineage.irreproducible_runs(spark.createDataFrame(rows, TASK_RESULTS)).drop("arg_hash").collect()
    assert [tuple(r) for r in got] == [("fn", "o", 2, 3, 3, 7)]
