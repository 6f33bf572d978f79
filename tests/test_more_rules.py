"""More reports against plain-Python versions of their rules, over the sf0.01 and odd tables."""

import datetime as dt
import hashlib
import json
import os
import re
from collections import defaultdict

import pytest

from strata.functions.arguments import identity_text
from strata.operators import ingest
from strata.plans import jobs
from strata.sources.tables import Catalog

ZERO = "00000000-0000-0000-0000-000000000000"
CTIME = re.compile(r"^\s*[A-Za-z]{3}\s+([A-Za-z]{3})\s+(\d{1,2})\s+(\d{1,2}:\d{2}:\d{2})\s+(\d{4})\s*$")
ISO = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$")


def root(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def parse_time(text):
    if text is None:
        return None
    m = CTIME.match(text)
    if m:
        try:
            return dt.datetime.strptime(" ".join(m.groups()), "%b %d %H:%M:%S %Y")
        except ValueError:
            return None
    if ISO.match(text):
        try:
            return dt.datetime.fromisoformat(text)
        except ValueError:
            return None
    return None


def violations(e):
    out = set()
    if e.input_data is None:
        out.add("input_data")
    else:
        for alias, ref in e.input_data.items():
            if ref is None or ref.id is None:
                out.add(f"input_data.{alias}.id")
    for alias, o in (e.output_data or {}).items():
        if o is None or o.id is None:
            out.add(f"output_data.{alias}.id")
        if o is None or o.file_bn is None:
            out.add(f"output_data.{alias}.file_bn")
        if o is not None and o.size is not None and not re.fullmatch(r"[0-9]+", o.size.strip(" ")):
            out.add(f"output_data.{alias}.size")
        if o is not None and o.created_at is not None and parse_time(o.created_at) is None:
            out.add(f"output_data.{alias}.created_at")
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_envelopes_and_typed_outputs(spark, folder):
    envs = {e.run_id: e for e in Catalog(spark, root(folder)).task_results.collect()}
    want_v = {(r, p) for r, e in envs.items() for p in violations(e)}
    got_v = {(r.run_id, r.path) for r in jobs.validate_envelopes(spark, root(folder)).collect()}
    assert got_v == want_v
    want_o = {}
    for r, e in envs.items():
        if e.status != "SUCCEEDED" or violations(e):
            continue
        for alias, o in e.output_data.items():
            size = None if o.size is None else int(o.size.strip(" "))
            created = parse_time(o.created_at) if o.created_at is not None else e.completed_at
            want_o[(r, alias)] = (o.id, o.file_bn, o.file_format, o.checksum, size, created, o.encoding or "utf-8")
    got_o = {(r.run_id, r.alias): (r.data_id, r.file_name, r.file_format, r.checksum, r.size, r.created_at, r.encoding)
             for r in jobs.normalize_task_outputs(spark, root(folder)).collect()}
    assert got_o == want_o


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_new_flows_and_outputs(spark, folder):
    cat = Catalog(spark, root(folder))
    stored = {(f.function_id, f.arg_hash) for f in cat.flows.collect()}
    reqs = sorted(cat.flow_requests.collect(), key=lambda r: (r.submitted_at, r.request_id))
    seen, kept = set(), set()
    for r in reqs:
        refs = {k: {"id": v.id, **({"version": v.version} if v.version is not None else {})}
                for k, v in (r.input_data or {}).items()}
        text = identity_text(r.flow_kwargs, json.dumps(refs))
        ident = (r.function_uuid or ZERO, None if text is None else hashlib.md5(text.encode()).hexdigest())
        if ident[1] is None:
            kept.add(r.request_id)
        elif ident not in stored and ident not in seen:
            kept.add(r.request_id)
            seen.add(ident)
    got = {r.request_id for r in jobs.new_flows(spark, root(folder)).collect()}
    assert got == kept
    outs = {(r.request_id, r.output_name): (r.name, r.url, r.collection_uuid, r.description)
            for r in jobs.declare_outputs(spark, root(folder)).collect()}
    want = {}
    for r in reqs:
        if r.request_id in kept:
            for name, o in r.output_data.items():
                want[(r.request_id, name)] = (name, o.url if r.rule == 0 else None, o.collection_uuid, r.description)
    assert outs == want
    ids = [r.data_id for r in jobs.declare_outputs(spark, root(folder)).collect()]
    known = {d.data_id for d in cat.datasets.collect()}
    assert len(set(ids)) == len(ids) and not set(ids) & known


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_expand_tasks_matches_json(spark, folder):
    cat = Catalog(spark, root(folder))
    ins, outs = defaultdict(list), defaultdict(set)
    for i in cat.flow_inputs.collect():
        ins[i.flow_id].append((i.alias, i.data_id, i.pinned_version))
    for o in cat.flow_outputs.collect():
        outs[o.flow_id].add(o.data_id)
    want = {}
    for f in cat.flows.collect():
        try:
            args = json.loads(f.function_args)
        except ValueError:
            continue
        items = [args] if isinstance(args, dict) else args if isinstance(args, list) else []
        for no, kw in enumerate(items):
            want[(f.flow_id, no)] = (f.function_id, f.user_endpoint, json.dumps(kw, sort_keys=True),
                                     sorted(ins[f.flow_id]), sorted(outs[f.flow_id]))
    got = {}
    for t in jobs.expand_tasks(spark, root(folder)).collect():
        got[(t.flow_id, t.task_no)] = (t.function_id, t.endpoint, json.dumps(json.loads(t.kwargs), sort_keys=True),
                                      [(i.alias, i.data_id, i.version) for i in t.inputs], list(t.outputs))
    assert got == want


def test_fetch_with_injected_fetcher(spark):
    cat = Catalog(spark, root("odd"))

    def fetcher(url):
        # made-up replies for the test: one failure mode and one reply per URL
        if url.endswith("json"):
            raise TimeoutError("slow source")
        return 200, "text/csv; charset=ISO-8859-1", url.encode()

    got = {r.url: (r.status, r.charset, r.body, r.error) for r in ingest.fetch_sources(cat.datasets, fetcher).collect()}
    urls = [d.url for d in cat.datasets.collect() if d.url is not None]
    assert sorted(got) == sorted(set(urls)) or len(got) == len(urls)
    for u, (status, cs, body, err) in got.items():
        if u.endswith("json"):
            assert status is None and err.startswith("TimeoutError")
        else:
            assert (status, cs, bytes(body), err) == (200, "ISO-8859-1", u.encode(), None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landing_manifest(spark, folder):
    rows = jobs.write_payloads(spark, root(folder)).collect()
    names = [r.file_name for r in rows]
    assert len(set(names)) == len(names)
    again = {r.fetch_id: r.file_name for r in jobs.write_payloads(spark, root(folder)).collect()}
    assert again == {r.fetch_id: r.file_name for r in rows}
    failed = {r.fetch_id for r in jobs.ingest_sources(spark, root(folder)).collect() if r.outcome == "failed"}
    pays = Catalog(spark, root(folder)).payloads.collect()
    assert {r.fetch_id for r in rows} == {p.fetch_id for p in pays} - failed
    bodies = {p.fetch_id: bytes(p.body) for p in pays}
    for r in rows:
        assert r.checksum == hashlib.md5(bodies[r.fetch_id]).hexdigest() and r.size == len(bodies[r.fetch_id])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_registration_outcomes_match_rules(spark, folder):
    cat = Catalog(spark, root(folder))
    known_ds = {d.data_id for d in cat.datasets.collect()}
    stored = {}
    for f in sorted(cat.flows.collect(), key=lambda f: (f.registered_at, f.flow_id)):
        stored.setdefault((f.function_id, f.arg_hash), f.flow_id)
    registered = set()
    want = {}
    for r in sorted(cat.flow_requests.collect(), key=lambda r: (r.submitted_at, r.request_id)):
        refs = {k: {"id": v.id, **({"version": v.version} if v.version is not None else {})}
                for k, v in (r.input_data or {}).items()}
        text = identity_text(r.flow_kwargs, json.dumps(refs))
        ident = (r.function_uuid or ZERO, None if text is None else hashlib.md5(text.encode()).hexdigest())

        if ident[1] is not None and (ident in stored or ident in registered):
            want[r.request_id] = ("duplicate", None, stored.get(ident))
            continue
        outs = list((r.output_data or {}).values())
        if r.gc_endpoint is None:
            reason = "endpoint"
        elif any(v is None or v.id not in known_ds for v in (r.input_data or {}).values()):
            reason = "input"
        elif any(o is None or o.collection_uuid is None or o.collection_url is None for o in outs):
            reason = "output"
        elif r.rule == 0 and any(o.url is None for o in outs):
            reason = "url"
        else:
            reason = None
        if reason:
            want[r.request_id] = ("rejected", reason, None)
        else:
            want[r.request_id] = ("registered", None, "new")
            if ident[1] is not None:
                registered.add(ident)
    got = {}
    for r in jobs.register_flow_requests(spark, root(folder)).collect():
        fid = "new" if r.outcome == "registered" and r.flow_id else r.flow_id
        got[r.request_id] = (r.outcome, r.reason, fid)
    assert got == want


def test_fetch_then_ingest(spark):
    from strata.schemas import VERSIONS

    cat = Catalog(spark, root("odd"))

    def fetcher(url):
        # made-up replies for the test: JSON sources time out, the others answer with a fixed report
        if url.endswith("json"):
            raise TimeoutError("slow source")
        return 200, "text/csv; charset=utf-8", b"report_date,area_code,area_name,cases,deaths,tests\n2025-01-01,A1,X,1,0,5\n"

    fetched = ingest.fetch_sources(cat.datasets, fetcher)
    pays = ingest.as_payloads(fetched, dt.datetime(2025, 6, 1))
    out = ingest.ingest_checked(pays, spark.createDataFrame([], VERSIONS), ingest.report_check).collect()
    by = {}
    for r in out:
        by.setdefault(r.outcome, []).append(r)
    assert all(r.reason == "status" for r in by.get("failed", []))
    assert all(r.version == 1 for r in by.get("new_version", []))
