"""Graph walks against a plain breadth-first search, including cycles and self-loops."""

import os
from collections import defaultdict, deque

import pytest

from strata.operators import graph
from strata.plans import jobs
from strata.schemas import FLOW_INPUTS, FLOW_OUTPUTS
from strata.sources.tables import Catalog

from .oracle import same_rows


def bfs_all(edges):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    out = {}
    for root in list(adj):
        seen, q = {}, deque((n, 1) for n in adj[root])
        while q:
            n, d = q.popleft()
            if n in seen:
                continue
            seen[n] = d
            q.extend((m, d + 1) for m in adj[n] if m not in seen)
        for n, d in seen.items():
            out[(root, n)] = d
    return out


def _edges(cat):
    ins = [(r.flow_id, r.data_id) for r in cat.flow_inputs.collect()]
    outs = [(r.flow_id, r.data_id) for r in cat.flow_outputs.collect()]
    by_flow = defaultdict(set)
    for f, d in outs:
        by_flow[f].add(d)
    return {(d, o) for f, d in ins for o in by_flow[f]}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reachability_matches_bfs(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    cat = Catalog(spark, root)
    want = bfs_all(_edges(cat))
    got = {(r.source_id, r.target_id): r.depth for r in jobs.dataset_reachability(spark, root).collect()}
    assert got == want
    ok, why = same_rows(jobs.dataset_reachability(spark, root), graph.DATASET_REACHABILITY_SQL, root)
    assert ok, why


def test_small_cycle(spark):
    fi = spark.createDataFrame(
        [("f1", "a", "x", None), ("f2", "b", "x", None), ("f3", "c", "x", None), ("f4", "d", "x", None)], FLOW_INPUTS
    )
    fo = spark.createDataFrame([("f1", "b"), ("f2", "c"), ("f3", "a"), ("f4", "d")], FLOW_OUTPUTS)
    cyc = {r.data_id: r.cycle_length for r in graph.dependency_cycles(fi, fo).collect()}
    assert cyc == {"a": 3, "b": 3, "c": 3, "d": 1}
    comps = {(r.node_id, r.kind): (r.component, r.size) for r in graph.dataset_graph_components(fi, fo).collect()}
    assert comps[("f2", "flow")] == ("a", 6)
    assert comps[("d", "dataset")] == ("d", 2)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_match_union_find(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    cat = Catalog(spark, root)
    links = [(r.flow_id, r.data_id) for r in cat.flow_inputs.collect()] + [
        (r.flow_id, r.data_id) for r in cat.flow_outputs.collect()
    ]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for f, d in links:
        parent[find(("flow", f))] = find(("dataset", d))
    groups = defaultdict(list)
    for n in list(parent):
        groups[find(n)].append(n)
    want = {}
    for members in groups.values():
        label = min(n[1] for n in members if n[0] == "dataset")
        for kind, node in members:
            want[(node, kind)] = (label, len(members))
    got = {(r.node_id, r.kind): (r.component, r.size) for r in jobs.dataset_graph_components(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_impact_matches_layered_bfs(spark, folder):
    from strata.operators import staleness

    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    cat = Catalog(spark, root)
    changed = {r.data_id for r in staleness.changed_datasets(cat.versions, cat.observations).collect()}
    reads = defaultdict(set)
    writes = defaultdict(set)
    for r in cat.flow_inputs.collect():
        reads[r.data_id].add(r.flow_id)
    for r in cat.flow_outputs.collect():
        writes[r.flow_id].add(r.data_id)
    best = {}
    for root_ds in changed:
        seen, q = {}, deque((f, 1) for f in reads[root_ds])
        while q:
            f, d = q.popleft()
            if f in seen:
                continue
            seen[f] = d
            for out in writes[f]:
                q.extend((g, d + 1) for g in reads[out] if g not in seen)
        for f, d in seen.items():
            if f not in best or d < best[f][0]:
                best[f] = (d, {root_ds})
            elif d == best[f][0]:
                best[f][1].add(root_ds)
    want = {f: (d, sorted(r)) for f, (d, r) in best.items()}
    got = {r.flow_id: (r.depth, list(r.changed_roots)) for r in jobs.impact_of_changes(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_version_ancestry_matches_bfs(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    lin = jobs.version_lineage(spark, root).collect()
    parents = defaultdict(set)
    targets = set()
    for r in lin:
        if r.out_version is None:
            continue
        targets.add((r.out_data_id, r.out_version))
        if r.in_found and r.in_data_id is not None and r.in_version is not None:
            parents[(r.out_data_id, r.out_version)].add((r.in_data_id, r.in_version))
    want = {}
    for t in targets:
        seen, q = {}, deque((p, 1) for p in parents[t])
        while q:
            n, d = q.popleft()
            if n in seen:
                continue
            seen[n] = d
            q.extend((m, d + 1) for m in parents[n] if m not in seen)
        for n, d in seen.items():
            want[(t[0], t[1], n[0], n[1])] = d
    got = {(r.data_id, r.version, r.anc_data_id, r.anc_version): r.depth
           for r in jobs.trace_upstream_versions(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_blast_radius_matches_bfs(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    cat = Catalog(spark, root)
    reach = bfs_all(_edges(cat))
    readers = defaultdict(set)
    for r in cat.flow_inputs.collect():
        readers[r.data_id].add(r.flow_id)
    want = {}
    for d in readers:
        down = {n: k for (s, n), k in reach.items() if s == d}
        flows = set(readers[d])
        for n in down:
            flows |= readers.get(n, set())
        want[d] = (len(down), len(flows), max(down.values()) if down else 0)
    got = {r.data_id: (r.downstream_datasets, r.downstream_flows, r.max_depth)
           for r in jobs.dataset_blast_radius(spark, root).collect()}
    assert got == want
