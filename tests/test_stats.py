"""Approximate profiles stay within their stated error of the exact answers."""

import os
from collections import defaultdict

import numpy as np
import pytest

from strata.plans import jobs
from strata.sources.tables import Catalog


def root(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_checksums_within_five_percent(spark, folder):
    cat = Catalog(spark, root(folder))
    coll = {d.data_id: d.collection_uuid for d in cat.datasets.collect()}
    polls, sums = defaultdict(int), defaultdict(set)
    for o in cat.observations.collect():
        if o.data_id in coll:
            polls[coll[o.data_id]] += 1
            if o.checksum is not None:
                sums[coll[o.data_id]].add(o.checksum)
    got = {r.collection_uuid: (r.polls, r.distinct_checksums) for r in jobs.approx_distinct_checksums(spark, root(folder)).collect()}
    assert set(got) == set(polls)
    for k, (p, est) in got.items():
        assert p == polls[k]
        exact = len(sums[k])
        assert abs(est - exact) <= 0.05 * exact


def _within_rank(values, q, est):
    v = np.sort(np.array(values, dtype=float))
    lo = np.quantile(v, max(q - 0.01, 0), method="inverted_cdf")
    hi = np.quantile(v, min(q + 0.01, 1), method="inverted_cdf")
    return lo - 1e-9 <= est <= hi + 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latency_quantiles_within_rank_error(spark, folder):
    runs = {}
    for r in Catalog(spark, root(folder)).task_results.collect():
        if r.completed_at is not None:
            runs[r.run_id] = (r.function_id, (r.completed_at - r.submitted_at).total_seconds())
    per = defaultdict(list)
    for f, d in runs.values():
        per[f].append(d)
    for r in jobs.approx_run_latency_quantiles(spark, root(folder)).collect():
        assert r.runs == len(per[r.function_id])
        assert _within_rank(per[r.function_id], 0.5, r.p50)
        assert _within_rank(per[r.function_id], 0.95, r.p95)
