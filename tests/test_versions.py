import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators import versions as V
from strata.schemas import OBSERVATIONS, VERSIONS
from strata.sources.tables import Catalog

from .brute import changes
from .conftest import data_root


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _obs(spark, items):
    t = dt.datetime(2025, 1, 1)
    rows = [
        (seq, d, None, t, t, ck, f"f{seq}", ".json", 1, None) for d, seq, ck in items
    ]
    return spark.createDataFrame(rows, OBSERVATIONS)


def _ver(spark, items):
    t = dt.datetime(2024, 1, 1)
    rows = [(f"v{d}{n}", d, n, seq, ck, t, None, None, None, None) for d, n, seq, ck in items]
    return spark.createDataFrame(rows, VERSIONS)


@pytest.mark.parametrize("bucket", [1, 2, 1 << 20])
def test_small_cases(spark, bucket):
    obs = _obs(spark, [
        ("a", 1, "1234"), ("a", 2, "12345"), ("a", 3, "12345"),            # no head: 1, 2
        ("b", 1, "A"), ("b", 2, "A"), ("b", 3, "B"), ("b", 4, "A"),        # A, A, B, A: three versions
        ("c", 10, "B"), ("c", 11, "C"),                                    # head 2 = B: 3 = C
        ("d", 1, None), ("d", 2, "A"),                                     # NULL on empty: 1 = A
        ("e", 10, None), ("e", 11, None), ("e", 12, "A"),                  # head 1 = A: 2 = NULL, 3 = A
        ("e", 11, None),                                                   # a replay
        ("c", 5, "Z"),                                                     # at or below the stored seq
    ])
    ver = _ver(spark, [("c", 1, 1, "A"), ("c", 2, 5, "B"), ("e", 1, 3, "A")])
    got = {(r["data_id"], r["version"]): r["checksum"] for r in _rows(V.commit_observations(ver, obs, rows_per_bucket=bucket))}
    assert got == {
        ("a", 1): "1234", ("a", 2): "12345",
        ("b", 1): "A", ("b", 2): "B", ("b", 3): "A",
        ("c", 3): "C",
        ("d", 1): "A",
        ("e", 2): None, ("e", 3): "A",
    }
    numbered = {(r["data_id"], r["seq"]): (r["changed"], r["version"]) for r in _rows(V.number_versions(ver, obs, rows_per_bucket=bucket))}
    assert numbered[("d", 1)] == (False, None)
    assert numbered[("a", 3)] == (False, 2)
    assert numbered[("e", 11)] == (False, 2)
    assert ("c", 5) not in numbered


@pytest.mark.parametrize("sf,bucket", [("sf0.01", 1 << 20), ("sf0.01", 50), ("sf0.001", 3)])
def test_matches_brute_force(spark, sf, bucket):
    cat = Catalog(spark, data_root(sf))
    versions, observations = cat.versions, cat.observations
    want = changes(_rows(versions), _rows(observations))
    got = _rows(V.observation_changes(versions, observations, rows_per_bucket=bucket))
    key = lambda r: (r["data_id"], r["seq"])
    assert len(got) == len(want)
    w = {key(r): (r["prev_checksum"], r["changed"], r["version"]) for r in want}
    g = {key(r): (r["prev_checksum"], r["changed"], r["version"]) for r in got}
    assert g == w


def test_odd_tables(spark):
    import os
    cat = Catalog(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    want = changes(_rows(cat.versions), _rows(cat.observations))
    got = _rows(V.observation_changes(cat.versions, cat.observations, rows_per_bucket=5))
    assert sorted((r["data_id"], r["seq"], r["changed"], r["version"]) for r in got) == sorted(
        (r["data_id"], r["seq"], r["changed"], r["version"]) for r in want
    )


def test_batches_equal_one_commit(spark):
    cat = Catalog(spark, data_root("sf0.001"))
    versions, observations = cat.versions, cat.observations
    whole = _rows(V.commit_observations(versions, observations))
    cut = observations.agg(F.percentile_approx("seq", 0.5)).first()[0]
    first = V.as_version_rows(V.commit_observations(versions, observations.filter(F.col("seq") <= cut)))
    history = versions.unionByName(first)
    second = V.commit_observations(history, observations.filter(F.col("seq") > cut))
    both = _rows(first.drop("version_id")) + _rows(second)
    norm = lambda rows: sorted((r["data_id"], r["version"], r["seq"], r["checksum"]) for r in rows)
    assert norm(both) == norm(whole)


def test_current_catalog_counts_committed_versions(spark):
    from strata.plans import jobs
    root = data_root("sf0.01")
    cat = Catalog(spark, root)
    new = V.commit_observations(cat.versions, cat.observations)
    per = {}
    for r in cat.versions.select("data_id").collect() + new.select("data_id").collect():
        per[r.data_id] = per.get(r.data_id, 0) + 1
    heads = {}
    for r in new.collect():
        if r.data_id not in heads or r.version > heads[r.data_id]:
            heads[r.data_id] = r.version
    got = {r.data_id: (r.available_versions, r.head_version) for r in jobs.current_catalog(spark, root).collect()}
    for d, (n, h) in got.items():
        assert n == per.get(d, 0)
        if d in heads:
            assert h == heads[d]
