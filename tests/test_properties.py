"""Properties of the change rule on generated histories: brute-force equality, no gaps, neighbours differ."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.operators import versions as V
from strata.schemas import OBSERVATIONS, VERSIONS

from .brute import changes

T = dt.datetime(2025, 1, 1)
checksums = st.sampled_from(["A", "B", "C", None])
arrival = st.tuples(st.sampled_from(["d1", "d2", "d3"]), st.integers(1, 40), checksums)
stored = st.lists(st.tuples(st.sampled_from(["d1", "d2"]), st.integers(1, 15), checksums), max_size=4)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(arrival, min_size=1, max_size=30), stored, st.sampled_from([1, 3, 1 << 20]))
def test_change_rule_properties(spark, arrivals, history, bucket):
    seen, obs = set(), []
    for d, seq, ck in arrivals:
        # a replay repeats the whole row of an earlier arrival
        key = (d, seq)
        row = next((o for o in obs if (o[1], o[0]) == key), None)
        obs.append(row if row else (seq, d, None, T, T, ck, f"f{seq}", ".csv", 1, None))
        seen.add(key)
    vers, numbers = [], {}
    for d, seq, ck in history:
        numbers[d] = numbers.get(d, 0) + 1
        vers.append((f"v{d}{numbers[d]}", d, numbers[d], seq * 100, ck, T, None, None, None, None))
    odf = spark.createDataFrame(obs, OBSERVATIONS)
    vdf = spark.createDataFrame(vers, VERSIONS)
    got = [r.asDict() for r in V.observation_changes(vdf, odf, rows_per_bucket=bucket).collect()]
    want = changes([r.asDict() for r in vdf.collect()], [r.asDict() for r in odf.collect()])
    key = lambda r: (r["data_id"], r["seq"])
    assert {key(r): (r["changed"], r["version"], r["prev_checksum"]) for r in got} == {
        key(r): (r["changed"], r["version"], r["prev_checksum"]) for r in want
    }
    made = sorted((r["data_id"], r["version"], r["checksum"]) for r in got if r["changed"])
    heads = {d: n for d, n in numbers.items()}
    by_ds = {}
    for d, n, ck in made:
        by_ds.setdefault(d, []).append((n, ck))
    for d, rows in by_ds.items():
        assert [n for n, _ in rows] == list(range(heads.get(d, 0) + 1, heads.get(d, 0) + 1 + len(rows)))
        assert all(a[1] != b[1] for a, b in zip(rows, rows[1:]))
