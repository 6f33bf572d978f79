"""Small literal cases: staleness truth table, head resolution, formats, ticks and search matching."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions.columns import ctime_text, file_format_of, parse_task_time
from strata.operators import catalog, search, staleness
from strata.schemas import FLOW_INPUTS, FLOWS, VERSIONS

T0 = dt.datetime(2025, 1, 1)


def at(h):
    return None if h is None else T0 + dt.timedelta(hours=h)


def _flows(spark, rows):
    return spark.createDataFrame(
        [(f, "fn", "{}", None, None, None, pol, at(le), "ep", "h" + f, T0) for f, pol, le in rows], FLOWS
    )


def _inputs(spark, rows):
    return spark.createDataFrame([(f, d, d, None) for f, d in rows], FLOW_INPUTS)


def _versions(spark, rows):
    return spark.createDataFrame(
        [(f"{d}{n}", d, n, n, "c", at(t), None, None, None, None) for d, n, t in rows], VERSIONS
    )


CASES = [
    # last_executed, head times of the inputs (None: no version), ANY due, ALL due
    (None, [5], True, True),
    (10, [5], False, False),
    (10, [15], True, True),
    (10, [10], False, False),
    (10, [15, 5], True, False),
    (10, [], False, True),
    (10, [15, None], True, False),
]


@pytest.mark.parametrize("le,heads,any_due,all_due", CASES)
def test_staleness_truth_table(spark, le, heads, any_due, all_due):
    names = [f"d{i}" for i in range(len(heads))]
    vers = [(d, 1, t) for d, t in zip(names, heads) if t is not None] or [("other", 1, 0)]
    flows = _flows(spark, [("fa", 2, le), ("fb", 3, le)])
    ins = _inputs(spark, [(f, d) for f in ("fa", "fb") for d in names])
    v = _versions(spark, vers)
    assert staleness.due_flows_any(flows, ins, v).first()["due"] == any_due
    assert staleness.due_flows_all(flows, ins, v).first()["due"] == all_due


def test_latest_is_highest_number_not_newest_time(spark):
    v = _versions(spark, [("d", 1, 15), ("d", 2, 5)])
    flows = _flows(spark, [("fa", 2, 10)])
    ins = _inputs(spark, [("fa", "d")])
    assert staleness.due_flows_any(flows, ins, v).first()["due"] is False


def test_version_at_head_and_missing(spark):
    v = _versions(spark, [("d", 1, 1)])
    from strata.schemas import TASK_RESULTS
    env = spark.createDataFrame(
        [(1, "f", 0, "fn", "ep", T0, T0, "SUCCEEDED", None, "{}",
          {"a": {"id": "d", "version": None}, "b": {"id": "d", "version": 1000}, "c": {"id": "x", "version": None}}, {})],
        TASK_RESULTS,
    )
    got = {(r.data_id, r.requested_version): (r.version, r.found) for r in catalog.version_at(env, v).collect()}
    assert got == {("d", None): (1, True), ("d", 1000): (1000, False), ("x", None): (None, False)}


def test_formats_and_times(spark):
    df = spark.createDataFrame(
        [("application/json", "Wed Jan  1 15:48:10 2025"), ("text/csv; charset=utf-8", "2025-01-01 15:48:10.5"),
         ("application/x-foo", "Jan 1 2025"), (None, None)], "ct string, t string",
    )
    rows = df.select(file_format_of(F.col("ct")).alias("f"), parse_task_time(F.col("t")).alias("p")).collect()
    assert [r.f for r in rows] == [".json", ".csv", None, None]
    assert rows[0].p == dt.datetime(2025, 1, 1, 15, 48, 10)
    assert rows[1].p == dt.datetime(2025, 1, 1, 15, 48, 10, 500000)
    assert rows[2].p is None and rows[3].p is None
    t = spark.createDataFrame([(dt.datetime(2025, 1, 1, 15, 48, 10),)], "t timestamp")
    assert t.select(ctime_text(F.col("t"))).first()[0] == "Wed Jan  1 15:48:10 2025"


def test_timer_ticks(spark):
    flows = spark.createDataFrame(
        [("t1", "fn", "{}", None, None, 3600, 1, None, "ep", "h", T0),
         ("t2", "fn", "{}", None, None, None, 0, at(30), "ep", "h2", T0),
         ("t3", "fn", "{}", None, None, 3600, 1, at(5), "ep", "h3", T0)],
        FLOWS,
    )
    got = {r.flow_id: (r.ticks_missed, r.last_tick, r.next_tick) for r in staleness.overdue_flows(flows, at(5)).collect()}
    assert got == {"t1": (5, at(5), at(6))}


def test_search_terms_ignore_case_and_padding(spark):
    docs = spark.createDataFrame(
        [("v1", "d", 1, "s", "Daily hospital_admissions CASES", None, [("1", " Regional ")], "2024/05/01"),
         ("v2", "d", 2, "s", "daily cases", None, [("1", "national")], "2024/05/01"),
         ("v3", "d", 3, "s", "daily cases", None, [("1", "REGIONAL")], None)],
        "version_id string, data_id string, version int, subject string, name string, description string, "
        "tags array<struct<id:string,name:string>>, created string",
    )
    hits = search.search_versions(docs, search.matches([" Cases", "daily"], "regional ", "2024/01/01", "2024/12/31"))
    assert [r.version_id for r in hits.collect()] == ["v1"]


def test_two_runs_with_the_same_output_make_one_version(spark):
    from strata.operators import lineage
    from strata.schemas import TASK_RESULTS

    out = {"o": {"id": "d", "file_bn": "f", "file_format": ".csv", "checksum": "same", "size": " 2 ",
                 "created_at": "Wed Jan  1 15:48:10 2025", "encoding": None}}
    env = spark.createDataFrame(
        [(1, "f", 0, "fn", "ep", T0, T0, "SUCCEEDED", None, "{}", {}, out),
         (2, "f", 0, "fn", "ep", T0, T0, "SUCCEEDED", None, "{}", {}, out),
         (2, "f", 0, "fn", "ep", T0, T0, "SUCCEEDED", None, "{}", {}, out)],
        TASK_RESULTS,
    )
    v = _versions(spark, [("d", 1, 0)])
    got = sorted((r.run_id, r.version, r.created) for r in lineage.record_task_results(env, v).collect())
    assert got == [(1, 2, True), (2, 2, False)]
    typed = lineage.normalize_task_outputs(env).first()
    assert typed.size == 2 and typed.created_at == dt.datetime(2025, 1, 1, 15, 48, 10) and typed.encoding == "utf-8"


def test_pages(spark):
    df = spark.createDataFrame([(f"id{i:02d}",) for i in range(20)], "flow_id string")
    first = [r.flow_id for r in catalog.page(df, "flow_id", 0, 15).collect()]
    assert first == [r.flow_id for r in catalog.page(df, "flow_id", 1, 15).collect()]
    assert first[0] == "id19" and len(first) == 15
    assert [r.flow_id for r in catalog.page(df, "flow_id", 2, 15).collect()] == [f"id{i:02d}" for i in range(4, -1, -1)]
    assert catalog.page(df, "flow_id", 3, 15).count() == 0
