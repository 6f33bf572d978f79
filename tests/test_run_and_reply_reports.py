"""Run records, failed fetches, reply sizes and the user steps on replies, on small tables with known answers."""

import datetime as dt

from strata.operators import ingest, lineage
from strata.schemas import FLOWS, PAYLOADS, TASK_RESULTS, VERSIONS

T0 = dt.datetime(2025, 1, 1)


def replies(spark, *rows):
    """Rows of (fetch_id, data_id, status, charset, body); all bodies are made up, some deliberately not valid text."""
    return spark.createDataFrame(
        [(i, d, f"u{i}", T0, status, "text/csv", charset, bytearray(body)) for i, d, status, charset, body in rows], PAYLOADS
    )


def test_run_records(spark):
    def run(run_id, inputs, outputs, status="SUCCEEDED"):
        return {"run_id": run_id, "flow_id": "f", "status": status, "submitted_at": T0,
                "input_data": {a: {"id": d, "version": v} for a, (d, v) in inputs.items()},
                "output_data": {a: {"id": d, "file_bn": "n", "checksum": c} for a, (d, c) in outputs.items()}}

    versions = spark.createDataFrame([("v", "a", 4, 1, "c", T0, None, None, None, None)], VERSIONS)
    results = spark.createDataFrame([
        run(1, {"x": ("b", 9), "y": ("a", None)}, {"o": ("a", "new"), "p": ("z", "first")}),
        run(1, {"x": ("b", 9), "y": ("a", None)}, {"o": ("a", "new"), "p": ("z", "first")}),
        run(2, {}, {"o": ("a", "new")}), run(3, {}, {}), run(4, {}, {}, status="FAILED"),
    ], TASK_RESULTS)
    got = {r.run_id: ([tuple(i) for i in r.inputs], [tuple(o) for o in r.outputs])
           for r in lineage.run_records(results, versions).collect()}
    assert got == {1: ([("a", 4, True), ("b", 9, False)], [("a", 5), ("z", 1)]), 2: ([], [("a", 5)]), 3: ([], [])}


def test_failed_fetches_name_their_owner(spark):
    flows = spark.createDataFrame([
        ("f2", "fn", "{}", "late@example.org", None, None, 0, None, "ep2", "h", T0),
        ("f1", "fn", "{}", "", None, None, 0, None, "ep1", "h", T0),
        ("f0", "fn", "{}", "other@example.org", None, None, 2, None, "ep0", "h", T0),
    ], FLOWS)
    outputs = spark.createDataFrame([("f2", "a"), ("f1", "a"), ("f0", "a"), ("f2", "b")], "flow_id string, data_id string")
    p = replies(spark, (1, "a", 404, None, b""), (2, "b", 200, "utf-8", b"\xff"), (3, "c", 500, None, b""),
                (4, "a", 200, None, b"ok"))
    got = {r.fetch_id: (r.status, r.reason, r.flow_id, r.email) for r in ingest.ingest_failure_report(p, flows, outputs).collect()}
    assert got == {1: (404, "status", "f1", None), 2: (200, "charset", "f2", "late@example.org"), 3: (500, "status", None, None)}


def test_user_steps_on_replies(spark):
    good = b"report_date,area_code,area_name,cases,deaths,tests\r\n"
    p = replies(spark, (1, "a", 200, None, good), (2, "a", 200, None, b"junk"), (3, "a", 200, None, b"\xff"))
    verdicts = {r.fetch_id: (r.accepted, r.error) for r in ingest.verify_payloads(p, ingest.report_check).collect()}
    assert verdicts[1] == (True, None)
    assert not verdicts[2][0] and "lacks columns" in verdicts[2][1]
    assert not verdicts[3][0] and "UnicodeDecodeError" in verdicts[3][1]
    changed = {r.fetch_id: r.size for r in ingest.modified_descriptions(p, ingest.to_utf8).collect()}
    assert changed == {1: len(good) - 1, 2: 4}
