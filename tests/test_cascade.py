"""What new versions set off, against a plain loop over flows, on the tables and on small graphs."""

import datetime as dt
from collections import Counter

import pytest

from strata.operators.cascade import cascade_new_versions, greatest_value
from strata.schemas import FLOW_INPUTS, FLOW_OUTPUTS, FLOWS, LANDED_FILES, VERSIONS
from strata.sources.tables import Catalog
from .test_landed import root


def found(df):
    return Counter(map(tuple, df.select("flow_id", "data_id", "wave", "outcome", "result", "version").collect()))


def test_small_graph(spark):
    """b and c both read s and write t; d reads t; e and f feed each other; g waits for them."""
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)

    def table(schema, rows):
        return spark.createDataFrame([[r.get(f.name) for f in schema.fields] for r in rows], schema)

    flows = table(FLOWS, [dict(flow_id=f, policy=3 if f == "d" else 2, last_executed=t0) for f in "bcdefg"])
    reads = ["b s", "c s", "d t", "e s", "e y", "f x", "g y"]
    writes = ["b t", "c t", "d u", "e x", "f y", "g z"]
    inputs = table(FLOW_INPUTS, [dict(flow_id=r[0], data_id=r[2], alias=r[2]) for r in reads])
    outputs = table(FLOW_OUTPUTS, [dict(flow_id=r[0], data_id=r[2]) for r in writes])
    landed = table(VERSIONS, [dict(version_id="v", data_id="s", version=1, seq=1, created_at=t1, file_name="n", file_type="csv")])
    files = table(LANDED_FILES, [dict(file_name="n", body=b"cases\n4\n5\n")])
    got = cascade_new_versions(flows, inputs, outputs, table(VERSIONS, []), landed, files)
    assert found(got) == Counter([
        ("b", "t", 1, "new_version", 9, 1), ("c", "t", 1, "unchanged", 9, 1), ("d", "u", 2, "new_version", 9, 1),
        ("e", "x", None, "blocked", None, None), ("f", "y", None, "blocked", None, None), ("g", "z", None, "blocked", None, None),
    ])
    assert not found(cascade_new_versions(flows, inputs, outputs, landed, table(VERSIONS, []), files))


def test_waves_broadcast_only_small_tables(spark):
    """Broadcasts pass through the driver, wave by wave; afterwards the session's own limit holds again."""
    cat, threshold, seen = Catalog(spark, root("sf0.001")), "spark.sql.autoBroadcastJoinThreshold", []

    def analysis(inputs):
        seen.append(spark.conf.get(threshold))
        return greatest_value(inputs)

    before = spark.conf.get(threshold)
    cascade_new_versions(cat.flows, cat.flow_inputs, cat.flow_outputs, cat.versions, cat.landed_versions, cat.landed_files, analysis)
    assert set(seen) == {"256k"} and spark.conf.get(threshold) == before
