"""Tasks run as the versions they read land, against a plain-Python account of the same tables."""

import json
import os
import tempfile

import pytest
from strata.operators.analysis import input_totals
from strata.sources.tables import Catalog
from strata.streaming import jobs as S
from .test_streaming import land, root, split_files


def test_no_task_runs_twice_across_a_restart(spark):
    cat = Catalog(spark, root("sf0.001"))
    work = tempfile.mkdtemp(prefix="strata-tasks-")
    parts = split_files(cat.landed_versions, "version", 2, os.path.join(work, "parts"))
    src, out = os.path.join(work, "landing"), os.path.join(work, "out")
    counts = []
    for upto in (1, 2, 2):
        land(parts, src, upto)
        S.run_apply_tasks(spark, src, lambda: cat.landed_files, cat.flows, cat.flow_inputs, cat.versions, input_totals,
                          out, max_files=1).awaitTermination()
        counts.append(spark.read.parquet(f"{out}/task_outputs").count())
    assert 0 < counts[0] <= counts[1] == counts[2]
    outputs = spark.read.parquet(f"{out}/task_outputs")
    assert outputs.dropDuplicates(["batch_id", "flow_id", "task_no", "alias"]).count() == counts[2]
