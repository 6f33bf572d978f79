"""Data rules on stored records, the reporting triangle and parameter sweeps, against plain-Python versions."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from strata.operators import record_checks, sweeps
from .test_landed import root


def same(df, want):
    assert Counter(map(tuple, df.collect())) == Counter(want)


def test_failing_records(spark):
    rows = spark.createDataFrame(
        [("v", 1, "a", 1), ("v", 2, "a", None), ("v", 3, None, 2), ("v", 4, None, 2), ("w", 1, "a", 5), ("x", 1, "b", 1)],
        "version_id string, record_no int, area string, n int")
    rules = {"none": "n IS NULL", "high": "n > 4"}
    bad = record_checks.failing_records(rows, "version_id", rules, ("area",)).select("version_id", "record_no", "rule")
    same(bad, [("v", 1, "repeated"), ("v", 2, "repeated"), ("v", 2, "none"), ("w", 1, "high")])
    counts = record_checks.count_failures(rows, "version_id", rules, ("area",))
    same(counts.select("version_id", "rule", "records", "first_record_no", "of_records"),
         [("v", "repeated", 2, 1, 4), ("v", "none", 1, 2, 4), ("w", "high", 1, 1, 1)])


def plain_peak(counts, window):
    days = defaultdict(list)
    for (date, _), (cases, *_) in counts.items():
        days[date] += [] if cases is None else [cases]
    best = None
    for date in sorted(days):
        cases = [c for d in days if 0 <= (date - d).days < window for c in days[d]]
        if cases and (best is None or sum(cases) > best[0]):
            best = (sum(cases), date)
    return best or (None, None)


def test_peaks(spark):
    day = dt.date(2024, 1, 1)
    rows = [("d", 1, day, "a", 5), ("d", 1, day, "b", 1), ("d", 1, day + dt.timedelta(2), "a", 6), ("d", 1, day + dt.timedelta(3), "a", None)]
    records = spark.createDataFrame(rows, "data_id string, version int, report_date date, area_code string, cases long")
    settings = spark.createDataFrame([("d", 1, w) for w in (1, 3, 2**62)], "data_id string, version int, window long")
    same(sweeps.peaks(records, settings),
         [("d", 1, 1, 6, day), ("d", 1, 3, 12, day + dt.timedelta(2)), ("d", 1, 2**62, 12, day + dt.timedelta(2))])
