"""Files dropped into a folder: order, failures, empty files, and later runs that take only what changed."""

import os
from collections import Counter

import pytest

from strata.operators.file_drop import dropped_files, ingest_file_drop
from strata.plans import commits
from strata.sources.tables import Catalog

from .test_commits import copied_tables


def drop(folder, path, body, at):
    target = os.path.join(folder, path)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "wb") as out:
        out.write(body)
    os.utime(target, (at, at))


@pytest.fixture()
def folder(tmp_path):
    made = str(tmp_path / "drop")
    # made up for the test: contents come back, one is empty, one is not UTF-8, one has no number
    for path, body in {"a/9.csv": b"x", "a/10.csv": b"y", "a/11": b"y", "a/12.json": b"x", "b c+d/1.csv": b"",
                       "b c+d/2.csv": b"\xff", "b c+d/notes.csv": b"z"}.items():
        drop(made, path, body, 1_700_000_000)
    return made


def test_outcomes(spark, folder):
    store = copied_tables()
    got = ingest_file_drop(dropped_files(spark, folder), Catalog(spark, store).versions)
    assert Counter(map(tuple, got.select("path", "data_id", "file_format", "outcome", "version", "size", "reason").collect())) == Counter([
        ("a/9.csv", "a", ".csv", "new_version", 1, 1, None), ("a/10.csv", "a", ".csv", "new_version", 2, 1, None),
        ("a/11", "a", None, "unchanged", 2, 1, None), ("a/12.json", "a", ".json", "new_version", 3, 1, None),
        ("b c+d/1.csv", "b c+d", ".csv", "new_version", 1, 0, None), ("b c+d/2.csv", "b c+d", ".csv", "failed", None, None, "charset"),
        ("b c+d/notes.csv", "b c+d", ".csv", "failed", None, None, "name"),
    ])


def stored(spark, store):
    rows = Catalog(spark, store).versions.where("data_id IN ('a', 'b c+d')").collect()
    return sorted((r.data_id, r.version, r.seq, r.size, r.version_id) for r in rows)


def test_later_runs(spark, folder, monkeypatch):
    store = copied_tables()
    append = commits.append_new

    def stopped(df, path, keys):
        if "taken_files" in path:
            raise KeyboardInterrupt
        return append(df, path, keys)

    monkeypatch.setattr(commits, "append_new", stopped)
    with pytest.raises(KeyboardInterrupt):
        commits.ingest_dropped_files(spark, folder, store, store)
    first = stored(spark, store)
    assert [r[:4] for r in first] == [("a", 1, 1, 1), ("a", 2, 2, 1), ("a", 3, 3, 1), ("b c+d", 1, 1, 0)]
    monkeypatch.setattr(commits, "append_new", append)
    for _ in range(2):
        commits.ingest_dropped_files(spark, folder, store, store)
        assert stored(spark, store) == first
    drop(folder, "a/9.csv", b"new", 1_800_000_000)
    drop(folder, "a/13.csv", b"late", 1_600_000_000)
    commits.ingest_dropped_files(spark, folder, store, store)
    assert [r[:4] for r in stored(spark, store)] == [
        ("a", 1, 1, 1), ("a", 2, 2, 1), ("a", 3, 3, 1), ("a", 4, 4, 3), ("a", 5, 5, 4), ("b c+d", 1, 1, 0)]
    assert spark.read.parquet(os.path.join(store, "landing.parquet")).count() == 6
    assert spark.read.parquet(os.path.join(store, "file_failures.parquet")).count() == 2


def test_failing_records_are_kept_apart_once(spark):
    store = copied_tables()
    for _ in range(2):
        commits.quarantine_records(spark, store, store)
        bad = spark.read.parquet(os.path.join(store, "record_quarantine.parquet"))
        assert bad.count() == bad.select("version_id", "record_no", "rule").distinct().count() > 0
