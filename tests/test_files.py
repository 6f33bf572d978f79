"""Files under a caller's schema, against Python's csv and json modules, on files made up for the test."""

import csv
import datetime as dt
import io
import json
import random

import pytest

from strata.sources.files import csv_values, read_csv_files, read_json_files, unfit_values

SCHEMA = "id long, day date, text string, share double, tags array<string>, missing int"
PARTS = ["a", "word ", '"', '""', ",", "\n", "\r\n", "\r", "\\", " ", "é", "😀", "x" * 40, "\t", "'", ";"]


def made_rows(seed, n):
    rng = random.Random(seed)
    return [(str(rng.randrange(100)) if rng.random() < 0.9 else "1.5x", rng.choice(["2025-01-02", "", "soon"]),
             "".join(rng.choices(PARTS, k=rng.randrange(12))), rng.choice(["0.5", "-3", ""]), rng.choice(['["a","b,c"]', ""])) for _ in range(n)]


def typed(row):
    number, day, text, share, tags = row
    return (int(number) if number.isdigit() else None, dt.date(2025, 1, 2) if day == "2025-01-02" else None, text or None,
            float(share) if share else None, json.loads(tags) if tags else None, None)


@pytest.mark.parametrize("block", ["64", "1000", "128m"])
def test_csv_equals_the_csv_module(spark, scratch, block):
    """Small blocks cut the files inside records, and inside quoted fields."""
    want = []
    for n in range(6):
        columns = [0, 1, 2, 3, 4]
        random.Random(n).shuffle(columns)
        rows, out = made_rows(n, 40 * (n % 4)), io.StringIO()
        writer = csv.writer(out, lineterminator="\r\n" if n % 2 else "\n")
        writer.writerows([[r[c] for c in columns] for r in [("id", "day", "text", "share", "tags"), *rows]])
        with open(f"{scratch}/{n}.csv", "w", newline="") as f:
            f.write(out.getvalue() if n != 3 else out.getvalue().rstrip("\r\n"))
        out.seek(0)
        read = [[r[columns.index(c)] for c in range(5)] for r in list(csv.reader(out))[1:]]
        assert read == [list(r) for r in rows]
        want += map(typed, rows)
    schema = spark.createDataFrame([], SCHEMA).schema
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        got = [tuple(r) for r in read_csv_files(spark, scratch, schema).collect()]
        unfit = unfit_values(csv_values(spark, scratch, schema), schema).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(repr, got)) == sorted(map(repr, want)) and len(want) > 200
    assert {(r.field, r.value) for r in unfit} == {("id", "1.5x"), ("day", "soon")}


def test_long_fields_and_blank_lines(spark, scratch):
    long = 'say ""this"",\n' * 50_000
    with open(f"{scratch}/a.csv", "w", newline="") as f:
        f.write(f'﻿text,id\n\n"{long}",1\n"",2\n\nshort\n,3\n')
    schema = spark.createDataFrame([], "id int, text string").schema
    got = {tuple(r) for r in read_csv_files(spark, scratch, schema).collect()}
    assert got == {(1, long.replace('""', '"')), (2, None), (None, "short"), (3, None)}


def test_json_arrays(spark, scratch):
    rows = made_rows(9, 100)
    objects = [{"extra": {"a": 1}, "text": t, "id": int(i) if i.isdigit() else i, "day": d, "share": float(s) if s else None,
                "tags": json.loads(g) if g else None} for i, d, t, s, g in rows]
    for n, part in enumerate((objects[:60], objects[60:], [], [{}])):
        with open(f"{scratch}/{n}.json", "w") as f:
            json.dump(part, f, indent=n or None, ensure_ascii=bool(n))
    got = [tuple(r) for r in read_json_files(spark, scratch, spark.createDataFrame([], SCHEMA).schema).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, [*map(typed, rows), (None,) * 6]))
