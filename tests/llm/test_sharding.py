"""Shards of nearly equal bytes, on texts made up for the tests."""

import random
from collections import defaultdict

import strata.llm.sharding as sharding
from strata.llm.sharding import shard_documents

HOT = "one text that many documents hold é " * 4


def shards_of(df):
    found = defaultdict(list)
    for r in df.collect():
        found[r.shard].append(r)
    for rows in found.values():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
    return found


def test_sizes_slots_and_equal_texts(spark, monkeypatch):
    monkeypatch.setattr(sharding, "CELL_ROWS", 20)
    rng = random.Random(2)
    rows = [(i, "x" * rng.randrange(200) + str(i // 2)) for i in range(4000)] + [(i, HOT) for i in range(4000, 6000)]
    rows += [(None, "no id"), (7, None), (7, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    out = shard_documents(docs, shards=8, tolerance=0.01)
    found = shards_of(out)
    assert sum(map(len, found.values())) == len(rows)
    assert all(r["size"] == len((r.text or "").encode()) + 1 for rs in found.values() for r in rs)
    sizes = [sum(r["size"] for r in found[s]) for s in range(8)]
    mean = sum(sizes) / 8
    assert max(abs(s - mean) for s in sizes) <= 0.02 * mean + 210
    where = defaultdict(set)
    for s, rs in found.items():
        for r in rs:
            where[r.text].add(s)
    assert len(where[HOT]) > 1 and all(len(v) == 1 for text, v in where.items() if text != HOT)
    again = shard_documents(docs.repartition(3), shards=8, tolerance=0.01)
    assert sorted(map(repr, again.collect())) == sorted(repr(r) for rs in found.values() for r in rs)


def test_few_documents_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a", 5, 6, "k"), (2, "a" * 50, 5, 6, "k")],
                                 "doc_id long, text string, shard int, cell int, key string")
    out = shard_documents(docs, shards=4)
    assert out.columns == ["doc_id", "text", "cell", "key", "size", "shard", "slot"]
    assert {r.doc_id: r["size"] for r in out.collect()} == {1: 2, 2: 51}
    assert shard_documents(docs.limit(0)).count() == 0
