"""Mixing against targets worked out one source at a time, on texts made up for the tests."""

import re
from collections import defaultdict

import pytest

from strata.llm.mixing import mix_documents, mixed_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def targets(sizes, share, most):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    capped = set()
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        level = left / max(1, sum(w for s, w in weight.items() if s not in capped))
        over = {s for s in sizes if s not in capped and level * weight[s] > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in capped else level * weight[s] for s in sizes}
        capped |= over


def rows():
    out = []
    for s, n in (("a", 300), ("B", 900), ("é", 20), ("z", 60), ("", 5), (None, 40)):
        out += [(len(out) + i, " ".join(f"{s}{i}w{k}" for k in range(i % 37)), s) for i in range(n)]
    return out + [(99990, None, "a"), (99991, "", "void"), (3, "same id\nagain", "a"), (3, "same id\nagain", "a")]


def test_targets_taken_words_and_texts(spark):
    data = rows()
    docs = spark.createDataFrame(data, "doc_id long, text string, source string").repartition(4)
    out = mix_documents(docs, block_words=8, shards=4)
    got = out.collect()
    sizes = defaultdict(int)
    for _, text, source in data:
        sizes[source] += len(WORD.findall(text or ""))
    want, taken = targets(sizes, 1.5, 2), defaultdict(int)
    assert len(got) == len(data)
    for r in got:
        assert r["size"] == len(WORD.findall(r.text or "")) and r.taken <= 2 * r["size"]
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 4.5 for s in sizes)
    per_shard = defaultdict(int)
    for r in mixed_texts(out).collect():
        assert len(WORD.findall(r.text)) > 0
        per_shard[r.shard] += len(WORD.findall(r.text))
    assert sum(per_shard.values()) == sum(taken.values()) and max(per_shard.values()) - min(per_shard.values()) <= 60
    again = mix_documents(docs.repartition(7), block_words=8, shards=4)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, got))


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 7, 8)], "doc_id long, text string, source string, draw int, taken int")
    out = mix_documents(docs, block_words=1)
    assert out.columns == ["doc_id", "text", "source", "draw", "size", "source_size", "target", "taken", "pieces"]
    assert out.first().taken == 3
    assert mix_documents(docs.limit(0)).count() == 0
    assert mix_documents(docs.withColumn("text", docs.text.substr(0, 0))).first().taken == 0


def test_small_sources_come_near_their_targets(spark):
    rows = [(i, "word " * 50, "large") for i in range(200)] + [(1000 + i, "few words here", f"small{i}") for i in range(30)]
    got = mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken, target = defaultdict(int), {r.source: r.target for r in got}
    for r in got:
        taken[r.source] += r.taken
    assert all(abs(taken[s] - t) <= 0.5 + t / 10 for s, t in target.items())
