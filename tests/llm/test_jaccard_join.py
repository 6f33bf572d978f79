"""The Jaccard join against comparing every pair, on texts made up for the tests."""

import random
import re

from strata.llm.components import components
from strata.llm.jaccard_join import link_documents


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}


def brute(rows, width, percent):
    sets = {i: shingles(t, width) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {(i, len(s), group[i]) for i, s in sets.items()}


def corpus(seed=3):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    passage = rng.choices(words, k=40)
    texts = []
    for _ in range(40):
        base = rng.choices(words, k=rng.choice([3, 12, 60, 150]))
        if rng.random() < 0.5:
            base = base + passage
        for _ in range(rng.choice([1, 1, 2, 6])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts + [None, "", " \n\t", "A b", "a B", "one", "one\x0btwo", "été Été x y z", texts[0].upper(), texts[0]]


def test_same_components_as_all_pairs(spark):
    rows = list(enumerate(corpus()))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for width, percent, bucket_docs in ((4, 85, 2000), (4, 85, 7), (5, 80, 2000)):
        out = link_documents(docs, width=width, percent=percent, bucket_docs=bucket_docs)
        assert out.columns == ["doc_id", "n_shingles", "component_id"]
        got = [tuple(r) for r in out.collect()]
        assert len(got) == len(rows) and set(got) == brute(rows, width, percent)


def test_repeated_rows_null_ids_and_extra_columns(spark):
    rows = [(2, "a b c d e f", 1), (2, "a b c d e f", 1), (1, "A b c d e f", 1), (None, "a b c d e f", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    assert {tuple(r) for r in link_documents(docs, width=4).collect()} == {(1, 3, 1), (2, 3, 1)}
    assert link_documents(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(10, 60)]
    star = [(100, 100 + i) for i in range(1, 30)] + [(7, 129), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(10, 61)}, **{i: 7 for i in [7, *range(100, 130)]}}
