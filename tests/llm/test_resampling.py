"""Importance resampling against a plain Python version that handles every feature of every text on its own."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import pytest

from strata.llm import jobs
from strata.llm.resampling import resample

DATA = os.environ["TEST_DATA_DIR"]
# Made up for the test: line ends of all kinds, repeated lines, long words, accents, and texts without words.
ODD_TEXTS = ["One two\nthree\n\n four", "One two\nthree\n\n four", "", None, "\n\n", "a" * 200 + " b\r\nc", "É é É\x00É x_y", "漢字 漢字\n漢字",
             "footer line here\n" * 30, "lone", "UPPER upper Upper\n" + "word " * 40]


def features(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
    return words, words + [" ".join(pair) for pair in zip(words, words[1:])]


def expected(docs, target, percent=25, min_words=20, buckets=10_000, seed=7):
    def bucket(feature):
        return zlib.crc32(feature.encode()) % buckets

    corpus = Counter(bucket(f) for _, text in docs for f in features(text)[1])
    wanted = Counter(bucket(f) for text in target for f in features(text)[1])
    size, aim = sum(corpus.values()), sum(wanted.values())
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (size + buckets) / ((corpus[b] + 1) * (aim + buckets)))) for b in corpus}
    rows, fit = {}, []
    for doc_id, text in docs:
        words, own = features(text)
        weight = sum(gain[bucket(f)] for f in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [len(own), weight, score, None]
        if len(words) >= min_words:
            fit.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(fit)[: percent * len(fit) // 100], 1):
        rows[doc_id][3] = rank
    return {k: tuple(v) for k, v in rows.items()}


def found(df):
    return {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in df.collect()}


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_whole_tables(spark, sf):
    root = os.path.join(DATA, sf)
    docs = [(r.doc_id, r.text) for r in jobs.table(spark, root, "documents").collect()]
    target = [r.text for r in jobs.table(spark, root, "benchmark").collect()]
    assert found(jobs.target_sample(spark, root)) == expected(docs, target)


def test_odd_texts(spark):
    docs = list(enumerate(ODD_TEXTS))
    df = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, score int, rank int").repartition(3)
    target = ["one two three", None, "", "word word"]
    got = resample(df, spark.createDataFrame([(t,) for t in target], "text string"), percent=70, min_words=2, buckets=50)
    assert found(got) == expected(docs, target, 70, 2, 50)


def test_ties_repeated_rows_and_missing_ids(spark):
    rows = [(5, "same words " * 10)] * 3 + [(None, "same words " * 10)] * 2 + [(6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = resample(docs, docs.select("text"), percent=100).collect()
    assert len(got) == 6 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3, 4, 5]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert resample(empty, some).count() == 0
    assert resample(some, empty).count() == 1
