"""Document statistics against plain Python, boosted trees, and verdicts on labelled documents."""

import os
import random
import re

import numpy as np
import pyarrow as pa

from strata.llm.boosting import fit_trees
from strata.llm.quality import judge_quality, statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    words, lines = WORD.findall(text or ""), (text or "").split("\n")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    duplicate = sum(bool(WORD.search(x)) and x in lines[:i] for i, x in enumerate(lines))
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), duplicate, len(covered)]


def made_up_texts():
    rng = random.Random(9)
    parts = ["a", "b", "é", "#", "<x>", "\n", "\n", "one two three four five six seven eight", "same line here", "\t", "\x0b"]
    return ["".join(rng.choice(parts) + rng.choice([" ", "", "\n"]) for _ in range(rng.randrange(60))) for _ in range(400)] + [
        None, "", " ", "\n", "ab" * 50, "w " * 8, "w " * 9]


def test_statistics_of_whole_texts():
    texts = made_up_texts()
    assert statistics(pa.array(texts, pa.string()))[0].tolist() == [brute(t) for t in texts]


def test_trees_learn_and_keep_their_constraints():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(4000, 3))
    y = ((x[:, 0] + np.sin(3 * x[:, 1]) + rng.normal(0, 0.3, 4000)) > 0).astype(float)
    free, bound = fit_trees(x, y, np.zeros(3, int)), fit_trees(x, y, np.array([1, -1, 0]))
    assert ((free.score(x) > 0.5) == y).mean() > 0.9
    for feature, sign in ((0, 1), (1, -1)):
        low, high = x.copy(), x.copy()
        high[:, feature] += rng.exponential(size=4000)
        assert (sign * (bound.score(high) - bound.score(low)) >= -1e-12).all()


def test_verdicts(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    held_out = labels.where("doc_id % 4 = 0")
    rows = judge_quality(docs, labels.where("doc_id % 4 > 0")).join(held_out, "doc_id").where("NOT base_failed").collect()
    good = np.mean([r.kept for r in rows if r.quality == 1])
    bad = np.mean([not r.kept for r in rows if r.quality == 0])
    assert good >= 0.97 and bad >= 0.5, (good, bad, len(rows))


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(1, "w x " * 3), (1, None), (None, " ".join(map(str, range(30))))], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    got = {(r.doc_id, r.n_words, r.base_failed, r.kept) for r in judge_quality(docs, labels).collect()}
    assert got == {(1, 6, True, False), (1, 0, True, False), (None, 30, False, True)}
    assert judge_quality(docs.limit(0), labels).count() == 0
