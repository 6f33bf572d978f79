"""Top-k search against scoring every vector, on vectors made up for the tests."""

import math
import random

from pyspark.sql import functions as F

from strata.llm.vector_topk import top_k


def brute(rows, k):
    sound = {i: [math.floor(256 * x) for x in v] for i, v in rows if i is not None and v is not None
             and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in sound:
        if q % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(sound[q], v)), i) for i, v in sound.items() if i != q)
            out |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])}
    return out


def test_same_as_scoring_every_vector(spark):
    rng = random.Random(6)
    centres = [[rng.gauss(0, 0.2) for _ in range(16)] for _ in range(5)]
    rows = [(i, [c + rng.gauss(0, 0.05) for c in rng.choice(centres)]) for i in range(700)]
    rows += [(i + 700, [0.5, -0.25] * 8) for i in range(30)]  # ties
    rows += [(1000, None), (1010, [None] * 16), (1020, [math.nan] * 16), (1030, [math.inf] * 16), (1040, [0.5]), (1050, [])]
    df = spark.createDataFrame(rows + rows[:20] + [(None, [1.0] * 16)], "vec_id long, embedding array<float>").withColumn("score", F.lit(7))
    rows = [(r.vec_id, r.embedding) for r in df.distinct().collect()]
    for block_rows in (4096, 50):
        got = top_k(df, F.col("vec_id") % 10 == 0, block_rows=block_rows)
        assert got.columns == ["query_id", "rank", "vec_id", "score"]
        got = [tuple(r) for r in got.collect()]
        assert len(got) == len(set(got)) and set(got) == brute(rows, 5)


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in top_k(df, F.col("vec_id") % 10 == 0).collect()] == [(0, 1, 1, 256 * 512)]
    assert top_k(df.limit(1), F.lit(True)).count() == 0 and top_k(df.limit(0), F.lit(True)).count() == 0
