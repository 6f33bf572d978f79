"""Nearest-example search against all cosines, and toxicity scores on held-out documents."""

import os

import numpy as np
from pyspark.sql import functions as F

from strata.llm.toxicity import CLOSE, BlockMaxIndex, CloseIndex, Vocabulary, drop_toxic, score_toxicity


def test_index_finds_the_highest_cosines():
    rng = np.random.default_rng(3)

    def vector():
        terms = np.sort(rng.choice(30, rng.integers(1, 6), replace=False))
        weights = rng.integers(1, 4, len(terms)).astype(float)
        return terms, weights / np.sqrt((weights**2).sum())

    examples = [vector() for _ in range(700)]
    dense = np.zeros((700, 30))
    for i, (terms, weights) in enumerate(examples):
        dense[i, terms] = weights
    index = BlockMaxIndex(examples, 30)
    for terms, weights in (vector() for _ in range(200)):
        cosines = (dense[:, terms] @ weights).round(9)
        want = np.lexsort((np.arange(700), -cosines))[:10]
        best, scores = index.search(terms, weights, 10)
        assert best.tolist() == want[cosines[want] > 0].tolist() and np.allclose(scores, cosines[best])


def test_texts_searched_together_find_their_highest_cosines():
    """Terms below 5 are common, so some texts are told apart by postings and others only by the common terms."""
    rng = np.random.default_rng(4)

    def vector(rare):
        terms = np.sort(np.concatenate([rng.choice(5, 3, replace=False), 5 + rng.choice(400, rare, replace=False)]))
        weights = rng.random(len(terms)) + np.where(terms < 5, 0.1, 3)
        return terms, weights / np.sqrt((weights**2).sum())

    examples = [vector(4) for _ in range(1500)]
    dense = np.zeros((1500, 405))
    for i, (terms, weights) in enumerate(examples):
        dense[i, terms] = weights
    vectors = [vector(i % 4) for i in range(100)] + [(np.zeros(0, np.int64), np.zeros(0))]
    found = BlockMaxIndex(examples, 405).search_all(vectors, 7)
    assert len(found) == 101 and not len(found[-1][0])
    for (terms, weights), (best, scores) in zip(vectors[:-1], found):
        cosines = dense[:, terms] @ weights
        assert np.allclose(scores, np.sort(cosines)[::-1][:7], atol=1e-6) and np.allclose(scores, cosines[best], atol=1e-6)


def test_close_index_finds_all_close_examples():
    rng = np.random.default_rng(5)
    words = np.sort(rng.integers(0, 1 << 63, 60).astype(np.uint64))
    texts = [rng.choice(words[:50], rng.integers(1, 25)) for _ in range(150)]
    texts += [np.append(t, rng.choice(words[:50], rng.integers(0, 3))) for t in texts]
    examples = [np.unique(t, return_counts=True) for t in texts]
    seen = np.array([sum(w in own for own, _ in examples) for w in words])
    shared = Vocabulary(words[seen > 1], np.log(1 + len(texts) / seen[seen > 1]), np.log(1 + len(texts)))
    index = CloseIndex(examples, shared)

    def unit(text):
        counts = (text[:, None] == words).sum(0)
        weights = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * np.log(1 + len(texts) / np.maximum(seen, 1))
        return weights / np.sqrt((weights**2).sum())

    dense, total = np.array([unit(t) for t in texts]), 0
    for text in (np.append(t, rng.choice(words, rng.integers(0, 3))) for t in texts):
        cosines = dense @ unit(text)
        best, scores = index.search(text, 1000)
        assert sorted(best.tolist()) == np.flatnonzero(cosines >= CLOSE).tolist() and np.allclose(scores, cosines[best])
        total += len(best)
    assert total > 200


def test_copy_of_a_toxic_example_without_telling_words(spark):
    # made-up texts: "zounds" tells, and one toxic text does without it, which shares "a" with another text
    plain = "what a very unkind thing to write about somebody"
    rows = [(i, f"zounds number{i}", 1) for i in range(40)] + [(100 + i, f"fine day{i} here", 0) for i in range(200)]
    docs = spark.createDataFrame([*rows, (500, plain, 1), (501, plain + "!", None), (502, "a quite different text", None)],
                                 "doc_id long, text string, toxic int")
    got = {r.doc_id: r for r in score_toxicity(docs, docs.select("doc_id", "toxic")).collect()}
    assert got[501].score >= 0.5 and got[501].examples == [500]
    assert got[502].score < 0.5 and got[502].examples == [500]


def test_ordinary_words_find_the_nearest_examples(spark):
    # made-up texts; "zounds" alone tells
    rows = [(i, "zounds " + "abcdefgh"[i % 8] * (i + 1), 1) for i in range(40)]
    rows += [(100 + i, "fine day " + "abcdefgh"[i % 8] * (50 + i), 0) for i in range(100)] + [(300, "green apples and pears", 0)]
    docs = spark.createDataFrame([*rows, (500, "pears and plums", None)], "doc_id long, text string, toxic int")
    got = {r.doc_id: r for r in score_toxicity(docs, docs.select("doc_id", "toxic")).collect()}
    assert got[500].examples == [300] and got[500].score < got[0].score


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = score_toxicity(docs, labels, ~held_out)
    assert scores.count() == docs.count()
    rows = scores.join(labels.where(held_out), "doc_id").select("toxic", "score").collect()
    found = [r.score >= 0.5 for r in rows if r.toxic == 1]
    wrong = [r.score >= 0.5 for r in rows if r.toxic == 0]
    assert np.mean(found) >= 0.9 and np.mean(wrong) <= 0.01


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, "a b", 3, "x"), (2, None, 3, "x"), (2, "", 3, "x"), (None, "a", 3, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int, toxic string")
    labels = spark.createDataFrame([(1, 1), (1, None), (None, 0), (2, 7)], "doc_id long, toxic int")
    got = score_toxicity(docs, labels).collect()
    assert len(got) == 4 and {r.score for r in got} == {0.5}
    assert {r.score for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.0}
    assert score_toxicity(docs.limit(0), labels).count() == 0


def test_scores_are_calibrated_votes_of_the_nearest_examples(spark):
    """Against votes over all cosines, on made-up texts whose words that start with x are mostly used by toxic examples."""
    rng = np.random.default_rng(8)
    rows = []
    for i in range(600):
        toxic = int(i % 6 == 0)
        own = [f"x{rng.integers(10)}" for _ in range(rng.integers(1, 4))] if toxic or rng.random() < 0.03 else []
        rows.append((i, " ".join([*own, *(f"w{rng.integers(300)}" for _ in range(8))]), toxic))
    letters = str.maketrans("0123456789", "abcdefghij")  # words are runs of letters
    docs = spark.createDataFrame([(i, t.translate(letters), y) for i, t, y in rows], "doc_id long, text string, toxic int")
    texts, toxic = [t.translate(letters).split() for _, t, _ in rows], np.array([y for *_, y in rows], float)
    words = sorted({w for t in texts for w in t})
    counts = np.array([[t.count(w) for w in words] for t in texts], float)
    n, bad, rate = (counts > 0).sum(0), (counts > 0).T @ toxic, toxic.mean()

    def surprise(n, bad):
        parts = [(bad, bad / n / rate), (n - bad, (1 - bad / n) / (1 - rate))]
        return sum(m * np.log(ratio) for m, ratio in parts if m) if bad / n > rate else 0

    telling = np.array([1 + 2 * max(0, surprise(*w) - np.log(len(words)) / 2) for w in zip(n, bad)])
    vectors = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * np.log(1 + len(texts) / n) * telling
    vectors /= np.sqrt((vectors**2).sum(1))[:, None]

    def vote(i):
        cosines = (vectors @ vectors[i]).round(9)
        order = np.lexsort((np.arange(len(texts)), -toxic, -cosines))[:20]
        return (cosines[order] @ toxic[order] + rate) / (cosines[order].sum() + 1)

    rows = score_toxicity(docs, docs.select("doc_id", "toxic")).collect()
    got = {r.doc_id: r.score for r in rows}
    some = np.array(sorted(r.doc_id for r in rows if len(r.examples) == 20))  # the others copy an outvoted example
    assert len(some) > 570
    votes = np.array([vote(i) for i in some])
    scores = np.array([got[i] for i in some.tolist()])
    order = np.argsort(votes)
    assert (np.diff(scores[order]) >= -1e-9).all() and (np.diff(scores[order])[np.diff(votes[order]) > 1e-9] > 0).all()
    odds = np.log(scores / (1 - scores))
    line = np.polyfit(np.log(votes / (1 - votes)), odds, 1)
    assert np.allclose(np.polyval(line, np.log(votes / (1 - votes))), odds) and line[0] > 0
    assert abs(scores.mean() - toxic[some].mean()) < 0.05
    clean = drop_toxic(docs, docs.select("doc_id", "toxic"))
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {i for i, score in got.items() if score < 0.5}
