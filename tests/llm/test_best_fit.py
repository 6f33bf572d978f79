"""Whole-document packing: every document restored, nothing cut without need, and few sequences."""

import os
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import jobs
from strata.llm.best_fit import LocalSearch, best_fit, pack_whole_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DATA = os.environ["TEST_DATA_DIR"]


def fewest(sizes, length):
    """The least number of bins, by trying all ways."""
    if not sizes:
        return 0
    first, rest = sizes[0], sizes[1:]
    best = 1 + fewest(rest, length)
    for n in range(1, len(rest) + 1):
        for taken in combinations(range(len(rest)), n):
            if first + sum(rest[i] for i in taken) <= length:
                best = min(best, 1 + fewest([s for i, s in enumerate(rest) if i not in taken], length))
    return best


def packed_bins(sizes, length):
    bins = LocalSearch(best_fit(np.array(sizes), length), np.array(sizes), length).run()
    assert sorted(i for b in bins for i in b) == list(range(len(sizes)))
    assert all(b and sum(sizes[i] for i in b) <= length for b in bins)
    return bins


def test_bins_are_near_the_fewest_possible():
    rng, more = random.Random(3), 0
    for _ in range(60):
        sizes = [rng.randint(1, 12) for _ in range(7)]
        more += len(packed_bins(sizes, 12)) - fewest(sizes, 12)
    assert more <= 1


def test_search_spares_bins():
    rng = random.Random(5)
    sizes = [rng.randint(28, 45) for _ in range(500)]  # about a third of a bin each, where best fit alone does badly
    assert len(packed_bins(sizes, 100)) < len(best_fit(np.array(sizes), 100))


def check(rows, docs, length):
    tokenizer, documents, filled = Tokenizer.from_file(FILE), defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        documents[r.doc_id].append((r.piece, r.start, ids))
        filled[r.sequence_id].append((r.offset, r.length))
    for i, text in docs:
        parts, want = sorted(documents.pop(i)), tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [x for *_, ids in parts for x in ids] == want
        assert [p for p, *_ in parts] == list(range(-(-len(want) // length)))
        assert all(len(ids) == length for *_, ids in parts[1:])
        assert [s for _, s, _ in parts] == [sum(len(ids) for *_, ids in parts[:k]) for k in range(len(parts))]
    assert not documents
    for spans in filled.values():
        ends = [0] + [o + n for o, n in sorted(spans)]
        assert [o for o, _ in sorted(spans)] == ends[:-1] and ends[-1] <= length
    return len(filled)


def test_all_documents_whole(spark):
    rng = random.Random(6)
    texts = ["word " * rng.randrange(90) for _ in range(300)] + ["", None, "long text " * 700, " " * 5000]  # made up for the test
    docs = list(enumerate(texts)) + [(None, "no id")]
    df = spark.createDataFrame([(i, t, 0, 0) for i, t in docs], "doc_id long, text string, offset int, length int").repartition(6)
    got = pack_whole_documents(df, FILE, length=64).collect()
    assert check(got, docs, 64) <= -(-sum(r.length for r in got) // 64) * 1.03


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "same text")] * 3, "doc_id long, text string")
    assert pack_whole_documents(docs, FILE).agg(F.count("*"), F.countDistinct("offset"), F.countDistinct("sequence_id")).first() == (3, 3, 1)
    assert pack_whole_documents(docs.limit(0), FILE).count() == 0


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_whole_tables(spark, sf):
    root = os.path.join(DATA, sf)
    got = jobs.whole_document_sequences(spark, root).toPandas()
    fill = got.groupby("sequence_id")["length"].sum()
    assert fill.max() <= 2048 and len(fill) <= fill.sum() / 2048 + 2
    assert len(got[got.piece == 0]) == jobs.table(spark, root, "documents").count()
