"""Draw the documents that look most like a target corpus: importance resampling on hashed word features.

Features are runs of one or two words, hashed into buckets.  A bucket's gain is the log ratio of its share of the target
texts to its share of all documents; a document's weight is the mean gain of its features, and adding seeded Gumbel
noise to the weights and taking the highest sums draws documents in proportion to their likelihood ratio.

Counting goes by lines.  Separators include the line feed, so texts fall into lines whose features are independent but
for the word pairs that reach across lines.  Each distinct line is counted once, multiplied by how often it occurs in
the whole corpus, and the pairs across lines are added on their own.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.materialize import materialize
from strata.llm.text import Words, pieces, words_of

NOT_WORD = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
LONG_WORD = 64  # bytes from which a word is hashed on its own

# One step of CRC-32 for each byte value, derived from the checksums of single bytes.
_STEP = np.array([zlib.crc32(bytes([255 ^ b])) ^ 0xFF000000 for b in range(256)], np.uint32)


def extend_crc(before: np.ndarray, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """CRC-32 checksums carried on over one byte range each; all ranges advance together, a byte at a time."""
    sizes = stops - starts
    order = np.argsort(-sizes, kind="stable")
    state, at = ~before[order], starts[order]
    still = len(sizes) - np.cumsum(np.bincount(np.minimum(sizes, LONG_WORD), minlength=LONG_WORD + 1))
    for k, n in enumerate(still[:LONG_WORD].tolist()):
        if not n:
            break
        state[:n] = _STEP[(state[:n] ^ data[at[:n] + k]) & 0xFF] ^ (state[:n] >> 8)
    result = np.empty_like(before)
    result[order] = ~state
    for i in np.flatnonzero(sizes > LONG_WORD).tolist():
        result[i] = zlib.crc32(data[starts[i] : stops[i]].tobytes(), int(before[i]))
    return result


def _words(texts: pa.Array) -> Words:
    return words_of(pc.ascii_lower(texts), NOT_WORD)


def _pairs(words: Words) -> np.ndarray:
    """Marks the words that another word of the same text follows."""
    follows = np.ones(len(words.starts), bool)
    follows[words.first[1:][words.first[1:] > words.first[:-1]] - 1] = False
    return np.flatnonzero(follows)


def _pair_crc(words: Words, single: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    space = np.full(1, 0x20, np.uint8)
    none = np.zeros(len(firsts), np.int64)
    return extend_crc(extend_crc(single, space, none, none + 1), words.data, words.starts[firsts + 1], words.stops[firsts + 1])


def features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every feature of some texts, and the text that each belongs to."""
    words = _words(texts)
    single = extend_crc(np.zeros(len(words.starts), np.uint32), words.data, words.starts, words.stops)
    firsts = _pairs(words)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    crc = np.concatenate([single, _pair_crc(words, single[firsts], firsts)])
    return (crc % np.uint32(buckets)).astype(np.int64), np.concatenate([owner, owner[firsts]])


def pairs_across_lines(texts: pa.Array, buckets: int) -> np.ndarray:
    """The buckets of the word pairs whose words stand on different lines."""
    words = _words(texts)
    lines = np.concatenate([[0], np.cumsum(words.data == 0x0A)])
    firsts = _pairs(words)
    firsts = firsts[lines[words.stops[firsts]] < lines[words.starts[firsts + 1]]]
    single = extend_crc(np.zeros(len(firsts), np.uint32), words.data, words.starts[firsts], words.stops[firsts])
    return (_pair_crc(words, single, firsts) % np.uint32(buckets)).astype(np.int64)


def _totals(total: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["bucket", "n"])


def _count_lines(buckets: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            times = batch.column(1).to_numpy()
            for first, lines in pieces(batch.column(0)):
                found, line = features(lines, buckets)
                np.add.at(total, found, times[first + line])
        yield _totals(total)

    return count


def _count_across(buckets: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, texts in pieces(batch.column(0)):
                total += np.bincount(pairs_across_lines(texts, buckets), minlength=buckets)
        yield _totals(total)

    return count


def feature_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of a one-column table of texts fall into each bucket."""
    texts = texts.toDF("text").where("text IS NOT NULL")
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count("*").alias("times"))
    counts = lines.mapInArrow(_count_lines(buckets), "bucket long, n long").unionAll(
        texts.mapInArrow(_count_across(buckets), "bucket long, n long"))
    total = np.zeros(buckets, np.int64)
    for bucket, n in counts.groupBy("bucket").agg(F.sum("n")).collect():  # one row for each bucket
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1,000 times the log ratio of each bucket's smoothed share of the target to that of the corpus, rounded down."""
    size, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + size) / ((s + 1) * (all_target + size))))
                     for s, t in zip(corpus.astype(float).tolist(), target.astype(float).tolist())], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise, in thousandths, that depends on the seed and the id alone."""
    draw = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296)))


def _weigh(gains: np.ndarray, seed: int):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in pieces(batch.column(1)):
                found, text = features(texts, len(gains))
                n, total = np.bincount(text, minlength=len(texts)), np.zeros(len(texts), np.int64)
                np.add.at(total, text, gains[found])
                weight, ids = total // np.maximum(n, 1), batch.column(0).slice(first, len(texts))
                score = weight + np.array([noise(i, seed) for i in ids.to_pylist()], np.int64)
                yield pa.RecordBatch.from_arrays([ids, pa.array(n), pa.array((n + 1) // 2), pa.array(weight), pa.array(score)],
                                                 names=["doc_id", "n_features", "n_words", "weight", "score"])

    return weigh


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, buckets: int = 10_000, seed: int = 7,
             id_col: str = "doc_id", text_col: str = "text", target_col: str = "text") -> DataFrame:
    """Every document's ``doc_id``, ``n_features``, ``weight``, ``score`` and, for those drawn, ``rank`` from 1.

    Drawn are ``percent`` of the documents with at least ``min_words`` words, by the highest scores; ties go to the
    smaller id.  Words are runs of ASCII letters and digits and of all other characters from U+0080 on, without regard
    to the case of A-Z.  Null and empty texts have no features and a weight of 0.  Repeated rows are each scored, with
    equal noise, and can each be drawn; rows without an id share one draw of noise and come first in ties.

    Only ``buckets`` counts and gains pass through the driver.  Ranking sorts the documents of one score at a time: a
    score is in thousandths with noise of that unit, so any of them holds less than a thousandth of different ids.
    """
    gains = bucket_gains(feature_counts(docs.select(text_col), buckets), feature_counts(target.select(target_col), buckets))
    scored = materialize(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _weigh(gains, seed), "doc_id long, n_features long, n_words long, weight long, score long"))
    fits = F.col("n_words") >= min_words
    counts = scored.where(fits).groupBy("score").agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"),
                           F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    among = Window.partitionBy("score", fits).orderBy("doc_id", "n_features", "weight")
    placed = scored.withColumn("place", F.row_number().over(among)).join(counts, "score", "left")
    rank = F.col("before") + F.col("place")
    return placed.select("doc_id", "n_features", "weight", "score", F.when(fits & (rank <= F.col("drawn")), rank).alias("rank"))
