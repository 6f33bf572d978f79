"""Mine collocations: phrases whose words occur together far more often than apart.

The counts are kept as stripes: each prefix keys a counter of what follows it.  A phrase is known by its head (all words
but the last) and its tail (all but the first), so stripes are merged elementwise by adding the counts of equal pairs.
Their rows then give the extensions of a phrase, the counts of its parts, and its most frequent extension on either side.

Lengths are counted one after the other.  A phrase can only be frequent if its head and its tail are, and a bitmap of
fixed size says which surely are not, so most rare phrases never leave their task.  A full bitmap spares less work and
changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.materialize import materialize
from strata.llm.text import Words, mix, pieces, words_of

PIECE_ENDS = np.zeros(256, bool)
PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
WORD_ENDS = PIECE_ENDS.copy()
WORD_ENDS[[0x20, 0x09]] = True

COUNTED_BYTES = 1 << 21  # texts in which equal phrases are counted before they leave the task
BITMAP_BITS = 26  # the bitmap has 2**26 bits, which are 8 MB
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def joined(heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
    """The key of each phrase, from the keys of its head and its tail."""
    return mix(heads * _FACTOR + tails)


class Keyed(NamedTuple):
    """The words of some texts: their keys, which differ between languages; the text of each; whether the next word is in its piece."""

    words: Words
    keys: np.ndarray
    text: np.ndarray
    near: np.ndarray


def keyed_words(langs: pa.Array, texts: pa.Array) -> Keyed:
    words, langs = words_of(pc.ascii_lower(texts), WORD_ENDS), langs.dictionary_encode()
    seeds = np.array([int.from_bytes(blake2b(lang.encode(), digest_size=8).digest()) for lang in langs.dictionary.to_pylist()], np.uint64)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    ends = np.concatenate([[0], np.cumsum(PIECE_ENDS[words.data])])
    near = (text[1:] == text[:-1]) & (ends[words.stops[:-1]] == ends[words.starts[1:]])
    return Keyed(words, joined(seeds[langs.indices.to_numpy()[text]], words.hashes), text, near)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each language's words with their counts, and a row without a phrase for all its words."""
    for batch in batches:
        for first, texts in pieces(batch.column(1), COUNTED_BYTES):
            langs = batch.column(0).slice(first, len(texts))
            words, keys, text, _ = keyed_words(langs, texts)
            own, at, n = np.unique(keys, return_index=True, return_counts=True)
            data = words.data.tobytes()
            phrases = [data[a:b].decode() for a, b in zip(words.starts[at].tolist(), words.stops[at].tolist())]
            rows = np.arange(len(texts))
            yield pa.RecordBatch.from_arrays(
                [langs.take(pa.array(np.concatenate([text[at], rows]))), pa.array(phrases + [None] * len(rows), pa.string()),
                 pa.array(np.concatenate([own.view(np.int64), np.zeros(len(rows), np.int64)])),
                 pa.array(np.concatenate([n, np.diff(words.first)]))], names=["lang", "phrase", "key", "n"])


def _count_phrases(width: int, bitmap):
    """The stripes of the phrases of ``width`` words whose heads and tails may be frequent."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = bitmap.value
        for batch in batches:
            for first, texts in pieces(batch.column(1), COUNTED_BYTES):
                _, keys, _, near = keyed_words(batch.column(0).slice(first, len(texts)), texts)
                within = near
                for k in range(1, width - 1):
                    keys, within = joined(keys[:-1], keys[1:]), within[:-1] & near[k:]
                place = keys >> np.uint64(64 - BITMAP_BITS)
                passes = (frequent[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
                at = np.flatnonzero(within & passes[:-1] & passes[1:])
                _, one, n = np.unique(joined(keys[at], keys[at + 1]), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[at[one]].view(np.int64)), pa.array(keys[at[one] + 1].view(np.int64)), pa.array(n)],
                    names=["head", "tail", "n"])

    return count


def _with_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        heads, tails = (batch.column(i).to_numpy().view(np.uint64) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(joined(heads, tails).view(np.int64))],
                                         names=["head", "tail", "n", "key"])


def frequent_bitmap(keys: DataFrame) -> np.ndarray:
    """One bit for the first ``BITMAP_BITS`` bits of each key, put together by Spark."""
    place = F.shiftrightunsigned("key", 64 - BITMAP_BITS)
    cells = keys.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("cell")).agg(
        F.expr("bit_or(shiftleft(1L, cast(place % 64 AS int)))").alias("bits"))
    found, bitmap = cells.toArrow(), np.zeros(1 << (BITMAP_BITS - 6), np.uint64)  # 16 MB at most, however many keys
    bitmap[found["cell"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bitmap


def _longer(counted: DataFrame, shorter: DataFrame) -> DataFrame:
    """Give counted phrases their text and the counts of their parts, from the phrases that are one word shorter.

    ``heads`` holds the counts of a phrase's first word, first two words and so on; ``tails`` those of what follows them.
    """
    heads = shorter.select(F.col("key").alias("head"), "lang", F.col("phrase").alias("before"),
                           F.array_append("heads", F.col("n")).alias("heads"))
    tails = shorter.select(F.col("key").alias("tail"), "last", F.array_prepend("tails", F.col("n")).alias("tails"))
    return counted.join(heads, "head").join(tails, "tail").select(
        "lang", F.concat_ws(" ", "before", "last").alias("phrase"), "key", "n", "last", "heads", "tails", "head", "tail")


def mine_phrases(docs: DataFrame, min_count: int = 30, max_words: int = 4, covered_percent: int = 80, top: int = 2000,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Texts are lower-cased (A-Z only), cut into pieces at punctuation marks and line ends, and into words at spaces and
    tabs.  A candidate has 2 to ``max_words`` words of one piece and occurs ``a`` times, at least ``min_count``.  Its
    score is 2,000,000 a / (l + r), rounded down, for the cut into a first part (seen ``l`` times) and a rest (``r``)
    that gives the least.  ``n`` counts all words of the language.  Candidates go when a longer one around them occurs
    at least ``covered_percent`` per cent as often.  Ties go to the more frequent, then to the first in byte order.

    A null language counts as ``und``, a null text as empty.  Repeated rows count each time.
    """
    docs = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counted = docs.mapInArrow(_count_words, "lang string, phrase string, key long, n long")
    counted = materialize(counted.groupBy("key", "lang", "phrase").agg(F.sum("n").alias("n")).where(
        (F.col("n") >= min_count) | F.col("phrase").isNull()))
    none = F.array().cast("array<long>")
    sizes = counted.where("phrase IS NULL").select("lang", F.col("n").alias("n_words"))
    shorter = counted.where("phrase IS NOT NULL").withColumns({"last": F.col("phrase"), "heads": none, "tails": none})
    levels = []
    for width in range(2, max_words + 1):
        bitmap = docs.sparkSession.sparkContext.broadcast(frequent_bitmap(shorter))
        stripes = docs.mapInArrow(_count_phrases(width, bitmap), "head long, tail long, n long")
        stripes = stripes.groupBy("head", "tail").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
        shorter = materialize(_longer(stripes.mapInArrow(_with_key, "head long, tail long, n long, key long"), shorter))
        bitmap.destroy()
        levels.append(shorter)
    # A phrase inside a longer one is also inside one of its own extensions by a word, which is at least as frequent.
    kept = levels[-1]
    for phrases, extended in zip(levels, levels[1:]):
        around = extended.select(F.col("head").alias("key"), "n").unionAll(extended.select("tail", "n"))
        around = around.groupBy("key").agg(F.max("n").alias("most"))
        open_ = phrases.join(around, "key", "left").where(F.expr(f"most IS NULL OR 100 * most < {covered_percent} * n"))
        kept = kept.unionByName(open_.drop("most"))
    cuts = """array_min(transform(sequence(1, size(heads)), k -> struct(
        cast(2000000 AS decimal(20)) * n DIV (heads[k - 1] + tails[k - 1]) AS score, k, heads[k - 1] AS l, tails[k - 1] AS r)))"""
    scored = kept.select("lang", "phrase", F.col("n").alias("a"), F.expr(cuts).alias("cut")).select("lang", "phrase", "a", "cut.*")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("n_words").alias("n"), "score")
