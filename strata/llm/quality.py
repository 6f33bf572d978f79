"""Keep or drop documents by rules on their statistics and by boosted trees learnt from quality labels.

The statistics count words, symbols, repeated lines and repeated passages of the whole text.  Documents that are too
short or repeat themselves too much always go; for the rest, gradient-boosted trees decide.  More symbols and more
repetition can only lower a document's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.boosting import Trees, fit_trees
from strata.llm.text import SPACES, Words, mix, pieces, window_hashes, words_of

WINDOW = 8  # words in a passage that counts as repeated
MIN_WORDS = 20
MAX_REPEATED = 30  # percent of words in repeated passages

SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
_NEWLINE = np.arange(256) == ord("\n")
_CHARACTER = (np.arange(256) & 0xC0) != 0x80  # bytes that begin a character
_CLASSES = {"upper": [range(65, 91)], "digits": [range(48, 58)], "punctuation": [range(33, 48), range(58, 65), range(91, 97), range(123, 127)]}

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# What the trees see, and whether more of it can only raise (1) or only lower (-1) the score.
FEATURES = {"words": 0, "word_length": 0, "symbols": -1, "duplicate_lines": -1, "repeated_words": -1, "line_length": 0,
            "distinct_words": 0, "upper": 0, "digits": 0, "punctuation": 0}


def _own(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return mix(hashes ^ mix(text.astype(np.uint64) + np.uint64(1)))


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries occur more than once, and which are not the first of their kind."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    any_[order[1:][same]] = any_[order[:-1][same]] = True
    return any_, again


def _text_of(words: Words) -> np.ndarray:
    return np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))


def statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ``COUNTS`` and the ``FEATURES`` of each text in a slice, one row each."""
    words, n = words_of(texts), len(texts)
    data, offsets, text = words.data, words.offsets, _text_of(words)

    def per_text(mask: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask)])
        return sums[offsets[1:]] - sums[offsets[:-1]]

    lines = words_of(texts, _NEWLINE)
    solid = np.concatenate([[0], np.cumsum(~SPACES[data])])
    full = solid[lines.stops] > solid[lines.starts]
    line_text = _text_of(lines)[full]
    duplicate = np.bincount(line_text[_repeats(_own(lines.hashes[full], line_text))[1]], minlength=n)
    windows = window_hashes(words.hashes, WINDOW)
    begins = np.flatnonzero(text[: len(windows)] == text[WINDOW - 1 :][: len(windows)])
    repeated = begins[_repeats(_own(windows[begins], text[begins]))[0]]
    cover = np.zeros(len(text) + 1, np.int64)
    cover[repeated] += 1
    cover[repeated + WINDOW] -= 1
    repeat_words = np.bincount(text[np.cumsum(cover)[:-1] > 0], minlength=n)
    n_words, chars = np.diff(words.first), per_text(~SPACES[data] & _CHARACTER[data])
    counts = np.stack([n_words, chars, per_text(SYMBOLS[data]), duplicate, repeat_words], axis=1)
    distinct = n_words - np.bincount(text[_repeats(_own(words.hashes, text))[1]], minlength=n)
    n_lines = np.bincount(line_text, minlength=n)
    some, written, ruled = np.maximum(n_words, 1), np.maximum(chars, 1), np.maximum(n_lines, 1)
    kinds = [per_text(np.isin(np.arange(256), [b for r in ranges for b in r])[data]) / written for ranges in _CLASSES.values()]
    features = [np.log1p(n_words), chars / some, counts[:, 2] / written, duplicate / ruled, repeat_words / some, n_words / ruled,
                distinct / np.sqrt(some), *kinds]
    return counts, np.stack(features, axis=1)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in pieces(batch.column(0)):
            rows = statistics(texts)[1]
            yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.list_(pa.float64())), batch.column(1).slice(first, len(rows))],
                                             names=["features", "quality"])


def fit_quality(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000) -> Trees | None:
    """Trees learnt from ``labels`` (doc_id, quality 0 or 1); None without labelled documents.

    At most ``max_examples`` labelled documents are used, picked by a hash of their id.
    """
    chosen = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = docs.join(F.broadcast(chosen), "doc_id").select("text", "quality")  # 12 bytes for each of max_examples rows
    rows = examples.mapInArrow(_features, "features array<double>, quality int").collect()
    if not rows:
        return None
    rows.sort()
    return fit_trees(np.array([r.features for r in rows]), np.array([r.quality for r in rows], float), np.array([*FEATURES.values()]))


def _judge(trees: Trees | None, least: float):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in pieces(batch.column(1)):
                counts, features = statistics(texts)
                failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED * counts[:, 0])
                scores = trees.score(features) if trees else np.ones(len(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), *(pa.array(c, pa.int64()) for c in counts.T), pa.array(failed),
                     pa.array(~failed & (scores >= least)), pa.array(scores)],
                    names=["doc_id", *COUNTS, "base_failed", "kept", "score"])

    return judge


def judge_quality(docs: DataFrame, labels: DataFrame, least_score: float = 0.5, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Every document's statistics, whether it fails the base rules, whether it is ``kept``, and its ``score``.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word
    that equal an earlier line) and ``n_repeat_words`` (words in passages of 8 words that the text has twice or more)
    describe the whole text.  A document fails the base rules with under 20 words or over 30 % repeated words.  Without
    labels the score is 1.  A null text counts as empty; repeated rows are each judged.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean, score double"
    return docs.mapInArrow(_judge(fit_quality(docs, labels), least_score), schema)
