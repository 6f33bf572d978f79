"""Score documents for toxicity by their nearest labelled examples, by exact TF-IDF cosine over all their words.

Documents and a bounded sample of labelled examples are TF-IDF vectors over all their words, with document frequencies
counted over all documents.  A word that toxic examples use more often than chance allows weighs more, by how strong the
evidence is; no word is left out.  Examples lie in a block-max inverted index: a search adds up the rarer words from their
postings, bounds what the common ones can add by their largest weights in each block, and compares only examples that can
still be among the nearest over these as well.  The nearest ones vote, weighted by cosine, next to a fixed vote for how
often examples are toxic.  How often examples with the same vote really are toxic, each judged without itself, turns votes
into probabilities.

Some toxic examples are outvoted by their neighbours.  A text that is very close to one of them takes its label.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.materialize import materialize
from strata.llm.memory import give_back, lean
from strata.llm.text import WORD_BYTES, pieces, words_of

NOT_LETTERS = np.array([b < 0x80 and not chr(b).isalpha() for b in range(256)])
BLOCK = 64  # examples in a block of the index
COMMON = 0.1  # a word is common when more than this share of the examples use it
TOGETHER = 64  # texts searched for at once
PRIOR = 1.0  # the fixed vote, as a cosine
CLOSE = 0.9  # cosine from which an outvoted example speaks for a text


class BlockMaxIndex:
    """Examples as unit vectors over terms, searched exactly for the highest cosines."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int):
        blocks = -(-len(vectors) // BLOCK)
        self.size = blocks * BLOCK  # the last block is filled up with empty examples
        n = np.zeros(n_terms, np.int64)
        for terms, _ in vectors:
            n[terms] += 1
        often = n > COMMON * len(vectors)
        self.column = np.where(often, np.cumsum(often) - 1, -1).astype(np.int32)
        self.common = np.zeros((self.size, int(often.sum())), np.float32)  # each example's weights of the common terms
        self.starts = np.concatenate([[0], np.cumsum(np.where(often, 0, n))])  # of the other terms' postings
        self.examples = np.zeros(self.starts[-1], np.uint16 if self.size <= 1 << 16 else np.int32)
        self.weights = np.zeros(self.starts[-1], np.float32)
        free = self.starts[:-1].copy()
        for example, (terms, weights) in enumerate(vectors):
            known = often[terms]
            self.common[example, self.column[terms[known]]] = weights[known]
            at = free[terms[~known]]
            self.examples[at], self.weights[at] = example, weights[~known]
            free[terms[~known]] += 1
        self.most = self.common.reshape(blocks, BLOCK, self.common.shape[1]).max(1)
        self.lengths = np.sqrt(np.einsum("ij,ij->i", self.common, self.common))

    def _add_postings(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What these terms, none of them common, add to the cosine of each example."""
        starts = self.starts[terms]
        counts = self.starts[terms + 1] - starts
        at = np.repeat(starts - np.cumsum(counts) + counts, counts)
        at += np.arange(len(at))
        theirs = self.weights.take(at)
        theirs *= np.repeat(weights.astype(np.float32), counts)
        return np.bincount(self.examples.take(at), theirs, self.size).astype(np.float32)

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest examples with a cosine above 0, nearest first (ties: the earlier), and their cosines."""
        return self.search_all([(terms, weights)], k)[0]

    def search_all(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """``search`` for each vector.  Those with many possible examples share one matrix product over the common terms."""
        common = np.zeros((len(vectors), self.common.shape[1]), np.float32)
        for own, (terms, weights) in zip(common, vectors):
            column = self.column[terms]
            own[column[column >= 0]] = weights[column >= 0]
        most, lengths = common @ self.most.T, np.sqrt(np.einsum("ij,ij->i", common, common))
        found, many = [], []
        for i, (terms, weights) in enumerate(vectors):
            rare = self.column[terms] < 0
            scores = self._add_postings(terms[rare], weights[rare])
            least = 1e-12
            if k < len(self.most):  # the true cosines of likely ones tell how near the others have to be
                likely = np.flatnonzero(scores >= np.partition(scores.reshape(-1, BLOCK).max(1), -k)[-k])
                likely = likely[np.argpartition(scores[likely], -k)[-k:]]
                least = max(least, (scores[likely] + self.common[likely] @ common[i]).min() - 1e-6)
            bounds = np.minimum(np.repeat(most[i], BLOCK), self.lengths * lengths[i]) + np.float32(1e-6)
            near = np.flatnonzero(scores + bounds >= least)
            if 16 * len(near) < self.size:
                found.append(_nearest(near, scores[near] + self.common[near] @ common[i], k))
            else:
                found.append(None)
                many.append((i, scores, least))
        if many:
            rest = common[[i for i, _, _ in many]] @ self.common.T
            for own, (i, scores, least) in zip(rest, many):
                own += scores
                near = np.flatnonzero(own >= least)
                found[i] = _nearest(near, own[near], k)
        return found


def _nearest(examples: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if len(examples) > k:
        high = scores >= np.partition(scores, -k)[-k] - 1e-6
        examples, scores = examples[high], scores[high]
    order = np.argsort(-scores)
    level = np.cumsum(np.diff(-scores[order], prepend=-2.0) > 5e-7)  # weights are single precision: closer ones are ties
    order = order[np.lexsort((examples[order], level))][:k]
    order = order[scores[order] > 0]
    return examples[order], scores[order].astype(float)


class Vocabulary(NamedTuple):
    """The weights of words, in the order of their hashes, and that of all others."""

    words: np.ndarray
    idf: np.ndarray
    rare: float

    def vector(self, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words from rare to common and their weights in a unit vector."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        idf = np.where(self.words[at] == words, self.idf[at], self.rare) if len(self.words) else np.full(len(words), self.rare)
        order = np.lexsort((words, -idf))
        weights = ((1 + np.log(counts)) * idf)[order]
        return words[order], weights / np.sqrt((weights**2).sum())

    def terms(self, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As ``vector``, with positions for words; words outside the vocabulary only count for the length."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[at] == words
        weights = (1 + np.log(counts)) * np.where(known, self.idf[at], self.rare)
        return at[known], weights[known] / np.sqrt(weights @ weights)


class CloseIndex:
    """Examples as unit vectors over all their words, searched exactly for cosines of at least ``least``.

    The rarest word that two such vectors share lies, in both, before the point from which the rest is shorter than
    ``least``.  So only the words up to there are indexed and looked up.
    """

    def __init__(self, examples: list[tuple[np.ndarray, np.ndarray]], vocabulary: Vocabulary, least: float = CLOSE):
        self.vocabulary, self.least = vocabulary, least
        self.vectors, self.postings = [], {}
        for i, (words, counts) in enumerate(examples):
            words, weights = vocabulary.vector(words, counts)
            self.vectors.append((words, weights.astype(np.float32)))
            for w in self._rarest(words, weights):
                self.postings.setdefault(w, []).append(i)

    def _rarest(self, words: np.ndarray, weights: np.ndarray) -> list[int]:
        rest = np.cumsum(weights[::-1] ** 2)[::-1]
        return words[rest >= self.least**2 - 1e-5].tolist()

    def search(self, hashes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest of the close examples to a text of these words (ties: the earlier), and their cosines."""
        if not self.postings or not len(hashes):
            return np.zeros(0, np.int64), np.zeros(0)
        own, weights = self.vocabulary.vector(*np.unique(hashes, return_counts=True))
        near = sorted({i for w in self._rarest(own, weights) for i in self.postings.get(w, ())})
        order = np.argsort(own)
        own, weights = own[order], weights[order]
        cosines = np.zeros(len(near))
        for n, i in enumerate(near):
            words, theirs = self.vectors[i]
            at = np.minimum(np.searchsorted(own, words), len(own) - 1)
            cosines[n] = theirs @ np.where(own[at] == words, weights[at], 0)
        order = np.lexsort((near, -cosines.round(6)))[: min(k, int((cosines >= self.least - 1e-6).sum()))]
        return np.array(near, np.int64)[order], cosines[order]


class Model(NamedTuple):
    vocabulary: Vocabulary
    index: BlockMaxIndex
    example_ids: np.ndarray
    toxic: np.ndarray
    rate: float  # how often examples are toxic
    slope: float  # from the log odds of a vote to those of being toxic
    shift: float
    close: CloseIndex  # toxic examples that their neighbours outvote, and the others near them
    close_ids: np.ndarray
    close_toxic: np.ndarray

    def probability(self, vote: float) -> float:
        return 1 / (1 + np.exp(-(self.slope * _log_odds(vote) + self.shift)))


def _log_odds(vote: float) -> float:
    vote = min(max(vote, 0.001), 0.999)
    return np.log(vote / (1 - vote))


def _vote(cosines: np.ndarray, toxic: np.ndarray, rate: float) -> float:
    return float((cosines @ toxic + PRIOR * rate) / (cosines.sum() + PRIOR))


def calibrate(votes: list[float], toxic: np.ndarray) -> tuple[float, float]:
    """Fit the log odds of being toxic as a line over those of the vote (ridge logistic regression by Newton's method)."""
    x, line = np.array([[_log_odds(v), 1.0] for v in votes]), np.array([1.0, 0.0])
    prior = line.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ line))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(2), x.T @ (toxic - p) - (line - prior))
        line += step
        if abs(step).max() < 1e-9:
            break
    return float(line[0]), float(line[1])


def word_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct words of each text, as hashes, and how often each occurs."""
    for _, piece in pieces(texts, WORD_BYTES):
        words = words_of(piece, NOT_LETTERS, lower=True)
        for a, b in zip(words.first[:-1], words.first[1:]):
            yield np.unique(words.hashes[a:b], return_counts=True)


def _example_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own = list(word_counts(batch["text"]))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["toxic"], pa.array([w.tobytes() for w, _ in own], pa.binary()),
             pa.array([n.astype(np.int32).tobytes() for _, n in own], pa.binary())], names=["doc_id", "toxic", "words", "counts"])


def _vectors(words: list[bytes], counts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    return [(np.frombuffer(w, np.uint64), np.frombuffer(n, np.int32)) for w, n in zip(words, counts)]


def _document_frequencies(shared):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        total = np.zeros(len(words), np.int64)
        for batch in batches:
            for _, piece in pieces(batch.column(0), WORD_BYTES):
                found = words_of(piece, NOT_LETTERS, lower=True)
                at = np.minimum(np.searchsorted(words, found.hashes), len(words) - 1)
                known = np.flatnonzero(words[at] == found.hashes)
                text = np.searchsorted(found.first, known, "right") - 1
                np.add.at(total, np.unique(text * len(words) + at[known]) % len(words), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["term", "n"])

    return count


def evidence(n: np.ndarray, bad: np.ndarray, rate: float) -> np.ndarray:
    """How much more a word weighs that ``bad`` toxic ones of ``n`` examples use, 1 when chance may explain their number.

    The measure is the log likelihood ratio against the common ``rate``.  Among many words some reach a high one by
    chance, so only what is above half the logarithm of the number of words counts.
    """
    share, good = bad / n, n - bad
    ratio = bad * np.log(np.maximum(share, rate) / rate) + good * np.log(np.where(good > 0, 1 - share, 1) / (1 - rate))
    return 1 + 2 * np.where(share > rate, np.maximum(ratio - np.log(len(n)) / 2, 0), 0)


def weigh_words(docs: DataFrame, examples: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray) -> Vocabulary:
    """Weigh every word of the examples by its inverse document frequency over ``docs`` and what it tells of toxicity.

    Other words weigh as much as the rarest of these.
    """
    words = np.unique(np.concatenate([w for w, _ in examples]))
    n, bad = np.zeros(len(words)), np.zeros(len(words))
    for (own, _), label in zip(examples, toxic):
        at = np.searchsorted(words, own)
        n[at] += 1
        bad[at] += label
    shared = docs.sparkSession.sparkContext.broadcast(words)
    counts = docs.select("text").mapInArrow(lean(_document_frequencies(shared)), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = counts.toArrow()  # a row for each word of the bounded examples
    shared.destroy()
    frequency = np.ones(len(words))
    frequency[found["term"].to_numpy()] = found["n"].to_numpy()
    idf = np.log(1 + docs.count() / frequency)
    return Vocabulary(words, idf * evidence(n, bad, toxic.mean()), float(idf.max()))


def _votes(shared, k: int):
    """The vote on each example by all others."""
    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, index, ids, toxic = shared.value
        for batch in batches:
            found = []
            examples = zip(batch["doc_id"].to_pylist(), _vectors(batch["words"].to_pylist(), batch["counts"].to_pylist()))
            for group in batched(examples, TOGETHER):
                nearest = index.search_all([vocabulary.terms(*vector) for _, vector in group], k + 1)
                for (own, _), (best, cosines) in zip(group, nearest):
                    others = np.flatnonzero(ids[best] != own)[:k]
                    found.append(_vote(cosines[others], toxic[best[others]], toxic.mean()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.float64())], names=["doc_id", "vote"])

    return votes


def _near(index: CloseIndex):
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [w.repeat(n) for w, n in _vectors(batch["words"].to_pylist(), batch["counts"].to_pylist())]
            yield batch.filter(pa.array([len(index.search(w, 1)[0]) > 0 for w in words], pa.bool_()))

    return near


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, k: int = 20) -> Model | None:
    """Learn from ``labels`` (doc_id, toxic 0 or 1); None when they do not hold both kinds.

    At most ``max_examples`` labelled documents are used, picked by a hash of their id; equal texts count once.
    """
    chosen = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = docs.where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")  # 12 bytes for each of max_examples rows
    examples = examples.groupBy(F.xxhash64("text"), F.length("text")).agg(
        F.min_by(F.struct("doc_id", "text", "toxic"), "doc_id").alias("e")).select("e.*")
    schema = "doc_id long, toxic int, words binary, counts binary"
    examples = materialize(examples.mapInArrow(lean(_example_words), schema).where("length(words) > 0"))
    rows = examples.toArrow().sort_by([("toxic", "descending"), ("doc_id", "ascending")])
    ids, toxic = rows["doc_id"].to_numpy(), rows["toxic"].to_numpy().astype(float)
    if not 0 < toxic.sum() < len(toxic):
        return None
    words = _vectors(rows["words"].to_pylist(), rows["counts"].to_pylist())
    del rows
    give_back()
    vocabulary = weigh_words(docs, words, toxic)
    index = BlockMaxIndex([vocabulary.terms(*w) for w in words], len(vocabulary.words))
    give_back()
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, index, ids, toxic))
    judged = examples.repartition(docs.sparkSession.sparkContext.defaultParallelism).mapInArrow(lean(_votes(shared, k)), "doc_id long, vote double")
    found = {r.doc_id: r.vote for r in judged.collect()}
    shared.destroy()
    votes = [found[i] for i in ids.tolist()]
    line = calibrate(votes, toxic)
    outvoted = [i for i, v in enumerate(votes) if toxic[i] and line[0] * _log_odds(v) + line[1] < 0]
    close = outvoted
    if outvoted:
        around = CloseIndex([words[i] for i in outvoted], vocabulary, 2 * CLOSE**2 - 1)  # the cosine of twice the angle
        near = {r.doc_id for r in examples.where("toxic = 0").mapInArrow(lean(_near(around)), schema).select("doc_id").collect()}
        close = outvoted + [i for i, own in enumerate(ids.tolist()) if own in near]
    return Model(vocabulary, index, ids, toxic, toxic.mean(), *line, CloseIndex([words[i] for i in close], vocabulary), ids[close], toxic[close])


def score_texts(texts: pa.Array, model: Model, k: int) -> tuple[np.ndarray, list[list[int]]]:
    """The score of each text and the ids of the examples that voted."""
    scores, near = [], []
    for group in batched(word_counts(texts), TOGETHER):
        nearest = model.index.search_all([model.vocabulary.terms(*own) for own in group], k)
        for (words, counts), (best, cosines) in zip(group, nearest):
            score, voters = model.probability(_vote(cosines, model.toxic[best], model.rate)), model.example_ids[best]
            if score < 0.5:
                best, cosines = model.close.search(words.repeat(counts), k)
                if len(best):
                    score, voters = cosines @ model.close_toxic[best] / cosines.sum(), model.close_ids[best]
            scores.append(score)
            near.append(voters.tolist())
    return np.array(scores, float), near


def _score(shared, k: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, near = score_texts(batch.column(1), shared.value, k)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(near, pa.list_(pa.int64()))],
                                             names=["doc_id", "score", "examples"])

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, k: int = 20,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's ``doc_id``, toxicity ``score`` from 0 to 1, and the ids of the nearest ``examples`` behind it.

    ``labels`` has ``doc_id`` and ``toxic``; only rows for which ``learn_from`` holds are learnt from.  A text that
    shares no word with them, such as an empty or null one, is scored by how often examples are toxic.  When the labels
    do not hold both kinds, every score is the share of toxic labels (0 without labels).  Repeated rows are each scored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    labels = labels.select("doc_id", "toxic") if learn_from is None else labels.where(learn_from).select("doc_id", "toxic")
    model = fit(docs, labels, k=k)
    if model is None:
        rate = labels.where("toxic IN (0, 1)").agg(F.avg("toxic")).first()[0] or 0.0
        return docs.select("doc_id", F.lit(float(rate)).alias("score"), F.array().cast("array<long>").alias("examples"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    del model  # tasks read the broadcast
    give_back()
    return docs.mapInArrow(lean(_score(shared, k)), "doc_id long, score double, examples array<long>")


def drop_toxic(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, limit: float = 0.5, k: int = 20,
               text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, whose toxicity score is below ``limit``; no row is moved."""
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    model = fit(plain, (labels if learn_from is None else labels.where(learn_from)).select("doc_id", "toxic"), k=k)
    if model is None:
        return docs
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)
    del model  # tasks read the broadcast
    give_back()

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score_texts(batch.column(at), shared.value, k)[0]
            yield batch.filter(pa.array(scores < limit))

    return docs.mapInArrow(lean(clean), docs.schema)
