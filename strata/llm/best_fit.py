"""Pack whole documents into as few fixed-length sequences as possible.

Only documents longer than a sequence are cut.  What is left is bin packing, done for blocks of some million tokens:
the largest pieces first, each into the fullest sequence that takes it, then a local search over the underfull
sequences.  It moves a piece, or exchanges one for one, two for one or one for two, whenever that raises the sum of
squared fills, so the fuller sequences fill up and the emptier ones run empty.

A block leaves at most one sequence less than half full.  The pieces of these meet again in a second round.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.packing import ENCODED_BYTES, encode, load_encoder
from strata.llm.text import pieces
from strata.session import run_dir

BLOCK_TOKENS = 1 << 22  # tokens packed together, 16 MB of ids
SECOND_ROUND = 1 << 62  # its sequences are numbered from here
SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


def best_fit(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Bins of pieces: the largest piece first, each into the fullest bin with room for it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(length + 1)]
    some = np.zeros(length + 1, bool)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        room = size + int(some[size:].argmax())
        if some[room]:
            b = by_room[room].pop()
            some[room] = bool(by_room[room])
        else:
            room, b = length, len(bins)
            bins.append([])
        bins[b].append(i)
        by_room[room - size].append(b)
        some[room - size] = True
    return bins


class LocalSearch:
    """Exchanges between underfull bins, each of which raises the sum of squared fills."""

    def __init__(self, bins: list[list[int]], sizes: np.ndarray, length: int):
        self.bins, self.sizes, self.length = bins, sizes.tolist(), length
        self.fill = [sum(self.sizes[i] for i in b) for b in bins]

    def run(self) -> list[list[int]]:
        """Improve until no exchange is left or no bin can be spared."""
        changed = True
        while changed:
            order = sorted((b for b, f in enumerate(self.fill) if 0 < f < self.length), key=lambda b: (self.fill[b], b))
            if len(order) <= ceil(sum(self.fill[b] for b in order) / self.length):
                break
            changed = self._pass(order)
        return [b for b in self.bins if b]

    def _pass(self, order: list[int]) -> bool:
        """Fill each bin, the fullest first, with pieces of the emptier ones."""
        self.givers: dict[int, set[tuple[int, int]]] = defaultdict(set)  # by size: (bin, piece)
        self.count = np.zeros(self.length + 1, np.int64)
        for b in order:
            for i in self.bins[b]:
                self._offer(b, i)
        changed = False
        while order:
            taker = order.pop()
            for i in self.bins[taker]:
                self._withdraw(taker, i)
            while self.fill[taker] < self.length and self._improve(taker):
                changed = True
        return changed

    def _offer(self, b: int, i: int) -> None:
        self.givers[self.sizes[i]].add((b, i))
        self.count[self.sizes[i]] += 1

    def _withdraw(self, b: int, i: int) -> None:
        self.givers[self.sizes[i]].remove((b, i))
        self.count[self.sizes[i]] -= 1

    def _improve(self, taker: int) -> bool:
        """Make the exchange that leaves the least room in the taker; False if none helps."""
        room = self.length - self.fill[taker]
        own = {self.sizes[i]: i for i in self.bins[taker]}  # one piece of each size
        largest = np.maximum.accumulate(np.where(self.count > 0, np.arange(self.length + 1), 0)).tolist()
        gained, size, out = max((largest[min(s + room, self.length)] - s, s, out) for s, out in [(0, ()), *((s, (i,)) for s, i in own.items())])
        if gained < room and self._fill_up(taker, room, own):
            return True
        return gained > 0 and self._exchange(taker, out, [self._any(size + gained)])

    def _any(self, size: int) -> tuple[int, int]:
        return next(iter(self.givers[size]))

    def _fill_up(self, taker: int, room: int, own: dict[int, int]) -> bool:
        """Leave no room at all, by two pieces for at most one, or by one for two."""
        there = self.count > 0
        for s, out in [(0, ()), *((s, (i,)) for s, i in own.items())]:
            low = np.arange(max(1, s + room - self.length), (s + room + 1) // 2)
            pairs = low[there[low] & there[s + room - low]]
            if len(pairs) and self._exchange(taker, out, [self._any(int(pairs[0])), self._any(s + room - int(pairs[0]))]):
                return True
        for (s, i), (t, j) in combinations(own.items(), 2):
            wanted = s + t + room
            if wanted <= self.length and there[wanted] and self._exchange(taker, (i, j), [self._any(wanted)]):
                return True
        return False

    def _exchange(self, taker: int, out: tuple[int, ...], into: list[tuple[int, int]]) -> bool:
        """Swap pieces if all fit and the sum of squared fills grows; what the taker gives goes to the emptiest giver."""
        fill = {b: self.fill[b] for b in (taker, *(b for b, _ in into))}
        for b, i in into:
            fill[b] -= self.sizes[i]
            fill[taker] += self.sizes[i]
        home = min((b for b, _ in into), key=lambda b: (fill[b], b))
        for i in out:
            fill[taker] -= self.sizes[i]
            fill[home] += self.sizes[i]
        if max(fill.values()) > self.length or sum(f * f - self.fill[b] ** 2 for b, f in fill.items()) <= 0:
            return False
        for b, i in into:
            self._withdraw(b, i)
            self.bins[b].remove(i)
            self.bins[taker].append(i)
        for i in out:
            self.bins[taker].remove(i)
            self.bins[home].append(i)
            self._offer(home, i)
        for b, f in fill.items():
            self.fill[b] = f
        return True


def _packed(rows: pa.Table, length: int, first: int) -> tuple[pa.RecordBatch, int]:
    """Place the pieces of a block in sequences numbered from ``first``; pieces of one at most half full are marked loose."""
    sizes = rows["length"].to_numpy()
    bins = LocalSearch(best_fit(sizes, length), sizes, length).run()
    order = np.concatenate([np.array(b, np.int64) for b in bins])
    counts = np.array([len(b) for b in bins])
    heads = np.cumsum(counts) - counts
    ends = np.cumsum(sizes[order])
    starts = ends - sizes[order]
    offset = starts - np.repeat(starts[heads], counts)
    loose = np.repeat(2 * np.add.reduceat(sizes[order], heads) <= length, counts)
    placed = rows.take(pa.array(order)).combine_chunks().to_batches()[0]
    return pa.RecordBatch.from_arrays(
        [*placed.columns, pa.array(np.repeat(first + np.arange(len(bins)), counts)), pa.array(offset), pa.array(loose)],
        names=[*placed.schema.names, "sequence_id", "offset", "loose"]), first + len(bins)


def _blocks(parts: Iterator[pa.RecordBatch], length: int, numbered_from: int) -> Iterator[pa.RecordBatch]:
    """Gather pieces up to ``BLOCK_TOKENS`` and pack each such block."""
    at, held, tokens = numbered_from + (TaskContext.get().partitionId() << 32), [], 0
    for part in parts:
        held.append(part)
        tokens += pc.sum(part["length"]).as_py() or 0
        if tokens >= BLOCK_TOKENS:
            packed, at = _packed(pa.Table.from_batches(held), length, at)
            yield packed
            held, tokens = [], 0
    if tokens:
        yield _packed(pa.Table.from_batches(held), length, at)[0]


def _cut(batches: Iterator[pa.RecordBatch], path: str, length: int, separator: int) -> Iterator[pa.RecordBatch]:
    """The pieces of each document: all have the full length but the first, which takes the rest."""
    encoder = load_encoder(path)
    for batch in batches:
        for first, texts in pieces(batch.column(1), ENCODED_BYTES):
            ids, starts = encode(texts, encoder)
            sizes = np.diff(starts) + 1
            n = -(-sizes // length)
            doc = np.repeat(np.arange(len(texts)), n)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
            stop = sizes[doc] - (n[doc] - 1 - piece) * length
            start = np.maximum(stop - length, 0)
            whole = [np.append(ids[a:b], np.uint32(separator)).astype("<u4").tobytes() for a, b in zip(starts[:-1], starts[1:])]
            cuts = [whole[d][4 * a : 4 * b] for d, a, b in zip(doc.tolist(), start.tolist(), stop.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(first + doc)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(stop - start),
                 pa.array(cuts, pa.binary())], names=["doc_id", "piece", "start", "length", "ids"])


def pack_whole_documents(docs: DataFrame, tokenizer: str, length: int = 2048, separator: int = 0, path: str | None = None,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of all documents in sequences of at most ``length`` tokens: mostly one piece each, since only longer ones are cut.

    A document's ids are those of the ``tokenizer`` file (without special tokens), then ``separator``; a null or empty
    text is the separator alone.  Each piece has its ``doc_id``, its number ``piece`` and its ``start`` in the document,
    its ``length`` and ``ids`` (little-endian 32-bit integers), and the ``sequence_id`` and ``offset`` where it lies.
    Sequence ids are unique but have gaps.  Repeated rows are packed again; null ids are kept.

    The pieces are written to ``path``, from which the result reads: by default a new folder under
    ``spark.checkpoint.dir``, to be removed with it.  The tokenizer file must be on every executor.
    """
    spark = docs.sparkSession
    path = path or run_dir(spark, "sequences")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    docs.mapInArrow(lambda batches: _blocks(_cut(batches, tokenizer, length, separator), length, 0),
                    f"{SCHEMA}, loose boolean").write.parquet(path)
    placed = spark.read.schema(f"{SCHEMA}, loose boolean").parquet(path)
    loose = placed.where("loose").drop("sequence_id", "offset", "loose")
    blocks = (placed.where("loose").agg(F.sum("length")).first()[0] or 0) // BLOCK_TOKENS + 1
    again = loose.repartition(blocks).mapInArrow(lambda batches: _blocks(batches, length, SECOND_ROUND), f"{SCHEMA}, loose boolean")
    return placed.where("NOT loose").unionByName(again).drop("loose")
