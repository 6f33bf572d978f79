"""Exact Jaccard join of documents over word shingles, by T-occurrence search on inverted lists.

Two sets of sizes m and n have a Jaccard similarity of at least s when they share at least s / (1 + s) * (m + n)
members.  The join finds every such pair's link without forming the pairs of a group:

1. Documents with equal sets are one node, so thousands of copies cost one row.
2. Each node's shingles are put in one global order, rare ones first.  Two linked sets then share a shingle among the
   first (1 - s) * n + 1 of each, and their sizes lie in the same or the next of some bands.  Nodes that have both in
   common meet in a cell, named by the smallest of them.
   The order comes from a fixed number of counters over all documents; any order gives the same links, and a good
   one keeps common passages from bringing unlike documents together.
3. Cells are dealt to buckets, and a bucket builds inverted lists of its sets.  A search counts occurrences over a
   set's shorter lists and looks for the survivors in the longer ones by binary search (the DivideSkip rule says how
   many lists are long).  A cell of more than ``bucket_docs`` nodes is cut into blocks that meet pair by pair.
4. Buckets report links between groups, not pairs, and the links are joined into components.

Rows without a document id take no part.  Repeated rows of a document count once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.materialize import materialize
from strata.llm.components import components
from strata.llm.memory import give_back, lean
from strata.llm.scratch import written
from strata.llm.text import mix, shingle_sets

COUNTERS = 1 << 22  # counters behind the order of shingles; 16 MB, whatever the input
_PARTS = 64


def needed_overlap(m, n, percent: int):
    """The least number of common members for which 100 * |both| >= percent * |either|."""
    return -(-percent * (m + n) // (100 + percent))


def _counts(width: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int32)
        for batch in batches:
            for s in shingle_sets(batch.column(0), width):
                np.add.at(total, s & np.uint64(COUNTERS - 1), 1)
        for i, part in enumerate(total.reshape(_PARTS, -1)):  # one at a time: all of them are 16 MB
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([part.astype("<i4").tobytes()])],
                                             names=["part", "counts"])

    return count


def _add_counts(part: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(c.as_py(), "<i4").astype(np.int64) for c in part["counts"])
    total = np.minimum(total, 2**31 - 1).astype("<i4")
    return pa.table({"part": part["part"][:1], "counts": pa.array([total.tobytes()])})


def shingle_order(docs: DataFrame, text_col: str, width: int) -> np.ndarray:
    """How many documents have a shingle of each of ``COUNTERS`` hash classes, over all documents."""
    schema = "part int, counts binary"
    parts = docs.select(text_col).mapInArrow(lean(_counts(width)), schema).groupBy("part").applyInArrow(_add_counts, schema)
    found = {r.part: np.frombuffer(r.counts, "<i4") for r in parts.collect()}
    return np.concatenate([found.get(i, np.zeros(COUNTERS // _PARTS, np.int32)) for i in range(_PARTS)])


def _identify(width: int):
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys = [], []
            for s in shingle_sets(batch.column(1), width):
                sizes.append(len(s))
                keys.append(xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None)
            nodes = [None if k is None else _node(k) for k in keys]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(nodes, pa.int64())],
                names=["doc_id", "n_shingles", "set_key", "node"])

    return identify


def _node(digest: bytes) -> int:
    return int.from_bytes(digest[:8], "little", signed=True)


def _prefixes(width: int, percent: int, order):
    step = math.log(100 / percent) * 1.0001  # linked sizes are at most one band apart

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = order.value
        for batch in batches:
            tokens, nodes, bands = [], [], []
            for s in shingle_sets(batch.column(0), width):
                if not len(s):
                    continue
                length = len(s) - -(-percent * len(s) // 100) + 1
                rank = (counts[s & np.uint64(COUNTERS - 1)].astype(np.uint64) << np.uint64(32)) | (mix(s) >> np.uint64(32))
                first = s[np.argsort(rank, kind="stable")[:length]] if length < len(s) else s
                tokens.append(first)
                nodes.append(np.full(len(first), _node(xxhash.xxh3_128_digest(s.tobytes())), np.int64))
                bands.append(np.full(len(first), int(math.log(len(s)) / step), np.int32))
            if tokens:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(tokens).view(np.int64)),
                                                  pa.array(np.concatenate(nodes)), pa.array(np.concatenate(bands))],
                                                 names=["token", "node", "band"])

    return prefixes


def long_lists(lengths: np.ndarray, needed: int) -> int:
    """How many of a query's inverted lists to leave for binary search: T / (mu * log2(M) + 1), by the DivideSkip rule."""
    longest = int(lengths.max(initial=1))
    return min(needed - 1, int(needed / (0.0085 * math.log2(max(longest, 2)) + 1)))


class _Groups:
    """Sets of linked members, each named by its smallest one."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def find(self, i: int) -> int:
        up = self.up
        while up[i] != i:
            up[i] = up[up[i]]
            i = up[i]
        return i

    def join(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        self.up[max(a, b)] = min(a, b)


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, one member of its group (the same for all of them); links lead from any member to any other.

    Each set in turn, by size, is a query against the inverted lists of those before it.  Sets that are already in the
    query's group are not looked at again.
    """
    by_size = np.argsort(np.fromiter(map(len, sets), np.int64, len(sets)), kind="stable")
    sets = [sets[i] for i in by_size]
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    flat = np.concatenate([*sets, np.zeros(0, np.uint64)])
    at = np.argsort(flat, kind="stable")
    owner, flat = np.repeat(np.arange(len(sets)), sizes)[at], flat[at]
    starts = np.flatnonzero(np.concatenate([[True], flat[1:] != flat[:-1]])[: len(flat)])
    stops = np.append(starts[1:], len(flat))
    shared = stops - starts > 1
    starts, stops = starts[shared], stops[shared]
    values = flat[starts]
    groups = _Groups(len(sets))
    for q, query in enumerate(sets if len(values) else []):
        lowest = int(np.searchsorted(sizes, -(-percent * len(query) // 100)))  # smaller sets cannot reach the overlap
        if lowest >= q or not len(query):
            continue
        lists = np.minimum(np.searchsorted(values, query), len(values) - 1)
        lists = lists[values[lists] == query]
        needed = needed_overlap(len(query), int(sizes[lowest]), percent)
        if len(lists) < needed:
            continue
        lengths = stops[lists] - starts[lists]
        lists = lists[np.argsort(lengths, kind="stable")]
        n_long = long_lists(lengths, needed)
        short, long = lists[: len(lists) - n_long], values[lists[len(lists) - n_long :]]
        merged = np.concatenate([owner[starts[x] : stops[x]] for x in short])
        merged = np.sort(merged[(merged >= lowest) & (merged < q)], kind="stable")  # sorted runs, so this merges them
        heads = np.flatnonzero(np.concatenate([[True], merged[1:] != merged[:-1]])[: len(merged)])
        seen = np.diff(np.append(heads, len(merged)))
        likely = seen >= needed - n_long
        for c, count in zip(merged[heads][likely].tolist(), seen[likely].tolist()):
            if groups.find(c) == groups.find(q):
                continue
            other = sets[c]
            probes = np.minimum(np.searchsorted(other, long), len(other) - 1)
            if count + np.count_nonzero(other[probes] == long) >= needed_overlap(len(query), len(other), percent):
                groups.join(c, q)
    found = np.empty(len(sets), np.int64)
    found[by_size] = by_size[[groups.find(i) for i in range(len(sets))]] if len(sets) else 0
    return found


def _search(width: int, percent: int):
    def search(bucket: pa.Table) -> pa.Table:
        ids = bucket["doc_id"].to_numpy()
        sets = [s for chunk in bucket["text"].chunks for s in shingle_sets(chunk, width)]
        other = ids[linked_groups(sets, percent)]
        del sets
        give_back()  # Spark keeps the worker, and what it holds, for later tasks
        linked = other != ids
        return pa.table({"a": pa.array(ids[linked]), "b": pa.array(other[linked])})

    return search


def _meetings(tokens: DataFrame, bucket_docs: int) -> DataFrame:
    """(bucket, node): where each node that shares a leading shingle with another one is searched."""
    shared = tokens.groupBy("token").agg(F.min("node").alias("first"), F.max("node").alias("last"))
    shared = tokens.join(shared.where("first < last").select("token"), "token")
    shared = materialize(shared.select("token", "node", F.explode(F.array("band", F.col("band") + 1)).alias("band")))
    cells = shared.groupBy("token", "band").agg(F.min("node").alias("cell"), F.max("node").alias("last"))
    members = shared.join(cells.where("cell < last"), ["token", "band"]).select("cell", "node").distinct()
    members = materialize(members)
    blocks = F.ceil(F.col("count") / bucket_docs).cast("int").alias("blocks")
    members = members.join(members.groupBy("cell").count().select("cell", blocks), "cell")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = materialize(
        members.select("cell", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("met"))
        .select("node", F.xxhash64("cell", F.least("own", "met"), F.greatest("own", "met")).alias("place")))
    buckets = pairs.count() // bucket_docs + 1
    return pairs.select("node", F.pmod("place", F.lit(buckets)).alias("bucket")).distinct()


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80,
                   bucket_docs: int = 2000) -> DataFrame:
    """Each document with its shingle count and its component: ``doc_id``, ``n_shingles``, ``component_id``.

    Documents link when 100 * |common shingles| >= ``percent`` * |all shingles of both|; a component's id is its
    smallest document id.  Words are split at ASCII white space and A-Z is lower-cased.  A text with fewer than
    ``width`` words is one shingle; a null or blank text has none, links with nothing and is its own component.
    ``bucket_docs`` is about how many documents one task searches at a time.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    spark = docs.sparkSession
    sets = docs.mapInArrow(lean(_identify(width)), "doc_id long, n_shingles long, set_key binary, node long")
    sets = materialize(sets.groupBy("doc_id").agg(F.max(F.struct("n_shingles", "set_key", "node")).alias("s")).select("doc_id", "s.*"))
    nodes = sets.where("set_key IS NOT NULL").groupBy("set_key", "node").agg(F.min("doc_id").alias("first"))
    order = spark.sparkContext.broadcast(shingle_order(docs, "text", width))
    with written(docs.select("text").mapInArrow(lean(_prefixes(width, percent, order)), "token long, node long, band int"),
                 "jaccard-prefixes") as tokens:
        meetings = materialize(_meetings(tokens, bucket_docs))
    placed = nodes.join(meetings, "node").select("bucket", F.col("first").alias("doc_id"))
    links = docs.join(placed, "doc_id").groupBy("bucket").applyInArrow(_search(width, percent), "a long, b long")
    groups = components(links)
    return (
        sets.drop("node").join(nodes.drop("node"), "set_key", "left").join(groups, F.col("first") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
    )
