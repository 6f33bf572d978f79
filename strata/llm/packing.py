"""Pack tokenised documents into fixed-length training sequences: concatenate and cut.

All documents form one stream of token ids, cut every ``length`` ids.  Two passes place each document without moving
any: the first tokenises, writes the ids and numbers them within its partition; sums over the partitions' totals then
give every partition its place in the stream, and the second pass cuts each document at the sequence boundaries.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.memory import lean
from strata.llm.text import SPACES, pieces, utf8
from strata.session import run_dir


ENCODED_BYTES = 1 << 22  # texts in which equal words are encoded once
LONG_SPACE = 100_000  # characters of white space in a row; the fast encoder fails somewhere above 400,000

# How byte-level BPE of the GPT-2 family splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in such a vocabulary: itself if printable, else the next from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Encoder(NamedTuple):
    """A byte-level BPE, how many bytes each id stands for, the file it was read from, and a pattern of its added tokens."""

    bpe: tiktoken.Encoding
    sizes: np.ndarray
    path: str
    added: str


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Encoder:
    """The byte-level BPE of a ``tokenizers`` file, for an encoder that is several times as fast.

    Added tokens that depend on the text around them, or hold white space, could reach across the places where texts
    are cut, so files with such tokens are refused.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    if spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"].get("add_prefix_space") or spec["normalizer"]:
        raise ValueError(f"{path} is not a byte-level BPE without normalisation")
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"]) for t in spec["added_tokens"]):
        raise ValueError(f"{path} has added tokens that can reach across words")
    letters, special = _byte_letters(), {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(token) for token in ranks]
    return Encoder(tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), sizes, path,
                   "|".join(map(re.escape, sorted(special))))


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer itself, for the few chunks that the fast encoder cannot encode."""
    return Tokenizer.from_file(path)


def _has_long_space(chunk: str) -> bool:
    return any(m.end() - m.start() > LONG_SPACE for m in re.finditer(r"\s+", chunk))


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts may be cut so that a byte-level tokenizer gives the same ids for the parts: before single words.

    Such a tokenizer joins a space to the word after it, and only white space to white space.  So a cut is safe before
    a space that follows a character that surely is none: ASCII, or a letter of the Latin-1 block.
    """
    cuts = np.zeros(len(data), bool)
    cuts[1:] = (data[1:] == 0x20) & _solid_ends(data)[:-1]
    cuts[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cuts)


def _solid_ends(data: np.ndarray) -> np.ndarray:
    """Marks bytes that surely end a character other than white space."""
    solid = ~SPACES[data] & (data < 0x80) & (data > 0x1F)
    solid[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80)
    return solid


def encode_chunks(chunks: pa.Array, encoder: Encoder) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of different chunks in one array, and where each chunk's ids start and how many they are.

    Chunks that can follow each other in a text are encoded as one, and parted by the bytes of each id.  Those that
    the fast encoder cannot encode, and those with added tokens such as <|endoftext|>, go to the tokenizer itself.
    """
    data, offsets = utf8(chunks)
    slow = np.zeros(len(chunks), bool)
    if encoder.added:
        slow |= pc.match_substring_regex(chunks, encoder.added).to_numpy(zero_copy_only=False)
    for i in np.flatnonzero(np.diff(offsets) > LONG_SPACE).tolist():
        slow[i] |= _has_long_space(chunks[i].as_py())
    joins = (data[offsets[:-1]] == 0x20) & _solid_ends(data)[offsets[1:] - 1] & ~slow
    joined, ends = utf8(chunks.filter(pa.array(joins)))
    together = np.array(encoder.bpe.encode_ordinary(joined.tobytes().decode()), np.uint32)
    apart = [load_tokenizer(encoder.path).encode(c, add_special_tokens=False).ids if s else encoder.bpe.encode_ordinary(c)
             for c, s in zip(chunks.filter(pa.array(~joins)).to_pylist(), slow[~joins].tolist())]
    edges = np.searchsorted(np.cumsum(encoder.sizes[together]), ends, "right")
    sizes = np.empty(len(chunks), np.int64)
    sizes[joins], sizes[~joins] = np.diff(edges), [len(ids) for ids in apart]
    starts = np.empty(len(chunks), np.int64)
    starts[joins], starts[~joins] = edges[:-1], len(together) + np.cumsum(sizes[~joins]) - sizes[~joins]
    return np.concatenate([together, np.fromiter(chain.from_iterable(apart), np.uint32)]), starts, sizes


def encode(texts: pa.Array, encoder: Encoder) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all texts in one array, and where each text's ids start; equal words are encoded once."""
    data, offsets = utf8(texts)
    if not len(data):
        return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
    starts = chunk_starts(data, offsets)
    ends = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
    chunks = pa.StringArray.from_buffers(len(starts), ends, pa.py_buffer(data)).dictionary_encode()
    flat, at, sizes = encode_chunks(chunks.dictionary, encoder)
    which = chunks.indices.to_numpy()
    lengths = sizes[which]
    stops = np.cumsum(lengths)
    shift = np.repeat(at[which] - (stops - lengths), lengths)
    before = np.concatenate([[0], stops])
    return flat[np.arange(len(shift)) + shift], before[np.searchsorted(starts, offsets)]


def _tokenise(path: str, separator: int):
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, at = load_encoder(path), TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, texts in pieces(batch.column(1), ENCODED_BYTES):
                ids, starts = encode(texts, encoder)
                rows = [np.append(ids[a:b], np.uint32(separator)).astype("<u4") for a, b in zip(starts[:-1], starts[1:])]
                sizes = np.fromiter(map(len, rows), np.int64, len(rows))
                begin = at + np.cumsum(sizes) - sizes
                at += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), part, np.int32)), pa.array(begin), batch.column(0).slice(first, len(rows)),
                     pa.array(sizes), pa.array([r.tobytes() for r in rows], pa.binary())],
                    names=["part", "at", "doc_id", "doc_tokens", "ids"])

    return tokenise


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, sizes = batch["at"].to_numpy(), batch["doc_tokens"].to_numpy()
            parts = (at + sizes - 1) // length - at // length + 1
            row = np.repeat(np.arange(len(at)), parts)
            sequence = at[row] // length + np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
            start = np.maximum(at[row], sequence * length)
            stop = np.minimum((at + sizes)[row], (sequence + 1) * length)
            ids = batch["ids"]
            views = [memoryview(b.as_buffer()) for b in ids]
            cuts = [views[r][4 * a : 4 * b] for r, a, b in zip(row.tolist(), (start - at[row]).tolist(), (stop - at[row]).tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), pa.array(start - at[row]), pa.array(stop - start), pa.array(sizes[row]),
                 pa.array(sequence), pa.array(start - sequence * length), pa.array([bytes(c) for c in cuts], pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return cut


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1024, separator: int = 0, tokens_path: str | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of all documents in sequences of ``length`` tokens; only the last sequence can be shorter.

    A document's ids are those of the ``tokenizer`` file (without special tokens), then ``separator``; a null or empty
    text is the separator alone.  Each piece has its ``doc_id``, its ``start`` in the document and ``length``, the
    ``doc_tokens`` of the whole document, the ``sequence_id`` and ``offset`` where it lies, and its ``ids`` as
    little-endian 32-bit integers.  Repeated rows are packed again; null ids are kept.

    The token ids of all documents are written to ``tokens_path``, from which the result reads: by default a new folder
    under ``spark.checkpoint.dir``, to be removed with it.  The file must be on every executor.
    """
    spark = docs.sparkSession
    path = tokens_path or run_dir(spark, "tokens")
    schema = "part int, at long, doc_id long, doc_tokens long, ids binary"
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    docs.mapInArrow(lean(_tokenise(tokenizer, separator)), schema).write.parquet(path)
    tokens = spark.read.schema(schema).parquet(path)
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    places = totals.select("part", F.coalesce(F.sum("tokens").over(ahead), F.lit(0)).alias("before"))
    placed = tokens.join(F.broadcast(places), "part")  # one row of 12 bytes for each task of the first pass
    return placed.select("doc_id", "doc_tokens", (F.col("at") + F.col("before")).alias("at"), "ids").mapInArrow(
        lean(_cut(length)), "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def sequences(packed: DataFrame, length: int = 1024, padding: int = 0) -> DataFrame:
    """Whole sequences for training: ``sequence_id``, its ``ids`` padded to ``length``, and the ``doc_ids`` of its pieces."""
    parts = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids", "doc_id"))).alias("parts"))
    ids = F.aggregate("parts", F.lit(b""), lambda all_, p: F.concat(all_, p["ids"]))
    filler = F.lit(padding.to_bytes(4, "little"))
    return parts.select("sequence_id", F.rpad(ids, F.lit(4 * length), filler).alias("ids"), F.col("parts.doc_id").alias("doc_ids"))
