"""Find passwords, keys and tokens in documents by regular expressions, with a trigram index to skip most texts.

Each rule's expression is turned into a Boolean query over trigrams that every match must contain.  Texts are indexed
block by block: posting lists say which texts hold each wanted trigram.  Intersecting and uniting the lists gives the
candidates, and only these are searched with the expression.  A rule without mandatory trigrams searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from re import _parser as parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text import _LOWER, pieces, utf8


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
)

MOST_STRINGS = 64  # alternatives of one part of an expression that are written out


def _strings(items) -> tuple[set[str] | None, list[set[str]]]:
    """All strings that a parsed expression can match, if few, and else sets of which every match contains a member."""
    exact: set[str] | None = {""}
    needed: list[set[str]] = []
    run = {""}

    def close() -> None:
        nonlocal run, exact
        needed.append(run)
        run, exact = {""}, None

    for kind, value in items:
        few: set[str] | None = None
        inner: list[set[str]] = []
        if kind is parser.LITERAL:
            few = {chr(value)}
        elif kind is parser.IN and all(k in (parser.LITERAL, parser.RANGE) for k, _ in value):
            codes = [c for k, v in value for c in (range(v[0], v[1] + 1) if k is parser.RANGE else [v])]
            few = set(map(chr, codes)) if len(codes) <= 8 else None
        elif kind is parser.SUBPATTERN:
            few, inner = _strings(value[3])
        elif kind is parser.BRANCH:
            parts = [_strings(v)[0] for v in value[1]]
            few = set().union(*parts) if None not in parts else None
        elif kind is parser.MAX_REPEAT:
            found, inner = _strings(value[2])
            few = {""} | found if value[:2] == (0, 1) and found else None
            few = {x * value[0] for x in found} if value[0] == value[1] and found and len(found) == 1 else few
            inner = (inner or [found or {""}]) if value[0] else []
        if few is not None and len(run) * len(few) <= MOST_STRINGS:
            run = {a + b for a in run for b in few}
        else:
            close()
            needed.extend(inner)
            run = few or {""}
    if exact is not None:
        return run, []
    return None, [*needed, run]


def trigram_query(pattern: str) -> list[list[frozenset[int]]]:
    """Trigrams that every match contains: for each entry, all trigrams of at least one of its alternatives.

    Trigrams are of lower-cased UTF-8 bytes, so that one index serves expressions of either kind.
    """
    few, needed = _strings(parser.parse(pattern))
    query = []
    for strings in [few] if few is not None else needed:
        folded = [_LOWER[np.frombuffer(s.encode(), np.uint8)].astype(int).tolist() for s in strings]
        if all(len(s) >= 3 for s in folded):
            query.append([frozenset(a << 16 | b << 8 | c for a, b, c in zip(s, s[1:], s[2:])) for s in folded])
    return query


class TrigramIndex:
    """For the ``wanted`` trigrams, the texts of a block that contain each."""

    def __init__(self, texts: pa.Array, wanted: np.ndarray):
        data, offsets = utf8(texts)
        data = _LOWER[data].astype(np.int32)
        codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        at = np.flatnonzero(wanted[codes])
        text = np.searchsorted(offsets, at, "right") - 1
        inside = at + 2 < offsets[text + 1]
        found = np.unique(codes[at[inside]].astype(np.int64) << 32 | text[inside])
        codes, starts = np.unique(found >> 32, return_index=True)
        self.postings = dict(zip(codes.tolist(), np.split(found & 0xFFFFFFFF, starts[1:])))
        self.everything = np.arange(len(texts))

    def search(self, query: list[list[frozenset[int]]]) -> np.ndarray:
        """The texts that fulfil a query; all of them for an empty one."""
        none = self.everything[:0]

        def holding(trigrams: frozenset[int]) -> np.ndarray:
            lists = sorted((self.postings.get(t, none) for t in trigrams), key=len)
            return reduce(np.intersect1d, lists)

        return reduce(np.intersect1d, [reduce(np.union1d, map(holding, any_of)) for any_of in query], self.everything)


def _scan(rules: tuple[Rule, ...]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [(i, r, re.compile(r.pattern), trigram_query(r.pattern)) for i, r in enumerate(rules)]
        wanted = np.zeros(1 << 24, bool)
        wanted[[t for *_, query in compiled for any_of in query for trigrams in any_of for t in trigrams]] = True
        for batch in batches:
            for first, texts in pieces(batch.column(1)):
                index, strings = TrigramIndex(texts, wanted), texts.to_pylist()
                found: list[list] = [[] for _ in strings]
                for order, rule, expression, query in compiled:
                    for i in index.search(query).tolist():
                        for m in expression.finditer(strings[i] or ""):
                            if m.end(rule.group) - m.start(rule.group) >= rule.least:
                                found[i].append((m.start(), order, m.end()))
                secrets = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(f)] for f in found]
                kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(strings)), pa.array(secrets, kind)],
                                                 names=["doc_id", "secrets"])

    return scan


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's ``doc_id`` and ``secrets``: kind, start and end (exclusive) in characters, by start, then rule.

    Matches of one rule do not overlap and are found from left to right; those shorter than the rule allows are dropped
    afterwards.  A null text has no secrets.  Each row gives one row, with repeated and null ids as they are.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(_scan(tuple(rules)), "doc_id long, secrets array<struct<kind:string,start:long,end:long>>")
