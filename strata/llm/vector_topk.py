"""Exact top-k by inner product over quantised vectors, with an impact-ordered index read score at a time.

Vectors and queries are dealt into blocks, and every block of queries meets every block of vectors once.  A block's
index lists, for each quantised impact (size of a component) from the highest down, which vectors have it in which
dimension.  Reading a list adds its impact to the scores of all queries at once.  What is still unread of a vector has
a known length, so each score has a proven margin; reading stops when few vectors can still be among a query's best,
and those are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.materialize import materialize

LEVELS = 12  # quantised impacts
FEW = 0.02  # stop reading when at most this share of all scores in a block is still open


def quantised(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component; null for a null vector or one with a null or non-finite component."""
    sound = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """(query row, vector row, score) of each query's ``k`` best vectors in a block, itself left out."""
    asked = queries.T.astype(float)
    length = np.sqrt((asked**2).sum(axis=0))
    step = max(1, -(-int(np.abs(vectors).max(initial=0) + 1) // LEVELS))
    impact = np.abs(vectors) // step
    unread = vectors.astype(float)
    scores = np.zeros((len(vectors), len(queries)))
    own = ids[:, None] == query_ids[None, :]
    k = min(k, len(vectors))
    for level in range(int(impact.max(initial=0)), -1, -1):
        for d in range(vectors.shape[1]) if level else ():
            for sign in (1, -1):
                rows = np.flatnonzero((impact[:, d] == level) & (vectors[:, d] * sign > 0))
                scores[rows] += sign * level * step * asked[d]
                unread[rows, d] -= sign * level * step
        margin = np.sqrt((unread**2).sum(axis=1))[:, None] * length * (1 + 1e-9) + 1e-6
        least = np.where(own, -np.inf, scores - margin)
        bar = np.partition(least, len(vectors) - k, axis=0)[len(vectors) - k]
        possible = (scores + margin >= bar) & ~own
        if possible.mean() <= FEW:
            break
    for q in range(len(queries)):
        rows = np.flatnonzero(possible[:, q])
        exact = vectors[rows] @ queries[q]
        best = np.lexsort((ids[rows], -exact))[:k]
        yield from ((q, rows[i], exact[i]) for i in best)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of vectors, with zeros for components that a shorter vector lacks."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _search(k: int):
    def search(block: pa.Table) -> pa.Table:
        asks = block["asks"].to_numpy()
        width = int(pa.compute.max(pa.compute.list_value_length(block["vector"])).as_py() or 0)
        vectors, ids = _matrix(block["vector"], width), block["vec_id"].to_numpy()
        asking, held = np.flatnonzero(asks), np.flatnonzero(~asks)
        found = list(best_of_block(vectors[asking], ids[asking], vectors[held], ids[held], k)) if len(held) and len(asking) else []
        q, v, s = (np.array(x, np.int64) for x in (zip(*found) if found else ([], [], [])))
        return pa.table({"query_id": ids[asking][q], "vec_id": ids[held][v], "score": s})

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, block_rows: int = 4096, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` highest inner products with all other vectors: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries are the rows for which ``is_query`` holds.  Components count as floor(256 * x); ties go to the smaller id.
    Vectors that are null or hold a null or non-finite component take no part, nor do rows without an id; a shorter
    vector has zeros at its end.  Repeated ids count once, with their largest vector.  Scores must fit 64 bits.
    """
    sound = vectors.select(F.col(id_col).cast("long").alias("vec_id"), quantised(F.col(vector_col)).alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("asks")).where("vec_id IS NOT NULL AND vector IS NOT NULL")
    sound = materialize(sound.groupBy("vec_id").agg(F.max("vector").alias("vector"), F.max("asks").alias("asks")))
    n, asked = sound.agg(F.count("*"), F.count_if("asks")).first()
    columns, rows = n // block_rows + 1, asked // block_rows + 1
    block = F.xxhash64("vec_id")

    def dealt(df: DataFrame, asks: bool, own: int, others: int, own_name: str, other_name: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return df.select("vec_id", "vector", F.lit(asks).alias("asks"), F.pmod(block, F.lit(own)).cast("int").alias(own_name),
                         every.alias(other_name))

    met = dealt(sound, False, columns, rows, "held_in", "asked_in").unionByName(
        dealt(sound.where("asks"), True, rows, columns, "asked_in", "held_in"))
    found = met.groupBy("held_in", "asked_in").applyInArrow(_search(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
