"""Deal documents into shards of nearly equal bytes by a histogram sort.

Every document has a key: 32 bits from its text, then 31 bits from its id.  Shards are ranges of keys, so equal texts
lie together and the order is otherwise random.  The cuts between shards are found by counting: each round sums the
exact bytes below evenly spaced candidate keys around every cut, all partitions at once, and narrows the range to the
gap that holds the cut's target, until the bytes below it are within tolerance.  Only then do documents move, once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.materialize import materialize
from strata.llm.columns import with_new

KEY_BITS = 63
ID_BITS = 31  # of them from the id; the rest are the same for equal texts
PROBE_BITS = 10  # 1,024 candidate keys per cut and round
CELL_ROWS = 10_000  # about how many documents of a shard are numbered in one group


def _key(text: Column, doc_id: Column) -> Column:
    high = F.shiftleft(F.xxhash64(text).bitwiseAND(F.lit(0xFFFFFFFF)), 31)
    return high.bitwiseOR(F.xxhash64(F.lit(7), doc_id).bitwiseAND(F.lit(0x7FFFFFFF)))


def find_cuts(keys: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Keys at which each shard but the first begins, for a table of ``key`` and ``size``.

    The bytes below each cut are within ``tolerance`` shards of the ideal, or as near as whole texts allow: only a text
    whose copies fill more than a shard is cut between them.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    targets = [total * i / shards for i in range(1, shards)]
    ranges = {i: (0, KEY_BITS, 0) for i in range(len(targets))}  # of each open cut: first key, bits inside, bytes below
    cuts = [0] * len(targets)
    while ranges:
        spans = sorted({(low, bits) for low, bits, _ in ranges.values()})
        bits = spans[0][1]  # the same for all
        step = max(ID_BITS if bits > ID_BITS else 0, bits - PROBE_BITS)
        span = F.coalesce(*[F.when(F.shiftright("key", bits) == low >> bits, F.lit(low)) for low, bits in spans])
        counted = keys.select(span.alias("low"), F.shiftright("key", step).alias("probe"), "size").where("low IS NOT NULL")
        counted = counted.groupBy("low", "probe").agg(F.sum("size").alias("size")).collect()  # 1,024 rows a cut at most
        gaps: dict[int, list] = {}
        for r in sorted(counted, key=lambda r: r.probe):
            gaps.setdefault(r.low, []).append((r.probe << step, r.size))
        for i, (low, _, below) in list(ranges.items()):
            del ranges[i]
            for start, size in gaps.get(low, []):
                if below + size >= targets[i]:
                    break
                below += size
            else:
                continue
            before, after = targets[i] - below, below + size - targets[i]
            cuts[i] = start if before <= after else start + (1 << step)
            if min(before, after) > tolerance * total / shards and (step > ID_BITS or step and size > total / shards):
                ranges[i] = (start, step, below)
    return cuts


def shard_documents(docs: DataFrame, shards: int = 16, tolerance: float = 0.02, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The documents with ``size`` (UTF-8 bytes of the text, plus one), ``shard`` and ``slot``.

    Shards hold nearly equal bytes.  Slots number a shard's documents from 0 without gaps.  A null text has no bytes.
    Equal texts share a shard unless they fill more than one.  Repeated rows each get a slot.
    Input columns named like the new ones are replaced.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1
    docs = docs.select(F.struct("*").alias("row"), _key(F.col(text_col), F.col(id_col)).alias("key"), size.alias("size"))
    keys = materialize(docs.select("key", "size"))
    cuts = find_cuts(keys, shards, tolerance)
    cells = keys.count() // (shards * CELL_ROWS) + 1
    shard = sum((F.when(F.col("key") >= c, 1).otherwise(0) for c in cuts), F.lit(0))
    cell = F.pmod(F.xxhash64("key"), F.lit(cells))
    counts = keys.groupBy(shard.alias("shard"), cell.alias("cell")).count()
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("key"))
    placed = docs.withColumns({"shard": shard, "cell": cell}).withColumn("place", place).join(counts, ["shard", "cell"])
    return with_new(placed, "row", size=F.col("size"), shard=F.col("shard"), slot=F.col("before") + F.col("place") - 1)
