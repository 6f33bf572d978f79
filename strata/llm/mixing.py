"""Mix sources to target weights: how many words of each source, and which documents, go into a training mix.

Targets come from weights, and no source gives more than ``max_repeats`` times its words.  Words are then dealt in
blocks of equal length by Sainte-Laguë: the next block goes to the source with the highest quotient of its target and
the odd numbers 1, 3, 5 and so on.  A source holds every block whose quotient reaches two blocks of words, which comes
to rounding its target to whole blocks, so the quotas of any number of shards follow without dealing block by block.
Blocks get shorter when the smallest source's target is below eight of them, so that no source goes without its share.
Each source's documents lie in a seeded random order, and its blocks are taken from there, from the front again when
all have been used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.columns import n_words, with_new, word_range

CELLS = 1024  # groups of a source's documents whose words are summed on their own
_KEY = ["source", "nameless"]


def cyclic_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Give the sources, in code point order with null last, the ``weights`` in turn."""
    place = F.row_number().over(Window.orderBy("nameless", "source")) - 1
    return sources.withColumn("weight", F.element_at(F.lit([float(w) for w in weights]), (place % len(weights) + 1).cast("int")))


def source_targets(sources: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """Add each source's ``target``: ``share`` times all words, split by weight, at most ``max_repeats`` times its size.

    What a source cannot give goes to the others by weight.  Sources are capped in the order of size to weight: one is
    capped when the level that remains after those before it would lift it above its limit.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), *_KEY)
    before, everyone = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = share * F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    sources = sources.withColumn("limit", max_repeats * F.col("source_size")).withColumn("level", left / weight)
    sources = sources.withColumn("capped", F.col("limit") <= F.col("level") * F.col("weight"))
    level = F.max(F.when(~F.col("capped"), F.col("level"))).over(everyone)
    return sources.withColumn("target", F.when(F.col("capped"), F.col("limit")).otherwise(level * F.col("weight")))


def block_length(target: Column, most: int) -> Column:
    """Words in a block: ``most``, or an eighth of the smallest source's target, but at least 1."""
    least = F.min(F.when(target > 0, target)).over(Window.partitionBy())
    return F.greatest(F.lit(1), F.least(F.lit(most), F.floor(least / 8))).cast("int")


def shard_quotas(target: Column, block_words: Column, shards: int) -> Column:
    """Blocks dealt to a source by the end of each shard, from 0 to all: one more entry than shards."""
    return F.transform(F.sequence(F.lit(0), F.lit(shards)),
                       lambda j: F.floor(target * j / (shards * block_words) + 0.5))


def mix_documents(docs: DataFrame, weights: list[float] = (3, 1, 2), share: float = 1.5, max_repeats: int = 2,
                  block_words: int = 64, shards: int = 8, seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source", size: Column | None = None) -> DataFrame:
    """Every document with its ``size`` in words, its source's ``source_size`` and ``target``, and what the mix takes.

    ``pieces`` lists what the mix takes of the document: shard, first word (from 0) and number of words, in order; it
    is empty for documents not taken.  A document is cut only where a source's quota ends.  ``taken`` adds the pieces
    up; it is at most ``max_repeats`` times the size.  Equal seeds give equal mixes.  A null text has no words; a null
    source is a source of its own.  Input columns named like the new ones are replaced.  ``size`` gives the number of
    words where it is known, so that the texts need not be there.
    """
    docs = docs.select(
        F.struct("*").alias("row"), F.coalesce(F.col(source_col), F.lit("")).alias("source"),
        F.col(source_col).isNull().alias("nameless"), (n_words(F.col(text_col)) if size is None else size).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("draw"))
    docs = docs.withColumn("cell", F.pmod("draw", F.lit(CELLS)))
    cells = docs.groupBy(*_KEY, "cell").agg(F.sum("size").alias("words"))
    sources = cells.groupBy(*_KEY).agg(F.sum("words").alias("source_size"))
    sources = source_targets(cyclic_weights(sources, list(weights)), share, max_repeats)
    sources = sources.withColumn("block", block_length(F.col("target"), block_words))
    sources = sources.select(*_KEY, "source_size", "target", "block", shard_quotas(F.col("target"), F.col("block"), shards).alias("quotas"))
    ahead = Window.partitionBy(*_KEY).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("before", F.coalesce(F.sum("words").over(ahead), F.lit(0))).join(sources, _KEY).drop("words")
    within = Window.partitionBy(*_KEY, "cell").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, -1)
    laid = docs.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0))).join(cells, [*_KEY, "cell"])
    laid = laid.withColumn("at", F.col("before") + F.col("within"))

    def piece(round_: Column, shard: Column) -> Column:
        """What the blocks of one shard take of the document as the source's words are gone through once more."""
        start = F.col("at") + round_ * F.col("source_size")
        first = F.greatest(start, F.element_at("quotas", (shard + 1).cast("int")) * F.col("block"))
        last = F.least(start + F.col("size"), F.element_at("quotas", (shard + 2).cast("int")) * F.col("block"))
        return F.struct(shard.cast("int").alias("shard"), (first - start).alias("start"), (last - first).alias("words"))

    every = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda r: F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: piece(r, s))))
    laid = laid.withColumn("pieces", F.filter(every, lambda p: p["words"] > 0))
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda total, p: total + p["words"])
    return with_new(laid, "row", size=F.col("size"), source_size=F.col("source_size"), target=F.col("target"),
                    taken=taken, pieces=F.col("pieces"))


def mixed_texts(mixed: DataFrame, text_col: str = "text") -> DataFrame:
    """The mix itself: one row for each piece, its text cut to the piece, with its ``shard``."""
    taken = mixed.withColumn("piece", F.explode("pieces"))
    whole = F.col("piece.words") == F.col("size")
    cut = word_range(F.col(text_col), F.col("piece.start"), F.col("piece.words"))
    return taken.withColumns({text_col: F.when(whole, F.col(text_col)).otherwise(cut), "shard": F.col("piece.shard")}).drop(
        "piece", "pieces")
