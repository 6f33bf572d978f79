"""Remove boilerplate: lines that many different sites carry.

How far a line has spread is the number of distinct sites among the documents that hold it, or of distinct texts if
these are fewer: the lines of one article that many sites copy are no boilerplate.  Each line hash gets HyperLogLog
sketches of its sites and texts, and sketches merge by aggregation, so a line found in a third of all documents costs
one small row per task.  Only lines whose estimate lies near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import SPACES, with_new

SKETCH_BITS = 10  # 1,024 registers: a standard error of 1.04 / sqrt(1024), or 3.3 %
SALTS = 32  # the documents that hold one line are dealt to this many tasks
NEAR = 0.2  # estimates within 20 % of the threshold, six standard errors, are counted exactly


def _key(value: Column) -> Column:
    return F.struct(F.xxhash64(value).alias("h1"), F.xxhash64(F.lit(1), value).alias("h2"))


def _line_key(line: Column) -> Column:
    """A 128-bit key of a line without the white space around it; null for a blank line."""
    line = F.btrim(line, F.lit(SPACES))
    return F.when(line != "", _key(line))


def _lines(docs: DataFrame, *columns: Column) -> DataFrame:
    keys = F.array_distinct(F.transform(F.split("text", "\n"), _line_key))
    return docs.select(*columns, F.explode(keys).alias("line")).where("line IS NOT NULL").select("*", "line.*").drop("line")


def _join_keys(lines: DataFrame, keys: DataFrame, holder: str) -> DataFrame:
    """The ``lines`` whose key is among ``keys``, spread by ``holder`` so that a very common line fills no task alone."""
    salted = keys.select("h1", "h2", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    return lines.withColumn("salt", F.pmod(F.xxhash64(holder), F.lit(SALTS))).join(salted, ["h1", "h2", "salt"]).drop("salt")


def spread_lines(docs: DataFrame, min_sites: int) -> DataFrame:
    """Keys (h1, h2) of the lines that at least ``min_sites`` distinct sites hold, in as many distinct texts.

    ``docs`` has the columns text and site.
    """
    docs = docs.where("site IS NOT NULL").select("text", "site", F.xxhash64("text").alias("body"))
    lines = _lines(docs, F.col("site"), F.col("body"))
    sketches = lines.groupBy("h1", "h2").agg(*[F.hll_sketch_agg(c, F.lit(SKETCH_BITS)).alias(c) for c in ("site", "body")])
    spread = sketches.select("h1", "h2", F.least(*map(F.hll_sketch_estimate, ("site", "body"))).alias("spread"))
    margin = max(1, round(NEAR * min_sites))
    unsure = spread.where(F.abs(F.col("spread") - min_sites) <= margin).select("h1", "h2")
    counted = _join_keys(lines, unsure, "body").groupBy("h1", "h2").agg(
        F.least(F.count_distinct("site"), F.count_distinct("body")).alias("spread")).where(F.col("spread") >= min_sites)
    return spread.where(F.col("spread") > min_sites + margin).select("h1", "h2").unionByName(counted.select("h1", "h2"))


def remove_boilerplate(docs: DataFrame, min_sites: int = 5, text_col: str = "text", site_col: str = "source") -> DataFrame:
    """The documents with lines of ``min_sites`` or more sites cut out, and ``lines_removed`` (int).

    Lines are compared without the white space around them.  Such a line goes wherever it stands, however much of the
    text it makes up, unless fewer than ``min_sites`` different texts hold it: then sites have copied whole documents,
    for document-level deduplication to decide.  Blank lines stay, and so does all else: the text of a document without
    such lines is unchanged, null included.  Documents without a site do not count towards a line's spread but lose its
    copies.  Repeated rows are each cleaned.
    """
    docs = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"), F.col(site_col).alias("site"))
    texts = _lines(docs, _key(F.col("text")).alias("text_key"))
    cuts = _join_keys(texts, spread_lines(docs, min_sites), "text_key").groupBy("text_key")
    cuts = cuts.agg(F.collect_set(F.struct("h1", "h2")).alias("cut"))
    marked = docs.withColumn("text_key", _key(F.col("text"))).join(cuts, "text_key", "left")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda x: ~F.coalesce(F.array_contains(F.col("cut"), _line_key(x)), F.lit(False)))
    cleaned = marked.withColumn("kept", F.when(F.col("cut").isNotNull(), kept))
    return with_new(cleaned, "row", **{
        text_col: F.when(F.col("kept").isNotNull(), F.array_join("kept", "\n")).otherwise(F.col("text")),
        "lines_removed": F.when(F.col("kept").isNotNull(), F.size(lines) - F.size("kept")).otherwise(0),
    }).select(*[c for c in docs.schema["row"].dataType.names if c != "lines_removed"], "lines_removed")
