"""Named jobs over the corpus tables.  Each takes (spark, root) and reads ``<root>/<table>.parquet`` whole."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.best_fit import pack_whole_documents
from strata.llm.columns import n_words
from strata.llm.jaccard_join import link_documents
from strata.llm.line_dedup import remove_boilerplate
from strata.llm.mixing import mix_documents
from strata.llm.packing import pack_documents
from strata.llm.phrases import mine_phrases
from strata.llm.quality import COUNTS, judge_quality
from strata.llm.resampling import resample
from strata.llm.secret_scan import find_secrets
from strata.llm.sharding import shard_documents
from strata.llm.toxicity import score_toxicity
from strata.llm.url_filter import RULES, judge_urls, rule_table
from strata.llm.vector_topk import top_k


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A corpus table.  Its rows hold whole documents, so those sent to Python at once are kept few."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels are kept for measuring accuracy."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines that five or more sources share, and how many lines went."""
    return remove_boilerplate(table(spark, root, "documents")).select("doc_id", "text", "lines_removed")


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, access keys and hexadecimal keys in every document: counts, spans and a digest of the spans."""
    found = find_secrets(table(spark, root, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    digest = F.sha2(listed(of("assign", "access", "hex")), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, listed(F.col("secrets")).alias("spans"))


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    return top_k(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def shard_plan(spark: SparkSession, root: str) -> DataFrame:
    """Where each document lies in 16 shards of nearly equal bytes, with a checksum of its text."""
    placed = shard_documents(table(spark, root, "documents"))
    checksum = F.crc32(F.coalesce("text", F.lit("")))
    return placed.select("doc_id", "size", checksum.alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources, weighted 3, 1, 2 in turn, takes of each document."""
    docs = table(spark, root, "documents").select("doc_id", "source", n_words(F.col("text")).alias("words"))
    return mix_documents(docs, size=F.col("words")).select("doc_id", "size", "source_size", "target", "taken")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of all documents in sequences of 1,024 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(table(spark, root, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels of four fifths of the documents."""
    scores = score_toxicity(table(spark, root, "documents"), table(spark, root, "labels"), ~held_out(F.col("doc_id")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "examples")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by 85 % common four-word shingles."""
    return link_documents(table(spark, root, "documents"), width=4, percent=85)


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text statistics, and whether the rules and the learnt trees keep it."""
    judged = judge_quality(table(spark, root, "documents"), table(spark, root, "labels"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "score")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the URL rules allow each page."""
    judged = judge_urls(table(spark, root, "pages"), rule_table(spark, RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def target_sample(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the quarter of all longer documents drawn by it."""
    return resample(table(spark, root, "documents"), table(spark, root, "benchmark"))


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words of each language."""
    return mine_phrases(table(spark, root, "documents"))


def whole_document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents in as few sequences of 2,048 tokens as possible, cut only if longer, with a checksum of each piece's ids."""
    placed = pack_whole_documents(table(spark, root, "documents"), tokenizer_file())
    return placed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
