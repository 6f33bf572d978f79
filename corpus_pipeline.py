"""From raw documents to packed training sequences.

The stages drop toxic documents, cut boilerplate lines, keep one document of each group of near duplicates, mix the
sources to their weights and pack the result.  Each takes (spark, docs, root), where ``root`` holds the corpus tables,
and returns the documents that the next stage works on; the last returns the pieces of the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.jaccard_join import link_documents
from strata.llm.jobs import held_out, table, tokenizer_file
from strata.llm.line_dedup import remove_boilerplate
from strata.llm.mixing import mix_documents, mixed_texts
from strata.llm.packing import pack_documents
from strata.llm.scratch import remove
from strata.llm.toxicity import drop_toxic
from strata.session import run_dir


def _counted(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' own columns, with the length of the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def clean_toxicity(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that score as toxic; null and empty texts stay, and repeated rows go or stay together."""
    return drop_toxic(docs, table(spark, root, "labels"), ~held_out(F.col("doc_id")))


def cut_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut lines that many sites share; every document stays, if only with an empty text."""
    return _counted(remove_boilerplate(docs), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group.

    Repeated rows of that id all stay, and so do documents without an id, which no other can stand for.
    """
    path = run_dir(spark, "copies")
    link_documents(docs).where("doc_id <> component_id").select("doc_id").write.parquet(path)
    copies = spark.read.schema("doc_id long").parquet(path)  # of known size: the texts only move when these ids are many
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """A document taken twice gives two rows; one at the end of a source's quota is cut there."""
    return _counted(mixed_texts(mix_documents(docs)), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut the mix into sequences; a null or empty text is one separator."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", clean_toxicity),
    ("line dedup", cut_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``, each result written under ``spark.checkpoint.dir`` and read by the next.

    A result is removed once the next one is written; the last stays, since what is returned reads from it.
    """
    docs, folder, before = table(spark, root, "documents"), run_dir(spark, "corpus"), None
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            remove(spark, before)
        before = path
    return docs
