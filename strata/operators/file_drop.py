"""Report files that providers drop into a folder, committed by the same change rule as fetched replies.

A file lies at ``<data_id>/<number><extension>``; a dataset's files count in the order of their numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.materialize import materialize
from strata.operators.ingest import FAIL_CHARSET
from strata.operators.versions import arrival_seq, sequence_changes, stored_heads, version_id_for

FAIL_NAME = "name"

_DATASET_AND_NAME = r"([^/]+)/([^/]+)$"
_NUMBER = r"^([0-9]+)(\.[^/]+)?$"
_EXTENSION = r"^[^.]*(\.[^/]+)$"


def dropped_files(spark: SparkSession, folder: str, since: int | None = None) -> DataFrame:
    """Every file under ``folder``: path below it, dataset, number, extension, time of change and bytes.

    Spark's file scans pass over empty files, so those come from the scan's own list of names and have no time of change.
    That list of names is the one thing that the driver holds, as it does for any scan.  With ``since`` (microseconds since
    1970), files last changed before it are left out without being opened.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    names = spark.createDataFrame([(p,) for p in found.inputFiles()], "uri string")
    listed = names.select(
        F.regexp_extract(F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B"))), _DATASET_AND_NAME, 0).alias("path"))
    below = F.regexp_extract("path", _DATASET_AND_NAME, 0).alias("path")
    recent = found if since is None else found.filter(F.col("modificationTime") >= F.timestamp_micros(F.lit(since)))
    held = recent.select(below, F.col("modificationTime").alias("changed_at"), F.col("content").alias("body"))
    empty = listed.join(found.select(below), "path", "left_anti").select(
        "path", F.lit(None).cast("timestamp").alias("changed_at"), F.lit(b"").alias("body")
    )
    name = F.regexp_extract("path", _DATASET_AND_NAME, 2)
    extension = F.regexp_extract(name, _EXTENSION, 1)
    return held.unionByName(empty).select(
        "path", F.regexp_extract("path", _DATASET_AND_NAME, 1).alias("data_id"),
        F.regexp_extract(name, _NUMBER, 1).try_cast("bigint").alias("number"),
        F.when(extension != "", extension).alias("file_format"), "changed_at", "body",
    )


def describe_files(files: DataFrame) -> DataFrame:
    """Each file without its bytes: checksum, size, and why it fails (no number in its name, or text that is not UTF-8)."""
    reason = F.when(F.col("number").isNull(), F.lit(FAIL_NAME)).when(
        ~F.is_valid_utf8(F.col("body").cast("string")), F.lit(FAIL_CHARSET)
    )
    return files.select("path", "data_id", "number", "file_format", "changed_at", F.md5("body").alias("checksum"),
                        F.octet_length("body").cast("bigint").alias("size"), reason.alias("reason"))


def file_outcomes(described: DataFrame, versions: DataFrame) -> DataFrame:
    """One outcome per file: failed, a new version of its dataset, or unchanged."""
    accepted = described.filter(F.col("reason").isNull()).drop("reason")
    committed = sequence_changes(accepted, stored_heads(versions), "number", tiebreak="path", skip_stored=False)
    outcome = F.when(F.col("changed"), F.lit("new_version")).otherwise(F.lit("unchanged"))
    kept = ["path", "data_id", "file_format"]
    failed = described.filter(F.col("reason").isNotNull()).select(*kept, F.lit("failed").alias("outcome"), "reason")
    return committed.select(*kept, outcome.alias("outcome"), "version", "checksum", "size").unionByName(
        failed, allowMissingColumns=True)


def ingest_file_drop(files: DataFrame, versions: DataFrame) -> DataFrame:
    """The outcome of every file of a folder (``dropped_files``) against the stored history; bodies are read once."""
    return file_outcomes(materialize(describe_files(files)), versions)


def file_versions(outcomes: DataFrame, described: DataFrame, versions: DataFrame, run: int) -> DataFrame:
    """The new versions that a run makes, in the stored layout; a file rewritten for a later run gets another id."""
    new = outcomes.filter(F.col("outcome") == "new_version").join(described.select("path", "changed_at"), "path").select(
        version_id_for("data_id", F.lit("file"), "path", F.lit(run)).alias("version_id"), "data_id", "version",
        F.lit(0).cast("bigint").alias("seq"), "checksum", F.col("changed_at").alias("created_at"),
        landed_file_name("path", "file_format", run).alias("file_name"), F.col("file_format").alias("file_type"), "size",
        F.lit("utf-8").alias("encoding"),
    )
    return arrival_seq(new, versions).select(*new.columns)


def landed_file_name(path: str, file_format: str, run: int) -> Column:
    """The name under which a run keeps its own copy of a dropped file."""
    return F.concat(F.lit(f"drop-{run}-"), F.md5(path), F.coalesce(file_format, F.lit(".bin")))
