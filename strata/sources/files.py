"""Records of CSV and JSON files of any layout, under a schema that the caller gives.

CSV files are read line by line, in parallel within a file too.  A line break belongs to a field when an odd number of
double quotes stands before it, so the quotes are counted: within each block of a file by a running sum, then from block
to block over one row each.  That numbers the records, and the lines of a record are put together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A field with the comma before it: in double quotes, with quotes inside doubled, or without any comma.
FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the files under ``path`` with its file, block, place in the block and number of quotes."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    return lines.withColumn("quotes", F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit(""))))


def csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files as text: ``file``, ``record`` (from 1, the header) and ``text`` with its line breaks."""
    order = Window.partitionBy("file", "block").orderBy("at")
    before = F.coalesce(F.sum("quotes").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    lines = _lines(spark, path).withColumn("odd", before % 2)
    blocks = lines.groupBy("file", "block").agg(
        F.sum("quotes").alias("quotes"), F.count_if(F.col("odd") == 0).alias("even_lines"), F.count_if(F.col("odd") == 1).alias("odd_lines"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
    starts = F.when(F.col("inside") == 0, F.col("even_lines")).otherwise(F.col("odd_lines"))
    blocks = blocks.withColumn("starts", starts).select("file", "block", "inside", F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("records"))
    opens = (F.col("odd") == F.col("inside")).cast("long")
    numbered = lines.join(blocks, ["file", "block"]).withColumn("record", F.col("records") + F.sum(opens).over(order))
    parts = F.array_sort(F.collect_list(F.struct("block", "at", "line")))
    records = numbered.groupBy("file", "record").agg(F.array_join(F.transform(parts, lambda p: p["line"]), "\n").alias("text"))
    return records.select("file", "record", F.regexp_replace("text", r"\r\z", "").alias("text"))


def _fields(text: Column) -> Column:
    def plain(field: Column) -> Column:
        inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.when(field.rlike(r'(?s)\A".*"\z') & (F.length(field) > 1), inner).otherwise(field)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD), 1), plain)


def csv_values(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The schema's columns of CSV files as text, by the names in each file's header line; blank lines are skipped."""
    records = csv_lines(spark, path).filter("text <> ''").select("file", "record", _fields(F.col("text")).alias("fields"))
    headers = records.filter("record = 1").select("file", F.transform(
        "fields", lambda name: F.regexp_replace(name, "^﻿", "")).alias("header"))

    def value(name: str) -> Column:
        at = F.array_position("header", F.lit(name)).cast("int")
        return F.when(at > 0, F.try_element_at("fields", at))

    return records.filter("record > 1").join(headers, "file").select("file", *[value(f.name).alias(f.name) for f in schema])


def json_values(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The schema's columns of JSON files, each an array of objects, as text; one task reads a file."""
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    found = spark.read.schema(texts).option("multiLine", True).json(path)
    return found.select(F.col("_metadata.file_path").alias("file"), *texts.names)


def _typed(field: T.StructField) -> Column:
    text = F.nullif(F.col(field.name), F.lit(""))
    if isinstance(field.dataType, (T.StructType, T.ArrayType, T.MapType)):
        return F.from_json(text, field.dataType)
    return text.try_cast(field.dataType)


def fitted(values: DataFrame, schema: T.StructType) -> DataFrame:
    """Values as text in the types of the schema; empty text, and text that does not fit its type, is NULL."""
    return values.select(*[_typed(f).alias(f.name) for f in schema])


def unfit_values(values: DataFrame, schema: T.StructType) -> DataFrame:
    """The values that do not fit their type: ``file``, ``field`` and ``value``."""
    wrong = [F.when((F.col(f.name) != "") & _typed(f).isNull(), F.struct(F.lit(f.name).alias("field"), F.col(f.name).alias("value")))
             for f in schema]
    return values.select("file", F.explode(F.filter(F.array(*wrong), lambda w: w.isNotNull())).alias("w")).select("file", "w.*")


def read_csv_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One row per record of the CSV files under ``path``; columns that a file lacks are NULL."""
    return fitted(csv_values(spark, path, schema), schema)


def read_json_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One row per object in the JSON files under ``path``; columns that a file lacks are NULL."""
    return fitted(json_values(spark, path, schema), schema)
