"""Search documents: one public document per stored version, and matching over them.

Dataset-level fields (catalog row, first producer, tags) are assembled once per
dataset and then joined to the versions, so tags are never multiplied by
versions before aggregation.  Matching is a filter of column predicates over
the documents: tokens of name and description, tag names and a date range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import tag_key, word_tokens
from strata.operators.catalog import first_producers

TAG_ARRAY = "array<struct<id:int,name:string>>"


def dataset_documents(datasets: DataFrame, tag_links: DataFrame, flow_outputs: DataFrame) -> DataFrame:
    """Per catalog dataset: the fields every one of its version documents shares."""
    tags = tag_links.dropDuplicates(["data_id", "tag_id", "tag"]).groupBy("data_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("tag_id").alias("id"), F.col("tag").alias("name")))).alias("tags")
    )
    return (
        datasets.select("data_id", "name", "description", F.col("url").alias("source"), "collection_url")
        .join(first_producers(flow_outputs), "data_id", "left")
        .join(tags, "data_id", "left")
        .withColumn("tags", F.coalesce("tags", F.array().cast(TAG_ARRAY)))
    )


def document_columns(v: DataFrame) -> list[Column]:
    """Columns of a version document from version fields joined with dataset fields."""
    has_file = F.col("file_name").isNotNull()
    return [
        F.concat(F.col("name"), F.lit("-"), F.col("data_id"), F.lit("."), F.col("version").cast("string")).alias(
            "subject"
        ),
        F.array(F.lit("public")).alias("visible_to"),
        "name", "description", "created_by", "tags", "source", "data_id", "version", "checksum",
        F.when(has_file, F.col("size").cast("string")).alias("file_size"),
        F.date_format("created_at", "yyyy/MM/dd").alias("created"),
        F.when(has_file, F.concat(F.col("collection_url"), F.lit("/"), F.col("file_name"))).alias("url"),
    ]


def publish_search_documents(
    versions: DataFrame, datasets: DataFrame, tag_links: DataFrame, flow_outputs: DataFrame
) -> DataFrame:
    """One public search document per stored version of a catalog dataset."""
    docs = dataset_documents(datasets, tag_links, flow_outputs)
    v = versions.select("version_id", "data_id", "version", "checksum", "size", "file_name", "created_at")
    joined = v.join(docs, "data_id")
    return joined.select("version_id", *document_columns(joined))


def matches(words: list[str] | None = None, tag: str | None = None, created_from: str | None = None,
            created_to: str | None = None) -> Column:
    """A predicate over documents: every word a token of name or description, the tag, the date range."""
    cond = F.lit(True)
    tokens = F.array_union(word_tokens(F.col("name")), word_tokens(F.col("description")))
    for w in words or []:
        cond = cond & F.array_contains(tokens, w.strip().lower())
    if tag is not None:
        want = tag.strip().lower()
        cond = cond & F.exists("tags", lambda t: tag_key(t["name"]) == F.lit(want))
    if created_from is not None or created_to is not None:
        cond = cond & F.col("created").isNotNull()
        if created_from is not None:
            cond = cond & (F.col("created") >= F.lit(created_from))
        if created_to is not None:
            cond = cond & (F.col("created") <= F.lit(created_to))
    return cond


def search_versions(documents: DataFrame, predicate: Column) -> DataFrame:
    """Documents meeting every condition, unranked."""
    return documents.filter(predicate).select("version_id", "data_id", "version", "subject")


PUBLISH_SEARCH_DOCUMENTS_SQL = """
WITH tags AS (SELECT data_id, list({'id': tag_id, 'name': tag} ORDER BY tag_id, tag) AS tags
              FROM (SELECT DISTINCT data_id, tag_id, tag FROM tag_links) GROUP BY data_id),
prod AS (SELECT data_id, min(flow_id) AS created_by FROM flow_outputs GROUP BY data_id)
SELECT v.version_id, d.name || '-' || v.data_id || '.' || CAST(v.version AS VARCHAR) AS subject, ['public'] AS visible_to,
       d.name, d.description, p.created_by, coalesce(t.tags, []) AS tags, d.url AS source, v.data_id, v.version,
       v.checksum, CASE WHEN v.file_name IS NOT NULL THEN CAST(v.size AS VARCHAR) END AS file_size,
       strftime(v.created_at, '%Y/%m/%d') AS created,
       CASE WHEN v.file_name IS NOT NULL THEN d.collection_url || '/' || v.file_name END AS url
FROM versions v JOIN datasets d USING (data_id) LEFT JOIN prod p USING (data_id) LEFT JOIN tags t USING (data_id)
"""

SEARCH_VERSIONS_SQL = """
WITH d AS (""" + PUBLISH_SEARCH_DOCUMENTS_SQL + """),
t AS (SELECT *, regexp_split_to_array(lower(coalesce(name, '')), '[^\\p{L}\\p{N}]+')
                || regexp_split_to_array(lower(coalesce(description, '')), '[^\\p{L}\\p{N}]+') AS toks FROM d)
SELECT version_id, data_id, version, subject FROM t
WHERE list_contains(toks, 'cases') AND list_contains(toks, 'daily')
  AND len(list_filter(tags, lambda x: lower(regexp_replace(x.name, '^[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+|[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+$', '', 'g')) = 'regional')) > 0
  AND created IS NOT NULL AND created BETWEEN '2024/01/01' AND '2024/12/31'
"""


def documents_for_new_versions(
    new_versions: DataFrame, datasets: DataFrame, tag_links: DataFrame, flow_outputs: DataFrame
) -> DataFrame:
    """Documents of versions not yet stored (no version_id yet), keyed by (data_id, version)."""
    docs = dataset_documents(datasets, tag_links, flow_outputs)
    joined = new_versions.select("data_id", "version", "checksum", "size", "file_name", "created_at").join(docs, "data_id")
    return joined.select(*document_columns(joined)).drop("visible_to").select(
        "data_id", "version", "subject", "name", "description", "created_by", "tags", "source", "checksum",
        "file_size", "created", "url",
    )
