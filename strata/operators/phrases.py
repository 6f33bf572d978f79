"""Free search: an inverted index of dataset texts with word positions, and queries with words, phrases and fields.

All versions of a dataset share its name, description, source and tags, so datasets are indexed once and versions are
joined to the hits.  Each posting says where a token stands: dataset, field, value (each tag is a value of its own) and
position.  A phrase is found by shifting every token's positions back by its place in the phrase; where all tokens meet
at one start, the phrase stands.  That is a grouping by the place in the text, so a token found in most datasets is
spread over all tasks.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import word_tokens

FIELDS = ("name", "description", "source", "tags")
# A term of a query: a word or a phrase in double quotes, with or without the field that it must stand in.
TERM = re.compile(rf'(?:({"|".join(FIELDS)}):)?(?:"([^"]*)"|(\S+))')

INDEX = "token string, data_id string, field string, value int, position int"


def index_documents(documents: DataFrame) -> DataFrame:
    """One row per token of the datasets' texts: ``token``, ``data_id``, ``field``, ``value`` and ``position``.

    ``documents`` has one row per dataset (``search.dataset_documents``).
    """
    def value(field: str, number, text):
        return F.struct(F.lit(field).alias("field"), number.cast("int").alias("value"), word_tokens(text).alias("tokens"))

    texts = F.array(*[value(f, F.lit(0), F.col(f)) for f in FIELDS[:3]])
    tags = F.transform("tags", lambda tag, i: value("tags", i, tag["name"]))
    values = documents.select("data_id", F.explode(F.concat(texts, tags)).alias("v"))
    return values.select("data_id", "v.field", "v.value", F.posexplode("v.tokens").alias("position", "token")).select(
        "token", "data_id", "field", "value", "position")


def write_index(index: DataFrame, path: str) -> None:
    """Store an index so that a query reads only the parts that hold its tokens: files are sorted ranges of tokens."""
    index.repartitionByRange("token", "data_id").sortWithinPartitions("token", "data_id").write.parquet(path)


def parse_query(query: str) -> list[tuple[str | None, str]]:
    """The terms of a query as (field, text)."""
    return [(field or None, phrase or word) for field, phrase, word in TERM.findall(query)]


def search_phrases(index: DataFrame, queries: list[str]) -> DataFrame:
    """(query, data_id) for each dataset that matches all terms of a query.

    A term matches when its tokens stand next to each other, in order, in one value of its field, or of any field when
    it names none.  Case and punctuation do not matter.  Terms without any letter or digit are ignored; a query of
    such terms alone matches nothing.
    """
    spark = index.sparkSession
    terms = [(q, n, field, text) for q in dict.fromkeys(queries) for n, (field, text) in enumerate(parse_query(q))]
    terms = spark.createDataFrame(terms, "query string, term int, wanted string, text string").withColumn("tokens", word_tokens(F.col("text")))
    terms = terms.filter(F.size("tokens") > 0).select(
        "query", "term", "wanted", F.size("tokens").alias("n_tokens"), F.posexplode("tokens").alias("place", "token"))
    tokens = [r.token for r in terms.select("token").distinct().collect()]  # the words of the queries
    found = index.filter(F.col("token").isin(tokens)).join(F.broadcast(terms), "token").filter("wanted IS NULL OR wanted = field")
    phrases = found.groupBy(
        "query", "term", "data_id", "field", "value", "n_tokens", (F.col("position") - F.col("place")).alias("start")
    ).agg(F.count("*").alias("n")).filter("n = n_tokens")
    hits = phrases.select("query", "term", "data_id").distinct().groupBy("query", "data_id").agg(F.count("*").alias("n"))
    needed = terms.groupBy("query").agg(F.countDistinct("term").alias("needed"))
    return hits.join(F.broadcast(needed), "query").filter("n = needed").select("query", "data_id")


SEARCH_PHRASES_SQL = """
WITH texts AS (
  SELECT data_id, 'name' AS field, name AS text FROM datasets UNION ALL SELECT data_id, 'description', description FROM datasets
  UNION ALL SELECT data_id, 'source', url FROM datasets UNION ALL SELECT data_id, 'tags', tag FROM tag_links),
v AS (SELECT data_id, field, ' ' || regexp_replace(lower(text), '[^\\p{L}\\p{N}]+', ' ', 'g') || ' ' AS text FROM texts),
terms(query, field, phrase) AS (VALUES
  ('name:"hospital admissions" daily', 'name', 'hospital admissions'), ('name:"hospital admissions" daily', NULL, 'daily'),
  ('"laboratory confirmed"', NULL, 'laboratory confirmed'),
  ('tags:"santé publique" name:"hospital admissions"', 'tags', 'santé publique'),
  ('tags:"santé publique" name:"hospital admissions"', 'name', 'hospital admissions'),
  ('description:"revised in place"', 'description', 'revised in place')),
hits AS (SELECT DISTINCT t.query, t.field, t.phrase, v.data_id FROM terms t JOIN v
         ON (t.field IS NULL OR t.field = v.field) AND contains(v.text, ' ' || t.phrase || ' ')),
full_hits AS (SELECT query, data_id FROM hits GROUP BY query, data_id
              HAVING count(*) = (SELECT count(*) FROM terms t WHERE t.query = hits.query))
SELECT h.query, s.version_id, s.data_id, s.version FROM full_hits h JOIN versions s USING (data_id)
"""
