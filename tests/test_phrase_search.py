"""Free search against a scan of all texts, on rows made up for the test."""

import re

from strata.operators.phrases import index_documents, parse_query, search_phrases, write_index

DOCS = [
    ("a", "Daily hospital-admissions", "Admissions, hospital: daily", "http://x.org/daily_cases.csv", ["Regional", "Santé Publique"]),
    ("b", "HOSPITAL  ADMISSIONS", None, None, []),
    ("c", "hospital", "admissions hospital admissions admissions", "http://x.org", ["santé", "publique"]),
    ("d", None, "", None, ["hospital", "admissions daily"]),
    ("e", "the the the", "to be or not to be", None, ["to be to be to"]),
]
QUERIES = ['"hospital admissions"', 'hospital_admissions', 'name:"hospital admissions"', 'tags:"santé publique"', '"admissions hospital" daily',
           "daily -- hospital", "--", "", 'source:x.org', '"the the"', '"the the the the"', '"to be to"', 'name:hospital tags:publique',
           'description:"ADMISSIONS admissions"', 'daily daily', '"be or" "to be"', "NAME:hospital", '"unclosed hospital']


def tokens(text):
    return [t for t in re.split(r"[\W_]+", (text or "").lower()) if t]


def scan(query):
    terms = [(f, tokens(t)) for f, t in parse_query(query)]
    terms = [(f, t) for f, t in terms if t]
    for data_id, name, description, source, tags in DOCS:
        values = [("name", name), ("description", description), ("source", source), *(("tags", t) for t in tags)]

        def stands(field, words):
            return any(own[i : i + len(words)] == words for f, v in values if field in (None, f)
                       for own in [tokens(v)] for i in range(len(own)))

        if terms and all(stands(*t) for t in terms):
            yield query, data_id


def test_queries_equal_a_scan(spark, scratch):
    docs = spark.createDataFrame([(i, n, d, s, list(enumerate(t))) for i, n, d, s, t in DOCS],
                                 "data_id string, name string, description string, source string, tags array<struct<id:int,name:string>>")
    write_index(index_documents(docs), f"{scratch}/index")
    index = spark.read.parquet(f"{scratch}/index")
    want = [hit for q in QUERIES for hit in scan(q)]
    assert sorted(tuple(r) for r in search_phrases(index, QUERIES + QUERIES[:2]).collect()) == sorted(want) and len(want) > 15


def test_only_the_queries_tokens_are_read(spark, scratch):
    docs = spark.createDataFrame([("a", "one two", None, None, [])],
                                 "data_id string, name string, description string, source string, tags array<struct<id:int,name:string>>")
    write_index(index_documents(docs), f"{scratch}/index")
    plan = search_phrases(spark.read.parquet(f"{scratch}/index"), ["two"])._jdf.queryExecution().toString()
    assert "EqualTo(token,two)" in plan or "In(token, [two])" in plan
