"""The secret scan against running every expression on every text.  All credentials are made up for the tests."""

import random
import re

from strata.llm.secret_scan import RULES, find_secrets, trigram_query

PARTS = ["password", "PassWd", "Secret", "token", "API_key", "apikey", '"', "'", " ", "  ", ":", "=", "AKIA", "AKIAAKIA", "é", "\n",
         "0123456789abcdef", "deadbeef", "ABCDEFGH12345678", "hunter2-hunter2", "x/y+z==", "ghp_", "xoxb-", "ſecret", "toKen",
         "-----BEGIN RSA PRIVATE KEY-----", "to", "ken", "a" * 20, "😀", "."]


def brute(text):
    out = []
    for order, rule in enumerate(RULES):
        for m in re.finditer(rule.pattern, text or ""):
            if len(m[rule.group]) >= rule.least:
                out.append((m.start(), order, (rule.kind, m.start(), m.end())))
    return [x for *_, x in sorted(out)]


def test_same_as_every_expression_on_every_text(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(12))) for _ in range(3000)] + [None, "", "to", "ken=abcdefghij"]
    rows = list(enumerate(texts)) + [(0, "repeated id"), (None, "token=abcdefghij")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, [tuple(s) for s in r.secrets]) for r in find_secrets(docs).collect()]
    assert sorted(got, key=repr) == sorted([(i, brute(t)) for i, t in rows], key=repr)
    assert sum(len(s) for _, s in got) > 500
    assert find_secrets(docs.limit(0)).count() == 0


def trigrams(text):
    return frozenset(int.from_bytes(text[i : i + 3].encode()) for i in range(len(text) - 2))


def test_trigram_queries():
    assert trigram_query("[0-9a-f]+") == []
    assert trigram_query("AKIA[A-Z0-9]+") == [[trigrams("akia")]]
    assert set(trigram_query("x?abcd*")[0]) == {trigrams("xabc"), trigrams("abc")}
    assert trigram_query("(abc|[a-z]+)d") == []
    assert {t for t in trigram_query(RULES[0].pattern)[0]} >= {trigrams("token"), trigrams("api_key"), trigrams("apikey")}
