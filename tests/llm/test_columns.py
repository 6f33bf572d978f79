"""Word counts and cuts against Python's regular expressions, on texts made up for the tests."""

import re

from pyspark.sql import functions as F

from strata.llm.columns import n_words, word_range

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [None, "", " \n ", "a", " a  b\n", "é\x0bß\u00a0x y", "\x1fa \x0c", "line\r\nnext 😀 end", "w " * 30000]


def test_word_count_and_range(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    got = df.select(n_words(F.col("text"))).collect()
    assert [r[0] for r in got] == [len(WORD.findall(t or "")) for t in TEXTS]
    cut = df.where("text IS NOT NULL").select("text", word_range(F.col("text"), F.lit(1), F.lit(2))).collect()
    for text, part in cut:
        words = WORD.findall(text)
        assert (WORD.findall(part) == words[1:3] and part in text) if len(words) >= 3 else part is None
    long = df.where("length(text) > 1000").select(word_range(F.col("text"), F.lit(9000), F.lit(20000))).first()[0]
    assert len(WORD.findall(long)) == 20000
