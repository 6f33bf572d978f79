"""Boilerplate removal against counting every line's sites, on texts made up for the tests."""

import random
from collections import defaultdict

from strata.llm.line_dedup import remove_boilerplate

SPACES = " \t\n\x0b\x0c\r"


def brute(rows, min_sites):
    sites, texts = defaultdict(set), defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            if site is not None and line.strip(SPACES):
                sites[line.strip(SPACES)].add(site)
                texts[line.strip(SPACES)].add(text)
    out = []
    for i, text, site in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if min(len(sites[x.strip(SPACES)]), len(texts[x.strip(SPACES)])) < min_sites]
        out.append((i, text if text is None else "\n".join(kept), site, len(lines) - len(kept)))
    return sorted(out, key=repr)


def test_same_as_counting_sites(spark):
    rng = random.Random(5)
    lines = [f"shared line {i}" for i in range(30)]
    rows = []
    for i in range(400):
        own = [f"line {rng.random()} of this document only" for _ in range(rng.randrange(5))]
        text = own + rng.choices(lines, weights=range(1, 31), k=rng.randrange(3)) + [""] * rng.randrange(2)
        rng.shuffle(text)
        rows.append((i, "\n".join(text), rng.choice([None, *(f"s{j}" for j in range(12))])))
    rows += [(900, None, "s1"), (901, "", "s1"), (902, " shared line 29 \nand something longer than that line", None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for least in (2, 5, 11):
        out = remove_boilerplate(docs, min_sites=least)
        assert sorted((tuple(r) for r in out.collect()), key=repr) == brute(rows, least)


def test_long_footers_go_and_copied_articles_stay(spark):
    footer = "All rights reserved. " * 20
    article = "\n".join(f"Paragraph {i} of an article that many sites copy." for i in range(4))
    pages = [(i, f"Short page {i}\n{footer}", f"s{i}") for i in range(6)]
    copies = [(10 + i, f"{article}\n{footer}", f"s{i}") for i in range(6)] + [(20, f"{article}\nA comment.", "s7")]
    docs = spark.createDataFrame(pages + copies, "doc_id long, text string, source string")
    got = {r.doc_id: (r.text, r.lines_removed) for r in remove_boilerplate(docs).collect()}
    assert got == {i: (f"Short page {i}", 1) for i in range(6)} | {10 + i: (article, 1) for i in range(6)} | {
        20: (f"{article}\nA comment.", 0)}


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a\nb", "x", "keep", 9, 9)], "doc_id long, text string, source string, h1 string, "
                                                                    "lines_removed int, cut int")
    assert [tuple(r) for r in remove_boilerplate(docs).collect()] == [(1, "a\nb", "x", "keep", 9, 0)]
    assert remove_boilerplate(docs.limit(0)).count() == 0
