"""Packing against the tokenizer run on each whole text, on texts made up for the tests."""

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from strata.llm.packing import encode, load_encoder, pack_documents, sequences

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["the", " the", "  ", " ", "\n", " ", " ", "é", "naïve", "'s", "don't", " 123", "###", "\t", "😀", "ß ", "Été",
         "\x1c", "\x00", "　", "x\u0085", "漢字", "!"]


def texts():
    rng = random.Random(4)
    return ["".join(rng.choices(PARTS, k=rng.randrange(60))) for _ in range(600)] + ["", None, " word" * 3000]


def check_ids(some):
    ids, starts = encode(pa.array(some, pa.string()), load_encoder(FILE))
    want = Tokenizer.from_file(FILE).encode_batch([t or "" for t in some], add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:])] == [e.ids for e in want]


def test_ids_are_those_of_whole_texts():
    check_ids(texts())


def test_very_long_white_space():
    run = 1_000_000
    check_ids(["before it", "a" + " " * run + "b c", " a" + "\n" * run + "b c", "\u3000" * run, "after it"])


def test_added_tokens_in_texts():
    end = "<|endoftext|>"  # as in made-up pages about language models
    check_ids([end, f"a {end} b", f"a  {end}  b{end}\n\n{end}c", f"the mark {end}, and <|endoftext| > or <|endof text|>", "a b"])


def test_pieces_restore_all_documents_and_fill_all_sequences(spark):
    rows = list(enumerate(texts())) + [(0, "repeated id"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    packed = pack_documents(docs, FILE, length=64)
    got, tokenizer = packed.collect(), Tokenizer.from_file(FILE)
    documents, filled = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        documents[r.doc_id].append((r.doc_tokens, r.start, ids))
        filled[r.sequence_id].append((r.offset, r.length))
    for i, text in rows[1:-2] + rows[-1:]:
        found = [x for _, start, ids in sorted(documents[i]) for x in ids]
        assert found == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    for s, spans in filled.items():
        ends = [0] + [o + n for o, n in sorted(spans)]
        assert [o for o, _ in sorted(spans)] == ends[:-1] and (ends[-1] == 64 or s == max(filled))
    assert sorted(filled) == list(range(len(filled)))
    whole = sequences(packed, 64).collect()
    assert len(whole) == len(filled) and all(len(r.ids) == 256 for r in whole)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, part int")
    assert pack_documents(docs, FILE).count() == 0
