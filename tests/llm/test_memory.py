"""What Python workers hold while they go through texts, and afterwards; the texts are made up for the tests."""

import os
import tracemalloc

import pyarrow as pa

from strata.llm.memory import lean
from strata.llm.text import shingle_sets
from strata.llm.toxicity import word_counts


def resident_mb() -> float:
    with open("/proc/self/statm") as f:
        return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6


def test_hashing_words_needs_little_memory():
    texts = pa.array([" ".join(f"w{i * k % 9973}" for k in range(300)) for i in range(2500)])
    assert texts.nbytes > 3e6
    for step in (lambda: shingle_sets(texts, 5), lambda: word_counts(texts)):
        tracemalloc.start()
        n = sum(1 for _ in step())
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert n == len(texts) and peak < 20e6


def test_memory_goes_back_when_a_task_ends():
    def step(batches):
        for batch in batches:
            used = [bytearray(b"x" * 50_000) for _ in range(4000)]
            last = used.pop()  # lies behind the rest, which the C library then keeps
            del used
            yield batch, last

    before = resident_mb()
    kept = list(lean(step)(iter([pa.record_batch({"a": [1]})])))
    assert len(kept) == 1 and resident_mb() < before + 60
