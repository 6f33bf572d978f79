"""Word counts and cuts of text columns as plain Spark expressions.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\u000b\u000c\r"
_IN, _OUT = r"[^\x20\x09-\x0D]", r"[\x20\x09-\x0D]"


def n_words(text: Column) -> Column:
    """The number of words; null counts as empty."""
    one_each = F.regexp_replace(F.btrim(text, F.lit(SPACES)), f"{_IN}++{_OUT}*+", "w")
    return F.coalesce(F.length(one_each), F.lit(0)).cast("long")


def word_range(text: Column, start: Column, count: Column) -> Column:
    """The part of a text that holds ``count`` words after its first ``start``, with the white space between them; null if it has fewer."""
    word = f"(?:{_OUT}*+{_IN}++)"
    pattern = F.concat(F.lit(f"^{word}{{"), start.cast("string"), F.lit(f"}}+{_OUT}*+({word}{{"), count.cast("string"), F.lit("}+)"))
    return F.get(F.regexp_extract_all(text, pattern, F.lit(1)), F.lit(0))


def with_new(docs: DataFrame, row: str, **new: Column) -> DataFrame:
    """Unfold the struct column ``row`` and add columns; an input column of the same name is replaced."""
    kept = [c for c in docs.schema[row].dataType.names if c not in new]
    return docs.select(*[F.col(row).getField(c).alias(c) for c in kept], *[c.alias(n) for n, c in new.items()])
