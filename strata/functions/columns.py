"""JVM-side column expressions.  All of them stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Media types a source may declare, and the file extension stored for each.
MEDIA_TYPE_EXTENSIONS = {
    "text/csv": ".csv",
    "application/json": ".json",
    "text/plain": ".txt",
    "text/html": ".html",
}

# Unicode white space, for name keys and trimming (Java regex property class).
WHITE = r"\p{IsWhite_Space}"


def uuid_text(*cols: Column | str) -> Column:
    """A UUID-shaped id derived from the given values, so reruns give the same id."""
    parts = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("\u0000")).cast("string") for c in cols]
    h = F.md5(F.concat_ws("\u001f", *parts))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def file_format_of(content_type: Column) -> Column:
    """Extension for a Content-Type header: the media type before ';', trimmed, any case."""
    media = F.lower(F.trim(F.substring_index(content_type, ";", 1)))
    table = F.create_map(*[F.lit(x) for kv in MEDIA_TYPE_EXTENSIONS.items() for x in kv])
    return F.try_element_at(table, media)


def default_encoding(encoding: Column) -> Column:
    return F.coalesce(encoding, F.lit("utf-8"))


def ctime_text(ts: Column) -> Column:
    """Python ``datetime.ctime()`` text: 'Wed Jan  1 15:48:10 2025' (day padded with a space)."""
    return F.when(
        ts.isNotNull(),
        F.concat(
            F.date_format(ts, "EEE MMM "), F.lpad(F.dayofmonth(ts).cast("string"), 2, " "),
            F.date_format(ts, " HH:mm:ss yyyy"),
        ),
    )


CTIME_PATTERN = r"^\s*[A-Za-z]{3}\s+([A-Za-z]{3})\s+(\d{1,2})\s+(\d{1,2}:\d{2}:\d{2})\s+(\d{4})\s*$"
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"


def parse_task_time(text: Column) -> Column:
    """Parse ctime text (any spacing) or 'yyyy-MM-dd HH:mm:ss[.ffffff]' as UTC; NULL otherwise."""
    ctime = F.try_to_timestamp(
        F.concat_ws(
            " ", F.regexp_extract(text, CTIME_PATTERN, 1), F.regexp_extract(text, CTIME_PATTERN, 2),
            F.regexp_extract(text, CTIME_PATTERN, 3), F.regexp_extract(text, CTIME_PATTERN, 4),
        ),
        F.lit("MMM d H:mm:ss yyyy"),
    )
    iso = F.when(text.rlike(ISO_PATTERN), text.try_cast("timestamp"))
    return F.when(text.rlike(CTIME_PATTERN), ctime).otherwise(iso)


def is_task_time(text: Column) -> Column:
    """True when text is ctime or ISO text that parses to a time."""
    return parse_task_time(text).isNotNull()


def is_integer_text(text: Column) -> Column:
    """True when the text is base-10 digits after trimming spaces."""
    return F.trim(text).rlike(r"^[0-9]+$")


def integer_text(text: Column) -> Column:
    """Base-10 digits after trimming spaces, as a bigint; NULL when the text is not such a number."""
    return F.when(is_integer_text(text), F.trim(text).try_cast("bigint"))


def name_key(text: Column) -> Column:
    """Trim, collapse inner runs of white space to one space, lower-case by Unicode rules."""
    trimmed = F.regexp_replace(text, rf"^{WHITE}+|{WHITE}+$", "")
    return F.lower(F.regexp_replace(trimmed, rf"{WHITE}+", " "))


def tag_key(text: Column) -> Column:
    """Trim white space and lower-case (inner spacing is kept)."""
    return F.lower(F.regexp_replace(text, rf"^{WHITE}+|{WHITE}+$", ""))


def word_tokens(text: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters and digits."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda t: F.length(t) > 0)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Fractional seconds from ``earlier`` to ``later``."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def sorted_distinct(col: Column) -> Column:
    return F.array_sort(F.array_distinct(col))


def empty_if_null(col: Column) -> Column:
    return F.coalesce(col, F.array())
