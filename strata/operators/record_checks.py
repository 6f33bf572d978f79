"""Data rules for the records inside stored versions, checked before analyses rely on them.

A rule is a condition that faulty records meet (NULL: not faulty).  All rules are counted in one pass: first per
(version, record key), which also shows the keys given twice, then per version.  Both steps aggregate before they
shuffle, so one very large version costs a row per task and key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.landed import read_stored_versions

REPEATED = "repeated"

RECORD_KEY = ("report_date", "area_code")

# Rules for case reports.  A blank area holds nothing but white space of any script.
REPORT_RULES: dict[str, Column | str] = {
    "no_date": "report_date IS NULL",
    "no_area": r"area_code IS NULL OR NOT area_code RLIKE r'(?U)\S'",
    "no_cases": "cases IS NULL",
    "more_deaths": "deaths > cases",
    "future_date": "report_date > to_date(created_at)",
}


def _condition(rule: Column | str) -> Column:
    return F.expr(rule) if isinstance(rule, str) else rule


def count_failures(records: DataFrame, of: str, rules: dict[str, Column | str], key: tuple[str, ...]) -> DataFrame:
    """Per value of ``of`` and rule: the failing records, the first of them, and all records; only rules that fail.

    Besides ``rules``, records that share a ``key`` without NULLs all fail ``repeated``.
    """
    place = F.col("record_no")
    faults = [(name, _condition(rule)) for name, rule in rules.items()]
    by_key = records.groupBy(of, *key).agg(
        F.count(F.lit(1)).alias("_n"), F.min(place).alias("_first"),
        *[F.count_if(fault).alias(f"_n_{name}") for name, fault in faults],
        *[F.min(F.when(fault, place)).alias(f"_first_{name}") for name, fault in faults],
    )
    again = F.col("_n") > 1
    for c in key:
        again = again & F.col(c).isNotNull()
    totals = by_key.groupBy(of).agg(
        F.sum("_n").alias("of_records"),
        F.sum(F.when(again, F.col("_n")).otherwise(0)).alias(f"_n_{REPEATED}"),
        F.min(F.when(again, F.col("_first"))).alias(f"_first_{REPEATED}"),
        *[F.sum(f"_n_{name}").alias(f"_n_{name}") for name in rules],
        *[F.min(f"_first_{name}").alias(f"_first_{name}") for name in rules],
    )
    per_rule = F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(f"_n_{name}").alias("records"), F.col(f"_first_{name}").alias("first_record_no"))
        for name in (*rules, REPEATED)
    ])
    return totals.select(of, F.inline(F.filter(per_rule, lambda r: r["records"] > 0)), "of_records")


def failing_records(records: DataFrame, of: str, rules: dict[str, Column | str], key: tuple[str, ...]) -> DataFrame:
    """The records that fail, once for each rule they fail, with its name in ``rule``."""
    names = F.array_compact(F.array(*[F.when(_condition(rule), F.lit(name)) for name, rule in rules.items()]))
    repeated = records.groupBy(of, *key).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    twice = records.join(repeated, [of, *key], "left_semi")  # a NULL in the key meets nothing
    return records.withColumn("rule", F.explode(names)).unionByName(twice.withColumn("rule", F.lit(REPEATED)))


def check_version_records(versions: DataFrame, files: DataFrame, rules: dict[str, Column | str] = REPORT_RULES) -> DataFrame:
    """Per stored version and rule, how many of its records fail."""
    records = read_stored_versions(versions, files, "created_at")
    return count_failures(records, "version_id", rules, RECORD_KEY)
