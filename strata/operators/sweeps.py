"""Parameter sweeps: every setting of a sweep on the same input versions, so that results can be compared.

Tasks that read the same version with the same setting share one evaluation: the analysis gets each version's records
once, with the distinct settings to try on it, and its results are looked up for every task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.materialize import materialize
from strata.operators.flows import flow_tasks
from strata.operators.ingest import variant_integer
from strata.operators.landed import published_counts
from strata.operators.versions import latest_versions

VERSION = ["data_id", "version"]

# Takes the records of all versions read and the distinct (data_id, version, setting); returns results keyed by these.
SweepFunction = Callable[[DataFrame, DataFrame], DataFrame]


def sweep_tasks(flows: DataFrame) -> DataFrame:
    """The tasks (flow_id, task_no, kwargs) of the flows whose arguments are a list."""
    kind = F.schema_of_variant(F.try_parse_json("function_args"))
    return flow_tasks(flows.filter(kind.startswith("ARRAY")))


def run_sweeps(flows: DataFrame, flow_inputs: DataFrame, heads: DataFrame, landed: DataFrame, files: DataFrame,
               setting: Column, name: str, fn: SweepFunction) -> DataFrame:
    """Run ``fn`` for every task of every sweep: one row per task and input, with the results or NULLs.

    ``setting`` draws from ``kwargs`` what the analysis depends on and becomes the column ``name``.  An input stands for
    its pinned version, else for the newest in ``heads``.  ``landed`` are the versions whose files were kept.
    """
    newest = latest_versions(heads, []).select("data_id", F.col("version").alias("_head"))
    inputs = flow_inputs.join(newest, "data_id", "left").select(
        "flow_id", "alias", "data_id", F.coalesce("pinned_version", "_head").alias("version")
    )
    tasks = materialize(sweep_tasks(flows).select("flow_id", "task_no", setting.alias(name)).join(inputs, "flow_id"))
    settings = tasks.select(*VERSION, name).filter(F.col(name).isNotNull()).distinct()
    wanted = landed.join(settings.select(*VERSION).distinct(), VERSION, "left_semi")
    results = fn(published_counts(wanted, files), settings)
    return tasks.join(results, [*VERSION, name], "left").select(
        "flow_id", "task_no", "alias", *VERSION, name, *[c for c in results.columns if c not in (*VERSION, name)]
    )


def window_days(kwargs: Column) -> Column:
    """The ``window`` of a task's arguments, a whole number of days from 1, else NULL."""
    days = variant_integer(F.try_parse_json(kwargs), "$.window")
    return F.when(days >= 1, days)


def peaks(records: DataFrame, settings: DataFrame) -> DataFrame:
    """The greatest sum of cases over ``window`` days up to a reported day, and the first day that reaches it.

    Each day's cases enter the running sum on that day and leave it ``window`` days later, so one ordered pass over at
    most two rows a day serves any length of window.
    """
    days = records.groupBy(*VERSION, F.unix_date("report_date").cast("bigint").alias("day")).agg(
        F.coalesce(F.sum("cases"), F.lit(0)).alias("cases"), F.count("cases").alias("known")
    )
    # no two dates lie further apart than this, so longer windows give the same sums
    length = F.least("window", F.lit(1 << 32))
    key = [*VERSION, "window"]
    steps = days.join(settings, VERSION).select(*key, F.inline(F.array(
        F.struct(F.col("day").alias("day"), F.col("cases").alias("cases"), F.col("known").alias("known"), F.lit(True).alias("reported")),
        F.struct((F.col("day") + length).alias("day"), (-F.col("cases")).alias("cases"), (-F.col("known")).alias("known"),
                 F.lit(False).alias("reported")),
    ))).groupBy(*key, "day").agg(
        F.sum("cases").alias("cases"), F.sum("known").alias("known"), F.max("reported").alias("reported")
    )
    so_far = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = steps.select(*key, "day", "reported", F.sum("cases").over(so_far).alias("total"), F.sum("known").over(so_far).alias("known"))
    best = sums.filter("reported AND known > 0").groupBy(*key).agg(
        F.max(F.struct("total", (-F.col("day")).alias("before"))).alias("p")
    )
    return best.select(*key, F.col("p.total").alias("peak_cases"),
                       F.date_from_unix_date((-F.col("p.before")).cast("int")).alias("peak_date"))
