"""Change-only versioning: flag changed payloads, number them, find heads.

A dataset's history is the ordered list of its stored versions; its *head* is
the highest-numbered one.  New payload descriptors (poll observations, accepted
fetches, analysis outputs) are compared in arrival order with the checksum just
before them — the head's for the first one — and only the ones that differ
become versions, numbered gap-free after the head.

Skew: one dataset may hold a third of all arrivals, so above one bucket of
arrivals the ordered scan is not done in one window partition per dataset.
Arrivals are cut into buckets of consecutive positions (``data_id``,
``bucket``), each bucket is scanned by its own window task, and a small second
window over per-bucket summaries carries the last checksum and the running
change count from bucket to bucket.  The stored
head enters the same scan as a marker row (a union, not a join).  Copies of
an arrival are collapsed by a partial aggregate first, and a batch small
enough for one bucket (incremental polls) is scanned in a single window pass
per dataset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import default_encoding, uuid_text

# Rows per bucket of the ordered scan; bounds the work of one window task.
ROWS_PER_BUCKET = 1 << 20

_ROW, _HEAD = 0, 1


def latest_versions(versions: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """The head of every dataset: highest version, then highest seq, then highest version_id.

    A max over a struct is a partial (map-side) aggregate, so a dataset with a
    long history costs one row per task before the shuffle.  ``cols`` limits
    the head's other columns to those the caller reads (all by default), so the
    scan reads only them.
    """
    if cols is None:
        cols = [c for c in versions.columns if c not in ("data_id", "version", "seq", "version_id")]
    best = F.max(F.struct("version", "seq", "version_id", *cols)).alias("h")
    return versions.groupBy("data_id").agg(best).select("data_id", "h.*").select(
        "data_id", "version", "version_id", "seq", *cols
    )


def stored_heads(versions: DataFrame) -> DataFrame:
    """Per dataset: head version and checksum, head time, and the highest stored seq."""
    return versions.groupBy("data_id").agg(
        F.max(F.struct("version", "seq", "version_id", "checksum", "created_at")).alias("h"),
        F.max("seq").alias("stored_seq"),
    ).select(
        "data_id",
        F.col("h.version").alias("head_version"),
        F.col("h.checksum").alias("head_checksum"),
        F.col("h.created_at").alias("head_created_at"),
        F.col("h.version_id").alias("head_version_id"),
        "stored_seq",
    )


def sequence_changes(
    rows: DataFrame,
    heads: DataFrame,
    position: str,
    tiebreak: str | None = None,
    skip_stored: bool = True,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Compare each arrival with the one before it in its dataset and number the changes.

    ``rows`` has ``data_id``, ``checksum``, a bigint ``position`` (arrival order)
    and, optionally, a ``tiebreak`` column completing the order.  Rows equal in
    (data_id, position, tiebreak) are replays and count once.  ``heads`` is
    :func:`stored_heads`.  With ``skip_stored`` the rows at or below the stored
    seq are dropped; otherwise every row comes after the head.

    Returns the distinct new rows with ``prev_checksum``, ``changed`` (null-safe
    difference; a NULL with nothing before it is unchanged) and ``version``: the
    head plus the changes so far, so a changed row carries its new number and an
    unchanged row the number it repeats (NULL when there is nothing to repeat).
    """
    tb = F.col(tiebreak) if tiebreak else F.lit(None).cast("string")
    payload = [c for c in rows.columns if c not in ("data_id", "checksum", position, tiebreak)]
    # Replays are whole-row copies.  Collapse them first: the aggregate is
    # partial, so even a group of copies holding a large share of all rows
    # leaves one row per task before the shuffle, and no window task ever
    # receives the copies of one arrival.
    rows = rows.dropDuplicates(["data_id", position] + ([tiebreak] if tiebreak else []))
    arrivals = rows.select(
        "data_id", "checksum", F.col(position).cast("long").alias("_pos"), tb.cast("string").alias("_tb"),
        F.lit(_ROW).alias("_kind"), F.lit(None).cast("int").alias("_head_version"), *payload,
    )
    marker_pos = F.col("stored_seq") if skip_stored else F.lit(None).cast("long")
    markers = heads.select(
        "data_id", F.col("head_checksum").alias("checksum"), marker_pos.cast("long").alias("_pos"),
        F.lit(None).cast("string").alias("_tb"), F.lit(_HEAD).alias("_kind"),
        F.col("head_version").cast("int").alias("_head_version"),
    )
    both = arrivals.unionByName(markers, allowMissingColumns=True)
    # markers without a position sort before every bucket of arrivals
    before_all = -(1 << 62)
    # positions are whole numbers, each once per dataset and tiebreak, so a bucket's width bounds its rows
    bucket = F.coalesce(F.floor(F.col("_pos") / F.lit(rows_per_bucket)), F.lit(before_all))
    both = both.withColumn("_bucket", bucket)

    order = [F.col("_pos").asc_nulls_first(), F.col("_kind"), F.col("_tb").asc_nulls_first()]
    w = Window.partitionBy("data_id", "_bucket").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prev_key = F.lag(F.struct("_pos", "_tb", "_kind")).over(w)
    scanned = both.select(
        "*",
        prev_key.isNull().alias("_first"),
        (
            (F.col("_kind") == _ROW) & (prev_key["_kind"] == _ROW) & prev_key["_pos"].eqNullSafe(F.col("_pos"))
            & prev_key["_tb"].eqNullSafe(F.col("_tb"))
        ).alias("_replay"),
        F.lag("checksum").over(w).alias("_prev_local"),
        F.max("_kind").over(whole).alias("_marker_here"),
        F.max("_kind").over(upto).alias("_marker_seen"),
    )
    eligible = (F.col("_kind") == _ROW) & ((F.col("_marker_here") == 0) | (F.col("_marker_seen") == 1))
    local_change = eligible & ~F.col("_first") & ~F.col("checksum").eqNullSafe(F.col("_prev_local"))
    scanned = scanned.select(
        "*",
        eligible.alias("_eligible"),
        local_change.alias("_local_change"),
        F.sum(local_change.cast("int")).over(upto).alias("_run_local"),
    )

    ordinal = F.struct("_pos", "_kind", "_tb")
    summary = scanned.groupBy("data_id", "_bucket").agg(
        F.min_by("checksum", ordinal).alias("_first_ck"),
        F.max_by("checksum", ordinal).alias("_last_ck"),
        F.max(F.when(F.col("_first"), F.col("_eligible"))).alias("_first_eligible"),
        F.sum(F.col("_local_change").cast("int")).alias("_local_changes"),
        F.max("_kind").alias("_has_marker"),
        F.max("_head_version").alias("_hv"),
    )
    per_key = Window.partitionBy("data_id")
    w2 = per_key.orderBy("_bucket")
    marker_bucket = F.max(F.when(F.col("_has_marker") == 1, F.col("_bucket"))).over(per_key)
    summary = summary.select(
        "*",
        marker_bucket.alias("_marker_bucket"),
        F.coalesce(F.max("_hv").over(per_key), F.lit(0)).alias("_base"),
        F.lag("_last_ck").over(w2).alias("_carry"),
    )
    live = F.col("_marker_bucket").isNull() | (F.col("_bucket") >= F.col("_marker_bucket"))
    first_change = F.col("_first_eligible") & live & ~F.col("_first_ck").eqNullSafe(F.col("_carry"))
    summary = summary.select(
        "*", F.coalesce(first_change, F.lit(False)).alias("_first_change"), live.alias("_live")
    ).select(
        "*",
        F.when(F.col("_live"), F.col("_local_changes") + F.col("_first_change").cast("int"))
        .otherwise(0)
        .alias("_bucket_changes"),
    )
    summary = summary.select(
        "data_id", "_bucket", "_carry", "_first_change", "_base", "_live",
        F.coalesce(
            F.sum("_bucket_changes").over(w2.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
    ).filter("_live")

    kept = scanned.filter(F.col("_eligible") & ~F.col("_replay"))
    joined = kept.join(summary, ["data_id", "_bucket"], "inner")
    total = (
        F.col("_base") + F.col("_before") + F.col("_first_change").cast("int") + F.col("_run_local")
    )
    return joined.select(
        "data_id",
        F.col("_pos").alias(position),
        *([F.col("_tb").alias(tiebreak)] if tiebreak else []),
        "checksum",
        F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev_local")).alias("prev_checksum"),
        F.when(F.col("_first"), F.col("_first_change")).otherwise(F.col("_local_change")).alias("changed"),
        F.when(total > 0, total).cast("int").alias("version"),
        *payload,
    )


def observation_changes(versions: DataFrame, observations: DataFrame, **kw) -> DataFrame:
    """Distinct new poll observations (above the stored seq) with changed flag and version."""
    return sequence_changes(observations, stored_heads(versions), "seq", **kw)


def flag_changes(versions: DataFrame, observations: DataFrame, **kw) -> DataFrame:
    """Each new observation marked changed or unchanged against the checksum just before it."""
    return observation_changes(versions, observations, **kw).select(
        "data_id", "seq", "checksum", "prev_checksum", "changed"
    )


def number_versions(versions: DataFrame, observations: DataFrame, **kw) -> DataFrame:
    """The version each new observation creates (changed) or repeats (unchanged)."""
    return observation_changes(versions, observations, **kw).select("data_id", "seq", "changed", "version")


def version_id_for(data_id: Column | str, *order: Column | str) -> Column:
    """Repeatable version id: the same dataset and arrival always give the same id."""
    return uuid_text(data_id, *order)


def commit_observations(versions: DataFrame, observations: DataFrame, **kw) -> DataFrame:
    """New versions made by the poll log, numbered after each dataset's stored head.

    Rows equal in (data_id, seq) are replays; rows at or below the stored seq
    are skipped.  ``created_at`` falls back to ``received_at``, ``file_type`` is
    the observed format, ``encoding`` defaults to utf-8.  Any split of the log
    by seq gives the same rows, so appending batch after batch equals one commit.
    """
    changes = observation_changes(versions, observations, **kw).filter("changed")
    return changes.select(
        "data_id", "version", "seq", "checksum",
        F.coalesce("created_at", "received_at").alias("created_at"),
        "file_name",
        F.col("file_format").alias("file_type"),
        "size",
        default_encoding(F.col("encoding")).alias("encoding"),
    )


def as_version_rows(new_versions: DataFrame) -> DataFrame:
    """New versions in the stored ``versions`` layout, with repeatable ids."""
    return new_versions.select(
        version_id_for("data_id", "seq").alias("version_id"), "data_id", "version", "seq", "checksum",
        "created_at", "file_name", "file_type", "size", "encoding",
    )


def arrival_seq(new_versions: DataFrame, versions: DataFrame) -> DataFrame:
    """Replace ``seq`` of new versions by positions after the dataset's stored arrivals.

    Versions made by fetches or runs carry ids from another number space; the
    stored history needs ``seq`` to grow with the version number, so a new
    version gets the stored maximum plus its distance from the stored head.
    """
    heads = stored_heads(versions).select("data_id", "head_version", "stored_seq")
    return new_versions.join(heads, "data_id", "left").withColumn(
        "seq",
        (F.coalesce("stored_seq", F.lit(0)) + (F.col("version") - F.coalesce("head_version", F.lit(0)))).cast("long"),
    ).drop("head_version", "stored_seq")


def unchanged_observations(versions: DataFrame, observations: DataFrame, **kw) -> DataFrame:
    """New observations that repeat the content before them, with the version they repeat."""
    return observation_changes(versions, observations, **kw).filter(~F.col("changed")).select(
        "data_id", "seq", "checksum", "version"
    )


def changed_datasets(versions: DataFrame, observations: DataFrame, **kw) -> DataFrame:
    """Datasets the poll batch gives at least one new version."""
    return commit_observations(versions, observations, **kw).select("data_id").distinct()


def unchanged_poll_rate(versions: DataFrame, observations: DataFrame, **kw) -> DataFrame:
    """Per source: distinct new polls, how many made a version, and the share that did not."""
    return (
        observation_changes(versions, observations, **kw)
        .groupBy("data_id")
        .agg(F.count(F.lit(1)).alias("polls"), F.count_if("changed").alias("changes"))
        .select(
            "data_id", "polls", "changes",
            ((F.col("polls") - F.col("changes")) / F.col("polls")).cast("double").alias("unchanged_rate"),
        )
    )


def late_observations(versions: DataFrame, observations: DataFrame) -> DataFrame:
    """Distinct observations created before their dataset's stored head time.

    The join to heads is on data_id, one head row per dataset; adaptive
    execution splits the hot dataset's partition (skew join) or broadcasts the
    heads when their measured size allows.
    """
    heads = stored_heads(versions).select("data_id", "head_created_at").filter(
        F.col("head_created_at").isNotNull()
    )
    obs = observations.filter(F.col("created_at").isNotNull()).select("data_id", "seq", "created_at")
    # copies collapse map-side before the join's shuffle
    obs = obs.dropDuplicates(["data_id", "seq"])
    late = obs.join(heads, "data_id").filter(F.col("created_at") < F.col("head_created_at"))
    return late.select(
        "data_id", "seq", "created_at", "head_created_at",
        F.floor((F.unix_micros("head_created_at") - F.unix_micros("created_at")) / 1_000_000).cast("long").alias(
            "lag_seconds"
        ),
    )


def pair_with_next(rows: DataFrame, key: str, order: str, values: list[str], bucket_width: int = 1 << 16) -> DataFrame:
    """Each row with the ``values`` of the next row of its ``key`` in ``order`` (``next_`` prefixed).

    Skew-safe: rows are cut into buckets of ``bucket_width`` consecutive order
    values, each bucket is ordered by its own window task, and the last row of
    a bucket is paired with the first row of the next non-empty bucket through
    a small per-bucket summary.  No key's rows ever have to sit in one task.
    """
    b = F.floor(F.col(order) / F.lit(bucket_width)).cast("long")
    df = rows.select(key, order, *values, b.alias("_b"))
    w = Window.partitionBy(key, "_b").orderBy(order)
    inner = df.select("*", *[F.lead(v).over(w).alias("next_" + v) for v in values], F.lead(order).over(w).alias("_nxt"))
    firsts = df.groupBy(key, "_b").agg(F.min_by(F.struct(order, *values), F.col(order)).alias("_first"))
    wb = Window.partitionBy(key).orderBy("_b")
    firsts = firsts.select(key, "_b", F.lead("_first").over(wb).alias("_next_first"))
    tail = inner.filter(F.col("_nxt").isNull()).drop(*["next_" + v for v in values], "_nxt").join(firsts, [key, "_b"])
    tail = tail.filter(F.col("_next_first").isNotNull()).select(
        key, order, *values, *[F.col("_next_first." + v).alias("next_" + v) for v in values]
    )
    head = inner.filter(F.col("_nxt").isNotNull()).select(key, order, *values, *["next_" + v for v in values])
    return head.unionByName(tail)


def change_intervals(versions: DataFrame) -> DataFrame:
    """Gaps in seconds between creation times of consecutive stored versions (by version number)."""
    # one row per (data_id, version): highest seq when a number repeats
    v = versions.groupBy("data_id", "version").agg(F.max_by("created_at", "seq").alias("created_at"))
    pairs = pair_with_next(v, "data_id", "version", ["created_at"]).filter(
        F.col("created_at").isNotNull() & F.col("next_created_at").isNotNull()
    )
    gap = (F.unix_micros("next_created_at") - F.unix_micros("created_at")) / F.lit(1_000_000.0)
    return pairs.groupBy("data_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.min(gap).alias("min_gap"), F.max(gap).alias("max_gap"),
        F.avg(gap).alias("mean_gap"),
    )


def version_churn_daily(versions: DataFrame) -> DataFrame:
    """New stored versions per dataset and UTC calendar day."""
    return (
        versions.filter(F.col("created_at").isNotNull())
        .groupBy("data_id", F.to_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("versions"), F.min("version").alias("first_version"),
             F.max("version").alias("last_version"))
    )


def duplicate_content_across_datasets(versions: DataFrame) -> DataFrame:
    """Checksums stored by versions of two or more datasets.

    Pre-aggregated on (checksum, data_id) first, so the per-checksum list is
    bounded by the number of datasets holding it, never by version rows.
    """
    per_pair = versions.filter(F.col("checksum").isNotNull()).groupBy("checksum", "data_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_pair.groupBy("checksum")
        .agg(F.count(F.lit(1)).alias("datasets"), F.array_sort(F.collect_list("data_id")).alias("data_ids"),
             F.sum("n").alias("versions"))
        .filter(F.col("datasets") >= 2)
    )


# The change rule stated in SQL, run by the tests in DuckDB as an independent check.
NEW_OBSERVATIONS_SQL = """
WITH o AS (SELECT DISTINCT ON (data_id, seq) * FROM observations ORDER BY data_id, seq),
heads AS (SELECT data_id, version AS head_v, checksum AS head_ck FROM (
  SELECT *, row_number() OVER (PARTITION BY data_id ORDER BY version DESC, seq DESC, version_id DESC) rn FROM versions)
  WHERE rn = 1),
stored AS (SELECT data_id, max(seq) AS stored_seq FROM versions GROUP BY data_id),
n AS (SELECT o.*, h.head_v, h.head_ck FROM o LEFT JOIN heads h USING (data_id) LEFT JOIN stored s USING (data_id)
      WHERE s.stored_seq IS NULL OR o.seq > s.stored_seq),
f AS (SELECT *, CASE WHEN row_number() OVER w = 1 THEN head_ck ELSE lag(checksum) OVER w END AS prev_checksum
      FROM n WINDOW w AS (PARTITION BY data_id ORDER BY seq)),
c AS (SELECT *, checksum IS DISTINCT FROM prev_checksum AS changed FROM f),
v AS (SELECT *, coalesce(head_v, 0) + sum(CAST(changed AS INT)) OVER (PARTITION BY data_id ORDER BY seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total FROM c)
SELECT *, CAST(CASE WHEN total > 0 THEN total END AS INT) AS new_version FROM v
"""

FLAG_CHANGES_SQL = f"SELECT data_id, seq, checksum, prev_checksum, changed FROM ({NEW_OBSERVATIONS_SQL})"

NUMBER_VERSIONS_SQL = f"SELECT data_id, seq, changed, new_version AS version FROM ({NEW_OBSERVATIONS_SQL})"

COMMIT_OBSERVATIONS_SQL = f"""
SELECT data_id, new_version AS version, seq, checksum, coalesce(created_at, received_at) AS created_at, file_name,
       file_format AS file_type, size, coalesce(encoding, 'utf-8') AS encoding
FROM ({NEW_OBSERVATIONS_SQL}) WHERE changed
"""

UNCHANGED_POLL_RATE_SQL = f"""
SELECT data_id, count(*) AS polls, count(*) FILTER (WHERE changed) AS changes,
       CAST(count(*) - count(*) FILTER (WHERE changed) AS DOUBLE) / count(*) AS unchanged_rate
FROM ({NEW_OBSERVATIONS_SQL}) GROUP BY data_id
"""

LATE_OBSERVATIONS_SQL = """
WITH heads AS (SELECT data_id, created_at AS head_created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY data_id ORDER BY version DESC, seq DESC, version_id DESC) rn FROM versions)
  WHERE rn = 1),
o AS (SELECT DISTINCT data_id, seq, created_at FROM observations WHERE created_at IS NOT NULL)
SELECT o.data_id, o.seq, o.created_at, h.head_created_at,
       CAST(floor((epoch_us(h.head_created_at) - epoch_us(o.created_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM o JOIN heads h USING (data_id) WHERE o.created_at < h.head_created_at
"""

CHANGE_INTERVALS_SQL = """
WITH v AS (SELECT data_id, version, arg_max(created_at, seq) AS created_at FROM versions GROUP BY data_id, version),
n AS (SELECT data_id, created_at, lead(created_at) OVER (PARTITION BY data_id ORDER BY version) AS next_at FROM v),
p AS (SELECT data_id, (epoch_us(next_at) - epoch_us(created_at)) / 1e6 AS gap
      FROM n WHERE created_at IS NOT NULL AND next_at IS NOT NULL)
SELECT data_id, count(*) AS pairs, min(gap) AS min_gap, max(gap) AS max_gap, avg(gap) AS mean_gap FROM p GROUP BY data_id
"""

VERSION_CHURN_DAILY_SQL = """
SELECT data_id, CAST(created_at AS DATE) AS day, count(*) AS versions, min(version) AS first_version,
       max(version) AS last_version
FROM versions WHERE created_at IS NOT NULL GROUP BY data_id, CAST(created_at AS DATE)
"""

DEPENDENT_FLOWS_SQL = f"""
WITH changed AS (SELECT DISTINCT data_id FROM ({COMMIT_OBSERVATIONS_SQL}))
SELECT flow_id, list(DISTINCT data_id ORDER BY data_id) AS changed_inputs
FROM flow_inputs WHERE data_id IN (SELECT data_id FROM changed) GROUP BY flow_id
"""
