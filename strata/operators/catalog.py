"""The dataset catalog: summaries, version lookups, listings, tags and clean-up reports.

Every function here is a set operation over whole tables.  Child rows
(versions, tags, edges) are aggregated on their own key before they meet the
parent table, so no join multiplies rows and every aggregate is partial
(map-side) before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import name_key, tag_key, uuid_text
from strata.operators.versions import latest_versions

DATASET_FIELDS = ["data_id", "name", "url", "collection_uuid", "collection_url", "description"]

# Default listing page size.
PER_PAGE = 15


def version_counts(versions: DataFrame) -> DataFrame:
    """Number of stored versions per dataset (partial aggregate, skew-safe)."""
    return versions.groupBy("data_id").agg(F.count(F.lit(1)).alias("available_versions"))


def dataset_summary(datasets: DataFrame, versions: DataFrame) -> DataFrame:
    """Every catalog dataset with its fields and number of available versions (0 when none)."""
    counts = version_counts(versions)
    return datasets.select(*DATASET_FIELDS).join(counts, "data_id", "left").select(
        *DATASET_FIELDS, F.coalesce("available_versions", F.lit(0)).cast("bigint").alias("available_versions")
    )


def summary_struct(prefix: str = "") -> Column:
    """The dataset summary columns as one struct (for nesting in records)."""
    cols = DATASET_FIELDS + ["available_versions"]
    return F.struct(*[F.col(prefix + c).alias(c) for c in cols])


def version_records(versions: DataFrame, datasets: DataFrame) -> DataFrame:
    """Each stored version with its nested dataset summary and its file (NULL when it has none)."""
    summary = dataset_summary(datasets, versions)
    nested = summary.select("data_id", summary_struct().alias("dataset"), F.col("collection_url").alias("_coll"))
    file = F.when(
        F.col("file_name").isNotNull(),
        F.struct(
            "file_name", F.col("_coll").alias("collection_url"), "file_type", "size",
            F.coalesce("encoding", F.lit("utf-8")).alias("encoding"),
        ),
    )
    return versions.join(nested, "data_id", "left").select(
        "version_id", "data_id", "version", "checksum", "created_at", "dataset", file.alias("file")
    )


def unique_versions(versions: DataFrame, cols: tuple[str, ...] = ("version_id", "file_name", "encoding")) -> DataFrame:
    """One row per (data_id, version) with ``seq`` and ``cols``: the highest seq when a number repeats."""
    best = F.max(F.struct("seq", *cols)).alias("r")
    return versions.groupBy("data_id", "version").agg(best).select("data_id", "version", "r.*")


def resolve(requests: DataFrame, versions: DataFrame, requested: str) -> DataFrame:
    """Resolve ``requested`` (a version number, NULL for the head) of ``requests.data_id``.

    Adds ``version`` (the number, or the head's), ``found`` and the matched
    version's columns prefixed ``v_``.  Heads and the exact-version lookup are
    two joins on small, de-duplicated sides; the request side is never grouped.
    """
    uniq = unique_versions(versions)
    # heads come from the per-version rows, so the versions table is aggregated once
    heads = uniq.groupBy("data_id").agg(F.max("version").alias("_head"))
    exact = uniq.select(
        "data_id", "version", *[F.col(c).alias("v_" + c) for c in ("seq", "version_id", "file_name", "encoding")],
        F.lit(True).alias("_hit"),
    )
    with_head = requests.join(heads, "data_id", "left").withColumn(
        "version", F.coalesce(F.col(requested), F.col("_head"))
    )
    return with_head.join(exact, ["data_id", "version"], "left").withColumn(
        "found", F.coalesce(F.col("_hit"), F.lit(False))
    ).drop("_hit", "_head")


def requested_versions(task_results: DataFrame) -> DataFrame:
    """Distinct (id, version) pairs asked for by the input maps of returned runs."""
    entries = task_results.select(F.explode("input_data").alias("alias", "ref"))
    return entries.select(F.col("ref.id").alias("data_id"), F.col("ref.version").alias("requested_version")).distinct()


def version_at(task_results: DataFrame, versions: DataFrame) -> DataFrame:
    """Each version a run asked for: the named one, or the head when no number is given."""
    res = resolve(requested_versions(task_results), versions, "requested_version")
    return res.select(
        "data_id", "requested_version", F.col("version").cast("int"), "found",
        F.when(F.col("found"), F.col("v_version_id")).alias("version_id"),
        F.when(F.col("found"), F.col("v_file_name")).alias("file_name"),
    )


def resolve_inputs(flow_inputs: DataFrame, versions: DataFrame) -> DataFrame:
    """Every flow input resolved to a concrete version (pinned, or the head) with its file metadata."""
    res = resolve(flow_inputs, versions, "pinned_version")
    enc = F.when(F.col("v_file_name").isNotNull(), F.coalesce("v_encoding", F.lit("utf-8"))).otherwise(
        F.col("v_encoding")
    )
    return res.select(
        "flow_id", "alias", "data_id", "pinned_version", F.col("version").cast("int"), "found",
        F.when(F.col("found"), F.col("v_file_name")).alias("file_name"),
        F.when(F.col("found"), enc).alias("encoding"),
    )


def version_history(versions: DataFrame, flow_inputs: DataFrame) -> DataFrame:
    """All stored versions, ascending, of every dataset that some flow reads."""
    read = flow_inputs.select("data_id").distinct()
    return (
        versions.join(read, "data_id", "left_semi")
        .select("version_id", "data_id", "version", "checksum", "created_at", "file_name")
        .orderBy("data_id", "version", "version_id")
    )


def page(table: DataFrame, key: str, page_no: int = 1, per_page: int = PER_PAGE) -> DataFrame:
    """One listing page by ``key`` descending; page 0 means page 1, a page past the end is empty.

    Planned as a per-partition top-k (TakeOrderedAndProject), never a full sort.
    """
    page_no = max(int(page_no), 1)
    return table.orderBy(F.col(key).desc()).offset((page_no - 1) * per_page).limit(per_page)


def page_datasets(datasets: DataFrame, versions: DataFrame, page_no: int = 1, per_page: int = PER_PAGE) -> DataFrame:
    """A page of dataset summaries; only the page's datasets are counted."""
    top = page(datasets.select(*DATASET_FIELDS), "data_id", page_no, per_page)
    counted = versions.join(top.select("data_id"), "data_id", "left_semi")
    return dataset_summary(top, counted)


def page_flows(flows: DataFrame, page_no: int = 1, per_page: int = PER_PAGE) -> DataFrame:
    """A page of registered flows by flow_id descending."""
    cols = ["flow_id", "function_id", "policy", "timer", "last_executed", "user_endpoint"]
    return page(flows.select(*cols), "flow_id", page_no, per_page)


def page_runs(task_results: DataFrame, page_no: int = 1, per_page: int = PER_PAGE) -> DataFrame:
    """A page of returned runs; repeated deliveries of a run count once (copies are whole-row equal)."""
    runs = task_results.select("run_id", "flow_id", "status", "submitted_at", "completed_at")
    return page(runs.dropDuplicates(["run_id"]), "run_id", page_no, per_page)


def tag_datasets(tag_links: DataFrame) -> DataFrame:
    """Distinct (data_id, tag_id) links with the tag's name and counts from either side."""
    links = tag_links.dropDuplicates(["data_id", "tag_id"]).select("data_id", "tag_id", "tag")
    per_tag = links.groupBy("tag_id").agg(F.count(F.lit(1)).alias("n_datasets_with_tag"))
    per_ds = links.groupBy("data_id").agg(F.count(F.lit(1)).alias("n_tags_on_dataset"))
    return links.join(per_tag, "tag_id").join(per_ds, "data_id").select(
        "data_id", "tag_id", "tag", "n_datasets_with_tag", "n_tags_on_dataset"
    )


def new_tag_links(stored: DataFrame, additions: DataFrame) -> DataFrame:
    """Links of ``additions`` not yet stored, each once (for an append)."""
    fresh = additions.dropDuplicates(["data_id", "tag_id"])
    return fresh.join(stored.select("data_id", "tag_id"), ["data_id", "tag_id"], "left_anti")


def datasets_by_tag(tag_links: DataFrame) -> DataFrame:
    """Each tag name, ignoring case and padding, with its tag ids and number of labelled datasets."""
    keyed = tag_links.filter(F.col("tag").isNotNull()).select(tag_key(F.col("tag")).alias("tag_key"), "tag_id", "data_id")
    ids = keyed.select("tag_key", "tag_id").distinct().groupBy("tag_key").agg(
        F.array_sort(F.collect_list("tag_id")).alias("tag_ids")
    )
    counts = keyed.select("tag_key", "data_id").distinct().groupBy("tag_key").agg(F.count(F.lit(1)).alias("datasets"))
    return ids.join(counts, "tag_key").select("tag_key", "tag_ids", "datasets")


def dataset_name_duplicates(datasets: DataFrame) -> DataFrame:
    """Datasets whose names are equal apart from case and white space."""
    keyed = datasets.filter(F.col("name").isNotNull()).select(name_key(F.col("name")).alias("name_key"), "data_id")
    return (
        keyed.groupBy("name_key")
        .agg(F.count(F.lit(1)).alias("datasets"), F.array_sort(F.collect_list("data_id")).alias("data_ids"))
        .filter(F.col("datasets") >= 2)
    )


def referenced_ids(**tables: DataFrame) -> DataFrame:
    """(data_id, table) for every dataset id referenced by the given tables, distinct per table."""
    parts = []
    for name, df in tables.items():
        if name == "task_results":
            ids = df.select(F.explode(F.map_values("input_data")).alias("r")).select(F.col("r.id").alias("data_id"))
            ids = ids.unionByName(
                df.select(F.explode(F.map_values("output_data")).alias("r")).select(F.col("r.id").alias("data_id"))
            )
        else:
            ids = df.select("data_id")
        parts.append(ids.filter(F.col("data_id").isNotNull()).distinct().withColumn("table", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lookup_referenced_datasets(datasets: DataFrame, **tables: DataFrame) -> DataFrame:
    """Every referenced dataset id, where it is referenced, and whether the catalog has it."""
    refs = referenced_ids(**tables).groupBy("data_id").agg(
        F.array_sort(F.collect_set("table")).alias("referenced_in")
    )
    known = datasets.select("data_id").withColumn("_hit", F.lit(True))
    return refs.join(known, "data_id", "left").select(
        "data_id", "referenced_in", F.coalesce("_hit", F.lit(False)).alias("found")
    )


def lookup(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``table`` for the given keys, with a ``found`` flag for misses."""
    hit = table.withColumn("found", F.lit(True))
    return keys.select(key).distinct().join(hit, key, "left").withColumn(
        "found", F.coalesce("found", F.lit(False))
    )


def dataset_links(datasets: DataFrame, flow_inputs: DataFrame, flow_outputs: DataFrame) -> DataFrame:
    """Producing and consuming flows of each catalog dataset, and its first (lowest) producer."""
    prod = flow_outputs.select("data_id", "flow_id").distinct().groupBy("data_id").agg(
        F.array_sort(F.collect_list("flow_id")).alias("producers")
    )
    cons = flow_inputs.select("data_id", "flow_id").distinct().groupBy("data_id").agg(
        F.array_sort(F.collect_list("flow_id")).alias("consumers")
    )
    out = datasets.select("data_id").join(prod, "data_id", "left").join(cons, "data_id", "left")
    producers = F.coalesce("producers", F.array().cast("array<string>"))
    return out.select(
        "data_id", producers.alias("producers"),
        F.coalesce("consumers", F.array().cast("array<string>")).alias("consumers"),
        F.try_element_at(producers, F.lit(1)).alias("first_producer"),
    )


def first_producers(flow_outputs: DataFrame) -> DataFrame:
    """Lowest producing flow_id per dataset."""
    return flow_outputs.groupBy("data_id").agg(F.min("flow_id").alias("created_by"))


def stale_sources(datasets: DataFrame, versions: DataFrame, as_of, max_age_days: int = 90) -> DataFrame:
    """Polled sources whose head is older than ``max_age_days`` before ``as_of``, or that have no head time."""
    as_of = F.lit(as_of).cast("timestamp")
    heads = latest_versions(versions, ["created_at"]).select(
        "data_id", F.col("version").alias("head_version"), F.col("created_at").alias("head_created_at")
    )
    sources = datasets.filter(F.col("url").isNotNull()).select("data_id", "url")
    cutoff = as_of - F.expr(f"INTERVAL {int(max_age_days)} DAYS")
    age = F.floor((F.unix_micros(as_of) - F.unix_micros("head_created_at")) / F.lit(86_400_000_000)).cast("bigint")
    return (
        sources.join(heads, "data_id", "left")
        .filter(F.col("head_created_at").isNull() | (F.col("head_created_at") < cutoff))
        .select("data_id", "url", "head_version", "head_created_at", age.alias("age_days"))
    )


REQUIRED_DATASET_FIELDS = ["name", "collection_uuid", "collection_url", "description"]


def register_dataset_requests(requests: DataFrame) -> DataFrame:
    """Validate registration requests; accepted ones get a repeatable new data_id."""
    reason = F.lit(None).cast("string")
    for field in reversed(REQUIRED_DATASET_FIELDS):
        reason = F.when(F.col(field).isNull(), F.lit("missing " + field)).otherwise(reason)
    accepted = reason.isNull()
    return requests.select(
        "request_id", accepted.alias("accepted"), reason.alias("reason"),
        F.when(accepted, uuid_text(F.lit("dataset-request"), "request_id")).alias("data_id"),
        "name", "url", "collection_uuid", "collection_url", "description", "submitted_at", "tags",
    )


def requested_tags(registered: DataFrame, tag_links: DataFrame) -> DataFrame:
    """Tag links for newly registered datasets.

    A requested name reuses the id of a stored tag with exactly that name (the
    lowest such id); new names get an id derived from the name, so reruns agree.
    """
    wanted = (
        registered.filter("accepted")
        .select("data_id", F.explode_outer("tags").alias("tag"))
        .filter(F.col("tag").isNotNull() & (F.trim(F.col("tag")) != ""))
        .distinct()
    )
    known = tag_links.filter(F.col("tag").isNotNull()).groupBy("tag").agg(F.min("tag_id").alias("_known"))
    derived = (F.conv(F.substring(F.md5(F.col("tag")), 1, 7), 16, 10).cast("int") + F.lit(1_000_000_000))
    return wanted.join(known, "tag", "left").select(
        "data_id", F.coalesce("_known", derived).cast("int").alias("tag_id"), "tag"
    )


DATASET_SUMMARY_SQL = """
SELECT d.data_id, d.name, d.url, d.collection_uuid, d.collection_url, d.description,
       CAST(coalesce(v.n, 0) AS BIGINT) AS available_versions
FROM datasets d LEFT JOIN (SELECT data_id, count(*) AS n FROM versions GROUP BY data_id) v USING (data_id)
"""

LATEST_VERSIONS_SQL = """
SELECT data_id, version, version_id, seq, checksum, created_at, file_name, file_type, size, encoding
FROM (SELECT *, row_number() OVER (PARTITION BY data_id ORDER BY version DESC, seq DESC, version_id DESC) AS rn
      FROM versions) WHERE rn = 1
"""

VERSION_HISTORY_SQL = """
SELECT version_id, data_id, version, checksum, created_at, file_name FROM versions
WHERE data_id IN (SELECT data_id FROM flow_inputs)
"""

PAGE_DATASETS_SQL = """
SELECT * FROM (""" + DATASET_SUMMARY_SQL + """) ORDER BY data_id DESC LIMIT 15
"""

PAGE_FLOWS_SQL = """
SELECT flow_id, function_id, policy, timer, last_executed, user_endpoint FROM flows ORDER BY flow_id DESC LIMIT 15
"""

PAGE_RUNS_SQL = """
SELECT DISTINCT run_id, flow_id, status, submitted_at, completed_at FROM task_results
ORDER BY run_id DESC LIMIT 15
"""

TAG_DATASETS_SQL = """
WITH l AS (SELECT data_id, tag_id, any_value(tag) AS tag FROM tag_links GROUP BY data_id, tag_id)
SELECT data_id, tag_id, tag,
       count(*) OVER (PARTITION BY tag_id) AS n_datasets_with_tag,
       count(*) OVER (PARTITION BY data_id) AS n_tags_on_dataset
FROM l
"""

DATASET_LINKS_SQL = """
SELECT d.data_id,
       coalesce((SELECT list(DISTINCT o.flow_id ORDER BY o.flow_id) FROM flow_outputs o WHERE o.data_id = d.data_id), []) AS producers,
       coalesce((SELECT list(DISTINCT i.flow_id ORDER BY i.flow_id) FROM flow_inputs i WHERE i.data_id = d.data_id), []) AS consumers,
       (SELECT min(o.flow_id) FROM flow_outputs o WHERE o.data_id = d.data_id) AS first_producer
FROM datasets d
"""

VERSION_AT_SQL = """
WITH req AS (
  SELECT DISTINCT e.value.id AS data_id, e.value.version AS requested_version
  FROM (SELECT unnest(map_entries(input_data)) AS e FROM task_results WHERE input_data IS NOT NULL)
), heads AS (SELECT data_id, max(version) AS head FROM versions GROUP BY data_id),
u AS (SELECT data_id, version, arg_max(version_id, seq) AS version_id, arg_max(file_name, seq) AS file_name
      FROM versions GROUP BY data_id, version)
SELECT r.data_id, r.requested_version, CAST(coalesce(r.requested_version, h.head) AS INT) AS version,
       u.data_id IS NOT NULL AS found, u.version_id, u.file_name
FROM req r LEFT JOIN heads h ON h.data_id = r.data_id
LEFT JOIN u ON u.data_id = r.data_id AND u.version = coalesce(r.requested_version, h.head)
"""

RESOLVE_INPUTS_SQL = """
WITH heads AS (SELECT data_id, max(version) AS head FROM versions GROUP BY data_id),
u AS (SELECT data_id, version, arg_max(file_name, seq) AS file_name, arg_max(encoding, seq) AS encoding
      FROM versions GROUP BY data_id, version)
SELECT i.flow_id, i.alias, i.data_id, i.pinned_version, CAST(coalesce(i.pinned_version, h.head) AS INT) AS version,
       u.data_id IS NOT NULL AS found, u.file_name,
       CASE WHEN u.file_name IS NOT NULL THEN coalesce(u.encoding, 'utf-8') ELSE u.encoding END AS encoding
FROM flow_inputs i LEFT JOIN heads h ON h.data_id = i.data_id
LEFT JOIN u ON u.data_id = i.data_id AND u.version = coalesce(i.pinned_version, h.head)
"""

DUPLICATE_CONTENT_SQL = """
SELECT checksum, count(DISTINCT data_id) AS datasets, list(DISTINCT data_id ORDER BY data_id) AS data_ids,
       count(*) AS versions
FROM versions WHERE checksum IS NOT NULL GROUP BY checksum HAVING count(DISTINCT data_id) >= 2
"""

LOOKUP_REFERENCED_DATASETS_SQL = """
WITH refs AS (
  SELECT data_id, 'versions' AS t FROM versions UNION SELECT data_id, 'observations' FROM observations
  UNION SELECT data_id, 'payloads' FROM payloads UNION SELECT data_id, 'tag_links' FROM tag_links
  UNION SELECT data_id, 'flow_inputs' FROM flow_inputs UNION SELECT data_id, 'flow_outputs' FROM flow_outputs
  UNION SELECT unnest(map_values(input_data)).id, 'task_results' FROM task_results
  UNION SELECT unnest(map_values(output_data)).id, 'task_results' FROM task_results
)
SELECT r.data_id, list(DISTINCT r.t ORDER BY r.t) AS referenced_in,
       bool_or(d.data_id IS NOT NULL) AS found
FROM refs r LEFT JOIN datasets d ON d.data_id = r.data_id WHERE r.data_id IS NOT NULL GROUP BY r.data_id
"""

# Unicode white space as an RE2 character class (the same set as Java's \p{IsWhite_Space}).
WHITE_SPACE_RE2 = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

DATASET_NAME_DUPLICATES_SQL = f"""
WITH k AS (SELECT lower(regexp_replace(regexp_replace(name, '^{WHITE_SPACE_RE2}+|{WHITE_SPACE_RE2}+$', '', 'g'),
                 '{WHITE_SPACE_RE2}+', ' ', 'g')) AS name_key, data_id
           FROM datasets WHERE name IS NOT NULL)
SELECT name_key, count(*) AS datasets, list(data_id ORDER BY data_id) AS data_ids FROM k GROUP BY name_key HAVING count(*) >= 2
"""

DATASETS_BY_TAG_SQL = f"""
WITH k AS (SELECT lower(regexp_replace(tag, '^{WHITE_SPACE_RE2}+|{WHITE_SPACE_RE2}+$', '', 'g')) AS tag_key, tag_id, data_id
           FROM tag_links WHERE tag IS NOT NULL)
SELECT tag_key, list(DISTINCT tag_id ORDER BY tag_id) AS tag_ids, count(DISTINCT data_id) AS datasets FROM k GROUP BY tag_key
"""

STALE_SOURCES_SQL = """
WITH h AS (SELECT data_id, version AS head_version, created_at AS head_created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY data_id ORDER BY version DESC, seq DESC, version_id DESC) rn FROM versions) WHERE rn = 1)
SELECT d.data_id, d.url, h.head_version, h.head_created_at,
       CAST(floor((epoch_us(TIMESTAMP '2025-07-01 00:00:00') - epoch_us(h.head_created_at)) / 86400000000) AS BIGINT) AS age_days
FROM datasets d LEFT JOIN h USING (data_id)
WHERE d.url IS NOT NULL AND (h.head_created_at IS NULL OR h.head_created_at < TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 90 DAY)
"""

REGISTER_DATASET_REQUESTS_SQL = """
SELECT request_id,
       name IS NOT NULL AND collection_uuid IS NOT NULL AND collection_url IS NOT NULL AND description IS NOT NULL AS accepted,
       CASE WHEN name IS NULL THEN 'missing name' WHEN collection_uuid IS NULL THEN 'missing collection_uuid'
            WHEN collection_url IS NULL THEN 'missing collection_url' WHEN description IS NULL THEN 'missing description' END AS reason,
       name, url, collection_uuid, collection_url, description
FROM dataset_requests
"""

VERSION_RECORDS_SQL = """
WITH s AS (""" + DATASET_SUMMARY_SQL + """)
SELECT v.version_id, v.data_id, v.version, v.checksum, v.created_at,
       CASE WHEN s.data_id IS NOT NULL THEN {'data_id': s.data_id, 'name': s.name, 'url': s.url,
            'collection_uuid': s.collection_uuid, 'collection_url': s.collection_url, 'description': s.description,
            'available_versions': s.available_versions} END AS dataset,
       CASE WHEN v.file_name IS NOT NULL THEN {'file_name': v.file_name, 'collection_url': s.collection_url,
            'file_type': v.file_type, 'size': v.size, 'encoding': coalesce(v.encoding, 'utf-8')} END AS file
FROM versions v LEFT JOIN s USING (data_id)
"""

CURRENT_CATALOG_SQL_TEMPLATE = """
WITH h AS (SELECT data_id, version, seq, checksum, created_at FROM versions
           UNION ALL SELECT data_id, version, seq, checksum, created_at FROM ({commit})),
c AS (SELECT data_id, count(*) AS n FROM h GROUP BY data_id),
top AS (SELECT data_id, version AS head_version, checksum AS head_checksum, created_at AS head_created_at FROM (
        SELECT *, row_number() OVER (PARTITION BY data_id ORDER BY version DESC, seq DESC) rn FROM h) WHERE rn = 1)
SELECT d.data_id, d.name, d.url, d.collection_uuid, d.collection_url, d.description,
       CAST(coalesce(c.n, 0) AS BIGINT) AS available_versions, t.head_version, t.head_checksum, t.head_created_at
FROM datasets d LEFT JOIN c USING (data_id) LEFT JOIN top t USING (data_id)
"""
