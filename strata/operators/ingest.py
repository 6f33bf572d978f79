"""Ingestion of source replies: fetch, decode, verify, modify, describe, land and commit.

A reply (payload) is fetched bytes with a status, a content type and a declared
charset.  Accepted replies (2xx status, decodable in their charset) are
fingerprinted (MD5 and byte size of the bytes committed), landed once under a
repeatable file name, and committed per dataset in fetch order by the change
rule: only a checksum that differs from the one before becomes a version.

Everything stays on the JVM except three steps that need Python on executors:
fetching URLs, the strict windows-1252 decoder, and user checks or
modifications.  Those run in Arrow batches (``mapInPandas`` / pandas UDFs) and
only receive the rows that need them.
"""

from __future__ import annotations

import traceback
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from strata.functions.columns import file_format_of
from strata.functions.materialize import materialize
from strata.operators.versions import arrival_seq, sequence_changes, stored_heads, version_id_for
from strata.schemas import POLICY_INGESTION

# Declared charset names (lower-cased) and the decoder used for each; NULL means UTF-8.
CHARSET_NAMES = {
    "utf-8": "UTF-8",
    "utf8": "UTF-8",
    "iso-8859-1": "ISO-8859-1",
    "latin1": "ISO-8859-1",
    "windows-1252": "windows-1252",
    "cp1252": "windows-1252",
}

FAIL_STATUS, FAIL_CHARSET = "status", "charset"


def charset_used(charset: Column) -> Column:
    table = F.create_map(*[F.lit(x) for kv in CHARSET_NAMES.items() for x in kv])
    return F.when(charset.isNull(), F.lit("UTF-8")).otherwise(F.try_element_at(table, F.lower(charset)))


def _strict_cp1252(data: bytes | None) -> str | None:
    if data is None:
        return None
    try:
        return bytes(data).decode("cp1252", errors="strict")
    except UnicodeDecodeError:
        return None


@pandas_udf(T.StringType())
def _cp1252_text(body: pd.Series) -> pd.Series:
    return pd.Series([_strict_cp1252(b) for b in body], dtype=object)


def decoded_text(body: Column, used: Column) -> Column:
    """The body as text in the decoder ``used``; NULL when any byte sequence is invalid.

    UTF-8 is validated on the JVM (strict: no overlongs or surrogates), ISO-8859-1
    maps every byte; only windows-1252 rows are sent to Python, the others pass
    a NULL so the Arrow batches stay small.
    """
    raw = body.cast("string")
    utf8 = F.when(F.is_valid_utf8(raw), raw)
    latin = F.decode(body, "ISO-8859-1")
    cp = _cp1252_text(F.when(used == "windows-1252", body))
    return (
        F.when(used == "UTF-8", utf8)
        .when(used == "ISO-8859-1", latin)
        .when(used == "windows-1252", cp)
    )


def decode_payloads(payloads: DataFrame) -> DataFrame:
    """Each reply decoded by its declared charset, with a flag for bodies that cannot be decoded."""
    used = charset_used(F.col("charset"))
    d = payloads.select("fetch_id", "body", used.alias("charset_used"))
    text = decoded_text(F.col("body"), F.col("charset_used"))
    d = d.select("fetch_id", "charset_used", text.alias("text"))
    return d.select("fetch_id", "charset_used", F.col("text").isNotNull().alias("decodable"), "text")


def is_success(status: Column) -> Column:
    return (status >= 200) & (status <= 299)


def describe(payloads: DataFrame, *keep: str) -> DataFrame:
    """Checksum, byte size, file format and encoding of each reply (no status filter), plus ``keep`` columns."""
    return payloads.select(
        "fetch_id", "data_id", *keep,
        F.md5("body").alias("checksum"),
        F.octet_length("body").cast("bigint").alias("size"),
        file_format_of(F.col("content_type")).alias("file_format"),
        F.coalesce("charset", F.lit("utf-8")).alias("encoding"),
    )


def describe_payloads(payloads: DataFrame) -> DataFrame:
    """Each successful reply described as a payload."""
    return describe(payloads.filter(is_success(F.col("status"))))


def screened(payloads: DataFrame) -> DataFrame:
    """Every reply with its failure reason (NULL when accepted): status first, then charset."""
    used = charset_used(F.col("charset"))
    ok_status = is_success(F.col("status"))
    p = payloads.withColumn("_used", used)
    decodable = decoded_text(F.col("body"), F.col("_used")).isNotNull()
    reason = F.when(~ok_status, F.lit(FAIL_STATUS)).when(~decodable, F.lit(FAIL_CHARSET))
    return p.withColumn("reason", reason).drop("_used")


def accepted_payloads(payloads: DataFrame) -> DataFrame:
    """Replies that ingestion accepts (2xx and decodable)."""
    return screened(payloads).filter(F.col("reason").isNull()).drop("reason")


def descriptors(payloads: DataFrame) -> DataFrame:
    """Every reply reduced to its descriptor: failure reason, checksum, size, format, encoding, fetch time.

    This is the only step that reads reply bodies; the result is narrow.
    """
    return describe(screened(payloads), "fetched_at", "status", "reason")


def commit_payloads(accepted: DataFrame, versions: DataFrame) -> DataFrame:
    """Accepted reply descriptors committed per dataset in fetch_id order against the stored head."""
    desc = accepted.select("fetch_id", "data_id", "fetched_at", "checksum", "size", "file_format", "encoding")
    return sequence_changes(desc, stored_heads(versions), "fetch_id", skip_stored=False)


def ingest_sources(payloads: DataFrame, versions: DataFrame) -> DataFrame:
    """One outcome per reply: failed (with reason), new_version or unchanged.

    Bodies are read once: the narrow descriptors are materialised in the shared
    checkpoint folder and both the failure rows and the ordered commit read them.
    """
    return payload_outcomes(materialize(descriptors(payloads)), versions)


def payload_outcomes(described: DataFrame, versions: DataFrame) -> DataFrame:
    """The outcome of each reply given by its descriptor (``descriptors``)."""
    failed = described.filter(F.col("reason").isNotNull()).select(
        "fetch_id", "data_id", F.lit("failed").alias("outcome"), F.lit(None).cast("int").alias("version"),
        F.lit(None).cast("string").alias("checksum"), F.lit(None).cast("bigint").alias("size"),
        F.lit(None).cast("string").alias("file_format"), F.lit(None).cast("string").alias("encoding"), "reason",
    )
    committed = commit_payloads(described.filter(F.col("reason").isNull()), versions)
    ok = committed.select(
        "fetch_id", "data_id",
        F.when(F.col("changed"), F.lit("new_version")).otherwise(F.lit("unchanged")).alias("outcome"),
        "version", "checksum", "size", "file_format", "encoding", F.lit(None).cast("string").alias("reason"),
    )
    return failed.unionByName(ok)


def landing_name(fetch_id: Column, checksum: Column, file_format: Column) -> Column:
    """Repeatable, unique landing file name: fetch ids are unique, the checksum prefix guards reuse."""
    return F.concat(
        F.lit("payload-"), fetch_id.cast("string"), F.lit("-"), F.substring(checksum, 1, 12),
        F.coalesce(file_format, F.lit(".bin")),
    )


def write_payloads(payloads: DataFrame) -> DataFrame:
    """Landing manifest of the accepted replies: file name, checksum and size of the bytes landed."""
    d = describe(accepted_payloads(payloads))
    return d.select(
        "fetch_id", landing_name(F.col("fetch_id"), F.col("checksum"), F.col("file_format")).alias("file_name"),
        "checksum", "size",
    )


def landing_rows(payloads: DataFrame) -> DataFrame:
    """Rows for the landing store: the manifest plus the bytes themselves."""
    d = describe(accepted_payloads(payloads), "body")
    name = landing_name(F.col("fetch_id"), F.col("checksum"), F.col("file_format"))
    return d.select("fetch_id", name.alias("file_name"), "checksum", "size", "data_id", "body")


def ingestion_versions(payloads: DataFrame, versions: DataFrame) -> DataFrame:
    """New versions made by accepted replies, in the stored versions layout with landed file names."""
    return payload_versions(descriptors(payloads), versions)


def payload_versions(described: DataFrame, versions: DataFrame) -> DataFrame:
    """The new versions made by replies given by their descriptors."""
    committed = commit_payloads(described.filter(F.col("reason").isNull()), versions).filter("changed")
    rows = committed.select(
        version_id_for("data_id", F.lit("fetch"), "fetch_id").alias("version_id"), "data_id", "version",
        F.col("fetch_id").alias("seq"), "checksum", F.col("fetched_at").alias("created_at"),
        landing_name(F.col("fetch_id"), F.col("checksum"), F.col("file_format")).alias("file_name"),
        F.col("file_format").alias("file_type"), "size", "encoding",
    )
    return arrival_seq(rows, versions).select(*rows.columns)


def ingestion_flows(flows: DataFrame, flow_outputs: DataFrame) -> DataFrame:
    """Per dataset: the lowest INGESTION flow writing it, with owner fields."""
    ing = flows.filter(F.col("policy") == POLICY_INGESTION).select(
        "flow_id", F.when(F.col("email") != "", F.col("email")).alias("email"),
        F.col("user_endpoint").alias("endpoint"), "function_id",
    )
    per_ds = flow_outputs.join(ing, "flow_id").groupBy("data_id").agg(
        F.min(F.struct("flow_id", "email", "endpoint", "function_id")).alias("f")
    )
    return per_ds.select("data_id", "f.*")


def ingest_failure_report(payloads: DataFrame, flows: DataFrame, flow_outputs: DataFrame) -> DataFrame:
    """Each failed fetch with its source, ingestion flow and owner, for notification."""
    failed = screened(payloads).filter(F.col("reason").isNotNull()).select(
        "fetch_id", "data_id", "url", "status", "reason"
    )
    return failed.join(ingestion_flows(flows, flow_outputs), "data_id", "left").select(
        "fetch_id", "data_id", "url", "status", "reason", "flow_id", "email", "endpoint", "function_id"
    )


def validate_observations(observations: DataFrame, datasets: DataFrame, flows: DataFrame) -> DataFrame:
    """One row per failed check of each distinct observation: unknown dataset or flow, bad size, future time."""
    known_ds = datasets.select("data_id", F.lit(True).alias("_ds"))
    known_flow = flows.select("flow_id", F.lit(True).alias("_fl"))
    o = observations.select("data_id", "seq", "flow_id", "size", "created_at", "received_at")
    # copies of a poll are whole-row equal: collapse them map-side before the joins shuffle
    o = o.dropDuplicates(["data_id", "seq"])
    o = o.join(known_ds, "data_id", "left").join(known_flow, "flow_id", "left")
    checks = F.array(
        F.when(F.col("_ds").isNull(), F.lit("unknown_dataset")),
        F.when(F.col("flow_id").isNotNull() & F.col("_fl").isNull(), F.lit("unknown_flow")),
        F.when(F.col("size").isNull() | (F.col("size") < 0), F.lit("bad_size")),
        F.when(F.col("created_at") > F.col("received_at"), F.lit("future_time")),
    )
    return o.select("data_id", "seq", F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("reason"))


# --- reading the records inside payloads -----------------------------------------------------

REPORT_FIELDS = ["report_date", "area_code", "area_name", "cases", "deaths", "tests"]
# One CSV field with the comma before it: a double-quoted field ("" is a quote) or an unquoted run without commas.
CSV_FIELD = r',("(?:[^"]|"")*"|[^,]*)'


def _unquote(f: Column) -> Column:
    inner = F.substring(f, F.lit(2), F.length(f) - 2)
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)


def _csv_fields(line: Column) -> Column:
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1), _unquote)


def _digits(text: Column) -> Column:
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("bigint"))


def _iso_date(text: Column) -> Column:
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def latest_accepted(payloads: DataFrame) -> DataFrame:
    """Per dataset, the decodable 2xx reply with the greatest (fetched_at, fetch_id), with its text.

    The newest reply is chosen on narrow columns; only the chosen bodies are then decoded for reading, and the hash
    join that picks them spares a sort of the bodies.
    """
    newest = accepted_payloads(payloads).groupBy("data_id").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_n"))
    chosen = payloads.join(newest.select(F.col("_n.fetch_id").alias("fetch_id")).hint("shuffle_hash"), "fetch_id")
    return chosen.select(
        "data_id", "fetch_id", file_format_of(F.col("content_type")).alias("file_format"),
        decoded_text(F.col("body"), charset_used(F.col("charset"))).alias("text"),
    )


def csv_records(texts: DataFrame, keys: tuple[str, ...] = ("data_id", "fetch_id")) -> DataFrame:
    """Records of CSV bodies by ``keys``: header-mapped fields; blank or ragged lines dropped but counted."""
    lines = F.split(F.col("text"), r"\r?\n")
    # a final line break does not start another line
    lines = F.when(F.col("text").rlike(r"\n$"), F.slice(lines, 1, F.size(lines) - 1)).otherwise(lines)
    t = texts.select(*keys, lines.alias("lines")).filter(F.size("lines") >= 1)
    t = t.select(
        *keys, _csv_fields(F.element_at("lines", 1)).alias("header"),
        F.posexplode(F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0)))).alias("pos", "line"),
    )
    t = t.filter(F.col("line") != "").select(
        *keys, (F.col("pos") + 1).cast("int").alias("record_no"), "header",
        _csv_fields(F.col("line")).alias("fields"),
    ).filter(F.size("fields") == F.size("header"))

    def field(name: str) -> Column:
        idx = F.array_position(F.col("header"), F.lit(name))
        return F.when(idx > 0, F.try_element_at(F.col("fields"), idx.cast("int")))

    return t.select(
        *keys, "record_no",
        _iso_date(field("report_date")).alias("report_date"),
        field("area_code").alias("area_code"), field("area_name").alias("area_name"),
        _digits(field("cases")).alias("cases"), _digits(field("deaths")).alias("deaths"),
        _digits(field("tests")).alias("tests"),
    )


def variant_integer(value: Column, path: str) -> Column:
    """The whole number at ``path`` of a parsed JSON value; NULL for anything else, and beyond 64 bits."""
    x = F.try_variant_get(value, path, "variant")
    kind = F.schema_of_variant(x)
    whole = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | kind.rlike(r"^DECIMAL\(\d+,0\)$")
    return F.when(whole, F.try_variant_get(x, "$", "bigint"))


def json_records(texts: DataFrame, keys: tuple[str, ...] = ("data_id", "fetch_id")) -> DataFrame:
    """Records of JSON bodies by ``keys``: an array of objects; integral numbers only for counts."""
    v = F.try_parse_json(F.col("text"))
    items = F.when(F.schema_of_variant(v).startswith("ARRAY"), F.try_variant_get(v, "$", "array<variant>"))
    t = texts.select(*keys, F.posexplode(items).alias("pos", "e")).filter(
        F.schema_of_variant(F.col("e")).startswith("OBJECT")
    )

    def integral(name: str) -> Column:
        return variant_integer(F.col("e"), f"$.{name}")

    def text(name: str) -> Column:
        return F.try_variant_get(F.col("e"), f"$.{name}", "string")

    return t.select(
        *keys, (F.col("pos") + 1).cast("int").alias("record_no"),
        _iso_date(text("report_date")).alias("report_date"), text("area_code").alias("area_code"),
        text("area_name").alias("area_name"), integral("cases").alias("cases"), integral("deaths").alias("deaths"),
        integral("tests").alias("tests"),
    )


def read_versions(payloads: DataFrame) -> DataFrame:
    """The records inside each source's latest accepted reply, labelled with dataset and fetch."""
    latest = latest_accepted(payloads)
    csv = csv_records(latest.filter(F.col("file_format") == ".csv"))
    js = json_records(latest.filter(F.col("file_format") == ".json"))
    return csv.unionByName(js)


# --- user steps on executors -----------------------------------------------------------------

FETCH_SCHEMA = T.StructType([
    T.StructField("data_id", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()), T.StructField("content_type", T.StringType()),
    T.StructField("charset", T.StringType()), T.StructField("body", T.BinaryType()),
    T.StructField("error", T.StringType()),
])

Fetcher = Callable[[str], tuple[int, str | None, bytes]]


def http_fetch(url: str, timeout: float = 10.0) -> tuple[int, str | None, bytes]:
    """GET a URL: (status, content type, body)."""
    req = urllib.request.Request(url, headers={"User-Agent": "strata-ingest"})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as reply:
            return reply.status, reply.headers.get("Content-Type"), reply.read()
    except urllib.error.HTTPError as err:
        return err.code, err.headers.get("Content-Type") if err.headers else None, err.read() or b""


def _charset_of(content_type: str | None) -> str | None:
    if not content_type:
        return None
    for part in content_type.split(";")[1:]:
        key, _, value = part.strip().partition("=")
        if key.strip().lower() == "charset":
            return value.strip().strip('"') or None
    return None


def fetch_sources(datasets: DataFrame, fetcher: Fetcher = http_fetch, partitions: int | None = None,
                  threads: int = 8) -> DataFrame:
    """GET every polled source's URL on the executors; failures come back as rows with ``error``.

    Sources are spread over ``partitions`` tasks (default: the session's shuffle
    partitions) and each task keeps ``threads`` requests in flight, since
    fetching waits on the network, not the CPU.  The result should be written
    out before anything branches on it, because a second fetch may return other
    bytes.
    """
    from concurrent.futures import ThreadPoolExecutor

    sources = datasets.filter(F.col("url").isNotNull()).select("data_id", "url")
    n = partitions or int(datasets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sources = sources.repartition(n, "url")

    def one(pair):
        data_id, url = pair
        try:
            status, ctype, body = fetcher(url)
            return (data_id, url, int(status), ctype, _charset_of(ctype), bytes(body or b""), None)
        except Exception as err:
            return (data_id, url, None, None, None, None, f"{type(err).__name__}: {err}")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for b in batches:
                rows = list(pool.map(one, zip(b["data_id"], b["url"])))
                yield pd.DataFrame(rows, columns=[f.name for f in FETCH_SCHEMA.fields])

    return sources.mapInPandas(run, FETCH_SCHEMA)


def as_payloads(fetched: DataFrame, fetched_at) -> DataFrame:
    """Fetch results as reply rows: a transport failure becomes status 0 with an empty body.

    ``fetch_id`` starts with the second of the fetch, so replies of later polls
    have higher ids and are committed after earlier ones.  Its last 30 bits
    number the sources of the poll (1,024 groups of up to a million), so landing
    the same fetch twice gives the same ids.  One poll of all sources a second.
    """
    at = F.lit(fetched_at).cast("timestamp")
    group = F.pmod(F.xxhash64("data_id", "url"), F.lit(1024))
    place = F.row_number().over(Window.partitionBy(group).orderBy("data_id", "url")) - 1
    fid = F.shiftleft(F.unix_seconds(at), 30) + F.shiftleft(group, 20) + place
    return fetched.select(
        fid.alias("fetch_id"), "data_id", "url", at.alias("fetched_at"),
        F.coalesce(F.col("status"), F.lit(0)).alias("status"), "content_type", "charset",
        F.coalesce(F.col("body"), F.lit(b"").cast("binary")).alias("body"),
    )


VERIFY_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("data_id", T.StringType()),
    T.StructField("accepted", T.BooleanType()), T.StructField("error", T.StringType()),
])

Check = Callable[[bytes, dict], object]


def verify_payloads(payloads: DataFrame, check: Check) -> DataFrame:
    """Accept or reject each reply whole: ``check(body, fields)`` raising rejects it, with the error text."""
    cols = ["fetch_id", "data_id", "url", "status", "content_type", "charset", "body"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for row in b.to_dict("records"):
                try:
                    check(bytes(row["body"] or b""), row)
                    out.append((row["fetch_id"], row["data_id"], True, None))
                except Exception as err:
                    tb = traceback.format_exception_only(type(err), err)
                    out.append((row["fetch_id"], row["data_id"], False, "".join(tb).strip()))
            yield pd.DataFrame(out, columns=[f.name for f in VERIFY_SCHEMA.fields])

    return payloads.select(*cols).mapInPandas(run, VERIFY_SCHEMA)


def verified_payloads(payloads: DataFrame, check: Check) -> DataFrame:
    """The replies the check accepts (nothing is committed for a rejected one)."""
    ok = verify_payloads(payloads, check).filter("accepted").select("fetch_id")
    return payloads.join(ok, "fetch_id", "left_semi")


Modifier = Callable[[bytes, dict], bytes]


def modify_payloads(payloads: DataFrame, fn: Modifier) -> DataFrame:
    """Replace each body by ``fn(body, fields)``; a raising function leaves ``body`` NULL with ``error``."""
    schema = T.StructType(payloads.schema.fields + [T.StructField("error", T.StringType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            bodies, errors = [], []
            for row in b.to_dict("records"):
                try:
                    bodies.append(bytes(fn(bytes(row["body"] or b""), row)))
                    errors.append(None)
                except Exception as err:
                    bodies.append(None)
                    errors.append(f"{type(err).__name__}: {err}")
            out = b.copy()
            out["body"] = bodies
            out["error"] = errors
            yield out

    return payloads.mapInPandas(run, schema)


def modified_descriptions(payloads: DataFrame, fn: Modifier) -> DataFrame:
    """Replies after the user step, described from the bytes that would be committed."""
    m = modify_payloads(payloads.withColumn("original_checksum", F.md5("body")), fn)
    described = describe(m.filter(F.col("error").isNull()), "status", "original_checksum")
    return described.select(*[c for c in described.columns if c not in ("status", "original_checksum")],
                            "status", "original_checksum")


def report_check(body: bytes, fields: dict) -> None:
    """A verifier for case reports: a CSV with the report header, or a JSON array of objects."""
    import json

    charset = (fields.get("charset") or "utf-8").lower()
    codec = {"utf8": "utf-8", "latin1": "iso-8859-1", "cp1252": "windows-1252"}.get(charset, charset)
    text = body.decode(codec)
    if text.lstrip("﻿").startswith("["):
        items = json.loads(text)
        if not all(isinstance(x, dict) for x in items):
            raise ValueError("JSON report must be an array of objects")
        return
    header = text.lstrip("﻿").split("\n", 1)[0].rstrip("\r").split(",")
    missing = [f for f in REPORT_FIELDS if f not in header]
    if missing:
        raise ValueError(f"CSV report lacks columns {missing}")


def to_utf8(body: bytes, fields: dict) -> bytes:
    """A modifier: re-encode the body from its declared charset to UTF-8 with LF line ends."""
    charset = (fields.get("charset") or "utf-8").lower()
    codec = {"utf8": "utf-8", "latin1": "iso-8859-1", "cp1252": "windows-1252"}.get(charset, charset)
    return body.decode(codec).replace("\r\n", "\n").encode("utf-8")


DESCRIBE_PAYLOADS_SQL = """
SELECT fetch_id, data_id, md5(body) AS checksum, CAST(octet_length(body) AS BIGINT) AS size,
       CASE lower(trim(split_part(content_type, ';', 1)))
            WHEN 'text/csv' THEN '.csv' WHEN 'application/json' THEN '.json'
            WHEN 'text/plain' THEN '.txt' WHEN 'text/html' THEN '.html' END AS file_format,
       coalesce(charset, 'utf-8') AS encoding
FROM payloads WHERE status BETWEEN 200 AND 299
"""

VALIDATE_OBSERVATIONS_SQL = """
WITH o AS (SELECT DISTINCT data_id, seq, flow_id, size, created_at, received_at FROM observations),
c AS (
  SELECT data_id, seq, 'unknown_dataset' AS reason FROM o WHERE data_id NOT IN (SELECT data_id FROM datasets)
  UNION ALL SELECT data_id, seq, 'unknown_flow' FROM o
    WHERE flow_id IS NOT NULL AND flow_id NOT IN (SELECT flow_id FROM flows)
  UNION ALL SELECT data_id, seq, 'bad_size' FROM o WHERE size IS NULL OR size < 0
  UNION ALL SELECT data_id, seq, 'future_time' FROM o WHERE created_at > received_at)
SELECT DISTINCT data_id, seq, reason FROM c
"""


def ingest_checked(payloads: DataFrame, versions: DataFrame, check: Check | None = None,
                   modify: Modifier | None = None) -> DataFrame:
    """Ingestion with the user steps: verify each reply whole, optionally replace it, then commit.

    A reply the check rejects (it raised) or the modifier fails on becomes a
    'failed' row with reason 'check' or 'modify' and its error; nothing is
    committed for it.  The others follow ``ingest_sources``, described from the
    bytes that would be committed (after modification).
    """
    rejected = None
    if check is not None:
        # only replies that arrived (2xx) reach the check; the others fail on their status below
        verdict = materialize(verify_payloads(payloads.filter(is_success(F.col("status"))), check))
        rejected = verdict.filter(~F.col("accepted")).select("fetch_id", "data_id", F.lit("check").alias("reason"), "error")
        payloads = payloads.join(rejected.select("fetch_id"), "fetch_id", "left_anti")
    if modify is not None:
        arrived = payloads.filter(is_success(F.col("status")))
        changed = materialize(modify_payloads(arrived, modify))
        bad = changed.filter(F.col("error").isNotNull()).select(
            "fetch_id", "data_id", F.lit("modify").alias("reason"), "error"
        )
        rejected = bad if rejected is None else rejected.unionByName(bad)
        payloads = changed.filter(F.col("error").isNull()).drop("error").unionByName(
            payloads.filter(~is_success(F.col("status")))
        )
    out = ingest_sources(payloads, versions).withColumn("error", F.lit(None).cast("string"))
    if rejected is None:
        return out
    failed = rejected.select(
        "fetch_id", "data_id", F.lit("failed").alias("outcome"), F.lit(None).cast("int").alias("version"),
        F.lit(None).cast("string").alias("checksum"), F.lit(None).cast("bigint").alias("size"),
        F.lit(None).cast("string").alias("file_format"), F.lit(None).cast("string").alias("encoding"), "reason",
        "error",
    )
    return out.unionByName(failed)
