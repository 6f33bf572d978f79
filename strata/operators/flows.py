"""Flow registration and flow-level views.

A flow request names a function, keyword arguments (an object, or a list for a
parameter sweep), input datasets and output declarations.  Registration hashes
the identity, drops requests whose identity is already registered (or comes
earlier in the batch), validates the rest, and declares the new flows, their
output datasets and their edges — all as set operations over the request batch.
Duplicate detection inside a batch uses a grouped minimum per identity (a
partial aggregate), never a window over one hot identity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.arguments import argument_hash as identity_hash
from strata.functions.columns import ctime_text, uuid_text
from strata.operators.catalog import DATASET_FIELDS, dataset_summary, summary_struct
from strata.schemas import DEFAULT_TIMER_SECONDS, NO_FUNCTION, POLICY_INGESTION, POLICY_TIMER

FLOW_INPUT_ARRAY = "array<struct<alias:string,data_id:string,version:int>>"


def function_id_of(function_uuid) -> F.Column:
    return F.coalesce(function_uuid, F.lit(NO_FUNCTION))


def argument_hash(flow_requests: DataFrame) -> DataFrame:
    """Each request's identity: function id and the hash of kwargs plus inputs."""
    return flow_requests.select(
        "request_id",
        function_id_of(F.col("function_uuid")).alias("function_id"),
        identity_hash(F.col("flow_kwargs"), F.col("input_data")).alias("arg_hash"),
    )


def new_functions(flow_requests: DataFrame, flows: DataFrame) -> DataFrame:
    """Function ids named by requests that no registered flow uses yet."""
    named = flow_requests.select(function_id_of(F.col("function_uuid")).alias("function_id")).distinct()
    return named.join(flows.select("function_id").distinct(), "function_id", "left_anti")


def _identified(flow_requests: DataFrame) -> DataFrame:
    ident = argument_hash(flow_requests)
    return flow_requests.join(ident, "request_id")


def new_flows(flow_requests: DataFrame, flows: DataFrame) -> DataFrame:
    """Requests whose identity is neither registered nor repeated earlier in the batch."""
    req = _identified(flow_requests).select("request_id", "submitted_at", "function_id", "arg_hash")
    known = flows.select("function_id", "arg_hash").distinct()
    unseen = req.join(known, ["function_id", "arg_hash"], "left_anti")
    keyed = unseen.filter(F.col("arg_hash").isNotNull())
    first = keyed.groupBy("function_id", "arg_hash").agg(F.min(F.struct("submitted_at", "request_id")).alias("_f"))
    winners = first.select(F.col("_f.request_id").alias("request_id"))
    kept = keyed.join(winners, "request_id", "left_semi").unionByName(unseen.filter(F.col("arg_hash").isNull()))
    return kept.select("request_id", "function_id", "arg_hash")


def declared_outputs(requests: DataFrame) -> DataFrame:
    """One new dataset per output name of each request (ids repeatable per request and name)."""
    e = requests.select(
        "request_id", "rule", "description", F.explode("output_data").alias("output_name", "o")
    )
    return e.select(
        "request_id", "output_name",
        uuid_text(F.lit("flow-output"), "request_id", "output_name").alias("data_id"),
        F.col("output_name").alias("name"),
        F.when(F.col("rule") == POLICY_INGESTION, F.col("o.url")).alias("url"),
        F.col("o.collection_uuid").alias("collection_uuid"),
        F.col("o.collection_url").alias("collection_url"),
        "description",
    )


def declare_outputs(flow_requests: DataFrame, flows: DataFrame) -> DataFrame:
    """Output datasets of the new flow requests."""
    kept = flow_requests.join(new_flows(flow_requests, flows).select("request_id"), "request_id", "left_semi")
    return declared_outputs(kept)


def bind_inputs(flow_requests: DataFrame, datasets: DataFrame) -> DataFrame:
    """Each named input bound to its catalog dataset; ``request_ok`` when all inputs of the request exist."""
    e = flow_requests.select("request_id", F.explode("input_data").alias("alias", "ref")).select(
        "request_id", "alias", F.col("ref.id").alias("data_id"), F.col("ref.version").alias("pinned_version")
    )
    cat = datasets.select("data_id", "collection_uuid", "collection_url", F.lit(True).alias("_hit"))
    bound = e.join(cat, "data_id", "left").withColumn("found", F.coalesce("_hit", F.lit(False)))
    ok = bound.groupBy("request_id").agg(F.bool_and("found").alias("request_ok"))
    return bound.join(ok, "request_id").select(
        "request_id", "alias", "data_id", "pinned_version", "found", "collection_uuid", "collection_url", "request_ok"
    )


def flow_tasks(flows: DataFrame) -> DataFrame:
    """(flow_id, task_no, kwargs) — one task for a kwargs object, one per element of a sweep list."""
    v = F.try_parse_json(F.col("function_args"))
    kind = F.schema_of_variant(v)
    items = F.when(kind.startswith("OBJECT"), F.array(v)).when(
        kind.startswith("ARRAY"), F.try_variant_get(v, "$", "array<variant>")
    )
    exploded = flows.select("flow_id", F.posexplode(items).alias("task_no", "kw"))
    return exploded.select("flow_id", F.col("task_no").cast("int"), F.to_json("kw").alias("kwargs"))


def flow_input_arrays(flow_inputs: DataFrame) -> DataFrame:
    return flow_inputs.groupBy("flow_id").agg(
        F.array_sort(
            F.collect_list(F.struct("alias", "data_id", F.col("pinned_version").alias("version")))
        ).alias("inputs")
    )


def flow_output_arrays(flow_outputs: DataFrame) -> DataFrame:
    return flow_outputs.select("flow_id", "data_id").distinct().groupBy("flow_id").agg(
        F.array_sort(F.collect_list("data_id")).alias("outputs")
    )


def expand_tasks(flows: DataFrame, flow_inputs: DataFrame, flow_outputs: DataFrame) -> DataFrame:
    """Each registered flow's tasks with function, endpoint, sorted inputs and outputs."""
    tasks = flow_tasks(flows)
    base = flows.select("flow_id", "function_id", F.col("user_endpoint").alias("endpoint"))
    return (
        tasks.join(base, "flow_id")
        .join(flow_input_arrays(flow_inputs), "flow_id", "left")
        .join(flow_output_arrays(flow_outputs), "flow_id", "left")
        .select(
            "flow_id", "task_no", "function_id", "endpoint", "kwargs",
            F.coalesce("inputs", F.array().cast(FLOW_INPUT_ARRAY)).alias("inputs"),
            F.coalesce("outputs", F.array().cast("array<string>")).alias("outputs"),
        )
    )


SUMMARY_ARRAY = (
    "array<struct<data_id:string,name:string,url:string,collection_uuid:string,collection_url:string,"
    "description:string,available_versions:bigint>>"
)


def flow_records(
    flows: DataFrame, flow_inputs: DataFrame, flow_outputs: DataFrame, datasets: DataFrame, versions: DataFrame
) -> DataFrame:
    """Each flow with its input and output dataset summaries and last execution as ctime text."""
    summary = dataset_summary(datasets, versions).select("data_id", summary_struct().alias("s"))

    def nested(edges: DataFrame, name: str) -> DataFrame:
        pairs = edges.select("flow_id", "data_id").distinct().join(summary, "data_id")
        return pairs.groupBy("flow_id").agg(F.array_sort(F.collect_list("s")).alias(name))

    return (
        flows.join(nested(flow_inputs, "derived_from"), "flow_id", "left")
        .join(nested(flow_outputs, "contributed_to"), "flow_id", "left")
        .select(
            "flow_id",
            F.coalesce("derived_from", F.array().cast(SUMMARY_ARRAY)).alias("derived_from"),
            F.coalesce("contributed_to", F.array().cast(SUMMARY_ARRAY)).alias("contributed_to"),
            "description", F.col("user_endpoint").alias("endpoint"), "function_id", "function_args", "timer",
            "policy", ctime_text(F.col("last_executed")).alias("last_executed"),
        )
    )


def lookup_flows(ids: DataFrame, records: DataFrame) -> DataFrame:
    """The full record (``flow_records``) behind each distinct ``flow_id`` of ``ids``, or ``found`` false without one."""
    wanted = ids.select("flow_id").filter(F.col("flow_id").isNotNull()).distinct()
    known = records.withColumn("_hit", F.lit(True))
    others = [c for c in records.columns if c != "flow_id"]
    return wanted.join(known, "flow_id", "left").select("flow_id", F.col("_hit").isNotNull().alias("found"), *others)


def flow_identity_collisions(flows: DataFrame) -> DataFrame:
    """(function_id, arg_hash) pairs held by two or more registered flows."""
    return (
        flows.groupBy("function_id", "arg_hash")
        .agg(
            F.count(F.lit(1)).alias("flows"),
            F.array_sort(F.collect_list("flow_id")).alias("flow_ids"),
            F.min(F.struct("registered_at", "flow_id"))["flow_id"].alias("first_registered"),
        )
        .filter(F.col("flows") >= 2)
    )


def registration_outcomes(flow_requests: DataFrame, flows: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per request: duplicate, rejected (with reason) or registered, with the new or matched flow id.

    A request duplicates a stored flow with its identity, or an earlier request
    of the batch that registers.  Of the requests sharing an identity, the first
    valid one registers; earlier invalid ones are rejected, later ones duplicate.
    """
    req = _identified(flow_requests)
    missing_input = (
        req.select("request_id", F.explode("input_data").alias("alias", "ref"))
        .select("request_id", F.col("ref.id").alias("data_id"))
        .join(datasets.select("data_id"), "data_id", "left_anti")
        .select("request_id").distinct().withColumn("_bad_input", F.lit(True))
    )
    outs = F.map_values("output_data")
    bad_output = F.exists(outs, lambda o: o["collection_uuid"].isNull() | o["collection_url"].isNull())
    bad_url = (F.col("rule") == POLICY_INGESTION) & F.exists(outs, lambda o: o["url"].isNull())
    req = req.join(missing_input, "request_id", "left")
    reason = (
        F.when(F.col("gc_endpoint").isNull(), F.lit("endpoint"))
        .when(F.coalesce("_bad_input", F.lit(False)), F.lit("input"))
        .when(bad_output, F.lit("output"))
        .when(F.coalesce(bad_url, F.lit(False)), F.lit("url"))
    )
    req = req.withColumn("_reason", reason).withColumn("_order", F.struct("submitted_at", "request_id"))

    stored = flows.groupBy("function_id", "arg_hash").agg(
        F.min(F.struct("registered_at", "flow_id"))["flow_id"].alias("_stored_flow")
    )
    first_valid = (
        req.filter(F.col("_reason").isNull() & F.col("arg_hash").isNotNull())
        .groupBy("function_id", "arg_hash")
        .agg(F.min("_order").alias("_first"))
    )
    j = req.join(stored, ["function_id", "arg_hash"], "left").join(first_valid, ["function_id", "arg_hash"], "left")
    duplicate = F.col("_stored_flow").isNotNull() | (F.col("_first").isNotNull() & (F.col("_order") > F.col("_first")))
    outcome = F.when(duplicate, F.lit("duplicate")).when(F.col("_reason").isNotNull(), F.lit("rejected")).otherwise(
        F.lit("registered")
    )
    timer = F.coalesce(
        F.col("timer"),
        F.when(F.col("rule").isin(POLICY_INGESTION, POLICY_TIMER), F.lit(DEFAULT_TIMER_SECONDS).cast("bigint")),
    )
    out = j.select("*", outcome.alias("outcome"))
    return out.select(
        "request_id", "outcome",
        F.when(F.col("outcome") == "rejected", F.col("_reason")).alias("reason"),
        "function_id", "arg_hash", F.col("rule").alias("policy"), timer.alias("timer"),
        F.when(F.col("outcome") == "registered", uuid_text(F.lit("flow-request"), "request_id"))
        .when(F.col("outcome") == "duplicate", F.col("_stored_flow"))
        .alias("flow_id"),
    )


def register_flow_requests(flow_requests: DataFrame, flows: DataFrame, datasets: DataFrame) -> DataFrame:
    """Registration outcome of every flow request (see ``registration_outcomes``)."""
    return registration_outcomes(flow_requests, flows, datasets)


def registered_flow_rows(flow_requests: DataFrame, outcomes: DataFrame, as_of=None) -> DataFrame:
    """New rows of the flows table for registered requests."""
    reg = outcomes.filter(F.col("outcome") == "registered").select(
        "request_id", "flow_id", "arg_hash", "policy", F.col("timer").alias("_timer")
    )
    r = flow_requests.drop("timer").join(reg, "request_id")
    return r.select(
        "flow_id", function_id_of(F.col("function_uuid")).alias("function_id"),
        F.col("flow_kwargs").alias("function_args"), "email", "description", F.col("_timer").alias("timer"), "policy",
        F.lit(None).cast("timestamp").alias("last_executed"), F.col("gc_endpoint").alias("user_endpoint"),
        "arg_hash", F.col("submitted_at").alias("registered_at"),
    )


def registered_edges(flow_requests: DataFrame, outcomes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(new output datasets, flow_inputs rows, flow_outputs rows) of the registered requests."""
    reg = outcomes.filter(F.col("outcome") == "registered").select("request_id", "flow_id")
    r = flow_requests.join(reg, "request_id")
    new_ds = declared_outputs(r).join(reg, "request_id")
    datasets = new_ds.select(*DATASET_FIELDS, F.lit(None).cast("timestamp").alias("registered_at"))
    inputs = r.select("flow_id", F.explode("input_data").alias("alias", "ref")).select(
        "flow_id", F.col("ref.id").alias("data_id"), "alias", F.col("ref.version").alias("pinned_version")
    )
    outputs = new_ds.select("flow_id", "data_id")
    return datasets, inputs, outputs


NEW_FUNCTIONS_SQL = """
SELECT DISTINCT coalesce(function_uuid, '00000000-0000-0000-0000-000000000000') AS function_id FROM flow_requests
WHERE coalesce(function_uuid, '00000000-0000-0000-0000-000000000000') NOT IN (SELECT function_id FROM flows)
"""

FLOW_IDENTITY_COLLISIONS_SQL = """
SELECT function_id, arg_hash, count(*) AS flows, list(flow_id ORDER BY flow_id) AS flow_ids,
       arg_min(flow_id, (registered_at, flow_id)) AS first_registered
FROM flows GROUP BY function_id, arg_hash HAVING count(*) >= 2
"""

BIND_INPUTS_SQL = """
WITH e AS (SELECT request_id, unnest(map_keys(input_data)) AS alias, unnest(map_values(input_data)) AS ref
           FROM flow_requests),
b AS (SELECT e.request_id, e.alias, e.ref.id AS data_id, e.ref.version AS pinned_version,
             d.data_id IS NOT NULL AS found, d.collection_uuid, d.collection_url
      FROM e LEFT JOIN datasets d ON d.data_id = e.ref.id)
SELECT *, bool_and(found) OVER (PARTITION BY request_id) AS request_ok FROM b
"""

FLOW_RECORDS_SQL = """
WITH s AS (SELECT d.data_id, d.name, d.url, d.collection_uuid, d.collection_url, d.description,
                  CAST(coalesce(v.n, 0) AS BIGINT) AS available_versions
           FROM datasets d LEFT JOIN (SELECT data_id, count(*) AS n FROM versions GROUP BY data_id) v USING (data_id)),
i AS (SELECT e.flow_id, list({'data_id': s.data_id, 'name': s.name, 'url': s.url, 'collection_uuid': s.collection_uuid,
                              'collection_url': s.collection_url, 'description': s.description,
                              'available_versions': s.available_versions} ORDER BY s.data_id) AS l
      FROM (SELECT DISTINCT flow_id, data_id FROM flow_inputs) e JOIN s USING (data_id) GROUP BY e.flow_id),
o AS (SELECT e.flow_id, list({'data_id': s.data_id, 'name': s.name, 'url': s.url, 'collection_uuid': s.collection_uuid,
                              'collection_url': s.collection_url, 'description': s.description,
                              'available_versions': s.available_versions} ORDER BY s.data_id) AS l
      FROM (SELECT DISTINCT flow_id, data_id FROM flow_outputs) e JOIN s USING (data_id) GROUP BY e.flow_id)
SELECT f.flow_id, coalesce(i.l, []) AS derived_from, coalesce(o.l, []) AS contributed_to, f.description,
       f.user_endpoint AS endpoint, f.function_id, f.function_args, f.timer, f.policy,
       CASE WHEN f.last_executed IS NOT NULL THEN
         strftime(f.last_executed, '%a %b ') || lpad(CAST(day(f.last_executed) AS VARCHAR), 2, ' ')
         || strftime(f.last_executed, ' %H:%M:%S %Y') END AS last_executed
FROM flows f LEFT JOIN i USING (flow_id) LEFT JOIN o USING (flow_id)
"""
