"""Explicit schemas of the catalog tables.

Every table is read with its schema given, never inferred, so a new file with a
drifting type fails loudly instead of silently changing results.  Times are
UTC ``TimestampType`` (the session zone is pinned to UTC).
"""

from pyspark.sql import types as T

S, I, L, TS, B = T.StringType(), T.IntegerType(), T.LongType(), T.TimestampType(), T.BinaryType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


INPUT_REF = _struct(("id", S), ("version", I))
OUTPUT_DECL = _struct(("collection_uuid", S), ("collection_url", S), ("url", S))
OUTPUT_FILE = _struct(
    ("id", S), ("file_bn", S), ("file_format", S), ("checksum", S), ("size", S), ("created_at", S), ("encoding", S)
)

DATASETS = _struct(
    ("data_id", S), ("name", S), ("url", S), ("collection_uuid", S), ("collection_url", S),
    ("description", S), ("registered_at", TS),
)
DATASET_REQUESTS = _struct(
    ("request_id", L), ("submitted_at", TS), ("name", S), ("url", S), ("collection_uuid", S),
    ("collection_url", S), ("description", S), ("tags", T.ArrayType(S)),
)
TAG_LINKS = _struct(("data_id", S), ("tag_id", I), ("tag", S))
VERSIONS = _struct(
    ("version_id", S), ("data_id", S), ("version", I), ("seq", L), ("checksum", S), ("created_at", TS),
    ("file_name", S), ("file_type", S), ("size", L), ("encoding", S),
)
OBSERVATIONS = _struct(
    ("seq", L), ("data_id", S), ("flow_id", S), ("received_at", TS), ("created_at", TS), ("checksum", S),
    ("file_name", S), ("file_format", S), ("size", L), ("encoding", S),
)
PAYLOADS = _struct(
    ("fetch_id", L), ("data_id", S), ("url", S), ("fetched_at", TS), ("status", I), ("content_type", S),
    ("charset", S), ("body", B),
)
FLOWS = _struct(
    ("flow_id", S), ("function_id", S), ("function_args", S), ("email", S), ("description", S), ("timer", L),
    ("policy", I), ("last_executed", TS), ("user_endpoint", S), ("arg_hash", S), ("registered_at", TS),
)
FLOW_INPUTS = _struct(("flow_id", S), ("data_id", S), ("alias", S), ("pinned_version", I))
FLOW_OUTPUTS = _struct(("flow_id", S), ("data_id", S))
FLOW_REQUESTS = _struct(
    ("request_id", L), ("submitted_at", TS), ("gc_endpoint", S), ("function_uuid", S), ("flow_kwargs", S),
    ("input_data", T.MapType(S, INPUT_REF)), ("output_data", T.MapType(S, OUTPUT_DECL)), ("description", S),
    ("rule", I), ("timer", L), ("email", S), ("tags", T.ArrayType(S)),
)
TASK_RESULTS = _struct(
    ("run_id", L), ("flow_id", S), ("task_no", I), ("function_id", S), ("endpoint", S), ("submitted_at", TS),
    ("completed_at", TS), ("status", S), ("error", S), ("kwargs", S),
    ("input_data", T.MapType(S, INPUT_REF)), ("output_data", T.MapType(S, OUTPUT_FILE)),
)

LANDED_FILES = _struct(("file_name", S), ("body", B))

TABLES = {
    "datasets": DATASETS,
    "dataset_requests": DATASET_REQUESTS,
    "tag_links": TAG_LINKS,
    "versions": VERSIONS,
    "observations": OBSERVATIONS,
    "payloads": PAYLOADS,
    "flows": FLOWS,
    "flow_inputs": FLOW_INPUTS,
    "flow_outputs": FLOW_OUTPUTS,
    "flow_requests": FLOW_REQUESTS,
    "task_results": TASK_RESULTS,
    "landed_versions": VERSIONS,
    "landed_files": LANDED_FILES,
}

# Policy codes of a flow.
POLICY_NONE, POLICY_INGESTION, POLICY_TIMER, POLICY_ANY_INPUT, POLICY_ALL_INPUT = -1, 0, 1, 2, 3

# Identifier used when a flow request names no function.
NO_FUNCTION = "00000000-0000-0000-0000-000000000000"

# Default polling interval of INGESTION and TIMER flows, in seconds.
DEFAULT_TIMER_SECONDS = 86400
