"""Named jobs over a storage root holding the catalog tables as ``<root>/<table>.parquet``.

Each function takes ``(spark, root)`` and returns the lazy DataFrame of one
report or step; nothing is collected.  Parameters that a report needs (an
``as_of`` time, a page, search terms) are module constants here and keyword
arguments of the operators underneath.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.materialize import materialize
from strata.operators import analysis, cascade, catalog, flows as flow_ops, graph, ingest, landed, lineage, monitoring, phrases, record_checks
from strata.operators import search, staleness, stats, sweeps
from strata.operators import versions as V
from strata.schemas import POLICY_ALL_INPUT, POLICY_ANY_INPUT, POLICY_TIMER
from strata.session import run_dir
from strata.sources.tables import Catalog

# The moment at which schedules are evaluated.
SCHEDULE_AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)
# The moment and age limit of the stale-source report.
STALE_AS_OF = dt.datetime(2025, 7, 1, 0, 0, 0)
STALE_MAX_AGE_DAYS = 90
# The standing free-text queries.
SEARCH_QUERIES = ['name:"hospital admissions" daily', '"laboratory confirmed"',
                  'tags:"santé publique" name:"hospital admissions"', 'description:"revised in place"']


def _cat(spark: SparkSession, root: str) -> Catalog:
    return Catalog(spark, root)


# --- versioning -------------------------------------------------------------------------------

def latest_versions(spark: SparkSession, root: str) -> DataFrame:
    """The head of every dataset: highest version, then highest seq, then highest version_id."""
    return V.latest_versions(_cat(spark, root).versions)


def flag_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each new observation marked changed or unchanged against the checksum just before it."""
    c = _cat(spark, root)
    return V.flag_changes(c.versions, c.observations)


def number_versions(spark: SparkSession, root: str) -> DataFrame:
    """The version each new observation creates (changed) or repeats (unchanged)."""
    c = _cat(spark, root)
    return V.number_versions(c.versions, c.observations)


def commit_observations(spark: SparkSession, root: str) -> DataFrame:
    """New versions made by the poll log, numbered after each dataset's stored head."""
    c = _cat(spark, root)
    return V.commit_observations(c.versions, c.observations)


def unchanged_poll_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per source: distinct new polls, how many made a version, and the share that did not."""
    c = _cat(spark, root)
    return V.unchanged_poll_rate(c.versions, c.observations)


def late_observations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct observations created before their dataset's stored head time."""
    c = _cat(spark, root)
    return V.late_observations(c.versions, c.observations)


def change_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Gaps in seconds between creation times of consecutive stored versions (by version number)."""
    return V.change_intervals(_cat(spark, root).versions)


def version_churn_daily(spark: SparkSession, root: str) -> DataFrame:
    """New stored versions per dataset and UTC calendar day."""
    return V.version_churn_daily(_cat(spark, root).versions)


def duplicate_content_across_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Checksums stored by versions of two or more datasets."""
    return V.duplicate_content_across_datasets(_cat(spark, root).versions)


# --- catalog ----------------------------------------------------------------------------------

def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog dataset with its fields and number of available versions (0 when none)."""
    c = _cat(spark, root)
    return catalog.dataset_summary(c.datasets, c.versions)


def version_records(spark: SparkSession, root: str) -> DataFrame:
    """Each stored version with its nested dataset summary and its file (NULL when it has none)."""
    c = _cat(spark, root)
    return catalog.version_records(c.versions, c.datasets)


def version_at(spark: SparkSession, root: str) -> DataFrame:
    """Each version a run asked for: the named one, or the head when no number is given."""
    c = _cat(spark, root)
    return catalog.version_at(c.task_results, c.versions)


def resolve_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Every flow input resolved to a concrete version (pinned, or the head) with its file metadata."""
    c = _cat(spark, root)
    return catalog.resolve_inputs(c.flow_inputs, c.versions)


def version_history(spark: SparkSession, root: str) -> DataFrame:
    """All stored versions, ascending, of every dataset that some flow reads."""
    c = _cat(spark, root)
    return catalog.version_history(c.versions, c.flow_inputs)


def page_datasets(spark: SparkSession, root: str) -> DataFrame:
    """A page of dataset summaries; only the page's datasets are counted."""
    c = _cat(spark, root)
    return catalog.page_datasets(c.datasets, c.versions, 1, catalog.PER_PAGE)


def page_flows(spark: SparkSession, root: str) -> DataFrame:
    """The first listing page of registered flows, by flow_id descending."""
    return catalog.page_flows(_cat(spark, root).flows, 1, catalog.PER_PAGE)


def page_runs(spark: SparkSession, root: str) -> DataFrame:
    """A page of returned runs; repeated deliveries of a run count once (copies are whole-row equal)."""
    return catalog.page_runs(_cat(spark, root).task_results, 1, catalog.PER_PAGE)


def tag_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (data_id, tag_id) links with the tag's name and counts from either side."""
    return catalog.tag_datasets(_cat(spark, root).tag_links)


def datasets_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Each tag name, ignoring case and padding, with its tag ids and number of labelled datasets."""
    return catalog.datasets_by_tag(_cat(spark, root).tag_links)


def dataset_name_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Datasets whose names are equal apart from case and white space."""
    return catalog.dataset_name_duplicates(_cat(spark, root).datasets)


def lookup_referenced_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Every referenced dataset id, where it is referenced, and whether the catalog has it."""
    c = _cat(spark, root)
    return catalog.lookup_referenced_datasets(
        c.datasets, versions=c.versions, observations=c.observations, payloads=c.payloads, tag_links=c.tag_links,
        flow_inputs=c.flow_inputs, flow_outputs=c.flow_outputs, task_results=c.task_results,
    )


def dataset_links(spark: SparkSession, root: str) -> DataFrame:
    """Producing and consuming flows of each catalog dataset, and its first (lowest) producer."""
    c = _cat(spark, root)
    return catalog.dataset_links(c.datasets, c.flow_inputs, c.flow_outputs)


def stale_sources(spark: SparkSession, root: str) -> DataFrame:
    """Polled sources whose head is older than ``max_age_days`` before ``as_of``, or that have no head time."""
    c = _cat(spark, root)
    return catalog.stale_sources(c.datasets, c.versions, STALE_AS_OF, STALE_MAX_AGE_DAYS)


def register_dataset_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each registration request accepted with a new data_id, or rejected with the first missing field."""
    r = catalog.register_dataset_requests(_cat(spark, root).dataset_requests)
    return r.drop("submitted_at", "tags")


# --- staleness --------------------------------------------------------------------------------

def due_flows_any(spark: SparkSession, root: str) -> DataFrame:
    """ANY-input flows: due when never run or some input's head is newer than the last execution."""
    c = _cat(spark, root)
    return staleness.due_flows_any(c.flows, c.flow_inputs, c.versions)


def due_flows_all(spark: SparkSession, root: str) -> DataFrame:
    """ALL-input flows: due when never run or every input's head is newer (no inputs: always due)."""
    c = _cat(spark, root)
    return staleness.due_flows_all(c.flows, c.flow_inputs, c.versions)


def overdue_flows(spark: SparkSession, root: str) -> DataFrame:
    """INGESTION and TIMER flows with at least one tick since their last execution."""
    return staleness.overdue_flows(_cat(spark, root).flows, SCHEDULE_AS_OF)


def schedule_due_flows(spark: SparkSession, root: str) -> DataFrame:
    """Every flow due at ``as_of`` under its policy, with the reason."""
    c = _cat(spark, root)
    return staleness.schedule_due_flows(c.flows, c.flow_inputs, c.versions, SCHEDULE_AS_OF)


def dependent_flows(spark: SparkSession, root: str) -> DataFrame:
    """Flows reading at least one changed dataset, with the sorted changed inputs."""
    c = _cat(spark, root)
    return staleness.dependent_flows(c.flow_inputs, staleness.changed_datasets(c.versions, c.observations))


def mark_flows_executed(spark: SparkSession, root: str) -> DataFrame:
    """Each flow's last_executed moved forward to its latest submitted run (any status)."""
    c = _cat(spark, root)
    return staleness.mark_flows_executed(c.flows, c.task_results)


# --- returned runs ----------------------------------------------------------------------------

def validate_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """One row per violation of an envelope: (run_id, path, problem)."""
    return lineage.envelope_violations(_cat(spark, root).task_results)


def normalize_task_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Each counted output entry as typed file metadata ready to commit."""
    return lineage.normalize_task_outputs(_cat(spark, root).task_results)


def record_task_results(spark: SparkSession, root: str) -> DataFrame:
    """One row per (run, role, alias): inputs resolved to versions, outputs committed or repeated."""
    c = _cat(spark, root)
    return lineage.record_task_results(c.task_results, c.versions)


def version_lineage(spark: SparkSession, root: str) -> DataFrame:
    """One-hop edges: input version → run → output version (NULL inputs for a run without any)."""
    c = _cat(spark, root)
    return lineage.version_lineage(c.task_results, c.versions)


def irreproducible_runs(spark: SparkSession, root: str) -> DataFrame:
    """Analyses that returned different contents for the same function, arguments and input versions."""
    return lineage.irreproducible_runs(_cat(spark, root).task_results)


def run_records(spark: SparkSession, root: str) -> DataFrame:
    """Each recorded run with sorted arrays of its input and output versions."""
    c = _cat(spark, root)
    return lineage.run_records(c.task_results, c.versions)


def flow_run_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per flow: run counts by status, last submission and mean completion time."""
    return lineage.flow_run_stats(_cat(spark, root).task_results)


def failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Each failed run once, with the owner's address for notification."""
    c = _cat(spark, root)
    return lineage.failure_report(c.task_results, c.flows)


# --- flow registration ------------------------------------------------------------------------

def argument_hash(spark: SparkSession, root: str) -> DataFrame:
    """Each request's identity: function id and the hash of kwargs plus inputs."""
    return flow_ops.argument_hash(_cat(spark, root).flow_requests)


def new_functions(spark: SparkSession, root: str) -> DataFrame:
    """Function ids named by requests that no registered flow uses yet."""
    c = _cat(spark, root)
    return flow_ops.new_functions(c.flow_requests, c.flows)


def new_flows(spark: SparkSession, root: str) -> DataFrame:
    """Requests whose identity is neither registered nor repeated earlier in the batch."""
    c = _cat(spark, root)
    return flow_ops.new_flows(c.flow_requests, c.flows)


def declare_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Output datasets of the new flow requests."""
    c = _cat(spark, root)
    return flow_ops.declare_outputs(c.flow_requests, c.flows)


def bind_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Each named input bound to its catalog dataset; ``request_ok`` when all inputs of the request exist."""
    c = _cat(spark, root)
    return flow_ops.bind_inputs(c.flow_requests, c.datasets)


def expand_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Each registered flow's tasks with function, endpoint, sorted inputs and outputs."""
    c = _cat(spark, root)
    return flow_ops.expand_tasks(c.flows, c.flow_inputs, c.flow_outputs)


def flow_records(spark: SparkSession, root: str) -> DataFrame:
    """Each flow with its input and output dataset summaries and last execution as ctime text."""
    c = _cat(spark, root)
    return flow_ops.flow_records(c.flows, c.flow_inputs, c.flow_outputs, c.datasets, c.versions)


def register_flow_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each flow request registered, rejected with a reason, or found a duplicate of a known flow."""
    c = _cat(spark, root)
    return flow_ops.register_flow_requests(c.flow_requests, c.flows, c.datasets)


def lookup_flows(spark: SparkSession, root: str) -> DataFrame:
    """The full record of every flow that a returned run or a poll names, or that it is not registered."""
    c = _cat(spark, root)
    ids = c.task_results.select("flow_id").unionByName(c.observations.select("flow_id"))
    return flow_ops.lookup_flows(ids, flow_records(spark, root))


def flow_identity_collisions(spark: SparkSession, root: str) -> DataFrame:
    """(function_id, arg_hash) pairs held by two or more registered flows."""
    return flow_ops.flow_identity_collisions(_cat(spark, root).flows)


# --- dependency and lineage graphs ------------------------------------------------------------

def dataset_reachability(spark: SparkSession, root: str) -> DataFrame:
    """Every (source_id, target_id) reachable in the dataset graph with the least number of hops."""
    c = _cat(spark, root)
    return graph.dataset_reachability(c.flow_inputs, c.flow_outputs)


def upstream_sources(spark: SparkSession, root: str) -> DataFrame:
    """For each derived dataset, the polled sources it depends on, with least distance."""
    c = _cat(spark, root)
    return graph.upstream_sources(c.flow_inputs, c.flow_outputs, c.datasets)


def dependency_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Datasets that can reach themselves, with the least cycle length."""
    c = _cat(spark, root)
    return graph.dependency_cycles(c.flow_inputs, c.flow_outputs)


def dataset_graph_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of flows and datasets, ignoring direction; labelled by their smallest data_id."""
    c = _cat(spark, root)
    return graph.dataset_graph_components(c.flow_inputs, c.flow_outputs)


def impact_of_changes(spark: SparkSession, root: str) -> DataFrame:
    """Flows that must eventually rerun because ``changed`` datasets changed, with least depth and roots."""
    c = _cat(spark, root)
    changed = staleness.changed_datasets(c.versions, c.observations)
    return graph.impact_of_changes(c.flow_inputs, c.flow_outputs, changed)


def trace_upstream_versions(spark: SparkSession, root: str) -> DataFrame:
    """All version ancestors of every output version, with least depth, through run lineage."""
    c = _cat(spark, root)
    return graph.trace_upstream_versions(lineage.version_lineage(c.task_results, c.versions))


def outdated_versions(spark: SparkSession, root: str) -> DataFrame:
    """Results that rest, directly or not, on versions that have been replaced, and how far behind those are."""
    c = _cat(spark, root)
    return graph.outdated_versions(lineage.version_lineage(c.task_results, c.versions), c.versions)


# --- ingestion --------------------------------------------------------------------------------

def fetch_sources(spark: SparkSession, root: str) -> DataFrame:
    """GET every polled source's URL on the executors; failures come back as rows with ``error``."""
    return ingest.fetch_sources(_cat(spark, root).datasets)


def describe_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Each successful reply described as a payload."""
    return ingest.describe_payloads(_cat(spark, root).payloads)


def decode_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Each reply decoded by its declared charset, with a flag for bodies that cannot be decoded."""
    return ingest.decode_payloads(_cat(spark, root).payloads)


def write_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Landing manifest of the accepted replies: file name, checksum and size of the bytes landed."""
    return ingest.write_payloads(_cat(spark, root).payloads)


def verify_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Accept or reject each reply whole: ``check(body, fields)`` raising rejects it, with the error text."""
    return ingest.verify_payloads(_cat(spark, root).payloads, ingest.report_check)


def modify_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Replies after the user step, described from the bytes that would be committed."""
    return ingest.modified_descriptions(_cat(spark, root).payloads, ingest.to_utf8)


def read_versions(spark: SparkSession, root: str) -> DataFrame:
    """The records inside each source's latest accepted reply, labelled with dataset and fetch."""
    return ingest.read_versions(_cat(spark, root).payloads)


def ingest_sources(spark: SparkSession, root: str) -> DataFrame:
    """One outcome per reply: failed (with reason), new_version or unchanged."""
    c = _cat(spark, root)
    return ingest.ingest_sources(c.payloads, c.versions)


def ingest_failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Each failed fetch with its source, ingestion flow and owner, for notification."""
    c = _cat(spark, root)
    return ingest.ingest_failure_report(c.payloads, c.flows, c.flow_outputs)


def validate_observations(spark: SparkSession, root: str) -> DataFrame:
    """One row per failed check of each distinct observation: unknown dataset or flow, bad size, future time."""
    c = _cat(spark, root)
    return ingest.validate_observations(c.observations, c.datasets, c.flows)


# --- search -----------------------------------------------------------------------------------

# The standing search: words, a tag and a creation range (inclusive, as yyyy/MM/dd text).
SEARCH_WORDS = ["cases", "daily"]
SEARCH_TAG = "regional"
SEARCH_FROM, SEARCH_TO = "2024/01/01", "2024/12/31"


def publish_search_documents(spark: SparkSession, root: str) -> DataFrame:
    """One public search document per stored version of a catalog dataset."""
    c = _cat(spark, root)
    return search.publish_search_documents(c.versions, c.datasets, c.tag_links, c.flow_outputs)


def search_versions(spark: SparkSession, root: str) -> DataFrame:
    """Documents meeting every condition, unranked."""
    docs = publish_search_documents(spark, root)
    return search.search_versions(docs, search.matches(SEARCH_WORDS, SEARCH_TAG, SEARCH_FROM, SEARCH_TO))


def search_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The published versions that match each standing free-text query, found through an index written for them."""
    c = _cat(spark, root)
    path = run_dir(spark, "search_index")
    phrases.write_index(phrases.index_documents(search.dataset_documents(c.datasets, c.tag_links, c.flow_outputs)), path)
    hits = phrases.search_phrases(spark.read.schema(phrases.INDEX).parquet(path), SEARCH_QUERIES)
    return hits.join(c.versions.select("version_id", "data_id", "version"), "data_id").select("query", "version_id", "data_id", "version")


# --- approximate profiles ---------------------------------------------------------------------

def approx_distinct_checksums(spark: SparkSession, root: str) -> DataFrame:
    """Per storage collection: exact poll count and estimated number of distinct checksums."""
    c = _cat(spark, root)
    return stats.approx_distinct_checksums(c.observations, c.datasets)


def approx_run_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per function: number of completed runs and estimated median and 95th percentile duration."""
    return stats.approx_run_latency_quantiles(_cat(spark, root).task_results)


def approx_payload_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per file format of successful replies: count, total bytes and estimated size quantiles."""
    return stats.approx_payload_size_quantiles(_cat(spark, root).payloads)


# --- landed files -----------------------------------------------------------------------------

def read_stored_versions(spark: SparkSession, root: str) -> DataFrame:
    """The exact records of every stored version, each from its own unaltered file."""
    c = _cat(spark, root)
    return landed.read_stored_versions(c.landed_versions, c.landed_files)


def unreadable_versions(spark: SparkSession, root: str) -> DataFrame:
    """Each stored version that cannot be read back, with the reason."""
    c = _cat(spark, root)
    return landed.unreadable_versions(c.landed_versions, c.landed_files)


def record_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Records added, removed or revised from each version of a dataset to its next one."""
    c = _cat(spark, root)
    return landed.record_revisions(c.landed_versions, c.landed_files)


def audit_landing_store(spark: SparkSession, root: str) -> DataFrame:
    """Landed files that are missing, altered, or named by no version."""
    c = _cat(spark, root)
    return landed.audit_landing_store(c.landed_versions, c.landed_files)


def check_version_records(spark: SparkSession, root: str) -> DataFrame:
    """Per stored version and data rule, how many of its records fail, and the first that does."""
    c = _cat(spark, root)
    return record_checks.check_version_records(c.landed_versions, c.landed_files)


def reporting_triangle(spark: SparkSession, root: str) -> DataFrame:
    """How complete each day's cases were at each later version of a dataset."""
    c = _cat(spark, root)
    return landed.reporting_triangle(c.landed_versions, c.landed_files)


# --- analyses ---------------------------------------------------------------------------------

def apply_tasks(spark: SparkSession, root: str) -> DataFrame:
    """The area totals of every task's input rows; Spark groups the rows, so a task may read versions of any size."""
    c = _cat(spark, root)
    tasks = flow_ops.expand_tasks(c.flows, c.flow_inputs, c.flow_outputs)
    versions, files = analysis.with_replies(c.versions, c.payloads)
    rows = analysis.input_rows(tasks, versions, files)
    return analysis.apply_tasks_frame(tasks, rows, versions, analysis.area_totals_frame)


def analyse_due_flows(spark: SparkSession, root: str) -> DataFrame:
    """Commit the fetched replies, run the tasks that are due then, and commit what they return.

    One row per task and output dataset, with the version it made or repeats.
    """
    c = _cat(spark, root)
    versions, files = analysis.with_replies(c.versions, c.payloads)
    due = staleness.schedule_due_flows(c.flows, c.flow_inputs, versions, SCHEDULE_AS_OF).filter(
        F.col("policy").isin(POLICY_TIMER, POLICY_ANY_INPUT, POLICY_ALL_INPUT)
    )
    tasks = flow_ops.expand_tasks(c.flows, c.flow_inputs, c.flow_outputs).join(
        due.select("flow_id"), "flow_id", "left_semi"
    )
    return analysis.analyse(tasks, versions, files, c.flow_outputs, transform=analysis.area_totals_frame)


def run_parameter_sweeps(spark: SparkSession, root: str) -> DataFrame:
    """The peak of cases that each sweep task finds in each of its inputs, for the averaging window it sets."""
    c = _cat(spark, root)
    columns = ["data_id", "version", "seq", "version_id"]
    heads = c.versions.select(*columns).unionByName(c.landed_versions.select(*columns))
    return sweeps.run_sweeps(c.flows, c.flow_inputs, heads, c.landed_versions, c.landed_files,
                             sweeps.window_days(F.col("kwargs")), "window", sweeps.peaks)


def cascade_new_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every analysis that the landed versions set off, directly or through other results, wave by wave."""
    c = _cat(spark, root)
    return cascade.cascade_new_versions(c.flows, c.flow_inputs, c.flow_outputs, c.versions, c.landed_versions, c.landed_files)


# --- operations -------------------------------------------------------------------------------

def source_fetch_health(spark: SparkSession, root: str) -> DataFrame:
    """Per polled source: fetches, accepted ones, failures by reason, last success and failures since it."""
    c = _cat(spark, root)
    return monitoring.source_fetch_health(c.payloads, c.datasets)


def flow_output_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per flow with inputs and outputs: newest input head time, oldest output head time and the gap in seconds."""
    c = _cat(spark, root)
    return monitoring.flow_output_lag(c.flows, c.flow_inputs, c.flow_outputs, c.versions)


def current_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog dataset with its version count and head after committing the pending poll log.

    The stored history and the versions the poll log adds are combined without
    writing anything: how many real versions does each dataset have, and which
    one is current?
    """
    c = _cat(spark, root)
    # the new versions feed both the counts and the heads: compute them once
    new = materialize(V.as_version_rows(V.commit_observations(c.versions, c.observations)))
    history = c.versions.unionByName(new.select(*c.versions.columns))
    heads = V.latest_versions(history).select(
        "data_id", F.col("version").alias("head_version"), F.col("checksum").alias("head_checksum"),
        F.col("created_at").alias("head_created_at"),
    )
    return catalog.dataset_summary(c.datasets, history).join(heads, "data_id", "left")


CURRENT_CATALOG_SQL = catalog.CURRENT_CATALOG_SQL_TEMPLATE.format(commit=V.COMMIT_OBSERVATIONS_SQL)


def orphan_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Catalog datasets with no source URL and no producing flow."""
    c = _cat(spark, root)
    return monitoring.orphan_datasets(c.datasets, c.flow_outputs, c.versions)


def ingestion_runs(spark: SparkSession, root: str) -> DataFrame:
    """One ingestion run per accepted reply, linked to its version and its ingestion flow."""
    c = _cat(spark, root)
    return monitoring.ingestion_runs(ingest.ingest_sources(c.payloads, c.versions), c.flows, c.flow_outputs)


def dataset_blast_radius(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset read by a flow: datasets and flows downstream of it, and the deepest hop."""
    c = _cat(spark, root)
    return graph.dataset_blast_radius(c.flow_inputs, c.flow_outputs)
