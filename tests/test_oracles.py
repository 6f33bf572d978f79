"""Each batch report against its reference SQL, run by DuckDB over the same tables."""

import os

import pytest

from strata.operators import catalog, graph, ingest, lineage, monitoring, phrases, search, staleness
from strata.operators import flows as flow_ops
from strata.operators import versions as V
from strata.plans import jobs

from .oracle import same_rows

CASES = {
    "latest_versions": (jobs.latest_versions, catalog.LATEST_VERSIONS_SQL),
    "flag_changes": (jobs.flag_changes, V.FLAG_CHANGES_SQL),
    "number_versions": (jobs.number_versions, V.NUMBER_VERSIONS_SQL),
    "commit_observations": (jobs.commit_observations, V.COMMIT_OBSERVATIONS_SQL),
    "unchanged_poll_rate": (jobs.unchanged_poll_rate, V.UNCHANGED_POLL_RATE_SQL),
    "late_observations": (jobs.late_observations, V.LATE_OBSERVATIONS_SQL),
    "change_intervals": (jobs.change_intervals, V.CHANGE_INTERVALS_SQL),
    "version_churn_daily": (jobs.version_churn_daily, V.VERSION_CHURN_DAILY_SQL),
    "duplicate_content_across_datasets": (jobs.duplicate_content_across_datasets, catalog.DUPLICATE_CONTENT_SQL),
    "dataset_summary": (jobs.dataset_summary, catalog.DATASET_SUMMARY_SQL),
    "version_history": (jobs.version_history, catalog.VERSION_HISTORY_SQL),
    "version_at": (jobs.version_at, catalog.VERSION_AT_SQL),
    "resolve_inputs": (jobs.resolve_inputs, catalog.RESOLVE_INPUTS_SQL),
    "page_datasets": (jobs.page_datasets, catalog.PAGE_DATASETS_SQL),
    "page_flows": (jobs.page_flows, catalog.PAGE_FLOWS_SQL),
    "page_runs": (jobs.page_runs, catalog.PAGE_RUNS_SQL),
    "tag_datasets": (jobs.tag_datasets, catalog.TAG_DATASETS_SQL),
    "datasets_by_tag": (jobs.datasets_by_tag, catalog.DATASETS_BY_TAG_SQL),
    "dataset_name_duplicates": (jobs.dataset_name_duplicates, catalog.DATASET_NAME_DUPLICATES_SQL),
    "lookup_referenced_datasets": (jobs.lookup_referenced_datasets, catalog.LOOKUP_REFERENCED_DATASETS_SQL),
    "dataset_links": (jobs.dataset_links, catalog.DATASET_LINKS_SQL),
    "stale_sources": (jobs.stale_sources, catalog.STALE_SOURCES_SQL),
    "register_dataset_requests": (
        lambda s, r: jobs.register_dataset_requests(s, r).drop("data_id"), catalog.REGISTER_DATASET_REQUESTS_SQL
    ),
    "due_flows_any": (jobs.due_flows_any, staleness.DUE_FLOWS_ANY_SQL),
    "due_flows_all": (jobs.due_flows_all, staleness.DUE_FLOWS_ALL_SQL),
    "overdue_flows": (jobs.overdue_flows, staleness.OVERDUE_FLOWS_SQL),
    "mark_flows_executed": (jobs.mark_flows_executed, staleness.MARK_FLOWS_EXECUTED_SQL),
    "flow_run_stats": (jobs.flow_run_stats, lineage.FLOW_RUN_STATS_SQL),
    "failure_report": (jobs.failure_report, lineage.FAILURE_REPORT_SQL),
    "new_functions": (jobs.new_functions, flow_ops.NEW_FUNCTIONS_SQL),
    "flow_identity_collisions": (jobs.flow_identity_collisions, flow_ops.FLOW_IDENTITY_COLLISIONS_SQL),
    "bind_inputs": (jobs.bind_inputs, flow_ops.BIND_INPUTS_SQL),
    "describe_payloads": (jobs.describe_payloads, ingest.DESCRIBE_PAYLOADS_SQL),
    "publish_search_documents": (jobs.publish_search_documents, search.PUBLISH_SEARCH_DOCUMENTS_SQL),
    "search_versions": (jobs.search_versions, search.SEARCH_VERSIONS_SQL),
    "search_phrases": (jobs.search_phrases, phrases.SEARCH_PHRASES_SQL),
    "upstream_sources": (jobs.upstream_sources, graph.UPSTREAM_SOURCES_SQL),
    "dependency_cycles": (jobs.dependency_cycles, graph.DEPENDENCY_CYCLES_SQL),
    "version_records": (jobs.version_records, catalog.VERSION_RECORDS_SQL),
    "flow_records": (jobs.flow_records, flow_ops.FLOW_RECORDS_SQL),
    "flow_output_lag": (jobs.flow_output_lag, monitoring.FLOW_OUTPUT_LAG_SQL),
    "schedule_due_flows": (jobs.schedule_due_flows, staleness.SCHEDULE_DUE_FLOWS_SQL),
    "dependent_flows": (jobs.dependent_flows, V.DEPENDENT_FLOWS_SQL),
    "current_catalog": (jobs.current_catalog, jobs.CURRENT_CATALOG_SQL),
    "orphan_datasets": (jobs.orphan_datasets, monitoring.ORPHAN_DATASETS_SQL),
    "validate_observations": (jobs.validate_observations, ingest.VALIDATE_OBSERVATIONS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    run, sql = CASES[name]
    ok, why = same_rows(run(spark, root), sql, root)
    assert ok, why
