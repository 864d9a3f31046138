"""Compare each job with its independent reference SQL on recorded, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rosterflow.jobs import get_builtin_jobs
from rosterflow.learning import labels
from rosterflow.plans import (
    consumer_audits,
    delivery_audits,
    duplicates,
    exports,
    history,
    identity,
    lifecycle,
    loading,
    merging,
    privacy,
    quality,
    refetching,
    reports,
    republishing,
    responses,
    run_audits,
    schema_audits,
    screening,
    stages,
    topic_audits,
)
from rosterflow.streaming import (
    activity,
    archive,
    consumer,
    cutoff,
    derived,
    matching,
    monitors,
    patching,
    producer,
    takeover,
)
from tests.support import assert_same, run_sql

SQL_BY_JOB = {
    activity.stream_edit_sessions: activity.EDIT_SESSIONS_SQL,
    activity.stream_new_users: activity.NEW_USERS_SQL,
    archive.archive_topics_by_day: archive.MESSAGES_PER_DAY_SQL,
    consumer.apply_tombstones: consumer.SURVIVING_USERS_SQL,
    consumer.consume_users_to_table: consumer.LATEST_USERS_SQL,
    consumer.decode_messages: consumer.DECODED_MESSAGES_SQL,
    consumer.message_rejects: consumer.REJECTED_MESSAGES_SQL,
    consumer_audits.commit_delay_per_batch: consumer_audits.COMMIT_DELAYS_SQL,
    consumer_audits.consumer_lag: consumer_audits.DAILY_LAG_SQL,
    consumer_audits.consumer_pauses: consumer_audits.PAUSES_SQL,
    consumer_audits.retention_loss_audit: consumer_audits.RETENTION_LOSSES_SQL,
    cutoff.stream_late_cutoff: cutoff.HOURLY_CUTOFF_SQL,
    delivery_audits.lost_send_audit: delivery_audits.UNDELIVERED_RESPONSES_SQL,
    delivery_audits.stale_overwrite_audit: delivery_audits.STALE_OVERWRITES_SQL,
    delivery_audits.trace_profile_delivery: delivery_audits.DELIVERY_TRACES_SQL,
    derived.stream_email_lookup: derived.EMAIL_LOOKUP_SQL,
    derived.stream_users_per_country: derived.USERS_PER_COUNTRY_SQL,
    duplicates.duplicate_emails: duplicates.SHARED_EMAILS_SQL,
    exports.export_and_restore_users: exports.RESTORED_DUMPS_SQL,
    exports.masked_user_export: exports.MASKED_USERS_SQL,
    exports.typed_user_table: exports.TYPED_USERS_SQL,
    history.restore_table_as_of: history.USERS_AS_OF_SQL,
    history.user_change_feed: history.CHANGE_FEED_SQL,
    history.user_version_history: history.VERSION_HISTORY_SQL,
    identity.golden_profiles: identity.GOLDEN_PROFILES_SQL,
    identity.identity_clusters: identity.IDENTITY_CLUSTERS_SQL,
    identity.identity_clusters_after_import: identity.CLUSTERS_AFTER_IMPORT_SQL,
    labels.label_consistency_audit: labels.LABEL_INCONSISTENCIES_SQL,
    lifecycle.daily_table_growth: lifecycle.DAILY_GROWTH_SQL,
    lifecycle.roll_back_user_topic: lifecycle.ROLLBACK_WRITES_SQL,
    loading.add_dob_and_backfill: loading.USERS_WITH_DOB_SQL,
    loading.batch_insert_users: loading.USERS_AFTER_IMPORT_SQL,
    loading.compact_user_versions: loading.COMPACTED_USERS_SQL,
    loading.prepare_and_scan_table: loading.STORED_USERS_SQL,
    matching.stream_match_requests: matching.REQUEST_OUTCOMES_SQL,
    merging.merge_newer_only: merging.NEWER_ONLY_MERGE_SQL,
    merging.merge_partial_updates: merging.PATCHED_USERS_SQL,
    merging.reconcile_topic_and_table: merging.RECONCILIATION_SQL,
    monitors.stream_fetch_error_rate: monitors.FETCH_ERROR_RATE_SQL,
    monitors.stream_topic_throughput: monitors.TOPIC_THROUGHPUT_SQL,
    patching.stream_partial_updates: merging.PATCHED_USERS_SQL,
    privacy.cross_topic_leaks: privacy.LEAKED_USERS_SQL,
    privacy.erase_deleted_users: privacy.ERASED_ROWS_SQL,
    producer.bounded_ingest_runs: producer.RECORDS_WITHIN_DEADLINE_SQL,
    quality.column_quality_profile: quality.TEXT_PROFILE_SQL,
    quality.validate_stored_users: quality.FIELD_ERRORS_SQL,
    refetching.resend_lost_profiles: refetching.UNDELIVERED_RECORDS_SQL,
    refetching.retry_failed_requests: refetching.RETRYABLE_REQUESTS_SQL,
    reports.age_gender_country_cube: reports.DEMOGRAPHIC_CUBE_SQL,
    reports.registrations_by_month: reports.MONTHLY_REGISTRATIONS_SQL,
    reports.top_cities_by_country: reports.TOP_LOCATIONS_SQL,
    republishing.compact_user_topic: republishing.LATEST_PAYLOADS_SQL,
    republishing.redrive_dead_letters: republishing.RECOVERED_RECORDS_SQL,
    responses.explode_all_results: responses.ALL_PROFILES_SQL,
    responses.fetch_profiles: responses.FETCH_OUTCOMES_SQL,
    responses.flatten_responses: responses.FLAT_RECORDS_SQL,
    responses.response_rejects: responses.REJECTED_RESPONSES_SQL,
    run_audits.daily_run_report: run_audits.RUN_REPORT_SQL,
    run_audits.fetch_concurrency_report: run_audits.OUTCOMES_BY_CONCURRENCY_SQL,
    run_audits.fetch_failure_streaks: run_audits.FAILURE_STREAKS_SQL,
    schema_audits.payload_schema_drift: schema_audits.SCHEMA_DRIFT_SQL,
    schema_audits.response_path_census: schema_audits.PATH_STATS_SQL,
    screening.screen_imports: screening.SCREENED_IMPORTS_SQL,
    stages.coerced_values: stages.COERCED_VALUES_SQL,
    stages.created_users: stages.CREATED_USERS_SQL,
    stages.current_users: stages.CURRENT_USERS_SQL,
    stages.intake_funnel: stages.INTAKE_FUNNEL_SQL,
    stages.missing_profile_paths: stages.MISSING_PATHS_SQL,
    stages.parsed_bodies: stages.PARSED_BODIES_SQL,
    takeover.resume_from_commits: takeover.BACKLOG_USERS_SQL,
    topic_audits.late_message_audit: topic_audits.LATENESS_BANDS_SQL,
    topic_audits.offset_gap_audit: topic_audits.OFFSET_ANOMALIES_SQL,
    topic_audits.partition_balance_report: topic_audits.PARTITION_LOADS_SQL,
}


@pytest.fixture(scope="module")
def folders(recorded_data, awkward_data, empty_data):
    return {"recorded": recorded_data, "awkward": awkward_data, "empty": empty_data}


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Yield a future for each selected test's job. Jobs run concurrently, as they may in one Spark application."""

    def run_job(job, tables):
        session = spark.newSession()
        result = job(session, folders[tables]).toArrow()
        assert not session.streams.active
        return result

    # An application's first stream starts the Python callback server. Run one on its own to avoid a race.
    run_job(consumer.message_rejects, "empty")
    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["tables"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["recorded", "awkward"])
@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(runs, folders, job, tables):
    expected = run_sql(SQL_BY_JOB[job], folders[tables])
    assert expected.num_rows > 0
    assert_same(runs[job, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("job", get_builtin_jobs().values())
def test_job_handles_empty_tables(runs, folders, job, tables):
    result = runs[job, tables].result()
    if job in SQL_BY_JOB:
        assert_same(result, run_sql(SQL_BY_JOB[job], folders[tables]))
    else:
        assert result.num_rows == 0
