"""Tests that streaming jobs produce correct tables despite chunked, out-of-order input and mid-run crashes."""

import hashlib
from dataclasses import dataclass, replace

import pytest
from pyspark.errors import StreamingQueryException

from rosterflow import crosscheck
from rosterflow.plans.merging import PATCHED_USERS_SQL
from rosterflow.plans.responses import REJECTED_RESPONSES_SQL
from rosterflow.schema import MESSAGE_COLUMNS, POSITION_COLUMNS, USER_COLUMNS
from rosterflow.sinks.journal import (
    open_dead_letter_journal,
    open_rejected_response_journal,
)
from rosterflow.sources.files import stream_parquet
from rosterflow.sources.recorded import read_table, stream_table, open_user_topic
from rosterflow.sources.topics import FolderTopic
from rosterflow.streaming import (
    activity,
    archive,
    consumer,
    cutoff,
    derived,
    matching,
    monitors,
    resends,
    takeover,
)
from rosterflow.streaming.dedup import OFFSETS_PER_BLOCK, deduplicate_by_offset
from rosterflow.streaming.drills import inject_failure_once
from rosterflow.streaming.ingest import IngestPipeline
from rosterflow.streaming.patching import consume_patches
from rosterflow.streaming.producer import Producer
from rosterflow.streaming.runtime import Pace, StreamRunner
from tests.support import (
    arrow_table,
    assert_same,
    at,
    append_parquet_file,
    create_df,
    message,
    records,
    request,
    response,
    run_sql,
    collect_sorted_tuples,
    uid,
)

NUM_INPUT_CHUNKS = 3

STORED_AND_CONSUMED_USERS_SQL = f"""
WITH {crosscheck.MESSAGES_CTE}
SELECT {crosscheck.USER_COLUMNS_SQL} FROM latest
UNION ALL
SELECT {crosscheck.USER_COLUMNS_SQL} FROM stored_users ANTI JOIN latest USING (id)
"""


@dataclass(frozen=True)
class CrashingRunner(StreamRunner):
    """Runner that fails each run after its first batch is written but before it is committed, then restarts it."""

    def run(self, stream, write, mode="append"):
        assert inject_failure_once(
            lambda failing_runner: failing_runner.run(stream, write, mode), self
        )
        return super().run(stream, write, mode)


def count_input_rows(queries) -> int:
    """Return the number of rows the queries read from their sources. A batch computed twice is counted twice."""
    return sum(
        progress.numInputRows for query in queries for progress in query.recentProgress
    )


@pytest.fixture
def runner(workspace):
    return CrashingRunner(workspace.path("checkpoint"))


@pytest.fixture
def pieces(spark, awkward_data, tmp_path):
    """Append a table (by default the user topic) in chunks, yielding its streaming DataFrame after each one.

    Rows are split round-robin, which is the worst case: duplicates land in different chunks, and older rows arrive
    after newer ones.
    """

    def stream_chunks(table=None):
        source_df = (
            read_table(spark, awkward_data, table)
            if table
            else open_user_topic(spark, awkward_data).read()
        )
        table = table or "topic_messages"
        rows = records(source_df)
        for chunk_index in range(NUM_INPUT_CHUNKS):
            yield stream_parquet(
                spark,
                append_parquet_file(
                    tmp_path / table, table, rows[chunk_index::NUM_INPUT_CHUNKS]
                ),
                dict(source_df.dtypes),
            )

    return stream_chunks


@pytest.fixture
def expect(awkward_data):
    return lambda actual, expected_sql: assert_same(
        actual, run_sql(expected_sql, awkward_data)
    )


@pytest.fixture
def stored(spark, awkward_data):
    return read_table(spark, awkward_data, "stored_users")


@pytest.fixture
def quarantine(spark, workspace):
    return open_dead_letter_journal(spark, workspace.path("quarantine"))


def test_consumer(
    spark, awkward_data, workspace, pieces, runner, expect, stored, quarantine
):
    job = consumer.Consumer(workspace.restored_table(stored), quarantine)
    progress_updates = [
        progress
        for messages_df in pieces()
        for progress in job.run(messages_df, runner).recentProgress
    ]
    expect(job.table.read(), STORED_AND_CONSUMED_USERS_SQL)
    dead_letters_sql = (
        "SELECT reason, msg_key, msg_value FROM judged_messages WHERE reason NOT NULL"
    )
    expect(
        quarantine.read().select("reason", "msg_key", "msg_value"),
        f"WITH {crosscheck.MESSAGES_CTE} {dead_letters_sql}",
    )
    assert [progress.batchId for progress in progress_updates] == list(
        range(NUM_INPUT_CHUNKS)
    )
    assert (
        sum(progress.numInputRows for progress in progress_updates)
        == open_user_topic(spark, awkward_data).read().count()
    )


def test_consumer_applies_tombstones(
    workspace, pieces, runner, expect, stored, quarantine
):
    job = consumer.Consumer(
        workspace.restored_table(stored), quarantine, apply_deletions=True
    )
    for messages_df in pieces():
        job.run(messages_df, runner)
    expect(job.table.read(), consumer.SURVIVING_USERS_SQL)


def test_consumer_resumes_from_committed_offsets(
    spark, awkward_data, workspace, pieces, runner, expect, quarantine
):
    prior_commits_df = read_table(spark, awkward_data, "consumer_commits")
    initial_offsets = takeover.get_committed_offsets(prior_commits_df)
    job = consumer.Consumer(
        workspace.table(columns=USER_COLUMNS | POSITION_COLUMNS), quarantine
    )
    commit_journal = takeover.open_commit_journal(spark, workspace.path("commits"))
    queries = [
        takeover.resume_from_offsets(
            job, messages_df, initial_offsets, commit_journal, runner
        )
        for messages_df in pieces()
    ]
    assert (
        count_input_rows(queries) == open_user_topic(spark, awkward_data).read().count()
    )
    expect(job.table.read(), takeover.BACKLOG_USERS_SQL)
    assert takeover.start_offsets(initial_offsets, 3) == {0: 300, 1: 2**31, 2: -2}
    final_offsets = takeover.get_committed_offsets(
        prior_commits_df.unionByName(commit_journal.read())
    )
    assert takeover.backlog(
        open_user_topic(spark, awkward_data).read(), final_offsets
    ).isEmpty()


def test_producer(spark, awkward_data, workspace, pieces, runner, expect):
    job = Producer(
        workspace.topic(),
        open_rejected_response_journal(spark, workspace.path("rejects")),
    )
    request_ids_df = (
        read_table(spark, awkward_data, "api_responses").select("request_id").distinct()
    )
    for responses_df in pieces("api_responses"):
        job.run_once_each(responses_df, request_ids_df, runner)
    expect(job.rejects.read().drop("body", "error"), REJECTED_RESPONSES_SQL)
    assert (
        job.topic.read().count() + job.rejects.read().count() == request_ids_df.count()
    )


def test_archive(spark, awkward_data, workspace, pieces, runner, expect):
    job = archive.MessageArchive(spark, workspace.path("archive"))
    queries = [
        runner.run(messages_df, job.append) for messages_df in pieces("topic_messages")
    ]
    assert (
        count_input_rows(queries)
        == read_table(spark, awkward_data, "topic_messages").count()
    )
    expect(job.read().drop("msg_date"), "SELECT DISTINCT * FROM topic_messages")
    replayed_df = FolderTopic(spark, job.location).read()
    assert collect_sorted_tuples(
        replayed_df, *MESSAGE_COLUMNS
    ) == collect_sorted_tuples(open_user_topic(spark, awkward_data).read().distinct())


def test_archive_ignores_orphaned_task_output_from_killed_application(spark, tmp_path):
    messages_df = create_df(spark, "topic_messages", [message(0, {})])
    orphaned_task_dir = (
        tmp_path / "_temporary" / "0" / "task_202403010000_0001_m_000000"
    )
    archive.MessageArchive(spark, str(orphaned_task_dir)).append(messages_df)
    job = archive.MessageArchive(spark, str(tmp_path))
    job.append(messages_df)
    assert job.read().count() == 1


def test_deduplicates_by_offset_with_one_state_row_per_block(
    spark, workspace, tmp_path
):
    boundary_offsets = [-1, 0, OFFSETS_PER_BLOCK - 1, OFFSETS_PER_BLOCK, 2**62 + 1]
    # The second timestamp falls in the ambiguous DST hour of the session time zone, and the others are outside
    # pandas' nanosecond timestamp range.
    timestamps = [at(days=-700_000), at(days=36, hours=14.25), at(days=2_000_000)]
    boundary_messages = [
        message(offset, b"\xff", time=timestamps[index % 3])
        for index, offset in enumerate(boundary_offsets)
    ]
    sequential_messages = [
        message(offset, None, partition=1) for offset in range(12_000)
    ]
    output_batches = []
    for batch in (
        boundary_messages * 5_000,
        boundary_messages + sequential_messages * 2,
        sequential_messages[:9],
    ):
        stream_df = FolderTopic(
            spark, append_parquet_file(tmp_path, "topic_messages", batch)
        ).stream()
        query = workspace.runner().run(
            deduplicate_by_offset(stream_df),
            lambda batch_df, _: output_batches.append(collect_sorted_tuples(batch_df)),
        )
    assert output_batches == [
        collect_sorted_tuples(arrow_table("topic_messages", rows))
        for rows in (boundary_messages, sequential_messages, [])
    ]
    assert (
        spark.read.format("statestore").load(workspace.path("checkpoint")).count() == 5
    )
    assert query.lastProgress.numInputRows == 9


def test_deduplicates_resent_messages(spark, workspace, pieces, runner, expect):
    deduplicated_topic = workspace.topic("clean")
    receipt_journal = resends.open_receipt_journal(spark, workspace.path("receipts"))
    for messages_df in pieces():
        resends.forward_deduplicated(
            messages_df, deduplicated_topic, receipt_journal, runner
        )
    expected_sql = f"WITH {crosscheck.MESSAGES_CTE} SELECT msg_value FROM valid GROUP BY msg_value, msg_timestamp"
    expect(deduplicated_topic.read().select("msg_value"), expected_sql)


def test_forwards_one_message_from_each_duplicate_group(spark, data_dir):
    positions_by_key = {}
    for row in run_sql(
        f"WITH {crosscheck.MESSAGES_CTE} FROM valid", data_dir
    ).to_pylist():
        key = (
            hashlib.sha256(row["msg_value"]).hexdigest(),
            row["msg_timestamp"],
            row["id"],
        )
        positions_by_key.setdefault(key, set()).add(
            (row["msg_partition"], row["msg_offset"])
        )
    forwarded = collect_sorted_tuples(resends.stream_drop_resends(spark, data_dir))
    assert [row[:3] for row in forwarded] == sorted(positions_by_key)
    assert all(row[3:] in positions_by_key[row[:3]] for row in forwarded)
    assert max(map(len, positions_by_key.values())) > 1


@pytest.mark.parametrize(
    ("source", "aggregate", "statement"),
    [
        (None, monitors.topic_throughput, monitors.TOPIC_THROUGHPUT_SQL),
        ("api_responses", monitors.fetch_error_rate, monitors.FETCH_ERROR_RATE_SQL),
    ],
    ids=["throughput", "error_rate"],
)
def test_monitors(workspace, pieces, runner, expect, source, aggregate, statement):
    table = None
    for windows_df in map(aggregate, pieces(source)):
        table = table or workspace.table(
            "windows", dict(windows_df.dtypes), ["window_start"]
        )
        runner.maintain(windows_df, table)
    expect(table.read(), statement)


def test_watermark_drops_only_rows_later_than_max_delay(spark, workspace, tmp_path):
    table = workspace.table(
        "windows", {"window_start": "timestamp", "messages": "bigint"}, ["window_start"]
    )
    for batch in ([(0, 0), (1, 10)], [(2, 10)], [(3, 0), (4, 9.5)]):
        messages = [message(offset, {}, time=at(hours=hour)) for offset, hour in batch]
        input_dir = append_parquet_file(tmp_path, "topic_messages", messages)
        windows_df = monitors.topic_throughput(
            FolderTopic(spark, input_dir).stream(), max_delay="1 hour"
        )
        StreamRunner(workspace.path("checkpoint")).maintain(windows_df, table)
    assert collect_sorted_tuples(table.read()) == [
        (at(0), 1),
        (at(hours=9.5), 1),
        (at(hours=10), 2),
    ]


def test_sessions(workspace, pieces, runner, expect):
    table = None
    for slots_df in map(activity.activity_slots, pieces()):
        table = table or workspace.table("slots", dict(slots_df.dtypes), ["id", "slot"])
        runner.maintain(slots_df, table)
    expect(activity.sessionize(table.read()), activity.EDIT_SESSIONS_SQL)


def test_new_users(workspace, pieces, runner, expect, stored):
    table = None
    for messages_df in pieces():
        new_users_df = activity.new_users(messages_df, runner.seed(stored.select("id")))
        table = table or workspace.table("new_users", dict(new_users_df.dtypes))
        runner.maintain(new_users_df, table)
    expect(table.read(), activity.NEW_USERS_SQL)


def test_request_response_join(workspace, pieces, runner, expect):
    table = workspace.table("outcomes", matching.OUTCOME_COLUMNS, ["request_id"])
    retries = workspace.table("retries", matching.OUTCOME_COLUMNS, ["request_id"])
    for requests_df, responses_df in zip(
        pieces("api_requests"), pieces("api_responses"), strict=True
    ):
        matching.track_outcomes(requests_df, responses_df, table, retries, runner)
    expect(table.read(), matching.REQUEST_OUTCOMES_SQL)
    expect(
        retries.read(),
        f"FROM ({matching.REQUEST_OUTCOMES_SQL}) WHERE outcome IN ('timeout', 'retry')",
    )


def test_watermarked_join_finalizes_every_request_and_evicts_state(
    spark, workspace, pieces, expect, tmp_path
):
    table = workspace.table("outcomes", matching.OUTCOME_COLUMNS, ["request_id"])
    retries = workspace.table("retries", matching.OUTCOME_COLUMNS, ["request_id"])
    for streams in zip(pieces("api_requests"), pieces("api_responses"), strict=True):
        matching.track_outcomes(*streams, table, retries, workspace.runner(), "2 days")
    assert table.read().where("outcome = 'timeout'").isEmpty()

    append_parquet_file(
        tmp_path / "api_requests", "api_requests", [request(-1, time=at(days=9))]
    )
    append_parquet_file(
        tmp_path / "api_responses", "api_responses", [response(-1, time=at(days=9))]
    )
    query = matching.track_outcomes(
        *streams, table, retries, workspace.runner(), "2 days"
    )
    expect(table.read().where("request_id <> -1"), matching.REQUEST_OUTCOMES_SQL)
    expect(
        retries.read(),
        f"FROM ({matching.REQUEST_OUTCOMES_SQL}) WHERE outcome IN ('timeout', 'retry')",
    )
    assert all(state.numRowsRemoved > 80 for state in query.lastProgress.stateOperators)


@pytest.mark.parametrize("compact_every", [None, 2])
def test_group_counts(workspace, pieces, runner, expect, compact_every):
    counts = workspace.table("counts", derived.COUNT_COLUMNS, derived.GROUP)
    runner = replace(runner, pace=Pace(compact_every=compact_every), tables=[counts])
    for messages_df in pieces():
        derived.count_groups(messages_df, counts, runner)
    expect(counts.read(), derived.USERS_PER_COUNTRY_SQL)
    assert len(counts.unused_folders()) == (1 if compact_every else 0)


def test_patches(workspace, pieces, runner, expect, stored):
    table = workspace.restored_table(stored)
    for messages_df in pieces():
        consume_patches(messages_df, table, runner)
    expect(table.read(), PATCHED_USERS_SQL)


def test_email_index(workspace, pieces, runner, expect, stored):
    lookup = workspace.table("lookup", derived.LOOKUP_COLUMNS, derived.LOOKUP_KEY)
    job = derived.EmailIndex(workspace.restored_table(stored), lookup)
    for messages_df in pieces():
        job.run(messages_df, runner)
    expect(lookup.read(), derived.EMAIL_LOOKUP_SQL)
    expect(job.users.read(), STORED_AND_CONSUMED_USERS_SQL)


def test_closed_hours_never_change(
    spark, awkward_data, workspace, runner, expect, tmp_path
):
    job = cutoff.create_hourly_cutoff(workspace)
    ordered_messages = records(
        open_user_topic(spark, awkward_data).read().orderBy("msg_offset")
    )
    closed_hours = set()
    for end in (40, 300, len(ordered_messages)):
        job.run(
            FolderTopic(
                spark,
                append_parquet_file(tmp_path, "topic_messages", ordered_messages[:end]),
            ).stream(),
            runner,
        )
        previously_closed = closed_hours
        closed_hours = set(
            collect_sorted_tuples(
                job.report().where("closed"), *cutoff.HOUR_KEY, "messages"
            )
        )
        assert closed_hours > previously_closed
    expect(job.report(), cutoff.HOURLY_CUTOFF_SQL)
    assert job.late.read().count() == sum(
        late_count
        for (late_count,) in collect_sorted_tuples(job.report(), "late_messages")
    )


def test_out_of_order_batches_count_each_offset_once_as_on_time_or_late(
    spark, awkward_data, workspace, pieces
):
    job = cutoff.create_hourly_cutoff(workspace)
    closed_hours = set()
    for messages_df in pieces():
        job.run(messages_df, workspace.runner())
        previously_closed = closed_hours
        closed_hours = set(
            collect_sorted_tuples(
                job.report().where("closed"), *cutoff.HOUR_KEY, "messages"
            )
        )
        assert closed_hours >= previously_closed
    on_time_count, late_count = map(
        sum,
        zip(
            *collect_sorted_tuples(job.report(), "messages", "late_messages"),
            strict=True,
        ),
    )
    assert (
        late_count
        == job.late.read().count()
        == open_user_topic(spark, awkward_data).read().distinct().count()
        - on_time_count
    )


def test_clock_skew_does_not_mark_in_order_messages_late(spark, workspace, tmp_path):
    skewed_timestamps = {
        5: at(days=365),
        6: at(days=365),
        59: at(days=365),
        200: at(days=90_000),
        250: at(0),
    }
    messages = [
        message(offset, {}, time=skewed_timestamps.get(offset, at(minutes=offset)))
        for offset in range(300)
    ]
    job = cutoff.create_hourly_cutoff(workspace)
    job.run(
        FolderTopic(
            spark, append_parquet_file(tmp_path, "topic_messages", messages)
        ).stream(),
        workspace.runner(),
    )
    assert collect_sorted_tuples(job.late.read(), "msg_offset", "reason") == [
        (200, "dated_ahead"),
        (250, "hour_closed"),
    ]
    closed_hours = collect_sorted_tuples(
        job.report().where("closed"), "hour_start", "messages"
    )
    assert closed_hours == [
        (at(hours=hour), count) for hour, count in enumerate([57, 60, 60, 59])
    ]


def test_source_error_fails_consumer_and_leaves_no_active_queries(
    spark, workspace, quarantine, tmp_path
):
    input_dir = append_parquet_file(
        tmp_path, "topic_messages", [message(0, {"id": uid(1)})]
    )
    (tmp_path / "damaged.parquet").write_text("made up for the test: not Parquet")
    with pytest.raises(StreamingQueryException):
        consumer.Consumer(workspace.table(), quarantine).run(
            FolderTopic(spark, input_dir).stream(), workspace.runner()
        )
    assert not spark.streams.active


def test_consumer_failure_stops_unbounded_ingest_pipeline(
    spark, awkward_data, workspace, tmp_path
):
    (tmp_path / "file").touch()
    failing_consumer = consumer.Consumer(
        workspace.table(),
        open_dead_letter_journal(spark, str(tmp_path / "file" / "quarantine")),
    )
    pipeline = IngestPipeline(
        Producer(workspace.topic(), workspace.rejected_responses()),
        failing_consumer,
        workspace.path("progress"),
    )
    with pytest.raises(StreamingQueryException):
        pipeline.run(
            stream_table(spark, awkward_data, "api_responses"), Pace(every="1 second")
        )
    assert not spark.streams.active
