"""Tests for HTTP fetching and polling, using fake transports instead of the network."""

import io
import os
import threading
import time
import urllib.error
import urllib.response
import uuid
from email.message import Message
from pathlib import Path

import pytest
from pyspark import TaskContext

from rosterflow.operators.messages import get_valid_messages
from rosterflow.plans.responses import FLAT_RECORDS_SQL
from rosterflow.schema import DATA_FIELDS, FIELD_PATHS
from rosterflow.sources.http import NOT_SENT, Fetcher, http_get
from rosterflow.sources.topics import FolderTopic
from rosterflow.streaming.drills import PlannedCrash
from rosterflow.streaming.polling import (
    Poller,
    generate_request_stream,
    poll_and_store_users,
    timed_live_ingest,
)
from rosterflow.streaming.runtime import Pace, StreamRunner
from tests.support import (
    create_data_folder,
    create_df,
    profile,
    records,
    request,
    response,
    run_sql,
    collect_sorted_tuples,
)

REQUESTED_RECORDS_SQL = (
    f"FROM ({FLAT_RECORDS_SQL}) SEMI JOIN api_requests USING (request_id)"
)


def test_http_get_returns_any_status_and_raises_without_response(monkeypatch):
    def fake_urlopen(url, timeout):
        headers = Message()
        headers["Content-Type"] = "text/plain; charset=latin-1"
        if url.endswith("busy"):
            raise urllib.error.HTTPError(
                url, 503, "busy", Message(), io.BytesIO(b"later")
            )
        if url.endswith("down"):
            raise urllib.error.URLError("refused")
        return urllib.response.addinfourl(
            io.BytesIO(f"é {timeout}".encode("latin-1")), headers, url, 200
        )

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    assert http_get({"url": "https://profiles.example/"}, 3) == (200, "é 3")
    assert http_get({"url": "https://profiles.example/busy"}, 3) == (503, "later")
    with pytest.raises(urllib.error.URLError):
        http_get({"url": "https://profiles.example/down"}, 3)
    with pytest.raises(ValueError, match="not a web address"):
        http_get({"url": "file:///etc/hostname"}, 3)


def test_failed_request_does_not_affect_other_requests(spark):
    def transport(api_request, timeout):
        if api_request["request_id"] == 1:
            raise TimeoutError
        if api_request["request_id"] == 2:
            raise OSError("refused")
        return 404, f"waited {timeout}"

    responses_df = Fetcher(transport, timeout=2.5).fetch(
        create_df(spark, "api_requests", map(request, range(3)))
    )
    expected = [
        (0, 404, "waited 2.5", None),
        (1, None, None, "TimeoutError"),
        (2, None, None, "refused"),
    ]
    assert collect_sorted_tuples(responses_df.drop("finished_at")) == expected


@pytest.mark.parametrize("concurrency", [1, 9])
def test_fetch_respects_concurrency_limit(spark, concurrency):
    def transport(api_request, timeout):
        start_time = time.time()
        time.sleep(0.05)
        return 200, f"{start_time} {time.time()} {os.getpid()}:{threading.get_ident()}"

    responses_df = Fetcher(transport, concurrency=concurrency).fetch(
        create_df(spark, "api_requests", map(request, range(30)))
    )
    intervals = [
        tuple(map(float, body.split()[:2]))
        for (body,) in collect_sorted_tuples(responses_df, "body")
    ]
    peak_concurrency = max(
        sum(start <= timestamp < end for start, end in intervals)
        for timestamp, _ in intervals
    )
    assert min(concurrency, 2) <= peak_concurrency <= concurrency


def test_retries_only_transient_failures(spark):
    def transport(api_request, timeout):
        api_request["tries"] = api_request.get("tries", 0) + 1
        status = [[200], [404], [429, 200], [None, 503, 200], [500, 500, 502]][
            api_request["request_id"]
        ][api_request["tries"] - 1]
        if status is None:
            raise TimeoutError
        return status, f"try {api_request['tries']}"

    responses_df = Fetcher(transport, attempts=3, backoff=0.01).fetch(
        create_df(spark, "api_requests", map(request, range(5)))
    )
    expected = [
        (0, 200, "try 1"),
        (1, 404, "try 1"),
        (2, 200, "try 2"),
        (3, 200, "try 3"),
        (4, 502, "try 3"),
    ]
    assert (
        collect_sorted_tuples(responses_df, "request_id", "status", "body") == expected
    )


def test_retry_backoff_does_not_exceed_deadline(spark):
    fetcher = Fetcher(lambda *_: (503, "busy"), attempts=2, backoff=3_600)
    responses_df = fetcher.fetch(
        create_df(spark, "api_requests", [request(1)]), deadline=time.time() + 600
    )
    assert collect_sorted_tuples(responses_df, "status") == [(503,)]


def test_no_request_is_sent_after_deadline(spark):
    responses_df = Fetcher(lambda *_: (200, "sent")).fetch(
        create_df(spark, "api_requests", [request(1)]), deadline=time.time()
    )
    assert collect_sorted_tuples(responses_df, "body", "error") == [(None, NOT_SENT)]


def test_polling_stops_at_deadline_and_publishes_all_fetched_records(
    spark, workspace, tmp_path
):
    body = response(0, profile())["body"]
    call_log_path = tmp_path / "calls"

    def transport(api_request, timeout):
        with call_log_path.open("a") as log:
            log.write(f"{time.time()}\n")
        time.sleep(0.05)
        return 200, body

    topic = workspace.topic()
    fetcher = Fetcher(transport, concurrency=1)
    poller = Poller(
        fetcher, topic, workspace.rejected_responses(), workspace.path("responses")
    )
    runner = StreamRunner(workspace.path("checkpoint"), Pace(every="0 seconds"))
    requests_df = generate_request_stream(
        spark, "https://profiles.example/api/", per_batch=10
    )
    published_count = 0
    for _ in range(2):
        start_time = time.time()
        poller.run(requests_df, runner, seconds=8)
        call_times = [float(line) for line in call_log_path.read_text().split()]
        ids = {row["id"] for row in records(get_valid_messages(topic.read()))}
        assert not spark.streams.active
        assert max(call_times) < start_time + 8.5
        assert published_count < len(ids) == len(call_times)
        published_count = len(ids)


def test_timed_ingest_publishes_all_valid_responses_given_enough_time(spark, data_dir):
    published = timed_live_ingest(spark, data_dir).toArrow()
    assert collect_sorted_tuples(published, *FIELD_PATHS) == collect_sorted_tuples(
        run_sql(REQUESTED_RECORDS_SQL, data_dir), *FIELD_PATHS
    )
    assert [
        uuid.UUID(user_id).version
        for (user_id,) in set(collect_sorted_tuples(published, "id"))
    ] == [4] * published.num_rows


def test_timed_ingest_publishes_backlog_in_batches_and_resumes_on_rerun(
    spark, workspace, tmp_path
):
    body = response(0, profile())["body"]
    call_log_path = tmp_path / "calls"
    delay_path = tmp_path / "slow"

    def transport(api_request, timeout):
        with call_log_path.open("a") as log:
            log.write(f"{api_request['request_id']}\n")
        if api_request["request_id"] == 15 and delay_path.exists():
            time.sleep(float(delay_path.read_text()))
        return 200, body

    input_dir = create_data_folder(
        tmp_path / "data", api_requests=map(request, range(40))
    )
    fetcher = Fetcher(transport, concurrency=1, requests_per_task=10)
    delay_path.write_text("8")
    assert timed_live_ingest(spark, input_dir, 8, fetcher, workspace.root).count() == 16
    assert len(list(Path(workspace.path("responses")).iterdir())) == 2
    assert (
        timed_live_ingest(spark, input_dir, 600, fetcher, workspace.root).count() == 40
    )
    assert sorted(map(int, call_log_path.read_text().split())) == list(range(40))


def test_two_passes_store_two_users_per_profile_despite_redelivery_after_crash(
    spark, awkward_data, workspace
):
    class FailAfterFirstPublishTopic(FolderTopic):
        def publish(self, messages, delivery=None):
            is_first_publish = self.read().isEmpty()
            super().publish(messages)
            if is_first_publish:
                raise PlannedCrash

    topic = FailAfterFirstPublishTopic(spark, workspace.path("topic"))
    users = poll_and_store_users(
        spark, awkward_data, crashes=2, topic=topic, work_dir=workspace.root
    ).toArrow()
    single_pass_rows = collect_sorted_tuples(
        run_sql(REQUESTED_RECORDS_SQL, awkward_data), *DATA_FIELDS
    )
    assert collect_sorted_tuples(users, *DATA_FIELDS) == [
        row for row in single_pass_rows for _ in range(2)
    ]
    assert topic.read().count() > users.num_rows
    assert {
        uuid.UUID(user_id).version for (user_id,) in collect_sorted_tuples(users, "id")
    } == {4}
    assert "uuid PRIMARY KEY" in Path(workspace.path("setup.cql")).read_text()


@pytest.mark.parametrize(("concurrency", "backlog"), [(None, 400), (2, 70)])
def test_large_backlog_is_fetched_in_few_batches_of_small_tasks(
    spark, workspace, tmp_path, concurrency, backlog
):
    body = response(0, profile(email="REQUEST", phone="TASK"))["body"]

    def transport(api_request, timeout):
        task_id = TaskContext.get().taskAttemptId()
        return 200, body.replace("REQUEST", str(api_request["request_id"])).replace(
            "TASK", str(task_id)
        )

    input_dir = create_data_folder(tmp_path, api_requests=map(request, range(backlog)))
    fetcher = Fetcher(transport, concurrency=concurrency, requests_per_task=5)
    users_df = poll_and_store_users(
        spark, input_dir, passes=1, fetcher=fetcher, work_dir=workspace.root
    )
    assert sorted(
        int(request_id) for (request_id,) in collect_sorted_tuples(users_df, "email")
    ) == list(range(backlog))
    assert len(list(Path(workspace.path("responses")).iterdir())) == 4
    assert (
        max(
            size for _, size in collect_sorted_tuples(users_df.groupBy("phone").count())
        )
        < 15
    )


@pytest.mark.parametrize("concurrency", [None, 2])
def test_task_size_is_bounded_to_limit_refetching_on_failure(
    spark, workspace, concurrency
):
    fetcher = Fetcher(
        lambda *_: (200, str(TaskContext.get().taskAttemptId())),
        1,
        concurrency,
        requests_per_task=50,
    )
    responses_df = fetcher.fetch_into(
        create_df(spark, "api_requests", map(request, range(600))), workspace.root
    )
    task_sizes = [
        size for _, size in collect_sorted_tuples(responses_df.groupBy("body").count())
    ]
    assert sum(task_sizes) == 600 and max(task_sizes) < 80
