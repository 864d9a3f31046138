"""Polling the profile service for a fixed time, publishing as the answers come in."""

import math
import time
from dataclasses import dataclass
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterflow.functions.ids import generate_secret, random_id
from rosterflow.operators.messages import decode_payloads
from rosterflow.schema import MESSAGE_FIELDS, RESPONSE_COLUMNS
from rosterflow.sinks.cassandra import build_setup_statements
from rosterflow.sinks.journal import Journal
from rosterflow.sinks.keyed import UpsertTable
from rosterflow.sources.files import read_parquet, stream_parquet
from rosterflow.sources.http import (
    NOT_SENT,
    REPLAY,
    Fetcher,
    replay,
    attach_recorded_responses,
)
from rosterflow.sources.recorded import read_table, stream_table
from rosterflow.sources.topics import Topic
from rosterflow.storage import SharedPath, run_once
from rosterflow.streaming.consumer import Consumer
from rosterflow.streaming.drills import inject_failure_once
from rosterflow.streaming.producer import RUN_SECONDS, Producer
from rosterflow.streaming.runtime import Pace, StreamRunner
from rosterflow.workspace import Workspace

_MAX_REQUESTS_PER_BATCH = 1_000_000
# Every batch takes the same jobs to publish and consume, so a pass without a deadline aims at a few large ones.
_BATCHES_PER_PASS = 4
# Bounds both what a batch caches and what is fetched again after a crash in the middle of one.
_MAX_WAVES_PER_BATCH = 64


def generate_request_stream(
    spark: SparkSession, url: str, per_batch: int = 100
) -> DataFrame:
    """A stream of requests for one address. Their ids derive from the batch's time, so no two runs share any."""
    if not 0 < per_batch <= _MAX_REQUESTS_PER_BATCH:
        raise ValueError(f"per_batch must be between 1 and {_MAX_REQUESTS_PER_BATCH}")
    ticks = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", per_batch)
        .load()
    )
    request_id = (
        F.unix_millis(F.current_timestamp()) * _MAX_REQUESTS_PER_BATCH
        + F.col("value") % per_batch
    )
    return ticks.select(request_id.alias("request_id"), F.lit(url).alias("url"))


def enqueue_requests(
    requests: DataFrame, folder: str, fetcher: Fetcher, batches: int | None = None
) -> DataFrame:
    """Copy what a stream of requests has so far into small files, and stream those one wave of tasks at a time.

    For a run without a deadline, ``batches`` bundles the waves into about that many, or more for a huge backlog.
    """
    spark = requests.sparkSession
    files = f"{folder}/requests"
    gathered = requests.coalesce(spark.sparkContext.defaultParallelism)
    StreamRunner(f"{folder}/progress").append_to(
        gathered, files, maxRecordsPerFile=fetcher.requests_per_task
    )
    at_once = fetcher.tasks_at_once(spark)
    waves = (
        SharedPath(spark, files).file_count() // (at_once * batches) + 1
        if batches
        else 1
    )
    return stream_parquet(
        spark, files, dict(requests.dtypes), at_once * min(waves, _MAX_WAVES_PER_BATCH)
    )


class _OutOfTime(Exception):
    """Ends a run without recording its last batch as done."""


@dataclass(frozen=True)
class Poller:
    """Fetches a stream of requests batch by batch, keeps the responses, and publishes the usable ones to ``topic``.

    Users get random ids. Their secret is kept beside the checkpoint, so a redone batch keeps its ids.
    """

    fetcher: Fetcher
    topic: Topic
    rejects: Journal
    response_folder: str

    def run(
        self, requests: DataFrame, runner: StreamRunner, seconds: float = RUN_SECONDS
    ) -> None:
        """Work until ``seconds`` have passed or the requests run out.

        No request starts after the deadline, and whatever was fetched before it is published before this returns. The
        next run with the same checkpoint begins with the requests that this one did not get to.

        A batch is fetched as one wave of tasks, so keep it small. With infinite ``seconds`` it may have any size.
        """
        make_id = partial(
            random_id,
            secret=_get_or_create_secret(requests.sparkSession, runner.checkpoint),
        )
        producer = Producer(self.topic, self.rejects, make_id)
        deadline, last_begun = time.time() + seconds, -1

        def write(batch: DataFrame, batch_id: int) -> None:
            nonlocal last_begun
            last_begun = batch_id
            self._work_off(
                batch, runner.batch_name(batch, batch_id), producer, deadline
            )
            if time.time() >= deadline:
                raise _OutOfTime

        try:
            with runner.started(requests, write) as query:
                while not query.awaitTermination(0.1):
                    if (
                        time.time() >= deadline
                        and _get_last_completed_batch_id(query) >= last_begun
                    ):
                        break
        except StreamingQueryException as failure:
            if _OutOfTime.__name__ not in str(failure):
                raise

    def _work_off(
        self, requests: DataFrame, name: str, producer: Producer, deadline: float
    ) -> None:
        """Make those requests of a batch that no earlier attempt has sent, and publish each attempt's answers once."""
        spark = requests.sparkSession
        folder = f"{self.response_folder}/{name}"

        def answers(attempt: int | str) -> DataFrame:
            kept = read_parquet(spark, f"{folder}/{attempt}", RESPONSE_COLUMNS)
            return kept.where(~F.col("error").eqNullSafe(NOT_SENT))

        earlier = len(SharedPath(spark, folder).child_names())
        # Ids take so little room on disk that Spark would broadcast those of even the largest batch.
        unsent = (
            requests.join(answers("*").hint("merge"), "request_id", "left_anti")
            if earlier
            else requests
        )
        if math.isinf(deadline):
            self.fetcher.fetch_into(unsent, f"{folder}/{earlier}")
        else:
            self.fetcher.fetch(unsent, deadline).write.parquet(f"{folder}/{earlier}")
        for attempt in range(earlier + 1):
            publish = partial(producer.publish, answers(attempt), f"{name}-{attempt}")
            run_once(spark, f"{folder}/{attempt}/_published", publish)


def _get_or_create_secret(spark: SparkSession, checkpoint: str) -> str:
    kept = SharedPath(spark, f"{checkpoint}/id-secret")
    if not kept.exists():
        kept.create_text(generate_secret())
    return kept.read_text()


def _get_last_completed_batch_id(query: StreamingQuery) -> int:
    # An idle query reports progress too, under the id of the batch to come.
    return max(
        (
            report.batchId
            for report in query.recentProgress
            if "addBatch" in report.durationMs
        ),
        default=-1,
    )


def _stream_recorded_requests(
    workspace: Workspace, data_dir: str, fetcher: Fetcher, batches: int | None = None
) -> DataFrame:
    requests = stream_table(workspace.spark, data_dir, "api_requests").select(
        "request_id", "url"
    )
    if fetcher.transport is replay:
        requests = attach_recorded_responses(
            requests, read_table(workspace.spark, data_dir, "api_responses")
        )
    return enqueue_requests(requests, workspace.path("queue"), fetcher, batches)


def timed_live_ingest(
    spark: SparkSession,
    data_dir: str,
    seconds: float = RUN_SECONDS,
    fetcher: Fetcher = REPLAY,
    work_dir: str | None = None,
) -> DataFrame:
    """Work through the recorded requests for at most ``seconds``, then flush and stop; return what was published.

    By default their recorded outcomes are replayed.
    """
    workspace = Workspace(spark, "timed_live_ingest", work_dir)
    poller = Poller(
        fetcher,
        workspace.topic(),
        workspace.rejected_responses(),
        workspace.path("responses"),
    )
    poller.run(
        _stream_recorded_requests(workspace, data_dir, fetcher),
        workspace.runner(),
        seconds,
    )
    return decode_payloads(poller.topic.read(), MESSAGE_FIELDS).select(*MESSAGE_FIELDS)


def poll_and_store_users(
    spark: SparkSession,
    data_dir: str,
    passes: int = 2,
    crashes: int = 1,
    fetcher: Fetcher = REPLAY,
    topic: Topic | None = None,
    table: UpsertTable | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Rehearse the live chain, from requests through the topic to the user table, and list the users.

    Each of the ``passes`` makes all requests under new random ids, while a consumer follows the topic. The first pass
    ``crashes`` after publishing a batch and is restarted. The store's set-up is written to ``setup.cql``, unsent.
    """
    workspace = Workspace(spark, "poll_and_store_users", work_dir)
    script = "".join(f"{statement};\n" for statement in build_setup_statements())
    workspace.once(
        "script",
        lambda: SharedPath(spark, workspace.path("setup.cql")).create_text(script),
    )
    topic = (topic or workspace.topic()).create()
    poller = Poller(
        fetcher, topic, workspace.rejected_responses(), workspace.path("responses")
    )
    poll = partial(
        poller.run,
        _stream_recorded_requests(workspace, data_dir, fetcher, _BATCHES_PER_PASS),
        seconds=math.inf,
    )

    consumer = Consumer((table or workspace.table()).ensure(), workspace.dead_letters())
    with workspace.runner(Pace("2 seconds")).started(
        topic.stream(), consumer.write
    ) as consuming:
        for number in range(passes):
            runner = StreamRunner(workspace.path(f"passes/{number}"))
            for _ in range(0 if number else crashes):
                inject_failure_once(poll, runner)
            poll(runner)
        consuming.processAllAvailable()
    return consumer.table.read()
