"""Execute a DataFrame of HTTP requests on the executors. Failed requests become error rows and never fail the job."""

import math
import random
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from http import HTTPStatus
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.latest import deduplicate_by_key
from rosterflow.schema import RESPONSE_COLUMNS, to_ddl
from rosterflow.session import pickle_module_by_value
from rosterflow.sources.files import read_parquet
from rosterflow.storage import Scratch, SharedPath, append, save

pickle_module_by_value(__name__)

# A request row, keyed by column name.
Request = Mapping[str, Any]
# Takes a request and a timeout in seconds. Returns the status and body of any response, or raises if there is none.
Transport = Callable[[Request, float], tuple[int | None, str | None]]

NOT_SENT = "the run ended before this request was sent"

_ARROW_RESPONSE = pa.schema(
    zip(
        RESPONSE_COLUMNS,
        (pa.int64(), pa.int32(), pa.string(), pa.string(), pa.timestamp("us", "UTC")),
        strict=True,
    )
)


def http_get(request: Request, timeout: float) -> tuple[int, str]:
    """Live transport: send a single GET to the request's ``url``."""
    url = request["url"]
    if not url.lower().startswith(("http://", "https://")):
        raise ValueError(f"not a web address: {url}")
    try:
        response = urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode(
            response.headers.get_content_charset("utf-8"), errors="replace"
        )


def replay(request: Request, timeout: float) -> tuple[int | None, str | None]:
    """Offline transport: replay the response or error added to the request by ``attach_recorded_responses``."""
    recording = request["recording"]
    if recording is None:
        raise TimeoutError("timeout")
    if recording["error"] is not None:
        raise ConnectionError(recording["error"])
    return recording["status"], recording["body"]


def attach_recorded_responses(
    requests_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    """Left-join requests to their recorded responses so that ``replay`` needs no lookup table on the executors."""
    recordings_df = responses_df.select(
        "request_id", F.struct("status", "body", "error").alias("recording")
    )
    # Force a sort-merge join: bodies compress so well that Spark would underestimate their size and broadcast them.
    return requests_df.join(
        deduplicate_by_key(recordings_df, ["request_id"]).hint("merge"),
        "request_id",
        "left",
    )


@dataclass(frozen=True)
class Fetcher:
    """Executes requests with at most ``concurrency`` in flight, defaulting to one per core.

    A request that fails, is throttled or gets a server error is tried up to ``attempts`` times, with jittered
    exponential backoff starting at about ``backoff`` seconds. The last attempt's result is returned. Each task handles
    about ``requests_per_task`` requests, which limits how many are resent if its executor is lost.
    """

    transport: Transport = http_get
    timeout: float = 10.0
    concurrency: int | None = None
    attempts: int = 1
    backoff: float = 0.5
    requests_per_task: int = 50

    def __post_init__(self) -> None:
        if (
            min(
                self.attempts,
                self.requests_per_task,
                1 if self.concurrency is None else self.concurrency,
            )
            < 1
        ):
            raise ValueError(
                "attempts, concurrency and requests_per_task must be at least 1"
            )

    def tasks_at_once(self, spark: SparkSession) -> int:
        """Return the number of concurrent fetch tasks."""
        return min(self.concurrency or math.inf, spark.sparkContext.defaultParallelism)

    def fetch(self, requests_df: DataFrame, deadline: float = math.inf) -> DataFrame:
        """Fetch a small batch using ``tasks_at_once`` tasks, returning one ``RESPONSE_COLUMNS`` row per request.

        Requests not started by ``deadline``, in epoch seconds, get the error ``NOT_SENT``. Every action on the result
        resends the requests, so write it once and work from the written data.
        """
        return self._in_tasks(
            requests_df, self.tasks_at_once(requests_df.sparkSession), deadline
        )

    def fetch_into(self, requests_df: DataFrame, location: str) -> DataFrame:
        """Fetch any number of requests in small tasks, write the responses to a new directory, and return them."""
        spark = requests_df.sparkSession
        parallelism = self.tasks_at_once(requests_df.sparkSession)
        num_waves = (
            math.ceil(requests_df.count() / (parallelism * self.requests_per_task)) or 1
        )
        if parallelism == spark.sparkContext.defaultParallelism:
            return save(
                self._in_tasks(requests_df, parallelism * num_waves, math.inf), location
            )

        # Spark schedules a task on every core, so a lower concurrency limit requires one job per wave of tasks.
        if SharedPath(spark, location).exists():
            raise FileExistsError(location)
        with_wave_df = requests_df.withColumn(
            "wave", F.pmod(F.xxhash64("request_id"), F.lit(num_waves))
        )
        with Scratch() as scratch:
            staged_df = scratch.keep(with_wave_df, "waves", partition_by=["wave"])
            for wave in range(num_waves):
                append(self.fetch(staged_df.where(F.col("wave") == wave)), location)
        return read_parquet(spark, location, RESPONSE_COLUMNS)

    def _in_tasks(
        self, requests_df: DataFrame, num_tasks: int, deadline: float
    ) -> DataFrame:
        attempt = partial(_fetch_once, self.transport, self.timeout)
        fetch_response = partial(
            _fetch_with_retries, attempt, self.attempts, self.backoff, deadline
        )
        threads = (
            self.concurrency // self.tasks_at_once(requests_df.sparkSession)
            if self.concurrency
            else 1
        )
        fetch_partition = partial(_fetch_batches, fetch_response, threads)
        return requests_df.repartition(num_tasks, "request_id").mapInArrow(
            fetch_partition, to_ddl(RESPONSE_COLUMNS)
        )


# Replayed requests have no network latency, so each task can handle many more.
REPLAY = Fetcher(replay, requests_per_task=2_000)


def _fetch_batches(
    respond: Callable[[Request], dict], threads: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with ThreadPoolExecutor(threads) as pool:
        map_fn = pool.map if threads > 1 else map
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map_fn(respond, batch.to_pylist())), _ARROW_RESPONSE
            )


def _fetch_with_retries(
    attempt: Callable[[Request], dict],
    attempts: int,
    backoff: float,
    deadline: float,
    request: Request,
) -> dict:
    result = attempt(request) if time.time() < deadline else {"error": NOT_SENT}
    for retry in range(attempts - 1):
        # Add jitter so requests that failed together do not all retry at once.
        delay = backoff * 2**retry * random.uniform(0.5, 1.5)
        if (
            not _is_transient_failure(result.get("status"))
            or time.time() + delay >= deadline
        ):
            break
        time.sleep(delay)
        result = attempt(request)
    return {
        "request_id": request["request_id"],
        "finished_at": time.time_ns() // 1_000,
        **result,
    }


def _fetch_once(transport: Transport, timeout: float, request: Request) -> dict:
    try:
        status, body = transport(request, timeout)
    except Exception as exc:
        return {"error": str(exc) if exc.args else type(exc).__name__}
    return {"status": status, "body": body}


def _is_transient_failure(status: int | None) -> bool:
    return (
        status is None or status == HTTPStatus.TOO_MANY_REQUESTS or 500 <= status <= 599
    )
