"""Command-line interface. All sources, topics, tables and checkpoints are configured through arguments."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rosterflow.functions.ids import random_id
from rosterflow.jobs import Job, get_builtin_jobs
from rosterflow.plans.loading import load_imports, open_rejected_import_journal
from rosterflow.schema import (
    RESPONSE_COLUMNS,
    TABLE_COLUMNS,
    USER_TABLE_NAME,
    USER_TOPIC,
)
from rosterflow.session import build_session
from rosterflow.sinks.cassandra import CassandraTable
from rosterflow.sinks.journal import (
    open_dead_letter_journal,
    open_rejected_response_journal,
)
from rosterflow.sinks.keyed import KeyedTable, UpsertTable
from rosterflow.sources.files import read_parquet, stream_parquet
from rosterflow.sources.http import Fetcher
from rosterflow.sources.topics import FolderTopic, KafkaTopic, Topic
from rosterflow.streaming.consumer import Consumer
from rosterflow.streaming.ingest import IngestPipeline
from rosterflow.streaming.polling import Poller, generate_request_stream
from rosterflow.streaming.producer import RUN_SECONDS, Producer
from rosterflow.streaming.runtime import Pace, StreamRunner

_KAFKA, _CASSANDRA = "kafka://", "cassandra://"

_CLI_OPTIONS = {
    "requests": {
        "required": True,
        "help": "Parquet file or folder with a request_id and a url in each row",
    },
    "responses": {
        "required": True,
        "help": "Parquet file or folder of the profile service's responses",
    },
    "imports": {
        "required": True,
        "help": "Parquet file or folder of user rows with an import_seq",
    },
    "broker": {
        "required": True,
        "help": f"{_KAFKA}HOST:PORT, or a folder that holds the topic",
    },
    "topic": {"default": USER_TOPIC, "help": "default: %(default)s"},
    "kafka-option": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "for the Kafka connector",
    },
    "store": {
        "required": True,
        "help": f"{_CASSANDRA}HOST, or a folder that holds the table",
    },
    "table": {"default": USER_TABLE_NAME, "help": "default: %(default)s"},
    "replication-factor": {
        "type": int,
        "default": 1,
        "help": "for a namespace that has to be created",
    },
    "buckets": {
        "type": int,
        "help": "for a table in a folder that has to be created; default: shuffle partitions",
    },
    "id": {"type": str.lower, "nargs": "+", "help": "only these users"},
    "checkpoint": {"required": True, "help": "shared folder for the stream's progress"},
    "rejects": {
        "required": True,
        "help": "folder for the input rows that are set aside",
    },
    "quarantine": {
        "required": True,
        "help": "folder for the messages that cannot be stored",
    },
    "every": {
        "help": "keep running at this interval, such as '10 seconds', instead of stopping when caught up"
    },
    "apply-deletions": {
        "action": "store_true",
        "help": "obey tombstones; needs a table in a folder",
    },
    "compact-every": {
        "type": int,
        "help": "compact tables in folders after this many batches",
    },
    "url": {"required": True, "help": "address of the profile service"},
    "seconds": {
        "type": float,
        "default": RUN_SECONDS,
        "help": "length of the run; default: %(default)s",
    },
    "live": {"action": "store_true", "help": "send the requests to the real service"},
    "timeout": {
        "type": float,
        "default": 10.0,
        "help": "seconds to wait for one answer; default: %(default)s",
    },
    "concurrency": {
        "type": int,
        "default": 1,
        "help": "most requests in flight at once; default: %(default)s",
    },
    "attempts": {
        "type": int,
        "default": 1,
        "help": "most tries for a request that fails; default: %(default)s",
    },
    "requests-per-batch": {"type": int, "default": 100, "help": "default: %(default)s"},
    "keep-responses": {"required": True, "help": "folder for the raw responses"},
    "data": {"default": ".", "help": "folder of recorded tables"},
    "output": {
        "help": "new Parquet folder for the result; without it the first rows are printed"
    },
}
_TOPIC_OPTIONS = ("broker", "topic", "kafka-option")
_TABLE_OPTIONS = ("store", "table", "replication-factor", "buckets")
_FETCHER_OPTIONS = ("timeout", "concurrency", "attempts")
_FETCHER_TYPES = (Fetcher, Fetcher | None)
_SCHEDULE_OPTIONS = ("every", "compact-every")

# argparse settings for built-in job parameters, keyed by type annotation.
_PARAMETER_OPTIONS = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    date: {"type": date.fromisoformat},
    datetime: {
        "type": datetime.fromisoformat,
        "help": "in UTC unless it has an offset; default: %(default)s",
    },
    tuple[int, ...]: {"type": int, "nargs": "+"},
    tuple[str, ...]: {"nargs": "+"},
    Topic
    | None: {
        "help": f"{_KAFKA}HOST:PORT/NAME, or a folder that is named like its topic"
    },
}


def fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send all requests in a table in parallel and write the responses to a new directory."""
    requests_df = read_parquet(
        spark, args.requests, TABLE_COLUMNS["api_requests"]
    ).select("request_id", "url")
    _create_fetcher(args).fetch_into(requests_df, args.keep_responses)


def produce(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a table of responses as a one-off batch, assigning new random ids."""
    producer = Producer(
        _open_topic_from_args(spark, args),
        open_rejected_response_journal(spark, args.rejects),
        random_id,
    )
    producer.publish(read_parquet(spark, args.responses, RESPONSE_COLUMNS))


def poll(spark: SparkSession, args: argparse.Namespace) -> None:
    """Poll the live profile service for a fixed duration and publish the responses."""
    reject_journal = open_rejected_response_journal(spark, args.rejects)
    requests_df = generate_request_stream(spark, args.url, args.requests_per_batch)
    runner = StreamRunner(args.checkpoint, Pace(every="0 seconds"))
    Poller(
        _create_fetcher(args),
        _open_topic_from_args(spark, args),
        reject_journal,
        args.keep_responses,
    ).run(requests_df, runner, args.seconds)


def consume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a topic's messages into the user table."""
    table = (
        _open_keyed_table(spark, args)
        if args.apply_deletions or args.compact_every
        else _table(spark, args)
    )
    consumer = Consumer(
        table, open_dead_letter_journal(spark, args.quarantine), args.apply_deletions
    )
    runner = StreamRunner(
        args.checkpoint,
        Pace(args.every, args.compact_every),
        [table] if args.compact_every else [],
    )
    consumer.run(_open_topic_from_args(spark, args).stream(), runner)


def ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the producer and consumer end to end, from a directory of responses to the user table."""
    producer = Producer(
        _open_topic_from_args(spark, args).create(),
        open_rejected_response_journal(spark, args.rejects),
    )
    consumer = Consumer(
        _table(spark, args), open_dead_letter_journal(spark, args.quarantine)
    )
    responses_df = stream_parquet(spark, args.responses, RESPONSE_COLUMNS)
    return IngestPipeline(producer, consumer, args.checkpoint).run(
        responses_df, Pace(args.every)
    )


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a batch of rows into the user table."""
    imports_df = read_parquet(spark, args.imports, TABLE_COLUMNS["user_imports"])
    load_imports(
        imports_df,
        _table(spark, args).ensure(),
        open_rejected_import_journal(spark, args.rejects),
    )


def scan(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read the user table, optionally filtered by id."""
    users_df = _table(spark, args).ensure().read()
    return users_df.where(users_df["id"].isin(args.id)) if args.id else users_df


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove superseded row versions from a file-based user table. Stop its consumer first."""
    _open_keyed_table(spark, args).ensure().compact()


def job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in job on a directory of recorded tables."""
    job_fn = get_builtin_jobs()[args.name]
    kwargs = {
        parameter.name: _resolve_parameter_value(spark, args, parameter)
        for parameter in _get_configurable_parameters(job_fn)
    }
    return job_fn(spark, args.data, **kwargs)


def _get_configurable_parameters(job_fn: Job) -> list[inspect.Parameter]:
    _, _, *optional_params = inspect.signature(job_fn).parameters.values()
    return [
        param
        for param in optional_params
        if param.annotation in (*_PARAMETER_OPTIONS, *_FETCHER_TYPES, Pace)
    ]


def _resolve_parameter_value(
    spark: SparkSession, args: argparse.Namespace, parameter: inspect.Parameter
) -> Any:
    if parameter.annotation is Pace:
        return Pace(args.every, args.compact_every)
    if parameter.annotation in _FETCHER_TYPES:
        return _create_fetcher(args) if args.live else parameter.default
    value = getattr(args, parameter.name)
    if parameter.annotation is datetime:
        return value if value.tzinfo else value.replace(tzinfo=UTC)
    if parameter.annotation == Topic | None and value:
        servers, _, name = value.rstrip("/").rpartition("/")
        return _open_topic(
            spark,
            servers if value.startswith(_KAFKA) else value,
            name,
            args.kafka_option,
        )
    return value


def _create_fetcher(args: argparse.Namespace) -> Fetcher:
    return Fetcher(
        timeout=args.timeout, concurrency=args.concurrency, attempts=args.attempts
    )


def _open_topic_from_args(spark: SparkSession, args: argparse.Namespace) -> Topic:
    return _open_topic(spark, args.broker, args.topic, args.kafka_option)


def _open_topic(
    spark: SparkSession, broker: str, name: str, kafka_options: Sequence[str]
) -> Topic:
    if broker.startswith(_KAFKA):
        options = dict(option.split("=", 1) for option in kafka_options)
        return KafkaTopic(spark, broker.removeprefix(_KAFKA), name, options=options)
    return FolderTopic(spark, broker, name)


def _table(spark: SparkSession, args: argparse.Namespace) -> UpsertTable:
    if args.store.startswith(_CASSANDRA):
        host = args.store.removeprefix(_CASSANDRA)
        return CassandraTable(
            spark, host, args.table, replication_factor=args.replication_factor
        )
    return _open_keyed_table(spark, args)


def _open_keyed_table(spark: SparkSession, args: argparse.Namespace) -> KeyedTable:
    if args.store.startswith(_CASSANDRA):
        raise SystemExit("This works only on a table in a folder.")
    return KeyedTable(
        spark,
        args.table,
        args.store,
        buckets=args.buckets,
        replication_factor=args.replication_factor,
    )


def _build_parser() -> argparse.ArgumentParser:
    commands = {
        fetch: ("requests", *_FETCHER_OPTIONS, "keep-responses"),
        produce: ("responses", *_TOPIC_OPTIONS, "rejects"),
        poll: (
            "url",
            "seconds",
            "requests-per-batch",
            *_FETCHER_OPTIONS,
            "keep-responses",
            *_TOPIC_OPTIONS,
            "rejects",
            "checkpoint",
        ),
        consume: (
            *_TOPIC_OPTIONS,
            *_TABLE_OPTIONS,
            "quarantine",
            "checkpoint",
            *_SCHEDULE_OPTIONS,
            "apply-deletions",
        ),
        ingest: (
            "responses",
            *_TOPIC_OPTIONS,
            *_TABLE_OPTIONS,
            "rejects",
            "quarantine",
            "checkpoint",
            "every",
            "output",
        ),
        load: ("imports", *_TABLE_OPTIONS, "rejects"),
        scan: (*_TABLE_OPTIONS, "id", "output"),
        compact: _TABLE_OPTIONS,
    }
    parser = argparse.ArgumentParser(prog="rosterflow", description=__doc__)
    parser.add_argument(
        "--master", help="such as local[8]; leave out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in commands.items():
        command_parser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        _add_options(command_parser, options)
        command_parser.set_defaults(run=command)

    job_subparsers = subparsers.add_parser("job", help=job.__doc__).add_subparsers(
        required=True, dest="name", metavar="NAME"
    )
    for name, job_fn in get_builtin_jobs().items():
        description = inspect.getdoc(job_fn)
        job_parser = job_subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        _add_job_options(job_parser, job_fn)
        job_parser.set_defaults(run=job)
    return parser


def _add_options(parser: argparse.ArgumentParser, options: Sequence[str]) -> None:
    for option in options:
        parser.add_argument(f"--{option}", **_CLI_OPTIONS[option])


def _add_job_options(parser: argparse.ArgumentParser, job_fn: Job) -> None:
    _add_options(parser, ("data", "output", "kafka-option"))
    for parameter in _get_configurable_parameters(job_fn):
        if parameter.annotation is Pace:
            _add_options(parser, _SCHEDULE_OPTIONS)
        elif parameter.annotation in _FETCHER_TYPES:
            _add_options(parser, ("live", *_FETCHER_OPTIONS))
        else:
            settings = {"default": parameter.default, "help": "default: %(default)s"}
            flag = f"--{parameter.name.replace('_', '-')}"
            parser.add_argument(
                flag, **(settings | _PARAMETER_OPTIONS[parameter.annotation])
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, reusing the active SparkSession if there is one."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rosterflow").setLevel(logging.INFO)
    result_df = args.run(
        SparkSession.getActiveSession() or build_session(args.master), args
    )
    if result_df is None:
        return
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()
