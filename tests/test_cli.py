"""End-to-end CLI tests that chain commands in typical operational workflows."""

import logging
import re
from pathlib import Path

import pytest

from rosterflow.cli import main
from rosterflow.jobs import get_builtin_jobs
from rosterflow.plans.stages import CREATED_USERS_SQL
from rosterflow.plans.topic_audits import OFFSET_ANOMALIES_SQL
from rosterflow.schema import DATA_FIELDS
from rosterflow.storage import generate_unique_token
from tests.support import (
    assert_same,
    create_data_folder,
    append_parquet_file,
    message,
    request,
    run_sql,
    collect_sorted_tuples,
    uid,
    user,
)


@pytest.fixture
def run(spark, tmp_path):
    """Yield a CLI runner that sets the named options to temporary folders and returns the output DataFrame, if any."""
    table_name = f"cli.users_{generate_unique_token()}"

    def run_command(command, path_options, **options):
        options |= {name: tmp_path / name for name in path_options.split()}
        options |= {"table": table_name} if "store" in options else {}
        main(
            [
                *command.split(),
                *(f"--{name}={value}" for name, value in options.items()),
            ]
        )
        return (
            spark.read.parquet(str(options["output"])) if "output" in options else None
        )

    yield run_command
    logging.getLogger("rosterflow").setLevel(logging.NOTSET)


def test_produce_consume_compact_and_scan(run, awkward_data):
    run(
        "produce",
        "broker rejects",
        responses=f"{awkward_data}/api_responses.parquet",
        topic="people",
    )
    run("consume", "broker store quarantine checkpoint", topic="people")
    run("compact", "store")
    expected = run_sql(CREATED_USERS_SQL, awkward_data)
    assert collect_sorted_tuples(
        run("scan", "store output"), *DATA_FIELDS
    ) == collect_sorted_tuples(expected, *DATA_FIELDS)


def test_ingest(run, awkward_data):
    responses_path = f"{awkward_data}/api_responses.parquet"
    users_df = run(
        "ingest",
        "broker store rejects quarantine checkpoint output",
        responses=responses_path,
    )
    assert_same(users_df, run_sql(CREATED_USERS_SQL, awkward_data))


def test_load_upserts_over_previously_consumed_rows(run, tmp_path):
    messages = [message(n, {"id": uid(n), "email": "sent"}) for n in (1, 2, 3)]
    append_parquet_file(
        tmp_path / "broker", "topic_messages", [*messages, message(4, None, key=uid(3))]
    )
    append_parquet_file(
        tmp_path / "imports",
        "user_imports",
        [{"import_seq": 0, "id": uid(2), "email": "loaded"}],
    )
    run("consume --apply-deletions", "broker store quarantine checkpoint")
    run("load", "imports store rejects")
    assert collect_sorted_tuples(run("scan", "store output"), "id", "email") == [
        (uid(1), "sent"),
        (uid(2), "loaded"),
    ]


def test_scan_id_lookup_is_case_insensitive(run, tmp_path):
    append_parquet_file(
        tmp_path / "imports",
        "user_imports",
        [{"import_seq": n, "id": uid(n)} for n in range(9)],
    )
    run("load", "imports store rejects")
    assert collect_sorted_tuples(
        run(f"scan --id {uid(2).upper()} {uid(5)} {uid(9)}", "store output"), "id"
    ) == [(uid(2),), (uid(5),)]


def test_runs_builtin_job_by_name(run, awkward_data):
    assert_same(
        run("job offset_gap_audit", "output", data=awkward_data),
        run_sql(OFFSET_ANOMALIES_SQL, awkward_data),
    )


def test_job_accepts_parameters_as_options(run, tmp_path):
    messages = [
        message(second, {"id": uid(1), "email": f"sent at {second}"})
        for second in (1, 2, 3)
    ]
    create_data_folder(tmp_path / "data", topic_messages=messages)
    restored_df = run(
        "job restore_table_as_of --as-of 2024-03-01T00:00:02", "data output"
    )
    assert collect_sorted_tuples(restored_df, "email", "later_messages") == [
        ("sent at 2", 1)
    ]


def test_builtin_streaming_job_resumes_custom_topic_across_runs(run, tmp_path, caplog):
    create_data_folder(tmp_path / "data", stored_users=[user(1), user(2)])
    source = append_parquet_file(
        tmp_path / "people",
        "topic_messages",
        [message(0, {"id": uid(3)}, topic="people")],
    )
    run("job apply_tombstones --compact-every 1", "data work-dir", source=source)
    new_messages = [
        message(1, None, key=uid(1), topic="people"),
        message(2, {}, topic="people"),
    ]
    append_parquet_file(tmp_path / "people", "topic_messages", new_messages)
    users_df = run(
        "job apply_tombstones --compact-every 1", "data work-dir output", source=source
    )

    assert collect_sorted_tuples(users_df, "id") == [(uid(2),), (uid(3),)]
    count_logs = [line for line in caplog.messages if line.startswith("Messages")]
    assert count_logs == ["Messages: 1 accepted", "Messages: 1 accepted, 1 missing_key"]
    assert sum(line.startswith("Compacted") for line in caplog.messages) == 1


def test_fetch_records_failure_as_error_response(spark, run, tmp_path):
    append_parquet_file(
        tmp_path / "requests", "api_requests", [request(1) | {"url": "nowhere"}]
    )
    run("fetch", "requests keep-responses")
    responses_df = spark.read.parquet(str(tmp_path / "keep-responses"))
    assert collect_sorted_tuples(responses_df, "request_id", "error") == [
        (1, "not a web address: nowhere")
    ]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    assert set(get_builtin_jobs()) <= set(capsys.readouterr().out.split())


def test_guide_lists_every_job():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert sorted(re.findall(r"^\| \[`(\w+)`\]", guide, re.MULTILINE)) == list(
        get_builtin_jobs()
    )
