"""Result comparison helpers and test data builders. All people and addresses are fictional."""

import io
import json
import math
import uuid
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterflow.schema import TABLE_COLUMNS, USER_TOPIC, to_ddl

START = datetime(2024, 3, 1, tzinfo=UTC)


def at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    return START + timedelta(seconds=seconds, **timedelta_kwargs)


def uid(number: int) -> str:
    return str(uuid.UUID(int=(0xABCDEF << 104) + number))


def message(
    offset: int,
    payload,
    *,
    partition: int = 0,
    time: datetime | None = None,
    key=None,
    topic=USER_TOPIC,
) -> dict:
    """Build a topic record. The payload is serialised as JSON unless it is bytes, a string or None."""
    if not isinstance(payload, bytes | str | None):
        payload = json.dumps(payload)
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "topic": topic,
        "msg_key": key.encode() if isinstance(key, str) else key,
        "msg_value": payload.encode() if isinstance(payload, str) else payload,
        "msg_timestamp": time or at(offset % 100_000),
        "timestamp_type": 0,
    }


def profile(**overrides) -> dict:
    return {
        "gender": "female",
        "name": {"first": "Zoë", "last": "Tamrel"},
        "location": {
            "street": {"number": 7, "name": "Quay Row"},
            "city": "Lundo",
            "state": "Verra",
            "country": "Ostia",
            "postcode": 4711,
        },
        "email": "zoe@mail.example",
        "login": {"username": "zoe7"},
        "dob": {"date": "1990-05-06T07:08:09.100Z"},
        "registered": {"date": "2010-01-31T08:05:09.123Z"},
        "phone": "555-0100",
        "picture": {"medium": "https://img.example/7.jpg"},
    } | overrides


def response(
    request_id: int, *results, body=..., status: int | None = 200, error=None, time=None
) -> dict:
    """Build an API response record. ``body`` defaults to a JSON object containing ``results``."""
    return {
        "request_id": request_id,
        "status": status,
        "body": json.dumps({"results": results}) if body is ... else body,
        "error": error,
        "finished_at": time or at(1),
    }


def request(request_id: int, run_id: int = 1, time: datetime = START) -> dict:
    return {
        "request_id": request_id,
        "run_id": run_id,
        "requested_at": time,
        "url": "https://profiles.example/api/",
    }


def user(number: int, written_at: datetime = START, **fields) -> dict:
    return {"id": uid(number), "written_at": written_at, **fields}


def arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        to_arrow_schema(StructType.fromDDL(to_ddl(TABLE_COLUMNS[table_name]))),
    )


def create_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with a recorded table's schema, filling missing columns with null."""
    return spark.createDataFrame(
        arrow_table(table_name, rows), to_ddl(TABLE_COLUMNS[table_name])
    )


def append_parquet_file(folder: Path, table_name: str, rows: Iterable[Mapping]) -> str:
    """Write the rows to a new Parquet file in ``folder`` and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table_name, rows),
        folder / f"{len(list(folder.iterdir())):04d}.parquet",
    )
    return str(folder)


def create_data_folder(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Create a data folder with the given rows per table. Unspecified tables are written empty."""
    for table_name in TABLE_COLUMNS:
        append_parquet_file(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(
        *(table[name].to_pylist() for name in columns or table.column_names),
        strict=True,
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in TABLE_COLUMNS:
            path = Path(data_dir, f"{table_name}.parquet")
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(query).to_arrow_table()


def assert_same(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    for actual_row, expected_row in zip(
        collect_sorted_tuples(actual), collect_sorted_tuples(expected), strict=False
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert actual.num_rows == expected.num_rows


def _is_close(a, b) -> bool:
    return a == b or (
        isinstance(a, float)
        and isinstance(b, float)
        and math.isclose(a, b, rel_tol=1e-12)
    )
