"""Inject a failure between a batch's write and its checkpoint commit to test stream recovery."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rosterflow.streaming.runtime import BatchWriter, StreamRunner


class PlannedCrash(Exception):
    """Raised to fail a streaming query deliberately."""


class _CrashingRunner(StreamRunner):
    def started(
        self, stream: DataFrame, write: BatchWriter, mode: str = "append"
    ) -> AbstractContextManager[StreamingQuery]:
        def write_then_crash(batch: DataFrame, batch_id: int) -> None:
            write(batch, batch_id)
            raise PlannedCrash(f"batch {batch_id} is written but not recorded")

        return super().started(stream, write_then_crash, mode)


def inject_failure_once(
    job: Callable[[StreamRunner], object], runner: StreamRunner
) -> bool:
    """Fail ``job`` after it writes its next batch, before the checkpoint commit. Return False if no input was left."""
    try:
        job(_CrashingRunner(runner.checkpoint, runner.pace, runner.tables))
    except StreamingQueryException as error:
        if PlannedCrash.__name__ not in str(error):
            raise
        return True
    return False
