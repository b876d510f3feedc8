"""Fault injection helpers for tests."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ticklake.sources import files
from ticklake.sources.lake import LakeTable


def delete_last_commit(checkpoint: Path) -> None:
    """Simulate a crash between writing and committing a batch, so the stream reprocesses it."""
    commits_dir = checkpoint / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@contextmanager
def dying_before_swap() -> Iterator[None]:
    """Fail the enclosed job after it writes its files but before it swaps them in."""
    with mock.patch.object(LakeTable, "swap", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            yield


@contextmanager
def dying_during_swap() -> Iterator[None]:
    """Fail the enclosed job mid-swap, leaving both the new and old files in place."""

    def failing_retire(folder: files.Folder, name: str, archive: str) -> None:
        if name.endswith(".parquet"):
            raise InterruptedError

    with mock.patch.object(files.Folder, "retire", failing_retire), pytest.raises(
        InterruptedError
    ):
        yield


def simulate_separate_process():
    """Patch the run ID so the enclosed block does not own any files written outside it."""
    return mock.patch.object(files, "_THIS_RUN", uuid.uuid4().hex)


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task once after it emits them to force a retry."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    return df.mapInArrow(yield_then_fail, df.schema)
