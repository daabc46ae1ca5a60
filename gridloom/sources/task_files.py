"""Write files directly from executor tasks when Spark's writers can't produce the exact file name or bytes."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from gridloom.runtime import qualify_uri


def resolve_filesystem(spark: SparkSession, path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to the equivalent Arrow file system and path."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", qualify_uri(spark, path)))


@contextmanager
def whole_file(file_system: FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename it on success, so a failed task leaves no partial file at `path`."""
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, path)


def for_each_partition(df: DataFrame, action: Callable[[Iterator[dict]], None]) -> None:
    """Run an action on each partition's rows on the executors. It must be idempotent, as tasks may be retried."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        action(row for batch in batches for row in batch.to_pylist())
        return iter(())

    df.mapInArrow(process_batches, "done boolean").write.format("noop").mode(
        "append"
    ).save()


def for_each_row(df: DataFrame, action: Callable[[dict], None]) -> None:
    """Like `for_each_partition`, but run the action once per row."""

    def process_partition(partition: Iterator[dict]) -> None:
        for row in partition:
            action(row)

    for_each_partition(df, process_partition)
