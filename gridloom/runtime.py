"""Spark session setup, shared scratch storage and concurrent action execution."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# In local mode with small data, runtime is dominated by query planning and single-core
# bottlenecks. These settings reduce planning overhead and split small files across cores.
_LOCAL_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": False,
    "spark.sql.artifact.isolation.enabled": False,
    "spark.sql.codegen.cache.maxEntries": 2000,
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": False,
    "spark.ui.showConsoleProgress": False,
}


def create_local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, memory: str = "8g"
) -> SparkSession:
    """Create a local-mode session for tests and trial runs. On a cluster, supply your own session."""
    resource_config = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": shuffle_partitions,
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("gridloom")
    return builder.config(map=_LOCAL_SETTINGS | resource_config).getOrCreate()


def _hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern on any file system that Spark can read."""
    file_system, hadoop_path = _hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def qualify_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, using Spark's default scheme and authority if it has none."""
    file_system, hadoop_path = _hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def _scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gridloom-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder under the checkpoint directory. It is deleted when the application exits."""
    path = f"{_scratch_root(spark)}/gridloom-{uuid.uuid4().hex}"
    file_system, hadoop_path = _hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that it is computed only once.

    The result survives executor loss, and because its size on disk is known, Spark
    broadcasts it in a join only if it really is small.
    """
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch folder that is deleted when the context exits."""
    folder = create_scratch_folder(spark)
    try:
        yield folder
    finally:
        file_system, hadoop_path = _hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `materialize` whose output is deleted when the context exits."""
    with working_folder(spark) as folder:
        yield lambda rows: _write_and_read_back(rows, folder)


def rename_folder(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a staging folder to its final path, which must not already exist."""
    file_system, hadoop_path = _hadoop_path(spark, path)
    if file_system.exists(hadoop_path) or not file_system.rename(
        _hadoop_path(spark, staging_path)[1], hadoop_path
    ):
        raise OSError(f"Could not rename {staging_path} to {path}")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
