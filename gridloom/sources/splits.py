"""Split sizing and repartitioning helpers that bound the data per task regardless of input size.

A fact row takes 10 to 25 bytes in Parquet and over 300 in a sort, so a split of Spark's default 128 MB
expands to gigabytes in any task that sorts or aggregates it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from gridloom.runtime import create_scratch_folder

SPLIT_BYTES = 12 * 2**20
# Maximum on-disk size of a key list that is safe to broadcast to every executor.
KEY_LIST_BYTES = 2 * 2**20

_FILES_PER_SPLIT = 64
_LISTING_TASKS_PER_CORE = 4


def read_in_splits(
    spark: SparkSession,
    read: Callable[[DataFrameReader], DataFrame],
    split_bytes: int | None = None,
) -> DataFrame:
    """Read files in splits of at most `split_bytes` (or one row group) that are stable across scans.

    Spark takes these settings from the session that opened the files, so a cloned session is used to
    leave the caller's configuration unchanged. The result is bound to the caller's session.
    """
    read_session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    cores = _default_parallelism(spark)
    max_partition_bytes = min(
        split_bytes or SPLIT_BYTES, spark._jconf.filesMaxPartitionBytes()
    )
    read_session.conf.set("spark.sql.files.maxPartitionBytes", max_partition_bytes)
    read_session.conf.set(
        "spark.sql.files.openCostInBytes", max_partition_bytes // _FILES_PER_SPLIT
    )
    read_session.conf.set("spark.sql.files.minPartitionNum", cores)
    read_session.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        _LISTING_TASKS_PER_CORE * cores,
    )
    rows = read(read_session.read)
    # Rebind to the caller's session: a union uses its left side's session, and the optimizer prunes that empty side.
    return spark.range(1).select().limit(0).unionByName(rows, allowMissingColumns=True)


def materialize_in_splits(rows: DataFrame) -> DataFrame:
    """Like `runtime.materialize`, but read back in bounded splits, for wide rows that are sorted downstream."""
    path = f"{create_scratch_folder(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return read_in_splits(
        rows.sparkSession, lambda reader: reader.schema(rows.schema).parquet(path)
    )


def estimate_task_count(rows: DataFrame, growth: int = 1) -> int:
    """Estimate the task count for about one split per task, scaling the input file size by the factor `growth`."""
    return max(
        _default_parallelism(rows.sparkSession), _estimate_split_count(rows, growth)
    )


def repartition_if_large(
    rows: DataFrame, *key: str, growth: int = 1, like: DataFrame | None = None
) -> DataFrame:
    """Repartition large input before a join, window or aggregation on `key`, to about one split per task at most.

    Spark coalesces small shuffle partitions, but adds none when all are large. If the files behind `rows` (or `like`,
    if given) need more splits than there are shuffle partitions, this shuffle replaces the downstream step's own.
    """
    num_partitions = _estimate_split_count(rows if like is None else like, growth)
    return (
        rows.repartition(num_partitions, *key)
        if num_partitions > rows.sparkSession._jconf.numShufflePartitions()
        else rows
    )


def repartition_by_key(rows: DataFrame, *key: str) -> DataFrame:
    """Always repartition by `key`, using the partition count from `repartition_if_large` for large input."""
    repartitioned_df = repartition_if_large(rows, *key)
    return rows.repartition(*key) if repartitioned_df is rows else repartitioned_df


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Return the rows whose key is in the materialized `keys_df` or, with `left_anti`, is not.

    A small key list is broadcast regardless of the session's threshold, as that is far cheaper than sorting wide rows.
    """
    if sum(_get_table_sizes(keys_df)) <= KEY_LIST_BYTES:
        return rows.join(keys_df.hint("broadcast"), list(key), how)
    # Use a left outer join because Spark would push a semi or anti join below the repartition.
    flagged_keys_df = (
        repartition_if_large(keys_df.select(*key), *key, like=rows)
        .distinct()
        .selectExpr("*", "true AS is_listed")
    )
    joined_df = repartition_if_large(rows, *key).join(
        flagged_keys_df.hint("shuffle_hash"), list(key), "left"
    )
    return joined_df.filter(
        {"left_semi": "is_listed", "left_anti": "is_listed IS NULL"}[how]
    ).drop("is_listed")


def _get_table_sizes(rows: DataFrame) -> list[int]:
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [
        int(str(leaf_nodes.apply(index).stats().sizeInBytes()))
        for index in range(leaf_nodes.size())
    ]


def _estimate_split_count(rows: DataFrame, growth: int) -> int:
    unknown_size = rows.sparkSession._jconf.defaultSizeInBytes()
    return math.ceil(
        growth
        * sum(size for size in _get_table_sizes(rows) if size != unknown_size)
        / SPLIT_BYTES
    )


def _default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism
