"""Versioned Parquet tables with atomic writes.

Overwriting Parquet in place can lose rows if a job fails mid-write. Instead, every write goes
to a new `version=N` folder and is committed only once Spark has written its `_SUCCESS` marker.
Nothing is deleted, so a DataFrame read before a write stays valid after it. Each table supports
only one writer at a time.

A dated table is partitioned by month, and each partition is resolved independently: one with no
replacements is a plain scan, and compaction rewrites only partitions that have accumulated versions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from gridloom.functions import named_columns
from gridloom.functions.clock import month_start
from gridloom.runtime import glob_paths
from gridloom.sources.splits import read_in_splits
from gridloom.sources.tables import create_empty_table

SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Recurring jobs compact a month partition once it has more than this many versions.
MAX_VERSIONS = 32


class Version(NamedTuple):
    """A committed write. `change` is `rewrite`, `append`, `replace`, or `compact` (for whole month partitions)."""

    number: int
    change: str
    folder: str


def list_committed_versions(spark: SparkSession, path: str) -> list[Version]:
    """Return all committed versions under a path, oldest first."""
    markers = glob_paths(spark, f"{path}/version=*/change=*/_SUCCESS")
    matches = (
        re.fullmatch(r"(.*/version=(\d+)/change=(\w+))/_SUCCESS", marker)
        for marker in markers
    )
    return sorted(Version(int(match[2]), match[3], match[1]) for match in matches)


def list_active_versions(spark: SparkSession, path: str) -> list[Version]:
    """Return the latest full rewrite and all versions committed after it."""
    versions = list_committed_versions(spark, path)
    base_version = max(
        (version.number for version in versions if version.change == "rewrite"),
        default=0,
    )
    return [version for version in versions if version.number >= base_version]


def next_version_folder(spark: SparkSession, path: str, change: str) -> str:
    """Return the folder for the next write, numbered after all existing versions, including uncommitted ones."""
    existing_versions = [
        int(folder.rpartition("=")[2])
        for folder in glob_paths(spark, f"{path}/version=*")
    ]
    return f"{path}/version={max(existing_versions, default=0) + 1}/change={change}"


def collect_distinct_months(df: DataFrame, column: str = "report_date") -> list[date]:
    """Collect the distinct calendar months of a date column, for partition pruning."""
    return [
        row.month
        for row in df.select(*named_columns(month=month_start(column)))
        .distinct()
        .collect()
    ]


@dataclass
class StoredTable:
    """A versioned table whose rows are upserted in whole groups that share a `key`.

    An update writes only the groups that it changes. With `dated_by`, files are partitioned by the month of that
    date column, and a group must not span months. If no schema is declared, it is inferred from the rows written.

    With `lists_keys`, intended for tables with large groups, an update also writes a list of the keys it replaced.
    Spark can tell from that list's size whether to broadcast it, so later reads can avoid shuffling the table.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    schema: StructType | None = None
    dated_by: str | None = None
    lists_keys: bool = False

    def versions(self) -> list[Version]:
        """Return the latest full rewrite and all versions committed after it."""
        return list_active_versions(self.spark, self.path)

    def expired_folders(self) -> list[str]:
        """Return the folders superseded by a later rewrite or compaction, which a retention policy can delete."""
        live_folders = {
            part.folder: part.number
            for parts in self._live_parts().values()
            for part in parts
        }
        committed_parts = self._parts(list_committed_versions(self.spark, self.path))
        expired = [
            part.folder
            for parts in committed_parts.values()
            for part in parts
            if part.folder not in live_folders
        ]
        return sorted(
            expired
            + [
                folder
                for number, folder in self._key_lists().items()
                if number not in live_folders.values()
            ]
        )

    def read(self, months: Sequence[date] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the given month partitions."""
        append_only_parts = []
        updated_parts = []
        replacement_parts = []
        for month, parts in self._live_parts().items():
            if months is None or month is None or month in months:
                month_replacements = [
                    part for part in parts[1:] if part.change == "replace"
                ]
                (updated_parts if month_replacements else append_only_parts).extend(
                    parts
                )
                replacement_parts += month_replacements
        if self.schema is None:
            if not (parts := append_only_parts + updated_parts):
                raise FileNotFoundError(f"Nothing has been written to {self.path}")
            self.schema = (
                self.spark.read.parquet(max(parts).folder).drop("removed").schema
            )

        df = self._scan(append_only_parts)
        if updated_parts:
            # With the month in the join key, no downstream step relies on this join's output
            # partitioning, so Spark is free to split the partition of a skewed day.
            join_key = [*self.key, "month"] if self.dated_by else self.key
            replaced_keys_df = self._replaced_groups(replacement_parts)
            is_superseded = " AND ".join(
                [
                    "old.version < new.version",
                    *(f"old.{name} = new.{name}" for name in join_key),
                ]
            )
            current_df = (
                self._scan(updated_parts)
                .alias("old")
                .join(replaced_keys_df.alias("new"), expr(is_superseded), "left_anti")
            )
            df = df.union(current_df)
        return df.filter("removed IS NULL").selectExpr(*self.schema.names)

    def changes(self, after_version: int) -> DataFrame:
        """Return the rows and `removed` tombstones written after a version, each with its own `version`."""
        versions = [
            version
            for version in self.versions()
            if version.number > after_version and version.change != "compact"
        ]
        return self._scan(
            [part for parts in self._parts(versions).values() for part in parts]
        )

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self._write(self._declared_columns(df), "rewrite")

    def append(self, df: DataFrame) -> None:
        """Append rows atomically."""
        self._write(self._declared_columns(df), "append")

    def replace(self, df: DataFrame, keys: DataFrame | None = None) -> None:
        """Upsert the key groups in `df`. Groups in `keys` are deleted even if they have no replacement rows."""
        df = self._declared_columns(df)
        if keys is not None:
            tombstones_df = keys.selectExpr(*self.key, "true AS removed").distinct()
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(df, "replace")
        if self.lists_keys:
            latest_version = self.versions()[-1]
            replaced_keys_df = self._groups(
                [
                    part
                    for parts in self._parts([latest_version]).values()
                    for part in parts
                ]
            )
            writer = replaced_keys_df.sortWithinPartitions(*self.key).write.options(
                **SUCCESS_MARKER_OPTIONS
            )
            writer.parquet(f"{self.path}/replaced_keys/{latest_version.number}")

    def compact(self, beyond: int = 1) -> None:
        """Compact each month that has more than `beyond` versions into one version, so reading it needs no join."""
        if months := [
            month for month, parts in self._live_parts().items() if len(parts) > beyond
        ]:
            self._write(self.read(months), "compact" if self.dated_by else "rewrite")

    def tidy(self) -> None:
        """Compact months with more than `MAX_VERSIONS` versions. Recurring jobs call this at the end of a run."""
        self.compact(beyond=MAX_VERSIONS)

    def _parts(self, versions: list[Version]) -> dict[date | None, list[Version]]:
        """Group these versions' partition folders by month, oldest first. An undated table has the single key None."""
        if not self.dated_by:
            return {None: versions}
        versions_by_folder = {version.folder: version for version in versions}
        parts_by_month = defaultdict(list)
        for folder in glob_paths(self.spark, f"{self.path}/version=*/change=*/month=*"):
            parent, _, month = folder.rpartition("/month=")
            if parent in versions_by_folder:
                parts_by_month[date.fromisoformat(month)].append(
                    versions_by_folder[parent]._replace(folder=folder)
                )
        return {month: sorted(parts) for month, parts in parts_by_month.items()}

    def _live_parts(self) -> dict[date | None, list[Version]]:
        live_parts = {}
        for month, parts in self._parts(self.versions()).items():
            base_version = max(
                (part.number for part in parts if part.change == "compact"), default=0
            )
            live_parts[month] = [part for part in parts if part.number >= base_version]
        return live_parts

    def _scan(self, parts: list[Version]) -> DataFrame:
        storage_schema = (
            StructType(list(self.schema))
            .add("removed", "boolean")
            .add("version", "integer")
            .add("month", "date")
        )
        if not parts:
            return create_empty_table(self.spark, storage_schema)
        folders = [part.folder for part in parts]
        df = read_in_splits(
            self.spark,
            lambda reader: reader.load(
                folders, "parquet", storage_schema, basePath=self.path
            ),
        )
        return df.selectExpr(*storage_schema.names)

    def _groups(self, parts: list[Version]) -> DataFrame:
        return self._scan(parts).select(*self.key, "month", "version").distinct()

    def _replaced_groups(self, parts: list[Version]) -> DataFrame:
        """Return the replaced keys, from each version's committed key list if it has one, otherwise from its rows."""
        key_lists = self._key_lists()
        keys_df = self._groups([part for part in parts if part.number not in key_lists])
        if folders := sorted(
            {key_lists[part.number] for part in parts if part.number in key_lists}
        ):
            return keys_df.union(
                self.spark.read.schema(keys_df.schema).parquet(*folders)
            )
        return keys_df

    def _key_lists(self) -> dict[int, str]:
        markers = (
            glob_paths(self.spark, f"{self.path}/replaced_keys/*/_SUCCESS")
            if self.lists_keys
            else []
        )
        return {
            int(marker.split("/")[-2]): marker.removesuffix("/_SUCCESS")
            for marker in markers
        }

    def _declared_columns(self, df: DataFrame) -> DataFrame:
        if self.schema is None:
            self.schema = df.schema
            return df
        return df.selectExpr(
            *(
                f"CAST({field.name} AS {field.dataType.simpleString()})"
                for field in self.schema
            )
        )

    def _write(self, df: DataFrame, change: str) -> None:
        writer = df.write
        if self.dated_by:
            # Sorting by date lets readers use Parquet statistics to skip the other days of a month.
            with_month_df = df.selectExpr("*", f"{month_start(self.dated_by)} AS month")
            writer = with_month_df.sortWithinPartitions(
                "month", self.dated_by, *self.key
            ).write.partitionBy("month")
        writer.options(**SUCCESS_MARKER_OPTIONS).parquet(
            next_version_folder(self.spark, self.path, change)
        )
