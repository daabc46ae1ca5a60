from __future__ import annotations

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from gridloom import runtime
from gridloom.sources.store import StoredTable
from tests.compare import collect_sorted_rows


def make_source_mw_df(spark, values: str):
    return spark.sql(f"VALUES {values} AS pairs(source_id, mw)")


def test_replace_overwrites_all_rows_per_key_and_preserves_snapshots(spark, store_dir):
    table = StoredTable(spark, store_dir, ["source_id"])
    table.rewrite(make_source_mw_df(spark, "(1, 10), (1, 11), (2, 20), (3, 30)"))
    snapshot_df = table.read()
    table.replace(
        make_source_mw_df(spark, "(1, 12), (4, 40)"),
        keys=make_source_mw_df(spark, "(1, 0), (3, 0)"),
    )
    table.append(make_source_mw_df(spark, "(1, 13), (3, 31)"))

    expected = [(1, 12), (1, 13), (2, 20), (3, 31), (4, 40)]
    assert (
        collect_sorted_rows(StoredTable(spark, store_dir, ["source_id"]).read())
        == expected
    )
    assert snapshot_df.count() == 4

    table.compact()
    assert (len(table.versions()), len(table.expired_folders())) == (1, 3)
    assert collect_sorted_rows(table.read()) == expected


def test_failed_write_leaves_table_unchanged(spark, store_dir):
    table = StoredTable(spark, store_dir, ["source_id"])
    table.rewrite(make_source_mw_df(spark, "(1, 10)"))
    failing_df = spark.range(2, numPartitions=2).selectExpr(
        "1 AS source_id", "IF(id = 0, 5, int(raise_error('lost'))) AS mw"
    )
    with pytest.raises(PySparkException):
        table.rewrite(failing_df)
    # Simulate a killed job, which cannot clean up and leaves data files without a _SUCCESS marker.
    uncommitted_writer = make_source_mw_df(spark, "(1, 99)").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    uncommitted_writer.parquet(f"{store_dir}/version=7/change=rewrite")

    table.append(make_source_mw_df(spark, "(2, 20)"))
    assert collect_sorted_rows(table.read()) == [(1, 10), (2, 20)]


def make_dated_mw_df(spark, values: str):
    return spark.sql(
        f"SELECT source_id, date(day) AS report_date, mw FROM VALUES {values} AS days(source_id, day, mw)"
    )


@pytest.fixture
def updated_in_march(spark, store_dir):
    table = StoredTable(
        spark, store_dir, ["source_id", "report_date"], dated_by="report_date"
    )
    table.rewrite(
        make_dated_mw_df(
            spark, "(1, '2024-02-29', 1), (1, '2024-03-02', 2), (2, '2024-03-02', 3)"
        )
    )
    table.replace(make_dated_mw_df(spark, "(1, '2024-03-02', 4)"))
    return table


def test_read_prunes_partitions_by_month(updated_in_march):
    march_df = updated_in_march.read([date(2024, 3, 1)])
    assert all("month=2024-03-01" in file_path for file_path in march_df.inputFiles())
    assert collect_sorted_rows(march_df, "mw") == [(3,), (4,)]
    assert updated_in_march.read([]).isEmpty()


def test_read_skips_join_for_unchanged_partitions(
    spark, updated_in_march, settings, capsys
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 5000,
        }
    )
    updated_in_march.read().explain()
    non_join_plan, join_node, join_plan = capsys.readouterr().out.partition(
        "SortMergeJoin"
    )
    assert join_node and "Exchange" not in non_join_plan
    assert "month=2024-02-01" in non_join_plan and "month=2024-02-01" not in join_plan


def test_compaction_rewrites_only_changed_partitions(updated_in_march):
    updated_in_march.compact()
    compacted_dir = Path(updated_in_march.versions()[-1].folder.removeprefix("file:"))
    assert [partition_dir.name for partition_dir in compacted_dir.glob("month=*")] == [
        "month=2024-03-01"
    ]
    assert [folder[-10:] for folder in updated_in_march.expired_folders()] == [
        "2024-03-01"
    ] * 2
    assert collect_sorted_rows(updated_in_march.read(), "mw") == [(1,), (3,), (4,)]


def test_working_tables_are_removed_after_use(spark):
    with runtime.working_tables(spark) as materialize:
        file_path = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert file_path.exists()
    assert not file_path.exists()


def test_scratch_folder_is_created_in_checkpoint_dir(spark):
    scratch_dir = runtime.create_scratch_folder(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(scratch_dir).parent == Path(checkpoint_dir)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.create_scratch_folder(mock_spark)
