"""Write streams to stored tables with exactly-once semantics.

Spark replays the last micro-batch after a restart. Every sink here upserts by key, so replays
are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from gridloom.sources.store import StoredTable
from gridloom.sources.warehouse import Warehouse


def process_available_batches(
    warehouse: Warehouse,
    job_name: str,
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Pass all data that arrived since the job's last checkpoint to `sink`, one micro-batch at a time."""
    (
        stream.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{job_name}")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def upsert(
    table: StoredTable, updates: DataFrame, keys: DataFrame | None = None
) -> None:
    """Upsert rows by key, and keep the number of table versions bounded."""
    table.replace(updates, keys)
    table.tidy()


def upsert_stream(
    warehouse: Warehouse, table_name: str, updates: DataFrame
) -> DataFrame:
    """Upsert the updates of a stateful stream into the named table, and return the table's contents."""
    table = warehouse.table(table_name, like=updates)
    process_available_batches(
        warehouse,
        table_name,
        updates,
        lambda batch, _: upsert(table, batch),
        mode="update",
    )
    return table.read()
