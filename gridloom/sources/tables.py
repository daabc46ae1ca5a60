"""Readers for the input tables, each stored as a `<name>.parquet` file or folder in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from gridloom.runtime import glob_paths
from gridloom.schema import CURTAILMENT, INPUT_SCHEMAS
from gridloom.sources.splits import read_in_splits


def create_empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan that uses it."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in fields
    )
    return spark.sql(f"SELECT {null_columns} WHERE false")


def _normalize_nans(df: DataFrame, name: str) -> DataFrame:
    """Convert NaN curtailment values to null. Older writers stored unknown curtailment as NaN."""
    if name != "grid_history":
        return df
    return df.withColumns(
        {column: expr(f"nanvl({column}, NULL)") for column in CURTAILMENT}
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, optional: bool = False
) -> DataFrame:
    """Read an input table with its declared schema. A missing optional table is returned as an empty DataFrame."""
    path = f"{data_dir}/{name}.parquet"
    if optional and not glob_paths(spark, path):
        return create_empty_table(spark, INPUT_SCHEMAS[name])
    return _normalize_nans(
        read_in_splits(
            spark, lambda reader: reader.schema(INPUT_SCHEMAS[name]).parquet(path)
        ),
        name,
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its Parquet files, oldest first."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source requires a directory or a glob. Use a glob because a table may be a single file.
    return _normalize_nans(reader.parquet(f"{data_dir}/{{{name}}}.parquet"), name)
