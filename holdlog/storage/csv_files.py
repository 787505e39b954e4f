"""Lossless CSV exports: null is written as an empty field and an empty string as `""`."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import ArrayType, StructType

from holdlog.storage.files import Folder

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv_file(report: DataFrame, folder: str, name: str) -> str:
    """Write an aggregated report to a single sorted file, `folder/name`, and return its path.

    An existing file stays readable until the new one is complete. A single task writes the
    file, so use `write_csv_folder` for outputs that grow with the history.
    """
    target = Folder(report.sparkSession, folder)
    with target.scratch() as staging_name:
        staging = target.child(staging_name)
        report.repartition(1).sortWithinPartitions(*report.columns).write.csv(
            staging.path, **_CSV_OPTIONS
        )
        (part_file,) = (entry for entry in staging.names() if entry.startswith("part-"))
        target.publish(f"{staging_name}/{part_file}", name)
    return f"{target.path}/{name}"


def write_csv_folder(df: DataFrame, folder: str) -> None:
    """Write a DataFrame of any size to a new folder in parallel. Array columns are serialized as JSON."""
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    df.withColumns({name: to_json(f"`{name}`") for name in array_columns}).write.csv(
        folder, **_CSV_OPTIONS
    )


def write_csv_partitions(
    report: DataFrame, folder: str, partition_by: Sequence[str]
) -> None:
    """Write one subfolder per partition, overwriting only the partitions present in the report."""
    writer = report.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    writer.option("partitionOverwriteMode", "dynamic").csv(
        folder, mode="overwrite", **_CSV_OPTIONS
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by this module."""
    # Spark also reads "" as null unless nullValue is a sentinel that never occurs in the data.
    return spark.read.csv(
        path, schema, multiLine=True, nullValue=uuid.uuid4().hex, **_CSV_OPTIONS
    )
