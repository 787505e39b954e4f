"""SQLite table reader for migrating a log from a single-machine deployment."""

import sqlite3
from collections.abc import Iterator
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

_ROWS_PER_FETCH = 10_000


def read_sqlite_table(
    spark: SparkSession,
    path: str,
    table: str,
    schema: StructType,
    rows_per_task: int = 500_000,
) -> DataFrame:
    """Read the table's `schema` columns, partitioned by rowid range. All executors need access to `path`.

    SQLite is dynamically typed, so values are read as strings and cast in Spark.
    """
    uri = f"{Path(path).resolve().as_uri()}?mode=ro"
    columns = schema.names
    quoted_table = '"{}"'.format(table.replace('"', '""'))
    with closing(sqlite3.connect(uri, uri=True)) as connection:
        bounds_query = f"SELECT coalesce(min(rowid), 0), coalesce(max(rowid), 0), count(*) FROM {quoted_table}"
        min_rowid, max_rowid, row_count = connection.execute(bounds_query).fetchone()
    num_partitions = row_count // rows_per_task + 1
    stride = (max_rowid - min_rowid) // num_partitions + 1
    query = f"SELECT {', '.join(f'CAST({name} AS TEXT)' for name in columns)} FROM {quoted_table} WHERE rowid BETWEEN ? AND ?"

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(sqlite3.connect(uri, uri=True)) as task_connection:
            for start in (
                start for batch in batches for start in batch["id"].to_pylist()
            ):
                cursor = task_connection.execute(
                    query, (start, min(start + stride - 1, max_rowid))
                )
                while rows := cursor.fetchmany(_ROWS_PER_FETCH):
                    yield pa.record_batch(
                        [pa.array(values, pa.string()) for values in zip(*rows)],
                        columns,
                    )

    range_starts = spark.range(
        min_rowid, max_rowid + 1, stride, numPartitions=num_partitions
    )
    raw_df = range_starts.mapInArrow(
        read_ranges, ", ".join(f"{name} string" for name in columns)
    )
    return raw_df.select(*(col(field.name).cast(field.dataType) for field in schema))
