"""Tests for JDBC extraction, paginated staging and SQLite log import."""

import math
import sqlite3
import uuid
from contextlib import closing
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from holdlog.operators.snapshot import ready_snapshot
from holdlog.schemas import BIGINT, HISTORY, HOLDS, ITEMS, STRING, build_schema
from holdlog.sources.database import (
    SOURCE_TABLES,
    Database,
    connect,
    consistent_snapshot,
    share_snapshot,
)
from holdlog.sources.dataset import Dataset
from holdlog.sources.sqlite import read_sqlite_table
from tests.compare import assert_rows_equal
from tests.odd_tables import generate_edge_case_tables


def execute(spark, database, *statements):
    with closing(connect(spark, database)) as connection:
        for statement in statements:
            connection.createStatement().execute(statement)


@pytest.fixture
def source(spark, odd_dir):
    return Dataset(spark, odd_dir)


@pytest.fixture
def database(spark, source):
    """Load the source tables into an embedded, in-memory Derby database (bundled with Spark)."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    tables = {
        "loaded": source.holds,
        "records": source.records,
        "items": source.items,
        "terminals": source.groups,
    }
    for name, df in tables.items():
        df.toDF(*(column.upper() for column in df.columns)).write.jdbc(url, name)
    table_mapping = {
        "holds": "requests",
        "record_metadata": "records",
        "item_record": "items",
        "statistic_groups": "terminals",
    }
    embedded_db = Database(url, page_size=7, connections=3, tables=table_mapping)
    # Spark writes strings as CLOBs, which Derby cannot compare.
    columns = ", ".join(HOLDS.names).replace(
        "status", "CAST(status AS VARCHAR(9)) AS status"
    )
    select_sql = f"SELECT {columns} FROM loaded"
    execute(
        spark,
        embedded_db,
        f"CREATE TABLE requests AS {select_sql} WITH NO DATA",
        f"INSERT INTO requests {select_sql}",
    )
    return embedded_db


def test_snapshot_is_isolated_from_concurrent_writes(spark, source, database):
    with consistent_snapshot(spark, database, whole=SOURCE_TABLES) as tables:
        execute(
            spark, database, "DELETE FROM items", "UPDATE requests SET status = '0'"
        )
        assert_rows_equal(tables["item_record"], source.items.collect())
        assert_rows_equal(tables["holds"], source.holds.collect())
    with consistent_snapshot(spark, database) as tables:
        assert tables["holds"].isEmpty()


def test_failed_extract_leaves_no_temporary_tables(spark, database):
    with pytest.raises(ConnectionError), consistent_snapshot(spark, database):
        raise ConnectionError
    assert (
        spark.read.jdbc(
            database.url,
            "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') t",
        ).count()
        == 5
    )


def test_postgresql_readers_use_exported_snapshot():
    connection = Mock()
    connection.createStatement().executeQuery().getString.return_value = (
        "00000003-0000001B-1"
    )
    with share_snapshot(connection, {}) as (_, options):
        assert (
            "REPEATABLE READ" in connection.createStatement().execute.call_args.args[0]
        )
        assert options["sessionInitStatement"].endswith(
            "SET TRANSACTION SNAPSHOT '00000003-0000001B-1'"
        )


def test_password_is_in_credentials_but_not_in_repr():
    # These are fake test credentials.
    database = Database(
        "jdbc:postgresql://db.example.org/circulation", "reports", "not-a-real-password"
    )
    assert database.credentials == {
        "user": "reports",
        "password": "not-a-real-password",
    }
    assert "not-a-real-password" not in repr(database)


@pytest.mark.parametrize(
    "mistake",
    [{"url": "jdbc:other:db"}, {"page_size": 0}, {"tables": {"patrons": "people"}}],
)
def test_rejects_invalid_connection_settings(mistake):
    with pytest.raises(ValueError):
        Database(**{"url": "jdbc:postgresql:circulation"} | mistake)


def test_sqlite_reader_loads_all_rows_across_partitions(spark, tmp_path):
    versions = [
        tuple(row.get(name) for name in HISTORY.names)
        for row in generate_edge_case_tables()["hold_history"]
    ]
    with closing(
        sqlite3.connect(tmp_path / "old log.db", autocommit=False)
    ) as connection:
        connection.execute(f"CREATE TABLE log ({', '.join(HISTORY.names)})")
        connection.executemany(
            f"INSERT INTO log VALUES ({', '.join('?' * len(HISTORY))})", versions
        )
        connection.commit()
    imported_df = read_sqlite_table(
        spark, str(tmp_path / "old log.db"), "log", HISTORY, rows_per_task=1_500
    )
    assert imported_df.rdd.getNumPartitions() == 4
    assert_rows_equal(imported_df, versions)


@pytest.mark.parametrize("rows", [[], [(-5, "i"), (10**15, "0")]])
def test_sqlite_reader_handles_sparse_row_ids_and_dynamic_typing(spark, tmp_path, rows):
    with closing(sqlite3.connect(tmp_path / "log.db", autocommit=True)) as connection:
        connection.execute("CREATE TABLE log (id INTEGER PRIMARY KEY, status INTEGER)")
        connection.executemany("INSERT INTO log VALUES (?, ?)", rows)
    assert_rows_equal(
        read_sqlite_table(
            spark,
            str(tmp_path / "log.db"),
            "log",
            build_schema(id=BIGINT, status=STRING),
        ),
        rows,
    )
