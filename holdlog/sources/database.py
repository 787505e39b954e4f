"""JDBC reader for the live circulation database. The JDBC driver jar must be on Spark's classpath."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from holdlog import schemas
from holdlog.functions.holds import READY_STATUSES, RowFormat


class _SourceTable(NamedTuple):
    schema: StructType
    key: str
    referred_to_by: tuple[str, ...] = ()


class _SourceSnapshot(NamedTuple):
    queries: dict[str, str]
    reader_options: dict[str, str]


_TABLES = {
    "holds": _SourceTable(schemas.HOLDS, "id"),
    "record_metadata": _SourceTable(
        schemas.RECORDS, "id", ("record_id", "patron_record_id")
    ),
    "item_record": _SourceTable(schemas.ITEMS, "record_id", ("record_id",)),
    "statistic_groups": _SourceTable(schemas.GROUPS, "code"),
}

SOURCE_TABLES = tuple(_TABLES)

_SUPPORTED_DIALECTS = ("postgresql", "derby")

_IS_READY = "status IN ({})".format(
    ", ".join(f"'{status}'" for status in READY_STATUSES)
)


@dataclass(frozen=True)
class Database:
    """Connection settings for the source database.

    `page_size` is the JDBC fetch size and `connections` is the number of parallel readers.
    `tables` maps logical table names to schema-qualified source names where the two differ.
    """

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    page_size: int = 5_000
    connections: int = 4
    tables: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.kind not in _SUPPORTED_DIALECTS:
            raise ValueError(
                f"the url must be a JDBC url for one of: {', '.join(_SUPPORTED_DIALECTS)}"
            )
        if self.page_size < 1 or self.connections < 1:
            raise ValueError("page_size and connections must be at least 1")
        if unknown_tables := self.tables.keys() - _TABLES.keys():
            raise ValueError(
                f"unknown source tables: {', '.join(sorted(unknown_tables))}"
            )

    @property
    def kind(self) -> str:
        return self.url.removeprefix("jdbc:").partition(":")[0]

    @property
    def credentials(self) -> dict[str, str]:
        properties = {"user": self.user, "password": self.password}
        return {key: value for key, value in properties.items() if value is not None}

    def remote_name(self, table: str) -> str:
        return self.tables.get(table, table)


@contextmanager
def consistent_snapshot(
    spark: SparkSession,
    database: Database,
    whole: Sequence[str] = (),
    row_format: RowFormat = RowFormat(),
) -> Iterator[dict[str, DataFrame]]:
    """Yield a point-in-time snapshot of the source tables, keyed by name. By default, read what a refresh
    needs: ready holds and the records they reference. If `whole` is given, read only those tables, in full.

    Retried tasks read the same rows. The DataFrames must be consumed inside the `with` block.
    """
    table_specs = _TABLES | {
        "holds": _TABLES["holds"]._replace(schema=row_format.columns)
    }
    queries = {
        table: _build_extract_query(database, table, table_specs[table], table in whole)
        for table in whole or SOURCE_TABLES
    }
    with closing(connect(spark, database)) as connection:
        connection.setAutoCommit(False)
        can_export_snapshot = database.kind == "postgresql"
        snapshot = (
            share_snapshot(connection, queries)
            if can_export_snapshot
            else _copy_snapshot(connection, queries, database)
        )
        with snapshot as (snapshot_queries, options):
            yield {
                table: _read(spark, database, table_specs[table], query, options)
                for table, query in snapshot_queries.items()
            }


def connect(spark: SparkSession, database: Database) -> JavaObject:
    """Open a raw JDBC connection using the same connection factory as Spark's JDBC readers."""
    sql = spark._jvm.org.apache.spark.sql
    settings = {
        "url": database.url,
        "dbtable": database.remote_name("holds"),
        **database.credentials,
    }
    options = sql.execution.datasources.jdbc.JDBCOptions(
        spark._jvm.PythonUtils.toScalaMap(settings)
    )
    return (
        sql.jdbc.JdbcDialects.get(database.url)
        .createConnectionFactory(options)
        .apply(-1)
    )


@contextmanager
def share_snapshot(
    connection: JavaObject, queries: dict[str, str]
) -> Iterator[_SourceSnapshot]:
    """Export a PostgreSQL snapshot from a read-only transaction that stays open while readers use it."""
    isolation_sql = "SET TRANSACTION ISOLATION LEVEL REPEATABLE READ, READ ONLY"
    statement = connection.createStatement()
    statement.execute(isolation_sql)
    result_set = statement.executeQuery("SELECT pg_export_snapshot()")
    result_set.next()
    yield _SourceSnapshot(
        queries,
        {
            "sessionInitStatement": f"{isolation_sql}; SET TRANSACTION SNAPSHOT '{result_set.getString(1)}'"
        },
    )


@contextmanager
def _copy_snapshot(
    connection: JavaObject, queries: dict[str, str], database: Database
) -> Iterator[_SourceSnapshot]:
    """Copy the rows to per-run staging tables, since Derby cannot export a snapshot. The tables are
    dropped on exit. Writers are blocked only during the copy.
    """
    staging_tables = {table: f"extract_{uuid.uuid4().hex}" for table in queries}
    lock_statements = [
        f"LOCK TABLE {database.remote_name(table)} IN SHARE MODE" for table in queries
    ]
    create_statements = [
        f"CREATE TABLE {staging_tables[table]} AS {query} WITH NO DATA"
        for table, query in queries.items()
    ]
    insert_statements = [
        f"INSERT INTO {staging_tables[table]} {query}"
        for table, query in queries.items()
    ]
    _run_transaction(
        connection, create_statements + lock_statements + insert_statements
    )
    try:
        yield _SourceSnapshot(
            {
                table: f"SELECT * FROM {staging_table}"
                for table, staging_table in staging_tables.items()
            },
            {},
        )
    finally:
        _run_transaction(
            connection,
            [
                f"DROP TABLE {staging_table}"
                for staging_table in staging_tables.values()
            ],
        )


def _run_transaction(connection: JavaObject, statements: list[str]) -> None:
    try:
        for statement in statements:
            connection.createStatement().execute(statement)
        connection.commit()
    except BaseException:
        connection.rollback()
        raise


def _build_extract_query(
    database: Database, table: str, table_spec: _SourceTable, whole: bool
) -> str:
    """Build the extract query. Unless `whole` is set, push down filters that skip rows a refresh does not need."""
    schema, key, foreign_keys = table_spec
    select = f"SELECT {', '.join(schema.names)} FROM"
    ready_holds = f"{database.remote_name('holds')} WHERE {_IS_READY}"
    if not whole and table == "holds":
        return f"{select} {ready_holds}"
    if not whole and foreign_keys:
        ids_query = " UNION ".join(
            f"SELECT DISTINCT {column} AS needed_id FROM {ready_holds}"
            for column in foreign_keys
        )
        return f"{select} ({ids_query}) needed JOIN {database.remote_name(table)} ON {key} = needed_id"
    return f"{select} {database.remote_name(table)}"


def _read(
    spark: SparkSession,
    database: Database,
    table_spec: _SourceTable,
    query: str,
    options: dict[str, str],
) -> DataFrame:
    schema, key, _ = table_spec
    # Ids form a few dense clusters, one per record type, so range partitioning would leave most
    # readers idle. Modulo partitioning distributes rows evenly, each to exactly one partition.
    partition_expr = f"ABS(MOD(COALESCE({key}, 0), {database.connections}))"
    predicates = [
        f"{partition_expr} = {partition_id}"
        for partition_id in range(database.connections)
    ]
    properties = {
        "fetchsize": str(database.page_size),
        **database.credentials,
        **options,
    }
    df = spark.read.jdbc(
        database.url,
        f"({query}) source_rows",
        predicates=predicates,
        properties=properties,
    )
    return df.select(
        *(
            col(column.name).cast(column.dataType).alias(column.name)
            for column in schema
        )
    )
