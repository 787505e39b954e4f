"""Builders for small test tables. Rows are dicts, and omitted columns default to null."""

import datetime as dt
import itertools
from collections.abc import Iterable
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdlog import schemas

ZONE = "America/New_York"

TABLES = {
    "holds": schemas.HOLDS,
    "hold_polls": schemas.POLLS,
    "poll_runs": schemas.POLL_RUNS,
    "hold_history": schemas.HISTORY,
    "record_metadata": schemas.RECORDS,
    "item_record": schemas.ITEMS,
    "statistic_groups": schemas.GROUPS,
    "locations": schemas.LOCATIONS,
    "location_lines": schemas.LINES,
    "travel_times": schemas.TRAVEL_TIMES,
    "vans": schemas.VANS,
}

PATRON, ITEM, TITLE = 100, 200, 300

# One patron, one title, and one item that was last checked in at the branch "north".
CATALOG = {
    "record_metadata": [
        {"id": PATRON, "record_type_code": "p", "record_num": 1},
        {"id": ITEM, "record_type_code": "i", "record_num": 2},
        {"id": TITLE, "record_type_code": "b", "record_num": 3},
    ],
    "item_record": [
        {
            "record_id": ITEM,
            "location_code": "stacks",
            "agency_code_num": 4,
            "checkin_statistics_group_code_num": 7,
        }
    ],
    "statistic_groups": [{"code": 7, "location_code": "north", "name": "North desk"}],
}

_id_counter = itertools.count()


def make_hold(hold_id: int, **columns: object) -> dict:
    """Build a ready hold for the patron and item in `CATALOG`."""
    return {
        "id": hold_id,
        "status": "i",
        "patron_record_id": PATRON,
        "record_id": ITEM,
    } | columns


def make_poll(run_epoch: int, hold_id: int, **columns: object) -> dict:
    return (
        make_hold(
            hold_id, run_epoch=run_epoch, received_at=epoch_to_datetime(run_epoch)
        )
        | columns
    )


def make_run(run_epoch: int, finished: bool = True) -> dict:
    return {
        "run_epoch": run_epoch,
        "finished_epoch": run_epoch + 1 if finished else None,
    }


def version(
    hold_id: int | None,
    stamp: int | None,
    source: str | None = "a",
    pickup: str | None = "b",
    **columns: object,
) -> dict:
    """Build a history row with a unique `hash_row` that increases with each call."""
    return {
        "hash_row": f"{next(_id_counter):032x}",
        "hold_id": hold_id,
        "modified_epoch": stamp,
        "s_location_code": source,
        "pickup_location_code": pickup,
        "status": "i",
        "record_type_code": "i",
        "is_deleted": 0,
    } | columns


def epoch_to_datetime(epoch: float) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.UTC) + dt.timedelta(seconds=epoch)


def local_epoch(local_time: str) -> int:
    return int(
        dt.datetime.fromisoformat(local_time).replace(tzinfo=ZoneInfo(ZONE)).timestamp()
    )


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from dicts, or from tuples in schema order."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_parquet(path: Path, schema: StructType, rows: Iterable[dict | tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def write_dataset(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write every table to `folder` as Parquet and return its path. Omitted tables are written empty."""
    for name, rows in (dict.fromkeys(TABLES, ()) | tables).items():
        write_parquet(folder / f"{name}.parquet", TABLES[name], rows)
    return str(folder)


def _to_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    assert all(
        record.keys() <= set(schema.names) for record in records
    ), "a row has a column that the table lacks"
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
