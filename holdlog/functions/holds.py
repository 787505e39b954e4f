"""Column expressions for hold keys, statuses, version fingerprints and record numbers."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    md5,
    regexp_replace,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    NumericType,
    StructField,
    StructType,
    TimestampType,
)

from holdlog import schemas
from holdlog.functions.clock import full_days_between, format_timestamp_with_offset

# Ready-for-pickup status codes for item, volume and title holds.
READY_STATUSES = ("i", "j", "b")
IN_TRANSIT_STATUS = "t"
ITEM_TYPE = "i"


@dataclass(frozen=True)
class RowFormat:
    """A source hold table's extra columns (after the standard 18) and the time zone of its timestamps.

    Both affect the fingerprint, so changing either causes every ready hold to be logged again.
    """

    further_columns: StructType = StructType()
    zone: str = "UTC"

    @property
    def columns(self) -> StructType:
        return schemas.build_schema(schemas.HOLDS, self.further_columns)


def is_ready() -> Column:
    """Return whether the status exactly matches a ready status, or null if the status is null."""
    return col("status").isin(*READY_STATUSES)


def is_item() -> Column:
    """Return whether the record is a physical copy, or null if its type is null."""
    return col("record_type_code") == ITEM_TYPE


def is_transfer() -> Column:
    """Return whether the source and pickup locations differ, or null if either is null."""
    return col("s_location_code") != col("pickup_location_code")


def days_waited() -> Column:
    """Return the number of full days from hold placement to the run that logged this version."""
    return full_days_between(col("placed_epoch"), col("modified_epoch"))


def record_number() -> Column:
    """Return the staff-facing record number, e.g. 'i1000123a', or null if any part is null."""
    return concat("record_type_code", col("record_num").cast("string"), lit("a"))


def request_key_text(placed_epoch: Column, hold_id: Column) -> Column:
    """Concatenate the placement time and the hold id as a string."""
    return concat(placed_epoch.cast("string"), hold_id.cast("string"))


def request_key(placed_epoch: Column, hold_id: Column) -> Column:
    """Return a key that stays unique when hold ids roll over, or null if it overflows 64 bits."""
    return request_key_text(placed_epoch, hold_id).try_cast("bigint")


def row_fingerprint(row_format: RowFormat = RowFormat()) -> Column:
    """Return the MD5 hash of a serialized source hold row. It changes whenever any column changes."""
    return md5(format_postgres_row(row_format.columns, row_format.zone))


def format_postgres_row(schema: StructType, zone: str = "UTC") -> Column:
    """Serialize the schema's columns in PostgreSQL's row text format, e.g. '(7,t,,"two words")'.

    Fingerprints computed in the source database use this format, so existing histories can be
    continued without logging every hold again.
    """
    fields = [
        coalesce(_format_postgres_field(field, zone), lit("")) for field in schema
    ]
    return concat(lit("("), concat_ws(",", *fields), lit(")"))


def _format_postgres_field(field: StructField, zone: str) -> Column:
    value = col(field.name)
    match field.dataType:
        case BooleanType():
            return when(value, "t").when(~value, "f")
        case TimestampType():
            return concat(lit('"'), format_timestamp_with_offset(value, zone), lit('"'))
        case NumericType():
            return value.cast("string")
        case _:
            value = value.cast("string")
            quoted = concat(lit('"'), regexp_replace(value, r'["\\]', "$0$0"), lit('"'))
            return when((value == "") | value.rlike(r'["\\(),\s]'), quoted).otherwise(
                value
            )
