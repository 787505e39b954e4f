"""Explicit schemas for the input tables. No job uses schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by one nullable field per keyword argument."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


# Column order affects the row fingerprint: changing it creates a new version of every hold.
HOLDS = build_schema(
    id=BIGINT,
    patron_record_id=BIGINT,
    record_id=BIGINT,
    placed_gmt=TIMESTAMP,
    is_frozen=BOOLEAN,
    delay_days=INT,
    location_code=STRING,
    expires_gmt=TIMESTAMP,
    status=STRING,
    is_ir=BOOLEAN,
    pickup_location_code=STRING,
    is_ill=BOOLEAN,
    note=STRING,
    ir_pickup_location_code=STRING,
    ir_print_name=STRING,
    is_ir_converted_request=BOOLEAN,
    patron_records_display_order=INT,
    records_display_order=INT,
)

POLLS = build_schema(build_schema(run_epoch=BIGINT, received_at=TIMESTAMP), HOLDS)

POLL_RUNS = build_schema(run_epoch=BIGINT, finished_epoch=BIGINT)

HISTORY = build_schema(
    hash_row=STRING,
    hold_id=BIGINT,
    local_hold_id=BIGINT,
    placed_epoch=BIGINT,
    patron_record_id=BIGINT,
    patron_record_num=BIGINT,
    record_id=BIGINT,
    record_type_code=STRING,
    record_num=BIGINT,
    item_location_code=STRING,
    agency_code_num=BIGINT,
    checkin_statistics_group_code_num=BIGINT,
    checkin_statistics_group_name=STRING,
    s_location_code=STRING,
    is_frozen=INT,
    delay_days=INT,
    expires_epoch=BIGINT,
    status=STRING,
    is_ir=INT,
    pickup_location_code=STRING,
    is_ill=INT,
    note=STRING,
    ir_pickup_location_code=STRING,
    ir_print_name=STRING,
    is_ir_converted_request=INT,
    patron_records_display_order=INT,
    records_display_order=INT,
    is_deleted=INT,
    deleted_epoch=BIGINT,
    modified_epoch=BIGINT,
)

# Input schema for the version streams. A `change` of -1 retracts an earlier row; 1 or null inserts a row.
CHANGES = build_schema(HISTORY, change=INT)

RECORDS = build_schema(id=BIGINT, record_type_code=STRING, record_num=BIGINT)

ITEMS = build_schema(
    record_id=BIGINT,
    location_code=STRING,
    agency_code_num=INT,
    checkin_statistics_group_code_num=BIGINT,
)

GROUPS = build_schema(code=BIGINT, location_code=STRING, name=STRING)

LOCATIONS = build_schema(code=STRING, name=STRING)

LINES = build_schema(line_no=BIGINT, line=STRING)

TRAVEL_TIMES = build_schema(from_code=STRING, to_code=STRING, minutes=INT)

VANS = build_schema(van_id=BIGINT, capacity=INT)
