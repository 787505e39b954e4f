"""Shared DuckDB SQL fragments. Tables are referenced directly by name."""

from holdlog.plans.defaults import ZONE

READY_PREDICATE = "status IN ('i', 'j', 'b')"

ROUTE_COLUMNS_SQL = "s_location_code, pickup_location_code"

TIMESTAMPED_VERSIONS = "(SELECT * FROM hold_history WHERE hold_id IS NOT NULL AND modified_epoch IS NOT NULL)"


def latest_versions_sql(versions: str, key: str = "hold_id") -> str:
    """Build a subquery that selects the versions with the latest timestamp per key, including ties."""
    return f"""(
    SELECT * FROM {versions} WHERE hold_id IS NOT NULL
    QUALIFY modified_epoch = max(modified_epoch) OVER (PARTITION BY {key}))"""


def local_time_sql(epoch: str = "modified_epoch") -> str:
    """Build an expression that converts epoch seconds to a local timestamp."""
    return f"timezone('{ZONE}', to_timestamp({epoch}))"


def rounded_epoch_sql(timestamp: str) -> str:
    """Build an expression that converts a timestamp to epoch seconds, rounding half away from zero."""
    return f"round(epoch_us({timestamp})::DECIMAL(20, 0) * 0.000001)::BIGINT"


def named_route_counts_sql(
    versions: str, locations: str = "locations", within: str = ""
) -> str:
    """Build a query that counts versions by source and pickup location name."""
    return f"""
SELECT {within} source.name AS s_location_code, pickup.name AS pickup_location_code, count(pickup.name) AS counted
FROM {versions} v
LEFT JOIN {locations} source ON source.code = v.s_location_code
LEFT JOIN {locations} pickup ON pickup.code = v.pickup_location_code
GROUP BY {within} source.name, pickup.name"""


CURRENT_VERSIONS = latest_versions_sql("hold_history")

TRANSFER_COUNTS = f"""(
    SELECT s_location_code AS source, pickup_location_code AS pickup, count(*) AS transfers
    FROM {CURRENT_VERSIONS} WHERE s_location_code <> pickup_location_code GROUP BY ALL)"""

FINISHED_POLLS = """(
    SELECT run_epoch, lag(run_epoch) OVER runs AS before, lead(run_epoch) OVER runs AS following
    FROM poll_runs WHERE finished_epoch IS NOT NULL WINDOW runs AS (ORDER BY run_epoch))"""

READY_POLL_ROWS = f"(SELECT DISTINCT * FROM hold_polls JOIN {FINISHED_POLLS} USING (run_epoch) WHERE {READY_PREDICATE})"


def fingerprint_sql(
    timestamp_template: str = "make_timestamp(epoch_us({0}))::TEXT || '+00'",
    extra_columns_sql: str = "",
) -> str:
    """Build the MD5 expression for a serialized hold row, given a timestamp template and any extra text columns."""
    return rf"""md5('(' || array_to_string(list_transform(
    [id::TEXT, patron_record_id::TEXT, record_id::TEXT, {timestamp_template.format("placed_gmt")},
     left(is_frozen::TEXT, 1), delay_days::TEXT, location_code, {timestamp_template.format("expires_gmt")},
     status, left(is_ir::TEXT, 1), pickup_location_code, left(is_ill::TEXT, 1), note, ir_pickup_location_code,
     ir_print_name, left(is_ir_converted_request::TEXT, 1), patron_records_display_order::TEXT,
     records_display_order::TEXT, {extra_columns_sql}],
    lambda v: CASE
        WHEN v IS NULL THEN ''
        WHEN regexp_full_match(v, '[^"\\(),[:space:]]+') THEN v
        ELSE '"' || replace(replace(v, '\', '\\'), '"', '""') || '"' END), ',') || ')')"""


FINGERPRINT = fingerprint_sql()

LOADED_LOCATIONS = r"""(
    SELECT fields[1] AS code, fields[2] AS name
    FROM (
        SELECT line_no, list_transform(
            string_split(regexp_replace(line, '\r$', ''), chr(9)),
            lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS fields
        FROM location_lines)
    WHERE fields[1] <> ''
    QUALIFY line_no = min(line_no) OVER (PARTITION BY fields[1]))"""
