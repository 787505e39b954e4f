"""DuckDB reference SQL for the queries in `holds`."""

from holdlog.plans.common_sql import (
    CURRENT_VERSIONS,
    ROUTE_COLUMNS_SQL,
    TIMESTAMPED_VERSIONS,
    local_time_sql,
    latest_versions_sql,
)
from holdlog.plans.defaults import AS_OF_EPOCH

_RECORD_NUMBER = "format('{}{}a', record_type_code, record_num) AS record_num"

_TIMES = f"""
    strftime({local_time_sql("placed_epoch")}, '%Y-%m-%d %H:%M:%S') AS placed_datetime,
    strftime({local_time_sql()}, '%Y-%m-%d %H:%M:%S') AS modified_datetime,
    (modified_epoch - placed_epoch) // 86400 AS days_from_placed"""

_FILLED = f"(SELECT * FROM {CURRENT_VERSIONS} WHERE record_type_code = 'i' AND record_id IS NOT NULL)"

CURRENT_HOLDS = f"SELECT hash_row, hold_id, {_RECORD_NUMBER}, {ROUTE_COLUMNS_SQL}, {_TIMES} FROM {CURRENT_VERSIONS}"

HOLD_DETAILS = f"""
SELECT hold_id, {_RECORD_NUMBER}, item_location_code, checkin_statistics_group_name, pickup_location_code, {_TIMES}
FROM {CURRENT_VERSIONS}"""

STATE_AS_OF = f"""
SELECT hash_row, hold_id, record_id, status, item_location_code, {ROUTE_COLUMNS_SQL}, modified_epoch,
    (SELECT min(modified_epoch) FROM hold_history later
     WHERE later.hold_id = v.hold_id AND later.modified_epoch > {AS_OF_EPOCH}) AS superseded_epoch
FROM {latest_versions_sql(f"(FROM hold_history WHERE modified_epoch <= {AS_OF_EPOCH})")} v"""

HOLD_VERSION_INTERVALS = f"""
SELECT hash_row, hold_id, (dense_rank() OVER timeline)::INT AS version_no, modified_epoch AS valid_from_epoch,
    min(modified_epoch) OVER (timeline RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to_epoch,
    valid_to_epoch IS NULL AS is_current, {ROUTE_COLUMNS_SQL}
FROM {TIMESTAMPED_VERSIONS} WINDOW timeline AS (PARTITION BY hold_id ORDER BY modified_epoch)"""

HOLD_FIELD_CHANGES = " UNION ALL ".join(
    f"""
    SELECT hash_row, '{field}' AS field_name, hold_id, modified_epoch,
        lag({field}::TEXT) OVER request AS old_value, {field}::TEXT AS new_value
    FROM {TIMESTAMPED_VERSIONS} WINDOW request AS (PARTITION BY hold_id, placed_epoch ORDER BY modified_epoch, hash_row)
    QUALIFY row_number() OVER request > 1 AND old_value IS DISTINCT FROM new_value"""
    for field in """record_id status pickup_location_code s_location_code item_location_code expires_epoch
        is_frozen delay_days note patron_records_display_order records_display_order""".split()
)

REUSED_HOLD_IDS = f"""
SELECT hold_id, placed_epoch, (row_number() OVER (PARTITION BY hold_id ORDER BY placed_epoch))::INT AS use_no,
    count(*) AS versions, min(modified_epoch) AS first_modified_epoch, max(modified_epoch) AS last_modified_epoch,
    max(modified_epoch) < max(max(modified_epoch)) OVER (PARTITION BY hold_id) AS is_hidden
FROM {TIMESTAMPED_VERSIONS} WHERE placed_epoch IS NOT NULL
GROUP BY hold_id, placed_epoch QUALIFY count(*) OVER (PARTITION BY hold_id) > 1"""

GROUP_NAME_ENRICHMENT = """
SELECT hash_row, hold_id, checkin_statistics_group_code_num,
    coalesce(v.checkin_statistics_group_name, terminal.name) AS checkin_statistics_group_name,
    terminal.location_code AS group_location_code, locations.name AS group_location_name
FROM hold_history v
LEFT JOIN (
    SELECT DISTINCT ON (code) * FROM statistic_groups ORDER BY code, location_code NULLS LAST, name NULLS LAST
) terminal ON terminal.code = v.checkin_statistics_group_code_num
LEFT JOIN locations ON locations.code = terminal.location_code"""

ITEM_DELIVERY_STOPS = f"""
WITH ends AS (
    SELECT *, 1 AS side, s_location_code AS code FROM {_FILLED}
    UNION ALL SELECT *, 2, pickup_location_code FROM {_FILLED}),
moves AS (
    SELECT * FROM ends WHERE code IS NOT NULL
    QUALIFY code IS DISTINCT FROM lag(code) OVER (PARTITION BY record_id ORDER BY modified_epoch, hash_row, side))
SELECT record_id, row_number() OVER (PARTITION BY record_id ORDER BY modified_epoch, hash_row, side) AS stop_no,
    code, hold_id, modified_epoch
FROM moves"""

ITEM_DELIVERY_PATHS = f"""
SELECT record_id, coalesce(path, []) AS stops, coalesce(len(path) - 1, 0)::INT AS moves,
    versions, first_epoch, last_epoch
FROM (
    SELECT record_id, count(*) AS versions, min(modified_epoch) AS first_epoch, max(modified_epoch) AS last_epoch
    FROM {_FILLED} GROUP BY record_id)
LEFT JOIN (
    SELECT record_id, list(code ORDER BY stop_no) AS path FROM ({ITEM_DELIVERY_STOPS}) GROUP BY record_id
) USING (record_id)"""

ITEM_LOCATION_AT_REQUEST = f"""
SELECT v.hash_row, v.hold_id, v.record_id, seen.hold_id AS previous_hold_id,
    seen.pickup_location_code AS previous_location_code, seen.modified_epoch AS previous_epoch
FROM {_FILLED} v
LEFT JOIN hold_history seen
    ON seen.record_id = v.record_id AND seen.hold_id <> v.hold_id AND seen.modified_epoch <= v.placed_epoch
QUALIFY row_number() OVER (PARTITION BY v.hash_row ORDER BY seen.modified_epoch DESC, seen.hash_row DESC) = 1"""

ITEM_RETURN_LEGS = f"""
SELECT from_code, to_code, count(*) AS legs, count(DISTINCT record_id) AS distinct_items,
    avg(gap) / 86400 AS mean_gap_days
FROM (
    SELECT record_id, pickup_location_code AS from_code, lead(s_location_code) OVER item AS to_code,
        lead(modified_epoch) OVER item - modified_epoch AS gap
    FROM {_FILLED} WINDOW item AS (PARTITION BY record_id ORDER BY modified_epoch, hash_row)
    QUALIFY lead(hold_id) OVER item <> hold_id)
WHERE from_code IS NOT NULL AND to_code IS NOT NULL GROUP BY ALL"""
