"""DuckDB reference SQL for the queries in `refresh`."""

from holdlog.plans.common_sql import (
    FINGERPRINT,
    FINISHED_POLLS,
    LOADED_LOCATIONS,
    READY_PREDICATE,
    ROUTE_COLUMNS_SQL,
    READY_POLL_ROWS,
    named_route_counts_sql,
    latest_versions_sql,
    rounded_epoch_sql,
)
from holdlog.plans.defaults import DEMO_SALT, RETENTION_DAYS, RUN_EPOCH
from holdlog.schemas import HISTORY


def build_enriched_holds_sql(
    holds: str, modified_epoch: str, groups: str, fingerprint: str = FINGERPRINT
) -> str:
    """Build a query that filters `holds` to ready holds and joins them to the catalog."""
    return f"""
SELECT h.hash_row, h.id AS hold_id, TRY_CAST(h.placed_epoch::TEXT || h.id AS BIGINT) AS local_hold_id,
    h.placed_epoch, h.patron_record_id, patron.record_num AS patron_record_num,
    h.record_id, record.record_type_code, record.record_num,
    item.location_code AS item_location_code, item.agency_code_num::BIGINT AS agency_code_num,
    item.checkin_statistics_group_code_num, terminal.location_code AS s_location_code,
    h.is_frozen::INT AS is_frozen, h.delay_days, {rounded_epoch_sql("h.expires_gmt")} AS expires_epoch, h.status,
    h.is_ir::INT AS is_ir, h.pickup_location_code, h.is_ill::INT AS is_ill, h.note,
    h.ir_pickup_location_code, h.ir_print_name, h.is_ir_converted_request::INT AS is_ir_converted_request,
    h.patron_records_display_order, h.records_display_order, {modified_epoch}::BIGINT AS modified_epoch
FROM (
    SELECT *, {fingerprint} AS hash_row, {rounded_epoch_sql("placed_gmt")} AS placed_epoch
    FROM {holds} WHERE {READY_PREDICATE}) h
JOIN record_metadata record ON record.id = h.record_id
JOIN record_metadata patron ON patron.id = h.patron_record_id
LEFT JOIN item_record item ON item.record_id = if(record.record_type_code = 'i', record.id, NULL)
LEFT JOIN {groups} terminal ON terminal.code = item.checkin_statistics_group_code_num"""


def build_history_rows_sql(
    holds: str, modified_epoch: str, fingerprint: str = FINGERPRINT
) -> str:
    """Build a query for the history rows written by an initial refresh from `holds`."""
    deduplicated_groups = "(SELECT code, min(location_code) AS location_code FROM statistic_groups GROUP BY code)"
    return f"""
SELECT {", ".join(HISTORY.names)}
FROM (
    SELECT *, NULL::TEXT AS checkin_statistics_group_name, 0 AS is_deleted, NULL::BIGINT AS deleted_epoch
    FROM ({build_enriched_holds_sql(holds, modified_epoch, deduplicated_groups, fingerprint)}))"""


def build_new_history_rows_sql(holds: str, modified_epoch: str) -> str:
    """Build a query for the rows that a refresh from `holds` appends to the history."""
    return f"{build_history_rows_sql(holds, modified_epoch)} WHERE hash_row NOT IN (SELECT hash_row FROM hold_history)"


ROW_FINGERPRINTS = f"""
SELECT id AS hold_id, {FINGERPRINT} AS hash_row,
    TRY_CAST({rounded_epoch_sql("placed_gmt")}::TEXT || id AS BIGINT) AS local_hold_id,
    {rounded_epoch_sql("placed_gmt")} AS placed_epoch, {rounded_epoch_sql("expires_gmt")} AS expires_epoch
FROM holds"""

READY_SNAPSHOT = build_enriched_holds_sql("holds", str(RUN_EPOCH), "statistic_groups")

REFRESH_PREVIEW = build_new_history_rows_sql("holds", str(RUN_EPOCH))

REFRESH_HISTORY = f"SELECT * FROM hold_history UNION ALL {REFRESH_PREVIEW}"

REFRESH_AND_REPORT = named_route_counts_sql(
    latest_versions_sql(f"({REFRESH_HISTORY})"), LOADED_LOCATIONS
)

DETECT_DELETIONS = f"""
SELECT hold_id, if(hold_id IN (SELECT id FROM holds), 'status_changed', 'removed') AS reason,
    max(modified_epoch) AS last_modified_epoch, 1 AS is_deleted, {RUN_EPOCH}::BIGINT AS deleted_epoch
FROM hold_history v
WHERE hold_id IS NOT NULL AND hold_id NOT IN (SELECT id FROM holds WHERE {READY_PREDICATE})
GROUP BY hold_id HAVING bool_and(v.is_deleted = 0)"""

MERGE_DELETIONS_INTO_HISTORY = f"""
WITH last_seen AS (SELECT id, max(run_epoch) AS epoch FROM {READY_POLL_ROWS} GROUP BY id),
timed AS (
    SELECT v.*, CASE WHEN hold_id IS NOT NULL AND is_deleted = 0
            AND modified_epoch = max(modified_epoch) OVER (PARTITION BY hold_id)
        THEN (SELECT min(run_epoch) FROM {FINISHED_POLLS} WHERE s.epoch IS NULL OR run_epoch > s.epoch) END AS gone
    FROM hold_history v LEFT JOIN last_seen s ON s.id = v.hold_id)
SELECT * EXCLUDE (gone)
    REPLACE (if(gone IS NULL, is_deleted, 1) AS is_deleted, coalesce(gone, deleted_epoch) AS deleted_epoch)
FROM timed"""

HISTORY_AFTER_POLLS = f"""
SELECT * FROM hold_history
UNION ALL
(SELECT DISTINCT ON (hash_row) * FROM ({build_new_history_rows_sql("hold_polls", "h.run_epoch")}) ORDER BY hash_row, modified_epoch)"""

REFRESH_AND_TRACK_DELETIONS = f"""
WITH last_shown AS (SELECT id, max(run_epoch) AS epoch FROM hold_polls WHERE {READY_PREDICATE} GROUP BY id),
timed AS (
    SELECT v.*, (SELECT min(run_epoch) FROM {FINISHED_POLLS} WHERE s.epoch IS NULL OR run_epoch > s.epoch) AS gone
    FROM {latest_versions_sql(f"({HISTORY_AFTER_POLLS})")} v LEFT JOIN last_shown s ON s.id = v.hold_id)
SELECT hash_row, hold_id, record_id, status, {ROUTE_COLUMNS_SQL}, modified_epoch,
    if(timed.is_deleted <> 0, timed.is_deleted, (gone IS NOT NULL)::INT) AS is_deleted,
    if(timed.is_deleted <> 0, timed.deleted_epoch, gone) AS deleted_epoch
FROM timed"""

ERASE_OLD_PATRON_DATA = f"""
SELECT * EXCLUDE (stays) REPLACE (
    if(stays, patron_record_id, NULL) AS patron_record_id, if(stays, patron_record_num, NULL) AS patron_record_num,
    if(stays, note, NULL) AS note)
FROM (
    SELECT *, modified_epoch >= {RUN_EPOCH - RETENTION_DAYS * 86_400} OR hold_id IN (SELECT id FROM holds) AS stays
    FROM hold_history)"""

REBUILD_LOG_WITH_REVERSIONS = f"""
WITH changes AS (
    SELECT * FROM (SELECT DISTINCT *, {FINGERPRINT} AS hash_row FROM hold_polls WHERE {READY_PREDICATE})
    QUALIFY hash_row IS DISTINCT FROM lag(hash_row) OVER (PARTITION BY id ORDER BY run_epoch))
SELECT id AS hold_id, (row_number() OVER (PARTITION BY id ORDER BY run_epoch))::INT AS version_no,
    run_epoch AS modified_epoch, hash_row, status, pickup_location_code,
    EXISTS (FROM changes old WHERE old.hash_row = c.hash_row AND old.run_epoch < c.run_epoch) AS is_reversion
FROM changes c"""

PSEUDONYMIZE_HISTORY = f"""
SELECT sha256('{DEMO_SALT}' || hash_row) AS version_key, sha256('{DEMO_SALT}' || hold_id) AS hold_key,
    sha256('{DEMO_SALT}' || record_id) AS record_key, sha256('{DEMO_SALT}' || patron_record_id) AS patron_key,
    record_type_code, status, s_location_code, pickup_location_code, placed_epoch, modified_epoch
FROM hold_history"""
