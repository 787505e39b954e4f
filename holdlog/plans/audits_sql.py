"""DuckDB reference SQL for the queries in `audits`."""

from string import ascii_lowercase, ascii_uppercase

from holdlog.plans.common_sql import (
    CURRENT_VERSIONS,
    FINGERPRINT,
    LOADED_LOCATIONS,
    READY_PREDICATE,
    local_time_sql,
    rounded_epoch_sql,
)

HISTORY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{check_name}' AS check_name, count(*) FILTER ({failure_predicate}) AS failed_rows, count(*) AS total_rows
    FROM hold_history v"""
    for check_name, failure_predicate in {
        "hold_id_null": "hold_id IS NULL",
        "modified_null": "modified_epoch IS NULL",
        "not_ready": f"({READY_PREDICATE}) IS NOT TRUE",
        "placed_after_modified": "placed_epoch > modified_epoch",
        "tied_version": """EXISTS (FROM hold_history other WHERE other.hold_id = v.hold_id
            AND other.modified_epoch = v.modified_epoch AND other.hash_row <> v.hash_row)""",
        "local_id_mismatch": "coalesce(local_hold_id::TEXT, '') <> placed_epoch::TEXT || hold_id",
        "record_unknown": "NOT EXISTS (FROM record_metadata WHERE id = v.record_id)",
        "patron_unknown": "NOT EXISTS (FROM record_metadata WHERE id = v.patron_record_id)",
        "bad_hash": "NOT regexp_full_match(hash_row, '[0-9a-f]{32}')",
    }.items()
)

POLL_AUDIT = f"""
SELECT run_epoch,
    CASE WHEN finished_epoch IS NOT NULL THEN 'finished' WHEN is_listed THEN 'broken' ELSE 'unlogged' END AS run_state,
    count(id) AS delivered_rows, count(DISTINCT id) AS distinct_holds,
    count(DISTINCT id) FILTER ({READY_PREDICATE}) AS ready_holds,
    count(DISTINCT id) FILTER (received_at > to_timestamp(run_epoch + 3600)) AS late_holds,
    run_epoch - lag(run_epoch) OVER (ORDER BY run_epoch) AS gap_seconds,
    finished_epoch - run_epoch AS duration_seconds
FROM (FROM (SELECT *, true AS is_listed FROM poll_runs) FULL JOIN hold_polls USING (run_epoch))
GROUP BY run_epoch, finished_epoch, is_listed"""

LOGGING_GAPS = f"""
WITH runs AS (
    SELECT modified_epoch, floor(epoch({local_time_sql()}) / 3600)::BIGINT AS hour, count(*) AS backlog
    FROM hold_history WHERE modified_epoch IS NOT NULL GROUP BY modified_epoch),
span AS (SELECT greatest((max(modified_epoch) - min(modified_epoch)) / 604800, 1) AS weeks FROM runs),
rates AS (
    SELECT (hour % 168 + 168) % 168 AS of_week, sum(backlog) / (SELECT weeks FROM span) AS rate FROM runs GROUP BY 1),
gaps AS (
    SELECT lag(modified_epoch) OVER in_order AS silent_since_epoch, modified_epoch AS resumed_epoch, backlog,
        lag(hour) OVER in_order AS last_hour, hour
    FROM runs WINDOW in_order AS (ORDER BY modified_epoch) QUALIFY resumed_epoch - silent_since_epoch >= 3600)
SELECT silent_since_epoch, resumed_epoch, resumed_epoch - silent_since_epoch AS gap_seconds, backlog,
    sum(rate) AS expected_versions
FROM (SELECT *, unnest(range(last_hour + 1, hour)) AS silent_hour FROM gaps)
JOIN rates ON of_week = (silent_hour % 168 + 168) % 168
GROUP BY silent_since_epoch, resumed_epoch, backlog
HAVING sum(rate) >= 20 AND backlog >= least(sum(rate), (SELECT sum(rate) / 7 FROM rates)) / 4"""

QUARANTINE_READY_HOLDS = f"""
SELECT * FROM (
    SELECT h.id AS hold_id,
        unnest([
            CASE WHEN record.id IS NULL THEN 'record_missing' END,
            CASE WHEN patron.id IS NULL THEN 'patron_missing' END,
            CASE WHEN record.id IS NULL THEN NULL
                WHEN record.record_type_code IS DISTINCT FROM 'i' THEN 'not_an_item'
                WHEN item.record_id IS NULL THEN 'item_missing'
                WHEN NOT EXISTS (FROM statistic_groups WHERE code = checkin_statistics_group_code_num)
                THEN 'group_unknown' END,
            CASE WHEN NOT EXISTS (FROM locations WHERE code = pickup_location_code) THEN 'pickup_unknown' END,
            CASE WHEN placed_gmt IS NULL THEN 'placed_missing' END,
            CASE WHEN {rounded_epoch_sql("placed_gmt")} NOT BETWEEN -2147483648 AND 2147483647
                OR {rounded_epoch_sql("expires_gmt")} NOT BETWEEN -2147483648 AND 2147483647 THEN 'epoch_overflow' END
        ]) AS reason,
        record.id IS NULL OR patron.id IS NULL AS is_dropped
    FROM holds h
    LEFT JOIN record_metadata record ON record.id = h.record_id
    LEFT JOIN record_metadata patron ON patron.id = h.patron_record_id
    LEFT JOIN item_record item ON item.record_id = h.record_id
    WHERE {READY_PREDICATE})
WHERE reason IS NOT NULL"""

UNLOGGED_ITEM_CHANGES = f"""
SELECT h.id AS hold_id, h.record_id, v.modified_epoch,
    v.item_location_code AS logged_location_code, item.location_code AS live_location_code,
    v.checkin_statistics_group_code_num AS logged_group_code, item.checkin_statistics_group_code_num AS live_group_code
FROM (SELECT id, record_id, {FINGERPRINT} AS hash_row FROM holds WHERE {READY_PREDICATE}) h
JOIN hold_history v USING (hash_row)
JOIN item_record item ON item.record_id = h.record_id
WHERE h.record_id IN (SELECT id FROM record_metadata WHERE record_type_code = 'i')
    AND (logged_location_code IS DISTINCT FROM live_location_code
         OR logged_group_code IS DISTINCT FROM live_group_code)"""

WEEK_LABEL_CALENDAR = f"""
SELECT local_date, versions, strftime(local_date, '%W') AS monday_week, isoyear(local_date)::INT AS iso_year,
    week(local_date)::INT AS iso_week, monday_week::INT <> iso_week AS weeks_differ,
    local_date - isodow(local_date - 1)::INT AS last_monday, strftime(last_monday, '%Y-w%V') AS file_label
FROM (
    SELECT {local_time_sql()}::DATE AS local_date, count(*) AS versions
    FROM hold_history WHERE modified_epoch IS NOT NULL GROUP BY ALL)"""

UNMATCHED_LOCATION_CODES = f"""
WITH used AS (
    SELECT 'source' AS code_role, s_location_code AS code, count(*) AS versions FROM {CURRENT_VERSIONS} GROUP BY ALL
    UNION ALL SELECT 'pickup', pickup_location_code, count(*) FROM {CURRENT_VERSIONS} GROUP BY ALL)
SELECT code_role, used.code,
    CASE WHEN used.code IS NULL THEN 'null_code' WHEN listed.code IS NULL THEN 'unknown_code' ELSE 'null_name' END
        AS reason,
    versions,
    (SELECT min(alike.code) FROM locations alike WHERE listed.code IS NULL
        AND translate(trim(alike.code, ' '), '{ascii_uppercase}', '{ascii_lowercase}')
            = translate(trim(used.code, ' '), '{ascii_uppercase}', '{ascii_lowercase}')) AS suggested_code
FROM used LEFT JOIN locations listed ON listed.code = used.code WHERE listed.name IS NULL"""

STAT_GROUP_CONFLICTS = """
SELECT code, count(*) AS listings, list_sort(list_distinct(list(location_code))) AS location_codes,
    count(DISTINCT [location_code]) > 1 AS is_ambiguous,
    (SELECT count(*) FROM item_record WHERE checkin_statistics_group_code_num = code) AS item_count,
    (SELECT count(*) FROM hold_history WHERE checkin_statistics_group_code_num = code) AS version_count
FROM statistic_groups WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1"""

LOCATION_RELOAD_IMPACT = f"""
SELECT *,
    (SELECT count(*) FROM {CURRENT_VERSIONS} WHERE s_location_code = code) AS as_source,
    (SELECT count(*) FROM {CURRENT_VERSIONS} WHERE pickup_location_code = code) AS as_pickup
FROM (
    SELECT coalesce(old.code, new.code) AS code,
        CASE WHEN old.code IS NULL THEN 'added' WHEN new.code IS NULL THEN 'removed' ELSE 'renamed' END AS change_type,
        old.name AS old_name, new.name AS new_name
    FROM locations old FULL JOIN {LOADED_LOCATIONS} new ON new.code = old.code
    WHERE old.code IS NULL OR new.code IS NULL OR old.name IS DISTINCT FROM new.name)"""
