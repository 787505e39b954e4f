"""DuckDB reference SQL for the exact (non-approximate) queries in `shelves`."""

from holdlog.plans.common_sql import (
    CURRENT_VERSIONS,
    FINISHED_POLLS,
    READY_PREDICATE,
    READY_POLL_ROWS,
    TIMESTAMPED_VERSIONS,
    local_time_sql,
    rounded_epoch_sql,
)
from holdlog.plans.defaults import RUN_EPOCH
from holdlog.schemas import HOLDS

POLL_DIFFERENCES = f"""
WITH shelf AS (SELECT *, struct_pack({", ".join(HOLDS.names)}) AS state FROM {READY_POLL_ROWS})
SELECT coalesce(new.run_epoch, old.following) AS run_epoch, coalesce(new.id, old.id) AS hold_id,
    CASE WHEN old.id IS NULL THEN 'arrived' WHEN new.id IS NULL THEN 'left' ELSE 'changed' END AS change_type,
    coalesce(old.run_epoch, new.before) AS previous_run_epoch,
    old.pickup_location_code AS old_pickup_code, new.pickup_location_code AS new_pickup_code
FROM (FROM shelf WHERE following IS NOT NULL) old
FULL JOIN (FROM shelf WHERE before IS NOT NULL) new ON new.id = old.id AND new.before = old.run_epoch
WHERE old.state IS DISTINCT FROM new.state"""

_STAYS = f"""(
    WITH marked AS (
        SELECT *, (lag(run_epoch) OVER (PARTITION BY id ORDER BY run_epoch) = before) IS NOT TRUE AS arrives
        FROM {READY_POLL_ROWS}),
    numbered AS (SELECT *, count_if(arrives) OVER (PARTITION BY id ORDER BY run_epoch) AS stay FROM marked)
    SELECT id AS hold_id, stay::INT AS stay_no, min(run_epoch) AS first_seen_epoch,
        max(run_epoch) AS last_seen_epoch, count(*)::INT AS polls,
        last(following ORDER BY run_epoch) AS deleted_epoch,
        last(pickup_location_code ORDER BY run_epoch) AS pickup_location_code,
        first(pickup_location_code ORDER BY run_epoch) AS first_pickup
    FROM numbered GROUP BY id, stay)"""

SHELF_STAYS = f"SELECT * EXCLUDE (first_pickup) FROM {_STAYS}"

SHELF_TIME_BY_PICKUP = f"""
SELECT first_pickup AS pickup_location_code, closed_stays, open_stays,
    lengths[(closed_stays + 1) // 2] AS median_seconds, lengths[(9 * closed_stays + 9) // 10] AS p90_seconds,
    list_avg(lengths) AS mean_seconds
FROM (
    SELECT first_pickup, count(deleted_epoch) AS closed_stays, count(*) - count(deleted_epoch) AS open_stays,
        list_sort(list(deleted_epoch - first_seen_epoch) FILTER (deleted_epoch IS NOT NULL)) AS lengths
    FROM {_STAYS} WHERE first_seen_epoch > (SELECT min(run_epoch) FROM {FINISHED_POLLS}) GROUP BY first_pickup)"""

SHELF_OCCUPANCY = f"""
WITH grid AS (
    SELECT pickup_location_code AS code, unnest((SELECT list(run_epoch) FROM {FINISHED_POLLS})) AS poll
    FROM (SELECT DISTINCT pickup_location_code FROM {READY_POLL_ROWS}))
SELECT poll AS run_epoch, code AS pickup_location_code, count(id) AS on_shelf,
    count(*) FILTER (expires_gmt < to_timestamp(poll)) AS expired, count(DISTINCT patron_record_id) AS patrons
FROM grid LEFT JOIN {READY_POLL_ROWS} s ON s.run_epoch = poll AND s.pickup_location_code IS NOT DISTINCT FROM code
GROUP BY poll, code"""

EXPIRED_ON_SHELF = f"""
SELECT h.id AS hold_id, format('{{}}{{}}a', record.record_type_code, record.record_num) AS record_num,
    h.pickup_location_code, locations.name AS pickup_name,
    ({RUN_EPOCH}000000 - epoch_us(expires_gmt)) // 86400000000 AS days_overdue,
    (SELECT min(modified_epoch) FROM hold_history
     WHERE hold_id = h.id AND placed_epoch IS NOT DISTINCT FROM {rounded_epoch_sql("h.placed_gmt")}) AS first_seen_epoch
FROM holds h
LEFT JOIN record_metadata record ON record.id = h.record_id
LEFT JOIN locations ON locations.code = h.pickup_location_code
WHERE {READY_PREDICATE} AND expires_gmt < to_timestamp({RUN_EPOCH})"""

ARRIVAL_HOUR_PROFILE = f"""
SELECT *, arrivals / sum(arrivals) OVER (PARTITION BY pickup_location_code) AS share
FROM (
    SELECT pickup_location_code, isodow({local_time_sql()})::INT AS iso_weekday, hour({local_time_sql()})::INT AS local_hour,
        count(*) AS arrivals
    FROM (SELECT DISTINCT ON (hold_id) * FROM {TIMESTAMPED_VERSIONS} ORDER BY hold_id, modified_epoch, hash_row)
    GROUP BY ALL)"""

PICKUP_VOLUME_ANOMALIES = f"""
WITH daily AS (
    SELECT pickup_location_code, {local_time_sql()}::DATE AS local_date, count(*) AS logged
    FROM hold_history WHERE modified_epoch IS NOT NULL AND pickup_location_code IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT pickup_location_code,
        unnest((SELECT generate_series(min(local_date), max(local_date), INTERVAL 1 DAY) FROM daily))::DATE
            AS local_date
    FROM (SELECT DISTINCT pickup_location_code FROM daily)),
compared AS (
    SELECT pickup_location_code, local_date, coalesce(logged, 0) AS versions,
        avg(versions) OVER (PARTITION BY pickup_location_code, isodow(local_date) ORDER BY local_date
                            ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS expected
    FROM grid LEFT JOIN daily USING (pickup_location_code, local_date))
SELECT *, if(versions > expected, 'high', 'low') AS direction FROM compared
WHERE local_date >= (SELECT min(local_date) + 56 FROM daily) AND pow(versions - expected, 2) > 9 * (expected + 1)"""

INTERLIBRARY_SHARE_BY_MONTH = f"""
SELECT date_trunc('month', {local_time_sql()})::DATE AS month_start, pickup_location_code, count(*) AS versions,
    count(*) FILTER (is_ill = 1) AS ill_versions, count(*) FILTER (is_ir = 1) AS ir_versions,
    count(*) FILTER (is_ir_converted_request = 1) AS converted_versions,
    count(DISTINCT ir_pickup_location_code) AS other_libraries,
    avg(if(is_ill = 1 OR is_ir = 1, 1, 0)) AS outside_share
FROM {CURRENT_VERSIONS} GROUP BY ALL"""

FREQUENT_PATRON_PICKUPS = """
SELECT patron_record_id, pickup_location_code, count(*) AS estimated_versions,
    (sum(count(*)) OVER ())::BIGINT AS total_versions
FROM hold_history WHERE patron_record_id IS NOT NULL AND pickup_location_code IS NOT NULL
GROUP BY patron_record_id, pickup_location_code QUALIFY estimated_versions >= 0.001 * total_versions"""
