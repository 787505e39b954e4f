"""DuckDB reference SQL for the queries in `routes`."""

from holdlog.plans.common_sql import (
    CURRENT_VERSIONS,
    ROUTE_COLUMNS_SQL,
    TIMESTAMPED_VERSIONS,
    local_time_sql,
    named_route_counts_sql,
    latest_versions_sql,
)
from holdlog.plans.defaults import REPORT_CUT_OFF, WEEK_NUMBER, WEEK_YEAR


def _build_week_counts_sql(week_format: str, week: str) -> str:
    return named_route_counts_sql(
        latest_versions_sql(
            f"(FROM hold_history WHERE strftime({local_time_sql()}, '{week_format}') = '{week}')"
        )
    )


ROUTE_COUNTS_WEEK = _build_week_counts_sql("%W", f"{WEEK_NUMBER:02d}")

ROUTE_COUNTS_ISO_WEEK = _build_week_counts_sql(
    "%G-%V", f"{WEEK_YEAR}-{WEEK_NUMBER:02d}"
)

ROUTE_COUNTS_BY_CODE = f"SELECT {ROUTE_COLUMNS_SQL}, count(pickup_location_code) AS counted FROM {CURRENT_VERSIONS} GROUP BY ALL"

ROUTE_COUNTS_BY_NAME = named_route_counts_sql(CURRENT_VERSIONS)

EXPORT_ROUTE_COUNTS = ROUTE_COUNTS_BY_CODE

EXPORT_ROUTE_COUNTS_NAMED = ROUTE_COUNTS_BY_NAME

WEEKLY_DELIVERY = f"SELECT *, '2025-w43-filled_holds.csv' AS file_name FROM ({_build_week_counts_sql('%W', '43')})"

_WITH_ISO_WEEKS = f"""(
    SELECT *, isoyear({local_time_sql()})::INT AS iso_year, week({local_time_sql()})::INT AS iso_week,
        strftime({local_time_sql()}, '%G-w%V') AS week_label
    FROM hold_history)"""

WEEKLY_DELIVERY_BACKFILL = named_route_counts_sql(
    latest_versions_sql(_WITH_ISO_WEEKS, "hold_id, week_label"),
    within="iso_year, iso_week, week_label,",
)

INCREMENTAL_ROUTE_COUNTS = f"""
SELECT {ROUTE_COLUMNS_SQL}, count(*) FILTER (is_old) AS counted_before, count(*) FILTER (NOT is_old) AS added,
    count(*) FILTER (NOT is_new) AS retracted, count(*) FILTER (is_new) AS counted_after
FROM (
    SELECT {ROUTE_COLUMNS_SQL}, modified_epoch = max(modified_epoch) OVER hold AS is_new,
        modified_epoch IS NOT DISTINCT FROM max(modified_epoch) FILTER (modified_epoch < {REPORT_CUT_OFF}) OVER hold
            AS is_old
    FROM {TIMESTAMPED_VERSIONS} WINDOW hold AS (PARTITION BY hold_id))
WHERE (is_old OR is_new) AND pickup_location_code IS NOT NULL GROUP BY ALL"""

ROUTE_COUNTS_ROLLOVER_SAFE = f"""
SELECT {ROUTE_COLUMNS_SQL}, count(pickup_location_code) AS counted,
    count(pickup_location_code) FILTER (hash_row IN (SELECT hash_row FROM {CURRENT_VERSIONS})) AS counted_by_hold_id
FROM {latest_versions_sql("hold_history", "hold_id, local_hold_id")} GROUP BY {ROUTE_COLUMNS_SQL}"""

WEEKLY_ROUTE_TREND = f"""
WITH volumes AS (
    SELECT {ROUTE_COLUMNS_SQL}, date_trunc('week', {local_time_sql()})::DATE AS week_start, count(*) AS versions
    FROM {CURRENT_VERSIONS} WHERE s_location_code IS NOT NULL AND pickup_location_code IS NOT NULL GROUP BY ALL),
weeks AS (
    SELECT {ROUTE_COLUMNS_SQL}, unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM volumes GROUP BY {ROUTE_COLUMNS_SQL})
SELECT {ROUTE_COLUMNS_SQL}, week_start, coalesce(versions, 0) AS counted, counted - lag(counted) OVER route AS weekly_change,
    avg(counted) OVER (route ROWS 3 PRECEDING) AS mean_4_weeks
FROM weeks LEFT JOIN volumes USING ({ROUTE_COLUMNS_SQL}, week_start)
WINDOW route AS (PARTITION BY {ROUTE_COLUMNS_SQL} ORDER BY week_start)"""

ROUTE_ROLLUP = f"""
SELECT CASE grouping(agency_code_num, {ROUTE_COLUMNS_SQL})
        WHEN 0 THEN 'route' WHEN 1 THEN 'source' WHEN 3 THEN 'agency' ELSE 'total' END AS grain,
    agency_code_num, {ROUTE_COLUMNS_SQL}, count(*) AS versions, count(pickup_location_code) AS counted,
    count(DISTINCT patron_record_id) AS patrons
FROM {CURRENT_VERSIONS} GROUP BY ROLLUP (agency_code_num, {ROUTE_COLUMNS_SQL})"""

WAIT_DAYS_BY_ROUTE = f"""
SELECT {ROUTE_COLUMNS_SQL}, len(waits) AS versions, waits[1] AS min_days, waits[(versions + 1) // 2] AS median_days,
    waits[(9 * versions + 9) // 10] AS p90_days, waits[-1] AS max_days, list_avg(waits) AS mean_days
FROM (
    SELECT {ROUTE_COLUMNS_SQL}, list_sort(list((modified_epoch - placed_epoch) // 86400)) AS waits
    FROM {CURRENT_VERSIONS} WHERE placed_epoch IS NOT NULL GROUP BY ALL)"""

PICKUP_REDIRECTS = f"""
SELECT from_code, to_code, count(*) AS redirects, avg(gap) / 3600 AS mean_hours_before
FROM (
    SELECT pickup_location_code AS from_code, lead(pickup_location_code) OVER request AS to_code,
        lead(modified_epoch) OVER request - modified_epoch AS gap
    FROM {TIMESTAMPED_VERSIONS} WHERE pickup_location_code IS NOT NULL
    WINDOW request AS (PARTITION BY hold_id, placed_epoch ORDER BY modified_epoch, hash_row))
WHERE from_code <> to_code GROUP BY ALL"""
