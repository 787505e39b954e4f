"""DuckDB reference SQL for the queries in `network` that have exact results."""

from holdlog.plans.common_sql import CURRENT_VERSIONS, TRANSFER_COUNTS

LOCATION_FLOW_BALANCE = f"""
WITH delivered AS (
    SELECT s_location_code AS source, pickup_location_code AS pickup FROM {CURRENT_VERSIONS} WHERE pickup IS NOT NULL),
flows AS (
    SELECT code, name,
        (SELECT count(*) FROM delivered WHERE source = code AND pickup <> code) AS sent,
        (SELECT count(*) FROM delivered WHERE pickup = code AND source <> code) AS received,
        (SELECT count(*) FROM delivered WHERE pickup = code AND source = code) AS filled_locally,
        (SELECT count(*) FROM delivered WHERE pickup = code AND source IS NULL) AS unknown_source
    FROM (SELECT source AS code FROM delivered UNION SELECT pickup FROM delivered) LEFT JOIN locations USING (code)
    WHERE code IS NOT NULL)
SELECT *, received - sent AS net_inflow FROM flows"""

TOP_SOURCES_PER_PICKUP = f"""
SELECT pickup AS pickup_location_code,
    (row_number() OVER (PARTITION BY pickup ORDER BY transfers DESC, source))::INT AS source_rank,
    source AS s_location_code, transfers AS counted, transfers / sum(transfers) OVER (PARTITION BY pickup) AS share
FROM {TRANSFER_COUNTS} QUALIFY source_rank <= 3"""

DELIVERY_HOPS = f"""
WITH RECURSIVE links AS (
    SELECT source, pickup FROM {TRANSFER_COUNTS}
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY transfers DESC, pickup) <= 3),
walks AS (
    SELECT source AS from_code, pickup AS to_code, 1 AS hops, pickup AS next_code FROM links
    UNION
    SELECT from_code, pickup, hops + 1, next_code FROM walks JOIN links ON source = to_code
    WHERE hops < (SELECT count(DISTINCT source) FROM links))
SELECT DISTINCT ON (from_code, to_code) * FROM walks WHERE from_code <> to_code
ORDER BY from_code, to_code, hops, next_code"""

DELIVERY_ZONES = f"""
WITH RECURSIVE traffic AS (
    SELECT code, partner_code, sum(transfers) AS items
    FROM (FROM {TRANSFER_COUNTS} UNION ALL SELECT pickup, source, transfers FROM {TRANSFER_COUNTS}) t(code, partner_code, transfers)
    GROUP BY ALL),
partners AS (
    SELECT code, first(partner_code ORDER BY items DESC, partner_code) AS partner_code FROM traffic GROUP BY code),
neighbours AS (SELECT code AS here, partner_code AS there FROM partners UNION SELECT partner_code, code FROM partners),
reach AS (
    SELECT code, code AS member FROM partners
    UNION SELECT code, there FROM reach JOIN neighbours ON here = member)
SELECT code, partner_code, min(member) AS zone_code, count(*) AS zone_size
FROM partners JOIN reach USING (code) GROUP BY ALL"""
