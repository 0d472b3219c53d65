"""Station graph searches as recursive DuckDB queries that enumerate every path's endpoint."""

from railtally.functions.rules_sql import parse_date
from railtally.plans.stops_sql import LEGS

_STATIONS = "(SELECT DISTINCT stn_nm FROM run_stops WHERE stn_nm <> '')"

FEWEST_TRAINS_FROM_HUB = f"""
WITH RECURSIVE stations AS {_STATIONS},
direct AS MATERIALIZED (
    SELECT DISTINCT a.stn_nm AS from_stn, b.stn_nm AS to_stn
    FROM run_stops a JOIN run_stops b USING (run_ymd, trn_no)
    WHERE a.src_seq < b.src_seq AND a.stn_nm <> '' AND b.stn_nm <> ''),
reached(stn_nm, rides) AS (
    SELECT '서울', 0
    UNION SELECT to_stn, rides + 1 FROM reached JOIN direct ON from_stn = stn_nm
          WHERE rides < (SELECT count(*) FROM stations))
SELECT stn_nm, min(rides) AS rides FROM stations LEFT JOIN reached USING (stn_nm) GROUP BY stn_nm
"""

EARLIEST_ARRIVAL = f"""
WITH RECURSIVE timed AS MATERIALIZED (FROM {LEGS} WHERE duration IS NOT NULL),
reached(run_ymd, stn_nm, moment) AS (
    SELECT run_ymd, '서울', {parse_date()} + INTERVAL 6 HOUR FROM timed
    UNION SELECT run_ymd, to_stn, arrives FROM reached JOIN timed USING (run_ymd)
          WHERE from_stn = stn_nm AND departs >= moment)
SELECT run_ymd, stn_nm, min(moment) AS arrival_time FROM reached WHERE stn_nm <> '서울' GROUP BY ALL
"""

NETWORK_COMPONENTS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT unnest([from_stn, to_stn]) AS a, unnest([to_stn, from_stn]) AS b FROM {LEGS}),
reached(stn_nm, other, avoids_hub) AS (
    SELECT stn_nm, stn_nm, true FROM {_STATIONS}
    UNION SELECT stn_nm, b, avoids_hub AND '서울' NOT IN (a, b) FROM reached JOIN links ON a = other)
SELECT stn_nm, min(other) AS network, count(DISTINCT other) AS network_size,
       min(other) FILTER (avoids_hub) AS section, count(*) FILTER (avoids_hub) AS section_size
FROM reached GROUP BY stn_nm
"""
