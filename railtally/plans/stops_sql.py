"""DuckDB SQL implementations of the reports on actual stops."""

from railtally.functions.rules_sql import (
    DISTINCT_STOPS,
    lower_median,
    truncate_to_second,
)

TIMED_STOPS = f"""(SELECT *, {truncate_to_second("trn_dptre_dt")} AS departs,
                   {truncate_to_second("trn_arvl_dt")} AS arrives FROM {DISTINCT_STOPS})"""

LEGS = f"""(
    SELECT *, CASE WHEN arrives > departs THEN date_diff('second', departs, arrives) END AS duration
    FROM (SELECT run_ymd, lag(stn_nm) OVER run AS from_stn, stn_nm AS to_stn,
                 lag(departs) OVER run AS departs, arrives
          FROM {TIMED_STOPS} WINDOW run AS (PARTITION BY run_ymd, trn_no ORDER BY src_seq))
    WHERE from_stn <> '' AND to_stn <> '' AND from_stn <> to_stn)"""

TRAIN_STOP_PATTERNS = f"""
WITH run_routes AS (
    SELECT run_ymd, trn_no,
           string_agg(coalesce(nullif(stn_nm, ''), '?'), ' > ' ORDER BY src_seq) AS route
    FROM {DISTINCT_STOPS} GROUP BY run_ymd, trn_no)
SELECT trn_no, sum(n)::BIGINT AS runs, count(*) AS routes,
       first(route ORDER BY n DESC, last_ymd DESC) AS usual_route, max(n) AS usual_runs
FROM (SELECT trn_no, route, count(*) AS n, max(run_ymd) AS last_ymd FROM run_routes GROUP BY ALL)
GROUP BY trn_no
"""

STATION_DWELL_TIMES = f"""
SELECT stn_nm, count(*) AS calls, avg(dwell) AS mean_seconds,
       {lower_median("dwell")} AS median_seconds, max(dwell) AS max_seconds
FROM (SELECT stn_nm, date_diff('second', arrives, departs) AS dwell FROM {TIMED_STOPS})
WHERE stn_nm <> '' AND dwell >= 0 GROUP BY stn_nm
"""

SEGMENT_RUN_TIMES = f"""
SELECT from_stn, to_stn, count(*) AS legs, count(duration) AS timed_legs,
       min(duration) AS min_seconds, {lower_median("duration")} AS median_seconds,
       avg(duration) AS mean_seconds
FROM {LEGS} GROUP BY from_stn, to_stn
"""

STATION_HEADWAYS = f"""
SELECT stn_nm, run_ymd, count(*) AS departures, {lower_median("headway")} AS median_headway,
       max(headway) AS max_headway,
       first(departs ORDER BY headway DESC NULLS LAST, departs) AS longest_wait_from
FROM (SELECT *, date_diff('second', departs,
                lead(departs) OVER (PARTITION BY stn_nm, run_ymd ORDER BY departs)) AS headway
      FROM {TIMED_STOPS} WHERE stn_nm <> '' AND departs IS NOT NULL)
GROUP BY stn_nm, run_ymd HAVING count(*) >= 2
"""
