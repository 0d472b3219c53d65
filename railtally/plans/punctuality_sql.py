"""The punctuality reports in DuckDB SQL."""

from railtally.functions.rules_sql import (
    CURRENT_DELAYS,
    delay_class,
    lower_median,
    parse_date,
)

_RUNS = f"""(SELECT * REPLACE (coalesce(mrnt_nm, '') AS mrnt_nm), {parse_date()} AS run_date
             FROM {CURRENT_DELAYS})"""
_ARRIVALS = f"(FROM {_RUNS} WHERE arr_delay IS NOT NULL)"

PUNCTUALITY_ROLLUP = f"""
SELECT CASE WHEN mrnt_nm IS NULL AND run_ymd IS NULL THEN 'all' WHEN mrnt_nm IS NULL THEN 'date'
            WHEN run_ymd IS NULL THEN 'line' ELSE 'line_date' END AS grain,
       mrnt_nm, run_ymd, count(*) AS runs,
       count(*) FILTER (arr_delay IS NULL) AS unknown_runs,
       count(*) FILTER (arr_delay <= 0) AS on_time_runs,
       count(*) FILTER (arr_delay BETWEEN 1 AND 5) AS minor_runs,
       count(*) FILTER (arr_delay BETWEEN 6 AND 30) AS delayed_runs,
       count(*) FILTER (arr_delay > 30) AS major_runs,
       on_time_runs / nullif(count(arr_delay), 0) AS on_time_share
FROM {_RUNS} GROUP BY CUBE (mrnt_nm, run_ymd) HAVING count(*) > 0
"""

DELAY_CLASS_TRANSITIONS = f"""
SELECT mrnt_nm, dep_class, arr_class, count(*) AS runs,
       count(*) / sum(count(*)) OVER (PARTITION BY mrnt_nm, dep_class) AS share,
       avg(arr_delay::BIGINT - dep_delay) AS mean_change
FROM (SELECT *, {delay_class("dep_delay")} AS dep_class, {delay_class("arr_delay")} AS arr_class
      FROM {_RUNS})
GROUP BY mrnt_nm, dep_class, arr_class
"""

LINE_DELAY_PERCENTILES = f"""
SELECT mrnt_nm, n AS known_arrivals, delays[(50 * n + 99) // 100] AS p50,
       delays[(90 * n + 99) // 100] AS p90, delays[(99 * n + 99) // 100] AS p99,
       delays[n] AS max_delay
FROM (SELECT mrnt_nm, count(*) AS n, list_sort(list(arr_delay)) AS delays
      FROM {_ARRIVALS} GROUP BY mrnt_nm)
"""

LINE_DELAY_ROLLING = f"""
WITH arrivals AS {_ARRIVALS}
SELECT mrnt_nm, d.run_ymd,
       avg(arr_delay) FILTER (a.run_date = d.run_date) AS day_mean,
       count(*) FILTER (d.run_date - a.run_date BETWEEN 0 AND 6) AS week_arrivals,
       avg(arr_delay) FILTER (d.run_date - a.run_date BETWEEN 0 AND 6) AS week_mean,
       avg(arr_delay) FILTER (d.run_date - a.run_date BETWEEN 7 AND 13) AS previous_week_mean
FROM (SELECT DISTINCT mrnt_nm, run_ymd, run_date FROM arrivals WHERE run_date IS NOT NULL) d
JOIN arrivals a USING (mrnt_nm)
GROUP BY mrnt_nm, d.run_ymd
"""

WORST_TRAINS_PER_LINE = f"""
SELECT mrnt_nm,
       row_number() OVER (PARTITION BY mrnt_nm ORDER BY mean_delay DESC, trn_no)::INT AS place,
       trn_no, known_arrivals, late_arrivals, mean_delay
FROM (SELECT mrnt_nm, trn_no, count(*) AS known_arrivals,
             count(*) FILTER (arr_delay > 0) AS late_arrivals,
             sum(arr_delay) / count(*) AS mean_delay
      FROM {_ARRIVALS} WHERE mrnt_nm <> '' GROUP BY ALL HAVING count(*) >= 5)
QUALIFY place <= 5
"""

LATE_STREAKS = f"""
WITH late AS (
    SELECT *, lag(run_date) OVER (PARTITION BY trn_no, dptre_stn_nm ORDER BY run_date)
              IS DISTINCT FROM run_date - 1 AS opens
    FROM {_RUNS} WHERE arr_delay > 0 AND run_date IS NOT NULL)
SELECT trn_no, dptre_stn_nm, min(run_ymd) AS first_ymd, max(run_ymd) AS last_ymd,
       count(*)::INT AS late_days, sum(arr_delay)::BIGINT AS total_delay
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY trn_no, dptre_stn_nm ORDER BY run_date) AS streak
      FROM late)
GROUP BY trn_no, dptre_stn_nm, streak HAVING count(*) >= 3
"""

LINE_DISRUPTION_DAYS = f"""
WITH line_days AS (
    SELECT mrnt_nm, run_ymd, count(*) AS known_arrivals, {lower_median("arr_delay")} AS day_median
    FROM {_ARRIVALS} WHERE mrnt_nm <> '' GROUP BY mrnt_nm, run_ymd),
usual AS (
    SELECT mrnt_nm, {lower_median("day_median")} AS usual_delay FROM line_days GROUP BY mrnt_nm),
spreads AS (
    SELECT mrnt_nm, greatest(1, {lower_median("abs(day_median - usual_delay)")}) AS spread
    FROM line_days JOIN usual USING (mrnt_nm) GROUP BY mrnt_nm)
SELECT * FROM line_days JOIN usual USING (mrnt_nm) JOIN spreads USING (mrnt_nm)
WHERE day_median - usual_delay > 3 * spread
"""

LAST_KNOWN_DELAY = f"""
SELECT s.id, s.run_ymd, s.trn_no, h.run_ymd AS last_ymd, h.arr_delay AS last_delay,
       (s.run_date - h.run_date)::INT AS days_ago
FROM (SELECT *, {parse_date()} AS run_date FROM train_schedule) s
LEFT JOIN {_ARRIVALS} h
  ON h.trn_no = s.trn_no AND h.dptre_stn_nm = s.dptre_stn_nm AND h.run_date < s.run_date
QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY h.run_date DESC) = 1
"""
