"""DuckDB reference SQL for the dashboard datasets."""

from railtally.functions.rules_sql import (
    ARRIVAL_COUNTS,
    parse_date,
    parse_timestamp,
    format_ymd,
)
from railtally.plans.delays_sql import RUN_DELAYS


def line_ranking_sql(delays: str) -> str:
    return f"""
SELECT *, row_number() OVER (ORDER BY mean_delay DESC NULLS LAST, mrnt_nm)::INT AS place
FROM (SELECT mrnt_nm, {ARRIVAL_COUNTS}, sum(arr_delay)::BIGINT AS total_delay,
             total_delay / known_arrivals AS mean_delay
      FROM {delays} WHERE mrnt_nm IS NOT NULL GROUP BY mrnt_nm)
"""


LINE_MEAN_DELAY = line_ranking_sql("train_delay")
MAIN_STATION_LINE_DELAY = line_ranking_sql(
    f"(FROM ({RUN_DELAYS}) WHERE dptre_stn_nm = '서울')"
)

DAILY_RUNS = """
SELECT run_ymd, count(*) AS runs, count(DISTINCT trn_no) AS trains
FROM train_schedule WHERE run_ymd IS NOT NULL GROUP BY run_ymd
"""

DAILY_DELAYS = f"""
SELECT run_ymd, {ARRIVAL_COUNTS}, late_arrivals / nullif(known_arrivals, 0) AS late_share
FROM train_delay WHERE run_ymd IS NOT NULL GROUP BY run_ymd
"""

DESTINATION_SHARE = """
SELECT *, runs / sum(runs) OVER (PARTITION BY scope, run_ymd) AS share,
       row_number() OVER (PARTITION BY scope, run_ymd ORDER BY runs DESC, arvl_stn_nm)::INT AS place
FROM (SELECT scope, run_ymd, coalesce(arvl_stn_nm, '') AS arvl_stn_nm, count(*) AS runs
      FROM train_schedule JOIN (VALUES ('all'), ('서울')) scopes(scope)
        ON scope = 'all' OR scope = dptre_stn_nm
      WHERE run_ymd IS NOT NULL GROUP BY ALL)
"""

HOURLY_RUNS = f"""
SELECT run_ymd, coalesce(hour({parse_timestamp("trn_plan_dptre_dt")}), -1)::INT AS dep_hour,
       count(*) AS runs
FROM train_schedule WHERE run_ymd IS NOT NULL GROUP BY ALL
"""

DAILY_HEADLINES = f"""
WITH dates AS (
    SELECT run_ymd, {format_ymd(parse_date() + " - 1")} AS day_before, count(*) AS runs
    FROM train_schedule WHERE {parse_date()} IS NOT NULL GROUP BY ALL),
hourly AS (FROM ({HOURLY_RUNS}) WHERE dep_hour >= 0),
worst AS (
    SELECT run_ymd AS day_before, mrnt_nm, sum(arr_delay) / count(*) AS mean_delay
    FROM train_delay WHERE mrnt_nm <> '' AND arr_delay IS NOT NULL GROUP BY run_ymd, mrnt_nm
    QUALIFY row_number() OVER (PARTITION BY run_ymd ORDER BY mean_delay DESC, mrnt_nm) = 1)
SELECT run_ymd, runs,
       (SELECT arvl_stn_nm FROM train_schedule WHERE run_ymd = d.run_ymd AND arvl_stn_nm <> ''
        GROUP BY arvl_stn_nm ORDER BY count(*) DESC, arvl_stn_nm LIMIT 1) AS top_destination,
       (SELECT dep_hour FROM hourly WHERE run_ymd = d.run_ymd
        ORDER BY runs DESC, dep_hour LIMIT 1) AS busiest_hour,
       (SELECT dep_hour FROM hourly WHERE run_ymd = d.run_ymd
        ORDER BY runs, dep_hour LIMIT 1) AS quietest_hour,
       (SELECT count(*) FROM train_delay
        WHERE run_ymd = d.day_before AND arr_delay > 0) AS previous_delays,
       mrnt_nm AS worst_line, mean_delay AS worst_line_delay
FROM dates d LEFT JOIN worst USING (day_before)
"""
