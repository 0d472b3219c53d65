"""The data quality reports in DuckDB SQL."""

from railtally.functions.rules_sql import (
    DISTINCT_STOPS,
    LATEST_PLANS,
    local,
    parse_date,
    parse_timestamp,
)
from railtally.plans.delays_sql import RUN_DELAYS, run_delays_sql


def _is_ready_sql(hour: str) -> str:
    return f"{local('listed_at')} <= {parse_date()} + to_hours(24 + {hour})"


def _early_delays_sql(hour: str) -> str:
    delays = run_delays_sql(
        LATEST_PLANS, f"(FROM run_stops WHERE {_is_ready_sql(hour)})"
    )
    return f"SELECT {hour} AS cutoff_hour, true AS present, * FROM ({delays})"


ACTUALS_READINESS = f"""
SELECT run_ymd, cutoff_hour, count(*) AS runs, count(*) FILTER (whole) AS whole_runs,
       count(*) FILTER (begun AND NOT whole) AS partial_runs,
       count(*) FILTER (NOT begun) AS absent_runs, whole_runs / runs AS whole_share
FROM (SELECT run_ymd, trn_no, cutoff_hour, bool_and({_is_ready_sql("cutoff_hour")}) AS whole,
             bool_or({_is_ready_sql("cutoff_hour")}) AS begun
      FROM run_stops, (VALUES (2), (4), (6)) cutoffs(cutoff_hour)
      WHERE {parse_date()} IS NOT NULL GROUP BY ALL)
GROUP BY run_ymd, cutoff_hour
"""

EARLY_ANALYSIS_DRIFT = f"""
SELECT run_ymd, cutoff_hour, count(*) AS final_runs,
       count(*) FILTER (present IS NULL) AS missing_runs,
       count(*) FILTER (present AND e.arr_delay IS DISTINCT FROM f.arr_delay) AS wrong_runs,
       avg(e.arr_delay) AS early_mean, avg(f.arr_delay) AS final_mean
FROM (FROM ({RUN_DELAYS}), (VALUES (2), (4), (6)) cutoffs(cutoff_hour)
      WHERE {parse_date()} IS NOT NULL) f
LEFT JOIN ({" UNION ALL ".join(map(_early_delays_sql, ("2", "4", "6")))}) e
USING (run_ymd, trn_no, dptre_stn_nm, cutoff_hour)
GROUP BY run_ymd, cutoff_hour
"""

PLAN_ACTUAL_RECONCILIATION = """
SELECT run_ymd, trn_no,
       CASE WHEN s.src_seq IS NULL THEN 'no_actuals' WHEN p.src_seq IS NULL THEN 'unplanned'
            WHEN arvl_stn_nm <> '' AND stn_nm <> '' AND arvl_stn_nm <> stn_nm THEN 'other_terminus'
            WHEN coalesce(trn_arvl_dt, '') = '' THEN 'no_final_arrival' END AS finding,
       arvl_stn_nm AS planned_end, stn_nm AS actual_end
FROM (FROM run_plans WHERE trn_no IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY run_ymd, trn_no ORDER BY src_seq DESC) = 1) p
FULL JOIN (FROM run_stops
           QUALIFY row_number() OVER (PARTITION BY run_ymd, trn_no ORDER BY src_seq DESC) = 1) s
USING (run_ymd, trn_no)
WHERE finding IS NOT NULL
"""

STOP_FEED_QUALITY = f"""
SELECT run_ymd, count(*) AS stops,
       (SELECT count(*) FROM run_stops WHERE run_ymd = s.run_ymd) - count(*) AS extra_copies,
       count(*) FILTER (coalesce(stn_nm, '') = '') AS blank_names,
       count(*) FILTER ((trn_dptre_dt <> '' AND departs IS NULL)
                        OR (trn_arvl_dt <> '' AND arrives IS NULL)) AS invalid_times,
       count(*) FILTER (departs < arrives) AS leaves_before_arrival,
       count(*) FILTER (arrives < left_previous) AS arrives_before_previous
FROM (SELECT *, lag(departs) OVER (PARTITION BY run_ymd, trn_no ORDER BY src_seq) AS left_previous
      FROM (SELECT *, {parse_timestamp("trn_dptre_dt")} AS departs,
                      {parse_timestamp("trn_arvl_dt")} AS arrives FROM {DISTINCT_STOPS})) s
GROUP BY run_ymd
"""
