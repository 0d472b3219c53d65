"""DuckDB reference SQL for run endpoints and delays."""

from railtally.functions.rules_sql import (
    LATEST_PLANS,
    PLANNED_HHMM_COLUMNS,
    extract_hhmm,
    compute_delay_minutes,
    delay_label,
)


def run_endpoints_sql(stops: str) -> str:
    return f"""
SELECT run_ymd, trn_no, count(DISTINCT src_seq) AS stops,
       first(trn_dptre_dt ORDER BY src_seq) FILTER (trn_dptre_dt <> '') AS actual_dptre_dt,
       last(trn_arvl_dt ORDER BY src_seq) FILTER (trn_arvl_dt <> '') AS actual_arvl_dt,
       coalesce(first(mrnt_nm ORDER BY src_seq), '') AS mrnt_nm
FROM {stops} GROUP BY run_ymd, trn_no
"""


def run_delays_sql(latest_plans: str, stops: str) -> str:
    return f"""
SELECT *, {delay_label("dep_delay")} AS dep_status, {delay_label("arr_delay")} AS arr_status
FROM (SELECT *, {compute_delay_minutes("plan_dep", "real_dep")} AS dep_delay,
                {compute_delay_minutes("plan_arr", "real_arr")} AS arr_delay
      FROM (SELECT run_ymd, trn_no, mrnt_nm, dptre_stn_nm, coalesce(arvl_stn_nm, '') AS arvl_stn_nm,
                   {PLANNED_HHMM_COLUMNS},
                   {extract_hhmm("actual_dptre_dt")} AS real_dep, {extract_hhmm("actual_arvl_dt")} AS real_arr
            FROM {latest_plans} JOIN ({run_endpoints_sql(stops)}) USING (run_ymd, trn_no)))
"""


RUN_ENDPOINTS = run_endpoints_sql("run_stops")
RUN_DELAYS = run_delays_sql(LATEST_PLANS, "run_stops")
