"""DuckDB reference SQL for the boards, joining each tick directly to its station's plans."""

from railtally.functions.rules_sql import (
    CURRENT_SCHEDULE,
    DISTINCT_STOPS,
    PLANNED_HHMM_COLUMNS,
    extract_hhmm,
    local,
    with_status_from_hhmm,
    with_status,
    with_trip_times,
    format_ymd,
)

_PLANS_AT_REPORT_TIMES = f"""(
    SELECT src_seq, now_clock, ('2000-01-01 ' || now_clock)::TIMESTAMP AS now, {PLANNED_HHMM_COLUMNS}
    FROM run_plans, (VALUES ('00:30:00'), ('08:00:00'), ('11:59:30')) clocks(now_clock))"""

RUN_STATUS = f"""
SELECT src_seq, now_clock, status, progress_pct FROM {with_status_from_hhmm(_PLANS_AT_REPORT_TIMES)}
"""

_DISPLAYED_PLANS = f"""(
    SELECT *, as_of AS now, row_number() OVER (PARTITION BY tick_id ORDER BY src_seq)::INT AS place
    FROM (SELECT *, strftime(as_of - INTERVAL 15 MINUTE, '%H:%M') AS cutoff FROM board_ticks)
    JOIN (SELECT *, {extract_hhmm("trn_plan_dptre_dt", "99:99")} AS leaves, {PLANNED_HHMM_COLUMNS}
          FROM run_plans)
      ON run_ymd = {format_ymd("as_of")} AND dptre_stn_nm = stn_nm AND leaves >= cutoff
    QUALIFY place <= 5)"""

DEPARTURE_BOARD = f"""
SELECT tick_id, place, coalesce(trn_no, '?') AS trn_no, dptre_stn_nm,
       coalesce(arvl_stn_nm, '?') AS arvl_stn_nm, plan_dep, plan_arr, status, progress_pct
FROM {with_status_from_hhmm(_DISPLAYED_PLANS)}
"""

TRACKED_TRAINS = f"""
SELECT tick_id, as_of, trn_no, dptre_stn_nm || '➡️' || coalesce(arvl_stn_nm, '모름') AS route
FROM board_ticks
JOIN (SELECT *, {extract_hhmm("trn_plan_arvl_dt", "00:00")} AS arrives FROM run_plans)
  ON run_ymd = {format_ymd("as_of")} AND dptre_stn_nm = stn_nm AND arrives >= strftime(as_of, '%H:%M')
QUALIFY row_number() OVER (PARTITION BY tick_id ORDER BY src_seq) = 1
"""

TRAIN_TRACE = f"""
WITH shown AS (
    SELECT run_ymd, trn_no,
           row_number() OVER (PARTITION BY run_ymd, trn_no ORDER BY src_seq)::INT AS stop_no,
           coalesce(stn_nm, '미확인역') AS stop_nm, coalesce(stop_se_nm, '운행중') AS stop_kind,
           {extract_hhmm("trn_dptre_dt", "출발 전")} AS real_dep, {extract_hhmm("trn_arvl_dt", "운행중")} AS real_arr
    FROM {DISTINCT_STOPS} QUALIFY stop_no <= 5)
SELECT tick_id, coalesce(stop_no, 0) AS stop_no, coalesce(t.trn_no, '00000') AS trn_no, route,
       stop_nm, stop_kind, real_dep, real_arr
FROM ({TRACKED_TRAINS}) t
LEFT JOIN shown ON shown.trn_no = t.trn_no AND run_ymd = {format_ymd("as_of - INTERVAL 1 DAY")}
"""

_RUNS_AT_REPORT_TIMESTAMPS = f"""(
    SELECT *, {local("asked_at")} AS now
    FROM {with_trip_times(CURRENT_SCHEDULE)},
         (VALUES (TIMESTAMP '2024-01-24 15:30:30'), (TIMESTAMP '2024-01-24 23:00:00'),
                 (TIMESTAMP '2024-01-25 09:15:45')) instants(asked_at))"""

LIVE_VIEW = f"""
SELECT asked_at, id, run_ymd, trn_no, dptre_stn_nm, arvl_stn_nm, status, progress_pct,
       CASE WHEN dep IS NULL OR arr IS NULL THEN NULL
            WHEN dep > now THEN (epoch_us(dep) - epoch_us(now)) // 1000000
            WHEN arr > now THEN (epoch_us(arr) - epoch_us(now)) // 1000000
            ELSE 0 END AS countdown_seconds
FROM {with_status(_RUNS_AT_REPORT_TIMESTAMPS)}
WHERE run_ymd = {format_ymd("now")} OR (dep <= now AND now < arr)
"""
