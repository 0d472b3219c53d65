"""The board history reports in DuckDB SQL."""

from railtally.functions.rules_sql import (
    CURRENT_DELAYS,
    local,
    strict_hhmm_to_minutes,
    format_ymd,
)

_VALID_SNAPSHOTS = "(SELECT * FROM train_realtime WHERE dptre_stn_nm IS NOT NULL AND trn_no IS NOT NULL)"


def _midnight_rollover_sql(seconds: str) -> str:
    return f"({seconds} + CASE WHEN {seconds} < -43200 THEN 86400 ELSE 0 END)::INT"


SNAPSHOT_COUNTDOWNS = f"""
SELECT id, local_time, {_midnight_rollover_sql("arr - dep")} AS trip_seconds,
       {_midnight_rollover_sql("now - dep")} AS elapsed_seconds, {_midnight_rollover_sql("arr - now")} AS remaining_seconds
FROM (SELECT id, {local("created_at")} AS local_time,
             hour(local_time) * 3600 + minute(local_time) * 60 + second(local_time) AS now,
             {strict_hhmm_to_minutes("plan_dep")} * 60 AS dep,
             {strict_hhmm_to_minutes("plan_arr")} * 60 AS arr
      FROM train_realtime)
"""

CURRENT_BOARD = f"""
SELECT dptre_stn_nm, trn_no, id, arvl_stn_nm, plan_dep, plan_arr, status, progress_pct, created_at
FROM {_VALID_SNAPSHOTS}
QUALIFY created_at > max(created_at) OVER (PARTITION BY dptre_stn_nm) - INTERVAL 60 SECOND
    AND row_number() OVER (PARTITION BY dptre_stn_nm, trn_no ORDER BY created_at DESC, id DESC) = 1
"""

BOARD_PHASE_SPANS = f"""
WITH shown AS (
    SELECT *, {format_ymd(local("created_at"))} AS board_ymd,
           CASE WHEN status LIKE '출발%' THEN 'waiting' WHEN status LIKE '곧 출발%' THEN 'boarding'
                WHEN status LIKE '운행 중%' THEN 'running' WHEN status LIKE '도착 완료%' THEN 'arrived'
                ELSE 'unknown' END AS phase
    FROM {_VALID_SNAPSHOTS}),
compared AS (
    SELECT *, phase IS DISTINCT FROM lag(phase)
        OVER (PARTITION BY board_ymd, dptre_stn_nm, trn_no ORDER BY created_at, id) AS changed
    FROM shown),
numbered AS (
    SELECT *, sum(changed::INT)
        OVER (PARTITION BY board_ymd, dptre_stn_nm, trn_no ORDER BY created_at, id)::INT AS span_no
    FROM compared)
SELECT board_ymd, dptre_stn_nm, trn_no, span_no, phase,
       min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS snapshots
FROM numbered GROUP BY ALL
"""

BOARD_FEED_GAPS = f"""
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
       {local("gap_start")}::DATE <> {local("gap_end")}::DATE AS overnight
FROM (SELECT dptre_stn_nm,
             lag(created_at) OVER (PARTITION BY dptre_stn_nm ORDER BY created_at) AS gap_start,
             created_at AS gap_end
      FROM train_realtime WHERE dptre_stn_nm IS NOT NULL)
WHERE gap_end > gap_start + INTERVAL 180 SECOND
"""

BOARD_ESTIMATE_CHECK = f"""
SELECT b.dptre_stn_nm, count(*) AS checked,
       count(*) FILTER (shown < shown::DATE + to_minutes(planned + dep_delay)) AS premature,
       premature / checked AS premature_share
FROM (SELECT *, {local("created_at")} AS shown, {strict_hhmm_to_minutes("plan_dep")} AS planned
      FROM train_realtime WHERE status LIKE '운행 중%') b
JOIN {CURRENT_DELAYS} d
  ON d.trn_no = b.trn_no AND d.dptre_stn_nm = b.dptre_stn_nm AND d.run_ymd = {format_ymd("shown")}
WHERE planned IS NOT NULL AND dep_delay IS NOT NULL
GROUP BY b.dptre_stn_nm
"""
