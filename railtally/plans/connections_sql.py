"""DuckDB reference SQL for next departures and transfers, using plain inequality joins."""

from railtally.functions.rules_sql import LATEST_PLANS, parse_timestamp

_TIMED_PLANS = f"""(SELECT *, {parse_timestamp("trn_plan_dptre_dt")} AS dep_time,
                    {parse_timestamp("trn_plan_arvl_dt")} AS arr_time FROM {LATEST_PLANS})"""

NEXT_DEPARTURES = f"""
SELECT tick_id, row_number() OVER (PARTITION BY tick_id ORDER BY dep_time, src_seq)::INT AS place,
       run_ymd, trn_no, arvl_stn_nm, dep_time,
       (epoch_us(dep_time) - epoch_us(as_of)) // 60000000 AS minutes_left
FROM board_ticks JOIN {_TIMED_PLANS} ON dptre_stn_nm = stn_nm AND dep_time >= as_of
QUALIFY place <= 5
"""

TRANSFER_OPTIONS = f"""
WITH plans AS {_TIMED_PLANS}
SELECT a.src_seq, a.arvl_stn_nm, count(d.src_seq) AS connections,
       first(d.trn_no ORDER BY d.dep_time, d.src_seq) AS first_trn_no,
       min(d.dep_time) AS first_dep_time
FROM plans a
LEFT JOIN plans d
  ON d.dptre_stn_nm = a.arvl_stn_nm AND d.trn_no <> a.trn_no
 AND d.dep_time BETWEEN a.arr_time + INTERVAL 5 MINUTE AND a.arr_time + INTERVAL 30 MINUTE
WHERE a.arr_time IS NOT NULL AND a.arvl_stn_nm <> ''
GROUP BY ALL
"""
