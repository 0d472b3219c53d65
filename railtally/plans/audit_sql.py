"""DuckDB reference SQL for the audit reports."""

from railtally.functions.rules_sql import local, format_ymd
from railtally.sources.messages_sql import DECODED_DELAY

_REQUESTS = f"""(
    SELECT job, {local("fired_at")} AS local_time,
           {format_ymd("local_time::DATE - (job = 'delay_analysis')::INT")} AS run_ymd
    FROM job_triggers WHERE job IN ('schedule', 'delay_analysis'))"""

PENDING_DATES = f"""
SELECT job, run_ymd, count(*) AS starts, min(local_time) AS first_start_local
FROM {_REQUESTS} ANTI JOIN publish_ledger USING (job, run_ymd) GROUP BY ALL
"""

LOAD_AUDIT = f"""
SELECT *, queued_messages = 0 AND stored_rows = 0 AS zero_rows
FROM (SELECT run_ymd,
        (SELECT count(*) FROM train_schedule WHERE run_ymd = r.run_ymd) AS planned_rows,
        (SELECT count(DISTINCT trn_no) FROM train_schedule
         WHERE run_ymd = r.run_ymd AND dptre_stn_nm = '서울') AS selected_trains,
        (SELECT count(*) FROM ({DECODED_DELAY}) WHERE run_ymd = r.run_ymd) AS queued_messages,
        (SELECT count(*) FROM train_delay WHERE run_ymd = r.run_ymd) AS stored_rows,
        (SELECT count(DISTINCT trn_no) FROM train_delay
         WHERE run_ymd = r.run_ymd AND dptre_stn_nm = '서울') AS stored_trains,
        EXISTS (FROM publish_ledger WHERE run_ymd = r.run_ymd AND job = r.job) AS marked
      FROM (SELECT DISTINCT job, run_ymd FROM {_REQUESTS} WHERE job = 'delay_analysis') r)
"""
