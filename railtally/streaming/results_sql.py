"""DuckDB batch queries equivalent to the streaming results once all input has been processed."""

from railtally.functions.rules_sql import ARRIVAL_COUNTS, latest_per_run
from railtally.plans.boards_sql import DEPARTURE_BOARD
from railtally.plans.delays_sql import RUN_DELAYS
from railtally.schemas import BOARD, DELAY, SCHEDULE
from railtally.sources.messages_sql import DECODED_SCHEDULE, PARSED_MESSAGES, decode_sql

_PLANS, _SNAPSHOTS, _RESULTS = (
    f"(SELECT m.*, sent_at FROM ({decode_sql(topic)}) m JOIN topic_messages USING (msg_id))"
    for topic in (SCHEDULE, BOARD, DELAY)
)

PUBLISHED_BOARDS = f"SELECT *, 'estimated' AS data_type FROM ({DEPARTURE_BOARD})"

RELAYED_MESSAGES = """
SELECT topic, value FROM topic_messages
WHERE topic IN ('train-schedule', 'train-realtime', 'train-delay')
"""

DISTINCT_PLANS = f"""
SELECT DISTINCT * EXCLUDE (msg_id, data_type) FROM ({DECODED_SCHEDULE})
WHERE run_ymd IS NOT NULL AND trn_no IS NOT NULL
"""

LINE_DELAYS = f"""
SELECT run_ymd, coalesce(mrnt_nm, '') AS mrnt_nm, {ARRIVAL_COUNTS}, avg(arr_delay) AS mean_delay
FROM {latest_per_run(_RESULTS, "sent_at DESC, msg_id DESC")} GROUP BY ALL
"""

TRAIN_STATES = f"""
SELECT dptre_stn_nm, trn_no, msg_id, sent_at, status, progress_pct,
       count(*) OVER (PARTITION BY dptre_stn_nm, trn_no) AS snapshots
FROM {_SNAPSHOTS} WHERE dptre_stn_nm IS NOT NULL AND trn_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dptre_stn_nm, trn_no ORDER BY sent_at DESC, msg_id DESC) = 1
"""

TOPIC_WINDOWS = f"""
SELECT topic, time_bucket(INTERVAL 10 MINUTE, sent_at) AS window_start, count(*) AS messages,
       count(*) - count(record) AS unreadable,
       coalesce(sum(strlen(value)), 0)::BIGINT AS value_bytes
FROM {PARSED_MESSAGES} GROUP BY ALL
"""

BOARD_SESSIONS = f"""
WITH compared AS (
    SELECT dptre_stn_nm, sent_at, sent_at - INTERVAL 180 SECOND
           > lag(sent_at) OVER (PARTITION BY dptre_stn_nm ORDER BY sent_at) AS after_pause
    FROM {_SNAPSHOTS} WHERE dptre_stn_nm IS NOT NULL)
SELECT dptre_stn_nm, min(sent_at) AS first_at, max(sent_at) AS last_at, count(*) AS messages
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY dptre_stn_nm ORDER BY sent_at)
                AS session_no FROM compared)
GROUP BY dptre_stn_nm, session_no
"""

PLAN_RESULTS = f"""
SELECT p.msg_id AS schedule_msg_id, p.run_ymd, p.trn_no, p.dptre_stn_nm,
       r.msg_id AS delay_msg_id, r.arr_delay
FROM {_PLANS} p
LEFT JOIN {_RESULTS} r
  ON r.run_ymd = p.run_ymd AND r.trn_no = p.trn_no AND r.dptre_stn_nm = p.dptre_stn_nm
 AND r.sent_at BETWEEN p.sent_at AND p.sent_at + INTERVAL 48 HOUR
WHERE p.run_ymd IS NOT NULL AND p.trn_no IS NOT NULL AND p.dptre_stn_nm IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY p.msg_id ORDER BY r.sent_at, r.msg_id) = 1
"""

LIVE_RUN_DELAYS = f"""
SELECT run_ymd, trn_no, dptre_stn_nm, mrnt_nm, real_dep, real_arr, dep_delay, arr_delay, arr_status
FROM ({RUN_DELAYS})
"""
