"""DuckDB reference queries for the batch job outputs."""

from railtally.functions.rules_sql import (
    CURRENT_DELAYS,
    CURRENT_SCHEDULE,
    latest_per_run,
    parse_date,
)
from railtally.plans import dashboard_sql
from railtally.plans.boards_sql import DEPARTURE_BOARD
from railtally.plans.delays_sql import RUN_DELAYS, run_delays_sql
from railtally.schemas import (
    DELAY_FIELDS,
    INTEGER_FIELDS,
    PLAN_FIELDS,
    TOPICS,
    text_width,
)
from railtally.sources.messages_sql import DECODED_DELAY, MESSAGE_FAULTS, decode_sql
from railtally.sources.pages_sql import (
    PLAN_SCAN_ROWS,
    STOP_SCAN_ROWS,
    UNLIMITED_PLAN_ROWS,
    UNLIMITED_STOP_ROWS,
)

_PLAN_COLUMNS = ", ".join(PLAN_FIELDS)
_DELAY_COLUMNS = ", ".join(DELAY_FIELDS)
_KEY = "run_ymd, trn_no, dptre_stn_nm"


def _join_request_metadata(plan_rows_sql: str) -> str:
    return f"""({plan_rows_sql})
    JOIN (SELECT DISTINCT scan_id, feed_id, run_ymd AS requested FROM response_pages)
    USING (scan_id)"""


def _main_station_delays(plan_rows_sql: str, stop_rows_sql: str) -> str:
    plans_sql = f"""(SELECT * REPLACE (requested AS run_ymd) FROM {_join_request_metadata(plan_rows_sql)}
                 QUALIFY scan_id = max(scan_id) OVER (PARTITION BY requested, feed_id))"""
    delays_sql = run_delays_sql(
        latest_per_run(plans_sql, "scan_id DESC, page_no DESC, item_no DESC"),
        f"(FROM ({stop_rows_sql}) QUALIFY scan_id = max(scan_id) OVER (PARTITION BY run_ymd, trn_no))",
    )
    return f"(FROM ({delays_sql}) WHERE dptre_stn_nm = '서울')"


_MAIN_STATION_DELAYS = _main_station_delays(PLAN_SCAN_ROWS, STOP_SCAN_ROWS)

PUBLISHED_TIMETABLE = f"""
SELECT {_PLAN_COLUMNS}, 'schedule' AS data_type FROM {_join_request_metadata(PLAN_SCAN_ROWS)}
WHERE requested NOT IN (SELECT run_ymd FROM publish_ledger WHERE job = 'schedule')
QUALIFY scan_id = min(scan_id) OVER (PARTITION BY requested, feed_id)
"""

PUBLISHED_DELAYS = f"""
SELECT *, 'delay_analysis' AS data_type FROM {_MAIN_STATION_DELAYS}
WHERE run_ymd NOT IN (SELECT run_ymd FROM publish_ledger WHERE job = 'delay_analysis')
"""

LINE_RANKING_FROM_PAGES = f"""
SELECT * EXCLUDE (total_delay) FROM ({dashboard_sql.line_ranking_sql(_MAIN_STATION_DELAYS)})
"""

SCHEDULE_MESSAGES = f"""
SELECT src_seq, 'train-schedule' AS topic,
       to_json(struct_pack({_PLAN_COLUMNS}, data_type := 'schedule',
                           created_at := '2024-03-04T00:05:00'))::VARCHAR AS value
FROM run_plans
"""

BACKFILLED_DELAYS = f"""
WITH recomputed AS ({RUN_DELAYS})
SELECT *, 'delay_analysis' AS data_type FROM recomputed
UNION ALL SELECT {_DELAY_COLUMNS}, data_type FROM train_delay ANTI JOIN recomputed USING (run_ymd)
"""

COMPACTED_SCHEDULE = f"SELECT * FROM {CURRENT_SCHEDULE}"

_VALID_DELAY_MESSAGES = f"""(
    FROM ({DECODED_DELAY}) JOIN topic_messages USING (msg_id)
    ANTI JOIN ({MESSAGE_FAULTS}) USING (msg_id))"""

MERGED_DELAYS = f"""
WITH kept AS {CURRENT_DELAYS},
changes AS {latest_per_run(_VALID_DELAY_MESSAGES, "sent_at DESC, msg_id DESC")}
SELECT {_DELAY_COLUMNS}, 'kept' AS merge_action FROM kept ANTI JOIN changes USING ({_KEY})
UNION ALL SELECT {_DELAY_COLUMNS}, 'updated' FROM changes SEMI JOIN kept USING ({_KEY})
UNION ALL SELECT {_DELAY_COLUMNS}, 'inserted' FROM changes ANTI JOIN kept USING ({_KEY})
"""

_TABLE_SUMMARIES = " UNION ALL ".join(
    f"""SELECT '{topic.table}' AS table_name, count(*) AS stored_rows, count(*) AS distinct_ids,
               count(DISTINCT trn_no) AS trains, count(DISTINCT arvl_stn_nm) AS destinations,
               count(*) - count(trn_no) AS null_trains
        FROM ({decode_sql(topic)}) ANTI JOIN too_wide USING (msg_id)"""
    for topic in TOPICS
)

DATABASE_SUMMARY = f"""
WITH too_wide AS (FROM ({MESSAGE_FAULTS}) WHERE fault = 'too_wide') {_TABLE_SUMMARIES}
"""

_FITS_COLUMN_WIDTHS = " AND ".join(
    f"coalesce(length({name}), 0) <= {text_width(name)}"
    for name in DELAY_FIELDS
    if name not in INTEGER_FIELDS
)
_STORABLE_DELAYS = f"""
FROM {_main_station_delays(UNLIMITED_PLAN_ROWS, UNLIMITED_STOP_ROWS)} WHERE {_FITS_COLUMN_WIDTHS}
"""

REANALYSED_DELAYS = f"""
WITH early_pages AS (FROM response_pages WHERE fetched_at <= {parse_date()} + INTERVAL 19 HOUR),
early AS (WITH response_pages AS (FROM early_pages) {_STORABLE_DELAYS}),
late AS ({_STORABLE_DELAYS}),
analysed AS (FROM late UNION ALL FROM early ANTI JOIN late USING ({_KEY}))
SELECT *, 'delay_analysis' AS data_type FROM analysed
UNION ALL SELECT {_DELAY_COLUMNS}, data_type FROM train_delay ANTI JOIN analysed USING ({_KEY})
WHERE {_FITS_COLUMN_WIDTHS} AND coalesce(length(data_type), 0) <= 20
"""

BOARDS_FROM_PAGES = f"""
WITH run_plans AS (
    SELECT * REPLACE (requested AS run_ymd), (scan_id, page_no, item_no) AS src_seq
    FROM {_join_request_metadata(UNLIMITED_PLAN_ROWS)}
    QUALIFY scan_id = min(scan_id) OVER (PARTITION BY requested, feed_id)),
board_ticks AS (
    SELECT day + to_minutes(minute) AS as_of, as_of AS tick_id, '서울' AS stn_nm
    FROM (SELECT DISTINCT {parse_date()} AS day FROM response_pages), range(1440) minutes(minute))
SELECT * EXCLUDE (tick_id, place), 'estimated' AS data_type FROM ({DEPARTURE_BOARD})
"""

_EXPORTED = {
    "train_schedule": "SELECT run_ymd, NULL AS runs FROM train_schedule",
    "train_realtime": "SELECT NULL AS run_ymd, NULL AS runs FROM train_realtime",
    "train_delay": "SELECT run_ymd, NULL AS runs FROM train_delay",
    "daily_runs": dashboard_sql.DAILY_RUNS,
    "daily_delays": dashboard_sql.DAILY_DELAYS,
    "destination_share": dashboard_sql.DESTINATION_SHARE,
    "line_mean_delay": f"SELECT NULL AS run_ymd, runs FROM ({dashboard_sql.LINE_MEAN_DELAY})",
    "hourly_runs": dashboard_sql.HOURLY_RUNS,
    "dashboard_refresh": dashboard_sql.DAILY_HEADLINES,
}
_EXPORTED_ROWS = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, run_ymd, runs FROM ({query})"
    for name, query in _EXPORTED.items()
)

EXPORT_SUMMARY = f"""
WITH compacted AS {CURRENT_SCHEDULE}
SELECT dataset, run_ymd, count(*) AS row_count, sum(runs)::BIGINT AS runs
FROM (WITH train_schedule AS (FROM compacted) {_EXPORTED_ROWS}) GROUP BY ALL
"""
