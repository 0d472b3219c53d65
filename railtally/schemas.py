"""Schemas of the records that the library reads and writes.

Column names follow the rail service API: ``run_ymd`` is the service date (``yyyyMMdd``), ``trn_no``
the train number, ``dptre`` departure or origin, ``arvl`` arrival or terminus, ``stn`` station,
``cd`` code, ``nm`` name, ``mrnt_nm`` the line and ``stop_se_nm`` the stop type.

Timestamps are timezone-naive. Columns named ``*_at`` are in UTC; ``as_of`` and all times stored as
strings are in local time.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LOCAL_ZONE = "Asia/Seoul"
MAIN_STATION = "서울"

# The train number comes first in these keys because Spark sorts groups by their first column, and
# rows in the same file usually share a date.
RUN_KEYS = ("trn_no", "run_ymd")
RUN_ORIGIN_KEYS = ("trn_no", "run_ymd", "dptre_stn_nm")
TRAIN_ORIGIN_KEYS = ("trn_no", "dptre_stn_nm")

# Fields of the four record types, in the order used by messages and tables.
PLAN_FIELDS = (
    "run_ymd",
    "trn_no",
    "dptre_stn_cd",
    "dptre_stn_nm",
    "arvl_stn_cd",
    "arvl_stn_nm",
    "trn_plan_dptre_dt",
    "trn_plan_arvl_dt",
)
STOP_FIELDS = ("stn_nm", "stop_se_nm", "mrnt_nm", "trn_dptre_dt", "trn_arvl_dt")
BOARD_FIELDS = (
    "trn_no",
    "dptre_stn_nm",
    "arvl_stn_nm",
    "plan_dep",
    "plan_arr",
    "status",
    "progress_pct",
)
DELAY_FIELDS = (
    "run_ymd",
    "trn_no",
    "mrnt_nm",
    "dptre_stn_nm",
    "arvl_stn_nm",
    "plan_dep",
    "plan_arr",
    "real_dep",
    "real_arr",
    "dep_delay",
    "arr_delay",
    "dep_status",
    "arr_status",
)
INTEGER_FIELDS = ("progress_pct", "dep_delay", "arr_delay")

# Widths of the serving tables' text columns, in characters.
_DEFAULT_TEXT_WIDTH = 50
_TEXT_WIDTH_OVERRIDES = {
    "run_ymd": 8,
    "trn_no": 20,
    "dptre_stn_cd": 10,
    "arvl_stn_cd": 10,
    "plan_dep": 10,
    "plan_arr": 10,
    "real_dep": 10,
    "real_arr": 10,
    "status": 100,
    "data_type": 20,
}

_COLUMN_TYPES = {
    **dict.fromkeys(("page_no", "place", *INTEGER_FIELDS), IntegerType()),
    **dict.fromkeys(
        ("id", "src_seq", "scan_id", "feed_id", "tick_id", "trigger_id"), LongType()
    ),
    **dict.fromkeys(("msg_id", "schedule_msg_id", "delay_msg_id"), LongType()),
    **dict.fromkeys(
        ("as_of", "created_at", "fetched_at", "fired_at", "listed_at", "sent_at"),
        TimestampNTZType(),
    ),
}


def build_schema(*columns: str) -> StructType:
    """Build a schema from column names. Each name has the same type everywhere, string by default."""
    return StructType(
        [StructField(c, _COLUMN_TYPES.get(c, StringType())) for c in columns]
    )


def text_width(column: str) -> int:
    """Return the maximum length of a serving table's text column, in characters."""
    return _TEXT_WIDTH_OVERRIDES.get(column, _DEFAULT_TEXT_WIDTH)


@dataclass(frozen=True)
class Topic:
    """A message topic and its target serving table."""

    name: str
    table: str
    record_fields: tuple[str, ...]
    data_type: str
    ingest_seconds: int

    @property
    def fields(self) -> tuple[str, ...]:
        """The message fields stored in the serving table."""
        return (*self.record_fields, "data_type")

    @property
    def table_schema(self) -> StructType:
        return build_schema("id", *self.fields, "created_at")


SCHEDULE = Topic("train-schedule", "train_schedule", PLAN_FIELDS, "schedule", 10)
BOARD = Topic("train-realtime", "train_realtime", BOARD_FIELDS, "estimated", 10)
DELAY = Topic("train-delay", "train_delay", DELAY_FIELDS, "delay_analysis", 30)
TOPICS = (SCHEDULE, BOARD, DELAY)

# Names of the two daily jobs, as recorded in publish_ledger and job_triggers.
SCHEDULE_JOB = "schedule"
DELAY_JOB = "delay_analysis"

TABLES = {
    "response_pages": build_schema(
        "scan_id",
        "page_no",
        "endpoint",
        "feed_id",
        "run_ymd",
        "trn_no",
        "fetched_at",
        "body",
    ),
    "run_plans": build_schema("src_seq", *PLAN_FIELDS),
    "run_stops": build_schema(
        "run_ymd", "trn_no", "src_seq", *STOP_FIELDS, "listed_at"
    ),
    "board_ticks": build_schema("tick_id", "stn_nm", "as_of"),
    "topic_messages": build_schema("msg_id", "topic", "sent_at", "value"),
    "publish_ledger": build_schema("job", "run_ymd"),
    "job_triggers": build_schema("trigger_id", "job", "fired_at"),
    **{topic.table: topic.table_schema for topic in TOPICS},
}
