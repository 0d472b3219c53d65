"""DuckDB SQL equivalents of the column expressions, shared by the other ``*_sql`` modules."""


def parse_timestamp(text: str) -> str:
    pattern = r"\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d\.\d{1,6}"
    return f"""(CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%'
                THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S.%f') END)"""


def truncate_to_second(text: str) -> str:
    return f"date_trunc('second', {parse_timestamp(text)})"


def extract_hhmm(text: str, default: str = "--:--") -> str:
    return f"""(CASE WHEN {text} IS NULL OR length({text}) < 16 THEN '{default}'
                ELSE coalesce(strftime({parse_timestamp(text)}, '%H:%M'), substr({text}, 12, 5)) END)"""


def parse_date(text: str = "run_ymd") -> str:
    return rf"""(CASE WHEN regexp_full_match({text}, '\d{{8}}') AND {text} NOT LIKE '0000%'
                 THEN try_strptime({text}, '%Y%m%d')::DATE END)"""


def format_ymd(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y%m%d')"


def local(utc_timestamp: str) -> str:
    return f"({utc_timestamp} + INTERVAL 9 HOUR)"


def unchecked_hhmm_to_minutes(text: str) -> str:
    return rf"""(CASE WHEN regexp_full_match({text}, '\s*[+-]?\d+\s*:\s*[+-]?\d+\s*')
                 THEN TRY_CAST(split_part({text}, ':', 1) AS INT) * 60
                      + TRY_CAST(split_part({text}, ':', 2) AS INT) END)"""


def strict_hhmm_to_minutes(text: str) -> str:
    return rf"""(CASE WHEN regexp_full_match({text}, '([01]\d|2[0-3]):[0-5]\d')
                 THEN {unchecked_hhmm_to_minutes(text)} END)"""


def lenient_hhmm_to_minutes(text: str) -> str:
    return rf"""(CASE WHEN regexp_full_match({text}, '\s*([01]?\d|2[0-3]):[0-5]?\d')
                 THEN {unchecked_hhmm_to_minutes(text)} END)"""


def compute_delay_minutes(planned: str, actual: str) -> str:
    diff_minutes = (
        f"({unchecked_hhmm_to_minutes(actual)} - {unchecked_hhmm_to_minutes(planned)})"
    )
    return f"({diff_minutes} + CASE WHEN {diff_minutes} < -720 THEN 1440 WHEN {diff_minutes} > 730 THEN -1440 ELSE 0 END)"


def delay_label(minutes: str) -> str:
    return f"""CASE WHEN {minutes} IS NULL THEN '확인불가'
                    WHEN {minutes} <= 0 THEN '정시(' || {minutes} || '분)'
                    WHEN {minutes} <= 5 THEN '소폭지연(+' || {minutes} || '분)'
                    WHEN {minutes} <= 30 THEN '지연(+' || {minutes} || '분)'
                    ELSE '대폭지연 (+' || {minutes} || '분)' END"""


def delay_class(minutes: str) -> str:
    return f"""CASE WHEN {minutes} IS NULL THEN 'unknown' WHEN {minutes} <= 0 THEN 'on_time'
                    WHEN {minutes} <= 5 THEN 'minor' WHEN {minutes} <= 30 THEN 'delayed'
                    ELSE 'major' END"""


def lower_median(value: str) -> str:
    return f"list_sort(list({value}))[(count({value}) + 1) // 2]"


def latest_per_run(table: str, order_by: str) -> str:
    """Deduplicate by run and origin, keeping the first row according to ``order_by``."""
    return f"""(SELECT * FROM {table}
        WHERE run_ymd IS NOT NULL AND trn_no IS NOT NULL AND dptre_stn_nm IS NOT NULL
        QUALIFY row_number()
            OVER (PARTITION BY run_ymd, trn_no, dptre_stn_nm ORDER BY {order_by}) = 1)"""


def with_trip_times(plans: str) -> str:
    """Add ``dep`` and ``arr`` timestamps to ``plans``, correcting overnight arrival dates."""
    return f"""(SELECT * REPLACE (
            CASE WHEN epoch_us(dep) - epoch_us(arr) > 43200e6 THEN arr + INTERVAL 1 DAY
                 ELSE arr END AS arr)
        FROM (SELECT *, {parse_timestamp("trn_plan_dptre_dt")} AS dep,
                        {parse_timestamp("trn_plan_arvl_dt")} AS arr FROM {plans}))"""


def with_status(relation: str) -> str:
    """Add status and progress to a relation with ``dep``, ``arr`` and ``now`` timestamps."""
    return f"""(SELECT *, CASE
            WHEN x IS NULL OR y IS NULL THEN '시각 정보 없음'
            WHEN x > 15 THEN '출발 ' || {_format_duration("x")} || '전 (대기중)'
            WHEN x > 1 THEN '곧 출발 (' || floor(x)::BIGINT || '분 후)- 탑승 중'
            WHEN x > 0 THEN '곧 출발 (탑승 마감)'
            WHEN y > 0 THEN '운행 중 (' || progress_pct || '%진행 , 약 ' || {_format_duration("y")}
                            || ' 후 도착예정)'
            ELSE '도착 완료 (' || floor(abs(y))::BIGINT || '분 전)' END AS status
        FROM (SELECT *, {_minutes_between("now", "dep")} AS x, {_minutes_between("now", "arr")} AS y,
                CASE WHEN arr > dep THEN greatest(0, least(100, round_even(
                    {_minutes_between("dep", "now")} / {_minutes_between("dep", "arr")} * 100, 0)))
                ELSE 0 END::INT AS progress_pct
              FROM {relation}))"""


def with_status_from_hhmm(relation: str) -> str:
    """Add status and progress from ``plan_dep`` and ``plan_arr`` (HH:mm) and a ``now`` timestamp."""
    dep = lenient_hhmm_to_minutes("plan_dep")
    arr = lenient_hhmm_to_minutes("plan_arr")
    return with_status(f"""(SELECT *, now::DATE + to_minutes({dep}) AS dep,
        now::DATE + to_minutes({arr} + CASE WHEN {arr} < {dep} THEN 1440 ELSE 0 END) AS arr
        FROM {relation})""")


def _minutes_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start}))::DOUBLE / 1000000 / 60)"


def _format_duration(minutes: str) -> str:
    whole_minutes = f"floor({minutes})::BIGINT"
    return f"""CASE WHEN {whole_minutes} < 60 THEN {whole_minutes} || '분'
                    WHEN {whole_minutes} % 60 = 0 THEN ({whole_minutes} // 60) || '시간'
                    ELSE ({whole_minutes} // 60) || '시간 ' || ({whole_minutes} % 60) || '분' END"""


LATEST_PLANS = latest_per_run("run_plans", "src_seq DESC")
CURRENT_SCHEDULE = latest_per_run("train_schedule", "id DESC")
CURRENT_DELAYS = latest_per_run("train_delay", "id DESC")
DISTINCT_STOPS = "(SELECT DISTINCT ON (run_ymd, trn_no, src_seq) * FROM run_stops)"
PLANNED_HHMM_COLUMNS = f"""{extract_hhmm("trn_plan_dptre_dt")} AS plan_dep,
                     {extract_hhmm("trn_plan_arvl_dt")} AS plan_arr"""
ARRIVAL_COUNTS = """count(*) AS runs, count(arr_delay) AS known_arrivals,
                    count(*) FILTER (arr_delay > 0) AS late_arrivals"""
