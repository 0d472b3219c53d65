"""Timetable-based progress, status text and countdown for a run.

The source has no same-day positions, so all three are estimates. Inputs are the microseconds from
now until the planned departure and arrival, and are negative once those times have passed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from railtally.functions.basics import ColumnOrName, as_column, integer_divide
from railtally.functions.text import format_template
from railtally.functions.times import MICROS_PER_MINUTE, MICROS_PER_SECOND

BOARDING_OPENS_MINUTES = 15
BOARDING_CLOSES_MINUTES = 1

# Departure board status templates. The irregular spacing is part of the format.
NO_TIMES = "시각 정보 없음"
WAITING = "출발 {duration}전 (대기중)"
BOARDING = "곧 출발 ({minutes}분 후)- 탑승 중"
BOARDING_CLOSED = "곧 출발 (탑승 마감)"
RUNNING = "운행 중 ({progress}%진행 , 약 {duration} 후 도착예정)"
ARRIVED = "도착 완료 ({minutes}분 전)"

# Status text prefix for each phase.
PHASE_PREFIXES = {
    "waiting": "출발",
    "boarding": "곧 출발",
    "running": "운행 중",
    "arrived": "도착 완료",
}


def progress_percent(micros_to_dep: Column, micros_to_arr: Column) -> Column:
    """Return trip progress as a percentage from 0 to 100, rounding half to even.

    Returns 0 if times are missing or the duration is not positive. The double arithmetic and order
    of operations must match how stored boards were computed: 23 of 40 minutes gives 57, not 58.
    """
    elapsed_minutes = -micros_to_dep / MICROS_PER_SECOND / 60
    trip_minutes = (micros_to_arr - micros_to_dep) / MICROS_PER_SECOND / 60
    percent = F.rint(F.try_divide(elapsed_minutes, trip_minutes) * 100)
    clamped = F.greatest(F.lit(0), F.least(F.lit(100), percent)).cast("int")
    return F.when(trip_minutes > 0, clamped).otherwise(0)


def status_text(
    micros_to_dep: Column, micros_to_arr: Column, progress: Column
) -> Column:
    """Build the departure board status text for a run."""
    minutes_to_dep = integer_divide(micros_to_dep, MICROS_PER_MINUTE)
    minutes_to_arr = integer_divide(micros_to_arr, MICROS_PER_MINUTE)
    boarding_open_micros, boarding_close_micros = (
        minutes * MICROS_PER_MINUTE
        for minutes in (BOARDING_OPENS_MINUTES, BOARDING_CLOSES_MINUTES)
    )
    return (
        F.when(micros_to_dep.isNull() | micros_to_arr.isNull(), NO_TIMES)
        .when(
            micros_to_dep > boarding_open_micros,
            format_template(WAITING, duration=format_duration(minutes_to_dep)),
        )
        .when(
            micros_to_dep > boarding_close_micros,
            format_template(BOARDING, minutes=minutes_to_dep),
        )
        .when(micros_to_dep > 0, BOARDING_CLOSED)
        .when(
            micros_to_arr > 0,
            format_template(
                RUNNING, progress=progress, duration=format_duration(minutes_to_arr)
            ),
        )
        .otherwise(format_template(ARRIVED, minutes=-minutes_to_arr))
    )


def countdown_seconds(micros_to_dep: Column, micros_to_arr: Column) -> Column:
    """Return whole seconds until departure, then until arrival, then 0. Null if either is null."""
    remaining_micros = F.when(micros_to_dep > 0, micros_to_dep).otherwise(
        F.greatest(micros_to_arr, F.lit(0))
    )
    has_times = micros_to_dep.isNotNull() & micros_to_arr.isNotNull()
    return F.when(has_times, integer_divide(remaining_micros, MICROS_PER_SECOND))


def format_duration(minutes: Column) -> Column:
    """Format whole minutes as hours and minutes, omitting a zero component."""
    parts = {"hours": integer_divide(minutes, 60), "minutes": minutes % 60}
    return (
        F.when(parts["hours"] == 0, format_template("{minutes}분", **parts))
        .when(parts["minutes"] == 0, format_template("{hours}시간", **parts))
        .otherwise(format_template("{hours}시간 {minutes}분", **parts))
    )


def status_phase(status: ColumnOrName) -> Column:
    """Map status text to its phase by prefix, defaulting to 'unknown'."""
    status = as_column(status)
    matches = [
        F.when(status.startswith(prefix), phase)
        for phase, prefix in PHASE_PREFIXES.items()
    ]
    return F.coalesce(*matches, F.lit("unknown"))
