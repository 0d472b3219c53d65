"""Punctuality reports for lines and trains. Reanalysed runs are deduplicated to the latest record.

Window functions run over data already reduced to one row per day, delay value or class, so
partition sizes do not depend on a line's traffic.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railtally.functions.basics import is_non_empty
from railtally.functions.delays import SEVERITIES, UNKNOWN, delay_class
from railtally.functions.times import parse_service_date
from railtally.operators.ordered import asof_join
from railtally.operators.projection import with_computed
from railtally.operators.quantiles import histogram, median, percentile, row_count
from railtally.operators.ranking import top_n_per_group
from railtally.plans.dashboard import arrival_counts
from railtally.plans.timetable import get_latest_records
from railtally.schemas import TRAIN_ORIGIN_KEYS
from railtally.sources.inputs import read_table, read_tables

REPORTED_PERCENTILES = (50, 90, 99)


def current_delays(delays: DataFrame) -> DataFrame:
    """Return the latest record per run and origin, replacing null line names with empty strings."""
    return get_latest_records(delays).withColumn(
        "mrnt_nm", F.coalesce("mrnt_nm", F.lit(""))
    )


def known_arrivals(delays: DataFrame) -> DataFrame:
    """Return the :func:`current_delays` with a non-null arrival delay."""
    return current_delays(delays).filter(F.col("arr_delay").isNotNull())


def day_number() -> Column:
    """Return the service date as days since the Unix epoch, or null if it is invalid."""
    return F.unix_date(parse_service_date("run_ymd"))


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Keep rows with a valid service date and add its :func:`day_number` as ``day``."""
    return with_computed(df, day=day_number()).filter(F.col("day").isNotNull())


def punctuality_rollup(delays: DataFrame) -> DataFrame:
    """Count arrivals per severity class by line and date, by line, by date and overall."""
    severity_by_column = {
        f"{severity.name}_runs": severity.name for severity in (UNKNOWN, *SEVERITIES)
    }
    # Pre-aggregate by line and date so the cube does not expand every run into four rows.
    daily_counts = (
        current_delays(delays)
        .withColumn("severity", delay_class("arr_delay"))
        .groupBy("mrnt_nm", "run_ymd")
        .agg(
            F.count("*").alias("runs"),
            *(
                F.count_if(F.col("severity") == name).alias(c)
                for c, name in severity_by_column.items()
            ),
        )
    )
    grain = F.lit(["line_date", "line", "date", "all"])[F.grouping_id().cast("int")]
    cube = daily_counts.cube("mrnt_nm", "run_ymd").agg(
        grain.alias("grain"),
        *(F.sum(c).alias(c) for c in ("runs", *severity_by_column)),
    )
    on_time_share = F.try_divide("on_time_runs", F.col("runs") - F.col("unknown_runs"))
    return cube.select(
        "grain",
        "mrnt_nm",
        "run_ymd",
        "runs",
        *severity_by_column,
        on_time_share.alias("on_time_share"),
    )


def delay_class_transitions(delays: DataFrame) -> DataFrame:
    """Compute the distribution of arrival delay classes per line and departure delay class."""
    delay_change = F.col("arr_delay").cast("long") - F.col("dep_delay")
    transitions = (
        current_delays(delays)
        .groupBy(
            "mrnt_nm",
            delay_class("dep_delay").alias("dep_class"),
            delay_class("arr_delay").alias("arr_class"),
        )
        .agg(F.count("*").alias("runs"), F.avg(delay_change).alias("mean_change"))
    )
    share = F.col("runs") / F.sum("runs").over(
        Window.partitionBy("mrnt_nm", "dep_class")
    )
    return transitions.select(
        "mrnt_nm", "dep_class", "arr_class", "runs", share.alias("share"), "mean_change"
    )


def line_delay_percentiles(delays: DataFrame) -> DataFrame:
    """Compute the exact percentiles and maximum of each line's arrival delays."""
    return histogram(known_arrivals(delays), ["mrnt_nm"], "arr_delay").agg(
        row_count().alias("known_arrivals"),
        *(percentile("arr_delay", p).alias(f"p{p}") for p in REPORTED_PERCENTILES),
        F.max("arr_delay").alias("max_delay"),
    )


def line_delay_rolling(delays: DataFrame) -> DataFrame:
    """Compute each line's mean arrival delay for each day, its trailing week and the week before.

    Weeks are seven calendar days, and all runs are weighted equally.
    """
    daily_totals = (
        known_arrivals(delays)
        .groupBy("mrnt_nm", "run_ymd")
        .agg(F.count("*").alias("arrivals"), F.sum("arr_delay").alias("minutes"))
    )
    line_window = Window.partitionBy("mrnt_nm").orderBy("day")
    week_window = line_window.rangeBetween(-6, 0)
    prev_week_window = line_window.rangeBetween(-13, -7)
    minutes = F.sum("minutes")
    arrivals = F.sum("arrivals")
    return filter_valid_dates(daily_totals).select(
        "mrnt_nm",
        "run_ymd",
        (F.col("minutes") / F.col("arrivals")).alias("day_mean"),
        arrivals.over(week_window).alias("week_arrivals"),
        (minutes.over(week_window) / arrivals.over(week_window)).alias("week_mean"),
        (minutes.over(prev_week_window) / arrivals.over(prev_week_window)).alias(
            "previous_week_mean"
        ),
    )


def worst_trains_per_line(
    delays: DataFrame, top_n: int = 5, min_arrivals: int = 5
) -> DataFrame:
    """Return each named line's ``top_n`` trains by mean arrival delay.

    Trains with fewer than ``min_arrivals`` known arrivals are excluded.
    """
    train_stats = (
        known_arrivals(delays)
        .filter(is_non_empty("mrnt_nm"))
        .groupBy("mrnt_nm", "trn_no")
        .agg(*arrival_counts(), F.avg("arr_delay").alias("mean_delay"))
        .filter(F.col("known_arrivals") >= min_arrivals)
    )
    return top_n_per_group(
        train_stats, ["mrnt_nm"], [F.desc("mean_delay"), "trn_no"], top_n
    ).select(
        "mrnt_nm", "place", "trn_no", "known_arrivals", "late_arrivals", "mean_delay"
    )


def late_streaks(delays: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of at least ``min_days`` consecutive dates on which a train arrived late."""
    late_days = filter_valid_dates(
        get_latest_records(delays).filter(F.col("arr_delay") > 0)
    )
    # Gaps and islands: day minus row number is constant across consecutive dates.
    row_number = F.row_number().over(
        Window.partitionBy(*TRAIN_ORIGIN_KEYS).orderBy("day")
    )
    return (
        late_days.withColumn("streak", F.col("day") - row_number)
        .groupBy(*TRAIN_ORIGIN_KEYS, "streak")
        .agg(
            F.min("run_ymd").alias("first_ymd"),
            F.max("run_ymd").alias("last_ymd"),
            F.count("*").cast("int").alias("late_days"),
            F.sum("arr_delay").alias("total_delay"),
        )
        .filter(F.col("late_days") >= min_days)
        .drop("streak")
    )


def line_disruption_days(delays: DataFrame, mad_threshold: int = 3) -> DataFrame:
    """Find days when a line's median delay is more than ``mad_threshold`` MADs above its baseline.

    The baseline is the median of the line's daily medians, and the MAD is their median absolute
    deviation, with a minimum of 1. Using medians keeps the disruptions from skewing either one.
    """
    line_arrivals = known_arrivals(delays).filter(is_non_empty("mrnt_nm"))
    daily_medians = histogram(line_arrivals, ["mrnt_nm", "run_ymd"], "arr_delay").agg(
        row_count().alias("known_arrivals"), median("arr_delay").alias("day_median")
    )
    deviation = F.col("day_median").cast("long") - F.col("usual_delay")
    daily_stats = _with_line_median(daily_medians, "usual_delay", F.col("day_median"))
    daily_stats = _with_line_median(
        daily_stats, "spread", F.greatest(F.abs(deviation), F.lit(1))
    )
    return daily_stats.filter(deviation > mad_threshold * F.col("spread")).withColumn(
        "spread", F.col("spread").cast("int")
    )


def last_known_delay(schedule: DataFrame, delays: DataFrame) -> DataFrame:
    """As-of join each scheduled run to the train's latest known arrival delay on an earlier date."""
    runs = schedule.select(
        "id", "run_ymd", *TRAIN_ORIGIN_KEYS, day_number().alias("day")
    )
    history = filter_valid_dates(known_arrivals(delays)).select(
        *runs.columns, "arr_delay"
    )
    return asof_join(
        runs, history, TRAIN_ORIGIN_KEYS, "day", "id", inclusive=False
    ).select(
        "id",
        "run_ymd",
        "trn_no",
        F.col("match.run_ymd").alias("last_ymd"),
        F.col("match.arr_delay").alias("last_delay"),
        (F.col("day") - F.col("match.day")).alias("days_ago"),
    )


def _with_line_median(
    daily_stats: DataFrame, output_col: str, value: Column
) -> DataFrame:
    value_window = Window.partitionBy("mrnt_nm").orderBy(value)
    upper_half = F.when(F.cume_dist().over(value_window) >= 0.5, value)
    return daily_stats.withColumn(output_col, upper_half).withColumn(
        output_col, F.min(output_col).over(Window.partitionBy("mrnt_nm"))
    )


def query_punctuality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival counts by severity, with subtotals by line and date."""
    return punctuality_rollup(read_table(spark, data_dir, "train_delay"))


def query_delay_class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each line's transitions from departure delay class to arrival delay class."""
    return delay_class_transitions(read_table(spark, data_dir, "train_delay"))


def query_line_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delay percentiles per line."""
    return line_delay_percentiles(read_table(spark, data_dir, "train_delay"))


def query_line_delay_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each line's rolling mean arrival delay, week over week."""
    return line_delay_rolling(read_table(spark, data_dir, "train_delay"))


def query_worst_trains_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trains with the highest mean arrival delay on each line."""
    return worst_trains_per_line(read_table(spark, data_dir, "train_delay"))


def query_late_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trains that arrived late on consecutive days."""
    return late_streaks(read_table(spark, data_dir, "train_delay"))


def query_line_disruption_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days on which a line's median delay was far above its baseline."""
    return line_disruption_days(read_table(spark, data_dir, "train_delay"))


def query_last_known_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each scheduled train's latest known arrival delay from an earlier date."""
    return last_known_delay(
        *read_tables(spark, data_dir, "train_schedule", "train_delay")
    )
