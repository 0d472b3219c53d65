"""Test the physical plan properties that the jobs rely on at scale."""

import re
from contextlib import contextmanager
from datetime import datetime
from importlib import import_module
from pkgutil import iter_modules

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from railtally import jobs, streaming
from railtally.operators import ordered
from railtally.operators.joins import lookup_join
from railtally.operators.sequences import PIECE_LENGTH, collect_chunked_lists
from railtally.plans import boards
from railtally.plans.punctuality import line_delay_percentiles
from railtally.plans.timetable import get_latest_records
from railtally.reports import discover_reports
from railtally.schemas import DELAY, SCHEDULE
from railtally.sources.inputs import read_table, read_tables
from railtally.sources.messages import decode
from railtally.sources.tables import serving_table
from tests.support import (
    append_parquet_file,
    get_final_plan,
    collect_sorted_rows,
    run_concurrently,
    settings,
    table,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
UNTRUNCATED_FILTERS = {"spark.sql.maxMetadataStringLength": "1000"}


def make_skewed_df(spark, num_rows: int):
    """Build a DataFrame where a third of the rows have key 0 and the rest have unique keys."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(num_rows, numPartitions=8).withColumn("key", key)


def standard_queries() -> list:
    modules = [
        import_module(module_info.name)
        for package in (jobs, streaming)
        for module_info in iter_modules(package.__path__, f"{package.__name__}.")
    ]
    module_queries = [
        vars(m)[name] for m in modules for name in vars(m) if name.startswith("query_")
    ]
    return [*module_queries, *discover_reports().values()]


@contextmanager
def recorded_plans(spark):
    """Capture the physical plan of each write or result fetch in the block, including streams."""
    plans, empty_df = [], spark.range(0)

    def wrap_action(action):
        def wrapper(self, *args, **kwargs):
            df = self._df if isinstance(self, DataFrameWriter) else self
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(self, *args, **kwargs)

        return wrapper

    actions = {
        DataFrameWriter: ("parquet", "jdbc"),
        type(empty_df): ("collect", "count", "toArrow"),
    }
    with pytest.MonkeyPatch.context() as patch, settings(spark, UNTRUNCATED_FILTERS):
        for cls, method_names in actions.items():
            for name in method_names:
                patch.setattr(cls, name, wrap_action(getattr(cls, name)))
        yield plans


def get_pushed_filters(plans: list[str], table_name: str) -> list[str]:
    """Return the pushed filters for each scan of the given table."""
    return re.findall(
        rf"/{table_name}\.parquet.*PushedFilters: (.*), ReadSchema", "".join(plans)
    )


@pytest.fixture(scope="module")
def every_plan(spark, small_tables):
    with recorded_plans(spark) as plans:
        futures = run_concurrently(
            lambda query: query(spark, small_tables).collect(), standard_queries()
        )
    assert len(plans) > 3 * len([future.result() for future in futures.values()])
    return plans


@pytest.mark.parametrize(
    "step", ["Cartesian", "NestedLoopJoin", "Python", "Pandas", "Arrow"]
)
def test_no_plan_contains_cross_join_or_python_operator(every_plan, step):
    assert [
        plan for plan in every_plan if re.search(rf"(?m)^[ :+*()\d-]*\w*{step}", plan)
    ] == []


def test_single_partition_exchanges_only_receive_partial_aggregates(every_plan):
    exchange_inputs = re.findall(
        r"Exchange SinglePartition.*\n(.*)", "".join(every_plan)
    )
    assert [
        node
        for node in exchange_inputs
        if not re.search(r"Aggregate\(keys?=\[\]", node)
    ] == []


def test_boards_scan_run_plans_once_and_push_down_date_filters(spark, small_tables):
    ticks_df = boards.create_ticks(spark, ["서울"], datetime(2024, 2, 14, 1))
    plans_df, stops_df = read_tables(spark, small_tables, "run_plans", "run_stops")
    with recorded_plans(spark) as physical_plans:
        assert boards.departure_board(ticks_df, plans_df).collect()
        assert boards.train_trace(ticks_df, plans_df, stops_df).collect()
    assert [
        "run_ymd,20240214" in filters
        for filters in get_pushed_filters(physical_plans, "run_plans")
    ] == [True, True]
    assert [
        "run_ymd,20240213" in filters
        for filters in get_pushed_filters(physical_plans, "run_stops")
    ] == [True]


def test_live_view_reads_full_rows_only_for_displayed_dates(spark, tmp_path):
    def make_run(run_ymd: str, departure_day: int, arrival_day: int) -> dict:
        return {
            **{"id": 1, "run_ymd": run_ymd, "trn_no": "1", "dptre_stn_nm": "서울"},
            "trn_plan_dptre_dt": f"2026-03-{departure_day} 23:30:00.0",
            "trn_plan_arvl_dt": f"2026-03-{arrival_day} 11:00:00.0",
        }

    def get_displayed_dates(schedule_df) -> list[str]:
        view_df = boards.live_view(schedule_df, [datetime(2026, 3, 17, 1)])
        return [run_ymd for (run_ymd,) in collect_sorted_rows(view_df, "run_ymd")]

    runs = [
        make_run("20260310", 10, 11),
        make_run("19990101", 16, 16),
        make_run("20260317", 17, 18),
    ]
    append_parquet_file(tmp_path, SCHEDULE.table, runs)
    with recorded_plans(spark) as physical_plans:
        assert get_displayed_dates(read_table(spark, tmp_path, SCHEDULE.table)) == [
            "19990101",
            "20260317",
        ]
    assert (
        "In(run_ymd, [19990101,20260317])"
        in get_pushed_filters(physical_plans, SCHEDULE.table)[-1]
    )

    schedule_table = serving_table(spark, tmp_path, SCHEDULE)
    schedule_table.append(
        table(spark, SCHEDULE.table, [*runs, make_run("no date", 12, 19)])
    )
    running_df = schedule_table.read_running_on(["20260317"])
    assert (
        get_displayed_dates(running_df) == ["19990101", "20260317", "no date"]
        and len(running_df.inputFiles()) == 3
    )


def test_scan_prunes_unused_columns(spark, small_tables):
    plan = get_final_plan(
        line_delay_percentiles(read_table(spark, small_tables, DELAY.table))
    )
    scanned_columns = re.findall(
        r"(\w+)#", re.search(r"FileScan parquet \[(.*?)\]", plan)[1]
    )
    assert scanned_columns == [
        "id",
        "run_ymd",
        "trn_no",
        "mrnt_nm",
        "dptre_stn_nm",
        "arr_delay",
    ]


def test_duplicates_are_dropped_before_shuffle(spark, small_tables):
    delays_df = read_table(spark, small_tables, DELAY.table)
    plan = get_final_plan(get_latest_records(delays_df).where("arr_delay > 0"))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_message_is_parsed_once_when_filtering_on_multiple_fields(spark, small_tables):
    decoded_df = decode(read_table(spark, small_tables, "topic_messages"), DELAY)
    assert (
        get_final_plan(decoded_df.where("trn_no > '0' AND arr_delay > 0")).count(
            "from_json("
        )
        == 1
    )


def test_skewed_partition_is_split_when_joined_to_own_aggregate(spark):
    skewed_df = make_skewed_df(spark, 300_000).withColumn(
        "payload", F.sha1(F.col("id").cast("string"))
    )
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
    }
    with settings(spark, NO_BROADCAST | small_partition_conf):
        joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert "skew=true" in get_final_plan(
            joined_df.agg(F.max("payload"), F.sum("count"))
        )


def test_large_group_is_split_across_slices(spark):
    skewed_df = make_skewed_df(spark, 200_000)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        groups = ordered.slice_ordered_groups(skewed_df, ["key"], "id")
    max_slice_size = (
        groups.frame.groupBy("_slice").count().agg(F.max("count")).first()[0]
    )
    assert max_slice_size < skewed_df.count() / 5


def test_long_list_is_collected_in_bounded_chunks(spark):
    chunks_df = collect_chunked_lists(
        make_skewed_df(spark, 20 * PIECE_LENGTH), ["key"], "id"
    ).pieces
    assert chunks_df.agg(F.max(F.size("items"))).first()[0] <= PIECE_LENGTH
