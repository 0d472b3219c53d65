"""Example-based tests for the business rules behind the reports."""

from datetime import datetime, time, timedelta

import pytest

from railtally.functions.times import local_now
from railtally.plans import boards, connections, network
from railtally.plans.stops_sql import SEGMENT_RUN_TIMES
from tests.support import collect_sorted_rows, table

DAY = "20260317"


def at(time_str: str | None, day: int = 17) -> str | None:
    return (
        f"2026-03-{day} {time_str}:00.0" if time_str and ":" in time_str else time_str
    )


def plan(trn_no, departure, arrival="12:00", origin="서울") -> dict:
    return {
        "run_ymd": DAY,
        "trn_no": trn_no,
        "dptre_stn_nm": origin,
        "trn_plan_dptre_dt": at(departure),
        "trn_plan_arvl_dt": at(arrival),
    }


def listed(spark, plans):
    return table(
        spark, "run_plans", [p | {"src_seq": seq} for seq, p in enumerate(plans)][::-1]
    )


def stops(trn_no, stop_times, run_ymd=DAY) -> list[dict]:
    """Build stop records from (station, arrival, departure) tuples."""
    return [
        {
            "run_ymd": run_ymd,
            "trn_no": trn_no,
            "src_seq": seq,
            "stn_nm": station,
            "trn_arvl_dt": at(arrival),
            "trn_dptre_dt": at(departure),
        }
        for seq, (station, arrival, departure) in enumerate(stop_times, 1)
    ]


def make_board_tick(spark, time_str: str):
    as_of = datetime.fromisoformat(f"2026-03-17 {time_str}")
    return table(
        spark, "board_ticks", [{"tick_id": 1, "stn_nm": "서울", "as_of": as_of}]
    )


@pytest.mark.parametrize(
    ("now", "on_board", "really_next"),
    [
        ("10:00:30", "bcdef", "gefch"),
        ("00:05:00", "dh", "abgef"),
        ("00:15:00", "abcde", "abgef"),
    ],
)
def test_board_uses_source_order_and_next_departures_use_time_order(
    spark, now, on_board, really_next
):
    departures = ["09:44", "09:45", "11:00", None, "10:05", "10:30", "10:01", "23:55"]
    plans_df = listed(
        spark,
        [plan(trn_no, departure) for trn_no, departure in zip("abcdefgh", departures)],
    )

    def get_train_order(report_fn) -> str:
        ranked_rows = collect_sorted_rows(
            report_fn(make_board_tick(spark, now), plans_df), "place", "trn_no"
        )
        return "".join(trn_no for _, trn_no in ranked_rows)

    assert get_train_order(boards.departure_board) == on_board
    assert get_train_order(connections.next_departures) == really_next


def test_trace_returns_first_five_stops_from_previous_day(spark):
    plans = [
        plan("gone", "08:00", "09:59"),
        plan("due", "08:00", "10:00"),
        plan("later", "08:00"),
    ]
    previous_day_stops = stops(
        "due", [(station, None, None) for station in "abcdefg"], run_ymd="20260316"
    )
    stops_df = table(
        spark, "run_stops", previous_day_stops + stops("due", [("today", None, None)])
    )
    trace_df = boards.train_trace(
        make_board_tick(spark, "10:00:30"), listed(spark, plans), stops_df
    )
    assert collect_sorted_rows(trace_df) == [
        (1, stop_no, "due", "서울➡️모름", station, "운행중", "출발 전", "운행중")
        for stop_no, station in enumerate("abcde", 1)
    ]


def test_live_view_tracks_run_across_midnight(spark):
    runs = [
        plan("overnight", "23:30", "01:30") | {"id": 1},
        plan("ended", "10:00") | {"id": 2},
    ]
    view_df = boards.live_view(
        table(spark, "train_schedule", runs), [datetime(2026, 3, 17, 15, 30)]
    )
    assert collect_sorted_rows(
        view_df, "trn_no", "progress_pct", "countdown_seconds"
    ) == [("overnight", 50, 3600)]


def test_live_view_defaults_to_current_time(spark):
    now, offset = local_now(), timedelta(hours=5)
    run = plan("1", None) | {
        "id": 1,
        "trn_plan_dptre_dt": f"{now - offset:%Y-%m-%d %H:%M:%S}.0",
        "trn_plan_arvl_dt": f"{now + offset:%Y-%m-%d %H:%M:%S}.0",
    }
    view_df = boards.live_view(table(spark, "train_schedule", [run]))
    assert collect_sorted_rows(view_df, "progress_pct") == [(50,)]


def test_earliest_arrival_allows_transfers_but_not_departures_before_arrival(spark):
    slow_run = stops(
        "slow", [("서울", None, "06:00"), ("a", "06:30", "06:31"), ("b", "09:00", None)]
    )
    fast_run = stops(
        "fast", [("a", None, "06:30"), ("b", "07:00", "06:50"), ("c", "07:30", None)]
    )
    early_run = stops("early", [("서울", None, "05:59"), ("d", "06:10", None)])
    arrivals_df = network.earliest_arrival(
        table(spark, "run_stops", slow_run + fast_run + early_run)
    )
    arrivals = {
        station: f"{arrival:%H:%M}"
        for _, station, arrival in collect_sorted_rows(arrivals_df)
    }
    assert arrivals == {"a": "06:30", "b": "07:00"}


def test_station_rank_redistributes_dangling_node_scores(spark):
    stop_rows = [
        s
        for route in ("abc", "abd", "eb")
        for s in stops(route, [(n, "", "") for n in route])
    ]
    edges = [("a", "b", 2), ("b", "c", 1), ("b", "d", 1), ("e", "b", 1)]
    assert dict(
        collect_sorted_rows(network.station_rank(table(spark, "run_stops", stop_rows)))
    ) == compute_expected_ranks(edges)
    assert (
        collect_sorted_rows(
            network.station_rank(table(spark, "run_stops", []), steps=2)
        )
        == []
    )


def compute_expected_ranks(edges):
    nodes = {node for source, target, _ in edges for node in (source, target)}
    out_weights = {
        node: sum(weight for source, _, weight in edges if source == node)
        for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        dangling_mass = sum(scores[node] for node in nodes if not out_weights[node])
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return pytest.approx(scores, rel=1e-10)


def test_space_padded_hour_is_parsed_as_valid_time(spark):
    times = {
        "trn_plan_dptre_dt": "2026-03-17  7:03",
        "trn_plan_arvl_dt": "2026-03-17 09:03",
    }
    plans_df = table(
        spark, "run_plans", [times, times | {"trn_plan_arvl_dt": "2026-03-17 9:03 "}]
    )
    assert collect_sorted_rows(
        boards.run_status(plans_df, [time(8, 3)]), "progress_pct"
    ) == [(0,), (50,)]
