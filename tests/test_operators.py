"""Test the generic operators against brute-force results on data with a skewed key."""

import random
from itertools import accumulate, groupby, pairwise
from math import ceil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from railtally.operators import quantiles
from railtally.operators.graphs import connected_components, lowest_costs
from railtally.operators.latest import latest_per_key, latest_with_count
from railtally.operators.ordered import asof_join, slice_ordered_groups
from railtally.operators.ranking import with_rank, with_smallest_preceding
from railtally.operators.sequences import collect_chunked_lists
from tests.support import frame, collect_sorted_rows, sort_rows

COLUMNS = "key string, position long, value int"


@pytest.fixture(autouse=True, params=["small", "large"])
def either_path(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def rows() -> list[tuple]:
    """Return sorted rows with unique positions, including negative ones."""
    rng = random.Random(7)
    keys = ["hot"] * 8 + ["a", "b", "z", ""]
    values = [None, None, *range(-3, 9)]
    positions = rng.sample(range(-20, 400), 150)
    return sorted(
        (rng.choice(keys), position, rng.choice(values)) for position in positions
    )


def group_by_key(rows) -> list[list[tuple]]:
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


def make_shuffled_df(spark, rows):
    return frame(spark, COLUMNS, random.Random(1).sample(rows, len(rows))).repartition(
        3
    )


def test_latest_row_preserves_null_values_and_ignores_null_keys(spark, rows):
    history_df = make_shuffled_df(
        spark, [*rows, (None, 999, 1), ("zz", 1, 5), ("zz", 2, None)]
    )
    expected = [(*group[-1], len(group)) for group in group_by_key(rows)] + [
        ("zz", 2, None, 2)
    ]
    assert (
        collect_sorted_rows(
            latest_with_count(history_df, ["key"], "position", count_as="n")
        )
        == expected
    )
    assert collect_sorted_rows(latest_per_key(history_df, ["key"], "position")) == [
        row[:3] for row in expected
    ]


def test_running_sum_and_previous_value(spark, rows):
    expected = []
    for group in group_by_key(rows):
        total, previous = 0, None
        for key, position, value in group:
            total += value or 0
            expected.append((key, position, value, total, previous))
            previous = previous if value is None else value
    ordered = slice_ordered_groups(make_shuffled_df(spark, rows), ["key"], "position")
    summed = ordered.with_running_sum("total", F.coalesce("value", F.lit(0)))
    assert (
        collect_sorted_rows(summed.with_previous("previous", "value").rows) == expected
    )


def test_previous_value_is_forward_filled_across_all_null_slices(spark):
    sparse_rows = [
        ("k", position, 7 if position == 0 else None) for position in range(100)
    ]
    filled = slice_ordered_groups(
        make_shuffled_df(spark, sparse_rows), [], "position"
    ).with_previous("previous", "value")
    assert collect_sorted_rows(filled.rows, "previous") == [(7,)] * 99 + [(None,)]


def test_running_sum_without_partition_keys(spark, rows):
    ordered = slice_ordered_groups(make_shuffled_df(spark, rows), [], "position")
    summed = ordered.with_running_sum("n", F.col("position"))
    positions = sorted(row[1] for row in rows)
    assert collect_sorted_rows(summed.rows, "position", "n") == list(
        zip(positions, accumulate(positions))
    )


@pytest.mark.parametrize("inclusive", [True, False])
def test_asof_join(spark, rows, inclusive):
    right_rows = [row for row in rows[::2] if row[2] is not None]
    left_rows = [*rows[1::2], (None, 999, 5)]

    def find_match(key, time):
        cutoff = time - (0 if inclusive else 1) if time is not None else -99
        candidates = [
            (t, row_id) for k, row_id, t in right_rows if k == key and t <= cutoff
        ]
        return max(candidates)[1] if candidates else None

    input_dfs = make_shuffled_df(spark, left_rows), make_shuffled_df(spark, right_rows)
    joined_df = asof_join(*input_dfs, ["key"], "value", "position", inclusive=inclusive)
    expected = sorted(
        (row_id, find_match(key, time)) for key, row_id, time in left_rows
    )
    assert collect_sorted_rows(joined_df, "position", "match.position") == expected


def test_rank_sorts_nulls_last_and_applies_tiebreaker(spark, rows):
    sorted_rows = sorted(rows, key=lambda row: (row[2] is None, -(row[2] or 0), row[1]))
    ranked_df = with_rank(make_shuffled_df(spark, rows), [], "value", "position")
    assert collect_sorted_rows(ranked_df, "place", "position") == [
        (n, row[1]) for n, row in enumerate(sorted_rows, 1)
    ]


def test_smallest_values_among_preceding_rows(spark, rows):
    expected = [
        (*row, sorted(v for _, _, v in group[:index] if v is not None)[:3])
        for group in group_by_key(rows)
        for index, row in enumerate(group)
    ]
    window = Window.partitionBy("key").orderBy("position")
    smallest_df = with_smallest_preceding(
        make_shuffled_df(spark, rows), "lowest", "value", window, 3
    )
    assert collect_sorted_rows(smallest_df) == expected


def test_neighbours_skip_gaps_and_duplicates(spark, rows):
    expected = [
        (current[0], current[1], previous[1], previous[2])
        for group in group_by_key(rows)
        for previous, current in pairwise([(None, None, None), *group])
    ]
    pairs_df = collect_chunked_lists(
        make_shuffled_df(spark, rows + rows[:40]), ["key"], "position"
    ).neighbours()
    assert (
        collect_sorted_rows(pairs_df, "key", "this.position", "previous.*") == expected
    )


def test_first_items_can_span_multiple_chunks(spark, rows):
    expected = [
        (group[0][0], [row[1] for row in group[:5]]) for group in group_by_key(rows)
    ]
    first_items_df = collect_chunked_lists(
        make_shuffled_df(spark, rows + rows), ["key"], "position"
    ).first_items(5)
    assert collect_sorted_rows(first_items_df, "key", "items.position") == expected


def test_lists_sharing_only_one_chunk_are_not_deduplicated(spark):
    lists = {"a": [1, 2], "twin of a": [1, 2], "b": [1, 2, 3, 4], "c": [1, 2, 3, 5]}
    rows = [(key, n, value) for key in lists for n, value in enumerate(lists[key])]
    items_df = collect_chunked_lists(
        make_shuffled_df(spark, rows), ["key"], "position"
    ).distinct_items("list")
    actual = sorted(
        [row[2] for row in group]
        for group in group_by_key(collect_sorted_rows(items_df))
    )
    assert actual == [lists["a"], lists["b"], lists["c"]]


def test_percentiles_use_nearest_rank(spark, rows):
    expected = [("nulls", 1, None, None, None)]
    for group in group_by_key(rows):
        values = sorted(value for _, _, value in group if value is not None)
        median, p90 = (
            values[ceil(len(values) * percent / 100) - 1] for percent in (50, 90)
        )
        expected.append(
            (group[0][0], len(group), median, p90, sum(values) / len(values))
        )
    input_df = make_shuffled_df(spark, [*rows, ("nulls", 0, None)])
    summary_df = quantiles.histogram(input_df, ["key"], "value").agg(
        quantiles.row_count(),
        quantiles.median("value"),
        quantiles.percentile("value", 90),
        quantiles.mean("value"),
    )
    assert collect_sorted_rows(summary_df) == sort_rows(expected)


def test_connected_components_of_long_chains(spark):
    nodes = random.Random(3).sample(range(400), 400)
    chains = nodes[:300], nodes[300:398], nodes[398:]
    edges = [edge for chain in chains for edge in pairwise(chain)] + [
        (nodes[0], nodes[0])
    ]
    expected = sorted(
        (node, min(chain)) for chain in chains for node in chain if node > min(chain)
    )
    assert (
        collect_sorted_rows(connected_components(frame(spark, "a int, b int", edges)))
        == expected
    )


def test_lowest_cost_path_can_have_more_hops(spark):
    edges_df = frame(
        spark,
        "node string, target string, toll int",
        [
            ("a", "d", 9),
            ("a", "b", 1),
            ("b", "c", 1),
            ("c", "d", 1),
            ("d", "a", 1),
            ("x", "a", 1),
        ],
    )

    def expand(frontier_df, num_partitions):
        cost = (F.col("cost") + F.col("toll")).alias("cost")
        return frontier_df.join(edges_df, "node").select(
            F.col("target").alias("node"), cost
        )

    start_df = frame(spark, "node string, cost int", [("a", 0)])
    assert dict(
        collect_sorted_rows(lowest_costs(start_df, ["node"], "cost", expand))
    ) == dict(a=0, b=1, c=2, d=3)
