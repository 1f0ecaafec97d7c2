import random
from datetime import timedelta

from tests.support.comparison import collect_sorted_rows
from tests.support.tables import MONDAY, at, make_df
from wardtalk.operators.sequences import join_as_of, merge_intervals, with_previous


def test_previous_values_carry_across_range_buckets_of_skewed_key(spark, many_tasks):
    rng = random.Random(3)
    rows = [
        (time, rng.choice("aaaabc"), rng.randrange(5)) for time in range(0, 3000, 3)
    ]

    events = make_df(spark, "time int, key string, value int", rows)
    result = with_previous(events, "key", ["time"], "value")

    expected, previous_by_key = [], {}
    for time, key, value in rows:
        expected.append((time, key, value, previous_by_key.get(key)))
        previous_by_key[key] = value
    assert collect_sorted_rows(result) == expected


def test_intervals_merge_when_nested_or_within_max_gap(spark):
    hours = [(0, 4), (1, 2), (4.5, 5), (5.51, 6)]
    rows = [("a", at(MONDAY, start), at(MONDAY, end), 1) for start, end in hours]
    intervals = make_df(
        spark, "key string, start timestamp_ntz, end timestamp_ntz, n long", rows
    )

    merged = merge_intervals(
        intervals, ["key"], "start", "end", "n", timedelta(minutes=30)
    )

    assert collect_sorted_rows(merged) == [
        ("a", at(MONDAY, 0), at(MONDAY, 5), 3),
        ("a", at(MONDAY, 5.51), at(MONDAY, 6), 1),
    ]


def test_as_of_join_matches_latest_snapshot_at_or_before_each_row(spark):
    rows = [("a", 1), ("a", 2), ("a", 2), ("a", 4), ("a", 9), ("b", 9), (None, 9)]
    events = make_df(spark, "key string, day int", rows)
    snapshots = make_df(
        spark, "key string, day int, rank int", [("a", 2, 20), ("a", 5, 50)]
    )
    assert collect_sorted_rows(join_as_of(events, snapshots, "key", "day")) == [
        (None, 9, None),
        ("a", 1, None),
        ("a", 2, 20),
        ("a", 2, 20),
        ("a", 4, 20),
        ("a", 9, 50),
        ("b", 9, None),
    ]
