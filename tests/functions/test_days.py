from datetime import date, datetime

from pyspark.sql.functions import array

from tests.support.tables import MONDAY, at, day_hash, evaluate
from wardtalk.functions import days


def test_day_file_name_appends_or_hashes_suffix(spark):
    def build_file_names(day):
        return array(
            days.day_file_name(day),
            days.day_file_name(day, suffix="_urls"),
            days.day_file_name(day, hashed_suffix="_urls"),
        )

    plain_hash = day_hash(MONDAY)
    suffixed_hash = day_hash(MONDAY, "_urls")
    expected = [f"{plain_hash}.csv", f"{plain_hash}_urls.csv", f"{suffixed_hash}.csv"]
    assert evaluate(spark, build_file_names, [MONDAY], "date") == [expected]


def test_weeks_start_on_monday(spark):
    sundays_and_monday = [date(2024, 2, 11), MONDAY, date(2024, 2, 18)]
    week_starts = evaluate(spark, days.week_start, sundays_and_monday, "date")
    assert week_starts == [date(2024, 2, 5), MONDAY, MONDAY]


def test_floor_to_interval_ignores_session_time_zone_dst(spark):
    new_york_dst_gap = datetime(2024, 3, 10, 2, 45)
    timestamps = [new_york_dst_gap, at(MONDAY, 24, microseconds=-1)]
    floored = evaluate(
        spark,
        lambda _: days.floor_to_interval("value", 30),
        timestamps,
        "timestamp_ntz",
    )
    assert floored == [datetime(2024, 3, 10, 2, 30), at(MONDAY, 23.5)]


def test_parse_timestamp_normalizes_to_utc(spark):
    expected = {
        "2024-02-12T08:30:00Z": at(MONDAY, 8.5),
        "2024-02-12 08:30:00": at(MONDAY, 8.5),
        "2024-02-12T08:30:00.25": at(MONDAY, 8.5, milliseconds=250),
        "2024-02-12T00:30:00+02:00": at(MONDAY, -1.5),
        "2024-02-12T08:30:00-00:30": at(MONDAY, 9),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    assert evaluate(spark, days.parse_timestamp, expected) == list(expected.values())


def test_parse_timestamp_returns_null_for_incomplete_or_invalid_input(spark):
    invalid_values = [
        None,
        "",
        "yesterday",
        "2024-02-12",
        "2024-02-12T08:30",
        "2024-02-30T00:00:00",
        "2024-02-12T24:00:00",
        " 2024-02-12T08:30:00",
        "2024-02-12T08:30:00Z\n",
        "2024-02-12T08:30:00+0200",
    ]
    assert evaluate(spark, days.parse_timestamp, invalid_values) == [None] * len(
        invalid_values
    )
