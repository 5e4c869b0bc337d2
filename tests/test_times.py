"""Reading client times: only a leading date and time counts, with no zone shift."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortlens.functions import parse_client_time, whole_minutes

CASES = [
    ("2022-10-01 10:07:01", dt.datetime(2022, 10, 1, 10, 7, 1)),
    ("2022-10-01 10:07:01.987", dt.datetime(2022, 10, 1, 10, 7, 1)),
    ("2022-10-01 10:07:01Z", dt.datetime(2022, 10, 1, 10, 7, 1)),
    ("2022-10-01 10:07:01+05:00", dt.datetime(2022, 10, 1, 10, 7, 1)),
    ("  2022-10-01 10:07:01", dt.datetime(2022, 10, 1, 10, 7, 1)),
    ("2022-1-2 3:4:5", dt.datetime(2022, 1, 2, 3, 4, 5)),
    ("2022-10-01T10:07:01", None),
    ("2022-10-01", None),
    ("0000-00-00 00:00:00", None),
    ("2022-13-01 00:00:00", None),
    ("NaN", None),
    ("", None),
    ("   ", None),
    (None, None),
]


@pytest.mark.parametrize("text,want", CASES)
def test_parse_client_time(spark, text, want):
    df = spark.createDataFrame([(text,)], "created_at string")
    assert df.select(parse_client_time("created_at").alias("ts")).first().ts == want


def test_whole_minutes_truncate(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2022, 1, 1, 0, 0, 0), dt.datetime(2022, 1, 1, 0, 1, 59))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert df.select(whole_minutes("a", "b").alias("m")).first().m == 1


def test_hour_of_keeps_the_wall_clock_in_any_zone(spark):
    from cohortlens.functions import hour_of

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on this date does not exist in that zone; a zone-free value must keep it.
        df = spark.createDataFrame([(dt.datetime(2022, 3, 13, 2, 30, 5),)], "t timestamp_ntz")
        assert df.select(hour_of("t").alias("h")).first().h == dt.datetime(2022, 3, 13, 2, 0, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
