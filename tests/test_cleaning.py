"""Test parsing and validation of raw input lines. All malformed lines here are synthetic."""

from datetime import datetime

import pytest

from geoseason.operators import cleaning, quality

VALID_TIMESTAMP = "2017:06:05 22:19:09"


@pytest.fixture
def lines(table):
    def build_lines_df(*texts: str):
        rows = [
            (1, line_no, text)
            for line_no, text in enumerate(["header", *texts], start=1)
        ]
        return table(rows, "file_id bigint, line_no bigint, line string")

    return build_lines_df


def test_timestamps_are_parsed_leniently(lines):
    expected = {
        "2017:06:05 00:19:09": datetime(2017, 6, 5, 0, 19, 9),
        "2017:06:05 24:19:09": datetime(2017, 6, 5, 0, 19, 9),
        "2017:06:05 25:00:00": datetime(2017, 6, 6, 1),
        "2017:02:30 10:00:00": datetime(2017, 3, 2, 10),
        "2017:13:01 10:00:00": datetime(2018, 1, 1, 10),
        "2017:00:00 00:00:00": datetime(2016, 11, 30),
        " \t2017:6:5   1:2:3": datetime(2017, 6, 5, 1, 2, 3),
        "2017:06:05 22:19:09.5+02:00": datetime(2017, 6, 5, 22, 19, 9),
        "2021:03:14 02:30:00": datetime(2021, 3, 14, 2, 30),
        "2017-06-05 22:19:09": None,
        "2017:06:05": None,
        "2017:06:05 22:19:091": None,
        "0000:00:00 00:00:00": None,
        "9999:12:32 00:00:00": None,
        "None": None,
    }
    parsed = cleaning.parse_geotagged_photos(
        lines(*(f"id,1,2,{text}" for text in expected))
    )
    assert {row.time_text: row.taken_at for row in parsed.collect()} == expected


def test_only_decimal_literals_are_parsed_as_numbers(lines):
    accepted = {"5.": 5.0, ".5": 0.5, " +1e1\t": 10.0, "-2.5E-1": -0.25}
    rejected = [
        "",
        ".",
        "1e",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "1_0",
        "\xa01",
        "\uff11",
        "1 2",
    ]
    parsed = cleaning.parse_lines(
        lines(*(f"id,{text},2" for text in [*accepted, *rejected]))
    )
    actual = {
        row.latitude_text: row.latitude
        for row in cleaning.skip_header(parsed).collect()
    }
    assert actual == accepted | dict.fromkeys(rejected)


def test_rejected_lines_get_first_matching_reason(lines):
    reasons = {
        "": "empty",
        "  ": "field_count",
        f"id,1,2,{VALID_TIMESTAMP}, ": "field_count",
        f"id,NaN,0,{VALID_TIMESTAMP}": "bad_number",
        f"id,999,-0.0,{VALID_TIMESTAMP}": "zero_coordinate",
        f"id,90.1,2,{VALID_TIMESTAMP}": "out_of_range",
        "id,1,2,,,": "no_time",
        "id,1,2, ": "bad_time",
        f"id,-90,180,{VALID_TIMESTAMP},,": None,
    }
    actual = quality.add_reject_reason(lines(*reasons)).collect()
    assert {row.line: row.reason for row in actual} == {"header": "header", **reasons}


def test_invalid_timestamps_are_rejected_only_for_seasonal_clustering(lines):
    lines_df = lines("a,1,2,None", "b,1,2", f" c ,1,2,{VALID_TIMESTAMP}")
    photos_2d = cleaning.parse_photos_2d(lines_df).collect()
    assert sorted(row.photo_id for row in photos_2d) == [" c ", "a", "b"]
    assert {row.taken_at for row in photos_2d} == {datetime(2000, 1, 1)}
    assert [row.photo_id for row in cleaning.parse_photos_3d(lines_df).collect()] == [
        " c "
    ]


def test_disabling_range_check_accepts_any_finite_nonzero_coordinate(lines):
    texts = ["0", "-0.0", "NaN", "Infinity", "1e999", "999"]
    lines_df = lines(*(f"id,{text},2,{VALID_TIMESTAMP}" for text in texts))
    assert cleaning.parse_photos_3d(lines_df).isEmpty()
    assert cleaning.parse_photos_3d(lines_df, check_range=False).select(
        "latitude"
    ).collect() == [(999,)]
