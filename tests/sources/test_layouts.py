"""Tests for the file format parsers. All input lines, including malformed ones, are synthetic."""

from datetime import date

import pytest

from tests.support import assert_same_rows, create_df
from weatherwork.sources import labor_files, weather_files
from weatherwork.sources.lines import LINE_SCHEMA


@pytest.fixture
def lines(spark):
    return lambda *texts: create_df(
        spark, LINE_SCHEMA, [("f", *line) for line in enumerate(texts, 1)]
    )


def get_rejection_reasons(parsed):
    return dict(parsed.rejected.select("line_no", "reason").collect())


def test_malformed_observation_field_does_not_affect_other_fields(lines):
    raw_df = lines(
        "S1,20170101,TMAX,100,,,E,0700",
        "S1 ,20170230,tmin, -1.5 ",
        ",20170101,,NaN",
        "   ",
        "S2",
    )
    assert_same_rows(
        weather_files.parse_observations(raw_df).records,
        [
            ("S1", date(2017, 1, 1), "TMAX", 100.0),
            ("S1 ", None, "tmin", -1.5),
            (None, date(2017, 1, 1), None, None),
            ("S2", None, None, None),
        ],
    )
    parsed = weather_files.parse_observations(raw_df, require_key=True)
    assert get_rejection_reasons(parsed) == {
        2: "unreadable date",
        3: "unreadable sid",
        5: "too few fields",
    }


def test_fixed_width_station_fields_use_character_offsets(lines):
    raw_df = lines(
        "STN0000000É  45.0000  -93.0000  250.0 MN ÑANDÚ 🌧                        END",
        "STN00000002  95.0000 -194.0000 -999.9",
        "STN00000003  46.0000  -94.0000    n/a MN NO HEIGHT",
        "STN00000004  46.0000",
        "",
    )
    parsed = weather_files.parse_stations(raw_df)
    assert_same_rows(
        parsed.records,
        [
            ("STN0000000É", 45.0, -93.0, 250.0, "ÑANDÚ 🌧".ljust(30)),
            ("STN00000002", 95.0, -194.0, -999.9, ""),
        ],
    )
    assert get_rejection_reasons(parsed) == {
        3: "unreadable elev",
        4: "unreadable lon",
        5: "unreadable lat",
    }
    assert set(
        get_rejection_reasons(
            weather_files.parse_stations(raw_df, require_elevation=False)
        )
    ) == {4, 5}


def test_days_with_missing_value_marker_are_dropped_but_not_rejected(lines):
    raw_df = lines(
        "Day,Ordinal,Month,Site,Year,Rain,Snow,Mean,High,Low",
        "2, 2 ,1,x,1990,.,T,5,11,-1,extra",
        "3,3,1,x,19x0,0.5,2,.,12,1",
        "4,4,1,x,19x0,0.5,2,6,12,1",
        "5,5,1,x,1990,0,0,.",
        "6,6,1,x,1990,0,0, .,12,1",
        "7,7,1,Dayton,1990,0,0,6,12,1",
    )
    parsed = weather_files.parse_daily_weather(raw_df)
    assert_same_rows(parsed.records, [(2, 2, 1, 1990, -1.0, -1.0, 5.0, 11.0, -1.0)])
    assert get_rejection_reasons(parsed) == {
        4: "unreadable year",
        5: "too few fields",
        6: "unreadable tave",
    }
    parsed_without_marker = weather_files.parse_daily_weather(
        raw_df, header_marker=None
    )
    assert_same_rows(parsed_without_marker.records.select("day"), [(2,), (7,)])


def test_state_records_with_any_malformed_field_are_rejected(lines):
    raw_df = lines(
        "series_id\tyear\tperiod\tvalue",
        "A03  \t2009\t M13 \t  8.0\tnote",
        "A03\t2009\tQ1\t2",
        "A03\t2009\tM01\t-",
        "A03\t2009\tMx\t1",
    )
    parsed = labor_files.parse_state_records(raw_df)
    assert_same_rows(parsed.records, [("A03", 2009, 13, 8.0), ("A03", 2009, 1, 2.0)])
    assert get_rejection_reasons(parsed) == {
        4: "unreadable value",
        5: "unreadable period",
    }
    assert_same_rows(
        labor_files.parse_release(raw_df).records, [("A03", 2009, "M13", 8.0)]
    )


def test_county_parser_trims_only_the_id(lines):
    parsed = labor_files.parse_county_records(
        lines("A03\t2016\tM10\t1", " B03 \tx\tM10 \t-")
    )
    assert_same_rows(parsed.records, [("B03", None, "M10 ", None)])


def test_empty_catalog_fields_are_counted_and_preserved(lines):
    parsed = labor_files.parse_areas(lines("area_type\tcode", "F\t 007 \t", "F\t008"))
    assert_same_rows(parsed.records, [("007", "")])
    assert get_rejection_reasons(parsed) == {3: "too few fields"}


def test_zip_code_parser_handles_quoted_commas(lines):
    raw_df = lines(
        '"zip","lat","lon","place","state","county"',
        '"00001","47.5",n/a,"Alpha, Lower","","Lake "',
        '00002,,-91,"The ""Big"" One",MN,Lake' + "," * 30_000,
        "",
        '"00003",1.5',
    )
    assert_same_rows(
        labor_files.parse_zip_codes(raw_df).records,
        [
            ("00001", 47.5, None, "Alpha, Lower", None, "Lake "),
            ("00002", None, -91.0, 'The "Big" One', "MN", "Lake"),
            ("00003", 1.5, None, None, None, None),
        ],
    )
