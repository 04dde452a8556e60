"""Add edge cases to sample data: nulls, ties, duplicates, unusual text and malformed lines.

All added rows, including the corrupt ones, are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SIDS = ["ODD00000001", "ODD00000002", "ODD0000000É", "odd00000001", "ODD00000001 ", ""]
MEASURES = ["TMAX", "TMAX", "TMIN", "TMIN", "PRCP", "tmax", "TMAX ", ""]
DATES = [
    date(2016, 12, 31),
    date(1969, 12, 31),
    *(date(2016, m, 1) for m in range(1, 13)),
]
DATES += [date(2017, 1, 1), date(2017, 6, 5), date(2030, 1, 1)]
TIMES = [
    datetime(2016, 1, 31, 23) + timedelta(hours=hours)
    for hours in (0, 1, 168, 169, 9000)
]
COORDINATES = [-5.0, -0.5, 0.0, 0.0, 4.99, 5.0, 95.0, -200.0]

AREAS = ["CN9990000000001", "CN9990000000002", "CT9990000000001", "CN", ""]
SERIES = [f"LAU{area}{suffix}" for area in AREAS for suffix in ("03", "04", "06")] + [
    "03",
    "x03",
]
PERIODS = [
    "M01",
    "M02",
    "M06",
    "M10",
    "M10",
    "M11",
    "M12",
    "M13",
    "m10",
    "M1",
    "M00",
    " M10",
    "",
]
COUNTIES = ["Lake", "Red Lake", "LAKE", "Lake ", "É", "St. (A)", ""]
TITLES = [
    "Red Lake County, MN",
    "St. (A) É🌧, MN-IN",
    "Lake area_code IN",
    "x" * 999 + "LakeMN",
    "",
]

NUMBER_TEXTS = ["0", "-0", "1", "1.0", " 107 ", "+12.5", "-20", "0.5"] * 4
NUMBER_TEXTS += ["", ".", " .", "T", "NaN", "1e3", "1.", "-", "9" * 400]
INTEGER_TEXTS = ["1", " 12", "+2016", "2016", "-3"] * 4 + [
    "",
    "1.0",
    "2147483648",
    "year",
    "Day",
]
DATE_TEXTS = ["20161231", "20170101", "20160229", "15000301"] * 3 + [
    "20170229",
    " 20170101",
    "",
]


def write_edge_case_tables(sample_dir: Path, output_dir: Path, seed: int = 1) -> None:
    """Copy the tables in `sample_dir` to `output_dir`, appending edge-case rows to each."""
    for name, rows in _generate_edge_case_rows(random.Random(seed)).items():
        table = pq.read_table(sample_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(table.schema.names, r)) for r in rows], table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_cases]), output_dir / f"{name}.parquet"
        )


def _generate_edge_case_rows(rng: random.Random) -> dict[str, list[tuple]]:
    def make_rows(n, *choices):
        return [tuple(map(rng.choice, choices)) for _ in range(n)]

    def make_keyed_rows(keys, *choices):
        return [(key, *row) for key, row in zip(keys, make_rows(len(keys), *choices))]

    def with_null(values):
        return [*values, None]

    def make_lines(n, separator, *choices):
        field_limits = [None] * 30 + list(range(len(choices)))
        return [
            separator.join(row[: rng.choice(field_limits)])
            for row in make_rows(n, *choices)
        ]

    def assign_to_files(lines, *file_type):
        file_names = [f"{name}{file_type}" for name in ("a", "B", "é")]
        return [
            (file_names[i % 3], i // 3 + 1, *file_type, line)
            for i, line in enumerate(lines)
        ]

    values = with_null([-50.0, 0.0, 0.1, 100.0, 100.0, 1279.0])
    precipitation = with_null([-1.0, 0.0, 0.0, 0.0, 0.0, 0.99, 1.0])
    temperatures = with_null([-20.5, -20.0, 50.0, 107.0, 150.0])
    date_fields = [1], [0, 1, 2, 3, 364, 365, 366, 367], [1, 13], range(1999, 2003)
    coordinate_fields = [with_null(COORDINATES)] * 2
    states = ["MN", "IN", ""]
    series_ids = SERIES + [f" {series_id}  " for series_id in SERIES]
    observation_fields = (SIDS, DATE_TEXTS, MEASURES, NUMBER_TEXTS, [""])
    labor_fields = (series_ids, INTEGER_TEXTS, PERIODS, NUMBER_TEXTS)
    fixed_width_fields = [
        [f"{text:>{width}.{width}}" for text in NUMBER_TEXTS] for width in (8, 9, 6)
    ]
    county_fields = COUNTIES + [f'"{county}"' for county in COUNTIES]
    return {
        "observations": make_rows(
            3000, with_null(SIDS), with_null(DATES), with_null(MEASURES), values, TIMES
        ),
        "stations": make_keyed_rows(
            SIDS[1:],
            *coordinate_fields,
            with_null([-999.9, 0.0, 10.0]),
            with_null(["", "É "]),
        ),
        "daily_temps": make_rows(
            400,
            ["odd", "Odd", ""],
            *date_fields,
            *[precipitation] * 2,
            *[temperatures] * 3,
        ),
        "labor_areas": make_keyed_rows(
            AREAS[1:], with_null(["Red Lake County, MN", ""])
        ),
        "labor_series": make_keyed_rows(
            SERIES[:-1], with_null(AREAS), with_null(["03"]), with_null(TITLES)
        ),
        "labor_data": make_rows(
            4000,
            series_ids,
            with_null([-5, 2015, 2016]),
            with_null(PERIODS),
            values,
            TIMES,
        ),
        "zip_codes": make_rows(
            80,
            ["007"],
            *coordinate_fields,
            [None],
            with_null(states),
            with_null(COUNTIES),
        ),
        "observation_lines": assign_to_files(make_lines(900, ",", *observation_fields)),
        "station_lines": assign_to_files(
            make_lines(60, " ", SIDS[:4], *fixed_width_fields, ["MN"], ["É🌧", "N" * 40])
        ),
        "daily_lines": assign_to_files(
            make_lines(900, ",", *[INTEGER_TEXTS] * 5, *[NUMBER_TEXTS] * 5)
        ),
        "labor_lines": assign_to_files(
            make_lines(15, "\t", ["F", "area_type"], AREAS, TITLES), "area"
        )
        + assign_to_files(
            make_lines(60, "\t", series_ids, ["F"], AREAS, ["03 "], [""], [""], TITLES),
            "series",
        )
        + assign_to_files(make_lines(900, "\t", *labor_fields), "state")
        + assign_to_files(make_lines(900, "\t", *labor_fields), "county"),
        "zip_lines": assign_to_files(
            make_lines(
                90,
                ",",
                ['"007"'],
                *[NUMBER_TEXTS] * 2,
                ['"A, B"', '""'],
                states,
                county_fields,
            )
        ),
    }
