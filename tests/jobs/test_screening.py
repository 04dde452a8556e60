"""Tests for outlier detection on days with a large number of reporting stations."""

import random
from datetime import date, datetime

import pytest

from tests.support import assert_matches_sql
from weatherwork.operators import neighbours
from weatherwork.queries import nearby


@pytest.mark.parametrize(
    ("degrees", "tile_rows"),
    [(40, None), (40, 3_000), (0, 1_000)],
    ids=["one tile", "quartered", "one position"],
)
def test_screening_matches_sql_on_high_volume_day(
    spark, stored, tmp_path, monkeypatch, degrees, tile_rows
):
    if tile_rows:
        monkeypatch.setattr(neighbours, "TILE_ROWS", tile_rows)
    rng = random.Random(1)
    received_at = datetime(2017, 2, 1)
    sids = [f"s{n}" for n in range(2_100)]
    stations = [
        (sid, *(rng.randint(0, 2 * degrees) / 2 for _ in range(2))) for sid in sids
    ]
    observation_keys = [(sid, 1, "TMAX") for sid in [*sids, "unlisted"]]
    observation_keys += [
        (sid, 2, measure) for sid in sids[::3] for measure in ("TMAX", "TMIN")
    ]
    stored("stations", stations)
    stored(
        "observations",
        [
            (sid, date(2017, 1, day), measure, float(rng.randint(0, 300)), received_at)
            for sid, day, measure in observation_keys
        ],
    )
    screened_df = nearby.screen_temperature_readings(spark, str(tmp_path))
    assert_matches_sql(screened_df, nearby.SCREEN_TEMPERATURE_READINGS_SQL, tmp_path)
