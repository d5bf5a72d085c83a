"""Tests comparing the proximity jobs with a brute-force all-pairs search on dense spatial data."""

import random

import pytest

from starloom import catalog
from starloom.operators import proximity
from starloom.plans.analytics import places
from tests.support import assert_same_rows, make_df, sql_rows, write_tables


def make_cafe_records(coordinates):
    locations = [{"latitude": lat, "longitude": lon} for lat, lon in coordinates]
    return [
        {"record_no": n, "gmap_id": f"b{n}", "category": ["Cafe"], **location}
        for n, location in enumerate(locations)
    ]


@pytest.mark.parametrize("job", [places.nearby_competitors, places.business_districts])
def test_job_matches_sql_on_spatially_skewed_data(spark, tmp_path, monkeypatch, job):
    monkeypatch.setattr(proximity, "TILE_SITES", 16)
    rng = random.Random(3)
    stddevs = [0.0002, 0.002, 0.02] * 300
    coordinates = [
        (rng.gauss(40, stddev), rng.gauss(-75, stddev)) for stddev in stddevs
    ]
    tables_dir = write_tables(
        tmp_path, business_records=make_cafe_records(coordinates + coordinates[:20])
    )
    assert_same_rows(
        job(spark, tables_dir),
        sql_rows(tables_dir, catalog.load_expected_sql(job.__name__)),
    )


@pytest.mark.parametrize("step", [1 / 1024, -1 / 1024])
def test_nearest_competitor_ties_are_broken_by_id(spark, step):
    evenly_spaced_cafes = make_cafe_records(
        [(40.0, 10 + step), (40.0, 10.0), (40.0, 10 - step)]
    )
    competitors_df = places.find_competitors(
        make_df(spark, evenly_spaced_cafes, "business_records")
    )
    assert competitors_df.filter("gmap_id = 'b1'").first().nearest_gmap_id == "b0"
