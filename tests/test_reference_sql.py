"""Each job with reference SQL returns the same rows as DuckDB running it."""

import pytest

import compare
from feedrelay.plans import jobs, reference_sql


@pytest.fixture(scope="module")
def duck(data_root):
    return compare.duckdb_over(f"{data_root}/sf0.01")


@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
def test_matches_reference_sql(spark, data_root, duck, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.01")
    assert compare.diff(df, duck, reference_sql.QUERIES[name]) is None


@pytest.mark.parametrize("name", ["story_ingest", "scheduled_curation", "publish_all_origins"])
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    duck = compare.duckdb_over(f"{data_root}/odd")
    df = getattr(jobs, name)(spark, f"{data_root}/odd")
    assert compare.diff(df, duck, reference_sql.QUERIES[name]) is None
