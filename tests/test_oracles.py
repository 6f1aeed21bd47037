"""Every job with a DuckDB oracle returns the oracle's rows (as a multiset)."""

import pytest

from compare import duckdb_views, same_rows
from tables import data_dir
from folioflow.plans import jobs
from folioflow.plans.oracle import ORACLES


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_oracle(spark, name, scale):
    folder = data_dir(scale)
    got = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    expected = duckdb_views(folder).execute(ORACLES[name]).fetchall()
    ok, message = same_rows(got, expected)
    assert ok, message
