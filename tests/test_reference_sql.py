"""Every job that has reference SQL returns exactly the rows of that SQL, on the
regular tables and on the small table copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import os

import pytest

from creditlake.plans import jobs
from creditlake.plans.reference_sql import reference_sql, reference_sql_names
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

# Approximate jobs: their SQL states the exact value the estimate is held against.
APPROXIMATE = {"approx_unique_borrowers"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", [n for n in reference_sql_names() if n not in APPROXIMATE])
def test_job_matches_reference_sql(spark, name, scale):
    sf_dir = data_dir(scale)
    if not os.path.isdir(sf_dir):
        pytest.skip(f"no {scale} tables")
    result = getattr(jobs, name)(spark, sf_dir)
    assert_same_rows(result, duck(sf_dir), reference_sql(name))
