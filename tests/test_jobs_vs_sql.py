"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.frames import duck_frame, same_rows, spark_frame
from trackprox.plans import duck_sql, jobs

JOBS = sorted(duck_sql.BY_JOB)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, duck, request, name, folder):
    path = request.getfixturevalue(folder)
    got = spark_frame(getattr(jobs, name)(spark, path))
    want = duck_frame(duck(path), duck_sql.BY_JOB[name])
    problem = same_rows(got, want)
    assert problem is None, f"{name} at {folder}: {problem}"
