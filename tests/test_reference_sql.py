"""Every job with a reference statement returns the same rows as DuckDB does."""

import pytest

from tests.oracle import assert_same_rows
from wardstat import jobs
from wardstat.reference_sql import reference_sql

STATEMENTS = reference_sql()
# The streams run once per weekly extract, so they are tested on a few small extracts instead.
DIRECT = sorted(name for name in STATEMENTS if hasattr(jobs, name) and not name.startswith("streaming_"))


@pytest.mark.parametrize("name", DIRECT)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, tables)
    assert_same_rows(df, tables, STATEMENTS[name])
