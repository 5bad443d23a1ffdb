"""Each analysis equals its plain-SQL statement evaluated by DuckDB."""

import pytest

from cohortlens.plans import jobs, reference_sql, reference_sql_names

from compare import assert_same_rows, duckdb_frame

NAMES = [n for n in reference_sql_names() if hasattr(jobs, n)]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_matches_reference_sql(spark, name, dataset, request):
    data_dir = request.getfixturevalue(dataset)
    got = getattr(jobs, name)(spark, data_dir)
    expected = duckdb_frame(reference_sql(name), data_dir)
    assert_same_rows(got, expected)
