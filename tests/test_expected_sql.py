"""Every job with expected-result SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from compare import compare, duckdb_rows, spark_rows
from shelfcast import jobs
from shelfcast.expected_sql import EXPECTED_SQL

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_job_matches_expected_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        tables = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    result = getattr(jobs, name)(spark, tables)
    message = compare(spark_rows(result), duckdb_rows(EXPECTED_SQL[name], tables))
    assert message is None, message
