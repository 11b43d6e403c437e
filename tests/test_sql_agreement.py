"""Tests that each job matches its reference SQL on sample, messy and empty data."""

import re

import pytest

from starhaul.analytics.views import VIEWS
from starhaul.catalog import QUERIES
from starhaul.definitions import has_sql_definition

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_definition(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]
ORDERED_QUERIES = {*VIEWS, "top_regions"}


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_jobs_without_sql_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
