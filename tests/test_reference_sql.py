"""Each query with reference SQL returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from channelscope import jobs
from channelscope.reference_sql import available, reference_sql

from compare import assert_same_rows


@pytest.mark.parametrize("name", available())
def test_matches_reference_on_small_tables(spark, sf_small, name):
    assert_same_rows(getattr(jobs, name)(spark, sf_small), sf_small, reference_sql(name))


@pytest.mark.parametrize("name", available())
def test_matches_reference_on_odd_rows(spark, sf_odd, name):
    assert_same_rows(getattr(jobs, name)(spark, sf_odd), sf_odd, reference_sql(name))
