"""Every query with a SQL definition agrees with DuckDB over the same tables."""

import os

import pytest

from matchflow.plans import jobs
from matchflow.plans.sql_definitions import DEFINITIONS
from oracle import assert_same

SLOW = {"backfill_snapshots", "summary_daily_delta", "land_keyed", "extract_and_land"}


@pytest.mark.parametrize("name", sorted(DEFINITIONS))
def test_odd_tables(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_same(df, odd_dir, DEFINITIONS[name])


@pytest.mark.parametrize("name", sorted(set(DEFINITIONS) - SLOW))
def test_smallest_scale(spark, data_dir, name):
    src = os.path.join(data_dir, "sf0.001")
    df = getattr(jobs, name)(spark, src)
    assert_same(df, src, DEFINITIONS[name])
