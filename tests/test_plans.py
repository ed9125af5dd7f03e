"""Physical plans: pushdown, pruning, one parse per body, no Python and no cartesian product."""

import contextlib
import io
import os

import pytest

from matchflow.plans import formatted as fmt
from matchflow.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def plan_read_schema(df) -> str:
    """The ReadSchema of the response-table scan in the formatted plan."""
    lines = [line for line in formatted_plan(df).splitlines() if line.startswith("ReadSchema:")]
    return lines[0] if lines else ""


@pytest.fixture(scope="module")
def src(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_flagship_plan(spark, src):
    plan = _plan(jobs.competition_summary(spark, src, "2025-10-26"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    pushed = [line for line in formatted_plan(jobs.competition_summary(spark, src, "2025-10-26")).splitlines()
              if line.startswith("PushedFilters:")]
    assert pushed and all("GreaterThanOrEqual(snapshot_date,2025-10-26)" in line
                          and "LessThanOrEqual(snapshot_date,2025-10-26)" in line for line in pushed)


def test_dated_read_pushes_the_date_and_prunes_columns(spark, src):
    df = fmt.formatted_matches(spark, src, "2025-10-26")
    scan = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
            if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan, "no parquet scan"
    text = " ".join(scan)
    assert "GreaterThanOrEqual(snapshot_date" in text.replace(" ", "")
    read_schema = plan_read_schema(df)
    assert "error" not in read_schema and "body" in read_schema


def test_each_body_is_parsed_once(spark, src):
    plan = _plan(fmt.formatted_matches(spark, src, "2025-10-26"))
    # The typed decode appears once; the schema-free syntax check only for flagged rows.
    assert plan.count("from_json(StructField(competition") == 1


def test_formatting_adds_no_shuffle_beyond_slot_selection(spark, src):
    plan = _plan(fmt.formatted_matches(spark, src, "2025-10-26"))
    assert plan.count("Exchange hashpartitioning") <= 1
