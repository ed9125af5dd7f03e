"""The daily pipeline: validation, input checks, reruns, backfill laws and publishing."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from matchflow.plans import jobs
from matchflow.sinks import lake


@pytest.fixture(scope="module")
def src(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _dates(spark, src, n):
    rows = (spark.read.parquet(f"{src}/match_responses.parquet").select("snapshot_date").distinct()
            .orderBy("snapshot_date").limit(n).collect())
    return [r[0] for r in rows]


def _copy_without(spark, src, target, lost):
    """The response tables of ``src`` without the match responses that ``lost`` names."""
    for table in ("competition_responses", "team_responses", "catalogue_responses", "match_responses"):
        df = spark.read.parquet(f"{src}/{table}.parquet")
        (df.where(~lost) if table == "match_responses" else df).write.parquet(f"{target}/{table}.parquet")
    return target


def test_backfill_follows_its_inputs_in_a_kept_lake(spark, src, scratch_dir):
    d1, d2 = _dates(spark, src, 2)
    root = os.path.join(scratch_dir, "lake")
    full = {tuple(r) for r in jobs.backfill_snapshots(spark, src, d1, d2, lake=root).collect()}
    trimmed = _copy_without(spark, src, os.path.join(scratch_dir, "trimmed"), F.col("snapshot_date") == F.lit(d2))
    left = {tuple(r) for r in jobs.backfill_snapshots(spark, trimmed, d1, d2, lake=root).collect()}
    assert left == {r for r in full if r[0] == d1}
    # The responses of the second date land after all.
    assert {tuple(r) for r in jobs.backfill_snapshots(spark, src, d1, d2, lake=root).collect()} == full


def test_outcome_model_probabilities(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    out = jobs.outcome_model(spark, src)
    rows = out.collect()
    assert rows
    for r in rows:
        assert all(0.0 <= p <= 1.0 for p in (r.p_home, r.p_draw, r.p_away))
        assert abs(r.p_home + r.p_draw + r.p_away - 1.0) < 1e-6
    res = jobs._results(spark, src)
    test = res.where(F.expr("try_cast(date AS TIMESTAMP)") >= F.lit("2025-10-01").cast("timestamp"))
    train = res.where(F.expr("try_cast(date AS TIMESTAMP)") < F.lit("2025-10-01").cast("timestamp"))
    label = F.when(F.col("home_goals") > F.col("away_goals"), 0).when(
        F.col("home_goals") == F.col("away_goals"), 1).otherwise(2)
    shares = {r[0]: r[1] for r in train.groupBy(label).count().collect()}
    total = sum(shares.values())
    import math

    joined = test.select("matchId", label.alias("y")).join(out, "matchId").collect()
    model_loss = sum(-math.log(max([r.p_home, r.p_draw, r.p_away][r.y], 1e-15)) for r in joined) / len(joined)
    prior_loss = sum(-math.log(max(shares.get(r.y, 0) / total, 1e-15)) for r in joined) / len(joined)
    assert model_loss <= prior_loss + 1e-9
