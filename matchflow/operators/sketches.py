"""Approximate and sampled summaries of matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow.operators.results import FINISHED


def approx_distinct_teams(versions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct home or away team ids per competition (HyperLogLog++, ``rsd``
    relative standard deviation); sketches merge map-side, so no team list moves."""
    sides = versions.select("competitionId", F.explode(F.array("homeTeamId", "awayTeamId")).alias("teamId"))
    return (sides.where(F.col("competitionId").isNotNull() & F.col("teamId").isNotNull())
            .groupBy("competitionId").agg(F.approx_count_distinct("teamId", rsd).alias("teams")))


def results(current: DataFrame) -> DataFrame:
    """Finished or awarded matches with both full-time sides: one row per match."""
    ft = F.col("scoreFullTime")
    return current.where(F.col("status").isin(FINISHED) & ft["home"].isNotNull() & ft["away"].isNotNull()).select(
        "matchId", "competitionId", "date", "homeTeamId", "awayTeamId",
        ft["home"].alias("home_goals"), ft["away"].alias("away_goals"))


def goal_quantiles(res: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate 50/90/99th percentiles of goals per match, per competition.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    1/accuracy of the group size) and merges summaries map-side.
    """
    goals = (F.col("home_goals") + F.col("away_goals")).cast("double")
    return (res.groupBy("competitionId")
            .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(goals, [0.5, 0.9, 0.99], accuracy).alias("q"))
            .select("competitionId", "n", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"),
                    F.col("q")[2].alias("q99")))


def stratified_sample(population: DataFrame, key: str, stratum: str, fraction: float, seed: int) -> DataFrame:
    """Exactly ``ceil(fraction * n)`` distinct rows per stratum, uniformly at random.

    Every row gets a pseudo-random number from a hash of (seed, key), so the same
    seed gives the same sample; a stratum keeps its rows with the smallest numbers.
    To keep a stratum holding most rows from sorting in one task, rows are first
    cut to those below a per-stratum threshold a few standard deviations above the
    expected k-th number; a stratum the cut leaves short takes all of its rows
    instead, so the result stays exact.
    """
    u = F.xxhash64(F.lit(seed), F.col(key)).cast("double") / F.lit(2.0 ** 64) + F.lit(0.5)
    keyed = population.select(key, stratum, u.alias("_u"))
    sizes = (population.groupBy(stratum).agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_k", F.ceil(F.col("_n") * F.lit(fraction)).cast("long"))
             .withColumn("_t", F.least(F.lit(1.0), (F.col("_k") + 3 * F.sqrt("_k") + 10) / F.col("_n"))))
    joined = keyed.join(sizes, keyed[stratum].eqNullSafe(sizes[stratum])).drop(sizes[stratum])
    candidates = joined.where(F.col("_u") < F.col("_t"))
    short = (candidates.groupBy(stratum).agg(F.count(F.lit(1)).alias("_c"))
             .join(sizes, stratum, "right")
             .where(F.coalesce(F.col("_c"), F.lit(0)) < F.col("_k")).select(stratum, F.lit(True).alias("_short")))
    flagged = joined.join(short, joined[stratum].eqNullSafe(short[stratum]), "left").drop(short[stratum])
    pool = flagged.where((F.col("_u") < F.col("_t")) | F.col("_short").eqNullSafe(True))
    w = Window.partitionBy(stratum).orderBy("_u", key)
    return (pool.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= F.col("_k"))
            .select(key, stratum))
