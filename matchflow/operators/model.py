"""Match outcome model: home win, draw or away win from information known before kick-off.

Features per match come only from each team's results that kicked off strictly
earlier (a time-ranged window per team): games played, points, goals for and
against per game. A multinomial logistic regression (Spark ML, trained on the
cluster) gives probabilities, blended with the training outcome shares; the
regularisation and the blend weight are chosen on the last fifth of the training
period, and the model is used only when its log-loss gain over the shares there
exceeds two standard errors; otherwise the shares are predicted.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow.functions.dates import utc_midnight_seconds

FEATURES = ["h_n", "h_ppg", "h_gf", "h_ga", "a_n", "a_ppg", "a_gf", "a_ga", "h_new", "a_new"]


def _outcome():
    h, a = F.col("home_goals"), F.col("away_goals")
    return F.when(h > a, 0).when(h == a, 1).otherwise(2).cast("double")


def prematch_features(res: DataFrame) -> DataFrame:
    """Per result: label (0 home win, 1 draw, 2 away win), kick-off time and pre-match team form.
    A side without a team id counts as a new team."""
    kickoff = F.unix_seconds(F.expr("try_cast(date AS TIMESTAMP)"))
    games = res.withColumn("t", kickoff)
    h, a = F.col("home_goals"), F.col("away_goals")
    sides = games.select("matchId", "t", F.inline(F.array(
        F.struct(F.col("homeTeamId").alias("team"), F.lit("h").alias("side"), h.alias("gf"), a.alias("ga")),
        F.struct(F.col("awayTeamId").alias("team"), F.lit("a").alias("side"), a.alias("gf"), h.alias("ga"))))).where("team is not null")
    pts = F.when(F.col("gf") > F.col("ga"), 3).when(F.col("gf") == F.col("ga"), 1).otherwise(0)
    before = Window.partitionBy("team").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    n = F.count(F.lit(1)).over(before)
    form = sides.select(
        "matchId", "side", n.alias("n"),
        (F.sum(pts).over(before) / F.greatest(n, F.lit(1))).alias("ppg"),
        (F.sum("gf").over(before) / F.greatest(n, F.lit(1))).alias("gf_pg"),
        (F.sum("ga").over(before) / F.greatest(n, F.lit(1))).alias("ga_pg"))

    def side(s):
        f = form.where(F.col("side") == s)
        return f.select("matchId", F.col("n").cast("double").alias(f"{s}_n"),
                        F.coalesce(F.col("ppg"), F.lit(0.0)).alias(f"{s}_ppg"),
                        F.coalesce(F.col("gf_pg"), F.lit(0.0)).alias(f"{s}_gf"),
                        F.coalesce(F.col("ga_pg"), F.lit(0.0)).alias(f"{s}_ga"),
                        (F.col("n") == 0).cast("double").alias(f"{s}_new"))

    return (games.select("matchId", "date", "t", _outcome().alias("label"))
            .join(side("h"), "matchId", "left").join(side("a"), "matchId", "left").fillna(1.0, ["h_new", "a_new"]).fillna(0.0, FEATURES))


def _shares(train: DataFrame) -> list[float]:
    """Outcome shares of the training rows (a class never seen gets a tiny floor)."""
    counts = {int(r[0]): r[1] for r in train.groupBy("label").count().collect()}
    total = sum(counts.values())
    raw = [max(counts.get(i, 0) / total, 1e-9) for i in range(3)]
    return [x / sum(raw) for x in raw]


def _blended(pred: DataFrame, prior: list[float], weight: float) -> DataFrame:
    p = vector_to_array("probability")
    cols = [(F.lit(weight) * p[i] + F.lit(1.0 - weight) * F.lit(prior[i])).alias(f"p{i}") for i in range(3)]
    return pred.select("*", *cols)


def _pick(prefix: str = "p"):
    return (F.when(F.col("label") == 0, F.col(f"{prefix}0")).when(F.col("label") == 1, F.col(f"{prefix}1"))
            .otherwise(F.col(f"{prefix}2")))


def _gain(scored: DataFrame, prior: list[float]) -> tuple[float, float]:
    """Mean log-loss reduction against the shares on hold-out rows, and its standard error."""
    prior_p = (F.when(F.col("label") == 0, F.lit(prior[0])).when(F.col("label") == 1, F.lit(prior[1]))
               .otherwise(F.lit(prior[2])))
    diff = -F.log(prior_p) + F.log(F.greatest(_pick(), F.lit(1e-15)))
    row = scored.agg(F.avg(diff), F.stddev_samp(diff), F.count(F.lit(1))).first()
    if row is None or row[0] is None or not row[2]:
        return -math.inf, math.inf
    return row[0], (row[1] or 0.0) / math.sqrt(row[2])


def fit_and_score(features: DataFrame, cutoff, reg_params=(0.1, 0.01), weights=(0.0, 0.25, 0.5, 0.75, 1.0)) -> DataFrame:
    """Train on results kicked off before ``cutoff``; probabilities for results on or after it."""
    cut = utc_midnight_seconds(cutoff)
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features.fillna(0.0, FEATURES))
    train = data.where(F.col("t") < cut).persist()
    test = data.where(F.col("t") >= cut)
    if train.limit(1).count() == 0:
        prior = [1 / 3] * 3
        best = (None, 0.0)
    else:
        split = train.approxQuantile("t", [0.8], 0.001)[0]
        fit_part, hold = train.where(F.col("t") < split), train.where(F.col("t") >= split)
        prior_fit = _shares(fit_part) if fit_part.limit(1).count() else _shares(train)
        best, best_gain = (None, 0.0), 0.0
        if fit_part.limit(1).count() and hold.limit(1).count():
            for reg in reg_params:
                model = LogisticRegression(family="multinomial", regParam=reg, maxIter=100).fit(fit_part)
                scored = model.transform(hold)
                for w in weights:
                    if w == 0.0:
                        continue
                    gain, stderr = _gain(_blended(scored, prior_fit, w), prior_fit)
                    # Use the model only where it beats the shares by more than noise.
                    if gain - 2 * stderr > best_gain:
                        best, best_gain = (reg, w), gain - 2 * stderr
        prior = _shares(train)
    reg, weight = best
    if reg is None or weight == 0.0:
        out = test.select("matchId", *[F.lit(prior[i]).alias(f"p{i}") for i in range(3)])
    else:
        model = LogisticRegression(family="multinomial", regParam=reg, maxIter=100).fit(train)
        out = _blended(model.transform(test), prior, weight).select("matchId", "p0", "p1", "p2")
    total = F.col("p0") + F.col("p1") + F.col("p2")
    return out.select("matchId", (F.col("p0") / total).alias("p_home"), (F.col("p1") / total).alias("p_draw"),
                      (F.col("p2") / total).alias("p_away"))
