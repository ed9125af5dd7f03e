"""Graph and rating computations over teams and results, as iterative Spark jobs.

Each round is a join and an aggregation. State is written every round as a
Parquet table in the shared checkpoint folder and read back, which cuts the
lineage completely (a checkpointed Dataset still carries its origin plan for
statistics, and planning cost then doubles every round) and lets a lost executor
recompute one round at most. Loops run to convergence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow.session import work_dir


def _cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a table in the checkpoint folder and return a fresh scan of it."""
    path = work_dir(df.sparkSession, "state")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def team_edges(versions: DataFrame) -> DataFrame:
    """Distinct undirected links (a < b) between teams that met in any match version."""
    pairs = versions.where(F.col("homeTeamId").isNotNull() & F.col("awayTeamId").isNotNull()
                           & (F.col("homeTeamId") != F.col("awayTeamId")))
    return pairs.select(F.least("homeTeamId", "awayTeamId").alias("a"),
                        F.greatest("homeTeamId", "awayTeamId").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(teamId, component_id, size): component_id is the smallest team id of the component.

    Minimum-label propagation: every round each node takes the smallest label among
    itself and its neighbours; it stops when no label changes.
    """
    both = _cut(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    labels = _cut(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label"))
                  .withColumnRenamed("a", "node"))
    while True:
        offered = both.join(labels, both["b"] == labels["node"]).select(F.col("a").alias("node"), "label")
        new = (labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label")))
        new = _cut(new)
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias("teamId"), F.col("label").alias("component_id"),
                                               "size")


def result_weights(res: DataFrame) -> DataFrame:
    """Directed weights: the loser gives 1 to the winner, a draw 0.5 each way; pairs add up."""
    h, a = F.col("home_goals"), F.col("away_goals")
    arcs = F.array(
        F.struct(F.col("awayTeamId").alias("src"), F.col("homeTeamId").alias("dst"),
                 F.when(h > a, 1.0).when(h == a, 0.5).otherwise(0.0).alias("w")),
        F.struct(F.col("homeTeamId").alias("src"), F.col("awayTeamId").alias("dst"),
                 F.when(a > h, 1.0).when(h == a, 0.5).otherwise(0.0).alias("w")),
    )
    return (res.where(F.col("homeTeamId").isNotNull() & F.col("awayTeamId").isNotNull())
            .select(F.inline(arcs)).where(F.col("w") > 0)
            .groupBy("src", "dst").agg(F.sum("w").alias("w")))


# Largest node count whose score vector is broadcast to every task (about 16 bytes a node).
BROADCAST_NODES = 2_000_000


def pagerank(nodes: DataFrame, weights: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             steps_per_check: int = 20) -> DataFrame:
    """Weighted PageRank (node, score) with uniform teleport; scores sum to 1.

    Out-weights are normalised per node; the mass of nodes without out-weight is
    spread evenly over all nodes. Teleport and that spread add the same amount to
    every node, so the scores are proportional to the solution of
    ``y = damping * P'y + 1`` (P' the normalised links): each power step is one join
    and one aggregation with no global term, and the scores are ``y / sum(y)``.
    Iterates until the L1 change of the normalised scores over ``steps_per_check``
    steps is below ``tol``; state is materialised once per check. Between checks an
    Aitken extrapolation (per node, from three successive iterates) speeds up the
    geometric convergence; once converged, one more chunk of plain steps must also
    pass the test, so the result is the power iteration's own fixed point. The score vector
    is broadcast to the link tasks only when the node count is within
    ``BROADCAST_NODES``; beyond it the links and scores are joined by shuffle.
    """
    out = weights.groupBy("src").agg(F.sum("w").alias("out"))
    norm = _cut(weights.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p")))
    base = _cut(nodes.select("node"))
    small = base.count() <= BROADCAST_NODES

    def fit(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    def y_of(inflow_col):
        # y = 1 + damping * inflow; a node without inflow has y = 1.
        return F.lit(1.0) + F.lit(damping) * F.coalesce(inflow_col, F.lit(0.0))

    def step(state: DataFrame) -> DataFrame:
        prev = state.select(F.col("node").alias("_src"), F.col("inflow").alias("_in"))
        joined = norm.join(fit(prev), norm["src"] == prev["_src"], "left")
        return joined.groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("p") * y_of(F.col("_in"))).alias("inflow"))

    def normalised(state: DataFrame) -> DataFrame:
        y = base.join(state, "node", "left").select("node", y_of(F.col("inflow")).alias("y"))
        return y.select("node", (F.col("y") / y.agg(F.sum("y")).scalar()).alias("score"))

    def extrapolated(a: DataFrame) -> DataFrame:
        # Aitken's delta-squared step per node from three successive iterates; where the
        # second difference vanishes the latest iterate is kept.
        b = step(a)
        c = step(b)
        trio = (base.join(a.withColumnRenamed("inflow", "x0"), "node", "left")
                .join(b.withColumnRenamed("inflow", "x1"), "node", "left")
                .join(c.withColumnRenamed("inflow", "x2"), "node", "left")
                .select("node", *[F.coalesce(F.col(x), F.lit(0.0)).alias(x) for x in ("x0", "x1", "x2")]))
        second = F.col("x2") - 2 * F.col("x1") + F.col("x0")
        jump = F.col("x2") - (F.col("x2") - F.col("x1")) * (F.col("x2") - F.col("x1")) / second
        usable = (F.abs(second) > F.lit(1e-12)) & (jump >= 0)
        return trio.select("node", F.when(usable, jump).otherwise(F.col("x2")).alias("inflow"))

    inflow = _cut(base.limit(0).select("node", F.lit(0.0).alias("inflow")))
    scores = _cut(normalised(inflow))
    accelerate = True
    while True:
        new = inflow
        for _ in range(steps_per_check):
            new = step(new)
        if accelerate:
            new = extrapolated(new)
        inflow = _cut(new)
        new_scores = _cut(normalised(inflow))
        delta = (new_scores.join(scores.withColumnRenamed("score", "old"), "node")
                 .agg(F.sum(F.abs(F.col("score") - F.col("old")))).first()[0])
        scores = new_scores
        if delta is None or delta < tol:
            if not accelerate:
                break
            # Finish with plain steps only, so the stopping test sees the power iteration itself.
            accelerate = False
    return scores


def global_position(df: DataFrame, order: list) -> DataFrame:
    """Add ``position`` 1..n in ``order`` over the whole frame without gathering it in one task.

    Rows are range-partitioned in order; each partition numbers its rows, and the
    row counts of earlier partitions (one small row per partition) give the offset.
    """
    parts = df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(parts, *order).withColumn("_p", F.spark_partition_id())
    w = Window.partitionBy("_p").orderBy(*order)
    numbered = ranged.withColumn("_i", F.row_number().over(w))
    counts = numbered.groupBy("_p").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select("_p", (F.sum("_c").over(Window.orderBy("_p")) - F.col("_c")).alias("_o"))
    return (numbered.join(F.broadcast(offsets), "_p")
            .withColumn("position", (F.col("_o") + F.col("_i")).cast("int")).drop("_p", "_i", "_o"))


def elo(res: DataFrame, k: float = 20.0, start: float = 1500.0) -> DataFrame:
    """Sequential Elo ratings over results in (date, matchId) order, computed in rounds.

    A match only needs both teams' ratings just before it. Each team's matches are
    numbered in order; a round processes every match whose two teams have both
    finished all their earlier matches. Matches of one round share no team, so the
    result equals one-by-one processing; each round is a distributed join, and the
    number of rounds follows the longest chain of dependent matches, not the data size.
    Output: (teamId, rating, matches).
    """
    h, a = F.col("home_goals"), F.col("away_goals")
    games = res.where(F.col("homeTeamId").isNotNull() & F.col("awayTeamId").isNotNull()
                      & (F.col("homeTeamId") != F.col("awayTeamId"))).select(
        "matchId", "date", "homeTeamId", "awayTeamId",
        F.when(h > a, 1.0).when(h == a, 0.5).otherwise(0.0).alias("s"))
    sides = games.select("matchId", "date", F.explode(F.array("homeTeamId", "awayTeamId")).alias("team"))
    seq = sides.withColumn("idx", F.row_number().over(
        Window.partitionBy("team").orderBy("date", "matchId")) - 1)
    hs = seq.select("matchId", F.col("team").alias("homeTeamId"), F.col("idx").alias("ih"))
    aw = seq.select("matchId", F.col("team").alias("awayTeamId"), F.col("idx").alias("ia"))
    pending = _cut(games.join(hs, ["matchId", "homeTeamId"]).join(aw, ["matchId", "awayTeamId"]))
    state = _cut(seq.select("team").distinct().select("team", F.lit(start).alias("rating"),
                                                    F.lit(0).cast("long").alias("n")))
    done = 0
    while True:
        sh = state.select(F.col("team").alias("homeTeamId"), F.col("rating").alias("rh"), F.col("n").alias("ih"))
        sa = state.select(F.col("team").alias("awayTeamId"), F.col("rating").alias("ra"), F.col("n").alias("ia"))
        ready = pending.join(sh, ["homeTeamId", "ih"]).join(sa, ["awayTeamId", "ia"])
        expected = F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), (F.col("ra") - F.col("rh")) / F.lit(400.0)))
        change = ready.select("homeTeamId", "awayTeamId", (F.lit(k) * (F.col("s") - expected)).alias("d"))
        updates = change.select(F.inline(F.array(
            F.struct(F.col("homeTeamId").alias("team"), F.col("d").alias("d")),
            F.struct(F.col("awayTeamId").alias("team"), (-F.col("d")).alias("d")))))
        new_state = _cut(state.join(updates, "team", "left").select(
            "team", (F.col("rating") + F.coalesce(F.col("d"), F.lit(0.0))).alias("rating"),
            (F.col("n") + F.when(F.col("d").isNotNull(), 1).otherwise(0)).alias("n")))
        # Each processed match adds one to the count of both its teams; no change means done.
        total = new_state.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        state = new_state
        if total == done:
            break
        done = total
    return state.select(F.col("team").alias("teamId"), "rating", F.col("n").alias("matches"))
