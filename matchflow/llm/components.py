"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): every linked node with the smallest node reachable from it.

    ``links`` has the columns a and b (comparable ids; self-links and nulls are ignored).
    Each round points a node's larger neighbours, then its smaller ones, at the smallest
    id nearby, until only stars around component minima are left: a number of rounds that
    grows with the logarithm of the chain length. A round is written to the shared
    checkpoint folder. No step gathers a node's neighbours in one place: minima are
    combined before the shuffle, and the joins are ones whose hot keys can be split.
    """
    stars = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    seen = None
    while True:
        mark = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == seen or not mark[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = mark
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        large = (both.join(nearest, both["a"] == nearest["node"]).where("b > a")
                 .select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct())
        nearest = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        small = (large.join(nearest, large["a"] == nearest["node"])
                 .select(F.inline(F.array(F.struct(F.col("a"), F.col("low").alias("b")),
                                          F.struct(F.col("b").alias("a"), F.col("low").alias("b")))))
                 .where("a <> b").distinct())
        stars = stored(small, "links")
