"""Chat formatting of logged conversations, one rendering per conversation.

Chat logs often store a snapshot of the whole conversation after every turn. A rolling hash
of each conversation's leading turns tells which ones only begin a longer one; anti-joins drop
those, and what is left is rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Turns of a conversation that are handled together: longer ones are spread over tasks.
PART = 1000


def _blocked(turns: DataFrame) -> DataFrame:
    return turns.select(
        "conv_id", F.coalesce(F.floor(F.col("turn") / PART), F.lit(-1)).cast("bigint").alias("part"),
        "turn", "role", "text",
        # A hash passes over nulls, so it needs to be told where they are.
        F.xxhash64(F.isnull("role"), F.isnull("text"), "role", "text").alias("said"))


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """(conv_id, n, prefix, last): a hash of the first ``n`` turns for every n, and whether
    they are the whole conversation.

    Running values are taken within parts of a conversation and carried over from part to part,
    so a conversation of any length needs no single task.
    """
    said = _blocked(turns).select("conv_id", "part", "turn", "said").distinct()
    within = Window.partitionBy("conv_id", "part").orderBy("turn", "said")
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id")

    sizes = said.groupBy("conv_id", "part").agg(F.count(F.lit(1)).alias("size")).select(
        "conv_id", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("earlier"),
        F.sum("size").over(whole).alias("turns"))
    numbered = said.withColumn("nth", F.row_number().over(within)).join(sizes, ["conv_id", "part"]).select(
        "conv_id", "part", "turns", (F.col("earlier") + F.col("nth")).alias("n"),
        F.xxhash64(F.col("earlier") + F.col("nth"), "said").alias("code"))
    carried = numbered.groupBy("conv_id", "part").agg(F.bit_xor("code").alias("code")).select(
        "conv_id", "part", F.coalesce(F.bit_xor("code").over(before), F.lit(0)).alias("carried"))
    running = F.bit_xor("code").over(Window.partitionBy("conv_id", "part").orderBy("n")
                                     .rowsBetween(Window.unboundedPreceding, 0))
    return numbered.withColumn("running", running).join(carried, ["conv_id", "part"]).select(
        "conv_id", "n", F.col("running").bitwiseXOR(F.col("carried")).alias("prefix"), (F.col("n") == F.col("turns")).alias("last"))


def longest_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id) of conversations that begin no longer one; of equal ones the smallest conv_id."""
    prefixes = prefix_hashes(turns)
    begun = prefixes.where("not last").select("n", "prefix").distinct()
    return (prefixes.where("last").groupBy("n", "prefix").agg(F.min("conv_id").alias("conv_id"))
            .join(begun, ["n", "prefix"], "left_anti").select("conv_id"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, part, turns, text): the chat text of every conversation that is not a snapshot.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are taken by
    number; repeated rows count once, and different rows with one number are all kept, in a
    fixed order. Parts of 1000 turn numbers follow each other, so that joining a conversation's
    texts by part gives the whole; turns without a number come first, as part -1. Null roles are
    ``unknown``, null texts empty, and role markers within a text are dropped. Rows without
    conv_id are left out.
    """
    kept = longest_conversations(turns).withColumnRenamed("conv_id", "_conv")
    marker = r"<\|im_(start|end)\|>"
    line = F.concat(F.lit("<|im_start|>"), F.coalesce("role", F.lit("unknown")), F.lit("\n"),
                    F.regexp_replace(F.coalesce("text", F.lit("")), marker, ""), F.lit("<|im_end|>\n"))
    lines = F.array_sort(F.collect_set(F.struct("turn", "said", line.alias("line"))))
    return (_blocked(turns).join(kept, F.col("conv_id") == F.col("_conv"), "left_semi")
            .groupBy("conv_id", "part").agg(lines.alias("lines"))
            .select("conv_id", "part", F.size("lines").alias("turns"), F.array_join("lines.line", "").alias("text")))
