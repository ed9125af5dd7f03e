"""Removal of lines that already stand earlier in the corpus, by winnowing.

A long line is compared by itself, shorter ones only together with their neighbours: a short
line alone, such as a heading, repeats by chance. Of every ``run`` consecutive lines the one
with the smallest hash is a fingerprint, so two places that share ``run`` lines share a
fingerprint; a long line is its own. Only where a fingerprint has several places are the runs
around it compared; overlapping equal runs extend a match both ways.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.llm.tables import bind, stored

# A line is long from so many words, or so many characters where words have no spaces between them.
LONG_WORDS = 35
LONG_CHARACTERS = 200


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _is_long(line: Column) -> Column:
    return (F.length(line) >= LONG_CHARACTERS) | (
        (F.length(line) >= 2 * LONG_WORDS - 1) & (F.size(F.split(line, r"\s+", LONG_WORDS)) == LONG_WORDS))


def _runs(documents: DataFrame, run: int) -> DataFrame:
    """Every long line, and every ``run`` consecutive non-blank lines with a short one among them:
    the first line number, the numbers of the lines it decides on (a long line decides on
    itself alone), a hash of all lines, and their fingerprint with its line number."""
    marked = F.transform(_lines(F.col("text")), lambda line, at: bind(F.trim(line), lambda line: F.struct(
        at.alias("at"), F.when(line != "", F.xxhash64(line)).alias("code"), _is_long(line).alias("long"))))
    lines = documents.select("doc_id", F.filter(marked, lambda x: x["code"].isNotNull()).alias("lines"))

    def window(part: Column, places: Column) -> Column:
        return F.struct(
            part[0]["at"].alias("at"), places["at"].alias("places"), F.xxhash64(part["code"]).alias("code"),
            F.array_min(F.transform(part, lambda x: F.struct(x["code"], x["at"]))).alias("print"))

    def at_line(line: Column, i: Column) -> Column:
        """The runs that begin at a line."""
        alone = F.when(line["long"], bind(F.array(line), lambda part: window(part, part)))
        several = F.when(i + run <= F.size("lines"), bind(F.slice("lines", i + 1, run), lambda part: window(
            part, F.filter(part, lambda x: ~x["long"]))))
        return F.array(alone, several)

    runs = F.filter(F.flatten(F.transform("lines", at_line)), lambda r: F.size(r["places"]) > 0)
    return lines.select("doc_id", F.inline(runs)).select(
        "doc_id", "at", "places", "code", F.col("print.code").alias("print"), F.col("print.at").alias("print_at"))


def repeated_lines(documents: DataFrame, run: int = 2) -> DataFrame:
    """(doc_id, removed): sorted numbers (from 0) of the lines to delete.

    The first of several equal runs, by doc_id and place, is kept, except for long lines in it
    that stand still earlier.
    """
    runs = stored(_runs(documents, run), "line-runs")
    place = F.struct("doc_id", "print_at")
    prints = (runs.groupBy(F.col("print").alias("_print")).agg(F.min(place).alias("a"), F.max(place).alias("b"))
              .where("a <> b").select("_print"))
    candidates = runs.join(prints, F.col("print") == F.col("_print"), "left_semi")
    place = F.struct("doc_id", "at")
    first = (candidates.groupBy(F.col("code").alias("_code")).agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .where("first <> last").select("_code", "first"))
    return (candidates.join(first, F.col("code") == F.col("_code"))
            .select("doc_id", F.explode("places").alias("line"), (place == F.col("first")).alias("kept"))
            .groupBy("doc_id", "line").agg(F.bool_or("kept").alias("kept")).where("not kept")
            .groupBy("doc_id").agg(F.array_sort(F.collect_list("line")).alias("removed")))


def remove_repeated_lines(documents: DataFrame, run: int = 2) -> DataFrame:
    """The documents, their texts without lines of runs seen earlier, with n_lines and n_removed.

    A line of at least 35 words or 200 characters goes if it stands earlier, in a document with
    a smaller doc_id or further up in the same one. A shorter line goes if it belongs to ``run``
    consecutive lines that stand earlier, and to no run whose first place this is. Lines are compared without outer spaces; blank lines are passed over and stay.
    ``documents`` has doc_id (unique, not null) and text; other columns come back unchanged,
    except that earlier columns n_lines and n_removed are replaced. Null and empty texts come
    back as they are, with one line.
    """
    removed = stored(repeated_lines(documents.select("doc_id", "text"), run), "repeated-lines")
    rows = documents.select(F.struct(*documents.columns).alias("document"))

    def rest(lines: Column) -> Column:
        """The stretches between removed lines, joined."""
        edges = F.concat(F.array(F.lit(-1)), F.col("removed"), F.array(F.size(lines)))
        return bind(edges, lambda e: F.array_join(F.flatten(F.transform(
            F.sequence(F.lit(0), F.size("removed")),
            lambda i: F.slice(lines, F.get(e, i) + 2, F.get(e, i + 1) - F.get(e, i) - 1))), "\n"))

    text = F.col("document.text")
    # What is removed grows with the corpus: a merge join at every size, never a broadcast.
    return (rows.join(removed.hint("merge"), F.col("document.doc_id") == F.col("doc_id"), "left")
            .select(F.col("document")
                    .withField("text", F.when(F.col("removed").isNull(), text).otherwise(bind(_lines(text), rest)))
                    .withField("n_lines", F.size(_lines(text)).cast("bigint"))
                    .withField("n_removed", F.coalesce(F.size("removed"), F.lit(0)).cast("bigint")).alias("document"))
            .select("document.*"))
