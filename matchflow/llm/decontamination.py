"""Finding benchmark passages in training texts by spaced-seed hashing.

A seed is the hash of six words chosen by a fixed mask; words at the mask's gaps don't
count, so a changed word there does no harm. The two masks together meet every stretch of 13
words in which up to two are replaced. Shorter items are met by four words in a row. Seeds of texts and benchmark items are joined, and
around each hit the item is laid over the text to count the words that agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.llm.tables import bind, stored

MASKS = ("11010111", "111001011")
SHORT_MASK = "1111"
STRETCH = 13
REPLACED = 2
# Benchmark seeds of up to this number (about 100 MB) are sent to every task; more are joined by shuffle.
SENT_SEEDS = 3_000_000


def word_codes(text: Column) -> Column:
    """Hashes of the words of a text: runs of letters and digits, in lower case."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _seeds(codes: Column, masks: tuple[str, ...]) -> Column:
    """For each mask, the seeds at every position."""
    def of(mask: str) -> Column:
        used = [i for i, c in enumerate(mask) if c == "1"]
        seeds = F.transform(F.sequence(F.lit(0), F.size(codes) - len(mask)),
                            lambda at: F.xxhash64(F.lit(len(mask)), *(F.get(codes, at + i) for i in used)))
        return F.when(F.size(codes) >= len(mask), seeds)
    return F.array(*map(of, masks))


def _seed_rows(coded: DataFrame, masks: tuple[str, ...] = MASKS) -> DataFrame:
    """Every seed with its position."""
    kept = [c for c in coded.columns if c != "codes"]
    return (coded.select(*kept, F.explode(_seeds(F.col("codes"), masks)).alias("seeds"))
            .select(*kept, F.posexplode("seeds").alias("at", "seed")))


def _agreement(laid: Column, item: Column) -> Column:
    """Most agreeing words in any stretch of 13 (or of the whole item, if shorter)."""
    same = F.transform(F.arrays_zip(laid.alias("a"), item.alias("b")), lambda p: F.coalesce(
        (p["a"] == p["b"]).cast("int"), F.lit(0)))
    stretch = F.least(F.size(item), F.lit(STRETCH))
    return bind(same, lambda s: F.array_max(F.transform(
        F.sequence(F.lit(1), F.size(item) - stretch + 1),
        lambda at: F.aggregate(F.slice(s, at, stretch), F.lit(0), lambda x, y: x + y))))


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, word, agreeing, stretch): benchmark items that stand in a document.

    An item counts as found where at least 11 of 13 consecutive words agree in place; ``word``
    is the document's word under the item's first (negative if the item starts before it),
    ``agreeing`` the count in the best stretch. Each document and item give one row, the
    best place. Items of fewer than 13 words must agree as a whole with at most one word
    replaced, those of fewer than eight in every word; fewer than four words are too common to
    tell. ``documents`` has
    doc_id and text, ``benchmark`` item_id and text; other columns are ignored; null and
    empty texts hold nothing.
    """
    items = stored(benchmark.select("item_id", word_codes(F.col("text")).alias("codes"))
                   .where(F.size("codes") >= len(SHORT_MASK)), "benchmark")
    short = items.where(F.size("codes") < STRETCH)
    masks, item_seeds = MASKS, _seed_rows(items)
    if not short.isEmpty():
        masks, item_seeds = (*MASKS, SHORT_MASK), item_seeds.union(_seed_rows(short, (SHORT_MASK,)))
    seeds = item_seeds.select("item_id", F.col("at").alias("item_at"), F.col("seed").alias("_seed"))
    if seeds.count() <= SENT_SEEDS:
        seeds = F.broadcast(seeds)
    coded = documents.select("doc_id", word_codes(F.col("text")).alias("codes"))
    hits = stored(_seed_rows(coded, masks).join(seeds, F.col("seed") == F.col("_seed"))
                  .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("word")).distinct()
                  .join(items.select("item_id", F.size("codes").alias("size")), "item_id")
                  .groupBy(F.col("doc_id").alias("_doc"))
                  .agg(F.collect_list(F.struct("item_id", "word", "size")).alias("hits")), "seed-hits")

    def lay(codes: Column, hit: Column) -> Column:
        under = F.transform(F.sequence(F.lit(0), hit["size"] - 1), lambda i: F.get(codes, hit["word"] + i))
        return F.struct(hit["item_id"].alias("item_id"), hit["word"].alias("word"), under.alias("laid"))

    laid = documents.select("doc_id", "text").join(hits, F.col("doc_id") == F.col("_doc")).select(
        "doc_id", F.inline(bind(word_codes(F.col("text")), lambda codes: F.transform(
            "hits", lambda hit: lay(codes, hit)))))
    stretch = F.least(F.size("codes"), F.lit(STRETCH))
    allowed = F.when(F.size("codes") >= STRETCH, REPLACED).when(F.size("codes") >= 8, 1).otherwise(0)
    found = (laid.join(items, "item_id")
             .select("doc_id", "item_id", "word", _agreement(F.col("laid"), F.col("codes")).alias("agreeing"),
                     stretch.alias("stretch"), allowed.alias("allowed"))
             .where(F.col("agreeing") >= F.col("stretch") - F.col("allowed")))
    best = F.max_by(F.struct("word", "agreeing", "stretch"), F.struct("agreeing", -F.col("word")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")
