"""Language identification in two steps: the language family first, then the language.

Both steps are duels of linear support vector machines, one for each pair of families and
one for each pair of languages within a family, so closely related languages are told apart
by machines that saw nothing else. Features are hashed letter trigrams of the whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchflow.llm.tables import stored
from matchflow.llm.words import slices, utf8

# ISO 639-1 codes by family. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["da", "de", "en", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "it", "pt", "ro"],
    "slavic": ["bg", "cs", "hr", "pl", "ru", "sk", "sr", "uk"],
}
UNKNOWN = "und"
BITS = 12
ROWS = 128  # texts whose features are held at once (32 kB each)

LETTERS = np.arange(256, dtype=np.uint32)
LETTERS[:128] = 32
LETTERS[97:123] = np.arange(97, 123)


@dataclass
class Duel:
    """One support vector machine: a positive margin is a vote for ``one``."""

    one: str
    other: str
    weights: np.ndarray
    bias: float


@dataclass
class LanguageModel:
    families: dict[str, list[str]]
    between: list[Duel]
    within: dict[str, list[Duel]]


def features(texts: pa.Array) -> np.ndarray:
    """Square roots of the trigram shares of each text (rows x 2**BITS)."""
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    lowered = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    padded = pc.binary_join_element_wise(space, lowered, space, nothing)
    raw, offsets = utf8(padded)
    raw = LETTERS[raw]
    grams = (raw[:-2] << np.uint32(16)) | (raw[1:-1] << np.uint32(8)) | raw[2:]
    cells = ((grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)).astype(np.int64)
    size = np.maximum(np.diff(offsets) - 2, 0)
    row = np.repeat(np.arange(len(size)), np.diff(offsets))[:len(cells)]
    inside = np.arange(len(cells)) < (offsets[:-1] + size)[row]
    counts = np.bincount((row << BITS)[inside] + cells[inside], minlength=len(size) << BITS).reshape(len(size), -1)
    return np.sqrt(counts / np.maximum(size, 1)[:, None])


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", 2 << 20):
            for i in range(0, len(part), ROWS):
                rows = part.slice(i, ROWS)
                found = features(rows.column("text"))
                edges = np.arange(len(rows) + 1, dtype=np.int32) << BITS
                yield pa.record_batch([rows.column("lang"), pa.ListArray.from_arrays(pa.array(edges), pa.array(found.ravel()))],
                                      names=["lang", "values"])


def learn_languages(labelled: DataFrame, per_language: int = 400) -> LanguageModel:
    """Fit the duels on at most ``per_language`` texts of each language.

    ``labelled`` has doc_id, text and lang; rows without a language or without a letter teach
    nothing. The sample is drawn by a hash of doc_id, the same at every run; its ids are few
    enough to go to every task, so no text is shuffled for it.
    """
    ids = labelled.where("lang is not null").select("doc_id", "lang", F.xxhash64("doc_id").alias("place"))
    # Hashes are evenly spread, so the first ones of a common language lie below a bound that only
    # about twice as many ids reach: no task gets more of a language than that.
    bounds = {r["lang"]: -2.0 ** 63 + 2.0 ** 65 * per_language / r["count"] for r in ids.groupBy("lang").count().collect()}
    near = ids.where(F.col("place").cast("double") <= F.create_map(*(F.lit(x) for pair in bounds.items() for x in pair))[
        F.col("lang")]) if bounds else ids
    order = Window.partitionBy("lang").orderBy("place", "doc_id")
    chosen = (near.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= per_language)
              .select(F.col("doc_id").alias("_doc")))
    sample = stored(labelled.select("doc_id", "text", "lang").where("lang is not null and text rlike '\\\\p{L}'")
                    .join(F.broadcast(chosen), F.col("doc_id") == F.col("_doc"), "left_semi")
                    .mapInArrow(_featured, "lang string, values array<double>")
                    .select("lang", array_to_vector("values").alias("features")), "language-sample")
    languages = sorted(r["lang"] for r in sample.select("lang").distinct().collect())
    family_of = {code: family for family, codes in FAMILIES.items() for code in codes}
    families: dict[str, list[str]] = {}
    for code in languages:
        families.setdefault(family_of.get(code, code), []).append(code)

    def duel(one: str, ones: list[str], other: str, others: list[str]) -> Duel:
        rows = sample.where(F.col("lang").isin(ones + others)).select(
            "features", F.col("lang").isin(ones).cast("double").alias("label"))
        fitted = LinearSVC(maxIter=25, regParam=1e-3, standardization=False).fit(rows)
        return Duel(one, other, fitted.coefficients.toArray(), fitted.intercept)

    between = [duel(a, families[a], b, families[b]) for a, b in combinations(sorted(families), 2)]
    within = {family: [duel(a, [a], b, [b]) for a, b in combinations(codes, 2)] for family, codes in families.items()}
    return LanguageModel(families, between, within)


def _winner(names: list[str], duels: list[Duel], found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the name with most duels won (then the largest sum of margins), and the
    confidence of its weakest duel, from 0 to 1."""
    votes, weakest = np.zeros((len(found), len(names))), np.full((len(found), len(names)), np.inf)
    for duel in duels:
        margin = found @ duel.weights + duel.bias
        for name, lead in ((duel.one, margin), (duel.other, -margin)):
            i = names.index(name)
            votes[:, i] += (lead > 0) + 0.001 * np.tanh(lead)
            weakest[:, i] = np.minimum(weakest[:, i], lead)
    best = votes.argmax(axis=1)
    return best, 1 / (1 + np.exp(-3 * weakest[np.arange(len(found)), best]))


def _predict(model: LanguageModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    families = sorted(model.families)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                for i in range(0, len(part), ROWS):
                    rows = part.slice(i, ROWS)
                    names, sure = np.full(len(rows), UNKNOWN, dtype=object), np.zeros(len(rows))
                    lettered = pc.match_substring_regex(rows.column("text"), r"\pL").fill_null(False)
                    lettered = np.flatnonzero(lettered.to_numpy(zero_copy_only=False))
                    if len(lettered) and families:
                        found = features(rows.column("text").take(pa.array(lettered)))
                        family, sure_of_family = _winner(families, model.between, found)
                        for k, name in enumerate(families):
                            own = np.flatnonzero(family == k)
                            code, sure_of_code = _winner(model.families[name], model.within[name], found[own])
                            names[lettered[own]] = np.array(model.families[name], dtype=object)[code]
                            sure[lettered[own]] = np.minimum(sure_of_family[own], sure_of_code)
                    yield pa.record_batch([rows.column("doc_id"), pa.array(names, pa.string()), pa.array(sure)],
                                          names=["doc_id", "lang_pred", "score"])
    return run


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every text, from nothing but the text.

    ``lang_pred`` is a learned language, or ``und`` with score 0 where the text is null or has
    no letter. ``documents`` has doc_id and text; other columns are ignored.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _predict(model), "doc_id bigint, lang_pred string, score double")


def identify_languages(documents: DataFrame, held_out: Column) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) with a model of the labelled texts that are not held out."""
    model = learn_languages(documents.where(~F.coalesce(held_out, F.lit(False))))
    return predict_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
