"""Removal of passages whose word sequence also stands elsewhere in the corpus.

A window is ``size`` consecutive words of one document. Windows are counted by
super-k-mer partitioning: each window belongs to the smallest phrase (``PHRASE``
words, by hash) it contains, consecutive windows with the same smallest phrase travel
to that phrase's bucket as one packed string, and sorting a bucket tells which windows
occur more than once. A window is identified by 64 bits of its smallest phrase and 64
of its own word sequence.

Skew: phrases that a large share of the documents holds are ranked last, so windows
that only touch a common passage go to buckets of their own; windows lying wholly
inside one are alike, and each slice of documents sends every distinct window once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.llm.words import mix, running_minimum, slices, spans, utf8, window_hashes, word_hashes

PHRASE = 6
# At most this many common phrases are ranked last; the list goes to every task (80 kB).
COMMON_PHRASES = 10_000
LAST = np.uint64(1 << 63)
PACKED = "bucket bigint, doc_id bigint, start int, windows int, known boolean, packed binary"


def _phrases(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, phrase hashes (under 2**63) and each row's first word of a slice."""
    raw, offsets = utf8(batch.column("text"))
    starts, ends, first = spans(raw, offsets)
    words = word_hashes(raw, starts, ends)
    return words, window_hashes(words, PHRASE) >> np.uint64(1), first


def _common_in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phrases that at least one in fifty rows of a slice holds (and eight at least)."""
    for batch in batches:
        for part in slices(batch, "text"):
            _, phrases, _ = _phrases(part)
            found, counts = np.unique(phrases, return_counts=True)
            often = counts >= max(8, len(part) // 50)
            yield pa.record_batch([pa.array(found[often].astype(np.int64)), pa.array(counts[often])],
                                  names=["phrase", "n"])


def common_phrases(documents: DataFrame) -> np.ndarray:
    """Sorted hashes of the most frequent phrases. They steer only where windows are sent."""
    rows = (documents.select("text").mapInArrow(_common_in_slices, "phrase bigint, n bigint")
            .groupBy("phrase").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "phrase").limit(COMMON_PHRASES).collect())
    return np.sort(np.array([r["phrase"] for r in rows], dtype=np.uint64))


def _pack(size: int, common: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield from _pack_slice(part, size, common)
    return run


def _pack_slice(part: pa.RecordBatch, size: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    words, phrases, first = _phrases(part)
    if len(words) < size:
        return
    if len(common):
        at = np.minimum(np.searchsorted(common, phrases), len(common) - 1)
        phrases = phrases | np.where(common[at] == phrases, LAST, np.uint64(0))
    bucket = running_minimum(phrases, size - PHRASE + 1)
    hashes = window_hashes(words, size)
    row = np.repeat(np.arange(len(part)), np.diff(first))
    place = np.flatnonzero(row[:len(hashes)] == row[size - 1:])
    bucket, hashes, row, start = bucket[place], hashes[place], row[place], (place - first[row[place]])
    if not len(hashes):
        return
    # A window found again within the slice is repeated whatever other slices hold: its places
    # are reported at once, and one copy travels on to tell the others.
    _, one, group, counts = np.unique(hashes ^ mix(bucket), return_index=True, return_inverse=True,
                                      return_counts=True)
    again = counts[group] > 1
    sent = ~again
    sent[one] = True
    ids = part.column("doc_id").to_numpy(zero_copy_only=False)
    yield _runs(ids, np.zeros(len(place), np.uint64), row, start, again, None, np.flatnonzero(again))
    yield _runs(ids, bucket, row, start, again, hashes, np.flatnonzero(sent))


def _runs(ids, bucket, row, start, known, hashes, keep) -> pa.RecordBatch:
    """One output row for each run of kept consecutive windows with one bucket. Rows without
    hashes are places already known to be repeated; they are dealt out by document."""
    bucket, row, start, known = bucket[keep], row[keep], start[keep], known[keep]
    new = np.ones(len(keep), dtype=bool)
    new[1:] = ((bucket[1:] != bucket[:-1]) | (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)
               | (known[1:] != known[:-1]))
    at = np.flatnonzero(new)
    length = np.diff(np.append(at, len(keep)))
    doc = ids[row[at]].astype(np.int64)
    if hashes is None:
        key, packed = mix(doc.astype(np.uint64)), pa.nulls(len(at), pa.binary())
    else:
        key = bucket[at]
        edges = (np.append(at, len(keep)) * 8).astype(np.int32)
        packed = pa.Array.from_buffers(pa.binary(), len(at), [
            None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(hashes[keep]))])
    return pa.record_batch([pa.array(key.view(np.int64)), pa.array(doc), pa.array(start[at].astype(np.int32)),
                            pa.array(length.astype(np.int32)), pa.array(known[at]), packed],
                           names=["bucket", "doc_id", "start", "windows", "known", "packed"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of repeated windows. Rows come sorted by bucket; whole buckets are counted together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column("bucket").to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))  # the last bucket may go on in the next batch
        if cut or (held and held[-1].column("bucket")[-1].as_py() != keys[0]):
            yield _repeated(held + [batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield _repeated(held)


def _repeated(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches).combine_chunks()
    told = table.filter(pc.is_null(table["packed"]))
    table = table.filter(pc.is_valid(table["packed"]))
    length = table["windows"].to_numpy().astype(np.int64)
    row = np.repeat(np.arange(len(length)), length)
    start = np.arange(len(row)) - (np.cumsum(length) - length)[row] + table["start"].to_numpy()[row]
    bucket = table["bucket"].to_numpy().view(np.uint64)[row]
    known = table["known"].to_numpy()[row]
    packed = table["packed"].combine_chunks()
    hashes = utf8(packed)[0].view(np.uint64) if len(packed) else np.zeros(0, np.uint64)
    order = np.lexsort((hashes, bucket))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (bucket[order][1:] != bucket[order][:-1])
    group = np.cumsum(new) - 1
    counts = np.bincount(group, weights=1 + known[order]) if len(order) else np.zeros(0)
    again = np.zeros(len(order), dtype=bool)
    again[order] = counts[group] > 1
    again &= ~known  # those places were reported where they were found
    keep = np.flatnonzero(again)
    ids = table["doc_id"].to_numpy()
    fresh = np.ones(len(keep), dtype=bool)
    fresh[1:] = (row[keep][1:] != row[keep][:-1]) | (start[keep][1:] != start[keep][:-1] + 1)
    at = np.flatnonzero(fresh)
    return pa.record_batch([
        pa.array(np.concatenate([told["doc_id"].to_numpy(), ids[row[keep][at]]]).astype(np.int64)),
        pa.array(np.concatenate([told["start"].to_numpy(), start[keep][at]]).astype(np.int32)),
        pa.array(np.concatenate([told["windows"].to_numpy(), np.diff(np.append(at, len(keep)))]).astype(np.int32)),
    ], names=["doc_id", "start", "windows"])


def repeated_windows(documents: DataFrame, size: int = 35) -> DataFrame:
    """(doc_id, start, windows): runs of window starts whose word sequence also starts elsewhere.

    ``documents`` has doc_id (unique, not null) and text; other columns are ignored. Null,
    empty and short texts have no windows. ``size`` is at least ``PHRASE``.
    """
    if size < PHRASE:
        raise ValueError(f"windows have at least {PHRASE} words")
    documents = documents.select("doc_id", "text")
    packed = documents.mapInArrow(_pack(size, common_phrases(documents)), PACKED)
    return (packed.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(_count, "doc_id bigint, start int, windows int"))


def _strip(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                total, removed, kept = [], [], []
                texts = part.column("text").cast(pa.large_binary())
                for text, runs in zip(texts, part.column("runs")):
                    words = (text.as_py() or b"").split()
                    total.append(len(words))
                    runs = runs.as_py()
                    if runs:
                        edge = np.zeros(len(words) + 1, dtype=np.int64)
                        begin = np.array([r["start"] for r in runs])
                        np.add.at(edge, begin, 1)
                        np.add.at(edge, begin + [r["windows"] + size - 1 for r in runs], -1)
                        keep = np.flatnonzero(np.cumsum(edge[:-1]) == 0)
                        words = [words[i] for i in keep.tolist()]
                    removed.append(total[-1] - len(words))
                    kept.append(b" ".join(words))
                yield pa.record_batch([part.column("doc_id"), pa.array(total, pa.int64()),
                                       pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                                      names=["doc_id", "n_words", "n_removed", "text"])
    return run


def _with_runs(documents: DataFrame, size: int) -> DataFrame:
    runs = (repeated_windows(documents, size).groupBy(F.col("doc_id").alias("_doc"))
            .agg(F.collect_list(F.struct("start", "windows")).alias("runs")))
    return documents.select("doc_id", "text").join(runs, F.col("doc_id") == F.col("_doc"), "left").drop("_doc")


def remove_repeated_passages(documents: DataFrame, size: int = 35) -> DataFrame:
    """(doc_id, n_words, n_removed, text): each text without the words of repeated windows.

    Every occurrence goes, the first one too; overlapping windows of one document count as
    two places. Kept words are joined by one space. Null texts have no words and give an
    empty text. A document's runs are bounded by its own length.
    """
    return _with_runs(documents, size).mapInArrow(
        _strip(size), "doc_id bigint, n_words bigint, n_removed bigint, text string")


def passage_digests(documents: DataFrame, size: int = 35) -> DataFrame:
    """The result of :func:`remove_repeated_passages` with the SHA-256 of the text in its place."""
    return remove_repeated_passages(documents, size).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
