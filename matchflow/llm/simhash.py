"""Near-duplicate detection with SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints within ``max_bits`` differing bits are linked. The index has its upper nodes
spread over the cluster: fingerprints are cut into blocks of bits, and for every choice of
``max_bits`` blocks to leave out, those that agree on all remaining bits share a node, so
each linked pair meets in one node at least. Inside a node, fingerprints sorted by Gray
rank share masked bit patterns, which form the lower levels; pairs of such patterns are
compared from the top down and dropped with everything below them once their differences
add up to more than ``max_bits``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from matchflow.llm.components import connected_components
from matchflow.llm.tables import stored

SEED = 42
# With six blocks and two of them left out, a node's fingerprints differ in 22 bits at most:
# no node can hold more than four million distinct ones, however many copies there are.
BLOCKS = 6
LEVELS = [np.uint64(((1 << 64) - 1) ^ ((1 << (64 - bits)) - 1)) for bits in (8, 16, 24, 32, 40, 48, 56, 64)]
PAIRS_AT_ONCE = 1 << 21


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a text's word shingles, repeats included: a bit is set if it is set in over
    half of the shingles' XXH64 hashes. A-Z count as a-z. Texts of fewer words count as one
    shingle; without a word the fingerprint is 0."""
    words = text.lower().split()
    n = max(1, len(words) - shingle + 1) if words else 0
    if len(words) <= shingle:
        return xxh64_intdigest(b" ".join(words), SEED) if n else 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def _fingerprints(shingle: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            found = np.fromiter((fingerprint(t.as_py() or b"", shingle) for t in texts), np.uint64, len(batch))
            yield pa.record_batch([batch.column("doc_id"), pa.array(found.view(np.int64))],
                                  names=["doc_id", "bits"])
    return run


def _gray_rank(bits: np.ndarray) -> np.ndarray:
    """Place of each bit pattern in the Gray sequence, in which neighbours differ by one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits ^ (bits >> np.uint64(shift))
    return bits


def near_pairs(node: np.ndarray, bits: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i < j) of one node whose patterns differ by at most ``max_bits``, in bounded blocks.

    Rows are sorted by node and Gray rank. A level's entries are runs of rows that share the
    node and the leading bits; ``edges[k]`` holds the first row of each.
    """
    edges = [np.flatnonzero(np.append(True, node[1:] != node[:-1]))]
    for mask in LEVELS:
        lead = bits & mask
        edges.append(np.flatnonzero(np.append(True, (node[1:] != node[:-1]) | (lead[1:] != lead[:-1]))))
    children = [np.append(np.searchsorted(low, high), len(low)) for high, low in zip(edges, edges[1:])]
    top = np.arange(len(edges[0]))
    todo = [(0, top, top, np.zeros(len(top), dtype=np.int64))]
    while todo:
        level, a, b, apart = todo.pop()
        if level == len(LEVELS):
            keep = a < b
            yield edges[level][a[keep]], edges[level][b[keep]]
            continue
        kids = children[level]
        wide, tall = kids[a + 1] - kids[a], kids[b + 1] - kids[b]
        ends = np.cumsum(wide * tall)
        if ends[-1] > PAIRS_AT_ONCE and len(a) > 1:
            cut = min(max(1, int(np.searchsorted(ends, ends[-1] // 2))), len(a) - 1)
            todo += [(level, a[:cut], b[:cut], apart[:cut]), (level, a[cut:], b[cut:], apart[cut:])]
            continue
        pair = np.repeat(np.arange(len(a)), wide * tall)
        nth = np.arange(len(pair)) - (ends - wide * tall)[pair]
        left, right = kids[a[pair]] + nth // tall[pair], kids[b[pair]] + nth % tall[pair]
        keep = left <= right
        pair, left, right = pair[keep], left[keep], right[keep]
        part = LEVELS[level] ^ (LEVELS[level - 1] if level else np.uint64(0))
        rows = edges[level + 1]
        apart = apart[pair] + np.bitwise_count((bits[rows[left]] ^ bits[rows[right]]) & part)
        keep = apart <= max_bits
        if keep.any():
            todo.append((level + 1, left[keep], right[keep], apart[keep]))


def _links(max_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links that connect each node's near fingerprints: a spanning forest, never all pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            node = np.repeat(np.arange(len(members)), members.value_lengths().to_numpy(zero_copy_only=False))
            flat = members.flatten()
            bits = flat.field("bits").to_numpy().view(np.uint64)
            order = np.lexsort((_gray_rank(bits), node))
            node, bits, doc = node[order], bits[order], flat.field("doc").to_numpy()[order]
            root = np.arange(len(node))
            for a, b in near_pairs(node, bits, max_bits):
                while len(a):
                    a, b = root[a], root[b]
                    differ = a != b
                    a, b = np.minimum(a, b)[differ], np.maximum(a, b)[differ]
                    np.minimum.at(root, b, a)
                    while (root[root] != root).any():
                        root = root[root]
            far = np.flatnonzero(root != np.arange(len(root)))
            yield pa.record_batch([pa.array(doc[far]), pa.array(doc[root[far]])], names=["a", "b"])
    return run


def _nodes(max_bits: int) -> Column:
    """The index nodes of a fingerprint: (which blocks are left out, the bits that remain)."""
    edges = [round(i * 64 / BLOCKS) for i in range(BLOCKS + 1)]
    blocks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:])]
    masks = [~sum(out) for out in combinations(blocks, max_bits)]
    signed = [(m + (1 << 63)) % (1 << 64) - (1 << 63) for m in masks]
    return F.array(*(F.struct(F.lit(i).alias("table"), F.col("bits").bitwiseAND(F.lit(m)).alias("pattern"))
                     for i, m in enumerate(signed)))


def near_copies(documents: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    ``fingerprint`` has 16 lower-case hex digits; ``component_id`` is the smallest doc_id
    reachable over links of at most ``max_bits`` differing bits (0 to 3), the document itself
    included. ``documents`` has doc_id (unique, not null) and text; other columns are
    ignored. Null and empty texts have fingerprint 0 and are linked like any other. Equal
    fingerprints are joined before the search, so copies cost nothing there.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits is 0 to 3")
    prints = stored(documents.select("doc_id", "text").mapInArrow(_fingerprints(shingle), "doc_id bigint, bits bigint"),
                    "fingerprints")
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("doc"))
    links = (distinct.select("bits", "doc", F.inline(_nodes(max_bits))).groupBy("table", "pattern")
             .agg(F.collect_list(F.struct("bits", "doc")).alias("members")).where(F.size("members") > 1)
             .select("members").mapInArrow(_links(max_bits), "a bigint, b bigint"))
    groups = distinct.join(connected_components(links), F.col("doc") == F.col("node"), "left").select(
        F.col("bits").alias("_bits"), F.coalesce("component", "doc").alias("component_id"))
    return prints.join(groups, F.col("bits") == F.col("_bits")).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
