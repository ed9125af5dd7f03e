"""Byte-level BPE: whole texts to token ids and back.

Texts are cut by the tokenizer's pattern, and each distinct piece of the corpus is encoded once:
Spark's higher-order functions fold it, always merging the neighbours whose union has the lowest
rank, with the ranks as a literal map. Decoding joins the bytes of the tokens.

Texts are kept in bundles as numbers of their pieces. The pieces of a bundle go to parts by their
hash, each part encodes what differs, and answers every bundle; no list of all pieces exists.
"""

from __future__ import annotations

import base64
import json
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.llm.cells import restored, squeezed
from matchflow.llm.tables import Successive, bind, stored
from matchflow.llm.words import slices, utf8, word_hashes

# How the vocabulary's tokenizer cuts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BUNDLE = 16 << 20   # bytes of text that share one list of pieces
PART = 1 << 18      # pieces of all bundles, about, that one part encodes
TOGETHER = 1 << 18  # pieces whose ids are put together at once
BUCKETS = 1 << 14


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a vocabulary file: on each line a token in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _rank_map(ranks: dict[bytes, int]) -> Column:
    """The ranks by hex text as a literal. Spark looks through a map from its start, so they are
    spread over many small maps by checksum."""
    maps: list[dict[str, int]] = [{} for _ in range(BUCKETS)]
    for token, rank in ranks.items():
        text = token.hex().upper()
        maps[zlib.crc32(text.encode()) % BUCKETS][text] = rank
    return F.from_json(F.lit(json.dumps(maps)), "array<map<string,int>>")


def encode_pieces(pieces: Column, ranks: dict[bytes, int]) -> Column:
    """The token ids of each text of an array, every text merged as a whole."""

    def encoded(table: Column) -> Column:
        def rank(token: Column) -> Column:
            return table[F.crc32(token) % BUCKETS][token]

        def begun(tokens: Column) -> Column:
            n = F.size(tokens) - 1
            return F.struct(tokens.alias("tokens"), F.zip_with(
                F.slice(tokens, 1, n), F.slice(tokens, 2, n), lambda a, b: rank(F.concat(a, b))).alias("ranks"))

        def merged(s: Column, i: Column) -> Column:
            """The tokens i and i+1 (from 1) made one, with the ranks of its unions to both sides."""
            return bind(F.concat(s["tokens"][i - 1], s["tokens"][i]), lambda both: F.struct(
                F.concat(F.slice(s["tokens"], 1, i - 1), F.array(both), F.slice(s["tokens"], i + 2, F.size(s["tokens"]))).alias("tokens"),
                F.concat(F.slice(s["ranks"], 1, i - 2), F.array(
                    rank(F.concat(s["tokens"][i - 2], both)), rank(F.concat(both, s["tokens"][i + 1]))),
                    F.slice(s["ranks"], i + 2, F.size(s["ranks"]))).alias("ranks")))

        def step(s: Column, _: Column) -> Column:
            return bind(F.array_min(s["ranks"]), lambda least: F.when(least.isNull(), s).otherwise(
                bind(F.array_position(s["ranks"], least).cast("int"), lambda i: merged(s, i))))

        def fold(piece: Column) -> Column:
            edge = F.array(F.lit("-"))  # stands in no token, so nothing merges across the ends
            tokens = F.concat(edge, F.regexp_extract_all(F.hex(piece), F.lit("(..)"), F.lit(1)), edge)
            return F.aggregate(F.sequence(F.lit(2), F.greatest(F.octet_length(piece), F.lit(2))), bind(tokens, begun), step,
                               lambda s: F.transform(F.slice(s["tokens"], 2, F.size(s["tokens"]) - 2), rank))

        return F.transform(pieces, lambda piece: bind(rank(F.hex(piece)), lambda whole: F.when(
            whole.isNotNull(), F.array(whole)).otherwise(fold(piece))))

    return bind(_rank_map(ranks), encoded)


class _Numbers(dict):
    """Numbers pieces in the order they are first seen."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number


def _by_frequency(codes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``n`` pieces from the most frequent on, and ``codes`` as places in it. Most codes
    are then small, which packs them into fewer bytes."""
    order = np.argsort(-np.bincount(codes, minlength=n), kind="stable")
    place = np.empty(n, np.uint32)
    place[order] = np.arange(n, dtype=np.uint32)
    return order, place[codes]


def _bundled(pattern: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, bundle = regex.compile(pattern).findall, TaskContext.get().partitionId() << 33
        for batch in batches:
            size = batch.column("text").nbytes
            for part in slices(batch, "text", size // max(1, round(size / BUNDLE)) + 1):
                numbers, codes, edges = _Numbers(), array("I"), [0]
                for text in part.column("text"):
                    codes.extend(map(numbers.__getitem__, cut(text.as_py() or "")))
                    edges.append(len(codes))
                order, places = _by_frequency(np.frombuffer(codes, np.uint32), len(numbers))
                lists = (part.column("doc_id"), pa.array(edges, pa.int64()), pa.array(numbers, pa.string()).take(pa.array(order)))
                yield pa.record_batch([
                    pa.array([bundle]), *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists),
                    pa.array([squeezed(places)])], names=["bundle", "docs", "edges", "pieces", "codes"])
                bundle += 1
    return run


def _dealt(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The pieces of each bundle by part, with the steps between their numbers there, which ascend."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                pieces = batch.column("pieces")[i].values
                raw, edges = utf8(pieces)
                part = (word_hashes(raw, edges[:-1], edges[1:]) % np.uint64(parts)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                filled, begin = np.unique(part[order], return_index=True)
                ends = np.append(begin[1:], len(order))
                yield pa.record_batch([
                    pa.array([batch.column("bundle")[i].as_py()] * len(filled), pa.int64()), pa.array(filled),
                    pa.array([squeezed(np.diff(order[a:b], prepend=0).astype(np.uint32)) for a, b in zip(begin, ends)], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.append(begin, len(order)).astype(np.int32)), pieces.take(pa.array(order)))],
                    names=["bundle", "part", "places", "pieces"])
    return run


def _distinct(cells: pa.Table) -> pa.Table:
    """One row for a part: its distinct pieces, and which of them every cell has."""
    coded = cells.column("pieces").combine_chunks().flatten().dictionary_encode()
    sizes = np.diff(cells.column("pieces").combine_chunks().offsets.to_numpy())
    lists = (cells.column("bundle").combine_chunks(), pa.array(sizes), cells.column("places").combine_chunks(), coded.dictionary)
    bundles, sizes, places, pieces = (pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists)
    return pa.table({"bundles": bundles, "sizes": sizes, "places": places,
                     "which": pa.array([squeezed(coded.indices.to_numpy().astype(np.uint32))]), "pieces": pieces})


def _answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of every cell's pieces."""
    for batch in batches:
        for i in range(len(batch)):
            bundles, sizes, places, ids = (batch.column(c)[i].values for c in ("bundles", "sizes", "places", "ids"))
            edges = np.append(0, np.cumsum(sizes.to_numpy()))
            which = pa.array(restored(batch.column("which")[i].as_buffer(), int(edges[-1])))
            for k in range(len(bundles)):
                own = ids.take(which[edges[k]:edges[k + 1]])
                n, found = np.diff(own.offsets.to_numpy()), own.flatten().to_numpy()
                yield pa.record_batch([bundles[k:k + 1], places[k:k + 1], pa.array([len(n)]), pa.array([len(found)]),
                                       pa.array([squeezed(n.astype(np.uint32))]), pa.array([squeezed(found.astype(np.uint32))])],
                                      names=["bundle", "places", "pieces", "tokens", "lengths", "ids"])


def _assembled(bundles: pa.Table, cells: pa.Table) -> pa.Table:
    """The ids of a bundle's texts."""
    docs, edges = bundles.column("docs")[0].values, bundles.column("edges")[0].values.to_numpy()
    codes = restored(bundles.column("codes")[0].as_buffer(), int(edges[-1]))
    read = [[restored(cells.column(c)[i].as_buffer(), cells.column(n)[i].as_py()) for i in range(len(cells))]
            for c, n in (("places", "pieces"), ("lengths", "pieces"), ("ids", "tokens"))]
    read[0] = [np.cumsum(steps, dtype=np.uint32) for steps in read[0]]
    places, lengths, ids = (np.concatenate([np.zeros(0, np.uint32), *x]) for x in read)
    size, begin = np.zeros(len(places), np.int64), np.zeros(len(places), np.int64)
    size[places], begin[places] = lengths, np.cumsum(lengths, dtype=np.int64) - lengths
    out, row = [], 0
    while row < len(docs):
        end = max(row + 1, int(np.searchsorted(edges, edges[row] + TOGETHER, side="right")) - 1)
        own = codes[edges[row]:edges[end]]
        ends = np.append(0, np.cumsum(size[own]))
        tokens = ids[np.arange(ends[-1]) + np.repeat(begin[own] - ends[:-1], size[own])].astype("<u4")
        offsets = ends[edges[row:end + 1] - edges[row]]
        out.append(pa.record_batch([docs[row:end], pa.array(np.diff(offsets)), pa.Array.from_buffers(
            pa.large_binary(), end - row, [None, pa.py_buffer(offsets * 4), pa.py_buffer(tokens)]).cast(pa.binary())],
            names=["doc_id", "n_tokens", "ids"]))
        row = end
    return pa.Table.from_batches(out)


def encode_texts(documents: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """(doc_id, n_tokens, ids): every whole text as token ids, packed as little-endian 32-bit numbers.

    ``documents`` has doc_id and text; other columns are ignored. ``ranks`` must hold every single
    byte. A null or empty text has no tokens, a repeated doc_id gives a row each time, and text that
    looks like a special token is ordinary text. A text is held in memory as a list of its pieces;
    one piece of n bytes without a cut takes time with the square of n.
    """
    tables = Successive("text-pieces")
    bundles = tables.store(documents.select("doc_id", "text").mapInArrow(
        _bundled(pattern), "bundle bigint, docs array<bigint>, edges array<bigint>, pieces array<string>, codes binary"))
    parts = max(1, round((bundles.agg(F.sum(F.size("pieces"))).first()[0] or 0) / PART))
    distinct = bundles.select("bundle", "pieces").mapInArrow(
        _dealt(parts), "bundle bigint, part int, places binary, pieces array<string>").groupBy("part").applyInArrow(
        _distinct, "bundles array<bigint>, sizes array<int>, places array<binary>, which binary, pieces array<string>")
    encoded = stored(distinct.select("bundles", "sizes", "places", "which", encode_pieces(F.col("pieces"), ranks).alias("ids"))
                     .mapInArrow(_answered, "bundle bigint, places binary, pieces bigint, tokens bigint, lengths binary, ids binary"),
                     "piece-ids")
    return tables.store(bundles.drop("pieces")).groupBy("bundle").cogroup(encoded.groupBy("bundle")).applyInArrow(
        _assembled, "doc_id bigint, n_tokens bigint, ids binary")


def decode_texts(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` (doc_id, n_tokens, ids) with the bytes that the ids stand for, as ``decoded``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: piece for piece, rank in ranks.items()}
        for batch in batches:
            for part in slices(batch, "ids", 1 << 20):
                decoded = [b"".join(map(token.__getitem__, np.frombuffer(ids.as_buffer(), "<u4").tolist())) for ids in part.column("ids")]
                yield pa.record_batch([*part.columns, pa.array(decoded, pa.binary())], names=[*part.schema.names, "decoded"])

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(run, "doc_id bigint, n_tokens bigint, ids binary, decoded binary")
