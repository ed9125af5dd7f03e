"""Packing of tokenized documents into training windows of several context sizes.

Full windows are cut from long documents. What remains of each document is routed to the
smallest context size that holds it, and every size is packed from the largest down: a
document opens a window of its size, the gap is filled with the longest waiting documents
of shorter sizes that fit, and the last tokens with a cut from one of them. Windows are so
filled to the brim; only the last one of a partition is not. Windows of one size are
gathered into steps that all hold the same number of tokens.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from matchflow.llm.tokens import TextEncoder
from matchflow.llm.words import slices

SIZES = (256, 512, 1024, 2048)
STEP_TOKENS = 1 << 16
END = 1

PIECES = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
          "context int, step_id bigint, ids binary")


class Packer:
    """Packs the documents of one partition. Pieces are (length, number, doc_id, start, doc_tokens, ids)."""

    def __init__(self, partition: int, sizes: tuple[int, ...] = SIZES, step_tokens: int = STEP_TOKENS) -> None:
        self.sizes, self.step_tokens = sizes, step_tokens
        self.first, self.windows, self.steps, self.numbered = partition << 33, 0, 0, 0
        self.open_steps: dict[int, tuple[int, int]] = {}
        self.waiting: list[tuple] = []
        self.rows: list[tuple] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        size, top = len(ids), self.sizes[-1]
        full = size - size % top
        for start in range(0, full, top):
            self._emit([(top, 0, doc_id, start, size, ids[start:start + top])], top)
        if size > full:
            self._wait(doc_id, full, size, ids[full:])

    def _wait(self, doc_id: int, start: int, doc_tokens: int, ids: np.ndarray) -> None:
        self.numbered += 1  # equal lengths are told apart by age
        insort(self.waiting, (len(ids), self.numbered, doc_id, start, doc_tokens, ids))

    def pack(self) -> None:
        """Fill windows, largest documents first, until the waiting ones can't fill another."""
        held = sum(piece[0] for piece in self.waiting)
        while self.waiting:
            size = self.sizes[bisect_left(self.sizes, self.waiting[-1][0])]
            if held < size:
                break
            window, gap = [], size
            while gap:
                at = bisect_right(self.waiting, gap, key=lambda piece: piece[0]) - 1
                if at >= 0:
                    window.append(self.waiting.pop(at))
                else:  # all are longer than the gap: cut the shortest
                    _, number, doc_id, start, total, ids = self.waiting.pop(0)
                    window.append((gap, number, doc_id, start, total, ids[:gap]))
                    self._wait(doc_id, start + gap, total, ids[gap:])
                gap -= window[-1][0]
            held -= size
            self._emit(window, size)

    def finish(self) -> None:
        """Put what is left into one window, the only one with padding."""
        self.pack()
        if self.waiting:
            self._emit(self.waiting[::-1], self.sizes[-1])
            self.waiting = []

    def _emit(self, window: list[tuple], size: int) -> None:
        step, free = self.open_steps.get(size, (0, 0))
        if not free:
            step, free = self.first + self.steps, max(1, self.step_tokens // size)
            self.steps += 1
        self.open_steps[size] = step, free - 1
        offset = 0
        for length, _, doc_id, start, total, ids in window:
            self.rows.append((doc_id, start, length, total, self.first + self.windows, offset, size, step, ids.tobytes()))
            offset += length
        self.windows += 1

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * 9
        self.rows = []
        kinds = [pa.int64()] * 6 + [pa.int32(), pa.int64(), pa.binary()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)],
                               names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "context",
                                      "step_id", "ids"])


def _pack(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = TextEncoder(model.value), Packer(TaskContext.get().partitionId())
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                ids, edges = encoder.encode(part.column("text").fill_null("").to_pylist())
                for i, doc_id in enumerate(part.column("doc_id").to_pylist()):
                    packer.add(doc_id, np.append(ids[edges[i]:edges[i + 1]], np.uint32(END)))
                packer.pack()
                yield packer.take()
        packer.finish()
        yield packer.take()
    return run


def pack_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Pack every document, followed by the end id 1, into windows of 256 to 2048 tokens.

    Returns one row per piece: doc_id, start (ids of its document before it), length,
    doc_tokens, sequence_id, offset in that sequence, context (the window's size), step_id and
    ids (little-endian unsigned 32-bit). ``documents`` has doc_id and text; other columns are
    ignored; a null or empty text is its end id alone. Each partition is packed where it is
    read, without a shuffle, and at most one window of it has padding.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = documents.sparkSession.sparkContext.broadcast(f.read())
    return documents.select("doc_id", "text").mapInArrow(_pack(model), PIECES)
