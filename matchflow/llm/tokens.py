"""Token ids of many texts, encoding each distinct piece of text once.

A byte-level tokenizer never merges across the places where white space meets a word. Texts
are cut there, each new piece is encoded by the tokenizer, and its ids are looked up after.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import islice

import numpy as np
from tokenizers import Tokenizer

# A word with one leading space, or white space up to the last character before a word. The
# four separator control characters are no white space to the tokenizer.
PIECE = re.compile(r" ?[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]+")
MOST_PIECES = 200_000
KEPT_PIECES = 100_000  # of these, the first seen (mostly the common ones) outlast a clearing
TOGETHER = 64  # new pieces encoded in one string, a special token between them


class _Pieces(dict):
    """Numbers pieces in the order they are first seen and lists the new ones."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self.new.append(piece)
        self[piece] = number = len(self)
        return number


@lru_cache(maxsize=1)
def _tokenizer(model: str) -> Tokenizer:
    """The tokenizer of a file's content, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    return Tokenizer.from_str(model)


class TextEncoder:
    """Encodes texts with the tokenizer whose file content is ``model``. Pieces seen are kept as
    long as the encoder is, up to a limit."""

    def __init__(self, model: str) -> None:
        self.tokenizer = _tokenizer(model)
        self.special = {t.content: number for number, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.pieces, self.ids, self.sizes = _Pieces(), [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]

    def _forget(self) -> None:
        kept = _Pieces()
        kept.update(islice(self.pieces.items(), KEPT_PIECES))
        self.pieces, self.sizes = kept, [self.sizes[0][:KEPT_PIECES]]
        self.ids = [self.ids[0][:self.sizes[0].sum()].copy()]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after the other, and the offsets of the texts."""
        if len(self.pieces) > MOST_PIECES:
            self._forget()
        numbers, counts = array("q"), [0]
        for text in texts:
            # Special tokens split a text before anything else does.
            parts = [text] if any(s in text for s in self.special) else PIECE.findall(text)
            numbers.extend(map(self.pieces.__getitem__, parts))
            counts.append(len(numbers))
        self._learn(self.pieces.new)
        self.pieces.new.clear()
        self.ids, self.sizes = [np.concatenate(self.ids)], [np.concatenate(self.sizes)]
        number, sizes = np.array(numbers), self.sizes[0]
        begin, size = (np.cumsum(sizes) - sizes)[number], sizes[number]
        ends = np.append(0, np.cumsum(size))
        return self.ids[0][np.arange(ends[-1]) + np.repeat(begin - ends[:-1], size)], ends[np.array(counts)]

    def _learn(self, new: list[str]) -> None:
        mark, mark_id = next(iter(self.special.items()), ("", -1))
        groups = [new[i:i + TOGETHER] for i in range(0, len(new), TOGETHER)]
        joined = self.tokenizer.encode_batch_fast([mark.join(g) for g in groups], add_special_tokens=False) if mark else []
        for i, group in enumerate(groups):
            ids = np.array(joined[i].ids if mark else [], dtype=np.uint32)
            marks = np.flatnonzero(ids == mark_id)
            if len(marks) == len(group) - 1 and mark:
                self.ids.append(np.delete(ids, marks))
                self.sizes.append(np.diff(np.concatenate([[-1], marks, [len(ids)]])) - 1)
            else:  # no special token to tell them apart, or one within a piece
                found = self.tokenizer.encode_batch_fast(group, add_special_tokens=False)
                self.ids += [np.array(f.ids, dtype=np.uint32) for f in found]
                self.sizes.append(np.array([len(f.ids) for f in found], dtype=np.int64))
