"""Hidden Markov language model over words, trained by Baum-Welch on all training texts.

Tokens are the words of a text (A-Z as a-z) and one end mark. A word seen more than ``FEW``
times in training has its own share in every hidden state; the rarest ones are grouped by
their last letters, and inside its group a word has its add-one share. The probability of a
text is therefore the exact forward probability of its word sequence times the shares of its
rarest words.

The words' counts by state grow with the vocabulary and are never held in one place. Texts are
kept in bundles, and words belong to parts by their hash. What a pass expects of a bundle's
words goes to their parts as packed cells, one for each bundle and part; each part adds up what
came for a word and answers every cell in the order of its words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.llm.cells import flat, restored, squeezed
from matchflow.llm.tables import Successive, stored
from matchflow.llm.words import slices, spans, utf8, word_hashes

STATES = 6
FEW = 4
ENDINGS = 1024
BUNDLE = 32 << 20  # bytes of text that share one list of words
SLICE = 4 << 20  # bytes of text cut into words at once
TOGETHER = 1 << 18  # tokens whose sequences are followed together
PART = 1 << 19  # words of all bundles, about, that one part adds up
START_TEXTS = 400  # texts, about, on which the starting point of the training is sought
START_CHARS = 1 << 16  # longer texts take part in the training, but not in that search

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Model:
    start: np.ndarray           # (states)
    move: np.ndarray            # (states, states)
    emit: np.ndarray            # (classes, states)


def _tokens(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the group each word's last three bytes put it in, and each row's first word."""
    raw, offsets = utf8(part.column("text"))
    raw = LOWER[raw]
    starts, ends, first = spans(raw, offsets)
    tail = np.zeros(len(starts), dtype=np.int64)
    for back in (1, 2, 3):
        tail = tail * 257 + np.where(ends - back >= starts, raw[np.maximum(ends - back, 0)].astype(np.int64) + 1, 0)
    return word_hashes(raw, starts, ends), (tail * 0x9E3779B1 % (1 << 32) * ENDINGS >> 32).astype(np.int16), first


BUNDLES = ("bundle bigint, docs array<bigint>, held_out array<boolean>, edges array<int>, words binary, "
           "endings binary, seen binary, codes binary")


def _bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bundles of texts: their distinct words, the most frequent first, with endings and counts in
    training texts, and all tokens as numbers of those words (from 1; 0 is the end mark)."""
    bundle = TaskContext.get().partitionId() << 33
    for batch in batches:
        size = batch.column("text").nbytes
        for part in slices(batch, "text", size // max(1, round(size / BUNDLE)) + 1):
            cut = [_tokens(texts) for texts in slices(part, "text", SLICE)]
            words, group = (np.concatenate([c[i] for c in cut]) for i in (0, 1))
            first = np.append(0, np.cumsum(np.concatenate([np.diff(c[2]) for c in cut])))
            found, at, codes, counts = np.unique(words, return_index=True, return_inverse=True, return_counts=True)
            order = np.argsort(-counts, kind="stable")
            place = np.empty(len(order), np.uint32)
            place[order] = np.arange(1, len(order) + 1)
            tokens = np.zeros(len(words) + len(part), np.uint32)
            tokens[np.arange(len(words)) + np.repeat(np.arange(len(part)), np.diff(first))] = place[codes]
            training = ~part.column("held_out").to_numpy(zero_copy_only=False)
            seen = np.bincount(codes, weights=np.repeat(training, np.diff(first)), minlength=len(found))
            lists = (part.column("doc_id"), part.column("held_out"), pa.array((first + np.arange(len(part) + 1)).astype(np.int32)))
            packed = (found[order], group[at[order]], seen[order].astype(np.int64), np.frombuffer(squeezed(tokens), np.uint8))
            yield pa.record_batch([
                pa.array([bundle]), *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists),
                *(pa.array([x.tobytes()]) for x in packed)], names=[field.split()[0] for field in BUNDLES.split(", ")])
            bundle += 1


# A cell holds what a bundle has for, or gets from, the words of one part. Rows without a cell
# bring sums over all words.
CELLS = "bundle bigint, part int, seen binary, counts binary, sums array<double>"


def _packed(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Slices of an array as rows of bytes."""
    offsets = (edges * (values.nbytes // max(1, len(values)))).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _dealt(bundle: int, words: np.ndarray, parts: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """The cells of a bundle: its words, and what it has for them, by part."""
    part = (words % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    filled, begin = np.unique(part[order], return_index=True)
    edges = np.append(begin, len(order))
    return pa.record_batch([pa.array(np.full(len(filled), bundle)), pa.array(filled), _packed(words[order], edges),
                            *(_packed(v[order], edges) for v in columns.values())], names=["bundle", "part", "words", *columns])


def _answered(cells: pa.Table, answers: dict[str, np.ndarray], sums: np.ndarray) -> pa.Table:
    """What a part found for the words of each cell, and its sums."""
    size = np.diff(utf8(cells.column("words").combine_chunks())[1]) // 8
    edges = np.append(0, np.cumsum(size))
    n, total = len(cells), pa.ListArray.from_arrays(pa.array([0, len(sums)], pa.int32()), pa.array(sums))
    found = {"bundle": cells.column("bundle").combine_chunks(), "part": cells.column("part").combine_chunks(),
             **{name: _packed(values, edges) for name, values in answers.items()}}
    fields = [(field.split()[0], t) for field, t in zip(CELLS.split(", "), (
        pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.float64())))]
    return pa.table({name: pa.chunked_array([found.get(name, pa.nulls(n, t)), total if name == "sums" else pa.nulls(1, t)], t)
                     for name, t in fields})


def _in_order(cells: pa.Table, column: str, kind: type) -> np.ndarray:
    """The values of a bundle's cells, part by part."""
    cells = cells.filter(pc.is_valid(cells.column(column)))
    return flat(cells.take(pc.sort_indices(cells.column("part"))).column(column), kind)


def expected_counts(model: Model, classes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch counts (starts, moves, emissions) of whole sequences.

    All sequences advance together, longest first; the values of each step stand side by side.
    """
    k, n_classes = len(model.start), len(model.emit)
    length = np.diff(offsets)
    order = np.argsort(-length, kind="stable")
    running = np.searchsorted(-length[order], -np.arange(length.max(initial=0)))
    if not len(running):
        return np.zeros(k), np.zeros((k, k)), np.zeros((n_classes, k))
    edge = np.concatenate([[0], np.cumsum(running)])
    step = np.repeat(np.arange(len(running)), running)
    symbols = classes[offsets[:-1][order][np.arange(edge[-1]) - edge[step]] + step]
    emit = model.emit[symbols]
    forward, moves = np.empty_like(emit), np.zeros((k, k))
    state = np.tile(model.start, (running[0], 1))
    edge = edge.tolist()
    for t, n in enumerate(running.tolist()):
        now = slice(edge[t], edge[t + 1])
        state = (state[:n] @ model.move if t else state) * emit[now]
        scale = state.sum(axis=1, keepdims=True)
        state /= scale
        emit[now] /= scale
        forward[now] = state
    back = np.ones((running[0], k))  # stays one for a sequence until its last step is passed
    for t in range(len(running) - 1, 0, -1):
        now, n = slice(edge[t], edge[t + 1]), edge[t + 1] - edge[t]
        seen = emit[now] * back[:n]
        moves += forward[edge[t - 1]:edge[t - 1] + n].T @ seen
        forward[now] *= back[:n]
        back[:n] = seen @ model.move.T
    forward[:edge[1]] *= back
    emits = np.stack([np.bincount(symbols, weights=forward[:, s], minlength=n_classes) for s in range(k)], axis=1)
    return forward[:edge[1]].sum(axis=0), moves * model.move, emits


def improved(starts: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> Model:
    """The model that the counts suggest; every class keeps a small share in every state."""
    floor = emits.sum(axis=1, keepdims=True) + 0.5
    emits = emits + floor / floor.sum() * 50
    moves, starts = moves + 0.1, starts + 0.1
    return Model(starts / starts.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def log_likelihood(model: Model, classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """log10 probability of each whole sequence: the forward recursion, rescaled at every step.

    All sequences advance together, longest first, so that those still running lead the arrays.
    """
    length = np.diff(offsets)
    order = np.argsort(-length, kind="stable")
    begin, running = offsets[:-1][order], np.searchsorted(-length[order], -np.arange(length.max(initial=0)))
    total = np.zeros(len(order))
    state = np.tile(model.start, (len(order), 1))
    for t, n in enumerate(running.tolist()):
        state = (state[:n] @ model.move if t else state[:n]) * model.emit[classes[begin[:n] + t]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[:n] += np.log10(scale)
    out = np.empty(len(order))
    out[order] = total
    return out


@dataclass
class Start:
    """How the words of a small sample fall to the states, and else those with their endings."""

    sampled: np.ndarray         # hashes of the words, ascending
    share: np.ndarray           # (words, then endings and end mark; states)

    def dealt(self, words: np.ndarray, endings: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The count of each word, dealt to the states."""
        row = len(self.sampled) + endings.astype(np.int64)
        if len(self.sampled):
            place = np.minimum(np.searchsorted(self.sampled, words), len(self.sampled) - 1)
            row = np.where(self.sampled[place] == words, place, row)
        return self.share[row] * n[:, None]


@dataclass
class Chain:
    """A model whose words' shares follow from their counts by state. Those lie in ``cells``, or
    follow from ``first`` before the first pass."""

    start: np.ndarray
    move: np.ndarray
    groups: np.ndarray          # shares of the ending groups and, last, of the end mark
    weight: float               # of a word's or group's overall share in each of its shares
    total: np.ndarray           # sum of all counts by state
    first: Start | None = None
    cells: DataFrame | None = None

    def shares(self, counts: np.ndarray) -> np.ndarray:
        return (counts + (counts.sum(axis=1, keepdims=True) + 0.5) * self.weight) / (self.total + 50)


def _next(own_words: int, fixed: np.ndarray, k: int) -> Chain:
    """The model that the counts suggest; every word and group keeps a small share in every state.

    ``fixed`` has the counts by state of the endings, the end mark, the starts, the moves and of
    all words with their own shares.
    """
    fixed = fixed.reshape(-1, k)
    groups, starts, moves = fixed[:ENDINGS + 1], fixed[ENDINGS + 1] + 0.1, fixed[ENDINGS + 2:-1] + 0.1
    total = groups.sum(axis=0) + fixed[-1]
    weight = 50 / (total.sum() + 0.5 * (own_words + len(groups)))
    model = Chain(starts / starts.sum(), moves / moves.sum(axis=1, keepdims=True), groups, weight, total)
    model.groups = model.shares(groups)
    return model


def _sums(cells: DataFrame, size: int) -> np.ndarray:
    """The sums of all parts, added up by place."""
    out = np.zeros(size)
    for place, value in cells.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).collect():
        out[place] = value
    return out


class _Bundle:
    """A bundle's texts and words with what its cells say about them."""

    def __init__(self, bundles: pa.Table, cells: pa.Table, parts: int) -> None:
        self.number = bundles.column("bundle")[0].as_py()
        self.docs, self.held_out, edges = (bundles.column(c)[0].values for c in ("docs", "held_out", "edges"))
        self.edges, self.training = edges.to_numpy().astype(np.int64), ~self.held_out.to_numpy(zero_copy_only=False)
        self.words, self.endings = flat(bundles.column("words"), np.uint64), flat(bundles.column("endings"), np.int16)
        self.codes = restored(bundles.column("codes")[0].as_buffer(), int(self.edges[-1]))
        order = np.argsort((self.words % np.uint64(parts)).astype(np.int32), kind="stable")
        self.seen = np.zeros(len(self.words), np.int64)
        self.seen[order] = _in_order(cells, "seen", np.int64)
        self.own = self.seen > FEW
        self.order, self.cells = order[self.own[order]], cells

    def emissions(self, model: Chain) -> np.ndarray:
        """Shares by state of the end mark and of every word."""
        emit = model.groups[np.append(ENDINGS, self.endings)]
        if model.first:
            emit[1:][self.own] = model.shares(model.first.dealt(self.words, self.endings, self.seen)[self.own])
        else:
            counts = _in_order(self.cells, "counts", np.float32).reshape(-1, emit.shape[1])
            emit[1 + self.order] = model.shares(counts.astype(np.float64))
        return emit

    def texts(self, chosen: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The chosen texts, about ``TOGETHER`` tokens at a time: their places, codes and edges.
        The longest come first, so texts that are followed together need alike many steps."""
        size = np.diff(self.edges)
        chosen = chosen[np.argsort(-size[chosen], kind="stable")]
        ends = np.append(0, np.cumsum(size[chosen]))
        row = 0
        while row < len(chosen):
            end = max(row + 1, int(np.searchsorted(ends, ends[row] + TOGETHER, side="right")) - 1)
            rows, edges = chosen[row:end], ends[row:end + 1] - ends[row]
            yield rows, self.codes[np.arange(edges[-1]) + np.repeat(self.edges[rows] - edges[:-1], size[rows])], edges
            row = end


def _gather(model: Chain, parts: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The expected counts of one bundle as cells, and as sums for what is no word of its own."""
    k, plain = len(model.start), replace(model, cells=None)

    def run(bundles: pa.Table, cells: pa.Table) -> pa.Table:
        own = _Bundle(bundles, cells, parts)
        emit, fixed = own.emissions(plain), np.zeros((ENDINGS + 3 + k, k))
        emits = np.zeros_like(emit)
        for _, codes, edges in own.texts(np.flatnonzero(own.training)):
            starts, moves, found = expected_counts(Model(plain.start, plain.move, emit), codes, edges)
            emits += found
            fixed[ENDINGS + 1:-1] += np.vstack([starts, moves])
        np.add.at(fixed, own.endings[~own.own], emits[1:][~own.own])
        fixed[ENDINGS], counts = emits[0], emits[1:][own.own]
        fixed[-1] = counts.sum(axis=0)
        dealt = pa.Table.from_batches([_dealt(own.number, own.words[own.own], parts, {"counts": counts.astype(np.float32)})])
        return pa.concat_tables([dealt, pa.table({
            "bundle": pa.array([own.number]), "part": pa.array([own.number % parts], pa.int32()),
            "sums": pa.array([fixed.ravel().tolist()], pa.list_(pa.float64()))})], promote_options="default")
    return run


def _added(k: int) -> Callable[[pa.Table], pa.Table]:
    """What one part expects of each of its words over all bundles."""
    def run(cells: pa.Table) -> pa.Table:
        sums = cells.column("sums").drop_null()
        sums = sums.combine_chunks().flatten().to_numpy().reshape(len(sums), -1).sum(axis=0) if len(sums) else np.zeros(0)
        cells = cells.filter(pc.is_valid(cells.column("words")))
        found, at = np.unique(flat(cells.column("words"), np.uint64), return_inverse=True)
        counts = flat(cells.column("counts"), np.float32).reshape(-1, k)
        total = np.stack([np.bincount(at, weights=counts[:, s], minlength=len(found)) for s in range(k)], axis=1)
        return _answered(cells, {"counts": total.astype(np.float32)[at]}, sums)
    return run


def _starting_point(sample: pa.RecordBatch, states: int) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Words and counts (starts, moves, emissions of words, endings and end mark) of the best of
    a few short local trainings on a small sample; the training proper follows."""
    words, group, first = _tokens(sample)
    found, codes, n = np.unique(words, return_inverse=True, return_counts=True)
    own = n > FEW
    number = np.cumsum(own) - 1
    n_classes = int(own.sum()) + ENDINGS + 1
    offsets = first + np.arange(len(first))
    classes = np.full(offsets[-1], n_classes - 1)
    classes[np.arange(len(words)) + np.repeat(np.arange(len(sample)), np.diff(first))] = np.where(
        own[codes], number[codes], own.sum() + group)
    random = np.random.default_rng(7)
    usual = np.bincount(classes, minlength=n_classes) + 0.1
    best = (-np.inf, None)
    for _ in range(3):
        emit = usual[:, None] * random.gamma(1.0, size=(n_classes, states))
        move = np.full((states, states), 0.05 / max(1, states - 1)) + np.eye(states) * 0.95
        model = Model(np.full(states, 1 / states), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
        for _ in range(20):
            counts = expected_counts(model, classes, offsets)
            model = improved(*counts)
        best = max(best, (log_likelihood(model, classes, offsets).sum(), counts), key=lambda x: x[0])
    return found[own], best[1]


def _cells_of(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                bundle, words, endings, seen = (batch.column(c).slice(i, 1) for c in ("bundle", "words", "endings", "seen"))
                yield _dealt(bundle[0].as_py(), flat(words, np.uint64), parts,
                             {"endings": flat(endings, np.int16), "seen": flat(seen, np.int64)})
    return run


def _counted(first: Start) -> Callable[[pa.Table], pa.Table]:
    """How often each word of a part stands in training texts.

    Sums: the first counts by state of the endings, the end mark (none), and of all words with
    their own shares, how many those are, tokens, distinct words, and the size of each ending group.
    """
    k = first.share.shape[1]

    def run(cells: pa.Table) -> pa.Table:
        words, place, at = np.unique(flat(cells.column("words"), np.uint64), return_index=True, return_inverse=True)
        endings = flat(cells.column("endings"), np.int16)[place]
        n = np.bincount(at, weights=flat(cells.column("seen"), np.int64), minlength=len(words)).astype(np.int64)
        own, rare, dealt = n > FEW, (n > 0) & (n <= FEW), first.dealt(words, endings, n)
        fixed = np.zeros((ENDINGS + 2, k))
        np.add.at(fixed, endings[~own], dealt[~own])
        fixed[-1] = dealt[own].sum(axis=0)
        sizes = np.bincount(endings[rare], weights=n[rare] + 1, minlength=ENDINGS)
        return _answered(cells, {"seen": n[at]}, np.concatenate([fixed.ravel(), [own.sum(), n.sum(), (n > 0).sum()], sizes]))
    return run


@dataclass
class Vocabulary:
    """Counts of all words in training texts, in cells, and their sums."""

    cells: DataFrame
    parts: int
    own_words: int
    tokens: int
    distinct: int
    groups: np.ndarray          # tokens and distinct words, with one more, of each ending's rare words


def train(texts: DataFrame, bundles: DataFrame, n_texts: int, states: int = STATES, passes: int = 3) -> tuple[Chain, Vocabulary]:
    """Baum-Welch over all training texts in ``bundles``: each pass adds up the counts of every bundle."""
    every = F.lit(max(1, n_texts // START_TEXTS))
    sample = texts.where((F.pmod(F.xxhash64("doc_id"), every) == 0) & (F.char_length("text") <= START_CHARS)).select("text").toArrow()
    sampled, (starts, moves, emits) = _starting_point(pa.record_batch([sample["text"].combine_chunks()], names=["text"]), states)
    first = Start(sampled, (emits + 0.01) / (emits + 0.01).sum(axis=1, keepdims=True))
    words = bundles.agg(F.coalesce(F.sum(F.octet_length("words") / 8), F.lit(0))).first()[0]
    parts = max(1, round(words / PART))
    counted = stored(bundles.select("bundle", "words", "endings", "seen").mapInArrow(
        _cells_of(parts), "bundle bigint, part int, words binary, endings binary, seen binary")
        .groupBy("part").applyInArrow(_counted(first), CELLS), "word-counts")
    edge = (ENDINGS + 2) * states
    sums = _sums(counted, edge + 3 + ENDINGS)
    own_words, tokens, distinct = (int(x) for x in sums[edge:edge + 3])
    vocabulary = Vocabulary(counted, parts, own_words, tokens, distinct, sums[edge + 3:] + 1)
    fixed = np.vstack([sums[:edge].reshape(-1, states)[:ENDINGS], emits[-1], starts, moves, sums[edge - states:edge]])
    model, tables = replace(_next(own_words, fixed, states), first=first), Successive("state-counts")
    for _ in range(passes if n_texts else 0):
        expected = bundles.drop("seen").groupBy("bundle").cogroup(_known(vocabulary, model).groupBy("bundle")).applyInArrow(
            _gather(model, parts), "bundle bigint, part int, words binary, counts binary, sums array<double>")
        cells = tables.store(expected.groupBy("part").applyInArrow(_added(states), CELLS))
        model = replace(_next(own_words, _sums(cells, (ENDINGS + 3 + states) * states), states), cells=cells)
    return model, vocabulary


def _known(vocabulary: Vocabulary, model: Chain) -> DataFrame:
    """The cells of every bundle with the counts of its words, in all and by state."""
    cells = vocabulary.cells if model.cells is None else vocabulary.cells.union(model.cells)
    return cells.where("bundle is not null").select("bundle", "part", "seen", "counts")


SCORES = ("doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
          "base_score double, score double")


def _score(model: Chain, vocabulary: Vocabulary, n_texts: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The scores of one bundle's texts."""
    plain = replace(model, cells=None)
    parts, group_size = vocabulary.parts, vocabulary.groups
    tokens, distinct = vocabulary.tokens + n_texts, vocabulary.distinct + (n_texts > 0)

    def run(bundles: pa.Table, cells: pa.Table) -> pa.Table:
        own = _Bundle(bundles, cells, parts)
        emit, n = own.emissions(plain), np.append(n_texts, own.seen)
        share = np.append(0.0, np.where(own.own, 0.0, np.log10((own.seen + 1) / group_size[own.endings])))
        out = []
        for rows, codes, edges in own.texts(np.arange(len(own.docs))):
            def summed(values: np.ndarray) -> np.ndarray:
                return np.add.reduceat(values[codes], edges[:-1])

            size = np.diff(edges)
            path = log_likelihood(Model(plain.start, plain.move, emit), codes, edges)
            out.append(pa.record_batch([
                own.docs.take(pa.array(rows)), own.held_out.take(pa.array(rows)), pa.array(size),
                pa.array(summed((n > 0).astype(np.int64))), pa.array(np.full(len(size), tokens)),
                pa.array(summed(np.log10(n + 1)) - size * np.log10(tokens + distinct + 1)),
                pa.array(path + summed(share))], names=[field.split()[0] for field in SCORES.split(", ")]))
        return pa.Table.from_batches(out)
    return run


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """Score every text with a model of those for which ``held_out`` is not true.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability under add-one single-word counts) and score (log10
    probability under the hidden Markov model). ``documents`` has doc_id (unique, not null)
    and text; other columns are ignored. A null or empty text is an end mark alone. Without
    training texts every count is zero.
    """
    texts = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = texts.where("not held_out")
    n_texts = training.count()
    bundles = stored(texts.mapInArrow(_bundled, BUNDLES), "text-bundles")
    model, vocabulary = train(training, bundles, n_texts)
    return bundles.drop("seen").groupBy("bundle").cogroup(_known(vocabulary, model).groupBy("bundle")).applyInArrow(
        _score(model, vocabulary, n_texts), SCORES)
