"""Training-data operators against brute force, on small made-up rows with odd ones among them."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from matchflow.llm import (conversations, decontamination, language, markov, packing, repeated_lines,
                           repeated_passages, simhash)

SCHEMA = "doc_id bigint, text string, removed string, runs int, word string"  # the last three only clash
DOCS = random.Random(3)
WORDS = ["kala", "miro", "tuve", "sol", "ren", "Dabo", "fi", "ostra", "é", "lun"]


def prose(n):
    return " ".join(DOCS.choice(WORDS) + str(DOCS.randrange(30)) for _ in range(n))


SHARED = prose(60)
TEXTS = [None, "", " \t\n", "one", "two words", prose(200), SHARED, SHARED, prose(20) + "  " + SHARED + "\n" + prose(9),
         SHARED + " " + SHARED, "a b " * 60, prose(3000), prose(40) + "\x1c\xa0" + prose(3), "?! ...", "x\n\nx\n\nx\ny",
         "l1\nl2\nl3", "l0\nl1\nl2\nl4", "l2\nl3\nl1\nl2"] + [prose(30) for _ in range(20)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "r", 1, "w") for i, t in enumerate(TEXTS)], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return (text or "").encode().split()


def test_repeated_passages(docs, nothing):
    size, count = 35, Counter()
    for t in TEXTS:
        w = words(t)
        count.update(tuple(w[i:i + size]) for i in range(len(w) - size + 1))
    got = {r["doc_id"]: r for r in repeated_passages.passage_digests(docs).collect()}
    for i, t in enumerate(TEXTS):
        w = words(t)
        gone = {k for j in range(len(w) - size + 1) if count[tuple(w[j:j + size])] > 1 for k in range(j, j + size)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        assert tuple(got[i]) == (i, len(w), len(gone), hashlib.sha256(kept).hexdigest())
    assert repeated_passages.passage_digests(nothing).collect() == []


def test_near_copies(docs, nothing):
    def expected(text):
        w = re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()).split()
        h = [xxh64_intdigest(b" ".join(w[i:i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if sum(x >> b & 1 for x in h) * 2 > len(h))

    prints = [expected(t) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:  # as often as the longest chain could need
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    got = sorted(map(tuple, simhash.near_copies(docs).collect()))
    assert got == [(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))]
    assert simhash.near_copies(nothing).collect() == []


@pytest.mark.parametrize("bits", [1, 2, 3])
def test_near_pairs_of_dense_nodes(bits):
    rng = np.random.default_rng(bits)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (300, 2), dtype=np.uint64), axis=1)
    found = np.unique(flips ^ np.uint64(0x0F0F33335555AAAA))
    found = found[np.argsort(simhash._gray_rank(found))]
    pairs = {(i, j) for a, b in simhash.near_pairs(np.zeros(len(found)), found, bits) for i, j in zip(a.tolist(), b.tolist())}
    assert pairs == {(i, j) for i in range(len(found)) for j in range(i + 1, len(found))
                     if int(found[i] ^ found[j]).bit_count() <= bits}


def test_repeated_lines(docs, nothing):
    got = {r["doc_id"]: r for r in repeated_lines.remove_repeated_lines(docs).collect()}
    assert got[15]["text"] == "l1\nl2\nl3"
    assert got[16]["text"] == "l0\nl4" and got[16]["n_removed"] == 2
    assert got[17]["text"] == "" and got[17]["n_removed"] == 4
    assert got[0]["text"] is None and got[1]["text"] == "" and got[0]["removed"] == "r"
    assert repeated_lines.remove_repeated_lines(nothing).collect() == []


def test_long_lines_repeat_alone(spark):
    long, other, unspaced = prose(35), prose(60), "語" * 200
    rows = [(1, f"a\n{long}\nb"), (2, long), (3, f"c\n {long}\nd"), (4, f"{other}\ne"), (5, f"f\n{other}\n{long}\na\n{other}"),
            (6, f"{long}\nd"), (7, unspaced), (8, f"{unspaced}\nb"), (9, prose(34)[:150]), (10, "a")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    got = {r["doc_id"]: r["text"] for r in repeated_lines.remove_repeated_lines(table).collect()}
    assert got == dict(rows) | {2: "", 3: "c\nd", 5: "f\na", 6: "", 8: "b"}


def test_decontamination_tolerates_replaced_words(spark, docs, nothing):
    item = [f"term{i}" for i in range(20)]
    changed = [w if i % 7 != 3 else "other" for i, w in enumerate(item)]
    half = item[:6] + ["different"] * 14
    rows = [(100, "So: " + " ".join(item).upper() + "!"), (101, "x y " + " ".join(changed)), (102, " ".join(half)), (103, None)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id bigint, text string")
    leaks = decontamination.find_contamination(
        docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id bigint, text string")), benchmark)
    assert {(r["doc_id"], r["item_id"], r["word"]) for r in leaks.collect()} == {(100, 1, 1), (101, 1, 2)}
    assert decontamination.find_contamination(nothing, benchmark).collect() == []


@pytest.mark.parametrize("size", [4, 7, 8, 9, 12, 13])
def test_short_benchmark_items(spark, size):
    # Made-up items; each text repeats one with no, one or two words replaced.
    item = [f"term{i}" for i in range(size)]
    changes = [(), *((i,) for i in range(size)), *((i, j) for i in range(size) for j in range(i))]
    texts = ["before it " + " ".join("other" if i in change else w for i, w in enumerate(item)) + " after" for change in changes]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    allowed = 2 if size >= 13 else 1 if size >= 8 else 0
    leaks = decontamination.find_contamination(documents, benchmark).collect()
    assert {r["doc_id"] for r in leaks} == {i for i, change in enumerate(changes) if len(change) <= allowed}


def test_text_scores(docs, nothing):
    held = F.col("doc_id") % 4 == 1
    got = {r["doc_id"]: r for r in markov.score_texts(docs, held).collect()}
    tokens = [[w.lower() for w in words(t)] + [None] for t in TEXTS]
    count = Counter(w for i, t in enumerate(tokens) if i % 4 != 1 for w in t)
    total = sum(count.values())
    for i, t in enumerate(tokens):
        base = sum(np.log10((count[w] + 1) / (total + len(count) + 1)) for w in t)
        assert tuple(got[i])[1:5] == (i % 4 == 1, len(t), sum(count[w] > 0 for w in t), total)
        assert got[i]["base_score"] == pytest.approx(base) and got[i]["score"] <= 0
    assert markov.score_texts(nothing, held).collect() == []


def test_forward_recursion_is_exact():
    rng = np.random.default_rng(1)
    model = markov.improved(rng.random(3), rng.random((3, 3)), rng.random((5, 3)) * 100)
    sequences = [rng.integers(0, 5, n) for n in (4, 0, 300, 1)]
    found = markov.log_likelihood(model, np.concatenate(sequences), np.cumsum([0] + [len(s) for s in sequences]))
    for s, score in zip(sequences, found):
        state, logs = model.start, 0.0
        for t, symbol in enumerate(s):
            state = (state @ model.move if t else state) * model.emit[symbol]
            logs, state = logs + np.log10(state.sum()), state / state.sum()
        assert score == pytest.approx(logs)


def test_expected_counts_follow_whole_texts():
    rng = np.random.default_rng(2)
    model = markov.improved(rng.random(2), rng.random((2, 2)), rng.random((4, 2)) * 100)
    sequences = [rng.integers(0, 4, n) for n in (300, 1, 7, 300)]
    starts, moves, emits = markov.expected_counts(model, np.concatenate(sequences), np.cumsum([0] + [len(s) for s in sequences]))
    expected_starts, expected_moves, expected_emits = np.zeros(2), np.zeros((2, 2)), np.zeros((4, 2))
    for s in sequences:
        ahead, back = [model.start * model.emit[s[0]]], [np.ones(2)]
        for symbol in s[1:]:
            ahead.append(ahead[-1] @ model.move * model.emit[symbol])
        for symbol in s[:0:-1]:
            back.insert(0, model.move @ (model.emit[symbol] * back[0]))
        total = ahead[-1].sum()
        expected_starts += ahead[0] * back[0] / total
        for t, symbol in enumerate(s):
            expected_emits[symbol] += ahead[t] * back[t] / total
            if t:
                expected_moves += np.outer(ahead[t - 1], model.emit[symbol] * back[t]) * model.move / total
    assert np.allclose(starts, expected_starts) and np.allclose(moves, expected_moves) and np.allclose(emits, expected_emits)


def test_every_word_but_the_rarest_has_its_own_states(spark):
    # Made-up words with one ending, each used in one of two kinds of text, among many others.
    kinds = [[f"{c}{i:03d}xyz" for i in range(300)] for c in "pq"]
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(kinds[i % 2], k=60))) for i in range(400)]
    mixed = [" ".join(w for pair in zip(rows[i][1].split()[:30], rows[i + 1][1].split()[:30]) for w in pair) for i in range(0, 40, 2)]
    table = spark.createDataFrame(rows + [(1000 + i, t) for i, t in enumerate(mixed)], "doc_id bigint, text string").repartition(3)
    got = {r["doc_id"]: r["score"] / r["n_tokens"] for r in markov.score_texts(table, F.col("doc_id") >= 1000).collect()}
    assert np.mean([got[i] for i in range(400)]) > np.mean([got[1000 + i] for i in range(20)]) + 0.2


def test_languages(spark):
    # Made-up sentences: the words are common ones of each language in random order.
    common = {"en": "the of and with this that from which have their", "de": "der und die mit nicht ein auch werden sich für",
              "fr": "le les des une dans pour que sur être avec", "es": "el los una para con por como más pero sus"}
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(common[c].split(), k=25)), c) for i, c in enumerate(list(common) * 30)]
    rows += [(900, None, "en"), (901, "123 !?", "en"), (902, "the", None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    got = {r["doc_id"]: r for r in language.identify_languages(table, F.col("doc_id") % 3 == 0).collect()}
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got.values())
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows[:120])
    assert got[900]["lang_pred"] == got[901]["lang_pred"] == "und"


def test_packing_keeps_every_token_once(docs, nothing):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_documents(docs, path).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        assert b"".join(p["ids"] for p in own) == ids.tobytes()
        assert [p["start"] for p in own] == list(np.cumsum([0] + [p["length"] for p in own])[:-1])
    for sequence in {p["sequence_id"] for p in pieces}:
        own = sorted((p for p in pieces if p["sequence_id"] == sequence), key=lambda p: p["offset"])
        ends = np.cumsum([p["length"] for p in own])
        assert [p["offset"] for p in own] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert packing.pack_documents(nothing, path).collect() == []


def test_conversations(spark):
    # Made-up chat turns: conversation 1 is a snapshot of 2, and 3 repeats 2.
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "yes <|im_end|>"), (3, 0, "user", "hi"),
             (3, 1, "assistant", "yes <|im_end|>"), (4, None, None, None), (4, 1500, "user", "late"), (4, 1500, "user", "late")]
    got = sorted(map(tuple, conversations.format_conversations(
        spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")).collect()))
    assert got == [(2, 0, 2, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyes <|im_end|>\n"),
                   (4, -1, 1, "<|im_start|>unknown\n<|im_end|>\n"), (4, 1, 1, "<|im_start|>user\nlate<|im_end|>\n")]


def test_every_maximal_conversation_is_kept(spark):
    # Made-up chat turns with nulls on either side, many of them snapshots of each other.
    rng = random.Random(6)
    turns = {i: [(rng.choice(["user", None]), rng.choice(["user", "x", None])) for _ in range(rng.randrange(1, 5))] for i in range(150)}
    rows = [(i, t, *turn, "x", 1) for i, own in turns.items() for t, turn in enumerate(own)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, said string, part int").repartition(3)
    kept = {i for i, own in turns.items() if not any(
        other[:len(own)] == own and (len(other) > len(own) or j < i) for j, other in turns.items())}
    assert {r["conv_id"] for r in conversations.format_conversations(table).collect()} == kept
    assert conversations.format_conversations(table.limit(0)).collect() == []
