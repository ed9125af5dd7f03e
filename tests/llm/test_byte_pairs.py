"""Byte-level BPE against the tokenizer library, on small made-up texts."""

import os
import random

import numpy as np
import pytest
import tiktoken

from matchflow.llm import byte_pairs

SCHEMA = "doc_id bigint, text string, ids string, bundle int"  # the last two only clash
RANDOM = random.Random(4)
TEXTS = [None, "", " ", "\n\n  \t", "It's we'll I'D 12345 x²!?... <|endoftext|>", "naïve Größe Привет 東京 🙂🙂 ﷺ", "a" * 700, "\x00\x1c\x85\xa0 b",
         "same words same words", "same words same words", "word " * 30_000] + [
    "".join(chr(RANDOM.choice([RANDOM.randrange(32, 127), RANDOM.randrange(160, 1500)])) for _ in range(120)) for _ in range(40)]


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_texts_encode_like_the_library_and_decode_to_themselves(spark, ranks, monkeypatch):
    monkeypatch.setattr(byte_pairs, "PART", 300)
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)
    found = byte_pairs.decode_texts(byte_pairs.encode_texts(docs, ranks), ranks).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(len(TEXTS)))
    for r in found:
        text = TEXTS[r["doc_id"]] or ""
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert ids == library.encode_ordinary(text) and r["n_tokens"] == len(ids) and r["decoded"] == text.encode()


def test_no_texts(spark, ranks):
    assert byte_pairs.encode_texts(spark.createDataFrame([], SCHEMA), ranks).collect() == []


def test_frequent_pieces_get_the_smallest_numbers(spark):
    docs = spark.createDataFrame([(1, "rare first"), (2, "often" + " often" * 9), (3, None)], "doc_id bigint, text string").coalesce(1)
    bundle = docs.mapInArrow(byte_pairs._bundled(byte_pairs.PATTERN), 
        "bundle bigint, docs array<bigint>, edges array<bigint>, pieces array<string>, codes binary").first()
    assert bundle["pieces"] == [" often", "rare", " first", "often"]
    codes = byte_pairs.restored(byte_pairs.pa.py_buffer(bytes(bundle["codes"])), bundle["edges"][-1])
    assert codes.tolist() == [1, 2, 3] + [0] * 9
