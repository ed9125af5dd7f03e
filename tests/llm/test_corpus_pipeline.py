"""The whole corpus pipeline on small made-up documents."""

import random

import corpus_pipeline
import pytest

COMMON = {"en": "the of and with this that from which have their", "fr": "le les des une dans pour que sur être avec"}


def made_up(labelled):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(COMMON[c].split(), k=40)) + f" {i}.", c if labelled else None, "web", 1) for i, c in enumerate(list(COMMON) * 30)]
    item = " ".join(f"term{i}" for i in range(20))
    long = " ".join(rng.choices(COMMON["en"].split(), k=60))
    return item, rows + [(100, rows[0][1] + "\n" + item, None, "web", 1), (101, rows[2][1], None, None, 1), (102, None, "en", "web", 1), (103, "", None, "web", 1),
                         (104, "12 34 !", None, "web", 1), (105, f"{long}\nfirst the of", None, "web", 1), (106, f"{long}\nthen and with", None, "web", None)]


@pytest.mark.parametrize("labelled", [True, False])
def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, scratch_dir, labelled):
    item, rows = made_up(labelled)
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    found = {r["doc_id"] for r in corpus_pipeline.run(spark, scratch_dir).select("doc_id").distinct().collect()}
    assert found >= set(range(60)) | {105, 106}  # clean ones, and those that only share a line
    assert not found & {100, 102, 103, 104}      # a benchmark item, and nothing to read


def test_no_documents(spark, scratch_dir):
    spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).collect() == []
