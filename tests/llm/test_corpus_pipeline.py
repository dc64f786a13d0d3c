"""Stages of the corpus pipeline on rows whose ids are missing or repeat."""

import hashlib
import os
import random

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES, drop_benchmark_leaks, drop_boilerplate_lines, keep_known_languages, keep_one_of_near_duplicates


def test_rows_without_an_id_stay_and_repeated_rows_become_one(spark, scratch):
    pick = random.Random(4)
    texts = [" ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(40)) for _ in range(8)]
    ids = [0, 1, 1, 3, 4, 5, None, None]
    rows = [(i, text, "en", len(text)) for i, text in zip(ids, texts)]
    docs = spark.createDataFrame([*rows, rows[0], rows[6]], "doc_id long, text string, lang string, n_chars long")
    spark.createDataFrame([(0, texts[7])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for stage in (keep_known_languages, drop_boilerplate_lines, keep_one_of_near_duplicates, drop_benchmark_leaks):
        docs = stage(spark, docs, scratch)
    assert sorted(r.text for r in docs.collect()) == sorted(texts[:7])


SCHEMA = "doc_id long, text string, lang string, n_chars long, row_key string"


def _stages(spark, scratch, docs):
    spark.createDataFrame([(0, "nothing that any of these texts would hold")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in STAGES:
        docs = stage(spark, docs, scratch)
    return docs


def test_documents_stay_when_no_language_is_known(spark, scratch):
    texts = [f"Document {i} says {' '.join(str(i * k) for k in range(9))} and more" for i in range(12)]
    docs = spark.createDataFrame([(i, text, None, len(text), "own") for i, text in enumerate(texts)], SCHEMA)
    assert keep_known_languages(spark, docs, scratch).count() == 12
    encoded = _stages(spark, scratch, docs).collect()
    assert sorted(r.decoded_sha256 for r in encoded) == sorted(hashlib.sha256(t.encode()).hexdigest() for t in texts)


def test_random_letters_are_in_no_language(spark, scratch):
    pick = random.Random(2)
    words = ["the", "harbour", "was", "quiet", "before", "first", "light", "and", "boats", "came", "slowly", "home"]
    texts = [" ".join(pick.choices(words, k=60)) for _ in range(40)] + ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=300)), "12 34", None, ""]
    docs = spark.createDataFrame([(i, text, "en" if i < 40 else None, 1, "own") for i, text in enumerate(texts)], SCHEMA)
    kept = keep_known_languages(spark, docs, scratch)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == list(range(40))


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None)], [(1, "", "en", 0, ""), (1, None, "en", 0, "")]])
def test_tables_without_text(spark, scratch, rows):
    _stages(spark, scratch, spark.createDataFrame(rows, SCHEMA)).collect()


def test_only_the_result_is_left_of_a_run(spark, scratch):
    texts = [f"Text number {i} of a few, {'word ' * i}" for i in range(5)]
    spark.createDataFrame([(i, t, "en", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    shared = spark.sparkContext.getCheckpointDir().removeprefix("file:")

    def tables():
        return {os.path.join(shared, a, b) for a in os.listdir(shared) if os.path.isdir(os.path.join(shared, a)) for b in os.listdir(os.path.join(shared, a))}

    before = tables()
    assert corpus_pipeline.run(spark, scratch).count() == 5
    assert len(tables() - before) == len(STAGES)
