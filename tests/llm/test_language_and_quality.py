"""Language predictions on held-out texts, and quality figures against plain counting."""

import re
from collections import Counter

from pyspark.sql import functions as F
from table_rows import data_dir

from vitalis.llm.language import LanguageModel, automaton, identify_languages, learn_languages
from vitalis.llm.quality import judge_quality


def test_phrases_are_longest_matches():
    model = LanguageModel({"a": ["the cat sat"], "b": ["der hund"]})
    known = automaton([0, *model.symbols("the cat sat").tolist(), 0])
    symbols, phrases, at = model.symbols("that cat under the hat").tolist(), 0, 0
    while at < len(symbols):
        state, start = 0, at
        while at < len(symbols) and symbols[at] in known[state]:
            state, at = known[state][symbols[at]], at + 1
        phrases, at = phrases + 1, max(at, start + 1)
    assert model.phrases([model.symbols("that cat under the hat")])[0][0] == phrases


def test_held_out_documents_get_their_language(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, learn_languages(docs.where(~held_out)))
    rows = docs.where(held_out).join(found, "doc_id").select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)


def test_texts_without_letters_and_without_any_model_are_undetermined(table):
    docs = table([None, "", "12 34 !", "the cat"], lang=["en", "en", "en", None])
    rows = identify_languages(docs, learn_languages(docs.where("false"))).collect()
    assert {(r.lang_pred, r.score) for r in rows} == {("und", 0.0)}
    found = identify_languages(docs, LanguageModel({"en": ["the cat"]})).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["und", "und", "und", "en"]


def test_quality_figures_equal_plain_counts(table):
    repeated = "a b c d e f g h " * 4
    texts = [None, "", "one\none\n \n \none #*$", repeated, "Grüße & mehr " * 3, " ".join(map(str, range(40)))]
    rows = judge_quality(table(texts, lang=[None, "en", "en", "en", "de", "xx"])).orderBy("doc_id").collect()
    for text, row in zip(texts, rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        inside = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(8)}
        lines = [line for line in (text or "").split("\n") if line.strip()]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))
        assert not (row.kept and row.base_failed)
    assert judge_quality(table([], lang=[])).collect() == []
