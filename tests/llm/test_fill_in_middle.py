"""Fill-in-the-middle texts against cuts counted one unit at a time, and round trips."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from vitalis.llm import fill_in_middle as fim
from vitalis.llm.fill_in_middle import Units, arranged, end_of_unit, fill_in_middle, restored

PARTS = ["a", "Zed", " ", "\n", "é", "中", "😀", "<P", ">", "<", "S>", "x" * 40, "word ", "İ", "\x00"]
texts = st.lists(st.sampled_from(PARTS), max_size=200).map("".join)


@settings(max_examples=300, deadline=None)
@given(texts, st.sampled_from([2, 7, 256]))
def test_every_cut_lies_where_a_plain_count_puts_it(text, chunk):
    usual, fim.CHUNK = fim.CHUNK, chunk
    try:
        ends, totals = Units().counted(text)
        places = [0, *(m.end() for m in re.finditer("[A-Za-z]+|[^A-Za-z]", text, re.S))]
        assert totals[-1] == len(places) - 1
        assert [end_of_unit(text, ends, totals, k) for k in range(len(places))] == places
    finally:
        fim.CHUNK = usual


@given(texts, texts, texts, st.sampled_from(["psm", "spm"]))
def test_the_document_comes_back_from_its_output(prefix, middle, suffix, form):
    text = prefix + middle + suffix
    if not any(mark in text for mark in fim.MARKS):
        assert restored(arranged(prefix, middle, suffix, form), form) == text


def test_chunks_are_found_again_behind_another_beginning():
    shared = " ".join(f"word{i * i}" for i in range(2000))
    one, other = fim.chunk_ends(shared), fim.chunk_ends("Another beginning. " + shared)
    assert len(one) > 10 and {end + 19 for end in one[1:]} <= set(other)


def test_whole_documents(table):
    words = " ".join(f"word{i}" for i in range(50))
    given = [None, "", "One", f"{words} <M>", words, words, "long " * 300_000, *[f"{words} {i}" for i in range(60)]]
    rows = fill_in_middle(table(given)).orderBy("doc_id").collect()
    assert [restored(r.output, r.form) for r in rows] == [text or "" for text in given]
    assert {r.form for r in rows[:2]} == {"plain"} and rows[3].form == "plain"
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    for i, (text, row) in enumerate(zip(given, rows)):
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text or "")
        digest = hashlib.sha256(f"1:{i}".encode()).hexdigest()
        low, high = sorted(int(digest[k : k + 8], 16) % (len(units) + 1) for k in (0, 8))
        assert row.n == len(units)
        if row.form != "plain":
            assert row.prefix_chars == len("".join(units[:low])) and row.middle_chars == len("".join(units[low:high]))


def test_an_empty_table_and_ids_that_repeat(spark, table):
    assert fill_in_middle(table([])).collect() == []
    rows = spark.createDataFrame([(None, "One two"), (None, "One two"), (4, "a b"), (4, "a b c")], "doc_id long, text string")
    one, other, *_ = fill_in_middle(rows).orderBy("doc_id", "n").collect()
    assert one == other


@pytest.mark.parametrize("percent, forms", [(0, {"plain"}), (100, {"psm"})])
def test_shares_are_parameters(table, percent, forms):
    rows = fill_in_middle(table(["Some words here"] * 20), percent=percent, spm_percent=0).collect()
    assert {r.form for r in rows} == forms
