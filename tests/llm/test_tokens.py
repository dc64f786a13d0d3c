"""Encodings against the tokenizer libraries, round trips, and token counts that add up."""

import os
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from vitalis.llm import token_files
from vitalis.llm.byte_bpe import ByteBpe, byte_bpe, encode_texts
from vitalis.llm.token_counts import attribute_tokens, count_section_tokens
from vitalis.llm.token_files import pack, pieces, read_token_files, unpack, write_token_files

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PARTS = ["a", "re", "'", "'r", "E", "'s", " ", "  ", "\n", "\t", "1", "23", "É", "中", "́", "\x1c", "\x85", "!", "😀", "İ", "Σ", "<|endoftext|>"]
TEXTS = [None, "", "One line\n\n\nand another's end", "x" * 3000, " \n ", "Grüße, 中文 😀", "end<|endoftext|> of it"]
texts = st.lists(st.sampled_from(PARTS), max_size=50).map("".join)


@settings(max_examples=300, deadline=None)
@given(texts, st.integers(1, 9))
def test_a_tree_of_any_depth_gives_the_library_encoding(text, leaf):
    bpe = byte_bpe(RANKS)
    ids = bpe.encode(text, leaf)
    assert ids == bpe.encode(text)
    assert bpe.decode(ids, leaf) == text.encode()


@settings(max_examples=300, deadline=None)
@given(st.lists(texts, max_size=4))
def test_pieces_give_the_library_encoding(several):
    library = Tokenizer.from_file(WORDS)
    whole = [library.encode(text, add_special_tokens=False).ids for text in several]
    ids, sizes = pieces(WORDS).encode(pa.array([None, *several], pa.string())[1:])
    assert ids.tolist() == sum(whole, []) and sizes.tolist() == [len(each) for each in whole]


@given(st.lists(st.integers(0, 2**32 - 1)))
def test_packed_ranks_come_back(ranks):
    assert unpack(*pack(np.array(ranks, dtype=np.uint32)), len(ranks)).tolist() == ranks


def test_encoded_texts_decode_to_themselves(table):
    rows = encode_texts(table(TEXTS), RANKS).orderBy("doc_id").collect()
    assert [bytes(r.decoded).decode() for r in rows] == [text or "" for text in TEXTS]
    assert [r.n_tokens for r in rows] == [len(r.ids) for r in rows]


def test_ordinary_texts_are_joined_from_leaves(monkeypatch):
    bpe = byte_bpe(RANKS)
    text = " ".join(f"word{i}, and more" for i in range(200))
    whole, joined = bpe.encode(text, len(text)), []
    join = ByteBpe._join
    monkeypatch.setattr(ByteBpe, "_join", lambda self, *parts: joined.append(parts) or join(self, *parts))
    assert bpe.encode(text) == whole and len(joined) > 4


def test_words_in_use_survive_a_clearing_out(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 4)
    known, library = pieces(WORDS), Tokenizer.from_file(WORDS)
    for text in ["one two three", "one four", "five one six seven", "One two."] * 3:
        assert known.encode(pa.array([text]))[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_slices_hold_every_row(monkeypatch):
    monkeypatch.setattr(token_files, "SLICE", 10)
    rows = pa.RecordBatch.from_pydict({"id": range(6), "text": ["four", None, "four", "x" * 50, "", "four"]})
    parts = [part.column(0).to_pylist() for part in token_files.text_slices(rows)]
    assert parts == [[0, 1, 2], [3, 4], [5]]
    assert list(token_files.text_slices(rows[:0])) == []


def test_a_crossing_token_counts_where_most_of_it_lies():
    counts, crossing = attribute_tokens(np.array([2, 5, 9, 10]), np.array([3, 7, 10]))
    assert counts.tolist() == [1, 2, 1] and crossing.tolist() == [0, 2, 0]


def test_section_counts_add_up_to_the_document(table):
    rows = count_section_tokens(table(TEXTS), RANKS, fields=("text", "size")).collect()
    for i, text in enumerate(TEXTS):
        own = [r for r in rows if r.doc_id == i]
        assert sum(r.n_tokens for r in own) == len(byte_bpe(RANKS).encode(f"{text or ''}\nsize"))
        assert len(own) == (text or "").count("\n") + 2


def test_token_files_return_every_document_in_order(spark, table, scratch):
    write_token_files(table(TEXTS), f"{scratch}/tokens", WORDS, end_id=1)
    library, start = Tokenizer.from_file(WORDS), 0
    for text, row in zip(TEXTS, read_token_files(spark, f"{scratch}/tokens").orderBy("id").collect()):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)


def test_token_files_of_an_empty_table(spark, table, scratch):
    write_token_files(table([]), f"{scratch}/none", WORDS, end_id=1)
    assert read_token_files(spark, f"{scratch}/none").collect() == []
