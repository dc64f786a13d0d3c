"""Shared passages, benchmark passages, boilerplate lines and shards on rows built for the purpose."""

import random

import numpy as np
import pyarrow as pa
import pytest

from vitalis.llm.decontamination import contaminated
from vitalis.llm.line_templates import drop_recurring_lines
from vitalis.llm.sharding import shard_rows


def words(seed, n):
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghij", k=7)) for _ in range(n)]


def test_a_reordered_benchmark_item_is_found(table):
    item = words(3, 40)
    around = words(4, 30)
    texts = [
        " ".join(around + item + around),
        " ".join(item[20:] + around + item[:20]).upper() + "!",
        " ".join(around + item[:20]),
        None,
        "",
    ]
    benchmark = table([" ".join(item), "too short", None]).withColumnRenamed("doc_id", "item_id")
    rows = contaminated(table(texts), benchmark).orderBy("doc_id").collect()
    assert [(r.doc_id, r.item_id, r.coverage, r.n_tiles) for r in rows] == [(0, 0, 1.0, 1), (1, 0, 1.0, 2)]
    assert contaminated(table(texts), benchmark.where("false")).collect() == []


def test_boilerplate_goes_and_copied_documents_stay(table):
    copied = "\n".join(" ".join(words(i, 9)) for i in range(3))
    own = [" ".join(words(100 + i, 12)) for i in range(8)]
    texts = [f"{line}\nPage 1{i} of the annual report\n{line} end" for i, line in enumerate(own)] + [copied] * 9 + [None, ""]
    rows = drop_recurring_lines(table(texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [f"{line}\n{line} end" for line in own] + [copied] * 9 + [None, ""]
    assert [r.n_dropped_lines for r in rows] == [1] * 8 + [0] * 11
    assert rows[0].row == "row" and drop_recurring_lines(table([])).collect() == []


def test_every_line_of_a_fixed_footer_goes_whatever_is_copied(table):
    footer = "\n".join(["", *(" ".join(words(600 + i, 5)) for i in range(3)), "", " ".join(words(610, 4))])
    own = [" ".join(words(500 + i, 30)) for i in range(8)]
    near_copies = ["\n".join(" ".join(words(n if k == 4 else 700 + k, 9)) for k in range(12)) for n in range(800, 808)]
    texts = [text + footer for text in own + own[:1] * 30] + near_copies
    rows = drop_recurring_lines(table(texts)).orderBy("doc_id").collect()
    assert [r.text.rstrip("\n") for r in rows] == own + own[:1] * 30 + near_copies


def test_a_refrain_of_one_document_stays(table):
    song = "\n".join(f"{' '.join(words(900 + i, 8))}\nand so say all of us" for i in range(9))
    rows = drop_recurring_lines(table([song, *(" ".join(words(950 + i, 9)) for i in range(9))])).orderBy("doc_id").collect()
    assert rows[0].text == song


@pytest.mark.parametrize("n", [0, 1, 5, 100])
def test_shards_are_even_and_slots_have_no_gaps(table, n):
    docs = table([None if i % 3 else "same" for i in range(n)])
    rows = shard_rows(docs, ["text", "doc_id"], 7).collect()
    slots = {}
    for row in rows:
        slots.setdefault(row.shard, []).append(row.slot)
    assert sorted(r.doc_id for r in rows) == list(range(n))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert not rows or max(map(len, slots.values())) - min(len(slots.get(s, [])) for s in range(7)) <= 1
    assert sorted(rows) == sorted(shard_rows(docs.repartition(3), ["text", "doc_id"], 7).collect())
