"""Near-duplicates against a comparison of all pairs."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from vitalis.llm.near_duplicates import near_duplicates, shingle_sets
from vitalis.llm.words import byte_classes, words_of


def all_pairs(texts, shingle, percent):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        width = min(shingle, len(words))
        sets.append({tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("shingle", [2, 5])
def test_groups_equal_those_of_all_pairs(table, shingle):
    pick = random.Random(5)
    base = [f"w{pick.randrange(500)}" for _ in range(120)]
    texts = [None, "", " \n ", "one", "One", "one two", "x" * 50_000, " ".join(base), " ".join(base)]
    for _ in range(60):
        copy = list(base)
        for _ in range(pick.randrange(12)):
            copy[pick.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    rows = near_duplicates(table(texts), shingle=shingle).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == all_pairs(texts, shingle, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_empty_table(table):
    assert near_duplicates(table([])).collect() == []


def test_words_end_at_text_borders_and_white_space_only():
    texts = pa.array(["ab", "cd ab", None, "a\x00b c\tAB"])
    _, words = next(words_of(texts, byte_classes()))
    own = [words.hashes[lo:hi].tolist() for lo, hi in zip(words.bounds[:-1], words.bounds[1:])]
    assert [len(x) for x in own] == [1, 2, 0, 2]
    assert own[0][0] == own[1][1] == own[3][1]
    assert [len(s) for s in shingle_sets(texts, 2)] == [1, 1, 0, 1]
