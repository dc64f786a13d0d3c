"""Vector codes against Lloyd's algorithm in plain Python, with every distance computed anew."""

import math

import numpy as np
import pytest

from vitalis.llm.vector_codes import LARGEST, compress_vectors, reassign, squared_distances


def plain_codes(rows, parts, entries, rounds, scale=1024):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    pieces = [(i, [v[p * width : (p + 1) * width] for p in range(parts)]) for i, v in kept]
    start = sorted(pieces, key=lambda r: (r[0] is not None, r))[:entries]
    books = [[r[1][p] for r in start] for p in range(parts)]

    def nearest(piece, book):
        return min((sum((a - b) ** 2 for a, b in zip(piece, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for _, cut in pieces:
                members[nearest(cut[p], book)[1]].append(cut[p])
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else old for m, old in zip(members, book)]
    found = [(i, [nearest(cut[p], books[p]) for p in range(parts)]) for i, cut in pieces]
    return sorted(((i, [k for _, k in best], sum(d for d, _ in best)) for i, best in found), key=str), books


@pytest.mark.parametrize("entries, spread", [(5, 0.01), (16, 1.0), (500, 1.0)])
def test_codes_equal_a_full_comparison_in_every_round(spark, entries, spread):
    numbers = np.random.default_rng(3).normal(0, spread, (200, 8)).astype(np.float32).astype(float).tolist()
    rows = list(enumerate(numbers)) + [(7, numbers[7]), (300, numbers[5]), (None, numbers[0])]
    rows += [(301, None), (302, []), (303, [*numbers[0][:7], None]), (304, [float("nan")] * 8), (305, [float("-inf")] * 8)]
    table = spark.createDataFrame([(*r, "x", [1]) for r in rows], "vec_id long, embedding array<float>, codes string, row array<int>")
    coded, books = compress_vectors(table.repartition(3), keep=["row"], parts=4, entries=entries, rounds=4)
    expected, expected_books = plain_codes(rows, 4, entries, 4)
    assert books.tolist() == expected_books
    assert sorted(((r[0], r[2], r[3]) for r in coded.collect()), key=str) == expected


def test_equally_near_entries_give_the_lower_number():
    points, entries = np.array([[0], [10]]), np.array([[4], [-4], [10], [10]])
    codes, distances = np.array([-1, -1]), np.zeros(2, dtype=np.int64)
    reassign(points, codes, distances, entries, np.ones(4, dtype=bool))
    assert (codes.tolist(), distances.tolist()) == ([0, 2], [16, 0])
    entries[1], entries[0] = 4, -4
    reassign(points, codes, distances, entries, np.array([True, True, False, False]))
    assert codes.tolist() == [0, 2]
    entries[1] = 10
    reassign(points, codes, distances, entries, np.array([False, True, False, False]))
    assert codes.tolist() == [0, 1]


def test_distances_of_very_large_components_are_exact():
    far = squared_distances(np.array([[LARGEST, 1]]), np.array([[-LARGEST, 0]]))
    assert far.tolist() == [[4 * LARGEST**2 + 1]]


def test_an_empty_table_has_no_codes(spark):
    coded, books = compress_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert coded.collect() == [] and books.size == 0


def test_vectors_that_do_not_divide_are_refused(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0, 3.0])], "vec_id long, embedding array<float>")
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(table)
