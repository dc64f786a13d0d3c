"""Benchmark passages in documents, by greedy string tiling.

Runs of words that a document shares with a benchmark item are the seeds of a
match. For an item that enough seeds cover, the longest common runs are marked
one after another, never overlapping, so a passage is found although its parts
are reordered or words between them are changed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalis.llm.words import byte_classes, runs, words_of
from vitalis.session import stored

#: Words of benchmark text that one pass over the documents looks for; more text takes more passes.
BLOCK_WORDS = 2_000_000
_FILTER_BITS = 22


def _free_runs(words: np.ndarray, taken: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of ``length`` words of which none is taken."""
    blocked = np.concatenate(([0], np.cumsum(taken)))
    starts = np.flatnonzero(blocked[length:] == blocked[:-length]) if len(words) >= length else np.empty(0, dtype=np.int64)
    return starts, runs(words, length)[starts]


def tiles(item: np.ndarray, text: np.ndarray, taken: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy tiling: (place in item, place in text, length) of the common runs, longest first.

    ``taken`` marks words of the text that cannot be used.
    """
    used, taken, found = np.zeros(len(item), dtype=bool), taken.copy(), []
    longest = len(item)
    while longest >= least:
        low, high = least - 1, longest  # a common run of some length holds common runs of every smaller length
        while low < high:
            middle = (low + high + 1) // 2
            if np.isin(_free_runs(item, used, middle)[1], _free_runs(text, taken, middle)[1]).any():
                low = middle
            else:
                high = middle - 1
        longest = low
        if longest < least:
            break
        places: dict[int, list[int]] = {}
        for start, run in zip(*(x.tolist() for x in _free_runs(text, taken, longest))):
            places.setdefault(run, []).append(start)
        for start, run in zip(*(x.tolist() for x in _free_runs(item, used, longest))):
            for other in places.get(run, []):
                if not used[start : start + longest].any() and not taken[other : other + longest].any():
                    used[start : start + longest] = taken[other : other + longest] = True
                    found.append((start, other, longest))
                    break
    return found


class Items:
    """Benchmark items with an index of their seeds."""

    def __init__(self, items: list[tuple[object, np.ndarray]], least: int):
        self.ids = [key for key, _ in items]
        self.words = [words for _, words in items]
        self.least = least
        seeds = [runs(words, least) for words in self.words]
        every = np.concatenate(seeds)
        order = np.argsort(every, kind="stable")
        self.seeds = every[order]
        self.item = np.repeat(np.arange(len(items)), [len(s) for s in seeds])[order]
        self.place = np.concatenate([np.arange(len(s)) for s in seeds])[order]
        self.possible = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.possible[self.seeds >> np.uint64(64 - _FILTER_BITS)] = True

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """Places of the runs that are seeds."""
        maybe = np.flatnonzero(self.possible[hashes >> np.uint64(64 - _FILTER_BITS)])
        near = np.minimum(np.searchsorted(self.seeds, hashes[maybe]), len(self.seeds) - 1)
        return maybe[self.seeds[near] == hashes[maybe]]

    def matches(self, words: np.ndarray, seeds: np.ndarray, hits: np.ndarray, percent: int) -> Iterator[tuple[int, int, int]]:
        """Items that the text covers to ``percent``: item number, words covered, tiles."""
        first = np.searchsorted(self.seeds, seeds[hits], side="left")
        sizes = np.searchsorted(self.seeds, seeds[hits], side="right") - first
        at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        owners, places = self.item[at], np.repeat(hits, sizes)
        order = np.argsort(owners, kind="stable")
        owners, places, inside = owners[order], places[order], self.place[at][order]
        edges = np.flatnonzero(np.diff(owners, prepend=-1, append=-1))
        reach = np.arange(self.least)
        for lo, hi in zip(edges[:-1], edges[1:]):
            item = self.words[owners[lo]]
            if 100 * len(np.unique(inside[lo:hi, None] + reach)) < percent * len(item):
                continue  # the tiles can't cover more than the seeds do
            used = np.unique(places[lo:hi, None] + reach)
            gaps = np.flatnonzero(np.diff(used) > 1) + 1  # a word that matches nothing keeps distant runs apart
            text = np.insert(words[used], gaps, 0)
            found = tiles(item, text, np.insert(np.zeros(len(used), dtype=bool), gaps, True), self.least)
            covered = sum(length for _, _, length in found)
            if 100 * covered >= percent * len(item):
                yield int(owners[lo]), covered, len(found)


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, least: int) -> Iterator[Items]:
    """The benchmark in blocks of bounded size."""
    block, size = [], 0
    classes = byte_classes(punctuation=False)
    for row in benchmark.select(item_col, text_col).toLocalIterator():
        for _, words in words_of(pc.utf8_lower(pa.array([row[1]], pa.string())), classes):
            if len(words.hashes) >= least:
                block.append((row[0], words.hashes))
                size += len(words.hashes)
        if size >= BLOCK_WORDS:
            yield Items(block, least)
            block, size = [], 0
    if block:
        yield Items(block, least)


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    least: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Documents that hold ``percent`` of a benchmark item's words or more, in runs of ``least`` words at least.

    Returns a row per document and item: the id columns, ``coverage`` (share of
    the item's words that are covered) and ``n_tiles`` (runs they lie in). Case
    and ASCII punctuation don't matter. NULL or empty texts match nothing, and
    neither do items of fewer than ``least`` words, which prove nothing.
    Repeated rows and items are reported each. Other columns are not read.
    """
    item_kind = benchmark.schema[item_col].dataType
    names = [id_col, item_col] if id_col != item_col else [id_col, f"benchmark_{item_col}"]
    schema = T.StructType(
        [
            T.StructField(names[0], docs.schema[id_col].dataType),
            T.StructField(names[1], item_kind),
            T.StructField("coverage", T.DoubleType()),
            T.StructField("n_tiles", T.IntegerType()),
        ]
    )
    found = docs.sparkSession.createDataFrame([], schema)
    for items in _blocks(benchmark, item_col, item_text_col, least):
        shared = docs.sparkSession.sparkContext.broadcast(items)
        passed = docs.select(id_col, F.col(text_col)).mapInArrow(_search(shared, percent, schema.names), schema)
        found = found.union(stored(passed, "contaminated"))
    return found


def _search(shared, percent: int, names: list[str]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, classes = shared.value, byte_classes(punctuation=False)
        for batch in batches:
            rows, keys, owners = [], [], []
            for first, words in words_of(pc.utf8_lower(batch.column(1)), classes):
                seeds = runs(words.hashes, items.least)
                hits = items.hits(seeds)
                text = np.searchsorted(words.bounds, hits, side="right") - 1
                whole = hits + items.least <= words.bounds[text + 1]  # not across two texts
                hits, text = hits[whole], text[whole]
                edges = np.flatnonzero(np.diff(text, prepend=-1, append=-1))
                for lo, hi in zip(edges[:-1], edges[1:]):
                    for item, covered, n in items.matches(words.hashes, seeds, hits[lo:hi], percent):
                        keys.append(first + int(text[lo]))
                        owners.append(items.ids[item])
                        rows.append((covered / len(items.words[item]), n))
            if rows:
                coverage, n = zip(*rows)
                columns = [batch.column(0).take(pa.array(keys)), pa.array(owners), pa.array(coverage), pa.array(n, pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return search
