"""Find benchmark items that leaked into documents, with a few words changed or not.

Words are runs of letters and digits, case ignored; in scripts that put no
blanks between words, each character is one. An item has leaked into a
document that holds a passage within ``edited`` percent of the item's words
in word edits (insertions, deletions, replacements).

1. Where a passage may match at all: every edit spoils two word pairs at most,
   so a leaked item leaves many of its word pairs close together. All other
   places are passed over without loss.
2. Item-sized windows from each remaining word on, and the items, are embedded
   by a random walk (CGK): at each step the current word is put out, and a
   random bit of the word and the step decides whether the walk moves on. Word
   edits thereby become few differing places of equal-length strings. Samples
   of these places are the keys under which windows and items meet. Several
   walks with several samples each reach the wanted recall.
3. Each pair found is settled by the exact edit distance of the item to the
   best passage of the document around the window.

Items go to the tasks in blocks of bounded size, each block against all
documents. Items under ``LEAST_WORDS`` words have leaked only where a document
holds just these words in a row; as such words are common, they are reported
but no reason to drop a document. Null and empty texts match nothing; repeated
rows are reported as one.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_marts.llm.word_hashes import LETTERS_AND_DIGITS, mix, word_hashes

LEAST_WORDS = 5
ITEMS_PER_BLOCK = 20_000
WALKS = 8
SAMPLES_PER_WALK = 6
PLACES_PER_SAMPLE = 3
#: Characters of scripts that put no blanks between words.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}])"
#: Items whose word counts differ by less than this factor are embedded with windows of one size.
SIZE_STEP = 1.25


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lower = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    return word_hashes(pc.replace_substring_regex(lower, UNSPACED, r" \1 "), LETTERS_AND_DIGITS)


def _pairs(words: np.ndarray) -> np.ndarray:
    """Hash of each word and the next; the last word's is of no use."""
    return mix(words * np.uint64(3) + np.roll(words, -1))


def _runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each word on, as far as there are so many."""
    hashes = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for i in range(length):
        hashes = mix(hashes * np.uint64(3) + words[i : i + len(hashes)])
    return hashes


def least_edits(item: list[int], passage: list[int]) -> int:
    """Word edits between the item and the part of the passage that is most like it (bit-parallel)."""
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item):
        places[word] |= 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    more, less, edits = full, 0, len(item)
    best = edits
    for word in passage:
        same = places.get(word, 0)
        across = (((same & more) + more) ^ more) | same | less
        up, down = less | (full & ~(across | more)), more & across
        edits += bool(up & last) - bool(down & last)
        best = min(best, edits)
        up, down = up << 1, down << 1
        same |= less
        more, less = (down | ~(same | up)) & full, up & same & full
    return best


class ItemIndex:
    """A block of items, ready to be looked for in columns of texts."""

    def __init__(self, ids: list[int], texts: pa.Array, edited: int, short: bool = True):
        words, bounds = _words(texts)
        self.edited = edited
        # By row, as different texts may share an id.
        self.ids = ids
        items = {i: words[a:b] for i, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a}
        self.items = {i: w for i, w in items.items() if len(w) >= LEAST_WORDS}
        self.short: dict[int, dict[int, list[int]]] = defaultdict(dict)
        for i in items.keys() - self.items.keys() if short else ():
            self.short[len(items[i])].setdefault(int(_runs(items[i], len(items[i]))[0]), []).append(i)
        pairs = np.concatenate([np.empty(0, np.uint64), *(_pairs(w)[:-1] for w in self.items.values())])
        self.shift = np.uint64(64 - max(16, (64 * len(pairs)).bit_length()))
        self.known = np.zeros(1 << (64 - int(self.shift)), bool)
        self.known[pairs >> self.shift] = True
        self.sizes: dict[int, dict[int, np.ndarray]] = defaultdict(dict)
        for i, w in self.items.items():
            self.sizes[int(math.log(len(w), SIZE_STEP))][i] = w
        self.keys = {size: self._item_keys(size, items) for size, items in self.sizes.items()}

    def _edits(self, length: int) -> int:
        return length * self.edited // 100

    def _walks(self, size: int, words: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """For each walk and sample, a key per start. Walks end before the shortest item of this size does."""
        steps = max(PLACES_PER_SAMPLE, int(1.5 * SIZE_STEP**size))
        random = np.random.default_rng(size)
        for _ in range(WALKS):
            factors = random.integers(0, 1 << 63, steps, np.uint64) * np.uint64(2) + np.uint64(1)
            sampled = [set(random.choice(steps, PLACES_PER_SAMPLE, replace=False).tolist()) for _ in range(SAMPLES_PER_WALK)]
            keys = np.zeros((SAMPLES_PER_WALK, len(starts)), np.uint64)
            at = starts.copy()
            for step in range(steps):
                word = words[at]
                for i in (i for i, places in enumerate(sampled) if step in places):
                    keys[i] = mix(keys[i] ^ word) + np.uint64(step)
                at += ((word * factors[step]) >> np.uint64(63)).astype(np.int64)
                np.minimum(at, len(words) - 1, out=at)
            yield from keys

    def _item_keys(self, size: int, items: dict[int, np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per sample: the items' keys in order, and the items in that order."""
        padded = np.concatenate([part for w in items.values() for part in (w, np.zeros(len(w), np.uint64))])
        starts = np.cumsum([0, *(2 * len(w) for w in items.values())])[:-1]
        ids = np.array(list(items))
        ordered = ((keys, np.argsort(keys, kind="stable")) for keys in self._walks(size, padded, starts))
        return [(keys[order], ids[order]) for keys, order in ordered]

    def _starts(self, size: int, known: np.ndarray) -> np.ndarray:
        """Words at which a leaked item of this size may start; ``known`` counts the known word pairs up to each word."""
        lengths = list(map(len, self.sizes[size].values()))
        reach = max(lengths) + self._edits(max(lengths))
        least = max(1, min(n - 1 - 2 * self._edits(n) for n in lengths))
        ends = np.minimum(np.arange(reach, len(known) - 1 + reach), len(known) - 1)
        return np.flatnonzero(known[ends] - known[:-1] >= least)

    def find(self, texts: pa.Array) -> dict[tuple[int, int], int]:
        """(row, item id) to word edits, for each item that leaked into a row's text."""
        words, bounds = _words(texts)
        if len(words) == 0:
            return {}
        known = np.concatenate([[0], np.cumsum(self.known[_pairs(words) >> self.shift], dtype=np.int32)])
        near: dict[tuple[int, int], set[int]] = defaultdict(set)
        for size in self.sizes:
            starts = self._starts(size, known)
            rows = np.searchsorted(bounds, starts, side="right") - 1
            for keys, (item_keys, ids) in zip(self._walks(size, words, starts), self.keys[size]):
                first, last = np.searchsorted(item_keys, keys), np.searchsorted(item_keys, keys, side="right")
                for i in np.flatnonzero(last > first):
                    for item in ids[first[i] : last[i]].tolist():
                        near[int(rows[i]), item].add(int(starts[i]))
        found = self._find_short(words, bounds)
        for (row, item), at in near.items():
            begin = int(bounds[row])
            edits = self._settle(words[begin : bounds[row + 1]], self.items[item], sorted(a - begin for a in at))
            if edits <= self._edits(len(self.items[item])):
                key = row, self.ids[item]
                found[key] = min(edits, found.get(key, edits))
        return found

    def _find_short(self, words: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], int]:
        """As ``find``, for the items too short to be looked for with edits."""
        found = {}
        for length, items in self.short.items():
            runs = _runs(words, length)
            at = np.flatnonzero(np.isin(runs, np.array(list(items), np.uint64)))
            rows = np.searchsorted(bounds, at, side="right") - 1
            within = at + length <= bounds[rows + 1]
            for row, run in set(zip(rows[within].tolist(), runs[at[within]].tolist())):
                found |= {(row, self.ids[i]): 0 for i in items[run]}
        return found

    def _settle(self, text: np.ndarray, item: np.ndarray, starts: list[int]) -> int:
        """Least edits over the stretches around the starts; stretches that overlap are read once."""
        edits, reach, best, end = self._edits(len(item)), len(item) + self._edits(len(item)), len(item), -1
        stretches: list[list[int]] = []
        for start in starts:
            begin, stop = max(0, start - edits), start + reach + edits
            if begin <= end:
                stretches[-1][1] = stop
            else:
                stretches.append([begin, stop])
            end = stop
        for begin, stop in stretches:
            best = min(best, least_edits(item.tolist(), text[begin:stop].tolist()))
        return best


def leaked_items(docs: DataFrame, benchmark: DataFrame, edited: int = 20, short: bool = True) -> DataFrame:
    """(doc_id, item_id, edits): each item of ``benchmark`` (item_id, text) in each document it leaked into.

    Without ``short``, items under ``LEAST_WORDS`` words are not looked for.
    """

    def search(index: ItemIndex):
        def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = index.find(batch.column("text"))
                rows = batch.column("doc_id").take(pa.array([row for row, _ in found], pa.int64()))
                items = pa.array([item for _, item in found], pa.int64())
                yield pa.RecordBatch.from_arrays([rows, items, pa.array(found.values(), pa.int32())], ["doc_id", "item_id", "edits"])

        return read

    items = benchmark.where(F.col("text").isNotNull() & F.col("item_id").isNotNull()).select(F.col("item_id").cast("long"), "text")
    blocks = items.count() // ITEMS_PER_BLOCK + 1
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).distinct().toArrow()
        index = ItemIndex(rows["item_id"].to_pylist(), rows["text"].combine_chunks(), edited, short)
        found.append(texts.mapInArrow(search(index), "doc_id long, item_id long, edits int"))
    return reduce(DataFrame.unionAll, found).groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, edited: int = 20) -> DataFrame:
    """``docs`` without the documents that hold a leaked item of ``LEAST_WORDS`` words or more; rows without id stay."""
    leaks = leaked_items(docs, benchmark, edited, short=False).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)
