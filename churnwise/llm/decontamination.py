"""Documents that contain passages of a benchmark, by a prefix-filtered set join.

Each item is cut into windows of consecutive words. A document can contain a window only if it has
the window's rarest shingle, so that one shingle is the window's whole join prefix. Documents are
probed for these prefixes; the places of the shingle in the window and in the document fix where
the window would have to stand, which must lie within the document; there it is compared word by
word. Rarity is counted over all documents.

The windows go to every task in blocks of bounded size. There is one block unless the benchmark
has more than BLOCK_BYTES of text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.components import materialized
from churnwise.llm.words import ALNUM, owners, shingle_hashes, text_slices, word_hashes

WINDOW_WORDS, SHINGLE_WORDS = 13, 3
#: Benchmark text that tasks hold at once.
BLOCK_BYTES = 8 << 20


class ShingleSet:
    """Finds where members of a small set of shingles stand in many texts."""

    def __init__(self, by_size: dict[int, np.ndarray]):
        self.members = {k: np.unique(x) for k, x in by_size.items() if len(x)}
        self.offset = dict(zip(self.members, np.cumsum([0, *(len(x) for x in self.members.values())])))
        self.count = sum(len(x) for x in self.members.values())
        self.maybe = np.zeros(1 << 22, bool)  # most shingles are ruled out by 22 bits of their hash
        for x in self.members.values():
            self.maybe[x >> np.uint64(42)] = True

    def index(self, size: int, hashes: np.ndarray) -> np.ndarray:
        """Numbers of members among all sizes; the hashes must be members."""
        return self.offset[size] + np.searchsorted(self.members[size], hashes)

    def find(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and member numbers of all members in the texts."""
        last = np.repeat(first[1:], np.diff(first))
        at, which = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for size, members in self.members.items():
            runs = shingle_hashes(words, size)
            near = np.flatnonzero(self.maybe[runs >> np.uint64(42)])
            near = near[near + size <= last[near]]
            spot = np.minimum(np.searchsorted(members, runs[near]), len(members) - 1)
            true = members[spot] == runs[near]
            at.append(near[true])
            which.append(self.offset[size] + spot[true])
        return np.concatenate(at), np.concatenate(which)


class Windows:
    """The different windows of a block of benchmark items."""

    def __init__(self, texts: list[str], window: int, shingle: int):
        self.words, first = word_hashes(pa.array(texts, pa.string()), ALNUM)
        count = np.diff(first)
        length = np.minimum(count, window)
        per_item = np.where(count > 0, count - length + 1, 0)
        item = np.repeat(np.arange(len(texts)), per_item)
        begin = first[item] + np.arange(len(item)) - np.repeat(np.cumsum(per_item) - per_item, per_item)
        length = length[item]
        key = np.zeros(len(item), np.uint64)
        for size in np.unique(length):
            key[length == size] = shingle_hashes(self.words, int(size))[begin[length == size]]
        _, one, number = np.unique(key, return_index=True, return_inverse=True)
        self.begin, self.length = begin[one], length[one]
        order = np.argsort(number, kind="stable")
        self.items, self.items_from = item[order], np.concatenate([[0], np.cumsum(np.bincount(number, minlength=len(one)))])
        self.shingle = shingle
        self.shingles = ShingleSet({k: shingle_hashes(self.words, k)[self._starts(k)] for k in range(1, shingle + 1)})

    def _size(self) -> np.ndarray:
        return np.minimum(self.length, self.shingle)

    def _starts(self, size: int) -> np.ndarray:
        """Where the windows' shingles of one size start."""
        of = self._size() == size
        n = self.length[of] - size + 1
        return np.unique(np.repeat(self.begin[of], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n))

    def choose_prefixes(self, documents: np.ndarray) -> None:
        """Index each window by its rarest shingle. ``documents``: how often each shingle occurs."""
        best, place = np.full(len(self.begin), -1), np.zeros(len(self.begin), np.int64)
        for size in self.shingles.members:
            runs = shingle_hashes(self.words, size)
            for k in range(int(self.length.max()) - size + 1):
                of = np.flatnonzero((self._size() == size) & (self.length - size >= k))
                own = self.shingles.index(size, runs[self.begin[of] + k])
                better = (best[of] < 0) | (documents[own] < documents[best[of]])
                best[of[better]], place[of[better]] = own[better], k
        order = np.argsort(best, kind="stable")
        self.by_prefix, self.place = order, place
        self.prefix_from = np.concatenate([[0], np.cumsum(np.bincount(best, minlength=self.shingles.count))])

    def occurrences(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and number of every window that stands in one of the texts."""
        at, prefix = self.shingles.find(words, first)
        n = self.prefix_from[prefix + 1] - self.prefix_from[prefix]
        window = self.by_prefix[np.repeat(self.prefix_from[prefix], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
        at = np.repeat(at, n)
        text = np.searchsorted(first, at, side="right") - 1
        start = at - self.place[window]
        fits = (start >= first[text]) & (start + self.length[window] <= first[text + 1])
        start, window = start[fits], window[fits]
        for k in range(int(self.length.max(initial=0))):
            same = (k >= self.length[window]) | (words[np.minimum(start + k, len(words) - 1)] == self.words[np.minimum(self.begin[window] + k, len(self.words) - 1)])
            start, window = start[same], window[same]
        return start, window


def _count_shingles(batches: Iterable[pa.RecordBatch], windows) -> Iterator[pa.RecordBatch]:
    shingles = windows.value.shingles
    n = np.zeros(shingles.count, np.int64)
    for batch in text_slices(batches, "text"):
        _, found = shingles.find(*word_hashes(batch.column("text"), ALNUM))
        n += np.bincount(found, minlength=len(n))
    seen = np.flatnonzero(n)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(n[seen])], ["shingle", "n"])


def _match(batches: Iterable[pa.RecordBatch], windows, names: list[str | None]) -> Iterator[pa.RecordBatch]:
    index = windows.value
    for batch in text_slices(batches, "text"):
        words, first = word_hashes(batch.column("text"), ALNUM)
        start, window = index.occurrences(words, first)
        cover = np.zeros(len(words) + 1, np.int64)
        np.add.at(cover, start, 1)
        np.add.at(cover, start + index.length[window], -1)
        hit = np.flatnonzero(np.cumsum(cover)[:-1])
        text = owners(first)
        found = {k: set() for k in np.unique(text[hit])}
        for t, w in np.unique(np.stack([text[start], window], axis=1), axis=0):
            found[t].update(names[i] for i in index.items[index.items_from[w] : index.items_from[w + 1]])
        items = [sorted(found.get(k, set()) - {None}) for k in range(batch.num_rows)]
        hits = pa.ListArray.from_arrays(pa.array(np.searchsorted(hit, first), pa.int32()), pa.array(hit - first[text[hit]], pa.int32()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("id"), pa.array(np.diff(first)), hits, pa.array(items, pa.list_(pa.string()))], ["row", "id", "n_words", "hits", "items"]
        )


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row per row of ``docs``: the id, ``n_words``, ``hits`` (positions of the words that lie in an
    occurrence of a window) and ``items`` (ids, as sorted strings, of items with an occurring window).

    A window is ``window_words`` consecutive words of an item; an item of fewer words is one window.
    Words are compared in lower case (A-Z only). Null texts have no words, and items without words
    match nothing. Rows of the benchmark that share an id are one item; the words of items without
    an id count as hits, but the items can't be named. Other columns are not read.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.coalesce(F.col(item_text).cast("string"), F.lit("")).alias("text"))
    blocks = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes) + 1
    given = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    if blocks > 1:
        given = materialized(given)
    kind = given.schema["id"].dataType.simpleString()
    found = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        index = Windows([r.text for r in own], window_words, shingle_words)
        sent = spark.sparkContext.broadcast(index)
        counted = given.select("text").mapInArrow(lambda batches, w=sent: _count_shingles(batches, w), "shingle long, n long")
        documents = np.zeros(max(1, index.shingles.count), np.int64)
        if index.shingles.count:
            for r in counted.groupBy("shingle").agg(F.sum("n").alias("n")).collect():
                documents[r.shingle] = r.n
        index.choose_prefixes(documents)
        sent, names = spark.sparkContext.broadcast(index), [r.item for r in own]
        found.append(given.mapInArrow(lambda batches, w=sent, n=names: _match(batches, w, n), f"row long, id {kind}, n_words long, hits array<int>, items array<string>"))
    result = found[0]
    if blocks > 1:
        merged = reduce(DataFrame.union, found).groupBy("row")
        result = merged.agg(
            F.min("id").alias("id"),
            F.max("n_words").alias("n_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
    return result.select(F.col("id").alias(doc_id), "n_words", "hits", "items")
