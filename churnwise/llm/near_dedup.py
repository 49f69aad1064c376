"""Near-duplicate classes of documents by MinHash.

1. Every document's set of word shingles is sketched with *fast similarity sketching*: round by
   round, each shingle is thrown into one bin of the sketch, and a bin keeps its smallest value of
   the earliest round that reached it. Large sets fill the sketch in one or two rounds; after as
   many rounds as bins, each further round fills one given bin, so no coordinate stays empty.
2. Documents that agree on all coordinates of a band share a bucket and are candidates. With the
   default 40 bands of 7, a pair at the default similarity of 0.80 is missed with a chance of about
   one in ten thousand, and a pair at 0.33 shares a bucket in one case of sixty.
3. Candidates are compared exactly, on full shingle sets: first each document with the smallest id
   that it shares a bucket with. This connects most families of copies. Then, in buckets that still
   hold several classes, the documents outside the largest class are compared with all others. So
   the work follows the buckets, however many documents are connected through them. Large buckets are
   cut into blocks, and each pair of blocks is compared in a task of its own, so memory stays bounded.

Documents with equal shingle sets are represented by one of them until the last step, so copies
cost nothing beyond their sketch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.components import brief_shuffles, connected_components, likely_rows, materialized
from churnwise.llm.words import SPACED, mix, shingle_hashes, text_slices, word_hashes

BANDS, ROWS = 40, 7
#: Shingles of a bucket that one block holds at most (8 bytes each), unless one document has more.
BLOCK_SHINGLES = 1_000_000


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, sorted; a text of fewer words has its whole sequence as one."""
    words, first = word_hashes(column, SPACED)
    runs = shingle_hashes(words, size)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= size:
            x = np.sort(runs[a : b - size + 1])
            sets.append(x[np.concatenate([[True], x[1:] != x[:-1]])])
        else:
            sets.append(shingle_hashes(words[a:b], int(b - a)) if b > a else words[:0])
    return sets


def sketch(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """A row of ``bins`` coordinates for each non-empty set; two sets agree on a coordinate with
    a probability equal to their similarity."""
    out = np.full((len(sets), bins), np.iinfo(np.uint64).max)
    open_sets = np.arange(len(sets))
    for turn in range(2 * bins):
        if not len(open_sets):
            break
        own = [sets[k] for k in open_sets]
        values = mix(np.concatenate(own) + mix(np.array([turn + 1], np.uint64)))
        rows = np.repeat(open_sets, [len(x) for x in own])
        # the first turns choose a bin for each element, the others put all elements in one bin
        to = ((values >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64) if turn < bins else np.full(len(values), turn - bins)
        ranked = np.uint64(turn << 48) | (mix(values) >> np.uint64(16))
        np.minimum.at(out.ravel(), rows * bins + to, ranked)
        open_sets = open_sets[(out[open_sets] == np.iinfo(np.uint64).max).any(axis=1)]
    return out


def _signatures(batches: Iterable[pa.RecordBatch], size: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        sets = shingle_sets(batch.column("text"), size)
        filled = [k for k, x in enumerate(sets) if len(x)]
        coordinates = sketch([sets[k] for k in filled], bands * rows).reshape(len(filled), bands, rows)
        keys = np.zeros((len(filled), bands), np.uint64)
        for r in range(rows):
            keys = mix(keys * np.uint64(31) + coordinates[:, :, r])
        keys = mix(keys + np.arange(bands, dtype=np.uint64)).astype(np.int64)
        lengths = np.zeros(len(sets), np.int32)
        lengths[filled] = bands
        sums = [(int(x.sum(dtype=np.uint64)), int(mix(x).sum(dtype=np.uint64))) for x in sets]
        low, high = (np.array([s[k] for s in sums], np.uint64).astype(np.int64) for k in (0, 1))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.array([len(x) for x in sets], pa.int64()),
                pa.array(low),
                pa.array(high),
                pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), pa.array(keys.ravel())),
            ],
            ["id", "n_shingles", "set_a", "set_b", "bands"],
        )


def _full_sets(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        sets = pa.array([x.tobytes() for x in shingle_sets(batch.column("text"), size)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("places"), sets], ["id", "places", "shingles"])


def linked_pairs(ids: np.ndarray, parts: np.ndarray, classes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs that connect whatever is similar enough: at most one fewer than there are classes.

    ``classes``: sets of equal value are connected already. ``parts``: if there are two values, only
    sets of different parts are compared.
    """
    sizes = np.array([len(x) for x in sets])
    order = np.argsort(sizes, kind="stable")
    ids, parts, classes, sizes, sets = ids[order], parts[order], classes[order], sizes[order], [sets[k] for k in order]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    _, words = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(words.max() + 1, bool)
    group = classes.copy()
    across = parts.min() != parts.max()
    pairs = []
    for u in range(len(ids) - 1):
        # a set over 100/percent times as large can't be similar enough
        end = int(np.searchsorted(sizes * percent, sizes[u] * 100, side="right"))
        rest = group[u + 1 : end] != group[u]
        if across:
            rest &= parts[u + 1 : end] != parts[u]
        if not rest.any():
            continue
        own = words[bounds[u] : bounds[u + 1]]
        marked[own] = True
        shared = np.add.reduceat(marked[words[bounds[u + 1] : bounds[end]]], bounds[u + 1 : end] - bounds[u + 1], dtype=np.int64)
        marked[own] = False
        for v in np.flatnonzero(rest & (100 * shared >= percent * (sizes[u] + sizes[u + 1 : end] - shared))) + u + 1:
            if group[v] != group[u]:
                pairs.append((int(ids[u]), int(ids[v])))
                group[group == group[v]] = group[u]
    return pairs


def _compare(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by pair of blocks; each pair is compared once its last row is in."""
    key, rows = None, []

    def links() -> pa.RecordBatch:
        pairs = linked_pairs(*(np.array([r[k] for r in rows]) for k in range(3)), [np.frombuffer(r[3], np.uint64) for r in rows], percent) if len(rows) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("bucket", "block_a", "block_b", "id", "part", "class", "shingles")]
        for *group, row_id, part, known, shingles in zip(*columns):
            if group != key:
                yield links()
                key, rows = group, []
            rows.append((row_id, part, known, shingles))
    yield links()


def _confirmed(given: DataFrame, members: DataFrame, size: int, percent: int, block_shingles: int) -> DataFrame:
    """Links (a, b) between members of a bucket, confirmed on full sets.

    ``members`` has ``bucket, id, n_shingles, class`` and ``few``: members for which it is true are
    compared with all others of the bucket, the rest only with them.
    """
    blocks = lambda few: F.ceil(F.coalesce(F.sum(F.when(F.col("few") == few, F.col("n_shingles"))), F.lit(0)) / block_shingles).cast("int")
    cut = members.groupBy("bucket").agg(blocks(True).alias("n_few"), blocks(False).alias("n_rest"))
    hashed = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    placed = members.join(cut, "bucket")
    part = F.when(F.col("few"), hashed(F.col("n_few"))).otherwise(F.col("n_few") + hashed(F.col("n_rest")))
    met = F.when(F.col("few"), F.col("n_few") + F.col("n_rest")).otherwise(F.col("n_few"))
    places = placed.groupBy("id").agg(F.collect_list(F.struct("bucket", "class", part.alias("part"), met.alias("met"))).alias("places"))
    # a document's text is read once, whatever the number of its buckets
    texts = likely_rows(given, places, "id").join(places, "id")
    kinds = "id long, places array<struct<bucket: long, class: long, part: int, met: int>>, shingles binary"
    sets = texts.mapInArrow(lambda batches: _full_sets(batches, size), kinds).select("id", "shingles", F.inline("places"))
    pairs = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("met") - 1)))
    pairs = pairs.withColumns({"block_a": F.least("part", "other"), "block_b": F.greatest("part", "other")}).drop("other", "met")
    group = ["bucket", "block_a", "block_b"]
    return pairs.repartition(*group).sortWithinPartitions(*group).mapInArrow(lambda batches: _compare(batches, percent), "a long, b long")


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
    bands: int = BANDS,
    rows: int = ROWS,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """One row per row of ``docs``: the id, ``n_shingles`` and ``component_id``, the smallest id that a
    chain of documents leads to, each sharing at least ``percent`` percent of all its shingles with the next.

    Ids are integers. Texts without words (null, empty, white space) have no shingles and link with
    nothing. Rows that share an id count as one document. Rows without an id keep a null component
    and never name a class. Other columns of ``docs`` are not read.
    """
    with brief_shuffles(docs.sparkSession):
        given = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
        signed = materialized(
            given.mapInArrow(lambda batches: _signatures(batches, shingle_words, bands, rows), "id long, n_shingles long, set_a long, set_b long, bands array<long>")
        )
        same = ["n_shingles", "set_a", "set_b"]
        named = signed.where("n_shingles > 0 and id is not null")
        classes = named.groupBy(*same).agg(F.min(F.struct("id", "bands")).alias("first")).select(*same, F.col("first.id").alias("id"), F.col("first.bands").alias("bands"))
        classes = materialized(classes)

        in_bucket = classes.select("id", "n_shingles", F.explode("bands").alias("bucket"))
        shared = in_bucket.groupBy("bucket").agg(F.min("id").alias("lowest"), F.max("id").alias("highest")).where("lowest < highest")
        in_bucket = materialized(in_bucket.join(shared.drop("highest"), "bucket"))

        # each document and the smallest one that it shares a bucket with
        stars = in_bucket.groupBy("id", "n_shingles").agg(F.min("lowest").alias("bucket")).where("bucket < id")
        centres = in_bucket.join(stars.select(F.col("bucket").alias("id")).distinct(), "id", "left_semi").select("id", "n_shingles").distinct()
        stars = stars.select("bucket", "id", "n_shingles", F.lit(False).alias("few")).union(centres.select("id", "id", "n_shingles", F.lit(True)))
        confirm = lambda members: materialized(_confirmed(given, members, shingle_words, percent, block_shingles))
        links = confirm(stars.withColumn("class", F.col("id")))

        # buckets that hold several classes still; those with the same documents count once
        known = connected_components(links, "a", "b").select(F.col("node").alias("id"), "component")
        labelled = in_bucket.join(known, "id", "left").select("bucket", "id", "n_shingles", F.coalesce("component", "id").alias("class"))
        sizes = labelled.groupBy("bucket", "class").agg(F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("ids"))
        buckets = sizes.groupBy("bucket").agg(F.count("*").alias("classes"), F.sum("n").alias("n"), F.sum("ids").alias("ids"), F.max(F.struct("n", "class"))["class"].alias("largest"))
        buckets = buckets.where("classes > 1").groupBy("n", "ids").agg(F.min(F.struct("bucket", "largest")).alias("one")).select("one.*")
        mixed = labelled.join(buckets, "bucket").select("bucket", "id", "n_shingles", "class", (F.col("class") != F.col("largest")).alias("few"))
        links = links.union(confirm(mixed))

        linked = connected_components(links, "a", "b").withColumnRenamed("node", "id")

    classes = classes.select(*same, "id").join(linked, "id", "left").select(*same, F.coalesce("component", "id").alias("component"))
    found = signed.join(classes, same, "left")
    return found.select(F.col("id").alias(doc_id), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
