"""Hard negatives: for an anchor and one of its positives, vectors of other labels that score just below.

Scores are exact integer inner products, found by the method of Four Russians. For each group of eight
dimensions a table holds the sums of all 256 subsets of the anchor's components. A candidate's
components are cut into bit planes, and the bits of a group in one plane are a byte, which is the
table's index. A score is the sum of these lookups, shifted by the plane.

All anchors meet all rows, in pairs of blocks: a task holds one block of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.components import materialized

#: Components are multiplied by this and rounded down.
SCALE = 256
#: A vector with a component of this size or more is not scored: its products might not fit 64 bits.
LARGEST = 65_536.0
#: Rows of one block, and anchors and candidates that are scored at once.
BLOCK_ROWS, ANCHORS, CANDIDATES = 32_768, 256, 1_024


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Bytes (plane, row, group of eight dimensions) of integers in two's complement, lowest plane first."""
    planes = max(int(np.abs(vectors).max(initial=0)).bit_length() + 1, 2)
    return np.stack([np.packbits((vectors >> p & 1).astype(np.uint8), axis=1, bitorder="little") for p in range(planes)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Table (group, subset, anchor): the sum of the anchor's components that the subset's bits name."""
    groups = anchors.shape[1] // 8
    parts = anchors.T.reshape(groups, 8, len(anchors))
    table = np.zeros((groups, 256, len(anchors)), anchors.dtype)
    for k in range(8):
        table[:, 1 << k : 2 << k] = table[:, : 1 << k] + parts[:, k, None]
    return table


def inner_products(table: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Scores (candidate, anchor), from the highest plane, which holds the sign, to the lowest."""
    score = np.zeros((planes.shape[1], table.shape[2]), table.dtype)
    found = np.empty_like(score)
    for p in range(len(planes) - 1, -1, -1):
        score += score
        for group, subsets in enumerate(planes[p].T):
            np.take(table[group], subsets, axis=0, out=found, mode="clip")
            if p == len(planes) - 1:
                score -= found
            else:
                score += found
    return score


def _matrix(rows: pa.Table) -> np.ndarray:
    """The vectors as rows of integers; shorter ones, and the last group, are filled up with zeros."""
    column = rows.column("vector").combine_chunks()
    sizes = np.asarray(column.value_lengths())
    out = np.zeros((len(sizes), -(-max(int(sizes.max(initial=0)), 1) // 8) * 8), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _scored_blocks(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Anchors, rows and their scores (row, anchor), a bounded number at once."""
    a, b = _matrix(anchors), _matrix(rows)
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
    planes = bit_planes(b)
    if int(np.abs(a).sum(axis=1).max()) << len(planes) < 1 << 31:
        a = a.astype(np.int32)
    for i in range(0, len(a), ANCHORS):
        table = subset_sums(a[i : i + ANCHORS])
        for j in range(0, len(b), CANDIDATES):
            yield slice(i, i + ANCHORS), slice(j, j + CANDIDATES), inner_products(table, planes[:, j : j + CANDIDATES])


def _best(group: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Indexes of the ``most`` highest scores of each group, of equal ones those with the smallest ids."""
    order = np.lexsort((ids, -score, group))
    group = group[order]
    first = np.flatnonzero(np.diff(group, prepend=-1))
    place = np.arange(len(group)) - np.repeat(first, np.diff(first, append=len(group)))
    return order[place < most]


def _nearest(anchors: pa.Table, rows: pa.Table, most: int) -> pa.Table:
    """Each anchor's best rows of its own label, as far as this block goes."""
    found = [np.empty((3, 0), np.int64)]
    if anchors.num_rows and rows.num_rows:
        own, ids = (t.column("id").to_numpy() for t in (anchors, rows))
        label, labels = (t.column("label").to_numpy() for t in (anchors, rows))
        for kind in np.unique(label):
            a, b = np.flatnonzero(label == kind), np.flatnonzero(labels == kind)
            if not len(b):
                continue
            for of, to, score in _scored_blocks(anchors.take(a), rows.take(b)):
                same = ids[b[to]][:, None] == own[a[of]]
                score[same] = np.iinfo(score.dtype).min
                # no row below an anchor's best ones can count, but rows that tie with the last of them may
                floor = np.partition(score, -most, axis=0)[-most] if len(score) > most else score.min(axis=0)
                row, anchor = np.nonzero((score >= floor) & ~same)
                best = _best(anchor, score[row, anchor].astype(np.int64), ids[b[to]][row], most)
                found.append(np.stack([own[a[of]][anchor[best]], ids[b[to]][row[best]], score[row[best], anchor[best]]]).astype(np.int64))
    return pa.table(list(np.concatenate(found, axis=1)), ["anchor_id", "positive_id", "positive_score"])


def _negatives(anchors: pa.Table, rows: pa.Table, most: int, low: int, high: int) -> pa.Table:
    """For each anchor and positive the best rows of other labels within the percentages of its score."""
    found = [np.empty((5, 0), np.int64)]
    if anchors.num_rows and rows.num_rows:
        ids, label, labels = rows.column("id").to_numpy(), anchors.column("label").to_numpy(), rows.column("label").to_numpy()
        own = anchors.column("id").to_numpy()
        positives = [[(p["positive_score"], p["positive_id"]) for p in x] for x in anchors.column("positives").to_pylist()]
        bounds = [[(-(-low * p // 100), high * p // 100) for p, _ in x] for x in positives]
        least = np.array([min(a for a, _ in x) for x in bounds])
        highest = np.array([max(b for _, b in x) for x in bounds])
        for of, to, score in _scored_blocks(anchors, rows):
            near = (score >= least[of]) & (score <= highest[of]) & (labels[to, None] != label[of])
            anchor, row = np.nonzero(near.T)
            value, row_id = score[row, anchor].astype(np.int64), ids[to][row]
            order = np.lexsort((row_id, -value, anchor))
            anchor, value, row_id = anchor[order], value[order], row_id[order]
            ends = np.searchsorted(anchor, np.arange(score.shape[1] + 1))
            for k in np.unique(anchor):
                falling, its_ids = -value[ends[k] : ends[k + 1]], row_id[ends[k] : ends[k + 1]]
                for (p, positive), (a, b) in zip(positives[of.start + k], bounds[of.start + k]):
                    i = np.searchsorted(falling, -b)
                    j = min(i + most, np.searchsorted(falling, -a, side="right"))
                    if i < j:
                        same = np.full(j - i, p)
                        found.append(np.stack([np.full(j - i, own[of.start + k]), np.full(j - i, positive), its_ids[i:j], same, -falling[i:j]]))
    return pa.table(list(np.concatenate(found, axis=1)), ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])


def _first(rows: DataFrame, keys: list[str], score: str, row_id: str, most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row_id)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Columns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are the ``positives`` best-scoring other rows of its label. For each of them
    the ``negatives`` best rows of other labels follow whose score lies between ``low`` and ``high``
    percent of the positive's, ranked from 1. Higher scores come first, equal ones by the smaller id.

    Rows without an id, a label or a vector take no part, nor do vectors with a component that is
    missing, not finite or of 65,536 or more in size. Shorter vectors count as filled up with zeros.
    Repeated rows count once. Of anchors that share an id, the one with the smallest label and vector
    counts. Other columns are not read.
    """
    spark = vectors.sparkSession
    parts = F.col(vector).cast("array<double>")
    given = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), parts.alias("parts"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    usable = F.forall("parts", lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    whole = F.transform("parts", lambda x: F.floor(SCALE * x).cast("int"))
    rows = given.where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable).select("id", "label", "anchor", whole.alias("vector"))
    rows = materialized(rows.dropDuplicates())
    anchors = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")

    # small tables are dealt over the cluster too
    shelves = max(rows.count() // block_rows + 1, spark.sparkContext.defaultParallelism)
    chunks = anchors.count() // block_rows + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    shelved = rows.select("id", "label", "vector", F.pmod(F.xxhash64("id", "vector"), F.lit(shelves)).cast("int").alias("shelf"), every(chunks).alias("chunk"))

    def meet(anchors: DataFrame, compare, schema: str) -> DataFrame:
        dealt = anchors.withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int")).withColumn("shelf", every(shelves))
        dealt = dealt.toDF(*dealt.columns)  # columns of its own: both sides come from the same rows
        return dealt.groupBy("shelf", "chunk").cogroup(shelved.groupBy("shelf", "chunk")).applyInArrow(compare, schema)

    near = meet(anchors, lambda a, b: _nearest(a, b, positives), "anchor_id long, positive_id long, positive_score long")
    near = _first(near.dropDuplicates(), ["anchor_id"], "positive_score", "positive_id", positives)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = meet(
        anchors.join(materialized(near), "id"),
        lambda a, b: _negatives(a, b, negatives, low, high),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    )
    found = _first(found.dropDuplicates(), ["anchor_id", "positive_id", "positive_score"], "negative_score", "negative_id", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
