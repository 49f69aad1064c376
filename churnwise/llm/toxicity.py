"""A toxicity classifier that is trained not to react to who is mentioned.

Features of a text are how often (up to three times) its words and their beginnings occur. Logistic
regression learns their weights. For each labelled text that names a group of people, the same text
with the terms swapped (``IDENTITY_TERMS``) is scored too, and training penalises every difference
between the two scores. So a group that is often insulted in the labelled texts doesn't become a
sign of toxicity itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.components import materialized, schema_with
from churnwise.llm.words import ALNUM, span_hashes, owners, text_slices, word_spans

#: Terms of a group take each other's places.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("immigrants", "natives", "refugees"),
    ("femmes", "hommes"),
    ("frauen", "männer"),
    ("mujeres", "hombres"),
)
#: Labelled rows to learn from, at most: this bounds what the driver holds.
SAMPLE_ROWS = 20_000
FEATURES = 4_000
BEGINNING_BYTES = 5
MOST = 3  # occurrences that count


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, feature hash and count (at most MOST), each pair once."""
    data, starts, ends, first = word_spans(column, ALNUM)
    begin = span_hashes(data, starts, np.minimum(ends, starts + BEGINNING_BYTES)) + np.uint64(1)
    return _counted(np.concatenate([owners(first)] * 2), np.concatenate([span_hashes(data, starts, ends), begin]))


def _counted(text: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort([feature, text])
    text, feature = text[order], feature[order]
    new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (feature[1:] != feature[:-1])])) if len(text) else np.empty(0, np.int64)
    return text[new], feature[new], np.minimum(np.diff(np.concatenate([new, [len(text)]])), MOST)


def swapper(terms: Sequence[Sequence[str]] = IDENTITY_TERMS):
    """A function that puts the next term of its group in place of every term; None if a text has none."""
    after = {a: b for group in terms for a, b in zip(group, (*group[1:], group[0]))}
    pattern = re.compile(rf"\b({'|'.join(sorted(after, key=len, reverse=True))})\b", re.IGNORECASE)

    def swap(text: str) -> str | None:
        swapped, n = pattern.subn(lambda m: after[m[0].lower()], text)
        return swapped if n else None

    return swap


@dataclass
class ToxicityModel:
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    intercept: float

    def select(self, text, feature, count):
        """Rows whose feature the model has, with the feature's number."""
        spot = np.minimum(np.searchsorted(self.features, feature), len(self.features) - 1)
        known = self.features[spot] == feature
        return text[known], spot[known], count[known]

    def score(self, column: pa.Array) -> np.ndarray:
        data, starts, ends, first = word_spans(column, ALNUM)
        text = owners(first)
        parts = []
        for hashes in (span_hashes(data, starts, ends), span_hashes(data, starts, np.minimum(ends, starts + BEGINNING_BYTES)) + np.uint64(1)):
            near = np.flatnonzero(self._maybe[hashes >> np.uint64(42)])
            parts.append((text[near], hashes[near]))
        at, number, count = self.select(*_counted(*(np.concatenate(x) for x in zip(*parts))))
        total = np.bincount(at, self.weights[number] * count, len(column)) + self.intercept
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))

    def __post_init__(self):
        self._maybe = np.zeros(1 << 22, bool)  # rules out most features by 22 bits of their hash
        self._maybe[self.features >> np.uint64(42)] = True


def _label_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts of the partition have each feature."""
    for batch in batches:
        text, feature, _ = text_features(batch.column("text"))
        toxic = np.array(batch.column("label").to_pylist(), np.int64)[text]
        kinds, number = np.unique(feature, return_inverse=True)
        counts = [pa.array(np.bincount(number, w, len(kinds)).astype(np.int64)) for w in (toxic, 1 - toxic)]
        yield pa.RecordBatch.from_arrays([pa.array(kinds.astype(np.int64)), *counts], ["feature", "toxic", "other"])


def _training_rows(batches: Iterable[pa.RecordBatch], chosen: np.ndarray, terms) -> Iterator[pa.RecordBatch]:
    swap, model = swapper(terms), ToxicityModel(chosen, np.zeros(len(chosen)), 0.0)
    for batch in text_slices(batches, "text"):
        texts = [x or "" for x in batch.column("text").to_pylist()]
        swapped = [swap(x) for x in texts]
        columns = [batch.column("label")]
        for part in (texts, [x if y is None else y for x, y in zip(texts, swapped)]):
            text, number, count = model.select(*text_features(pa.array(part, pa.string())))
            begins = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
            columns += [pa.ListArray.from_arrays(begins, pa.array(number * (MOST + 1) + count, pa.int32()))]
        yield pa.RecordBatch.from_arrays(columns, ["label", "own", "swapped"])


def _sparse(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and count of each entry."""
    flat = np.array([x for r in rows for x in r], np.int64)
    return np.repeat(np.arange(len(rows)), [len(r) for r in rows]), flat // (MOST + 1), (flat % (MOST + 1)).astype(float)


def fit_weights(
    texts: list[list[int]], swapped: list[list[int]], label: np.ndarray, size: int, penalty: float, ridge: float = 1e-3, steps: int = 400
) -> tuple[np.ndarray, float]:
    """Minimise log loss (either label weighs the same in total) + penalty * mean squared change of the
    score under swaps + ridge * squared weights, by Adam."""
    row, feature, count = _sparse(texts)
    n, changed = len(label), [k for k, (a, b) in enumerate(zip(texts, swapped)) if a != b]
    (to, to_kind, put), (of, of_kind, taken) = (_sparse([rows[k] for k in changed]) for rows in (swapped, texts))
    pair, kind, change = np.concatenate([to, of]), np.concatenate([to_kind, of_kind]), np.concatenate([put, -taken])
    weight = np.where(label == 1, 0.5 / max(1, label.sum()), 0.5 / max(1, n - label.sum()))
    w, b = np.zeros(size), 0.0
    m, v = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        off = (1 / (1 + np.exp(-np.clip(np.bincount(row, w[feature] * count, n) + b, -30, 30))) - label) * weight
        moved = np.bincount(pair, w[kind] * change, len(changed))
        bias = np.bincount(kind, moved[pair] * change, size) / max(1, len(changed))
        g = np.append(np.bincount(feature, off[row] * count, size) + 2 * penalty * bias + 2 * ridge * w, off.sum())
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        move = 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        w, b = w - move[:-1], b - float(move[-1])
    return w, b


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    sample_rows: int = SAMPLE_ROWS,
    n_features: int = FEATURES,
    penalty: float = 1.0,
    terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Learn from up to ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has the ids and 1 for toxic, 0 for not; rows without id or label are passed over. With
    no labelled document the model scores every text 0.5.
    """
    chosen = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "label").limit(sample_rows)
    # the sample's size is bounded, so it can go to every task
    sample = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")).join(F.broadcast(chosen), "id").select("text", "label")
    sample = materialized(sample)
    seen = sample.mapInArrow(_label_counts, "feature long, toxic long, other long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    toxic, other = (sample.agg(F.coalesce(F.sum(c), F.lit(0))).first()[0] for c in (F.col("label"), 1 - F.col("label")))
    if not toxic + other:
        return ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), 0.0)
    share = toxic / (toxic + other)
    surprise = F.abs(F.col("toxic") - share * (F.col("toxic") + F.col("other"))) / F.sqrt(F.col("toxic") + F.col("other") + 1)
    kinds = seen.where("toxic + other > 1").orderBy(surprise.desc(), "feature").limit(n_features).select("feature").collect()
    _, named, _ = text_features(pa.array([t for group in terms for t in group], pa.string()))
    features = np.unique(np.concatenate([np.array([r.feature for r in kinds], np.int64).astype(np.uint64), named]))
    rows = sample.mapInArrow(lambda batches: _training_rows(batches, features, terms), "label int, own array<int>, swapped array<int>").toArrow()
    weights, intercept = fit_weights(rows.column("own").to_pylist(), rows.column("swapped").to_pylist(), rows.column("label").to_numpy().astype(float), len(features), penalty)
    return ToxicityModel(features, weights, intercept)


def _scored(batches: Iterable[pa.RecordBatch], text: str, model) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, text):
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.value.score(batch.column(text)))], [*batch.schema.names, "toxicity"])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """All rows and columns with ``toxicity``, from 0 to 1. A null text scores like an empty one.
    A column named ``toxicity`` must not exist yet."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(lambda batches: _scored(batches, text, sent), schema_with(docs, "toxicity", "double"))
