"""A bigram language model by deleted interpolation, which scores whole texts.

The probability of a token is a mixture of three estimates: how often it followed the token before
it, how often it occurs, and one share for each known type. The mixture's weights depend on how often
the token before was seen (one bucket for each power of two). They are learned by expectation-
maximisation on held-out counts: each token of the training documents is judged by the counts of
everything but itself.

Counts come from all training documents. A token table would have one row for each word of the
corpus, so the shuffles move sorted arrays instead: documents fall into blocks of bounded size by a
hash, and each block asks for the counts of its own distinct words and pairs. Each range of the hash
space adds up what the blocks counted and answers all of them. Of very many blocks, neighbours first
add up theirs and ask as one, so that the number of arrays grows with the corpus and not with its square.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from churnwise.llm.components import materialized
from churnwise.llm.words import SPACED, mix, text_slices, word_hashes

#: Text of one block.
BLOCK_BYTES = 8 << 20
#: Blocks that share one task, ranges that a block's hashes fall into, and senders that a range answers at once.
#: A range so holds the hashes of up to eight blocks.
TASK_BLOCKS, RANGES, SENDERS = 8, 64, 512
#: The token at the end of each text; also the context of the next text's first word.
END = np.uint64(0xE4D0_5EA1_ED70_4E4D)
BUCKETS, BINS = 24, 48  # context frequencies by powers of two; probabilities by quarters of a decade


def _compressed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts are shuffled twice; compressed one by one they take two thirds of the space."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in text_slices(batches, "text"):
        packed = pa.array([compress(x.encode()) for x in batch.column("text").to_pylist()], pa.binary())
        yield pa.RecordBatch.from_arrays([packed if c == "text" else batch.column(c) for c in batch.schema.names], batch.schema.names)


class Tokens:
    """All tokens of a block of compressed texts, with its distinct words and pairs in order of their hash."""

    def __init__(self, texts: pa.ChunkedArray):
        restore = zstandard.ZstdDecompressor().decompress
        words, first = word_hashes(pa.array([restore(x) for x in texts.to_pylist()], pa.large_binary()).cast(pa.large_string()), SPACED)
        self.first = first + np.arange(len(first))  # one end after each text
        tokens = np.full(self.first[-1], END)
        tokens[np.delete(np.arange(len(tokens)), self.first[1:] - 1)] = words
        before = np.concatenate([[END], tokens[:-1]])
        self.words, self.word = np.unique(tokens, return_inverse=True)
        self.pairs, self.pair = np.unique(mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens), return_inverse=True)
        self.before = np.concatenate([[np.searchsorted(self.words, END)], self.word[:-1]])
        self.text = np.repeat(np.arange(len(first) - 1), np.diff(self.first))


def _cuts(keys: np.ndarray, parts: range, ranges: int) -> np.ndarray:
    """Where each of these ranges of the hash space begins in sorted keys, all of which lie in them."""
    bounds = np.array([(k << 64) // ranges for k in parts[1:]], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]])


def _pack(values: np.ndarray) -> bytes:
    """64-bit integers byte by byte: leading zeros lie together, which Spark's compression removes."""
    return values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _pack_counts(counts: np.ndarray) -> bytes:
    """A byte for each count, then eight for each that needs more."""
    return np.uint64(len(counts)).tobytes() + np.minimum(counts, 255).astype(np.uint8).tobytes() + counts[counts >= 255].astype(np.int64).tobytes()


def _unpack_counts(data: bytes) -> np.ndarray:
    n = int(np.frombuffer(data, np.uint64, 1)[0])
    counts = np.frombuffer(data, np.uint8, n, 8).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data[8 + n :], np.int64)
    return counts


COUNTS = "block int, part int, words binary, word_n binary, pairs binary, pair_n binary"
ANSWERS = "block int, part int, word_n binary, pair_n binary, types long, tokens long"


def _requests(block: int, parts: range, ranges: int, counts: list[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    """A row for each range, with the sorted words and pairs in it and their counts."""
    columns: list[list] = []
    for keys, n in counts:
        cuts = _cuts(keys, parts, ranges)
        slices = list(zip(cuts[:-1], cuts[1:]))
        columns += [[_pack(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in slices], [_pack_counts(n[a:b]) for a, b in slices]]
    return pa.table([pa.array([block] * len(parts), pa.int32()), pa.array(parts, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)], [c.split()[0] for c in COUNTS.split(", ")])


def _count_block(table: pa.Table) -> pa.Table:
    """The block's distinct words and pairs, and how often its training texts have them."""
    tokens = Tokens(table.column("text"))
    learned = table.column("learned").to_numpy()[tokens.text]
    counts = [(keys, np.bincount(number[learned], minlength=len(keys))) for keys, number in ((tokens.words, tokens.word), (tokens.pairs, tokens.pair))]
    return _requests(table.column("block")[0].as_py(), range(RANGES), RANGES, counts)


def _gathered(table: pa.Table, kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All senders' distinct keys and their summed counts; each sender's keys by their number, and where senders end."""
    keys = [np.cumsum(_unpack(x), dtype=np.uint64) for x in table.column(f"{kind}s").to_pylist()]
    ends = np.cumsum([len(x) for x in keys])[:-1]
    distinct, number = np.unique(np.concatenate(keys), return_inverse=True)
    del keys
    own = np.concatenate([_unpack_counts(x) for x in table.column(f"{kind}_n").to_pylist()])
    return distinct, np.bincount(number, own, len(distinct)).astype(np.int64), number, ends


def _answers(requests: pa.Table, counts: list[list[np.ndarray]], types: int | None = None, total: int | None = None) -> pa.Table:
    """Each sender's counts in its own order and, if given, one more row (block -1) with the range's types and tokens."""
    blocks, parts, words, pairs = requests.column("block").to_pylist(), requests.column("part").to_pylist(), *([_pack_counts(x) for x in c] for c in counts)
    rows = [[*r, None, None] for r in zip(blocks, parts, words, pairs)]
    if types is not None:
        rows.append([-1, parts[0], None, None, types, total])
    kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int64())
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [c.split()[0] for c in ANSWERS.split(", ")])


def _add_up(requests: pa.Table) -> pa.Table:
    """For one range of hashes: each sender's words and pairs with their counts in the whole corpus."""
    counts, types, total = [], 0, 0
    for kind in ("word", "pair"):
        _, n, number, ends = _gathered(requests, kind)
        if kind == "word":
            types, total = int((n > 0).sum()), int(n.sum())
        counts.append(np.split(n[number], ends))
    return _answers(requests, counts, types, total)


def _ask_as_one(requests: pa.Table, ranges: int, senders: int) -> pa.Table:
    """Neighbours' requests to one range as those of one sender to finer ranges."""
    part = requests.column("part")[0].as_py()
    counts = [_gathered(requests, kind)[:2] for kind in ("word", "pair")]
    return _requests(requests.column("block")[0].as_py() // senders, range(part * senders, (part + 1) * senders), ranges * senders, counts)


def _hand_on(requests: pa.Table, answers: pa.Table) -> pa.Table:
    """What neighbours learned as one sender, for each of them."""
    answers, counts = answers.sort_by("part"), []
    for kind in ("word", "pair"):
        _, _, number, ends = _gathered(requests, kind)
        n = np.concatenate([_unpack_counts(x) for x in answers.column(f"{kind}_n").to_pylist()])
        counts.append(np.split(n[number], ends))
    return _answers(requests, counts)


def _answered(requests: DataFrame, blocks: int, tasks: int, senders: int, ranges: int = RANGES) -> DataFrame:
    """An answer for each request. Each level of neighbours sends as many arrays as the one before."""
    if blocks <= senders:
        return requests.repartition(tasks, "part").groupBy("part").applyInArrow(_add_up, ANSWERS)
    requests = materialized(requests.withColumn("sender", F.floor(F.col("block") / senders).cast("int")).repartition(tasks, "part", "sender"))
    asked = requests.groupBy("part", "sender").applyInArrow(lambda table: _ask_as_one(table, ranges, senders), COUNTS)
    answers = materialized(_answered(asked, -(-blocks // senders), tasks, senders, ranges * senders))
    back = answers.where("block >= 0").groupBy(F.floor(F.col("part") / senders).cast("int"), "block")
    return requests.groupBy("part", "sender").cogroup(back).applyInArrow(_hand_on, ANSWERS).union(answers.where("block < 0"))


def _corpus_counts(texts: pa.Table, answers: pa.Table) -> tuple[Tokens, np.ndarray, np.ndarray, np.ndarray]:
    """The block's tokens; for each, the counts of its pair, of the token before it and of itself."""
    tokens = Tokens(texts.column("text"))
    answers = answers.sort_by("part")
    words, pairs = (np.concatenate([_unpack_counts(x) for x in answers.column(c).to_pylist()]) for c in ("word_n", "pair_n"))
    return tokens, pairs[tokens.pair], words[tokens.before], words[tokens.word]


def _bucket(before: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(np.maximum(before, 0).astype(float))[1], BUCKETS - 1)


def _bin(p: np.ndarray) -> np.ndarray:
    """0 for probability 0, else from 1 (certain) on."""
    with np.errstate(divide="ignore"):
        return np.where(p > 0, np.clip(np.round(-4 * np.log10(p)) + 1, 1, BINS - 1), 0).astype(np.int64)


def _held_out_counts(texts: pa.Table, answers: pa.Table, total: int) -> pa.Table:
    """How many tokens have which estimates when they themselves are not counted."""
    out = {"kind": pa.array([], pa.int32()), "n": pa.array([], pa.int64())}
    if texts.num_rows:
        tokens, pair, before, own = _corpus_counts(texts, answers)
        learned = texts.column("learned").to_numpy()[tokens.text]
        pair, before, own = (x[learned] - 1 for x in (pair, before, own))
        kind = (_bucket(before) * BINS + _bin(pair / np.maximum(before, 1))) * BINS + _bin(own / max(1, total - 1))
        n = np.bincount(kind)
        seen = np.flatnonzero(n)
        out = {"kind": pa.array(seen, pa.int32()), "n": pa.array(n[seen], pa.int64())}
    return pa.table(out)


def learn_weights(kinds: np.ndarray, n: np.ndarray, types: int, rounds: int = 60) -> np.ndarray:
    """For each bucket the weights of the pair, the word and the uniform estimate, by
    expectation-maximisation on counts of tokens with equal estimates."""
    p = lambda b: np.where(b > 0, 10.0 ** (-(b - 1) / 4), 0.0)
    estimates = np.stack([p(kinds // BINS % BINS), p(kinds % BINS), np.full(len(kinds), 1 / (types + 1))], axis=1)
    bucket = kinds // BINS**2
    weights = np.full((BUCKETS, 3), 1 / 3)
    for _ in range(rounds):
        share = weights[bucket] * estimates
        share *= (n / share.sum(axis=1))[:, None]
        # one token more for each estimate keeps all weights above zero
        gained = np.stack([np.bincount(bucket, share[:, k], BUCKETS) for k in range(3)], axis=1) + 1
        weights = gained / gained.sum(axis=1, keepdims=True)
    # nothing follows a token that was never seen, and without any tokens all are alike
    weights[0, 0] = 0
    if not types:
        weights[:, :2] = 0
    return weights / weights.sum(axis=1, keepdims=True)


def _score(texts: pa.Table, answers: pa.Table, weights: np.ndarray, types: int, total: int, schema: pa.Schema) -> pa.Table:
    if not texts.num_rows:
        return schema.empty_table()
    tokens, pair, before, own = _corpus_counts(texts, answers)
    w = weights[_bucket(before)]
    p = w[:, 0] * pair / np.maximum(before, 1) + w[:, 1] * own / max(1, total) + w[:, 2] / (types + 1)
    add = lambda x: np.bincount(tokens.text, x, texts.num_rows)
    base = add(np.log10((own + 1) / (total + types + 1)))
    return pa.table([texts.column("id"), pa.array(np.diff(tokens.first)), pa.array(add(own > 0).astype(np.int64)), pa.array([total] * texts.num_rows, pa.int64()), pa.array(base), pa.array(add(np.log10(p)))], schema)


def _stored_by_block(rows: DataFrame, tasks: int) -> DataFrame:
    """The same rows, written so that grouping them by block needs no further shuffle. Adaptive plans
    don't tell how their rows are dealt, so this one is made without."""
    conf, name = rows.sparkSession.conf, "spark.sql.adaptive.enabled"
    adaptive = conf.get(name)
    conf.set(name, "false")
    try:
        return materialized(rows.repartition(tasks, "block"))
    finally:
        conf.set(name, adaptive)


def score_texts(docs: DataFrame, learned: Column, doc_id: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES, senders: int = SENDERS) -> DataFrame:
    """One row per row of ``docs``: the id, ``n_tokens``, ``n_known`` (tokens that the training texts have),
    ``train_tokens`` (all tokens of the training texts), ``base_score`` and ``score``.

    The model learns from the rows for which ``learned`` is true. Tokens are the words between white
    space, in lower case (A-Z only), and one end for each text; null is an empty text. ``score`` is
    the model's log10 probability of the text. ``base_score`` is that of single words with one added
    to each count, and one type more for all unknown words. With nothing to learn from, all tokens
    are equally likely. Other columns are not read. ``block_bytes`` and ``senders`` bound what a task
    holds at once and change no result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"), F.coalesce(learned, F.lit(False)).alias("learned"))
    blocks = int((texts.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0) // block_bytes) + 1
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), blocks // TASK_BLOCKS)
    texts = texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int"))
    kind = texts.schema["id"].dataType
    texts = _stored_by_block(texts.mapInArrow(_compressed, f"id {kind.simpleString()}, text binary, learned boolean, block int"), tasks)

    counted = texts.groupBy("block").applyInArrow(_count_block, COUNTS)
    answers = _stored_by_block(_answered(counted, blocks, tasks, senders), tasks)
    corpus = answers.where("block < 0").agg(F.sum("types"), F.sum("tokens")).first()
    types, total = corpus[0] or 0, corpus[1] or 0
    answers = answers.where("block >= 0").select("block", "part", "word_n", "pair_n")

    blocks_and_answers = texts.groupBy("block").cogroup(answers.groupBy("block"))
    seen = blocks_and_answers.applyInArrow(lambda a, b: _held_out_counts(a, b, total), "kind int, n long").groupBy("kind").agg(F.sum("n").alias("n")).toPandas()
    weights = learn_weights(seen.kind.to_numpy(np.int64), seen.n.to_numpy(float), types)

    schema = pa.schema([("id", to_arrow_type(kind)), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])
    scored = blocks_and_answers.applyInArrow(
        lambda a, b: _score(a, b, weights, types, total, schema),
        f"id {kind.simpleString()}, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
    return scored.withColumnRenamed("id", doc_id)
