"""Conversations in reply order from messages that quote each other.

Messages as in mail or forums repeat what they answer behind ``>`` marks, one more mark for each
further level. The quoted passages say which message answers which. Once the links are known, the
quotes only repeat text and are taken out.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.components import materialized
from churnwise.llm.words import text_slices

MARKS = re.compile(r"[ \t]{0,3}((?:>[ \t]?)+)")
#: A line that introduces a quote.
INTRODUCTION = re.compile(r"(?i)\s*(?:on\b.*\bwrote|.*\b(?:writes|said)):\s*")

#: Turns of a conversation that one task follows up at a time, at most.
BLOCK_TURNS = 10_000


def passages(text: str) -> list[tuple[int, str]]:
    """Runs of lines of one quote level (0: the message's own), with that level."""
    lines = []
    for line in text.splitlines():
        marks = MARKS.match(line)
        lines.append((marks[1].count(">"), line[marks.end() :]) if marks else (0, line))
    runs = [(level, [line for _, line in run]) for level, run in groupby(lines, key=lambda x: x[0])]
    for k, (level, run) in enumerate(runs[:-1]):
        if not level and runs[k + 1][0] and INTRODUCTION.fullmatch(run[-1]):
            run.pop()
    return [(level, "\n".join(run).strip()) for level, run in runs if "".join(run).strip()]


def passage_key(text: str) -> int | None:
    """A hash that ignores case, white space and line breaks; None without text."""
    normal = " ".join(text.lower().split())
    return int.from_bytes(hashlib.blake2b(normal.encode(), digest_size=8).digest(), "little", signed=True) if normal else None


def _keys(text: str) -> list[int]:
    """Keys by which a passage is found: the whole, then its lines."""
    return [k for k in dict.fromkeys(map(passage_key, [text, *text.splitlines()])) if k is not None]


PARSED = "conversation string, turn long, role string, body string, own array<long>, quotes array<struct<level:int,keys:array<long>>>"


def _parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    quote = pa.list_(pa.struct([("level", pa.int32()), ("keys", pa.list_(pa.int64()))]))
    for batch in text_slices(batches, "text"):
        parts = [passages(x or "") for x in batch.column("text").to_pylist()]
        bodies = ["\n".join(t for level, t in p if not level) for p in parts]
        own = [list(dict.fromkeys(k for t in (body, *(t for level, t in p if not level)) for k in _keys(t))) for body, p in zip(bodies, parts)]
        quotes = [[{"level": level, "keys": _keys(t)} for level, t in p if level] for p in parts]
        columns = [*(batch.column(c) for c in ("conversation", "turn", "role")), pa.array(bodies, pa.string()), pa.array(own, pa.list_(pa.int64())), pa.array(quotes, quote)]
        yield pa.RecordBatch.from_arrays(columns, ["conversation", "turn", "role", "body", "own", "quotes"])


def _climb(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each reply the first message above it that is outside its block or answers nothing, and its distance.

    Rows come sorted by conversation, block and turn, so what a reply answers has been seen before it.
    """
    block, above = None, {}
    for batch in batches:
        threads, depths = [], []
        for conversation, number, turn, reply_to in zip(*(batch.column(c).to_pylist() for c in ("conversation", "block", "turn", "reply_to"))):
            if (conversation, number) != block:
                block, above = (conversation, number), {}
            thread, depth = above.get(reply_to, (reply_to, 0))
            above[turn] = (thread, depth + 1)
            threads.append(thread)
            depths.append(depth + 1)
        columns = [batch.column("conversation"), batch.column("turn"), pa.array(threads, pa.int64()), pa.array(depths, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["conversation", "turn", "thread", "depth"])


def _threads(replies: DataFrame, block_turns: int) -> DataFrame:
    """For each reply the message that began its thread, and its distance.

    Most replies answer a message shortly before them, so blocks of ``block_turns`` turns are
    followed up first. What is left are the messages that other blocks answer: they alone are
    joined with each other, and each pass doubles their reach.
    """
    blocks = replies.withColumn("block", F.floor(F.col("turn") / block_turns))
    group = ["conversation", "block"]
    reached = materialized(blocks.repartition(*group).sortWithinPartitions(*group, "turn").mapInArrow(_climb, "conversation string, turn long, thread long, depth long"))
    answered = reached.select("conversation", F.col("thread").alias("turn")).distinct()
    gates = materialized(reached.join(answered, ["conversation", "turn"]).withColumn("moved", F.lit(True)))
    above = lambda: gates.select("conversation", F.col("turn").alias("thread"), F.col("thread").alias("above"), F.col("depth").alias("more"))
    further = lambda rows: rows.join(above(), ["conversation", "thread"], "left").select(
        "conversation", "turn", F.coalesce("above", "thread").alias("thread"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("above").isNotNull().alias("moved")
    )
    while not gates.where("moved").isEmpty():
        gates = materialized(further(gates))
    return further(reached).drop("moved")


def link_quotations(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per message, without its quotes: the conversation, ``thread``, ``depth``, ``turn``, ``role``,
    ``text``, ``reply_to`` and ``n_quotes``. Ordered by the first four columns, every message comes
    after the one that it answers.

    A quoted passage belongs to the earliest message of the conversation that has it as its own text,
    as a whole or at least one line of it; case and white space don't matter. A message answers the
    message of its least nested passage that was found, and of several the latest. One that answers
    nothing begins a thread (``depth`` 0, ``thread`` its own turn). Null texts are empty. Messages
    without conversation or turn are linked with nothing. Rows that share both count as one message
    when they are quoted. Other columns are not read.
    """
    kind = messages.schema[conversation].dataType
    given = messages.select(F.col(conversation).cast("string").alias("conversation"), F.col(turn).cast("long").alias("turn"), F.col(role).cast("string").alias("role"), F.col(text).cast("string").alias("text"))
    parsed = materialized(given.mapInArrow(_parse, PARSED))

    original = parsed.select("conversation", "turn", F.explode("own").alias("key")).groupBy("conversation", "key").agg(F.min("turn").alias("original"))
    quotes = parsed.select("conversation", "turn", F.explode("quotes").alias("quote")).select("conversation", "turn", "quote.level", F.posexplode("quote.keys").alias("line", "key"))
    found = quotes.join(original, ["conversation", "key"]).where("original < turn")
    # least nested first, a whole passage before its lines, then the latest message
    best = F.min(F.struct("level", F.least("line", F.lit(1)).alias("line"), (-F.col("original")).alias("original")))
    replies = found.groupBy("conversation", "turn").agg(best.alias("best")).select("conversation", "turn", (-F.col("best.original")).alias("reply_to"))
    replies = materialized(replies)

    placed = parsed.join(replies.join(_threads(replies, block_turns), ["conversation", "turn"]), ["conversation", "turn"], "left")
    return placed.select(
        F.col("conversation").cast(kind).alias(conversation),
        F.coalesce("thread", "turn").alias("thread"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        F.col("turn").alias(turn),
        F.col("role").alias(role),
        F.col("body").alias(text),
        "reply_to",
        F.size("quotes").alias("n_quotes"),
    )
