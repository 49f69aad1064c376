"""How the tokens of two tokenizers correspond: byte-level BPE (``tokenizers``) and pieces (``sentencepiece``).

Both libraries tell which span of the text a token covers, in characters or bytes. The ends of spans
are coarse cuts. Where several tokens share a character, or byte tokens have no span of their own,
the tokens' decoded bytes give the cuts between them. Tokens up to a cut that both have form a group.

Neither tokenizer joins a word to the single space after it, so a text falls into parts at such
spaces. Each task aligns a part once and remembers it.

Two tokens are linked where they end together. Then one token's bytes end with the other's. A token has
only as many endings as bytes, so the vocabularies bound the number of different pairs (half a million
for 50,000 and 32,000 tokens), however large the corpus is, and their counts fit into every task.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.components import materialized, schema_with
from churnwise.llm.words import text_slices

#: Parts that a task remembers; a full memory keeps what came up again. Longer ones are not kept.
REMEMBERED, LONGEST = 500_000, 100
#: New parts that are aligned together, and those that a tokenizer gets at once: it is faster with short texts.
TOGETHER, AT_ONCE = 4_000, 100
#: Tokens of either kind, the groups as text, their number, and the linked pairs.
Part = tuple[int, int, str, int, bytes]
#: A single space between two words. Python counts more characters as white space than the tokenizers do.
CUT = re.compile(r"(?<=\S) (?=\S)")
SPACE = "▁"
#: What follows a token in the text of its groups: another of its kind, the other kind, or the next group.
MARKS = ",|;"


def byte_characters() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in a byte-level vocabulary."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(others)}


def pairs_array(pairs: list[tuple[int, int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(pairs), np.int64, 2 * len(pairs)).reshape(-1, 2)


class Vocabulary:
    """The bytes of all tokens of a tokenizer, by id."""

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        listed = [tokens.get(k, b"") for k in range(max(tokens) + 1)]
        self.sizes = np.array([len(x) for x in listed])
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.flat = np.frombuffer(b"".join(listed), np.uint8)

    def ends(self, ids: np.ndarray, spans: np.ndarray, data: np.ndarray) -> np.ndarray | None:
        """Where each token ends in ``data``; None if the tokens don't spell it.

        ``spans`` (first, last) are byte spans of whole characters, which may overlap or be empty. A span
        that nothing else touches ends at a cut. Between cuts the tokens' bytes are counted.
        """
        sizes = self.sizes[ids]
        spelled = np.cumsum(sizes)
        if not len(ids) or spelled[-1] != len(data) or (self.flat[np.repeat(self.begins[ids] - spelled + sizes, sizes) + np.arange(len(data))] != data).any():
            return None
        first, last = spans.T
        cut = np.append((first[1:] >= last[:-1]) & (last[:-1] > first[:-1]) & (last[1:] > last[:-1]), True)
        before = np.concatenate([[-1], np.flatnonzero(cut)])[np.cumsum(cut) - cut]
        return np.where(cut, last, np.where(before < 0, 0, last[before] - spelled[before]) + spelled)


class Aligner:
    """Two tokenizers, given by their files' contents."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        self.a = tokenizers.Tokenizer.from_str(byte_level.decode())
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        code, special = byte_characters(), {t["id"] for t in json.loads(byte_level)["added_tokens"]}
        self.a_tokens = Vocabulary({k: t.encode() if k in special else bytes(code[c] for c in t) for t, k in self.a.get_vocab().items()})
        names = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.b_tokens = Vocabulary({k: bytes([int(t[3:5], 16)]) if self.b.is_byte(k) else t.replace(SPACE, " ").encode() for k, t in enumerate(names)})
        # pieces that go on after a space would join words
        self.joins = any(re.search(f"[^{SPACE}]{SPACE}", self.b.id_to_piece(k)) for k in self.b_tokens.tokens)
        # ids as they are written into groups, with what may follow them
        self.written = [f"{k}{mark}" for k in range(max(*self.a_tokens.tokens, *self.b_tokens.tokens) + 1) for mark in MARKS]
        self.known: dict[str, Part | None] = {}
        self.again: set[str] = set()

    def _align(self, parts: list[str]) -> list[Part | None]:
        """Align parts that follow each other, with a space before each. None if the tokens' bytes differ."""
        texts = [" ".join(parts[k : k + AT_ONCE]) for k in range(0, len(parts), AT_ONCE)]
        a, a_spans, b, b_spans, n_characters, n_bytes = [], [], [], [], 0, 0
        for text in texts:
            encoded = self.a.encode(f" {text}", add_special_tokens=False)
            a += encoded.ids
            a_spans.append(pairs_array(encoded.offsets) + n_characters)
            pieces = self.b.encode(text, return_type="offset_mapping", return_bytes=True)
            b += pieces["ids"]
            spans = pairs_array(pieces["offsets"]) + 1  # the piece model puts the first space there itself
            spans[:1, 0] = 0
            b_spans.append(spans + n_bytes)
            n_characters, n_bytes = n_characters + len(text) + 1, n_bytes + len(text.encode()) + 1
        data = np.frombuffer("".join(f" {text}" for text in texts).encode(), np.uint8)
        characters = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        a, a_spans, b, b_spans = np.array(a, np.int64), characters[np.concatenate(a_spans)], np.array(b, np.int64), np.concatenate(b_spans)
        a_ends, b_ends = self.a_tokens.ends(a, a_spans, data), self.b_tokens.ends(b, b_spans, data)
        if a_ends is None or b_ends is None:
            half = len(parts) // 2
            return self._align(parts[:half]) + self._align(parts[half:]) if half else [None]
        ended = np.zeros((2, len(data) + 1), bool)
        ended[0, a_ends] = ended[1, b_ends] = True
        cuts = np.flatnonzero(ended[0] & ended[1])
        i, j = (np.append(0, np.searchsorted(x, cuts, side="right")) for x in (a_ends, b_ends))
        links = a[i[1:] - 1] << 32 | b[j[1:] - 1]
        # a group's tokens are written behind those of the groups before it, A's first
        a_marked, b_marked = a * len(MARKS), b * len(MARKS)
        a_marked[i[1:] - 1] += MARKS.index("|")
        b_marked[j[1:] - 1] += MARKS.index(";")
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(j[:-1], np.diff(i))] = a_marked
        order[np.arange(len(b)) + np.repeat(i[1:], np.diff(j))] = b_marked
        written = [self.written[k] for k in order.tolist()]
        ends = np.searchsorted(cuts, np.cumsum([len(x.encode()) + 1 for x in parts]), side="right")
        rows = zip(*(x.tolist() for x in (i[ends], j[ends], ends)))
        found, n_a, n_b, n = [], 0, 0, 0
        for to_a, to_b, to in rows:
            found.append((to_a - n_a, to_b - n_b, "".join(written[n_a + n_b : to_a + to_b])[:-1], to - n, links[n:to].tobytes()))
            n_a, n_b, n = to_a, to_b, to
        return found

    def align(self, texts: list[str]) -> list[Part]:
        """The same for whole texts; all zero or empty without tokens."""
        if len(self.known) >= REMEMBERED:
            self.known = {part: self.known[part] for part in self.again} if 2 * len(self.again) < REMEMBERED else {}
            self.again = set()
        known = self.known
        cut = [[x] if self.joins else CUT.split(x) for x in texts]
        different = dict.fromkeys(chain.from_iterable(cut))
        self.again.update(different.keys() & known.keys())
        new = [part for part in different if part and part not in known]
        # parts with white space at an edge can't stand beside others
        inner = [x for x in new if not (x[0].isspace() or x[-1].isspace() or self.joins)]
        for k in range(0, len(inner), TOGETHER):
            known.update(zip(inner[k : k + TOGETHER], self._align(inner[k : k + TOGETHER])))
        for part in new:
            if part not in known:
                known[part] = self._align([part])[0]
        found = [self._joined([known[part] for part in parts if part]) for parts in cut]
        for part in new:
            if len(part) > LONGEST:
                del known[part]
        return found

    @staticmethod
    def _joined(parts: list[Part | None]) -> Part:
        if not parts or None in parts:
            return 0, 0, "", 0, b""
        n_a, n_b, groups, n_groups, links = zip(*parts)
        return sum(n_a), sum(n_b), ";".join(groups), sum(n_groups), b"".join(links)


def read_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


aligner = lru_cache(maxsize=1)(Aligner)


def default_path(name: str) -> str:
    """Path of a file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


ALIGNMENT = "struct<n_a: long, n_b: long, n_groups: long, groups: string, links: array<long>>"
COUNTS = "struct<n_links: long, n_best: long, count_sum: long>"


def _aligned(batches: Iterable[pa.RecordBatch], text: str, files) -> Iterator[pa.RecordBatch]:
    own = aligner(*files.value)
    for batch in text_slices(batches, text):
        n_a, n_b, groups, n_groups, links = zip(*own.align([x or "" for x in batch.column(text).to_pylist()]))
        ends = np.cumsum([0, *map(len, links)]) // 8
        pairs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(links), np.int64)))
        columns = [*(pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups)), pa.array(groups, pa.string()), pairs]
        found = pa.StructArray.from_arrays(columns, ["n_a", "n_b", "n_groups", "groups", "links"])
        yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "alignment"])


def align_tokenizers(docs: DataFrame, text: str = "text", byte_level_path: str | None = None, pieces_path: str | None = None) -> DataFrame:
    """All rows and columns with ``alignment``: how the tokens (A) of a byte-level BPE file and those (B)
    of a piece model match on a space and the text.

    ``n_a`` and ``n_b`` count the tokens. ``groups`` lists the ids of each of the ``n_groups`` groups, such
    as ``12,7|40;9|3,5`` for two. ``links`` has the pairs of tokens that end together, as A's id * 2**32
    + B's id. Special tokens in a text are plain text. A null or empty text has no tokens, nor has one
    that either tokenizer changes. A column named ``alignment`` must not exist yet.
    """
    files = read_file(byte_level_path or default_path("byte_bpe_50k.json")), read_file(pieces_path or default_path("piece_bpe_32k.model"))
    sent = docs.sparkSession.sparkContext.broadcast(files)
    return docs.mapInArrow(lambda batches: _aligned(batches, text, sent), schema_with(docs, "alignment", ALIGNMENT))


def _counted(batches: Iterable[pa.RecordBatch], links: str, known) -> Iterator[pa.RecordBatch]:
    pairs, counts, best = known.value
    for batch in batches:
        column = batch.column(links)
        sizes = np.array([x or 0 for x in column.value_lengths().to_pylist()], np.int64)
        at = np.searchsorted(pairs, column.flatten().to_numpy())
        ends = np.cumsum(sizes)
        sums = [np.diff(np.append(0, np.cumsum(x[at], dtype=np.int64))[ends], prepend=0) for x in (best, counts)]
        found = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (sizes, *sums)], ["n_links", "n_best", "count_sum"])
        yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "link_counts"])


def count_links(aligned: DataFrame, links: str = "links") -> DataFrame:
    """All rows and columns with ``link_counts``, which compares a text's links with those of all rows.

    ``n_links``: the text's links. ``count_sum``: for each of them, how often all rows hold its pair,
    added up. ``n_best``: links whose pair is the most frequent one of its B token, ties included. Null
    has no links. The rows are stored once, so leave out what is not needed. A column named
    ``link_counts`` must not exist yet.
    """
    aligned = materialized(aligned)
    found = aligned.select(F.explode(links).alias("pair")).groupBy("pair").agg(F.count("*").alias("n")).orderBy("pair").toArrow()
    pairs, counts = (found.column(c).to_numpy() for c in ("pair", "n"))
    _, piece = np.unique(pairs & 0xFFFFFFFF, return_inverse=True)
    highest = np.zeros(len(pairs), np.int64)
    np.maximum.at(highest, piece, counts)
    known = aligned.sparkSession.sparkContext.broadcast((pairs, counts, counts == highest[piece]))
    return aligned.mapInArrow(lambda batches: _counted(batches, links, known), schema_with(aligned, "link_counts", COUNTS))
