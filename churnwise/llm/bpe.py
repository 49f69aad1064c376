"""Byte-level BPE encoding and decoding of whole texts, in time linear in their length.

A text is split by the vocabulary's pattern. In each piece an Aho-Corasick automaton finds the
longest token that starts at each byte (bytes are mapped to the 256 characters of Latin-1, because
the automaton takes strings). The encoder walks from longest match to longest match. It accepts a
token only if it is compatible with the token before it: merging the two tokens' bytes must give
the same two tokens, which the merges that made them tell. If no token fits, it takes one step back. A sequence whose neighbours are all
compatible is the one that BPE merges give, so the result equals that of merging by rank.
Compatibility is remembered for each pair of tokens, and the result for each frequent piece.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from churnwise.llm.components import schema_with, small_batches
from churnwise.llm.words import text_slices

#: Split pattern of the .tiktoken rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces and token pairs that a task remembers; a full memory is emptied.
REMEMBERED = 800_000


class BytePairEncoder:
    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern).findall
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.compatible: dict[int, bool] = {}
        #: For each token the longest token that is a proper beginning of it.
        self.shorter = {rank: next((ranks[token[:k]] for k in range(len(token) - 1, 0, -1) if token[:k] in ranks), None) for token, rank in ranks.items()}
        self.halves: dict[int, tuple[int, int]] = {}
        self.whole: dict[int, int] = {}
        self._last_merges()
        self.pieces: dict[str, bytes] = {}

    def forget(self) -> None:
        """Free the memory of what was learned from texts."""
        self.compatible.clear()
        self.pieces.clear()

    def _last_merges(self) -> None:
        """Find the two tokens whose merge makes each token, in the order of ranks."""
        for token, rank in sorted(self.ranks.items(), key=lambda x: x[1]):
            left = self.shorter[rank]
            while left is not None:
                right = self.ranks.get(token[self.lengths[left] :], rank)
                if left < rank and right < rank and self._fits(left, right):
                    self.halves[rank], self.whole[left << 32 | right] = (left, right), rank
                    break
                left = self.shorter[left]

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging by rank leaves a border between two tokens.

        Takes back the merges beside the border, the latest first. The border would have gone if the
        tokens then beside it make a token of lower rank than the merge taken back. Of equal ranks the
        merge further left comes first.
        """
        halves, whole = self.halves, self.whole
        if left not in halves and self.lengths[left] > 1 or right not in halves and self.lengths[right] > 1:
            return False  # no merges lead to such a token; it only stands for a whole piece
        limit = len(self.ranks) * 2
        while True:
            if whole.get(left << 32 | right, limit) < limit:
                return False
            if right in halves and (right >= left or left not in halves):
                limit, right = right + 1, halves[right][0]
            elif left in halves:
                limit, left = left, halves[left][1]
            else:
                return True

    def encode_piece(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        string, size = piece.decode("latin-1"), len(piece)
        longest, known, shorter, lengths = self.automaton.iter_long, self.compatible.get, self.shorter, self.lengths
        done, at, dead, left = [], 0, (), None
        # one pass finds the longest matches that follow each other; others are looked up when needed
        matches = {}
        for end, token in longest(string):
            matches[end + 1 - lengths[token]] = token
        token = matches[0]
        while True:
            end = at + lengths[token]
            if left is None:
                fits = True
            else:
                fits = known(left << 32 | token)
                if fits is None:
                    if len(self.compatible) >= REMEMBERED:
                        self.compatible.clear()
                    fits = self.compatible[left << 32 | token] = self._fits(left, token)
            if fits and end not in dead:
                done.append(token)
                if end == size:
                    return done
                at, left = end, token
                token = matches[at] if at in matches else next(longest(string, at))[1]
                continue
            token = shorter[token]
            while token is None:  # nothing fits here: leave this place for good and shorten the token before it
                dead = {at, *dead}
                token = done.pop()
                at -= lengths[token]
                token, left = shorter[token], done[-1] if done else None

    def _encode_part(self, part: str) -> bytes:
        if part[0] == " " and part[1:].isalpha():
            return array("i", self.encode_piece(part.encode())).tobytes()
        out = []
        for piece in self.split(part):
            ids = self.pieces.get(piece[1:]) if piece[0] == " " else None
            out.append(ids or array("i", self.encode_piece(piece.encode())).tobytes())
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """Token ids as 32-bit integers.

        The pattern never joins a space to the character before it unless that is white space too.
        So a text falls into parts at single spaces, and parts recur much like words.
        """
        pieces = self.pieces
        first, *parts = text.split(" ")
        if first and first[-1].isspace() or not first and not parts:
            return self._encode_part(text) if text else b""
        out = [self._encode_part(first)] if first else []
        for part in parts:
            ids = pieces.get(part)
            if ids is None:
                if not part or part[0].isspace() or part[-1].isspace():
                    return self._encode_part(text)
                if len(pieces) >= REMEMBERED:
                    pieces.clear()
                ids = self._encode_part(" " + part)
                if len(part) < 100:
                    pieces[part] = ids
            out.append(ids)
        return b"".join(out)


class TokenDecoder:
    """The bytes of all tokens, which is all that decoding needs of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = {rank: token for token, rank in ranks.items()}
        ordered = [tokens.get(k, b"") for k in range(max(tokens) + 1)]
        self.flat = np.frombuffer(b"".join(ordered), np.uint8)
        self.begins = np.cumsum([0, *map(len, ordered)])

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens end to end, and where each token begins (one more entry than tokens)."""
        begins = np.concatenate([[0], np.cumsum(self.begins[ids + 1] - self.begins[ids])])
        at = np.repeat(self.begins[ids] - begins[:-1], np.diff(begins))
        return self.flat[at + np.arange(len(at))], begins


def read_ranks(path: str) -> bytes:
    """A rank file's content. The file holds one token in base64 and its rank a line."""
    with open(path, "rb") as file:
        return file.read()


def _token_ranks(rank_lines: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}


@lru_cache(maxsize=1)
def encoder(rank_lines: bytes, pattern: str = PATTERN) -> BytePairEncoder:
    return BytePairEncoder(_token_ranks(rank_lines), pattern)


@lru_cache(maxsize=1)
def decoder(rank_lines: bytes) -> TokenDecoder:
    return TokenDecoder(_token_ranks(rank_lines))


def default_ranks(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """Path of a rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _encode(batches: Iterable[pa.RecordBatch], text: str, ranks) -> Iterator[pa.RecordBatch]:
    own = encoder(ranks.value)
    for batch in text_slices(batches, text):
        ids = [own.encode(x) if x else b"" for x in batch.column(text).to_pylist()]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
        yield pa.RecordBatch.from_arrays([*batch.columns, tokens], [*batch.schema.names, "token_ids"])
    # Spark keeps the worker process for later tasks, which may need the memory for other work.
    own.forget()


def _decode(batches: Iterable[pa.RecordBatch], ids: str, ranks) -> Iterator[pa.RecordBatch]:
    own = decoder(ranks.value)
    for batch in batches:
        for k in range(0, batch.num_rows, 100):
            part = batch.slice(k, 100)
            column = part.column(ids)
            ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(column), 0).to_pylist()])
            data, begins = own.decode(column.flatten().to_numpy())
            texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(begins[ends].astype(np.int64)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([*part.columns, texts.cast(pa.binary())], [*part.schema.names, "decoded"])


def encode_texts(docs: DataFrame, text: str = "text", ranks_path: str | None = None) -> DataFrame:
    """All rows and columns with ``token_ids``, the ids of the whole text without special tokens.
    A null or empty text has none. A column named ``token_ids`` must not exist yet."""
    small_batches(docs.sparkSession)
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path or default_ranks()))
    return docs.mapInArrow(lambda batches: _encode(batches, text, ranks), schema_with(docs, "token_ids", "array<int>"))


def decode_tokens(tokens: DataFrame, ids: str = "token_ids", ranks_path: str | None = None) -> DataFrame:
    """All rows and columns with ``decoded``, the bytes that the ids stand for. Ids may end within a
    character, so the result is binary. Null has no bytes. A column named ``decoded`` must not exist yet."""
    ranks = tokens.sparkSession.sparkContext.broadcast(read_ranks(ranks_path or default_ranks()))
    return tokens.mapInArrow(lambda batches: _decode(batches, ids, ranks), schema_with(tokens, "decoded", "binary"))
