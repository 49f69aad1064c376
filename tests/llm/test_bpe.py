"""The encoder gives the tokens of merging by rank."""

from __future__ import annotations

import random
from types import SimpleNamespace

import pyarrow as pa
import tiktoken

from churnwise.llm import bpe
from churnwise.llm.bpe import PATTERN, BytePairEncoder, default_ranks, encoder, read_ranks


def ids(own: BytePairEncoder, text: str) -> list[int]:
    return memoryview(own.encode(text)).cast("i").tolist()


def test_random_texts_equal_tiktoken():
    own = encoder(read_ranks(default_ranks()))
    other = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    rng = random.Random(5)
    # made-up texts: few letters give many overlapping tokens, the others odd bytes and white space
    for letters in ("aab", "aeinrst", "ab  \n\t", "éß漢字🙂  x", "=-_ /1"):
        for size in (0, 1, 2, 7, 40, 400):
            for _ in range(60):
                text = "".join(rng.choices(letters, k=size))
                assert ids(own, text) == other.encode_ordinary(text)


def test_equal_ranks_merge_from_the_left():
    ranks = {bytes([k]): k for k in range(256)} | {b"aa": 256, b"aaaa": 257, b"aab": 258}
    other = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in ("a" * 3, "a" * 7, "aaab", "aaaab", "aaaaab", "baaabaa"):
        assert ids(BytePairEncoder(ranks), text) == other.encode_ordinary(text)


def test_a_finished_task_leaves_little_in_its_process(monkeypatch):
    """Made-up texts: nothing learned from them stays, and decoding builds no encoder."""
    ranks = SimpleNamespace(value=read_ranks(default_ranks()))
    texts = ["some words and unusualwordsthatrecur unusualwordsthatrecur", "", None, "é 漢字"]
    encoded = list(bpe._encode([pa.record_batch({"text": pa.array(texts)})], "text", ranks))
    assert not encoder(ranks.value).pieces and not encoder(ranks.value).compatible
    monkeypatch.setattr(bpe, "encoder", None)
    decoded = [x for batch in bpe._decode(encoded, "token_ids", ranks) for x in batch.column("decoded").to_pylist()]
    assert decoded == [(text or "").encode() for text in texts]
