"""Token alignment against the two libraries on whole texts."""

import hashlib
import os
from collections import Counter, deque

import pytest
import sentencepiece
import tokenizers

from churnwise.llm import alignment, queries
from churnwise.llm.alignment import Aligner, align_tokenizers, byte_characters, default_path, read_file


@pytest.fixture(scope="module")
def libraries():
    a = tokenizers.Tokenizer.from_file(default_path("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=default_path("piece_bpe_32k.model"))


def by_bytes(libraries, text):
    """Groups of ids between the places where tokens of both kinds end, from the tokens' bytes alone."""
    a, b = libraries
    code = byte_characters()
    encoded = a.encode(f" {text}", add_special_tokens=False) if text else None
    left = [(k, bytes(code[c] for c in t)) for k, t in zip(encoded.ids, encoded.tokens)] if text else []
    names = [(k, b.id_to_piece(k)) for k in b.encode(text or "")]
    right = [(k, bytes([int(t[3:5], 16)]) if b.is_byte(k) else t.replace("▁", " ").encode()) for k, t in names]
    if not text or any(b"".join(t for _, t in side) != f" {text}".encode() for side in (left, right)):
        return []
    left, right = deque(left), deque(right)
    groups, own, i, j = [], ([], []), 0, 0
    while left or right:
        side = i > j
        k, token = (left, right)[side].popleft()
        own[side].append(k)
        i, j = i + len(token) * (not side), j + len(token) * side
        if i == j:
            groups.append(own)
            own = ([], [])
    return groups


def as_text(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_table(spark, libraries, folder):
    folder = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    groups = {r.doc_id: by_bytes(libraries, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    count = Counter((a[-1], b[-1]) for g in groups.values() for a, b in g)
    highest = Counter()
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    got = queries.token_alignment(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        g = groups[r.doc_id]
        links = [(a[-1], b[-1]) for a, b in g]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(g))
        assert (r.n_best, r.count_sum) == (sum(count[x] == highest[x[1]] for x in links), sum(count[x] for x in links))
        assert r.groups_sha256 == (hashlib.sha256(as_text(g).encode()).hexdigest() if g else "")


def test_odd_texts(spark, libraries):
    # made-up texts: shared characters, byte tokens, special tokens as text, white space of all kinds
    texts = ["a", " ", "  lead", "trail  ", "héllo 世界 😀𐍈𐍈 x", "a b  c\u0085 d\x1c e", "<s> </s> <|endoftext|>", "it's 's 'll", "\n\n a \t b\r\n", "▁z", "ź ́", "\x00 \x01", "x" * 70_000, "世" * 5_000, "a " * 60_000, None, ""]
    docs = spark.createDataFrame([(t, k) for k, t in enumerate(texts)], "text string, links int")
    for r in align_tokenizers(docs).collect():
        assert r.alignment.groups == as_text(by_bytes(libraries, r.text)), r.text and r.text[:20]
        assert len(r.alignment.links) == r.alignment.n_groups
    assert align_tokenizers(docs.limit(0)).count() == 0


def test_a_full_memory_keeps_what_came_up_again(monkeypatch):
    monkeypatch.setattr(alignment, "REMEMBERED", 10)
    own = Aligner(*(read_file(default_path(name)) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")))
    first = own.align(["the same words"])
    assert own.align(["the same words"]) == first
    own.align([" ".join(f"new{k}" for k in range(20))])
    encoded, encode = [], own._align
    monkeypatch.setattr(own, "_align", lambda parts: encoded.extend(parts) or encode(parts))
    assert own.align(["the same words", "new1"])[:1] == first
    assert encoded == ["new1"]
