"""Each query over whole tables against a plain Python computation of the same columns."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest

from churnwise.llm import queries

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return f"{os.environ['TEST_DATA_DIR']}/{request.param}"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def rows(df, count):
    found = [r.asDict() for r in df.collect()]
    assert len(found) == count
    return {r.pop("doc_id"): r for r in found}


def test_exact_copies(spark, folder, texts):
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items()}
    groups = defaultdict(list)
    for i, t in normal.items():
        groups[t].append(i)
    want = {i: {"keep_id": min(groups[t]), "group_size": len(groups[t]), "kept": i == min(groups[t]), "text_sha256": sha(t)} for i, t in normal.items()}
    assert rows(queries.exact_copies(spark, folder), len(texts)) == want


def test_byte_pair_round_trip(spark, folder, texts):
    import tiktoken

    from churnwise.llm.bpe import PATTERN, default_ranks, encoder, read_ranks

    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=encoder(read_ranks(default_ranks())).ranks, special_tokens={})
    want = {}
    for i, t in texts.items():
        ids = library.encode_ordinary(t or "")
        want[i] = {"n_tokens": len(ids), "ids_sha256": sha(",".join(map(str, ids))), "decoded_sha256": sha(t or "")}
    assert rows(queries.byte_pair_round_trip(spark, folder), len(texts)) == want


def test_benchmark_contamination(spark, folder, texts):
    items = [(str(r.item_id), words(r.text)) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    windows = defaultdict(set)
    for i, w in items:
        for k in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[k : k + 13])].add(i)
    want = {}
    for i, t in texts.items():
        w, hit, found = words(t), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if own := windows.get(tuple(w[k : k + n])):
                    hit.update(range(k, k + n))
                    found |= own - {"None"}
        want[i] = {"n_words": len(w), "n_hit": len(hit), "n_items": len(found), "items_sha256": sha(",".join(sorted(found))), "contaminated": 0 < len(w) <= 20 * len(hit)}
    assert any(x["contaminated"] for x in want.values())
    assert rows(queries.benchmark_contamination(spark, folder), len(texts)) == want


def test_secret_spans(spark, folder, texts):
    assign = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
    got = rows(queries.secret_spans(spark, folder), len(texts))
    for i, t in texts.items():
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(t or "") if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", t or "") if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", t or "") if len(m[0]) >= 24]
        base = [f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(spans)]
        assert got[i]["base_sha256"] == sha(",".join(base)) and set(base) <= {*got[i]["spans"].split(","), *[""][len(base) :]}
        assert (got[i]["n_assign"], got[i]["n_access"], got[i]["n_hex"]) == tuple(sum(k == x for _, k, _ in spans) for x in range(3))


def test_license_notices(spark, folder, texts):
    got = rows(queries.license_notices(spark, folder), len(texts))
    for i, t in texts.items():
        w, places, labels = words(t), [], set()
        for label, phrase in (("cc-by", ["cc", "by"]), ("gpl", ["general", "public", "license"]), ("reserved", ["all", "rights", "reserved"])):
            at = [k for k in range(len(w)) if w[k : k + len(phrase)] == phrase]
            places += at
            labels |= {label} if at else set()
        r = got[i]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (len(w), len(places), min(places, default=None), max(places, default=None))
        assert r["base_labels"] == ",".join(sorted(labels)) and labels <= set(r["labels"].split(",")) | set() and 0 <= r["score"] <= 1
        assert ("mit" in r["labels"].split(",")) == ("Released under the MIT License" in (t or ""))


def test_document_shards(spark, folder, texts):
    got = rows(queries.document_shards(spark, folder), len(texts))
    data = {i: (t or "").encode() for i, t in texts.items()}
    assert all((r["size"], r["text_crc32"], r["law"]) == (len(data[i]) + 16, zlib.crc32(data[i]), "rows") for i, r in got.items())
    sizes = Counter(r["shard"] for r in got.values())
    assert set(sizes) <= set(range(40)) and max(sizes.values()) - (min(sizes.values()) if len(sizes) == 40 else 0) <= 1
    assert {(r["shard"], r["slot"]) for r in got.values()} == {(s, k) for s, n in sizes.items() for k in range(n)}


def test_language_model_scores(spark, folder, texts):
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)) + [None] for i, t in texts.items()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    count = Counter(w for i, t in tokens.items() if not held[i] for w in t)
    n, v = sum(count.values()), len(count)
    got = rows(queries.language_model_scores(spark, folder), len(texts))
    for i, t in tokens.items():
        r = got[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held[i], len(t), sum(count[w] > 0 for w in t), n)
        assert math.isclose(r["base_score"], sum(math.log10((count[w] + 1) / (n + v + 1)) for w in t), rel_tol=1e-9)
    assert sum(r["score"] for r in got.values() if r["held_out"]) > sum(r["base_score"] for r in got.values() if r["held_out"])


def test_toxicity_scores(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    got = rows(queries.toxicity_scores(spark, folder), spark.read.parquet(f"{folder}/documents.parquet").count())
    held = [(r["predicted"], labels[i]) for i, r in got.items() if r["held_out"] and labels.get(i) is not None]
    assert len(held) > 50 and sum(a == b for a, b in held) / len(held) > 0.93
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) and (r["score"] >= 0.5) == r["predicted"] for i, r in got.items())
