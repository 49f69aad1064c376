"""Secrets in texts, and weak candidates that count only next to their complement.

Assignments to password-like names, cloud access keys and long hexadecimal strings are reported
wherever they stand. A credential often comes in several parts, each of which looks harmless: an
identifier (user name, client or account id), a secret (a random-looking string, or the value of a
name like DB_PASS) and an endpoint (a URL or host setting). Each text is cut into scopes at blank
lines, and a scope's parts are joined by distance. A weak secret is reported if an identifier or
endpoint lies within reach, and then those parts are reported with it.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from churnwise.llm.components import schema_with
from churnwise.llm.words import text_slices

#: Characters between the parts of one credential, at most.
REACH = 300

#: Kinds that are reported on their own, with the shortest match that counts.
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Parts of a credential that mean little alone.
IDENTIFIER = re.compile(r"""(?ai:(?<![A-Z0-9])(?:user(?:name)?|login|client_?id|account(?:_?id)?)["']?\x20*[:=]\x20*["']?[\w.@+-]{2,})""")
ENDPOINT = re.compile(r"""(?ai:\b(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s"'<>]+|(?<![A-Z0-9])(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[\w.-]{3,})""")
WEAK_SECRET = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])")
#: A key-like name, if it is one, and the value that it or a password-like name has. References to variables don't count.
NAMED_SECRET = re.compile(r"""(?ai:(?<![A-Z0-9])(?:pass(?:word|wd|phrase|code)?|pwd|(secret|token|(?:access|account|private|secret)?_?key))["']?\x20*[:=]\x20*["']?(?!\$[{(]|\{\{)([^\s"'<>,;&]{3,}))""")
SCOPE_END = re.compile(r"\n[ \t\r]*\n")

Span = tuple[str, int, int]
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")


def certain_spans(text: str) -> list[Span]:
    """Matches that are reported wherever they stand. Offsets count code points, ends are exclusive."""
    found: list[Span] = []
    lower = text.lower()
    if any(x in lower for x in ("passw", "secret", "token", "key")):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def _random_looking(value: str) -> bool:
    """Letters of both cases and digits, spread as evenly as random characters are."""
    n = len(value)
    bits = -sum(k / n * math.log2(k / n) for k in Counter(value).values())
    return bits > 0.8 * math.log2(min(n, 64)) and all(re.search(x, value) for x in ("[a-z]", "[A-Z]", "[0-9]"))


def linked_spans(text: str, certain: list[Span], reach: int = REACH) -> list[Span]:
    """Weak secrets with a complement in reach, and those complements."""
    taken = sorted((a, b) for _, a, b in certain)
    free = lambda a, b: not any(x < b and a < y for x, y in taken[max(0, bisect_left(taken, (a, a)) - 1) : bisect_left(taken, (b, b))])
    weak = [m.span() for m in WEAK_SECRET.finditer(text) if free(*m.span()) and _random_looking(m[0])]
    lower = text.lower()
    if any(x in lower for x in ("pass", "pwd", "secret", "token", "key")):
        taken = sorted(taken + weak)
        # keys and tokens have a digit, unlike the words that often follow such names
        weak += [m.span(2) for m in NAMED_SECRET.finditer(text) if free(*m.span(2)) and (not m[1] or re.search("[0-9]", m[2]))]
    if not weak:
        return []
    parts = sorted((*m.span(), kind) for kind, p in (("identifier", IDENTIFIER), ("endpoint", ENDPOINT)) for m in p.finditer(text))
    # an access key is the identifier of the secret beside it
    parts = sorted(parts + [(a, b, "access") for kind, a, b in certain if kind == "access"])
    cuts = [0, *(m.end() for m in SCOPE_END.finditer(text)), len(text) + 1]
    starts = [p[0] for p in parts]
    found: set[Span] = set()
    for a, b in weak:
        scope = bisect_left(cuts, a + 1)
        low, high = max(cuts[scope - 1], a - reach), min(cuts[scope], b + reach)
        near = [p for p in parts[bisect_left(starts, low) : bisect_left(starts, high)] if p[1] <= a or p[0] >= b]
        if near:
            found.add(("secret", a, b))
            found.update((kind, x, y) for x, y, kind in near if kind != "access")
    return list(found)


def _scan(batches: Iterable[pa.RecordBatch], text: str, reach: int) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in text_slices(batches, text):
        rows = []
        for value in batch.column(text).to_pylist():
            certain = certain_spans(value or "")
            spans = sorted(certain + linked_spans(value or "", certain, reach), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
            rows.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, kind)], [*batch.schema.names, "secrets"])


def find_secrets(docs: DataFrame, text: str = "text", reach: int = REACH) -> DataFrame:
    """All rows and columns with ``secrets``: kind, start and end of each span, by start.

    The kinds ``assign``, ``access`` and ``hex`` stand on their own; ``secret``, ``identifier`` and
    ``endpoint`` were found together. Null and empty texts have no spans. A column named ``secrets``
    must not exist yet.
    """
    return docs.mapInArrow(lambda batches: _scan(batches, text, reach), schema_with(docs, "secrets", "array<struct<kind:string,start:int,end:int>>"))
