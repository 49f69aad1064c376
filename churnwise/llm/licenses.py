"""Licence notices in texts, found by their rarest words.

For each notice an index holds its rarest words, as counted over all documents, with their
positions. Where such words stand in a document, the difference between the two positions says where
the whole notice would start. Places on which several rare words agree are checked: the notice's
mandatory phrase must stand there word for word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.components import schema_with
from churnwise.llm.words import ALNUM, owners, text_slices, word_hashes

#: Label, notice and its mandatory phrase, which is part of it, in lower-case words.
Notice = tuple[str, str, str]
NOTICES: tuple[Notice, ...] = (
    ("0bsd", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided as is", "with or without fee is hereby granted the software is provided"),
    ("agpl", "you can redistribute it and or modify it under the terms of the gnu affero general public license", "gnu affero general public license"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    ("bsl-1.0", "distributed under the boost software license version 1 0", "boost software license"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work", "waived all copyright and related or neighboring rights"),
    ("cc0", "released under cc0 1 0 universal", "cc0 1 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license", "creative commons attribution noncommercial"),
    ("cc-by-nd", "this work is licensed under a creative commons attribution noderivatives 4 0 international license", "creative commons attribution noderivatives"),
    ("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license", "creative commons attribution sharealike"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("epl", "this program and the accompanying materials are made available under the terms of the eclipse public license", "eclipse public license"),
    ("gpl-3.0", "this work is licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license", "terms of the gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice", "with or without fee is hereby granted provided that the above copyright notice"),
    ("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software released into the public domain"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages", "in no event will the authors be held liable for any damages"),
)
#: Phrases that count wherever they stand.
PHRASES = (("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved"))
#: Rare words of a notice in the index, and how many of them must agree.
RARE_WORDS, AGREEING = 5, 2


def _hashes(texts: Iterable[str]) -> list[np.ndarray]:
    words, first = word_hashes(pa.array(list(texts), pa.string()), ALNUM)
    return [words[a:b] for a, b in zip(first[:-1], first[1:])]


def _stands(words: np.ndarray, phrase: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the phrase's words stand from each position on."""
    fits = at + len(phrase) <= len(words)
    for k, word in enumerate(phrase):
        fits[fits] = words[at[fits] + k] == word
    return fits


class NoticeIndex:
    def __init__(self, documents: dict[int, int], notices: Sequence[Notice]):
        """``documents``: in how many documents each word (by its hash) occurs."""
        self.labels = [label for label, *_ in notices]
        self.notices, self.mandatory = _hashes(n for _, n, _ in notices), _hashes(p for *_, p in notices)
        self.offset = [next(k for k in range(len(n)) if _stands(n, p, np.array([k]))[0]) for n, p in zip(self.notices, self.mandatory)]
        self.phrases = _hashes(p for _, p in PHRASES)
        postings = []
        for number, notice in enumerate(self.notices):
            rare = sorted(set(notice.tolist()), key=lambda w: (documents.get(w, 0), w))[:RARE_WORDS]
            postings += [(w, number, k) for k, w in enumerate(notice.tolist()) if w in rare]
        postings.sort()
        self.word = np.array([p[0] for p in postings], np.uint64)
        self.notice, self.place = (np.array([p[k] for p in postings]) for k in (1, 2))
        # most words are ruled out by 16 bits of their hash
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.word >> np.uint64(48)] = True
        self.phrase_start = np.zeros(1 << 16, bool)
        self.phrase_start[[int(p[0]) >> 48 for p in self.phrases]] = True

    def notices_in(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, notice and the share of the notice's words at their place, for each notice found."""
        at = np.flatnonzero(self.maybe[words >> np.uint64(48)])
        low, high = (np.searchsorted(self.word, words[at], side=s) for s in ("left", "right"))
        n = high - low
        post = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        text = np.repeat(np.searchsorted(first, at, side="right") - 1, n)
        start = np.repeat(at, n) - self.place[post]
        places, votes = np.unique(np.stack([text, self.notice[post], start], axis=1), axis=0, return_counts=True)
        found = [np.empty((0, 3))]
        for number, notice in enumerate(self.notices):
            t, _, s = places[(places[:, 1] == number) & (votes >= AGREEING)].T
            begin = s + self.offset[number]
            inside = (begin >= first[t]) & (begin + len(self.mandatory[number]) <= first[t + 1])
            t, s, begin = t[inside], s[inside], begin[inside]
            true = _stands(words, self.mandatory[number], begin)
            t, s = t[true], s[true]
            same = np.zeros(len(t))
            for k, word in enumerate(notice):
                there = (s + k >= first[t]) & (s + k < first[t + 1])
                same[there] += words[s[there] + k] == word
            found.append(np.stack([t, np.full(len(t), number), same / len(notice)], axis=1))
        t, number, share = np.concatenate(found).T
        return t.astype(np.int64), number.astype(np.int64), share

    def phrases_in(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, phrase and start of every place where a phrase stands, by text and start."""
        near = np.flatnonzero(self.phrase_start[words >> np.uint64(48)])
        found = []
        for number, phrase in enumerate(self.phrases):
            at = near[_stands(words, phrase, near)]
            text = np.searchsorted(first, at, side="right") - 1
            whole = at + len(phrase) <= first[text + 1]
            found.append(np.stack([text[whole], np.full(whole.sum(), number), at[whole] - first[text[whole]]]))
        text, number, start = np.concatenate(found, axis=1)
        order = np.lexsort([start, text])
        return text[order], number[order], start[order]


def _count_words(batches: Iterable[pa.RecordBatch], text: str, notices: Sequence[Notice]) -> Iterator[pa.RecordBatch]:
    """In how many texts of the partition each word of the notices occurs."""
    wanted = np.unique(np.concatenate(_hashes(n for _, n, _ in notices)))
    maybe = np.zeros(1 << 16, bool)
    maybe[wanted >> np.uint64(48)] = True
    count = np.zeros(len(wanted), np.int64)
    for batch in text_slices(batches, text):
        words, first = word_hashes(batch.column(text), ALNUM)
        near = np.flatnonzero(maybe[words >> np.uint64(48)])
        spot = np.minimum(np.searchsorted(wanted, words[near]), len(wanted) - 1)
        true = wanted[spot] == words[near]
        once = np.unique(owners(first)[near[true]] * len(wanted) + spot[true])
        count += np.bincount(once % len(wanted), minlength=len(wanted))
    yield pa.RecordBatch.from_arrays([pa.array(wanted.astype(np.int64)), pa.array(count)], ["word", "n"])


def _find(batches: Iterable[pa.RecordBatch], text: str, index: NoticeIndex) -> Iterator[pa.RecordBatch]:
    place = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
    notice = pa.list_(pa.struct([("label", pa.string()), ("share", pa.float64())]))
    for batch in text_slices(batches, text):
        words, first = word_hashes(batch.column(text), ALNUM)
        phrases: dict[int, list] = {}
        for t, number, start in zip(*(x.tolist() for x in index.phrases_in(words, first))):
            phrases.setdefault(t, []).append({"label": PHRASES[number][0], "word": start})
        notices: dict[int, dict] = {}
        for t, number, share in zip(*(x.tolist() for x in index.notices_in(words, first))):
            own, label = notices.setdefault(t, {}), index.labels[number]
            own[label] = max(share, own.get(label, 0))
        rows = range(batch.num_rows)
        added = [
            pa.array(np.diff(first)),
            pa.array([phrases.get(k, []) for k in rows], place),
            pa.array([[{"label": a, "share": b} for a, b in sorted(notices.get(k, {}).items())] for k in rows], notice),
        ]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.StructArray.from_arrays(added, ["n_words", "phrases", "notices"])], [*batch.schema.names, "licenses"])


def find_licenses(docs: DataFrame, text: str = "text", notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """All rows and columns with ``licenses``: ``n_words``, ``phrases`` (label and word position of every
    place where one of PHRASES stands) and ``notices`` (label of each of ``notices`` found, and the largest
    share of its words that stand at their place).

    Words are compared in lower case (A-Z only). Null and empty texts have no words. A column named
    ``licenses`` must not exist yet.
    """
    counts = docs.select(text).mapInArrow(lambda batches: _count_words(batches, text, notices), "word long, n long")
    documents = {r.word % 2**64: r.n for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    index = NoticeIndex(documents, notices)
    kind = "struct<n_words:long,phrases:array<struct<label:string,word:long>>,notices:array<struct<label:string,share:double>>>"
    return docs.mapInArrow(lambda batches: _find(batches, text, index), schema_with(docs, "licenses", kind))
