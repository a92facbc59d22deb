"""Finds license notices: fixed phrases, and passages that contain most words of a known notice.

The second is an exact set-similarity join.  Words are ordered by how many lines of the corpus have
them, rarest first.  A passage that contains enough of a notice must hold one of its first few words, so
an index of these prefixes finds every candidate; lengths and places rule most of them out, and the
rest are counted.  Every line is searched by itself, and every paragraph as a whole, since notices are
mostly wrapped.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbook.llm.shared import slices

#: Phrases whose label is certain.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

#: Usual wording of license notices, one line each.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely"),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("boost", "Distributed under the Boost Software License, Version 1.0."),
    ("agpl", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("reserved", "All rights reserved."),
    ("reserved", "All rights reserved. No part of this publication may be reproduced without permission."),
)
MAX_NOTICE_WORDS = 100_000
BLANK_LINES = re.compile(rb"\n(?: *\n)+")

#: ASCII letters and digits and all bytes beyond ASCII belong to words; line feeds stay, all else separates.
SEPARATED = bytes(b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 or b == 10 else 32 for b in range(256))


def normalised(text: str | None) -> bytes:
    """UTF-8 with A-Z in lower case and blanks for all that isn't part of a word."""
    return (text or "").encode().lower().translate(SEPARATED)


def license_notices(licenses: DataFrame, min_words: int = 8) -> tuple[tuple[str, str], ...]:
    """The telling paragraphs of whole license texts, as ``notices`` for :func:`scan_licenses`.

    ``licenses`` has a label and a text in each row.  Paragraphs end at blank lines.  Those with fewer than
    ``min_words`` words, or that licenses of different labels share, tell nothing and are left out, as
    are rows without a label.  Over MAX_NOTICE_WORDS words raise before any text is gathered.
    """
    paragraph = F.explode(F.split("text", r"\n[ \t\r]*\n"))
    words = F.trim(F.regexp_replace(F.translate("paragraph", string.ascii_uppercase, string.ascii_lowercase), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    telling = (
        licenses.where("label is not null").select("label", paragraph.alias("paragraph")).select("label", words.alias("text"))
        .where(F.size(F.split("text", " ")) >= min_words)
        .groupBy("text").agg(F.min("label").alias("label"), F.max("label").alias("last"))
        .where("label = last")
    )
    _check_size(telling.agg(F.sum(F.size(F.split("text", " ")))).first()[0] or 0)
    return tuple(sorted((r.label, r.text) for r in telling.collect()))


def _check_size(words: int) -> None:
    if words > MAX_NOTICE_WORDS:
        raise ValueError(f"the notices have over {MAX_NOTICE_WORDS} words")


class NoticeIndex:
    """Finds every notice that a line or paragraph contains to a share of at least ``threshold``.

    A notice is near if so many of its words also lie together, within its length divided by ``threshold``.
    """

    def __init__(self, notices: tuple[tuple[str, str], ...], line_counts: dict[bytes, int], threshold: float) -> None:
        texts = [(label, normalised(text).split()) for label, text in notices]
        sets = [(label, set(words)) for label, words in texts]
        self.reach = [int(len(words) / threshold + 1e-9) for _, words in texts if words]
        vocabulary = sorted(set().union(*(s for _, s in sets)), key=lambda w: (line_counts.get(w, 0), w))
        self.rank = {w: i for i, w in enumerate(vocabulary)}
        self.notices = [(label, sorted(map(self.rank.__getitem__, s))) for label, s in sets if s]
        self.need = [math.ceil(threshold * len(words) - 1e-9) for _, words in self.notices]
        self.prefixes: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for k, (_, words) in enumerate(self.notices):
            for place, word in enumerate(words[: len(words) - self.need[k] + 1]):
                self.prefixes[word].append((k, place))
        self.first_words = {vocabulary[w] for w in self.prefixes}

    def _closest(self, k: int, places: list[tuple[int, int]]) -> set[int]:
        """The most words of notice ``k`` that lie within its reach; ``places`` has place and rank of known words."""
        notice, counts, best, first = set(self.notices[k][1]), Counter(), set(), 0
        places = [p for p in places if p[1] in notice]
        for at, word in places:
            counts[word] += 1
            while places[first][0] <= at - self.reach[k]:
                gone = places[first][1]
                counts[gone] -= 1
                if not counts[gone]:
                    del counts[gone]
                first += 1
            if len(counts) > len(best):
                best = set(counts)
        return best

    def matches(self, passage: bytes) -> dict[str, tuple[bool, float]]:
        """For the label of every notice found in ``passage``: whether it is near, and the largest contained share.

        A notice whose words in the passage are a part of another near notice's is its weaker reading and not near.
        """
        words = passage.split()
        if self.first_words.isdisjoint(words):
            return {}
        places = [(i, self.rank[w]) for i, w in enumerate(words) if w in self.rank]
        own = sorted({word for _, word in places})
        found: list[tuple[str, float, float, set[int]]] = []
        seen: set[int] = set()
        for at, word in enumerate(own):
            for k, place in self.prefixes.get(word, ()):
                label, notice = self.notices[k]
                if k in seen or len(own) < self.need[k]:
                    continue
                seen.add(k)  # the first common word: none before it in either list is shared
                if min(len(notice) - place, len(own) - at) < self.need[k]:
                    continue
                if (shared := len(set(notice).intersection(own))) >= self.need[k]:
                    together = self._closest(k, places)
                    near = together if len(together) >= self.need[k] else set()
                    found.append((label, shared / len(notice), len(near) / len(notice), near))
        best: dict[str, tuple[bool, float]] = {}
        for label, share, near_share, together in found:
            near = bool(together) and not any(together < other for *_, other in found)
            best[label] = max(best.get(label, (False, 0.0)), (near, near_share if near else share))
        return best


def line_counts(documents: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """How many lines of all documents have each of ``words``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                whole = normalised(text)
                for line in whole.split(b"\n"):
                    counts.update(words.intersection(line.split()))
        if counts:
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    rows = documents.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in rows.collect()}  # at most one row for each of the given words


def phrase_places(words: list[bytes], phrases: list[tuple[list[bytes], str]]) -> list[tuple[str, int]]:
    """Label and first word's number for each place where a phrase's words follow one another."""
    out = []
    for phrase, label in phrases:
        ends = (i for i, w in enumerate(words) if w == phrase[-1])
        out += [(label, i - len(phrase) + 1) for i in ends if i + 1 >= len(phrase) and words[i - len(phrase) + 1 : i + 1] == phrase]
    return sorted(out, key=lambda p: (p[1], p[0]))


def scan_licenses(
    documents: DataFrame,
    notices: tuple[tuple[str, str], ...] = NOTICES,
    phrases: tuple[tuple[str, str], ...] = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """License phrases and notices of every text, read whole.

    ``notices`` and ``phrases`` are pairs (label, text) and (text, label); :func:`license_notices` takes
    notices from a table of license texts.  A notice is found where a line, or several without a blank one
    between, has at least ``threshold`` of its different words.  It is near if these lie close together and are not
    just a part of another notice: "CC BY-NC" has all words of "CC BY".  The notices go to every task, so together
    they may have at most MAX_NOTICE_WORDS words; more raises.

    Columns: doc_id, n_words, places (label and start of each phrase, in words from 0) and notices
    (label, contained share and whether it is near).  Null and empty texts have no words and empty arrays; null and
    repeated doc_ids are kept, and columns other than doc_id and text are not read.
    """
    vocabulary = set(normalised(" ".join(text for _, text in notices)).split())
    _check_size(sum(len(text.split()) for _, text in notices))
    index = NoticeIndex(notices, line_counts(documents, vocabulary), threshold)
    known = [(normalised(text).split(), label) for text, label in phrases]
    last_words = {p[-1] for p, _ in known}
    places = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))
    shares = pa.list_(pa.struct([("label", pa.string()), ("share", pa.float64()), ("near", pa.bool_())]))

    def scan(text: str | None) -> tuple[int, list[dict], list[dict]]:
        whole = normalised(text)
        words = whole.split()
        found: dict[str, tuple[bool, float]] = {}
        if not index.first_words.isdisjoint(words):
            paragraphs = (p for p in BLANK_LINES.split(whole) if b"\n" in p)
            for passage in (*whole.split(b"\n"), *paragraphs):
                for label, match in index.matches(passage).items():
                    found[label] = max(found.get(label, match), match)
        starts = phrase_places(words, known) if any(w in whole for w in last_words) else []
        return len(words), [{"label": x, "start": s} for x, s in starts], [{"label": x, "share": found[x][1], "near": found[x][0]} for x in sorted(found)]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts, starts, found = zip(*map(scan, batch.column("text").to_pylist()), strict=True)
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(starts, places), pa.array(found, shares)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "places", "notices"])

    schema = "doc_id long, n_words long, places array<struct<label: string, start: long>>, notices array<struct<label: string, share: double, near: boolean>>"
    return documents.select(documents["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(each, schema)
