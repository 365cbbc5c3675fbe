"""Finding licence names and licence texts in documents.

Names (``PHRASES``) and notices (``TEMPLATES``) are built into one generalised
suffix automaton over words, which knows every run of words of any of them.
Each document is streamed through it once.  At every word the automaton tells
the longest run that ends there and stands in a template, the matching
statistics.  A name is found where such a run ends with it.  Long runs of one
template that follow each other in order, with small gaps, are chained into a
span; a span that covers enough of the template counts as that licence even if
names, years or single words were changed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Names of licences and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Usual notices and their labels.
TEMPLATES = {
    "gpl-notice": "This program is free software: you can redistribute it and/or modify it under "
    "the terms of the GNU General Public License as published by the Free Software Foundation, "
    "either version 3 of the License, or (at your option) any later version.",
    "apache-notice": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may "
    "not use this file except in compliance with the License. You may obtain a copy of the "
    "License at http://www.apache.org/licenses/LICENSE-2.0",
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of "
    "this software and associated documentation files (the \"Software\"), to deal in the "
    "Software without restriction, including without limitation the rights to use, copy, "
    "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
    "permit persons to whom the Software is furnished to do so",
    "bsd-text": "Redistribution and use in source and binary forms, with or without "
    "modification, are permitted provided that the following conditions are met",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, "
    "v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at "
    "http://mozilla.org/MPL/2.0/.",
    "cc-notice": "This work is licensed under a Creative Commons Attribution 4.0 International "
    "License.",
}

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def _words(text: str) -> list[bytes]:
    return _WORD.findall(text.encode().lower())  # bytes: lower() changes A-Z only


@dataclass(frozen=True)
class Scan:
    """What one document holds: places of names, and covered template spans."""

    n_words: int
    phrases: list[tuple[int, str]]
    spans: list[tuple[str, int, int, float]]


class Automaton:
    """Generalised suffix automaton of names and templates."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str], run: int = 5,
                 gap: int = 12, cover: float = 0.6) -> None:
        self.run, self.gap, self.cover = run, gap, cover
        self.labels = list(templates)
        self.sizes = [len(_words(text)) for text in templates.values()]
        self.code: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = [[self.code.setdefault(word, len(self.code)) for word in _words(text)]
                 for text in (*templates.values(), *phrases)]
        for text in texts:
            at = 0
            for word in text:
                at = self._extend(at, word)
        # Where each run stands in each template: the word behind its first occurrence.
        self.ends: list[dict[int, int]] = [{} for _ in self.next]
        names: list[list[tuple[int, str]]] = [[] for _ in self.next]
        for number, text in enumerate(texts):
            at = 0
            for end, word in enumerate(text, 1):
                at = self.next[at][word]
                if number < len(templates):
                    self.ends[at].setdefault(number, end)
            if number >= len(templates) and text:
                names[at].append((len(text), list(phrases.values())[number - len(templates)]))
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for at in reversed(order):
            for number, end in self.ends[at].items():
                known = self.ends[self.link[at]]
                known[number] = min(end, known.get(number, end))
        self.names = names
        for at in order:  # a run ends with the names its suffixes end with
            names[at] = names[at] + names[self.link[at]]
        self.least = min([run, *(len(text) for text in texts[len(templates):] if text)])

    def _state(self, length: int, copy_of: int | None = None) -> int:
        self.next.append({} if copy_of is None else dict(self.next[copy_of]))
        self.link.append(0 if copy_of is None else self.link[copy_of])
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, at: int, word: int) -> int:
        """The state for ``at`` + ``word`` alone, apart from longer runs it was kept with."""
        target = self.next[at][word]
        if self.length[target] == self.length[at] + 1:
            return target
        own = self._state(self.length[at] + 1, copy_of=target)
        self.link[target] = own
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = own
            at = self.link[at]
        return own

    def _extend(self, at: int, word: int) -> int:
        if word in self.next[at]:
            return self._split(at, word)
        new = self._state(self.length[at] + 1)
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        self.link[new] = 0 if at < 0 else self._split(at, word)
        return new

    def scan(self, text: str | None) -> Scan:
        words = _words(text or "")
        code = self.code
        codes = np.fromiter((code.get(word, -1) for word in words), np.int32, len(words))
        known = np.concatenate([[False], codes >= 0, [False]])
        edges = np.flatnonzero(known[1:] != known[:-1]).reshape(-1, 2)
        found: list[tuple[int, str]] = []
        runs: list[tuple[int, int, int]] = []
        # Words that no template has end every run, so only stretches between them matter.
        for first, last in edges[edges[:, 1] - edges[:, 0] >= self.least].tolist():
            at, length = 0, 0
            for place, word in enumerate(codes[first:last].tolist(), first):
                before = at, length
                while at and word not in self.next[at]:
                    at = self.link[at]
                    length = self.length[at]
                if word in self.next[at]:
                    at, length = self.next[at][word], length + 1
                if before[1] >= self.run and length <= before[1]:
                    runs.append((place, *before[::-1]))
                found += [(place - size + 1, label) for size, label in self.names[at]
                          if size <= length]
            if length >= self.run:
                runs.append((last, length, at))
        return Scan(len(words), found, self._chain(runs))

    def _chain(self, runs: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Spans (label, first word, word behind, share covered) from runs (end, length, state)."""
        chains: dict[int, list[int]] = {}
        spans = []

        def close(number: int) -> None:
            first, last, covered, _ = chains.pop(number)
            share = covered / self.sizes[number]
            if share >= self.cover:
                spans.append((self.labels[number], first, last, min(1.0, share)))

        for end, length, state in runs:
            for number, behind in self.ends[state].items():
                chain = chains.get(number)
                if chain and (end - length - chain[1] > self.gap or behind <= chain[3]):
                    close(number)
                    chain = None
                if chain is None:
                    chains[number] = [end - length, end, length, behind]
                else:
                    chain[2] += min(length, behind - chain[3], end - chain[1])
                    chain[1], chain[3] = end, behind
        for number in list(chains):
            close(number)
        return sorted(spans, key=lambda span: span[1:3])


def find_licenses(documents: DataFrame, phrases: dict[str, str] | None = None,
                  templates: dict[str, str] | None = None, id_col: str = "doc_id",
                  text_col: str = "text", **options) -> DataFrame:
    """Licence names and spans of every document.

    Returns ``doc_id``, ``n_words``, ``phrases`` (array of ``word``, the place
    of a name's first word from 0, and ``label``) and ``spans`` (array of
    ``label``, ``first_word``, ``end_word`` and ``cover``, the share of the
    template that the span has).  ``options`` are those of ``Automaton``: the
    shortest run that counts, the largest gap between runs, the least cover.

    A NULL or empty text has no words.  Repeated rows stay repeated; other
    columns are ignored.
    """
    automaton = documents.sparkSession.sparkContext.broadcast(Automaton(
        PHRASES if phrases is None else phrases, TEMPLATES if templates is None else templates,
        **options))
    phrase = pa.struct([("word", pa.int64()), ("label", pa.string())])
    span = pa.struct([("label", pa.string()), ("first_word", pa.int64()),
                      ("end_word", pa.int64()), ("cover", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scans = [automaton.value.scan(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s.n_words for s in scans], pa.int64()),
                 pa.array([[dict(zip(("word", "label"), p, strict=True)) for p in s.phrases]
                           for s in scans], pa.list_(phrase)),
                 pa.array([[dict(zip(("label", "first_word", "end_word", "cover"), p, strict=True))
                            for p in s.spans] for s in scans], pa.list_(span))],
                names=["doc_id", "n_words", "phrases", "spans"])

    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"doc_id {kind}, n_words long, phrases array<struct<word: long, label: string>>, "
             "spans array<struct<label: string, first_word: long, end_word: long, cover: double>>")
