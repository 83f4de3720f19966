"""License scan: fixed phrases, and an exact containment join of text blocks with license templates."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mallscope.llm.common import texts

#: Phrases that name a license wherever their words stand consecutively.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Opening words of common license texts and notices, by label.
TEMPLATES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
    " associated documentation files (the Software), to deal in the Software without restriction",
    "apache": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in"
    " compliance with the License. You may obtain a copy of the License at",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
    " General Public License as published by the Free Software Foundation",
    "lgpl": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU"
    " Lesser General Public License as published by the Free Software Foundation",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
    " that the following conditions are met",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
    " hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "creative-commons": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc": "Licensed under CC BY 4.0",
    "all-rights-reserved": "Copyright. All rights reserved. No part of this publication may be reproduced without"
    " the prior written permission of the publisher",
}

#: Runs of ASCII letters and digits and of any other character beyond ASCII, in lower-cased UTF-8.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "n_words", "n_base", "first_word", "last_word")]
    + [("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())]
)


def words(text: str | bytes) -> list[bytes]:
    """Lower-cased words (A to Z only) of a text."""
    data = text.encode() if isinstance(text, str) else text
    return WORD.findall(data.lower())


def token_counts(docs: DataFrame, tokens: frozenset[bytes]) -> Counter:
    """Number of documents that hold each of ``tokens``, over all documents.

    The result has one entry per template token, whatever the corpus size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                seen.update(tokens.intersection(words(text)))
        tokens_seen = pa.array([t.decode() for t in seen], pa.string())
        yield pa.RecordBatch.from_arrays([tokens_seen, pa.array(seen.values(), pa.int64())], ["token", "n"])

    counted = docs.select("text").mapInArrow(count, "token string, n long")
    return Counter({r.token.encode(): r.n for r in counted.groupBy("token").agg(F.sum("n").alias("n")).collect()})


class Templates:
    """Templates as token sets in one global order, indexed by the tokens of their prefixes."""

    def __init__(self, templates: Mapping[str, str], counts: Mapping[bytes, int], threshold: float):
        sets = {label: set(words(text)) for label, text in templates.items()}
        self.order = {t: i for i, t in enumerate(sorted(set().union(*sets.values()), key=lambda t: (counts.get(t, 0), t)))}
        self.parts = {label: frozenset(s) for label, s in sets.items()}
        self.need = {label: ceil(threshold * len(s) - 1e-9) for label, s in sets.items()}
        self.shortest = min(self.need.values())
        self.index: dict[bytes, list[tuple[str, int]]] = {}
        for label, s in sets.items():
            ranked = sorted(s, key=self.order.__getitem__)
            # A block that lacks all of these rarest tokens can't hold enough of the others.
            for place, token in enumerate(ranked[: len(ranked) - self.need[label] + 1]):
                self.index.setdefault(token, []).append((label, place))

    def match(self, block: list[bytes]) -> Iterator[tuple[str, float]]:
        """Labels whose template the block holds to the threshold, with the share of template tokens."""
        tokens = self.index.keys() & block
        if not tokens:
            return
        own = self.order.keys() & block
        ranked = sorted(own, key=self.order.__getitem__)
        tried = set()
        for at, token in enumerate(ranked):
            for label, place in self.index.get(token, ()):
                if label in tried or len(own) < self.need[label]:  # length filter
                    continue
                tried.add(label)
                # Positional filter: this is the first common token, so only later ones can follow.
                if 1 + min(len(ranked) - at - 1, len(self.parts[label]) - place - 1) < self.need[label]:
                    continue
                common = len(self.parts[label] & own)
                if common >= self.need[label]:
                    yield label, common / len(self.parts[label])


def by_window(templates: Mapping[str, str], shortest: int = 80) -> dict[int, dict[str, str]]:
    """Templates by the size of the windows in which they are sought.

    Windows overlap by half, so one of them holds a whole copy of a template if it is at least twice as long.
    """
    found: dict[int, dict[str, str]] = {}
    for label, text in templates.items():
        size = shortest
        while size < 2 * len(words(text)):
            size *= 2
        found.setdefault(size, {})[label] = text
    return found


def blocks(text: bytes, size: int) -> Iterator[list[bytes]]:
    """Every line, and every paragraph of several lines, in windows of ``size`` words that overlap by half."""
    for paragraph in re.split(rb"\n\s*\n", text):
        lines = paragraph.split(b"\n")
        for part in [*lines, paragraph] if len(lines) > 1 else lines:
            found = WORD.findall(part)
            for start in range(0, max(1, len(found) - size // 2), size // 2):
                yield found[start : start + size]


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Find license phrases and license texts in whole documents.

    Returns per document its number of words, all places of a phrase and the
    first and last word where one starts, the phrases' labels, and those
    together with the labels of templates: a template counts if a block of the
    text holds at least ``threshold`` of its distinct words.  Blocks are lines
    and paragraphs, cut into overlapping windows that suit the template's
    length, whatever it is.  ``score`` is the
    largest such share, or 1 for a phrase.  Candidates come from an exact
    set-similarity join with prefix, length and positional filters over tokens
    ordered by their frequency in all documents; templates are a fixed
    parameter, so every task holds them.  Null and empty texts have no words;
    repeated rows are scanned alike.
    """
    docs = texts(docs)
    vocabulary = frozenset(w for t in templates.values() for w in words(t))
    counts = token_counts(docs, vocabulary)
    known = {size: Templates(some, counts, threshold) for size, some in by_window(templates).items()}
    sought = {tuple(words(p)): label for p, label in phrases.items()}
    by_last = {p[-1]: [(q, label) for q, label in sought.items() if q[-1] == p[-1]] for p in sought}

    def base(found: list[bytes]) -> Iterator[tuple[int, str]]:
        for last, candidates in by_last.items():
            at = -1
            for _ in range(found.count(last)):
                at = found.index(last, at + 1)
                for phrase, label in candidates:
                    start = at - len(phrase) + 1
                    if start >= 0 and tuple(found[start : at + 1]) == phrase:
                        yield start, label

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            whole = batch.column("text").cast(pa.binary()).to_pylist()
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), whole):
                text = text.lower()
                found = WORD.findall(text)
                places = sorted(base(found))
                labels = {label for _, label in places}
                shares = {}
                for size, some in known.items():
                    if not some.index.keys().isdisjoint(found):
                        for block in blocks(text, size):
                            for label, share in some.match(block):
                                shares[label] = max(share, shares.get(label, 0.0))
                first, last = (places[0][0], places[-1][0]) if places else (None, None)
                score = 1.0 if places else max(shares.values(), default=0.0)
                both = (",".join(sorted(x)) for x in (labels, labels | shares.keys()))
                values = (doc_id, len(found), len(places), first, last, *both, score)
                rows.append(dict(zip(SCHEMA.names, values)))
            yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    return docs.mapInArrow(scan, from_arrow_schema(SCHEMA))

