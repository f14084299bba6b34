"""Licence notices in text, found by an exact set-similarity join with notice templates.

Blocks are windows of successive words, half as long again as the template and across line
ends, as notices are often wrapped.  A block matches a template when it holds at least a
given share of the template's distinct words, among them those that name the licence.  Template words are ordered by how many
documents of the corpus hold them, rarest first: a text with a matching block must hold one
of the first few (prefix filter), must have enough template words (length filter) and enough
of them left behind the first common one (positional filter).  Only in texts that pass are
the windows compared.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.pieces import text_slices

# Word sequences that mark a licence wherever they stand, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Typical notice lines of common licences.
TEMPLATES = {
    "apache": "licensed under the apache license version 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "cc-by": "this work is licensed under a creative commons attribution 4 0 international license",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
    "mit": "released under the mit license",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mpl": "this source code form is subject to the terms of the mozilla public license v 2 0",
}

# Words of a template that tell its licence from others with the same wording.
NAMING = {
    "apache": "apache",
    "cc-by": "creative commons attribution",
    "cc-by-nc": "cc by nc",
    "gpl": "general public",
    "mit": "mit",
    "mpl": "mozilla",
}

# Lower-cases A-Z and blanks every other ASCII character but digits.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
WINDOW = 1.5  # words in a block for each word of the template


class TemplateIndex:
    """Templates with their words in global frequency order, indexed by prefix words."""

    def __init__(
        self, templates: Mapping[str, str], counts: Mapping[bytes, int], containment: float, naming: Mapping[str, str] | None = None
    ):
        self.order = {w: (counts.get(w, 0), w) for text in templates.values() for w in text.encode().split()}
        self.templates = {k: sorted(set(v.encode().split()), key=self.order.__getitem__) for k, v in templates.items()}
        self.naming = {k: set((naming or {}).get(k, "").encode().split()).intersection(v) for k, v in self.templates.items()}
        self.spans = {k: math.ceil(WINDOW * len(v.split())) for k, v in templates.items()}
        self.needed = {k: math.ceil(containment * len(v) - 1e-9) for k, v in self.templates.items()}
        self.prefixes: dict[bytes, list[tuple[str, int]]] = defaultdict(list)
        for label, words in self.templates.items():
            for place, word in enumerate(words[: len(words) - self.needed[label] + 1]):
                self.prefixes[word].append((label, place))

    def matches(self, block: set[bytes]) -> dict[str, float]:
        """Containment of every template that the block's words match."""
        found: dict[str, float] = {}
        known = sorted(self.order.keys() & block, key=self.order.__getitem__)
        checked = set()
        for at, word in enumerate(known):
            for label, place in self.prefixes.get(word, ()):
                words, needed = self.templates[label], self.needed[label]
                if label in checked or len(known) < needed:
                    continue
                checked.add(label)  # the first common word decides, as later ones bound the overlap more
                if 1 + min(len(words) - place - 1, len(known) - at - 1) >= needed:
                    common = len(block.intersection(words))
                    if common >= needed and self.naming[label] <= block:
                        found[label] = common / len(words)
        return found

    def best_windows(self, words: list[bytes]) -> dict[str, float]:
        """Largest containment of every template that some window of a text's words matches."""
        best = {label: self._best_window(label, words) for label in self.matches(set(words))}
        return {label: common / len(self.templates[label]) for label, common in best.items() if common >= self.needed[label]}

    def _best_window(self, label: str, words: list[bytes]) -> int:
        """Most distinct words of a template in any window that holds the naming ones."""
        wanted, naming, span = set(self.templates[label]), self.naming[label], self.spans[label]
        places = [i for i, word in enumerate(words) if word in wanted]
        inside: Counter[bytes] = Counter()
        first = best = 0
        for i in places:
            inside[words[i]] += 1
            while places[first] <= i - span:
                gone = words[places[first]]
                inside[gone] -= 1
                if not inside[gone]:
                    del inside[gone]
                first += 1
            if len(inside) > best and naming <= inside.keys():
                best = len(inside)
        return best


def count_template_words(texts: DataFrame, templates: Mapping[str, str]) -> dict[bytes, int]:
    """How many of the `texts` (column `text`) hold each word that occurs in a template."""
    vocabulary = {w for t in templates.values() for w in t.encode().split()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for some in text_slices(batch.column(0)):
                for text in some:
                    counts.update(vocabulary.intersection(text.translate(_WORDS).split()))
        yield pa.RecordBatch.from_pydict({"word": list(counts.keys()), "n": list(counts.values())}, pa.schema([("word", pa.binary()), ("n", pa.int64())]))

    found = texts.select(F.col("text").cast("binary")).mapInArrow(run, "word binary, n long")
    return {bytes(r["word"]): r["n"] for r in found.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def _places(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Where the words of `phrase` stand one after another."""
    places, at = [], -1
    for _ in range(words.count(phrase[0])):
        at = words.index(phrase[0], at + 1)
        if words[at : at + len(phrase)] == phrase:
            places.append(at)
    return places


_FIELDS = {
    "n_words": pa.int64(),
    "n_base": pa.int64(),
    "first_word": pa.int64(),
    "last_word": pa.int64(),
    "base_labels": pa.string(),
    "labels": pa.string(),
    "score": pa.float64(),
}


def _scan(text: bytes, index: TemplateIndex, phrases: dict[str, list[bytes]], triggers: set[bytes]) -> dict:
    words = text.translate(_WORDS).split()
    found = {"n_words": len(words), "n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    if triggers.isdisjoint(words):
        return found
    places = {label: _places(words, phrase) for label, phrase in phrases.items()}
    base = {label for label, at in places.items() if at}
    starts = [p for at in places.values() for p in at]
    shares = index.best_windows(words)
    return found | {
        "n_base": len(starts),
        "first_word": min(starts, default=None),
        "last_word": max(starts, default=None),
        "base_labels": ",".join(sorted(base)),
        "labels": ",".join(sorted(base | shares.keys())),
        "score": max([float(bool(base)), *shares.values()]),
    }


def licence_of(text: Column, index: TemplateIndex, phrases: Mapping[str, str] = PHRASES) -> Column:
    """Struct of what `scan_licences` adds to a row."""
    split = {label: phrase.encode().split() for phrase, label in phrases.items()}
    triggers = {p[-1] for p in split.values()} | set(index.prefixes)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [_scan(text, index, split, triggers) for some in text_slices(texts) for text in some]
            yield pa.array(rows, pa.struct(list(_FIELDS.items())))

    returns = "struct<n_words:long,n_base:long,first_word:long,last_word:long,base_labels:string,labels:string,score:double>"
    return F.arrow_udf(run, returns)(text.cast("binary"))


def scan_licences(
    docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, containment: float = 0.8, naming: Mapping[str, str] = NAMING
) -> DataFrame:
    """`docs` with the licence notices of each whole text.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.  Added:
    `n_words`; `n_base`, `first_word` and `last_word` for places of the fixed phrases
    (numbered from 0, null if there are none); `base_labels` for these; `labels`, which adds
    the templates some window holds at least a share `containment` of, with all of their
    `naming` words; and `score`, the largest share held, 1 for a phrase.  Null and empty
    texts have no words.  Columns with these names are replaced."""
    index = TemplateIndex(templates, count_template_words(docs, templates), containment, naming)
    scanned = docs.withColumn("_found", licence_of(F.col("text"), index))
    return scanned.withColumns({name: F.col(f"_found.{name}") for name in _FIELDS}).drop("_found")
