"""Licence texts and notices in documents, with the spans they match.

The templates are cut into shingles of three words, and of every window of
shingles the one with the smallest hash goes into an inverted index
(winnowing).  A text that shares four words in a row with a template shares an
indexed shingle.  Where a document holds one, the template and the words around
are aligned within a narrow band of diagonals, which allows for changed, missing
and added words, and the match is reported if it covers enough of the template.

Licences often differ in a word or a number.  So a notice of one line must stand word
for word, and of a longer template most of the words must be there that tell it from
each similar one of another licence.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession

from clickpath.llm.common import corpus_table
from clickpath.llm.license_texts import LICENSES

SHINGLE_WORDS = 3
WINDOW = 2
BAND = 8
MIN_COVERAGE = 0.8
# Templates of at most so many words are notices.
NOTICE_WORDS = 16
# Templates are similar if one has this share of the other's different words.
SIMILAR = 0.7

# Lower-cases ASCII letters and turns all other ASCII but digits into spaces; the
# length in bytes stays, so positions in the result are positions in the text.
_PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or 48 <= b <= 57 or b > 127 else 32 for b in range(256)
)
_WORD = re.compile(rb"[^ ]+")


class Match(NamedTuple):
    """A template found in a document: the words from ``begin`` to ``end`` hold ``matched`` of its words."""

    license: str
    begin: int
    end: int
    matched: int
    coverage: float


def plain_words(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_PLAIN).split()


def align(template: list[int], words: list[int], shift: int, band: int = BAND) -> tuple[int, int, int]:
    """The best local alignment of ``template`` at about ``words[shift:]``.

    Compares only words at most ``band`` places off.  An equal word counts one,
    a changed, missing or added one minus one.  Returns the number of equal
    words and the span in ``words``.
    """
    # Per diagonal: score, equal words, first word of the alignment that ends here.
    empty = (0, 0, -1)
    above = [empty] * (2 * band + 3)
    best = (0, 0, 0, 0)
    for i, word in enumerate(template):
        row = [empty] * (2 * band + 3)
        for d in range(1, 2 * band + 2):
            j = i + shift + d - band - 1
            if not 0 <= j < len(words):
                continue
            score, equal, first = above[d]
            same = word == words[j]
            options = [(score + 1 if same else score - 1, equal + same, j if first < 0 else first)]
            options += [(s - 1, e, f) for s, e, f in (row[d - 1], above[d + 1])]
            cell = max(options)
            if cell[0] > 0:
                row[d] = cell
                best = max(best, (cell[0], cell[1], -cell[2], -j - 1))
        above = row
    return best[1], -best[2], -best[3]


class LicenseIndex:
    """Winnowed shingles of license templates, ``(name, text)`` each."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        split = [plain_words(text) for _, text in templates]
        self.vocabulary = {w: i for i, w in enumerate(sorted({w for words in split for w in words}), 1)}
        self.templates = [[self.vocabulary[w] for w in words] for words in split]
        if b"license" in self.vocabulary:
            self.vocabulary[b"licence"] = self.vocabulary[b"license"]
        self.telling = [self.telling_words(t) for t in range(len(templates))]
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for t, words in enumerate(self.templates):
            codes = self.shingles(np.array(words)).tolist()
            hashes = [xxhash.xxh64_intdigest(c.to_bytes(8, "little")) for c in codes]
            picked = {
                min(range(i, min(i + WINDOW, len(codes))), key=hashes.__getitem__)
                for i in range(max(1, len(codes) - WINDOW + 1))
            }
            for i in sorted(picked):
                self.places[codes[i]].append((t, i))
        self.codes = np.array(sorted(self.places), dtype=np.int64)

    def telling_words(self, t: int) -> list[set[int]]:
        """For each similar template of another licence, the words that only template ``t`` has."""
        if len(self.templates[t]) <= NOTICE_WORDS:
            return []
        own = set(self.templates[t])
        others = [set(u) for name, u in zip(self.names, self.templates) if name != self.names[t] and len(u) > NOTICE_WORDS]
        return [own - other for other in others if len(own & other) >= SIMILAR * len(own) and own - other]

    def match(self, t: int, words: list[int], shift: int, min_coverage: float = MIN_COVERAGE) -> Match | None:
        """Template ``t`` at about ``words[shift:]``, if it is there."""
        template = self.templates[t]
        if len(template) <= NOTICE_WORDS:
            if shift < 0 or words[shift : shift + len(template)] != template:
                return None
            return Match(self.names[t], shift, shift + len(template), len(template), 1.0)
        equal, begin, end = align(template, words, shift)
        if equal < min_coverage * len(template):
            return None
        present = set(words[begin:end])
        if any(2 * len(own & present) <= len(own) for own in self.telling[t]):
            return None
        return Match(self.names[t], begin, end, equal, equal / len(template))

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """A number for the shingle at each word; 0 where one of its words is in no template."""
        n = len(words) - SHINGLE_WORDS + 1
        if n <= 0:
            return np.zeros(0, dtype=np.int64)
        codes, known = np.zeros(n, dtype=np.int64), np.ones(n, dtype=bool)
        for k in range(SHINGLE_WORDS):
            codes = codes * (len(self.vocabulary) + 1) + words[k : k + n]
            known &= words[k : k + n] > 0
        return np.where(known, codes, 0)

    def scan(self, words: list[bytes], min_coverage: float = MIN_COVERAGE) -> list[Match]:
        """Matches in the words of a text; of overlapping ones, that with most equal words."""
        numbers = list(map(self.vocabulary.get, words, repeat(0)))
        codes = self.shingles(np.array(numbers, dtype=np.int64))
        found = []
        tried: dict[int, int] = {}
        for at in np.flatnonzero(np.isin(codes, self.codes)).tolist():
            for t, i in self.places[int(codes[at])]:
                # Shingles of one occurrence lie on about the same diagonal; a notice has only one.
                slack = BAND // 2 if len(self.templates[t]) > NOTICE_WORDS else 0
                if t in tried and abs(at - i - tried[t]) <= slack:
                    continue
                tried[t] = at - i
                match = self.match(t, numbers, at - i, min_coverage)
                if match:
                    found.append(match)
        return best_matches(found)


def best_matches(found: list[Match]) -> list[Match]:
    """Of overlapping matches, the one with most equal words, then with the larger share of its template."""
    chosen: list[Match] = []
    for match in sorted(set(found), key=lambda m: (-m.matched, -m.coverage, m.begin, m.license)):
        if all(match.end <= m.begin or m.end <= match.begin for m in chosen):
            chosen.append(match)
    return sorted(chosen, key=lambda m: m.begin)


def scan_licenses(
    docs: DataFrame, templates: list[tuple[str, str]] = LICENSES, min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """One row per licence found in ``docs`` (``doc_id, text``).

    Returns ``doc_id, license, start, end`` (characters of the text),
    ``matched_words`` and ``coverage``, the share of the template that was
    matched.  Null and empty texts hold none; repeated rows are reported
    repeatedly.
    """
    index = LicenseIndex(templates)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                matches = index.scan(plain_words(text or ""), min_coverage)
                if matches:
                    data = text.encode("utf-8", "replace")
                    spans = [m.span() for m in _WORD.finditer(data.translate(_PLAIN))]
                    for m in matches:
                        start, end = (len(data[:x].decode()) for x in (spans[m.begin][0], spans[m.end - 1][1]))
                        rows.append((doc_id, m.license, start, end, m.matched, m.coverage))
            columns = ["doc_id", "license", "start", "end", "matched_words", "coverage"]
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    schema = "doc_id bigint, license string, start bigint, end bigint, matched_words int, coverage double"
    return docs.select("doc_id", "text").mapInPandas(scan, schema)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences found in all ``documents``."""
    return scan_licenses(corpus_table(spark, data_dir, "documents"))
