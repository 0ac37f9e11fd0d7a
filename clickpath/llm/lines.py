"""Removal of lines that several places of a corpus share.

Every sentence is normalised and hashed, so a passage is found inside a paragraph
of other text too; short sentences are hashed together with their neighbours in
the line.  The digests are grouped over all documents, the earliest occurrence by
document id and position stays whole and the others are removed.  What was removed
is reported with its offsets in the original text, so the cut can be traced or undone.

Only digests and positions are shuffled to find the copies.  A line that
occurs very often is one row in the table of first occurrences; the rows that
refer to it stay spread over tasks, because both join sides are stored tables.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate, chain, islice

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.common import UNSPACED, attach, corpus_table, document_key, stored

# Shorter units (headings, list items, stock phrases) recur by chance and carry structure.
MIN_WORDS = 8
# Where a script has no spaces, so many characters count as a word.
WORD_CHARACTERS = 2
UNSPACED_CHARACTER = re.compile(f"[{UNSPACED}]")
# A sentence ends with its line, or behind its last mark and the space that follows.
SENTENCE_END = re.compile(r"\n|[.!?]\s|[。！？]\s?")
# Units that a task holds before it passes them on.
HELD_UNITS = 1 << 16
# Documents whose spans a task holds as Python objects at a time.
HELD_DOCUMENTS = 1 << 8

LINE_SCHEMA = "doc_id bigint, doc_key bigint, start bigint, length bigint, digest binary"


def sentences(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every sentence of ``text``, white space included, without gaps."""
    start = 0
    for mark in SENTENCE_END.finditer(text):
        yield start, mark.end()
        start = mark.end()
    yield start, len(text)


def runs(sizes: list[float], least: float) -> set[tuple[int, int]]:
    """First and end of the runs of sentences to hash, for a line whose sentences have ``sizes``.

    These are, from each sentence on and up to each sentence, the shortest run of
    at least ``least``.  Together they cover the line, so equal lines are equal in
    all their runs.
    """
    before = [0, *accumulate(sizes)]
    found = set()
    for i, size in enumerate(before):
        if before[-1] - size >= least:
            found.add((i, bisect_left(before, size + least)))
        if size >= least:
            found.add((bisect_right(before, size - least) - 1, i))
    return found


def line_units(text: str, min_words: int = MIN_WORDS) -> Iterator[tuple[int, int, str]]:
    """Start, end and normalised words of every unit of ``text`` that has ``min_words`` words."""
    line, sizes = [], []
    for start, end in sentences(text):
        part = text[start:end]
        words = part.casefold().split()
        unspaced = 0 if part.isascii() else len(UNSPACED_CHARACTER.findall(part))
        line.append((start, end, words))
        sizes.append(max(len(words), unspaced / WORD_CHARACTERS))
        if end == len(text) or part.endswith("\n"):
            for i, j in runs(sizes, min_words):
                yield line[i][0], line[j - 1][1], " ".join(chain.from_iterable(words for _, _, words in line[i:j]))
            line, sizes = [], []


def hashed_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per unit of at least ``min_words`` words: where it is and the digest of its words.

    ``start`` and ``length`` count characters and include the white space or
    newline that ends the unit.  Case and white space don't matter to the digest.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64()] * 4 + [pa.binary()]
        names = ["doc_id", "doc_key", "start", "length", "digest"]

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), types)], names)

        rows = []
        for batch in batches:
            for row in zip(*batch.columns):
                doc_id, doc_key, text = (value.as_py() for value in row)
                for start, end, words in line_units(text or "", min_words):
                    digest = xxhash.xxh128_digest(words.encode("utf-8", "surrogatepass"))
                    rows.append((doc_id, doc_key, start, end - start, digest))
                    if len(rows) >= HELD_UNITS:
                        yield table(rows)
                        rows = []
        if rows:
            yield table(rows)

    return docs.select("doc_id", document_key().alias("doc_key"), "text").mapInArrow(split, LINE_SCHEMA)


def uncovered(spans: list[tuple], kept: list[tuple[int, int]]) -> list[tuple]:
    """The parts of ``spans`` (``start, end, *origin``) outside the spans ``kept``; both are in order."""
    ends: list[list[int]] = []
    for start, end in kept:
        if ends and start <= ends[-1][1]:
            ends[-1][1] = max(ends[-1][1], end)
        else:
            ends.append([start, end])
    parts = []
    for start, end, *origin in spans:
        for i in range(bisect_right(ends, start, key=lambda span: span[1]), len(ends)):
            if ends[i][0] >= end:
                break
            if start < ends[i][0]:
                parts.append((start, ends[i][0], *origin))
            start = ends[i][1]
        if start < end:
            parts.append((start, end, *origin))
    return parts


SPAN_FIELDS = ["start", "length", "first_doc_id", "first_start"]
SPAN_TYPE = f"array<struct<{', '.join(f'{name}: bigint' for name in SPAN_FIELDS)}>>"


def shared_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, doc_key, spans, kept`` of each document that repeats something.

    ``spans`` are its repeats and ``kept`` the earliest occurrences that it holds itself, both in order.
    """
    lines = stored(hashed_lines(docs, min_words), "lines")
    place = F.struct("doc_id", "doc_key", "start")
    firsts = (
        lines.groupBy("digest")
        .agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("digest", "first")
    )
    removed = F.struct(
        "start", "length", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start")
    )
    kept = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    stays = place == F.col("first")
    return (
        lines.join(stored(firsts, "first-lines"), "digest")
        .groupBy("doc_id", "doc_key")
        .agg(F.collect_set(F.when(~stays, removed)).alias("spans"), F.collect_set(F.when(stays, kept)).alias("kept"))
        .where(F.size("spans") > 0)
        .withColumns({"spans": F.sort_array("spans"), "kept": F.sort_array("kept")})
    )


def span_tuples(column: pa.ListArray, *fields: str) -> Iterator[list[tuple]]:
    """The given fields of the spans in each row of ``column``."""
    flat = column.flatten()
    spans = zip(*(flat.field(name).to_pylist() for name in fields))
    return (list(islice(spans, n)) for n in pc.list_value_length(column).to_pylist())


def own_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[list[tuple]]]]:
    """A few documents of ``shared_spans`` at a time, with the parts (``start, end, *origin``) to remove from each."""
    for batch in batches:
        for i in range(0, batch.num_rows, HELD_DOCUMENTS):
            some = batch.slice(i, HELD_DOCUMENTS)
            parts = []
            for spans, kept in zip(
                span_tuples(some.column("spans"), *SPAN_FIELDS), span_tuples(some.column("kept"), "start", "end")
            ):
                ends = [(start, start + length, *origin) for start, length, *origin in spans]
                parts.append(uncovered(ends, kept) if kept else ends)
            yield some, parts


def with_spans(some: pa.RecordBatch, name: str, spans: list[list[dict]], fields: list[str]) -> pa.RecordBatch:
    """``doc_id, doc_key`` of ``some`` documents with their ``spans`` as column ``name``."""
    column = pa.array(spans, pa.list_(pa.struct([(field, pa.int64()) for field in fields])))
    return pa.RecordBatch.from_arrays([some.column("doc_id"), some.column("doc_key"), column], ["doc_id", "doc_key", name])


def repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, doc_key, spans``: what to remove from each document that repeats something."""

    def trim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, parts in own_repeats(batches):
            spans = [[dict(zip(SPAN_FIELDS, (a, b - a, *origin))) for a, b, *origin in row] for row in parts]
            yield with_spans(some, "spans", spans, SPAN_FIELDS)

    return shared_spans(docs, min_words).mapInArrow(trim, f"doc_id bigint, doc_key bigint, spans {SPAN_TYPE}")


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every occurrence of a sentence or run of short ones but its earliest, for all of ``docs`` (``doc_id, text``).

    Returns ``doc_id, start, length, first_doc_id, first_start`` and
    ``doc_key``.  Occurrences are ranked by ``doc_id`` (nulls first), then
    position; repeated rows are one document and don't remove each other's
    lines.  Spans may overlap each other, but never an earliest occurrence that
    others are removed for: only the part outside it is reported.
    Null and empty texts have no lines.
    """
    return repeated_spans(docs, min_words).select("doc_id", F.inline("spans"), "doc_key").distinct()


def merged(spans: list[tuple]) -> list[dict[str, int]]:
    """``start`` and ``length`` of the given spans (``start, end, ...``) in order, those that touch or overlap made one."""
    ends: list[list[int]] = []
    for start, end, *_ in sorted(spans, key=lambda span: span[0]):
        if ends and start <= ends[-1][1]:
            ends[-1][1] = max(ends[-1][1], end)
        else:
            ends.append([start, end])
    return [{"start": start, "length": end - start} for start, end in ends]


def merged_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, doc_key, removed`` for the documents of ``shared_spans``: what to cut, as spans that don't touch."""
    for some, parts in own_repeats(batches):
        yield with_spans(some, "removed", [merged(row) for row in parts], ["start", "length"])


def cut(text: str | None, starts, lengths) -> str | None:
    """``text`` without the given spans, which are in order and don't overlap."""
    if text is None or starts is None or not len(starts):
        return text
    kept, end = [], 0
    for start, length in zip(starts, lengths):
        kept.append(text[end:start])
        end = start + length
    return "".join(kept) + text[end:]


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """All rows and columns of ``docs`` with the repeated lines cut from ``text``.

    ``removed`` lists the start and length of what was cut, as offsets in the
    original text; it is null where nothing was.
    """
    schema = "doc_id bigint, doc_key bigint, removed array<struct<start: bigint, length: bigint>>"
    spans = shared_spans(docs, min_words).mapInArrow(merged_repeats, schema).where(F.size("removed") > 0)

    @F.arrow_udf("string")
    def shorten(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
        # Only texts that lose something become Python objects.
        shared = starts.is_valid()
        rows = zip(*(column.filter(shared) for column in (texts, starts, lengths)))
        shorter = [cut(*(value.as_py() for value in row)) for row in rows]
        return pc.replace_with_mask(texts, shared, pa.array(shorter, texts.type))

    joined = attach(docs.drop("removed"), stored(spans, "removed-spans"), "left")
    return joined.withColumn("text", shorten("text", F.col("removed.start"), F.col("removed.length")))


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated lines of all ``documents``, each with the document that keeps it."""
    return repeated_lines(corpus_table(spark, data_dir, "documents")).drop("doc_key")
