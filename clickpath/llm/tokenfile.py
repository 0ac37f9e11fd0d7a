"""Token ids in seekable Zstandard files.

A file holds one independent frame per document: its ids as little-endian
unsigned 32-bit integers, with a checksum.  A skippable frame with the document
ids follows, then the seek table: the compressed size, size and checksum of
every frame.  The layout is Zstandard's seekable format, so any decompressor
reads the ids of a whole file, and a reader of single documents decompresses
only theirs.

Spark's own writer stores the files, so they commit atomically on any file
system that Spark writes to, and a lost task is simply run again.  Its text
format puts a separator behind each row; a row is one file here, and the
separator the four bytes that end every seek table.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.llm.common import corpus_table, document_key, stored
from clickpath.llm.tokens import ID_TYPE, WordTokenizer, default_tokenizer
from clickpath.sources.workspace import new_folder

END_ID = 2
# A file is closed once it holds this many bytes of ids; a document is never split.
FILE_BYTES = 32 << 20
LEVEL = 3

# Magic numbers of the format: a skippable frame, that of the seek table, and the table's end.
SKIPPABLE, SEEK_TABLE = 0x184D2A50, 0x184D2A5E
END_MAGIC = struct.pack("<I", 0x8F92EAB1)
# Number of frames, and flags: each entry has a checksum.
FOOTER = struct.Struct("<IB")
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
NO_ID = np.iinfo(np.int64).min


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def pack(number: int, doc_ids: list[int | None], documents: list[bytes]) -> bytes:
    """The bytes of file ``number`` of a store, but for the four that end it."""
    compressor = zstandard.ZstdCompressor(level=LEVEL, write_checksum=True)
    frames = [compressor.compress(ids) for ids in documents]
    entries = [(len(frame), len(ids), _checksum(ids)) for frame, ids in zip(frames, documents)]
    names = np.array([number, *(NO_ID if d is None else d for d in doc_ids)], dtype="<i8").tobytes()
    frames.append(struct.pack("<II", SKIPPABLE, len(names)) + names)
    entries.append((len(frames[-1]), 0, _checksum(b"")))
    table = np.array(entries, dtype=ENTRY).tobytes() + FOOTER.pack(len(entries), HAS_CHECKSUMS)
    return b"".join(frames) + struct.pack("<II", SEEK_TABLE, len(table) + len(END_MAGIC)) + table


class TokenFile:
    """Reads single documents of a file from its bytes."""

    def __init__(self, content: bytes):
        foot = len(content) - len(END_MAGIC) - FOOTER.size
        if foot < 0 or content[-len(END_MAGIC) :] != END_MAGIC:
            raise ValueError("not a token file: no seek table at its end")
        count, _ = FOOTER.unpack_from(content, foot)
        self.content = content
        self.decompressor = zstandard.ZstdDecompressor()
        self.entries = np.frombuffer(content, ENTRY, count, foot - count * ENTRY.itemsize)
        self.starts = np.concatenate(([0], np.cumsum(self.entries["packed"], dtype=np.int64)))
        names = np.frombuffer(content[self.starts[-2] + 8 : self.starts[-1]], "<i8")
        self.number, self.doc_ids = int(names[0]), names[1:]

    def document(self, i: int) -> bytes:
        """The ids of document ``i``; raises ValueError if they don't match their checksum."""
        frame = self.content[self.starts[i] : self.starts[i + 1]]
        ids = self.decompressor.decompress(frame)
        if _checksum(ids) != self.entries["checksum"][i]:
            raise ValueError(f"document {i} of file {self.number} is damaged")
        return ids


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every row of ``docs`` (``doc_id, text``) into files under ``folder``.

    File and document order is ascending ``doc_id``, nulls first.  Null and
    empty texts hold only the end id; repeated rows are stored repeatedly.
    """
    end = np.array([end_id], dtype=ID_TYPE).tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordTokenizer.load(tokenizer)
        number = TaskContext.get().partitionId() << 32
        names, documents, size = [], [], 0
        for batch in batches:
            known = batch["doc_id"].notna()
            for name, ok, ids in zip(batch["doc_id"], known, words.encode_all(batch["text"].tolist())):
                names.append(int(name) if ok else None)
                documents.append(ids + end)
                size += len(documents[-1])
                if size >= FILE_BYTES:
                    yield pd.DataFrame({"content": [pack(number, names, documents)]})
                    number, names, documents, size = number + 1, [], [], 0
        if names:
            yield pd.DataFrame({"content": [pack(number, names, documents)]})

    ordered = (
        docs.select("doc_id", "text", document_key().alias("doc_key"))
        .repartitionByRange("doc_id", "doc_key")
        .sortWithinPartitions("doc_id", "doc_key")
    )
    files = ordered.select("doc_id", "text").mapInPandas(encode, "content binary")
    (
        files.select(F.col("content").cast("string").alias("value"))
        .write.option("encoding", "ISO-8859-1")
        .option("lineSep", END_MAGIC.decode("ISO-8859-1"))
        .option("maxRecordsPerFile", 1)
        .option("compression", "none")
        .text(folder)
    )


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")


def read_tokens(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id, ids`` of the stored documents, or of those with one of ``doc_ids``."""
    wanted = None if doc_ids is None else np.array(doc_ids, dtype=np.int64)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                file = TokenFile(content)
                chosen = np.arange(len(file.doc_ids)) if wanted is None else np.flatnonzero(np.isin(file.doc_ids, wanted))
                for part in np.array_split(chosen, len(chosen) // 1000 + 1):
                    names = pd.array(file.doc_ids[part], dtype="Int64")
                    names[file.doc_ids[part] == NO_ID] = pd.NA
                    ids = [np.frombuffer(file.document(i), ID_TYPE).astype(np.int32) for i in part]
                    yield pd.DataFrame({"doc_id": names, "ids": pd.Series(ids, dtype=object)})

    return _files(spark, folder).mapInPandas(decode, "doc_id bigint, ids array<int>")


def token_spans(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every stored document, from its ids.

    ``start`` counts the ids of all documents before it.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                file = TokenFile(content)
                sizes = file.entries["size"][:-1].astype(np.int64) // ID_TYPE.itemsize
                names = pd.array(file.doc_ids, dtype="Int64")
                names[file.doc_ids == NO_ID] = pd.NA
                yield pd.DataFrame(
                    {
                        "file": file.number,
                        "doc_id": names,
                        "before": np.cumsum(sizes) - sizes,
                        "n_tokens": sizes,
                        "ids_crc32": [zlib.crc32(file.document(i)) for i in range(len(sizes))],
                    }
                )

    columns = "file bigint, doc_id bigint, before bigint, n_tokens bigint, ids_crc32 bigint"
    spans = stored(_files(spark, folder).mapInPandas(measure, columns), "token-spans")
    # One row per file of tens of megabytes.
    files = spans.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    return spans.join(starts, "file").select(
        "doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all ``documents`` to token files and describe what the files hold."""
    folder = new_folder(spark, "tokens")
    write_tokens(corpus_table(spark, data_dir, "documents"), folder, default_tokenizer())
    return token_spans(spark, folder)
