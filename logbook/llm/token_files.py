"""Token files: one zstandard frame per document, with an index and a seek table at the end.

A file is a valid zstandard stream.  It holds, each followed by an empty skippable frame (``GAP``):

* one frame per document: its ids as little-endian unsigned 32-bit numbers, and perhaps empty parts;
* a skippable frame with the doc_ids (64-bit) and a byte for each that is 0 where the doc_id is null;
* the seek table of the zstandard seekable format: compressed size, plain size and checksum (the low
  half of XXH64) of every frame, then their number and the magic number.

So a reader finds a document by its place, decompresses that frame alone, and notices damage.  Files
are written through Spark, which commits whole files only and reaches every store that Spark can.  Spark
starts a new file after ``FILE_PARTS`` parts, so a file that is full by size gets empty parts up to that.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logbook.llm.tokens import encoded_documents, read_tokenizer

GAP = b"P*M\x18\x00\x00\x00\x00"  # skippable frame without content; plain ASCII, so it can end a text line
INDEX_MAGIC, SEEK_MAGIC, SEEKABLE = 0x184D2A5D, 0x184D2A5E, 0x8F92EAB1
#: A file holds this many parts, two of them index and seek table, or ends after the document that reaches FILE_IDS.
FILE_PARTS, FILE_IDS = 20_000, 1 << 24
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])


def _skippable(magic: int, content: bytes) -> bytes:
    return np.array([magic, len(content)], "<u4").tobytes() + content


def _closing(doc_ids: list[int | None], entries: list[tuple[int, int, int]]) -> list[bytes]:
    known = np.array([d is not None for d in doc_ids], np.uint8)
    index = np.array([d or 0 for d in doc_ids], "<i8").tobytes() + known.tobytes()
    footer = np.array([len(entries)], "<u4").tobytes() + b"\x80" + np.array([SEEKABLE], "<u4").tobytes()
    return [_skippable(INDEX_MAGIC, index), _skippable(SEEK_MAGIC, np.array(entries, ENTRY).tobytes() + footer)]


def file_parts(
    documents: Iterable[tuple[list, list[np.ndarray]]], most: int = FILE_PARTS, most_ids: int = FILE_IDS, level: int = 1
) -> Iterator[list[bytes]]:
    """The parts of successive files, in order, for runs of (doc ids, token ids); no documents give no parts.

    Every file but the last has exactly ``most`` parts.
    """
    compressor = zstandard.ZstdCompressor(level=level)
    doc_ids, entries, held = [], [], 0
    for ids, encoded in documents:
        parts = []
        for doc_id, own in zip(ids, encoded, strict=True):
            if len(entries) == most - 2 or held >= most_ids:
                parts += [b""] * (most - 2 - len(entries)) + _closing(doc_ids, entries)
                doc_ids, entries, held = [], [], 0
            plain = own.astype("<u4").tobytes()
            parts.append(compressor.compress(plain))
            entries.append((len(parts[-1]) + len(GAP), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
            doc_ids.append(doc_id)
            held += len(own)
        yield parts
    if doc_ids:
        yield _closing(doc_ids, entries)


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, content: bytes) -> None:
        self.content = memoryview(content)
        end = len(content) - len(GAP)
        if end < 17 or int.from_bytes(self.content[end - 4 : end], "little") != SEEKABLE:
            raise ValueError("not a token file, or cut short")
        n = int.from_bytes(self.content[end - 9 : end - 5], "little")
        table = end - 9 - n * ENTRY.itemsize
        self.entries = np.frombuffer(self.content[table : end - 9], ENTRY)
        index = table - 8 - len(GAP) - 9 * n
        known = np.frombuffer(self.content[index + 8 * n : index + 9 * n], np.uint8)
        self.doc_ids = [int(d) if k else None for d, k in zip(np.frombuffer(self.content[index : index + 8 * n], "<i8"), known, strict=True)]
        self.offsets = np.cumsum(self.entries["packed"], dtype=np.int64) - self.entries["packed"]
        self.decompressor = zstandard.ZstdDecompressor()

    def ids(self, place: int) -> bytes:
        """Token ids of the document at ``place``; raises if they don't match their checksum."""
        entry, start = self.entries[place], int(self.offsets[place])
        plain = self.decompressor.decompress(self.content[start : start + int(entry["packed"]) - len(GAP)], max_output_size=int(entry["plain"]))
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != entry["checksum"]:
            raise ValueError(f"document {place} is damaged")
        return plain


def write_token_files(
    documents: DataFrame, tokenizer_path: str, path: str, end_id: int = 0, most: int = FILE_PARTS, most_ids: int = FILE_IDS
) -> None:
    """Encodes every text and writes token files whose order, file by file, is ascending doc_id.

    A null text counts as empty; ``end_id`` closes every document.  Null doc_ids come first, and rows
    with one doc_id follow one another by text.  Columns other than doc_id and text are not read.
    Rows are ranged by doc_id and text, so even one doc_id on very many rows spreads over files.  ``most``
    and ``most_ids`` bound a file's parts and token ids, since readers take a file as one value.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)

    def to_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in file_parts(encoded_documents(batches, tokenizer_json, end_id), most, most_ids):
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary())], ["value"])

    order = ["doc_id", "text"]
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("salt", F.crc32("text"))
    ranged = rows.repartitionByRange("doc_id", "salt").sortWithinPartitions("doc_id", "salt", "text").select(*order)
    lines = ranged.mapInArrow(to_parts, "value binary").select(F.col("value").cast("string"))
    lines.write.option("lineSep", GAP.decode()).option("maxRecordsPerFile", most).text(path)


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, TokenFile]]:
    for batch in batches:
        for name, content in zip(batch.column("path"), batch.column("content"), strict=True):
            yield name.as_py(), TokenFile(content.as_buffer())


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of the token files under ``path``; only frames of ``doc_ids`` are decompressed, if given.

    Columns: file, place (within the file), doc_id, file_start (ids before it in its file) and ids
    (little-endian unsigned 32-bit).  Files without documents give no rows.
    """
    wanted = None if doc_ids is None else set(doc_ids)
    schema = pa.schema([("file", pa.string()), ("place", pa.int64()), ("doc_id", pa.int64()), ("file_start", pa.int64()), ("ids", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, file in _opened(batches):
            starts = np.cumsum(file.entries["plain"] // 4, dtype=np.int64) - file.entries["plain"] // 4
            places = [i for i, d in enumerate(file.doc_ids) if wanted is None or d in wanted]
            for i in range(0, len(places), 1000):
                some = places[i : i + 1000]
                columns = [[name] * len(some), some, [file.doc_ids[k] for k in some], starts[some], [file.ids(k) for k in some]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)

    return _files(spark, path).mapInArrow(read, "file string, place long, doc_id long, file_start long, ids binary")


def with_starts(documents: DataFrame) -> DataFrame:
    """Adds ``start``, the ids of all documents before, to documents read with :func:`read_token_files`.

    ``documents`` needs file, file_start and n_tokens of every document, and is read twice.  Files are put in
    order by the numbers that Spark gives them: one for the task, then one for each file of the task.
    """
    task, number = (F.regexp_extract("file", r"part-(\d+)-.*-c(\d+)[^/]*$", i).cast("long") for i in (1, 2))
    earlier = Window.orderBy(task, number).rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    totals = documents.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    before = totals.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    return documents.join(before, "file").withColumn("start", F.col("before") + F.col("file_start")).drop("before")
