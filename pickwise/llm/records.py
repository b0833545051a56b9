"""Token ids in length-delimited binary records, with a separate offset index.

A record is, all numbers little-endian:

    8 bytes   payload length
    4 bytes   masked checksum of those 8 bytes
    payload   1 byte: bytes per id (2 or 4), plus 128 when the document has no id
              8 bytes: doc_id
              the ids
    4 bytes   masked checksum of the payload
    1 byte    newline

The checksum is CRC-32, rotated and shifted by a constant so that a checksum stored inside a
payload doesn't check itself. Records are written in ascending doc_id order through Spark's
own writer, so failed or repeated tasks leave no half-written files, on any store.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickwise.llm.encoding import encoder

# Records are written in blocks of about so many bytes, and files have so many blocks at most. A
# file is read as a whole, so this bounds a reader's memory, however long the documents are.
BLOCK_BYTES, BLOCKS_PER_FILE = 4 << 20, 8

_HEAD = struct.Struct("<QI")
_PAYLOAD = struct.Struct("<Bq")
_NO_DOC_ID = 128
_ROWS_PER_BATCH = 1000


def masked_crc(data: bytes) -> int:
    """CRC-32 rotated right by 15 bits, plus a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray, width: int) -> bytes:
    """One record without its newline."""
    payload = (
        _PAYLOAD.pack(width | (_NO_DOC_ID if doc_id is None else 0), doc_id or 0) + ids.astype(f"<u{width}").tobytes()
    )
    length = struct.pack("<Q", len(payload))
    return length + struct.pack("<I", masked_crc(length)) + payload + struct.pack("<I", masked_crc(payload))


def record_size(content: bytes | memoryview, offset: int) -> int:
    """Bytes of the record at ``offset``, newline included; fails on a damaged length."""
    length, check = _HEAD.unpack_from(content, offset)
    if check != masked_crc(content[offset : offset + 8]):
        raise ValueError(f"damaged record length at byte {offset}")
    return _HEAD.size + length + 5


def parse(record: bytes | memoryview) -> tuple[int | None, np.ndarray]:
    """doc_id and ids of one record; fails when it is damaged."""
    payload = record[_HEAD.size : -5]
    if struct.unpack("<I", record[-5:-1])[0] != masked_crc(payload):
        raise ValueError("damaged record")
    flags, doc_id = _PAYLOAD.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{flags & ~_NO_DOC_ID}", offset=_PAYLOAD.size)
    return None if flags & _NO_DOC_ID else doc_id, ids


def read_at(file: BinaryIO, offset: int, size: int) -> tuple[int | None, np.ndarray]:
    """One record of an open file, at a place that the index names."""
    file.seek(offset)
    return parse(file.read(size))


def write_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Encode ``doc_id`` and ``text`` into ``folder/records`` and index them in ``folder/index``.

    ``folder/files`` has the number of ids in each file.

    Null text counts as empty, documents without an id come first, repeated rows give a
    record each, and other columns are ignored. The index has one row per record: ``file``,
    ``offset`` and ``size`` in bytes, ``doc_id``, ``n_tokens``, and ``file_start``, the ids before it in its file.
    """

    block_bytes = BLOCK_BYTES

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[bytes] = []
        size = 0
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            own = encoder(tokenizer_file)
            width = 2 if max(own.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
            for first, ids, bounds in own.encode(batch.column(1)):
                for i in range(len(bounds) - 1):
                    block.append(frame(doc_ids[first + i], np.append(ids[bounds[i] : bounds[i + 1]], np.uint32(end_id)), width))
                    size += len(block[-1])
                    if size >= block_bytes:
                        yield pa.record_batch({"block": pa.array([b"\n".join(block)], pa.binary())})
                        block, size = [], 0
        if block:
            yield pa.record_batch({"block": pa.array([b"\n".join(block)], pa.binary())})

    spark = docs.sparkSession
    # The row's place among those read splits repeated ids over several tasks.
    ordered = (
        docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
        .orderBy(F.asc_nulls_first("doc_id"), "row")
        .select("doc_id", "text")
    )
    (
        ordered.mapInArrow(frames, "block binary")
        .select(F.col("block").cast("string"))
        .write.option("maxRecordsPerFile", BLOCKS_PER_FILE)
        .text(f"{folder}/records")
    )
    _scan(spark, folder, _index_rows, "file string, offset bigint, size bigint, doc_id bigint, n_tokens bigint, file_start bigint").write.parquet(
        f"{folder}/index"
    )
    # A short table of its own: Spark knows its size before a reader joins it.
    totals = spark.read.parquet(f"{folder}/index").groupBy("file").agg(F.sum("n_tokens").alias("n"))
    totals.write.parquet(f"{folder}/files")


def _scan(spark: SparkSession, folder: str, rows, schema: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(f"{folder}/records")
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content").mapInArrow(rows, schema)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, int | None, np.ndarray, int]]:
    for batch in batches:
        for name, content in zip(batch.column(0), batch.column(1), strict=True):
            data, offset, start = memoryview(content.as_buffer()), 0, 0
            while offset < len(data):
                size = record_size(data, offset)
                doc_id, ids = parse(data[offset : offset + size])
                yield name.as_py(), offset, size, doc_id, ids, start
                offset, start = offset + size, start + len(ids)


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == _ROWS_PER_BATCH:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)


def _index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ((name, at, size, doc_id, len(ids), start) for name, at, size, doc_id, ids, start in _records(batches))
    names = ["file", "offset", "size", "doc_id", "n_tokens", "file_start"]
    return _batches(rows, names, [pa.string(), *[pa.int64()] * 5])


def _token_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        (name, at, doc_id, start, len(ids), ids.astype("<u4").tobytes())
        for name, at, _, doc_id, ids, start in _records(batches)
    )
    names = ["file", "offset", "doc_id", "file_start", "n_tokens", "ids"]
    return _batches(rows, names, [pa.string(), *[pa.int64()] * 4, pa.binary()])


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record, checked against its checksums.

    ``start`` counts the ids of all records before it; ``ids`` are little-endian 32-bit
    integers. Record files that hold nothing give no rows.
    """
    # One row per file. Names have the number of the task, then that of the file within it, and both ascend with
    # doc_id; as text, c1000 would come before c101.
    numbers = (F.regexp_extract("file", part, 1).cast("bigint") for part in (r"^part-(\d+)", r"-c(\d+)[^-]*$"))
    before = Window.orderBy(*numbers).rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/files").select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    rows = _scan(spark, folder, _token_rows, "file string, offset bigint, doc_id bigint, file_start bigint, n_tokens bigint, ids binary")
    return rows.join(files, "file").select(
        "doc_id", (F.col("before") + F.col("file_start")).alias("start"), "n_tokens", "ids", "file", "offset"
    )
