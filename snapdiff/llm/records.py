"""Token ids as length-delimited binary records.

A record is framed like this, numbers little-endian:

    8 bytes   length of the data
    4 bytes   masked CRC-32 of those 8 bytes
    data      8 bytes doc_id, 1 byte width of an id (2 or 4), the ids
    4 bytes   masked CRC-32 of the data
    1 byte    line end

Masking (rotate by 15 bits, add a constant) keeps checksums of data that hold
checksums apart.  Files follow each other in ascending doc_id order.  An index of
all records stands beside them, so a reader can fetch records in any order."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdiff.llm.blocks import part_count
from snapdiff.llm.tokens import encode, word_ids
from snapdiff.session import checkpoint_root

HEAD = struct.Struct("<QI")
SEQUENCE = struct.Struct("<qB")
MASK = 0xA282EAD8
NO_ID = -(1 << 63)
RECORDS = "file string, offset bigint, size bigint, doc_id bigint, n_tokens bigint, before bigint, ids binary"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    narrow = not len(ids) or ids.max() < 1 << 16
    data = SEQUENCE.pack(NO_ID if doc_id is None else doc_id, 2 if narrow else 4) + ids.astype("<u2" if narrow else "<u4").tobytes()
    length = struct.pack("<Q", len(data))
    return b"".join([length, struct.pack("<I", masked_crc(length)), data, struct.pack("<I", masked_crc(data)), b"\n"])


def unframe(content: bytes, offset: int = 0) -> tuple[int | None, np.ndarray, int]:
    """(doc_id, ids, end) of the record at an offset.  A wrong checksum is an error."""
    length, check = HEAD.unpack_from(content, offset)
    start = offset + HEAD.size
    data = content[start : start + length]
    if check != masked_crc(content[offset : offset + 8]) or len(data) < length:
        raise ValueError(f"damaged record length at byte {offset}")
    if struct.unpack_from("<I", content, start + length)[0] != masked_crc(data):
        raise ValueError(f"damaged record at byte {offset}")
    doc_id, width = SEQUENCE.unpack_from(data)
    return None if doc_id == NO_ID else doc_id, np.frombuffer(data, f"<u{width}", offset=SEQUENCE.size), start + length + 5


def file_number(name: Column) -> Column:
    """The place of a file in the whole; names alone stop sorting at the 100,000th."""
    return F.regexp_extract(name, "^part-([0-9]+)", 1).cast("bigint")


def write_sequences(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2) -> None:
    """Write the ids of every text, with end_id behind them, to folder/data, and the
    index to folder/index: file, offset, size, doc_id, n_tokens and start (tokens of
    all records before it).

    A null text counts as empty.  A null doc_id comes first.  Repeated rows are
    written each time, and an empty table gives an empty index."""

    def framed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_py() or "" for t in batch["text"])
            found = [frame(i, ids)[:-1] for i, ids in zip(batch["doc_id"].to_pylist(), encode(texts, tokenizer_file, end_id))]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["value"])
        word_ids(tokenizer_file).forget()

    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange(part_count(docs), "doc_id").sortWithinPartitions("doc_id", "text")
    # The text writer puts out the bytes as they are, with a line end behind each row.
    ordered.mapInArrow(framed, "value binary").select(F.col("value").cast("string")).write.text(f"{folder}/data")
    spark = docs.sparkSession
    found = _records(spark, folder, with_ids=False).drop("ids").checkpoint()  # read twice below
    totals = found.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy(file_number(F.col("file"))).rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    starts = totals.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("first"))
    index = found.join(starts, "file").withColumn("start", F.col("first") + F.col("before")).drop("first", "before")
    index.write.parquet(f"{folder}/index")


def _files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    files = spark.read.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary").load(paths)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")


def _decoded(files: DataFrame, with_ids: bool = True) -> DataFrame:
    """The records of files: all of them, or those at `offsets` where there is such a column.
    `before` counts the tokens of the records decoded before one.  The ids are null unless
    asked for."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = batch["offsets"].to_pylist() if "offsets" in batch.schema.names else [None] * len(batch)
            for file, content, offsets in zip(batch["file"].to_pylist(), batch["content"], chosen):
                content, before, out = content.as_py(), 0, []
                left = iter(offsets or ())
                offset = next(left, None) if offsets else 0
                while offset is not None and offset < len(content):
                    doc_id, ids, end = unframe(content, offset)
                    out.append((file, offset, end - offset, doc_id, len(ids), before, ids.astype("<u4").tobytes() if with_ids else None))
                    offset, before = next(left, None) if offsets else end, before + len(ids)
                types = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                names = [c.split()[0] for c in RECORDS.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 7, types)], names)

    return files.mapInArrow(read, RECORDS)


def _records(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    return _decoded(_files(spark, f"{folder}/data"), with_ids)


def fetch_sequences(spark: SparkSession, folder: str, wanted: DataFrame) -> DataFrame:
    """The records of the doc_ids in `wanted`, for shuffled or partial reads: doc_id, start,
    n_tokens and ids.  The index names their files and offsets, so no other file is opened
    and no other record decoded.  A doc_id without a record gives no row, a repeated one its
    records once."""
    index = spark.read.parquet(f"{folder}/index").join(wanted.select("doc_id").distinct(), "doc_id", "left_semi")
    places = index.groupBy("file").agg(F.sort_array(F.collect_list("offset")).alias("offsets"))
    names = [r.file for r in places.select("file").collect()]
    if not names:
        return read_sequences(spark, folder).limit(0)
    found = _decoded(_files(spark, [f"{folder}/data/{n}" for n in names]).join(places, "file"))
    return found.join(index.select("file", "offset", "start"), ["file", "offset"]).select("doc_id", "start", "n_tokens", "ids")


def read_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The records of a folder that `write_sequences` made: doc_id, start, n_tokens and
    ids (little-endian 32-bit).  The index tells where each file's tokens start; it is
    joined with a row for each file, so the ids themselves stay where they are read."""
    first = spark.read.parquet(f"{folder}/index").groupBy("file").agg(F.min("start").alias("first"))
    start = (F.col("first") + F.col("before")).alias("start")
    return _records(spark, folder).join(F.broadcast(first), "file").select("doc_id", start, "n_tokens", "ids")
