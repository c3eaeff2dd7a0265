"""Store token ids as length-delimited binary records, with an offset index for random access.

Record layout (little-endian): payload length (8 bytes), masked CRC-32 of the length (4), payload, and masked CRC-32
of the payload (4). Payload layout: doc_id (8), doc_id non-null flag (1), bytes per token id (1), and the token ids.
Checksums are masked by rotating them and adding a constant, so that records can be nested in other records.

Executors access the files through ``pyarrow.fs``, which supports mounted directories, HDFS, S3, GCS and Azure.
"""

import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import count
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, lit, xxhash64

from creditmart import filesystem
from creditmart.llm.arrays import Ragged, sizes_to_offsets
from creditmart.llm.tokenizing import ID_TYPE, SLICE_BYTES, broadcast_encoder
from creditmart.llm.workers import ship_package, slice_batches
from creditmart.operators.ranking import with_running_total
from creditmart.scratch import materialize

FILE_BYTES = 1 << 28
MASK_DELTA = 0xA282EAD8

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEAD = struct.Struct("<q?B")
_READ_ROWS = 512
_INDEX_SCHEMA = (
    "doc_id long, file string, offset long, n_bytes long, n_tokens long, start long"
)


class CorruptRecord(ValueError):
    """Raised when a record is truncated, fails a checksum, or does not match its index entry."""


def _checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF)


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialize a document as one record, using two bytes per token id if all ids fit."""
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    payload = (
        _HEAD.pack(doc_id or 0, doc_id is not None, width)
        + ids.astype(f"<u{width}").tobytes()
    )
    length = _LENGTH.pack(len(payload))
    return b"".join([length, _checksum(length), payload, _checksum(payload)])


def decode_record(record: bytes) -> tuple[int | None, np.ndarray]:
    """Validate a complete record's length and both checksums, then return its doc_id and token ids."""
    length, payload = record[:8], record[12:-4]
    if (
        record[8:12] != _checksum(length)
        or length != _LENGTH.pack(len(payload))
        or record[-4:] != _checksum(payload)
    ):
        raise CorruptRecord("a record fails its length or checksum")
    doc_id, has_id, width = _HEAD.unpack_from(payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{width}", offset=_HEAD.size
    )


def _records_uri(spark: SparkSession, folder: str) -> str:
    return quote(
        re.sub(r"^s3[an]:", "s3:", filesystem.qualify_path(spark, f"{folder}/records")),
        safe=":/@",
    )


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    encode: Callable[[pa.Array], Ragged],
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write a sorted partition of documents and yield their index rows, with ``start`` relative to each file.

    Each task attempt uses unique file names. Only the attempt that Spark accepts is indexed, so a failed or
    speculative attempt can leave orphan files but never corrupt an indexed one.
    """
    fs, root = FileSystem.from_uri(uri)
    file_names = (
        f"{TaskContext.get().partitionId():07d}-{seq:05d}-{uuid.uuid4().hex}.rec"
        for seq in count()
    )
    stream = None
    try:
        for batch in slice_batches(batches, SLICE_BYTES):
            if stream is None or stream.tell() >= file_bytes:
                if stream is not None:
                    stream.close()
                file_name, n_tokens = next(file_names), 0
                stream = fs.open_output_stream(f"{root}/{file_name}", compression=None)
            ids = encode(batch["text"])
            records = list(map(frame, batch["doc_id"].to_pylist(), ids.rows()))
            n_bytes = np.array(list(map(len, records)), np.int64)
            columns = {
                "doc_id": batch["doc_id"],
                "file": pa.repeat(file_name, batch.num_rows),
                "offset": stream.tell() + sizes_to_offsets(n_bytes)[:-1],
                "n_bytes": n_bytes,
                "n_tokens": ids.sizes,
                "start": n_tokens + ids.offsets[:-1],
            }
            stream.write(b"".join(records))
            n_tokens += len(ids.values)
            yield pa.record_batch(columns)
    finally:
        if stream is not None:
            stream.close()


def write_records(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids under ``folder`` in ascending doc_id order.

    ``records`` holds files of up to roughly ``file_bytes``, whose names sort in the same order. ``index`` is a Parquet
    table of doc_id, file, offset, n_bytes, n_tokens and ``start``, the document's global token offset. The index is
    written last, and ``FileExistsError`` is raised if one already exists.

    Null texts are treated as empty. Null doc_ids sort first, and rows with duplicate doc_ids are all written, ordered
    by text. Each text becomes one record regardless of length. Columns other than doc_id and text are ignored. Empty
    input produces an empty index.
    """
    spark = docs.sparkSession
    if filesystem.exists(spark, f"{folder}/index"):
        raise FileExistsError(f"{folder} already holds records")
    filesystem.make_folder(spark, f"{folder}/records")
    encode = broadcast_encoder(spark, tokenizer_path, end_id)
    partitioned = docs.select(col("doc_id").cast("long"), "text").repartitionByRange(
        "doc_id"
    )
    write = partial(
        _write_partition,
        uri=_records_uri(spark, folder),
        encode=encode,
        file_bytes=file_bytes,
    )
    entries, _ = materialize(
        partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
            write, _INDEX_SCHEMA
        )
    )

    files = entries.groupBy("file").agg(F.sum("n_tokens").alias("file_tokens"))
    files = with_running_total(files, [], [asc("file")], col("file_tokens")).select(
        "file", "weight_before"
    )
    index = entries.join(files, "file").withColumn(
        "start", col("start") + col("weight_before")
    )
    index.select(entries.columns).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index written by ``write_records``."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(
        filesystem.without_wildcards(f"{folder}/index")
    )


def _read_partition(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    open_file = lru_cache(maxsize=64)(
        lambda file_name: fs.open_input_file(f"{root}/{file_name}")
    )
    for batch in batches:
        for start_row in range(0, batch.num_rows, _READ_ROWS):
            entries = batch.slice(start_row, _READ_ROWS)
            packed_ids = []
            for entry in entries.to_pylist():
                doc_id, ids = decode_record(
                    open_file(entry["file"]).read_at(entry["n_bytes"], entry["offset"])
                )
                if (doc_id, len(ids)) != (entry["doc_id"], entry["n_tokens"]):
                    raise CorruptRecord(
                        f"the record at {entry['offset']} of {entry['file']} is not the indexed one"
                    )
                packed_ids.append(ids.astype(ID_TYPE).tobytes())
            yield entries.select(["doc_id", "start"]).append_column(
                "ids", pa.array(packed_ids, pa.binary())
            )


def read_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read all records as doc_id, start and ``ids``, a binary column of packed little-endian uint32 values.

    Each record is fetched by offset and validated; a corrupt one fails the job with ``CorruptRecord``. With
    ``shuffle_seed``, records are returned in a reproducible random order. Only the index is shuffled.
    """
    ship_package(spark)
    sort_key = (
        col("start") if shuffle_seed is None else xxhash64("start", lit(shuffle_seed))
    )
    # Index rows are much smaller than their records, so set the partition count to prevent size-based coalescing.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries = (
        read_index(spark, folder)
        .repartitionByRange(n_partitions, sort_key)
        .sortWithinPartitions(sort_key)
    )
    read = partial(_read_partition, uri=_records_uri(spark, folder))
    return entries.mapInArrow(read, "doc_id long, start long, ids binary")
