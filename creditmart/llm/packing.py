"""Pack documents into training sequences so that adjacent documents are similar.

Each document's bag of token ids is hashed into a few dimensions, and the documents are sorted along a Hilbert curve
through that space. Their token ids are then concatenated and split into fixed-length sequences, so only the last
sequence needs padding.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from creditmart.llm.arrays import Ragged, to_binary_array, mix64, sigmoid
from creditmart.llm.tokenizing import ID_TYPE, SLICE_BYTES, broadcast_encoder
from creditmart.llm.workers import slice_batches
from creditmart.operators.ranking import with_running_total
from creditmart.scratch import materialize

SEQUENCE_TOKENS = 4096
DIMENSIONS = 4

_KEY_BITS = 60
_ID_BYTES = ID_TYPE.itemsize


def hilbert_keys(cells: np.ndarray, n_bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of grid coordinates below ``2 ** n_bits`` (Skilling, 2004)."""
    axes = cells.T.astype(np.int64)
    for bit in range(n_bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits of the axes now form the Gray code of the Hilbert index.
    keys = np.zeros(len(cells), np.int64)
    parity = np.zeros(len(cells), np.int64)
    for bit in range(n_bits - 1, -1, -1):
        for axis in axes:
            parity ^= axis >> bit & 1
            keys = keys << 1 | parity
    return keys


def curve_keys(token_ids: Ragged, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Compute each document's Hilbert key from a signed hash projection of its normalized square-root token counts."""
    tokens, counts = token_ids.counted()
    weights = np.sqrt(counts, dtype=np.float32)
    sign_bits = mix64(tokens.values)
    projected = [
        Ragged(
            np.where(sign_bits & np.uint64(1 << axis), weights, -weights),
            tokens.offsets,
        ).sums()
        for axis in range(dimensions)
    ]
    coordinates = (
        np.column_stack(projected) / np.sqrt(np.maximum(token_ids.sizes, 1))[:, None]
    )
    # The coordinates are roughly standard normal, and this sigmoid approximates their CDF.
    n_bits = _KEY_BITS // dimensions
    return hilbert_keys(
        np.minimum(sigmoid(1.7 * coordinates) * 2**n_bits, 2**n_bits - 1), n_bits
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch],
    encode: Callable[[pa.Array], Ragged],
    dimensions: int,
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, SLICE_BYTES):
        ids = encode(batch["text"])
        columns = [
            batch["doc_id"],
            batch["text_hash"],
            curve_keys(ids, dimensions),
            ids.sizes,
            to_binary_array(ids),
        ]
        yield pa.record_batch(
            columns, ["doc_id", "text_hash", "curve_key", "doc_tokens", "ids"]
        )


def pack_along_curve(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = SEQUENCE_TOKENS,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Tokenize and pack documents in Hilbert curve order, returning one row per document segment.

    Each document has ``eos_id`` appended and is split at sequence boundaries, so every token is in exactly one segment.
    Returns doc_id; the segment's ``start`` in the document and its ``length``; doc_tokens; sequence_id and the
    ``offset`` within it; ``copy``; curve_key; and ``ids``, as little-endian uint32 values in one binary value.

    A null text produces only the EOS token, and a long text spans multiple sequences. Ties on the curve are broken by
    doc_id, nulls first. Duplicate rows, such as those from mixing, are all packed: ``copy`` numbers them from 0, and
    each copy number gets its own pass along the curve to keep duplicates apart. Columns other than doc_id and text are
    ignored. Empty input produces empty output.
    """
    if sequence_length < 1 or not 2 <= dimensions <= 20:
        raise ValueError(
            "sequence_tokens must be positive, and dimensions from 2 to 20"
        )
    encode = broadcast_encoder(docs.sparkSession, tokenizer_path, eos_id)
    texts = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )
    encoded = texts.mapInArrow(
        partial(_encode_batches, encode=encode, dimensions=dimensions),
        "doc_id long, text_hash long, curve_key long, doc_tokens long, ids binary",
    )
    encoded, _ = materialize(
        encoded.withColumn("row_id", monotonically_increasing_id()), compression="zstd"
    )

    # Sort only the keys, then join the token ids back in a single shuffle on the evenly distributed row_id.
    copy_window = Window.partitionBy("doc_id", "text_hash").orderBy("row_id")
    keys = encoded.drop("ids").withColumn("copy", row_number().over(copy_window) - 1)
    order = [asc(name) for name in ("copy", "curve_key", "doc_id", "text_hash")]
    with_offsets = with_running_total(
        keys, [], order, col("doc_tokens"), one_task_rows=0
    )
    with_offsets = encoded.join(
        with_offsets.select("row_id", "copy", "weight_before"), "row_id"
    )

    doc_start = col("weight_before")
    doc_end = col("weight_before") + col("doc_tokens")
    sequence_ids = sequence(
        *(
            call_function("div", pos, lit(sequence_length))
            for pos in (doc_start, doc_end - 1)
        )
    )
    segments = with_offsets.withColumn("sequence_id", explode(sequence_ids))
    sequence_start = col("sequence_id") * sequence_length
    segment_start = greatest(doc_start, sequence_start)
    start = segment_start - doc_start
    length = least(doc_end, sequence_start + sequence_length) - segment_start
    return segments.select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
        "copy",
        "curve_key",
        substring(
            "ids", (start * _ID_BYTES + 1).cast("int"), (length * _ID_BYTES).cast("int")
        ).alias("ids"),
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Concatenate segments into one row per sequence.

    Returns sequence_id, n_tokens, the segments' start ``offsets``, and ``ids`` in the same binary format as the input.
    A sequence is padded to ``sequence_length`` unless its length is a power of two. Each segment has a unique position,
    so no nulls, ties or duplicates are expected. Other columns are ignored, and empty input produces empty output.
    """
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate(
        "pieces", lit(b""), lambda acc, segment: concat(acc, segment["ids"])
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_length
    )
    padded_ids = rpad(
        ids,
        (padded_length * _ID_BYTES).cast("int"),
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )
