"""Helpers for running this package's batch functions on Spark executors."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from creditmart import filesystem
from creditmart.llm.arrays import SLICE_BYTES, slice_by_bytes
from creditmart.scratch import create_scratch_folder

_PACKAGE = Path(__file__).resolve().parent.parent
_shipped_to: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on the executors, once per application.

    Skipped if the package was loaded from an archive, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped_to or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(_PACKAGE.rglob("*.py")):
            archive.write(source, source.relative_to(_PACKAGE.parent))
    path = f"{create_scratch_folder(spark)}/{_PACKAGE.name}-{uuid.uuid4().hex}.zip"
    filesystem.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _shipped_to.add(sc.applicationId)


def make_text_udf(
    spark: SparkSession, batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``batch_fn`` to slices of about 1 MB, without splitting any text."""
    ship_package(spark)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(texts[row_slice]) for row_slice in slice_by_bytes(texts)]
        )

    return arrow_udf(apply_in_slices, return_type)


def slice_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a partition's batches into slices whose ``text`` column holds about ``target_bytes`` bytes."""
    for batch in batches:
        if batch.num_rows:
            yield from (
                batch[row_slice]
                for row_slice in slice_by_bytes(batch["text"], target_bytes)
            )
