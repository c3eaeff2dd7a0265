"""Helpers for reading a folder as a stream and processing each micro-batch."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creditmart.operators.columns import as_text
from creditmart.plans.bronze import quarantine_malformed
from creditmart.plans.datamart import Datamart
from creditmart.schemas import to_ddl
from creditmart.scratch import tracked_scratch
from creditmart.sources.csv import CsvStream, stream_csv

FILES_PER_BATCH = 1000

# A streaming DataFrame of string columns, or a CSV stream that may contain malformed records.
InputStream = DataFrame | CsvStream


def read_inbox(
    spark: SparkSession,
    folder: str,
    columns: Iterable[str],
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
    multi_line: bool = False,
) -> InputStream:
    """Stream each new file in a folder once, reading the declared columns as strings.

    Parquet columns are resolved by name. A CSV header mismatch fails the stream instead of resolving columns by
    position. An unterminated quote also fails the stream, as does a quoted line break unless ``multi_line`` is set.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if file_format == "csv":
        return stream_csv(reader, folder, list(columns), multi_line)
    return as_text(
        reader.schema(to_ddl(dict.fromkeys(columns, "string")))
        .format(file_format)
        .load(folder)
    )


def start(
    mart: Datamart,
    name: str,
    source: InputStream,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch and its ID to ``write_batch``.

    The row-wise ``transform`` is applied first, on the stream itself where possible, to allow column pruning.

    If ``every`` gives a trigger interval, such as "10 minutes", the query runs until stopped. Otherwise it processes
    the available data and terminates. A restart resumes from the checkpoint ``name``. Malformed CSV records are
    quarantined in :attr:`Datamart.malformed_records` under that name and are not duplicated on replay.
    Scratch space is freed after each batch.
    """
    is_csv = isinstance(source, CsvStream)

    def parse_and_quarantine(batch_df: DataFrame) -> DataFrame:
        scan = source.scan(batch_df)
        quarantine_malformed(mart, name, scan)
        return scan.rows()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with tracked_scratch(mart.spark) as free_scratch:
            write_batch(
                transform(parse_and_quarantine(batch_df)) if is_csv else batch_df,
                batch_id,
            )
            free_scratch()

    stream_df = source.lines if is_csv else transform(source)
    writer = stream_df.writeStream.option(
        "checkpointLocation", mart.path("control", name)
    )
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.foreachBatch(process_batch).start()
