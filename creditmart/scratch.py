"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from creditmart import filesystem

_tracked_folders: ContextVar[list[str]] = ContextVar("tracked")


def create_scratch_folder(spark: SparkSession) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts until the application exits.

    Only a local session may leave that setting unset; it then gets a temporary folder of the machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(
            filesystem.make_temporary_folder(spark, tempfile.gettempdir())
        )
        checkpoint_dir = sc.getCheckpointDir()
    return filesystem.make_temporary_folder(spark, checkpoint_dir)


def materialize(df: DataFrame, compression: str | None = None) -> tuple[DataFrame, int]:
    """Write ``df`` to scratch space to truncate its lineage. Return the reloaded DataFrame and its row count."""
    spark = df.sparkSession
    folder = create_scratch_folder(spark)
    _tracked_folders.get([]).append(folder)
    path = f"{folder}/rows"
    observation = Observation()
    df.observe(observation, count("*").alias("rows")).write.parquet(
        path, compression=compression
    )
    return (
        spark.read.schema(df.schema).parquet(filesystem.without_wildcards(path)),
        observation.get["rows"],
    )


@contextmanager
def tracked_scratch(spark: SparkSession) -> Iterator[Callable[..., None]]:
    """Yield a function that deletes the tables this thread materialized in the block, except the latest ``keep_last``."""
    folders: list[str] = []

    def cleanup(keep_last: int = 0) -> None:
        while len(folders) > keep_last:
            filesystem.remove_owned_folder(spark, folders.pop(0))

    token = _tracked_folders.set(folders)
    try:
        yield cleanup
    finally:
        _tracked_folders.reset(token)
