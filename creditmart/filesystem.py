"""File utilities built on the session's Hadoop FileSystem API, so S3, HDFS and local paths are handled uniformly."""

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Folders created by this application. It never deletes anything outside them.
_owned_folders: set[str] = set()


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def _list_entries(spark: SparkSession, folder: str, hidden: bool = False) -> dict:
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return {}
    entries = {entry.getPath().getName(): entry for entry in fs.listStatus(hadoop_path)}
    return {
        name: entries[name]
        for name in sorted(entries)
        if hidden or not name.startswith(("_", "."))
    }


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding those Spark treats as hidden; empty if the folder is missing."""
    return list(_list_entries(spark, folder))


def file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each file listed by :func:`list_names`."""
    return {
        name: entry.getLen() for name, entry in _list_entries(spark, folder).items()
    }


def parquet_folders(spark: SparkSession, root: str) -> Iterator[str]:
    """Recursively yield folders that directly contain a Parquet file, including ``root`` and hidden folders."""
    entries = _list_entries(spark, root, hidden=True)
    if any(name.endswith(".parquet") for name in entries):
        yield root
    for name, entry in entries.items():
        if entry.isDirectory():
            yield from parquet_folders(spark, f"{root}/{name}")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def make_owned_folder(spark: SparkSession, folder: str) -> str:
    """Like :func:`make_folder`, but mark a newly created folder as owned so this application can delete it later."""
    if not exists(spark, folder):
        make_folder(spark, folder)
        _owned_folders.add(folder)
    return folder


def remove_owned_folder(spark: SparkSession, folder: str) -> bool:
    """Delete a folder only if :func:`make_owned_folder` created it or its parent; otherwise return False."""
    if _owned_folders.isdisjoint((folder, folder.rpartition("/")[0])):
        return False
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.cancelDeleteOnExit(hadoop_path)
    _owned_folders.discard(folder)
    return fs.delete(hadoop_path, True)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent``. Only the new folder is deleted when the application exits."""
    folder = make_owned_folder(
        spark, f"{parent.rstrip('/')}/creditmart-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. Fails if the path already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. Fails if the destination already exists."""
    (fs, hadoop_path), (_, new_hadoop_path) = _resolve_path(spark, path), _resolve_path(
        spark, new_path
    )
    if fs.exists(new_hadoop_path) or not fs.rename(hadoop_path, new_hadoop_path):
        raise FileExistsError(f"could not create {new_path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme, as Spark reports file names."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def without_wildcards(path: str) -> str:
    """Escape glob characters such as ``*`` and ``[`` so that readers treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)
