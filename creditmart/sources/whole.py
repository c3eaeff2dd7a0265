"""Unpartitioned tables that are fully overwritten on each write and versioned together in a store."""

import json
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from creditmart import filesystem
from creditmart.schemas import to_ddl
from creditmart.sources.buckets import BucketSpec
from creditmart.sources.receipts import (
    RowMismatchError,
    Receipt,
    find_corrupt_folders,
    read_verified,
)
from creditmart.sources.store import Snapshot, StoreMember
from creditmart.sources.tables import PLAIN_FOLDER, Dataset, Table, replace_folder

_LAYOUT_FILE = "_layout.json"


class _Layout(NamedTuple):
    schema: StructType
    buckets: BucketSpec | None


@dataclass(frozen=True)
class UnpartitionedTable(StoreMember, Dataset):
    """A table with one snapshot per version. The current snapshot is stored in ``table_version=current``.

    Each write has its own schema and leaves existing files intact, so its input may be derived from this table.
    """

    def exists(self) -> bool:
        """Return whether the table exists in the resolved version."""
        version = self._resolved()
        return self.name in version.tables if version.number else super().exists()

    def snapshot(self) -> Snapshot:
        """Return the table's snapshot: its location, files and row count."""
        version = self._resolved()
        if self.name not in version.tables:
            raise LookupError(
                f"version {version.number} of {self.store.root} has no table {self.name}"
            )
        return self.store.snapshots(version, self.name)[PLAIN_FOLDER]

    def read(self) -> DataFrame:
        """Read all rows, failing if a file is missing. Reads the plain folder if the store has no version yet."""
        if not self._resolved().number:
            return Table(self.spark, self.path, self.types).read()
        write_id, folder, receipt = self.snapshot()
        schema = to_ddl(self.types) if self.types else self._layout(write_id).schema
        return read_verified(self.spark.read.schema(schema), {folder: receipt})

    def buckets(self) -> BucketSpec | None:
        """Return the table's bucket spec, or None if it is not bucketed."""
        write_id = self._resolved().tables.get(self.name, {}).get(PLAIN_FOLDER)
        return write_id and self._layout(write_id).buckets

    def read_by_bucket(self) -> DataFrame:
        """Read the table like :meth:`read`, with one task per bucket (see :meth:`buckets`)."""
        return self.buckets().read(
            self.spark, self.snapshot().folder, self.read().schema
        )

    def is_damaged(self) -> bool:
        """Return whether the files or their rows differ from what was written."""
        write_id, folder, receipt = self.snapshot()
        return bool(
            find_corrupt_folders(
                self.spark, {folder: receipt}, self._layout(write_id).schema
            )
        )

    def replace(self, df: DataFrame, buckets: BucketSpec | None = None) -> int:
        """Overwrite the table with ``df`` and return the row count. Outside a run, this creates a new version.

        Once ``buckets`` has been set, later writes reuse the same bucket spec.
        """
        with self._draft() as draft:
            write_id, folder = self.store.new_write(self.name)
            draft.folders.append(folder)
            receipt = self._write_apart(df, write_id, buckets or self.buckets())
            draft.tables[self.name] = {PLAIN_FOLDER: write_id}
        return receipt.rows

    def drop(self) -> None:
        """Drop the table as of the next version."""
        with self._draft() as draft:
            draft.tables.pop(self.name, None)

    def substitute(self, df: DataFrame, identical: bool = False) -> None:
        """Replace the snapshot with ``df`` in every retained version that shares it, without creating a version.

        Used for data erasure and for repairs. Repairs set ``identical`` to verify that the rows match the originals.
        """
        old_snapshot = self.snapshot()
        write_id, folder = self.store.new_write(self.name)
        receipt = self._write_apart(df, write_id, self.buckets())
        if identical and not receipt.has_rows_of(old_snapshot.receipt):
            filesystem.remove_owned_folder(self.spark, folder)
            raise RowMismatchError(
                f"the rows built again for {self.path} are not those that it held"
            )
        self.store.substitute(self.name, {PLAIN_FOLDER: old_snapshot.write}, write_id)

    def _layout(self, write_id: str) -> _Layout:
        schema, buckets = json.loads(
            filesystem.read_text(
                self.spark, f"{self.store.folder_of(write_id)}/{_LAYOUT_FILE}"
            )
        )
        return _Layout(StructType.fromJson(schema), buckets and BucketSpec(*buckets))

    def _write_apart(
        self, df: DataFrame, write_id: str, buckets: BucketSpec | None
    ) -> Receipt:
        folder = self.store.folder_of(write_id)
        receipt = replace_folder(df, f"{folder}/{PLAIN_FOLDER}", buckets)
        layout = json.dumps([df.schema.jsonValue(), buckets])
        filesystem.write_bytes(self.spark, f"{folder}/{_LAYOUT_FILE}", layout.encode())
        self.store.keep_receipts(write_id, {PLAIN_FOLDER: receipt})
        return receipt
