"""Versioned table manifests. A manifest is a small JSON file that lists a table's data files."""

import json
import uuid
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import SparkSession

from creditmart import filesystem


@dataclass(frozen=True)
class VersionStore:
    """A table's manifests, published by atomic rename so readers see the old or the new version even if a job fails."""

    spark: SparkSession
    table_path: str

    @property
    def _folder(self) -> str:
        return f"{self.table_path}/_versions"

    def latest(self) -> int:
        """Return the current version number, or 0 if none has been published."""
        # Version numbers are contiguous, so an exponential search finds the latest in a few lookups.
        upper_bound = 1
        while self._has(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                key=lambda version: not self._has(version),
            )
            - 1
        )

    def _has(self, version: int) -> bool:
        return filesystem.exists(self.spark, f"{self._folder}/{version}.json")

    def manifest(self, version: int | None = None) -> dict:
        """Return the manifest for ``version``. Defaults to the latest, or an empty dict if none has been published."""
        version = self.latest() if version is None else version
        if version == 0:
            return {}
        if not self._has(version):
            raise LookupError(f"{self.table_path} has no version {version}")
        return json.loads(
            filesystem.read_text(self.spark, f"{self._folder}/{version}.json")
        )

    def publish(self, manifest: dict, base_version: int | None = None) -> int:
        """Publish a new version and return its number. Fails if another was published after ``base_version``."""
        version = (self.latest() if base_version is None else base_version) + 1
        temp_path = f"{self._folder}/_{uuid.uuid4().hex}"
        filesystem.write_bytes(
            self.spark, temp_path, json.dumps(manifest, sort_keys=True).encode()
        )
        filesystem.rename(self.spark, temp_path, f"{self._folder}/{version}.json")
        return version
