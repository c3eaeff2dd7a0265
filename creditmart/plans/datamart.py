"""Table layout of a datamart under its root directory."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from creditmart import filesystem, schemas
from creditmart.functions.delinquency import LabelDefinition
from creditmart.operators.encoding import VOCABULARY_TYPES, Encoder
from creditmart.scratch import create_scratch_folder
from creditmart.sources.store import (
    Version,
    VersionedStore,
    VersionedTable,
    current_versions,
    joint_run,
)
from creditmart.sources.tables import (
    Dataset,
    AppendOnlyTable,
    UpsertTable,
    PartitionedTable,
    Table,
)
from creditmart.sources.whole import UnpartitionedTable

# Streams that write to the silver loans table, identified by their checkpoint directory under "control".
LOAN_STREAMS = ("label_stream", "loan_file_stream")

DELIVERED_RECORD_TYPES = {
    "file_path": "string",
    "record_no": "bigint",
    "malformed": "boolean",
    "record": "map<string,string>",
    "table_name": "string",
}
MALFORMED_RECORD_TYPES = {
    "table_name": "string",
    "file_path": "string",
    "record_no": "bigint",
    "problem": "string",
    "fields": "array<string>",
    "delivery": "string",
}
_DEFINITION_PARTITION_PREFIX = "label_def="
_FINANCIALS_UPDATES_TABLE = ("bronze", "financials_updates")


@dataclass(frozen=True)
class Datamart:
    """The bronze (raw), silver (cleaned) and gold (model-ready) tables under ``root``.

    The loan and label tables of all layers are versioned together. Reads use the current version unless ``version``
    is set: see :meth:`at_version` and :meth:`loan_run`. The customer tables, the feature store and its
    vocabulary likewise share a ``feature_version``: see :meth:`at_feature_version` and :meth:`feature_run`.
    Use :meth:`as_published` for a consistent read of both stores, and :meth:`whole_run` to write to both atomically.
    """

    spark: SparkSession
    root: str
    version: Version | None = None
    feature_version: Version | None = None

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Datamart":
        """Create a datamart in shared scratch space that lasts until the application exits."""
        return cls(spark, create_scratch_folder(spark))

    def path(self, *parts: str) -> str:
        """Build a path under the root. Each part must be a plain name, to prevent path traversal."""
        for part in parts:
            if not part or "/" in part or part.startswith((".", "_")):
                raise ValueError(f"{part!r} cannot name a table")
        return "/".join((self.root.rstrip("/"), *parts))

    def table(self, *parts: str) -> Table:
        """Return the table at a path under the root."""
        return Table(self.spark, self.path(*parts))

    def growing_table(
        self, *parts: str, types: dict[str, str] | None = None
    ) -> AppendOnlyTable:
        """Return the append-only table at a path under the root."""
        return AppendOnlyTable(self.spark, self.path(*parts), types)

    def keyed_table(
        self,
        layer: str,
        name: str,
        types: dict[str, str],
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> UpsertTable:
        """Return a table in the given layer that a stream upserts into by key."""
        return UpsertTable(self.spark, self.path(layer, name), types, merge_fn)

    @property
    def feature_versions(self) -> VersionedStore:
        """The versioned store for the bronze and silver customer tables, the feature store and its vocabulary."""
        return VersionedStore(
            self.spark, self.path(), self.path("control", "ledger"), "feature_writes"
        )

    def at_feature_version(self, version_number: int | None = None) -> "Datamart":
        """Return the datamart with its customer tables pinned to a retained version, by default the current one."""
        return replace(
            self, feature_version=self.feature_versions.version(version_number)
        )

    @contextmanager
    def feature_run(self, job: str, **metadata: str) -> Iterator["Datamart"]:
        """Open a transaction on the customer tables; see :meth:`loan_run`."""
        with self.feature_versions.run_within(
            self.feature_version, job, **metadata
        ) as staged_version:
            yield replace(self, feature_version=staged_version)

    def customer_table(
        self, *parts: str, types: dict[str, str] | None = None
    ) -> UnpartitionedTable:
        """Return the table at a path under the root, versioned by :attr:`feature_versions`."""
        path = self.path(*parts)
        return UnpartitionedTable(
            self.spark,
            path,
            types,
            store=self.feature_versions,
            version=self.feature_version,
        )

    def customer_tables(self) -> dict[tuple[str, str], UnpartitionedTable]:
        """Return all tables in the feature version, including :meth:`feature_tables`, keyed by layer and name."""
        paths = (
            path.split("/")
            for path in sorted(
                (self.feature_version or self.feature_versions.version()).tables
            )
        )
        return {
            (layer, "/".join(parts).removeprefix("features/")): self.customer_table(
                layer, *parts
            )
            for layer, *parts in paths
        }

    def _customer_names(self, layer: str, folder: str) -> list[str]:
        version = self.feature_version or self.feature_versions.version()
        prefix = f"{layer}/{folder}/"
        if not version.number:
            return filesystem.list_names(self.spark, self.path(layer, folder))
        return [
            path.removeprefix(prefix)
            for path in sorted(version.tables)
            if path.startswith(prefix)
        ]

    def features(self, layer: str, name: str) -> UnpartitionedTable:
        """Return a customer table in the bronze or silver layer."""
        return self.customer_table(layer, "features", name)

    def feature_names(self, layer: str) -> list[str]:
        """List the names of the customer tables in the bronze or silver layer."""
        return self._customer_names(layer, "features")

    def merged_export(self, index: int) -> UnpartitionedTable:
        """Return the bronze copy of a financials update. Indexes restart at 0 whenever silver is rebuilt."""
        return self.customer_table(*_FINANCIALS_UPDATES_TABLE, str(index))

    def merged_exports(self) -> list[UnpartitionedTable]:
        """Return the financials updates merged into silver and the feature store, in merge order."""
        return [
            self.merged_export(index)
            for index in range(len(self._customer_names(*_FINANCIALS_UPDATES_TABLE)))
        ]

    @property
    def financials_history(self) -> UnpartitionedTable:
        """All dated financial profiles, each with the validity period it starts, if any."""
        return self.customer_table("silver", "financials_history")

    def feature_tables(self) -> dict[tuple[str, str], UnpartitionedTable]:
        """Return the customer tables of all three layers, keyed by layer and name."""
        layers = ("bronze", "silver")
        tables = {
            (layer, name): self.features(layer, name)
            for layer in layers
            for name in self.feature_names(layer)
        }
        return tables | {("gold", "feature_store"): self.feature_store}

    def require_sole_loan_feed(self, feed: str) -> None:
        """Raise if another feed ("ledger" or one of ``LOAN_STREAMS``) owns partitions that ``feed`` would corrupt."""
        stream_feeds = set(
            filesystem.list_names(self.spark, self.path("control"))
        ) & set(LOAN_STREAMS)
        batch_feeds = (
            {"ledger"} if feed != "ledger" and self.loan_versions.is_in_use() else set()
        )
        if conflicts := (stream_feeds | batch_feeds) - {feed}:
            raise ValueError(
                f"the loans under {self.root} are already fed through {conflicts.pop()}; use another root"
            )

    def quarantine(self, name: str) -> Table:
        """Return a quarantine table, which preserves the rows a job rejected."""
        return self.table("quarantine", name)

    @property
    def malformed_records(self) -> PartitionedTable:
        """CSV records that failed ingestion, with one partition per affected ``delivery``."""
        return PartitionedTable(
            self.spark,
            self.path("quarantine", "malformed_records"),
            MALFORMED_RECORD_TYPES,
        )

    @property
    def delivered_records(self) -> PartitionedTable:
        """Records from delivered files, partitioned by table name."""
        return PartitionedTable(
            self.spark, self.path("bronze", "deliveries"), DELIVERED_RECORD_TYPES
        )

    @property
    def loan_versions(self) -> VersionedStore:
        """The versioned store for the bronze loans, silver loans and labels."""
        return VersionedStore(self.spark, self.path(), self.path("control", "ledger"))

    def at_version(self, version_number: int | None = None) -> "Datamart":
        """Return the datamart with its loans and labels pinned to a retained version, by default the current one."""
        return replace(self, version=self.loan_versions.version(version_number))

    @contextmanager
    def loan_run(self, job: str, **metadata: str) -> Iterator["Datamart"]:
        """Yield a datamart whose loan and label writes are isolated, then committed atomically when the block exits.

        A nested run joins the enclosing transaction.
        """
        self.require_sole_loan_feed("ledger")
        with self.loan_versions.run_within(
            self.version, job, **metadata
        ) as staged_version:
            yield replace(self, version=staged_version)

    def as_published(self, version_number: int | None = None) -> "Datamart":
        """Return the datamart with both stores pinned as of a retained loan version's commit, or as of now by default.

        Later runs do not affect its reads, so labels and features stay consistent with each other. If no version
        number is given, a store that is already pinned keeps its version.
        """
        if version_number is not None:
            loans = self.loan_versions.version(version_number)
            return replace(
                self,
                version=loans,
                feature_version=self.feature_versions.version_beside(loans),
            )
        loans, features = current_versions([self.loan_versions, self.feature_versions])
        return replace(
            self,
            version=self.version or loans,
            feature_version=self.feature_version or features,
        )

    @contextmanager
    def whole_run(self, job: str, **metadata: str) -> Iterator["Datamart"]:
        """Combine a :meth:`loan_run` and a :meth:`feature_run` into one atomic transaction."""
        if self.version or self.feature_version:
            raise ValueError(
                "a run on the whole datamart cannot start from a given version or within another run"
            )
        self.require_sole_loan_feed("ledger")
        with joint_run(
            [self.loan_versions, self.feature_versions], job, **metadata
        ) as (loans, features):
            yield replace(self, version=loans, feature_version=features)

    def _loan_table(
        self, parts: tuple[str, ...], types: dict, month_column: str = "snapshot_date"
    ) -> VersionedTable:
        path = self.path(*parts)
        return VersionedTable(
            self.spark,
            path,
            types,
            month_column,
            store=self.loan_versions,
            version=self.version,
        )

    @property
    def bronze_loans(self) -> VersionedTable:
        """Raw loan records as strings, partitioned by month."""
        return self._loan_table(
            ("bronze", "loan_daily"), schemas.BRONZE_LOAN_TYPES, "snapshot_month"
        )

    @property
    def silver_loans(self) -> VersionedTable:
        """Typed loan records with delinquency columns, partitioned by month."""
        return self.silver_loans_with()

    def silver_loans_with(self, **extra_types: str) -> VersionedTable:
        """Return the silver loans table with extra columns, which are null in rows written without them."""
        return self._loan_table(
            ("silver", "loan_daily"), schemas.SILVER_LOAN_TYPES | extra_types
        )

    @property
    def loan_corrections(self) -> VersionedTable:
        """Redelivered rows that override bronze rows in silver, stored so that silver can be rebuilt from both."""
        return self._loan_table(
            ("silver", "loan_corrections"),
            schemas.SILVER_LOAN_TYPES | {"origin": "string"},
        )

    @property
    def label_store(self) -> "LabelStore":
        """A read-only view of the labels for all definitions and months. Use :meth:`labels` to write."""
        return LabelStore(self, self.path("gold", "label_store"))

    def labels(self, definition: LabelDefinition) -> VersionedTable:
        """Return the label store partition for one definition."""
        types = {
            name: dtype
            for name, dtype in schemas.LABEL_TYPES.items()
            if name != "label_def"
        }
        return self._loan_table(
            ("gold", "label_store", _DEFINITION_PARTITION_PREFIX + definition.name),
            types,
        )

    def label_definitions(self) -> list[LabelDefinition]:
        """List the definitions in the label store."""
        version = self.version or self.loan_versions.version()
        paths = (
            sorted(version.tables)
            if version.number
            else filesystem.list_names(self.spark, self.label_store.path)
        )
        return [
            LabelDefinition.named(name)
            for path in paths
            if (name := path.partition(_DEFINITION_PARTITION_PREFIX)[2])
        ]

    def loan_tables(
        self, primary: LabelDefinition = LabelDefinition()
    ) -> dict[tuple[str, str], VersionedTable]:
        """Return all loan and label tables with their full schemas, keyed by layer and name.

        Only the ``primary`` definition's table is named "label_store" without a suffix.
        """
        tables = {
            ("bronze", "loan_daily"): self.bronze_loans,
            ("silver", "loan_daily"): self.silver_loans_with(origin="string"),
            ("silver", "loan_corrections"): self.loan_corrections,
        }
        for defn in self.label_definitions():
            tables[
                "gold", "label_store" if defn == primary else f"label_store/{defn.name}"
            ] = self.labels(defn)
        return tables

    @property
    def feature_store(self) -> UnpartitionedTable:
        """A wide table of numeric features, with one row per customer."""
        return self.customer_table("gold", "feature_store")

    @property
    def vocabulary(self) -> UnpartitionedTable:
        """The category codes used by the feature store."""
        return self.customer_table("gold", "vocabulary", types=VOCABULARY_TYPES)

    def encoder(self) -> Encoder:
        """Return a categorical encoder that uses the stored vocabulary."""
        return Encoder(self.vocabulary.read())

    def as_of(self, cutoff: date, name: str) -> Table:
        """Return a point-in-time gold table, built from the rows available at ``cutoff``."""
        return self.table("gold", f"{name}_as_of", f"cutoff={cutoff}")


@dataclass(frozen=True)
class LabelStore:
    """A union view over all label tables in a datamart."""

    mart: Datamart
    path: str

    def read(self) -> DataFrame:
        """Read all labels from a single version."""
        mart = self.mart if self.mart.version else self.mart.at_version()
        dfs = [
            mart.labels(defn).read().withColumn("label_def", lit(defn.name))
            for defn in mart.label_definitions()
        ]
        if not dfs:
            return Dataset(mart.spark, self.path, schemas.LABEL_TYPES).read()
        return reduce(DataFrame.union, dfs).select(*schemas.LABEL_TYPES)
