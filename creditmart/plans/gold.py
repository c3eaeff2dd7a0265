"""Build the gold layer: the label store and the feature store."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from creditmart import schemas
from creditmart.functions.delinquency import LabelDefinition
from creditmart.operators import history
from creditmart.operators.encoding import Encoder
from creditmart.operators.features import (
    assemble_features,
    assemble_from_buckets,
    attach_features,
    fit_feature_vocabulary,
)
from creditmart.operators.loans import label_loans
from creditmart.operators.ranking import latest_row
from creditmart.plans.datamart import Datamart
from creditmart.sources.csv import write_csv
from creditmart.sources.store import joint_roll_back
from creditmart.sources.tables import Table, grouped_by_month
from creditmart.sources.whole import UnpartitionedTable


def build_labels(
    mart: Datamart,
    months: Sequence[date],
    definition: LabelDefinition = LabelDefinition(),
) -> dict[date, int]:
    """Overwrite one definition's labels for the given months from silver and return the row count per month."""
    labels_df = label_loans(mart.silver_loans.read(months), definition)
    return mart.labels(definition).replace(grouped_by_month(labels_df), months)


def rebuild_stored_labels(
    mart: Datamart, months: Sequence[date], but: LabelDefinition | None = None
) -> None:
    """Rebuild the existing label partitions in ``months`` from silver, for every definition except ``but``."""
    for definition in mart.label_definitions():
        if definition != but and (
            stored_months := set(months) & set(mart.labels(definition).months())
        ):
            build_labels(mart, sorted(stored_months), definition)


def read_silver_profiles(mart: Datamart) -> tuple[DataFrame, DataFrame]:
    """Read the silver financials and attributes tables."""
    financials_df = mart.features("silver", schemas.FINANCIALS).read().drop("origin")
    return financials_df, mart.features("silver", schemas.ATTRIBUTES).read()


def _fit_and_store(
    store: Table | UnpartitionedTable,
    vocabulary: Table | UnpartitionedTable,
    *silver: DataFrame,
) -> int:
    """Fit the vocabulary and write the features. ``silver`` holds the financials, attributes and latest clicks."""
    vocabulary.replace(fit_feature_vocabulary(*silver[:2]))
    return store.replace(assemble_features(Encoder(vocabulary.read()), *silver))


def build_feature_store(mart: Datamart) -> int:
    """Refit the vocabulary, overwrite the feature store from silver and return its row count.

    Each customer's latest clicks are used regardless of date, so the store can leak data from after loan
    origination. Use :func:`build_feature_store_as_of` to avoid this. Silver tables with matching bucket specs
    are joined without a shuffle. The vocabulary and the encoded rows are committed atomically.
    """
    with mart.feature_run("assembling") as run:
        tables = [run.features("silver", name) for name in schemas.CUSTOMER_JOIN_TABLES]
        dfs = [table.read().drop("origin") for table in tables]
        bucket_specs = {table.buckets() for table in tables}
        if None in bucket_specs or len(bucket_specs) > 1:
            return _fit_and_store(run.feature_store, run.vocabulary, *dfs)
        run.vocabulary.replace(fit_feature_vocabulary(*dfs[:2]))
        bucketed_dfs = [table.read_by_bucket().drop("origin") for table in tables]
        return run.feature_store.replace(
            assemble_from_buckets(
                run.encoder(), bucketed_dfs, dfs, bucket_specs.pop().number
            )
        )


def build_feature_store_as_of(mart: Datamart, cutoff: date) -> DataFrame:
    """Write and return a feature store, with its own vocabulary, from silver rows dated on or before ``cutoff``."""
    within_cutoff = col("snapshot_date") <= cutoff
    financials_df, attributes_df = (
        df.where(within_cutoff) for df in read_silver_profiles(mart)
    )
    clicks_table = mart.as_of(cutoff, "latest_clicks")
    clicks_table.replace(
        latest_row(
            mart.features("silver", schemas.CLICKSTREAM).read().where(within_cutoff)
        )
    )
    store = mart.as_of(cutoff, "feature_store")
    _fit_and_store(
        store,
        mart.as_of(cutoff, "vocabulary"),
        financials_df,
        attributes_df,
        clicks_table.read(),
    )
    return store.read()


def export_feature_store_csv(mart: Datamart) -> str:
    """Overwrite the CSV export of the feature store and return its path."""
    path = mart.path("gold", "feature_store_csv")
    write_csv(mart.feature_store.read(), path, mode="overwrite")
    return path


def roll_back_features(mart: Datamart, version_number: int) -> int:
    """Roll back the customer tables, vocabulary and CSV export to a retained version; return the new version number."""
    new_version = mart.feature_versions.roll_back(version_number)
    if mart.feature_store.exists():
        export_feature_store_csv(mart)
    return new_version


def roll_back_stores(mart: Datamart, version_number: int) -> int:
    """Roll back the whole datamart to a retained loan version and return the new loan version number.

    The rollback is atomic. If the matching customer tables have expired or are missing a file, neither store changes.
    """
    target = mart.as_published(version_number)
    if target.feature_version.number == mart.feature_versions.version().number:
        return mart.loan_versions.roll_back(version_number)
    new_version, _ = joint_roll_back(
        {
            mart.loan_versions: version_number,
            mart.feature_versions: target.feature_version.number,
        }
    )
    if mart.feature_store.exists():
        export_feature_store_csv(mart)
    return new_version


def read_labelled_features(
    mart: Datamart, definition: LabelDefinition = LabelDefinition()
) -> DataFrame:
    """Join one definition's labels to the customer features, reading both from a consistent snapshot."""
    mart = mart.as_published()
    labels_df = mart.label_store.read().where(col("label_def") == definition.name)
    return attach_features(labels_df, mart.feature_store.read())


def build_point_in_time_features(
    mart: Datamart, definition: LabelDefinition = LabelDefinition()
) -> DataFrame:
    """Write and return the labels joined to the silver features available at each loan's start date."""
    clicks_df = mart.features("silver", schemas.CLICKSTREAM).read()
    table = mart.table("gold", "point_in_time_features")
    table.replace(
        history.point_in_time_features(
            mart.silver_loans.read(), *read_silver_profiles(mart), clicks_df, definition
        )
    )
    return table.read()
