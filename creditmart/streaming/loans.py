"""Streaming jobs for loan rows and loan files."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    md5,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery

from creditmart.functions.delinquency import DEFAULT_DPD, LabelDefinition
from creditmart.operators import deliveries
from creditmart.operators.columns import drop_null_rows, filter_without_pushdown
from creditmart.operators.joins import materialize_with_join_hint
from creditmart.operators.loans import (
    filter_to_months,
    filter_from_month,
    label_loans,
    clean_loans,
)
from creditmart.plans.datamart import Datamart
from creditmart.reports.portfolio import sum_arrears
from creditmart.schemas import LOAN_TYPES, LOANS
from creditmart.session import persisted
from creditmart.sources.tables import (
    AppendOnlyTable,
    UpsertTable,
    MonthlyTable,
    grouped_by_month,
)
from creditmart.streaming.inbox import InputStream, start

_TOTAL_TYPES = {
    "loan_rows": "bigint",
    "default_rows": "bigint",
    "balance": "double",
    "arrears": "double",
}
_DEFAULT_TRACKING_TYPES = {
    "loan_id": "string",
    "default_dates": "array<date>",
    "worst_dpd": "int",
}


def stream_labels(
    mart: Datamart,
    source: InputStream,
    first_month: date,
    definition: LabelDefinition = LabelDefinition(),
    every: str | None = None,
) -> StreamingQuery:
    """Append incoming loan rows from ``first_month`` onward to the silver loans table and the label store."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(
            clean_loans(filter_from_month(batch_df, first_month))
        ) as loans_df:
            mart.silver_loans.put_batch(grouped_by_month(loans_df), batch_id)
            mart.labels(definition).put_batch(
                grouped_by_month(label_loans(loans_df, definition)), batch_id
            )

    mart.require_sole_loan_feed("label_stream")
    return start(mart, "label_stream", source, write_batch, every)


def get_landed_loans_table(mart: Datamart) -> MonthlyTable:
    """Return the silver loans table written by :func:`stream_loan_files`, including each row's ``file_path``."""
    return mart.silver_loans_with(file_path="string")


def get_rejected_loan_files_table(mart: Datamart) -> AppendOnlyTable:
    """Return the quarantine table for :func:`stream_loan_files`. File-level rejections have a null ``record_no``."""
    return mart.growing_table("quarantine", "loan_files")


def stream_loan_files(
    mart: Datamart,
    files_df: DataFrame,
    months: Sequence[date],
    every: str | None = None,
) -> StreamingQuery:
    """Load delivered loan files, read whole or as lines (see :mod:`creditmart.operators.deliveries`), into silver.

    Files with missing columns are rejected entirely, and records with the wrong field count are quarantined.
    """
    missing_columns = deliveries.missing_columns(col("header"), lit(list(LOAN_TYPES)))
    has_all_columns = size("missing_columns") == 0

    def get_valid_loans(batch_df: DataFrame) -> DataFrame:
        records_df = deliveries.get_valid_records(batch_df, list(LOAN_TYPES))
        return clean_loans(
            grouped_by_month(filter_to_months(records_df, months), "snapshot_month")
        )

    def get_rejections(batch_df: DataFrame) -> DataFrame:
        bad_files_df = batch_df.where(~has_all_columns).select(
            "file_path", "missing_columns", lit("header").alias("reason")
        )
        malformed_df = deliveries.split_records(
            batch_df.where(has_all_columns), "file_path"
        ).where("malformed")
        bad_records_df = malformed_df.select(
            "file_path", "record_no", "record", lit("field_count").alias("reason")
        )
        return bad_files_df.unionByName(bad_records_df, allowMissingColumns=True)

    def write_batch(raw_df: DataFrame, batch_id: int) -> None:
        with persisted(
            deliveries.parse_source_files(raw_df, [LOANS]).withColumn(
                "missing_columns", missing_columns
            )
        ) as batch_df:
            get_landed_loans_table(mart).put_batch(get_valid_loans(batch_df), batch_id)
            get_rejected_loan_files_table(mart).put_batch(
                get_rejections(batch_df), batch_id
            )

    mart.require_sole_loan_feed("loan_file_stream")
    return start(mart, "loan_file_stream", files_df, write_batch, every)


def monthly_totals(mart: Datamart) -> MonthlyTable:
    """Return the table maintained by :func:`stream_monthly_totals`, with one row per month."""
    return MonthlyTable(
        mart.spark,
        mart.path("gold", "monthly_totals"),
        {"snapshot_date": "date", **_TOTAL_TYPES},
    )


def _row_hash() -> Column:
    """Return a 16-byte MD5 hash of a loan row. Adding 0 normalizes -0.0 to 0.0 so that equal rows hash the same."""
    values = (
        col(name) + lit(0).cast(dtype) if dtype == "float" else name
        for name, dtype in LOAN_TYPES.items()
    )
    return unhex(md5(to_json(struct(*values))))


def filter_new_rows(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the batch rows whose ``digest`` is not already stored.

    An anti join cannot broadcast its left side, so a few late rows would shuffle the entire stored table. To avoid
    that, a semi join first reduces the stored digests to those in the batch.
    """
    duplicates_df = stored_df.select("digest").join(
        materialize_with_join_hint(batch_df.select("digest")), "digest", "semi"
    )
    return batch_df.join(duplicates_df, "digest", "anti")


def stream_monthly_totals(
    mart: Datamart,
    source: InputStream,
    months: Sequence[date],
    threshold: int = DEFAULT_DPD,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each month's row count, default count, balance and arrears, deduplicating resent rows.

    To detect arbitrarily late duplicates, the digest of every distinct row is stored by month and batch. A batch
    reads only the digests that earlier batches wrote for its months, so a replay identifies the same rows as new.
    """
    digests = MonthlyTable(
        mart.spark,
        mart.path("control", "seen_rows"),
        {"digest": "binary", "snapshot_date": "date"},
    )
    digests_with_batch_id = replace(
        digests, types={**digests.types, "batch_id": "bigint"}
    )
    # Each batch adds its new rows to the previous batch's totals, so a replay starts from the same state.
    types = {"snapshot_date": "date", **_TOTAL_TYPES, "changed_in": "bigint"}
    running_totals = mart.growing_table("control", "running_totals", types=types)

    def drop_seen_rows(batch_df: DataFrame, batch_id: int) -> DataFrame:
        seen_months = set(batch_df.agg(collect_set("snapshot_date")).first()[0]) & set(
            digests.months()
        )
        if not seen_months:
            return batch_df
        return filter_new_rows(
            batch_df,
            digests_with_batch_id.read(seen_months).where(col("batch_id") < batch_id),
        )

    def select_measures(df: DataFrame) -> DataFrame:
        loans_df = clean_loans(filter_to_months(df, months))
        return loans_df.select(
            _row_hash().alias("digest"),
            "snapshot_date",
            "dpd",
            "balance",
            "overdue_amt",
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df.distinct()) as distinct_df, persisted(
            drop_seen_rows(distinct_df, batch_id)
        ) as new_df:
            digests.put_batch(grouped_by_month(new_df), batch_id)
            add_to_totals(new_df, batch_id)

    def add_to_totals(new_df: DataFrame, batch_id: int) -> None:
        increments_df = new_df.groupBy("snapshot_date").agg(
            count("*").alias("loan_rows"),
            count_if(col("dpd") >= threshold).alias("default_rows"),
            F.sum("balance").alias("balance"),
            sum_arrears(),
            lit(batch_id).cast("bigint").alias("changed_in"),
        )
        combined_df = (
            running_totals.read_batch(batch_id - 1).unionByName(increments_df)
            if batch_id
            else increments_df
        )
        sums = (F.sum(name).alias(name) for name in _TOTAL_TYPES)
        totals_df = combined_df.groupBy("snapshot_date").agg(
            *sums, F.max("changed_in").alias("changed_in")
        )
        running_totals.put_batch(totals_df, batch_id)

        changed_df = running_totals.read_batch(batch_id).where(
            col("changed_in") == batch_id
        )
        affected_months = changed_df.agg(collect_set("snapshot_date")).first()[0]
        monthly_totals(mart).replace(grouped_by_month(changed_df), affected_months)

    return start(
        mart, "monthly_totals_stream", source, write_batch, every, select_measures
    )


def _aggregate_by_loan(entries: DataFrame) -> DataFrame:
    exploded_df = entries.select(
        "loan_id", explode("default_dates").alias("day"), "worst_dpd"
    )
    return exploded_df.groupBy("loan_id").agg(
        sort_array(collect_set("day")).alias("default_dates"),
        F.max("worst_dpd").alias("worst_dpd"),
    )


def _watch_list_table(mart: Datamart) -> UpsertTable:
    return mart.keyed_table(
        "gold", "watch_list", _DEFAULT_TRACKING_TYPES, _aggregate_by_loan
    )


def read_watch_list(mart: Datamart) -> DataFrame:
    """Read the loans from :func:`stream_watch_list` with their default date range, months in default and worst DPD."""
    return (
        _watch_list_table(mart)
        .read()
        .select(
            "loan_id",
            array_min("default_dates").alias("first_default_date"),
            array_max("default_dates").alias("last_default_date"),
            size("default_dates").alias("months_in_default"),
            "worst_dpd",
        )
    )


def stream_watch_list(
    mart: Datamart,
    source: InputStream,
    months: Sequence[date],
    threshold: int = DEFAULT_DPD,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a watch list of loans that have ever defaulted, updating it when earlier months arrive late.

    Each loan's default months are stored as a set, bounded in size by ``months``, so duplicate rows
    and replayed batches are not double-counted.
    """

    def select_defaults(df: DataFrame) -> DataFrame:
        loans_df = drop_null_rows(clean_loans(filter_to_months(df, months)), "loan_id")
        return filter_without_pushdown(loans_df, col("dpd") >= threshold).select(
            "loan_id",
            array("snapshot_date").alias("default_dates"),
            col("dpd").alias("worst_dpd"),
        )

    return start(
        mart,
        "watch_list_stream",
        source,
        _watch_list_table(mart).upsert,
        every,
        select_defaults,
    )
