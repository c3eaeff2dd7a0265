"""Streaming jobs for clickstream rows and financial profiles."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from creditmart.operators.cleaning import (
    FINANCIAL_RULES,
    clean_clickstream,
    clean_financials,
    get_rejected_rows,
)
from creditmart.operators.ranking import latest_row
from creditmart.plans.datamart import Datamart
from creditmart.schemas import CLICKSTREAM_TYPES, FINANCIAL_CATEGORIES
from creditmart.session import persisted
from creditmart.sources.tables import AppendOnlyTable, UpsertTable
from creditmart.streaming.inbox import InputStream, start


def get_latest_clicks_table(mart: Datamart) -> UpsertTable:
    """Return the table maintained by :func:`stream_latest_clicks`, with one row per customer."""
    return mart.keyed_table("silver", "latest_clicks", CLICKSTREAM_TYPES, latest_row)


def stream_latest_clicks(
    mart: Datamart, source: InputStream, every: str | None = None
) -> StreamingQuery:
    """Upsert each customer's latest clickstream row, regardless of arrival order.

    Stored and incoming rows are ranked by the same rule as in the batch job, so a late-arriving
    older row never overwrites a newer one and replaying a batch is idempotent.
    """
    return start(
        mart,
        "latest_clicks_stream",
        source,
        get_latest_clicks_table(mart).upsert,
        every,
        clean_clickstream,
    )


def read_encoded_financials(mart: Datamart) -> DataFrame:
    """Read the encoded rows written by :func:`stream_financials`."""
    return mart.growing_table("gold", "encoded_financials").read().drop("batch_id")


def get_rejected_financials_table(mart: Datamart) -> AppendOnlyTable:
    """Return the table of rows quarantined by :func:`stream_financials`, with the columns that failed validation."""
    return mart.growing_table("quarantine", "arriving_financials")


def stream_financials(
    mart: Datamart, source: InputStream, every: str | None = None
) -> StreamingQuery:
    """Clean incoming financial profiles and encode them with the datamart's stored vocabulary."""
    encoder = mart.encoder()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df):
            encoded_df = encoder.encode(
                clean_financials(batch_df), FINANCIAL_CATEGORIES
            )
            mart.growing_table("gold", "encoded_financials").put_batch(
                encoded_df, batch_id
            )
            get_rejected_financials_table(mart).put_batch(
                get_rejected_rows(batch_df, FINANCIAL_RULES), batch_id
            )

    return start(mart, "financials_stream", source, write_batch, every)
