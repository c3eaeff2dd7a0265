"""Builders for small test inputs. All names, IDs and numbers are synthetic."""

import csv
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from creditmart import schemas
from creditmart.session import create_local_df


def make_loan(**changes: str | None) -> dict:
    """Build a raw loan row at its sixth month on book, with no arrears."""
    return {
        "loan_id": "L1",
        "customer_id": "C1",
        "loan_start_date": "2023-01-01",
        "tenure": "10",
        "installment_num": "6",
        "loan_amt": "10000",
        "due_amt": "1000",
        "paid_amt": "1000",
        "overdue_amt": "0",
        "balance": "4000",
        "snapshot_date": "2023-07-01",
    } | changes


def attribute(**changes: str | None) -> dict:
    """Build a raw attribute row that passes cleaning."""
    return {
        "customer_id": "C1",
        "name": "Made Up",
        "age": "34",
        "ssn": "000-00-0000",
        "occupation": "Cook",
        "snapshot_date": "2023-01-01",
    } | changes


def financial(**changes: str | None) -> dict:
    """Build a raw financial row that passes cleaning."""
    non_numeric_fields = {
        "customer_id": "C1",
        "type_of_loan": "Car, and Study",
        "credit_mix": "Good",
        "credit_history_age": "10 Years and 9 Months",
        "payment_of_min_amount": "Yes",
        "payment_behaviour": "Steady",
        "snapshot_date": "2023-01-01",
    }
    return dict.fromkeys(schemas.FINANCIAL_COLUMNS, "3") | non_numeric_fields | changes


def click(**changes: str | None) -> dict:
    """Build a raw clickstream row with every measure set to 1."""
    keys = {"customer_id": "C1", "snapshot_date": "2023-01-01"}
    return dict.fromkeys(schemas.CLICKSTREAM_TYPES, "1") | keys | changes


def make_string_df(
    spark: SparkSession, rows: Sequence[dict], columns: Iterable[str] | None = None
) -> DataFrame:
    """Create a DataFrame of string columns from ``rows``."""
    columns = list(columns or rows[0])
    schema = schemas.to_ddl(dict.fromkeys(columns, "string"))
    return create_local_df(
        spark, ([row[name] for name in columns] for row in rows), schema
    )


def write_csv_file(
    path: Path, rows: Sequence[dict], columns: Iterable[str] | None = None
) -> None:
    """Write ``rows`` to a single CSV file without using Spark."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(
            file, list(columns or rows[0]), extrasaction="ignore", lineterminator="\n"
        )
        writer.writeheader()
        writer.writerows(rows)


@contextmanager
def split_into(spark: SparkSession, split_bytes: int) -> Iterator[SparkSession]:
    """Temporarily limit Spark's input split size to ``split_bytes``."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        yield spark
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def apply(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    texts: Iterable[str | None],
) -> dict:
    """Map each input string to its ``column_fn`` result, evaluated in executor tasks as it is for stored data."""
    df = create_local_df(spark, ([text] for text in texts), "text string").repartition(
        1
    )
    return dict(df.select("text", column_fn(col("text"))).collect())


def row_multiset(df: DataFrame) -> Counter:
    """Count the occurrences of each row, for order-independent comparison."""
    return Counter(map(tuple, df.collect()))


def get_parquet_mtimes(folder: str | Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file under a folder, to detect which files a job changed."""
    return {file: file.stat().st_mtime_ns for file in Path(folder).rglob("*.parquet")}


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
