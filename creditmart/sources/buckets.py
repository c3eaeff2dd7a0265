"""Read and write folders bucketed by a key, so that identically bucketed tables join without a shuffle.

Spark keeps bucketing metadata only in its catalog. Each read or write therefore registers the folder as a uniquely
named external table and drops it immediately afterwards, which leaves the files intact.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from creditmart import filesystem


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"creditmart_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class BucketSpec(NamedTuple):
    """Hash bucketing specification: the ``key`` column and the ``number`` of buckets."""

    key: str
    number: int

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by bucket to reduce the number of output files. Spark splits skewed partitions."""
        bucket_id = pmod(F.hash(self.key), lit(self.number))
        return (
            df.withColumn("_bucket", bucket_id)
            .hint("rebalance", "_bucket")
            .drop("_bucket")
        )

    def write(self, df: DataFrame, folder: str) -> None:
        """Overwrite ``folder`` with ``df`` as bucketed Parquet files."""
        writer = df.write.bucketBy(self.number, self.key).sortBy(self.key)
        with _temporary_catalog_table(df.sparkSession) as table_name:
            writer.saveAsTable(
                table_name,
                "parquet",
                "overwrite",
                path=filesystem.qualify_path(df.sparkSession, folder),
            )

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        """Read a folder written by :meth:`write`, with one partition per bucket."""
        with _temporary_catalog_table(spark) as table_name:
            bucket_clause = f"CLUSTERED BY (`{self.key}`) INTO {self.number} BUCKETS"
            params = {"folder": filesystem.qualify_path(spark, folder)}
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_clause} LOCATION :folder",
                params,
            )
            return spark.table(table_name)
