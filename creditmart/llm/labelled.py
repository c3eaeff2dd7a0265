"""Sampling and fold assignment for labelled classifier training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from creditmart.scratch import materialize

MAX_TRAINING_ROWS = 10_000


def assign_fold(id_col: str, n_folds: int) -> Column:
    """Return a fold index below ``n_folds``. It depends only on the id, so it is stable across runs and engines."""
    return crc32(col(id_col).cast("string").cast("binary")) % n_folds


def sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Sample at most ``max_rows`` labelled documents by id hash, returning doc_id, an integer label and text.

    Only the sampled ids are broadcast, so the texts are scanned once and those outside the sample are never shuffled.
    Null ids and null labels are dropped. Duplicate ids are reduced to one row with the maximum label and text.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).dropna()
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels, _ = materialize(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
