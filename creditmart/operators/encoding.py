"""Categorical encoding with a frequency-ordered vocabulary that is stored as a table and applied without refitting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    asc,
    coalesce,
    col,
    count,
    desc,
    lit,
    nullif,
    octet_length,
    when,
)

from creditmart.operators.columns import column_named, drop_null_rows, unpivot_columns
from creditmart.operators.joins import salted_join
from creditmart.operators.ranking import with_running_total

VOCABULARY_TYPES = {
    "column_name": "string",
    "value": "string",
    "code": "int",
    "frequency": "bigint",
}

# A column's vocabulary is inlined in the query plan if it is within both limits; otherwise it is joined.
MAX_INLINE_VALUES = 250
MAX_INLINE_VALUE_BYTES = 1000


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the ``frequency`` of each non-null ``value`` per ``column_name`` in a single pass."""
    values_df = drop_null_rows(unpivot_columns(df, columns), "value")
    return values_df.groupBy("column_name", "value").agg(count("*").alias("frequency"))


def assign_codes(counts_df: DataFrame) -> DataFrame:
    """Assign zero-based codes to each column's values by descending frequency, breaking ties in code point order."""
    ranked_df = with_running_total(
        counts_df, ["column_name"], [desc("frequency"), asc("value")], lit(1)
    )
    return ranked_df.withColumn("code", col("weight_before").cast("int")).select(
        *VOCABULARY_TYPES
    )


def fit_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fit a vocabulary on the given columns, returning ``column_name``, ``value``, ``code`` and ``frequency``."""
    return assign_codes(value_counts(df, columns))


class Encoder:
    """Encodes categorical values using a fixed, previously fitted vocabulary.

    Null and unseen values both map to the column's highest code plus one.
    """

    def __init__(
        self, vocabulary: DataFrame, listed_values: int = MAX_INLINE_VALUES
    ) -> None:
        self._vocabulary = vocabulary
        inline_value = when(
            octet_length("value") <= MAX_INLINE_VALUE_BYTES, col("value")
        )
        top_values_df = vocabulary.where(col("code") <= listed_values).select(
            "column_name", "code", inline_value
        )
        self._listed: dict[str, list[str]] = {}
        self._too_large: set[str] = set()
        for column, code, value in sorted(
            top_values_df.collect(), key=lambda row: row.code
        ):
            self._listed.setdefault(column, []).append(value)
            if code == listed_values or value is None:
                self._too_large.add(column)

    def encode(
        self, df: DataFrame, columns: Sequence[str], unseen_count: str | None = None
    ) -> DataFrame:
        """Replace the values in ``columns`` with their codes, keeping every row.

        If ``unseen_count`` is given, add a column of that name with each row's count of non-null
        out-of-vocabulary values.
        """
        output_cols = [*df.columns, *([unseen_count] if unseen_count else [])]
        encoded_cols, n_unseen = {}, lit(0)
        for column in columns:
            lookup_fn = self._join if column in self._too_large else self._search
            df, code, vocab_size = lookup_fn(df, column)
            encoded_cols[column] = coalesce(code, lit(vocab_size))
            n_unseen += (col(column).isNotNull() & code.isNull()).cast("int")
        if unseen_count:
            encoded_cols[unseen_count] = n_unseen
        return df.withColumns(encoded_cols).select(*map(column_named, output_cols))

    def _search(self, df: DataFrame, column: str) -> tuple[DataFrame, Column, int]:
        """Look up codes in an array literal. Frequent values come first, so the linear search usually ends early."""
        values = self._listed.get(column, [])
        position = array_position(lit(values).cast("array<string>"), col(column))
        return df, nullif(position.cast("int") - 1, lit(-1)), len(values)

    def _join(self, df: DataFrame, column: str) -> tuple[DataFrame, Column, int]:
        vocab_df = self._vocabulary.where(col("column_name") == column)
        lookup_df = vocab_df.select(
            col("value").alias(column), col("code").alias(f"_code_{column}")
        )
        return (
            salted_join([df, lookup_df], [column], "left"),
            col(f"_code_{column}"),
            vocab_df.count(),
        )
