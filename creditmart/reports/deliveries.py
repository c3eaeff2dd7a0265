"""Checks on delivered files. ``sources_df`` is the output of :func:`creditmart.operators.deliveries.parse_source_files`."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_sort,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode_outer,
    get,
    inline,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from creditmart.functions.delimited import field_value, split_fields
from creditmart.functions.text import DECIMAL, read_date
from creditmart.operators.deliveries import (
    column_names,
    is_chunked,
    missing_columns,
    header_index,
    records_before,
)
from creditmart.schemas import SOURCE_COLUMNS

# The three numeric types are ordered from narrowest to widest.
_CANDIDATE_TYPES = ("int", "bigint", "double", "date", "string")


def table_inventory(sources_df: DataFrame) -> DataFrame:
    """Count the files, records and distinct header names for each delivered table."""
    headers_df = sources_df.select(
        "table_name",
        size("records").alias("records"),
        (records_before(sources_df) == 0).alias("opens_file"),
        posexplode_outer("header").alias("position", "name"),
    )
    is_first_column = coalesce("position", lit(0)) == 0
    return headers_df.groupBy("table_name").agg(
        count_if(is_first_column & col("opens_file")).alias("file_count"),
        F.sum(when(is_first_column, col("records"))).alias("record_count"),
        count_distinct("name").cast("int").alias("column_count"),
    )


def count_malformed_records(quarantined_df: DataFrame) -> DataFrame:
    """Count quarantined records and affected files by table, delivery and problem."""
    return quarantined_df.groupBy("table_name", "delivery", "problem").agg(
        count("*").alias("record_count"),
        count_distinct("file_path").alias("file_count"),
    )


def header_check(
    sources_df: DataFrame, expected: Mapping[str, Sequence[str]] = SOURCE_COLUMNS
) -> DataFrame:
    """Report missing columns, extra columns and the malformed record count for each file of a known table.

    A file is ``accepted`` if no column is missing.
    """

    def join_names(names: Column) -> Column:
        return when(size(names) > 0, array_join(names, ","))

    columns_by_table = create_map(
        *(
            lit(item)
            for name, columns in expected.items()
            for item in (name, list(columns))
        )
    )
    header = col("header")
    expected_columns = columns_by_table[col("table_name")]
    malformed_records = F.filter(
        "records", lambda record: size(split_fields(record)) != size(header)
    )
    checks_df = sources_df.where(col("table_name").isin(list(expected))).select(
        "file_path",
        "table_name",
        join_names(missing_columns(header, expected_columns)).alias("missing_columns"),
        join_names(
            array_sort(array_except(column_names(header), expected_columns))
        ).alias("extra_columns"),
        size("records").cast("bigint").alias("record_count"),
        size(malformed_records).cast("bigint").alias("malformed_count"),
        (size(missing_columns(header, expected_columns)) == 0).alias("accepted"),
    )
    if not is_chunked(sources_df):
        return checks_df
    count_columns = ("record_count", "malformed_count")
    grouped_by_file = checks_df.groupBy(
        *(name for name in checks_df.columns if name not in count_columns)
    )
    return grouped_by_file.agg(
        *(F.sum(name).alias(name) for name in count_columns)
    ).select(*checks_df.columns)


def _infer_type_index(value: Column) -> Column:
    """Return the index of the first type in ``_CANDIDATE_TYPES`` that fits the value, or null for null input."""
    bigint_value = value.try_cast("bigint")
    integer_type_index = (
        when(bigint_value.between(-(2**31), 2**31 - 1), _CANDIDATE_TYPES.index("int"))
        .when(bigint_value.isNotNull(), _CANDIDATE_TYPES.index("bigint"))
        .otherwise(_CANDIDATE_TYPES.index("double"))
    )
    return (
        when(value.rlike(r"^[+-]?[0-9]++\z"), integer_type_index)
        .when(value.rlike(rf"^{DECIMAL}\z"), _CANDIDATE_TYPES.index("double"))
        .when(
            value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
            & read_date(value).isNotNull(),
            _CANDIDATE_TYPES.index("date"),
        )
        .when(value.isNotNull(), _CANDIDATE_TYPES.index("string"))
    )


def inferred_types(sources_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values per file and column, showing where dirty data forces a string type."""
    header = col("header")
    columns = transform(
        column_names(header),
        lambda name: struct(
            name.alias("column_name"), header_index(header, name).alias("at")
        ),
    )
    # Use explode_outer to keep the columns of header-only files.
    records_df = sources_df.select(
        "file_path", columns.alias("columns"), "records"
    ).withColumn("record", explode_outer("records"))
    fields_df = records_df.withColumn("fields", split_fields(col("record")))
    cells_df = fields_df.select("file_path", "fields", inline("columns"))
    values_df = cells_df.withColumn("field", get("fields", col("at"))).withColumn(
        "value", field_value(col("field"))
    )
    types_df = values_df.select(
        "file_path", "column_name", _infer_type_index(col("value")).alias("type")
    )

    narrowest, widest = F.min("type"), F.max("type")
    has_compatible_types = (widest <= _CANDIDATE_TYPES.index("double")) | (
        narrowest == widest
    )
    return types_df.groupBy("file_path", "column_name").agg(
        when(has_compatible_types, get(lit(list(_CANDIDATE_TYPES)), widest))
        .otherwise("string")
        .alias("inferred_type"),
        count("type").alias("value_count"),
    )
