"""Tests for categorical encoding, clickstream aggregation and the feature join."""

from datetime import date

import pytest
from pyspark.ml.feature import StringIndexer

from creditmart import schemas
from creditmart.operators.cleaning import (
    clean_attributes,
    clean_clickstream,
    clean_financials,
)
from creditmart.operators.encoding import (
    MAX_INLINE_VALUE_BYTES,
    Encoder,
    fit_vocabulary,
)
from creditmart.operators.features import (
    assemble_features,
    fit_feature_vocabulary,
    sum_measures,
    trailing_sums,
)
from creditmart.session import create_local_df
from tests.builders import (
    attribute,
    row_multiset,
    click,
    financial,
    get_physical_plan,
    make_string_df,
)

TRAINING_CATEGORIES = ["c"] * 3 + ["a", "b", "Z"] * 2 + [None] * 4


def values(spark, categories):
    return create_local_df(
        spark,
        ((category, category) for category in categories),
        "text string, kind string",
    )


@pytest.mark.parametrize("listed_values", [3, 4], ids=["joined", "listed"])
def test_encodes_by_descending_frequency_with_shared_code_for_null_and_unseen(
    spark, listed_values
):
    encoder = Encoder(
        fit_vocabulary(values(spark, TRAINING_CATEGORIES), ["kind"]), listed_values
    )
    encoded_df = encoder.encode(
        values(spark, ["c", "Z", "a", "b", None, "new", "c "]),
        ["kind"],
        unseen_count="unseen",
    )
    assert encoded_df.columns == ["text", "kind", "unseen"]
    known_rows = {("c", 0, 0), ("Z", 1, 0), ("a", 2, 0), ("b", 3, 0)}
    assert set(row_multiset(encoded_df)) == known_rows | {
        (None, 4, 0),
        ("new", 4, 1),
        ("c ", 4, 1),
    }


def test_encoding_matches_spark_string_indexer(spark):
    df = values(spark, TRAINING_CATEGORIES)
    indexed_df = (
        StringIndexer(inputCol="kind", outputCol="code", handleInvalid="keep")
        .fit(df)
        .transform(df)
    )
    assert row_multiset(
        Encoder(fit_vocabulary(df, ["kind"])).encode(df, ["kind"])
    ) == row_multiset(indexed_df.select("text", "code"))


def test_empty_vocabulary_encodes_to_zero(spark):
    encoder = Encoder(fit_vocabulary(values(spark, [None]), ["kind"]))
    assert row_multiset(encoder.encode(values(spark, ["x", None]), ["kind"])) == {
        ("x", 0): 1,
        (None, 0): 1,
    }


def test_vocabulary_is_inlined_only_within_size_limits(spark):
    df = spark.range(10).selectExpr("cast(id as string) as kind")
    vocabulary = fit_vocabulary(df, ["kind"])
    assert "Join" not in get_physical_plan(
        Encoder(vocabulary, listed_values=10).encode(df, ["kind"])
    )
    assert "Join" in get_physical_plan(
        Encoder(vocabulary, listed_values=9).encode(df, ["kind"])
    )

    long_values_df = values(
        spark, ["x" * MAX_INLINE_VALUE_BYTES + suffix for suffix in "aab"]
    )
    encoded_df = Encoder(fit_vocabulary(long_values_df, ["kind"])).encode(
        long_values_df, ["kind"]
    )
    assert "Join" in get_physical_plan(encoded_df)
    assert row_multiset(encoded_df.select("kind")) == {(0,): 2, (1,): 1}


def test_sums_only_int_columns_without_overflow(spark):
    rows = [
        ("a", 2**31 - 1, None, 1, 1.0),
        ("a", None, None, 1, 1.0),
        ("a", 2, None, 1, 1.0),
    ]
    sums_df = sum_measures(
        create_local_df(
            spark, rows, "customer_id string, x int, y int, wide bigint, ratio float"
        )
    )
    assert sums_df.first().asDict() == {"customer_id": "a", "x": 2**31 + 1, "y": None}


def test_trailing_sums_span_calendar_months_not_rows(spark):
    values_by_date = {
        date(2023, 11, 30): 1,
        date(2024, 1, 1): 10,
        date(2024, 1, 20): 100,
        date(2024, 2, 1): 1000,
        None: 5,
    }
    rows = [("a", x, snapshot_date) for snapshot_date, x in values_by_date.items()]
    clicks_df = create_local_df(
        spark, rows, "customer_id string, x int, snapshot_date date"
    )
    assert set(row_multiset(trailing_sums(clicks_df).drop("customer_id"))) == {
        (date(2023, 11, 1), 1, 1),
        (date(2024, 1, 1), 3, 111),
        (date(2024, 2, 1), 3, 1110),
    }


def test_feature_join_keeps_all_customers_and_fans_out_on_duplicate_keys(spark):
    financials_df = clean_financials(
        make_string_df(
            spark, [financial(customer_id=key) for key in ("A", "B", "B", None)]
        )
    )
    attributes_df = clean_attributes(
        make_string_df(
            spark, [attribute(customer_id=key) for key in ("B", "B", "C", None)]
        )
    )
    clicks_df = clean_clickstream(
        make_string_df(spark, [click(customer_id=key) for key in ("C", "D")])
    )
    features_df = assemble_features(
        Encoder(fit_feature_vocabulary(financials_df, attributes_df)),
        financials_df,
        attributes_df,
        clicks_df,
    )

    assert features_df.columns == ["customer_id", "snapshot_date", *schemas.FEATURES]
    snapshot_date = date(2023, 1, 1)
    assert row_multiset(
        features_df.select(
            "customer_id", "snapshot_date", "credit_mix", "occupation", "fe_1"
        )
    ) == {
        ("A", snapshot_date, 0, None, None): 1,
        ("B", snapshot_date, 0, 0, None): 4,
        ("C", None, None, 0, 1): 1,
        ("D", None, None, None, 1): 1,
        (None, snapshot_date, 0, None, None): 1,
        (None, None, None, 0, None): 1,
    }
