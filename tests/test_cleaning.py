"""Tests for schema enforcement and the table cleaners. The dirty values are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from creditmart import schemas
from creditmart.functions.repair import digits_only
from creditmart.operators import cleaning
from creditmart.operators.columns import (
    MissingColumnsError,
    as_text,
    conform_types,
    zero_fill,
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


def test_conform_types_casts_listed_columns_in_place_and_preserves_others(spark):
    df = create_local_df(
        spark,
        [("x", "3.7", 2.9, "0.10")],
        "note string, count string, ratio double, price string",
    )
    typed_df = conform_types(
        df, {"count": "int", "ratio": "int", "price": "decimal(5,2)"}
    )
    assert tuple(typed_df.first()) == ("x", 3, 2, Decimal("0.10"))


def test_zero_fill_skips_string_and_date_columns(spark):
    df = create_local_df(
        spark,
        [(None, None, None, float("nan"))],
        "id string, day date, count int, amount float",
    )
    assert tuple(zero_fill(df).first()) == (None, None, 0, 0.0)


def test_as_text_matches_csv_representation(spark):
    df = create_local_df(
        spark, [("", 7, date(2024, 3, 1))], "`Customer.ID` string, Age int, day date"
    )
    assert as_text(df).first().asDict() == {
        "customer.id": None,
        "age": "7",
        "day": "2024-03-01",
    }


@pytest.mark.parametrize(
    ("table", "row", "column"),
    [
        (schemas.ATTRIBUTES, attribute(), "occupation"),
        (schemas.FINANCIALS, financial(), "monthly_balance"),
        (schemas.CLICKSTREAM, click(), "fe_20"),
    ],
)
def test_cleaner_fails_on_missing_column(spark, table, row, column):
    with pytest.raises(
        MissingColumnsError, match=f"{table} lacks the columns {column}"
    ):
        cleaning.CLEANERS[table](make_string_df(spark, [row]).drop(column))


def test_clean_attributes_drops_pii_and_preserves_unknown_columns(either_mode):
    rows = [
        attribute(age=age, branch="north")
        for age in ("0", "130", "131", "23.0", "abc", None)
    ]
    cleaned_df = cleaning.clean_attributes(
        make_string_df(either_mode, rows, reversed(rows[0]))
    )
    assert cleaned_df.columns == [
        "customer_id",
        "age",
        "occupation",
        "snapshot_date",
        "branch",
    ]
    assert sorted(row.age for row in cleaned_df.collect()) == [0, 130]


def test_credit_limit_change_is_rounded_before_truncation(either_mode):
    expected = {"11.77": 11, "11.999": 12, "-6.5": 6, "1e30": 2**31 - 1}
    rows = [
        financial(customer_id=value, changed_credit_limit=value) for value in expected
    ]
    cleaned_df = cleaning.clean_financials(make_string_df(either_mode, rows))
    assert (
        dict(cleaned_df.select("customer_id", "changed_credit_limit").collect())
        == expected
    )


def test_count_columns_are_valid_up_to_upper_bound(spark):
    rows = [
        financial(customer_id=f"{column} {excess}", **{column: str(bound + excess)})
        for column, bound in schemas.COUNT_BOUNDS.items()
        for excess in (0.4, 0.5)
    ]
    valid_ids = {
        row.customer_id
        for row in cleaning.clean_financials(make_string_df(spark, rows)).collect()
    }
    assert valid_ids == {f"{column} 0.4" for column in schemas.COUNT_BOUNDS}


def test_each_row_is_valid_or_rejected_with_all_failed_columns(either_mode):
    rows = [
        financial(customer_id="fine", annual_income="_1", credit_mix="_"),
        financial(customer_id="one", num_of_loan="-100"),
        financial(
            customer_id="three",
            outstanding_debt="n/a",
            credit_mix=None,
            interest_rate=None,
        ),
    ]
    raw_df = make_string_df(either_mode, rows)
    assert row_multiset(
        cleaning.clean_financials(raw_df).select("customer_id", "annual_income")
    ) == {("fine", None): 1}
    rejected_by_id = {
        row.customer_id: row
        for row in cleaning.get_rejected_rows(
            raw_df, cleaning.FINANCIAL_RULES
        ).collect()
    }
    assert {key: row.failed_columns for key, row in rejected_by_id.items()} == {
        "one": ["num_of_loan"],
        "three": ["credit_mix", "interest_rate", "outstanding_debt"],
    }
    assert rejected_by_id["one"].num_of_loan == "-100"


def test_rejected_attributes_exclude_pii_columns(spark):
    rejected_df = cleaning.get_rejected_rows(
        make_string_df(spark, [attribute(age="x")]), cleaning.ATTRIBUTE_RULES
    )
    assert rejected_df.count() == 1
    assert not set(rejected_df.columns) & set(schemas.PII_COLUMNS)


def test_cleaning_rules_can_be_overridden(spark):
    rules = cleaning.ATTRIBUTE_RULES | {
        "age": cleaning.CleaningRule(digits_only, cleaning.at_most(30))
    }
    raw_df = make_string_df(spark, [attribute(age="30"), attribute(age="31")])
    assert [row.age for row in cleaning.clean_attributes(raw_df, rules).collect()] == [
        30
    ]


@pytest.mark.parametrize("table", cleaning.CLEANERS)
def test_cleaner_plan_has_no_shuffle_or_python_udf(spark, data_dir, table):
    plan = get_physical_plan(
        cleaning.CLEANERS[table](
            spark.read.parquet(str(data_dir / "sf0.001" / f"{table}.parquet"))
        )
    )
    assert "Exchange" not in plan and "Python" not in plan
