"""Tests for scalar functions against hand-computed values, with ANSI mode on and off. Dirty inputs are synthetic."""

from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from creditmart.functions import repair
from creditmart.functions.delinquency import LabelDefinition, dpd_bucket
from creditmart.functions.months import month_spine, months_between
from creditmart.functions.text import read_date, read_float, read_int
from creditmart.operators.loans import filter_to_months, label_loans, clean_loans
from creditmart.session import create_local_df
from tests.builders import apply, make_loan, make_string_df


def f32(number: float) -> float:
    return float(np.float32(number))


def make_null_cases(*texts: str) -> dict:
    return dict.fromkeys((None, "", *texts))


CASES = {
    read_int: {
        "12": 12,
        " +7\t": 7,
        "-6.7": -6,
        "5.": 5,
        "007": 7,
        "-2147483648": -(2**31),
    }
    | make_null_cases("-", "--1", "1-2", "1-")
    | make_null_cases(
        "1e3", "12_", ".5", "2147483648", "n/a", " ", "４", "\x015", "1.2.3", "5 "
    ),
    read_float: {
        "1.5": 1.5,
        " -.5 ": -0.5,
        "5.": 5.0,
        "1E2": 100.0,
        "0.1": f32(0.1),
        "16777217": 16777216.0,
    }
    | make_null_cases(
        "1,250.00",
        "12.50_",
        "NaN",
        "Infinity",
        "1e39",
        "9" * 39,
        "5f",
        "0x1p3",
        "-",
        ".",
    ),
    read_date: dict.fromkeys(
        ["2024-03-01", "2024-3-1", " 2024-03-01\n"], date(2024, 3, 1)
    )
    | dict.fromkeys(["2024-03-01T10", "2024-03-01 x"], date(2024, 3, 1))
    | make_null_cases(
        "01/03/2024",
        "2024-02-30",
        "2024-03",
        "2024",
        "0000-01-01",
        "2024-03-01x",
        "24-03-01",
        "+2024-03-01",
    ),
    repair.whole_amount: {
        "52312.68_": 52313,
        "2.5": 3,
        "-10.5": -11,
        "16777217": 16777216,
        "9 p.a.": 9,
        "1e20": 2**31,
    }
    | make_null_cases("_100", "1,000", "none", "1e39"),
    repair.unsigned_count: {
        "4_": 4,
        "-1": 1,
        "10.4": 10,
        "10.5": 11,
        "1e3": 13,
        "4.0": 4,
    }
    | make_null_cases("1.2.3", "_", ".", "9" * 12),
    repair.unsigned_amount: {
        "__10000__": 10000,
        "-3.25": 3.25,
        "12.346": f32(12.35),
        ".5": 5,
        "0.125": f32(0.13),
    }
    | {"2.675": f32(2.67), "$ 1e2": 100}
    | make_null_cases("_", "1,000.5", "1e39"),
    repair.digits_only: {"34_": 34, "-25": 25, "2.5": 25, "23.0": 230, "0": 0}
    | make_null_cases("abc", "４２", "9" * 11),
    repair.duration_days: {
        "10 Years and 9 Months": 3920,
        "1 YEAR": 365,
        "7months": 210,
        "1.5 years": 1825,
    }
    | {
        "2 Months, 1 Years": 425,
        "3 yrs": 0,
        "NA": 0,
        None: 0,
        "99999999 years": 2**31 - 1,
    },
    repair.category: {"Good": "Good", "good ": "good "}
    | dict.fromkeys([None, "_", "9a", " a", "Élevé"], "Unknown"),
    repair.present_category: {"Good": "Good", "_": "Unknown", None: None},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_string_parsing_and_cleaning(either_mode, function):
    assert apply(either_mode, function, CASES[function]) == CASES[function]


def test_parsers_run_in_linear_time_on_long_invalid_input(spark):
    invalid_inputs = ["1" * 200_000 + "x", "x" * 200_000 + "1x1", " " * 200_000 + "x"]
    for function in (
        read_int,
        read_float,
        read_date,
        repair.whole_amount,
        repair.unsigned_amount,
    ):
        assert set(apply(spark, function, invalid_inputs).values()) == {None}
    assert set(apply(spark, repair.duration_days, invalid_inputs).values()) == {0}


@given(
    st.lists(st.floats(width=32, allow_nan=False, allow_infinity=False), min_size=50),
    st.integers(0, 6),
)
def test_rounds_exact_value_half_away_from_zero(spark, numbers, scale):
    numbers += [f32(eighths / 8) for eighths in range(-40, 40)] + [
        f32(thousandths / 1000) for thousandths in range(5, 3000, 10)
    ]
    df = create_local_df(spark, ([number] for number in numbers), "number float")
    for number, actual in df.select(
        "number", repair.round_half_up(F.col("number"), scale).cast("float")
    ).collect():
        expected = Decimal(number).quantize(
            Decimal(10) ** -scale, ROUND_HALF_UP, Context(prec=60)
        )
        assert actual == f32(float(expected)), number


# Inputs: snapshot_date, due_amt, overdue_amt. Expected: installments_missed, first_missed_date, dpd, label.
DELINQUENCY_CASES = {
    "up to date": ("2023-07-01", "1000", "0", 0, None, 0, 0),
    "at the threshold": ("2023-07-01", "1000", "1000", 1, date(2023, 6, 1), 30, 1),
    "part of an installment": ("2023-08-01", "1000", "1", 1, date(2023, 7, 1), 31, 1),
    "February is short": ("2023-03-01", "1000", "1000", 1, date(2023, 2, 1), 28, 0),
    "leap February": ("2024-03-01", "1000", "1000", 1, date(2024, 2, 1), 29, 0),
    "across a year end": ("2024-02-01", "1000", "2500", 3, date(2023, 11, 1), 92, 1),
    "nothing due": ("2023-07-01", "0", "0", 0, None, 0, 0),
    "overdue with nothing due": ("2023-07-01", "0", "500", 0, None, None, 0),
    "overdue unknown": ("2023-07-01", "1000", None, 0, None, 0, 0),
    "paid ahead": ("2023-07-01", "1000", "-1500", -1, None, 0, 0),
    "ratio of floats just above 3": (
        "2023-07-01",
        "0.1",
        "0.3",
        4,
        date(2023, 3, 1),
        122,
        1,
    ),
    "back to the first day": (
        "2023-07-01",
        "1",
        "24270",
        24270,
        date.min,
        date(2023, 7, 1).toordinal() - 1,
        1,
    ),
    "beyond the calendar": (
        "2023-07-01",
        "1",
        "24271",
        24271,
        None,
        date(2023, 7, 1).toordinal() + 30,
        1,
    ),
    "beyond an int": ("2023-07-01", "1e-20", "1e20", 2**31 - 1, None, 2**31 - 1, 1),
}


def test_delinquency_and_label(either_mode):
    rows = [
        make_loan(
            loan_id=name, snapshot_date=snapshot_date, due_amt=due, overdue_amt=overdue
        )
        for name, (snapshot_date, due, overdue, *_) in DELINQUENCY_CASES.items()
    ]
    silver_df = clean_loans(
        filter_to_months(
            make_string_df(either_mode, rows),
            months_between("2023-01-01", "2024-12-01"),
        )
    )
    labels = {row.loan_id: row.label for row in label_loans(silver_df).collect()}
    actual = {
        row.loan_id: (
            row.installments_missed,
            row.first_missed_date,
            row.dpd,
            labels[row.loan_id],
        )
        for row in silver_df.collect()
    }
    assert actual == {name: case[3:] for name, case in DELINQUENCY_CASES.items()}


def test_bucket_bounds_are_inclusive(spark):
    expected = {
        "0": "current",
        "1": "1-29",
        "29": "1-29",
        "30": "30-59",
        "89": "60-89",
        "90": "90+",
        None: "unknown",
    }
    assert apply(spark, lambda col: dpd_bucket(col.cast("int")), expected) == expected


def test_label_definition_resolves_by_name():
    assert LabelDefinition().name == "30dpd_6mob"
    assert LabelDefinition.named("90dpd_12mob") == LabelDefinition(90, 12)
    with pytest.raises(ValueError):
        LabelDefinition.named("late")


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        (
            "2023-11-15",
            "2024-01-20",
            [date(2023, 11, 1), date(2023, 12, 1), date(2024, 1, 1)],
        ),
        ("2023-01-20", "2023-01-10", [date(2023, 1, 1)]),
        ("2024-03-01", "2024-01-01", []),
    ],
)
def test_generates_months_in_date_range(spark, start, end, expected):
    assert months_between(start, end) == expected
    assert (
        spark.range(1)
        .select(month_spine(lit(start).cast("date"), lit(end).cast("date")))
        .first()[0]
        == expected
    )
