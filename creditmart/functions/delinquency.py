"""Loan delinquency metrics and credit-default label definitions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    ceil,
    coalesce,
    datediff,
    floor,
    lit,
    try_divide,
    when,
)

from creditmart.functions.months import month_number
from creditmart.functions.repair import saturated_int

DEFAULT_DPD = 30
DEFAULT_MOB = 6

# The Gregorian calendar repeats every 400 years.
_CYCLE_MONTHS, _CYCLE_DAYS = 4800, 146_097

# Inclusive upper bound of each days-past-due bucket. Higher values map to "90+" and null maps to "unknown".
BUCKET_BOUNDS = {"current": 0, "1-29": 29, "30-59": 59, "60-89": 89}
BUCKETS = (*BUCKET_BOUNDS, "90+", "unknown")


@dataclass(frozen=True)
class LabelDefinition:
    """A loan is in default if it is at least ``dpd`` days past due at exactly ``mob`` months on book."""

    dpd: int = DEFAULT_DPD
    mob: int = DEFAULT_MOB

    @property
    def name(self) -> str:
        """The identifier stored with this definition's labels, such as ``30dpd_6mob``."""
        return f"{self.dpd}dpd_{self.mob}mob"

    @classmethod
    def named(cls, name: str) -> "LabelDefinition":
        """Parse a label definition from its :attr:`name`."""
        if match := re.fullmatch(r"(-?\d+)dpd_(-?\d+)mob", name):
            return cls(*map(int, match.groups()))
        raise ValueError(f"{name!r} names no label definition")


def months_on_book(installment_num: Column) -> Column:
    """Return the loan age in months, taken from the installment number rather than derived from dates."""
    return installment_num.try_cast("int")


def installments_missed(overdue_amount: Column, due_amount: Column) -> Column:
    """Return the number of installments in arrears, rounded up; 0 if nothing is due."""
    return saturated_int(
        ceil(coalesce(try_divide(overdue_amount, due_amount), lit(0.0)))
    )


def first_missed_date(snapshot_date: Column, missed_count: Column) -> Column:
    """Return the due date of the oldest unpaid installment; null if none was missed or the date is before year 1."""
    return when(
        (missed_count > 0) & (missed_count <= month_number(snapshot_date) - 12),
        add_months(snapshot_date, -missed_count),
    )


def days_past_due(
    snapshot_date: Column, missed_count: Column, overdue_amount: Column
) -> Column:
    """Return calendar days since the first missed payment: 0 if not overdue, null if overdue with none missed.

    A tiny due amount can push that date outside the supported range, so full 400-year cycles are counted separately.
    """
    remainder_days = datediff(
        snapshot_date, add_months(snapshot_date, -(missed_count % _CYCLE_MONTHS))
    )
    days = saturated_int(
        floor(missed_count / _CYCLE_MONTHS) * _CYCLE_DAYS + remainder_days
    )
    return when(
        overdue_amount > 0, when((missed_count > 0) & snapshot_date.isNotNull(), days)
    ).otherwise(0)


def default_flag(dpd: Column, threshold: int = DEFAULT_DPD) -> Column:
    """Return 1 if ``dpd`` is at least ``threshold``, or 0 if it is lower or null."""
    return when(dpd >= threshold, 1).otherwise(0)


def dpd_bucket(dpd: Column) -> Column:
    """Map days past due to a delinquency bucket in ``BUCKETS``."""
    bucket = when(dpd.isNull(), "unknown")
    for name, upper_bound in BUCKET_BOUNDS.items():
        bucket = bucket.when(dpd <= upper_bound, name)
    return bucket.otherwise("90+")
