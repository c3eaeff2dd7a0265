"""Clean raw customer tables into silver tables, each in a single pass with no shuffle.

Rules are declarative. Cleaning, the quarantine and the repair audit all share the same rules, so
they always agree on which values are valid.
"""

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_remove, col, concat, size, when

from creditmart import schemas
from creditmart.functions import repair
from creditmart.operators.columns import (
    pushdown_barrier,
    conform_types,
    move_columns_first,
    require_columns,
    filter_without_pushdown,
    within,
)

# With more rules per step, the generated code exceeds the JVM's 8 KB method size limit for JIT compilation.
_RULES_PER_STEP = 7


@dataclass(frozen=True)
class CleaningRule:
    """A repair function for a string column, with an optional check that rejects rows whose repaired value fails it."""

    repair: Callable[[Column], Column]
    accept: Callable[[Column], Column] | None = None


def is_present(value: Column) -> Column:
    """Check that the repaired value is not null."""
    return value.isNotNull()


def at_most(max_value: int) -> Callable[[Column], Column]:
    """Return a predicate that accepts values from 0 to ``max_value``, inclusive."""
    return partial(within, low=0, high=max_value)


ATTRIBUTE_RULES = {
    "age": CleaningRule(repair.digits_only, at_most(schemas.MAX_AGE)),
    "occupation": CleaningRule(repair.category),
}
FINANCIAL_RULES = {
    **dict.fromkeys(schemas.INCOME_COLUMNS, CleaningRule(repair.whole_amount)),
    **{
        name: CleaningRule(repair.unsigned_count, at_most(bound))
        for name, bound in schemas.COUNT_BOUNDS.items()
    },
    **dict.fromkeys(
        schemas.AMOUNT_COLUMNS, CleaningRule(repair.unsigned_amount, is_present)
    ),
    **dict.fromkeys(
        schemas.REQUIRED_CATEGORIES, CleaningRule(repair.present_category, is_present)
    ),
}


def _batch_validation_rules(
    rules: Mapping[str, CleaningRule],
) -> list[dict[str, CleaningRule]]:
    """Split the rules that can reject a row into batches, sorted by column name."""
    validation_rules = [
        (name, rules[name]) for name in sorted(rules) if rules[name].accept
    ]
    return [dict(batch) for batch in batched(validation_rules, _RULES_PER_STEP)]


def apply_rules(raw_df: DataFrame, rules: Mapping[str, CleaningRule]) -> DataFrame:
    """Repair the column values and return the rows that pass every rule."""
    df = require_columns(raw_df, rules)
    for batch in _batch_validation_rules(rules):
        repaired_df = df.withColumns(
            {name: rule.repair(col(name)) for name, rule in batch.items()}
        )
        checks = (rule.accept(col(name)) for name, rule in batch.items())
        df = filter_without_pushdown(repaired_df, reduce(operator.and_, checks))
    return df.withColumns(
        {
            name: rule.repair(col(name))
            for name, rule in rules.items()
            if not rule.accept
        }
    )


def with_failures(raw_df: DataFrame, rules: Mapping[str, CleaningRule]) -> DataFrame:
    """Add ``failed_columns``, a sorted array of all columns that fail validation. Raw values are left unchanged."""
    df = require_columns(raw_df, rules).withColumn(
        "failed_columns", array().cast("array<string>")
    )
    for batch in _batch_validation_rules(rules):
        repaired_cols = {
            f"_repaired_{name}": rule.repair(col(name)) for name, rule in batch.items()
        }
        checks = {
            name: rule.accept(col(f"_repaired_{name}")) for name, rule in batch.items()
        }
        failures = array(
            *(when(is_valid, "").otherwise(name) for name, is_valid in checks.items())
        )
        all_failures = concat("failed_columns", array_remove(failures, ""))
        df = (
            df.withColumns(repaired_cols)
            .withColumn("failed_columns", pushdown_barrier(all_failures))
            .drop(*repaired_cols)
        )
    return df


def get_rejected_rows(
    raw_df: DataFrame, rules: Mapping[str, CleaningRule]
) -> DataFrame:
    """Return the rows that :func:`apply_rules` rejects, annotated by :func:`with_failures` and with PII removed."""
    return (
        with_failures(raw_df, rules)
        .where(size("failed_columns") > 0)
        .drop(*schemas.PII_COLUMNS)
    )


def clean_attributes(
    raw_df: DataFrame, rules: Mapping[str, CleaningRule] = ATTRIBUTE_RULES
) -> DataFrame:
    """Repair and range-check the age, default missing occupations, and drop the name and SSN columns."""
    df = apply_rules(
        require_columns(raw_df, schemas.SILVER_ATTRIBUTE_COLUMNS, schemas.ATTRIBUTES),
        rules,
    )
    df = conform_types(df.drop(*schemas.PII_COLUMNS), {"snapshot_date": "date"})
    return move_columns_first(df, schemas.SILVER_ATTRIBUTE_COLUMNS)


def clean_financials(
    raw_df: DataFrame, rules: Mapping[str, CleaningRule] = FINANCIAL_RULES
) -> DataFrame:
    """Repair numeric columns, drop rows with outliers or missing values, and convert credit history age to days."""
    df = apply_rules(
        require_columns(raw_df, schemas.FINANCIAL_COLUMNS, schemas.FINANCIALS), rules
    )
    limit_change = col("changed_credit_limit")
    df = df.withColumns(
        {
            "changed_credit_limit": when(
                limit_change.isNotNull(), repair.saturated_int(limit_change)
            ),
            "credit_history_age_num": repair.duration_days(col("credit_history_age")),
        }
    )
    df = conform_types(df.drop(*schemas.FREE_TEXT_COLUMNS), {"snapshot_date": "date"})
    return move_columns_first(df, schemas.SILVER_FINANCIAL_COLUMNS)


def clean_clickstream(raw_df: DataFrame) -> DataFrame:
    """Cast the measure and date columns to their target types. No rows are dropped."""
    df = require_columns(raw_df, schemas.CLICKSTREAM_TYPES, schemas.CLICKSTREAM)
    return move_columns_first(
        conform_types(df, schemas.CLICKSTREAM_TYPES), tuple(schemas.CLICKSTREAM_TYPES)
    )


CLEANERS = {
    schemas.ATTRIBUTES: clean_attributes,
    schemas.FINANCIALS: clean_financials,
    schemas.CLICKSTREAM: clean_clickstream,
}
