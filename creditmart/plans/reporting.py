"""Registry of the named reports that can be computed from a stored datamart."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from creditmart import schemas
from creditmart.functions.delinquency import LabelDefinition
from creditmart.models.logistic import backtest
from creditmart.operators.features import sum_measures, trailing_sums
from creditmart.operators.history import compute_borrower_history
from creditmart.operators.loans import build_loan_panel
from creditmart.plans.datamart import Datamart
from creditmart.plans.gold import read_labelled_features
from creditmart.plans.inspection import summarize_landing, summarize_stores
from creditmart.plans.scoring import latest_boosted
from creditmart.reports import estimates, features, labels, portfolio, quality

BACKTEST_MONTHS = 12


@dataclass(frozen=True)
class ReportInputs:
    """Input tables for the reports, covering all stored months and a single label definition."""

    mart: Datamart
    definition: LabelDefinition
    backtest_months: int = BACKTEST_MONTHS

    @property
    def dpd(self) -> int:
        """The days-past-due threshold for a default."""
        return self.definition.dpd

    @property
    def months(self) -> list[date]:
        """The stored months, in chronological order."""
        if months := self.mart.silver_loans.months():
            return months
        raise LookupError(f"{self.mart.root} holds no loans yet")

    @property
    def loans(self) -> DataFrame:
        """The silver loans table."""
        return self.mart.silver_loans.read()

    @property
    def labels(self) -> DataFrame:
        """The labels for the selected label definition."""
        return self.mart.label_store.read().where(
            col("label_def") == self.definition.name
        )

    @property
    def labelled(self) -> DataFrame:
        """The labels joined to their features."""
        return read_labelled_features(self.mart, self.definition)

    @property
    def financials(self) -> DataFrame:
        """The silver financials table."""
        return self.mart.features("silver", schemas.FINANCIALS).read()

    @property
    def attributes(self) -> DataFrame:
        """The silver attributes table."""
        return self.mart.features("silver", schemas.ATTRIBUTES).read()

    @property
    def clicks(self) -> DataFrame:
        """The silver clickstream table."""
        return self.mart.features("silver", schemas.CLICKSTREAM).read()


REPORTS: dict[str, Callable[[ReportInputs], DataFrame]] = {
    "loan-panel": lambda inputs: build_loan_panel(inputs.loans),
    "panel-gaps": lambda inputs: portfolio.find_panel_gaps(inputs.loans),
    "balance-breaks": lambda inputs: portfolio.find_balance_mismatches(inputs.loans),
    "vintage-curves": lambda inputs: portfolio.vintage_curves(inputs.loans, inputs.dpd),
    "delinquency-buckets": lambda inputs: portfolio.delinquency_buckets(inputs.loans),
    "roll-rates": lambda inputs: portfolio.roll_rates(inputs.loans, inputs.months[-1]),
    "roll-rate-projection": lambda inputs: portfolio.roll_rate_projection(
        inputs.loans, inputs.months[-1]
    ),
    "latest-status": lambda inputs: portfolio.latest_status(inputs.loans, inputs.dpd),
    "episodes": lambda inputs: portfolio.delinquency_episodes(
        inputs.loans, inputs.months[-1]
    ),
    "borrower-history": lambda inputs: compute_borrower_history(
        inputs.loans, inputs.dpd
    ),
    "customer-exposure": lambda inputs: portfolio.customer_exposure(
        inputs.loans, inputs.dpd
    ),
    "top-overdue": lambda inputs: portfolio.top_overdue_customers(inputs.loans),
    "time-to-default": lambda inputs: portfolio.time_to_default(
        inputs.loans, inputs.months[0], inputs.dpd
    ),
    "distinct-borrowers": lambda inputs: estimates.distinct_borrowers(
        inputs.loans, inputs.dpd
    ),
    "duplicate-loans": lambda inputs: quality.find_duplicate_keys(
        inputs.loans, "loan_id", "snapshot_date"
    ),
    "label-definitions": lambda inputs: labels.compare_definitions(inputs.loans),
    "default-rate-by-month": lambda inputs: labels.default_rate_by_month(
        inputs.labels, inputs.months
    ),
    "default-rate-by-category": lambda inputs: labels.default_rate_by_category(
        inputs.labelled, inputs.mart.vocabulary.read()
    ),
    "default-rate-by-income": lambda inputs: labels.default_rate_by_income_decile(
        inputs.labelled
    ),
    "feature-correlation": lambda inputs: labels.feature_correlation(inputs.labelled),
    "information-value": lambda inputs: labels.information_value(inputs.labelled),
    "feature-timing": lambda inputs: labels.feature_leakage_by_month(
        inputs.loans, inputs.financials, inputs.clicks, inputs.definition.mob
    ),
    "feature-profile": lambda inputs: features.profile_features(
        inputs.mart.feature_store.read()
    ),
    "source-coverage": lambda inputs: features.source_coverage(
        inputs.financials, inputs.attributes, inputs.clicks, inputs.labels
    ),
    "financial-quantiles": lambda inputs: estimates.estimate_quantiles(
        inputs.financials
    ),
    "financial-stability": lambda inputs: features.population_stability_index(
        inputs.financials, inputs.months[-1].year - 1, inputs.months[-1].year
    ),
    "landing-outcomes": lambda inputs: summarize_landing(inputs.mart),
    "store-figures": lambda inputs: summarize_stores(inputs.mart),
    "click-sums": lambda inputs: sum_measures(inputs.clicks),
    "click-trailing-sums": lambda inputs: trailing_sums(inputs.clicks),
    "backtest": lambda inputs: backtest(
        inputs.labelled, inputs.months[-inputs.backtest_months :]
    ),
    "score-reasons": lambda inputs: latest_boosted(inputs.mart)
    .reasons(inputs.labelled)
    .drop(*schemas.FEATURES),
}


def publish(
    mart: Datamart,
    name: str,
    definition: LabelDefinition = LabelDefinition(),
    backtest_months: int = BACKTEST_MONTHS,
) -> DataFrame:
    """Compute a report from ``REPORTS``, overwrite its table, and return the stored result."""
    table = mart.table("reports", name)
    table.replace(
        REPORTS[name](ReportInputs(mart.as_published(), definition, backtest_months))
    )
    return table.read()
