"""Named audits for a folder of exports. They read the raw data, including rows that no layer retains."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from creditmart import schemas
from creditmart.functions.delinquency import DEFAULT_MOB
from creditmart.operators.columns import conform_types
from creditmart.operators.loans import filter_to_months, clean_loans
from creditmart.reports import estimates, labels, quality
from creditmart.sources.exports import ExportFolder


@dataclass(frozen=True)
class Audit:
    """Data quality checks on a folder of exports, for a backfill of ``months`` with labels at ``mob``."""

    exports: ExportFolder
    months: Sequence[date]
    mob: int = DEFAULT_MOB

    def snapshot_calendar(self) -> DataFrame:
        """Report each month spanned by the loan source, with the rows its snapshot includes and excludes."""
        return quality.snapshot_calendar(self.exports.read(schemas.LOANS), self.months)

    def financial_repairs(self) -> DataFrame:
        """Count the clean, repaired, sign-stripped and unusable values in each numeric financial column."""
        return quality.audit_repairs(self.exports.read(schemas.FINANCIALS))

    def cast_failures(self) -> DataFrame:
        """Report loan and clickstream values that become null when cast."""
        types_by_table = {
            schemas.LOANS: schemas.LOAN_TYPES,
            schemas.CLICKSTREAM: schemas.CLICKSTREAM_TYPES,
        }
        return quality.union_table_reports(
            {
                name: quality.cast_failures(self.exports.read(name), types)
                for name, types in types_by_table.items()
            }
        )

    def id_variants(self) -> DataFrame:
        """Report loan and customer ids that differ from a more frequent id only in case or surrounding whitespace."""
        tables = {name: self.exports.read(name) for name in schemas.SOURCE_COLUMNS}
        loans = quality.id_variants([tables[schemas.LOANS]], "loan_id").withColumn(
            "id_column", lit("loan_id")
        )
        customers = quality.id_variants(tables.values(), "customer_id").withColumn(
            "id_column", lit("customer_id")
        )
        return loans.union(customers)

    def term_conflicts(self) -> DataFrame:
        """Report loans with conflicting customer, start date or tenure values."""
        return quality.term_conflicts(
            conform_types(self.exports.read(schemas.LOANS), schemas.LOAN_TYPES)
        )

    def unlabelled_loans(self) -> DataFrame:
        """Report loans that get no label, with the reason."""
        return labels.unlabelled_loans(
            self.exports.read(schemas.LOANS), self.months, self.mob
        )

    def heavy_customers(self) -> DataFrame:
        """Report customer ids that account for at least 1% of the loan or clickstream rows."""
        names = (schemas.LOANS, schemas.CLICKSTREAM)
        return quality.union_table_reports(
            {name: estimates.heavy_customers(self.exports.read(name)) for name in names}
        )

    def redelivery_diff(self) -> DataFrame:
        """Report what the redelivery would add, remove or change, assuming it contains complete months."""
        original_df, redelivered_df = (
            clean_loans(
                filter_to_months(
                    self.exports.read(name, like=schemas.LOANS), self.months
                )
            )
            for name in (schemas.LOANS, schemas.LOAN_REDELIVERY)
        )
        return quality.redelivery_diff(original_df, redelivered_df)


AUDITS: dict[str, Callable[[Audit], DataFrame]] = {
    "snapshot-calendar": Audit.snapshot_calendar,
    "financial-repairs": Audit.financial_repairs,
    "cast-failures": Audit.cast_failures,
    "id-variants": Audit.id_variants,
    "term-conflicts": Audit.term_conflicts,
    "unlabelled-loans": Audit.unlabelled_loans,
    "heavy-customers": Audit.heavy_customers,
    "redelivery-diff": Audit.redelivery_diff,
}
