"""Command-line interface: ``python -m creditmart COMMAND`` or ``spark-submit creditmart/__main__.py COMMAND``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creditmart import schemas
from creditmart.functions.delinquency import DEFAULT_DPD, DEFAULT_MOB, LabelDefinition
from creditmart.functions.months import months_between
from creditmart.plans import (
    bronze,
    erasure,
    gold,
    inspection,
    repair,
    reporting,
    scoring,
    silver,
    updates,
)
from creditmart.plans.auditing import AUDITS, Audit
from creditmart.plans.backfill import (
    FIRST_MONTH,
    LAST_MONTH,
    BackfillReport,
    run_backfill,
    backfill_deliveries,
    redeliver_features,
)
from creditmart.plans.datamart import Datamart
from creditmart.reports.deliveries import (
    header_check,
    inferred_types,
    count_malformed_records,
    table_inventory,
)
from creditmart.session import run_concurrently, session_builder
from creditmart.sources.exports import FORMATS, ExportFolder, read_delivered_files
from creditmart.sources.store import VersionedStore
from creditmart.streaming import customers, loans
from creditmart.streaming.inbox import FILES_PER_BATCH, read_inbox

_STREAMS = (
    "labels",
    "monthly-totals",
    "watch-list",
    "loan-files",
    "latest-clicks",
    "financials",
)


def _get_export_folder(mart: Datamart, args: argparse.Namespace) -> ExportFolder:
    return ExportFolder(
        mart.spark,
        args.source,
        args.format,
        args.multi_line,
        getattr(args, "max_malformed", 1.0),
    )


def _read_incremental_export(
    mart: Datamart, args: argparse.Namespace, base_table: str
) -> DataFrame:
    return bronze.quarantine_malformed_records(
        mart, _get_export_folder(mart, args), args.table, base_table
    )


def _find_expired_customers(mart: Datamart, args: argparse.Namespace) -> DataFrame:
    return erasure.find_expired_customers(
        map(_get_export_folder(mart, args).read, schemas.SOURCE_COLUMNS), args.cutoff
    )


def _get_label_definition(args: argparse.Namespace) -> LabelDefinition:
    return LabelDefinition(args.dpd, args.mob)


def _get_versioned_store(mart: Datamart, args: argparse.Namespace) -> VersionedStore:
    return mart.feature_versions if args.features else mart.loan_versions


def _save_and_show_summary(mart: Datamart, name: str, summary_df: DataFrame) -> None:
    """Write a summary (one row per table or month) to ROOT/reports and show all of its rows."""
    table = mart.table("reports", name)
    row_count = table.replace(summary_df)
    table.read().orderBy(*summary_df.columns).show(row_count, truncate=False)


def _show_run_report(mart: Datamart, report: BackfillReport) -> None:
    _save_and_show_summary(mart, "stored_rows", report.row_counts)
    if mart.malformed_records.exists():
        _save_and_show_summary(
            mart,
            "malformed_records",
            count_malformed_records(mart.malformed_records.read()),
        )
    report.label_preview.show(truncate=False)


def _backfill(mart: Datamart, args: argparse.Namespace) -> None:
    """Build all layers of the label store and the feature store for a range of months."""
    report = run_backfill(
        mart.spark,
        args.source,
        mart.root,
        args.start,
        args.end,
        args.dpd,
        args.mob,
        source_format=args.format,
        multi_line=args.multi_line,
        max_malformed=args.max_malformed,
        resume=args.resume,
        months_per_step=args.months_per_step,
        buckets=args.buckets,
    )
    _show_run_report(mart, report)


def _backfill_deliveries(mart: Datamart, args: argparse.Namespace) -> None:
    """Run a backfill from the CSV files in branch folders."""
    files_df = read_delivered_files(mart.spark, args.folder)
    _show_run_report(
        mart,
        backfill_deliveries(
            mart,
            files_df,
            months_between(args.start, args.end),
            _get_label_definition(args),
        ),
    )


def _build_labels(mart: Datamart, args: argparse.Namespace) -> None:
    """Build or rebuild the labels for a label definition from the silver loans table."""
    counts = gold.build_labels(
        mart, months_between(args.start, args.end), _get_label_definition(args)
    )
    print(f"stored {sum(counts.values())} labels as {_get_label_definition(args).name}")


def _correct_loans(mart: Datamart, args: argparse.Namespace) -> None:
    """Merge redelivered loan rows into existing monthly snapshots and recompute all their labels in one new version."""
    merge_result = updates.merge_loan_corrections(
        mart,
        _read_incremental_export(mart, args, schemas.LOANS),
        mart.silver_loans.months(),
    )
    print(
        f"rewrote {len(merge_result.months)} months; {merge_result.unplaced_rows} rows are dated on no stored month"
    )


def _list_versions(mart: Datamart, args: argparse.Namespace) -> None:
    """List the retained versions of the loans and labels, or of the customer tables."""
    _save_and_show_summary(
        mart,
        "versions",
        inspection.list_retained_versions(_get_versioned_store(mart, args)),
    )


def _rollback(mart: Datamart, args: argparse.Namespace) -> None:
    """Roll back all layers together to a retained version, without reading the source data."""
    if args.both:
        new_version = gold.roll_back_stores(mart, args.version)
    elif args.features:
        new_version = gold.roll_back_features(mart, args.version)
    else:
        new_version = mart.loan_versions.roll_back(args.version)
    print(f"version {new_version} has the rows of version {args.version}")


def _report_feature_changes(mart: Datamart, args: argparse.Namespace) -> None:
    """Write customers whose features differ between two retained versions to ROOT/reports and show the counts."""
    table = mart.table("reports", "feature_changes")
    table.replace(inspection.feature_store_changes(mart, args.before, args.after))
    table.read().groupBy("change").count().show()


def _expire_versions(mart: Datamart, args: argparse.Namespace) -> None:
    """Expire old versions and list the folders that become safe to delete."""
    for folder in _get_versioned_store(mart, args).expire(args.keep).left:
        print(folder)


def _verify(mart: Datamart, args: argparse.Namespace) -> None:
    """Verify the integrity of every bronze, silver and gold snapshot, and fail if any is corrupt."""
    findings_df = repair.verify_integrity(mart)
    _save_and_show_summary(mart, "damage", findings_df)
    if not findings_df.where("damaged").isEmpty():
        raise SystemExit("some snapshots are damaged; run repair")


def _repair(mart: Datamart, args: argparse.Namespace) -> None:
    """Rebuild each corrupt snapshot from its upstream layer, leaving all others untouched."""
    erased_df = _find_expired_customers(mart, args) if args.cutoff else None
    _save_and_show_summary(
        mart,
        "damage",
        repair.repair(mart, _get_export_folder(mart, args), erased=erased_df),
    )


def _redeliver_features(mart: Datamart, args: argparse.Namespace) -> None:
    """Rebuild the feature layers from a newer export folder, replacing only the source tables it contains."""
    _save_and_show_summary(
        mart,
        "feature_redelivery",
        redeliver_features(mart, _get_export_folder(mart, args)),
    )


def _join_point_in_time(mart: Datamart, args: argparse.Namespace) -> None:
    """Join each label to the features available as of its loan's start date."""
    print(
        f"stored {gold.build_point_in_time_features(mart, _get_label_definition(args)).count()} rows"
    )


def _ingest_appended(mart: Datamart, args: argparse.Namespace) -> None:
    """Ingest loan exports that other tools have appended to, handling mixed line endings and repeated headers."""
    bronze.land_appended_loans(mart, args.folder).groupBy("malformed").count().show()


def _erase_customers(mart: Datamart, args: argparse.Namespace) -> None:
    """Erase customers from all tables and versions if their latest exported record predates the cutoff."""
    _save_and_show_summary(
        mart,
        "erasure",
        erasure.erase_customers(mart, _find_expired_customers(mart, args)),
    )


def _ingest_export(mart: Datamart, args: argparse.Namespace) -> None:
    """Ingest a multiline CSV export with record numbers, and quarantine malformed records."""
    bronze.land_numbered_export(mart, args.name, args.path).groupBy(
        "stored_in"
    ).count().show()


def _update_financials(mart: Datamart, args: argparse.Namespace) -> None:
    """Merge a newer financials export into the profile history, silver and feature store, keeping category codes."""
    update_df = _read_incremental_export(mart, args, schemas.FINANCIALS)
    print(f"refreshed {updates.apply_financials_update(mart, update_df)} customers")


def _build_features_as_of(mart: Datamart, args: argparse.Namespace) -> None:
    """Build the feature store as of a past date, using only the rows available at that time."""
    print(f"stored {gold.build_feature_store_as_of(mart, args.cutoff).count()} rows")


def _ingest_deliveries(mart: Datamart, args: argparse.Namespace) -> None:
    """Check the files in branch folders and ingest their records into bronze."""
    sources = bronze.materialize_source_files(
        read_delivered_files(mart.spark, args.folder)
    )
    mart.table("reports", "delivered_headers").replace(header_check(sources))
    mart.table("reports", "delivered_types").replace(inferred_types(sources))
    bronze.land_deliveries(mart, sources)
    _save_and_show_summary(mart, "delivered_tables", table_inventory(sources))


def _audit(mart: Datamart, args: argparse.Namespace) -> None:
    """Audit the exports, write the findings to ROOT/audits and show a preview."""
    audit = Audit(
        _get_export_folder(mart, args), months_between(args.start, args.end), args.mob
    )
    for name in args.names:
        findings_table = mart.table("audits", name)
        findings_table.replace(AUDITS[name](audit))
        print(name)
        findings_table.read().show(truncate=False)


def _quarantine(mart: Datamart, args: argparse.Namespace) -> None:
    """Write bronze attribute and financial rows rejected by cleaning to ROOT/quarantine, with rejection reasons."""
    for name in silver.REJECTING_RULES:
        rejected_df = silver.quarantine_rejects(
            mart, name, mart.features("bronze", name).read()
        )
        print(f"set aside {rejected_df.count()} rows of {name}")


def _report(mart: Datamart, args: argparse.Namespace) -> None:
    """Compute reports from the stored tables, write them to ROOT/reports and show a preview."""
    names = list(dict.fromkeys(args.names))
    report_tasks = (
        partial(
            reporting.publish,
            mart,
            name,
            _get_label_definition(args),
            args.backtest_months,
        )
        for name in names
    )
    for name, report_df in zip(names, run_concurrently(mart.spark, report_tasks)):
        print(name)
        report_df.show(truncate=False)


def _train(mart: Datamart, args: argparse.Namespace) -> None:
    """Train and save a credit-default model on labels before a cutoff month, and evaluate it on the rest."""
    scoring.train_and_measure(
        mart, args.model, args.before, _get_label_definition(args)
    ).show()


def _score(mart: Datamart, args: argparse.Namespace) -> None:
    """Score a financials export with the saved logistic regression model and write to ROOT/scores/TABLE."""
    scores_df = scoring.score_applicants(
        mart, _read_incremental_export(mart, args, schemas.FINANCIALS)
    )
    print(f"scored {mart.table('scores', args.table).replace(scores_df)} rows")


def _stream(mart: Datamart, args: argparse.Namespace) -> None:
    """Process the files available in an inbox and stop, or keep the stream running with --every."""
    months = months_between(args.start, args.end)
    trigger_interval = args.every
    read_stream = partial(
        read_inbox,
        mart.spark,
        args.inbox,
        file_format=args.format,
        multi_line=args.multi_line,
    )
    read_loan_stream = partial(read_stream, schemas.LOAN_TYPES)
    read_branch_files = partial(
        read_delivered_files, mart.spark, args.inbox, FILES_PER_BATCH
    )
    streams = {
        "labels": lambda: loans.stream_labels(
            mart,
            read_loan_stream(),
            args.start,
            _get_label_definition(args),
            trigger_interval,
        ),
        "monthly-totals": lambda: loans.stream_monthly_totals(
            mart, read_loan_stream(), months, args.dpd, trigger_interval
        ),
        "watch-list": lambda: loans.stream_watch_list(
            mart, read_loan_stream(), months, args.dpd, trigger_interval
        ),
        "loan-files": lambda: loans.stream_loan_files(
            mart, read_branch_files(), months, trigger_interval
        ),
        "latest-clicks": lambda: customers.stream_latest_clicks(
            mart, read_stream(schemas.CLICKSTREAM_TYPES), trigger_interval
        ),
        "financials": lambda: customers.stream_financials(
            mart, read_stream(schemas.FINANCIAL_COLUMNS), trigger_interval
        ),
    }
    streams[args.name]().awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    format_parser = argparse.ArgumentParser(add_help=False)
    format_parser.add_argument(
        "--format",
        choices=FORMATS,
        default="csv",
        help="of the input files (default: csv)",
    )
    format_parser.add_argument(
        "--multi-line",
        action="store_true",
        help="quoted CSV values may hold line breaks",
    )
    source_parser = argparse.ArgumentParser(add_help=False, parents=[format_parser])
    source_parser.add_argument("--source", required=True, help="folder of exports")
    ingest_parser = argparse.ArgumentParser(add_help=False, parents=[source_parser])
    max_malformed_help = "fail, and publish nothing, if more than this share of a CSV export's records is malformed"
    ingest_parser.add_argument(
        "--max-malformed",
        type=float,
        default=1.0,
        metavar="SHARE",
        help=max_malformed_help,
    )
    deliveries_parser = argparse.ArgumentParser(add_help=False)
    deliveries_parser.add_argument(
        "folder", help="holds one folder of CSV files per delivery"
    )
    months_parser = argparse.ArgumentParser(add_help=False)
    months_parser.add_argument(
        "--start",
        type=date.fromisoformat,
        default=FIRST_MONTH,
        help="default: %(default)s",
    )
    months_parser.add_argument(
        "--end",
        type=date.fromisoformat,
        default=LAST_MONTH,
        help="default: %(default)s",
    )
    label_parser = argparse.ArgumentParser(add_help=False)
    label_parser.add_argument(
        "--dpd", type=int, default=DEFAULT_DPD, help="days past due that make a default"
    )
    label_parser.add_argument(
        "--mob",
        type=int,
        default=DEFAULT_MOB,
        help="month on book at which loans are labelled",
    )
    store_parser = argparse.ArgumentParser(add_help=False)
    store_parser.add_argument(
        "--features",
        action="store_true",
        help="of the customer tables instead of the loans and labels",
    )

    parser = argparse.ArgumentParser(
        prog="creditmart", description="Label and feature stores for default models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.add_argument("--root", required=True, help="folder of the datamart")
        subparser.set_defaults(run=handler)
        return subparser

    subparser = add_command(
        "backfill", _backfill, ingest_parser, months_parser, label_parser
    )
    subparser.add_argument(
        "--resume",
        action="store_true",
        help="leave the months that an earlier run finished",
    )
    subparser.add_argument(
        "--months-per-step", type=int, help="publish a version after this many months"
    )
    subparser.add_argument(
        "--buckets",
        type=int,
        help="store the silver customer tables in so many buckets by customer",
    )
    add_command(
        "backfill-deliveries",
        _backfill_deliveries,
        deliveries_parser,
        months_parser,
        label_parser,
    )
    add_command("label", _build_labels, months_parser, label_parser)
    add_command("correct-loans", _correct_loans, ingest_parser).add_argument(
        "--table", default=schemas.LOAN_REDELIVERY
    )
    add_command("update-financials", _update_financials, ingest_parser).add_argument(
        "--table", default=schemas.FINANCIALS_UPDATE
    )
    add_command("versions", _list_versions, store_parser)
    subparser = add_command("rollback", _rollback)
    subparser.add_argument("version", type=int)
    store_group = subparser.add_mutually_exclusive_group()
    store_group.add_argument(
        "--features",
        action="store_true",
        help="of the customer tables instead of the loans and labels",
    )
    store_group.add_argument(
        "--both",
        action="store_true",
        help="also restore the customer tables of that time",
    )
    add_command("expire", _expire_versions, store_parser).add_argument(
        "--keep", type=int, required=True, help="how many of the latest"
    )
    subparser = add_command("feature-changes", _report_feature_changes)
    subparser.add_argument("before", type=int, help="a version of the customer tables")
    subparser.add_argument(
        "after", type=int, nargs="?", help="another (default: the current one)"
    )
    add_command("verify", _verify)
    subparser = add_command("repair", _repair, source_parser)
    subparser.add_argument(
        "--erased-before",
        dest="cutoff",
        type=date.fromisoformat,
        help="the date given to erase",
    )
    add_command("redeliver-features", _redeliver_features, ingest_parser)
    add_command("point-in-time", _join_point_in_time, label_parser)
    add_command("land-appended", _ingest_appended).add_argument(
        "folder", help="holds the exports"
    )
    add_command("erase", _erase_customers, source_parser).add_argument(
        "cutoff", type=date.fromisoformat
    )
    subparser = add_command("land-export", _ingest_export)
    subparser.add_argument("name", help="of the table")
    subparser.add_argument("path", help="of the CSV file, or of a folder of parts")
    add_command("as-of", _build_features_as_of).add_argument(
        "cutoff", type=date.fromisoformat
    )
    add_command("land", _ingest_deliveries, deliveries_parser)
    add_command(
        "audit", _audit, source_parser, months_parser, label_parser
    ).add_argument("names", nargs="+", choices=AUDITS)
    add_command("quarantine", _quarantine)
    subparser = add_command("report", _report, label_parser)
    subparser.add_argument("names", nargs="+", choices=sorted(reporting.REPORTS))
    subparser.add_argument(
        "--backtest-months",
        type=int,
        default=reporting.BACKTEST_MONTHS,
        help="default: %(default)s",
    )
    subparser = add_command("train", _train, label_parser)
    subparser.add_argument("model", choices=scoring.MODELS)
    subparser.add_argument(
        "--before",
        type=date.fromisoformat,
        default=scoring.HOLDOUT_FROM,
        help="default: %(default)s",
    )
    add_command("score", _score, ingest_parser).add_argument(
        "--table", default=schemas.FINANCIALS_UPDATE
    )
    subparser = add_command(
        "stream", _stream, format_parser, months_parser, label_parser
    )
    subparser.add_argument("name", choices=_STREAMS)
    subparser.add_argument(
        "--inbox",
        required=True,
        help="folder in which files, or branch folders, arrive",
    )
    subparser.add_argument(
        "--every",
        help='keep running, with a batch every so often, such as "10 minutes"',
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command using the given SparkSession, or one with the recommended settings if none is given."""
    args = _build_parser().parse_args(argv)
    if spark is None:
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("creditmart").setLevel(logging.INFO)
        spark = session_builder().getOrCreate()
    args.run(Datamart(spark, args.root), args)
