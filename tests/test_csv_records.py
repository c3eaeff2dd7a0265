"""Tests for CSV record boundaries, numbering and rejection. All data is synthetic, and some is malformed."""

import csv
import io
import random
from collections import Counter
from datetime import date
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditmart import schemas
from creditmart.operators import joins
from creditmart.plans import bronze
from creditmart.reports.deliveries import count_malformed_records
from creditmart.session import create_local_df
from creditmart.sources.csv import (
    read_csv,
    scan_csv,
    scan_numbered_csv,
    stream_csv,
    write_csv,
)
from creditmart.sources.exports import ExportFolder
from creditmart.sources.lines import UnclosedQuoteError
from creditmart.streaming.inbox import start
from tests.builders import (
    row_multiset,
    get_parquet_mtimes,
    make_loan,
    get_physical_plan,
    split_into,
    make_string_df,
    write_csv_file,
)

JUL = date(2023, 7, 1)
SPECIAL_CHARS = ',"\r\n \\\x00\x1e#\ufeff\uffffé\U0001f600'


@pytest.fixture
def file(tmp_path):
    def write_file(content: bytes) -> str:
        (tmp_path / "t.csv").write_bytes(content)
        return str(tmp_path / "t.csv")

    return write_file


def test_carriage_return_is_data_inside_quotes_and_line_ending_outside(
    any_splits, tmp_path
):
    df = create_local_df(
        any_splits,
        [("1", "x\r"), ("\r", None), (None, "\r\n"), ("\n\n", "\r")],
        "a string, b string",
    )
    write_csv(df.coalesce(1), str(tmp_path / "t"))
    assert row_multiset(
        read_csv(any_splits, str(tmp_path / "t"), multi_line=True)
    ) == row_multiset(df)


@pytest.mark.parametrize("multi_line", [False, True])
def test_preserves_nul_byte_at_line_start(spark, file, multi_line):
    assert row_multiset(
        read_csv(spark, file(b"a,b\n\x00q,1\n"), multi_line=multi_line)
    ) == {("\x00q", "1"): 1}


def test_multi_line_mode_preserves_unquoted_carriage_return_and_space_only_line(
    spark, file
):
    assert row_multiset(read_csv(spark, file(b"a\nx\ry\n"), multi_line=True)) == {
        ("x\ry",): 1
    }
    assert row_multiset(read_csv(spark, file(b"a\n  \n\r\n"), multi_line=True)) == {
        ("  ",): 1
    }


def test_unclosed_quote_error_reports_record_number(any_splits, file):
    with pytest.raises(
        UnclosedQuoteError, match=r"t\.csv ends inside a quoted field of record 2"
    ):
        read_csv(
            any_splits, file(b'a,b\n0,"p\nq"\n1,"open\n2,y\n3,z\n'), multi_line=True
        )


@settings(max_examples=4)
@given(
    st.lists(
        st.text(
            st.sampled_from(SPECIAL_CHARS) | st.characters(codec="utf-8"), max_size=6
        ),
        min_size=90,
    )
)
def test_arbitrary_text_round_trips_in_every_column(spark, tmp_path_factory, texts):
    texts = [
        text or None
        for text in (*texts, *SPECIAL_CHARS, *(f"x{char}" for char in SPECIAL_CHARS))
    ]
    single_line_texts = [text for text in texts if not set(text or "") & set("\r\n")]
    for values, multi_line in ((texts, True), (single_line_texts, False)):
        df = create_local_df(
            spark, zip(values, values[::-1], values), "a string, b string, c string"
        )
        path = str(tmp_path_factory.mktemp("round") / "t")
        write_csv(df.coalesce(2), path)
        with split_into(spark, 200):
            assert row_multiset(
                read_csv(spark, path, multi_line=multi_line)
            ) == row_multiset(df)


def test_single_column_preserves_null_and_whitespace_values(spark, tmp_path):
    df = create_local_df(spark, [[None], [" "], ["\t"], [None], ["x"]], "a string")
    write_csv(df.coalesce(1), str(tmp_path / "t"))
    assert row_multiset(read_csv(spark, str(tmp_path / "t"))) == row_multiset(df)


@pytest.mark.parametrize(
    ("split_bytes", "broadcast_rows"), [(2**27, 10), (997, 0), (61, 1000)]
)
def test_numbered_records_match_serial_parse_at_any_split_size(
    spark, file, monkeypatch, split_bytes, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(split_bytes)

    def make_field() -> str:
        text = "".join(
            rng.choices(
                ['"', ",", "\n", "\r\n", "\r", "é", "1,2\n"], k=rng.randrange(8)
            )
        )
        return rng.choice(
            ['"' + text.replace('"', '""') + '"'] * 3 + ['5" disk', "plain", ""]
        )

    # One quoted value spans many input splits and contains lines that look like valid records.
    lines = [
        '\ufeff\n\n"A\nB",b',
        '"' + "1,2\n\n" * 300 + '",long',
        *(f"{make_field()},{make_field()}" for _ in range(200)),
    ]
    text = (
        "".join(line + rng.choice(["\n", "\r\n", "\n\r\n"]) for line in lines)
        + "last,unended"
    )
    _, *expected = filter(None, csv.reader(io.StringIO(text[1:], newline="")))
    with split_into(spark, split_bytes):
        scan = scan_numbered_csv(spark, file(text.encode()))
    assert scan.columns == ["a\nb", "b"]
    assert sorted(scan.rows("record_no").collect()) == [
        (record_no, first or None, second or None)
        for record_no, (first, second) in enumerate(expected, 1)
    ]


def test_shuffles_only_when_a_value_spans_lines(spark, file):
    assert "Exchange" not in get_physical_plan(
        read_csv(spark, file(b'a,b\r\n"1,""2",x\r\n\r\n'), multi_line=True)
    )
    plan = get_physical_plan(read_csv(spark, file(b'a,b\n"1\n2",x\n'), multi_line=True))
    assert plan.count("hashpartitioning") == 1 and "Python" not in plan


def test_multi_line_part_files_require_matching_headers(spark, tmp_path):
    for name, header in (("1.csv", b"a,b\n"), ("2.csv", b'"A",b\r\n')):
        (tmp_path / name).write_bytes(header + b'"1\n2",x\n')
    assert row_multiset(scan_numbered_csv(spark, str(tmp_path)).rows("record_no")) == {
        (1, "1\n2", "x"): 2
    }
    (tmp_path / "3.csv").write_bytes(b"b,a\n")
    with pytest.raises(ValueError, match="header does not conform"):
        read_csv(spark, str(tmp_path), multi_line=True)


@pytest.mark.parametrize("line_break", ["", "\n"])
def test_every_record_is_either_accepted_or_rejected(any_splits, file, line_break):
    path = file(f'\na,b\n"1{line_break}",x\n2\n\na,b\n3,,"y,z"\r\n"4"!,w\n2\n'.encode())
    scan = scan_csv(any_splits, path, multi_line=bool(line_break))
    assert row_multiset(scan.rows()) == {(f"1{line_break}", "x"): 1, ("a", "b"): 1}
    assert sorted(scan.rejects().drop("file_path").collect()) == [
        (2, "field_count", ["2"]),
        (4, "field_count", ["3", None, "y,z"]),
        (5, "stray_quote", ['"4"!', "w"]),
        (6, "field_count", ["2"]),
    ]
    with pytest.raises(Exception, match=r"t\.csv has a malformed record"):
        scan.all_rows().count()


def test_ingestion_counts_and_quarantines_malformed_records_with_file_path(
    spark, mart, tmp_path
):
    source_dir = tmp_path / "exports"
    write_csv_file(source_dir / f"{schemas.LOANS}.csv", [make_loan()])
    with (source_dir / f"{schemas.LOANS}.csv").open("a") as loans_file:
        loans_file.write(",".join([*make_loan().values(), "surplus"]))
    for name, content in {
        "sound": b"a\n1\n",
        "mixed": b"a,b\n1,2\n3\n4,5,6\n",
        "hopeless": b"a,b\n1\n",
    }.items():
        (source_dir / f"{name}.csv").write_bytes(content)
    exports = ExportFolder(spark, str(source_dir))

    for month, count in ((date(2020, 1, 1), 0), (JUL, 1)):
        assert bronze.land_loans(mart, exports.open(schemas.LOANS), [month]) == {
            month: count
        }
        assert bronze.land_features(mart, bronze.read_feature_exports(exports)) == dict(
            hopeless=0, mixed=1, sound=1
        )
        counts_df = count_malformed_records(mart.malformed_records.read()).select(
            "table_name", "record_count"
        )
        assert row_multiset(counts_df) == {
            (schemas.LOANS, 1): 1,
            ("mixed", 2): 1,
            ("hopeless", 1): 1,
        }
    rejected = (
        mart.malformed_records.read().where(f"table_name = '{schemas.LOANS}'").first()
    )
    assert rejected.file_path.endswith(f"{schemas.LOANS}.csv") and (
        rejected.record_no,
        rejected.fields[-1],
    ) == (2, "surplus")


def test_valid_export_skips_quarantine_scan(spark, mart, tmp_path, monkeypatch):
    write_csv(
        make_string_df(spark, [make_loan(snapshot_date="2023-07-01\r")]),
        str(tmp_path / f"{schemas.LOANS}.csv"),
    )
    monkeypatch.delattr(bronze, "quarantine_malformed")
    bronze.land_loans(
        mart,
        ExportFolder(spark, str(tmp_path), multi_line=True).open(schemas.LOANS),
        [JUL],
    )
    assert mart.bronze_loans.read().first().snapshot_date == "2023-07-01\r"


def test_numbered_export_returns_all_records_and_truncated_export_changes_nothing(
    mart, file
):
    records_df = bronze.land_numbered_export(
        mart, "notes", file(b'a,b\r\n1,"x\r\ny"\r\n2\r\n3,"\r",4\r\n')
    )
    assert sorted(records_df.drop("file_path").collect()) == [
        (1, "bronze", 2, "1", "x\r\ny"),
        (2, "quarantine", 1, "2", None),
        (3, "quarantine", 3, "3", "\r"),
    ]
    mtimes_before = get_parquet_mtimes(mart.root)
    with pytest.raises(UnclosedQuoteError):
        bronze.land_numbered_export(mart, "notes", file(b'a,b\r\n1,"x\r\n'))
    assert get_parquet_mtimes(mart.root) == mtimes_before


def run_stream_to_completion(mart, input_dir, multi_line, process_batch):
    """Stream all available CSV files with columns `a` and `b`, resuming from the checkpoint."""
    stream = stream_csv(mart.spark.readStream, str(input_dir), ["a", "b"], multi_line)
    start(mart, "notes", stream, process_batch, every=None).awaitTermination()


def test_stream_parses_multi_line_records_and_fails_on_unclosed_quote(
    any_splits, mart, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1.csv").write_bytes(
        '\ufeffA,b\r\n"\r",\n\n5" x,"p\r\n""q\r"\r\n1,x'.encode()
    )
    seen = Counter()
    run_stream_to_completion(
        mart,
        tmp_path / "in",
        True,
        lambda batch_df, _: seen.update(row_multiset(batch_df)),
    )
    (tmp_path / "in" / "2.csv").write_bytes(b'a,b\n1,"open\n2,y\n')
    with pytest.raises(Exception, match="2.csv ends inside a quoted field of record 1"):
        run_stream_to_completion(
            mart,
            tmp_path / "in",
            True,
            lambda batch_df, _: seen.update(row_multiset(batch_df)),
        )
    assert seen == Counter([("\r", None), ('5" x', 'p\r\n"q\r'), ("1", "x")])


def test_stream_splits_multi_line_file_into_partitions_and_validates_header(
    spark, mart, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1.csv").write_bytes(b"b,a\n" + b'1,"two\nlines"\n' * 10)
    partition_counts = []
    with split_into(spark, 20):
        lines_df = stream_csv(
            spark.readStream, str(tmp_path / "in"), ["a", "b"], multi_line=True
        ).lines
        start(
            mart,
            "lines",
            lines_df,
            lambda batch_df, _: partition_counts.append(
                batch_df.rdd.getNumPartitions()
            ),
            None,
        ).awaitTermination()
        with pytest.raises(Exception, match="1.csv the header does not conform"):
            run_stream_to_completion(
                mart, tmp_path / "in", True, lambda batch_df, _: None
            )
    assert partition_counts == [8]


@pytest.mark.parametrize("multi_line", [False, True])
def test_stream_quarantines_malformed_records_exactly_once_and_continues(
    spark, mart, tmp_path, multi_line
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1.csv").write_bytes(
        b'a,b\n1,x\n2,y,surplus\n\n3\n"4"z,w\n5,v\n'
    )
    (tmp_path / "in" / "2.csv").write_bytes(b"a,b\n6\n")
    (tmp_path / "in" / "3.csv").write_bytes(b"")
    seen = Counter()
    with split_into(spark, 9):
        with pytest.raises(Exception, match="stopped on purpose"):
            run_stream_to_completion(
                mart,
                tmp_path / "in",
                multi_line,
                Mock(side_effect=InterruptedError("stopped on purpose")),
            )
        run_stream_to_completion(
            mart,
            tmp_path / "in",
            multi_line,
            lambda batch_df, _: seen.update(row_multiset(batch_df)),
        )
    assert seen == {("1", "x"): 1, ("5", "v"): 1}
    rejects = mart.malformed_records.read().where("table_name = 'notes'").collect()
    assert sorted(
        (row.file_path[-5:], row.record_no, row.problem, row.fields) for row in rejects
    ) == [
        ("1.csv", 2, "field_count", ["2", "y", "surplus"]),
        ("1.csv", 3, "field_count", ["3"]),
        ("1.csv", 4, "stray_quote", ['"4"z', "w"]),
        ("2.csv", 1, "field_count", ["6"]),
    ]
